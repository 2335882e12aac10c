"""Removing long strings that occur elsewhere, by hashes and a difference cover.

Only whether suffixes share their first ``LENGTH`` bytes matters here, not their
order, so they are grouped by 64-bit hashes instead of sorted: hashes are small
and spread evenly.  Two different strings with the same hash would count as
equal.  The positions of a difference cover are sampled: for any two suffixes
some offset below ``PERIOD`` takes both to sampled positions.

1. Tasks name the tuples of bytes at sampled positions by their hashes; a suffix
   without a repeated name in reach cannot share ``LENGTH`` bytes with another.
2. The remaining suffixes are merged by the hash of their first ``LENGTH`` bytes.
   A task finds the repeats among its own texts and sends each string only once, so
   no group grows with the copies of a string.  Strings that start side by side are
   sent as one run of bytes, to a bucket that follows from what they have in common;
   where that is too frequent for one bucket, they are sent as single hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import block_rows, bucket_bits, to_buckets, unpack_all
from skyledger.llm.scoring import BITS_PER_ENTRY, FILTER_BYTES, NgramFilter, _spot
from skyledger.llm.sketches import key_map, on_map, summarise
from skyledger.llm.words import hash_ranges, mix, text_slices
from skyledger.sources.sinks import materialize

LENGTH = 200
#: Every difference modulo the period is one between two members of the cover.
PERIOD = 133
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])
TUPLE = LENGTH - PERIOD + 1
#: Starts of strings that a task compares among themselves before it sends their hashes.
HELD_STARTS = 1 << 20
#: Bytes of texts that it holds for them at most, but for the last slice.
HELD_BYTES = 1 << 24
#: Bytes of texts hashed together; their hashes fit a processor's cache.
CACHED_BYTES = 1 << 16
#: One text in so many shows which homes are crowded; that only decides how evenly strings are dealt out.
SHOWN = 16
#: Slots of the table that counts runs by home, and runs among the texts shown that are never too many for one home.
HOME_BITS = 20
LEAST_CROWD = 6
#: What a task sends: repeats that it found, single strings by their hashes, and runs of strings by their bytes.
FOUND, STRINGS, RUNS = range(3)


def _sampled(offsets: np.ndarray) -> np.ndarray:
    """Positions of the cover in each text, counted from its start, that have a whole tuple."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // PERIOD)
    text = np.repeat(np.arange(len(sizes)), blocks)
    block = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = (block[:, None] * PERIOD + COVER).ravel()
    text = np.repeat(text, len(COVER))
    return (offsets[text] + at)[at + TUPLE <= sizes[text]]


def _names(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return hash_ranges(data, at, np.full(len(at), TUPLE))


def _rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``LENGTH`` bytes from every position, each joined from shorter ones, and their homes.

    The home of a string is the smallest hash of 64 bytes in it: equal strings have the same, and mostly neighbours too.
    """
    padded = np.concatenate((data, np.zeros(LENGTH + 8, np.uint8)))
    eight = mix(np.ndarray((len(data) + LENGTH,), "<u8", padded, strides=(1,)).copy(), 21)
    known = {8: eight}

    def join(a: int, b: int) -> None:
        """Hashes of ``a`` bytes and the ``b`` that follow them."""
        first, second = known[a], known[b]
        end = len(data) + LENGTH - (a + b)
        known[a + b] = mix(first[:max(end, 0)] * np.uint64(0x9E3779B97F4A7C15) + second[a:a + max(end, 0)], a + b)

    for a in (8, 16, 32):
        join(a, a)
    join(64, 64)
    join(128, 64)
    least, covered = known[64], 1
    while covered < LENGTH - 63:
        step = min(covered, LENGTH - 63 - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    # The last eight bytes may overlap those before them.
    strings = mix(known[192][:len(data)] + mix(eight[LENGTH - 8:LENGTH - 8 + len(data)], 22), 23)
    return strings, mix(least[:len(data)], 24)


def repeated_names(texts: DataFrame, limit: int = FILTER_BYTES) -> NgramFilter:
    """A filter of at most ``limit`` bytes of the names that occur more than once.

    Where more names repeat than it holds well, it lets more suffixes through,
    which costs time in the merge but changes no result.
    """
    bits = bucket_bits(texts)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            names, seen = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return block_rows(*to_buckets(bits, names, (seen > 1).astype("u1")))

        for b in batches:
            for _, data, offsets in text_slices(b.column(0)):
                held.append(_names(data, _sampled(offsets)))
                if sum(map(len, held)) > 1 << 22:
                    yield flush()
        if held:
            yield flush()

    def repeated(key: tuple, blocks: pa.Table) -> pa.Table:
        names, again = unpack_all(blocks.column("block").to_pylist(), ("u8", "u1"))
        order = np.argsort(names)
        names, again = names[order], again[order] > 0
        again[1:] |= names[1:] == names[:-1]
        names = np.unique(names[again])
        size = int(min(max(1, len(names) * BITS_PER_ENTRY // 64), (limit >> bits) // 8 + 1))
        words = np.zeros(size, np.uint64)
        at, mask = _spot(names, 0)
        np.bitwise_or.at(words, at * size >> 32, mask)
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([words.tobytes()])})

    rows = texts.mapInArrow(name, "bucket int, block binary").groupBy("bucket").applyInArrow(
        repeated, "bucket int, part binary")
    parts = {r["bucket"]: np.frombuffer(r["part"], np.uint64) for r in rows.collect()}
    words = [parts.get(b, np.zeros(1, np.uint64)) for b in range(1 << bits)]
    return NgramFilter(np.concatenate(words), np.cumsum([0, *map(len, words)]), bits)


def _in_reach(names: NgramFilter, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of suffixes with ``LENGTH`` bytes in their text and a repeated name in reach."""
    at = _sampled(offsets)
    at = at[names.level(_names(data, at)) > 0]
    near = np.zeros(len(data) + 1, np.int32)
    np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(near, at + 1, -1)
    starts = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    return starts[starts + LENGTH <= offsets[np.searchsorted(offsets, starts, "right")]]


def _runs(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> list[np.ndarray]:
    """Runs of starts in ascending order of text and place, joined where the strings from them touch or overlap."""
    order = np.lexsort((lo, keys))
    keys, lo, hi = keys[order], lo[order].astype(np.int64), hi[order].astype(np.int64)
    # A running maximum within each text: later texts lie higher than all before them.
    base = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) << 32
    end = np.maximum.accumulate(hi + base)
    new = np.ones(len(keys), bool)
    new[1:] = (lo + base)[1:] > end[:-1] + LENGTH
    edge = np.flatnonzero(new)
    last = np.append(edge[1:], len(keys))[:len(edge)] - 1
    return [keys[edge], lo[edge].astype("u4"), (end - base)[last].astype("u4")]


def _counted(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on for each length, one after another."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass
class _Held:
    """Starts of strings that were searched together, in the order of the texts, and the bytes of these texts."""

    data: np.ndarray
    at: np.ndarray
    strings: np.ndarray
    homes: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    #: Starts whose string is repeated among them.
    again: np.ndarray
    #: First start of each run of neighbours with one home whose strings did not occur before, and the run's length.
    first: np.ndarray
    length: np.ndarray


def _search(names: NgramFilter, batches: Iterable[pa.RecordBatch], held_starts: int) -> Iterator[_Held]:
    """The strings in reach of a repeated name in batches of (key, text), some texts at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    n_starts = n_bytes = 0

    def search() -> _Held:
        data, at, strings, homes, keys, starts = (np.concatenate(c) for c in zip(*held, strict=True))
        held.clear()
        order = np.argsort(strings)
        new = np.ones(len(order), bool)
        new[1:] = strings[order][1:] != strings[order][:-1]
        again = ~new
        again[:-1] |= ~new[1:]
        once = np.sort(np.minimum.reduceat(order, np.flatnonzero(new)))
        edge = np.flatnonzero(np.concatenate(
            ([True], (np.diff(at[once]) != 1) | (homes[once][1:] != homes[once][:-1]))))
        return _Held(data, at, strings, homes, keys, starts, order[again], once[edge],
                     np.diff(np.append(edge, len(once))))

    for b in batches:
        of = b.column(0).to_numpy().view("u8")
        for first, data, offsets in text_slices(b.column(1), CACHED_BYTES):
            starts = _in_reach(names, data, offsets)
            if len(starts):
                text = np.searchsorted(offsets, starts, "right") - 1
                strings, homes = _rolling(data)
                held.append((data, n_bytes + starts, strings[starts], homes[starts], of[first + text],
                             (starts - offsets[text]).astype("u4")))
                n_starts, n_bytes = n_starts + len(starts), n_bytes + len(data)
            if n_starts >= held_starts or n_bytes >= HELD_BYTES:
                yield search()
                n_starts = n_bytes = 0
    if held:
        yield search()


def repeated_starts(texts: DataFrame, held_starts: int = HELD_STARTS) -> DataFrame:
    """Where strings of ``LENGTH`` bytes that occur elsewhere start: (key, lo, hi), one row for each text with any.

    ``texts`` has (key, text), where ``key`` is the hash of the text.  Between a
    ``lo`` and its ``hi`` the strings that start there cover everything, up to
    the end of the one at ``hi``.
    """
    # A start takes many more bytes here than in its text, so there are more buckets than for other hashes.
    bits = bucket_bits(texts, 16)
    context = texts.sparkSession.sparkContext
    names = context.broadcast(repeated_names(texts.select("text")))

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for h in _search(names.value, [batch], held_starts):
            table += np.bincount(h.homes[h.first] >> np.uint64(64 - HOME_BITS), minlength=len(table)).astype("u4")

    counts = summarise(texts.filter(F.pmod("key", F.lit(SHOWN)) == 0), count, 1 << HOME_BITS, "u4", np.add)
    # A home that would fill a bucket by itself: its strings are dealt out one by one.
    crowded = context.broadcast(counts > LEAST_CROWD + (int(counts.sum(dtype="i8")) >> bits))
    string_types, run_types, found_types = ("u8", "u8", "u4"), ("u8", "u4", "u4"), ("u8", "u4", "u4")

    def rows(kind: int, buckets: list[int], blocks: list[bytes], data: list[bytes] | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(buckets, pa.int32()), pa.array([kind] * len(blocks), pa.int32()), pa.array(blocks, pa.binary()),
             pa.array(data or [b""] * len(blocks), pa.binary())], ["bucket", "kind", "block", "data"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for h in _search(names.value, batches, held_starts):
            yield rows(FOUND, *to_buckets(bits, *_runs(h.keys[h.again], h.starts[h.again], h.starts[h.again])))
            apart = crowded.value[h.homes[h.first] >> np.uint64(64 - HOME_BITS)]
            one = np.repeat(h.first[apart], h.length[apart]) + _counted(h.length[apart])
            one = one[np.argsort(h.strings[one])]
            yield rows(STRINGS, *to_buckets(bits, h.strings[one], h.keys[one], h.starts[one]))
            first, length = h.first[~apart], h.length[~apart]
            order = np.argsort(h.homes[first], kind="stable")
            first, length = first[order], length[order]
            buckets, blocks = to_buckets(bits, h.homes[first], h.keys[first], h.starts[first], length.astype("u4"),
                                         keep=False)
            whole, at = memoryview(h.data), h.at[first]
            data = [whole[i:j] for i, j in zip(at.tolist(), (at + length + LENGTH - 1).tolist(), strict=True)]
            ends = np.searchsorted(h.homes[first] >> np.uint64(64 - bits), np.array(buckets, np.uint64), "right")
            yield rows(RUNS, buckets, blocks, [b"".join(data[i:j]) for i, j in zip([0, *ends[:-1]], ends, strict=False)])

    def merge(key: tuple, sent: pa.Table) -> pa.Table:
        kinds, blocks = sent.column("kind").to_numpy(), sent.column("block").to_pylist()
        of = lambda kind: (b for b, k in zip(blocks, kinds, strict=True) if k == kind)
        parts = [unpack_all(of(STRINGS), string_types)]
        keys, lo, length = unpack_all(of(RUNS), run_types)
        offsets = np.append(0, np.cumsum(length.astype("i8") + LENGTH - 1))
        runs = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(offsets), pa.py_buffer(
            b"".join(sent.column("data").to_pylist())))
        for i, data, offsets in text_slices(runs, CACHED_BYTES):
            n = length[i:i + len(offsets) - 1].astype("i8")
            nth = _counted(n)
            parts.append([_rolling(data)[0][np.repeat(offsets[:-1], n) + nth], np.repeat(keys[i:i + len(n)], n),
                          (np.repeat(lo[i:i + len(n)], n) + nth).astype("u4")])
        strings, keys, starts = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(strings)
        same = strings[order][1:] == strings[order][:-1]
        again = np.zeros(len(order), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        buckets, found = to_buckets(bits, *_runs(keys[again], starts[again], starts[again]))
        ready = list(of(FOUND))
        return pa.table({"bucket": pa.array(buckets + [key[0].as_py()] * len(ready), pa.int32()),
                         "block": pa.array(found + ready, pa.binary())})

    def gather(key: tuple, rows: pa.Table) -> pa.Table:
        keys, lo, hi = _runs(*unpack_all(rows.column("block").to_pylist(), found_types))
        edges = np.append(np.flatnonzero(np.diff(keys, prepend=~keys[:1])), len(keys))
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(c.astype("i4"))) for c in (lo, hi)]
        return pa.table({"key": keys[edges[:-1]].view("i8"), "lo": lists[0], "hi": lists[1]})

    return texts.mapInArrow(send, "bucket int, kind int, block binary, data binary").groupBy("bucket").applyInArrow(
        merge, "bucket int, block binary").groupBy("bucket").applyInArrow(gather, "key long, lo array<int>, hi array<int>")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes of strings of ``LENGTH`` bytes that also start anywhere else.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept), one row per input row:
    ``kept`` is the remaining UTF-8 bytes, which may end within a character,
    and ``n_spans`` counts the runs removed.  Strings never cross texts; all
    occurrences go, the first too, judged on the texts as given.  A null or
    empty text stays empty; a null ``doc_id`` stays null; copies of a row lose
    all they have in common, which is everything from ``LENGTH`` bytes on; other
    columns are ignored; an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    spans = materialize(repeated_starts(keyed.select("key", "text")))
    marked = docs.sparkSession.sparkContext.broadcast(key_map(spans.select("key")))

    def side(wanted: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield b.filter(pa.array(on_map(marked.value, b.column(1).to_numpy().view("u8")) == wanted))
        return run

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, lo, hi in zip(b.column("text"), b.column("lo").to_pylist(), b.column("hi").to_pylist(),
                                    strict=True):
                raw, kept, at, runs = (text.as_py() or "").encode(), [], 0, 0
                for i, j in zip(lo or (), hi or (), strict=True):
                    if i > at or not runs:
                        kept.append(raw[at:i])
                        runs += 1
                    at = max(at, j + LENGTH)
                kept = b"".join((*kept, raw[at:]))
                rows.append((len(raw), len(raw) - len(kept), runs, kept))
            sizes = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *sizes, pa.array([r[3] for r in rows], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"doc_id {id_type}, key long, text string"
    result = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    touched = keyed.mapInArrow(side(True), schema).join(spans, "key", "left")
    none = F.lit(None).cast("array<int>")
    whole = keyed.mapInArrow(side(False), schema).withColumns({"lo": none, "hi": none})
    return touched.mapInArrow(cut, result).unionByName(whole.mapInArrow(cut, result))
