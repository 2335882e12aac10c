"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

Words and word pairs of the training texts are counted exactly, over all of
them.  The filter keeps only the size of each count: an n-gram seen between 2**k
and 2**(k + 1) - 1 times is entered once for each level from 0 to k.  A reader
probes level after level until one is missing, which gives the count to within a
factor of two in little memory, and never less than its level.  Filters are
limited to ``FILTER_BYTES``, so that every worker can hold one: where a corpus
has more n-grams than fit, the filter keeps the frequent ones, by a threshold
taken from the counts of the whole corpus, and the counts of all others are
joined.

A word's probability is a mixture of two.  One is its share of the counts of all
pairs with the word before it, as sizes; the other its own share of the training
tokens.  The more different words have followed the word before, the more the
second one weighs (Witten and Bell's rule).  For each word before, the mixture adds up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import block_rows, bucket_bits, to_buckets, unpack, unpack_all
from skyledger.llm.words import LOWER, hash_words, mix, split_words, text_slices
from skyledger.sources.sinks import materialize

FILTER_BYTES = 256 << 20
BITS_PER_ENTRY = 16
#: Frequent words whose exact counts every worker holds, at most; counts of the others are joined.
SHARED_WORDS = 1 << 20
END = np.uint64(0x5EED0F7E27)
LEVELS = 40
#: The size that stands for a count by its level: 1 is exact, 2**k to 2**(k + 1) - 1 count as about their mean.
SIZES = np.concatenate(([0.0, 1.0], 1.4 * 2.0 ** np.arange(1, LEVELS)))
#: The part of a pair's key that tells the word before.
BEFORE = np.uint64(0xFFFFFFFF)
#: Pairs that lack their own level, with what each unit of it adds.
PAIRS = "array<struct<pair: bigint, rise: double>>"
#: Lists that describe pairs with a word that workers do not hold.
LOOSE = {"pair": "bigint", "level": "tinyint", "before": "int", "word": "int", "rise": "double"}


def _before(tokens: np.ndarray) -> np.ndarray:
    """What stands for tokens in the keys of pairs that they begin."""
    return mix(tokens, 7)


def _lists(row: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """Values as one list for each row, given their rows in ascending order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _structs(pair: np.ndarray, rise: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(pair.view(np.int64)), pa.array(rise)], ["pair", "rise"])


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice: first row, rows, token hashes with an end after each text, hashes of pairs, rows of tokens."""
    for first, data, offsets in text_slices(texts):
        words = split_words(LOWER[data], offsets)
        rows = len(offsets) - 1
        tokens = np.insert(hash_words(words), words.first[1:], END)
        # The first word of a text follows the end of another.
        before = _before(np.concatenate(([END], tokens[:-1])))
        pairs = mix(before ^ tokens) & ~BEFORE | before & BEFORE
        yield first, rows, tokens, pairs, np.repeat(np.arange(rows), words.count() + 1)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Exact counts of words and pairs in column ``text`` as (n, bucket, size, total, levels, block).

    ``block`` holds ``size`` hashes and their counts, ``total`` their sum and
    ``levels`` how many reach each power of two.  A bucket's rows follow each other.
    """
    bits = bucket_bits(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            for n in (1, 2):
                keys, counts = np.unique(np.concatenate([h[n - 1] for h in held]), return_counts=True)
                rows = block_rows(*to_buckets(bits, keys, counts.astype(np.uint32)))
                yield pa.RecordBatch.from_arrays([pa.array([n] * len(rows), pa.int32()), *rows.columns],
                                                 ["n", "bucket", "block"])
            held.clear()

        for b in batches:
            for _, _, tokens, pairs, _ in _tokens(b.column(0)):
                held.append((tokens, pairs))
                if sum(len(h[0]) for h in held) >= 1 << 21:
                    yield from flush()
        if held:
            yield from flush()

    schema = pa.schema([("n", pa.int32()), ("bucket", pa.int32()), ("size", pa.int64()), ("total", pa.int64()),
                        ("levels", pa.list_(pa.int64())), ("block", pa.binary())])

    def add(key: tuple, blocks: pa.Table) -> pa.Table:
        rows = []
        for n in sorted(pc.unique(blocks.column("n")).to_pylist()):
            same = blocks.filter(pc.equal(blocks.column("n"), n)).column("block")
            keys, counts = unpack_all(same.to_pylist(), ("u8", "u4"))
            keys, where = np.unique(keys, return_inverse=True)
            counts = np.bincount(where, counts).astype(np.uint64)
            levels = np.bincount(np.log2(counts).astype(int), minlength=LEVELS)[::-1].cumsum()[::-1]
            rows.append({"n": n, "bucket": key[0].as_py(), "size": len(keys), "total": int(counts.sum()),
                         "levels": levels.tolist(), "block": to_buckets(0, keys, counts)[1][0]})
        return pa.Table.from_pylist(rows, schema)

    counted = texts.select("text").mapInArrow(count, "n int, bucket int, block binary")
    return materialize(counted.groupBy("bucket").applyInArrow(
        add, "n int, bucket int, size long, total long, levels array<long>, block binary"))


def _spot(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where in a filter to look for a key at a level, as a share of its length, and the bits to expect there."""
    h = mix(keys, 1000 + level)
    bits = np.uint64(0)
    for k in range(5):
        bits = bits | np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
    return (h >> np.uint64(32)).astype(np.int64), bits


@dataclass
class NgramFilter:
    """A Bloom filter in parts, one for each range of keys; ``edges`` are the parts' starts in ``words``."""

    words: np.ndarray
    edges: np.ndarray
    bits: int
    #: Keys with no more levels than this were not entered.
    least: int = 0

    def level(self, keys: np.ndarray) -> np.ndarray:
        """Levels entered for each key: 0 where it is unknown, k + 1 for counts from 2**k."""
        out = np.zeros(len(keys), np.int64)
        live = np.arange(len(keys))
        part = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        start, size = self.edges[part], np.diff(self.edges)[part]
        for level in range(LEVELS):
            at, bits = _spot(keys[live], level)
            live = live[self.words[start[live] + (at * size[live] >> 32)] & bits == bits]
            if not len(live):
                break
            out[live] = level + 1
        out[out <= self.least] = 0
        return out


def build_filter(counts: DataFrame, limit: int = FILTER_BYTES) -> NgramFilter:
    """Build the filter part by part on the workers and put the parts together."""
    sums = counts.groupBy("n").agg(*(F.sum(F.get("levels", F.lit(k))).alias(f"l{k}") for k in range(LEVELS))).collect()
    reach = np.zeros((3, LEVELS + 1))
    for r in sums:
        reach[r["n"], :LEVELS] = r[1:]
    # Entries if the lowest level kept is k: all levels up to each count.
    entries = [reach[:, k:].sum() + k * reach[:, k].sum() for k in range(LEVELS)]
    least = next(k for k in range(LEVELS) if entries[k] * BITS_PER_ENTRY / 8 <= limit or k == LEVELS - 1)
    bits = int(counts.agg(F.max("bucket")).first()[0] or 0).bit_length()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        for bucket, blocks in groupby(rows, itemgetter(0)):
            entered = []
            for _, block in blocks:
                keys, seen = unpack(block, ("u8", "u8"))
                top = np.log2(seen).astype(int)
                keep = top >= least
                keys, top = keys[keep], top[keep]
                entered += [_spot(keys[top >= k], k) for k in range(int(top.max(initial=-1)) + 1)]
            size = max(1, sum(len(at) for at, _ in entered) * BITS_PER_ENTRY // 64)
            words = np.zeros(size, np.uint64)
            for at, mask in entered:
                np.bitwise_or.at(words, at * size >> 32, mask)
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([words.tobytes()])], ["bucket", "part"])

    # The counts of a bucket already lie together, so they need not be sent again.
    rows = counts.select("bucket", "block").mapInArrow(build, "bucket int, part binary")
    parts = {r["bucket"]: np.frombuffer(r["part"], np.uint64) for r in rows.toLocalIterator()}
    words = [parts.get(b, np.zeros(1, np.uint64)) for b in range(1 << bits)]
    return NgramFilter(np.concatenate(words), np.cumsum([0, *map(len, words)]), bits, least)


def _levels_below(counts: DataFrame, n: int, least: int) -> DataFrame:
    """The n-grams that a filter from level ``least`` on leaves out, as (key, level); levels are a filter's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in b.column(0).to_pylist():
                keys, seen = unpack(block, ("u8", "u8"))
                top = np.log2(seen).astype(int)
                keep = top < least
                yield pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), pa.array(top[keep] + 1)],
                                                 ["key", "level"])

    return counts.filter(F.col("n") == n).select("block").mapInArrow(run, "key long, level long")


def count_followers(counts: DataFrame) -> DataFrame:
    """For each word before others: (before, followers, mass), its distinct followers and the sum of their pairs' sizes."""

    bits = bucket_bits(counts)
    types = ("u8", "u4", "f8")

    def merged(before: np.ndarray, followers: np.ndarray, mass: np.ndarray) -> list[np.ndarray]:
        before, where = np.unique(before, return_inverse=True)
        return [before, np.bincount(where, followers).astype(np.uint32), np.bincount(where, mass).astype(np.float64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for b in batches:
            for block in b.column(0).to_pylist():
                keys, seen = unpack(block, ("u8", "u8"))
                held.append(merged(keys << np.uint64(32), np.ones(len(keys)), SIZES[np.log2(seen).astype(int) + 1]))
                if sum(len(h[0]) for h in held) >= 1 << 21:
                    held = [merged(*map(np.concatenate, zip(*held, strict=True)))]
                    if len(held[0][0]) >= 1 << 20:
                        yield block_rows(*to_buckets(bits, *held.pop()))
        if held:
            yield block_rows(*to_buckets(bits, *merged(*map(np.concatenate, zip(*held, strict=True)))))

    def add(blocks: pa.Table) -> pa.Table:
        before, followers, mass = merged(*unpack_all(blocks.column("block").to_pylist(), types))
        return pa.table({"before": (before >> np.uint64(32)).view(np.int64), "followers": followers.astype(np.int64), "mass": mass})

    blocks = counts.filter("n = 2").select("block").mapInArrow(run, "bucket int, block binary")
    return materialize(blocks.groupBy("bucket").applyInArrow(add, "before long, followers long, mass double"))


def _followers_of(words: np.ndarray, followers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Followers and mass of at most ``SHARED_WORDS`` words, brought to the driver."""
    before = _before(words) & BEFORE
    # A number above all keys stands at the end, so that a search always meets one.
    wanted = followers.sparkSession.sparkContext.broadcast(np.append(np.sort(before).view(np.int64), 1 << 32))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = wanted.value
        for b in batches:
            key = b.column(0).to_numpy()
            yield b.filter(pa.array(keys[np.searchsorted(keys, key)] == key))

    found = followers.mapInArrow(some, "before long, followers long, mass double").toArrow()
    key, many, mass = (found.column(i).to_numpy() for i in range(3))
    order = np.argsort(key)
    at = order[np.searchsorted(key, before.view(np.int64), sorter=order)] if len(words) else order[:0]
    return many[at], mass[at]


def _add_rare(scored: DataFrame, rare: DataFrame) -> DataFrame:
    """Add to each text what words bring that workers do not hold, and the pairs with them.

    ``rest`` holds such words, each of which is looked up once.  Pairs name theirs by
    their places in it, or -1 for a word that workers hold.  Pairs whose own level is
    still unknown stay, as ``open``.
    """
    found = scored.select("row", F.posexplode("rest").alias("at", "word")).join(rare, "word").groupBy("row").agg(
        F.collect_list(F.struct("at", "seen", "followers", "mass")).alias("found"))
    joined = scored.withColumn("rest", F.size("rest").cast("long")).join(found, "row", "left")
    kept = [c for c in scored.columns if c not in ("rest", *LOOSE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            c = dict(zip(b.schema.names, b.columns, strict=True))
            n = b.num_rows
            rows_of = lambda lists, n=n: np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            start = np.cumsum(np.append(0, c["rest"].to_numpy()))
            owner, words = rows_of(c["found"]), c["found"].flatten()
            at, *values = (v.to_numpy() for v in words.flatten())
            at = start[owner] + at
            # The last place is for words that workers hold, which pairs have taken into account.
            seen, followers, mass = np.zeros((3, start[-1] + 1))
            for place, v in zip((seen, followers, mass), values, strict=True):
                place[at] = v
            followers[-1] = 1
            row = rows_of(c["pair"])
            pair, level, before, word, rise = (c[k].flatten().to_numpy() for k in LOOSE)
            first, second = (np.where(k < 0, -1, start[row] + k) for k in (before, word))
            known = (followers[first] > 0) & ((word < 0) | (seen[second] > 0))
            row, pair, level, first, second, rise = (v[known] for v in (row, pair, level, first, second, rise))
            rise = rise / followers[first] / (seen[second] + 1)
            c["n_known"] = pa.array(c["n_known"].to_numpy() + np.bincount(owner, minlength=n))
            c["known"] = pa.array(c["known"].to_numpy() + np.bincount(owner, np.log10(seen[at] + 1), n))
            c["gain"] = pa.array(c["gain"].to_numpy() + np.bincount(row, np.log10(1 + SIZES[level] * rise), n)
                                 + np.bincount(owner, np.log10(followers[at] / (followers[at] + mass[at])), n))
            unsure = level == 0
            c["open"] = _lists(row[unsure], n, _structs(pair[unsure], rise[unsure]))
            yield pa.RecordBatch.from_arrays([c[k] for k in (*kept, "open")], [*kept, "open"])

    return joined.mapInArrow(run, ", ".join(f"{k} {joined.schema[k].dataType.simpleString()}" for k in kept) + f", open {PAIRS}")


def _add_open(scored: DataFrame, pairs: DataFrame, counts: DataFrame, lowest: int) -> DataFrame:
    """Add to each text what its ``pairs`` bring whose level the filter leaves out."""
    size = F.when(F.col("level") == 1, F.lit(1.0)).otherwise(1.4 * F.pow(F.lit(2.0), F.col("level") - 1))
    more = pairs.join(_levels_below(counts, 2, lowest).withColumnRenamed("key", "pair"), "pair").groupBy("row").agg(
        F.sum(F.log10(1 + size * F.col("rise"))).alias("more"))
    return scored.join(more, "row", "left").withColumn("gain", F.col("gain") + F.coalesce("more", F.lit(0.0)))


def shared_words(counts: DataFrame, most: int = SHARED_WORDS) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes in order and counts of the most frequent words, at most ``most``, and the least count among them."""
    words = counts.filter("n = 1")
    reach = words.agg(*(F.sum(F.get("levels", F.lit(k))) for k in range(LEVELS))).first()
    least = 1 << next(k for k in range(LEVELS) if (reach[k] or 0) <= most)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in b.column(0).to_pylist():
                keys, seen = unpack(block, ("u8", "u8"))
                yield pa.RecordBatch.from_arrays([pa.array([c[seen >= least].tobytes()]) for c in (keys, seen)],
                                                 ["keys", "seen"])

    rows = words.select("block").mapInArrow(frequent, "keys binary, seen binary").collect()
    keys, seen = (np.frombuffer(b"".join(r[i] for r in rows), np.uint64) for i in (0, 1))
    order = np.argsort(keys)
    return keys[order], seen[order].astype(np.int64), least


def score_texts(docs: DataFrame, held_out: Column, filter_bytes: int = FILTER_BYTES,
                shared: int = SHARED_WORDS) -> DataFrame:
    """Score every text with a model of those for which ``held_out`` is not true; one row per input row.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score).  A token is a lower-cased word or the end of a text.  ``base_score``
    is the log10 probability under exact word counts with one added to each,
    ``score`` that under those and the sizes of the counts of pairs.  A null or empty
    text is its end alone; a null ``doc_id`` stays null; repeated rows count and
    are scored each; other columns are ignored; an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = count_ngrams(texts.filter(~F.col("held_out")))
    total, distinct = counts.filter("n = 1").agg(F.sum("total"), F.sum("size")).first()
    total, distinct = total or 0, distinct or 0
    ngrams = build_filter(counts, filter_bytes)
    lowest = ngrams.least
    ngrams = spark.sparkContext.broadcast(ngrams)
    known_words, known_counts, least = shared_words(counts, shared)
    followers = count_followers(counts)
    table = spark.sparkContext.broadcast((known_words, known_counts, *_followers_of(known_words, followers)))
    whole = total + distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ngrams.value
        keys, seen, many, mass = table.value
        alone = np.log10(many / (many + mass))
        for b in batches:
            for first, rows, tokens, pairs, row in _tokens(b.column(1)):
                part = b.slice(first, rows)
                distinct_tokens, where = np.unique(np.append(tokens, END), return_inverse=True)
                held = np.zeros(len(where), bool)
                exact, after, own = np.zeros((3, len(where)))
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, distinct_tokens), len(keys) - 1)
                    held = (keys[at] == distinct_tokens)[where]
                    exact, after, own = (np.where(held, c[at][where], 0) for c in (seen, many, alone))
                # The end at the end stands before the first word.
                shift = lambda c: np.concatenate((c[-1:], c[:-2]))
                word = found.level(distinct_tokens)[where]
                levels = found.level(pairs)
                if lowest == 0:
                    levels = np.minimum(np.minimum(levels, word[:-1]), shift(word))
                has_word, has_before = held[:-1], shift(held)
                held, exact, own, after = has_word & has_before, exact[:-1], own[:-1], shift(after)
                rise = whole / np.where(has_before, after, 1) / np.where(has_word, exact + 1, 1)
                gain = np.where(held, np.log10(1 + SIZES[levels] * rise), 0)
                # With no word left out of the table, those that it lacks are new; so are those that a whole filter lacks.
                other = ~has_word & (least > 1) & ((word[:-1] > 0) | (lowest > 0))
                missing = held & (levels == 0) & (lowest > 0)
                loose = ~held & ((levels > 0) | (lowest > 0)) & (least > 1)
                # Places among a text's other words; its end at the end also stands before its first word.
                place = np.cumsum(other) - 1
                place = np.where(other, place - np.searchsorted(row[other], row), -1)
                ends = np.flatnonzero(np.diff(row, append=rows))
                place_before = np.append(-1, place[:-1])
                place_before[np.append(0, ends[:-1] + 1)] = place[ends]
                about = {"pair": np.where(levels > 0, 0, pairs.view(np.int64)), "level": levels.astype(np.int8),
                         "before": place_before.astype(np.int32), "word": place.astype(np.int32), "rise": rise}
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(np.bincount(row, minlength=rows)),
                     pa.array(np.bincount(row, has_word, rows).astype(np.int64)),
                     pa.array(np.bincount(row, np.log10(exact + 1), rows)), pa.array(np.bincount(row, gain + own, rows)),
                     _lists(row[other], rows, pa.array(tokens[other].view(np.int64))),
                     _lists(row[missing], rows, _structs(pairs[missing], rise[missing])),
                     *(_lists(row[loose], rows, pa.array(about[k][loose])) for k in LOOSE)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "known", "gain", "rest", "pairs", *LOOSE])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in b.column(0).to_pylist():
                keys, seen = unpack(block, ("u8", "u8"))
                keys, seen = keys[seen < least], seen[seen < least]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (keys, _before(keys) & BEFORE, seen)],
                                                 ["word", "before", "seen"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(texts.mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, known double, gain double, "
               f"rest array<long>, pairs {PAIRS}, " + ", ".join(f"{k} array<{kind}>" for k, kind in LOOSE.items())
    ).withColumn("row", F.monotonically_increasing_id()))
    pairs = scored.select("row", F.inline("pairs"))
    if least > 1:
        rare_words = counts.filter("n = 1").select("block").mapInArrow(rare, "word long, before long, seen long")
        # A text's words and end are also what stands before its words and end, so they bring both their parts.
        scored = _add_rare(scored.drop("pairs"), rare_words.join(followers, "before").drop("before"))
        if lowest:
            scored = materialize(scored)
            pairs = pairs.unionByName(scored.select("row", F.inline("open")))
    if lowest:
        scored = _add_open(scored.select("row", "doc_id", "held_out", "n_tokens", "n_known", "known", "gain"), pairs, counts, lowest)
    base = F.col("known") - F.col("n_tokens") * float(np.log10(whole))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         base.alias("base_score"), (base + F.col("gain")).alias("score"))
