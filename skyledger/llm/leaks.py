"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into placeholders, case
and punctuation go.  Windows of templates are joined by hash.  The names and units
in the placeholders must then map one to one between question and document, as
they do when a question was copied or given new parameters, but not when two
texts only have the same frame.  Numbers may differ freely, as two that were
equal by chance need not stay so.  Questions with too few windows for that, as they are short
or mostly numbers and names, are found by one hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.sketches import key_map, on_map
from skyledger.llm.words import LOWER, WORD_BYTES, Words, hash_words, mix, shingles, split_words, text_slices

WINDOW = 8
#: Words of a question that a document must have in a row, give or take none; shorter overlaps are common phrases.
LEAST_WORDS = 10
#: Words in a window that must not be placeholders.
LEAST_PLAIN = 3
UNITS = ("mm cm m km g kg t ml l s min h hour hours minute minutes second seconds day days week weeks month months "
         "year years inch inches foot feet yard yards mile miles pound pounds ounce ounces dollar dollars cent cents "
         "euro euros percent degree degrees").split()

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return hash_words(split_words(data, np.array([0, len(data)])))


_UNIT_HASHES = np.sort(_word_hashes(UNITS))


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and the accented letters of western European languages."""
    out = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accented] += 32
    return out


def templates(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, ...]]:
    """For each slice: first row, rows of windows, their hashes, first words, and per word its slot and value.

    Windows with too few plain words are left out.
    """
    for first, data, offsets in text_slices(texts):
        kept = _LETTER[data] | (WORD_BYTES[data] == 0)
        where = np.flatnonzero(kept)
        words = split_words(data[where], np.concatenate(([0], np.cumsum(kept)))[offsets])
        start, following = words.start, np.minimum(words.start + 1, np.maximum(words.end - 1, 0))
        solid = np.where(WORD_BYTES[data] > 0, np.arange(len(data)), -1)
        last_solid = np.concatenate(([-1], np.maximum.accumulate(solid))) if len(data) else np.array([-1])
        before = last_solid[where[start]] if len(start) else start
        opens = (before < offsets[words.row]) | _STOP[data[np.maximum(before, 0)]] if len(start) else start > 0
        initial = words.data[start]
        lower = Words(_lower(words.data), words.start, words.end, words.row, words.first)
        value = hash_words(lower)
        number = (initial >= 48) & (initial <= 57)
        name = _UPPER[initial] & ~_UPPER[words.data[following]] & ~opens
        after_number = np.concatenate(([False], number[:-1])) if len(number) else number
        unit = after_number & np.isin(value, _UNIT_HASHES)
        slot = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, np.uint64(0))))
        row, window, at = shingles(words, np.where(slot > 0, slot, value), WINDOW)
        plain = np.concatenate(([0], np.cumsum(slot == 0)))
        enough = plain[np.minimum(at + WINDOW, len(slot))] - plain[at] >= LEAST_PLAIN
        yield first, row[enough], window[enough], at[enough], slot, value, words.first


def _windows(texts: DataFrame, id_type: str, wanted: np.ndarray | None) -> DataFrame:
    """Windows as (id, row, window, at, n_words, slots), only those on the map of wanted ones if there is one."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, row, window, at, slot, value, firsts in templates(b.column(1)):
                if shared is not None:
                    hit = on_map(shared.value, window)
                    row, window, at = row[hit], window[hit], at[hit]
                # The lowest bit tells numbers from names and units.
                value = value & ~np.uint64(1) | (slot == NUMBER)
                slots = [value[a:a + WINDOW][slot[a:a + WINDOW] > 0].view(np.int64) for a in at]
                rows = pa.array(first + row)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(rows), b.column(2).take(rows), pa.array(window.view(np.int64)),
                     pa.array(at - firsts[row]), pa.array(np.diff(firsts)[row]), pa.array(slots, pa.list_(pa.int64()))],
                    ["id", "row", "window", "at", "n_words", "slots"])

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(run, f"id {id_type}, row long, window long, at long, n_words long, slots array<long>")


def _sequences(value: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all runs of ``length`` words within a text."""
    # Sums of words times falling powers: the difference of two, times a power, depends on the words between alone.
    base = 0x9E3779B97F4A7C15
    up, down = (np.cumprod(np.full(len(value), b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(value, 31) * down)))
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(np.arange(len(value)) + length <= firsts[1:][row])
    return row[at], mix((sums[at + length] - sums[at]) * up[at], length)


def _find_short(docs: DataFrame, items: DataFrame, types: list[str]) -> DataFrame | None:
    """Whole copies of the questions with too few windows, as ``find_leaks`` returns them; None without such questions."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, row, _, _, _, value, firsts in templates(b.column(1)):
                size = np.diff(firsts)
                few = np.flatnonzero((np.bincount(row, minlength=len(size)) + WINDOW - 1 < LEAST_WORDS) & (size > 0))
                whole = [_sequences(value[firsts[i]:firsts[i + 1]], np.array([0, size[i]]), size[i])[1][0] for i in few]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(first + few)), pa.array(size[few]),
                     pa.array(np.array(whole, np.uint64).view(np.int64))], ["item_id", "item_words", "whole"])

    asked = items.mapInArrow(ask, f"item_id {types[1]}, item_words long, whole long")
    lengths = [r[0] for r in asked.select("item_words").distinct().collect()]
    if not lengths:
        return None
    wanted = docs.sparkSession.sparkContext.broadcast(key_map(asked.select("whole")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, _, _, _, _, value, firsts in templates(b.column(1)):
                for length in lengths:
                    row, whole = _sequences(value, firsts, length)
                    hit = on_map(wanted.value, whole)
                    row, whole = np.unique(np.stack((row[hit].astype(np.uint64), whole[hit])), axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [b.column(0).take(pa.array(first + row.astype(np.int64))), pa.array(whole.view(np.int64))],
                        ["doc_id", "whole"])

    return docs.mapInArrow(find, f"doc_id {types[0]}, whole long").join(asked, "whole").select(
        "doc_id", "item_id", F.col("item_words").alias("words"), "item_words", F.lit(False).alias("changed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question: (doc_id, item_id, words, item_words, changed).

    One row for each row of ``docs`` and question found in it: ``words`` is the
    longest part of the question that the document has in one piece, of
    ``item_words``, and ``changed`` whether its numbers, names or units differ.
    Of equal questions the smallest ``item_id`` stands for all.  Questions of
    fewer than ``LEAST_WORDS`` words, or mostly of numbers and names, are found
    only whole and unchanged.  Null and empty texts hold and match nothing; a
    null ``doc_id`` stays null; repeated rows are reported each; other columns
    are ignored; with either table empty the result is.
    """
    types = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("id")).select("id", "text")
    asked = _windows(items, types[1], None)

    wanted = key_map(asked.select("window"))
    asked = asked.select("window", F.col("id").alias("item_id"), F.col("at").alias("item_at"),
                         F.col("n_words").alias("item_words"), F.col("slots").alias("item_slots"))
    found = _windows(docs.select("doc_id", "text"), types[0], wanted).join(asked, "window")
    # Windows of one copy lie equally far apart in both texts.
    copy = found.groupBy("row", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.first("id").alias("doc_id"), F.first("item_words").alias("item_words"),
        F.countDistinct("item_at").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs"))
    named = F.filter("pairs", lambda p: p["item_slots"].bitwiseAND(1) == 0)
    one_to_one = (F.size(named) == F.size(F.array_distinct(named["item_slots"]))) & (
        F.size(named) == F.size(F.array_distinct(named["slots"])))
    words = F.col("windows") + WINDOW - 1
    leaks = copy.filter(one_to_one & (words >= LEAST_WORDS)).groupBy("row", "item_id").agg(
        F.first("doc_id").alias("doc_id"), F.max(words).alias("words"), F.first("item_words").alias("item_words"),
        F.min(F.exists("pairs", lambda p: p["item_slots"] != p["slots"])).alias("changed")
    ).select("doc_id", "item_id", "words", "item_words", "changed")
    short = _find_short(docs.select("doc_id", "text"), items, types)
    return leaks if short is None else leaks.unionByName(short)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question, with all their columns."""
    key = F.md5(F.coalesce("doc.text", F.lit("")))
    leaks = find_leaks(docs.select(F.md5("text").alias("doc_id"), "text"), benchmark).select(
        F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("doc")).withColumn("key", key)
    return rows.join(leaks, "key", "left_anti").select("doc.*")
