"""Quality rules: fixed limits on length and repetition, then boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents and travel to
the tasks as small arrays; every document is scored.  Constraints keep the
score from rising with the share of symbols, capitals, repeated lines or
repeated words, so more junk never makes a text look better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.boosting import Trees, fit_trees
from skyledger.llm.words import hash_ranges, hash_words, mix, shingles, split_words, text_slices

#: Labelled documents that the trees are fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
WINDOW = 5
#: Rows that a task hands back at a time, so that it holds few copies of long texts.
PART_ROWS = 1_000

FEATURES = {  # name: direction that the score may take as the feature grows, 0 for any
    "log_words": 0, "word_length": 0, "symbols": -1, "capitals": -1, "digits": 0, "bars": -1, "marks": -1,
    "repeated_lines": -1, "repeated_words": -1, "short_words": 0, "words_per_line": 0, "distinct_words": 0,
}


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


SYMBOL, BAR, MARK = _table("#*$%&|<>"), _table("|"), _table("!?")
CAPITAL, DIGIT = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it has occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = before[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of every text: words, characters in words, symbols, repeated lines and words, and the features."""
    parts = []
    for _, data, offsets in text_slices(texts):
        n = len(offsets) - 1
        words = split_words(data, offsets)
        hashes = hash_words(words)

        def count(where: np.ndarray, offsets=offsets) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(where)))[offsets])

        by_row = lambda row, where, n=n: np.bincount(row[where], minlength=n)
        n_words = words.count()
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        word_chars = np.bincount(words.row, chars[words.end] - chars[words.start], n).astype(np.int64)

        breaks = np.flatnonzero(data == 10)
        start = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
        # A line break that ends a text starts an empty line there, which has no words and doesn't count.
        end = np.sort(np.concatenate((offsets[1:], breaks)))
        filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        start, end = start[filled], end[filled]
        line_row = np.searchsorted(offsets, start, "right") - 1
        _, seen = _repeats(mix(hash_ranges(data, start, end - start) ^ mix(line_row.astype(np.uint64), 1)))

        row, window, at = shingles(words, hashes, WINDOW)
        full = n_words[row] >= WINDOW
        row, window, at = row[full], window[full], at[full]
        again, _ = _repeats(mix(window ^ mix(row.astype(np.uint64), 2)))
        covered = np.zeros(len(hashes) + WINDOW, np.int64)
        np.add.at(covered, at[again], 1)
        np.add.at(covered, at[again] + WINDOW, -1)
        in_repeat = np.cumsum(covered)[:len(hashes)] > 0
        _, known = _repeats(mix(hashes ^ mix(words.row.astype(np.uint64), 3)))

        out = {"n_words": n_words, "word_chars": word_chars, "n_symbols": count(SYMBOL[data]),
               "n_dup_lines": by_row(line_row, seen), "n_repeat_words": by_row(words.row, in_repeat)}
        length, total = np.maximum(word_chars, 1), np.maximum(n_words, 1)
        lines = np.maximum(np.bincount(line_row, minlength=n), 1)
        out |= {
            "log_words": np.log1p(n_words), "word_length": word_chars / total, "symbols": out["n_symbols"] / length,
            "capitals": count(CAPITAL[data]) / length, "digits": count(DIGIT[data]) / length,
            "bars": count(BAR[data]) / total, "marks": count(MARK[data]) / total,
            "repeated_lines": out["n_dup_lines"] / lines, "repeated_words": out["n_repeat_words"] / total,
            "short_words": by_row(words.row, words.end - words.start < 4) / total, "words_per_line": n_words / lines,
            "distinct_words": 1 - by_row(words.row, known) / total,
        }
        parts.append(out)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FEATURES]
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.empty(0) for k in names}


def verdicts(stats: dict[str, np.ndarray], trees: Trees | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each text fails the fixed limits, whether it is kept, and its score as log odds."""
    failed = (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])
    score = trees.score(np.stack([stats[k] for k in FEATURES], 1)) if trees else np.zeros(len(failed))
    return failed, ~failed & (score >= 0), score


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Fit the trees on at most ``rows`` labelled documents; None where there are no labels of both classes."""
    chosen = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stats = statistics(b.column("text"))
            yield pa.RecordBatch.from_arrays([b.column("quality").cast(pa.float64()),
                                              *(pa.array(stats[k], pa.float64()) for k in FEATURES)],
                                             ["quality", *FEATURES])

    schema = ", ".join(f"{k} double" for k in ("quality", *FEATURES))
    # The sample is bounded by ``rows``, so it can go to every task and its statistics to the driver.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = sample.mapInArrow(run, schema).toPandas().sort_values(["quality", *FEATURES]).to_numpy()
    y = found[:, 0] > 0.5
    return fit_trees(found[:, 1:], y.astype(float), np.array([*FEATURES.values()])) if 0 < y.sum() < len(y) else None


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, score).  A null or empty text has no words and fails; a
    null ``doc_id`` stays null; repeated rows are judged each; other columns are
    ignored.  Without labels of both classes only the fixed limits decide.  An
    empty table gives an empty result.
    """
    trees = fit_quality(docs, labels)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stats = statistics(b.column(1))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(stats[k], pa.int64()) for k in counts), *map(pa.array, verdicts(stats, trees))],
                ["doc_id", *counts, "base_failed", "kept", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, {', '.join(f'{k} long' for k in counts)}, "
             "base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    trees = fit_quality(docs, labels)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), PART_ROWS):
                part = b.slice(i, PART_ROWS)
                yield part.filter(pa.array(verdicts(statistics(part.column(at)), trees)[1]))

    return docs.mapInArrow(run, docs.schema)
