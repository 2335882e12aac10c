"""Ranked lexical search: the best documents for each of many items.

Documents are first reduced to how often they hold the items' terms, which is
all that scoring needs.  Then each task notes for every item which of its terms
a document holds, as bits, and groups the documents by that mask.  No document
of a group can score more than its terms do at their best, so groups are
evaluated from the most promising one down, until none left can enter the item's
best documents.  Only those leave the task.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.sketches import summarise
from skyledger.llm.words import hash_words, split_words, text_slices
from skyledger.sources.sinks import checkpoint_dir

#: Items that are searched for together; more are searched in further passes.
ITEMS = 10_000

#: What each byte counts as: letters and digits of ASCII, in lower case, and all characters beyond it make terms, the
#: rest is space between them.
TERM_BYTES = np.full(256, ord(" "), np.uint8)
TERM_BYTES[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
TERM_BYTES[ord("A"):ord("Z") + 1] = TERM_BYTES[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
TERM_BYTES[128:] = np.arange(128, 256)

LAST = np.iinfo(np.int64).max


def text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: (first text, number of terms of each, text of each term, hash of each term)."""
    for i, data, offsets in text_slices(texts):
        words = split_words(TERM_BYTES[data], offsets)
        yield i, words.count(), words.row, hash_words(words)


@dataclass
class Items:
    """Items to search for: their ids, all their terms as sorted hashes, and each one's terms with their repeats."""

    ids: list
    terms: np.ndarray
    held: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        found = [np.empty(0, np.uint64)] * len(ids)
        for first, _, row, hashes in text_terms(pa.array(texts, pa.string())):
            for i in np.unique(row):
                found[first + i] = hashes[row == i]
        terms = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]))
        return cls(ids, terms, [np.unique(np.searchsorted(terms, f), return_counts=True) for f in found])


def find_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, term, times) of every row: its number of terms, and which of the given ones it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, n, row, hashes in text_terms(b.column(1)):
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                hit = terms[at] == hashes
                pairs, times = np.unique(row[hit] * len(terms) + at[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(n) + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % len(terms), times)]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(first, len(n)), pa.array(n.astype(np.int64)), *lists],
                                                 ["doc_id", "n", "term", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n long, term array<int>, times array<int>")


def term_statistics(found: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """How many documents hold each term, how many hold any at all, and the number of all their terms."""

    def add(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        n = batch.column(0).to_numpy()
        sums[:terms] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=terms)
        sums[terms:] += (n > 0).sum(), n.sum()

    sums = summarise(found.select("n", "term"), add, terms + 2, "i8", np.add)
    return sums[:terms], int(sums[terms]), int(sums[terms + 1])


class Best:
    """The highest-scoring documents of one item so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """A document with a lower score cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate((self.scores, scores)), np.concatenate((self.docs, docs))
        first = np.lexsort((docs, -scores))[:self.k]
        first = first[scores[first] > 0]
        self.scores, self.docs = scores[first], docs[first]


class Postings:
    """A batch of documents by term, each with the score that the term gives it."""

    def __init__(self, terms: np.ndarray, scores: np.ndarray, rows: np.ndarray, n_terms: int, ids: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.rows, self.scores, self.ids = rows[order], scores[order], ids
        self.ends = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term], self.ends[term + 1])
        return self.rows[part], self.scores[part]

    def masks(self, terms: np.ndarray) -> np.ndarray:
        """For every document the terms that it holds, as bits of one or more words."""
        bits = np.zeros((-(-len(terms) // 64), len(self.ids)), np.uint64)
        for i, t in enumerate(terms):
            bits[i // 64, self.of(t)[0]] |= np.uint64(1 << i % 64)
        return bits

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: Best, step: int = 64) -> None:
        """Add to ``best`` what this batch has for an item."""
        held = self.ends[terms + 1] > self.ends[terms]
        terms, repeats = terms[held], repeats[held]
        if not len(terms):
            return
        masks = self.masks(terms)
        order = np.lexsort(masks)
        new = np.append(True, (masks[:, order[1:]] != masks[:, order[:-1]]).any(0))
        starts = np.flatnonzero(new)
        distinct = masks[:, order[starts]]
        most = np.zeros(len(starts), np.int64)
        for i, (t, r) in enumerate(zip(terms, repeats, strict=True)):
            most += (distinct[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64) * (r * self.of(t)[1].max())
        ends = np.append(starts[1:], len(order))
        ranked = np.argsort(-most, kind="stable")
        done = 0
        while done < len(ranked) and most[ranked[done]] >= best.least():
            # As many groups as together hold enough documents to be worth a look.
            sizes = np.cumsum((ends - starts)[ranked[done:done + step]])
            now = ranked[done:done + 1 + int(np.searchsorted(sizes, step))]
            rows = np.sort(np.concatenate([order[starts[g]:ends[g]] for g in now]))
            scores = np.zeros(len(rows), np.int64)
            for t, r in zip(terms, repeats, strict=True):
                docs, given = self.of(t)
                at = np.minimum(np.searchsorted(docs, rows), len(docs) - 1)
                scores += np.where(docs[at] == rows, given[at] * r, 0)
            best.add(scores, self.ids[rows])
            done += len(now)


def search_items(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: (item_id, rank, doc_id, score).

    ``docs`` has (doc_id, text) with whole numbers as ids, ``items`` (item_id,
    text).  A document's score for a term grows with how often it holds it, less
    so for long documents, and with how rare the term is; terms that an item
    repeats count as often.  Only documents that score above 0 are returned,
    equal scores by ascending id, so an item may have fewer than ``k``.

    A null or empty text has no terms; a null ``doc_id`` ranks after equal
    scores; repeated documents and items count each; empty tables give no rows.
    Terms are compared by 64-bit hashes.  Items are read ``ITEMS`` at a time,
    each time against all documents.
    """
    spark = docs.sparkSession
    fields = {"item_id": items.schema["item_id"].dataType.simpleString(), "doc_id": docs.schema["doc_id"].dataType.simpleString()}
    result = spark.createDataFrame([], f"item_id {fields['item_id']}, rank int, doc_id {fields['doc_id']}, score long")
    rows = items.select("item_id", "text").toLocalIterator()
    while block := list(islice(rows, ITEMS)):
        asked = Items.of([r["item_id"] for r in block], [r["text"] for r in block])
        if len(asked.terms):
            result = result.unionByName(_search(docs, asked, k, fields))
    return result


def _search(docs: DataFrame, items: Items, k: int, fields: dict[str, str]) -> DataFrame:
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/terms-{uuid.uuid4().hex}"
    find_terms(docs, items.terms).write.parquet(folder)
    found = spark.read.parquet(folder)
    holders, n_docs, n_terms = term_statistics(found, len(items.terms))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items.held]
        for b in batches:
            term, times = (b.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            row = np.repeat(np.arange(len(b)), b.column(2).value_lengths().to_numpy())
            length = 25 + 75 * b.column(1).to_numpy() * n_docs // max(1, n_terms)
            scores = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
            ids = b.column(0).cast(pa.int64()).fill_null(LAST).to_numpy()
            postings = Postings(term, scores, row, len(items.terms), ids)
            for own, (terms, repeats) in zip(best, items.held, strict=True):
                postings.search(terms, repeats, own)
        item = np.repeat(np.arange(len(best)), [len(b.docs) for b in best])
        docs_found = np.concatenate([b.docs for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(docs_found, mask=docs_found == LAST), pa.array(np.concatenate([b.scores for b in best]))],
            ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.mapInArrow(run, "item long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item long, item_id {fields['item_id']}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc_id").cast(fields["doc_id"]), "score")
