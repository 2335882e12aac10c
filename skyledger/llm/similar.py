"""Linking texts whose sets of word shingles are similar, by prefixes that must share several entries.

Texts with equal sets are one node.  A node's shingles are put in order from
rare to frequent.  Two sets similar enough must share at least m of the first
``n - need + m`` entries, for any m.  Each node chooses the m that its own
entries make cheapest: where they are frequent, a longer prefix that must share
more entries leaves fewer candidates.  Candidates are then compared exactly.

Large groups of near copies would give candidates growing with the square of
their size.  So every node is first compared with a few others that it shares
entries with, some of them central to their group, which connects most of it.  Of the remaining
candidates, all are compared that are not connected yet.

Before any text is sent for a comparison, small sketches of both sets rule out
most candidates that are not similar enough, and never one that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.blocks import block_rows, bucket_bits, short_batches, to_buckets, unpack_all
from skyledger.llm.sketches import key_map, on_map, summarise
from skyledger.llm.words import LOWER, hash_words, mix, shingles, split_words, text_slices
from skyledger.operators.graph import min_label_components
from skyledger.sources.sinks import materialize

SHINGLE = 5
#: Two sets link when SHARE[1] * their common part is at least SHARE[0] * their union.
SHARE = (4, 5)
#: Slots of the table of shingle frequencies; chance hits raise an entry by its mean, which grows with the texts alike.
TABLE_BITS = 20
MOST_MATCHES = 8
#: Comparing two texts costs as much as reading this many entries of a prefix.
COMPARE_COST = 8.0
#: Entries this frequent are known to occur in many texts, and need not be brought together to find that out.
FREQUENT = 1_000
#: Candidates that every node is compared with before groups are formed; all others that matter follow.
FIRST_PARTNERS = 12
#: As many more, chosen for having few edits of their own.
FIRST_CENTRES = 4
#: Candidates between two groups that are compared before the others.
FIRST_PAIRS = 64
#: Prefix entries that a task gathers before it sends them.
SENT_ENTRIES = 500_000
ENTRY = ("u8", "u8", "u4", "u4", "u1", "u1")


def _shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_slices(texts):
        words = split_words(LOWER[data], offsets)
        row, hashes, _ = shingles(words, hash_words(words), SHINGLE)
        yield first, len(offsets) - 1, row, hashes


def shingle_sets(texts: pa.Array, table: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice: first row, distinct shingles of its texts from rare to frequent, and where each text's start."""
    for first, rows, row, hashes in _shingles(texts):
        level = np.uint64(0)
        if table is not None:
            level = np.log2(table[hashes >> np.uint64(64 - TABLE_BITS)] + 1.0).astype(np.uint64) << np.uint64(42)
        order = np.argsort(row.astype(np.uint64) << np.uint64(48) | level | hashes >> np.uint64(22))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        yield first, hashes[new], np.searchsorted(row[new], np.arange(rows + 1))


def _nodes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set, whatever the order; 0 for an empty one."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes, 11), dtype=np.uint64)))[starts]
    return np.where(np.diff(starts) > 0, mix(sums[1:] - sums[:-1], 12) | np.uint64(1), np.uint64(0))


def _sketches(hashes: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its hashes falls on each bit; there are two to four bits for a hash."""
    n = np.diff(starts)
    bits = 1 << np.ceil(np.log2(np.maximum(2 * n, 64))).astype("i8")
    ends = np.cumsum(bits)
    row = np.repeat(np.arange(len(n)), n)
    at = (ends - bits)[row] + (hashes & (bits[row] - 1).astype("u8")).astype("i8")
    data = np.packbits(np.bincount(at, minlength=bits.sum()) & 1 > 0, bitorder="little").tobytes()
    return [data[i:j] for i, j in zip(((ends - bits) // 8).tolist(), (ends // 8).tolist(), strict=True)]


def least_difference(a: bytes, b: bytes) -> int:
    """How many hashes are in only one of two sets, at least: each bit in which their sketches differ has one."""
    x, y, width = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * max(len(a), len(b))
    if len(a) < len(b):
        x, y = y, x
    while width > 8 * min(len(a), len(b)):
        width //= 2
        x = x >> width ^ x & (1 << width) - 1
    return (x ^ y).bit_count()


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, key, node, n, sketch) of every text: a hash of the text, and a hash, the size and a sketch of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(_nodes(h, s), np.diff(s), _sketches(h, s)) for _, h, s in shingle_sets(b.column(2))]
            node, n = (np.concatenate([f[i] for f in found]) if found else np.empty(0) for i in range(2))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(node.astype("u8").view("i8")), pa.array(n.astype("i8")),
                 pa.array([s for f in found for s in f[2]], pa.binary())], ["doc_id", "key", "node", "n", "sketch"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("key"), "text").mapInArrow(
        run, f"doc_id {id_type}, key long, node long, n long, sketch binary")


def shared_entries(docs: DataFrame) -> DataFrame:
    """Prefix entries that several nodes have: (token, node, n, at, matches), ``at`` counting from 1."""
    texts = docs.select("text")
    bits = bucket_bits(texts)

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, _, _, hashes in _shingles(batch.column(0)):
            table += np.bincount(hashes >> np.uint64(64 - TABLE_BITS), minlength=len(table)).astype(table.dtype)

    counted = summarise(texts, add, 1 << TABLE_BITS, "u4", np.add)
    chance = counted.mean()
    frequencies = docs.sparkSession.sparkContext.broadcast(counted)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies.value
        held: list[tuple[np.ndarray, ...]] = []
        for b in batches:
            for _, hashes, starts in shingle_sets(b.column(0), table):
                n, node = np.diff(starts), _nodes(hashes, starts)
                need = -(-SHARE[0] * n // SHARE[1])
                others = np.maximum(table[hashes >> np.uint64(64 - TABLE_BITS)] - chance - 1, 0)
                reading = np.concatenate(([0.0], np.cumsum(others)))
                cost = np.stack([np.where(m <= np.maximum(need, 1), (
                    reading[np.minimum(starts[:-1] + n - need + m, starts[1:])] - reading[starts[:-1]]
                ) * (1 + COMPARE_COST / m), np.inf) for m in range(1, MOST_MATCHES + 1)])
                matches = cost.argmin(0) + 1
                length = np.minimum(n - need + matches, n)
                row = np.repeat(np.arange(len(n)), length)
                at = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
                token = hashes[starts[:-1][row] + at]
                frequent = table[token >> np.uint64(64 - TABLE_BITS)] > FREQUENT + 2 * chance
                held.append(tuple(c.astype(t) for c, t in zip(
                    (token, node[row], n[row], at + 1, matches[row], frequent), ENTRY, strict=True)))
                if sum(len(token) for token, *_ in held) >= SENT_ENTRIES:
                    yield send(held)
                    held = []
        if held:
            yield send(held)

    def send(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        token, node, *_, frequent = columns
        # Frequent entries are dealt out by node, others by entry; a text's copies are sent once.
        bucket = np.where(frequent > 0, mix(token ^ node, 13), token)
        order = np.lexsort((node, bucket))
        bucket, node = bucket[order], node[order]
        once = np.ones(len(order), bool)
        once[1:] = (bucket[1:] != bucket[:-1]) | (node[1:] != node[:-1])
        order = order[once]
        return block_rows(*to_buckets(bits, bucket[once], *(c[order] for c in columns), keep=False))

    def shared(key: tuple, blocks: pa.Table) -> pa.Table:
        token, node, n, at, matches, frequent = unpack_all(blocks.column("block").to_pylist(), ENTRY)
        order = np.lexsort((node, token))
        token, node, frequent = token[order], node[order], frequent[order] > 0
        same = token[1:] == token[:-1]
        new = np.ones(len(order), bool)
        new[1:] = ~same | (node[1:] != node[:-1])
        group = np.cumsum(np.concatenate(([True], ~same))) - 1 if len(order) else order
        live = new & (frequent | (np.bincount(group, new)[group] > 1 if len(order) else frequent))
        pick = order[live]
        return pa.table({"token": token[live].view("i8"), "node": node[live].view("i8"), "n": n[pick].astype("i4"),
                         "at": at[pick].astype("i4"), "matches": matches[pick].astype("i4")})

    blocks = texts.mapInArrow(prefixes, "bucket int, block binary")
    return blocks.groupBy("bucket").applyInArrow(shared, "token long, node long, n int, at int, matches int")


def likely_pairs(pairs: DataFrame, prints: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes without those whose sketches differ too much for sets that are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = prints.select("node", "n", "sketch").join(ends, "node", "left_semi").dropDuplicates(["node"])
    side = lambda end: sets.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
            apart = np.array([least_difference(a.as_py(), b.as_py()) for a, b in zip(
                batch.column("sketch_a"), batch.column("sketch_b"), strict=True)], "i8")
            n, apart = n_a + n_b, np.maximum(apart, np.abs(n_a - n_b))
            yield batch.select(["a", "b"]).filter(pa.array(SHARE[1] * (n - apart) >= SHARE[0] * (n + apart)))

    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return materialize(both.mapInArrow(likely, "a long, b long"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose sets are similar enough, compared whole."""
    pairs = likely_pairs(pairs, prints)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = prints.groupBy("node").agg(F.min("key").alias("key")).join(ends, "node", "left_semi")
    texts = materialize(texts)
    wanted = docs.sparkSession.sparkContext.broadcast(key_map(texts.select("key")))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(on_map(wanted.value, b.column(0).to_numpy().view("u8"))))

    found = docs.select(F.xxhash64("text").alias("key"), "text").mapInArrow(some, "key long, text string")
    texts = found.join(texts, "key").dropDuplicates(["node"]).select("node", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                b = batch.slice(i, 500)
                sets = []
                for column in (2, 3):
                    parts = [(first + np.repeat(np.arange(len(s) - 1), np.diff(s)), h)
                             for first, h, s in shingle_sets(b.column(column))]
                    sets.append([np.concatenate(c) for c in zip(*parts, strict=True)])
                sizes = sum(np.bincount(row, minlength=len(b)) for row, _ in sets)
                keys = [mix(h ^ mix(row.astype("u8"), 14)) for row, h in sets]
                _, at, _ = np.intersect1d(*keys, assume_unique=True, return_indices=True)
                common = np.bincount(sets[0][0][at], minlength=len(b))
                yield b.select([0, 1]).filter(pa.array(SHARE[1] * common >= SHARE[0] * (sizes - common)))

    left = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
    both = left.join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
    return materialize(both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def _may_link(x: str, y: str) -> F.Column:
    """Whether two prefix entries can be among the first common ones of sets that are similar enough."""
    n = F.col(f"{x}.n") + F.col(f"{y}.n")
    need = F.ceil(F.lit(SHARE[0]) * n / sum(SHARE))
    least = F.least(f"{x}.matches", f"{y}.matches")
    return (F.col(f"{x}.at") <= F.col(f"{x}.n") - need + least) & (F.col(f"{y}.at") <= F.col(f"{y}.n") - need + least)


def _groups_may_link(sides: DataFrame) -> DataFrame:
    """(token, group_a, group_b) for what groups have in common that may hold a link, each group met as a whole.

    A group stands for all its texts by the best that any of them could do, so no link is lost.
    """
    share = SHARE[0] / sum(SHARE)
    whole = sides.groupBy("token", "group").agg(
        F.max((1 - share) * F.col("n") - F.col("at")).alias("reach"), F.min("n").alias("n"),
        F.min("matches").alias("fewest"), F.max("matches").alias("most"))
    side = lambda name: whole.select("token", F.struct("group", "reach", "n", "fewest", "most").alias(name))
    reaches = lambda x, y: (F.col(f"{x}.reach") - share * F.col(f"{y}.n") + F.least("x.most", "y.most")) > -1e-3
    met = materialize(side("x").join(side("y"), "token").filter(
        (F.col("x.group") < F.col("y.group")) & reaches("x", "y") & reaches("y", "x")).select(
        "token", F.col("x.group").alias("group_a"), F.col("y.group").alias("group_b"),
        F.least("x.fewest", "y.fewest").alias("fewest")))
    enough = met.groupBy("group_a", "group_b").agg(F.count(F.lit(1)).alias("common"), F.min("fewest").alias("fewest"))
    return met.drop("fewest").join(enough.filter("common >= fewest"), ["group_a", "group_b"], "left_semi")


def _components(links: DataFrame) -> DataFrame:
    """(node, component) for nodes in links (a, b)."""
    edges = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("group"))
    return min_label_components(edges, vertex="node")


def grouped_prints(docs: DataFrame) -> DataFrame:
    """Fingerprints with the ``group`` of each text, null where it has no shingles."""
    with short_batches(docs.sparkSession):
        return _grouped_prints(docs)


def _grouped_prints(docs: DataFrame) -> DataFrame:
    prints = materialize(fingerprints(docs))
    entries = materialize(shared_entries(docs))
    # A different partner for each entry; which one depends on both, so a group's members do not all meet the same.
    partner = F.min(F.struct(F.xxhash64("token", "node").alias("order"), "node", "n", "at", "matches")).alias("y")
    # The text with the fewest rarer entries has the fewest edits of its own, and most of its group is similar to it.
    centre = F.min(F.struct((F.col("at") / F.col("n")).alias("order"), "node", "n", "at", "matches")).alias("z")
    near = entries.select("token", F.struct("node", "n", "at", "matches").alias("x")).join(
        entries.groupBy("token").agg(partner, centre), "token")
    first = lambda y, most, rising: F.slice(F.array_distinct(F.sort_array(F.collect_set(F.when(
        (F.col("x.node") != F.col(f"{y}.node")) & _may_link("x", y), F.struct(f"{y}.order", f"{y}.node"))), rising)["node"]),
        1, most)
    # The last entries of a prefix are those that most of a group has, so their centres come first.
    tried = near.groupBy(F.col("x.node").alias("node")).agg(
        F.concat(first("y", FIRST_PARTNERS, True), first("z", FIRST_CENTRES, False)).alias("others"))
    tried = tried.select("node", F.explode("others").alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    placed = _components(similar_pairs(materialize(tried.distinct()), docs, prints))

    group = F.coalesce("component", "node")
    sides = entries.join(placed, "node", "left").withColumn("group", group)
    split = sides.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).filter("lo < hi")
    sides = materialize(sides.join(split.select("token"), "token", "left_semi"))
    side = lambda name: sides.select("token", F.col("group").alias(f"group_{name}"),
                                     F.struct("node", "n", "at", "matches").alias(name))
    # A group is named by its smallest node, so ``b`` is mostly the smaller one; its texts come first to keep rows few.
    rest = _groups_may_link(sides).join(side("b"), ["token", "group_b"]).join(
        side("a"), ["token", "group_a"]).filter(_may_link("a", "b"))
    rest = rest.groupBy("a.node", "b.node", "group_a", "group_b").agg(
        F.count(F.lit(1)).alias("common"), F.min(F.least("a.matches", "b.matches")).alias("least")
    ).toDF("a", "b", "group_a", "group_b", "common", "least").filter("common >= least")
    # One link joins two groups, so some candidates of each two groups come first, and the others where none linked.
    turn = F.row_number().over(Window.partitionBy("group_a", "group_b").orderBy(F.xxhash64("a", "b")))
    rest = materialize(rest.drop("common", "least").withColumn("turn", turn))

    def linked_groups(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs.select("a", "b"), docs, prints).join(pairs, ["a", "b"]).select(
            F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct()

    between = linked_groups(rest.filter(F.col("turn") <= FIRST_PAIRS))
    joined = _components(between)
    name = lambda side: joined.select(F.col("node").alias(f"group_{side}"), F.col("component").alias(f"joined_{side}"))
    apart = F.coalesce("joined_a", "group_a") != F.coalesce("joined_b", "group_b")
    others = materialize(rest.filter(F.col("turn") > FIRST_PAIRS).join(name("a"), "group_a", "left").join(
        name("b"), "group_b", "left").filter(apart).select("a", "b", "group_a", "group_b"))
    if not others.isEmpty():
        joined = _components(materialize(between.unionByName(linked_groups(others))))
    joined = joined.select(F.col("node").alias("group"), F.col("component").alias("joined"))
    found = prints.join(placed, "node", "left").withColumn("group", F.when(F.col("n") > 0, group))
    return found.join(joined, "group", "left").select("doc_id", "key", "n", F.coalesce("joined", "group").alias("group"))


def group_similar(docs: DataFrame) -> DataFrame:
    """The group of every document: (doc_id, n_shingles, component_id), one row per input row.

    Words are lower-cased in ASCII.  Documents are linked where at least 80 % of
    the distinct shingles of five words that either has are in both; a group is
    what links connect, named by its smallest ``doc_id``.  A text of fewer words
    is one shingle; a null text or one without words has none and is linked
    with nothing.  A null ``doc_id`` names no group unless the group has no
    other; repeated rows are in one group; other columns are ignored; an empty
    table gives an empty result.
    """
    placed = grouped_prints(docs)
    smallest = materialize(placed.filter("group is not null").groupBy("group").agg(
        F.min("doc_id").alias("component_id")))
    return placed.join(smallest, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` from each group, that with the smallest ``doc_id``, with all its columns.

    Texts without words are in no group and all stay.
    """
    same = grouped_prints(docs).groupBy("group", "doc_id", "key").agg(F.count(F.lit(1)).alias("copies"))
    first = same.filter("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "copies")).alias("f")).select("f.*")
    others = same.filter("group is null").select("doc_id", "key", F.lit(1).cast("long").alias("copies"))
    kept = materialize(first.select("doc_id", "key", "copies").unionByName(others))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("key"))
    rows = rows.join(kept.withColumnRenamed("key", "kept"), (F.col("key") == F.col("kept")) & F.col("doc.doc_id")
                     .eqNullSafe(F.col("doc_id")))
    single = rows.filter("copies = 1").select("doc")
    return single.unionByName(rows.filter("copies > 1").dropDuplicates(["doc_id", "kept"]).select("doc")).select("doc.*")
