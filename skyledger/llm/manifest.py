"""A Merkle tree over a dataset, and what of it changes when rows arrive altered.

Every row is a leaf.  The leaves of each source, ordered by id, form a tree in
which three neighbours have one parent, and the sources' roots in turn form the
tree above.  Tasks hold aligned blocks of a tree: a block's root is a node of
the level of blocks above it, so trees of any size are built and read level by
level, and a source with most of the rows spreads over as many tasks as it has
blocks.

Trees are persistent.  An altered row gives a new version that has its own copy
of the nodes above that row only, first within the row's block and then through
the levels above, and shares every other node with the original.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import number_rows
from skyledger.sources.sinks import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: Neighbours under one parent, and levels of parents in a block, which has RUN**LEVELS nodes at its bottom.
RUN = 3
LEVELS = 7

PROOF = "array<struct<left:string,right:string>>"


def node(*below: str) -> str:
    """A node over the text of those below it."""
    return sha256("".join(below).encode()).hexdigest()


class Block:
    """An aligned block of a tree, shared by all versions.

    ``rows`` has the columns ``at`` and ``node`` of its bottom.  All blocks of a
    tree have as many levels of parents, also the last and possibly smaller one;
    only a block that is a whole tree ends where one node is left.
    """

    def __init__(self, rows: pa.Table, levels: int):
        self.rows = rows.sort_by("at")
        self.first = self.rows.column("at")[0].as_py()
        whole_tree = self.first == 0 and len(rows) < RUN**levels
        self.levels = [self.rows.column("node").to_pylist()]
        while len(self.levels[-1]) > 1 or not whole_tree and len(self.levels) <= levels:
            below = self.levels[-1]
            self.levels.append([node(*below[i:i + RUN]) for i in range(0, len(below), RUN)])
        self.root = self.levels[-1][0]

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """What stands left and right of a node and of its ancestors, as text, lowest first."""
        found = []
        for level in self.levels[:-1]:
            first = at - at % RUN
            found.append(("".join(level[first:at]), "".join(level[at + 1:first + RUN])))
            at //= RUN
        return found


def copy_path(changed: str, siblings: Iterable[tuple[str, str]]) -> list[str]:
    """The nodes that a version with a changed leaf has of its own, up to its root."""
    copies = [changed]
    for left, right in siblings:
        copies.append(node(left, copies[-1], right))
    return copies


def leaf(values: Mapping[str, Column]) -> Column:
    """The digest of a row: each value's UTF-8 length and text, or ``-`` for NULL."""
    text = {c: v.cast("string") for c, v in values.items()}
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text.values()]
    return F.sha2(F.concat(*parts), 256)


def _above(nodes: DataFrame, levels: int) -> DataFrame:
    """The next level of blocks: the root of every block as (tree, at, node)."""

    def root(table: pa.Table) -> pa.Table:
        block = Block(table, levels)
        return pa.table({"tree": table.column("tree")[:1], "at": [block.first // RUN**levels], "node": [block.root]})

    return nodes.select("tree", "at", "node").groupBy("tree", F.expr(f"at div {RUN**levels}")).applyInArrow(
        root, "tree string, at long, node string")


def _build(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """All levels of blocks over numbered nodes, the given ones first, one node for each tree last."""
    highest, built = nodes.agg(F.max("at")).first()[0], [nodes]
    while highest is not None and (highest > 0 or len(built) == 1):
        built.append(materialize(_above(built[-1], levels)))
        highest //= RUN**levels
    return built


def _prove(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Nodes with their proofs, given those of their blocks' roots in ``above``.

    Adds ``proof``, and ``copies``: the own nodes of the version whose leaf is ``changed``, if any.
    """

    def run(table: pa.Table, block_root: pa.Table) -> pa.Table:
        block = Block(table, levels)
        table = block.rows
        higher = [(p["left"], p["right"]) for p in block_root.column("proof")[0].as_py()]
        proofs = [block.siblings(i) + higher for i in range(len(table))]
        copies = [None if c is None else copy_path(c, p)[1:]
                  for c, p in zip(table.column("changed").to_pylist(), proofs, strict=True)]
        pair = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return table.append_column("proof", pa.array(proofs, pair)).append_column("copies", pa.array(copies, pa.list_(pa.string())))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return nodes.groupBy("tree", F.expr(f"at div {RUN**levels}")).cogroup(above.select("tree", "at", "proof").groupBy("tree", "at")).applyInArrow(
        run, f"{fields}, proof {PROOF}, copies array<string>")


def _descend(built: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """Proofs of the lowest level, given (tree, at, proof) of the last one."""
    for nodes in built[-2:0:-1]:
        proofs = _prove(nodes.withColumn("changed", F.lit(None).cast("string")), proofs, levels)
    return _prove(built[0], proofs, levels)


def prove_rows(docs: DataFrame, received: Mapping[str, Column] | None = None, columns: Sequence[str] = COLUMNS,
               levels: int = LEVELS) -> DataFrame:
    """Every row's place in the dataset's tree, and the root that follows from the row as it arrived.

    ``received`` gives by name the values that arrived in place of columns of
    ``docs``.  Returns (doc_id, leaf, subroot, root, proof, copies, folded_root,
    verified), one row per row.  ``subroot`` is the root of the row's source and
    ``proof`` holds what stands left and right of the path from the leaf to
    ``root``.  An altered row's version has ``copies`` as its own nodes, of which
    the last is its ``folded_root``; a row that arrived as it was has none.

    Each task holds blocks of ``levels`` levels.  A NULL value differs from an empty one; rows with NULL as source form a tree
    of their own, which comes first, and NULL ids come first in theirs.  Equal
    rows are a leaf each.  An empty table gives no rows.
    """
    values = {c: F.col(c) for c in columns}
    own = leaf(values)
    arrived = leaf(values | dict(received or {}))
    # The mark in front keeps a missing source apart from an empty one and before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    hashed = materialize(docs.select(tree.alias("tree"), "doc_id", own.alias("node"), F.nullif(arrived, own).alias("changed")))
    numbered = number_rows(hashed, ["tree"], ["doc_id", "node"], "at").withColumn("at", F.col("at") - 1)
    rows = _build(numbered, levels)
    if len(rows) == 1:
        return _result(numbered.withColumns({c: F.lit(None).cast(t) for c, t in (
            ("subroot", "string"), ("root", "string"), ("proof", PROOF), ("copies", "array<string>"))}))

    subroots = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node", F.lit(None).cast("string").alias("changed"))
    sources = _build(number_rows(subroots, [], ["name"], "at").withColumn("at", F.col("at") - 1), levels)
    top = sources[-1].withColumn("proof", F.array().cast(PROOF))
    placed = materialize(_descend(sources, top, levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof",
                                                       F.col("node").alias("subroot")))
    proven = _descend(rows, placed, levels).join(placed.select("tree", "subroot"), "tree")
    return _result(proven.withColumn("root", F.lit(top.first()["node"])))


def _result(proven: DataFrame) -> DataFrame:
    folded = F.coalesce(F.try_element_at("copies", F.lit(-1)), F.when(F.col("changed").isNull(), F.col("root")), F.col("changed"))
    return proven.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof", "copies", folded.alias("folded_root"),
                         (folded == F.col("root")).alias("verified"))
