"""Connected components that settle in few rounds, also along long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.sinks import materialize


def link_rows(rows: DataFrame, row: str, key: str) -> DataFrame:
    """Edges (a, b) that connect all rows sharing a non-NULL key: each row with the smallest one, never all pairs."""
    keyed = rows.filter(F.col(key).isNotNull() & F.col(row).isNotNull()).select(row, key)
    first = keyed.groupBy(key).agg(F.min(row).alias("b"))
    return keyed.join(first, key).filter(F.col(row) != F.col("b")).select(F.col(row).alias("a"), "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every vertex that has an edge: (vertex, component), its smallest vertex.

    ``edges`` has (a, b) in any order; repeats and loops are allowed.  Each
    round hangs every vertex's larger neighbours, then its smaller ones, on the
    smallest neighbour.  That keeps components connected and shortens the paths
    in them by about half, so a chain of n vertices takes some log(n) rounds.
    A round costs two joins on the vertex; adaptive execution splits the one of
    a vertex that holds much of the graph.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    state = None
    while state != (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()):
        lowest = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        larger = links.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
