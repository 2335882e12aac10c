"""Numbering the rows of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.sinks import materialize


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows of each group from 1 in ascending ``order``, NULLs first, in column ``name``.

    A window would sort a whole group in one task.  Here the rows are sorted by
    ranges instead, so that a large group spreads over many tasks, and each
    task's numbers continue those of the ranges before it.  Rows that tie get
    different numbers in any order.  NULLs in the group columns form one group.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper bits of this id are the task's number, the lower ones count its rows.
    rows = materialize(ranged.withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", 33)
    runs = rows.groupBy(*(F.col(c).alias(f"__{c}") for c in group), part.alias("__part")).agg(
        F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(*(f"__{c}" for c in group)).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    same = part == F.col("__part")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return rows.join(runs, same).select(*df.columns, (F.col("__at") - F.col("__first") + F.col("__before") + 1).alias(name))
