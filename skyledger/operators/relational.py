"""Relational patterns used across jobs: extremes with ties, top-1, top-k per group, NOT IN.

All of them stay lazy.  A global extreme is a scalar subquery (``DataFrame.scalar``)
that Spark evaluates once and inlines into the filter; no value or key list
travels through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows_at_extreme(df: DataFrame, measure: str, how: str = "min") -> DataFrame:
    """Rows whose ``measure`` equals its smallest (``min``) or largest (``max``) non-NULL value.

    Every tied row is kept; NULL measures never qualify; empty input gives no rows.
    """
    agg = F.min if how == "min" else F.max
    extreme = df.agg(agg(measure)).scalar()
    return df.filter(F.col(measure) == extreme)


def top_one(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row under ``order``: a deterministic top-1 (Spark plans it as a top-k, no full sort)."""
    return df.orderBy(*order).limit(1)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``.

    ``order`` must end in a unique key so that positions are deterministic.
    The window shuffles by the group key only; each group is sorted within its task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def not_in_filter(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` where ``left_col NOT IN (SELECT right_col FROM right)`` holds, with SQL's NULL rules.

    A NULL in ``right`` makes the result empty; a NULL on the left survives only
    when ``right`` is empty.  Written as a null-filtered anti join plus two scalar
    counts, so it stays a hash or sort-merge join when ``right`` is large,
    instead of the nested-loop plan a null-aware anti join needs.
    """
    stats = right.agg(F.count(F.lit(1)).alias("n"), F.count(right_col).alias("nn"))
    n_rows = stats.select("n").scalar()
    n_nonnull = stats.select("nn").scalar()
    keys = right.filter(F.col(right_col).isNotNull()).select(F.col(right_col).alias("__k"))
    anti = left.join(keys, F.col(left_col) == F.col("__k"), "left_anti")
    return anti.filter((n_rows == 0) | ((n_rows == n_nonnull) & F.col(left_col).isNotNull()))
