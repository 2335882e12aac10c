"""Finding groups that hold the same multiset of items, without gathering large groups.

Used for travel parties: two bookings hold the same party when their passenger
lists are equal as multisets.  Lists are never gathered per group to compare
them.  Each group gets an order-independent fingerprint (size plus two sums of
64-bit hashes), computed with partial aggregation, so a booking of any size is
summarised in parallel.  Groups sharing a fingerprint are then checked exactly
by counting, per (item, multiplicity) pair, how many of the group's keys hold
it.  Only fingerprint groups where that check finds a collision, which needs
a 128-bit hash collision, fall back to comparing sorted lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FP = ["size", "h1", "h2"]


def fingerprint_aggs(item: str) -> list:
    """Aggregate expressions (size, h1, h2) summarising the multiset of non-NULL ``item`` values of a group.

    They combine partially like any sum, so they can ride along in an
    aggregate the caller computes anyway.
    """
    present = F.col(item).isNotNull()
    return [
        F.count(item).alias("size"),
        F.coalesce(F.sum(F.when(present, F.xxhash64(item)).cast("decimal(38,0)")),
                   F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce(F.sum(F.when(present, F.xxhash64(item, F.lit("\u0001"))).cast("decimal(38,0)")),
                   F.lit(0).cast("decimal(38,0)")).alias("h2"),
    ]


def repeated_multisets(fp: DataFrame, members: DataFrame, key: str, item: str) -> DataFrame:
    """One row per distinct multiset held by at least two keys: ``rep`` (smallest key) and ``keys`` (count).

    ``fp`` has one row per key to compare with its fingerprint columns from
    ``fingerprint_aggs``; ``members`` holds those keys' (key, item) rows with
    non-NULL items, repeats meaning multiplicity.

    Keys sharing a fingerprint form a candidate group of ``n`` keys.  The group
    is one multiset exactly when each (item, multiplicity) pair found in it
    occurs in all ``n`` of its keys; that is checked with one aggregate over
    the candidates' pairs, never by gathering a key's items.  Groups failing
    the check (a fingerprint collision) are split by comparing sorted lists.
    """
    groups = (
        fp.groupBy(*_FP)
        .agg(F.count(F.lit(1)).alias("__n"), F.min(key).alias("rep"))
        .filter(F.col("__n") > 1)
    )
    cand = fp.select(key, *_FP).join(groups, _FP)
    pairs = (
        members.join(cand.select(key), key, "left_semi")
        .groupBy(key, item)
        .agg(F.count(F.lit(1)).alias("__mult"))
    )
    spread = (
        pairs.join(cand.select(key, *_FP, "__n"), key)
        .groupBy(*_FP, item, "__mult")
        .agg(F.count(F.lit(1)).alias("__holders"), F.max("__n").alias("__n"))
    )
    collided = spread.filter(F.col("__holders") < F.col("__n")).select(*_FP).distinct()
    clean = groups.join(collided, _FP, "left_anti").select("rep", F.col("__n").alias("keys"))
    collided_keys = cand.join(collided, _FP, "left_semi").select(key)
    fallback = (
        collided_keys.join(members, key, "left")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(item)).alias("__list"))
        .groupBy("__list")
        .agg(F.count(F.lit(1)).alias("keys"), F.min(key).alias("rep"))
        .filter(F.col("keys") > 1)
        .select("rep", "keys")
    )
    return clean.unionByName(fallback)
