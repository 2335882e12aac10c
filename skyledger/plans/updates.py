"""Keeping flights current from the status change feed.

The feed is append-only and may deliver an update twice (same ``update_id``)
or late.  A flight's winning update is the one with the latest ``changed_at``,
ties going to the larger ``update_id``, whatever the receipt order.  The winner
is picked with ``max_by`` in a grouped aggregate, which combines partially on
each executor, so a flight with a huge number of updates never lands in one
task as a list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.durations import format_hms
from skyledger.functions.localtime import DEFAULT_OFFSET
from skyledger.plans.loads import PARTITION_COLUMN, read_by_date, with_departure_date
from skyledger.sources.sinks import materialize, read_back, replace_partitions

# Instant of the flights snapshot: the feed carries every change after it.
SNAPSHOT_AT = dt.datetime(2016, 10, 18, 12, 0, tzinfo=dt.timezone.utc)

UPDATE_COLUMNS = ["update_id", "flight_id", "status", "actual_departure", "actual_arrival", "changed_at", "received_at"]


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``; copies of an update are identical, so any copy stands for it."""
    return updates.select(*UPDATE_COLUMNS).dropDuplicates(["update_id"])


def latest_updates(updates: DataFrame) -> DataFrame:
    """(flight_id, status, actual_departure, actual_arrival, update_id, changed_at) of each flight's winner."""
    ranked = F.struct("changed_at", "update_id")
    winner = F.max_by(F.struct("status", "actual_departure", "actual_arrival", "update_id", "changed_at"), ranked)
    return (
        updates.filter(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(winner.alias("w"))
        .select("flight_id", "w.*")
    )


def actual_duration(dep: str = "actual_departure", arr: str = "actual_arrival"):
    """``actual_arrival - actual_departure`` as ``HH:MM:SS``; NULL when either time is NULL."""
    seconds = F.floor((F.unix_micros(F.col(arr)) - F.unix_micros(F.col(dep))) / F.lit(1_000_000))
    return F.when(F.col(dep).isNotNull() & F.col(arr).isNotNull(), format_hms(seconds))


def merge_flight_updates(flights: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the feed to the flights snapshot.

    Returns ``(flights, quarantine)``: every flights row once, with status and
    actual times taken from its winning update (NULLs included) and the
    actual duration recomputed; and each distinct update for an unknown flight.
    Applying the same feed to the result again gives the same result.
    """
    feed = distinct_updates(updates)
    known = flights.select("flight_id")
    quarantine = feed.join(known, "flight_id", "left_anti").select(*UPDATE_COLUMNS)
    winners = latest_updates(feed.join(known, "flight_id", "left_semi")).select(
        "flight_id",
        F.col("status").alias("__status"),
        F.col("actual_departure").alias("__dep"),
        F.col("actual_arrival").alias("__arr"),
        F.lit(True).alias("__hit"),
    )
    joined = flights.join(winners, "flight_id", "left")
    hit = F.col("__hit").isNotNull()
    replaced = {
        "status": F.when(hit, F.col("__status")).otherwise(F.col("status")),
        "actual_departure": F.when(hit, F.col("__dep")).otherwise(F.col("actual_departure")),
        "actual_arrival": F.when(hit, F.col("__arr")).otherwise(F.col("actual_arrival")),
    }
    merged = joined.withColumns(replaced)
    merged = merged.withColumn(
        "actual_duration", F.when(hit, actual_duration()).otherwise(F.col("actual_duration"))
    )
    return merged.select(*flights.columns), quarantine


def flight_status_history(flights: DataFrame, updates: DataFrame, snapshot_at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Versioned status history: the snapshot row, then every distinct update in ``changed_at`` order.

    The window sorts each flight's versions within one task; a flight's
    versions are its own updates, which the feed keeps small per flight.
    """
    base = flights.select(
        "flight_id", "status", F.lit(snapshot_at).alias("valid_from"), F.lit(-1).cast("long").alias("__order")
    )
    feed = distinct_updates(updates).join(flights.select("flight_id"), "flight_id", "left_semi")
    changes = feed.select("flight_id", "status", F.col("changed_at").alias("valid_from"),
                          F.col("update_id").alias("__order"))
    versions = base.unionByName(changes)
    # The snapshot row is always version 1, then updates by changed_at and update_id.
    w = Window.partitionBy("flight_id").orderBy(F.col("__order") >= 0, F.col("valid_from"), F.col("__order"))
    return versions.select(
        "flight_id",
        F.row_number().over(w).cast("int").alias("version"),
        "status",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    )


def apply_updates_to_date_partitions(target: str, updates: DataFrame, offset: str = DEFAULT_OFFSET,
                                     fmt: str = "parquet") -> DataFrame:
    """Bring the date-partitioned flights table at path ``target`` up to date with the feed.

    A partition is touched when it holds a flight whose row changes or gains
    or loses a flight.  Only flights in the feed can change, so they alone are
    compared, and only the partitions that they leave or enter are read whole,
    recomputed and written with dynamic partition overwrite; every other
    partition keeps its files.  A touched partition that ends up with no flight
    is overwritten with an empty one, after the others.  A run that stopped in
    between leaves a flight both in its old and its new partition; running
    again with the same feed finds it out of place and leaves it once.
    Returns the table read back.
    """
    spark = updates.sparkSession
    stored = read_back(spark, target, fmt)
    base_cols = [c for c in stored.columns if c != PARTITION_COLUMN]
    current = read_by_date(spark, target, stored.select(*base_cols).schema, fmt)
    old = F.struct(*base_cols, PARTITION_COLUMN)
    in_feed = current.join(updates.select("flight_id").distinct(), "flight_id", "left_semi")
    merged, _ = merge_flight_updates(in_feed.withColumn("__old", old), updates)
    changed = with_departure_date(merged, offset).withColumn("__new", old).filter(
        ~F.col("__new").eqNullSafe(F.col("__old")))
    # At most as many as there are days in the calendar.
    days = [d for (d,) in changed.select(F.explode(F.array(f"__new.{PARTITION_COLUMN}", f"__old.{PARTITION_COLUMN}")))
            .distinct().collect()]
    touched = F.col(PARTITION_COLUMN).isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col(PARTITION_COLUMN).isNull()
    once = current.filter(touched).groupBy("flight_id").agg(
        F.max_by(F.struct(*base_cols), F.coalesce(F.unix_date(PARTITION_COLUMN), F.lit(-1))).alias("row")).select("row.*")
    merged, _ = merge_flight_updates(once, updates)
    snapshot = materialize(with_departure_date(merged, offset).select(*base_cols, PARTITION_COLUMN))
    present = {d for (d,) in snapshot.select(PARTITION_COLUMN).distinct().collect()}
    replace_partitions(snapshot.hint("rebalance", PARTITION_COLUMN), target, [PARTITION_COLUMN], fmt)
    for day in set(days) - present:
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        snapshot.select(*base_cols).limit(0).write.mode("overwrite").format(fmt).save(
            f"{target.rstrip('/')}/{PARTITION_COLUMN}={name}")
    return read_by_date(spark, target, current.select(*base_cols).schema, fmt)
