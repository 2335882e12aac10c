"""Streaming jobs over the flight-status feed.

The feed arrives as files in receipt order; an update may be delivered twice
(same ``update_id``) and may arrive days after it happened.  Every job runs with
a checkpoint, so a stopped job resumes after its last committed micro-batch.

* ``dedupe_updates``: each update once in a clean table.
* ``late_update_alerts``: one alert per update received over an hour late.
* ``delay_alerts``: one alert per flight that departed over an hour late.
* ``latest_status_counts``: flights per latest status, kept current from per-flight state.
* ``flight_updates_upsert``: the flights table kept equal to the batch merge, as a change log
  of per-flight winners applied to the snapshot.
* ``departures_per_hour``: departures per city and hourly event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from skyledger.functions.localtime import minutes_between
from skyledger.plans.updates import UPDATE_COLUMNS, merge_flight_updates
from skyledger.schema import declared_schema
from skyledger.streaming.runtime import BatchTable, read_files, run, start

FEED_SCHEMA = declared_schema("flight_updates")

def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_files(spark, source, FEED_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def distinct_feed(stream: DataFrame) -> DataFrame:
    """Updates with repeated update_ids dropped, across micro-batches and restarts, in whatever order they land.

    The ids seen stay in state, as a watermark would drop updates that land long
    after others; filter the stream first where only some updates matter.
    """
    return stream.dropDuplicates(["update_id"])


def dedupe_updates(spark: SparkSession, source: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, **trigger) -> None:
    """Append every distinct update once to the Parquet table ``target`` (exactly-once file sink)."""
    clean = distinct_feed(feed_stream(spark, source, max_files_per_trigger)).select(*UPDATE_COLUMNS)
    writer = clean.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    run(start(writer.outputMode("append"), **trigger))


def late_update_alerts(spark: SparkSession, source: str, target: str, checkpoint: str, late_minutes: int = 60,
                       max_files_per_trigger: int | None = None, **trigger) -> None:
    """Append one alert per distinct update received more than ``late_minutes`` after it happened."""
    lateness = minutes_between("changed_at", "received_at")
    late = feed_stream(spark, source, max_files_per_trigger).filter(
        (F.unix_micros("received_at") - F.unix_micros("changed_at")) > F.lit(late_minutes * 60_000_000))
    alerts = distinct_feed(late).select("update_id", "flight_id", "status", lateness.alias("lateness_minutes"))
    writer = alerts.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    run(start(writer.outputMode("append"), **trigger))


DELAY_ALERT_SCHEMA = StructType([
    StructField("flight_id", LongType()), StructField("flight_no", StringType()),
    StructField("update_id", LongType()), StructField("delay_minutes", LongType()),
])


def _first_alert(key, batches, state):
    """Emit a flight's alert once: its smallest qualifying update of the first batch that has one."""
    import pandas as pd

    if state.exists:
        for _ in batches:
            pass
        return
    first = None
    for pdf in batches:
        if pdf.empty:
            continue
        row = pdf.sort_values("update_id").iloc[[0]]
        if first is None or int(row["update_id"].iloc[0]) < int(first["update_id"].iloc[0]):
            first = row
    if first is None:
        return
    state.update((True,))
    yield pd.DataFrame(first[["flight_id", "flight_no", "update_id", "delay_minutes"]])


def delay_alerts(spark: SparkSession, source: str, flights: DataFrame, target: str, checkpoint: str,
                 late_minutes: int = 60, max_files_per_trigger: int | None = None, **trigger) -> None:
    """One alert per flight whose feed first reports a departure over ``late_minutes`` behind schedule.

    Whether a flight has alerted is kept in Spark's state store, keyed by
    flight (``applyInPandasWithState``), so a micro-batch only looks at its own
    qualifying updates.  Alerts go to an exactly-once Parquet file sink; the
    feed arrives in update_id order, so a flight's first qualifying update
    seen is its smallest.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    sched = flights.select("flight_id", "flight_no", "scheduled_departure")
    qualifying = feed_stream(spark, source, max_files_per_trigger).join(sched, "flight_id").filter(
        F.col("status").isin("Departed", "Arrived")
        & ((F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure"))
           > F.lit(late_minutes * 60_000_000))
    ).select("flight_id", "flight_no", "update_id",
             minutes_between("scheduled_departure", "actual_departure").alias("delay_minutes"))
    alerts = qualifying.groupBy("flight_id").applyInPandasWithState(
        _first_alert, DELAY_ALERT_SCHEMA, "alerted BOOLEAN", "append", GroupStateTimeout.NoTimeout)
    writer = alerts.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    run(start(writer.outputMode("append"), **trigger))


def _latest_per_flight(stream: DataFrame, flights: DataFrame) -> DataFrame:
    known = stream.join(flights.select("flight_id"), "flight_id")
    winner = F.max_by(F.struct("status", "actual_departure", "actual_arrival", "update_id", "changed_at"),
                      F.struct("changed_at", "update_id"))
    return known.groupBy("flight_id").agg(winner.alias("w")).select("flight_id", "w.*")


# Per-flight state of the latest-status counts: the stored winner's order key and status.
STATUS_STATE = "changed_micros LONG, update_id LONG, status STRING"
STATUS_DELTAS = "status STRING, delta LONG"


def _status_deltas(key, batches, state):
    """Compare one flight's new updates with its stored winner; emit +1/-1 count changes of statuses.

    Runs per flight and micro-batch on Arrow batches; duplicates of an update
    carry the same order key and change nothing.
    """
    import pandas as pd

    best = state.get if state.exists else None
    old = best[2] if best else None
    for pdf in batches:
        if pdf.empty:
            continue
        top = pdf.sort_values(["changed_micros", "update_id"]).iloc[-1]
        candidate = (int(top["changed_micros"]), int(top["update_id"]), top["status"])
        if best is None or candidate[:2] > best[:2]:
            best = candidate
    if best is None:
        return
    state.update(best)
    if best[2] != old:
        rows = [(best[2], 1)] + ([(old, -1)] if old is not None else [])
        yield pd.DataFrame(rows, columns=["status", "delta"])


def latest_status_counts(spark: SparkSession, source: str, flights: DataFrame, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, **trigger) -> None:
    """Keep ``target`` equal to the number of flights per latest status in the feed so far.

    Each flight's latest update lives in Spark's state store, keyed by flight
    (``applyInPandasWithState``).  A micro-batch only touches flights that
    received updates, and emits -1 for a flight's old status and +1 for its new
    one when the winner's status changes.  The deltas are summed per status (a
    handful of rows), and after every micro-batch the counts table is replaced.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    known = feed_stream(spark, source, max_files_per_trigger).join(flights.select("flight_id"), "flight_id")
    updates = known.select("flight_id", "update_id", "status",
                           F.unix_micros("changed_at").alias("changed_micros"))
    deltas = updates.groupBy("flight_id").applyInPandasWithState(
        _status_deltas, STATUS_DELTAS, STATUS_STATE, "append", GroupStateTimeout.NoTimeout)
    counts = deltas.groupBy("status").agg(F.sum("delta").alias("flights"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("flights") > 0).select("status", F.col("flights").cast("long").alias("flights")).write \
            .mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    run(start(writer, **trigger))


WINNER_SCHEMA = StructType([
    StructField("update_id", LongType()), StructField("flight_id", LongType()), StructField("status", StringType()),
    StructField("actual_departure", TimestampType()), StructField("actual_arrival", TimestampType()),
    StructField("changed_at", TimestampType()), StructField("received_at", TimestampType()),
])


def flight_updates_upsert(spark: SparkSession, source: str, flights: DataFrame, changes: str, quarantine: str,
                          checkpoint: str, max_files_per_trigger: int | None = None, **trigger) -> None:
    """Keep the flights table current as the feed arrives; read it with ``current_flights``.

    Each flight's winning update is a streaming aggregate in update mode, held
    in Spark's state store, so each micro-batch hands over only the flights
    whose winner changed.  Those winners are stored under the batch's id in
    ``changes`` (a replayed batch rewrites its own rows), so the work and the
    data written per batch grow with the changes, not with the fleet.  The
    flights snapshot itself is never rewritten.  Updates for unknown flights
    go once each to the ``quarantine`` file sink.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    winners = _latest_per_flight(stream, flights)
    table = BatchTable(spark, changes, WINNER_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.withColumn("received_at", F.lit(None).cast("timestamp")), batch_id)

    writer = winners.writeStream.outputMode("update").foreachBatch(per_batch).option(
        "checkpointLocation", f"{checkpoint}/upsert")
    run(start(writer, **trigger))
    unknown = distinct_feed(feed_stream(spark, source, max_files_per_trigger)).join(
        flights.select("flight_id"), "flight_id", "left_anti")
    qwriter = unknown.select(*UPDATE_COLUMNS).writeStream.format("parquet").option("path", quarantine).option(
        "checkpointLocation", f"{checkpoint}/quarantine")
    run(start(qwriter.outputMode("append"), **trigger))


def current_flights(spark: SparkSession, flights: DataFrame, changes: str) -> DataFrame:
    """The flights snapshot with every flight's latest stored winner applied, as the batch merge does it.

    Winners of different micro-batches compete by ``changed_at`` then
    ``update_id``, exactly like the updates they came from, so the result is
    the batch merge of the feed read so far.
    """
    winners = BatchTable(spark, changes, WINNER_SCHEMA).rows()
    return merge_flight_updates(flights, winners)[0]


def compact_flights(spark: SparkSession, flights: DataFrame, changes: str, target: str) -> DataFrame:
    """Write the current flights (snapshot plus stored winners) as a plain Parquet table at ``target``.

    For readers that want a physical flights table, e.g. once a day; the
    stream keeps appending winners meanwhile, and ``target`` must be a new
    location or one that no reader is using.  Returns the written table.
    """
    current_flights(spark, flights, changes).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


WINDOW_SCHEMA = "window_start TIMESTAMP, departure_city STRING, departures BIGINT"


def departures_per_hour(spark: SparkSession, source: str, flights: DataFrame, closed: str, checkpoint: str,
                        lateness: str = "4 days", max_files_per_trigger: int | None = None, **trigger) -> None:
    """Departures per departure city in hourly event-time windows of ``changed_at``.

    Rows more than ``lateness`` behind the latest event time seen may be
    dropped; repeated update_ids count once.  Window counts are kept in the
    state store.  A window is appended to the exactly-once file sink ``closed``
    once the watermark has passed it, and never revised.
    """
    cities = flights.select("flight_id", "departure_city")
    events = (
        feed_stream(spark, source, max_files_per_trigger)
        .withWatermark("changed_at", lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
        .filter(F.col("status") == "Departed")
        .join(cities, "flight_id")
    )
    windows = events.groupBy(F.window("changed_at", "1 hour"), "departure_city").agg(F.count(F.lit(1)).alias("departures")).select(
        F.col("window.start").alias("window_start"), "departure_city", "departures")
    writer = windows.writeStream.format("parquet").option("path", closed).option("checkpointLocation", checkpoint)
    run(start(writer.outputMode("append"), **trigger))


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped ``departures_per_hour`` has not closed yet, read from its state."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counts = operators.filter(F.col("operatorName") == "stateStoreSave").select("operatorId").first()[0]
    state = spark.read.format("statestore").option("operatorId", counts).load(checkpoint)
    return state.select(F.col("key.window.start").alias("window_start"), "key.departure_city", F.col("value.count").alias("departures"))
