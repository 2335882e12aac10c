"""Streaming jobs drained in several micro-batches with a restart end where the batch SQL ends.

The feed of the sf0.01 tables is split into landing files by update_id range;
copies of a repeated update are placed in two different files, so duplicates
cross micro-batch boundaries.  The first half of the files is drained, the
job is stopped, the rest lands and the job is started again on the same
checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.streaming import feed, segments, streams_sql
from skyledger.sources.tables import Tables
from tests.conftest import register_views, sf_dir
from tests.helpers import assert_matches_sql

FILES = 6


@pytest.fixture(scope="module")
def landing(spark):
    """Write the feed into FILES parquet files, copies of repeated updates split across neighbours."""
    root = sf_dir("sf0.01")
    updates = spark.read.parquet(f"{root}/flight_updates.parquet")
    first = updates.dropDuplicates(["update_id"])
    copies = updates.exceptAll(first)
    bounds = first.agg(F.min("update_id"), F.max("update_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // FILES + 1
    folder = tempfile.mkdtemp(prefix="landing-")
    for i in range(FILES):
        a, b = lo + i * step, lo + (i + 1) * step
        part = first.filter((F.col("update_id") >= a) & (F.col("update_id") < b))
        moved = copies.filter((F.col("update_id") >= a - step) & (F.col("update_id") < a))
        part.unionByName(moved).coalesce(1).write.parquet(f"{folder}/staged/{i:03d}")
    return folder


def _drain(spark, landing, run_job):
    """Move staged files into the landing folder in two waves, draining one file per batch each time."""
    src = f"{landing}/incoming"
    os.makedirs(src, exist_ok=True)
    staged = sorted(os.listdir(f"{landing}/staged"))
    for wave in (staged[: FILES // 2], staged[FILES // 2:]):
        for name in wave:
            for f in os.listdir(f"{landing}/staged/{name}"):
                if f.endswith(".parquet"):
                    os.link(f"{landing}/staged/{name}/{f}", f"{src}/{name}-{f}")
        run_job(src)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-")


@pytest.fixture()
def views(duck):
    register_views(duck, sf_dir("sf0.01"), ["flights", "flight_updates", "tickets", "ticket_flights"])
    return duck


def test_dedupe_updates(spark, views, landing, work):
    landing_dir = tempfile.mkdtemp(prefix="land-", dir=landing)
    staged = os.path.join(landing, "staged")
    os.symlink(staged, os.path.join(landing_dir, "staged"))
    _drain(spark, landing_dir, lambda src: feed.dedupe_updates(
        spark, src, f"{work}/out", f"{work}/ck", max_files_per_trigger=1))
    assert_matches_sql(spark.read.parquet(f"{work}/out"), views, streams_sql.STREAM_DEDUPE_UPDATES_SQL)


def test_late_update_alerts(spark, views, landing, work):
    landing_dir = tempfile.mkdtemp(prefix="land-", dir=landing)
    os.symlink(os.path.join(landing, "staged"), os.path.join(landing_dir, "staged"))
    _drain(spark, landing_dir, lambda src: feed.late_update_alerts(
        spark, src, f"{work}/out", f"{work}/ck", max_files_per_trigger=1))
    assert_matches_sql(spark.read.parquet(f"{work}/out"), views, streams_sql.STREAM_LATE_UPDATE_ALERTS_SQL)


def test_delay_alerts(spark, views, landing, work):
    flights = Tables(spark, root=sf_dir("sf0.01")).flights
    landing_dir = tempfile.mkdtemp(prefix="land-", dir=landing)
    os.symlink(os.path.join(landing, "staged"), os.path.join(landing_dir, "staged"))
    _drain(spark, landing_dir, lambda src: feed.delay_alerts(
        spark, src, flights, f"{work}/out", f"{work}/ck", max_files_per_trigger=1))
    rows = spark.read.parquet(f"{work}/out")
    assert_matches_sql(rows, views, streams_sql.STREAM_DELAY_ALERTS_SQL)


def test_latest_status_counts(spark, views, landing, work):
    flights = Tables(spark, root=sf_dir("sf0.01")).flights
    landing_dir = tempfile.mkdtemp(prefix="land-", dir=landing)
    os.symlink(os.path.join(landing, "staged"), os.path.join(landing_dir, "staged"))
    _drain(spark, landing_dir,
           lambda src: feed.latest_status_counts(
        spark, src, flights, f"{work}/out", f"{work}/ck", max_files_per_trigger=1))
    assert_matches_sql(spark.read.parquet(f"{work}/out"), views, streams_sql.STREAM_LATEST_STATUS_COUNTS_SQL)


def test_flight_updates_upsert(spark, views, landing, work):
    flights = Tables(spark, root=sf_dir("sf0.01")).flights
    landing_dir = tempfile.mkdtemp(prefix="land-", dir=landing)
    os.symlink(os.path.join(landing, "staged"), os.path.join(landing_dir, "staged"))
    _drain(spark, landing_dir, lambda src: feed.flight_updates_upsert(
        spark, src, flights, f"{work}/changes", f"{work}/quarantine", f"{work}/ck", max_files_per_trigger=1))
    current = feed.current_flights(spark, flights, f"{work}/changes")
    assert_matches_sql(current, views, streams_sql.STREAM_FLIGHT_UPDATES_UPSERT_SQL)
    compacted = feed.compact_flights(spark, flights, f"{work}/changes", f"{work}/flights_table")
    assert_matches_sql(compacted, views, streams_sql.STREAM_FLIGHT_UPDATES_UPSERT_SQL)
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.count() == quarantined.select("update_id").distinct().count()


def test_departures_per_hour(spark, views, landing, work):
    flights = Tables(spark, root=sf_dir("sf0.01")).flights
    landing_dir = tempfile.mkdtemp(prefix="land-", dir=landing)
    os.symlink(os.path.join(landing, "staged"), os.path.join(landing_dir, "staged"))
    _drain(spark, landing_dir, lambda src: feed.departures_per_hour(
        spark, src, flights, f"{work}/closed", f"{work}/ck", max_files_per_trigger=1))
    closed = spark.read.parquet(f"{work}/closed")
    still_open = feed.open_windows(spark, f"{work}/ck")
    assert closed.count() > 0 and still_open.count() > 0
    assert_matches_sql(closed.unionByName(still_open), views, streams_sql.STREAM_DEPARTURES_PER_HOUR_SQL)


def test_ticket_flights_ingest(spark, views, work):
    t = Tables(spark, root=sf_dir("sf0.01"))
    staged = f"{work}/staged"
    t.ticket_flights.repartition(4, "ticket_no").write.parquet(staged)
    src = f"{work}/incoming"
    os.makedirs(src)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for wave in (files[:2], files[2:]):
        for f in wave:
            os.link(f"{staged}/{f}", f"{src}/{f}")
        segments.ingest_ticket_flights(spark, src, t.tickets, t.flights, f"{work}/clean", f"{work}/quarantine",
                                       f"{work}/ck", max_files_per_trigger=1)
    clean = spark.read.parquet(f"{work}/clean")
    assert_matches_sql(clean, views, streams_sql.STREAM_TICKET_FLIGHTS_INGEST_SQL)
    quarantined = spark.read.parquet(f"{work}/quarantine")
    invalid = views.execute(
        "SELECT count(*) FROM ticket_flights tf WHERE tf.ticket_no NOT IN (SELECT ticket_no FROM tickets) "
        "OR tf.ticket_no IS NULL OR tf.flight_id IS NULL OR tf.flight_id NOT IN (SELECT flight_id FROM flights) "
        "OR tf.amount IS NULL OR tf.amount < 0 OR lower(trim(tf.fare_conditions)) NOT IN "
        "('economy', 'comfort', 'business') OR tf.fare_conditions IS NULL").fetchone()[0]
    assert quarantined.count() == invalid
