"""Results that must not depend on order of arrival, file layout or single bad values; input made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skyledger.functions import duration_minutes
from skyledger.plans import loads, updates
from skyledger.sources.tables import Tables
from skyledger.streaming import feed
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, sf_dir("sf0.01"))


def test_durations_with_a_trailing_line_break_are_malformed(spark):
    rows = spark.createDataFrame([("02:35:00",), ("02:35:00\n",)], "d string")
    assert [r[0] for r in rows.select(duration_minutes("d")).collect()] == [155, None]


def test_updates_that_land_out_of_order_are_all_kept(spark, t, tmp_path):
    source = str(tmp_path / "feed")
    middle = t.flight_updates.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    for part in (F.col("received_at") > middle, F.col("received_at") <= middle):
        t.flight_updates.filter(part).coalesce(1).write.mode("append").parquet(source)
    args = {"max_files_per_trigger": 1}
    feed.dedupe_updates(spark, source, str(tmp_path / "all"), str(tmp_path / "c1"), **args)
    feed.late_update_alerts(spark, source, str(tmp_path / "late"), str(tmp_path / "c2"), **args)
    ids = t.flight_updates.select("update_id").distinct()
    late = t.flight_updates.filter("unix_micros(received_at) - unix_micros(changed_at) > 3600000000")
    assert spark.read.parquet(str(tmp_path / "all")).count() == ids.count()
    assert spark.read.parquet(str(tmp_path / "late")).count() == late.select("update_id").distinct().count() > 0


def test_emptying_a_date_leaves_other_partitions_alone(spark, t, tmp_path):
    target = str(tmp_path / "by_date")
    flown = t.flights.filter("actual_departure is not null")
    day = F.date_trunc("day", F.col("actual_departure"))
    first = flown.orderBy("actual_departure").limit(1)
    others = flown.join(first.select(day.alias("d")), F.abs(F.datediff(day, "d")) > 2, "left_semi").limit(60)
    loads.load_flights_by_date(first.unionByName(others), target)
    files = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(target)
                     for f in names if f.endswith(".parquet")}
    before = files()
    moved = first.select(F.lit(1).cast("long").alias("update_id"), "flight_id", F.lit("Departed").alias("status"),
                         (F.col("actual_departure") - F.expr("interval 40 days")).alias("actual_departure"),
                         F.lit(None).cast("timestamp").alias("actual_arrival"),
                         F.lit(dt.datetime(2017, 1, 1)).alias("changed_at"), F.lit(dt.datetime(2017, 1, 1)).alias("received_at"))
    for _ in range(2):
        result = updates.apply_updates_to_date_partitions(target, moved)
        assert result.count() == others.count() + 1
    after = files()
    assert len([f for f in before if after.get(f) == before[f]]) == len(before) - 1


def test_a_stop_between_the_two_writes_leaves_every_flight_once_after_a_rerun(spark, t, tmp_path, monkeypatch):
    target = str(tmp_path / "by_date")
    day = dt.datetime(2016, 9, 1, 12, tzinfo=dt.timezone.utc)
    flights = t.flights.limit(21).withColumn("actual_departure", F.when(F.col("flight_id") % 2 == 0, F.lit(day)))
    loads.load_flights_by_date(flights, target)
    # Made-up updates that move every flight of that day to another one.
    moved = flights.filter("actual_departure is not null").select(
        F.col("flight_id").alias("update_id"), "flight_id", F.lit("Departed").alias("status"),
        F.lit(day + dt.timedelta(days=3)).alias("actual_departure"), F.lit(None).cast("timestamp").alias("actual_arrival"),
        F.lit(day).alias("changed_at"), F.lit(day).alias("received_at"))

    def write_then_stop(*args):
        replace(*args)
        raise KeyboardInterrupt

    replace = updates.replace_partitions
    with monkeypatch.context() as m:
        m.setattr(updates, "replace_partitions", write_then_stop)
        with pytest.raises(KeyboardInterrupt):
            updates.apply_updates_to_date_partitions(target, moved)
    assert spark.read.parquet(target).count() > 21
    result = updates.apply_updates_to_date_partitions(target, moved)
    assert result.count() == result.select("flight_id").distinct().count() == 21
    assert {r[0] for r in result.select("actual_departure").distinct().collect()} == {
        None, (day + dt.timedelta(days=3)).replace(tzinfo=None)}


def test_one_bad_value_leaves_every_old_copy(spark, t, tmp_path):
    sources = {n: t[n] for n in loads.REPORT_INPUTS}
    loads.load_report_inputs(sources, str(tmp_path))
    old = spark.read.parquet(str(tmp_path / "bookings")).count()
    wide = t.ticket_flights.withColumn("amount", F.lit(10**12).cast("long"))
    with pytest.raises(loads.SchemaError):
        loads.load_report_inputs(sources | {"ticket_flights": wide, "bookings": t.bookings.limit(1)}, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "bookings")).count() == old
