"""Loads: whole-table replacement, date partitions, declared schemas and partition updates."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyledger.plans import analytics_sql as S
from skyledger.plans import loads, updates
from skyledger.schema import SchemaError
from skyledger.sources.tables import Tables
from tests.conftest import register_views, sf_dir
from tests.helpers import assert_matches_sql, rows_of


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="loads-")


def test_load_snapshot_round_trip_and_replace(spark, out):
    seats = Tables(spark, root=sf_dir("odd")).seats
    target = f"{out}/seats"
    first = loads.load_snapshot(seats, target)
    assert first.schema == seats.schema
    assert rows_of(first) == rows_of(seats)
    smaller = seats.filter(F.col("fare_conditions") == "Business")
    again = loads.load_snapshot(smaller, target)
    assert rows_of(again) == rows_of(smaller)


def _partitions(path):
    return sorted(d for d in os.listdir(path) if d.startswith("actual_departure_date="))


def test_load_flights_by_date(spark, duck, out):
    root = sf_dir("sf0.01")
    register_views(duck, root, ["flights"])
    flights = Tables(spark, root=root).flights
    target = f"{out}/flights"
    got = loads.load_flights_by_date(flights, target)
    assert_matches_sql(got, duck, S.FLIGHTS_BY_DATE_SQL)
    parts = _partitions(target)
    assert "actual_departure_date=__HIVE_DEFAULT_PARTITION__" in parts
    dates = got.select("actual_departure_date").distinct().count()
    assert len(parts) == dates
    # A second load covering fewer dates leaves no stale partition behind.
    fewer = flights.filter(F.col("actual_departure") < F.lit(dt.datetime(2016, 9, 1, tzinfo=dt.timezone.utc)))
    again = loads.load_flights_by_date(fewer, target)
    assert rows_of(again) == rows_of(loads.with_departure_date(fewer))
    assert len(_partitions(target)) == again.select("actual_departure_date").distinct().count()


def test_load_report_inputs_counts_and_checks(spark, out):
    t = Tables(spark, root=sf_dir("sf0.001"))
    sources = {n: t[n] for n in loads.REPORT_INPUTS}
    got = {r["table_name"]: r["rows"] for r in loads.load_report_inputs(sources, f"{out}/ok").collect()}
    assert got == {n: sources[n].count() for n in loads.REPORT_INPUTS}
    broken = dict(sources, tickets=sources["tickets"].drop("passenger_id"))
    with pytest.raises(SchemaError, match="tickets.*passenger_id"):
        loads.load_report_inputs(broken, f"{out}/broken")
    assert not os.path.exists(f"{out}/broken")
    wrong_type = dict(sources, ticket_flights=sources["ticket_flights"].withColumn("amount", F.lit("cheap")))
    with pytest.raises(SchemaError, match="ticket_flights.*amount"):
        loads.load_report_inputs(wrong_type, f"{out}/wrong")
    assert not os.path.exists(f"{out}/wrong")


def test_apply_updates_rewrites_only_changed_partitions(spark, duck, out):
    root = sf_dir("sf0.01")
    register_views(duck, root, ["flights", "flight_updates"])
    t = Tables(spark, root=root)
    target = f"{out}/live"
    loads.write_by_date(loads.with_departure_date(t.flights), target)
    before = {p: sorted(os.listdir(f"{target}/{p}")) for p in _partitions(target)}
    got = updates.apply_updates_to_date_partitions(target, t.flight_updates)
    assert_matches_sql(got, duck, S.UPDATED_FLIGHTS_BY_DATE_SQL)
    after = {p: sorted(os.listdir(f"{target}/{p}")) for p in _partitions(target)}
    untouched = [p for p in before if p in after and before[p] == after[p]]
    assert untouched, "every partition was rewritten"
    # Updates only change flights from the snapshot on, so August partitions keep their files.
    assert all(after[p] == before[p] for p in before if p.startswith("actual_departure_date=2016-08"))
    again = updates.apply_updates_to_date_partitions(target, t.flight_updates)
    assert rows_of(again) == rows_of(got)
