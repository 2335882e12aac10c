"""Edge cases of the report questions on tiny tables built here.

Every table below is invented for the test, each shaped to pin one rule.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

import pytest

from skyledger.plans import report
from skyledger.plans.report import FLIGHT_COLUMNS, ReportInputs

UTC = dt.timezone.utc
FLIGHT_SCHEMA = ("flight_id BIGINT, status STRING, aircraft_code STRING, departure_city STRING, arrival_city STRING, "
                 "actual_departure TIMESTAMP, scheduled_duration STRING, actual_duration STRING")


def _tables(spark, tickets=(), segments=(), flights=(), routes=(), airports=(), aircrafts=()):
    return {
        "tickets": spark.createDataFrame(list(tickets), "ticket_no STRING, book_ref STRING, passenger_id STRING, "
                                                        "passenger_name STRING, contact_data STRING"),
        "ticket_flights": spark.createDataFrame(
            [(t, f, None if a is None else decimal.Decimal(a)) for t, f, a in segments],
            "ticket_no STRING, flight_id BIGINT, amount DECIMAL(10,2)"),
        "flights": spark.createDataFrame([tuple(dict(zip(FLIGHT_COLUMNS, [None] * 8), **f).values()) for f in flights],
                                         FLIGHT_SCHEMA),
        "routes": spark.createDataFrame(list(routes), "departure_city STRING, arrival_city STRING"),
        "airports": spark.createDataFrame(list(airports), "airport_name STRING, city STRING"),
        "aircrafts": spark.createDataFrame(list(aircrafts), "aircraft_code STRING, model STRING"),
    }


def _answer(tables, qid, params=report.ReportParams()):
    df = report.questions(ReportInputs.from_tables(tables), params)[qid]
    return sorted((r["response"] for r in df.collect()), key=lambda v: (v is None, v))


def test_same_party_in_three_largest_bookings(spark):
    tickets = [(f"T{b}{p}", f"B{b}", f"P{p}", "X", None) for b in (1, 2, 3) for p in ((1, 2, 3) if b != 2 else
                                                                                    (3, 1, 2))]
    tickets += [("T41", "B4", "P9", "X", None)]
    assert _answer(_tables(spark, tickets=tickets), 3) == ["1"]


def test_null_document_counts_for_manifest_not_party(spark):
    tickets = [("T1", "B1", "P1", "A", "c"), ("T2", "B1", "P2", "B", None), ("T3", "B1", "P3", "C", "c"),
               ("T4", "B1", None, "D", "c")]
    t = _tables(spark, tickets=tickets)
    assert _answer(t, 1) == ["3"]
    assert _answer(t, 4) == ["B1|D|c", "B1|P1|A|c", "B1|P2|B", "B1|P3|C|c"]


def test_arrived_flight_without_actual_duration_lowers_minutes(spark):
    flights = [{"flight_id": 1, "status": "Arrived", "scheduled_duration": "01:00:00", "actual_duration": "01:10:00"},
               {"flight_id": 2, "status": "Arrived", "scheduled_duration": "02:00:00", "actual_duration": None}]
    assert _answer(_tables(spark, flights=flights), 16) == ["-110"]


def test_daily_departures_truncate(spark):
    base = dt.datetime(2016, 9, 1, 0, 0, tzinfo=UTC)
    flights = [{"flight_id": i, "status": "Arrived", "departure_city": "Москва",
                "actual_departure": base + dt.timedelta(hours=6 * i)} for i in range(59)]
    assert _answer(_tables(spark, flights=flights), 20) == ["1"]


def test_lowest_spenders_ignore_all_null_amounts_and_keep_null_document(spark):
    tickets = [("T1", "B1", None, "NOBODY", None), ("T2", "B2", "P2", "ANN", "c2"), ("T3", "B3", "P3", "BOB", None)]
    segments = [("T1", 1, "10.00"), ("T1", 1, None), ("T2", 1, "50.00"), ("T3", 1, None)]
    flights = [{"flight_id": 1, "status": "Arrived"}]
    got = _answer(_tables(spark, tickets=tickets, segments=segments, flights=flights), 8)
    assert got == ["NOBODY|10.00", "NOBODY|10.00"]


def test_ties_go_to_the_smallest_key_for_any_partitioning(spark):
    flights = [{"flight_id": i, "status": "Arrived", "aircraft_code": code,
                "actual_departure": dt.datetime(2016, 9, day, 12, tzinfo=UTC)}
               for i, (code, day) in enumerate([("B2", 3), ("A1", 3), ("B2", 1), ("A1", 1)])]
    aircrafts = [("A1", "First"), ("B2", "Second")]
    segments = [("T1", 0, "100.00"), ("T2", 1, "100.00")]
    t = _tables(spark, flights=flights, aircrafts=aircrafts, segments=segments)
    for parts in (1, 4):
        shuffled = {k: v.repartition(parts) for k, v in t.items()}
        assert _answer(shuffled, 14) == ["First"]
        assert _answer(shuffled, 18) == ["0"]
        assert _answer(shuffled, 19) == ["2016-09-01"]


@pytest.mark.parametrize("routes,expected", [
    ([("Москва", "Казань"), ("Москва", None)], []),
    ([("Казань", "Москва")], ["Казань", "Сочи"]),
])
def test_no_direct_route_from_null_rules(spark, routes, expected):
    airports = [("SVO", "Москва"), ("KZN", "Казань"), ("AER", "Сочи")]
    assert _answer(_tables(spark, routes=routes, airports=airports), 13) == expected


def test_report_groups_bookings_and_passengers_once(spark):
    """Questions read the kept figures per booking and per passenger instead of grouping all tickets again."""
    inputs = ReportInputs.from_tables(_tables(spark)).persist()
    try:
        asked = report.questions(inputs)
        plans = {q: asked[q]._jdf.queryExecution().optimizedPlan().toString() for q in (1, 2, 4, 8, 9)}
    finally:
        inputs.unpersist()
    assert {q: p for q, p in plans.items() if re.search(r"Aggregate \[(book_ref|passenger_id)#\d+\]", p)} == {}
