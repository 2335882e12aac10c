"""The whole report over a small hand-made airline, against answers worked out by hand.

The eight flights, eight tickets and eleven segments below are invented for
the test; each row exists to pin one rule (ties, NULL fields, local dates,
seconds dropped from durations, a route taken in one direction only).
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import pytest

from skyledger.plans import report
from skyledger.sources.sinks import read_back

UTC = dt.timezone.utc


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


FLIGHTS = [
    (1, "PG1", "Arrived", "SU9", "Москва", "Санкт-Петербург", "2016-09-12 06:00:00",
     "00:50:00", "00:55:00"),
    (2, "PG2", "Arrived", "SU9", "Санкт-Петербург", "Сочи", "2016-09-12 21:30:00", "03:00:00",
     "03:05:59"),
    (3, "PG3", "Departed", "CN1", "Санкт-Петербург", "Москва", "2016-09-13 10:00:00", "00:50:00",
     None),
    (4, "PG4", "Arrived", "SU9", "Санкт-Петербург", "Казань", "2016-09-13 21:30:00", "03:00:00",
     "02:55:00"),
    (5, "PG5", "Arrived", "773", "Москва", "Новосибирск", "2016-09-14 05:00:00", "04:00:00",
     "04:10:00"),
    (6, "PG6", "Cancelled", "773", "Москва", "Казань", None, "01:30:00", None),
    (7, "PG7", "Scheduled", "CN1", "Казань", "Москва", None, "01:30:00", None),
    (8, "PG8", "Arrived", "773", "Новосибирск", "Москва", "2016-09-15 05:00:00", "04:00:00",
     "03:50:00"),
]
TICKETS = [("T1", "B1", "P1", "ANN", "c1"), ("T2", "B1", "P2", "BOB", None),
           ("T3", "B1", "P3", "CAT", "c3"), ("T4", "B2", "P3", "CAT", "c3"),
           ("T5", "B2", "P1", "ANN", "c1"), ("T6", "B2", "P2", "BOB", None),
           ("T7", "B3", "P4", "DAN", "c4"), ("T8", "B4", "P5", "EVE", "c5")]
SEGMENTS = [("T1", 5, "300.00"), ("T1", 8, "300.00"), ("T2", 5, "300.00"), ("T3", 5, "300.00"),
            ("T4", 1, "100.00"), ("T5", 2, "150.00"), ("T6", 8, "300.00"), ("T7", 3, "40.00"),
            ("T7", 7, "60.00"), ("T7", 6, "950.00"), ("T8", 4, "120.00")]
AIRPORTS = [("SVO", "Москва"), ("DME", "Москва"), ("LED", "Санкт-Петербург"), ("KZN", "Казань"),
            ("AER", "Сочи"), ("OVB", "Новосибирск")]
AIRCRAFTS = [("773", "Wide"), ("SU9", "Regional"), ("CN1", "Light")]

EXPECTED = """1,3
2,2
3,1
4,B1|P1|ANN|c1
4,B1|P2|BOB
4,B1|P3|CAT|c3
4,B2|P1|ANN|c1
4,B2|P2|BOB
4,B2|P3|CAT|c3
5,4
6,3
7,3
8,P4|DAN|c4|100.00
8,P4|DAN|c4|100.00
9,P1|ANN|c1|11:5:00
10,Москва
11,Казань
11,Новосибирск
12,Казань|Новосибирск
12,Казань|Санкт-Петербург
12,Казань|Сочи
12,Москва|Сочи
12,Новосибирск|Санкт-Петербург
12,Новосибирск|Сочи
13,Сочи
14,Regional
15,Wide
16,5
17,Москва
17,Сочи
18,5
19,2016-09-12
20,0
21,Новосибирск"""


@pytest.fixture(scope="module")
def golden(spark):
    flights = spark.createDataFrame(
        [(f[0], f[1], f[2], f[3], f[4], f[5], ts(f[6]), f[7], f[8]) for f in FLIGHTS],
        "flight_id BIGINT, flight_no STRING, status STRING, aircraft_code STRING, departure_city STRING, "
        "arrival_city STRING, actual_departure TIMESTAMP, scheduled_duration STRING, actual_duration STRING",
    )
    routes = flights.select("departure_city", "arrival_city").unionByName(
        spark.createDataFrame([("Казань", "Москва")], "departure_city STRING, arrival_city STRING"))
    return {
        "flights": flights,
        "routes": routes,
        "tickets": spark.createDataFrame(TICKETS, "ticket_no STRING, book_ref STRING, passenger_id STRING, "
                                                  "passenger_name STRING, contact_data STRING"),
        "ticket_flights": spark.createDataFrame([(t, f, decimal.Decimal(a)) for t, f, a in SEGMENTS],
                                                "ticket_no STRING, flight_id BIGINT, amount DECIMAL(10,2)"),
        "airports": spark.createDataFrame(AIRPORTS, "airport_name STRING, city STRING"),
        "aircrafts": spark.createDataFrame(AIRCRAFTS, "aircraft_code STRING, model STRING"),
    }


def expected_rows():
    pairs = (line.split(",", 1) for line in EXPECTED.splitlines())
    return Counter((int(qid), response) for qid, response in pairs)


def test_report_rows(golden):
    got = Counter((r["id"], r["response"]) for r in report.report_rows(golden).collect())
    assert got == expected_rows()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_report_ignores_session_zone(spark, golden, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = Counter((r["id"], r["response"]) for r in report.report_rows(golden).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == expected_rows()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_report_ignores_ansi_mode(spark, golden, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = Counter((r["id"], r["response"]) for r in report.report_rows(golden).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert got == expected_rows()


def test_build_report_stores_and_replaces(spark, golden, scratch):
    target = os.path.join(scratch, "golden_report")
    first = report.build_report(golden, target)
    assert first.columns == ["id", "response"]
    assert Counter((r["id"], r["response"]) for r in first.collect()) == expected_rows()
    again = report.build_report(golden, target)
    assert Counter((r["id"], r["response"]) for r in again.collect()) == expected_rows()


def test_failed_question_leaves_table_unchanged(spark, golden, scratch):
    target = os.path.join(scratch, "guarded_report")
    report.build_report(golden, target)
    broken = dict(golden)
    # A duration that makes the ANSI cast fail would be silent here, so break a question outright:
    # a flights table whose status column holds an unparseable date forces a runtime error.
    from pyspark.sql import functions as F

    broken["flights"] = golden["flights"].withColumn(
        "actual_departure", F.expr("CASE WHEN flight_id = 1 THEN raise_error('source went away') "
                                   "ELSE actual_departure END"))
    with pytest.raises(Exception):
        report.build_report(broken, target)
    kept = read_back(spark, target)
    assert Counter((r["id"], r["response"]) for r in kept.collect()) == expected_rows()


def test_empty_tables(spark, golden):
    empty = {name: df.limit(0) for name, df in golden.items()}
    got = Counter((r["id"], r["response"]) for r in report.report_rows(empty).collect())
    assert got == Counter({(1, None): 1, (2, "0"): 1, (3, "0"): 1, (5, None): 1, (6, None): 1, (7, None): 1,
                           (16, None): 1, (20, "0"): 1})
