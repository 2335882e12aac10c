"""Column functions and relational operators on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.functions import canonical_fare, duration_minutes, format_hours_minutes, local_date, name_normal_form
from skyledger.functions.durations import format_hms
from skyledger.functions.localtime import local_month_range, parse_offset
from skyledger.operators import not_in_filter, rows_at_extreme, top_per_group
from skyledger.operators.multisets import fingerprint_aggs, repeated_multisets

UTC = dt.timezone.utc


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_duration_minutes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [("02:35:59",), ("25:10:00",), ("0:05",), ("00:60:00",), ("junk",), ("",), ("n/a",),
                ("--:--:--",), ("-01:00:00",), ("1 day 00:05:00",), (" 01:00:00",), (None,),
                ("123456789012:00:00",)]
        df = spark.createDataFrame(rows, "d STRING").select(duration_minutes("d").alias("m"))
        got = [r["m"] for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == [155, 1510, 5, None, None, None, None, None, None, None, None, None, 123456789012 * 60]


def test_format_hours_minutes_and_hms(spark):
    df = spark.createDataFrame([(605,), (0,), (61,), (100000,)], "m LONG")
    assert [r[0] for r in df.select(format_hours_minutes("m")).collect()] == ["10:5:00", "0:0:00", "1:1:00",
                                                                              "1666:40:00"]
    secs = spark.createDataFrame([(7559,), (90061,), (-61,)], "s LONG")
    assert [r[0] for r in secs.select(format_hms(F.col("s"))).collect()] == ["02:05:59", "25:01:01", "-00:01:01"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_date_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.datetime(2016, 9, 12, 21, 30, tzinfo=UTC),), (dt.datetime(2016, 9, 12, 20, 59, tzinfo=UTC),),
                (None,)]
        df = spark.createDataFrame(rows, "t TIMESTAMP").select(local_date("t").alias("d"))
        got = [r["d"] for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2016, 9, 13), dt.date(2016, 9, 12), None]


def test_month_range_and_offsets():
    start, end, days = local_month_range(2016, 9, "+03:00")
    assert start.astimezone(UTC) == dt.datetime(2016, 8, 31, 21, 0, tzinfo=UTC)
    assert end.astimezone(UTC) == dt.datetime(2016, 9, 30, 21, 0, tzinfo=UTC)
    assert days == 30
    assert local_month_range(2016, 12, "Z")[2] == 31
    assert parse_offset("UTC+3").utcoffset(None) == dt.timedelta(hours=3)
    assert parse_offset("-0530").utcoffset(None) == -dt.timedelta(hours=5, minutes=30)
    with pytest.raises(ValueError):
        parse_offset("Europe/Moscow")


def test_canonical_fare_and_names(spark):
    fares = spark.createDataFrame([("economy",), ("Economy ",), ("BUSINESS",), ("\tComfort\n",), ("First",),
                                   (None,)], "f STRING")
    assert [r[0] for r in fares.select(canonical_fare("f")).collect()] == [
        "Economy", "Economy", "Business", "Comfort", "Other", "Other"]
    assert [r[0] for r in fares.select(canonical_fare("f", other=None)).collect()][-2:] == [None, None]
    # Made-up passenger names: one spelling with a combining accent, one precomposed, odd spacing and case.
    names = spark.createDataFrame([("  Ann  Élise ",), ("ANN ÉLISE",), ("ann\télise",), (None,)],
                                  "n STRING")
    got = [r[0] for r in names.select(name_normal_form("n")).collect()]
    assert got[:3] == ["ANN ÉLISE"] * 3 and got[3] is None


def test_rows_at_extreme_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 1), ("d", None)], "k STRING, m INT")
    assert sorted(r["k"] for r in rows_at_extreme(df, "m", "min").collect()) == ["b", "c"]
    assert [r["k"] for r in rows_at_extreme(df, "m", "max").collect()] == ["a"]
    assert rows_at_extreme(df.limit(0), "m").count() == 0


def test_top_per_group(spark):
    df = spark.createDataFrame([("x", "a", 5), ("x", "b", 5), ("x", "c", 9), ("x", "d", 1), ("y", "e", 2)],
                               "g STRING, k STRING, m INT")
    got = top_per_group(df, ["g"], [F.col("m").desc(), F.col("k").asc()], 2).select("g", "rank", "k").collect()
    assert sorted(tuple(r) for r in got) == [("x", 1, "c"), ("x", 2, "a"), ("y", 1, "e")]


def test_not_in_filter_null_rules(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "c STRING")
    right = spark.createDataFrame([("a",)], "c STRING")
    with_null = spark.createDataFrame([("a",), (None,)], "c STRING")
    empty = right.limit(0)
    assert sorted(r[0] for r in not_in_filter(left, "c", right, "c").collect()) == ["b"]
    assert not_in_filter(left, "c", with_null, "c").count() == 0
    assert Counter(r[0] for r in not_in_filter(left, "c", empty, "c").collect()) == Counter(["a", "b", None])


def _parties(spark, rows):
    members = spark.createDataFrame(rows, "k STRING, i STRING")
    fp = members.groupBy("k").agg(*fingerprint_aggs("i"))
    return fp, members.filter(F.col("i").isNotNull())


def test_repeated_multisets_exact(spark):
    rows = [("b1", "p1"), ("b1", "p2"), ("b2", "p2"), ("b2", "p1"), ("b3", "p1"), ("b3", "p1"),
            ("b4", "p1"), ("b4", "p1"), ("b5", "p1"), ("b6", "p1"), ("b6", "p2"), ("b6", "p2"), ("b7", None)]
    fp, members = _parties(spark, rows)
    got = sorted(tuple(r) for r in repeated_multisets(fp, members, "k", "i").select("rep", "keys").collect())
    assert got == [("b1", 2), ("b3", 2)]


def test_repeated_multisets_resolves_fingerprint_collisions(spark):
    rows = [("b1", "p1"), ("b1", "p2"), ("b2", "p3"), ("b2", "p4"), ("b3", "p2"), ("b3", "p1"), ("b4", "p4"),
            ("b4", "p3"), ("b5", "p9"), ("b5", "p8")]
    _, members = _parties(spark, rows)
    # Give every booking the same fingerprint, as a hash collision would.
    forced = members.select("k").distinct().select(
        "k", F.lit(2).cast("long").alias("size"), F.lit(7).cast("decimal(38,0)").alias("h1"),
        F.lit(7).cast("decimal(38,0)").alias("h2"))
    got = sorted(tuple(r) for r in repeated_multisets(forced, members, "k", "i").select("rep", "keys").collect())
    assert got == [("b1", 2), ("b2", 2)]
