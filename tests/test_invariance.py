"""Answers do not depend on input order, partition counts or shuffle width."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import HUB_PARAMS
from skyledger.plans import report
from skyledger.sources.tables import Tables
from tests.conftest import sf_dir

TABLES = ["tickets", "ticket_flights", "flights", "routes", "airports", "aircrafts"]


def _rows(tables):
    return Counter((r["id"], r["response"]) for r in report.report_rows(tables, HUB_PARAMS).collect())


@pytest.fixture(scope="module")
def base(spark):
    t = Tables(spark, root=sf_dir("odd"))
    return {n: t[n] for n in TABLES}


@pytest.fixture(scope="module")
def expected(base):
    return _rows(base)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_report_ignores_input_partitioning(spark, base, expected, parts):
    shuffled = {n: df.repartition(parts, F.rand(seed=parts)) for n, df in base.items()}
    assert _rows(shuffled) == expected


@pytest.mark.parametrize("width", ["1", "5", "64"])
def test_report_ignores_shuffle_width(spark, base, expected, width):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", width)
    try:
        assert _rows(base) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_segment_maxima_are_ordered(expected):
    value = {qid: int(resp) for qid, resp in expected if qid in (5, 6, 7)}
    assert value[6] <= value[5] and value[6] <= value[7]


def test_building_the_report_starts_no_job(spark):
    t = Tables(spark, root=sf_dir("sf0.01"))
    tables = {n: t[n] for n in TABLES}
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "build plans without running them")
    try:
        rows = report.report_rows(tables, HUB_PARAMS)
        rows.schema
        ran = tracker.getJobIdsForGroup("plan-only")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert ran == []
