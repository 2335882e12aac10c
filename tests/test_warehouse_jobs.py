"""Nightly loads, changes of the report and the segment facts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import new_bookings, report_changes, segment_facts, updates
from skyledger.plans.report import build_report
from skyledger.sources.tables import Tables
from tests.conftest import register_views, sf_dir
from tests.helpers import assert_matches_sql, rows_of


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, root=sf_dir("sf0.001"))


def test_a_load_adds_only_what_is_new_also_after_a_stop(spark, t, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "warehouse")
    sources = {n: t[n] for n in new_bookings.KEYS}
    early = t.bookings.filter("book_date < '2016-09-20'")
    tickets = t.tickets.join(early, "book_ref", "left_semi").select(*t.tickets.columns)
    first = {"bookings": early, "tickets": tickets,
             "ticket_flights": t.ticket_flights.join(tickets, "ticket_no", "left_semi").select(*t.ticket_flights.columns)}
    result = lambda df: {r.table_name: (r.old_rows, r.new_rows) for r in df.collect()}
    old = {n: df.count() for n, df in first.items()}
    assert result(new_bookings.load_new_bookings(first, warehouse)) == {n: (0, old[n]) for n in old}

    read = new_bookings.read_loaded

    def stop_at_segments(spark, warehouse, like, table):
        if table == "ticket_flights":
            raise KeyboardInterrupt
        return read(spark, warehouse, like, table)

    with monkeypatch.context() as m:
        m.setattr(new_bookings, "read_loaded", stop_at_segments)
        with pytest.raises(KeyboardInterrupt):
            new_bookings.load_new_bookings(sources, warehouse)
    assert rows_of(read(spark, warehouse, t.tickets, "tickets")) == rows_of(tickets)

    every = {n: df.count() for n, df in sources.items()}
    assert result(new_bookings.load_new_bookings(sources, warehouse)) == {n: (old[n], every[n] - old[n]) for n in old}
    assert result(new_bookings.load_new_bookings(sources, warehouse)) == {n: (every[n], 0) for n in old}
    for name, source in sources.items():
        assert rows_of(read(spark, warehouse, source, name)) == rows_of(source)


def test_changed_answers_are_the_difference_of_two_reports(spark, t, tmp_path):
    answers = lambda tables, name: Counter(map(tuple, build_report(tables, str(tmp_path / name), jobs.HUB_PARAMS).collect()))
    tables = {n: t[n] for n in ("tickets", "ticket_flights", "flights", "routes", "airports", "aircrafts", "flight_updates")}
    old = answers(tables, "old")
    new = answers(tables | {"flights": updates.merge_flight_updates(t.flights, t.flight_updates)[0]}, "new")
    found = report_changes.report_changes_after_updates(tables, str(tmp_path / "stored"), jobs.HUB_PARAMS).collect()
    expected = {(*k, old[k], new[k]) for k in old | new if old[k] != new[k]}
    assert expected
    assert Counter(map(tuple, found)) == Counter(expected)
    assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "stored")).collect())) == new


def test_segment_facts_replace_the_whole_table(spark, duck, tmp_path):
    target, root = str(tmp_path / "facts"), sf_dir("odd")
    register_views(duck, root, ["ticket_flights", "tickets", "bookings", "flights", "aircrafts", "boarding_passes"])
    tables = Tables(spark, root=root)
    assert_matches_sql(segment_facts.build_segment_facts(tables, target), duck, segment_facts.SEGMENT_FACTS_SQL)
    names = ("ticket_flights", "tickets", "bookings", "flights", "aircrafts", "boarding_passes")
    fewer = {n: tables[n] for n in names} | {"ticket_flights": tables.ticket_flights.filter(F.col("flight_id") == 1)}
    assert segment_facts.build_segment_facts(fewer, target).select("departure_date").distinct().count() == 1
    assert len([d for d in os.listdir(target) if d.startswith("departure_date=")]) == 1
