"""What the status feed changes in the booking report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.report import ReportInputs, ReportParams, build_report, questions, stack
from skyledger.plans.updates import merge_flight_updates
from skyledger.sources.sinks import materialize

# Questions whose answers depend on flights; the feed leaves all others as they are.
ABOUT_FLIGHTS = (8, 9, *range(14, 22))


def report_changes_after_updates(tables, target: str, params: ReportParams = ReportParams()) -> DataFrame:
    """Apply the status feed, replace the stored report, and return what changed: (id, response, old_rows, new_rows).

    ``tables`` gives the report's tables and ``flight_updates`` by name.  An
    answer is listed when the number of its rows differs between the report on
    the flights as they were and the new one, so a changed text gives two rows.
    NULL is an answer like any other.
    """
    names = ("tickets", "ticket_flights", "routes", "airports", "aircrafts")
    current = {n: tables[n] for n in names} | {
        "flights": materialize(merge_flight_updates(tables["flights"], tables["flight_updates"])[0])}
    inputs = ReportInputs.from_tables(tables).persist()
    try:
        before = questions(inputs, params)
        old = materialize(stack({q: before[q] for q in ABOUT_FLIGHTS}))
    finally:
        inputs.unpersist()
    new = build_report(current, target, params).filter(F.col("id").isin(*ABOUT_FLIGHTS))
    both = old.select("*", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        new.select("*", F.lit(0).alias("old"), F.lit(1).alias("new")))
    rows = both.groupBy("id", "response").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"))
    return rows.filter("old_rows != new_rows")
