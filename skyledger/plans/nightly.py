"""The whole nightly run: current flights, clean segments, the warehouse tables and the report on them.

Each run writes a folder of its own and, last of all, a record that it is
complete.  Readers take the folder of the last recorded run, so all tables and
the report change at one moment, and a run that failed anywhere changes nothing.
Folders of earlier runs stay; whoever no longer needs them may delete them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.loads import PARTITION_COLUMN, load_flights_by_date
from skyledger.plans.quality import clean_rows, quarantine_rows, validate_ticket_flights
from skyledger.plans.report import ReportParams, build_report
from skyledger.plans.updates import merge_flight_updates
from skyledger.sources.sinks import materialize, read_back

# Tables that the warehouse takes over as they are.
COPIED = ("tickets", "routes", "airports", "aircrafts")

RUN_SCHEMA = "run BIGINT, folder STRING"


def last_run(spark: SparkSession, warehouse: str) -> tuple[int, str | None]:
    """Number and folder of the last complete run; (0, None) before the first."""
    try:
        last = spark.read.schema(RUN_SCHEMA).parquet(f"{warehouse}/complete_runs").orderBy(F.desc("run")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.run, last.folder) if last else (0, None)


def read_current(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A table of the last complete run: a warehouse table, ``report_results`` or a quarantine."""
    _, folder = last_run(spark, warehouse)
    if folder is None:
        raise LookupError(f"no complete run in {warehouse}")
    return read_back(spark, f"{warehouse}/{folder}/{table}")


def refresh_and_report(sources, warehouse: str, params: ReportParams = ReportParams()) -> DataFrame:
    """Refresh the warehouse from ``sources`` and answer the report from it: (id, response).

    ``sources`` gives the tables by name.  Flights take their latest status and
    times from ``flight_updates`` and are stored by local departure date.  Valid
    segments are stored once each.  ``flight_updates_quarantine`` keeps updates
    for unknown flights, ``ticket_flights_quarantine`` the rejected segments with
    their reasons.  Running again gives the same tables and the same report.
    Only one run may work at a time.
    """
    spark = sources["flights"].sparkSession
    number, _ = last_run(spark, warehouse)
    folder = f"run={number + 1}-{uuid.uuid4().hex}"
    path = f"{warehouse}/{folder}"

    for name in COPIED:
        sources[name].write.parquet(f"{path}/{name}")
    stored = {name: read_back(spark, f"{path}/{name}") for name in COPIED}

    flights, unknown = merge_flight_updates(sources["flights"], sources["flight_updates"])
    unknown.write.parquet(f"{path}/flight_updates_quarantine")
    stored["flights"] = load_flights_by_date(flights, f"{path}/flights", params.offset)

    checked = materialize(validate_ticket_flights(sources["ticket_flights"], stored["tickets"],
                                                  stored["flights"].drop(PARTITION_COLUMN)))
    quarantine_rows(checked).write.parquet(f"{path}/ticket_flights_quarantine")
    clean_rows(checked).write.parquet(f"{path}/ticket_flights")
    stored["ticket_flights"] = read_back(spark, f"{path}/ticket_flights")

    build_report(stored, f"{path}/report_results", params)
    spark.createDataFrame([(number + 1, folder)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{warehouse}/complete_runs")
    return read_current(spark, warehouse, "report_results")
