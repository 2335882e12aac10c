"""Adding only new bookings, with their tickets and segments, to the warehouse.

The warehouse keeps each load's rows in a folder of its own and, written last,
one record of the load.  Readers take the recorded loads only, so the three
tables change together, and what a stopped run had written is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What tells whether a row is in the warehouse already.
KEYS = {"bookings": ["book_ref"], "tickets": ["ticket_no"], "ticket_flights": ["ticket_no", "flight_id"]}

LOAD_SCHEMA = "load STRING, table_name STRING, old_rows BIGINT, new_rows BIGINT"


def recorded_loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per finished load and table: (load, table_name, old_rows, new_rows)."""
    try:
        return spark.read.schema(LOAD_SCHEMA).parquet(f"{warehouse}/loads")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOAD_SCHEMA)


def read_loaded(spark: SparkSession, warehouse: str, like: DataFrame, table: str) -> DataFrame:
    """A warehouse table, whose columns are those of ``like``."""
    # One row for each load, so as many as there were nights.
    loads = [r.load for r in recorded_loads(spark, warehouse).filter(F.col("table_name") == table).collect()]
    if not loads:
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(*(f"{warehouse}/{table}/{load}" for load in loads))


def load_new_bookings(sources: Mapping[str, DataFrame], warehouse: str) -> DataFrame:
    """Add every row of the source tables that the warehouse lacks: (table_name, old_rows, new_rows).

    ``sources`` holds ``bookings``, ``tickets`` and ``ticket_flights``.  A row is
    new when its key is not in the warehouse, so late bookings, tickets without
    a booking and segments without a ticket are loaded, too; rows that a source
    repeats are all kept.  Running again adds nothing, and a run that stopped
    anywhere before its record was written can simply be repeated.  Only one
    load may run at a time.
    """
    spark = next(iter(sources.values())).sparkSession
    load = uuid.uuid4().hex
    counts = []
    for table, keys in KEYS.items():
        source = sources[table]
        held = read_loaded(spark, warehouse, source, table)
        same = [source[k].eqNullSafe(F.col(f"__{k}")) for k in keys]
        new = source.join(held.select(*(F.col(k).alias(f"__{k}") for k in keys)), same, "left_anti")
        new.write.parquet(f"{warehouse}/{table}/{load}")
        # Both are counted from the footers of the files.
        counts.append((load, table, held.count(), spark.read.schema(source.schema).parquet(f"{warehouse}/{table}/{load}").count()))
    record = spark.createDataFrame(counts, LOAD_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{warehouse}/loads")
    return record.drop("load")
