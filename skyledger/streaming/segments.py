"""Streaming ingest of segment files with validation and quarantine.

Segment files land in a folder and are read with the declared schema; the
file source records which files each micro-batch took, so a restart never
reads a file twice.  Each micro-batch is checked like the batch load (known
ticket, known flight, amount, fare class); valid rows are stored in canonical
form with exact repeats kept once, also across files (streaming
de-duplication), and every invalid occurrence goes to the quarantine with its
reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.quality import validate_ticket_flights
from skyledger.schema import declared_schema
from skyledger.streaming.runtime import read_files, run, start

SEGMENT_SCHEMA = declared_schema("ticket_flights")
def ingest_ticket_flights(spark: SparkSession, source: str, tickets: DataFrame, flights: DataFrame, clean: str,
                          quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          **trigger) -> None:
    """Validate segment files as they land; write clean rows once and quarantine invalid ones.

    Validation joins each micro-batch with the static tickets and flights keys.
    Clean rows are de-duplicated in Spark's state store, so a repeat landing
    in a later file adds nothing, and both outputs are exactly-once Parquet
    file sinks with their own checkpoints.
    """
    columns = SEGMENT_SCHEMA.fieldNames()

    def checked_stream() -> DataFrame:
        stream = read_files(spark, source, SEGMENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
        return validate_ticket_flights(stream, tickets, flights)

    valid = checked_stream().filter("valid").select(*columns).dropDuplicates(columns)
    clean_writer = valid.writeStream.format("parquet").option("path", clean).option(
        "checkpointLocation", f"{checkpoint}/clean")
    run(start(clean_writer.outputMode("append"), **trigger))
    invalid = checked_stream().filter(~F.col("valid")).drop("valid")
    quarantine_writer = invalid.writeStream.format("parquet").option("path", quarantine).option(
        "checkpointLocation", f"{checkpoint}/quarantine")
    run(start(quarantine_writer.outputMode("append"), **trigger))
