"""Stream plumbing: sources, stable checkpoint and table locations, and replay-safe batch tables.

Streams read files as they land in a folder (or a glob).  Progress lives in a
checkpoint folder that must survive restarts, so its location is derived from
the session's ``spark.checkpoint.dir`` setting plus the job name, never from a
per-run temporary folder.

``BatchTable`` is the sink for ``foreachBatch`` jobs: micro-batch ``n`` is
written to its own ``batch_id=n`` partition with overwrite, so a batch replayed
after a failure replaces its own earlier attempt instead of adding rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def source_key(source: str) -> str:
    """A short stable name for a source path, used to keep state of different sources apart."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints: ``spark.checkpoint.dir``, else ``<warehouse>/_checkpoints``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/skyledger-streams"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def read_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files under ``path`` (a folder or a glob) with a declared schema; each file is read once."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start(writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``: drain what is available now, or run on a schedule."""
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time or "1 minute").start()


class BatchTable:
    """A Parquet table written one micro-batch per ``batch_id`` partition, replay-safe."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or only those of batches before ``before``; empty when nothing was written yet."""
        full = StructType(list(self.schema.fields)).add("batch_id", "long")
        try:
            df = self.spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        return df

    def rows(self) -> DataFrame:
        return self.read().drop("batch_id")
