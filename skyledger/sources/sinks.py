"""Writing results: whole-table replacement, date-partitioned tables and lineage cuts.

A target is either a path (anything containing ``/`` or ``:``) or a catalog
table name.  Replacing a table runs the producing plan to completion first,
through a reliable checkpoint in the cluster's checkpoint folder, so a failing
query leaves the old table untouched; only then is the table overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def is_path(target: str) -> bool:
    return "/" in target or ":" in target


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``; registered with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` once and cut its lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_back(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target) if is_path(target) else spark.table(target)


def replace_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  atomic: bool = True, location: str | None = None) -> None:
    """Replace ``target`` with the rows of ``df``.

    With ``atomic`` the rows are computed and checkpointed before the old table
    is touched, so a failure while computing leaves it as it was.  A catalog
    table given a ``location`` is stored there as an external table, which a
    later session can replace even when its catalog has forgotten the table.
    """
    data = materialize(df) if atomic else df
    writer = data.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(target):
        writer.format(fmt).save(target)
    else:
        if location:
            writer = writer.option("path", location)
        writer.format(fmt).saveAsTable(target)


def replace_partitions(df: DataFrame, target: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite); others stay untouched."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if is_path(target):
        writer.partitionBy(*partition_by).format(fmt).save(target)
    else:
        writer.insertInto(target, overwrite=True)
