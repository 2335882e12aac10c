"""Reading the airline tables from Parquet folders or the catalog.

A ``Tables`` object names where the tables live, either a folder holding
``<name>.parquet`` or a catalog database with an optional name prefix, and
hands out lazy DataFrames.  Reading twice gives two scans of the same files;
Spark's exchange reuse shares them when both land in one plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Tables:
    """Lazy access to named tables under one root.

    ``root`` is a folder (local, HDFS, object store) holding ``<name>.parquet``
    entries; alternatively ``database`` names a catalog database whose tables
    are ``<prefix><name>``.
    """

    spark: SparkSession
    root: str | None = None
    database: str | None = None
    prefix: str = ""
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, name, root=self.root, database=self.database,
                                           prefix=self.prefix, fmt=self.fmt)
        return self._cache[name]


def read_table(spark: SparkSession, name: str, root: str | None = None, database: str | None = None,
               prefix: str = "", fmt: str = "parquet") -> DataFrame:
    """Read one table lazily from ``root/<name>.<fmt>`` or the catalog table ``database.<prefix><name>``."""
    if root is not None:
        return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")
    qualified = f"{database}.{prefix}{name}" if database else f"{prefix}{name}"
    return spark.table(qualified)
