"""Reading relational sources over JDBC in parallel.

A plain ``spark.read.jdbc(url, table)`` reads the whole relation in one task.
``read_jdbc`` splits the read into ``num_partitions`` range queries on a
numeric, date or timestamp column, so each executor pulls a slice.  Bounds
come from the caller or from one ``min``/``max`` aggregate pushed to the database.
Credentials travel only in the connection properties and are never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised subquery with an alias) from ``url``.

    With ``partition_column`` and ``num_partitions`` the read is split into that
    many range slices; every row is read exactly once, NULL keys included
    (they go to the first slice).
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if not partition_column or not num_partitions or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        # MIN and MAX are pushed to the database, which quotes the column as its dialect needs.
        whole = spark.read.format("jdbc").options(**props).option("url", url).option("dbtable", table)
        bounds = whole.option("pushDownAggregate", "true").load().agg(
            F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")
        ).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound, upper_bound = bounds["lo"], bounds["hi"]
    return (
        spark.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )
