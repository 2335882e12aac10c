"""Full-refresh loads from the operational source into warehouse tables.

* ``load_snapshot`` copies a table as it is (the seat maps).
* ``load_flights_by_date`` copies flights partitioned by the local date of
  actual departure; flights that have not departed go to the NULL partition.
* ``load_report_inputs`` checks each input against its declared schema and
  copies all of them, writing nothing unless every check passes.

Every load replaces the whole target: a rerun, also after a stopped run, ends
with the same table as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StructField, StructType

from skyledger.functions.localtime import DEFAULT_OFFSET, local_date
from skyledger.schema import SchemaError, declared_schema
from skyledger.sources.sinks import is_path, read_back, replace_table

PARTITION_COLUMN = "actual_departure_date"

# Tables copied by ``load_report_inputs``, in load order.
REPORT_INPUTS = ("bookings", "tickets", "ticket_flights", "boarding_passes", "flights", "routes", "airports",
                 "aircrafts")


def load_snapshot(source: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Replace ``target`` with every row of ``source``, columns unchanged; return the table read back."""
    replace_table(source, target, fmt=fmt)
    return read_back(source.sparkSession, target, fmt)


def with_departure_date(flights: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Flights plus ``actual_departure_date``, the local calendar date of actual departure (NULL if none)."""
    return flights.withColumn(PARTITION_COLUMN, local_date("actual_departure", offset))


def write_by_date(rows: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace the whole ``target`` table, one partition per departure date, NULL included.

    The rows are rebalanced on the date before writing: each date lands in few
    files, and adaptive execution splits a date that holds a large share of
    rows into several tasks instead of one.
    """
    balanced = rows.hint("rebalance", PARTITION_COLUMN)
    writer = (
        balanced.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .format(fmt)
    )
    if is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def read_by_date(spark: SparkSession, target: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a date-partitioned flights table back with its declared column types."""
    if not is_path(target):
        return spark.table(target)
    full = StructType(list(schema.fields) + [StructField(PARTITION_COLUMN, DateType())])
    return spark.read.format(fmt).schema(full).load(target)


def load_flights_by_date(flights: DataFrame, target: str, offset: str = DEFAULT_OFFSET,
                         fmt: str = "parquet") -> DataFrame:
    """Replace ``target`` with ``flights`` partitioned by local departure date; return it read back."""
    write_by_date(with_departure_date(flights, offset), target, fmt)
    return read_by_date(flights.sparkSession, target, flights.schema, fmt)


def _readable_as(actual: DataType, declared: DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, DecimalType) and isinstance(actual, (DecimalType, IntegralType)):
        if isinstance(actual, DecimalType):
            return (actual.precision - actual.scale <= declared.precision - declared.scale
                    and actual.scale <= declared.scale)
        return True
    if isinstance(declared, IntegralType) and isinstance(actual, IntegralType):
        return actual.defaultSize <= declared.defaultSize
    return actual.simpleString() == declared.simpleString()


def conform(df: DataFrame, table: str, schema: StructType | None = None) -> DataFrame:
    """Select and cast ``df`` to the declared schema of ``table``; raise ``SchemaError`` naming the column.

    A missing column, or one whose type cannot be read losslessly as the
    declared type, fails before any data is read.  Extra columns are dropped.
    """
    schema = schema or declared_schema(table)
    fields = {f.name: f for f in df.schema.fields}
    cols = []
    for want in schema.fields:
        have = fields.get(want.name)
        if have is None:
            raise SchemaError(f"table {table!r} lacks column {want.name!r}")
        if not _readable_as(have.dataType, want.dataType):
            raise SchemaError(
                f"table {table!r} column {want.name!r} is {have.dataType.simpleString()}, "
                f"not readable as {want.dataType.simpleString()}"
            )
        cols.append(F.col(want.name).cast(want.dataType).alias(want.name))
    return df.select(cols)


def check_values(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` if a value of ``df`` does not fit its declared type; reads only columns of another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for want in declared_schema(table).fields:
        if have[want.name] != want.dataType:
            lost = F.col(want.name).isNotNull() & F.col(want.name).try_cast(want.dataType).isNull()
            if not df.filter(lost).isEmpty():
                raise SchemaError(f"table {table!r} column {want.name!r} has values that are no {want.dataType.simpleString()}")


def load_report_inputs(sources: dict[str, DataFrame], target_root: str, fmt: str = "parquet",
                       names=REPORT_INPUTS) -> DataFrame:
    """Check every source's columns and values against its declared schema, then replace each warehouse copy.

    Returns one row per table: ``table_name`` and ``rows`` written, counted
    from the written tables (Parquet footers, not a second pass over the data).
    """
    conformed = {name: conform(sources[name], name) for name in names}
    spark = next(iter(conformed.values())).sparkSession
    for name in names:
        check_values(sources[name], name)
    for name, df in conformed.items():
        replace_table(df, f"{target_root.rstrip('/')}/{name}", fmt=fmt, atomic=False)
    counts = [
        read_back(spark, f"{target_root.rstrip('/')}/{name}", fmt).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
