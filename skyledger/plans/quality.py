"""Row checks on load: flag each row with the names of the checks it fails.

Reasons are built as an array of check names in a fixed order (NULLs removed),
all inside one projection, so checking stays in generated code.  Lookups of
keys in other tables are joins against their unique keys as they are; with no
aggregate on that side, adaptive execution can split a key that a large share
of rows has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.durations import DURATION_PATTERN
from skyledger.functions.text import canonical_fare

# Status values a flight may carry.
FLIGHT_STATUSES = ("Scheduled", "On Time", "Delayed", "Departed", "Arrived", "Cancelled")


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true, in the given order; empty when none is."""
    flagged = [F.when(cond, F.lit(name)) for name, cond in checks]
    return F.array_compact(F.array(*flagged))


def _exists(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with ``flag``: whether its ``key`` is in ``keys``, where no key may occur twice."""
    present = keys.select(F.col(key).alias(f"__{flag}_k")).filter(F.col(f"__{flag}_k").isNotNull())
    joined = df.join(present, df[key] == present[f"__{flag}_k"], "left")
    return joined.withColumn(flag, F.col(f"__{flag}_k").isNotNull()).drop(f"__{flag}_k")


def check_flights(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Every flights row, all its columns, with ``valid`` and ``reasons`` (bad_status, bad_duration, unknown_aircraft,
    missing_arrival, bad_schedule, in that order)."""
    checked = _exists(flights, aircrafts, "aircraft_code", "__known")
    status = F.col("status")
    checks = [
        ("bad_status", status.isNull() | ~status.isin(*FLIGHT_STATUSES)),
        ("bad_duration", F.col("actual_duration").isNotNull() & ~F.col("actual_duration").rlike(DURATION_PATTERN)),
        ("unknown_aircraft", ~F.col("__known")),
        ("missing_arrival", (status == "Arrived")
         & (F.col("actual_arrival").isNull() | F.col("actual_duration").isNull())),
        ("bad_schedule", F.coalesce(~(F.col("scheduled_arrival") > F.col("scheduled_departure")), F.lit(True))),
    ]
    r = reasons([(n, F.coalesce(c, F.lit(False))) for n, c in checks])
    return checked.select(*flights.columns, (F.size(r) == 0).alias("valid"), r.alias("reasons"))


def validate_flights(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """(flight_id, valid, reasons) of every flights row."""
    return check_flights(flights, aircrafts).select("flight_id", "valid", "reasons")


def validate_ticket_flights(ticket_flights: DataFrame, tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Every ticket_flights row, repeats included, with canonical fare, ``valid`` and ``reasons``
    (unknown_ticket, unknown_flight, bad_amount, bad_fare, in that order)."""
    rows = ticket_flights.select("ticket_no", "flight_id", "fare_conditions", "amount")
    rows = _exists(rows, tickets, "ticket_no", "__ticket")
    rows = _exists(rows, flights, "flight_id", "__flight")
    fare = canonical_fare("fare_conditions", other=None)
    checks = [
        ("unknown_ticket", ~F.col("__ticket")),
        ("unknown_flight", ~F.col("__flight")),
        ("bad_amount", F.col("amount").isNull() | (F.col("amount") < 0)),
        ("bad_fare", fare.isNull()),
    ]
    r = reasons(checks)
    return rows.select(
        "ticket_no", "flight_id", F.coalesce(fare, F.col("fare_conditions")).alias("fare_conditions"), "amount",
        (F.size(r) == 0).alias("valid"), r.alias("reasons"),
    )


def clean_rows(checked: DataFrame) -> DataFrame:
    """Valid rows without the check columns, exact repeats kept once."""
    return checked.filter("valid").drop("valid", "reasons").distinct()


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Every invalid row with its reasons."""
    return checked.filter(~F.col("valid")).drop("valid")
