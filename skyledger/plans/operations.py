"""Report questions about fleet use, flight time and schedules (questions 14 to 21).

Local dates use a fixed UTC offset (``+03:00`` by default) and never the
session time zone.  Filters on a local day or month are written as half-open
ranges on the raw timestamp so Parquet statistics can skip row groups.
Measures over segments are summed per flight before meeting the flights
table, so a flight holding many segments never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import duration_minutes, local_date
from skyledger.functions.localtime import DEFAULT_OFFSET, in_range, local_day_range, local_month_range
from skyledger.operators import top_one

# Default parameters of the booking report as first specified.
DEFAULT_ORIGIN = "Москва"
DEFAULT_DATE_ORIGIN = "Санкт-Петербург"
DEFAULT_DAY = "2016-09-13"
FLOWN = ("Arrived", "Departed")


def _model_of_top_code(counts: DataFrame, aircrafts: DataFrame) -> DataFrame:
    winner = top_one(counts, [F.col("n").desc(), F.col("aircraft_code").asc_nulls_last()])
    models = aircrafts.select("aircraft_code", "model")
    return models.join(winner.select("aircraft_code"), "aircraft_code", "left_semi").select(
        "aircraft_code", "model", F.col("model").alias("response")
    )


def model_most_flights(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Model of the aircraft code with the most arrived flights; ties go to the smallest code."""
    counts = flights.filter(F.col("status") == "Arrived").groupBy("aircraft_code").agg(
        F.count("flight_id").alias("n")
    )
    return _model_of_top_code(counts, aircrafts)


def flight_totals(ticket_flights: DataFrame) -> DataFrame:
    """(flight_id, tickets, revenue): segments with a ticket number and summed amounts per flight.

    Combined on every executor before the shuffle, so a flight holding a large
    share of all segments costs one row per task, not one per segment.
    """
    return ticket_flights.groupBy("flight_id").agg(
        F.count("ticket_no").alias("tickets"), F.sum("amount").alias("revenue")
    )


def model_most_passengers(flights: DataFrame, totals: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Model of the aircraft code with the most segments on arrived flights (segments, not people).

    ``totals`` comes from ``flight_totals``.
    """
    arrived = flights.filter(F.col("status") == "Arrived").select("flight_id", "aircraft_code")
    counts = totals.join(arrived, "flight_id").groupBy("aircraft_code").agg(F.sum("tickets").alias("n"))
    return _model_of_top_code(counts, aircrafts)


def minutes_over_schedule(flights: DataFrame) -> DataFrame:
    """Total actual minus total scheduled minutes over arrived flights; each sum skips its own NULLs."""
    arrived = flights.filter(F.col("status") == "Arrived")
    sums = arrived.agg(
        F.sum(duration_minutes("actual_duration")).alias("a"), F.sum(duration_minutes("scheduled_duration")).alias("s")
    )
    out = sums.select((F.col("a") - F.col("s")).cast("long").alias("minutes"))
    return out.withColumn("response", F.col("minutes").cast("string"))


def destinations_on_date(flights: DataFrame, origin: str = DEFAULT_DATE_ORIGIN, day: str = DEFAULT_DAY,
                         offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Distinct destinations of flights that actually left ``origin`` on local ``day``."""
    left = flights.filter(
        (F.col("departure_city") == origin)
        & F.col("status").isin(*FLOWN)
        & in_range("actual_departure", local_day_range(day, offset))
    )
    return left.select(F.col("arrival_city").alias("city")).distinct().withColumn("response", F.col("city"))


def top_revenue_flight(flights: DataFrame, totals: DataFrame) -> DataFrame:
    """The non-cancelled flight with the highest revenue; ties to the smallest flight_id, NULL revenue last.

    ``totals`` comes from ``flight_totals``.
    """
    revenue = totals.select("flight_id", "revenue")
    open_flights = flights.filter(F.col("status").isNotNull() & (F.col("status") != "Cancelled")).select("flight_id")
    joined = revenue.join(open_flights, "flight_id", "left_semi")
    best = top_one(joined, [F.col("revenue").desc_nulls_last(), F.col("flight_id").asc()])
    return best.select(
        F.col("flight_id").cast("long").alias("flight_id"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.col("flight_id").cast("string").alias("response"),
    )


def quietest_day(flights: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Local date with the fewest actual departures of non-cancelled flights; ties to the earliest."""
    flown = flights.filter(
        F.col("actual_departure").isNotNull() & F.col("status").isNotNull() & (F.col("status") != "Cancelled")
    )
    per_day = flown.groupBy(local_date("actual_departure", offset).alias("day")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    best = top_one(per_day, [F.col("flights").asc(), F.col("day").asc()])
    return best.select("day", "flights", F.date_format("day", "yyyy-MM-dd").alias("response"))


def daily_departures(flights: DataFrame, origin: str = DEFAULT_ORIGIN, year: int = 2016, month: int = 9,
                     offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Departures from ``origin`` in a local month divided by its number of days, truncated."""
    start, end, days = local_month_range(year, month, offset)
    left = flights.filter(
        (F.col("departure_city") == origin) & F.col("status").isin(*FLOWN) & in_range("actual_departure", (start, end))
    )
    out = left.agg(F.count(F.lit(1)).alias("departures"))
    out = out.withColumn("per_day", F.expr(f"departures div {days}").cast("long"))
    return out.withColumn("response", F.col("per_day").cast("string"))


def long_haul_cities(flights: DataFrame, min_minutes: int = 180, k: int = 5) -> DataFrame:
    """Up to ``k`` departure cities whose mean actual duration is above ``min_minutes``, longest first."""
    avg = flights.groupBy("departure_city").agg(F.avg(duration_minutes("actual_duration")).alias("avg_minutes"))
    qualifying = avg.filter(F.col("avg_minutes") > min_minutes)
    top = qualifying.orderBy(F.col("avg_minutes").desc(), F.col("departure_city").asc_nulls_last()).limit(k)
    return top.select(F.col("departure_city").alias("city"), "avg_minutes", F.col("departure_city").alias("response"))
