"""Operational views of flights: delays, punctuality, daily activity, durations and connections.

Local days and months use a fixed UTC offset (``+03:00`` by default) and
never the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import duration_minutes, local_date, local_month_start, minutes_between
from skyledger.functions.localtime import DEFAULT_OFFSET
from skyledger.operators import top_per_group

FLOWN = ("Departed", "Arrived")


def delay_minutes(scheduled: str = "scheduled_departure", actual: str = "actual_departure"):
    """``actual - scheduled`` in minutes as a double, negative when early."""
    return (F.unix_micros(F.col(actual)) - F.unix_micros(F.col(scheduled))) / F.lit(60_000_000.0)


def flight_duration_minutes(flights: DataFrame) -> DataFrame:
    """Scheduled and actual duration of every flight as whole minutes, with the difference."""
    s = duration_minutes("scheduled_duration")
    a = duration_minutes("actual_duration")
    return flights.select("flight_id", s.alias("scheduled_minutes"), a.alias("actual_minutes"),
                          (a - s).alias("over_minutes"))


def delay_stats_by_airport_month(flights: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Flights, mean and largest delay and share over 15 minutes per departure airport and local month."""
    rows = flights.filter(F.col("actual_departure").isNotNull()).select(
        "departure_airport", local_month_start("scheduled_departure", offset).alias("month"),
        delay_minutes().alias("delay"),
    )
    return rows.groupBy("departure_airport", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
        F.avg((F.col("delay") > 15).cast("double")).alias("late_share"),
    )


def approx_delay_percentiles_by_airport(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact flight count and approximate median and 95th percentile delay per departure airport."""
    delay = (F.unix_seconds(F.col("actual_departure")) - F.unix_seconds(F.col("scheduled_departure"))) / F.lit(60.0)
    rows = flights.filter(F.col("actual_departure").isNotNull()).select("departure_airport", delay.alias("delay"))
    out = rows.groupBy("departure_airport").agg(
        F.count(F.lit(1)).alias("flights"), F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("q")
    )
    return out.select("departure_airport", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def on_time_rate_by_aircraft(flights: DataFrame, aircrafts: DataFrame, grace_minutes: int = 15) -> DataFrame:
    """Share of arrived flights landing within ``grace_minutes`` of schedule, per aircraft type."""
    arrived = flights.filter((F.col("status") == "Arrived") & F.col("actual_arrival").isNotNull())
    on_time = F.unix_micros("actual_arrival") <= F.unix_micros("scheduled_arrival") + F.lit(grace_minutes * 60_000_000)
    per_code = arrived.groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("arrived"), F.count_if(on_time).alias("on_time")
    )
    models = F.broadcast(aircrafts.select("aircraft_code", "model"))
    return per_code.join(models, "aircraft_code", "left").select(
        "aircraft_code", "model", "arrived", "on_time", (F.col("on_time") / F.col("arrived")).alias("on_time_rate")
    )


def daily_departures_by_city(flights: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Actual departures and arrived flights per departure city and local day."""
    rows = flights.filter(F.col("actual_departure").isNotNull() & F.col("status").isin(*FLOWN))
    return rows.groupBy("departure_city", local_date("actual_departure", offset).alias("day")).agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(F.col("status") == "Arrived").alias("arrived")
    )


def busiest_airports_daily_top3(flights: DataFrame, k: int = 3, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """The ``k`` airports with the most departures plus arrivals on each local day."""
    deps = flights.filter(F.col("actual_departure").isNotNull()).select(
        F.col("departure_airport").alias("airport_code"), local_date("actual_departure", offset).alias("day")
    )
    arrs = flights.filter(F.col("actual_arrival").isNotNull()).select(
        F.col("arrival_airport").alias("airport_code"), local_date("actual_arrival", offset).alias("day")
    )
    moves = deps.unionByName(arrs).groupBy("day", "airport_code").agg(F.count(F.lit(1)).alias("movements"))
    top = top_per_group(moves, ["day"], [F.col("movements").desc(), F.col("airport_code").asc()], k)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "airport_code", "movements")


def aircraft_block_hours_daily(flights: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Flights and block minutes (departure to arrival) per aircraft type and local day of departure."""
    rows = flights.filter(F.col("actual_departure").isNotNull() & F.col("actual_arrival").isNotNull())
    return rows.groupBy("aircraft_code", local_date("actual_departure", offset).alias("day")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(minutes_between("actual_departure", "actual_arrival")).cast("long").alias("block_minutes"),
    )


def connection_times(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Scheduled connection between consecutive legs of each ticket, flagging tight or broken ones.

    Legs are a ticket's distinct flights ordered by scheduled departure; the
    window partitions by ticket, so each ticket's few legs are ordered within
    one task.
    """
    legs = ticket_flights.select("ticket_no", "flight_id").distinct().join(
        flights.select("flight_id", "scheduled_departure", "scheduled_arrival", "departure_city", "arrival_city"),
        "flight_id",
    )
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    nxt = {
        "to_flight_id": F.lead("flight_id").over(w),
        "next_departure": F.lead("scheduled_departure").over(w),
        "next_city": F.lead("departure_city").over(w),
        "leg": F.row_number().over(w),
    }
    pairs = legs.withColumns(nxt).filter(F.col("to_flight_id").isNotNull())
    same_city = F.col("arrival_city") == F.col("next_city")
    conn = minutes_between("scheduled_arrival", "next_departure")
    return pairs.select(
        "ticket_no", F.col("leg").cast("int").alias("leg"), F.col("flight_id").alias("from_flight_id"),
        "to_flight_id", conn.alias("connection_minutes"), same_city.alias("same_city"),
        F.coalesce(same_city & (conn < 60), F.lit(False)).alias("tight"),
    )


# Lead-time buckets in days, inclusive bounds; below the first is 'negative'.
LEAD_BUCKETS = (("0-1", 0, 1), ("2-7", 2, 7), ("8-14", 8, 14), ("15-30", 15, 30), ("31-60", 31, 60))


def booking_lead_time_histogram(bookings: DataFrame, tickets: DataFrame, ticket_flights: DataFrame,
                                flights: DataFrame) -> DataFrame:
    """Bookings per bucket of whole days between booking and first scheduled departure."""
    seg = ticket_flights.select("ticket_no", "flight_id").distinct().join(
        flights.select("flight_id", "scheduled_departure"), "flight_id"
    )
    first_per_ticket = seg.groupBy("ticket_no").agg(F.min("scheduled_departure").alias("first_dep"))
    first = tickets.select("ticket_no", "book_ref").join(first_per_ticket, "ticket_no").groupBy("book_ref").agg(
        F.min("first_dep").alias("first_dep")
    )
    days = F.floor(
        (F.unix_micros("first_dep") - F.unix_micros("book_date")) / F.lit(86_400_000_000)
    ).cast("long")
    bucket = F.when(F.col("lead_days") < 0, F.lit("negative"))
    for name, lo, hi in LEAD_BUCKETS:
        bucket = bucket.when(F.col("lead_days").between(lo, hi), F.lit(name))
    bucket = bucket.otherwise(F.lit("61+"))
    rows = bookings.select("book_ref", "book_date").join(first, "book_ref").select(days.alias("lead_days"))
    return rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("bookings"))
