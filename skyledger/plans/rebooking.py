"""Giving the passengers of cancelled flights the next free seats between the same cities.

Serving one passenger after the other would be a loop over all of them.  But
between two cities passengers queue in the order in which their own flights
would have left, and so do the free seats, so with both numbered the n-th
passenger's seat is

    n + the largest, up to that passenger, of
        (seats on flights that leave no later than the passenger's own)
        - (passengers before)

which is a running maximum over running sums.  They run over flights, not
passengers, and in two steps, within each day and over the days, so that the
busiest pair of cities is shared by many tasks, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.localtime import local_date, minutes_between
from skyledger.operators.ranking import number_rows

PAIR = ["departure_city", "arrival_city"]

# Seats are matched in cells of this many, so no join compares whole queues.
CELL = 256


def seat_queues(flights: DataFrame, segments: DataFrame, seats: DataFrame) -> DataFrame:
    """Flights that give or seek seats, with their places in the queue between their two cities.

    ``segments`` holds distinct (ticket_no, flight_id).  Returns the flight's
    cities, ``flight_id``, ``scheduled_departure``, ``free`` and ``stranded``
    (one of which is 0), ``seats_to`` (free seats up to and with this flight)
    and ``served`` (the seat number after which this flight's passengers start).
    """
    sold = segments.groupBy("flight_id").agg(F.count(F.lit(1)).alias("sold"))
    fitted = seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("fitted"))
    cancelled = F.col("status") == "Cancelled"
    left = F.coalesce("fitted", F.lit(0)) - F.coalesce("sold", F.lit(0))
    rows = (
        flights.filter(F.col("status").isNotNull() & F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull())
        .join(sold, "flight_id", "left")
        .join(F.broadcast(fitted), "aircraft_code", "left")  # One row for each aircraft type.
        .select(*PAIR, "flight_id", "scheduled_departure", local_date("scheduled_departure", "Z").alias("day"),
                F.when(cancelled, 0).otherwise(F.greatest(left, F.lit(0))).alias("free"),
                F.when(cancelled, F.coalesce("sold", F.lit(0))).otherwise(0).alias("stranded"))
        .filter((F.col("free") > 0) | (F.col("stranded") > 0))
    )
    # A flight that leaves at the same time is too early, so seats come before passengers.
    within = Window.partitionBy(*PAIR, "day").orderBy("scheduled_departure", F.col("stranded") > 0, "flight_id")
    rows = rows.withColumns({"seats_to": F.sum("free").over(within), "before": F.sum("stranded").over(within) - F.col("stranded")})
    lead = F.max(F.when(F.col("stranded") > 0, F.col("seats_to") - F.col("before")))
    rows = rows.withColumn("lead", lead.over(within))

    earlier = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*PAIR, "day").agg(F.sum("free").alias("free"), F.sum("stranded").alias("stranded"),
                                          F.max("lead").alias("lead"))
    days = days.select(*PAIR, "day", "lead", F.coalesce(F.sum("free").over(earlier), F.lit(0)).alias("seats_earlier"),
                       F.coalesce(F.sum("stranded").over(earlier), F.lit(0)).alias("served_earlier"))
    ahead = F.col("seats_earlier") - F.col("served_earlier")
    days = days.withColumn("lead_earlier", F.max(F.col("lead") + ahead).over(earlier)).drop("lead")
    return rows.join(days, [*PAIR, "day"]).select(
        *PAIR, "flight_id", "scheduled_departure", "free", "stranded",
        (F.col("seats_earlier") + F.col("seats_to")).alias("seats_to"),
        (F.greatest("lead_earlier", F.col("lead") + ahead) + F.col("served_earlier") + F.col("before")).alias("served"))


def rebook_cancelled_segments(flights: DataFrame, ticket_flights: DataFrame, seats: DataFrame) -> DataFrame:
    """The next free seat for everyone on a cancelled flight: (ticket_no, flight_id, new_flight_id, wait_minutes).

    Passengers are served by their flight's scheduled departure, then
    ``flight_id``, then ``ticket_no``; each takes a seat on the earliest flight
    between the same cities that leaves later than their own and is neither
    cancelled nor full.  Both new columns are NULL when no seat is left or a
    city is unknown.  Repeated segments count once.
    """
    segments = ticket_flights.select("ticket_no", "flight_id").distinct()
    queues = seat_queues(flights, segments, seats)
    cancelled = flights.filter(F.col("status") == "Cancelled").select("flight_id")
    stranded = number_rows(segments.join(cancelled, "flight_id", "left_semi"), ["flight_id"], ["ticket_no"], "turn")
    waiting = stranded.join(queues.filter("stranded > 0").select(*PAIR, "flight_id", "scheduled_departure", "served"),
                            "flight_id", "left").withColumn("seat", F.col("served") + F.col("turn") - 1)
    cell = lambda seat: F.floor(seat / CELL)
    first, last = F.col("seats_to") - F.col("free"), F.col("seats_to") - 1
    offers = queues.filter("free > 0").select(
        *PAIR, F.explode(F.sequence(cell(first), cell(last))).alias("cell"), first.alias("first"), last.alias("last"),
        F.col("flight_id").alias("new_flight_id"), F.col("scheduled_departure").alias("leaves"))
    found = waiting.withColumn("cell", cell(F.col("seat"))).alias("w").join(
        offers.alias("o"), [F.col(f"w.{c}") == F.col(f"o.{c}") for c in (*PAIR, "cell")]
        + [F.col("seat").between(F.col("first"), F.col("last"))], "left")
    return found.select("ticket_no", "flight_id", "new_flight_id",
                        minutes_between("scheduled_departure", "leaves").alias("wait_minutes"))
