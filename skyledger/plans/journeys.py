"""How passengers' segments follow each other: journeys through connections, and segments at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# The document number that stands for a missing one; unrelated people share it.
NO_DOCUMENT = "0000 000000"

# Hours that one cell of the timetable spans when overlapping segments are sought.
CELL_HOURS = 6


def conflicting_segments(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Pairs of segments that one passenger cannot both fly: on one flight, or on flights at the same time.

    Returns (passenger_id, ticket_no, flight_id, other_ticket_no,
    other_flight_id), the earlier segment first.  Cancelled flights, flights
    without a status, NULL documents and the placeholder are left out, and
    repeated segments count once.

    Of two segments that overlap, the earlier one is still under way when the
    later one starts.  So each segment is noted in every cell of hours that it
    spans and sought only in the cell where it starts: a passenger's segments
    meet only those of the same hours, and each pair meets once.
    """
    hours = lambda c: F.floor(F.unix_micros(c) / F.lit(CELL_HOURS * 3_600_000_000))
    flown = flights.filter(F.col("status") != "Cancelled").select(
        "flight_id", F.col("scheduled_departure").alias("starts"), F.col("scheduled_arrival").alias("ends"))
    named = tickets.filter(F.col("passenger_id") != NO_DOCUMENT).select("ticket_no", "passenger_id")
    segments = ticket_flights.select("ticket_no", "flight_id").distinct().join(named, "ticket_no").join(flown, "flight_id")
    later = segments.select("passenger_id", hours("starts").alias("cell"), *(
        F.col(c).alias(f"other_{c}") for c in ("ticket_no", "flight_id", "starts", "ends")))
    spans = F.sequence(hours("starts"), F.greatest(hours("starts"), hours("ends")))
    earlier = segments.withColumn("cell", F.explode(spans))
    order = lambda p: F.struct(*(F.col(f"{p}{c}").alias(c) for c in ("starts", "flight_id", "ticket_no")))
    pairs = earlier.join(later, ["passenger_id", "cell"]).filter(
        (order("") < order("other_"))
        & ((F.col("flight_id") == F.col("other_flight_id"))
           | ((F.col("starts") < F.col("other_ends")) & (F.col("other_starts") < F.col("ends")))))
    return pairs.select("passenger_id", "ticket_no", "flight_id", "other_ticket_no", "other_flight_id")


def join_legs(legs: Column) -> Column:
    """Fold legs that connect, in order, into journeys: (origin, destination, legs, revenue).

    A leg that would bring the passenger back to where the journey began starts
    a new one, so each step needs the journey built so far.
    """
    start = lambda leg: F.struct(leg["departure_city"].alias("origin"), leg["arrival_city"].alias("destination"),
                                 F.lit(1).alias("legs"), leg["paid"].alias("revenue"))
    journey = "struct<origin:string,destination:string,legs:int,revenue:decimal(20,2)>"

    def add(done, leg):
        last = F.element_at(done, -1)
        longer = F.struct(last["origin"].alias("origin"), leg["arrival_city"].alias("destination"),
                          (last["legs"] + 1).alias("legs"), (last["revenue"] + leg["paid"]).alias("revenue")).cast(journey)
        joins = (F.size(done) > 0) & (leg["arrival_city"] != last["origin"])
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(start(leg).cast(journey))))

    return F.aggregate(legs, F.array().cast(f"array<{journey}>"), add)


def origin_destination_demand(ticket_flights: DataFrame, flights: DataFrame, stopover_hours: int = 24) -> DataFrame:
    """Journeys between true origins and destinations: (origin, destination, journeys, nonstop, revenue).

    A ticket's legs are its distinct flights with both cities known, whatever
    their status, by scheduled departure.  A leg continues a journey when it
    leaves the city where the last one arrived, within ``stopover_hours`` after
    it, and does not return to the city where the journey began.  NULL amounts
    add nothing; repeated segments count once.

    Whether a leg connects to the one before needs no more than these two, so
    tickets are first cut wherever legs do not connect.  Only legs that do are
    gathered, which are few whatever the ticket holds.
    """
    known = flights.filter("departure_city IS NOT NULL AND arrival_city IS NOT NULL").select(
        "flight_id", "departure_city", "arrival_city", "scheduled_departure", "scheduled_arrival")
    paid = F.coalesce(F.max("amount"), F.lit(0)).cast("decimal(20,2)")
    legs = ticket_flights.groupBy("ticket_no", "flight_id").agg(paid.alias("paid")).join(known, "flight_id")
    ticket = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    pause = F.unix_micros("scheduled_departure") - F.unix_micros(F.lag("scheduled_arrival").over(ticket))
    connects = (F.col("departure_city") == F.lag("arrival_city").over(ticket)) & pause.between(
        0, stopover_hours * 3_600_000_000)
    runs = legs.withColumn("cut", F.when(connects, 0).otherwise(1)).withColumn("run", F.sum("cut").over(ticket))
    leg = F.struct("scheduled_departure", "flight_id", "departure_city", "arrival_city", "paid")
    journeys = runs.groupBy("ticket_no", "run").agg(F.sort_array(F.collect_list(leg)).alias("legs")).select(
        F.explode(join_legs(F.col("legs"))).alias("j")).select("j.*")
    return journeys.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if(F.col("legs") == 1).alias("nonstop"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
