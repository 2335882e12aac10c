"""Boarding, seating and passenger-record checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import canonical_fare, name_normal_form, normal_seat
from skyledger.operators.multisets import fingerprint_aggs, repeated_multisets

FLOWN = ("Departed", "Arrived")


def seat_counts(seats: DataFrame) -> DataFrame:
    """(aircraft_code, seats): seat map rows per aircraft type (a fixed table)."""
    return seats.groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("seats")
    )


def flight_load_factor(flights: DataFrame, boarding_passes: DataFrame, seats: DataFrame) -> DataFrame:
    """Boarded share of the aircraft's seats for every departed or arrived flight."""
    boarded = boarding_passes.groupBy("flight_id").agg(F.count_distinct("ticket_no").alias("boarded"))
    flown = flights.filter(F.col("status").isin(*FLOWN)).select("flight_id", "flight_no", "aircraft_code")
    joined = flown.join(F.broadcast(seat_counts(seats)), "aircraft_code", "left").join(boarded, "flight_id", "left")
    n_seats = F.coalesce(F.col("seats"), F.lit(0)).cast("long")
    n_boarded = F.coalesce(F.col("boarded"), F.lit(0)).cast("long")
    return joined.select(
        "flight_id", "flight_no", "aircraft_code", n_seats.alias("seats"), n_boarded.alias("boarded"),
        F.when(n_seats > 0, n_boarded / n_seats).alias("load_factor"),
    )


def no_show_by_route(flights: DataFrame, ticket_flights: DataFrame, boarding_passes: DataFrame) -> DataFrame:
    """Ticketed segments on flown flights without a boarding pass, per flight number.

    Segments meet boarding passes on (ticket_no, flight_id), a key no single
    flight can skew; counts are then combined per flight before the flights join.
    """
    segs = ticket_flights.select("ticket_no", "flight_id").distinct()
    passes = boarding_passes.select("ticket_no", "flight_id").distinct().withColumn("__boarded", F.lit(1))
    per_flight = segs.join(passes, ["ticket_no", "flight_id"], "left").groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("segments"), F.count_if(F.col("__boarded").isNull()).alias("no_shows")
    )
    flown = flights.filter(F.col("status").isin(*FLOWN)).select("flight_id", "flight_no")
    out = per_flight.join(flown, "flight_id").groupBy("flight_no").agg(
        F.sum("segments").cast("long").alias("segments"), F.sum("no_shows").cast("long").alias("no_shows")
    )
    return out.withColumn("no_show_rate", (F.col("no_shows") / F.col("segments")).cast("double"))


def duplicate_seat_assignments(boarding_passes: DataFrame) -> DataFrame:
    """Seats (normalised) held by more than one distinct ticket on the same flight, with those tickets."""
    rows = boarding_passes.select("flight_id", normal_seat("seat_no").alias("seat_no"), "ticket_no").distinct()
    grouped = rows.groupBy("flight_id", "seat_no").agg(
        F.count("ticket_no").alias("passes"), F.sort_array(F.collect_list("ticket_no")).alias("tickets")
    )
    return grouped.filter(F.col("passes") > 1)


def seat_fare_mismatch(boarding_passes: DataFrame, ticket_flights: DataFrame, flights: DataFrame,
                       seats: DataFrame) -> DataFrame:
    """Boarding passes whose seat belongs to another fare class than the ticket's segment."""
    fares = ticket_flights.select(
        "ticket_no", "flight_id", canonical_fare("fare_conditions", other=None).alias("ticket_fare")
    ).dropDuplicates(["ticket_no", "flight_id"])
    seat_map = F.broadcast(seats.select(
        "aircraft_code", normal_seat("seat_no").alias("__seat"), canonical_fare("fare_conditions", other=None)
        .alias("seat_fare")
    ).dropDuplicates(["aircraft_code", "__seat"]))
    passes = boarding_passes.select("ticket_no", "flight_id", "seat_no", normal_seat("seat_no").alias("__seat"))
    joined = (
        passes.join(fares, ["ticket_no", "flight_id"])
        .join(flights.select("flight_id", "aircraft_code"), "flight_id")
        .join(seat_map, ["aircraft_code", "__seat"])
    )
    out = joined.filter(F.col("ticket_fare").isNotNull() & F.col("seat_fare").isNotNull()
                        & (F.col("ticket_fare") != F.col("seat_fare")))
    return out.select("ticket_no", "flight_id", "seat_no", "ticket_fare", "seat_fare")


def passenger_name_variants(tickets: DataFrame) -> DataFrame:
    """Passenger documents recorded under more than one stored name, with the number of normal forms.

    Names are de-duplicated per document before normalising, so the Unicode
    step runs once per distinct spelling.
    """
    names = tickets.filter(F.col("passenger_id").isNotNull() & F.col("passenger_name").isNotNull()).select(
        "passenger_id", "passenger_name"
    ).distinct()
    forms = names.withColumn("__form", name_normal_form("passenger_name"))
    grouped = forms.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct("__form").alias("forms"),
        F.sort_array(F.collect_list("passenger_name")).alias("names"),
    )
    return grouped.filter(F.col("variants") > 1)


def repeat_travel_parties(tickets: DataFrame) -> DataFrame:
    """Passenger lists (as multisets) shared by two or more bookings, with the first booking's reference."""
    members = tickets.filter(F.col("book_ref").isNotNull() & F.col("passenger_id").isNotNull()).select(
        "book_ref", "passenger_id"
    )
    fp = members.groupBy("book_ref").agg(*fingerprint_aggs("passenger_id"))
    repeated = repeated_multisets(fp, members, "book_ref", "passenger_id")
    party = members.join(repeated.select(F.col("rep").alias("book_ref"), "keys"), "book_ref").groupBy(
        "book_ref", "keys"
    ).agg(F.sort_array(F.collect_list("passenger_id")).alias("party"))
    return party.select(
        "party", F.size("party").cast("int").alias("party_size"), F.col("keys").alias("bookings"),
        F.col("book_ref").alias("first_book_ref"),
    )
