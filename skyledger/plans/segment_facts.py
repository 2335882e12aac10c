"""One wide row per flight segment, stored by departure date as the base table for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.localtime import DEFAULT_OFFSET, local_date
from skyledger.functions.text import canonical_fare

COLUMNS = ["ticket_no", "flight_id", "fare_conditions", "amount", "book_ref", "passenger_id", "book_date", "flight_no",
           "departure_city", "arrival_city", "status", "departure_date", "model", "seat_no"]


def segment_facts(tables, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Every segment with its ticket, booking, flight, aircraft and boarding pass, NULL where one is missing.

    ``tables`` gives the tables by name.  Repeated segments count once.  The
    segments stay on the left of every join and each right side has unique
    keys, so adaptive execution can split the segments of a flight that holds
    a large share of them.
    """
    segment = ["ticket_no", "flight_id"]
    fare = F.coalesce(canonical_fare("fare_conditions", other=None), F.col("fare_conditions"))
    segments = tables["ticket_flights"].dropDuplicates(segment).select(*segment, fare.alias("fare_conditions"), "amount")
    boarded = tables["boarding_passes"].dropDuplicates(segment).select(*segment, "seat_no")
    tickets = tables["tickets"].select("ticket_no", "book_ref", "passenger_id")
    bookings = tables["bookings"].select("book_ref", "book_date")
    flights = tables["flights"].join(F.broadcast(tables["aircrafts"].select("aircraft_code", "model")), "aircraft_code", "left").select(
        "flight_id", "flight_no", "departure_city", "arrival_city", "status",
        local_date("scheduled_departure", offset).alias("departure_date"), "model")
    facts = segments.join(boarded, segment, "left").join(tickets, "ticket_no", "left")
    return facts.join(bookings, "book_ref", "left").join(flights, "flight_id", "left").select(*COLUMNS)


def build_segment_facts(tables, target: str, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Replace the table at path ``target`` by the segment facts, partitioned by date, and return it read back."""
    facts = segment_facts(tables, offset)
    # Each date lands in few files, and a date with many rows is split over several tasks.
    facts.hint("rebalance", "departure_date").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "departure_date").parquet(target)
    return facts.sparkSession.read.schema(facts.schema).parquet(target).select(*COLUMNS)


#: The same table in DuckDB's SQL.
SEGMENT_FACTS_SQL = """
SELECT ticket_no, flight_id,
       CASE lower(trim(fare_conditions, ' \t\n\r')) WHEN 'economy' THEN 'Economy' WHEN 'comfort' THEN 'Comfort'
            WHEN 'business' THEN 'Business' ELSE fare_conditions END AS fare_conditions,
       amount, book_ref, passenger_id, book_date, flight_no, departure_city, arrival_city, status,
       CAST((scheduled_departure AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS departure_date, model, seat_no
FROM (SELECT DISTINCT ON (ticket_no, flight_id) * FROM ticket_flights)
LEFT JOIN (SELECT DISTINCT ON (ticket_no, flight_id) ticket_no, flight_id, seat_no FROM boarding_passes) USING (ticket_no, flight_id)
LEFT JOIN tickets USING (ticket_no) LEFT JOIN bookings USING (book_ref) LEFT JOIN flights USING (flight_id)
LEFT JOIN aircrafts USING (aircraft_code)
"""
