"""Dividing what a booking was charged among its flight segments, to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import number_rows

ALLOCATE_BOOKING_TOTALS_SQL = """
WITH segments AS (
    SELECT book_ref, ticket_no, flight_id, max(amount) AS amount
    FROM ticket_flights JOIN tickets USING (ticket_no) GROUP BY ALL
), charged AS (
    SELECT segments.*, CAST(total_amount * 100 AS HUGEINT) AS total,
           CAST(greatest(coalesce(amount, 0), 0) * 100 AS HUGEINT) AS fare
    FROM segments JOIN bookings USING (book_ref)
), weighed AS (
    SELECT *, CASE WHEN sum(fare) OVER booking = 0 THEN 1 ELSE fare END AS weight,
           CASE WHEN sum(fare) OVER booking = 0 THEN count(*) OVER booking ELSE sum(fare) OVER booking END AS whole
    FROM charged WINDOW booking AS (PARTITION BY book_ref)
), divided AS (
    SELECT *, ((total * weight) % whole + whole) % whole AS rest FROM weighed
), ranked AS (
    SELECT *, sum(rest) OVER (PARTITION BY book_ref) // whole AS spare,
           row_number() OVER (PARTITION BY book_ref ORDER BY rest DESC, ticket_no, flight_id) AS turn
    FROM divided
)
SELECT book_ref, ticket_no, flight_id, amount,
       CAST(((total * weight - rest) // whole + CASE WHEN turn <= spare THEN 1 ELSE 0 END) * 0.01 AS DECIMAL(12, 2)) AS share
FROM ranked
"""


def _cents(amount) -> F.Column:
    return (amount * 100).cast("decimal(14,0)")


def allocate_booking_totals(bookings: DataFrame, tickets: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Each segment's share of its booking's total: (book_ref, ticket_no, flight_id, amount, share).

    Shares are in proportion to ``amount``, where NULL and negative amounts weigh
    nothing, or equal if no segment weighs anything.  They are rounded down to
    the cent, and the cents left over go to the segments that lost most, so the
    shares of a booking add up to its total.  Without a total they are NULL.
    Repeated segments count once; segments without a ticket or booking are left out.

    Cents are counted in whole numbers, so no rounding depends on the order of
    rows, and a booking's segments are ranked by a sort that splits large bookings.
    """
    segments = ticket_flights.groupBy("ticket_no", "flight_id").agg(F.max("amount").alias("amount"))
    segments = segments.join(tickets.select("ticket_no", "book_ref"), "ticket_no").withColumn(
        "fare", _cents(F.greatest(F.coalesce("amount", F.lit(0)), F.lit(0))))
    charged = segments.groupBy("book_ref").agg(F.sum("fare").alias("fares"), F.count(F.lit(1)).alias("segments")).join(
        bookings.select("book_ref", _cents(F.col("total_amount")).alias("total")), "book_ref")
    unpaid = F.col("fares") == 0
    divided = segments.join(charged, "book_ref").select(
        "book_ref", "ticket_no", "flight_id", "amount",
        (F.col("total") * F.when(unpaid, F.lit(1)).otherwise(F.col("fare"))).alias("part"),
        F.when(unpaid, F.col("segments")).otherwise(F.col("fares")).alias("whole"))
    # A share is part / whole cents, of which rounding down loses rest / whole.
    divided = divided.withColumn("rest", F.pmod("part", "whole")).withColumn("gain", -F.col("rest"))
    ranked = number_rows(divided, ["book_ref"], ["gain", "ticket_no", "flight_id"], "turn")
    spare = ranked.groupBy("book_ref").agg(F.sum("rest").alias("rests"), F.max("whole").alias("by")).select(
        "book_ref", F.expr("rests div by").alias("spare"))
    cents = F.expr("(part - rest) div whole") + F.when(F.col("turn") <= F.col("spare"), 1).otherwise(0)
    return ranked.join(spare, "book_ref").select(
        "book_ref", "ticket_no", "flight_id", "amount", (cents.cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("share"))
