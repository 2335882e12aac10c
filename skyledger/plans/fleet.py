"""How many aircraft the timetable needs, and where they must stand when it begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE

FLEET_NEEDED_SQL = """
WITH moves AS (
    SELECT aircraft_code, departure_airport AS airport, scheduled_departure AS moment, 1 AS departures, 0 AS arrivals
    FROM flights WHERE status <> 'Cancelled'
    UNION ALL
    SELECT aircraft_code, arrival_airport, scheduled_arrival + INTERVAL 45 MINUTE, 0, 1
    FROM flights WHERE status <> 'Cancelled'
), missing AS (
    SELECT *, sum(departures - arrivals) OVER (PARTITION BY aircraft_code, airport ORDER BY moment) AS aircraft
    FROM moves
)
SELECT aircraft_code, airport, sum(departures) AS departures, sum(arrivals) AS arrivals,
       greatest(max(aircraft), 0) AS aircraft
FROM missing GROUP BY aircraft_code, airport
"""


def fleet_needed(flights: DataFrame, turnaround: int = 45) -> DataFrame:
    """The fewest aircraft at each airport from which the whole timetable can be flown.

    Returns (aircraft_code, airport, departures, arrivals, aircraft).  Flights
    that are cancelled or have no status are left out.  An aircraft may leave
    again ``turnaround`` minutes after its scheduled arrival, and changes airport
    only by these flights.  So an airport must start with as many aircraft as
    its departures ever lead its ready arrivals by.

    Those leads are running sums.  They are taken within each day first and then
    over the days, so that the busiest airport is shared by many tasks.
    """
    micros = F.unix_micros
    moves = flights.filter(F.col("status") != "Cancelled").select("aircraft_code", F.inline(F.array(
        F.struct(F.col("departure_airport").alias("airport"), micros("scheduled_departure").alias("at"),
                 F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("arrival_airport").alias("airport"),
                 (micros("scheduled_arrival") + turnaround * MICROS_PER_MINUTE).alias("at"),
                 F.lit(0).alias("departures"), F.lit(1).alias("arrivals")))))
    place = ["aircraft_code", "airport"]
    # One row for each moment, as an aircraft that is ready at that moment can leave at once.
    moments = moves.withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY)).groupBy(*place, "day", "at").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    lead = F.col("departures") - F.col("arrivals")
    within = Window.partitionBy(*place, "day").orderBy("at")
    days = moments.withColumn("lead", F.sum(lead).over(within)).groupBy(*place, "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.max("lead").alias("lead"))
    earlier = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("lead", F.col("lead") + F.coalesce(F.sum(lead).over(earlier), F.lit(0)))
    return days.groupBy(*place).agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                                    F.greatest(F.max("lead"), F.lit(0)).alias("aircraft"))
