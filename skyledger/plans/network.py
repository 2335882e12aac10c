"""Report questions about airports and the route network (questions 10 to 13).

Airports and routes describe the fixed network: they do not grow with the
bookings, so pairing cities (quadratic in the number of cities, which is the
answer's own size) is planned as a broadcast join of a bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import not_in_filter, rows_at_extreme

# Default origin city of the booking report's route questions.
DEFAULT_ORIGIN = "Москва"


def multi_airport_cities(airports: DataFrame, more_than: int = 1) -> DataFrame:
    """Cities with more than ``more_than`` non-NULL airport names (NULL city is one group)."""
    counted = airports.groupBy("city").agg(F.count("airport_name").alias("airports"))
    return counted.filter(F.col("airports") > more_than).select("city", F.col("city").alias("response"))


def least_connected_cities(routes: DataFrame) -> DataFrame:
    """Departure cities tied for the fewest distinct non-NULL destinations."""
    degree = routes.groupBy("departure_city").agg(F.count_distinct("arrival_city").alias("destinations"))
    return rows_at_extreme(degree, "destinations", "min").select(
        F.col("departure_city").alias("city"), "destinations", F.col("departure_city").alias("response")
    )


def airport_cities(airports: DataFrame) -> DataFrame:
    """Distinct non-NULL cities of the airports table."""
    return airports.select("city").filter(F.col("city").isNotNull()).distinct()


def ordered_city_pairs(airports: DataFrame) -> DataFrame:
    """All pairs (depart, arrival) of airport cities with depart < arrival in UTF-8 byte order."""
    cities = airport_cities(airports)
    a = cities.select(F.col("city").alias("depart"))
    b = F.broadcast(cities.select(F.col("city").alias("arrival")))
    return a.join(b, F.col("depart") < F.col("arrival"))


def unconnected_city_pairs(airports: DataFrame, routes: DataFrame, either_direction: bool = False) -> DataFrame:
    """Pairs A < B of airport cities with no direct route from A to B.

    With ``either_direction`` a route from B to A does not count either.
    """
    pairs = ordered_city_pairs(airports)
    direct = routes.select(F.col("departure_city").alias("__d"), F.col("arrival_city").alias("__a")).distinct()
    cond = (F.col("depart") == F.col("__d")) & (F.col("arrival") == F.col("__a"))
    out = pairs.join(direct, cond, "left_anti")
    if either_direction:
        back = (F.col("depart") == F.col("__a")) & (F.col("arrival") == F.col("__d"))
        out = out.join(direct, back, "left_anti")
    return out.select("depart", "arrival", F.concat_ws("|", "depart", "arrival").alias("response"))


def no_direct_route_from(airports: DataFrame, routes: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Airport cities other than ``origin`` not reachable by one direct route, with SQL ``NOT IN`` rules.

    A route from ``origin`` to a NULL city empties the answer; an origin without
    routes lists every other city.
    """
    reached = routes.filter(F.col("departure_city") == origin).select("arrival_city")
    cities = airport_cities(airports).filter(F.col("city") != origin)
    out = not_in_filter(cities, "city", reached, "arrival_city")
    return out.select("city", F.col("city").alias("response"))


def route_degree_by_city(routes: DataFrame) -> DataFrame:
    """Per city: distinct destinations, distinct origins and distinct flight numbers departing from it."""
    out = routes.filter(F.col("departure_city").isNotNull()).groupBy(F.col("departure_city").alias("city")).agg(
        F.count_distinct("arrival_city").alias("out_degree"), F.count_distinct("flight_no").alias("flight_numbers")
    )
    inc = routes.filter(F.col("arrival_city").isNotNull()).groupBy(F.col("arrival_city").alias("city")).agg(
        F.count_distinct("departure_city").alias("in_degree")
    )
    both = out.join(inc, "city", "full_outer")
    zero = F.lit(0).cast("long")
    return both.select(
        "city", F.coalesce("out_degree", zero).alias("out_degree"), F.coalesce("in_degree", zero).alias("in_degree"),
        F.coalesce("flight_numbers", zero).alias("flight_numbers"),
    )
