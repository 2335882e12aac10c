"""The route network as a directed graph of cities.

Edges are routes rows with both cities known, direction kept.  The network
is a fixed table (it does not grow with bookings), but every algorithm here
runs as distributed joins and aggregates all the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import bfs_levels, pagerank, strongly_connected
from skyledger.sources.sinks import materialize

# Default start of journeys for the earliest-arrival search.
DEFAULT_START = dt.datetime(2016, 9, 1, tzinfo=dt.timezone.utc)


def route_edges(routes: DataFrame) -> DataFrame:
    """Distinct (src, dst) city pairs of routes with both cities non-NULL."""
    return routes.filter(F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull()).select(
        F.col("departure_city").alias("src"), F.col("arrival_city").alias("dst")
    ).distinct()


def route_cities(routes: DataFrame) -> DataFrame:
    """Every non-NULL city appearing at either end of a route, as ``vertex``."""
    return (
        routes.select(F.col("departure_city").alias("vertex"))
        .unionByName(routes.select(F.col("arrival_city").alias("vertex")))
        .filter(F.col("vertex").isNotNull())
        .distinct()
    )


def reachable_cities_within_k(routes: DataFrame, origin: str, k: int = 3) -> DataFrame:
    """Cities other than ``origin`` reachable with 1 to ``k`` routes, with the fewest routes needed."""
    spark = routes.sparkSession
    src = spark.range(1).select(F.lit(origin).alias("source"))
    levels = bfs_levels(route_edges(routes), src, max_hops=k)
    return levels.select(F.col("vertex").alias("city"), F.col("hops").cast("int").alias("legs"))


def min_legs_all_pairs(routes: DataFrame) -> DataFrame:
    """Fewest routes between every ordered pair of different cities connected by a path."""
    edges = route_edges(routes)
    levels = bfs_levels(edges, route_cities(routes).select(F.col("vertex").alias("source")))
    return levels.select(F.col("source").alias("depart"), F.col("vertex").alias("arrival"),
                         F.col("hops").cast("int").alias("legs"))


def route_network_components(routes: DataFrame) -> DataFrame:
    """Strongly connected groups of cities: component (smallest city) and size per city."""
    comp = strongly_connected(route_edges(routes), route_cities(routes))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("city"), "component", "size")


def city_pagerank(routes: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each city over distinct directed city pairs."""
    ranks = pagerank(route_edges(routes), route_cities(routes), damping=damping)
    return ranks.select(F.col("vertex").alias("city"), "rank")


def earliest_arrival_from_origin(flights: DataFrame, origin: str, start: dt.datetime = DEFAULT_START,
                                 connect_minutes: int = 40) -> DataFrame:
    """Earliest scheduled arrival at every city reachable from ``origin`` after ``start``, and fewest legs.

    Round k holds each city's earliest arrival using at most k flights.  A
    city's next flight must leave at or after its arrival plus the connection
    time (at or after ``start`` at the origin); arriving earlier never hurts,
    so round k+1 needs only round k's earliest times.  The per-round state has
    one row per city, a bounded table that is broadcast to the flights scan.
    The fewest legs for a city is the first round that reached its final time.
    """
    usable = materialize(
        flights.filter(
            F.col("status").isNotNull() & (F.col("status") != "Cancelled")
            & F.col("departure_city").isNotNull() & F.col("arrival_city").isNotNull()
            & (F.col("scheduled_departure") >= F.lit(start))
        ).select("departure_city", "arrival_city", "scheduled_departure", "scheduled_arrival")
    )
    connect = F.expr(f"INTERVAL {int(connect_minutes)} MINUTES")
    spark = flights.sparkSession
    best = materialize(spark.range(0).select(F.lit("").alias("city"), F.lit(start).alias("arrival"),
                                             F.lit(0).alias("legs")))
    legs = 0
    while True:
        legs += 1
        ready = best.filter(F.col("city") != origin).select("city", (F.col("arrival") + connect).alias("ready"))
        ready = ready.unionByName(spark.range(1).select(F.lit(origin).alias("city"), F.lit(start).alias("ready")))
        step = usable.join(F.broadcast(ready), (F.col("departure_city") == F.col("city"))
                           & (F.col("scheduled_departure") >= F.col("ready")))
        cand = step.groupBy(F.col("arrival_city").alias("city")).agg(F.min("scheduled_arrival").alias("cand"))
        cand = cand.filter(F.col("city") != origin)
        merged = best.join(cand, "city", "full_outer").select(
            "city",
            F.least(F.col("arrival"), F.col("cand")).alias("arrival"),
            F.when(F.col("arrival").isNull() | (F.col("cand") < F.col("arrival")), F.lit(legs))
            .otherwise(F.col("legs")).alias("legs"),
        )
        improved = best.join(cand, "city", "right").filter(
            F.col("arrival").isNull() | (F.col("cand") < F.col("arrival")))
        has_improvement = not improved.isEmpty()
        best = materialize(merged)
        if not has_improvement:
            break
    return best.select("city", F.col("arrival").alias("earliest_arrival"), F.col("legs").cast("int").alias("legs"))
