"""Which cities the same travellers fly to, as rules for offering them their next trip."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.journeys import NO_DOCUMENT
from skyledger.sources.sinks import materialize


def cities_of_travellers(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per traveller with ``cities``, the distinct cities that they have tickets to.

    Tickets without a document number, or with the placeholder that unrelated
    people share, belong to no traveller.  A list is never longer than the
    network has cities.
    """
    known = tickets.filter(F.col("passenger_id") != NO_DOCUMENT).select("ticket_no", "passenger_id")
    landing = flights.filter(F.col("arrival_city").isNotNull()).select("flight_id", "arrival_city")
    return (
        ticket_flights.select("ticket_no", "flight_id").join(known, "ticket_no").join(landing, "flight_id")
        .groupBy("passenger_id").agg(F.collect_set("arrival_city").alias("cities"))
    )


def cities_booked_together(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame,
                           min_share: Fraction | str = Fraction(1, 100)) -> DataFrame:
    """Rules from a set of cities to one more: (cities, next_city, travellers, confidence, lift).

    A rule stands for every set of two or more cities that at least ``min_share``
    of all travellers have together.  ``travellers`` counts them, ``confidence``
    is their share of those who have all of ``cities``, and ``lift`` compares it
    with the share of all travellers who have ``next_city``.  ``min_share`` is
    taken exactly, so pass a fraction or text such as ``"0.01"``.
    """
    baskets = materialize(cities_of_travellers(tickets, ticket_flights, flights).select("cities"))
    everyone = baskets.count()
    least = max(1, -(-Fraction(min_share) * everyone // 1))
    # Halfway below the smallest count, so that rounding the share cannot move it.
    share = min(1.0, float(least - Fraction(1, 2)) / max(1, everyone))
    model = FPGrowth(itemsCol="cities", minSupport=share).fit(baskets)
    sets = materialize(model.freqItemsets.select(F.array_sort("items").alias("cities"), F.col("freq").alias("travellers")))
    rules = sets.filter(F.size("cities") > 1).select("cities", "travellers", F.explode("cities").alias("next_city"))
    rules = rules.withColumn("cities", F.array_remove("cities", F.col("next_city")))
    from_cities = sets.select("cities", F.col("travellers").alias("from_cities"))
    to_next = sets.filter(F.size("cities") == 1).select(F.col("cities")[0].alias("next_city"), F.col("travellers").alias("to_next"))
    confidence = F.col("travellers") / F.col("from_cities")
    return rules.join(from_cities, "cities").join(to_next, "next_city").select(
        "cities", "next_city", "travellers", confidence.alias("confidence"),
        (confidence / (F.col("to_next") / F.lit(everyone))).alias("lift"))
