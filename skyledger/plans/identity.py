"""Which tickets belong to the same person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import name_normal_form, strip_ws
from skyledger.operators.linking import connected_components, link_rows
from skyledger.plans.journeys import NO_DOCUMENT
from skyledger.sources.sinks import materialize


def contact_value(contact: str, key: str) -> Column:
    """The trimmed text under ``key`` of a column of JSON objects.

    NULL if the text is no valid JSON object, or the value is missing, empty or no string.
    """
    # As the only item of a list, an object with anything after it is no valid JSON.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(contact), F.lit("]")))
    value = F.try_variant_get(parsed, f"$[0].{key}", "variant")
    only = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    text = F.when(only & (F.schema_of_variant(value) == "STRING"), strip_ws(F.try_variant_get(parsed, f"$[0].{key}", "string")))
    return F.nullif(text, F.lit(""))


def resolve_passengers(tickets: DataFrame) -> DataFrame:
    """The person of every ticket: (ticket_no, person, tickets), one row per tickets row.

    Tickets belong to one person when they share a document number (not the
    placeholder), or the normal form of the name together with the phone or the
    email, directly or through other tickets.  ``person`` is the smallest
    ``ticket_no`` of that person and ``tickets`` how many there are.  A ticket
    without any of these is a person of its own.
    """
    name = name_normal_form("passenger_name")
    email = F.lower(contact_value("contact_data", "email"))
    known = materialize(tickets.select(
        "ticket_no",
        F.when(F.col("passenger_id") != NO_DOCUMENT, F.struct("passenger_id")).alias("document"),
        name.alias("name"), contact_value("contact_data", "phone").alias("phone"), email.alias("email")))
    both = lambda c: F.when(F.col("name").isNotNull() & F.col(c).isNotNull(), F.struct("name", c)).alias("key")
    keys = [F.col("document").alias("key"), both("phone"), both("email")]
    edges = reduce(DataFrame.unionByName, (link_rows(known.select("ticket_no", k), "ticket_no", "key") for k in keys))
    people = known.select("ticket_no").join(connected_components(edges), F.col("ticket_no") == F.col("vertex"), "left").select(
        "ticket_no", F.coalesce("component", "ticket_no").alias("person"))
    sizes = people.groupBy("person").agg(F.count(F.lit(1)).alias("tickets"))
    return people.join(sizes, "person").select("ticket_no", "person", "tickets")
