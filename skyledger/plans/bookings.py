"""Report questions about bookings, parties and passengers (questions 1 to 9).

Every function takes DataFrames and returns a lazy DataFrame with typed columns
plus ``response``, the text the report stores.  Party size is the number of a
booking's tickets with a passenger document (``count(passenger_id)``); rows
with a NULL ``book_ref`` form one more group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import duration_minutes, format_hours_minutes
from skyledger.operators import rows_at_extreme
from skyledger.operators.multisets import fingerprint_aggs, repeated_multisets


def ticket_facts(tickets: DataFrame, ticket_flights: DataFrame, flights: DataFrame | None = None) -> DataFrame:
    """Every tickets row with the figures of its segments, the shared input of questions 1 to 9.

    Columns: the ticket's own columns plus ``segments`` (joined ticket_flights
    rows, repeats counting), and when ``flights`` is given ``paid_segments`` and
    ``paid_amount`` (segments on flights whose status is neither NULL nor
    'Cancelled', and their non-NULL amounts summed) and ``flown_segments`` and
    ``flown_minutes`` (segments on 'Arrived' flights and their actual minutes).

    Segments are reduced per ticket before meeting the tickets table, so the
    largest table is shuffled once, by ticket, after map-side combining.
    Tickets without segments keep zero counts and NULL sums.
    """
    seg = ticket_flights.filter(F.col("ticket_no").isNotNull()).select("ticket_no", "flight_id", "amount")
    aggs = [F.count(F.lit(1)).alias("segments")]
    if flights is not None:
        status = F.col("status")
        fl = flights.select(
            "flight_id",
            (status.isNotNull() & (status != "Cancelled")).alias("__open"),
            (status == "Arrived").alias("__arrived"),
            F.when(status == "Arrived", duration_minutes("actual_duration")).alias("__minutes"),
        )
        seg = seg.join(fl, "flight_id", "left")
        aggs += [
            F.count_if(F.col("__open")).alias("paid_segments"),
            F.sum(F.when(F.col("__open"), F.col("amount"))).alias("paid_amount"),
            F.count_if(F.col("__arrived")).alias("flown_segments"),
            F.sum("__minutes").alias("flown_minutes"),
        ]
    per_ticket = seg.groupBy("ticket_no").agg(*aggs)
    counts = [c for c in ("segments", "paid_segments", "flown_segments") if c in per_ticket.columns]
    return tickets.join(per_ticket, "ticket_no", "left").fillna(0, subset=counts)


def party_sizes(facts: DataFrame) -> DataFrame:
    """Per booking: party_size (tickets with a passenger document), rows (all its tickets rows) and the
    party's fingerprint (size, h1, h2) for comparing passenger lists; with ``ticket_facts`` also its segments.

    Questions 1 to 4 take the result as ``parties``, so that a report groups the bookings once for all of them.
    """
    segments = [F.sum("segments").alias("segments")] if "segments" in facts.columns else []
    return facts.groupBy("book_ref").agg(
        F.count("passenger_id").alias("party_size"), F.count(F.lit(1)).alias("rows"),
        *fingerprint_aggs("passenger_id"), *segments,
    )


def passenger_totals(facts: DataFrame) -> DataFrame:
    """The figures of ``ticket_facts`` summed per passenger document, NULL being one more group.

    Questions 7 to 9 take the result, so that a report groups the passengers once for all of them.
    """
    figures = ("segments", "paid_segments", "paid_amount", "flown_segments", "flown_minutes")
    return facts.groupBy("passenger_id").agg(*(F.sum(c).alias(c) for c in figures if c in facts.columns))


def max_party_size(tickets: DataFrame, parties: DataFrame | None = None) -> DataFrame:
    """Largest party size over all bookings; one row, NULL on empty input."""
    parties = party_sizes(tickets) if parties is None else parties
    out = parties.agg(F.max("party_size").alias("max_party_size"))
    return out.withColumn("response", F.col("max_party_size").cast("string"))


def bookings_above_mean(tickets: DataFrame, parties: DataFrame | None = None) -> DataFrame:
    """Number of bookings whose party is strictly larger than the mean party.

    The mean is all ticket rows over distinct ``book_ref`` values (NULL counting
    as one); the comparison ``size * bookings > rows`` is exact integer arithmetic.
    """
    parties = party_sizes(tickets) if parties is None else parties
    stats = parties.agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("groups"))
    total_rows = stats.select("rows").scalar()
    groups = stats.select("groups").scalar()
    above = parties.filter(
        F.col("book_ref").isNotNull()
        & (F.col("party_size").cast("decimal(38,0)") * groups.cast("decimal(38,0)")
           > total_rows.cast("decimal(38,0)"))
    )
    out = above.agg(F.count(F.lit(1)).alias("bookings"))
    return out.withColumn("response", F.col("bookings").cast("string"))


def repeated_parties(tickets: DataFrame, parties: DataFrame | None = None) -> DataFrame:
    """Among bookings of the largest party size, the number of distinct passenger lists held by 2+ bookings.

    Lists compare as multisets of exact ``passenger_id`` text; ticket order never matters.
    """
    parties = party_sizes(tickets) if parties is None else parties
    largest = parties.agg(F.max("party_size")).scalar()
    fp = parties.filter(F.col("book_ref").isNotNull() & (F.col("party_size") == largest))
    members = tickets.filter(F.col("book_ref").isNotNull() & F.col("passenger_id").isNotNull()).select(
        "book_ref", "passenger_id"
    )
    repeated = repeated_multisets(fp, members, "book_ref", "passenger_id")
    out = repeated.agg(F.count(F.lit(1)).alias("repeated_parties"))
    return out.withColumn("response", F.col("repeated_parties").cast("string"))


def with_texts(rows: DataFrame, texts: DataFrame | None) -> DataFrame:
    """Ticket rows with their names and contacts, fetched from ``texts`` by ``ticket_no`` if they come without."""
    return rows if texts is None else rows.join(texts, "ticket_no")


def party_manifest(tickets: DataFrame, size: int = 3, texts: DataFrame | None = None,
                   parties: DataFrame | None = None) -> DataFrame:
    """Every ticket of bookings whose party size is exactly ``size``, as a ``|``-joined manifest line.

    NULL fields drop out together with their separator; nothing is escaped.
    ``texts`` holds the tickets' names and contacts if ``tickets`` does not.
    """
    parties = party_sizes(tickets) if parties is None else parties
    sized = parties.filter(F.col("book_ref").isNotNull() & (F.col("party_size") == size))
    rows = with_texts(tickets.join(sized.select("book_ref"), "book_ref", "left_semi"), texts)
    return rows.select(
        "ticket_no", "book_ref", "passenger_id", "passenger_name", "contact_data",
        F.concat_ws("|", "book_ref", "passenger_id", "passenger_name", "contact_data").alias("response"),
    )


def _max_segments(facts: DataFrame, keys: list[str]) -> DataFrame:
    out = (
        facts.filter(F.col("segments") > 0)
        .groupBy(*keys)
        .agg(F.sum("segments").alias("segments"))
        .agg(F.max("segments").cast("long").alias("max_segments"))
    )
    return out.withColumn("response", F.col("max_segments").cast("string"))


def max_segments_booking(facts: DataFrame) -> DataFrame:
    """Most flight segments in one booking, cancelled flights included; ``facts`` from ``ticket_facts``."""
    return _max_segments(facts, ["book_ref"])


def max_segments_booking_passenger(facts: DataFrame) -> DataFrame:
    """Most flight segments for one passenger within one booking."""
    return _max_segments(facts, ["book_ref", "passenger_id"])


def max_segments_passenger(facts: DataFrame) -> DataFrame:
    """Most flight segments for one passenger document over all bookings."""
    return _max_segments(facts, ["passenger_id"])


def lowest_spenders(facts: DataFrame, texts: DataFrame | None = None,
                    passengers: DataFrame | None = None) -> DataFrame:
    """Passengers tied for the lowest total fare on non-cancelled flights, one row per paid segment.

    ``facts`` comes from ``ticket_facts`` with flights.  Totals skip NULL
    amounts; a passenger with no non-NULL amount does not compete.  Each
    winning ticket is expanded back to one row per paid segment.
    """
    paid = facts.filter(F.col("paid_segments") > 0)
    passengers = passenger_totals(facts) if passengers is None else passengers
    totals = passengers.filter(F.col("paid_segments") > 0).select("passenger_id", F.col("paid_amount").alias("total"))
    winners = rows_at_extreme(totals, "total", "min")
    w = winners.select(F.col("passenger_id").alias("__p"), "total")
    hits = with_texts(paid.join(w, paid["passenger_id"].eqNullSafe(w["__p"])), texts)
    expanded = hits.select(
        "passenger_id", "passenger_name", "contact_data", "total",
        F.explode(F.array_repeat(F.lit(0), F.col("paid_segments").cast("int"))).alias("__seg"),
    )
    return expanded.select(
        "passenger_id", "passenger_name", "contact_data", F.col("total").cast("decimal(20,2)").alias("total"),
        F.concat_ws("|", "passenger_id", "passenger_name", "contact_data", F.col("total").cast("string"))
        .alias("response"),
    )


def longest_flyers(facts: DataFrame, texts: DataFrame | None = None,
                   passengers: DataFrame | None = None) -> DataFrame:
    """Passengers tied for the most actual minutes on arrived flights, the total shown as ``H:M:00``.

    Output rows are distinct over (passenger, name, contact, total): one
    passenger with two contact values gives two rows.
    """
    flown = facts.filter(F.col("flown_segments") > 0)
    passengers = passenger_totals(facts) if passengers is None else passengers
    totals = passengers.filter(F.col("flown_segments") > 0).select(
        "passenger_id", F.col("flown_minutes").alias("total_minutes"))
    winners = rows_at_extreme(totals, "total_minutes", "max")
    w = winners.select(F.col("passenger_id").alias("__p"), "total_minutes")
    hits = with_texts(flown.join(w, flown["passenger_id"].eqNullSafe(w["__p"])), texts)
    return hits.select(
        "passenger_id", "passenger_name", "contact_data", F.col("total_minutes").cast("long").alias("total_minutes"),
        F.concat_ws("|", "passenger_id", "passenger_name", "contact_data", format_hours_minutes("total_minutes"))
        .alias("response"),
    ).distinct()


def co_travel_components(tickets: DataFrame) -> DataFrame:
    """Groups of passengers linked through shared bookings, directly or through chains.

    Returns one row per passenger document: ``component``, the smallest
    document of its group, and ``size``, the number of documents in it.
    """
    from skyledger.operators.linking import connected_components, link_rows

    travellers = tickets.filter(F.col("passenger_id").isNotNull()).select("passenger_id", "book_ref").distinct()
    linked = connected_components(link_rows(travellers, "passenger_id", "book_ref"))
    comp = travellers.select("passenger_id").distinct().join(linked, F.col("passenger_id") == F.col("vertex"), "left").select(
        "passenger_id", F.coalesce("component", "passenger_id").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("passenger_id", "component", "size")
