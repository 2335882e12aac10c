"""The booking report: all 21 questions stacked into one ``(id, response)`` table.

Each question is its own lazy plan; the report is their union, so one Spark
job answers everything and shared scans and shuffles are reused.  Storing
replaces the whole results table only after every question has been computed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.localtime import DEFAULT_OFFSET
from skyledger.plans import bookings, network, operations
from skyledger.sources.sinks import read_back, replace_table


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the report questions; defaults are the booking report's original constants."""

    party_size: int = 3
    route_origin: str = network.DEFAULT_ORIGIN
    date_origin: str = operations.DEFAULT_DATE_ORIGIN
    day: str = operations.DEFAULT_DAY
    month_origin: str = operations.DEFAULT_ORIGIN
    year: int = 2016
    month: int = 9
    offset: str = DEFAULT_OFFSET
    min_minutes: int = 180
    k: int = 5


# Columns of flights the questions read.
FLIGHT_COLUMNS = ["flight_id", "status", "aircraft_code", "departure_city", "arrival_city", "actual_departure",
                  "scheduled_duration", "actual_duration"]


@dataclass
class ReportInputs:
    """What the questions read, the first five worked out once for all of them.

    ``facts`` is every ticket with its segment figures (from tickets,
    ticket_flights and flights), ``parties`` and ``passengers`` are its figures
    per booking and per passenger, ``totals`` the per-flight segment counts and
    revenue, ``flights`` the flight columns the questions use.  Names and
    contacts stay in ``texts``, as few answers need them.
    """

    facts: DataFrame
    parties: DataFrame
    passengers: DataFrame
    totals: DataFrame
    flights: DataFrame
    routes: DataFrame
    airports: DataFrame
    aircrafts: DataFrame
    texts: DataFrame

    @classmethod
    def from_tables(cls, tables) -> "ReportInputs":
        t = tables
        flights = t["flights"].select(*FLIGHT_COLUMNS)
        tickets = t["tickets"].select("ticket_no", "book_ref", "passenger_id")
        facts = bookings.ticket_facts(tickets, t["ticket_flights"], flights)
        return cls(
            facts=facts,
            parties=bookings.party_sizes(facts),
            passengers=bookings.passenger_totals(facts),
            totals=operations.flight_totals(t["ticket_flights"]),
            flights=flights,
            routes=t["routes"].select("departure_city", "arrival_city"),
            airports=t["airports"].select("airport_name", "city"),
            aircrafts=t["aircrafts"].select("aircraft_code", "model"),
            texts=t["tickets"].select("ticket_no", "passenger_name", "contact_data"),
        )

    def persist(self) -> "ReportInputs":
        """Keep the shared inputs on the executors, serialised in memory and spilling to disk.

        A lost executor's blocks are recomputed from the source tables.
        """
        for df in self._shared():
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for df in self._shared():
            df.unpersist()

    def _shared(self) -> tuple[DataFrame, ...]:
        return self.facts, self.parties, self.passengers, self.totals, self.flights


def questions(inputs: ReportInputs, params: ReportParams = ReportParams()) -> dict[int, DataFrame]:
    """Every question's typed answer keyed by its number."""
    i = inputs
    p = params
    return {
        1: bookings.max_party_size(i.facts, i.parties),
        2: bookings.bookings_above_mean(i.facts, i.parties),
        3: bookings.repeated_parties(i.facts, i.parties),
        4: bookings.party_manifest(i.facts, p.party_size, i.texts, i.parties),
        5: bookings.max_segments_booking(i.parties),
        6: bookings.max_segments_booking_passenger(i.facts),
        7: bookings.max_segments_passenger(i.passengers),
        8: bookings.lowest_spenders(i.facts, i.texts, i.passengers),
        9: bookings.longest_flyers(i.facts, i.texts, i.passengers),
        10: network.multi_airport_cities(i.airports),
        11: network.least_connected_cities(i.routes),
        12: network.unconnected_city_pairs(i.airports, i.routes),
        13: network.no_direct_route_from(i.airports, i.routes, p.route_origin),
        14: operations.model_most_flights(i.flights, i.aircrafts),
        15: operations.model_most_passengers(i.flights, i.totals, i.aircrafts),
        16: operations.minutes_over_schedule(i.flights),
        17: operations.destinations_on_date(i.flights, p.date_origin, p.day, p.offset),
        18: operations.top_revenue_flight(i.flights, i.totals),
        19: operations.quietest_day(i.flights, p.offset),
        20: operations.daily_departures(i.flights, p.month_origin, p.year, p.month, p.offset),
        21: operations.long_haul_cities(i.flights, p.min_minutes, p.k),
    }


def stack(answers: dict[int, DataFrame]) -> DataFrame:
    """Tag each answer's ``response`` rows with the question number and union them."""
    parts = [
        df.select(F.lit(qid).cast("int").alias("id"), F.col("response").cast("string").alias("response"))
        for qid, df in sorted(answers.items())
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_rows(tables, params: ReportParams = ReportParams()) -> DataFrame:
    """All answers as ``(id INT, response STRING)`` rows, one per row each question returns."""
    return stack(questions(ReportInputs.from_tables(tables), params))


def build_report(tables, target: str, params: ReportParams = ReportParams(), fmt: str = "parquet",
                 location: str | None = None) -> DataFrame:
    """Answer all questions, replace the results table ``target`` in one write and return it read back.

    ``target`` is a path or a catalog table name (stored at ``location`` when
    given).  The shared inputs are persisted, so every source table is scanned
    once.  If any question fails the results table is left unchanged.
    """
    inputs = ReportInputs.from_tables(tables).persist()
    try:
        replace_table(stack(questions(inputs, params)), target, fmt=fmt, location=location)
    finally:
        inputs.unpersist()
    return read_back(inputs.facts.sparkSession, target, fmt)
