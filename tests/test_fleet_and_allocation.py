"""The fleet, shares of booking totals and trip rules against SQL or plain Python; small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from skyledger.plans import allocation, fleet, next_trips
from skyledger.plans.journeys import NO_DOCUMENT
from skyledger.sources.tables import Tables
from tests.conftest import register_views, sf_dir
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_fleet_and_shares_match_their_sql(spark, duck, sf):
    t = Tables(spark, root=sf_dir(sf))
    register_views(duck, sf_dir(sf), ["flights", "bookings", "tickets", "ticket_flights"])
    assert_matches_sql(fleet.fleet_needed(t.flights), duck, fleet.FLEET_NEEDED_SQL)
    shares = allocation.allocate_booking_totals(t.bookings, t.tickets, t.ticket_flights)
    assert_matches_sql(shares, duck, allocation.ALLOCATE_BOOKING_TOTALS_SQL)


def test_an_aircraft_leaves_again_once_it_is_ready(spark):
    at = lambda hour, minute=0: dt.datetime(2016, 9, 1) + dt.timedelta(hours=hour, minutes=minute)
    rows = [("X", "Scheduled", "A", "B", at(1), at(2)), ("X", "Scheduled", "B", "A", at(2, 45), at(4)),
            ("X", "Scheduled", "A", "B", at(28), at(29)), ("X", "Cancelled", "A", "B", at(1), at(2)), ("X", None, "A", "C", at(1), at(2)),
            ("Y", "Arrived", "B", "B", at(1), at(1, 30))]
    flights = spark.createDataFrame(rows, "aircraft_code string, status string, departure_airport string, arrival_airport string, "
                                          "scheduled_departure timestamp, scheduled_arrival timestamp")
    found = lambda wait: set(map(tuple, fleet.fleet_needed(flights, wait).collect()))
    assert found(45) == {("X", "A", 2, 1, 1), ("X", "B", 1, 2, 0), ("Y", "B", 1, 1, 1)}
    assert found(46) == {("X", "A", 2, 1, 1), ("X", "B", 1, 2, 1), ("Y", "B", 1, 1, 1)}
    assert fleet.fleet_needed(flights.limit(0)).count() == 0


def test_shares_add_up_to_the_cent(spark):
    totals = {"even": "100.00", "owed": "-10.00", "none": None, "free": "0.05", "big": "9999999999.99"}
    bookings = spark.createDataFrame([(b, v and Decimal(v)) for b, v in totals.items()], "book_ref string, total_amount decimal(12,2)")
    tickets = spark.createDataFrame([(b + str(i), b) for b in (*totals, "unknown") for i in (1, 2)], "ticket_no string, book_ref string")
    amounts = {"even": [1, 1, 1], "owed": [1, 1, 1], "none": [5, None, 1], "free": [0, None, -7], "big": [99999999, 1, 1], "unknown": [1, 1, 1]}
    rows = [(b + "12"[i == 2], i, None if a is None else Decimal(a)) for b, values in amounts.items() for i, a in enumerate(values)]
    segments = spark.createDataFrame(rows + rows[:4] + [("lost", 1, Decimal(1))], "ticket_no string, flight_id long, amount decimal(10,2)")
    shares = defaultdict(list)
    for r in sorted(allocation.allocate_booking_totals(bookings, tickets, segments).collect()):
        shares[r.book_ref].append(r.share)
    money = lambda *values: [Decimal(v) for v in values]
    assert shares["even"] == money("33.34", "33.33", "33.33")
    assert shares["owed"] == money("-3.33", "-3.33", "-3.34")
    assert shares["free"] == money("0.02", "0.02", "0.01")
    assert shares["none"] == [None] * 3
    assert sum(shares["big"]) == Decimal(totals["big"])
    assert set(shares) == set(totals)


@pytest.mark.parametrize("share", ["0.05", "0.07", "0.3"])
def test_trip_rules_are_those_of_all_sets_of_cities(spark, share):
    pick = random.Random(5)
    flights = [(i, c) for i, c in enumerate(["A", "B", "C", "D", "Ё", "А", None, "B"])]
    tickets = [(f"T{i}", pick.choice([f"P{i % 99}", f"P{i % 99}", NO_DOCUMENT, None])) for i in range(260)]
    segments = [(f"T{pick.randint(0, 270)}", min(pick.randint(0, 8), pick.randint(0, 8))) for _ in range(500)]
    cities, owner, landing = defaultdict(set), dict(tickets), dict(flights)
    for ticket, f in segments:
        if owner.get(ticket) not in (None, NO_DOCUMENT) and landing.get(f):
            cities[owner[ticket]].add(landing[f])
    held = Counter(s for own in cities.values() for n in range(1, 7) for s in combinations(sorted(own), n))
    expected = {}
    for s, n in held.items():
        if len(s) > 1 and n >= Fraction(share) * len(cities):
            for c in s:
                rest = tuple(x for x in s if x != c)
                expected[rest, c] = n, n / held[rest], n / held[rest] / (held[c,] / len(cities))
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = next_trips.cities_booked_together(make(tickets, "ticket_no string, passenger_id string"),
                                              make(segments + segments[:50], "ticket_no string, flight_id long"),
                                              make(flights, "flight_id long, arrival_city string"), share).collect()
    assert len(found) == len(expected)
    for r in found:
        assert (r.travellers, r.confidence, r.lift) == pytest.approx(expected[tuple(r.cities), r.next_city])
    assert expected or share == "0.3"


def test_no_travellers_give_no_trip_rules(spark):
    t = Tables(spark, root=sf_dir("odd"))
    assert next_trips.cities_booked_together(t.tickets.limit(0), t.ticket_flights, t.flights).collect() == []
