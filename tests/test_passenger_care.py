"""Rebooking, conflicts and journeys against plain Python versions; small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from skyledger.operators.ranking import number_rows
from skyledger.plans import journeys, rebooking
from skyledger.sources.tables import Tables
from tests.conftest import sf_dir

EPOCH = dt.datetime(1970, 1, 1)
FLIGHT = ("flight_id long, aircraft_code string, status string, departure_city string, arrival_city string, "
          "scheduled_departure timestamp, scheduled_arrival timestamp")


def small_tables(spark, seed, flights=60, segments=900):
    """Few cities, hours and small aircraft, so that ties, full flights and conflicts are common."""
    pick = random.Random(seed)
    city = lambda: pick.choice(["A", "A", "A", "B", "C", None])
    rows = []
    for i in range(flights):
        start = dt.datetime(2016, 9, 1) + dt.timedelta(hours=pick.randint(0, 90))
        rows.append((i, pick.choice(["X", "Y", "Z"]), pick.choice(["Arrived", "Scheduled", "Cancelled", None]), city(), city(),
                     start, start + dt.timedelta(hours=pick.choice([-1, 0, 1, 3, 8, 30]))))
    tickets = [(f"T{i:03}", pick.choice(["P1", "P2", "P3", "0000 000000", None])) for i in range(120)]
    sold = [(f"T{pick.randint(0, 130):03}", pick.randint(0, flights + 3)) for _ in range(segments)]
    amount = lambda t, f: None if (f + len(t)) % 5 == 0 else Decimal(f)
    return {
        "flights": spark.createDataFrame(rows, FLIGHT),
        "tickets": spark.createDataFrame(tickets, "ticket_no string, passenger_id string"),
        "ticket_flights": spark.createDataFrame([(t, f, amount(t, f)) for t, f in sold],
                                                "ticket_no string, flight_id long, amount decimal(10,2)"),
        "seats": spark.createDataFrame([("X", f"{i}A") for i in range(25)] + [("Y", f"{i}A") for i in range(16)],
                                       "aircraft_code string, seat_no string"),
    }


@pytest.fixture(params=["small 1", "odd"])
def t(spark, request):
    kind, *seed = request.param.split()
    return small_tables(spark, int(seed[0])) if seed else Tables(spark, root=sf_dir(kind))


def by_id(flights):
    return {f.flight_id: f for f in flights.collect()}


def test_every_passenger_gets_the_next_free_seat(t):
    flights = by_id(t["flights"])
    segments = {(r.ticket_no, r.flight_id) for r in t["ticket_flights"].collect()}
    sold, fitted = Counter(f for _, f in segments), Counter(r.aircraft_code for r in t["seats"].collect())
    offers = defaultdict(list)
    for f in sorted(flights.values(), key=lambda f: (f.scheduled_departure, f.flight_id)):
        if f.status not in (None, "Cancelled") and f.departure_city and f.arrival_city:
            offers[f.departure_city, f.arrival_city].append([f, max(0, fitted[f.aircraft_code] - sold[f.flight_id])])
    expected = {}
    stranded = [(flights[f].scheduled_departure, f, ticket) for ticket, f in segments
                if f in flights and flights[f].status == "Cancelled"]
    for leaves, f, ticket in sorted(stranded):
        expected[ticket, f] = None, None
        for offer in offers[flights[f].departure_city, flights[f].arrival_city]:
            if offer[1] and offer[0].scheduled_departure > leaves:
                offer[1] -= 1
                wait = (offer[0].scheduled_departure - leaves) // dt.timedelta(minutes=1)
                expected[ticket, f] = offer[0].flight_id, wait
                break
    found = rebooking.rebook_cancelled_segments(t["flights"], t["ticket_flights"], t["seats"]).collect()
    assert len(found) == len(expected) > 0
    assert {(r.ticket_no, r.flight_id): (r.new_flight_id, r.wait_minutes) for r in found} == expected


def test_segments_at_the_same_time_conflict(t):
    flights, passenger = by_id(t["flights"]), {r.ticket_no: r.passenger_id for r in t["tickets"].collect()}
    booked = defaultdict(list)
    for ticket, f in {(r.ticket_no, r.flight_id) for r in t["ticket_flights"].collect()}:
        who = passenger.get(ticket)
        if who not in (None, journeys.NO_DOCUMENT) and f in flights and flights[f].status not in (None, "Cancelled"):
            booked[who].append((flights[f].scheduled_departure, f, ticket, flights[f].scheduled_arrival))
    expected = Counter()
    for who, segments in booked.items():
        for a, b in combinations(sorted(segments), 2):
            if a[1] == b[1] or (a[0] < b[3] and b[0] < a[3]):
                expected[who, a[2], a[1], b[2], b[1]] += 1
    found = journeys.conflicting_segments(t["tickets"], t["ticket_flights"], t["flights"]).collect()
    assert Counter(map(tuple, found)) == expected
    assert expected


@pytest.mark.parametrize("stopover", [24, 2])
def test_legs_join_into_journeys(t, stopover):
    flights, amounts, legs = by_id(t["flights"]), {}, defaultdict(list)
    for r in t["ticket_flights"].collect():
        amounts[r.ticket_no, r.flight_id] = r.amount or 0
    for ticket, f in amounts:
        if f in flights and flights[f].departure_city is not None and flights[f].arrival_city is not None:
            legs[ticket].append(flights[f])
    expected = defaultdict(lambda: [0, 0, Decimal(0)])
    for ticket, own in legs.items():
        made = []
        for f in sorted(own, key=lambda f: (f.scheduled_departure, f.flight_id)):
            last = made[-1][-1] if made else None
            if (last and last.arrival_city == f.departure_city and f.arrival_city != made[-1][0].departure_city
                    and dt.timedelta(0) <= f.scheduled_departure - last.scheduled_arrival <= dt.timedelta(hours=stopover)):
                made[-1].append(f)
            else:
                made.append([f])
        for j in made:
            sums = expected[j[0].departure_city, j[-1].arrival_city]
            sums[0] += 1
            sums[1] += len(j) == 1
            sums[2] += sum(amounts[ticket, f.flight_id] for f in j)
    found = journeys.origin_destination_demand(t["ticket_flights"], t["flights"], stopover).collect()
    assert {(r.origin, r.destination): [r.journeys, r.nonstop, r.revenue] for r in found} == expected
    assert len(found) == len(expected)


def test_numbers_run_through_groups_that_span_tasks(spark):
    rows = [("hot", i) for i in range(3_000)] + [(None, i) for i in range(5)] + [("b", 1), ("b", 1)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v long").repartition(8)
    found = number_rows(df, ["g"], ["v"], "n").collect()
    assert sorted(r.n for r in found if r.g == "b") == [1, 2]
    assert all(r.n == r.v + 1 for r in found if r.g != "b")
    assert len(found) == len(rows)
