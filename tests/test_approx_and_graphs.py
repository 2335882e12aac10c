"""Approximate aggregates within their stated error, and graph jobs against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.plans import bookings, flight_ops, routes_graph
from skyledger.sources.tables import Tables
from tests.conftest import sf_dir

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, root=sf_dir("sf0.01"))


def _within_rank(values, q, got):
    """True when ``got`` equals a value whose 1-based rank lies in [(q-0.01)n, (q+0.01)n], clipped."""
    vals = sorted(values)
    n = len(vals)
    lo = max(1, math.floor((q - 0.01) * n))
    hi = min(n, math.ceil((q + 0.01) * n))
    return got in vals[lo - 1:hi]


def test_approx_delay_percentiles(t):
    got = {r["departure_airport"]: r for r in flight_ops.approx_delay_percentiles_by_airport(t.flights).collect()}
    rows = t.flights.filter(F.col("actual_departure").isNotNull()).collect()
    by_airport = defaultdict(list)
    for r in rows:
        delay = (int(r["actual_departure"].timestamp()) - int(r["scheduled_departure"].timestamp())) / 60.0
        by_airport[r["departure_airport"]].append(delay)
    assert set(got) == set(by_airport)
    for airport, vals in by_airport.items():
        assert got[airport]["flights"] == len(vals)
        assert _within_rank(vals, 0.5, got[airport]["p50"])
        assert _within_rank(vals, 0.95, got[airport]["p95"])


def test_pagerank_fixed_point(spark, t):
    got = {r["city"]: r["rank"] for r in routes_graph.city_pagerank(t.routes).collect()}
    edges = {(r[0], r[1]) for r in t.routes.select("departure_city", "arrival_city").collect()
             if r[0] is not None and r[1] is not None}
    nodes = sorted({c for e in edges for c in e} | {r[0] for r in t.routes.select("departure_city").collect()
                                                   if r[0] is not None}
                   | {r[0] for r in t.routes.select("arrival_city").collect() if r[0] is not None})
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    for a in nodes:
        if out[a]:
            for b in out[a]:
                m[idx[b], idx[a]] = 1.0 / len(out[a])
        else:
            m[:, idx[a]] = 1.0 / n
    # Solve (I - 0.85 M) r = 0.15 / n exactly.
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    for c in nodes:
        assert abs(got[c] - r[idx[c]]) <= 1e-6 * r[idx[c]], c


def test_co_travel_components_union_find(t):
    got = {r["passenger_id"]: (r["component"], r["size"]) for r in bookings.co_travel_components(t.tickets).collect()}
    rows = t.tickets.select("book_ref", "passenger_id").filter(F.col("passenger_id").isNotNull()).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for book, pid in rows:
        parent.setdefault(pid, pid)
        if book is None:
            continue
        if book in first:
            a, b = find(first[book]), find(pid)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[book] = pid
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-8"))
        for p in group:
            expected[p] = (smallest, len(group))
    assert got == expected


def test_earliest_arrival_brute_force(t):
    origin = "Рябеянка"
    start = dt.datetime(2016, 9, 1, tzinfo=UTC)
    got = {r["city"]: (r["earliest_arrival"], r["legs"]) for r in
           routes_graph.earliest_arrival_from_origin(t.flights, origin, start, 40).collect()}
    flights = [r for r in t.flights.collect() if r["status"] not in (None, "Cancelled")
               and r["departure_city"] is not None and r["arrival_city"] is not None]
    # Label-correcting search over (city, arrival) states, keeping the fewest legs per state.
    best = {}
    frontier = {origin: (None, 0)}
    for legs in range(1, 200):
        nxt = {}
        for city, (arr, _) in frontier.items():
            ready = start if city == origin else arr + dt.timedelta(minutes=40)
            for f in flights:
                dep = f["scheduled_departure"].replace(tzinfo=UTC) if f["scheduled_departure"].tzinfo is None \
                    else f["scheduled_departure"]
                if f["departure_city"] == city and dep >= ready:
                    a = f["scheduled_arrival"].replace(tzinfo=UTC) if f["scheduled_arrival"].tzinfo is None \
                        else f["scheduled_arrival"]
                    c = f["arrival_city"]
                    if c != origin and (c not in nxt or a < nxt[c][0]):
                        nxt[c] = (a, legs)
        improved = {c: v for c, v in nxt.items() if c not in best or v[0] < best[c][0]}
        if not improved:
            break
        best.update(improved)
        frontier = {c: best[c] for c in best}
    assert set(got) == set(best)
    for c, (a, legs) in best.items():
        g = got[c][0]
        g = g.replace(tzinfo=UTC) if g.tzinfo is None else g
        assert g == a and got[c][1] == legs, c
