"""Persons behind tickets against a plain Python version; small tables are made up for the tests."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import Counter

import pytest

from skyledger.operators import linking
from skyledger.plans import identity, journeys
from skyledger.sources.tables import Tables
from tests.conftest import sf_dir

# Made-up tickets: names, documents and contacts that meet in odd ways.
TICKETS = [
    ("T01", "1111 111111", "ANNA  IVANOVA ", '{"phone": " +7000 ", "email": "A@x.test"}'),
    ("T02", None, "anna ivanova", '{"phone": "+7000"}'),
    ("T03", "0000 000000", "Anna Ivanova", '{"email": "a@X.test"}'),
    ("T04", "0000 000000", "ANNA IVANOVA", '{"email": "a@x.test"'),
    ("T05", "0000 000000", "ANNA IVANOVA", '{"email": "a@x.test"} more'),
    ("T06", None, "BORIS", '{"phone": 7000, "email": ""}'),
    ("T07", None, "BORIS", '{"phone": 7000, "email": null}'),
    ("T08", None, "ÉLISE", '["+7000"]'),
    ("T09", "2222 222222", "ÉLISE", '{"phone": "+7009"}'),
    ("T10", "3333 333333", "Élise", '{"phone": "+7009", "note": "{}"}'),
    ("T11", "3333 333333", "SOMEBODY ELSE", None),
    ("T12", None, None, '{"phone": "+7000"}'),
]


def persons(rows):
    leader = {r[0]: r[0] for r in rows}

    def find(v):
        while leader[v] != v:
            v = leader[v]
        return v

    seen = {}
    for ticket, document, name, contact in rows:
        name = name and " ".join(unicodedata.normalize("NFC", name).upper().split())
        try:
            contact = json.loads(contact or "")
        except ValueError:
            contact = None
        keys = [("document", document)] if document not in (None, journeys.NO_DOCUMENT) else []
        for field in ("phone", "email"):
            value = contact.get(field) if isinstance(contact, dict) else None
            value = value.strip() if isinstance(value, str) else ""
            if name is not None and value:
                keys.append((field, name, value.lower() if field == "email" else value))
        for key in keys:
            a, b = sorted((find(ticket), find(seen.setdefault(key, ticket))))
            leader[b] = a
    person = {r[0]: find(r[0]) for r in rows}
    size = Counter(person.values())
    return sorted((t, p, size[p]) for t, p in person.items())


@pytest.mark.parametrize("source", ["made up", "sf0.001", "odd"])
def test_tickets_of_one_person_are_linked(spark, source):
    columns = ["ticket_no", "passenger_id", "passenger_name", "contact_data"]
    if source == "made up":
        tickets = spark.createDataFrame(TICKETS, ", ".join(f"{c} string" for c in columns)).repartition(3)
    else:
        tickets = Tables(spark, root=sf_dir(source)).tickets
    rows = [tuple(r) for r in tickets.select(*columns).collect()]
    assert sorted(map(tuple, identity.resolve_passengers(tickets).collect())) == persons(rows)


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    n, rounds = 3_000, []
    materialize = linking.materialize
    monkeypatch.setattr(linking, "materialize", lambda df: rounds.append(1) or materialize(df))
    # Names are shuffled, so that no order along the chain helps.
    name = lambda i: i * 7_919 % n
    chain = spark.createDataFrame([(name(i), name(i + 1)) for i in range(n - 1)] + [(n, n + 1), (n + 1, n)], "a long, b long")
    found = {r.vertex: r.component for r in linking.connected_components(chain).collect()}
    assert found == {i: 0 for i in range(n)} | {n: n, n + 1: n}
    assert len(rounds) <= math.log2(n) + 2
