"""The whole nightly run and the tickets without personal data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import masking, nightly, quality, updates
from skyledger.plans.journeys import NO_DOCUMENT
from skyledger.plans.loads import with_departure_date
from skyledger.plans.report import report_rows
from skyledger.sources.tables import Tables
from tests.conftest import sf_dir
from tests.helpers import rows_of

NAMES = ("tickets", "ticket_flights", "flights", "routes", "airports", "aircrafts", "flight_updates")


@pytest.fixture(scope="module")
def t(spark):
    tables = Tables(spark, root=sf_dir("sf0.001"))
    return {n: tables[n] for n in NAMES}


def test_a_nightly_run_changes_everything_or_nothing(spark, t, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "warehouse")
    current = lambda name: nightly.read_current(spark, warehouse, name)
    with pytest.raises(LookupError):
        current("flights")

    flights, unknown = updates.merge_flight_updates(t["flights"], t["flight_updates"])
    checked = quality.validate_ticket_flights(t["ticket_flights"], t["tickets"], t["flights"])
    expected = t | {"flights": flights, "ticket_flights": quality.clean_rows(checked)}
    report = rows_of(report_rows(expected, jobs.HUB_PARAMS))
    assert rows_of(nightly.refresh_and_report(t, warehouse, jobs.HUB_PARAMS)) == report
    assert rows_of(current("flights")) == rows_of(with_departure_date(flights))
    assert rows_of(current("ticket_flights")) == rows_of(expected["ticket_flights"])
    assert rows_of(current("flight_updates_quarantine")) == rows_of(unknown)
    assert rows_of(current("ticket_flights_quarantine")) == rows_of(quality.quarantine_rows(checked))
    for name in nightly.COPIED:
        assert rows_of(current(name)) == rows_of(t[name])

    fewer = t | {"tickets": t["tickets"].filter(F.col("ticket_no").endswith("1"))}
    with monkeypatch.context() as m:
        def fail(*_):
            raise KeyboardInterrupt
        m.setattr(nightly, "build_report", fail)
        with pytest.raises(KeyboardInterrupt):
            nightly.refresh_and_report(fewer, warehouse, jobs.HUB_PARAMS)
    assert rows_of(current("tickets")) == rows_of(t["tickets"])
    assert rows_of(current("report_results")) == report

    nightly.refresh_and_report(fewer, warehouse, jobs.HUB_PARAMS)
    assert rows_of(current("tickets")) == rows_of(fewer["tickets"])


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_tokens_stand_for_texts_one_to_one(spark, tmp_path, sf):
    tickets = Tables(spark, root=sf_dir(sf)).tickets
    secret = "made up for this test"
    masked = masking.mask_personal_data(tickets, str(tmp_path / "masked"), secret)
    assert masked.schema.names == tickets.schema.names
    pairs = list(zip(*(sorted(df.collect(), key=lambda r: (r.ticket_no, r.book_ref)) for df in (tickets.distinct(), masked.distinct()))))
    assert len(pairs) == tickets.distinct().count() == masked.distinct().count()
    for column in masking.PERSONAL:
        tokens = {old[column]: new[column] for old, new in pairs}
        assert all(tokens[old[column]] == new[column] for old, new in pairs)
        assert len(set(tokens.values())) == len(tokens)
        assert tokens.get(None) is None
        assert {v for v in tokens if v in set(tokens.values())} <= {None, NO_DOCUMENT}
    assert all((old.ticket_no, old.book_ref) == (new.ticket_no, new.book_ref) for old, new in pairs)


def test_only_the_secret_gives_the_tokens(spark, capfd):
    tickets = spark.createDataFrame([("1", "B", "1234 567890", "ANNA", None), ("2", "B", NO_DOCUMENT, "", "ANNA")],
                                    "ticket_no string, book_ref string, passenger_id string, passenger_name string, contact_data string")
    first, again, other = (masking.mask_tickets(tickets.filter(rows), secret).collect()[0]
                           for rows, secret in (("true", "one"), ("ticket_no = '1'", "one"), ("true", "two")))
    assert first == again
    assert first.passenger_id != other.passenger_id and first.passenger_name != other.passenger_name
    assert masking.mask_tickets(tickets, "one").collect()[1].contact_data != first.passenger_name
    masking.mask_tickets(tickets, "hidden-in-plans").explain("extended")
    assert "hidden-in-plans" not in capfd.readouterr().out
    with pytest.raises(ValueError):
        masking.mask_tickets(tickets, "")
