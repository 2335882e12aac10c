"""Each report question's DataFrame plan against its independent SQL statement."""

from __future__ import annotations

import pytest

from skyledger import jobs
from skyledger.jobs import MAIN_HUB, SECOND_HUB
from skyledger.plans import bookings, network, operations
from skyledger.plans import report_sql as S
from skyledger.sources.tables import Tables
from tests.conftest import register_views, sf_dir
from tests.helpers import assert_matches_sql

TABLES = ["tickets", "ticket_flights", "flights", "routes", "airports", "aircrafts"]



def _facts(t):
    return bookings.ticket_facts(t.tickets, t.ticket_flights, t.flights)


def _totals(t):
    return operations.flight_totals(t.ticket_flights)


CASES = {
    "max_party_size": (lambda t: bookings.max_party_size(t.tickets), S.MAX_PARTY_SIZE_SQL),
    "bookings_above_mean": (lambda t: bookings.bookings_above_mean(t.tickets), S.BOOKINGS_ABOVE_MEAN_SQL),
    "repeated_parties": (lambda t: bookings.repeated_parties(t.tickets), S.REPEATED_PARTIES_SQL),
    "party_manifest": (lambda t: bookings.party_manifest(t.tickets), S.PARTY_MANIFEST_SQL),
    "max_segments_booking": (lambda t: bookings.max_segments_booking(_facts(t)), S.MAX_SEGMENTS_BOOKING_SQL),
    "max_segments_booking_passenger": (lambda t: bookings.max_segments_booking_passenger(_facts(t)),
                                       S.MAX_SEGMENTS_BOOKING_PASSENGER_SQL),
    "max_segments_passenger": (lambda t: bookings.max_segments_passenger(_facts(t)), S.MAX_SEGMENTS_PASSENGER_SQL),
    "lowest_spenders": (lambda t: bookings.lowest_spenders(_facts(t)), S.LOWEST_SPENDERS_SQL),
    "longest_flyers": (lambda t: bookings.longest_flyers(_facts(t)), S.LONGEST_FLYERS_SQL),
    "multi_airport_cities": (lambda t: network.multi_airport_cities(t.airports), S.MULTI_AIRPORT_CITIES_SQL),
    "least_connected_cities": (lambda t: network.least_connected_cities(t.routes), S.LEAST_CONNECTED_CITIES_SQL),
    "unconnected_city_pairs": (lambda t: network.unconnected_city_pairs(t.airports, t.routes),
                               S.UNCONNECTED_CITY_PAIRS_SQL),
    "no_direct_route_from": (lambda t: network.no_direct_route_from(t.airports, t.routes, MAIN_HUB),
                             S.NO_DIRECT_ROUTE_FROM_SQL.replace("{origin}", MAIN_HUB)),
    "no_direct_route_from_second_hub": (
        lambda t: network.no_direct_route_from(t.airports, t.routes, SECOND_HUB),
        S.NO_DIRECT_ROUTE_FROM_SQL.replace("{origin}", SECOND_HUB)),
    "model_most_flights": (lambda t: operations.model_most_flights(t.flights, t.aircrafts),
                           S.MODEL_MOST_FLIGHTS_SQL),
    "model_most_passengers": (lambda t: operations.model_most_passengers(t.flights, _totals(t), t.aircrafts),
                              S.MODEL_MOST_PASSENGERS_SQL),
    "minutes_over_schedule": (lambda t: operations.minutes_over_schedule(t.flights), S.MINUTES_OVER_SCHEDULE_SQL),
    "destinations_on_date": (lambda t: operations.destinations_on_date(t.flights, SECOND_HUB),
                             S.DESTINATIONS_ON_DATE_SQL.replace("{origin}", SECOND_HUB)),
    "destinations_on_date_main_hub": (lambda t: operations.destinations_on_date(t.flights, MAIN_HUB),
                                      S.DESTINATIONS_ON_DATE_SQL.replace("{origin}", MAIN_HUB)),
    "top_revenue_flight": (lambda t: operations.top_revenue_flight(t.flights, _totals(t)), S.TOP_REVENUE_FLIGHT_SQL),
    "quietest_day": (lambda t: operations.quietest_day(t.flights), S.QUIETEST_DAY_SQL),
    "daily_departures": (lambda t: operations.daily_departures(t.flights, MAIN_HUB),
                         S.DAILY_DEPARTURES_SQL.replace("{origin}", MAIN_HUB)),
    "long_haul_cities": (lambda t: operations.long_haul_cities(t.flights), S.LONG_HAUL_CITIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_question_matches_sql(spark, duck, name, folder):
    root = sf_dir(folder)
    register_views(duck, root, TABLES)
    plan, sql = CASES[name]
    assert_matches_sql(plan(Tables(spark, root=root)), duck, sql)


def test_questions_about_one_city_have_answers_on_the_bundled_network(spark):
    assert jobs.no_direct_route_from(spark, sf_dir()).count() == 35
    assert jobs.destinations_on_date(spark, sf_dir()).count() == 1
