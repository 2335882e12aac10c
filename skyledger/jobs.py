"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls.  They read ``<root>/<table>.parquet``
lazily, run one plan from ``skyledger.plans`` (or ``skyledger.streaming``) and
return its result as a DataFrame.  Jobs that write tables put them under
``output_root(spark)``, the warehouse folder of the session, and return the
written table read back.

Questions about one city take an origin.  On the bundled network the busiest
hub is ``MAIN_HUB``; ``FAR_CITY`` is a small city with few direct routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import bookings, network, operations, report
from skyledger.sources.tables import Tables

# Busiest and second busiest departure cities of the bundled route network.
MAIN_HUB = "Рябеянка"
SECOND_HUB = "Севадар"

# A city with few direct routes: asking what the busiest hub does not reach would give nothing.
FAR_CITY = "Зародар"

# Report parameters used on the bundled network.
HUB_PARAMS = report.ReportParams(route_origin=FAR_CITY, date_origin=MAIN_HUB, month_origin=MAIN_HUB)


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``<spark.sql.warehouse.dir>/skyledger``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/skyledger"


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root=root)


def max_party_size(spark: SparkSession, root: str) -> DataFrame:
    return bookings.max_party_size(tables(spark, root).tickets)


def bookings_above_mean(spark: SparkSession, root: str) -> DataFrame:
    return bookings.bookings_above_mean(tables(spark, root).tickets)


def repeated_parties(spark: SparkSession, root: str) -> DataFrame:
    return bookings.repeated_parties(tables(spark, root).tickets)


def party_manifest(spark: SparkSession, root: str) -> DataFrame:
    return bookings.party_manifest(tables(spark, root).tickets, HUB_PARAMS.party_size)


def max_segments_booking(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return bookings.max_segments_booking(bookings.ticket_facts(t.tickets, t.ticket_flights))


def max_segments_booking_passenger(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return bookings.max_segments_booking_passenger(bookings.ticket_facts(t.tickets, t.ticket_flights))


def max_segments_passenger(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return bookings.max_segments_passenger(bookings.ticket_facts(t.tickets, t.ticket_flights))


def lowest_spenders(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return bookings.lowest_spenders(bookings.ticket_facts(t.tickets, t.ticket_flights, t.flights))


def longest_flyers(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return bookings.longest_flyers(bookings.ticket_facts(t.tickets, t.ticket_flights, t.flights))


def multi_airport_cities(spark: SparkSession, root: str) -> DataFrame:
    return network.multi_airport_cities(tables(spark, root).airports)


def least_connected_cities(spark: SparkSession, root: str) -> DataFrame:
    return network.least_connected_cities(tables(spark, root).routes)


def unconnected_city_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return network.unconnected_city_pairs(t.airports, t.routes)


def no_direct_route_from(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return network.no_direct_route_from(t.airports, t.routes, HUB_PARAMS.route_origin)


def model_most_flights(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return operations.model_most_flights(t.flights, t.aircrafts)


def model_most_passengers(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return operations.model_most_passengers(t.flights, operations.flight_totals(t.ticket_flights), t.aircrafts)


def minutes_over_schedule(spark: SparkSession, root: str) -> DataFrame:
    return operations.minutes_over_schedule(tables(spark, root).flights)


def destinations_on_date(spark: SparkSession, root: str) -> DataFrame:
    p = HUB_PARAMS
    return operations.destinations_on_date(tables(spark, root).flights, p.date_origin, p.day, p.offset)


def top_revenue_flight(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return operations.top_revenue_flight(t.flights, operations.flight_totals(t.ticket_flights))


def quietest_day(spark: SparkSession, root: str) -> DataFrame:
    return operations.quietest_day(tables(spark, root).flights, HUB_PARAMS.offset)


def daily_departures(spark: SparkSession, root: str) -> DataFrame:
    p = HUB_PARAMS
    return operations.daily_departures(tables(spark, root).flights, p.month_origin, p.year, p.month, p.offset)


def long_haul_cities(spark: SparkSession, root: str) -> DataFrame:
    return operations.long_haul_cities(tables(spark, root).flights, HUB_PARAMS.min_minutes, HUB_PARAMS.k)


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """The report's rows without storing them."""
    return report.report_rows(tables(spark, root), HUB_PARAMS)


def build_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer all 21 questions and replace the results table; returns it read back."""
    return report.build_report(tables(spark, root), f"{output_root(spark)}/report_results", HUB_PARAMS)


# ---- loads and the status feed -------------------------------------------------------------------

def load_seats_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the seat maps whole into ``<output_root>/seats``."""
    from skyledger.plans.loads import load_snapshot

    return load_snapshot(tables(spark, root).seats, f"{output_root(spark)}/seats")


def load_flights_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Copy flights into ``<output_root>/flights_by_date``, partitioned by local departure date."""
    from skyledger.plans import loads

    return loads.load_flights_by_date(tables(spark, root).flights, f"{output_root(spark)}/flights_by_date")


def load_report_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Check and copy the report's input tables into ``<output_root>/inputs``."""
    from skyledger.plans import loads

    t = tables(spark, root)
    return loads.load_report_inputs({n: t[n] for n in loads.REPORT_INPUTS}, f"{output_root(spark)}/inputs")


def merge_flight_updates(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the status feed into ``<output_root>/flights_current``; quarantine unknown flights."""
    from skyledger.plans import updates
    from skyledger.sources.sinks import read_back, replace_table

    t = tables(spark, root)
    merged, quarantine = updates.merge_flight_updates(t.flights, t.flight_updates)
    out = output_root(spark)
    replace_table(quarantine, f"{out}/flight_updates_quarantine")
    replace_table(merged, f"{out}/flights_current")
    return read_back(spark, f"{out}/flights_current")


def apply_updates_to_date_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Load flights by date, then apply the status feed, rewriting only the partitions that change."""
    from skyledger.plans import loads, updates

    t = tables(spark, root)
    target = f"{output_root(spark)}/flights_by_date_live"
    loads.write_by_date(loads.with_departure_date(t.flights), target)
    return updates.apply_updates_to_date_partitions(target, t.flight_updates)


def flight_status_history(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import updates

    t = tables(spark, root)
    return updates.flight_status_history(t.flights, t.flight_updates)


def validate_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flag every flight; invalid ones also go, as whole rows with their reasons, to ``<output_root>/flights_quarantine``."""
    from skyledger.plans import quality
    from skyledger.sources.sinks import replace_table

    t = tables(spark, root)
    checked = quality.check_flights(t.flights, t.aircrafts)
    replace_table(quality.quarantine_rows(checked), f"{output_root(spark)}/flights_quarantine")
    return checked.select("flight_id", "valid", "reasons")


def validate_ticket_flights(spark: SparkSession, root: str) -> DataFrame:
    """Check every segment row; clean rows and quarantined rows are written under ``output_root``."""
    from skyledger.plans import quality
    from skyledger.sources.sinks import materialize, replace_table

    t = tables(spark, root)
    checked = materialize(quality.validate_ticket_flights(t.ticket_flights, t.tickets, t.flights))
    replace_table(quality.clean_rows(checked), f"{output_root(spark)}/ticket_flights_clean", atomic=False)
    replace_table(quality.quarantine_rows(checked), f"{output_root(spark)}/ticket_flights_quarantine",
                  atomic=False)
    return checked


def report_changes_after_updates(spark: SparkSession, root: str) -> DataFrame:
    """Apply the status feed, store the new report and list the answers that changed."""
    from skyledger.plans import report_changes

    return report_changes.report_changes_after_updates(tables(spark, root), f"{output_root(spark)}/report_results", HUB_PARAMS)


def build_segment_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store one wide row per segment under ``<output_root>/segment_facts``, by departure date."""
    from skyledger.plans import segment_facts

    return segment_facts.build_segment_facts(tables(spark, root), f"{output_root(spark)}/segment_facts")


def refresh_and_report(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every warehouse table under ``<output_root>/nightly`` and answer the report from them."""
    from skyledger.plans import nightly

    return nightly.refresh_and_report(tables(spark, root), f"{output_root(spark)}/nightly", HUB_PARAMS)


def mask_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Copy the tickets without personal data into ``<output_root>/tickets_masked``.

    The secret is read from the environment variable ``MASKING_SECRET``.  Without
    it a new one is drawn and forgotten, so tokens differ from run to run.
    """
    import os
    import secrets

    from skyledger.plans import masking

    secret = os.environ.get("MASKING_SECRET") or secrets.token_hex(32)
    return masking.mask_personal_data(tables(spark, root).tickets, f"{output_root(spark)}/tickets_masked", secret)


# ---- passengers ----------------------------------------------------------------------------------

def cities_booked_together(spark: SparkSession, root: str) -> DataFrame:
    """Rules from the cities that a traveller flies to, to the next one."""
    from skyledger.plans import next_trips

    t = tables(spark, root)
    return next_trips.cities_booked_together(t.tickets, t.ticket_flights, t.flights)


def rebook_cancelled_segments(spark: SparkSession, root: str) -> DataFrame:
    """The next free seat for everyone on a cancelled flight."""
    from skyledger.plans import rebooking

    t = tables(spark, root)
    return rebooking.rebook_cancelled_segments(t.flights, t.ticket_flights, t.seats)


def conflicting_segments(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of segments that one passenger cannot both fly."""
    from skyledger.plans import journeys

    t = tables(spark, root)
    return journeys.conflicting_segments(t.tickets, t.ticket_flights, t.flights)


def origin_destination_demand(spark: SparkSession, root: str) -> DataFrame:
    """Journeys and revenue between true origins and destinations."""
    from skyledger.plans import journeys

    t = tables(spark, root)
    return journeys.origin_destination_demand(t.ticket_flights, t.flights)


def resolve_passengers(spark: SparkSession, root: str) -> DataFrame:
    """The person that every ticket belongs to."""
    from skyledger.plans import identity

    return identity.resolve_passengers(tables(spark, root).tickets)


# ---- analytics -----------------------------------------------------------------------------------

def passenger_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.passenger_spend_summary(t.tickets, t.ticket_flights, t.flights)


def route_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.route_revenue_monthly(t.flights, t.ticket_flights)


def fare_mix_by_route(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.fare_mix_by_route(t.ticket_flights, t.flights)


def revenue_running_total_by_day(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.revenue_running_total_by_day(t.flights, t.ticket_flights)


def top_routes_by_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.top_routes_by_revenue_monthly(t.flights, t.ticket_flights)


def booking_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.booking_total_mismatch(t.bookings, t.tickets, t.ticket_flights)


def allocate_booking_totals(spark: SparkSession, root: str) -> DataFrame:
    """What each booking was charged, divided among its segments."""
    from skyledger.plans import allocation

    t = tables(spark, root)
    return allocation.allocate_booking_totals(t.bookings, t.tickets, t.ticket_flights)


def sampled_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.sampled_revenue_by_month(t.flights, t.ticket_flights)


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    return revenue.approx_fare_quantiles(tables(spark, root).ticket_flights)


def approx_distinct_passengers_by_route(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.approx_distinct_passengers_by_route(t.tickets, t.ticket_flights, t.flights)


def approx_top_city_pairs(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import revenue

    t = tables(spark, root)
    return revenue.approx_top_city_pairs(t.ticket_flights, t.flights)


def approx_delay_percentiles_by_airport(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    return flight_ops.approx_delay_percentiles_by_airport(tables(spark, root).flights)


def flight_duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    return flight_ops.flight_duration_minutes(tables(spark, root).flights)


def delay_stats_by_airport_month(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    return flight_ops.delay_stats_by_airport_month(tables(spark, root).flights)


def on_time_rate_by_aircraft(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    t = tables(spark, root)
    return flight_ops.on_time_rate_by_aircraft(t.flights, t.aircrafts)


def daily_departures_by_city(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    return flight_ops.daily_departures_by_city(tables(spark, root).flights)


def busiest_airports_daily_top3(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    return flight_ops.busiest_airports_daily_top3(tables(spark, root).flights)


def aircraft_block_hours_daily(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    return flight_ops.aircraft_block_hours_daily(tables(spark, root).flights)


def fleet_needed(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft that must stand at each airport for the timetable to be flown."""
    from skyledger.plans import fleet

    return fleet.fleet_needed(tables(spark, root).flights)


def connection_times(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    t = tables(spark, root)
    return flight_ops.connection_times(t.ticket_flights, t.flights)


def booking_lead_time_histogram(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import flight_ops

    t = tables(spark, root)
    return flight_ops.booking_lead_time_histogram(t.bookings, t.tickets, t.ticket_flights, t.flights)


def flight_load_factor(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import boarding

    t = tables(spark, root)
    return boarding.flight_load_factor(t.flights, t.boarding_passes, t.seats)


def no_show_by_route(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import boarding

    t = tables(spark, root)
    return boarding.no_show_by_route(t.flights, t.ticket_flights, t.boarding_passes)


def duplicate_seat_assignments(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import boarding

    return boarding.duplicate_seat_assignments(tables(spark, root).boarding_passes)


def seat_fare_mismatch(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import boarding

    t = tables(spark, root)
    return boarding.seat_fare_mismatch(t.boarding_passes, t.ticket_flights, t.flights, t.seats)


def passenger_name_variants(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import boarding

    return boarding.passenger_name_variants(tables(spark, root).tickets)


def repeat_travel_parties(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import boarding

    return boarding.repeat_travel_parties(tables(spark, root).tickets)


def co_travel_components(spark: SparkSession, root: str) -> DataFrame:
    return bookings.co_travel_components(tables(spark, root).tickets)


# ---- route network -------------------------------------------------------------------------------

def city_pairs_unconnected_both_ways(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of airport cities with no direct route in either direction."""
    t = tables(spark, root)
    return network.unconnected_city_pairs(t.airports, t.routes, either_direction=True).select("depart", "arrival")


def route_degree_by_city(spark: SparkSession, root: str) -> DataFrame:
    return network.route_degree_by_city(tables(spark, root).routes)


def reachable_cities_within_k(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import routes_graph

    return routes_graph.reachable_cities_within_k(tables(spark, root).routes, MAIN_HUB, 3)


def min_legs_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import routes_graph

    return routes_graph.min_legs_all_pairs(tables(spark, root).routes)


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import routes_graph

    return routes_graph.route_network_components(tables(spark, root).routes)


def city_pagerank(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import routes_graph

    return routes_graph.city_pagerank(tables(spark, root).routes)


def earliest_arrival_from_origin(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import routes_graph

    return routes_graph.earliest_arrival_from_origin(tables(spark, root).flights, MAIN_HUB)


# ---- streams -------------------------------------------------------------------------------------

# Version of the stream jobs' state and table layout.  A change of a stream's query shape bumps it,
# so a restart never resumes from a checkpoint written by a different query.
STREAM_LAYOUT = 5


def _stream_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a stream job; both keyed by source, table and layout version."""
    from skyledger.streaming.runtime import checkpoint_root, source_key

    table = f"{output_root(spark)}/streams/{job}-v{STREAM_LAYOUT}-{source_key(source)}"
    return table, f"{checkpoint_root(spark)}/{job}-{source_key(source + '|' + table)}"


def _feed(root: str) -> str:
    # A glob matches the feed whether it is one file or a folder of files.
    return f"{root.rstrip('/')}/flight_updates.parquet*"


def stream_dedupe_updates(spark: SparkSession, root: str) -> DataFrame:
    """Drain the status feed into a clean table holding every update once; returns the table."""
    from skyledger.streaming import feed

    table, ckpt = _stream_paths(spark, "dedupe_updates", _feed(root))
    feed.dedupe_updates(spark, _feed(root), table, ckpt)
    return spark.read.parquet(table)


def stream_late_update_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert once for every update received more than an hour after it happened; returns the alerts."""
    from skyledger.streaming import feed

    table, ckpt = _stream_paths(spark, "late_update_alerts", _feed(root))
    feed.late_update_alerts(spark, _feed(root), table, ckpt)
    return spark.read.parquet(table)


def stream_delay_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert once per flight first reported departing over an hour late; returns the alerts."""
    from skyledger.streaming import feed

    table, ckpt = _stream_paths(spark, "delay_alerts", _feed(root))
    feed.delay_alerts(spark, _feed(root), tables(spark, root).flights, table, ckpt)
    return spark.read.schema(feed.DELAY_ALERT_SCHEMA).parquet(table)


def stream_latest_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keep the count of flights per latest status current from the feed; returns the counts."""
    from skyledger.streaming import feed

    table, ckpt = _stream_paths(spark, "latest_status_counts", _feed(root))
    feed.latest_status_counts(spark, _feed(root), tables(spark, root).flights, table, ckpt)
    return spark.read.parquet(table)


def stream_flight_updates_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed to flights as a stream, then write the current flights as a table; returns the table."""
    from skyledger.streaming import feed

    table, ckpt = _stream_paths(spark, "flight_updates_upsert", _feed(root))
    flights = tables(spark, root).flights
    feed.flight_updates_upsert(spark, _feed(root), flights, f"{table}/changes", f"{table}/quarantine", ckpt)
    return feed.compact_flights(spark, flights, f"{table}/changes", f"{table}/flights")


def stream_departures_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Departures per city in hourly windows of the feed; returns the closed windows and those open at its end."""
    from skyledger.streaming import feed

    table, ckpt = _stream_paths(spark, "departures_per_hour", _feed(root))
    feed.departures_per_hour(spark, _feed(root), tables(spark, root).flights, f"{table}/closed", ckpt)
    return spark.read.schema(feed.WINDOW_SCHEMA).parquet(f"{table}/closed").unionByName(feed.open_windows(spark, ckpt))


def stream_ticket_flights_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the segment files with validation; returns the clean table."""
    from skyledger.streaming import segments

    source = f"{root.rstrip('/')}/ticket_flights.parquet*"
    table, ckpt = _stream_paths(spark, "ticket_flights_ingest", source)
    t = tables(spark, root)
    segments.ingest_ticket_flights(spark, source, t.tickets, t.flights, f"{table}/clean", f"{table}/quarantine", ckpt)
    return spark.read.schema(segments.SEGMENT_SCHEMA).parquet(f"{table}/clean")


# ---- models --------------------------------------------------------------------------------------

def predict_departure_delay(spark: SparkSession, root: str) -> DataFrame:
    """Train on flights scheduled before 1 Oct 2016, store the model, predict delays of later flights."""
    from skyledger.plans import models

    return models.predict_departure_delay(tables(spark, root).flights, f"{output_root(spark)}/models/delay")


def predict_cancellation(spark: SparkSession, root: str) -> DataFrame:
    """Train on flights scheduled before 1 Oct 2016, store the model, score later labelled flights."""
    from skyledger.plans import models

    return models.predict_cancellation(tables(spark, root).flights, f"{output_root(spark)}/models/cancellation")


def passenger_value_segments(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import models

    t = tables(spark, root)
    return models.passenger_value_segments(t.tickets, t.ticket_flights, t.flights,
                                           model_path=f"{output_root(spark)}/models/value_segments")


def route_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from skyledger.plans import models

    t = tables(spark, root)
    return models.route_demand_forecast(t.ticket_flights, t.flights)
