"""The final tables of the streaming jobs stated as DuckDB SQL over the whole feed.

Used to check that draining a feed in any number of micro-batches, with
restarts, ends where one batch computation over the same rows ends.  No row of
these feeds is more than the lateness allowance behind, so nothing is dropped.
"""

from skyledger.plans.analytics_sql import MERGE_FLIGHT_UPDATES_SQL, fare_sql

STREAM_DEDUPE_UPDATES_SQL = """
SELECT DISTINCT update_id, flight_id, status, actual_departure, actual_arrival, changed_at, received_at
FROM flight_updates
"""

STREAM_LATE_UPDATE_ALERTS_SQL = """
SELECT DISTINCT update_id, flight_id, status,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 60000000.0) AS BIGINT) AS lateness_minutes
FROM flight_updates WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
"""

STREAM_DELAY_ALERTS_SQL = """
WITH q AS (SELECT u.flight_id, f.flight_no, u.update_id,
                  CAST(floor((epoch_us(u.actual_departure) - epoch_us(f.scheduled_departure)) / 60000000.0) AS BIGINT)
                      AS delay_minutes,
                  row_number() OVER (PARTITION BY u.flight_id ORDER BY u.update_id) AS rn
           FROM flight_updates u JOIN flights f ON f.flight_id = u.flight_id
           WHERE u.status IN ('Departed', 'Arrived')
             AND epoch_us(u.actual_departure) - epoch_us(f.scheduled_departure) > 3600000000)
SELECT flight_id, flight_no, update_id, delay_minutes FROM q WHERE rn = 1
"""

STREAM_LATEST_STATUS_COUNTS_SQL = """
WITH w AS (SELECT u.flight_id, u.status,
                  row_number() OVER (PARTITION BY u.flight_id ORDER BY u.changed_at DESC, u.update_id DESC) AS rn
           FROM flight_updates u WHERE u.flight_id IN (SELECT flight_id FROM flights))
SELECT status, count(*) AS flights FROM w WHERE rn = 1 GROUP BY status
"""

STREAM_FLIGHT_UPDATES_UPSERT_SQL = MERGE_FLIGHT_UPDATES_SQL

STREAM_DEPARTURES_PER_HOUR_SQL = """
WITH u AS (SELECT DISTINCT update_id, flight_id, status, changed_at FROM flight_updates)
SELECT date_trunc('hour', u.changed_at) AS window_start, f.departure_city, count(*) AS departures
FROM u JOIN flights f ON f.flight_id = u.flight_id WHERE u.status = 'Departed' GROUP BY 1, 2
"""

STREAM_TICKET_FLIGHTS_INGEST_SQL = f"""
SELECT DISTINCT tf.ticket_no, tf.flight_id, {fare_sql('tf.fare_conditions', None)} AS fare_conditions, tf.amount
FROM ticket_flights tf
WHERE tf.ticket_no IN (SELECT ticket_no FROM tickets) AND tf.flight_id IN (SELECT flight_id FROM flights)
  AND tf.amount >= 0 AND {fare_sql('tf.fare_conditions', None)} IS NOT NULL
"""
