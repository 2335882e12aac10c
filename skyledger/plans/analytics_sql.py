"""Revenue, operations, boarding, quality, feed and network jobs stated independently as DuckDB SQL.

The DataFrame plans are checked against these statements over tables of the
same names.  Local dates are at +03:00.  ``{origin}`` is filled with
``str.replace`` for jobs that take an origin city.
"""

from skyledger.plans.report_sql import local_date_sql, minutes_sql

# Canonical fare class of a text column, NULL when unrecognised.
_FARE = ("(CASE lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) WHEN 'economy' THEN 'Economy' "
         "WHEN 'comfort' THEN 'Comfort' WHEN 'business' THEN 'Business' END)")


def fare_sql(column: str, other: str | None = "Other") -> str:
    expr = _FARE.replace("{c}", column)
    return f"coalesce({expr}, '{other}')" if other is not None else expr


def month_sql(column: str) -> str:
    return f"CAST(date_trunc('month', {local_date_sql(column)}) AS DATE)"


def _trim_upper(column: str) -> str:
    return f"upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))"


_OPEN = "fl.status IS NOT NULL AND fl.status <> 'Cancelled'"

PASSENGER_SPEND_SUMMARY_SQL = f"""
WITH seg AS (SELECT t.passenger_id, f.amount, fl.status, fl.actual_duration
             FROM tickets t JOIN ticket_flights f ON t.ticket_no = f.ticket_no
             LEFT JOIN flights fl ON fl.flight_id = f.flight_id WHERE t.passenger_id IS NOT NULL),
     s AS (SELECT passenger_id, count(*) AS segments,
                  sum(CASE WHEN status IS NOT NULL AND status <> 'Cancelled' THEN amount END) AS spend,
                  sum(CASE WHEN status = 'Arrived' THEN {minutes_sql('actual_duration')} END) AS minutes
           FROM seg GROUP BY passenger_id),
     t AS (SELECT passenger_id, count(DISTINCT book_ref) AS bookings, count(*) AS tickets
           FROM tickets WHERE passenger_id IS NOT NULL GROUP BY passenger_id)
SELECT t.passenger_id, t.bookings, t.tickets, coalesce(s.segments, 0) AS segments,
       CAST(coalesce(s.spend, 0) AS DECIMAL(20,2)) AS spend, CAST(coalesce(s.minutes, 0) AS BIGINT) AS flown_minutes
FROM t LEFT JOIN s ON s.passenger_id = t.passenger_id
"""

ROUTE_REVENUE_MONTHLY_SQL = f"""
WITH j AS (SELECT fl.departure_city, fl.arrival_city, {month_sql('fl.scheduled_departure')} AS month,
                  f.ticket_no, f.amount
           FROM ticket_flights f JOIN flights fl ON fl.flight_id = f.flight_id
           WHERE {_OPEN} AND fl.departure_city IS NOT NULL AND fl.arrival_city IS NOT NULL)
SELECT departure_city, arrival_city, month, count(*) AS segments, count(DISTINCT ticket_no) AS passengers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN count(amount) > 0
            THEN CAST(round(CAST(sum(amount) AS DOUBLE) / count(amount), 2) AS DECIMAL(20,2)) END AS avg_fare
FROM j GROUP BY 1, 2, 3
"""

FARE_MIX_BY_ROUTE_SQL = f"""
WITH g AS (SELECT fl.flight_no, {fare_sql('f.fare_conditions')} AS fare, count(*) AS segments,
                  CAST(coalesce(sum(f.amount), 0) AS DECIMAL(20,2)) AS revenue
           FROM ticket_flights f JOIN flights fl ON fl.flight_id = f.flight_id GROUP BY 1, 2)
SELECT flight_no, fare, segments, segments / sum(segments) OVER (PARTITION BY flight_no) AS share, revenue FROM g
"""

REVENUE_RUNNING_TOTAL_BY_DAY_SQL = f"""
WITH d AS (SELECT {local_date_sql('fl.scheduled_departure')} AS day,
                  CAST(coalesce(sum(f.amount), 0) AS DECIMAL(20,2)) AS revenue
           FROM ticket_flights f JOIN flights fl ON fl.flight_id = f.flight_id WHERE {_OPEN} GROUP BY 1)
SELECT day, revenue,
       CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2))
           AS running_revenue,
       CAST(sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
           AS DECIMAL(30,2)) AS revenue_7d
FROM d
"""

TOP_ROUTES_BY_REVENUE_MONTHLY_SQL = f"""
WITH g AS (SELECT {month_sql('fl.scheduled_departure')} AS month, fl.departure_city, fl.arrival_city,
                  CAST(coalesce(sum(f.amount), 0) AS DECIMAL(20,2)) AS revenue
           FROM ticket_flights f JOIN flights fl ON fl.flight_id = f.flight_id
           WHERE {_OPEN} AND fl.departure_city IS NOT NULL AND fl.arrival_city IS NOT NULL GROUP BY 1, 2, 3),
     r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, departure_city, arrival_city) AS rk
           FROM g)
SELECT month, CAST(rk AS INTEGER) AS rank, departure_city, arrival_city, revenue FROM r WHERE rk <= 5
"""

BOOKING_TOTAL_MISMATCH_SQL = """
WITH tf AS (SELECT DISTINCT * FROM ticket_flights),
     ps AS (SELECT t.book_ref, sum(tf.amount) AS s FROM tickets t JOIN tf ON tf.ticket_no = t.ticket_no
            GROUP BY t.book_ref)
SELECT b.book_ref, b.total_amount, CAST(coalesce(ps.s, 0) AS DECIMAL(20,2)) AS segment_sum,
       CAST(b.total_amount - coalesce(ps.s, 0) AS DECIMAL(21,2)) AS difference
FROM bookings b LEFT JOIN ps ON ps.book_ref = b.book_ref
WHERE b.total_amount IS NULL OR b.total_amount <> coalesce(ps.s, 0)
"""

FLIGHT_DURATION_MINUTES_SQL = f"""
SELECT flight_id, {minutes_sql('scheduled_duration')} AS scheduled_minutes,
       {minutes_sql('actual_duration')} AS actual_minutes,
       {minutes_sql('actual_duration')} - {minutes_sql('scheduled_duration')} AS over_minutes
FROM flights
"""

DELAY_STATS_BY_AIRPORT_MONTH_SQL = f"""
WITH r AS (SELECT departure_airport, {month_sql('scheduled_departure')} AS month,
                  (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0 AS delay
           FROM flights WHERE actual_departure IS NOT NULL)
SELECT departure_airport, month, count(*) AS flights, avg(delay) AS avg_delay, max(delay) AS max_delay,
       avg(CASE WHEN delay > 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM r GROUP BY 1, 2
"""

ON_TIME_RATE_BY_AIRCRAFT_SQL = """
WITH a AS (SELECT aircraft_code, count(*) AS arrived,
                  count(*) FILTER (WHERE actual_arrival <= scheduled_arrival + INTERVAL 15 MINUTE) AS on_time
           FROM flights WHERE status = 'Arrived' AND actual_arrival IS NOT NULL GROUP BY 1)
SELECT a.aircraft_code, ac.model, a.arrived, a.on_time, a.on_time / a.arrived AS on_time_rate
FROM a LEFT JOIN aircrafts ac ON ac.aircraft_code = a.aircraft_code
"""

DAILY_DEPARTURES_BY_CITY_SQL = f"""
SELECT departure_city, {local_date_sql('actual_departure')} AS day, count(*) AS departures,
       count(*) FILTER (WHERE status = 'Arrived') AS arrived
FROM flights WHERE actual_departure IS NOT NULL AND status IN ('Departed', 'Arrived') GROUP BY 1, 2
"""

BUSIEST_AIRPORTS_DAILY_TOP3_SQL = f"""
WITH m AS (SELECT departure_airport AS airport_code, {local_date_sql('actual_departure')} AS day
           FROM flights WHERE actual_departure IS NOT NULL
           UNION ALL
           SELECT arrival_airport, {local_date_sql('actual_arrival')} FROM flights WHERE actual_arrival IS NOT NULL),
     g AS (SELECT day, airport_code, count(*) AS movements FROM m GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY movements DESC, airport_code) AS rk FROM g)
SELECT day, CAST(rk AS INTEGER) AS rank, airport_code, movements FROM r WHERE rk <= 3
"""

AIRCRAFT_BLOCK_HOURS_DAILY_SQL = f"""
SELECT aircraft_code, {local_date_sql('actual_departure')} AS day, count(*) AS flights,
       CAST(sum(floor((epoch_us(actual_arrival) - epoch_us(actual_departure)) / 60000000.0)) AS BIGINT)
           AS block_minutes
FROM flights WHERE actual_departure IS NOT NULL AND actual_arrival IS NOT NULL GROUP BY 1, 2
"""

_CONN = "CAST(floor((epoch_us(b.scheduled_departure) - epoch_us(a.scheduled_arrival)) / 60000000.0) AS BIGINT)"
CONNECTION_TIMES_SQL = f"""
WITH legs AS (SELECT DISTINCT f.ticket_no, f.flight_id FROM ticket_flights f
              JOIN flights fl ON fl.flight_id = f.flight_id),
     l AS (SELECT legs.ticket_no, legs.flight_id, fl.scheduled_departure, fl.scheduled_arrival, fl.departure_city,
                  fl.arrival_city,
                  row_number() OVER (PARTITION BY legs.ticket_no ORDER BY fl.scheduled_departure, legs.flight_id) AS n
           FROM legs JOIN flights fl ON fl.flight_id = legs.flight_id)
SELECT a.ticket_no, CAST(a.n AS INTEGER) AS leg, a.flight_id AS from_flight_id, b.flight_id AS to_flight_id,
       {_CONN} AS connection_minutes, (a.arrival_city = b.departure_city) AS same_city,
       coalesce(a.arrival_city = b.departure_city AND {_CONN} < 60, false) AS tight
FROM l a JOIN l b ON a.ticket_no = b.ticket_no AND b.n = a.n + 1
"""

BOOKING_LEAD_TIME_HISTOGRAM_SQL = """
WITH fd AS (SELECT t.book_ref, min(fl.scheduled_departure) AS first_dep
            FROM tickets t JOIN ticket_flights f ON f.ticket_no = t.ticket_no
            JOIN flights fl ON fl.flight_id = f.flight_id GROUP BY t.book_ref),
     ld AS (SELECT CAST(floor((epoch_us(fd.first_dep) - epoch_us(b.book_date)) / 86400000000.0) AS BIGINT) AS d
            FROM bookings b JOIN fd ON fd.book_ref = b.book_ref)
SELECT CASE WHEN d < 0 THEN 'negative' WHEN d <= 1 THEN '0-1' WHEN d <= 7 THEN '2-7' WHEN d <= 14 THEN '8-14'
            WHEN d <= 30 THEN '15-30' WHEN d <= 60 THEN '31-60' ELSE '61+' END AS bucket,
       count(*) AS bookings
FROM ld GROUP BY 1
"""

FLIGHT_LOAD_FACTOR_SQL = """
WITH s AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1),
     b AS (SELECT flight_id, count(DISTINCT ticket_no) AS boarded FROM boarding_passes GROUP BY 1)
SELECT fl.flight_id, fl.flight_no, fl.aircraft_code, coalesce(s.seats, 0) AS seats, coalesce(b.boarded, 0) AS boarded,
       CASE WHEN coalesce(s.seats, 0) > 0 THEN coalesce(b.boarded, 0) / s.seats END AS load_factor
FROM flights fl LEFT JOIN s ON s.aircraft_code = fl.aircraft_code LEFT JOIN b ON b.flight_id = fl.flight_id
WHERE fl.status IN ('Departed', 'Arrived')
"""

NO_SHOW_BY_ROUTE_SQL = """
WITH seg AS (SELECT DISTINCT f.ticket_no, f.flight_id, fl.flight_no FROM ticket_flights f
             JOIN flights fl ON fl.flight_id = f.flight_id WHERE fl.status IN ('Departed', 'Arrived')),
     bp AS (SELECT DISTINCT ticket_no, flight_id FROM boarding_passes),
     g AS (SELECT seg.flight_no, count(*) AS segments, count(*) FILTER (WHERE bp.ticket_no IS NULL) AS no_shows
           FROM seg LEFT JOIN bp ON bp.ticket_no = seg.ticket_no AND bp.flight_id = seg.flight_id GROUP BY 1)
SELECT flight_no, segments, no_shows, no_shows / segments AS no_show_rate FROM g
"""

DUPLICATE_SEAT_ASSIGNMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT flight_id, {_trim_upper('seat_no')} AS seat_no, ticket_no FROM boarding_passes)
SELECT flight_id, seat_no, count(ticket_no) AS passes, list_sort(list(ticket_no)) AS tickets
FROM r GROUP BY 1, 2 HAVING count(ticket_no) > 1
"""

SEAT_FARE_MISMATCH_SQL = f"""
WITH tf AS (SELECT ticket_no, flight_id, any_value({fare_sql('fare_conditions', None)}) AS ticket_fare
            FROM ticket_flights GROUP BY 1, 2),
     s AS (SELECT aircraft_code, {_trim_upper('seat_no')} AS seat, any_value({fare_sql('fare_conditions', None)})
                  AS seat_fare FROM seats GROUP BY 1, 2)
SELECT bp.ticket_no, bp.flight_id, bp.seat_no, tf.ticket_fare, s.seat_fare
FROM boarding_passes bp JOIN tf ON tf.ticket_no = bp.ticket_no AND tf.flight_id = bp.flight_id
JOIN flights fl ON fl.flight_id = bp.flight_id
JOIN s ON s.aircraft_code = fl.aircraft_code AND s.seat = {_trim_upper('bp.seat_no')}
WHERE tf.ticket_fare IS NOT NULL AND s.seat_fare IS NOT NULL AND tf.ticket_fare <> s.seat_fare
"""

PASSENGER_NAME_VARIANTS_SQL = """
WITH n AS (SELECT DISTINCT passenger_id, passenger_name FROM tickets
           WHERE passenger_id IS NOT NULL AND passenger_name IS NOT NULL)
SELECT passenger_id, count(*) AS variants,
       count(DISTINCT upper(regexp_replace(regexp_replace(nfc_normalize(passenger_name), '^\\s+|\\s+$', '', 'g'),
                                           '\\s+', ' ', 'g'))) AS forms,
       list_sort(list(passenger_name)) AS names
FROM n GROUP BY 1 HAVING count(*) > 1
"""

REPEAT_TRAVEL_PARTIES_SQL = """
WITH l AS (SELECT book_ref, list_sort(list(passenger_id)) AS party FROM tickets
           WHERE book_ref IS NOT NULL AND passenger_id IS NOT NULL GROUP BY 1)
SELECT party, CAST(len(party) AS INTEGER) AS party_size, count(*) AS bookings, min(book_ref) AS first_book_ref
FROM l GROUP BY party HAVING count(*) > 1
"""

CITY_PAIRS_UNCONNECTED_BOTH_WAYS_SQL = """
WITH c AS (SELECT DISTINCT city FROM airports WHERE city IS NOT NULL)
SELECT a.city AS depart, b.city AS arrival FROM c a JOIN c b ON a.city < b.city
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.departure_city = a.city AND r.arrival_city = b.city)
  AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.departure_city = b.city AND r.arrival_city = a.city)
"""

ROUTE_DEGREE_BY_CITY_SQL = """
WITH c AS (SELECT departure_city AS city FROM routes WHERE departure_city IS NOT NULL
           UNION SELECT arrival_city FROM routes WHERE arrival_city IS NOT NULL)
SELECT c.city,
       (SELECT count(DISTINCT arrival_city) FROM routes r WHERE r.departure_city = c.city) AS out_degree,
       (SELECT count(DISTINCT departure_city) FROM routes r WHERE r.arrival_city = c.city) AS in_degree,
       (SELECT count(DISTINCT flight_no) FROM routes r WHERE r.departure_city = c.city) AS flight_numbers
FROM c
"""

_EDGES = ("e AS (SELECT DISTINCT departure_city AS s, arrival_city AS d FROM routes "
          "WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL)")

REACHABLE_CITIES_WITHIN_K_SQL = f"""
WITH RECURSIVE {_EDGES},
     r(city, legs) AS (SELECT d, 1 FROM e WHERE s = '{{origin}}'
                       UNION SELECT e.d, r.legs + 1 FROM r JOIN e ON e.s = r.city WHERE r.legs < 3)
SELECT city, CAST(min(legs) AS INTEGER) AS legs FROM r WHERE city <> '{{origin}}' GROUP BY city
"""

_REACH = f"""
WITH RECURSIVE {_EDGES},
     nodes AS (SELECT s AS x FROM e UNION SELECT d FROM e),
     r(s, city, legs) AS (SELECT s, d, 1 FROM e
                          UNION SELECT r.s, e.d, r.legs + 1 FROM r JOIN e ON e.s = r.city
                          WHERE r.legs < (SELECT count(*) FROM nodes)),
     best AS (SELECT s, city, min(legs) AS legs FROM r WHERE s <> city GROUP BY 1, 2)
"""

MIN_LEGS_ALL_PAIRS_SQL = _REACH + """
SELECT s AS depart, city AS arrival, CAST(legs AS INTEGER) AS legs FROM best
"""

ROUTE_NETWORK_COMPONENTS_SQL = _REACH + """
, mutual AS (SELECT a.s AS x, a.city AS y FROM best a JOIN best b ON a.s = b.city AND a.city = b.s),
  comp AS (SELECT n.x AS city, least(n.x, coalesce(min(m.y), n.x)) AS component
           FROM nodes n LEFT JOIN mutual m ON m.x = n.x GROUP BY n.x)
SELECT city, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

_SECONDS = "CAST(floor((epoch_us(w.actual_arrival) - epoch_us(w.actual_departure)) / 1000000.0) AS BIGINT)"
_HMS = (f"(CASE WHEN {_SECONDS} < 0 THEN '-' ELSE '' END || printf('%02d:%02d:%02d', abs({_SECONDS}) // 3600, "
        f"(abs({_SECONDS}) % 3600) // 60, abs({_SECONDS}) % 60))")

MERGE_FLIGHT_UPDATES_SQL = f"""
WITH u AS (SELECT DISTINCT update_id, flight_id, status, actual_departure, actual_arrival, changed_at, received_at
           FROM flight_updates),
     w AS (SELECT * FROM (SELECT u.*, row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC,
                                                          update_id DESC) AS rn FROM u) WHERE rn = 1)
SELECT f.flight_id, f.flight_no, f.scheduled_departure, f.scheduled_arrival, f.departure_airport, f.arrival_airport,
       f.departure_city, f.arrival_city,
       CASE WHEN w.flight_id IS NULL THEN f.status ELSE w.status END AS status,
       f.aircraft_code,
       CASE WHEN w.flight_id IS NULL THEN f.actual_departure ELSE w.actual_departure END AS actual_departure,
       CASE WHEN w.flight_id IS NULL THEN f.actual_arrival ELSE w.actual_arrival END AS actual_arrival,
       f.scheduled_duration,
       CASE WHEN w.flight_id IS NULL THEN f.actual_duration
            WHEN w.actual_departure IS NULL OR w.actual_arrival IS NULL THEN NULL
            ELSE {_HMS} END AS actual_duration
FROM flights f LEFT JOIN w ON w.flight_id = f.flight_id
"""

FLIGHTS_BY_DATE_SQL = f"""
SELECT *, {local_date_sql('actual_departure')} AS actual_departure_date FROM flights
"""

UPDATED_FLIGHTS_BY_DATE_SQL = f"""
SELECT *, {local_date_sql('actual_departure')} AS actual_departure_date FROM ({MERGE_FLIGHT_UPDATES_SQL})
"""

FLIGHT_STATUS_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT update_id, flight_id, status, changed_at FROM flight_updates
           WHERE flight_id IN (SELECT flight_id FROM flights)),
     v AS (SELECT flight_id, status, TIMESTAMPTZ '2016-10-18 12:00:00+00' AS valid_from, -1 AS o FROM flights
           UNION ALL SELECT flight_id, status, changed_at, update_id FROM u)
SELECT flight_id, CAST(row_number() OVER w AS INTEGER) AS version, status, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY flight_id ORDER BY o >= 0, valid_from, o)
"""

VALIDATE_FLIGHTS_SQL = """
SELECT flight_id, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT f.flight_id, list_filter([
      CASE WHEN f.status IS NULL OR f.status NOT IN ('Scheduled', 'On Time', 'Delayed', 'Departed', 'Arrived',
                                                    'Cancelled') THEN 'bad_status' END,
      CASE WHEN f.actual_duration IS NOT NULL
            AND NOT regexp_full_match(f.actual_duration, '[0-9]+:[0-5][0-9](:[0-5][0-9])?') THEN 'bad_duration' END,
      CASE WHEN a.aircraft_code IS NULL THEN 'unknown_aircraft' END,
      CASE WHEN f.status = 'Arrived' AND (f.actual_arrival IS NULL OR f.actual_duration IS NULL)
           THEN 'missing_arrival' END,
      CASE WHEN NOT coalesce(f.scheduled_arrival > f.scheduled_departure, false) THEN 'bad_schedule' END
    ], lambda x: x IS NOT NULL) AS r
  FROM flights f LEFT JOIN (SELECT DISTINCT aircraft_code FROM aircrafts) a ON a.aircraft_code = f.aircraft_code)
"""

VALIDATE_TICKET_FLIGHTS_SQL = f"""
SELECT ticket_no, flight_id, coalesce(fare, fare_conditions) AS fare_conditions, amount, len(r) = 0 AS valid,
       r AS reasons
FROM (SELECT tf.ticket_no, tf.flight_id, tf.fare_conditions, tf.amount, {fare_sql('tf.fare_conditions', None)} AS fare,
             list_filter([
               CASE WHEN t.ticket_no IS NULL THEN 'unknown_ticket' END,
               CASE WHEN fl.flight_id IS NULL THEN 'unknown_flight' END,
               CASE WHEN tf.amount IS NULL OR tf.amount < 0 THEN 'bad_amount' END,
               CASE WHEN {fare_sql('tf.fare_conditions', None)} IS NULL THEN 'bad_fare' END
             ], lambda x: x IS NOT NULL) AS r
      FROM ticket_flights tf
      LEFT JOIN (SELECT DISTINCT ticket_no FROM tickets) t ON t.ticket_no = tf.ticket_no
      LEFT JOIN (SELECT DISTINCT flight_id FROM flights) fl ON fl.flight_id = tf.flight_id)
"""

LOAD_SEATS_SNAPSHOT_SQL = "SELECT * FROM seats"

LOAD_REPORT_INPUTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("bookings", "tickets", "ticket_flights", "boarding_passes", "flights", "routes", "airports", "aircrafts")
)

ROUTE_DEMAND_FORECAST_SQL = f"""
WITH per_flight AS (SELECT flight_id, count(*) AS segments FROM ticket_flights GROUP BY 1),
     days AS (SELECT flight_id, flight_no, {local_date_sql('scheduled_departure')} AS day FROM flights),
     hist AS (SELECT d.flight_no, d.day, coalesce(sum(p.segments), 0) AS segments
              FROM days d LEFT JOIN per_flight p ON p.flight_id = d.flight_id
              WHERE d.day <= DATE '2016-10-18' GROUP BY 1, 2),
     prof AS (SELECT flight_no, dayofweek(day) AS wd, avg(segments) AS f FROM hist GROUP BY 1, 2),
     hz AS (SELECT DATE '2016-10-19' + CAST(i AS INTEGER) AS day FROM range(14) t(i))
SELECT prof.flight_no, hz.day, prof.f AS forecast_segments FROM prof JOIN hz ON dayofweek(hz.day) = prof.wd
"""

APPROX_TOP_CITY_PAIRS_SQL = """
SELECT fl.departure_city, fl.arrival_city, count(*) AS segments
FROM ticket_flights f JOIN flights fl ON fl.flight_id = f.flight_id
WHERE fl.departure_city IS NOT NULL AND fl.arrival_city IS NOT NULL
GROUP BY 1, 2 ORDER BY segments DESC, 1, 2 LIMIT 20
"""
