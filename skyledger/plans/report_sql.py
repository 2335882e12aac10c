"""The report questions stated independently as DuckDB SQL over tables of the same names.

The DataFrame plans in ``bookings``, ``network`` and ``operations`` are checked
against these statements.  They are written for clarity, not speed: segments
are joined row by row and lists are compared directly.  ``{origin}``-style
fields are filled with ``str.format`` for questions that take an origin city.
"""

# Whole minutes of H:MM[:SS] text, seconds dropped, NULL when malformed.
_MINUTES = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]+:[0-5][0-9](:[0-5][0-9])?') "
    "THEN CAST(regexp_extract({c}, '^([0-9]+):', 1) AS BIGINT) * 60 "
    "+ CAST(regexp_extract({c}, '^[0-9]+:([0-5][0-9])', 1) AS BIGINT) END)"
)
# Calendar date of an instant at +03:00.
_LOCAL_DATE = "(DATE '1970-01-01' + CAST(floor((epoch_us({c}) + 10800000000) / 86400000000) AS INTEGER))"


def minutes_sql(column: str) -> str:
    return _MINUTES.replace("{c}", column)


def local_date_sql(column: str) -> str:
    return _LOCAL_DATE.replace("{c}", column)


MAX_PARTY_SIZE_SQL = """
SELECT max(c) AS max_party_size, CAST(max(c) AS VARCHAR) AS response
FROM (SELECT book_ref, count(passenger_id) AS c FROM tickets GROUP BY book_ref)
"""

BOOKINGS_ABOVE_MEAN_SQL = """
WITH p AS (SELECT book_ref, count(passenger_id) AS s, count(*) AS r FROM tickets GROUP BY book_ref),
     g AS (SELECT sum(r) AS tot, count(*) AS n FROM p)
SELECT count(*) AS bookings, CAST(count(*) AS VARCHAR) AS response
FROM p, g WHERE p.book_ref IS NOT NULL AND p.s * g.n > g.tot
"""

REPEATED_PARTIES_SQL = """
WITH p AS (SELECT book_ref, count(passenger_id) AS s FROM tickets GROUP BY book_ref),
     m AS (SELECT max(s) AS m FROM p),
     b AS (SELECT p.book_ref FROM p, m WHERE p.s = m.m AND p.book_ref IS NOT NULL),
     l AS (SELECT b.book_ref,
                  coalesce(list_sort(list(t.passenger_id) FILTER (WHERE t.passenger_id IS NOT NULL)), []) AS lst
           FROM b JOIN tickets t ON t.book_ref = b.book_ref GROUP BY b.book_ref),
     r AS (SELECT lst FROM l GROUP BY lst HAVING count(*) > 1)
SELECT count(*) AS repeated_parties, CAST(count(*) AS VARCHAR) AS response FROM r
"""

PARTY_MANIFEST_SQL = """
SELECT ticket_no, book_ref, passenger_id, passenger_name, contact_data,
       concat_ws('|', book_ref, passenger_id, passenger_name, contact_data) AS response
FROM tickets
WHERE book_ref IN (SELECT book_ref FROM tickets WHERE book_ref IS NOT NULL
                   GROUP BY book_ref HAVING count(passenger_id) = 3)
"""

_MAX_SEGMENTS = """
SELECT max(c) AS max_segments, CAST(max(c) AS VARCHAR) AS response
FROM (SELECT count(*) AS c FROM tickets t JOIN ticket_flights f ON t.ticket_no = f.ticket_no GROUP BY {keys})
"""
MAX_SEGMENTS_BOOKING_SQL = _MAX_SEGMENTS.replace("{keys}", "t.book_ref")
MAX_SEGMENTS_BOOKING_PASSENGER_SQL = _MAX_SEGMENTS.replace("{keys}", "t.book_ref, t.passenger_id")
MAX_SEGMENTS_PASSENGER_SQL = _MAX_SEGMENTS.replace("{keys}", "t.passenger_id")

LOWEST_SPENDERS_SQL = """
WITH seg AS (SELECT t.passenger_id, t.passenger_name, t.contact_data, f.amount
             FROM flights fl JOIN ticket_flights f ON fl.flight_id = f.flight_id
             JOIN tickets t ON t.ticket_no = f.ticket_no
             WHERE fl.status <> 'Cancelled'),
     tot AS (SELECT passenger_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total FROM seg GROUP BY passenger_id),
     mn AS (SELECT min(total) AS m FROM tot)
SELECT s.passenger_id, s.passenger_name, s.contact_data, tot.total,
       concat_ws('|', s.passenger_id, s.passenger_name, s.contact_data, CAST(tot.total AS VARCHAR)) AS response
FROM seg s JOIN tot ON s.passenger_id IS NOT DISTINCT FROM tot.passenger_id JOIN mn ON tot.total = mn.m
"""

LONGEST_FLYERS_SQL = """
WITH seg AS (SELECT t.passenger_id, t.passenger_name, t.contact_data, {minutes} AS m
             FROM flights fl JOIN ticket_flights f ON fl.flight_id = f.flight_id
             JOIN tickets t ON t.ticket_no = f.ticket_no
             WHERE fl.status = 'Arrived'),
     tot AS (SELECT passenger_id, CAST(sum(m) AS BIGINT) AS total FROM seg GROUP BY passenger_id),
     mx AS (SELECT max(total) AS m FROM tot)
SELECT DISTINCT s.passenger_id, s.passenger_name, s.contact_data, tot.total AS total_minutes,
       concat_ws('|', s.passenger_id, s.passenger_name, s.contact_data,
                 CAST(tot.total // 60 AS VARCHAR) || ':' || CAST(tot.total % 60 AS VARCHAR) || ':00') AS response
FROM seg s JOIN tot ON s.passenger_id IS NOT DISTINCT FROM tot.passenger_id JOIN mx ON tot.total = mx.m
""".replace("{minutes}", minutes_sql("fl.actual_duration"))

MULTI_AIRPORT_CITIES_SQL = """
SELECT city, city AS response FROM airports GROUP BY city HAVING count(airport_name) > 1
"""

LEAST_CONNECTED_CITIES_SQL = """
WITH d AS (SELECT departure_city, count(DISTINCT arrival_city) AS n FROM routes GROUP BY departure_city)
SELECT departure_city AS city, n AS destinations, departure_city AS response
FROM d WHERE n = (SELECT min(n) FROM d)
"""

UNCONNECTED_CITY_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT city FROM airports WHERE city IS NOT NULL)
SELECT a.city AS depart, b.city AS arrival, a.city || '|' || b.city AS response
FROM c a JOIN c b ON a.city < b.city
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.departure_city = a.city AND r.arrival_city = b.city)
"""

NO_DIRECT_ROUTE_FROM_SQL = """
SELECT DISTINCT city, city AS response FROM airports
WHERE city IS NOT NULL AND city <> '{origin}'
  AND city NOT IN (SELECT arrival_city FROM routes WHERE departure_city = '{origin}')
"""

MODEL_MOST_FLIGHTS_SQL = """
WITH c AS (SELECT aircraft_code, count(flight_id) AS n FROM flights WHERE status = 'Arrived' GROUP BY aircraft_code),
     w AS (SELECT aircraft_code FROM c ORDER BY n DESC, aircraft_code ASC NULLS LAST LIMIT 1)
SELECT a.aircraft_code, a.model, a.model AS response FROM aircrafts a JOIN w ON a.aircraft_code = w.aircraft_code
"""

MODEL_MOST_PASSENGERS_SQL = """
WITH c AS (SELECT fl.aircraft_code, count(f.ticket_no) AS n FROM ticket_flights f
           JOIN flights fl ON f.flight_id = fl.flight_id WHERE fl.status = 'Arrived' GROUP BY fl.aircraft_code),
     w AS (SELECT aircraft_code FROM c ORDER BY n DESC, aircraft_code ASC NULLS LAST LIMIT 1)
SELECT a.aircraft_code, a.model, a.model AS response FROM aircrafts a JOIN w ON a.aircraft_code = w.aircraft_code
"""

MINUTES_OVER_SCHEDULE_SQL = """
SELECT CAST(sum(a) - sum(s) AS BIGINT) AS minutes, CAST(CAST(sum(a) - sum(s) AS BIGINT) AS VARCHAR) AS response
FROM (SELECT {a} AS a, {s} AS s FROM flights WHERE status = 'Arrived')
""".replace("{a}", minutes_sql("actual_duration")).replace("{s}", minutes_sql("scheduled_duration"))

DESTINATIONS_ON_DATE_SQL = """
SELECT DISTINCT arrival_city AS city, arrival_city AS response FROM flights
WHERE departure_city = '{origin}' AND status IN ('Arrived', 'Departed') AND {d} = DATE '2016-09-13'
""".replace("{d}", local_date_sql("actual_departure"))

TOP_REVENUE_FLIGHT_SQL = """
WITH r AS (SELECT f.flight_id, sum(f.amount) AS revenue FROM ticket_flights f
           JOIN flights fl ON fl.flight_id = f.flight_id WHERE fl.status <> 'Cancelled' GROUP BY f.flight_id)
SELECT flight_id, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(flight_id AS VARCHAR) AS response
FROM r ORDER BY revenue DESC NULLS LAST, flight_id LIMIT 1
"""

QUIETEST_DAY_SQL = """
WITH d AS (SELECT {d} AS day, count(*) AS flights FROM flights
           WHERE actual_departure IS NOT NULL AND status <> 'Cancelled' GROUP BY 1)
SELECT day, flights, strftime(day, '%Y-%m-%d') AS response FROM d ORDER BY flights, day LIMIT 1
""".replace("{d}", local_date_sql("actual_departure"))

DAILY_DEPARTURES_SQL = """
SELECT count(*) AS departures, count(*) // 30 AS per_day, CAST(count(*) // 30 AS VARCHAR) AS response
FROM flights WHERE departure_city = '{origin}' AND status IN ('Arrived', 'Departed')
  AND {d} >= DATE '2016-09-01' AND {d} < DATE '2016-10-01'
""".replace("{d}", local_date_sql("actual_departure"))

LONG_HAUL_CITIES_SQL = """
WITH a AS (SELECT departure_city, avg({m}) AS avg_minutes FROM flights GROUP BY departure_city)
SELECT departure_city AS city, avg_minutes, departure_city AS response FROM a
WHERE avg_minutes > 180 ORDER BY avg_minutes DESC, departure_city ASC NULLS LAST LIMIT 5
""".replace("{m}", minutes_sql("actual_duration"))


def report_sql(route_origin: str, date_origin: str, month_origin: str) -> str:
    """The whole report as one statement: every question's responses tagged with its number."""
    parts = [
        MAX_PARTY_SIZE_SQL, BOOKINGS_ABOVE_MEAN_SQL, REPEATED_PARTIES_SQL, PARTY_MANIFEST_SQL,
        MAX_SEGMENTS_BOOKING_SQL, MAX_SEGMENTS_BOOKING_PASSENGER_SQL, MAX_SEGMENTS_PASSENGER_SQL,
        LOWEST_SPENDERS_SQL, LONGEST_FLYERS_SQL, MULTI_AIRPORT_CITIES_SQL, LEAST_CONNECTED_CITIES_SQL,
        UNCONNECTED_CITY_PAIRS_SQL, NO_DIRECT_ROUTE_FROM_SQL.replace("{origin}", route_origin),
        MODEL_MOST_FLIGHTS_SQL, MODEL_MOST_PASSENGERS_SQL, MINUTES_OVER_SCHEDULE_SQL,
        DESTINATIONS_ON_DATE_SQL.replace("{origin}", date_origin), TOP_REVENUE_FLIGHT_SQL, QUIETEST_DAY_SQL,
        DAILY_DEPARTURES_SQL.replace("{origin}", month_origin), LONG_HAUL_CITIES_SQL,
    ]
    return "\nUNION ALL\n".join(
        f"SELECT CAST({i} AS INTEGER) AS id, CAST(response AS VARCHAR) AS response FROM ({sql}) AS q{i}"
        for i, sql in enumerate(parts, start=1)
    )
