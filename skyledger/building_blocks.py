"""Small queries over the airline tables, one per relational building block the report is made of.

Each function takes a SparkSession and the folder holding the tables and
returns one lazy DataFrame; the SQL constant beside it states the same result
for DuckDB, as a check.  They show how each pattern is written Spark-first:
filters that reach the Parquet scan, semi and anti joins instead of key lists
on the driver, scalar subqueries instead of collected values, and an
aggregate joined back instead of a window over a possibly huge partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import duration_minutes, format_hours_minutes, local_date
from skyledger.functions.durations import time_of_day
from skyledger.functions.localtime import DEFAULT_OFFSET
from skyledger.operators import not_in_filter
from skyledger.plans.report_sql import local_date_sql, minutes_sql
from skyledger.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root=root)


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """A whole table, read lazily with its own schema."""
    return _t(spark, root).tickets


SCAN_TABLE_SQL = "SELECT * FROM tickets"


def scalar_as_row(spark: SparkSession, root: str) -> DataFrame:
    """A computed scalar as a one-row table: the number of arrived flights as text."""
    n = _t(spark, root).flights.filter(F.col("status") == "Arrived").agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.lit("arrived_flights").alias("name"), F.col("n").cast("string").alias("value"))


SCALAR_AS_ROW_SQL = "SELECT 'arrived_flights' AS name, CAST(count(*) AS VARCHAR) AS value FROM flights " \
                    "WHERE status = 'Arrived'"


def sink_default_table(spark: SparkSession, root: str) -> DataFrame:
    """The report stored as a catalog table in the default format, read back.

    The table lives at a fixed location under the output folder, so a later
    session replaces it even if its catalog does not know the table yet.
    """
    from skyledger.jobs import HUB_PARAMS, output_root
    from skyledger.plans.report import build_report

    return build_report(_t(spark, root), "skyledger_report_results", HUB_PARAMS,
                        location=f"{output_root(spark)}/tables/skyledger_report_results")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Chosen columns in a chosen order; only those columns are read from Parquet."""
    return _t(spark, root).flights.select("flight_id", "flight_no", "departure_city", "arrival_city")


PROJECT_COLUMNS_SQL = "SELECT flight_id, flight_no, departure_city, arrival_city FROM flights"


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Computed and constant columns: minutes of the actual duration, the local day, a source tag."""
    f = _t(spark, root).flights
    return f.select("flight_id", duration_minutes("actual_duration").alias("actual_minutes"),
                    local_date("actual_departure", DEFAULT_OFFSET).alias("local_day"), F.lit("flights").alias("source"))


DERIVE_COLUMNS_SQL = f"""
SELECT flight_id, {minutes_sql('actual_duration')} AS actual_minutes,
       {local_date_sql('actual_departure')} AS local_day, 'flights' AS source FROM flights
"""


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns renamed: route ends as depart and arrival."""
    r = _t(spark, root).routes
    return r.withColumnsRenamed({"departure_city": "depart", "arrival_city": "arrival"}).select(
        "flight_no", "depart", "arrival")


RENAME_COLUMNS_SQL = "SELECT flight_no, departure_city AS depart, arrival_city AS arrival FROM routes"


def filter_equality(spark: SparkSession, root: str) -> DataFrame:
    """Rows equal to a constant (NULL fails): arrived flights."""
    return _t(spark, root).flights.filter(F.col("status") == "Arrived").select("flight_id", "status")


FILTER_EQUALITY_SQL = "SELECT flight_id, status FROM flights WHERE status = 'Arrived'"


def filter_column_compare(spark: SparkSession, root: str) -> DataFrame:
    """Two columns compared: routes whose origin sorts after their destination (UTF-8 byte order)."""
    r = _t(spark, root).routes
    return r.filter(F.col("departure_city") > F.col("arrival_city")).select("departure_city", "arrival_city")


FILTER_COLUMN_COMPARE_SQL = "SELECT departure_city, arrival_city FROM routes WHERE departure_city > arrival_city"


def filter_boolean(spark: SparkSession, root: str) -> DataFrame:
    """OR, NOT and AND combined: flown flights that did not return to their own city."""
    f = _t(spark, root).flights
    cond = ((F.col("status") == "Arrived") | (F.col("status") == "Departed")) & ~(
        F.col("departure_city") == F.col("arrival_city"))
    return f.filter(cond).select("flight_id", "status")


FILTER_BOOLEAN_SQL = "SELECT flight_id, status FROM flights WHERE (status = 'Arrived' OR status = 'Departed') " \
                     "AND NOT (departure_city = arrival_city)"


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Membership in a constant list: flights that left."""
    return _t(spark, root).flights.filter(F.col("status").isin("Arrived", "Departed")).select("flight_id", "status")


FILTER_IN_LIST_SQL = "SELECT flight_id, status FROM flights WHERE status IN ('Arrived', 'Departed')"


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs dropped: flights with a known actual departure."""
    f = _t(spark, root).flights
    return f.filter(F.col("actual_departure").isNotNull()).select("flight_id", "actual_departure")


FILTER_NOT_NULL_SQL = "SELECT flight_id, actual_departure FROM flights WHERE actual_departure IS NOT NULL"


def filter_sql_text(spark: SparkSession, root: str) -> DataFrame:
    """A predicate given as SQL text, parsed by Spark: open flights out of the busiest hub."""
    from skyledger.jobs import MAIN_HUB

    f = _t(spark, root).flights
    return f.filter(f"status != 'Cancelled' AND departure_city == '{MAIN_HUB}'").select("flight_id", "status")


FILTER_SQL_TEXT_SQL = "SELECT flight_id, status FROM flights WHERE status != 'Cancelled' " \
                      "AND departure_city = '{origin}'"


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Inner equi-join on a shared column (NULL keys drop out): segments with their booking."""
    t = _t(spark, root)
    return t.ticket_flights.join(t.tickets, "ticket_no").select("ticket_no", "book_ref", "flight_id")


JOIN_INNER_SQL = "SELECT f.ticket_no, t.book_ref, f.flight_id FROM ticket_flights f " \
                 "JOIN tickets t ON t.ticket_no = f.ticket_no"


def join_three_way(spark: SparkSession, root: str) -> DataFrame:
    """Open flights to segments to tickets: who paid what on which flight."""
    t = _t(spark, root)
    open_flights = t.flights.filter("status != 'Cancelled'").select("flight_id")
    return open_flights.join(t.ticket_flights, "flight_id").join(t.tickets, "ticket_no").select(
        "passenger_id", "flight_id", "amount")


JOIN_THREE_WAY_SQL = "SELECT t.passenger_id, fl.flight_id, f.amount FROM flights fl " \
                     "JOIN ticket_flights f ON f.flight_id = fl.flight_id " \
                     "JOIN tickets t ON t.ticket_no = f.ticket_no " \
                     "WHERE fl.status != 'Cancelled'"


def join_cross_theta(spark: SparkSession, root: str) -> DataFrame:
    """Inequality join of the distinct airport cities with themselves (a bounded table, broadcast)."""
    from skyledger.plans.network import ordered_city_pairs

    return ordered_city_pairs(_t(spark, root).airports)


JOIN_CROSS_THETA_SQL = "WITH c AS (SELECT DISTINCT city FROM airports WHERE city IS NOT NULL) " \
                       "SELECT a.city AS depart, b.city AS arrival FROM c a JOIN c b ON a.city < b.city"


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose key occurs in another query's result, without a key list: segments on arrived flights."""
    t = _t(spark, root)
    arrived = t.flights.filter(F.col("status") == "Arrived").select("flight_id")
    return t.ticket_flights.join(arrived, "flight_id", "left_semi").select("ticket_no", "flight_id")


JOIN_SEMI_SQL = "SELECT ticket_no, flight_id FROM ticket_flights WHERE flight_id IN " \
                "(SELECT flight_id FROM flights WHERE status = 'Arrived')"


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose key is NOT IN another query's result, with SQL's NULL rules: segments of unknown flights."""
    t = _t(spark, root)
    return not_in_filter(t.ticket_flights.select("ticket_no", "flight_id"), "flight_id",
                         t.flights.select("flight_id"), "flight_id")


JOIN_ANTI_SQL = "SELECT ticket_no, flight_id FROM ticket_flights WHERE flight_id NOT IN (SELECT flight_id FROM flights)"


def join_scalar(spark: SparkSession, root: str) -> DataFrame:
    """Each row against one global value (a scalar subquery): flights scheduled longer than the mean."""
    f = _t(spark, root).flights.select("flight_id", duration_minutes("scheduled_duration").alias("minutes"))
    mean = f.agg(F.avg("minutes")).scalar()
    return f.filter(F.col("minutes") > mean)


JOIN_SCALAR_SQL = f"""
WITH f AS (SELECT flight_id, {minutes_sql('scheduled_duration')} AS minutes FROM flights)
SELECT flight_id, minutes FROM f WHERE minutes > (SELECT avg(minutes) FROM f)
"""


def agg_count_column(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL values counted per group: passengers with a document per booking."""
    return _t(spark, root).tickets.groupBy("book_ref").agg(F.count("passenger_id").alias("passengers"))


AGG_COUNT_COLUMN_SQL = "SELECT book_ref, count(passenger_id) AS passengers FROM tickets GROUP BY book_ref"


def agg_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows counted per two-column key: segments per ticket and fare class."""
    return _t(spark, root).ticket_flights.groupBy("ticket_no", "fare_conditions").count()


AGG_COUNT_ROWS_SQL = "SELECT ticket_no, fare_conditions, count(*) AS count FROM ticket_flights GROUP BY 1, 2"


def agg_global_count(spark: SparkSession, root: str) -> DataFrame:
    """A whole relation counted, lazily, as a one-row table."""
    return _t(spark, root).tickets.agg(F.count(F.lit(1)).alias("tickets"))


AGG_GLOBAL_COUNT_SQL = "SELECT count(*) AS tickets FROM tickets"


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate rows removed: the distinct city pairs of the route network."""
    return _t(spark, root).routes.select("departure_city", "arrival_city").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT departure_city, arrival_city FROM routes"


def agg_global_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values counted with NULL as one value: bookings referenced by tickets."""
    return _t(spark, root).tickets.select("book_ref").distinct().agg(F.count(F.lit(1)).alias("bookings"))


AGG_GLOBAL_DISTINCT_SQL = "SELECT count(*) AS bookings FROM (SELECT DISTINCT book_ref FROM tickets)"


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-NULL count per group: destinations per departure city."""
    return _t(spark, root).routes.groupBy("departure_city").agg(
        F.count_distinct("arrival_city").alias("destinations"))


AGG_COUNT_DISTINCT_SQL = "SELECT departure_city, count(DISTINCT arrival_city) AS destinations FROM routes " \
                         "GROUP BY departure_city"


def agg_group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sums per group: revenue per flight (combined on each executor before the shuffle)."""
    return _t(spark, root).ticket_flights.groupBy("flight_id").agg(F.sum("amount").alias("revenue"))


AGG_GROUP_SUM_SQL = "SELECT flight_id, sum(amount) AS revenue FROM ticket_flights GROUP BY flight_id"


def agg_global_sums(spark: SparkSession, root: str) -> DataFrame:
    """Several global sums in one pass: actual and scheduled minutes of arrived flights."""
    f = _t(spark, root).flights.filter(F.col("status") == "Arrived")
    return f.agg(F.sum(duration_minutes("actual_duration")).alias("actual"),
                 F.sum(duration_minutes("scheduled_duration")).alias("scheduled"))


AGG_GLOBAL_SUMS_SQL = f"SELECT sum({minutes_sql('actual_duration')}) AS actual, " \
                      f"sum({minutes_sql('scheduled_duration')}) AS scheduled FROM flights WHERE status = 'Arrived'"


def agg_group_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean per group ignoring NULLs: mean actual minutes per departure city."""
    return _t(spark, root).flights.groupBy("departure_city").agg(
        F.avg(duration_minutes("actual_duration")).alias("avg_minutes"))


AGG_GROUP_AVG_SQL = f"SELECT departure_city, avg({minutes_sql('actual_duration')}) AS avg_minutes FROM flights " \
                    "GROUP BY departure_city"


def window_partition_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each segment with its passenger's total fare.

    Written as an aggregate joined back on the key (NULL-safe) rather than a
    window partitioned by passenger: a shared placeholder document may hold a
    large share of all segments, and a window would put them in one task,
    while the aggregate combines on every executor and the join can be split.
    """
    t = _t(spark, root)
    seg = t.ticket_flights.join(t.tickets.select("ticket_no", "passenger_id"), "ticket_no").select(
        "ticket_no", "flight_id", "passenger_id", "amount")
    totals = seg.groupBy(F.col("passenger_id").alias("__p")).agg(F.sum("amount").alias("passenger_total"))
    return seg.join(totals, seg["passenger_id"].eqNullSafe(totals["__p"])).drop("__p")


WINDOW_PARTITION_SUM_SQL = "SELECT f.ticket_no, f.flight_id, t.passenger_id, f.amount, " \
                           "sum(f.amount) OVER (PARTITION BY t.passenger_id) AS passenger_total " \
                           "FROM ticket_flights f JOIN tickets t ON t.ticket_no = f.ticket_no"


def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    """A global sort on two keys, NULLs first: the route network by origin and destination."""
    return _t(spark, root).routes.select("departure_city", "arrival_city").orderBy("departure_city", "arrival_city")


SORT_ASCENDING_SQL = "SELECT departure_city, arrival_city FROM routes ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"


def sort_descending(spark: SparkSession, root: str) -> DataFrame:
    """A global descending sort, NULLs last: flights by actual departure, latest first."""
    f = _t(spark, root).flights.select("flight_id", "actual_departure")
    return f.orderBy(F.col("actual_departure").desc_nulls_last(), "flight_id")


SORT_DESCENDING_SQL = "SELECT flight_id, actual_departure FROM flights ORDER BY 2 DESC NULLS LAST, 1"


def set_union_all(spark: SparkSession, root: str) -> DataFrame:
    """A union that keeps duplicates: every end point of every route."""
    r = _t(spark, root).routes
    return r.select(F.col("departure_city").alias("city")).unionByName(r.select(F.col("arrival_city").alias("city")))


SET_UNION_ALL_SQL = "SELECT departure_city AS city FROM routes UNION ALL SELECT arrival_city FROM routes"


def set_except(spark: SparkSession, root: str) -> DataFrame:
    """A de-duplicating, NULL-safe difference: city pairs flown that the route table lacks."""
    t = _t(spark, root)
    flown = t.flights.select("departure_city", "arrival_city")
    return flown.subtract(t.routes.select("departure_city", "arrival_city"))


SET_EXCEPT_SQL = ("SELECT departure_city, arrival_city FROM flights "
                  "EXCEPT SELECT departure_city, arrival_city FROM routes")


def fn_cast_string(spark: SparkSession, root: str) -> DataFrame:
    """Counts, ids and dates rendered as text."""
    f = _t(spark, root).flights
    return f.select(F.col("flight_id").cast("string").alias("id"),
                    local_date("actual_departure").cast("string").alias("day"))


FN_CAST_STRING_SQL = f"SELECT CAST(flight_id AS VARCHAR) AS id, " \
                     f"strftime({local_date_sql('actual_departure')}, '%Y-%m-%d') AS day FROM flights"


def fn_concat_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields joined with '|', a NULL field dropped with its separator."""
    t = _t(spark, root).tickets
    return t.select("ticket_no", F.concat_ws("|", "book_ref", "passenger_id", "passenger_name", "contact_data")
                    .alias("line"))


FN_CONCAT_FIELDS_SQL = "SELECT ticket_no, concat_ws('|', book_ref, passenger_id, passenger_name, contact_data) " \
                       "AS line FROM tickets"


def fn_join_array(spark: SparkSession, root: str) -> DataFrame:
    """An array joined with ';': the weekdays each route flies."""
    r = _t(spark, root).routes
    return r.select("flight_no", F.array_join(F.transform("days_of_week", lambda d: d.cast("string")), ";")
                    .alias("days"))


FN_JOIN_ARRAY_SQL = "SELECT flight_no, array_to_string(days_of_week, ';') AS days FROM routes"


def agg_ordered_list(spark: SparkSession, root: str) -> DataFrame:
    """The sorted passenger list of every booking, as a list and as one text."""
    t = _t(spark, root).tickets
    lists = t.groupBy("book_ref").agg(F.sort_array(F.collect_list("passenger_id")).alias("passengers"))
    return lists.withColumn("pass_list", F.array_join("passengers", ";"))


AGG_ORDERED_LIST_SQL = """
SELECT book_ref, coalesce(list(passenger_id ORDER BY passenger_id) FILTER (passenger_id IS NOT NULL), []) AS passengers,
       coalesce(string_agg(passenger_id, ';' ORDER BY passenger_id), '') AS pass_list
FROM tickets GROUP BY book_ref
"""


def fn_parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Duration text read as a time of day, with its hour and minute, which the session time zone never moves."""
    f = _t(spark, root).flights
    out = ["flight_id"]
    parts = []
    for name in ("scheduled", "actual"):
        time, hour, minute = time_of_day(f"{name}_duration")
        out.append(time.alias(f"{name}_time"))
        parts += [hour.alias(f"{name}_hour"), minute.alias(f"{name}_minute")]
    return f.select(*out, *parts)


_TIME_SQL = "regexp_full_match({c}, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')"
_PART_SQL = "CASE WHEN {ok} THEN CAST(split_part({{c}}, ':', {{i}}) AS INT) END".format(ok=_TIME_SQL)

FN_PARSE_TIMESTAMP_SQL = "SELECT flight_id, " + ", ".join(
    [f"CASE WHEN {_TIME_SQL.format(c=c)} THEN (DATE '1970-01-01' + CAST(CASE WHEN length({c}) < 6 THEN {c} || ':00' ELSE {c} END "
     f"AS TIME))::TIMESTAMPTZ END AS {c.split('_')[0]}_time" for c in ("scheduled_duration", "actual_duration")]
    + [f"{_PART_SQL.format(c=c, i=i)} AS {c.split('_')[0]}_{part}" for c in ("scheduled_duration", "actual_duration")
       for i, part in ((1, "hour"), (2, "minute"))]) + " FROM flights"


def fn_local_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of an instant at the reporting offset, whatever the session time zone."""
    f = _t(spark, root).flights
    return f.select("flight_id", local_date("actual_departure").alias("day"))


FN_LOCAL_DATE_SQL = f"SELECT flight_id, {local_date_sql('actual_departure')} AS day FROM flights"


def fn_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Year and month of the local departure date."""
    f = _t(spark, root).flights
    d = local_date("actual_departure")
    return f.select("flight_id", F.year(d).alias("year"), F.month(d).alias("month"))


FN_YEAR_MONTH_SQL = f"SELECT flight_id, year({local_date_sql('actual_departure')}) AS year, " \
                    f"month({local_date_sql('actual_departure')}) AS month FROM flights"


def fn_format_duration(spark: SparkSession, root: str) -> DataFrame:
    """Minutes written as unpadded ``H:M:00``."""
    f = _t(spark, root).flights
    return f.select("flight_id", format_hours_minutes(duration_minutes("actual_duration")).alias("flown"))


FN_FORMAT_DURATION_SQL = f"""
SELECT flight_id, CAST({minutes_sql('actual_duration')} // 60 AS VARCHAR) || ':'
       || CAST({minutes_sql('actual_duration')} % 60 AS VARCHAR) || ':00' AS flown FROM flights
"""


def fn_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Difference, ratio and truncating division of durations."""
    f = _t(spark, root).flights
    a = duration_minutes("actual_duration")
    s = duration_minutes("scheduled_duration")
    return f.select("flight_id", (a - s).alias("over"), F.try_divide(a, s).alias("ratio"),
                    F.floor(a / 60).alias("hours"))


FN_ARITHMETIC_SQL = f"""
SELECT flight_id, {minutes_sql('actual_duration')} - {minutes_sql('scheduled_duration')} AS over,
       CASE WHEN {minutes_sql('scheduled_duration')} <> 0
            THEN {minutes_sql('actual_duration')} / {minutes_sql('scheduled_duration')} END AS ratio,
       {minutes_sql('actual_duration')} // 60 AS hours
FROM flights
"""
