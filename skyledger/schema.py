"""Declared schemas of the airline tables.

Jobs read only the columns they name; extra columns are allowed.  Loads check
their sources against these schemas (``plans.loads.conform``) and fail naming
the table and column before anything is read; streams read landing files with
them instead of inferring a schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S, _L, _I, _D, _T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType()


def _struct(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Declared schema of every operational table.
TABLE_SCHEMAS: dict[str, StructType] = {
    "airports": _struct(("airport_code", _S), ("airport_name", _S), ("city", _S), ("longitude", _D),
                        ("latitude", _D), ("timezone", _S)),
    "aircrafts": _struct(("aircraft_code", _S), ("model", _S), ("range", _I)),
    "seats": _struct(("aircraft_code", _S), ("seat_no", _S), ("fare_conditions", _S)),
    "routes": _struct(("flight_no", _S), ("departure_airport", _S), ("departure_city", _S), ("arrival_airport", _S),
                      ("arrival_city", _S), ("aircraft_code", _S), ("duration", _S),
                      ("days_of_week", ArrayType(_I))),
    "flights": _struct(("flight_id", _L), ("flight_no", _S), ("scheduled_departure", _T), ("scheduled_arrival", _T),
                       ("departure_airport", _S), ("arrival_airport", _S), ("departure_city", _S),
                       ("arrival_city", _S), ("status", _S), ("aircraft_code", _S), ("actual_departure", _T),
                       ("actual_arrival", _T), ("scheduled_duration", _S), ("actual_duration", _S)),
    "bookings": _struct(("book_ref", _S), ("book_date", _T), ("total_amount", DecimalType(12, 2))),
    "tickets": _struct(("ticket_no", _S), ("book_ref", _S), ("passenger_id", _S), ("passenger_name", _S),
                       ("contact_data", _S)),
    "ticket_flights": _struct(("ticket_no", _S), ("flight_id", _L), ("fare_conditions", _S),
                              ("amount", DecimalType(10, 2))),
    "boarding_passes": _struct(("ticket_no", _S), ("flight_id", _L), ("boarding_no", _I), ("seat_no", _S)),
    "flight_updates": _struct(("update_id", _L), ("flight_id", _L), ("status", _S), ("actual_departure", _T),
                              ("actual_arrival", _T), ("changed_at", _T), ("received_at", _T)),
}


class SchemaError(ValueError):
    """A source lacks a declared column or holds one of an unreadable type."""


def declared_schema(table: str) -> StructType:
    return TABLE_SCHEMAS[table]
