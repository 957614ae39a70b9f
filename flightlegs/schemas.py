"""Schemas, enumerations and bounds of the reservation data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Passenger-leg facts: one row per event x passenger x flight leg.
FACT_COLUMNS = [
    "timestamp", "uci", "age", "passenger_type", "booking_status",
    "operating_airline", "origin_airport", "destination_airport",
    "departure_date", "arrival_date",
]

FACT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("uci", T.StringType(), True),
    T.StructField("age", T.LongType(), True),
    T.StructField("passenger_type", T.StringType(), True),
    T.StructField("booking_status", T.StringType(), True),
    T.StructField("operating_airline", T.StringType(), True),
    T.StructField("origin_airport", T.StringType(), True),
    T.StructField("destination_airport", T.StringType(), True),
    T.StructField("departure_date", T.TimestampType(), True),
    T.StructField("arrival_date", T.TimestampType(), True),
])

FACT_DDL = """
    timestamp TIMESTAMP NOT NULL COMMENT 'event creation time (UTC)',
    uci STRING NOT NULL COMMENT 'passenger id',
    age BIGINT COMMENT 'age in years as reported',
    passenger_type STRING COMMENT 'ADT or CHD as reported',
    booking_status STRING NOT NULL COMMENT 'status of the leg',
    operating_airline STRING NOT NULL COMMENT '2-character carrier code',
    origin_airport STRING COMMENT '3-character IATA code',
    destination_airport STRING COMMENT '3-character IATA code',
    departure_date TIMESTAMP COMMENT 'scheduled UTC departure',
    arrival_date TIMESTAMP COMMENT 'scheduled UTC arrival'
"""

# The leg identity: a rescheduled departure is a new leg.
LEG_KEY = ["uci", "operating_airline", "origin_airport", "destination_airport", "departure_date"]



def fact_schema_with(name: str, type_name: str) -> T.StructType:
    """A copy of the fact schema with one more column (the original is left as is)."""
    return T.StructType(list(FACT_SCHEMA.fields) + [T.StructField(name, _TYPES[type_name], True)])


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}

AIRPORT_COLUMNS = [
    "airport_id", "name", "city", "country", "iata", "icao", "latitude",
    "longitude", "altitude", "timezone_hours", "dst", "timezone_string", "type", "source",
]

DECIMAL_9 = T.DecimalType(38, 9)

AIRPORT_SCHEMA = T.StructType([
    T.StructField("airport_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("iata", T.StringType(), True),
    T.StructField("icao", T.StringType(), True),
    T.StructField("latitude", DECIMAL_9, True),
    T.StructField("longitude", DECIMAL_9, True),
    T.StructField("altitude", DECIMAL_9, True),
    T.StructField("timezone_hours", DECIMAL_9, True),
    T.StructField("dst", T.StringType(), True),
    T.StructField("timezone_string", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
])

AIRPORT_DDL = """
    airport_id BIGINT NOT NULL, name STRING NOT NULL, city STRING NOT NULL,
    country STRING NOT NULL, iata STRING, icao STRING,
    latitude DECIMAL(38,9) NOT NULL, longitude DECIMAL(38,9) NOT NULL,
    altitude DECIMAL(38,9) NOT NULL, timezone_hours DECIMAL(38,9), dst STRING,
    timezone_string STRING, type STRING NOT NULL, source STRING
"""

BOOKING_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("feed_file", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

AIRPORT_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), True),
    T.StructField("release", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("season", T.StringType(), True),
    T.StructField("weekday", T.StringType(), True),
    T.StructField("destination_country", T.StringType(), True),
    T.StructField("passengers_per_country", T.LongType(), True),
])

# Booking statuses a leg may carry, compared in lower case.
BOOKING_STATUSES = ["confirmed", "cancelled", "waiting_list", "on_request", "seat_available", "unaccepted"]
# Camel-case spellings the documented policy also accepts, with their stored form.
STATUS_SPELLINGS = {"waitinglist": "WAITING_LIST", "onrequest": "ON_REQUEST", "seatavailable": "SEAT_AVAILABLE"}
# Passenger types, compared in lower case.
PASSENGER_TYPES = ["adt", "chd"]
AGE_RANGE = (0, 150)

# Airport file: allowed values after lower-casing (type, source) or upper-casing (dst).
AIRPORT_TYPES = ["airport", "station", "port", "unknown"]
AIRPORT_SOURCES = ["ourairports", "legacy", "user"]
DST_CODES = ["E", "A", "S", "O", "Z", "N", "U"]
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)
ALTITUDE_RANGE = (-1641.0, 29528.0)  # feet
UTC_OFFSET_RANGE = (-26.0, 26.0)  # hours
AIRPORT_FIELD_COUNT = 14

DEFAULT_RELEASE = "2025-03"

FLIGHT_SEATS_SCHEMA = ("announcement_id bigint, announced_at timestamp, operating_airline string, origin_airport string, "
                       "destination_airport string, departure_date timestamp, seats bigint")
