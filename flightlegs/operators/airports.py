"""Cleaning raw airport CSV lines into the airport dimension and rejects.

Each line is split as CSV with ``"`` quotes and ``""`` as the escaped quote.
``from_csv`` returns null both for empty and for missing fields, so the number
of fields is counted separately (commas left after removing quoted runs,
plus one) and present-but-empty fields are restored as empty strings.

Reject reasons, first failing check wins: blank line or more than 14 fields
('Invalid csv'); 1 field ('name is not a string'); 2 fields ('city is not a
string'); latitude, longitude or altitude missing, not a number, NaN or out of
range ('Invalid latitude' / 'Invalid longitude' / 'Invalid altitude'); type or
source not allowed ('Invalid type' / 'Invalid source'); id not an integer
('Invalid airport_id'). Shorter rows are padded with missing values.

Accepted fields: name, city and country as given (``\\N`` and empty strings
kept literally); IATA kept only when 3 characters and ICAO when 4;
coordinates and altitude rounded half-even to 9 decimals; UTC offset null
unless within +-26 hours; DST letter upper-cased, null unless known; zone null
unless an IANA name Spark knows; type and source lower-cased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.functions.zones import known_zone_names, zone_name_check
from flightlegs.operators.bookings import materialize, sql_text
from flightlegs.schemas import (
    AIRPORT_COLUMNS,
    AIRPORT_FIELD_COUNT,
    AIRPORT_SOURCES,
    AIRPORT_TYPES,
    ALTITUDE_RANGE,
    DST_CODES,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    UTC_OFFSET_RANGE,
)

_RAW_FIELDS = [f"f{i}" for i in range(AIRPORT_FIELD_COUNT)]
_RAW_SCHEMA = ", ".join(f"{name} string" for name in _RAW_FIELDS)
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# A quoted run: "..." with "" as an escaped quote inside.
_QUOTED_RUN = r'"(?:[^"]++|"")*+"'

INVALID_CSV = "Invalid csv"
NO_NAME = "name is not a string"
NO_CITY = "city is not a string"
INVALID_LATITUDE = "Invalid latitude"
INVALID_LONGITUDE = "Invalid longitude"
INVALID_ALTITUDE = "Invalid altitude"
INVALID_TYPE = "Invalid type"
INVALID_SOURCE = "Invalid source"
INVALID_ID = "Invalid airport_id"


_DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def field_count_sql(line: str) -> str:
    """SQL: number of CSV fields in ``line``; 0 for an empty line."""
    unquoted = f"regexp_replace({line}, {sql_text(_QUOTED_RUN)}, '')"
    return (f"CASE WHEN {line} = '' THEN 0 "
            f"ELSE length({unquoted}) - length(replace({unquoted}, ',', '')) + 1 END")


def field_count(line: Column) -> Column:
    """Number of CSV fields in ``line``; 0 for an empty line."""
    unquoted = F.regexp_replace(line, _QUOTED_RUN, "")
    commas = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", ""))
    return F.when(line == F.lit(""), F.lit(0)).otherwise(commas + 1)


def _in_range(x: str, bounds: tuple[float, float]) -> str:
    # NaN compares larger than any number in Spark, so it fails the upper bound.
    lo, hi = bounds
    return f"coalesce({x} IS NOT NULL AND NOT isnan({x}) AND {x} BETWEEN {lo} AND {hi}, false)"


def _number(text: str) -> str:
    """The number written in decimal digits; casts alone also take ``52.25d`` and ``0x1p3``."""
    return f"CASE WHEN trim({text}) RLIKE {sql_text(_DECIMAL_NUMBER)} THEN try_cast({text} AS DOUBLE) END"


def _decimal9(x: str) -> str:
    """The exact value of a double, rounded half-even to 9 decimals.

    ``format_number`` decides by the binary value: ``48.2027517985`` lies above
    the tie and gives ``48.202751799``. Casts and ``bround`` go by the shortest
    decimal text of the double instead, which looks like a tie.
    """
    return f"try_cast(replace(format_number({x}, 9), ',', '') AS DECIMAL(38,9))"


def _in(expr: str, values) -> str:
    return f"coalesce({expr} IN ({', '.join(sql_text(v) for v in values)}), false)"


def classify_airport_lines(lines: DataFrame, zones: list[str], line_col: str = "line",
                           keep: list[str] | None = None) -> DataFrame:
    """One row per line: ``keep`` columns, ``error`` and the 14 typed fields."""
    keep = list(lines.columns) if keep is None else keep
    options = ", ".join(f"{sql_text(k)}, {sql_text(v)}" for k, v in _CSV_OPTIONS.items())
    parsed = materialize(lines, keep, [
        (field_count_sql(f"`{line_col}`"), "_n"),
        (f"from_csv(`{line_col}`, {sql_text(_RAW_SCHEMA)}, map({options}))", "_r"),
    ])
    # Present fields are never null: from_csv turns empty ones into null.
    raw = {i: f"CASE WHEN _n > {i} THEN coalesce(_r.{name}, '') END" for i, name in enumerate(_RAW_FIELDS)}
    staged = materialize(parsed, keep, [
        ("_n", "_n"),
        *[(raw[i], f"_f{i}") for i in range(AIRPORT_FIELD_COUNT)],
        *[(_number(raw[i]), f"_d{i}") for i in (6, 7, 8, 9)],
    ])
    type_, source, dst = "lower(_f12)", "lower(_f13)", "upper(_f10)"
    error = (f"CASE WHEN _n = 0 OR _n > {AIRPORT_FIELD_COUNT} THEN {sql_text(INVALID_CSV)} "
             f"WHEN _n = 1 THEN {sql_text(NO_NAME)} "
             f"WHEN _n = 2 THEN {sql_text(NO_CITY)} "
             f"WHEN NOT {_in_range('_d6', LATITUDE_RANGE)} THEN {sql_text(INVALID_LATITUDE)} "
             f"WHEN NOT {_in_range('_d7', LONGITUDE_RANGE)} THEN {sql_text(INVALID_LONGITUDE)} "
             f"WHEN NOT {_in_range('_d8', ALTITUDE_RANGE)} THEN {sql_text(INVALID_ALTITUDE)} "
             f"WHEN NOT {_in(type_, AIRPORT_TYPES)} THEN {sql_text(INVALID_TYPE)} "
             f"WHEN NOT {_in(source, AIRPORT_SOURCES)} THEN {sql_text(INVALID_SOURCE)} "
             f"WHEN try_cast(_f0 AS BIGINT) IS NULL THEN {sql_text(INVALID_ID)} END")
    return materialize(staged, keep, [
        (error, "error"),
        ("try_cast(_f0 AS BIGINT)", "airport_id"),
        ("_f1", "name"),
        ("_f2", "city"),
        ("_f3", "country"),
        ("CASE WHEN length(_f4) = 3 THEN _f4 END", "iata"),
        ("CASE WHEN length(_f5) = 4 THEN _f5 END", "icao"),
        (_decimal9("_d6"), "latitude"),
        (_decimal9("_d7"), "longitude"),
        (_decimal9("_d8"), "altitude"),
        (f"CASE WHEN {_in_range('_d9', UTC_OFFSET_RANGE)} THEN {_decimal9("_d9")} END", "timezone_hours"),
        (f"CASE WHEN {_in(dst, DST_CODES)} THEN {dst} END", "dst"),
        (f"CASE WHEN {zone_name_check('_f11', zones)} THEN _f11 END", "timezone_string"),
        (type_, "type"),
        (source, "source"),
        ("_n", "field_count"),
        ("array(" + ", ".join(f"_f{i}" for i in range(AIRPORT_FIELD_COUNT)) + ")", "raw_fields"),
    ])


def airports_from_classified(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return classified.where(F.col("error").isNull()).select(*(extra or []), *AIRPORT_COLUMNS)


def airport_rejects_from_classified(classified: DataFrame, line_col: str = "line",
                                    extra: list[str] | None = None) -> DataFrame:
    return (classified.where(F.col("error").isNotNull())
            .select(*(extra or []), F.col(line_col).alias("csv"), "error"))


@dataclass
class AirportOutputs:
    classified: DataFrame
    airports: DataFrame
    rejects: DataFrame


def clean_airports(spark: SparkSession, lines: DataFrame, line_col: str = "line") -> AirportOutputs:
    """Classify airport lines and expose the dimension rows and rejects."""
    classified = classify_airport_lines(lines, known_zone_names(spark), line_col, keep=[line_col])
    return AirportOutputs(classified, airports_from_classified(classified),
                          airport_rejects_from_classified(classified, line_col))


def release_airports(spark: SparkSession, release_lines: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Airport rows of one release (optionally with their ``line_no``)."""
    extra = ["line_no"] if keep_line_no else []
    classified = classify_airport_lines(release_lines, known_zone_names(spark), keep=[*extra, "line"])
    return airports_from_classified(classified, extra)
