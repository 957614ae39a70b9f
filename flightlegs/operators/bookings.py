"""Cleaning raw booking event lines into passenger-leg facts and rejects.

Every line is classified once: it is either accepted, with its surviving
passengers and flight legs kept as two arrays, or rejected with the first
failing reason. Facts are the product of the two arrays per accepted line,
produced with two ``inline`` generators (no join, no shuffle).

Rules, in the order they are checked:

1. The line must be exactly one JSON object ('Invalid json'). The parser
   stops at the end of the first value, so the line is parsed inside an array
   followed by a sentinel string: any trailing text either breaks the parse or
   displaces the sentinel.
2. ``timestamp`` must exist ('Missing timestamp') and be a valid event-time
   string ('Invalid timestamp'; JSON null and non-strings included).
3. ``event.DataElement.travelrecord.passengersList`` and ``productsList`` must
   be non-empty arrays ('Missing or empty list of passengers' / 'products').
4. Passengers survive if they are objects with a non-null string ``uci``; legs
   survive if they have an object ``flight``, a known string ``bookingStatus``,
   a 2-character string ``operatingAirline`` and leg times that are absent or
   valid. No surviving passenger: 'No valid passengers'; no surviving leg:
   'No valid flights'.

Field values: ``age`` is an integer or a string holding one, else null;
``passenger_type`` is a string, else null; airport codes are kept only when
3 characters long; absent leg times are null.

Two policies are offered. ``coded`` keeps any integer age and any passenger
type and accepts the six snake-case statuses as given. ``documented`` nulls
ages outside 0..150 and unknown passenger types, and also accepts the
camel-case spellings (``WaitingList``), storing statuses in upper snake case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlegs.functions.timestamps import EVENT_TIME_PATTERN
from flightlegs.schemas import (
    AGE_RANGE,
    BOOKING_STATUSES,
    FACT_COLUMNS,
    PASSENGER_TYPES,
    STATUS_SPELLINGS,
)

# A JSON string appended after the line; it cannot occur in a real event.
_SENTINEL = "#end-of-line:7c1f#"

_RECORD = "$[0].event.DataElement.travelrecord"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

POLICIES = ("coded", "documented")

# Reject reasons, in the order the checks run.
INVALID_JSON = "Invalid json"
MISSING_TIMESTAMP = "Missing timestamp"
INVALID_TIMESTAMP = "Invalid timestamp"
NO_PASSENGER_LIST = "Missing or empty list of passengers"
NO_PRODUCT_LIST = "Missing or empty list of products"
NO_VALID_PASSENGERS = "No valid passengers"
NO_VALID_FLIGHTS = "No valid flights"
REJECT_REASONS = [INVALID_JSON, MISSING_TIMESTAMP, INVALID_TIMESTAMP, NO_PASSENGER_LIST,
                  NO_PRODUCT_LIST, NO_VALID_PASSENGERS, NO_VALID_FLIGHTS]

# The rules are written as Spark SQL expression text: the whole expression of
# a stage is handed to the JVM in one call and parsed there, instead of being
# assembled from hundreds of Column objects over the Python bridge.


def sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in(expr: str, values) -> str:
    return f"({expr} IN ({', '.join(sql_text(v) for v in values)}))"


def get(v: str, path: str, type_: str = "variant") -> str:
    return f"try_variant_get({v}, {sql_text(path)}, {sql_text(type_)})"


def kind(v: str) -> str:
    """Type name of a (small) variant value, e.g. STRING, BIGINT, OBJECT<...>."""
    return f"schema_of_variant({v})"


def is_string(v: str) -> str:
    return f"coalesce({kind(v)} = 'STRING', false)"


def string_or_null(v: str) -> str:
    return f"CASE WHEN {is_string(v)} THEN {get(v, '$', 'string')} END"


def event_time_sql(text: str) -> str:
    """Timestamp of a valid event-time string, else null (see ``parse_event_time``)."""
    return (f"CASE WHEN {text} RLIKE {sql_text(EVENT_TIME_PATTERN)} "
            f"THEN try_cast(upper({text}) AS TIMESTAMP) END")


def _valid_or_absent_time(v: str) -> str:
    return f"({v} IS NULL OR ({is_string(v)} AND {event_time_sql(get(v, '$', 'string'))} IS NOT NULL))"


def _leg_time(v: str) -> str:
    return f"CASE WHEN {v} IS NOT NULL THEN {event_time_sql(get(v, '$', 'string'))} END"


def _code(v: str, length: int) -> str:
    s = string_or_null(v)
    return f"CASE WHEN length({s}) = {length} THEN {s} END"


def age_value(v: str) -> str:
    """An integer, or a string holding one; else null."""
    k = kind(v)
    return (f"CASE WHEN {_in(k, _INTEGER_TYPES)} THEN {get(v, '$', 'bigint')} "
            f"WHEN {k} = 'STRING' THEN try_cast({get(v, '$', 'string')} AS BIGINT) END")


def _age(v: str, policy: str) -> str:
    value = age_value(v)
    if policy == "documented":
        lo, hi = AGE_RANGE
        return f"CASE WHEN {value} BETWEEN {lo} AND {hi} THEN {value} END"
    return value


def _passenger_type(v: str, policy: str) -> str:
    s = string_or_null(v)
    if policy == "documented":
        return f"CASE WHEN {_in(f'lower({s})', PASSENGER_TYPES)} THEN {s} END"
    return s


def _status_accepted(s: str, policy: str) -> str:
    allowed = list(BOOKING_STATUSES)
    if policy == "documented":
        allowed += list(STATUS_SPELLINGS)
    return f"coalesce({_in(f'lower({s})', allowed)}, false)"


def _status_stored(s: str, policy: str) -> str:
    if policy != "documented":
        return s
    cases = " ".join(f"WHEN {sql_text(k)} THEN {sql_text(v)}" for k, v in STATUS_SPELLINGS.items())
    return f"CASE lower({s}) {cases} ELSE upper({s}) END"


def passenger_survives(p: str) -> str:
    return is_string(get(p, "$.uci"))


def leg_survives(x: str, policy: str) -> str:
    flight_is_object = f"({get(x, '$.flight', 'struct<operatingAirline: variant>')} IS NOT NULL)"
    status = string_or_null(get(x, "$.bookingStatus"))
    airline = string_or_null(get(x, "$.flight.operatingAirline"))
    return (f"({flight_is_object} AND {_status_accepted(status, policy)} "
            f"AND coalesce(length({airline}) = 2, false) "
            f"AND {_valid_or_absent_time(get(x, '$.flight.departureDate'))} "
            f"AND {_valid_or_absent_time(get(x, '$.flight.arrivalDate'))})")


def _passenger_struct(p: str, policy: str) -> str:
    return (f"named_struct('uci', {get(p, '$.uci', 'string')}, "
            f"'age', {_age(get(p, '$.age'), policy)}, "
            f"'passenger_type', {_passenger_type(get(p, '$.passengerType'), policy)})")


def _leg_struct(x: str, policy: str) -> str:
    return (f"named_struct('booking_status', {_status_stored(get(x, '$.bookingStatus', 'string'), policy)}, "
            f"'operating_airline', {get(x, '$.flight.operatingAirline', 'string')}, "
            f"'origin_airport', {_code(get(x, '$.flight.originAirport'), 3)}, "
            f"'destination_airport', {_code(get(x, '$.flight.destinationAirport'), 3)}, "
            f"'departure_date', {_leg_time(get(x, '$.flight.departureDate'))}, "
            f"'arrival_date', {_leg_time(get(x, '$.flight.arrivalDate'))})")


def surviving_passengers(p_in: str) -> str:
    return f"filter({p_in}, p -> {passenger_survives('p')})"


def surviving_legs(l_in: str, policy: str = "coded") -> str:
    return f"filter({l_in}, x -> {leg_survives('x', policy)})"


def materialize(df: DataFrame, keep: list[str], columns: list[Column | str]) -> DataFrame:
    """Compute ``columns`` once per row, behind an optimizer barrier.

    Catalyst pushes filters below projections by substituting the projected
    expressions into the predicate, which would re-run an expensive parse
    once per reference. Filters are not pushed below a generator on the
    columns it produces, so the values are produced by ``inline`` over a
    one-element array: one evaluation per row, and no extra rows.

    ``columns`` are Columns, or ``(sql, name)`` pairs of SQL expression text.
    """
    if all(isinstance(c, tuple) for c in columns):
        kept = [f"`{k}`" for k in keep]
        fields = ", ".join(f"{sql_text(name)}, {expr}" for expr, name in columns)
        return df.selectExpr(*kept, f"inline(array(named_struct({fields})))")
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def classify_booking_lines(lines: DataFrame, policy: str = "coded", line_col: str = "line",
                           keep: list[str] | None = None, with_elements: bool = False) -> DataFrame:
    """One row per input line with its outcome.

    Returns the columns in ``keep`` (default: all input columns) plus
    ``error`` (null when accepted), ``event_time`` (timestamp of accepted
    lines), and ``passengers`` and ``legs`` (arrays of surviving elements, as
    structs, on accepted lines). With ``with_elements`` the raw passenger and
    product arrays (``passengers_in``, ``products_in``, as variants) are kept
    too. All work is done by built-in expressions on the executors; the line
    is parsed once.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    keep = list(lines.columns) if keep is None else keep
    wrapped = f"try_parse_json('[' || `{line_col}` || {sql_text(',\"' + _SENTINEL + '\"]')})"
    parsed = materialize(lines, keep, [(wrapped, "_w")])

    one_object = ("(_w IS NOT NULL AND array_size(" + get("_w", "$", "array<variant>") + ") = 2 "
                  f"AND coalesce({get('_w', '$[1]', 'string')} = {sql_text(_SENTINEL)}, false) "
                  f"AND {get('_w', '$[0]', 'struct<timestamp: variant>')} IS NOT NULL)")
    ts_v = get("_w", "$[0].timestamp")
    staged = materialize(parsed, keep, [
        (one_object, "_object"),
        (f"{ts_v} IS NOT NULL", "_has_ts"),
        (f"CASE WHEN {is_string(ts_v)} THEN {event_time_sql(get(ts_v, '$', 'string'))} END", "_time"),
        (get("_w", f"{_RECORD}.passengersList", "array<variant>"), "_p_in"),
        (get("_w", f"{_RECORD}.productsList", "array<variant>"), "_l_in"),
    ])
    shape_error = (f"CASE WHEN NOT _object THEN {sql_text(INVALID_JSON)} "
                   f"WHEN NOT _has_ts THEN {sql_text(MISSING_TIMESTAMP)} "
                   f"WHEN _time IS NULL THEN {sql_text(INVALID_TIMESTAMP)} "
                   f"WHEN coalesce(array_size(_p_in), 0) = 0 THEN {sql_text(NO_PASSENGER_LIST)} "
                   f"WHEN coalesce(array_size(_l_in), 0) = 0 THEN {sql_text(NO_PRODUCT_LIST)} END")
    passengers = f"transform({surviving_passengers('_p_in')}, p -> {_passenger_struct('p', policy)})"
    legs = f"transform({surviving_legs('_l_in', policy)}, x -> {_leg_struct('x', policy)})"
    raw = [("_p_in", "_p_in"), ("_l_in", "_l_in")] if with_elements else []
    survivors = materialize(staged, keep, [
        (shape_error, "_shape_error"),
        ("_time", "_time"),
        (f"CASE WHEN ({shape_error}) IS NULL THEN {passengers} END", "_passengers"),
        (f"CASE WHEN ({shape_error}) IS NULL THEN {legs} END", "_legs"),
        *raw,
    ])
    error = (f"coalesce(_shape_error, CASE WHEN array_size(_passengers) = 0 THEN {sql_text(NO_VALID_PASSENGERS)} "
             f"WHEN array_size(_legs) = 0 THEN {sql_text(NO_VALID_FLIGHTS)} END)")
    accepted = f"({error}) IS NULL"
    raw = [(f"CASE WHEN {accepted} THEN _p_in END", "passengers_in"),
           (f"CASE WHEN {accepted} THEN _l_in END", "products_in")] if with_elements else []
    return materialize(survivors, keep, [
        (error, "error"),
        (f"CASE WHEN {accepted} THEN _time END", "event_time"),
        (f"CASE WHEN {accepted} THEN _passengers END", "passengers"),
        (f"CASE WHEN {accepted} THEN _legs END", "legs"),
        *raw,
    ])


def facts_from_classified(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Passenger-leg fact rows of the accepted lines (plus ``extra`` columns)."""
    extra = extra or []
    accepted = classified.where(F.col("error").isNull())
    per_passenger = accepted.select(*extra, F.col("event_time").alias("timestamp"),
                                    F.inline("passengers"), "legs")
    per_leg = per_passenger.select(*extra, "timestamp", "uci", "age", "passenger_type", F.inline("legs"))
    return per_leg.select(*extra, *FACT_COLUMNS)


def rejects_from_classified(classified: DataFrame, line_col: str = "line",
                            extra: list[str] | None = None) -> DataFrame:
    """``json, error`` for every rejected line (plus ``extra`` columns)."""
    extra = extra or []
    return (classified.where(F.col("error").isNotNull())
            .select(*extra, F.col(line_col).alias("json"), "error"))


@dataclass
class BookingOutputs:
    """Facts and rejects of one booking clean, sharing one classification."""

    classified: DataFrame
    facts: DataFrame
    rejects: DataFrame


def clean_bookings(lines: DataFrame, policy: str = "coded", line_col: str = "line") -> BookingOutputs:
    """Classify ``lines`` and expose facts and rejects over the same plan."""
    classified = classify_booking_lines(lines, policy, line_col, keep=[line_col])
    return BookingOutputs(classified, facts_from_classified(classified),
                          rejects_from_classified(classified, line_col))
