"""Counts of dropped elements and doubtful fields that the loads only log.

Bookings, over accepted lines, each element counted once:

* passenger 'dropped', leg 'dropped': elements that did not survive;
* over surviving passengers: age 'missing' / 'invalid' / 'out_of_range',
  passenger_type 'missing' / 'unknown';
* over surviving legs: origin_airport and destination_airport 'missing' /
  'invalid', departure_date and arrival_date 'missing'.

Airports, over accepted lines of a release: iata, icao, timezone_hours, dst
and timezone_string 'missing' (``\\N`` or empty) or 'nulled' (a present value
the load set to null).

Per-line counts are computed with higher-order functions on the element
arrays, and then summed in one global aggregation (partial sums on every
mapper), so no element is exploded and nothing is shuffled but a few numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlegs.operators.bookings import (
    age_value,
    classify_booking_lines,
    get,
    is_string,
    materialize,
    sql_text,
    surviving_legs,
    surviving_passengers,
)
from flightlegs.schemas import AGE_RANGE, PASSENGER_TYPES

# (field, issue) of the booking counts, in output order.
BOOKING_ISSUES = [
    ("passenger", "dropped"), ("leg", "dropped"),
    ("age", "missing"), ("age", "invalid"), ("age", "out_of_range"),
    ("passenger_type", "missing"), ("passenger_type", "unknown"),
    ("origin_airport", "missing"), ("origin_airport", "invalid"),
    ("destination_airport", "missing"), ("destination_airport", "invalid"),
    ("departure_date", "missing"), ("arrival_date", "missing"),
]
AIRPORT_FIELDS = {"iata": 4, "icao": 5, "timezone_hours": 9, "dst": 10, "timezone_string": 11}


def _missing(v: str) -> str:
    """Absent key or JSON null."""
    return f"({v} IS NULL OR is_variant_null({v}))"


def _passenger_flags(p: str) -> str:
    age = get(p, "$.age")
    value = age_value(age)
    ptype = get(p, "$.passengerType")
    lo, hi = AGE_RANGE
    known = ", ".join(sql_text(t) for t in PASSENGER_TYPES)
    return ("named_struct("
            f"'age_missing', {_missing(age)}, "
            f"'age_invalid', NOT {_missing(age)} AND ({value}) IS NULL, "
            f"'age_out_of_range', NOT {_missing(age)} AND coalesce(({value}) NOT BETWEEN {lo} AND {hi}, false), "
            f"'passenger_type_missing', {_missing(ptype)}, "
            f"'passenger_type_unknown', {is_string(ptype)} AND "
            f"coalesce(lower({get(ptype, '$', 'string')}) NOT IN ({known}), false))")


def _code_flags(x: str, path: str, field: str) -> str:
    v = get(x, path)
    text = f"CASE WHEN {is_string(v)} THEN {get(v, '$', 'string')} END"
    return (f"'{field}_missing', {_missing(v)}, "
            f"'{field}_invalid', NOT {_missing(v)} AND NOT coalesce(length({text}) = 3, false)")


def _leg_flags(x: str) -> str:
    return ("named_struct("
            f"{_code_flags(x, '$.flight.originAirport', 'origin_airport')}, "
            f"{_code_flags(x, '$.flight.destinationAirport', 'destination_airport')}, "
            f"'departure_date_missing', {get(x, '$.flight.departureDate')} IS NULL, "
            f"'arrival_date_missing', {get(x, '$.flight.arrivalDate')} IS NULL)")


def booking_quality_counts(lines: DataFrame) -> DataFrame:
    """``dataset, field, issue, n`` for the booking lines (n may be 0).

    Each surviving element's flags are computed once, as a struct, and the
    per-line counts are sizes of filtered flag arrays, summed over all lines.
    """
    c = classify_booking_lines(lines, keep=[], with_elements=True).where(F.col("error").isNull())
    flagged = materialize(c, [], [
        ("size(passengers_in) - size(" + surviving_passengers("passengers_in") + ")", "passenger_dropped"),
        ("size(products_in) - size(" + surviving_legs("products_in") + ")", "leg_dropped"),
        (f"transform({surviving_passengers('passengers_in')}, p -> {_passenger_flags('p')})", "p_flags"),
        (f"transform({surviving_legs('products_in')}, x -> {_leg_flags('x')})", "l_flags"),
    ])
    sums = ["sum(passenger_dropped) AS `passenger|dropped`", "sum(leg_dropped) AS `leg|dropped`"]
    for field, issue in BOOKING_ISSUES[2:]:
        arr = "p_flags" if field in ("age", "passenger_type") else "l_flags"
        sums.append(f"sum(size(filter({arr}, f -> f.{field}_{issue}))) AS `{field}|{issue}`")
    return _unpivot(flagged.selectExpr(*sums), "bookings", BOOKING_ISSUES)


def airport_quality_counts(classified: DataFrame) -> DataFrame:
    """``dataset, field, issue, n`` for classified airport lines of a release.

    ``classified`` must carry the raw CSV fields (``raw_fields``) and the
    cleaned values, as produced by ``classify_airport_lines``.
    """
    ok = classified.where(F.col("error").isNull())
    aggs, keys = [], []
    for field, pos in AIRPORT_FIELDS.items():
        raw = F.col("raw_fields")[pos]
        missing = raw.isNull() | raw.isin("\\N", "")
        aggs.append(F.count_if(missing).alias(f"{field}|missing"))
        aggs.append(F.count_if(~missing & F.col(field).isNull()).alias(f"{field}|nulled"))
        keys += [(field, "missing"), (field, "nulled")]
    return _unpivot(ok.agg(*aggs), "airports", keys)


def _unpivot(one_row: DataFrame, dataset: str, keys: list[tuple[str, str]]) -> DataFrame:
    cells = [F.struct(F.lit(f).alias("field"), F.lit(i).alias("issue"),
                      F.coalesce(F.col(f"`{f}|{i}`"), F.lit(0)).cast("bigint").alias("n")) for f, i in keys]
    return one_row.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*cells)))


def quality_issues(booking_lines: DataFrame, airport_classified: DataFrame) -> DataFrame:
    out = booking_quality_counts(booking_lines).unionByName(airport_quality_counts(airport_classified))
    return out.where(F.col("n") > 0)
