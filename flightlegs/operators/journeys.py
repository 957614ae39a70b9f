"""Journeys: legs of one passenger that follow each other, and where they lead.

A leg continues the journey of the leg before it if it leaves the airport
where that one arrived, at most a day later. Legs are scanned in slices
(``flightlegs.operators.scans``), so a passenger with very many legs is spread
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.functions.calendar import in_utc_days
from flightlegs.operators.report import COUNTED_STATUS, HOME_AIRLINE, HOME_COUNTRY
from flightlegs.operators.scans import (
    carry_from_earlier_slices,
    join_on_slices,
    next_in_key,
    range_slices,
    slice_window,
)

LEG_ORDER = ["departure_date", "arrival_date", "operating_airline", "origin_airport", "destination_airport"]
LONGEST_STAY_HOURS = 24


def flown_legs(latest: DataFrame) -> DataFrame:
    """Legs whose latest status is confirmed, with both airports and both times."""
    return (latest.where(F.col("booking_status") == COUNTED_STATUS)
            .dropna(subset=["origin_airport", "destination_airport", "departure_date", "arrival_date"]))


def journeys(legs: DataFrame, longest_stay_hours: int = LONGEST_STAY_HOURS) -> DataFrame:
    """``uci, first_origin, last_destination, first_departure, legs`` for every journey."""
    sliced = range_slices(legs.select("uci", *LEG_ORDER), ["uci"], LEG_ORDER, "journey-legs")
    steps = next_in_key(sliced, ["uci"], LEG_ORDER, ["origin_airport", "departure_date"])
    stay = F.unix_micros("next_departure_date") - F.unix_micros("arrival_date")
    goes_on = (F.col("next_origin_airport") == F.col("destination_airport")) & stay.between(
        0, longest_stay_hours * 3_600_000_000)
    ends = steps.withColumn("_end", F.when(goes_on, 0).otherwise(1))
    before = slice_window(["uci"], LEG_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    carried = carry_from_earlier_slices(ends, ["uci"], F.col("_end"), F.sum)
    numbered = join_on_slices(ends, carried, ["uci"]).withColumn(
        "_journey", F.coalesce("_carry", F.lit(0)) + F.coalesce(F.sum("_end").over(before), F.lit(0)))
    order = F.struct(*LEG_ORDER)
    return numbered.groupBy("uci", "_journey").agg(
        F.min_by("origin_airport", order).alias("first_origin"),
        F.max_by("destination_airport", order).alias("last_destination"),
        F.min("departure_date").alias("first_departure"), F.count(F.lit(1)).alias("legs")).drop("_journey")


def home_codes(airports: DataFrame) -> DataFrame:
    """``code`` of the home country's airports."""
    return (airports.where((F.col("country") == HOME_COUNTRY) & F.col("iata").isNotNull())
            .select(F.col("iata").alias("code")).distinct())


def nonstop_destinations(legs: DataFrame, home: DataFrame, start: str, end: str) -> DataFrame:
    """``code`` of all airports that the home airline flies to from home without a stop."""
    own = legs.where((F.col("operating_airline") == HOME_AIRLINE) & in_utc_days(F.col("departure_date"), start, end))
    return (own.join(home.withColumnRenamed("code", "origin_airport"), "origin_airport", "left_semi")
            .select(F.col("destination_airport").alias("code")).distinct())


def new_route_candidates(latest: DataFrame, airports: DataFrame, start: str, end: str) -> DataFrame:
    """Where journeys from home lead that the home airline has no nonstop flight to.

    Returns ``destination_airport, destination_country, journeys,
    connecting_journeys, passengers`` for journeys that start in ``[start,
    end]`` (``yyyyMMdd``, UTC). An airport code of several countries has a row
    for each; codes that no airport has are left out.
    """
    legs, home = flown_legs(latest), home_codes(airports)
    known = home.unionByName(nonstop_destinations(legs, home, start, end)).distinct()
    away = (journeys(legs).where(in_utc_days(F.col("first_departure"), start, end))
            .join(home.withColumnRenamed("code", "first_origin"), "first_origin", "left_semi")
            .join(known.withColumnRenamed("code", "last_destination"), "last_destination", "left_anti"))
    counts = away.groupBy(F.col("last_destination").alias("destination_airport")).agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if(F.col("legs") > 1).alias("connecting_journeys"),
        F.count_distinct("uci").alias("passengers"))
    countries = airports.select(F.col("iata").alias("destination_airport"),
                                F.col("country").alias("destination_country")).distinct()
    return counts.join(countries, "destination_airport").select(
        "destination_airport", "destination_country", "journeys", "connecting_journeys", "passengers")
