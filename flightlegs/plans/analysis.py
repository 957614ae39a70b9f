"""Analysis jobs over the loaded facts (and one airport release)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.operators import analytics as A
from flightlegs.operators import report as R
from flightlegs.operators.latest import dedupe_exact_duplicates
from flightlegs.operators.latest import latest_leg_status as latest_rows
from flightlegs.plans.common import airports_of, facts_of, latest_facts_of, prepare
from flightlegs.schemas import DEFAULT_RELEASE


def latest_leg_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's most recent row per flight leg."""
    prepare(spark)
    return latest_rows(facts_of(spark, folder))


def dedupe_exact_duplicate_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fact rows with how many times each occurs."""
    prepare(spark)
    return dedupe_exact_duplicates(facts_of(spark, folder))


def route_monthly_passengers(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return A.route_monthly_passengers(facts_of(spark, folder))


def flight_passenger_counts(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return A.flight_passenger_counts(latest_facts_of(spark, folder))


def cancellation_rate_by_country(spark: SparkSession, folder: str, first_day: str = "2024-01-01",
                                 last_day: str = "2024-12-31", release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return A.cancellation_rate_by_country(latest_facts_of(spark, folder), airports_of(spark, folder, release),
                                          first_day, last_day)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return A.status_transitions(facts_of(spark, folder))


def booking_lead_time_quantiles(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return A.booking_lead_time_quantiles(facts_of(spark, folder), airports_of(spark, folder, release))


def hub_connections(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return A.hub_connections(latest_facts_of(spark, folder), airports_of(spark, folder, release))


def passenger_trips(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return A.passenger_trips(latest_facts_of(spark, folder))


def new_routes_between_periods(spark: SparkSession, folder: str,
                               period_a: tuple[str, str] = ("2023-01-01", "2023-12-31"),
                               period_b: tuple[str, str] = ("2024-01-01", "2024-12-31")) -> DataFrame:
    prepare(spark)
    return A.new_routes_between_periods(facts_of(spark, folder), period_a, period_b)


def frequent_travelers(spark: SparkSession, folder: str, year: int = 2024, threshold: int = 6) -> DataFrame:
    prepare(spark)
    return A.frequent_travelers(latest_facts_of(spark, folder), year, threshold)


def hub_departure_hour_profile(spark: SparkSession, folder: str, first_day: str = "2024-01-01",
                               last_day: str = "2024-12-31", release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return A.hub_departure_hour_profile(facts_of(spark, folder), airports_of(spark, folder, release),
                                        first_day, last_day)


def daily_count_anomalies(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    pairs = R.counted_pairs(facts_of(spark, folder), airports_of(spark, folder, release), "19000101", "99991231")
    daily = pairs.groupBy("local_arrival_date", "destination_country").agg(F.count(F.lit(1)).alias("passengers"))
    return A.daily_count_anomalies(daily)


def airline_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    facts = facts_of(spark, folder)
    return A.airline_status_mix(facts, latest_rows(facts))


def orphan_airport_codes(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return A.orphan_airport_codes(facts_of(spark, folder), airports_of(spark, folder, release))


def duplicate_iata_codes(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return A.duplicate_iata_codes(airports_of(spark, folder, release))


def leg_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return A.leg_time_anomalies(facts_of(spark, folder))


def passenger_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return A.passenger_attribute_conflicts(facts_of(spark, folder))
