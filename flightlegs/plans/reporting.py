"""Destination report jobs over the loaded facts and one airport release."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.operators import report as R
from flightlegs.plans.common import airports_of, facts_of, latest_facts_of, prepare
from flightlegs.schemas import DEFAULT_RELEASE, FACT_COLUMNS
from flightlegs.session import run_folder

DEFAULT_START, DEFAULT_END = "20240101", "20241231"


def _pairs(spark, folder, start, end, release, latest=False, **kw) -> DataFrame:
    facts = latest_facts_of(spark, folder) if latest else facts_of(spark, folder)
    return R.counted_pairs(facts, airports_of(spark, folder, release), start, end, **kw)


def destination_report(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    """Confirmed KL passengers from the Netherlands per season, weekday and country."""
    prepare(spark)
    return R.destination_report(_pairs(spark, folder, start, end, release))


def destination_report_latest_status(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                                     end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    """The report counting each passenger once per leg, by the leg's latest row."""
    prepare(spark)
    return R.destination_report(_pairs(spark, folder, start, end, release, latest=True))


def daily_country_counts(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.daily_country_counts(_pairs(spark, folder, start, end, release))


def country_demographics(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.country_demographics(_pairs(spark, folder, start, end, release))


def top_countries_in_range(spark: SparkSession, folder: str, start: str = "20240601", end: str = "20240831",
                           k: int = 10, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.top_countries(_pairs(spark, folder, start, end, release), k)


def season_weekday_top_countries(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                                 end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.season_weekday_top_countries(destination_report(spark, folder, start, end, release))


def weekday_share_within_season(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                                end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.weekday_share_within_season(destination_report(spark, folder, start, end, release))


def destination_report_by_origin_country(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                                         end: str = DEFAULT_END, release: str = DEFAULT_RELEASE,
                                         airline: str = "KL") -> DataFrame:
    prepare(spark)
    pairs = _pairs(spark, folder, start, end, release, airline=airline, origin_country=None)
    return R.destination_report_by_origin_country(pairs)


def compare_report_periods(spark: SparkSession, folder: str, range_a: tuple[str, str] = ("20230101", "20231231"),
                           range_b: tuple[str, str] = ("20240101", "20241231"),
                           release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    a = destination_report(spark, folder, *range_a, release)
    b = destination_report(spark, folder, *range_b, release)
    return R.compare_periods(a, b)


def distinct_passengers_per_country(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                                    end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.distinct_passengers_per_country(_pairs(spark, folder, start, end, release))


def passenger_km_per_country(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.passenger_km_per_country(_pairs(spark, folder, start, end, release))


def country_month_rollup(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.country_month_rollup(_pairs(spark, folder, start, end, release))


def country_weekday_pivot(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.country_weekday_pivot(_pairs(spark, folder, start, end, release))


def age_band_distribution(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.age_band_distribution(_pairs(spark, folder, start, end, release))


def top_routes_per_season(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.top_routes_per_season(_pairs(spark, folder, start, end, release))


def destination_growth_year_over_year(spark: SparkSession, folder: str,
                                      release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.growth_year_over_year(_pairs(spark, folder, None, None, release))


def report_dropout_reasons(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END, release: str = DEFAULT_RELEASE) -> DataFrame:
    prepare(spark)
    return R.dropout_reasons(facts_of(spark, folder), airports_of(spark, folder, release), start, end)


def _month_span(first: str, last: str) -> tuple[str, str]:
    y1, m1 = (int(x) for x in first.split("-"))
    y2, m2 = (int(x) for x in last.split("-"))
    nxt = dt.date(y2 + (m2 == 12), m2 % 12 + 1, 1)
    end = nxt - dt.timedelta(days=1)
    return f"{y1:04d}{m1:02d}01", end.strftime("%Y%m%d")


def monthly_report_rows(spark: SparkSession, folder: str, first_month: str = "2023-01",
                        last_month: str = "2024-12", release: str = DEFAULT_RELEASE) -> DataFrame:
    """Every month's destination report in one pass, tagged ``report_month``.

    A month's report covers facts whose UTC arrival date lies in the month;
    one aggregation keyed by the UTC arrival month computes all of them.
    """
    prepare(spark)
    start, end = _month_span(first_month, last_month)
    return R.monthly_reports(_pairs(spark, folder, start, end, release))


def months_between(first_month: str, last_month: str) -> list[str]:
    """All months of a span, ends included, as ``YYYY-MM``."""
    first, last = (int(y) * 12 + int(m) - 1 for y, m in (first_month.split("-"), last_month.split("-")))
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(first, last + 1)]


def enrich_legs_local_arrival(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE,
                              path: str | None = None) -> DataFrame:
    """Every fact row with its destination's country, zone and local calendar.

    The rows are stored as a table at ``path`` (a new one by default), which
    is returned.
    """
    prepare(spark)
    dest = (R.destination_airports(airports_of(spark, folder, release))
            .select("destination_airport", "destination_country", "timezone_string"))
    rows = R.with_local_calendar(facts_of(spark, folder).join(dest, "destination_airport"))
    target = path or run_folder(spark, "enriched-legs")
    rows.select(*FACT_COLUMNS, "destination_country", "timezone_string", "local_arrival_date", "season",
                "weekday").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("dt", "F", "R")]
