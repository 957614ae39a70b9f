"""Report jobs against expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from comparing import assert_same_rows, duck

from flightlegs.plans import exports, loading, reporting
from flightlegs.plans import report_sql as S

CASES = [
    (reporting.destination_report, S.DESTINATION_REPORT_SQL),
    (reporting.destination_report_latest_status, S.LATEST_STATUS_REPORT_SQL),
    (reporting.daily_country_counts, S.DAILY_COUNTRY_COUNTS_SQL),
    (reporting.country_demographics, S.COUNTRY_DEMOGRAPHICS_SQL),
    (reporting.top_countries_in_range, S.TOP_COUNTRIES_IN_RANGE_SQL),
    (reporting.distinct_passengers_per_country, S.DISTINCT_PASSENGERS_PER_COUNTRY_SQL),
    (reporting.passenger_km_per_country, S.PASSENGER_KM_PER_COUNTRY_SQL),
    (reporting.country_month_rollup, S.COUNTRY_MONTH_ROLLUP_SQL),
    (reporting.country_weekday_pivot, S.COUNTRY_WEEKDAY_PIVOT_SQL),
    (reporting.age_band_distribution, S.AGE_BAND_DISTRIBUTION_SQL),
    (reporting.top_routes_per_season, S.TOP_ROUTES_PER_SEASON_SQL),
    (reporting.season_weekday_top_countries, S.SEASON_WEEKDAY_TOP_COUNTRIES_SQL),
    (reporting.weekday_share_within_season, S.WEEKDAY_SHARE_WITHIN_SEASON_SQL),
    (reporting.destination_report_by_origin_country, S.REPORT_BY_ORIGIN_COUNTRY_SQL),
    (reporting.compare_report_periods, S.COMPARE_REPORT_PERIODS_SQL),
    (reporting.destination_growth_year_over_year, S.GROWTH_YEAR_OVER_YEAR_SQL),
    (reporting.report_dropout_reasons, S.DROPOUT_REASONS_SQL),
    (reporting.enrich_legs_local_arrival, S.ENRICHED_LEGS_SQL),
    (exports.monthly_report_backfill, S.MONTHLY_REPORT_SQL),
    (exports.export_report_csv, S.DESTINATION_REPORT_SQL),
    (loading.load_airport_file, S.CLEAN_AIRPORTS_SQL),
    (loading.reject_airport_lines, S.REJECTED_AIRPORT_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert got or expected is not None
    assert_same_rows(got, expected, job.__name__)
