"""Booking jobs against their SQL, and histories and restated reports against plain Python."""

from __future__ import annotations

import collections

import pytest
from comparing import assert_same_rows, duck

from flightlegs.operators.bookings import classify_booking_lines, facts_from_classified
from flightlegs.operators.latest import latest_leg_status
from flightlegs.plans import bookings as B
from flightlegs.plans import bookings_sql as S
from flightlegs.schemas import LEG_KEY
from flightlegs.sources.tables import read_booking_lines, read_passenger_legs


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("job, sql", [(B.daily_route_load_factor, S.DAILY_ROUTE_LOAD_FACTOR_SQL),
                                      (B.double_booked_passengers, S.DOUBLE_BOOKED_PASSENGERS_SQL),
                                      (B.booking_curve_by_country, S.BOOKING_CURVE_BY_COUNTRY_SQL)])
def test_job_matches_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same_rows(job(spark, folder).collect(), duck(folder).execute(sql).fetchall(), job.__name__)


def test_status_history_has_no_gaps_and_ends_in_the_latest_status(spark, medium):
    periods = collections.defaultdict(list)
    for r in B.leg_status_history(spark, medium).collect():
        periods[tuple(r[k] for k in LEG_KEY)].append((r.valid_from, r.valid_to, r.booking_status))
    feed = facts_from_classified(classify_booking_lines(read_booking_lines(spark, medium), keep=["line"]))
    latest = latest_leg_status(read_passenger_legs(spark, medium).unionByName(feed)).collect()
    assert len(latest) == len(periods)
    for r in latest:
        spans = sorted(periods[tuple(r[k] for k in LEG_KEY)])
        assert spans[-1][1:] == (None, r.booking_status)
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(spans, spans[1:]))


def test_restated_report_lists_differences(spark, medium):
    rows = B.restate_published_report(spark, medium).collect()
    assert rows and all(r.change == r.restated - r.published != 0 for r in rows)
