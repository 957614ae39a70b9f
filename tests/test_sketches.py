"""Approximate and sampled jobs against their stated error bounds."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from flightlegs.plans import analysis, network, reporting
from flightlegs.sources.tables import read_passenger_legs


def test_approx_distinct_within_bounds(spark, medium):
    exact = {(r.destination_country, r.season): r.passengers
             for r in reporting.distinct_passengers_per_country(spark, medium).collect()}
    got = {(r.destination_country, r.season): (r.passenger_legs, r.passengers_est)
           for r in network.approx_distinct_passengers_per_country(spark, medium).collect()}
    assert set(got) == set(exact)
    for key, (_, est) in got.items():
        true = exact[key]
        if true <= 100:
            assert est == true
        assert abs(est - true) <= 0.05 * true


def test_approx_quantiles_within_rank_error(spark, medium):
    from flightlegs.operators.analytics import lead_days
    from flightlegs.plans.common import airports_of, facts_of
    values = {}
    for r in lead_days(facts_of(spark, medium), airports_of(spark, medium)).collect():
        values.setdefault(r.destination_country, []).append(r.lead_days)
    for r in network.approx_lead_time_quantiles(spark, medium).collect():
        xs = sorted(values[r.destination_country])
        n = len(xs)
        assert r.legs == n
        for p, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert v in xs
            lo = xs.index(v)
            hi = n - 1 - xs[::-1].index(v)
            target = p * (n - 1)
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_exact_quantiles_match_interpolation(spark, medium):
    from flightlegs.operators.analytics import lead_days
    from flightlegs.plans.common import airports_of, facts_of
    values = {}
    for r in lead_days(facts_of(spark, medium), airports_of(spark, medium)).collect():
        values.setdefault(r.destination_country, []).append(r.lead_days)

    def q(xs, p):
        xs = sorted(xs)
        pos = p * (len(xs) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])

    for r in analysis.booking_lead_time_quantiles(spark, medium).collect():
        xs = values[r.destination_country]
        assert r.legs == len(xs)
        assert abs(r.p50_days - q(xs, 0.5)) < 1e-9 and abs(r.p90_days - q(xs, 0.9)) < 1e-9


def test_heavy_hitters_bounds(spark, medium):
    exact = {r.destination_country: r.passengers
             for r in reporting.top_countries_in_range(spark, medium, "20240101", "20241231", 10_000).collect()}
    total = sum(exact.values())
    got = {r.destination_country: r.passengers_est for r in network.approx_top_destinations(spark, medium).collect()}
    for country, n in exact.items():
        if n >= 0.01 * total:
            assert country in got
        if n < 0.005 * total:
            assert country not in got
    for country, est in got.items():
        assert abs(est - exact[country]) <= 0.005 * total


def test_sample_is_reproducible_and_proportional(spark, medium):
    a = network.stratified_leg_sample(spark, medium, 0.2, seed=3)
    b = network.stratified_leg_sample(spark, medium, 0.2, seed=3)
    assert collections.Counter(map(tuple, a.collect())) == collections.Counter(map(tuple, b.collect()))
    sizes = {r.booking_status: r["count"] for r in read_passenger_legs(spark, medium)
             .groupBy("booking_status").count().collect()}
    got = {r.booking_status: r["count"] for r in a.groupBy("booking_status").count().collect()}
    for status, n in sizes.items():
        if n * 0.2 >= 100:
            assert abs(got.get(status, 0) - n * 0.2) <= 4 * math.sqrt(n * 0.2 * 0.8)
    assert a.where(F.col("uci").isNull()).count() == 0
