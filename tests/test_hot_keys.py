"""Scans over a key holding most rows, split across many slices.

The legs here are made up for the test: one passenger has most of them.
"""

from __future__ import annotations

import collections
import datetime as dt
import random

from flightlegs.operators.analytics import passenger_trips, status_transitions
from flightlegs.schemas import FACT_SCHEMA
from flightlegs.session import configure_session


def _legs(seed: int = 11):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for uci, n in (("HOT", 3000), ("A", 7), ("B", 1), ("C", 40)):
        t = base
        for i in range(n):
            t += dt.timedelta(hours=rnd.choice([3, 10, 30, 60, 100]))
            dep = t
            arr = dep + dt.timedelta(hours=rnd.choice([1, 2, 5, -1]))
            status = rnd.choice(["CONFIRMED", "CONFIRMED", "CANCELLED", "WAITING_LIST"])
            rows.append((dep - dt.timedelta(days=20), uci, 30, "ADT", status, "KL",
                         rnd.choice(["AAA", "BBB", None]), rnd.choice(["CCC", "DDD"]), dep, arr))
            if i % 5 == 0:  # a revision of the same leg later
                rows.append((dep - dt.timedelta(days=2), uci, 30, "ADT", "CANCELLED", "KL", rows[-1][6],
                             rows[-1][7], dep, arr))
    return rows


def _brute_trips(rows):
    latest = {}
    for r in rows:
        key = (r[1], r[5], r[6], r[7], r[8])
        if key not in latest or r[0] > latest[key][0]:
            latest[key] = r
    by_uci = collections.defaultdict(list)
    for r in latest.values():
        if r[4] == "CONFIRMED":
            by_uci[r[1]].append(r)
    out = collections.Counter()
    for uci, legs in by_uci.items():
        legs.sort(key=lambda r: (r[8], r[9], (r[6] is not None, r[6] or ""), r[7]))
        trip, prev_max = None, None
        for r in legs:
            if prev_max is None or (r[8] - prev_max) > dt.timedelta(hours=48):
                if trip:
                    out[tuple(trip)] += 1
                trip = [uci, r[8], r[9], 0, r[6], r[7]]
            trip[2] = max(trip[2], r[9])
            trip[3] += 1
            trip[5] = r[7]
            prev_max = r[9] if prev_max is None else max(prev_max, r[9])
        out[tuple(trip)] += 1
    return out


def _brute_transitions(rows):
    hist = collections.defaultdict(set)
    for r in rows:
        hist[(r[1], r[5], r[6], r[7], r[8])].add((r[0], r[4]))
    out = collections.Counter()
    for items in hist.values():
        seq = sorted(items)
        for (_, a), (_, b) in zip(seq, seq[1:]):
            out[(a, b)] += 1
    return out


import pytest


@pytest.mark.parametrize("partitions", ["5", "13", "29"])
def test_hot_passenger_split_over_slices(spark, partitions):
    configure_session(spark)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                              "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = _legs()
        facts = spark.createDataFrame(rows, FACT_SCHEMA)
        from flightlegs.operators.latest import latest_leg_status
        got = collections.Counter(tuple(r) for r in passenger_trips(latest_leg_status(facts)).collect())
        assert got == _brute_trips(rows)
        got_t = collections.Counter({(r.from_status, r.to_status): r.transitions
                                     for r in status_transitions(facts).collect()})
        assert got_t == _brute_transitions(rows)
        for long_history in (0, 1):  # all legs in slices, and only those with revisions
            sliced = {(r.from_status, r.to_status): r.transitions
                      for r in status_transitions(facts, long_history).collect()}
            assert sliced == got_t
        plan = status_transitions(facts)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 2  # to the leg, then the counts of pairs
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
