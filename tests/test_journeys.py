"""New routes, airports as booked and the leg store equal plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from comparing import assert_same_rows
from flightlegs.operators.as_of import release_starts, with_airports_as_of
from flightlegs.operators.journeys import journeys, new_route_candidates
from flightlegs.operators.latest import latest_leg_status
from flightlegs.plans.common import airports_of, facts_of, latest_facts_of
from flightlegs.plans.leg_store import leg_store_by_leg, mark_latest, store_by_leg
from flightlegs.plans.loading import new_database
from flightlegs.schemas import FACT_COLUMNS
from flightlegs.session import configure_session

DAY = dt.timedelta(days=1)


def plain_journeys(legs):
    """Lists of legs per journey, by a loop over each passenger's legs."""
    by_passenger = defaultdict(list)
    for leg in legs:
        by_passenger[leg.uci].append(leg)
    for uci, own in by_passenger.items():
        own.sort(key=lambda x: (x.departure_date, x.arrival_date, x.operating_airline, x.origin_airport, x.destination_airport))
        journey = []
        for leg in own:
            if journey and not (journey[-1].destination_airport == leg.origin_airport
                                and dt.timedelta(0) <= leg.departure_date - journey[-1].arrival_date <= DAY):
                yield uci, journey
                journey = []
            journey.append(leg)
        yield uci, journey


def test_new_route_candidates(spark, medium):
    configure_session(spark)
    latest, airports = latest_facts_of(spark, medium), airports_of(spark, medium)
    legs = [r for r in latest.collect() if r.booking_status == "CONFIRMED" and None not in (
        r.origin_airport, r.destination_airport, r.departure_date, r.arrival_date)]
    codes = defaultdict(set)
    for row in airports.collect():
        codes[row.iata].add(row.country)
    home = {code for code, countries in codes.items() if code and "Netherlands" in countries}

    def in_range(time):
        return dt.datetime(2024, 1, 1) <= time < dt.datetime(2025, 1, 1)
    served = {x.destination_airport for x in legs if x.operating_airline == "KL" and x.origin_airport in home
              and in_range(x.departure_date)}
    total, connecting, passengers = Counter(), Counter(), defaultdict(set)
    for uci, journey in plain_journeys(legs):
        last = journey[-1].destination_airport
        if journey[0].origin_airport in home and last not in home | served and in_range(journey[0].departure_date):
            total[last] += 1
            connecting[last] += len(journey) > 1
            passengers[last].add(uci)
    want = [(code, country, n, connecting[code], len(passengers[code])) for code, n in total.items()
            for country in codes.get(code, ())]
    got = new_route_candidates(latest, airports, "20240101", "20241231").collect()
    assert_same_rows(got, want)
    assert want


def test_a_passenger_with_most_legs_is_spread_over_tasks(spark):
    configure_session(spark)
    start = dt.datetime(2024, 1, 1)
    rows = [("hot", "KL", "AB"[i % 2], "AB"[1 - i % 2], start + i * DAY / 4, start + i * DAY / 4 + DAY / 12) for i in range(20_000)]
    rows += [("x", "KL", "A", "B", start, start + DAY / 12), ("x", "KL", "C", "D", start + DAY / 8, start + DAY / 4)]
    legs = spark.createDataFrame(rows, "uci string, operating_airline string, origin_airport string, "
                                       "destination_airport string, departure_date timestamp, arrival_date timestamp")
    assert sorted((r.uci, r.first_origin, r.last_destination, r.legs) for r in journeys(legs).collect()) == [
        ("hot", "A", "A", 20_000), ("x", "A", "B", 1), ("x", "C", "D", 1)]


def test_airports_as_booked(spark):
    configure_session(spark)
    assert [name for _, name in release_starts(["2025-03", "2024-09", "2024-13", "new", None, "2025-03"])] == ["2024-09", "2025-03"]
    times = [dt.datetime(2024, 8, 31, 23, 59, 59, 999999), dt.datetime(2024, 9, 1), dt.datetime(2025, 2, 28), dt.datetime(2025, 3, 1)]
    facts = spark.createDataFrame([(t, o, d) for t in times for o, d in [("AAA", "BBB"), (None, "AAA")]],
                                  "timestamp timestamp, origin_airport string, destination_airport string")
    rows = [("2024-09", "AAA", "old A", "X", "UTC"), ("2025-03", "AAA", "new A", "X", "UTC"), ("2025-03", "AAA", "twin", "Y", None),
            ("2024-09", "BBB", "old B", "Z", None), ("2024-13", "BBB", "never", "Z", None)]
    airports = spark.createDataFrame(rows, "release string, iata string, name string, country string, timezone_string string")

    def matches(release, code):
        return [r for r in rows if r[0] == release and r[1] == code] or [(None,) * 5]
    want = []
    for t, o, d in facts.collect():
        release = None if t < times[1] else "2024-09" if t < times[3] else "2025-03"
        want += [(t, o, d, release, a[2], a[3], b[2], b[3], b[4]) for a in matches(release, o) for b in matches(release, d)]
    assert_same_rows(with_airports_as_of(facts, airports).collect(), want)


def test_leg_store(spark, small):
    configure_session(spark)
    stored = leg_store_by_leg(spark, small)
    assert_same_rows(stored.drop("is_latest").collect(), facts_of(spark, small).collect())
    assert_same_rows(stored.where("is_latest").select(*FACT_COLUMNS).collect(), latest_facts_of(spark, small).collect())

    table = f"{new_database(spark, 'legs')}.in_buckets"
    store_by_leg(facts_of(spark, small), table, rows_per_bucket=1000)
    for query in (mark_latest(spark.table(table)), latest_leg_status(spark.table(table))):
        assert "Exchange" not in query._jdf.queryExecution().executedPlan().toString()
