"""Booking and airport loads against a plain-Python statement of the rules."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
import rules_python as R
from comparing import assert_same_rows

from flightlegs.functions.zones import known_zone_names
from flightlegs.operators.airports import classify_airport_lines
from flightlegs.operators.bookings import classify_booking_lines, facts_from_classified
from flightlegs.operators.quality import booking_quality_counts
from flightlegs.plans import loading
from flightlegs.session import configure_session
from flightlegs.sources.tables import read_airport_lines, read_booking_lines


def _naive(rows):
    return [tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v
                  for v in r) for r in rows]


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("policy", ["coded", "documented"])
def test_booking_classification_matches_rules(spark, request, which, policy):
    configure_session(spark)
    lines = read_booking_lines(spark, request.getfixturevalue(which))
    rows = lines.select("line_id", "line").collect()
    got = {r.line_id: r.error for r in
           classify_booking_lines(lines, policy, keep=["line_id"]).select("line_id", "error").collect()}
    expected = {r.line_id: R.classify_line(r.line, policy)[0] for r in rows}
    assert got == expected
    facts = facts_from_classified(classify_booking_lines(lines, policy, keep=["line"])).collect()
    expected_facts = [f for r in rows for f in R.facts_of_line(r.line, policy)]
    assert collections.Counter(_naive(facts)) == collections.Counter(_naive(expected_facts))


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_airport_classification_matches_rules(spark, request, which):
    configure_session(spark)
    zones = known_zone_names(spark)
    lines = read_airport_lines(spark, request.getfixturevalue(which))
    for r in classify_airport_lines(lines, zones).collect():
        err, row = R.classify_airport_line(r.line, set(zones))
        assert r.error == err, r.line
        if row is not None:
            got = (r.airport_id, r.name, r.city, r.country, r.iata, r.icao, float(r.latitude),
                   float(r.longitude), float(r.altitude),
                   None if r.timezone_hours is None else float(r.timezone_hours),
                   r.dst, r.timezone_string, r.type, r.source)
            assert got == row, r.line


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_booking_quality_counts_match_rules(spark, request, which):
    configure_session(spark)
    lines = read_booking_lines(spark, request.getfixturevalue(which))
    got = {(r.field, r.issue): r.n for r in booking_quality_counts(lines).collect() if r.n}
    assert got == R.booking_quality([r.line for r in lines.select("line").collect()])


def test_lines_are_conserved_by_the_load(spark, medium):
    facts = loading.load_booking_events(spark, medium)
    rejects = loading.reject_booking_lines(spark, medium)
    lines = read_booking_lines(spark, medium)
    accepted = classify_booking_lines(lines, keep=[]).where("error IS NULL").count()
    assert accepted + rejects.count() == lines.count()
    assert facts.count() == sum(len(R.facts_of_line(r.line)) for r in lines.select("line").collect())


def test_load_requires_declared_table(spark, medium):
    configure_session(spark)
    db = loading.new_database(spark, "undeclared")
    with pytest.raises(loading.TableNotDeclared):
        loading.load_bookings(spark, read_booking_lines(spark, medium), db)


def test_rejects_keep_the_line_text_exactly(spark, medium):
    rejects = loading.reject_booking_lines(spark, medium).collect()
    lines = {r.line for r in read_booking_lines(spark, medium).select("line").collect()}
    assert rejects and all(r.json in lines for r in rejects)
    expected = sorted((r.json, r.error) for r in rejects)
    assert_same_rows([(j, e) for j, e in expected], [(j, R.classify_line(j)[0]) for j, _ in expected])
