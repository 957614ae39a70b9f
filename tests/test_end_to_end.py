"""The batch job end to end, and feed-file selection by pattern."""

from __future__ import annotations

import collections

import pytest

from flightlegs.operators import report as R
from flightlegs.operators.airports import release_airports
from flightlegs.plans import exports, loading
from flightlegs.sources.feeds import glob_to_regex, select_feed_files
from flightlegs.sources.tables import airport_release_lines, read_booking_lines


def test_end_to_end_equals_report_over_loaded_facts(spark, medium):
    got = exports.end_to_end_destination_report(spark, medium).collect()
    facts = loading.load_booking_events(spark, medium)
    airports = release_airports(spark, airport_release_lines(spark, medium, "2025-03"))
    expected = R.destination_report(R.counted_pairs(facts, airports, "20250501", "20251231")).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(map(tuple, expected))
    assert got


@pytest.mark.parametrize("pattern,path,match", [
    ("landing/bookings/2025/0[6-8]/*/*.json", "landing/bookings/2025/07/03/bookings-1.json", True),
    ("landing/bookings/2025/0[6-8]/*/*.json", "landing/bookings/2025/05/03/bookings-1.json", False),
    ("landing/bookings/2025/0[6-8]/*/*.json", "landing/bookings/2025/07/03/x/bookings-1.json", False),
    ("landing/bookings/2025/06", "landing/bookings/2025/06/01/a.json", True),
    ("landing/bookings/2025/06", "landing/bookings/2025/061/a.json", False),
    ("landing/bookings/2025/0?/01/*.{json,txt}", "landing/bookings/2025/09/01/a.txt", True),
    ("landing/bookings/2025/0?/01/*.{json,txt}", "landing/bookings/2025/09/01/a.JSON", False),
    ("landing/bookings/2025/0[!6]/01/*", "landing/bookings/2025/06/01/a.json", False),
])
def test_glob_to_regex(pattern, path, match):
    import re
    assert bool(re.match(glob_to_regex(pattern), path)) is match


def test_glob_selection_matches_feed_files(spark, medium):
    lines = read_booking_lines(spark, medium)
    files = {r.feed_file for r in select_feed_files(lines, "landing/bookings/2025/0[6-8]/*/*.json")
             .select("feed_file").distinct().collect()}
    everything = {r.feed_file for r in lines.select("feed_file").distinct().collect()}
    assert files == {f for f in everything if f.split("/")[3] in ("06", "07", "08") and f.startswith(
        "landing/bookings/2025/") and f.endswith(".json") and f.count("/") == 5}
    assert select_feed_files(lines, "landing/nothing/*").count() == 0
