"""Readers for the raw and loaded tables, and feed-file selection."""

from flightlegs.sources.feeds import feed_day_prefix, glob_to_regex, select_feed_files, select_landing_day
from flightlegs.sources.tables import (
    airport_release_lines,
    read_airport_lines,
    read_booking_lines,
    read_booking_text,
    read_passenger_legs,
)

__all__ = [
    "read_booking_lines", "read_booking_text", "read_passenger_legs", "read_airport_lines",
    "airport_release_lines", "glob_to_regex", "select_feed_files", "select_landing_day",
    "feed_day_prefix",
]
