"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from flightlegs.functions.calendar import local_date, season_of, utc_day_bounds, weekday_of
from flightlegs.functions.geo import haversine_km
from flightlegs.functions.timestamps import EVENT_TIME_PATTERN, parse_event_time
from flightlegs.functions.zones import known_zone_names

__all__ = [
    "EVENT_TIME_PATTERN", "parse_event_time", "local_date", "season_of", "weekday_of",
    "utc_day_bounds", "haversine_km", "known_zone_names",
]
