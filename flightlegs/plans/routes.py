"""Network planning: where new routes could go, and facts with the airports as they were when booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlegs.functions.zones import known_zone_names
from flightlegs.operators import journeys as J
from flightlegs.operators.airports import airports_from_classified, classify_airport_lines
from flightlegs.operators.as_of import with_airports_as_of
from flightlegs.operators.staging import StagedTables
from flightlegs.plans.common import airports_of, facts_of, latest_facts_of, prepare
from flightlegs.plans.reporting import DEFAULT_END, DEFAULT_START
from flightlegs.schemas import DEFAULT_RELEASE
from flightlegs.sources.tables import read_airport_lines


def new_route_candidates(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                         release: str = DEFAULT_RELEASE) -> DataFrame:
    """Airports that journeys from home lead to, but no nonstop flight of the home airline."""
    prepare(spark)
    return J.new_route_candidates(latest_facts_of(spark, folder), airports_of(spark, folder, release), start, end)


def legs_with_airports_as_booked(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with its airports as the release in force at booking time describes them."""
    prepare(spark)
    classified = classify_airport_lines(read_airport_lines(spark, folder), known_zone_names(spark), keep=["release", "line"])
    airports = StagedTables(spark, "airport-releases").write(airports_from_classified(classified, ["release"]).coalesce(1))
    return with_airports_as_of(facts_of(spark, folder), airports)
