"""Inputs shared by the jobs: facts, a release's airports, latest facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlegs.operators.airports import release_airports
from flightlegs.operators.latest import latest_leg_status
from flightlegs.operators.staging import StagedTables
from flightlegs.schemas import DEFAULT_RELEASE
from flightlegs.session import configure_session
from flightlegs.sources.tables import airport_release_lines, read_passenger_legs


def prepare(spark: SparkSession) -> SparkSession:
    return configure_session(spark)


def airports_of(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """The cleaned airport rows of one release.

    They are stored and read back, so that Spark knows their size when it
    chooses how to join them.
    """
    return StagedTables(spark, "airports").write(
        release_airports(spark, airport_release_lines(spark, folder, release)).coalesce(1))


def facts_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_passenger_legs(spark, folder)


def latest_facts_of(spark: SparkSession, folder: str) -> DataFrame:
    return latest_leg_status(read_passenger_legs(spark, folder))
