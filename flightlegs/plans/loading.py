"""Batch loads: raw lines in, typed tables and reject tables out.

Tables live in a database whose location is a folder below the shared
checkpoint folder (``flightlegs.session.run_folder``) unless a database is
given. The fact and airport tables must be declared before a load
(``declare_tables``); the reject tables are created by the load if needed.

A load classifies each line once, into a staged table from which both outputs
are written. Loaded tables are clustered as reports read them: facts by arrival
and destination, airports by code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.operators.airports import (
    airport_rejects_from_classified,
    airports_from_classified,
    classify_airport_lines,
)
from flightlegs.operators.bookings import (
    classify_booking_lines,
    facts_from_classified,
    rejects_from_classified,
)
from flightlegs.operators.clustering import cluster_by_arrival
from flightlegs.operators.staging import StagedTables
from flightlegs.functions.zones import known_zone_names
from flightlegs.plans.common import prepare
from flightlegs.schemas import AIRPORT_DDL, DEFAULT_RELEASE, FACT_DDL
from flightlegs.session import many_small_files, run_folder
from flightlegs.sources.feeds import select_feed_files
from flightlegs.sources.tables import airport_release_lines, read_airport_text, read_booking_lines, read_booking_text


class TableNotDeclared(RuntimeError):
    """A load was asked to overwrite a table that was never declared."""


def new_database(spark: SparkSession, name: str = "load") -> str:
    """Create a database in a fresh folder below the shared folder."""
    db = f"flightlegs_{name}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db


def declare_tables(spark: SparkSession, database: str) -> None:
    """Declare the empty fact and airport tables (no-op when they exist)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.bookings ({FACT_DDL}) USING parquet "
              "COMMENT 'one row per event x passenger x flight leg'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.airports ({AIRPORT_DDL}) USING parquet "
              "COMMENT 'airport dimension'")


def _require(spark: SparkSession, table: str) -> None:
    if not spark.catalog.tableExists(table):
        raise TableNotDeclared(f"table {table} was never declared; run declare_tables first")


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace the contents of an existing table (positional, like INSERT)."""
    _require(df.sparkSession, table)
    df.write.insertInto(table, overwrite=True)


def write_reject_table(df: DataFrame, table: str) -> None:
    """Create ``table`` if needed and replace its contents."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def classified_compact(lines: DataFrame, policy: str = "coded") -> DataFrame:
    """Each line's outcome, typed; only rejected lines keep their text."""
    return classify_booking_lines(lines, policy, keep=["line"]).select(
        F.when(F.col("error").isNotNull(), F.col("line")).alias("line"), "error", "event_time", "passengers", "legs")


def load_bookings(spark: SparkSession, lines: DataFrame, database: str, policy: str = "coded") -> None:
    """Clean booking lines into ``<db>.bookings``, clustered by arrival, and ``<db>.bookings_error``."""
    _require(spark, f"{database}.bookings")
    compact = StagedTables(spark, "classified").write(classified_compact(lines, policy))
    overwrite_table(cluster_by_arrival(facts_from_classified(compact)), f"{database}.bookings")
    write_reject_table(rejects_from_classified(compact), f"{database}.bookings_error")


def load_airports(spark: SparkSession, lines: DataFrame, database: str) -> None:
    """Clean airport lines into ``<db>.airports``, ordered by code, and ``<db>.airports_error``."""
    _require(spark, f"{database}.airports")
    classified = StagedTables(spark, "classified").write(
        classify_airport_lines(lines, known_zone_names(spark), keep=["line"]))
    overwrite_table(airports_from_classified(classified).repartitionByRange("iata", "airport_id")
                    .sortWithinPartitions("iata"), f"{database}.airports")
    write_reject_table(airport_rejects_from_classified(classified), f"{database}.airports_error")


def _loaded_bookings(spark: SparkSession, folder: str, policy: str = "coded",
                     pattern: str | None = None) -> str:
    prepare(spark)
    db = new_database(spark, "bookings")
    declare_tables(spark, db)
    lines = read_booking_lines(spark, folder)
    if pattern is not None:
        lines = select_feed_files(lines, pattern)
    load_bookings(spark, lines, db, policy)
    return db


def _loaded_airports(spark: SparkSession, folder: str, release: str) -> str:
    prepare(spark)
    db = new_database(spark, "airports")
    declare_tables(spark, db)
    load_airports(spark, airport_release_lines(spark, folder, release), db)
    return db


def load_booking_events(spark: SparkSession, folder: str) -> DataFrame:
    """All booking lines cleaned into the fact table (read back)."""
    return spark.table(f"{_loaded_bookings(spark, folder)}.bookings")


def reject_booking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The bookings error table written by the load (read back)."""
    prepare(spark)
    table = f"{new_database(spark, 'bookings')}.bookings_error"
    write_reject_table(rejects_from_classified(classify_booking_lines(read_booking_lines(spark, folder), keep=["line"])),
                       table)
    return spark.table(table)


def load_booking_events_documented(spark: SparkSession, folder: str) -> DataFrame:
    """The booking load under the documented validation policy."""
    return spark.table(f"{_loaded_bookings(spark, folder, policy='documented')}.bookings")


def load_booking_glob(spark: SparkSession, folder: str,
                      pattern: str = "landing/bookings/2025/0[6-8]/*/*.json") -> DataFrame:
    """The booking load over the feed files matching a path pattern."""
    return spark.table(f"{_loaded_bookings(spark, folder, pattern=pattern)}.bookings")


def load_airport_file(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """One airport release cleaned into the airport table (read back)."""
    return spark.table(f"{_loaded_airports(spark, folder, release)}.airports")


def reject_airport_lines(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE) -> DataFrame:
    """The airports error table written by the load (read back)."""
    return spark.table(f"{_loaded_airports(spark, folder, release)}.airports_error")


def load_airport_files(spark: SparkSession, paths: str | list[str], database: str) -> None:
    """Load a headerless airport file (``.csv``, ``.dat``) from storage, one line per airport."""
    prepare(spark)
    load_airports(spark, read_airport_text(spark, paths), database)


def load_booking_files(spark: SparkSession, paths: str | list[str], database: str, policy: str = "coded",
                       glob_filter: str | None = None) -> None:
    """Load raw feed files (JSON Lines) from folders, globs or storage URIs.

    Every line is read as text, blank lines included, and goes to exactly one
    of ``<database>.bookings`` or ``<database>.bookings_error``. Folders are
    read recursively; ``glob_filter`` restricts file names (e.g. ``*.json``).
    """
    prepare(spark)
    with many_small_files(spark):
        lines = read_booking_text(spark, paths, recursive=True, glob_filter=glob_filter)
        load_bookings(spark, lines, database, policy)
