"""Incremental table maintenance: daily appends, resumable loads and merges.

Loads and merges replace whole partitions of catalog tables, so a rerun gives
the same table and everything else stays as it is.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.operators.airports import release_airports
from flightlegs.operators.bookings import classify_booking_lines, facts_from_classified, rejects_from_classified
from flightlegs.operators.latest import latest_leg_status
from flightlegs.operators.partitions import declare_partitioned, replace_partition
from flightlegs.operators.releases import airports_by_id, upsert_release
from flightlegs.operators.staging import StagedTables
from flightlegs.plans.common import prepare
from flightlegs.plans.loading import classified_compact, new_database
from flightlegs.schemas import AIRPORT_COLUMNS, FACT_COLUMNS, FACT_DDL
from flightlegs.session import remove_folder_we_made, run_folder
from flightlegs.sources.feeds import select_landing_day
from flightlegs.sources.tables import airport_release_lines, read_booking_lines, read_passenger_legs

EXISTING = "existing"


class PartitionedLoad:
    """Tables ``facts`` and ``rejects`` of a booking load, partitioned by what was loaded together.

    The lines of a partition are parsed once into a staged table, from which
    both outputs are written. Loading a partition again replaces it in both.
    """

    def __init__(self, spark: SparkSession, database: str, part: str):
        self.spark, self.part = spark, part
        self.stage = StagedTables(spark, "classified")
        self.facts_table, self.rejects_table = f"{database}.facts", f"{database}.rejects"
        declare_partitioned(spark, self.facts_table, FACT_DDL, part)
        declare_partitioned(spark, self.rejects_table, "json string, error string", part)

    def load(self, lines: DataFrame, name: str) -> None:
        compact = self.stage.write(classified_compact(lines), rolling=True)
        replace_partition(rejects_from_classified(compact).select("json", "error"), self.rejects_table, self.part, name)
        replace_partition(facts_from_classified(compact).select(*FACT_COLUMNS), self.facts_table, self.part, name)

    def facts(self) -> DataFrame:
        return self.spark.table(self.facts_table)

    def rejects(self) -> DataFrame:
        return self.spark.table(self.rejects_table)


# --- daily append -----------------------------------------------------------

def append_feed_day(lines: DataFrame, day: str, tables: PartitionedLoad) -> None:
    """Load the feed files that landed on ``day`` as partition ``day`` of the tables.

    A rerun for the same day replaces its earlier contribution, even if the
    files now hold only rejects or are gone. Other days are never rewritten.
    """
    day = dt.date.fromisoformat(day).isoformat()
    tables.load(select_landing_day(lines, day), day)


def append_booking_feed_day(spark: SparkSession, folder: str, day: str = "2025-06-01") -> DataFrame:
    """The fact table after adding one landing day's feed files to it."""
    prepare(spark)
    tables = PartitionedLoad(spark, new_database(spark, "daily"), "load_day")
    replace_partition(read_passenger_legs(spark, folder).select(*FACT_COLUMNS), tables.facts_table, "load_day", EXISTING)
    append_feed_day(read_booking_lines(spark, folder), day, tables)
    return tables.facts().select(*FACT_COLUMNS)


# --- resumable load -----------------------------------------------------------

class ResumableLoad(PartitionedLoad):
    """A booking load in numbered chunks of whole files, which table ``loaded_files`` records.

    A chunk's files are recorded after its facts and rejects are written. If
    the load stops before that, the next run loads a chunk of the same number,
    which replaces what was left behind.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database, "chunk")
        self.files_table = f"{database}.loaded_files"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.files_table} (feed_file string, chunk int) USING parquet")

    def waiting_files(self, lines: DataFrame) -> DataFrame:
        """Files not loaded yet, with when their first and last lines were received."""
        files = lines.groupBy("feed_file").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"),
                                               F.count("*").alias("n_lines"))
        return self.stage.write(files.join(self.spark.table(self.files_table), "feed_file", "left_anti"))

    def load_files(self, lines: DataFrame, files: DataFrame) -> None:
        chunk = (self.spark.table(self.files_table).agg(F.max("chunk")).first()[0] or 0) + 1
        self.load(lines.join(files, "feed_file", "left_semi"), f"{chunk:06d}")
        files.select("feed_file", F.lit(chunk)).coalesce(1).write.insertInto(self.files_table)


def arrival_spans(files: DataFrame, lines_per_chunk: int) -> list[tuple[dt.date, dt.date, dt.datetime]]:
    """Days on which files began to arrive, in order, in spans of about ``lines_per_chunk`` lines.

    A span has its first and last day and the time of its last line. Only a
    row per day comes to the driver.
    """
    days = (files.groupBy(F.to_date("first").alias("day")).agg(F.sum("n_lines").alias("n"), F.max("last").alias("last"))
            .orderBy("day").collect())
    spans, size = [], lines_per_chunk
    for row in days:
        if size >= lines_per_chunk:
            spans.append((row.day, row.day, row.last))
            size = 0
        spans[-1] = (spans[-1][0], row.day, max(spans[-1][2], row.last))
        size += row.n
    return spans


def resumable_booking_load(lines: DataFrame, tables: ResumableLoad, lines_per_chunk: int = 2_000_000,
                           max_chunks: int | None = None) -> bool:
    """Load the files that are not loaded yet, in order of arrival; return True when none is left.

    ``max_chunks`` stops the run early (for a time budget). A chunk only reads
    lines received while its files arrived, which Parquet statistics serve.
    """
    files = tables.waiting_files(lines)
    spans = arrival_spans(files, lines_per_chunk)
    for first, last, end in spans[:max_chunks]:
        received = F.col("received_at").between(F.lit(first).cast("timestamp"), F.lit(end))
        tables.load_files(lines.where(received), files.where(F.to_date("first").between(first, last)))
    return max_chunks is None or len(spans) <= max_chunks


def resume_booking_load(spark: SparkSession, folder: str, chunks: int = 4,
                        lines_per_chunk: int | None = None) -> DataFrame:
    """The booking load run in chunks, interrupted after one chunk and
    restarted to completion; returns the facts.

    Without ``lines_per_chunk`` the lines are cut into about ``chunks``
    chunks.
    """
    prepare(spark)
    tables = ResumableLoad(spark, new_database(spark, "resumable"))
    lines = read_booking_lines(spark, folder)
    if lines_per_chunk is None:
        lines_per_chunk = max(1, -(-lines.count() // chunks))
    resumable_booking_load(lines, tables, lines_per_chunk, max_chunks=1)
    resumable_booking_load(lines, tables, lines_per_chunk)
    return tables.facts().select(*FACT_COLUMNS)


# --- airport release merge ------------------------------------------------------

def release_rows(spark: SparkSession, folder: str, release: str) -> DataFrame:
    return airports_by_id(release_airports(spark, airport_release_lines(spark, folder, release), keep_line_no=True))


def merge_release_into(spark: SparkSession, table_path: str, newer: DataFrame, release: str) -> None:
    """Upsert ``newer`` (one row per id) into the airport table at ``table_path``."""
    current = spark.read.parquet(table_path)
    merged = upsert_release(current, newer.withColumn("release", F.lit(release)))
    staging = f"{table_path.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"
    merged.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(table_path)
    remove_folder_we_made(spark, staging)


def merge_airport_release(spark: SparkSession, folder: str, base_release: str = "2024-09",
                          new_release: str = "2025-03") -> DataFrame:
    """The airport table built from ``base_release`` with ``new_release`` merged in."""
    prepare(spark)
    table = run_folder(spark, "airports-merged")
    release_rows(spark, folder, base_release).withColumn("release", F.lit(base_release)) \
        .write.mode("overwrite").parquet(table)
    merge_release_into(spark, table, release_rows(spark, folder, new_release), new_release)
    return spark.read.parquet(table).select(*AIRPORT_COLUMNS, "release")


# --- current leg status -----------------------------------------------------------

NO_DEPARTURE = "none"


def _month() -> Column:
    return F.coalesce(F.date_format("departure_date", "yyyy-MM"), F.lit(NO_DEPARTURE)).alias("departure_month")


def _with_month(legs: DataFrame) -> DataFrame:
    """Rows in table order, dealt out so that a large month is written by many tasks."""
    return legs.select(*FACT_COLUMNS, _month()).repartitionByRange("departure_month", "uci")


def create_leg_state(facts: DataFrame, table: str) -> None:
    """Store the latest row of every leg in ``table``, partitioned by month of departure (UTC)."""
    declare_partitioned(facts.sparkSession, table, FACT_DDL, "departure_month")
    _with_month(latest_leg_status(facts)).write.insertInto(table, overwrite=True)


def merge_into_leg_state(new_rows: DataFrame, table: str) -> None:
    """Bring the state up to date with ``new_rows``; merging them again changes nothing.

    A leg keeps its departure, so only months in which new rows depart are
    read and written. Past months, most of a long history, stay as they are.
    """
    spark = new_rows.sparkSession
    stage = StagedTables(spark, "leg-changes")
    new = stage.write(latest_leg_status(new_rows))
    months = [row[0] for row in new.select(_month()).distinct().collect()]
    state = spark.table(table).where(F.col("departure_month").isin(months))
    merged = stage.write(_with_month(latest_leg_status(state.select(*FACT_COLUMNS).unionByName(new))))
    merged.write.insertInto(table, overwrite=True)


def upsert_current_leg_status(spark: SparkSession, folder: str) -> DataFrame:
    """State from the loaded facts, merged with every event of the feed."""
    prepare(spark)
    table = f"{new_database(spark, 'legs')}.leg_state"
    create_leg_state(read_passenger_legs(spark, folder), table)
    merge_into_leg_state(
        facts_from_classified(classify_booking_lines(read_booking_lines(spark, folder), keep=["line"])), table)
    return spark.table(table).select(*FACT_COLUMNS)
