"""Reading the input tables.

``folder`` holds one Parquet table per name (``<folder>/<name>.parquet``):

* ``booking_lines``  -- raw reservation event lines with their landing file.
* ``passenger_legs`` -- passenger-leg facts loaded from earlier feeds.
* ``airport_lines``  -- raw lines of the airport file releases.

Schemas are given explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.schemas import AIRPORT_LINE_SCHEMA, BOOKING_LINE_SCHEMA, FACT_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_booking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, feed_file, line_no, received_at, line``.

    Parsing lines takes far longer than reading them. So a table that is read
    in fewer parts than there are cores is dealt out to all of them; a larger
    one is left where it is.
    """
    lines = spark.read.schema(BOOKING_LINE_SCHEMA).parquet(table_path(folder, "booking_lines"))
    cores = spark.sparkContext.defaultParallelism
    return lines.repartition(cores, "line_id") if lines.rdd.getNumPartitions() < cores else lines


def read_passenger_legs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fact columns."""
    return spark.read.schema(FACT_SCHEMA).parquet(table_path(folder, "passenger_legs"))


def read_airport_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, release, line`` over all releases."""
    return spark.read.schema(AIRPORT_LINE_SCHEMA).parquet(table_path(folder, "airport_lines"))


def airport_release_lines(spark: SparkSession, folder: str, release: str) -> DataFrame:
    """Lines of one airport file release (the release filter reaches the scan)."""
    return read_airport_lines(spark, folder).where(F.col("release") == F.lit(release))


def read_booking_text(spark: SparkSession, paths: str | list[str], *, recursive: bool = False,
                      glob_filter: str | None = None) -> DataFrame:
    """Raw feed files as text, one row per line, blank lines kept. Only a line feed ends a line.

    ``paths`` may be folders, globs or distributed-storage URIs. Returns
    ``feed_file`` (the file's URI) and ``line``.
    """
    reader = spark.read.format("text").option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob_filter:
        reader = reader.option("pathGlobFilter", glob_filter)
    df = reader.load(paths)
    return df.select(F.col("_metadata.file_path").alias("feed_file"), F.col("value").alias("line"))


def read_airport_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw airport files as text: ``line``, one row per line, blank ones kept.

    A line feed ends a line, with a carriage return just before it.
    """
    return spark.read.text(paths, lineSep="\n").select(F.regexp_replace("value", r"\r\z", "").alias("line"))
