"""The whole batch job from raw files to the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlegs.operators import report as R
from flightlegs.operators.latest import latest_leg_status
from flightlegs.plans import exports, loading
from flightlegs.plans.common import prepare
from flightlegs.session import run_folder


def report_from_files(spark: SparkSession, bookings: str | list[str], airports: str | list[str], start: str, end: str,
                      report_path: str | None = None, database: str | None = None) -> DataFrame:
    """Load a folder of booking files and an airport file, and report on them.

    Writes the tables ``bookings`` and ``airports`` of ``database``, each with
    its ``_error`` table of rejected lines, and the ordered destination report
    as one CSV file with a header at ``report_path``. A passenger counts once
    per flight leg, if the latest status is confirmed; so copies of files, and
    the order in which they are read, change nothing.
    """
    prepare(spark)
    database = database or loading.new_database(spark, "batch")
    loading.declare_tables(spark, database)
    loading.load_booking_files(spark, bookings, database)
    loading.load_airport_files(spark, airports, database)
    legs = latest_leg_status(spark.table(f"{database}.bookings"))
    pairs = R.counted_pairs(legs, spark.table(f"{database}.airports"), start, end)
    path = report_path or run_folder(spark, "report-csv")
    exports.save_report_csv(R.destination_report(pairs), path)
    return exports.read_report_csv(spark, path)
