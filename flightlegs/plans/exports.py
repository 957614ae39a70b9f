"""Writers: report CSV, JSON Lines outputs, clustered and partitioned fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlegs.operators import report as R
from flightlegs.operators.airports import (
    airport_rejects_from_classified,
    airports_from_classified,
    classify_airport_lines,
)
from flightlegs.operators.bookings import facts_from_classified, rejects_from_classified
from flightlegs.functions.zones import known_zone_names
from flightlegs.plans.common import airports_of, facts_of, prepare
from flightlegs.operators.clustering import cluster_by_arrival, spread_by_arrival
from flightlegs.operators.partitions import declare_partitioned, replace_partitions
from flightlegs.operators.staging import StagedTables
from flightlegs.plans.loading import classified_compact, declare_tables, load_airports, load_bookings, new_database
from flightlegs.plans.reporting import DEFAULT_END, DEFAULT_START, monthly_report_rows, months_between
from flightlegs.schemas import (
    AIRPORT_SCHEMA,
    DEFAULT_RELEASE,
    FACT_COLUMNS,
    FACT_SCHEMA,
    REPORT_SCHEMA,
    fact_schema_with,
)
from flightlegs.session import run_folder
from flightlegs.sources.tables import airport_release_lines, read_booking_lines, read_passenger_legs

MONTHLY_COLUMNS = "season string, weekday string, destination_country string, passengers_per_country bigint"

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def report_order() -> list:
    return [F.col("season").desc(), F.col("weekday").asc(),
            F.col("passengers_per_country").desc(), F.col("destination_country").asc()]


def save_report_csv(report: DataFrame, path: str) -> None:
    """Write the (small) ordered report as one CSV file with a header.

    Quotes inside values are doubled (RFC 4180) and spaces are kept, so all
    names read back unchanged. An earlier export in ``path`` is replaced.
    """
    (report.coalesce(1).sortWithinPartitions(*report_order())
     .write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(REPORT_SCHEMA).option("header", True)
            .option("quote", '"').option("escape", '"').csv(path))


def export_report_csv(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      release: str = DEFAULT_RELEASE, path: str | None = None) -> DataFrame:
    """Save the destination report as CSV and return the file read back."""
    prepare(spark)
    path = path or run_folder(spark, "report-csv")
    pairs = R.counted_pairs(facts_of(spark, folder), airports_of(spark, folder, release), start, end)
    save_report_csv(R.destination_report(pairs), path)
    return read_report_csv(spark, path)


def end_to_end_destination_report(spark: SparkSession, folder: str, start: str = "20250501",
                                  end: str = "20251231", release: str = DEFAULT_RELEASE,
                                  database: str | None = None, report_path: str | None = None) -> DataFrame:
    """Raw lines in; typed tables, rejects, and the report CSV out.

    Writes ``bookings``, ``bookings_error``, ``airports`` and
    ``airports_error`` into ``database`` (a new one by default), computes the
    destination report over the written tables and saves it as CSV.
    """
    prepare(spark)
    db = database or new_database(spark, "batch")
    declare_tables(spark, db)
    load_bookings(spark, read_booking_lines(spark, folder), db)
    load_airports(spark, airport_release_lines(spark, folder, release), db)
    pairs = R.counted_pairs(spark.table(f"{db}.bookings"), spark.table(f"{db}.airports"), start, end)
    report = R.destination_report(pairs)
    path = report_path or run_folder(spark, "report-csv")
    save_report_csv(report, path)
    return read_report_csv(spark, path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("timestampFormat", ISO_UTC).json(path)


def write_text_outputs(spark: SparkSession, folder: str, release: str = DEFAULT_RELEASE,
                       path: str | None = None) -> DataFrame:
    """Clean and rejected records of both loads as JSON Lines, one folder each.

    Returns ``dataset, outcome, records`` counted from the written folders.
    """
    prepare(spark)
    base = path or run_folder(spark, "text-outputs")
    b = StagedTables(spark, "classified").write(classified_compact(read_booking_lines(spark, folder)))
    a = classify_airport_lines(airport_release_lines(spark, folder, release), known_zone_names(spark),
                               keep=["line"])
    outputs = [
        ("bookings", "clean", facts_from_classified(b), FACT_SCHEMA),
        ("bookings", "rejected", rejects_from_classified(b), "json string, error string"),
        ("airports", "clean", airports_from_classified(a), AIRPORT_SCHEMA),
        ("airports", "rejected", airport_rejects_from_classified(a, "line"), "csv string, error string"),
    ]
    counts = []
    for dataset, outcome, df, schema in outputs:
        target = f"{base}/{dataset}/{outcome}"
        write_json_lines(df, target)
        back = spark.read.schema(schema).option("timestampFormat", ISO_UTC).json(target)
        counts.append(back.groupBy().agg(F.count(F.lit(1)).alias("records"))
                      .select(F.lit(dataset).alias("dataset"), F.lit(outcome).alias("outcome"), "records"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def clustered_leg_write(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Rewrite the facts sorted by ``arrival_date, destination_airport``.

    Range partitioning gives each output file its own, non-overlapping span
    of arrival times (adaptive execution may merge adjacent ranges, which
    keeps them ordered), and rows are sorted within each file, so Parquet
    min/max statistics let date-range reads skip files and row groups.
    """
    prepare(spark)
    target = path or run_folder(spark, "clustered-legs")
    cluster_by_arrival(read_passenger_legs(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.schema(FACT_SCHEMA).parquet(target)


def write_legs_by_arrival_month(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Store the facts in ``arrival_month=YYYY-MM`` folders (UTC).

    Rows are range-partitioned by arrival time before the write, so each
    task writes one or two month folders, and a large month or the rows
    without arrival are spread over many tasks. Only the months present in the
    input are overwritten.
    """
    prepare(spark)
    target = path or run_folder(spark, "legs-by-month")
    legs = read_passenger_legs(spark, folder)
    month = F.date_format(F.col("arrival_date"), "yyyy-MM")
    (spread_by_arrival(legs).withColumn("arrival_month", month)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("arrival_month").parquet(target))
    back = spark.read.schema(fact_schema_with("arrival_month", "string")).parquet(target)
    return back.select(*FACT_COLUMNS, "arrival_month")


def monthly_report_backfill(spark: SparkSession, folder: str, first_month: str = "2023-01",
                            last_month: str = "2024-12", release: str = DEFAULT_RELEASE,
                            table: str | None = None) -> DataFrame:
    """Store every month's destination report in a partition of ``table``.

    Rerunning a month replaces only that month, even if it has no rows any more.
    """
    prepare(spark)
    table = table or f"{new_database(spark, 'reports')}.monthly_report"
    declare_partitioned(spark, table, MONTHLY_COLUMNS, "report_month")
    columns = ["season", "weekday", "destination_country", "passengers_per_country", "report_month"]
    rows = monthly_report_rows(spark, folder, first_month, last_month, release).select(*columns)
    rows = StagedTables(spark, "monthly-report").write(rows.repartition("report_month"))
    replace_partitions(rows, table, "report_month", months_between(first_month, last_month))
    return spark.table(table).select("report_month", *columns[:-1])
