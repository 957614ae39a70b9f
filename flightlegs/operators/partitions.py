"""Catalog tables whose partitions (days, months, chunks) are replaced as a whole."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def declare_partitioned(spark: SparkSession, table: str, columns: str, part: str) -> None:
    """Create ``table`` with ``columns`` and a text column ``part`` that it is partitioned by, unless it exists.

    Overwriting it replaces only the partitions that the new rows are in.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {part} string) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({part})")


def replace_partition(rows: DataFrame, table: str, part: str, name: str) -> None:
    """Make ``rows`` all there is of one partition, even if there are none."""
    rows.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION ({part} = '{name}') SELECT * FROM {{rows}}", rows=rows)


def replace_partitions(rows: DataFrame, table: str, part: str, names: Iterable[str]) -> None:
    """Make ``rows``, whose last column is ``part``, all there is of the partitions ``names``."""
    spark = rows.sparkSession
    rows.write.insertInto(table, overwrite=True)
    filled = {row[0] for row in rows.select(part).distinct().collect()}
    for name in sorted(set(names) - filled):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({part} = '{name}')")
