"""The fact table stored by flight leg.

All rows of a leg lie in one bucket of a catalog table. Spark knows this, so a
latest-status query over the table groups rows where they are, without moving
any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlegs.operators.latest import latest_order_key
from flightlegs.plans.common import facts_of, prepare
from flightlegs.plans.loading import new_database
from flightlegs.schemas import LEG_KEY

# A task sorts one bucket in memory, where a row takes up to 400 bytes.
ROWS_PER_BUCKET = 1_000_000


def store_by_leg(facts: DataFrame, table: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Write ``facts`` to the catalog table ``table``, in buckets of legs.

    The rows are dealt out as the buckets are, so each bucket is one file.
    """
    buckets = 1 + facts.count() // rows_per_bucket
    (facts.repartition(buckets, *LEG_KEY).write.mode("overwrite").format("parquet")
     .bucketBy(buckets, *LEG_KEY).sortBy(*LEG_KEY).saveAsTable(table))


def mark_latest(store: DataFrame) -> DataFrame:
    """All rows, with ``is_latest`` true for the one row of each leg that the latest-status rule keeps."""
    row = F.row_number().over(Window.partitionBy(*LEG_KEY).orderBy(latest_order_key()))
    return store.withColumn("is_latest", row == 1)


def leg_store_by_leg(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The fact table stored by leg and read back, with the latest row of each leg marked."""
    prepare(spark)
    table = table or f"{new_database(spark, 'legs')}.leg_store"
    store_by_leg(facts_of(spark, folder), table)
    return mark_latest(spark.table(table))
