"""Exact percentiles per group without gathering a group into one task.

Spark's ``percentile`` aggregate keeps every value of a group in one buffer,
so a group holding a large share of the rows would need one task to hold it.
Here the values are range-partitioned on ``(group, value)``: a large group is
spread over many partitions, each sorted. The sorted data is written as a staged table so
the partition assignment is fixed, per-partition slice sizes give every slice
its offset within its group, and a row's global rank is its offset plus its
rank inside the slice. Only the rows at the needed ranks are kept.

Percentiles use linear interpolation between closest ranks: position
``p * (n - 1)`` (0-based) in the sorted values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.operators.staging import StagedTables


def exact_percentiles(df: DataFrame, group: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group: ``group`` columns, ``n`` and one column per ``probs`` entry."""
    keyed = df.select(*group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ordered = StagedTables(df.sparkSession, "percentiles").write(
        keyed.repartitionByRange(*group, "_v").select(*group, "_v", F.spark_partition_id().alias("_pid")))
    slices = ordered.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    by_pid = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*group, "_pid", "_cnt",
                           F.coalesce(F.sum("_cnt").over(by_pid), F.lit(0)).alias("_offset"),
                           F.sum("_cnt").over(Window.partitionBy(*group)).alias("n"))

    # The ranks each percentile needs: floor and ceil of p * (n - 1).
    targets = []
    for name, p in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(p))
        targets.append(F.struct(F.lit(name).alias("name"), pos.alias("pos"),
                                F.floor(pos).cast("bigint").alias("lo"), F.ceil(pos).cast("bigint").alias("hi")))
    wanted = (slices.select(*group, "n").distinct()
              .select(*group, "n", F.inline(F.array(*targets))))
    ranks = wanted.select(*group, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("_rank"))
    ranks = ranks.distinct()

    in_slice = Window.partitionBy(*group, "_pid").orderBy("_v")
    ranked = (ordered.join(slices.select(*group, "_pid", "_offset"), [*group, "_pid"])
              .select(*group, "_v", (F.col("_offset") + F.row_number().over(in_slice) - 1).alias("_rank")))
    picked = ranked.join(ranks, [*group, "_rank"])

    lo = picked.select(*group, F.col("_rank").alias("lo"), F.col("_v").alias("v_lo"))
    hi = picked.select(*group, F.col("_rank").alias("hi"), F.col("_v").alias("v_hi"))
    values = (wanted.join(lo, [*group, "lo"]).join(hi, [*group, "hi"])
              .select(*group, "n", "name",
                      (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q")))
    return (values.groupBy(*group, "n").pivot("name", list(probs)).agg(F.first("q")))
