"""Approximate aggregates with bounded memory per group.

* Distinct travellers: theta sketches (``theta_sketch_agg``). A sketch keeps
  at most 2^lg_k hash values, so it is exact for groups up to that many
  distinct values and has a relative standard error of about 1 / sqrt(2^lg_k)
  beyond; sketches merge, so they aggregate partially on every mapper.
* Quantiles: KLL sketches (``kll_sketch_agg_double``); the result is always a
  value from the data, with a normalised rank error well under 1% at k=2000,
  and exact while a group has at most k values.
* Heavy hitters: a hash aggregation over the bounded country domain holds at
  most one counter per country in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THETA_LG_K = 16
KLL_K = 2000


def approx_distinct(pairs: DataFrame, group: list[str], column: str, lg_k: int = THETA_LG_K) -> DataFrame:
    return pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("passenger_legs"),
        F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_k)).cast("bigint").alias("passengers_est"))


def approx_quantiles(values: DataFrame, group: list[str], column: str, probs: dict[str, float],
                     k: int = KLL_K) -> DataFrame:
    sketch = F.kll_sketch_agg_double(F.col(column).cast("double"), k).alias("_sketch")
    agg = values.groupBy(*group).agg(F.count(F.lit(1)).alias("legs"), sketch)
    return agg.select(*group, "legs", *[F.kll_sketch_get_quantile_double("_sketch", F.lit(p)).alias(name)
                                        for name, p in probs.items()])


def heavy_hitters(pairs: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    counts = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("passengers_est"))
    total = F.sum("passengers_est").over(Window.partitionBy(F.lit(0)))
    return (counts.withColumn("_total", total)
            .where(F.col("passengers_est") >= F.lit(min_share) * F.col("_total"))
            .select(key, "passengers_est"))
