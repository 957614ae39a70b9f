"""Ordered scans per key that split large keys over many tasks.

A window ``PARTITION BY key ORDER BY ...`` puts all rows of a key in one
task. Here the rows are range-partitioned on ``(key, order)`` instead, so a
key with a large share of the rows is cut into consecutive *slices* held by
different tasks. The range-partitioned rows are written as a staged table,
which fixes each row's slice (``_pid``). A scan then runs inside each slice,
and a small table with one row per (slice, key) carries the running value
from earlier slices of the same key. That table has at most one row per key
and partition, so its own windows stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlegs.operators.staging import StagedTables

PID = "_pid"


def range_slices(df: DataFrame, key: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` range-partitioned on key and order, tagged with its slice ``_pid``."""
    staged = StagedTables(df.sparkSession, name)
    spread = df.repartitionByRange(*key, *order)
    return staged.write(spread.withColumn(PID, F.spark_partition_id()))


def slice_window(key: list[str], order: list[str]) -> Window:
    return Window.partitionBy(PID, *key).orderBy(*order)


def carry_from_earlier_slices(sliced: DataFrame, key: list[str], value: Column, combine) -> DataFrame:
    """``_pid, key..., _carry``: ``combine`` (e.g. ``F.max``) of ``value`` over
    all earlier slices of the same key (null for a key's first slice)."""
    per_slice = sliced.groupBy(PID, *key).agg(combine(value).alias("_slice"))
    earlier = Window.partitionBy(*key).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_slice.select(PID, *key, combine("_slice").over(earlier).alias("_carry"))


def join_on_slices(left: DataFrame, right: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """Join on ``_pid`` and ``key`` with nulls equal to nulls (keys such as an
    airport code may be null)."""
    cols = [PID, *key]
    renamed = right.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(cols)],
                           *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(renamed[f"_r{i}"]) for i, c in enumerate(cols)]
    return left.join(renamed, cond, how).drop(*[f"_r{i}" for i in range(len(cols))])


def next_in_key(sliced: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Adds ``next_<v>`` for each of ``values``: the value on the next row of
    the same key in ``order`` (null on a key's last row)."""
    w = slice_window(key, order)
    local = sliced.select("*", F.row_number().over(w).alias("_rn"),
                          F.count(F.lit(1)).over(Window.partitionBy(PID, *key)).alias("_n"),
                          *[F.lead(v).over(w).alias(f"_lead_{v}") for v in values])
    firsts = (local.where(F.col("_rn") == 1)
              .select(PID, *key, *[F.col(v).alias(f"_first_{v}") for v in values]))
    later = Window.partitionBy(*key).orderBy(PID)
    following = firsts.select(PID, *key, *[F.lead(f"_first_{v}").over(later).alias(f"_follow_{v}")
                                           for v in values])
    joined = join_on_slices(local, following, key, "left")
    last = F.col("_rn") == F.col("_n")
    out = joined.select(*sliced.columns, *[F.when(last, F.col(f"_follow_{v}")).otherwise(F.col(f"_lead_{v}"))
                                           .alias(f"next_{v}") for v in values])
    return out
