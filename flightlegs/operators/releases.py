"""Airport file releases: one row per airport id, differences, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlegs.schemas import AIRPORT_COLUMNS

_VALUE_COLUMNS = [c for c in AIRPORT_COLUMNS if c != "airport_id"]


def airports_by_id(rows_with_line_no: DataFrame) -> DataFrame:
    """One row per ``airport_id``: the accepted row with the highest ``line_no``."""
    best = F.max_by(F.struct(*[F.col(c) for c in _VALUE_COLUMNS]), F.col("line_no")).alias("b")
    return (rows_with_line_no.groupBy("airport_id").agg(best)
            .select("airport_id", *[F.col(f"b.{c}").alias(c) for c in _VALUE_COLUMNS]))


def release_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """``airport_id, change, changed_columns`` for added, removed and changed ids."""
    o = old.select("airport_id", F.struct(*_VALUE_COLUMNS).alias("o"))
    n = new.select("airport_id", F.struct(*_VALUE_COLUMNS).alias("n"))
    j = o.join(n, "airport_id", "full_outer")
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in _VALUE_COLUMNS])))
    change = (F.when(F.col("o").isNull(), F.lit("added"))
              .when(F.col("n").isNull(), F.lit("removed"))
              .when(F.size(changed) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (j.select("airport_id", change.alias("change"),
                     F.when(change == "changed", changed).otherwise(empty).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def upsert_release(base: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows of ``newer`` replace ``base`` rows with the same id; others stay."""
    kept = base.join(newer.select("airport_id"), "airport_id", "left_anti")
    return newer.unionByName(kept)
