"""Latest status per leg, exact duplicates, and merging into a current state.

A leg is identified by ``uci, operating_airline, origin_airport,
destination_airport, departure_date`` (nulls equal, case significant). The
latest row of a leg has the largest ``timestamp``; on equal timestamps a
status other than exactly 'CONFIRMED' wins, then the smallest status, then the
smallest ``arrival_date``, ``age`` and ``passenger_type`` with nulls last.
Rows still tied are identical, so the choice is deterministic and does not
depend on row order.

The choice is a ``min`` over one struct per row, so it is an aggregation with
map-side partial aggregation: a leg with many rows (or a hot key) is reduced
on every mapper before the shuffle, instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlegs.schemas import FACT_COLUMNS, LEG_KEY

# The order key ``b`` of a row holds all its other values, so only the key is moved.
_PAYLOAD = {
    "timestamp": "timestamp_micros(-b.k1)",
    "booking_status": "b.k4",
    "arrival_date": "b.k6",
    "age": "b.k8",
    "passenger_type": "b.k10",
}


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def latest_order_key(prefix: str = "") -> Column:
    """Struct that sorts the preferred row of a leg first (ascending)."""
    def col(name: str) -> Column:
        return F.col(prefix + name)
    return F.struct(
        col("timestamp").isNull().alias("k0"),
        (-F.unix_micros(col("timestamp"))).alias("k1"),
        (col("booking_status") == F.lit("CONFIRMED")).eqNullSafe(True).alias("k2"),
        col("booking_status").isNull().alias("k3"),
        col("booking_status").alias("k4"),
        *[e.alias(f"k{5 + i}") for i, e in enumerate(
            _nulls_last(col("arrival_date")) + _nulls_last(col("age")) + _nulls_last(col("passenger_type")))],
    )


def latest_leg_status(facts: DataFrame) -> DataFrame:
    """One row per leg: the row the latest-status rule keeps."""
    best = facts.groupBy(*LEG_KEY).agg(F.min(latest_order_key()).alias("b"))
    return best.select(*[F.col(c) if c in LEG_KEY else F.expr(_PAYLOAD[c]).alias(c) for c in FACT_COLUMNS])


def dedupe_exact_duplicates(facts: DataFrame) -> DataFrame:
    """Distinct fact rows over all ten columns with their number of ``copies``."""
    return facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
