"""Order in which tables are stored, so that range reads skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _arrival_keys() -> list[Column]:
    return [F.col("arrival_date").asc_nulls_first(), F.col("destination_airport").asc_nulls_first()]


def spread_by_arrival(facts: DataFrame) -> DataFrame:
    """Facts in ranges of arrival and destination.

    Further columns follow in the ranges, so that the rows without arrival,
    or those of one busy flight, don't all go to one task.
    """
    return facts.repartitionByRange(*_arrival_keys(), F.col("departure_date").asc_nulls_first(), "uci", "timestamp")


def cluster_by_arrival(facts: DataFrame) -> DataFrame:
    return spread_by_arrival(facts).sortWithinPartitions(*_arrival_keys())
