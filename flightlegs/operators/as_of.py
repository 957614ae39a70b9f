"""Joining facts with the version of a dimension that was in force at their time."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MONTH = re.compile(r"(?!0000)\d{4}-(0[1-9]|1[0-2])")


def release_starts(names: list[str]) -> list[tuple[dt.datetime, str]]:
    """When each release named ``YYYY-MM`` takes effect, oldest first. Other names are left out."""
    return [(dt.datetime(int(name[:4]), int(name[5:]), 1, tzinfo=dt.timezone.utc), name)
            for name in sorted({name for name in names if name and _MONTH.fullmatch(name)})]


def release_at(time: Column, starts: list[tuple[dt.datetime, str]]) -> Column:
    """The last release that took effect at or before ``time``; null if there was none.

    There is one release a month at most, so the choice is a short expression,
    and facts aren't moved for it.
    """
    found = F.lit(None).cast("string")
    for start, name in starts:
        found = F.when(time >= F.lit(start), F.lit(name)).otherwise(found)
    return found


def with_airports_as_of(facts: DataFrame, airports: DataFrame, time: str = "timestamp") -> DataFrame:
    """``facts`` with the airports that were in force at ``time``.

    ``airports`` holds the rows of all releases, with column ``release``. Adds
    ``release``, the names and countries of both airports and the
    destination's time zone. Several airports with a code multiply rows; rows
    without a match stay, with nulls.
    """
    names = [row.release for row in airports.select("release").distinct().collect()]
    dated = facts.withColumn("release", release_at(F.col(time), release_starts(names)))

    def side(role: str, *more: Column) -> DataFrame:
        return airports.where(F.col("iata").isNotNull()).select(
            "release", F.col("iata").alias(f"{role}_airport"), F.col("name").alias(f"{role}_name"),
            F.col("country").alias(f"{role}_country"), *more)

    joined = (dated.join(side("origin"), ["release", "origin_airport"], "left")
              .join(side("destination", F.col("timezone_string").alias("destination_timezone")),
                    ["release", "destination_airport"], "left"))
    return joined.select(*facts.columns, "release", "origin_name", "origin_country", "destination_name",
                         "destination_country", "destination_timezone")
