"""Time-zone names that are both IANA names and usable by Spark.

The IANA names come from the Python standard library's tz database; the JVM
refuses a few of them (``Factory``, ``localtime`` ...) and accepts non-names
such as ``+01:00``, so only the intersection is accepted. The list holds about
600 names and is evaluated as a hash set (``InSet``) on the executors.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import SparkSession


@functools.lru_cache(maxsize=1)
def _iana_names() -> frozenset[str]:
    return frozenset(zoneinfo.available_timezones())


def known_zone_names(spark: SparkSession) -> list[str]:
    """Sorted zone names valid for both the tz database and Spark's JVM."""
    names = set(_iana_names())
    jvm = getattr(spark, "_jvm", None)
    if jvm is not None:
        joined = jvm.java.lang.String.join("\n", jvm.java.time.ZoneId.getAvailableZoneIds())
        names &= set(joined.split("\n"))
    else:
        # Without JVM access keep names of the Area/City form, which the JVM
        # resolves; three-letter and fixed-offset aliases are left out.
        names = {n for n in names if "/" in n and not n.startswith("Etc/")} | {"UTC"}
    return sorted(names)


def zone_name_check(column: str, names: list[str]) -> str:
    """SQL text testing that ``column`` is one of ``names`` (a hash-set lookup)."""
    quoted = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
    return f"`{column}` IN ({quoted})"
