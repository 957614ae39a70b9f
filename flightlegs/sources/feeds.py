"""Selecting feed files by path pattern or landing day.

Feed files land under ``landing/bookings/YYYY/MM/DD/``. The same glob syntax
that Hadoop file systems accept for reads (``*``, ``?``, ``[..]``, ``{a,b}``) is
applied to the ``feed_file`` column, so a selection over the line table is a
plain ``rlike`` filter that runs on the executors.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regular expression for a path glob.

    ``*`` matches within one path segment, ``?`` one character other than
    ``/``, ``[..]`` a set or range (``[!..]`` / ``[^..]`` negate), ``{a,b}``
    alternatives. A pattern naming a folder also selects every file below it.
    """
    out: list[str] = []
    i, depth = 0, 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1:j]
                if body[:1] in ("!", "^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            out.append("(?:")
            depth += 1
        elif c == "}" and depth:
            out.append(")")
            depth -= 1
        elif c == "," and depth:
            out.append("|")
        elif c == "\\" and i + 1 < len(pattern):
            i += 1
            out.append(re.escape(pattern[i]))
        else:
            out.append(re.escape(c))
        i += 1
    body = "".join(out).rstrip("/")
    return "^" + body + "(?:/.*)?$"


def select_feed_files(lines: DataFrame, pattern: str, column: str = "feed_file") -> DataFrame:
    """Rows whose feed file matches ``pattern`` (case-sensitive).

    The literal start of the pattern is a filter of its own, which Parquet
    statistics serve.
    """
    literal = re.match(r"[^*?\[\]{}\\]*", pattern)[0].rstrip("/")
    return lines.where(F.col(column).startswith(literal) & F.col(column).rlike(glob_to_regex(pattern)))


def feed_day_prefix(day: str | dt.date) -> str:
    """``landing/bookings/YYYY/MM/DD/`` for a landing day."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return f"landing/bookings/{d:%Y/%m/%d}/"


def select_landing_day(lines: DataFrame, day: str | dt.date, column: str = "feed_file") -> DataFrame:
    """Lines of the feed files that landed on ``day`` (by their path)."""
    return lines.where(F.col(column).startswith(feed_day_prefix(day)))
