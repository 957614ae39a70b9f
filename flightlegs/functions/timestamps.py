"""Event timestamps: ``YYYY-MM-DDTHH:MM:SS[.f{1,6}]Z``.

Fields may be unpadded and ``T``/``Z`` may be in either case; the value must be a
real calendar instant. A regular-expression guard fixes the shape, then a
``try_cast`` of the upper-cased text checks the calendar (30 February, hour 24
and second 60 all give null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"(?i)^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?Z$"


def parse_event_time(text: Column) -> Column:
    """Timestamp for a valid event-time string, else null."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.upper(text).try_cast("timestamp"))
