"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(seconds: Column) -> Column:
    """Unix seconds -> TIMESTAMP_NTZ holding the UTC wall-clock time.

    Adds the seconds to the zone-less epoch, so the result never depends on
    the session time zone.
    """
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
