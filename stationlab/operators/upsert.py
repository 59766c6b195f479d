"""Last-line-wins de-duplication under the keys of the three stored layouts.

Each key keeps the whole row of its largest ``ingest_seq``, so a later null
replaces an earlier value and a later identical line also wins.  The result
is a plain aggregation, ``max_by(row, ingest_seq)`` per key: it is
combined map-side before the shuffle, so a key shared by many lines (every
station reporting in the same minute, say) is reduced inside each input
partition and never gathers in one task.  Applying it to the feed twice, or
to a prefix and then to the whole feed, gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.schema import (
    LOCATION_HOUR_KEY,
    MINUTE_KEY,
    STATION_MINUTE_KEY,
    STORED_COLUMNS,
)


def last_per_key(rows: DataFrame, key: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """The row with the largest ``order`` value per ``key``, taken whole."""
    others = [c for c in rows.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    columns = list(rows.columns)
    return (
        rows.groupBy(*key)
        .agg(F.max_by(packed, F.col(order)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in columns])
    )


def _in_order(rows: DataFrame) -> DataFrame:
    """Those of the stored columns that rows has, in stored order."""
    return rows.select(*[c for c in STORED_COLUMNS if c in rows.columns])


def upsert_station_minute(stored: DataFrame) -> DataFrame:
    """One row per station and minute; station text compares exactly."""
    return _in_order(last_per_key(stored, STATION_MINUTE_KEY))


def upsert_location_hour(stored: DataFrame) -> DataFrame:
    """One row per 32-bit location and hour, whatever the minute or station."""
    return _in_order(last_per_key(stored, LOCATION_HOUR_KEY))


def upsert_minute(stored: DataFrame) -> DataFrame:
    """One row per minute across all stations: stations reporting in the
    same minute overwrite each other."""
    return _in_order(last_per_key(stored, MINUTE_KEY))


UPSERTS = {
    "station_minute": upsert_station_minute,
    "location_hour": upsert_location_hour,
    "minute": upsert_minute,
}
