"""The last report per key, straight from the feed, for jobs that need part of it.

An upsert keeps whole rows, so Spark cannot drop columns or rows behind it.
Jobs therefore name the columns they use, and the stations, hours or months they
ask about.  Those are part of the upsert's key, so filtering first changes no row.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators.ingest import storage_rows
from stationlab.operators.upsert import UPSERTS
from stationlab.schema import INDICATORS, LAYOUT_KEYS, STORED_COLUMNS
from stationlab.sources.feed import read_feed

#: Coordinates and indicators: all that maps, regimes and statistics read.
MEASURES = ("station_id", "latitude", "longitude", *INDICATORS)


def latest_rows(
    spark: SparkSession, tables_dir: str, layout: str,
    columns: Collection[str] = STORED_COLUMNS, only: DataFrame | None = None,
) -> DataFrame:
    """The upserted rows of one layout: its key, ingest_seq and the columns.

    only holds the wanted values of some key columns; other rows are not read
    into the upsert.
    """
    wanted = {"ingest_seq", *LAYOUT_KEYS[layout], *columns}
    rows = storage_rows(read_feed(spark, tables_dir), wanted)
    if only is not None:
        rows = rows.join(only.distinct(), only.columns, "left_semi")
    return UPSERTS[layout](rows)
