"""Audits of the feed and of the stored layouts: late lines, moving
stations, minute collisions, station coverage and repeated reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from stationlab.functions.calendar import time_code
from stationlab.schema import STATION_MINUTE_KEY, STORED_COLUMNS

# Feed positions per block of the running maximum in late_reports.
LATE_BLOCK = 1 << 20


def late_reports(stored: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Lines whose report time is earlier than that of an earlier line of
    the same station.

    The running maximum of earlier times is computed in two levels so that
    no window spans a whole station: feed positions are cut into blocks of
    ``block`` lines; a small window over per-block maxima gives what came
    before each block, and a window inside each (station, block) - at most
    ``block`` rows - gives the rest.
    """
    rows = stored.select(
        "ingest_seq", "station_id",
        time_code().alias("time_code"),
        F.floor(F.col("ingest_seq") / block).alias("_blk"),
    )
    blocks = rows.groupBy("station_id", "_blk").agg(F.max("time_code").alias("_bmax"))
    earlier_blocks = Window.partitionBy("station_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("station_id", "_blk", F.max("_bmax").over(earlier_blocks).alias("_before_blk"))
    inside = Window.partitionBy("station_id", "_blk").orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    j = rows.withColumn("_before_in", F.max("time_code").over(inside)).join(blocks, ["station_id", "_blk"])
    latest = F.greatest(F.col("_before_in"), F.col("_before_blk"))
    return (
        j.select("ingest_seq", "station_id", "time_code", latest.alias("latest_before"))
        .filter(F.col("time_code") < F.col("latest_before"))
    )


def station_location_changes(station_minute: DataFrame) -> DataFrame:
    """Stations seen at two or more 32-bit locations, one row per location."""
    per_loc = station_minute.withColumn("_tc", time_code()).groupBy("station_id", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_tc").alias("first_time"),
        F.max("_tc").alias("last_time"),
    )
    w = Window.partitionBy("station_id")
    return (
        per_loc.withColumn("_locs", F.count(F.lit(1)).over(w))
        .filter(F.col("_locs") >= 2)
        .select(
            "station_id",
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
            "rows", "first_time", "last_time",
        )
    )


def minute_collision_loss(station_minute: DataFrame, minute_table: DataFrame) -> DataFrame:
    """Per year: station-minute rows, minute rows, and the rows lost."""
    a = station_minute.groupBy("year").agg(F.count(F.lit(1)).alias("station_minute_rows"))
    b = minute_table.groupBy("year").agg(F.count(F.lit(1)).alias("minute_rows"))
    j = a.join(b, "year", "left")
    m = F.coalesce(F.col("minute_rows"), F.lit(0)).cast("bigint")
    return j.select(
        "year", "station_minute_rows", m.alias("minute_rows"),
        (F.col("station_minute_rows") - m).alias("lost"),
    )


def station_coverage(station_minute: DataFrame) -> DataFrame:
    """Per station: reports, first and last time, active months, locations."""
    tc = time_code()
    return station_minute.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(tc).alias("first_time"),
        F.max(tc).alias("last_time"),
        F.countDistinct("year", "month").alias("active_months"),
        F.countDistinct("latitude", "longitude").alias("locations"),
    )


def content_digest(columns: Sequence[str], schema: StructType) -> Column:
    """128 bits that stand for the values of the columns, nulls and the two zeros included."""
    plain = lambda c: F.col(c) + F.lit(0).cast(schema[c].dataType) if isinstance(schema[c].dataType, (FloatType, DoubleType)) else F.col(c)
    return F.unhex(F.md5(F.to_json(F.struct(*[plain(c).alias(c) for c in columns]))))


def duplicate_report_audit(stored: DataFrame) -> DataFrame:
    """Station-minutes reported more than once: exact repeats or corrections.

    Lines are compared by a digest of their content, so the text of none is shuffled.
    """
    others = [c for c in STORED_COLUMNS if c != "ingest_seq" and c not in STATION_MINUTE_KEY]
    lines = stored.select("ingest_seq", *STATION_MINUTE_KEY, content_digest(others, stored.schema).alias("_content"))
    variants = lines.groupBy(*STATION_MINUTE_KEY, "_content").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("ingest_seq").alias("_first"), F.max("ingest_seq").alias("_last"),
    )
    return variants.groupBy(*STATION_MINUTE_KEY).agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("variants"),
        F.min("_first").alias("first_seq"),
        F.max("_last").alias("last_seq"),
        (F.min_by("_content", "_first") != F.max_by("_content", "_last")).alias("changed"),
    ).filter("lines >= 2")
