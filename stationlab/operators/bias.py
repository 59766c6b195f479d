"""Places that read warmer or colder than their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACH = 2.0
HOUR = ("year", "month", "day", "hour")


def station_bias(rows: DataFrame, reach: float = REACH) -> DataFrame:
    """Per place and month, how far its temperatures depart from its neighbours'.

    Neighbours are the other places that report in the same hour within ``reach``
    degrees; a departure is taken from their median.  Rows meet only those of the
    same hour in their own and the eight adjoining tiles of ``reach`` degrees.
    Both sides of that join grow with the record, so neither is broadcast, however
    small its compressed files look to the planner.
    """
    places = rows.filter(F.col("tmpf").isNotNull()).select(
        *HOUR, "latitude", "longitude", F.col("tmpf").cast("double").alias("tmpf"),
        F.floor(F.col("latitude").cast("double") / reach).alias("tile_y"),
        F.floor(F.col("longitude").cast("double") / reach).alias("tile_x"),
    )
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    others = (
        places.select(*HOUR, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                      F.col("tmpf").alias("_tmpf"), "tile_x", "tile_y", F.explode(around).alias("_y"))
        .select("*", F.explode(around).alias("_x"))
        .withColumn("tile_y", F.col("tile_y") + F.col("_y"))
        .withColumn("tile_x", F.col("tile_x") + F.col("_x"))
    )
    north = F.col("latitude").cast("double") - F.col("_lat").cast("double")
    east = F.col("longitude").cast("double") - F.col("_lon").cast("double")
    elsewhere = (F.col("latitude") != F.col("_lat")) | (F.col("longitude") != F.col("_lon"))
    departures = (
        places.join(others.hint("merge"), [*HOUR, "tile_x", "tile_y"])
        .filter(elsewhere & (F.sqrt(north * north + east * east) <= reach))
        .groupBy(*HOUR, "tile_x", "tile_y", "latitude", "longitude", "tmpf")
        .agg(F.median("_tmpf").alias("_median"))
        .withColumn("departure", F.col("tmpf") - F.col("_median"))
    )
    return departures.groupBy("latitude", "longitude", "year", "month").agg(
        F.count(F.lit(1)).alias("compared"),
        F.avg("departure").alias("mean_departure"),
        F.max(F.abs("departure")).alias("max_departure"),
    )
