"""Statistics of every indicator at every station over the whole record.

Each statistic is one aggregation pass over the station-minute table: all
13 indicators are aggregated side by side in a single wide hash aggregate
(combined map-side, so the hot station never gathers in one task), and the
small result is then unpivoted to one row per indicator.  Groups without
any non-null value give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.calendar import season_of_month
from stationlab.schema import INDICATORS

STATS = ("n", "mean", "min", "max", "std")
QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def indicator_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, mean, min, max, population std of each indicator per key, long form."""
    aggs = []
    for ind in INDICATORS:
        v = F.col(ind).cast("double")
        aggs += [
            F.count(v).alias(f"{ind}__n"),
            F.avg(v).alias(f"{ind}__mean"),
            F.min(v).alias(f"{ind}__min"),
            F.max(v).alias(f"{ind}__max"),
            F.stddev_pop(v).alias(f"{ind}__std"),
        ]
    wide = rows.groupBy(*keys).agg(*aggs)
    long = wide.select(
        *keys,
        F.inline(F.array(*[
            F.struct(F.lit(ind).alias("indicator"), *[F.col(f"{ind}__{s}").alias(s) for s in STATS])
            for ind in INDICATORS
        ])),
    )
    return long.filter(F.col("n") > 0)


def all_station_monthly_stats(station_minute: DataFrame) -> DataFrame:
    s = indicator_stats(station_minute, ["station_id", "year", "month"])
    return s.select("station_id", "indicator", "year", "month", *STATS)


def all_station_seasonal_stats(station_minute: DataFrame) -> DataFrame:
    rows = station_minute.withColumn("season", season_of_month("month"))
    s = indicator_stats(rows, ["station_id", "season"])
    return s.select("station_id", "indicator", "season", *STATS)


def station_climatology(station_minute: DataFrame) -> DataFrame:
    s = indicator_stats(station_minute, ["station_id", "month"])
    return s.select("station_id", "indicator", "month", *STATS)


def monthly_anomalies(monthly: DataFrame) -> DataFrame:
    """Departure of each station-month mean from the plain average of that
    station's means for the same calendar month over all years."""
    w = Window.partitionBy("station_id", "indicator", "month")
    return monthly.select(
        "station_id", "indicator", "year", "month", "mean",
        F.avg("mean").over(w).alias("normal"),
        F.count(F.lit(1)).over(w).alias("years"),
    ).withColumn("anomaly", F.col("mean") - F.col("normal"))


def approx_distinct_stations_per_month(station_minute: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per month."""
    return station_minute.groupBy("year", "month").agg(
        F.approx_count_distinct("station_id", rsd).alias("stations")
    )


def approx_station_month_quantiles(station_minute: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of temperature per station-month."""
    v = F.col("tmpf").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (
        station_minute.filter(F.col("tmpf").isNotNull())
        .groupBy("station_id", "year", "month")
        .agg(F.count(v).alias("n"), q.alias("_q"))
        .select("station_id", "year", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


POINTS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")


def wind_rose(station_minute: DataFrame) -> DataFrame:
    """Reports per station and compass point, with their share and wind speeds.

    Reports without wind are 'calm'.  Halfway directions go to the clockwise
    point, and 0 and 360 are both N.  Others without speed or direction are
    left out.
    """
    speed, degrees = F.col("sknt").cast("double"), F.col("drct").cast("double")
    point = F.pmod(F.floor(degrees / 22.5 + 0.5), F.lit(16)).cast("int")
    direction = F.when(speed == 0, F.lit("calm")).when(
        (speed > 0) & degrees.between(0, 360), F.get(F.array(*(F.lit(p) for p in POINTS)), point)
    )
    rose = (
        station_minute.select("station_id", direction.alias("direction"), speed.alias("speed"))
        .filter(F.col("direction").isNotNull()).groupBy("station_id", "direction")
        .agg(F.count("*").alias("n"), F.avg("speed").alias("mean_sknt"), F.max("speed").alias("max_sknt"))
    )
    # At most 17 rows a station.
    share = F.col("n") / F.sum("n").over(Window.partitionBy("station_id"))
    return rose.select("station_id", "direction", "n", share.alias("share"), "mean_sknt", "max_sknt")
