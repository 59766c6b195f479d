"""Weather regimes on the map: monthly mean vectors per location, labelled
with the nearest trained regime, plus legends and map coordinates.

A location-month is labelled by comparing its *monthly mean vector* with
the regime centres rounded to two decimals - not by a vote among its
reports.  Means are taken over the period rows with every run indicator
present, with no area filter, so locations outside the training area are
labelled too.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.functions.geometry import mercator_x, mercator_y
from stationlab.operators.kmeans import assign
from stationlab.operators.periods import (
    END,
    MAX_DIMENSIONS,
    START,
    complete,
    features_of,
    period_months,
    period_observations,
)
from stationlab.schema import TIME_PARTS

CLUSTER_MAP_TRUE_SCALE_LAT = 20.0


def location_month_means(valid: DataFrame, minute_table: DataFrame) -> DataFrame:
    """Mean indicator vector per run, 32-bit location, year and month."""
    obs = period_observations(valid.select("run_id", "names", *START, *END), minute_table)
    rows = obs.withColumn("features", features_of()).filter(complete())
    slots = [F.try_element_at("features", F.lit(i + 1)) for i in range(MAX_DIMENSIONS)]
    agg = rows.groupBy("run_id", "latitude", "longitude", "year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size("features")).alias("_d"),
        *[F.avg(s).alias(f"_m{i}") for i, s in enumerate(slots)],
    )
    means = F.slice(F.array(*[F.col(f"_m{i}") for i in range(MAX_DIMENSIONS)]), 1, F.col("_d"))
    return agg.select(
        "run_id",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "year",
        "month",
        means.alias("means"),
        "n",
    )


def location_month_spine(valid: DataFrame, means: DataFrame) -> DataFrame:
    """A slot for every location seen by a run in every month of its period.

    Locations come from the run's own means; months are generated from the
    run's bounds, so the spine is a join plus an explode, never a cross join.
    """
    months = valid.select(
        "run_id",
        F.col("start_year").alias("year"),
        F.explode(period_months()).alias("month"),
    )
    locations = means.select("run_id", "latitude", "longitude").distinct()
    spine = locations.join(months, "run_id")
    out = spine.join(means, ["run_id", "latitude", "longitude", "year", "month"], "left")
    return out.select(
        "run_id", "latitude", "longitude",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "means",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _round2(values: pd.Series) -> pd.Series:
    # Python's round() rounds the exact binary value, ties to even.
    return values.map(lambda arr: [round(float(v), 2) for v in arr])


@F.pandas_udf(T.StringType())
def _legend(names: pd.Series, values: pd.Series) -> pd.Series:
    # repr() writes the shortest decimal that reads back as the same double.
    return pd.Series(
        [", ".join(f"{n}: {float(v)!r}" for n, v in zip(ns, vs)) for ns, vs in zip(names, values)]
    )


def rounded_centres(centres: DataFrame, valid: DataFrame) -> DataFrame:
    """Centres rounded to two decimals with their legend line.

    The rounding and the shortest round-trip decimal run in a small pandas
    function over the k centres of each run, the only data that needs them.
    """
    j = centres.join(valid.select("run_id", "indicators"), "run_id")
    rounded = j.withColumn("rounded", _round2("centre"))
    return rounded.select(
        "run_id", "cluster_id", "rounded",
        _legend(F.col("indicators"), F.col("rounded")).alias("label"),
        "n",
    )


def cluster_map(spine: DataFrame, rounded: DataFrame) -> DataFrame:
    """Label every location-month of the spine with its nearest rounded centre."""
    centres = rounded.select("run_id", "cluster_id", F.col("rounded").alias("centre"))
    labelled = assign(spine, centres, ["run_id"], "means", "left")
    return labelled.select("run_id", "latitude", "longitude", "year", "month", "cluster_id")


def clusters_per_month(labels: DataFrame, rounded: DataFrame) -> DataFrame:
    """Regimes present per run and month, with location counts and legends."""
    counts = (
        labels.filter(F.col("cluster_id").isNotNull())
        .groupBy("run_id", "year", "month", "cluster_id")
        .agg(F.count(F.lit(1)).alias("locations"))
    )
    return counts.join(rounded.select("run_id", "cluster_id", "label"), ["run_id", "cluster_id"]).select(
        "run_id", "year", "month", "cluster_id", "locations", "label"
    )


def mercator_locations(labels: DataFrame, true_scale_lat: float = CLUSTER_MAP_TRUE_SCALE_LAT) -> DataFrame:
    """Distinct labelled locations projected onto the cluster map's plane."""
    locs = labels.select("run_id", "latitude", "longitude").distinct()
    return locs.select(
        "run_id", "latitude", "longitude",
        mercator_x(F.col("longitude"), true_scale_lat).alias("x"),
        mercator_y(F.col("latitude"), true_scale_lat).alias("y"),
    )


def kmeans_summary(centres: DataFrame, valid: DataFrame) -> DataFrame:
    """Per run: one map per cluster from indicator name (as written) to the
    centre value, in cluster order, and the member counts."""
    ordered = F.sort_array(F.collect_list(F.struct("cluster_id", "centre", "n")))
    per_run = centres.groupBy("run_id").agg(ordered.alias("_cl"))
    j = per_run.join(valid.select("run_id", "indicators"), "run_id")
    return j.select(
        "run_id",
        F.transform("_cl", lambda x: F.map_from_arrays(F.col("indicators"), x["centre"])).alias("centers"),
        F.transform("_cl", lambda x: x["n"]).alias("counts"),
    )


LABEL_SALT = 32


def label_reports(
    valid: DataFrame, station_minute: DataFrame, centres: DataFrame, salt: int = LABEL_SALT
) -> DataFrame:
    """Every station report of a run's period with all run indicators
    present, in any area, scored against the trained (unrounded) centres.

    The station-minute table is large and a month is a coarse join key, so
    the period join is salted ``salt`` ways."""
    obs = period_observations(valid.select("run_id", "names", *START, *END), station_minute, salt=salt)
    rows = obs.withColumn("features", features_of()).filter(complete())
    labelled = assign(rows, centres, ["run_id"])
    return labelled.select("run_id", "station_id", *TIME_PARTS, "cluster_id", "distance")
