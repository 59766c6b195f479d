"""The whole regime question in one job: from the raw feed to labelled maps.

Loads the minute table from the feed, trains k-means for every valid run
from its seeds, rounds the centres into legend lines, labels every
location-month of each run's period with its nearest regime and counts the
regimes present per month.  Centres, per-month counts and a status row per
run (invalid runs included) are written next to the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import kmeans, periods, regimes
from stationlab.session import checkpoint_root, work_dir
from stationlab.sources import feed as sources
from stationlab.sources.latest import MEASURES, latest_rows


@dataclass
class RegimeMap:
    labels: DataFrame
    per_month: DataFrame
    centres: DataFrame
    status: DataFrame
    out_dir: str | None


def train_regimes(runs: DataFrame, seeds: DataFrame, minute_table: DataFrame):
    """(valid runs, training rows, trained centres) of a run table."""
    found = periods.candidates(runs, seeds, minute_table).checkpoint()
    valid = periods.valid_runs(runs, seeds, minute_table, found).checkpoint()
    training = periods.training_rows(runs, seeds, minute_table, found).checkpoint()
    seed_centres = seeds.join(valid.select("run_id"), "run_id").select(
        "run_id", "cluster_id", F.col("seed").cast("array<double>").alias("centre")
    )
    centres, _ = kmeans.train(training, seed_centres, ["run_id"])
    return valid, training, centres


def label_map(runs: DataFrame, seeds: DataFrame, minute_table: DataFrame) -> RegimeMap:
    """All outputs of the regime question, as DataFrames (nothing written)."""
    valid, _, centres = train_regimes(runs, seeds, minute_table)
    rounded = regimes.rounded_centres(centres, valid).checkpoint()
    means = regimes.location_month_means(valid, minute_table)
    spine = regimes.location_month_spine(valid, means)
    labels = regimes.cluster_map(spine, rounded).checkpoint()
    per_month = regimes.clusters_per_month(labels, rounded)
    status = periods.run_status(runs, seeds, minute_table)
    return RegimeMap(labels, per_month, rounded, status, None)


def regime_map(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> RegimeMap:
    """Answer every clustering run of ``tables_dir`` and write the results.

    ``out_dir`` receives ``labels``, ``centres``, ``per_month`` and
    ``status``; by default a new folder under the shared checkpoint folder.
    """
    runs = sources.read_table(spark, tables_dir, sources.CLUSTER_RUNS)
    seeds = sources.read_table(spark, tables_dir, sources.CLUSTER_SEEDS)
    checkpoint_root(spark)
    minute = latest_rows(spark, tables_dir, "minute", MEASURES, only=periods.run_months(runs)).checkpoint()
    result = label_map(runs, seeds, minute)
    out = out_dir or work_dir(spark, "regime-map")
    for name in ("labels", "centres", "per_month", "status"):
        getattr(result, name).write.mode("overwrite").parquet(f"{out}/{name}")
    read = {n: spark.read.parquet(f"{out}/{n}") for n in ("labels", "centres", "per_month", "status")}
    return RegimeMap(read["labels"], read["per_month"], read["centres"], read["status"], out)
