"""Exact-size uniform sampling and the approximate aggregates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stationlab import jobs
from stationlab.operators import sampling
from tests.conftest import data_dir


def _rows(spark, groups):
    data = [(g, i) for g, n in groups.items() for i in range(n)]
    return spark.createDataFrame(data, "run_id long, i long")


def test_exactly_k_distinct_rows_and_repeatable(spark):
    rows = _rows(spark, {1: 500, 2: 7, 3: 3})
    sizes = spark.createDataFrame([(1, 5, 500), (2, 7, 7), (3, 2, 3)], "run_id long, k int, rows long")
    a = sampling.sample_k(rows, sizes, "run_id", ["i"], seed=11).collect()
    b = sampling.sample_k(rows, sizes, "run_id", ["i"], seed=11).collect()
    per = {}
    for r in a:
        per.setdefault(r["run_id"], set()).add(r["i"])
    assert {g: len(v) for g, v in per.items()} == {1: 5, 2: 7, 3: 2}
    assert sorted((r["run_id"], r["i"]) for r in a) == sorted((r["run_id"], r["i"]) for r in b)


def test_inclusion_frequency_is_k_over_n(spark):
    # Groups draw independently, so 300 identical groups act as 300 draws.
    n, k, draws = 40, 4, 300
    rows = _rows(spark, {g: n for g in range(draws)})
    sizes = spark.createDataFrame([(g, k, n) for g in range(draws)], "run_id long, k int, rows long")
    counts = [0] * n
    for r in sampling.sample_k(rows, sizes, "run_id", ["i"], seed=5).collect():
        counts[r["i"]] += 1
    expected = draws * k / n
    sd = math.sqrt(draws * (k / n) * (1 - k / n))
    assert sum(counts) == draws * k
    assert all(abs(c - expected) < 5 * sd for c in counts)


def test_approx_quantiles_within_rank_tolerance(spark):
    tables = data_dir("sf0.01")
    got = {
        (r["station_id"], r["year"], r["month"]): r
        for r in jobs.approx_station_month_quantiles(spark, tables).collect()
    }
    sm = jobs.station_minute_rows(spark, tables).filter(F.col("tmpf").isNotNull())
    exact = sm.groupBy("station_id", "year", "month").agg(F.sort_array(F.collect_list(F.col("tmpf").cast("double"))).alias("v"))
    for r in exact.collect():
        g = got[(r["station_id"], r["year"], r["month"])]
        v = r["v"]
        n = len(v)
        assert g["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == g[name]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_approx_distinct_within_five_percent(spark):
    tables = data_dir("sf0.01")
    got = {(r["year"], r["month"]): r["stations"] for r in jobs.approx_distinct_stations_per_month(spark, tables).collect()}
    exact = jobs.station_minute_rows(spark, tables).groupBy("year", "month").agg(F.countDistinct("station_id").alias("n"))
    for r in exact.collect():
        assert abs(got[(r["year"], r["month"])] - r["n"]) <= 0.05 * r["n"]


def test_uniform_sample_takes_k_training_rows_per_run(spark):
    tables = data_dir("sf0.01")
    s = jobs.uniform_sample(spark, tables)
    tr = jobs.training_rows(spark, tables)
    status = {r["run_id"]: r for r in jobs.cluster_run_status(spark, tables).collect()}
    runs = {r["run_id"]: r["k"] for r in spark.read.parquet(f"{tables}/cluster_runs.parquet").collect()}
    per = {}
    for r in s.collect():
        per[r["run_id"]] = per.get(r["run_id"], 0) + 1
    assert per == {rid: runs[rid] for rid, st in status.items() if st["status"] == "ok"}
    assert s.join(tr, ["run_id", "year", "month", "day", "hour", "minute"], "left_anti").count() == 0
