"""Small made-up tables for filters, upserts, layouts and maps, worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stationlab import jobs
from stationlab.functions.geometry import EARTH_RADIUS_M, mercator_x, mercator_y
from stationlab.operators import audit, ingest, kriging, periods, regimes, upsert
from stationlab.schema import INDICATORS, RAW_FIELDS, TIME_PARTS

PERIOD = (*periods.START, *periods.END)


def feed(spark, *lines):
    """Raw lines from (file, station, time, latitude, longitude, temperature) in feed order; other fields are missing."""
    names = ("station", "valid", "lat", "lon", "tmpf")
    rows = [(i, file, *(dict(zip(names, own, strict=True)).get(f, "M") for f in RAW_FIELDS)) for i, (file, *own) in enumerate(lines)]
    return spark.createDataFrame(rows, "ingest_seq long, source_file string, " + ", ".join(f"{f} string" for f in RAW_FIELDS))


def at(time, **other):
    return dict(zip(TIME_PARTS, time, strict=True)) | other


FEED = (
    ("b.csv", "A", "2003-01-05 06:10", "45.0", "1.0", "10"),
    ("b.csv", "B", "2003-01-05 06:10", "46.0", "1.0", "20"),
    ("b.csv", "A", "2003-01-05 06:40", "45.0", "1.0", "M"),
    ("a.csv", "C", "2003-02-01 00:00", "45.0", "1.0", "x"),
    ("a.csv", "A", "05-01-2003", "45.0", "1.0", "10"),
    ("a.csv", "A", "2003-01-05 07:00", "M", "1.0", "10"),
)


def test_files_are_counted(spark):
    counts = {r["source_file"]: tuple(r)[1:] for r in ingest.ingest_file_counts(feed(spark, *FEED)).collect()}
    assert counts == {"b.csv": (3, 3, 0, 0), "a.csv": (3, 1, 2, 1)}


def test_a_trial_load_takes_the_first_accepted_lines(spark):
    lines = feed(spark, FEED[4], *FEED)
    assert sorted(r["ingest_seq"] for r in ingest.first_accepted_reports(lines, 3).collect()) == [1, 2, 3]


def test_area_edges_and_complete_rows(spark):
    places = [(40.0, -5.0), (50.0, 7.5), (39.99, 0.0), (45.0, 7.51)]
    rows = [(*place, 40.0, 50.0, -5.0, 7.5) for place in places]
    area = spark.createDataFrame(rows, "latitude double, longitude double, lat_min double, lat_max double, lon_min double, lon_max double")
    assert [r[0] for r in area.select(periods.in_area()).collect()] == [True, True, False, False]
    features = spark.createDataFrame([([1.0, 2.0],), ([1.0, None],), ([None],)], "features array<double>")
    assert [r[0] for r in features.select(periods.complete()).collect()] == [True, False, False]


def test_centres_as_legends_and_maps(spark):
    centres = spark.createDataFrame([(1, 1, [3.14159], 2), (1, 0, [-1.0], 5)], "run_id long, cluster_id int, centre array<double>, n long")
    runs = spark.createDataFrame([(1, ["TMPF"])], "run_id long, indicators array<string>")
    assert {r["cluster_id"]: r["label"] for r in regimes.rounded_centres(centres, runs).collect()} == {0: "TMPF: -1.0", 1: "TMPF: 3.14"}
    summary = regimes.kmeans_summary(centres, runs).first()
    assert (summary["centers"], summary["counts"]) == ([{"TMPF": -1.0}, {"TMPF": 3.14159}], [5, 2])


def test_mercator(spark):
    row = spark.range(1).select(
        mercator_x(F.lit(180.0)).alias("x"), mercator_y(F.lit(0.0)).alias("zero"), mercator_y(F.lit(45.0)).alias("y"),
        mercator_x(F.lit(90.0), 60.0).alias("half"),
    ).first()
    assert row["x"] == pytest.approx(math.pi * EARTH_RADIUS_M)
    assert row["zero"] == pytest.approx(0.0, abs=1e-6)
    assert row["y"] == pytest.approx(EARTH_RADIUS_M * math.log(1 + math.sqrt(2)))
    assert row["half"] == pytest.approx(math.pi * EARTH_RADIUS_M / 4)


def test_pairs_and_extent_of_a_snapshot(spark):
    points = spark.createDataFrame(
        [(1, 40.0, 0.0, 10.0), (1, 43.0, 4.0, 14.0), (1, 40.0, 1.0, 10.0), (2, 1.0, 1.0, 5.0)],
        "request_id long, latitude double, longitude double, value double",
    )
    pairs = {(r["lon1"], r["lon2"]): (r["h"], r["semivariance"]) for r in kriging.station_pairs(points).collect()}
    assert pairs == {(0.0, 1.0): (1.0, 0.0), (0.0, 4.0): (5.0, 8.0), (1.0, 4.0): (pytest.approx(math.sqrt(18)), 8.0)}
    extent = kriging.snapshot_extent(points).filter("request_id = 1").first()
    assert tuple(extent)[1:] == pytest.approx((3, 10.0, 14.0, 39.9, 43.1, -0.1, 4.1))


def test_history_reads_only_its_station(spark, tmp_path):
    feed(spark, *FEED, ("b.csv", "a", "2003-01-05 06:10", "45.0", "1.0", "77")).write.parquet(str(tmp_path / "asos_reports.parquet"))
    requests = [(1, "A", INDICATORS[0], None), (2, "a ", INDICATORS[0], None)]
    spark.createDataFrame(requests, "request_id long, station_id string, indicator string, row_limit int").write.parquet(
        str(tmp_path / "history_requests.parquet")
    )
    assert [(r["request_id"], r["value"]) for r in jobs.station_history_rows(spark, str(tmp_path)).collect()] == [(1, 10.0)]


def test_minute_table_comes_from_station_minutes(spark):
    lines = ingest.storage_rows(feed(spark, *FEED))
    seqs = lambda rows: sorted(r["ingest_seq"] for r in rows.collect())
    assert seqs(upsert.upsert_minute(upsert.upsert_station_minute(lines))) == seqs(upsert.upsert_minute(lines))


def test_upserts_of_sorted_lines_shuffle_nothing_more(spark):
    lines = ingest.sort_lines(feed(spark, *FEED))
    for last in upsert.UPSERTS.values():
        rows = last(lines.stored())
        rows.collect()
        own = rows._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in own and "Exchange" not in own
    lines.release()
