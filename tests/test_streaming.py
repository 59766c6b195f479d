"""Streams over a feed split into files: batches and restarts change nothing."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from stationlab import jobs
from stationlab.operators import climate, ingest, upsert
from stationlab.sources.feed import read_feed
from stationlab.streaming import feed_stream
from tests.conftest import data_dir
from tests.rowcompare import assert_same_rows, spark_rows


def _split(spark, parts):
    """The odd feed as ``parts`` Parquet files in feed order, in a new folder."""
    feed = read_feed(spark, data_dir("odd"))
    work = tempfile.mkdtemp(prefix="stationlab-split-")
    src = tempfile.mkdtemp(prefix="stationlab-feed-")
    seqs = sorted(r["ingest_seq"] for r in feed.select("ingest_seq").collect())
    bounds = [len(seqs) * i // parts for i in range(parts + 1)]
    for i in range(parts):
        lo, hi = seqs[bounds[i]], seqs[bounds[i + 1] - 1]
        feed.filter(F.col("ingest_seq").between(lo, hi)).coalesce(1).write.parquet(f"{work}/part{i}")
        (written,) = glob.glob(f"{work}/part{i}/*.parquet")
        shutil.copyfile(written, f"{src}/part{i}.parquet")
    return feed, src


def test_layout_stream_with_restart_matches_batch(spark):
    feed, src = _split(spark, 4)
    live = tempfile.mkdtemp(prefix="stationlab-live-")
    out = tempfile.mkdtemp(prefix="stationlab-stream-")
    for i in range(2):
        shutil.copyfile(f"{src}/part{i}.parquet", f"{live}/part{i}.parquet")
    stream = feed_stream.feed_stream(spark, live, file_glob="*.parquet", files_per_batch=1)
    feed_stream.maintain_layout(stream, out, "station_minute")
    for i in range(2, 4):
        shutil.copyfile(f"{src}/part{i}.parquet", f"{live}/part{i}.parquet")
    stream = feed_stream.feed_stream(spark, live, file_glob="*.parquet", files_per_batch=1)
    table = feed_stream.maintain_layout(stream, out, "station_minute")
    want = upsert.upsert_station_minute(ingest.storage_rows(feed))
    assert_same_rows(spark_rows(table), spark_rows(want))
    rej = spark.read.parquet(f"{out}/rejected").drop("batch_id")
    assert_same_rows(spark_rows(rej), spark_rows(ingest.rejected_reports(feed)))


def test_counts_and_monthly_stats_streams(spark):
    feed, src = _split(spark, 3)
    out = tempfile.mkdtemp(prefix="stationlab-stream-")
    stream = feed_stream.feed_stream(spark, src, file_glob="*.parquet", files_per_batch=1)
    counts = feed_stream.file_counts(stream, out)
    assert_same_rows(spark_rows(counts), spark_rows(ingest.ingest_file_counts(feed)))
    stream = feed_stream.feed_stream(spark, src, file_glob="*.parquet", files_per_batch=1)
    stats = feed_stream.monthly_stats(stream, out)
    want = climate.all_station_monthly_stats(upsert.upsert_station_minute(ingest.storage_rows(feed)))
    assert_same_rows(spark_rows(stats), spark_rows(want))


def test_streams_read_a_feed_stored_as_part_files(spark, tmp_path):
    feed = read_feed(spark, data_dir("odd"))
    feed.repartition(3).write.parquet(str(tmp_path / "asos_reports.parquet"))
    assert_same_rows(spark_rows(jobs.stream_file_counts(spark, str(tmp_path))), spark_rows(ingest.ingest_file_counts(feed)))
    rejected = jobs.stream_rejected_reports(spark, str(tmp_path)).select("ingest_seq", "reason")
    assert_same_rows(spark_rows(rejected), spark_rows(ingest.rejected_reports(feed).select("ingest_seq", "reason")))


def test_monthly_statistics_shuffle_rows_once(spark):
    rows = ingest.storage_rows(read_feed(spark, data_dir("odd")))
    months = rows.select("year", "month").distinct().orderBy("year", "month").limit(5).localCheckpoint()
    stats = feed_stream.stats_of_months(rows, months)
    assert stats._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    want = climate.all_station_monthly_stats(upsert.upsert_station_minute(rows.join(months, ["year", "month"], "left_semi")))
    assert_same_rows(spark_rows(stats), spark_rows(want))
