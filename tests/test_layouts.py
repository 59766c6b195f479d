"""Stored layouts: loads, reload counts, resumable merges, pruning."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stationlab.operators import ingest
from stationlab.schema import INDICATORS
from stationlab.sources.feed import read_feed
from tests.conftest import data_dir
from tests.rowcompare import assert_same_rows, spark_rows


def _seqs(df):
    return sorted(r["ingest_seq"] for r in df.select("ingest_seq").collect())


class Stopped(Exception):
    """Ends a merge between two files."""


def test_lines_are_read_once(spark, tmp_path):
    feed = read_feed(spark, data_dir("odd"))
    lines = ingest.sort_lines(feed)
    assert_same_rows(spark_rows(lines.stored().drop("source_file")), spark_rows(ingest.storage_rows(feed)))
    assert_same_rows(spark_rows(lines.rejected()), spark_rows(ingest.rejected_reports(feed)))
    assert_same_rows(spark_rows(lines.file_counts()), spark_rows(ingest.ingest_file_counts(feed)))


def test_more_lines_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 50)
    feed = read_feed(spark, data_dir("sf0.001"))
    lines = ingest.sort_lines(feed)
    sizes = [r["count"] for r in lines.lines.groupBy(F.spark_partition_id()).count().collect()]
    lines.release()
    assert sum(sizes) == feed.count()
    assert len(sizes) > feed.count() / 50 / 2


def test_large_feeds_are_dealt_while_they_are_read(spark):
    few = spark.sparkContext.defaultParallelism
    assert ingest.task_count(spark, 15_000_000) == max(few, 150)
    assert ingest.task_count(spark, 140_000_000) == max(few, 200)
    assert ingest.task_count(spark, 3_000_000_000) == max(few, 3000)


def test_lines_are_kept_as_narrow_as_they_are_stored(spark):
    lines = ingest.sort_lines(read_feed(spark, data_dir("odd")))
    kinds = dict(lines.lines.dtypes)
    assert {kinds[c] for c in ("latitude", "longitude", *INDICATORS)} == {"float"}
    assert lines.lines.filter("reason IS NULL AND valid IS NOT NULL").isEmpty()
    lines.release()
