"""CSV lines and wind roses against rows worked out by hand."""

from __future__ import annotations

import pytest

from stationlab.operators.climate import wind_rose
from stationlab.operators.ingest import storage_rows
from stationlab.operators.regimes import rounded_centres
from stationlab.schema import STORED_COLUMNS
from stationlab.sources.csv_lines import feed_of_lines, fields, headers, last_of_lines, load_csv_lines, read_csv_lines
from pyspark.sql import functions as F

# Made-up downloads: headers in another order, quotes, a line cut short, a
# repeated header and blank lines.
FILES = {
    "a.csv": [
        "station,valid,lat,lon,tmpf,skyc1,metar",
        "AAA,2003-04-07 06:05,45.5,1.25,50.1,,first",
        "",
        'AAA,2003-04-07 06:05,45.5,1.25,M,CLR,"a, ""b"""',
        "station,valid,lat,lon,tmpf,skyc1,metar",
        "BBB,2003-04-07 06:05,45.5,1.25,41",
    ],
    "b.csv": [
        "lon,lat,extra,valid,station,tmpf",
        "1.25,45.5,x,2003-04-07 06:06,AAA,52",
        "M,45.5,x,2003-04-07 06:07,AAA,52",
    ],
}


def expected(table):
    rows = {(r.station_id, r.minute): r for r in table.collect()}
    assert set(rows) == {("AAA", 5), ("BBB", 5), ("AAA", 6)}
    last = rows["AAA", 5]
    assert (last.source_file, last.tmpf, last.skyc1, last.metar) == ("a.csv", None, "CLR", 'a, "b"')
    assert (rows["BBB", 5].tmpf, rows["BBB", 5].skyc1) == (41.0, None)
    assert (rows["AAA", 6].tmpf, rows["AAA", 6].source_file) == (52.0, "b.csv")
    assert rows["AAA", 5].ingest_seq < rows["BBB", 5].ingest_seq < rows["AAA", 6].ingest_seq


def test_lines_load_under_their_own_headers(spark, tmp_path):
    rows = [(n, i, t) for n, own in FILES.items() for i, t in enumerate(own)]
    lines = spark.createDataFrame(rows, "file_name string, line_id long, text string").repartition(5)
    expected(load_csv_lines(lines, str(tmp_path)))
    reasons = {(r.source_file, r.reason) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert reasons == {("a.csv", "bad_valid"), ("b.csv", "bad_coordinates")}
    counts = {r.source_file: (r.lines, r.accepted, r.rejected) for r in spark.read.parquet(f"{tmp_path}/file_counts").collect()}
    assert counts == {"a.csv": (4, 3, 1), "b.csv": (2, 1, 1)}


def test_a_folder_loads_like_its_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, own in FILES.items():
        (tmp_path / "in" / name).write_text("\n".join(own) + "\n")
    expected(load_csv_lines(read_csv_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")))


def test_lines_are_shuffled_once(spark):
    rows = [(n, i, t) for n, own in FILES.items() for i, t in enumerate(own)]
    lines = spark.createDataFrame(rows, "file_name string, line_id long, text string")
    files = headers(lines).persist()
    files.count()
    feed = feed_of_lines(lines, files)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "BroadcastHashJoin" in plan(feed) and "hashpartitioning" not in plan(feed)
    stored = storage_rows(feed.filter("station = 'AAA'"), (*STORED_COLUMNS, "source_file"))
    last = plan(last_of_lines(stored))
    assert last.count("rangepartitioning") == 1 and "hashpartitioning" not in last
    files.unpersist()


def test_odd_lines_load_as_before(spark, tmp_path):
    """Made up: lines without text, file or number, a file of a header only, and numbers that come twice."""
    head, line = "station,valid,lat,lon,tmpf,tmpf", "AAA,2003-04-07 06:05,45.5,1.25,50,60"
    rows = [("a", 0, None), ("a", 1, " "), ("a", 2, head), ("a", 3, line), ("a", 3, line), ("a", None, line), ("a", 4, None),
            (None, 0, head), (None, 1, line), ("b", 0, head), ("c", 5, "valid,lat,lon"), ("c", 6, "2003-04-07 06:05,45.5,1.25,9")]
    lines = spark.createDataFrame(rows, "file_name string, line_id long, text string")
    table = load_csv_lines(lines, str(tmp_path)).collect()
    assert [(r.source_file, r.ingest_seq, r.station_id, r.tmpf) for r in table] == [("a", (1 << 40) + 1, "AAA", 50.0)]
    rejected = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert [(r.source_file, r.station, r.reason) for r in rejected] == [("c", None, "no_station")]
    counts = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/file_counts").collect()}
    assert counts == {("a", 2, 2, 0), ("c", 1, 0, 1)}


@pytest.mark.parametrize("line, own", [
    (",a,", ["", "a", ""]), ('"x,1",,"q""q"', ["x,1", "", 'q"q']), ("", [""]),
])
def test_fields(spark, line, own):
    assert spark.range(1).select(fields(F.lit(line)).alias("f")).first().f == own


def test_wind_rose_by_hand(spark):
    rows = [("A", 0.0, 4.0), ("A", 360.0, 6.0), ("A", 11.25, 2.0), ("A", 348.75, 2.0), ("A", None, 0.0),
            ("A", 90.0, None), ("A", 400.0, 3.0), ("M", 180.0, 1.0)]
    found = {(r.station_id, r.direction): (r.n, r.share, r.mean_sknt, r.max_sknt)
             for r in wind_rose(spark.createDataFrame(rows, "station_id string, drct float, sknt float")).collect()}
    assert found == {
        ("A", "N"): (3, 0.6, 4.0, 6.0), ("A", "NNE"): (1, 0.2, 2.0, 2.0), ("A", "calm"): (1, 0.2, 0.0, 0.0),
        ("M", "S"): (1, 1.0, 1.0, 1.0),
    }


def test_centres_round_their_exact_binary_value(spark):
    centres = spark.createDataFrame([(1, 0, [2.675], 5, 1)], "run_id long, cluster_id int, centre array<double>, n long, passes int")
    runs = spark.createDataFrame([(1, ["tmpf"], ["tmpf"])], "run_id long, indicators array<string>, names array<string>")
    row = rounded_centres(centres, runs).first().asDict()
    assert [2.67] in row.values()
