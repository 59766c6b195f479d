"""The whole hourly map from a feed of a few made-up reports."""

from __future__ import annotations

from stationlab import jobs
from stationlab.schema import RAW_FIELDS


def test_map_of_two_stations(spark, tmp_path):
    def line(seq, station, lon, value):
        own = {"station": station, "valid": "2003-04-07 06:00", "lat": "45.0", "lon": lon, "tmpf": value}
        return (seq, "a.csv", *(own.get(f, "M") for f in RAW_FIELDS))

    rows = [line(0, "A", "1.0", "10"), line(1, "B", "1.2", "30"), line(2, "A", "1.0", "20")]
    schema = "ingest_seq long, source_file string, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "asos_reports.parquet"))
    request = [(7, 2003, 4, 7, 6, "tmpf", 44.95, 45.15, 0.95, 1.35, 0.0, 1.0, 0.5)]
    spark.createDataFrame(
        request,
        "request_id long, year int, month int, day int, hour int, indicator string, lat_min double, lat_max double, "
        "lon_min double, lon_max double, nugget double, partial_sill double, range_deg double",
    ).write.parquet(str(tmp_path / "map_requests.parquet"))
    cells = jobs.indicator_map(spark, str(tmp_path))
    assert dict(cells.dtypes)["request_id"] == "bigint"
    found = cells.collect()
    assert len(found) == 8
    assert {r.request_id for r in found} == {7}
    # The later report of A counts, so estimates lie around 20 and 30.
    assert all(15 < r.estimate < 35 for r in found)
    west, east = min(found, key=lambda r: r.cell_lon), max(found, key=lambda r: r.cell_lon)
    assert west.estimate < 25 < east.estimate
