"""Reading downloaded CSV files by header name, then parsing them."""

from __future__ import annotations

import tempfile

from stationlab.operators import ingest
from stationlab.schema import RAW_FIELDS
from stationlab.sources.feed import read_csv_feed


def _line(**values):
    return [values.get(f, "M") for f in RAW_FIELDS]


def test_header_order_extra_columns_and_odd_fields(spark):
    # Made-up report lines for the test, with damaged and missing fields.
    rows = [
        _line(station="AAAA", valid="2001-07-03 06:05", lat="45.5", lon="1.25", tmpf="46.4", skyc1="M", wxcodes=""),
        _line(station="AAAA", valid="2001-7-3 6:5", lat="45.5", lon="1.25", tmpf="T"),
        _line(station="M", valid="2001-07-03 06:05:59Z", lat=" 45.5 ", lon="1.25"),
        _line(station="BBBB", valid="2001-07-03T06:05", lat="45.5", lon="1.25"),
        _line(station="BBBB", valid="2001-13-40 25:61", lat="M", lon="1.25"),
        _line(station="CCCC", valid="2001-13-40 25:61", lat="44", lon="2"),
    ]
    header = list(reversed(RAW_FIELDS)) + ["extra"]
    folder = tempfile.mkdtemp(prefix="stationlab-csv-")
    with open(f"{folder}/asos_200107_r00a.csv", "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            by_name = dict(zip(RAW_FIELDS, r))
            fh.write(",".join([by_name[h] if h in by_name else "x" for h in header]) + "\n")
    feed = read_csv_feed(spark, folder)
    assert feed.count() == 6
    assert [r["ingest_seq"] for r in feed.orderBy("ingest_seq").collect()] == sorted(
        r["ingest_seq"] for r in feed.collect()
    )
    parsed = ingest.parse_reports(feed).orderBy("ingest_seq").collect()
    assert [(p["station_id"], p["year"], p["month"], p["day"], p["hour"], p["minute"]) for p in parsed] == [
        ("AAAA", 2001, 7, 3, 6, 5),
        ("AAAA", 2001, 7, 3, 6, 5),
        ("M", 2001, 7, 3, 6, 5),
        ("CCCC", 2001, 13, 40, 25, 61),
    ]
    first = parsed[0]
    assert first["tmpf"] == 46.4 and first["skyc1"] is None and first["wxcodes"] is None
    assert parsed[1]["tmpf"] is None and parsed[2]["latitude"] == 45.5
    stored = ingest.storage_rows(feed).orderBy("ingest_seq").first()
    assert stored["tmpf"] == 46.400001525878906
    reasons = sorted(r["reason"] for r in ingest.rejected_reports(feed).collect())
    assert reasons == ["bad_coordinates", "bad_valid"]
    errors = ingest.field_errors(feed).collect()
    assert [(e["field"], e["raw"]) for e in errors] == [("tmpf", "T")]
