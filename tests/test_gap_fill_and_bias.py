"""Hand-written cases: gaps filled from METAR text, and departures from neighbours."""

from __future__ import annotations

import pytest

from stationlab.operators.bias import station_bias
from stationlab.operators.gap_fill import FILLED, fill_from_metar

COLUMNS = "ingest_seq long, station_id string, year int, month int, day int, hour int, minute int, metar string, "


def test_gaps_are_filled_from_the_observation_only(spark):
    # The reports are made up for the test.
    texts = {
        1: "LFPG 010600Z 24012G25KT 9999 M03/M11 Q1013 NOSIG",
        2: "LFPG 010600Z VRB03KT 0800 12/08 A2992",
        3: "LFPG 010600Z RMK 24012KT 9999 10/05 Q1013",
        4: "LFPG 24012KTS 99999 1/05 q1013",
        5: None,
    }
    blank = [None] * len(FILLED)
    rows = [(i, "LFPG", 2005, 1, 1, 6, 0, text, *blank) for i, text in texts.items()]
    rows.append((6, "LFPG", 2005, 1, 1, 6, 0, texts[1], 50.0, *blank[1:]))
    given = spark.createDataFrame(rows, COLUMNS + ", ".join(f"{c} float" for c in FILLED))
    got = {r["ingest_seq"]: r for r in fill_from_metar(given).collect()}
    values = [got[1][c] for c in FILLED]
    assert values == pytest.approx([26.6, 12.2, 240, 12, 25, 9999 / 1609.344, 1013 / 33.8639])
    assert got[1]["filled"] == list(FILLED)
    assert got[2]["filled"] == ["tmpf", "dwpf", "sknt", "vsby", "alti"]
    assert got[2]["alti"] == pytest.approx(29.92)
    assert [got[i]["filled"] for i in (3, 4, 5)] == [[], [], []]
    assert got[6]["tmpf"] == 50.0 and "tmpf" not in got[6]["filled"]


def test_departure_from_the_median_of_near_places(spark):
    places = [(44.0, 1.0, 60.0), (45.0, 1.0, 50.0), (44.0, 3.0, 54.0), (48.0, 1.0, 10.0), (45.0, 0.0, None)]
    rows = [(2005, 1, 1, 6, *p) for p in places]
    given = spark.createDataFrame(rows, "year int, month int, day int, hour int, latitude float, longitude float, tmpf float")
    got = {(r["latitude"], r["longitude"]): r for r in station_bias(given).collect()}
    assert {k: r["mean_departure"] for k, r in got.items()} == {(44.0, 1.0): 8.0, (45.0, 1.0): -10.0, (44.0, 3.0): -6.0}
    assert got[(45.0, 1.0)]["max_departure"] == 10.0 and got[(45.0, 1.0)]["compared"] == 1


def test_neighbours_are_never_broadcast(spark):
    given = spark.createDataFrame([(2005, 1, 1, 6, 44.0, 1.0, 60.0)], "year int, month int, day int, hour int, latitude float, longitude float, tmpf float")
    assert "Broadcast" not in station_bias(given)._jdf.queryExecution().executedPlan().toString()
