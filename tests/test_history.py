"""History requests over a few made-up reports, worked out by hand."""

from __future__ import annotations

import pytest

from stationlab.functions.calendar import season_of_month
from stationlab.operators import history
from stationlab.schema import INDICATORS, TIME_PARTS

ROWS = [
    # Out of time order; the second report of January has no temperature.
    ("AAA", 2005, 3, 1, 0, 0, 16.0), ("AAA", 2005, 1, 1, 0, 0, 10.0), ("AAA", 2005, 1, 2, 0, 0, None), ("AAA", 2005, 1, 3, 0, 0, 14.0),
    ("AAA", 2005, 2, 1, 0, 0, 20.0), ("AAA", 2005, 2, 1, 0, 5, 22.0), ("AAA", 2004, 13, 1, 0, 0, 7.0), ("aaa", 2005, 1, 1, 0, 0, 99.0),
    ("BBB", 2003, 6, 1, 0, 0, None),
]
REQUESTS = [
    (1, "AAA", "tmpf", None), (2, "AAA", " TMPF ", 3), (3, "AAA", "tmpf", 5), (4, "AAA", "metar", 5), (5, "AAA", "tmpf", 0),
    (6, "ZZZ", "tmpf", 5), (7, "BBB", "tmpf", 5), (8, "AAA", "tmpf", 4),
]


@pytest.fixture(scope="module")
def tables(spark):
    fields = ", ".join(f"{c} float" for c in INDICATORS if c != "tmpf")
    blank = (None,) * (len(INDICATORS) - 1)
    rows = spark.createDataFrame(
        [(*row, *blank) for row in ROWS], f"station_id string, {', '.join(f'{c} int' for c in TIME_PARTS)}, tmpf float, {fields}"
    )
    return spark.createDataFrame(REQUESTS, "request_id long, station_id string, indicator string, row_limit int"), rows


def test_the_cap_counts_rows_without_value(tables):
    found = {(r.request_id, r.year, r.month, r.day, r.value) for r in history.station_history_rows(*tables).collect()}
    assert {r[1:] for r in found if r[0] == 2} == {(2004, 13, 1, 7.0), (2005, 1, 1, 10.0)}
    assert {r[1:] for r in found if r[0] == 8} == {(2004, 13, 1, 7.0), (2005, 1, 1, 10.0), (2005, 1, 3, 14.0)}
    assert {r[0] for r in found} == {1, 2, 3, 8}


def test_monthly_and_seasonal_statistics(tables):
    months = history.request_months(*tables)
    monthly = {tuple(r)[:3]: tuple(r)[3:] for r in history.monthly_stats(months).collect()}
    assert monthly == {
        (1, 2004, 13): (1, 7.0, 7.0, 7.0, 0.0), (1, 2005, 1): (2, 12.0, 10.0, 14.0, 2.0),
        (1, 2005, 2): (2, 21.0, 20.0, 22.0, 1.0), (1, 2005, 3): (1, 16.0, 16.0, 16.0, 0.0),
        (2, 2004, 13): (1, 7.0, 7.0, 7.0, 0.0), (2, 2005, 1): (1, 10.0, 10.0, 10.0, 0.0),
        (3, 2004, 13): (1, 7.0, 7.0, 7.0, 0.0), (3, 2005, 1): (2, 12.0, 10.0, 14.0, 2.0), (3, 2005, 2): (1, 20.0, 20.0, 20.0, 0.0),
        (8, 2004, 13): (1, 7.0, 7.0, 7.0, 0.0), (8, 2005, 1): (2, 12.0, 10.0, 14.0, 2.0),
    }
    seasonal = {tuple(r)[:2]: tuple(r)[2:] for r in history.seasonal_stats(months).collect()}
    # 7, 10, 14, 20 and 22: mean 14.6, squared distances 163.2 in all.
    assert seasonal[1, 4] == pytest.approx((5, 14.6, 7.0, 22.0, (163.2 / 5) ** 0.5))
    assert seasonal[1, 1] == (1, 16.0, 16.0, 16.0, 0.0)


def test_matrix_and_status(tables):
    requests, rows = tables
    months = history.request_months(requests, rows)
    matrix = {(r.request_id, r.year): tuple(r)[2:] for r in history.year_month_matrix(requests, history.monthly_stats(months)).collect()}
    assert len(matrix) == 6 * 9
    assert matrix[1, 2005] == (12.0, 21.0, 16.0, *[0.0] * 9)
    assert set(matrix[1, 2004]) == set(matrix[6, 2005]) == {0.0}
    status = {r.request_id: (r.indicator, r.status, r.rows) for r in history.history_request_status(requests, months).collect()}
    assert status == {
        1: ("tmpf", "ok", 6), 2: ("tmpf", "ok", 2), 3: ("tmpf", "ok", 4), 4: (None, "bad_indicator", 0), 5: ("tmpf", "bad_limit", 0),
        6: ("tmpf", "no_station", 0), 7: ("tmpf", "no_values", 0), 8: ("tmpf", "ok", 3),
    }


def test_seasons(spark):
    rows = spark.range(0, 14).select(season_of_month("id").alias("season")).collect()
    assert [r.season for r in rows] == [4, 4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4]
