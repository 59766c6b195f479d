"""The whole history question in one job: from the raw feed to statistics.

Loads the station-minute table from the feed once and answers every
history request together: monthly statistics (returned), seasonal
statistics, the 2001-2009 year by month grid and a status row per request,
invalid ones included, all written to one folder.  A bad request only
yields its status row; it never affects another request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import history
from stationlab.schema import INDICATORS
from stationlab.session import checkpoint_root, work_dir
from stationlab.sources import feed as sources
from stationlab.sources.latest import latest_rows


@dataclass
class StationHistory:
    monthly: DataFrame
    seasonal: DataFrame
    matrix: DataFrame
    status: DataFrame
    out_dir: str | None


def answer(requests: DataFrame, station_minute: DataFrame) -> StationHistory:
    """All outputs of the history question as DataFrames (nothing written)."""
    months = history.request_months(requests, station_minute).checkpoint()
    monthly = history.monthly_stats(months)
    return StationHistory(
        monthly,
        history.seasonal_stats(months),
        history.year_month_matrix(requests, monthly),
        history.history_request_status(requests, months),
        None,
    )


def station_indicator_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> StationHistory:
    """Answer every history request of ``tables_dir``; write ``monthly``,
    ``seasonal``, ``matrix`` and ``status`` under ``out_dir`` (default: a
    new folder under the shared checkpoint folder)."""
    requests = sources.read_table(spark, tables_dir, sources.HISTORY_REQUESTS)
    checkpoint_root(spark)
    stations = requests.select("station_id")
    station_minute = latest_rows(spark, tables_dir, "station_minute", INDICATORS, only=stations).checkpoint()
    result = answer(requests, station_minute)
    out = out_dir or work_dir(spark, "station-history")
    names = ("monthly", "seasonal", "matrix", "status")
    for n in names:
        getattr(result, n).write.mode("overwrite").parquet(f"{out}/{n}")
    read = {n: spark.read.parquet(f"{out}/{n}") for n in names}
    return StationHistory(read["monthly"], read["seasonal"], read["matrix"], read["status"], out)
