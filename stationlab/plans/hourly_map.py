"""The whole map question in one job: from the raw feed to rasters.

Loads the location-hour table from the feed, selects every request's
snapshot, fits a Gaussian variogram for each request that brings none,
kriges every grid cell and assigns contour bands.  The rasters and a status
row per request (invalid ones included) are written to one folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import kriging
from stationlab.schema import INDICATORS
from stationlab.session import checkpoint_root, work_dir
from stationlab.sources import feed as sources
from stationlab.sources.latest import latest_rows


@dataclass
class HourlyMaps:
    raster: DataFrame
    status: DataFrame
    out_dir: str | None


def raster(requests: DataFrame, location_hour: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(raster with bands, snapshot points) of every request with points."""
    points = kriging.snapshot_points(requests, location_hour).checkpoint()
    fitted = kriging.variogram_fit(kriging.empirical_variogram(points))
    models = kriging.map_models(requests, points, fitted)
    cells = kriging.krige_grid(models, points, requests)
    banded = kriging.contour_bands(cells, kriging.snapshot_extent(points))
    out = banded.select("request_id", "cell_id", "cell_lat", "cell_lon", "estimate", "variance", "band")
    return out, points


def hourly_maps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> HourlyMaps:
    """Answer every map request of ``tables_dir``; write ``raster`` and
    ``status`` under ``out_dir`` (default: a new folder under the shared
    checkpoint folder)."""
    requests = sources.read_table(spark, tables_dir, sources.MAP_REQUESTS)
    checkpoint_root(spark)
    hours = requests.select("year", "month", "day", "hour")
    location_hour = latest_rows(spark, tables_dir, "location_hour", INDICATORS, only=hours)
    cells, points = raster(requests, location_hour)
    status = kriging.map_request_status(requests, points)
    out = out_dir or work_dir(spark, "hourly-maps")
    cells.repartitionByRange("request_id", "cell_id").sortWithinPartitions("request_id", "cell_id").write.mode("overwrite").parquet(f"{out}/raster")
    status.write.mode("overwrite").parquet(f"{out}/status")
    r = spark.read.parquet(f"{out}/raster").select(
        "request_id", "cell_id", "cell_lat", "cell_lon", "estimate", "variance", "band"
    )
    return HourlyMaps(r, spark.read.parquet(f"{out}/status"), out)
