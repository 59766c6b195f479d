"""Hourly maps: ordinary kriging of one indicator at one hour onto a grid.

Map requests name an hour, an indicator, an area and optionally a Gaussian
variogram (nugget, partial sill, range).  The work per request:

* snapshot points: the location-hour rows of that hour inside the area
  with the indicator present.  Rows are matched to requests through an
  equi-join on (hour, 1-degree tile) - a request is expanded to the tiles
  its area covers - so no request scans the rows of other places;
* the empirical semivariogram over all point pairs, in 20 distance bins,
  from blocks of points, and a least-squares Gaussian fit by aggregation;
* the grid: 0.1 degree cells, half-open at the upper edges;
* the kriging solve.  It is the one step Spark's built-ins cannot express:
  each request's points (a bounded set: the stations of one area at one
  hour) ride along with each grid tile, and ``mapInPandas`` solves the
  tile's cells together with NumPy, so the work spreads over
  requests x tiles.

Model: gamma(h) = c0 + c (1 - exp(-(h/a)^2)) for h > 0, gamma(0) = 0, h
the planar distance in degrees (x = longitude, y = latitude), distances
below 1e-10 counting as 0.  A fitted or supplied nugget is floored at 0.01 c,
since a Gaussian model without nugget is numerically singular.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.geometry import mercator_x, mercator_y, planar_distance
from stationlab.functions.indicators import indicator_value, match_indicator
from stationlab.schema import INDICATORS
from stationlab.session import checkpoint_root

LAGS = 20
STEP = 0.1
ZERO_DISTANCE = 1e-10
NUGGET_FLOOR = 0.01
RANGE_CANDIDATES = 64
TILE_CELLS = 2048
BLOCK_POINTS = 1024
CELL_POINTS = 1 << 18
HOUR = ("year", "month", "day", "hour")

GRID_SCHEMA = (
    "request_id long, cell_id int, cell_lat double, cell_lon double, "
    "estimate double, variance double"
)


# ------------------------------------------------------------ requests, points


def checked_map_requests(requests: DataFrame) -> DataFrame:
    """Requests with the matched indicator and whether a model is supplied."""
    given = F.col("nugget").isNotNull() & F.col("partial_sill").isNotNull() & F.col("range_deg").isNotNull()
    return requests.select(
        "request_id", *HOUR, "lat_min", "lat_max", "lon_min", "lon_max",
        "nugget", "partial_sill", "range_deg",
        match_indicator("indicator").alias("indicator_name"),
        given.alias("has_model"),
    )


def _span(lo: Column, hi: Column) -> Column:
    a, b = F.floor(lo).cast("int"), F.floor(hi).cast("int")
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<int>"))


def snapshot_points(requests: DataFrame, location_hour: DataFrame) -> DataFrame:
    """request_id, latitude, longitude, value of every valid request."""
    req = (
        checked_map_requests(requests)
        .filter(F.col("indicator_name").isNotNull())
        .select(
            "request_id", *HOUR, "lat_min", "lat_max", "lon_min", "lon_max", "indicator_name",
            F.explode(_span(F.col("lat_min"), F.col("lat_max"))).alias("_tlat"),
        )
        .select("*", F.explode(_span(F.col("lon_min"), F.col("lon_max"))).alias("_tlon"))
    )
    lat = F.col("latitude").cast("double")
    lon = F.col("longitude").cast("double")
    rows = location_hour.select(
        *HOUR,
        lat.alias("latitude"),
        lon.alias("longitude"),
        *INDICATORS,
        F.floor(lat).cast("int").alias("_tlat"),
        F.floor(lon).cast("int").alias("_tlon"),
    )
    j = rows.join(req, [*HOUR, "_tlat", "_tlon"]).filter(
        F.col("latitude").between(F.col("lat_min"), F.col("lat_max"))
        & F.col("longitude").between(F.col("lon_min"), F.col("lon_max"))
    )
    return (
        j.select("request_id", "latitude", "longitude", indicator_value("indicator_name").alias("value"))
        .filter(F.col("value").isNotNull())
    )


def snapshot_extent(points: DataFrame) -> DataFrame:
    """Point count, value range and coordinate bounds padded by 0.1 degree."""
    return points.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        (F.min("latitude") - 0.1).alias("lat_lo"),
        (F.max("latitude") + 0.1).alias("lat_hi"),
        (F.min("longitude") - 0.1).alias("lon_lo"),
        (F.max("longitude") + 0.1).alias("lon_hi"),
    )


def station_pairs(points: DataFrame) -> DataFrame:
    """Every unordered pair of a request's points, smaller (lat, lon) first."""
    a = points.select("request_id", F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"), F.col("value").alias("v1"))
    b = points.select("request_id", F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), F.col("value").alias("v2"))
    first = (F.col("lat1") < F.col("lat2")) | ((F.col("lat1") == F.col("lat2")) & (F.col("lon1") < F.col("lon2")))
    j = a.join(b, "request_id").filter(first)
    return j.select(
        "request_id", "lat1", "lon1", "lat2", "lon2",
        planar_distance(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("h"),
        ((F.col("v1") - F.col("v2")) * (F.col("v1") - F.col("v2")) / 2).alias("semivariance"),
    )


def point_blocks(points: DataFrame, size: int = BLOCK_POINTS) -> DataFrame:
    """Every two blocks of about ``size`` points of a request, a block with itself included.

    A snapshot of n points makes n / size blocks, and a row holds two of them, so
    all pairs of points meet without being written out.
    """
    counts = points.groupBy("request_id").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    dealt = points.join(counts, "request_id").withColumn("block", F.pmod(F.xxhash64("latitude", "longitude"), F.col("blocks")).cast("int"))
    place = F.struct("latitude", "longitude", "value")
    blocks = dealt.groupBy("request_id", "blocks", "block").agg(F.collect_list(place).alias("members"))
    met = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("leads", F.col("block") <= F.col("other"))
    return met.groupBy("request_id", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).agg(
        F.first(F.when(F.col("leads"), F.col("members")), ignorenulls=True).alias("left"),
        F.first(F.when(~F.col("leads"), F.col("members")), ignorenulls=True).alias("right"),
    )


def _block_pairs(row) -> tuple[np.ndarray, np.ndarray]:
    """Distance and semivariance of all pairs of a row of point_blocks."""
    left = np.array([tuple(p.values()) for p in row.left]).reshape(-1, 3)
    right = left if row.a == row.b else np.array([tuple(p.values()) for p in (() if row.right is None else row.right)]).reshape(-1, 3)
    first, second = np.triu_indices(len(left), 1) if row.a == row.b else np.indices((len(left), len(right))).reshape(2, -1)
    apart = left[first] - right[second]
    return np.sqrt(np.square(apart[:, 0]) + np.square(apart[:, 1])), np.square(apart[:, 2]) / 2


def _block_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [(row.request_id, h.min(), h.max()) for row in pdf.itertuples() if len(h := _block_pairs(row)[0])]
        yield pd.DataFrame(found, columns=["request_id", "lo", "hi"])


def empirical_variogram(points: DataFrame, lags: int = LAGS, size: int = BLOCK_POINTS) -> DataFrame:
    """Mean distance and semivariance of all pairs, in ``lags`` equal bins of their distances.

    Blocks of points are compared with NumPy, first for the least and largest
    distance, then for sums per bin; only those sums are shuffled.
    """

    def bin_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for row in pdf.itertuples():
                h, gamma = _block_pairs(row)
                width = (row.hi - row.lo) / lags
                bins = np.minimum(np.floor((h - row.lo) / width) if width else np.zeros(len(h)), lags - 1).astype(int)
                count, far, half = (np.bincount(bins, weights, lags) for weights in (None, h, gamma))
                found += [(row.request_id, i, far[i], half[i], int(count[i])) for i in np.flatnonzero(count)]
            yield pd.DataFrame(found, columns=["request_id", "bin", "far", "half", "pairs"])

    blocks = point_blocks(points, size)
    bounds = blocks.mapInPandas(_block_bounds, "request_id long, lo double, hi double")
    bounds = bounds.groupBy("request_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    sums = blocks.join(bounds, "request_id").mapInPandas(bin_sums, "request_id long, bin int, far double, half double, pairs long")
    pairs = F.sum("pairs")
    return sums.groupBy("request_id", "bin").agg(
        (F.sum("far") / pairs).alias("lag"), (F.sum("half") / pairs).alias("gamma"), pairs.alias("pairs")
    )


def variogram_fit(variogram: DataFrame, candidates: int = RANGE_CANDIDATES) -> DataFrame:
    """Least-squares Gaussian model per request, nugget floored at 0.01 c.

    For a fixed range a the model is linear in (c0, c), so each candidate
    a = (j/64) L is scored with three closed-form fits - free, c0 = 0 and
    c = 0 - keeping fits whose parameters are >= 0; the lowest squared error
    wins, ties to the lowest j, then in that order.  Fewer than 3 bins give
    a pure nugget (mean gamma) with range L.
    """
    per = Window.partitionBy("request_id")
    base = variogram.select(
        "request_id", "lag", "gamma",
        F.max("lag").over(per).alias("_L"),
        F.count(F.lit(1)).over(per).alias("_bins"),
        F.avg("gamma").over(per).alias("_gbar"),
    )
    cand = base.filter(F.col("_bins") >= 3).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(candidates))).alias("j")
    )
    a = F.col("j") * F.col("_L") / candidates
    x = F.lit(1.0) - F.exp(-F.pow(F.col("lag") / a, 2))
    fit = Window.partitionBy("request_id", "j")
    cand = cand.withColumn("a", a).withColumn("x", x)
    cand = cand.select(
        "*",
        F.avg("x").over(fit).alias("_xbar"),
        F.sum(F.col("x") * F.col("x")).over(fit).alias("_sxx0"),
        F.sum(F.col("x") * F.col("gamma")).over(fit).alias("_sxg0"),
    )
    cand = cand.select(
        "*",
        F.sum((F.col("x") - F.col("_xbar")) * (F.col("x") - F.col("_xbar"))).over(fit).alias("_sxx"),
        F.sum((F.col("x") - F.col("_xbar")) * (F.col("gamma") - F.col("_gbar"))).over(fit).alias("_sxg"),
    )
    c_free = F.when(F.col("_sxx") > 0, F.col("_sxg") / F.col("_sxx"))
    cand = cand.withColumn("_c_free", c_free).withColumn(
        "_c0_free", F.col("_gbar") - F.col("_c_free") * F.col("_xbar")
    ).withColumn("_c_only", F.when(F.col("_sxx0") > 0, F.col("_sxg0") / F.col("_sxx0")))

    def resid(c0: Column, c: Column) -> Column:
        r = F.col("gamma") - c0 - c * F.col("x")
        return r * r

    scored = cand.groupBy("request_id", "j", "a").agg(
        F.first("_c0_free").alias("c0_0"), F.first("_c_free").alias("c_0"),
        F.sum(resid(F.col("_c0_free"), F.col("_c_free"))).alias("sse_0"),
        F.first("_c_only").alias("c_1"),
        F.sum(resid(F.lit(0.0), F.col("_c_only"))).alias("sse_1"),
        F.first("_gbar").alias("c0_2"),
        F.sum(resid(F.col("_gbar"), F.lit(0.0))).alias("sse_2"),
    )
    fits = scored.select(
        "request_id",
        F.explode(
            F.array(
                F.struct(F.col("sse_0").alias("sse"), F.col("j"), F.lit(0).alias("kind"), F.col("c0_0").alias("c0"), F.col("c_0").alias("c"), F.col("a")),
                F.struct(F.col("sse_1").alias("sse"), F.col("j"), F.lit(1).alias("kind"), F.lit(0.0).alias("c0"), F.col("c_1").alias("c"), F.col("a")),
                F.struct(F.col("sse_2").alias("sse"), F.col("j"), F.lit(2).alias("kind"), F.col("c0_2").alias("c0"), F.lit(0.0).alias("c"), F.col("a")),
            )
        ).alias("f"),
    ).filter(
        F.col("f.sse").isNotNull() & F.col("f.c0").isNotNull() & F.col("f.c").isNotNull()
        & (F.col("f.c0") >= 0) & (F.col("f.c") >= 0)
    )
    best = fits.groupBy("request_id").agg(F.min("f").alias("b"))
    fitted = best.join(base.select("request_id", "_bins").distinct(), "request_id").select(
        "request_id",
        F.greatest(F.col("b.c0"), NUGGET_FLOOR * F.col("b.c")).alias("nugget"),
        F.col("b.c").alias("partial_sill"),
        F.col("b.a").alias("range_deg"),
        F.col("b.sse").alias("sse"),
        F.col("_bins").cast("int").alias("bins"),
    )
    few = base.filter(F.col("_bins") < 3).groupBy("request_id").agg(
        F.first("_gbar").alias("nugget"),
        F.first("_L").alias("range_deg"),
        F.sum((F.col("gamma") - F.col("_gbar")) * (F.col("gamma") - F.col("_gbar"))).alias("sse"),
        F.first("_bins").cast("int").alias("bins"),
    ).select("request_id", "nugget", F.lit(0.0).alias("partial_sill"), "range_deg", "sse", "bins")
    return fitted.unionByName(few)


# ------------------------------------------------------------ grid


def grid_shape(requests: DataFrame) -> DataFrame:
    """ny, nx of each request's 0.1 degree grid (0 when the area is empty)."""
    ny = F.ceil(F.lit(10.0) * (F.col("lat_max") - F.col("lat_min")) - F.lit(1e-9)).cast("int")
    nx = F.ceil(F.lit(10.0) * (F.col("lon_max") - F.col("lon_min")) - F.lit(1e-9)).cast("int")
    return requests.select(
        "request_id", "lat_min", "lon_min",
        F.greatest(ny, F.lit(0)).alias("ny"), F.greatest(nx, F.lit(0)).alias("nx"),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """rows dealt over all tasks, a few each, however few bytes they are."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism * 4, 1), *keys)


def grid_tiles(requests: DataFrame, tile_cells: int) -> DataFrame:
    """Each request's grid as ranges of cells, from cell_lo up to cell_hi."""
    total = F.col("ny") * F.col("nx")
    tiles = grid_shape(requests).filter((F.col("ny") > 0) & (F.col("nx") > 0)).select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((total - 1) / tile_cells).cast("int"))).alias("tile")
    )
    return tiles.select(
        "request_id", "lat_min", "lon_min", "nx",
        (F.col("tile") * tile_cells).alias("cell_lo"), F.least((F.col("tile") + 1) * tile_cells, total).alias("cell_hi"),
    )


def kriging_grid(requests: DataFrame, tile_cells: int = 1 << 16) -> DataFrame:
    """One row per request and cell: cell_id = i nx + j at (lat_min + 0.1 i,
    lon_min + 0.1 j), half-open at the upper edges.

    Ranges of cells go to their tasks before the cells exist, so one large
    request is worked on by many.
    """
    cells = spread(grid_tiles(requests, tile_cells), "request_id", "cell_lo").select(
        "request_id", "lat_min", "lon_min", "nx",
        F.explode(F.sequence(F.col("cell_lo"), F.col("cell_hi") - 1)).alias("cell_id"),
    )
    i = F.floor(F.col("cell_id") / F.col("nx"))
    j = F.col("cell_id") % F.col("nx")
    return cells.select(
        "request_id",
        F.col("cell_id").cast("int").alias("cell_id"),
        (F.col("lat_min") + F.lit(STEP) * i.cast("double")).alias("cell_lat"),
        (F.col("lon_min") + F.lit(STEP) * j.cast("double")).alias("cell_lon"),
    )


def mercator_grid(grid: DataFrame) -> DataFrame:
    """Grid cells on the equatorial Mercator plane, in metres."""
    return grid.select(
        "request_id", "cell_id",
        mercator_x(F.col("cell_lon")).alias("x"),
        mercator_y(F.col("cell_lat")).alias("y"),
    )


# ------------------------------------------------------------ solving


def gaussian_gamma(h: np.ndarray, c0: float, c: float, a: float) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        g = c0 + c * (1.0 - np.exp(-np.square(h / a)))
    return np.where(h < ZERO_DISTANCE, 0.0, g)


def kriging_system(lat: np.ndarray, lon: np.ndarray, c0: float, c: float, a: float) -> np.ndarray:
    """Semivariances between all points, bordered by the condition that weights add up to 1."""
    n = len(lat)
    system = np.ones((n + 1, n + 1))
    apart = np.sqrt(np.square(lat[:, None] - lat[None, :]) + np.square(lon[:, None] - lon[None, :]))
    system[:n, :n] = gaussian_gamma(apart, c0, c, a)
    system[n, n] = 0.0
    return system


def krige(
    plat: np.ndarray, plon: np.ndarray, z: np.ndarray,
    tlat: np.ndarray, tlon: np.ndarray, c0: float, c: float, a: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Ordinary kriging estimates and variances at many targets at once."""
    n = len(z)
    lhs = kriging_system(plat, plon, c0, c, a)
    dt = np.sqrt(np.square(plat[:, None] - tlat[None, :]) + np.square(plon[:, None] - tlon[None, :]))
    g0 = gaussian_gamma(dt, c0, c, a)
    rhs = np.vstack([g0, np.ones((1, len(tlat)))])
    try:
        sol = np.linalg.solve(lhs, rhs)
    except np.linalg.LinAlgError:
        sol = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
    lam, mu = sol[:n], sol[n]
    est = lam.T @ z
    var = np.maximum(0.0, np.einsum("ij,ij->j", lam, g0) + mu)
    return est, var


def _solve_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            cells = np.arange(r.cell_lo, r.cell_hi, dtype=np.int64)
            i = (cells // r.nx).astype(np.float64)
            j = (cells % r.nx).astype(np.float64)
            tlat = r.lat_min + STEP * i
            tlon = r.lon_min + STEP * j
            z = np.asarray(r.pz, dtype=np.float64)
            if r.constant:
                est = np.full(len(cells), z[0])
                var = np.full(len(cells), np.nan)
            else:
                est, var = krige(
                    np.asarray(r.plat, dtype=np.float64), np.asarray(r.plon, dtype=np.float64), z,
                    tlat, tlon, float(r.c0), float(r.c), float(r.a),
                )
            yield pd.DataFrame({
                "request_id": np.full(len(cells), r.request_id, dtype=np.int64),
                "cell_id": cells.astype(np.int32),
                "cell_lat": tlat,
                "cell_lon": tlon,
                "estimate": est,
                "variance": var,
            })


def point_sets(points: DataFrame) -> DataFrame:
    """One row per request with its points as arrays, ordered by location."""
    ordered = F.sort_array(F.collect_list(F.struct("latitude", "longitude", "value")))
    return points.groupBy("request_id").agg(ordered.alias("_p")).select(
        "request_id",
        F.transform("_p", lambda p: p["latitude"]).alias("plat"),
        F.transform("_p", lambda p: p["longitude"]).alias("plon"),
        F.transform("_p", lambda p: p["value"]).alias("pz"),
    )


def krige_grid(models: DataFrame, points: DataFrame, requests: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Estimate and variance on every grid cell of every modelled request.

    ``models`` holds request_id, c0, c, a and ``constant`` (true when every
    cell simply takes the single value, variance null).  Each request is
    split into tiles of ``tile_cells`` cells; a tile row carries the
    request's points, and tiles are spread over the cluster before solving.
    """
    tiles = grid_tiles(requests, tile_cells).join(models, "request_id").join(point_sets(points), "request_id")
    return spread(tiles, "request_id", "cell_lo").mapInPandas(_solve_tiles, GRID_SCHEMA)


def given_models(requests: DataFrame) -> DataFrame:
    """Supplied variograms with the nugget floored at 0.01 c."""
    return checked_map_requests(requests).filter("has_model").select(
        "request_id",
        F.greatest(F.col("nugget"), NUGGET_FLOOR * F.col("partial_sill")).alias("c0"),
        F.col("partial_sill").alias("c"),
        F.col("range_deg").alias("a"),
        F.lit(False).alias("constant"),
    )


def map_models(requests: DataFrame, points: DataFrame, fitted: DataFrame) -> DataFrame:
    """The model of every request with points: supplied, else fitted; a
    request without a supplied model whose points are one or all equal
    becomes constant."""
    ext = snapshot_extent(points)
    checked = checked_map_requests(requests).join(ext, "request_id")
    given = given_models(requests)
    j = checked.join(given, "request_id", "left").join(
        fitted.select("request_id", F.col("nugget").alias("_fc0"), F.col("partial_sill").alias("_fc"), F.col("range_deg").alias("_fa")),
        "request_id", "left",
    )
    constant = ~F.col("has_model") & ((F.col("points") == 1) | (F.col("value_min") == F.col("value_max")))
    return j.select(
        "request_id",
        F.when(F.col("has_model"), F.col("c0")).otherwise(F.col("_fc0")).alias("c0"),
        F.when(F.col("has_model"), F.col("c")).otherwise(F.col("_fc")).alias("c"),
        F.when(F.col("has_model"), F.col("a")).otherwise(F.col("_fa")).alias("a"),
        constant.alias("constant"),
    ).filter(F.col("constant") | F.col("c0").isNotNull())


def contour_bands(cells: DataFrame, extent: DataFrame) -> DataFrame:
    """Filled-contour band of each cell between the snapshot's extremes."""
    zmin, zmax, n = F.col("value_min"), F.col("value_max"), F.col("points")
    est = F.col("estimate")
    band = (
        F.when(zmin == zmax, F.lit(None).cast("int"))
        .when(est < zmin, F.lit(0))
        .when(est >= zmax, n.cast("int"))
        .otherwise((F.lit(1) + F.floor((est - zmin) * (n - 1) / (zmax - zmin))).cast("int"))
    )
    return cells.join(extent.select("request_id", "value_min", "value_max", "points"), "request_id").withColumn("band", band)


def map_request_status(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Whether a map can be drawn for each request, and with which model."""
    counts = points.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    j = checked_map_requests(requests).join(counts, "request_id", "left")
    pts = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("indicator_name").isNull(), F.lit("bad_indicator"))
        .when(pts == 0, F.lit("no_points"))
        .when(pts == 1, F.lit("one_point"))
        .otherwise(F.lit("ok"))
    )
    model = F.when(status.isin("ok", "one_point"), F.when(F.col("has_model"), F.lit("given")).otherwise(F.lit("fitted")))
    return j.select("request_id", F.col("indicator_name").alias("indicator"), status.alias("status"), pts.alias("points"), model.alias("model"))


# ------------------------------------------------------------ leave-one-out


CV_SCHEMA = (
    "request_id long, latitude double, longitude double, value double, "
    "estimate double, error double, variance double"
)


def left_out(lat: np.ndarray, lon: np.ndarray, z: np.ndarray, c0: float, c: float, a: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimate and variance at every point from all others.

    Leaving a point out strikes a row and a column from the kriging system.  What
    the rest gives follows from the inverse of the whole: with Q that inverse, the
    error at k is -(Q z)_k / Q_kk and the variance -1 / Q_kk.  Only a singular
    system is solved point by point.
    """
    n = len(z)
    whole = kriging_system(lat, lon, c0, c, a)
    if np.linalg.cond(whole) < 1e12:
        inverse = np.linalg.inv(whole)[:n, :n]
        own = np.diag(inverse)
        return z - inverse @ z / own, np.maximum(0.0, -1.0 / own)
    others = ~np.eye(n, dtype=bool)
    found = [krige(lat[o], lon[o], z[o], lat[k:k + 1], lon[k:k + 1], c0, c, a) for k, o in enumerate(others)]
    return np.array([e[0] for e, _ in found]), np.array([v[0] for _, v in found])


def _leave_one_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            lat, lon, z = (np.asarray(c, dtype=np.float64) for c in (r.plat, r.plon, r.pz))
            est, var = left_out(lat, lon, z, r.c0, r.c, r.a)
            yield pd.DataFrame({
                "request_id": np.full(len(z), r.request_id, dtype=np.int64),
                "latitude": lat, "longitude": lon, "value": z,
                "estimate": est, "error": est - z, "variance": var,
            })


def cross_validation(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Leave-one-out kriging of every point of requests with a supplied model."""
    sets = point_sets(points).filter(F.size("pz") >= 2)
    return spread(given_models(requests).join(sets, "request_id"), "request_id").mapInPandas(_leave_one_out, CV_SCHEMA)


# ------------------------------------------------------------ local neighbourhood


LOCAL_SCHEMA = GRID_SCHEMA + ", neighbours int"
NEIGHBOURS = 16


def square_tiles(requests: DataFrame, points: DataFrame, neighbours: int) -> tuple[DataFrame, DataFrame]:
    """Each grid in square tiles, and the points by the tile that they lie in.

    A tile spans as many cells as make it hold a quarter of the neighbours on
    average, so tiles are small where a snapshot is dense.
    """
    counts = points.groupBy("request_id").agg(F.count(F.lit(1)).alias("points"))
    side = F.ceil(F.sqrt(F.col("ny") * F.col("nx") * neighbours / 4 / F.col("points"))).cast("int")
    shape = grid_shape(requests).filter("ny > 0 AND nx > 0").join(counts, "request_id").withColumn("side", side)
    last = lambda size: F.floor((F.col(size) - 1) / F.col("side")).cast("int")
    tiles = shape.withColumn("ti", F.explode(F.sequence(F.lit(0), last("ny")))).withColumn("tj", F.explode(F.sequence(F.lit(0), last("nx"))))
    at = lambda axis, low: F.floor((F.col(axis) - F.col(low)) / (STEP * F.col("side"))).cast("int")
    placed = points.join(shape, "request_id").select(
        "request_id", at("latitude", "lat_min").alias("pi"), at("longitude", "lon_min").alias("pj"),
        F.struct("latitude", "longitude", "value").alias("point"),
    )
    return tiles, placed


def tiles_around(tiles: DataFrame, reach: str) -> DataFrame:
    """tiles with every place (pi, pj) up to reach tiles away."""
    around = lambda axis: F.explode(F.sequence(F.col(axis) - F.col(reach), F.col(axis) + F.col(reach)))
    return tiles.withColumn("pi", around("ti")).withColumn("pj", around("tj"))


def with_margin(tiles: DataFrame, placed: DataFrame, neighbours: int) -> DataFrame:
    """tiles with the margin, in tiles, that surely holds the nearest neighbours of each cell.

    A square of v tiles around a tile that holds enough points has them within
    sqrt(2) (v + 1) tiles of every cell, and no nearer one lies beyond.  Squares
    widen until they hold enough, or all there are.
    """
    held = placed.groupBy("request_id", "pi", "pj").agg(F.count(F.lit(1)).alias("held")).checkpoint()
    # Points on the upper edge of the area may lie one tile beyond the grid.
    waiting, done, width = tiles.withColumn("span", F.floor(F.greatest("ny", "nx") / F.col("side")).cast("int") + 1), None, 1
    while not waiting.isEmpty():
        near = tiles_around(waiting.withColumn("v", F.lit(width)), "v").join(held, ["request_id", "pi", "pj"])
        full = near.groupBy("request_id", "ti", "tj").agg(F.sum("held").alias("near")).filter(F.col("near") >= neighbours)
        found = waiting.join(full, ["request_id", "ti", "tj"], "left")
        enough = F.col("near").isNotNull()
        margin = F.when(enough, F.least(F.lit(math.ceil(math.sqrt(2) * (width + 1))), F.col("span"))).when(F.col("span") <= width, F.col("span"))
        found = found.withColumn("margin", margin).drop("near").checkpoint()
        ready = found.filter("margin IS NOT NULL")
        done = ready if done is None else done.unionByName(ready)
        waiting, width = found.filter("margin IS NULL").drop("margin"), 2 * width
    return done if done is not None else waiting.withColumn("margin", F.lit(0))


def krige_each(points: np.ndarray, near: np.ndarray, tlat: np.ndarray, tlon: np.ndarray, c0: float, c: float, a: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimate and variance of every target from its own points (rows of near), all systems solved together."""
    count = near.shape[1]
    lat, lon, z = (points[near, k] for k in range(3))
    lhs = np.ones((len(near), count + 1, count + 1))
    lhs[:, :count, :count] = gaussian_gamma(np.hypot(lat[:, :, None] - lat[:, None], lon[:, :, None] - lon[:, None]), c0, c, a)
    lhs[:, count, count] = 0.0
    rhs = np.ones((len(near), count + 1, 1))
    rhs[:, :count, 0] = gaussian_gamma(np.hypot(lat - tlat[:, None], lon - tlon[:, None]), c0, c, a)
    try:
        found = np.linalg.solve(lhs, rhs)[..., 0]
    except np.linalg.LinAlgError:
        found = (np.linalg.pinv(lhs) @ rhs)[..., 0]
    return (found[:, :count] * z).sum(axis=1), np.maximum(0.0, (found * rhs[..., 0]).sum(axis=1))


def krige_local(models: DataFrame, points: DataFrame, requests: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Approximate kriging: each cell uses only its nearest points.

    A tile of cells meets the points of the tiles around it, out to a margin that
    holds the nearest ones for certain.  So a task sees a small part of a dense
    snapshot.  Points that are equally far count in the order of their location.
    """
    checkpoint_root(requests.sparkSession)
    tiles, placed = square_tiles(requests.join(models, "request_id", "left_semi"), points, neighbours)
    placed = placed.checkpoint()
    tiles = with_margin(tiles.checkpoint(), placed, neighbours)
    keys = ["request_id", "ti", "tj"]
    near = tiles_around(tiles.select(*keys, "margin"), "margin").join(placed, ["request_id", "pi", "pj"])
    near = near.groupBy(*keys).agg(F.sort_array(F.collect_list("point")).alias("near"))
    rows = tiles.join(near, keys).join(models, "request_id")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                i, j = (at.ravel() for at in np.mgrid[r.ti * r.side:min((r.ti + 1) * r.side, r.ny), r.tj * r.side:min((r.tj + 1) * r.side, r.nx)])
                own = np.array([tuple(p.values()) for p in r.near])
                tlat, tlon, count = r.lat_min + STEP * i, r.lon_min + STEP * j, min(neighbours, len(own))
                for part in np.array_split(np.arange(len(i)), len(i) * len(own) // CELL_POINTS + 1):
                    apart = np.hypot(own[:, 0] - tlat[part, None], own[:, 1] - tlon[part, None])
                    nearest = np.argsort(apart, axis=1, kind="stable")[:, :count]
                    if r.constant:
                        found = np.full(len(part), own[0, 2]), np.full(len(part), np.nan)
                    else:
                        found = krige_each(own, nearest, tlat[part], tlon[part], r.c0, r.c, r.a)
                    yield pd.DataFrame({
                        "request_id": r.request_id, "cell_id": (i * r.nx + j)[part].astype(np.int32), "cell_lat": tlat[part],
                        "cell_lon": tlon[part], "estimate": found[0], "variance": found[1], "neighbours": np.int32(count),
                    })

    return spread(rows, *keys).mapInPandas(solve, LOCAL_SCHEMA)


# ------------------------------------------------------------ extents


def hourly_indicator_extents(location_hour: DataFrame) -> DataFrame:
    """Per hour and indicator: reporting locations and value range."""
    aggs = []
    for ind in INDICATORS:
        v = F.col(ind).cast("double")
        aggs += [F.count(v).alias(f"{ind}__n"), F.min(v).alias(f"{ind}__lo"), F.max(v).alias(f"{ind}__hi")]
    wide = location_hour.groupBy(*HOUR).agg(*aggs)
    long = wide.select(
        *HOUR,
        F.inline(F.array(*[
            F.struct(F.lit(ind).alias("indicator"), F.col(f"{ind}__n").alias("points"),
                     F.col(f"{ind}__lo").alias("min"), F.col(f"{ind}__hi").alias("max"))
            for ind in INDICATORS
        ])),
    )
    return long.filter(F.col("points") > 0)
