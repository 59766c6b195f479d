"""Kriging: the two-point closed form, grid solving, variogram fit, bands."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.operators import kriging


def test_two_point_closed_form():
    plat = np.array([0.0, 0.0])
    plon = np.array([0.0, 2.0])
    z = np.array([10.0, 20.0])
    tlon = np.array([0.0, 0.5, 1.0, 3.0])
    tlat = np.zeros(4)
    est, var = kriging.krige(plat, plon, z, tlat, tlon, 0.0, 1.0, 1.0)
    assert np.allclose(est, [10, 11.570173, 15, 16.873087], atol=1e-6)
    assert np.allclose(var, [0, 0.393993, 0.773399, 1.072271], atol=1e-6)


def test_grid_matches_direct_solve_and_reproduces_points(spark):
    rng = np.random.default_rng(7)
    pts = [(1, float(40 + rng.random() * 2), float(rng.random() * 2), float(rng.normal(50, 5))) for _ in range(12)]
    points = spark.createDataFrame(pts, "request_id long, latitude double, longitude double, value double")
    req = spark.createDataFrame(
        [(1, 40.0, 42.0, 0.0, 2.0)], "request_id long, lat_min double, lat_max double, lon_min double, lon_max double"
    )
    models = spark.createDataFrame([(1, 0.5, 20.0, 1.5, False)], "request_id long, c0 double, c double, a double, constant boolean")
    got = kriging.krige_grid(models, points, req, tile_cells=97).toPandas().sort_values("cell_id")
    assert len(got) == 400 and got["cell_id"].tolist() == list(range(400))
    arr = np.array([p[1:] for p in pts])
    order = np.lexsort((arr[:, 1], arr[:, 0]))
    arr = arr[order]
    est, var = kriging.krige(arr[:, 0], arr[:, 1], arr[:, 2], got["cell_lat"].to_numpy(), got["cell_lon"].to_numpy(), 0.5, 20.0, 1.5)
    assert np.allclose(got["estimate"], est, atol=1e-8)
    assert np.allclose(got["variance"], var, atol=1e-8)
    e2, v2 = kriging.krige(arr[:, 0], arr[:, 1], arr[:, 2], arr[:, 0], arr[:, 1], 0.5, 20.0, 1.5)
    assert np.allclose(e2, arr[:, 2], atol=1e-8) and np.allclose(v2, 0, atol=1e-8)
    e3, _ = kriging.krige(arr[:, 0], arr[:, 1], arr[:, 2] + 7.0, got["cell_lat"].to_numpy(), got["cell_lon"].to_numpy(), 0.5, 20.0, 1.5)
    assert np.allclose(e3, est + 7.0, atol=1e-8)


def _brute_fit(lags, gammas):
    lags, g = np.asarray(lags), np.asarray(gammas)
    L, gbar = lags.max(), g.mean()
    best = None
    for j in range(1, 65):
        a = j * L / 64
        x = 1 - np.exp(-(lags / a) ** 2)
        fits = []
        sxx = ((x - x.mean()) ** 2).sum()
        if sxx > 0:
            c = ((x - x.mean()) * (g - gbar)).sum() / sxx
            fits.append((gbar - c * x.mean(), c))
        else:
            fits.append(None)
        fits.append((0.0, (x * g).sum() / (x * x).sum()) if (x * x).sum() > 0 else None)
        fits.append((gbar, 0.0))
        for kind, f in enumerate(fits):
            if f is None or f[0] < 0 or f[1] < 0:
                continue
            sse = ((g - f[0] - f[1] * x) ** 2).sum()
            key = (sse, j, kind)
            if best is None or key < best[0]:
                best = (key, f, a)
    (sse, _, _), (c0, c), a = best
    return max(c0, 0.01 * c), c, a, sse


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_variogram_fit_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    lags = np.sort(rng.random(12) * 5 + 0.1)
    gam = 1.0 + 4 * (1 - np.exp(-(lags / 2.0) ** 2)) + rng.normal(0, 0.2, 12).clip(-0.9, None)
    v = spark.createDataFrame(
        [(1, i, float(l), float(g), 1) for i, (l, g) in enumerate(zip(lags, gam))],
        "request_id long, bin int, lag double, gamma double, pairs long",
    )
    r = kriging.variogram_fit(v).collect()[0]
    c0, c, a, sse = _brute_fit(lags, gam)
    assert r["nugget"] == pytest.approx(c0, rel=1e-9, abs=1e-12)
    assert r["partial_sill"] == pytest.approx(c, rel=1e-9, abs=1e-12)
    assert r["range_deg"] == pytest.approx(a, rel=1e-12)
    assert r["sse"] == pytest.approx(sse, rel=1e-9, abs=1e-12)


def test_few_bins_give_pure_nugget(spark):
    v = spark.createDataFrame([(1, 0, 1.0, 2.0, 1), (1, 5, 3.0, 4.0, 1)], "request_id long, bin int, lag double, gamma double, pairs long")
    r = kriging.variogram_fit(v).collect()[0]
    assert (r["nugget"], r["partial_sill"], r["range_deg"], r["bins"]) == (3.0, 0.0, 3.0, 2)


def test_contour_bands_example(spark):
    cells = spark.createDataFrame([(1, i, float(e)) for i, e in enumerate([9, 10, 19, 20, 30, 31])], "request_id long, cell_id int, estimate double")
    ext = spark.createDataFrame([(1, 3, 10.0, 30.0)], "request_id long, points long, value_min double, value_max double")
    got = [r["band"] for r in kriging.contour_bands(cells, ext).orderBy("cell_id").collect()]
    assert got == [0, 1, 1, 2, 3, 3]


POINTS = "request_id long, latitude double, longitude double, value double"


def _snapshot(rng, count, towns=0):
    """Points over 3 x 4 degrees; a share of them crowds around a few towns."""
    place = rng.random((count, 2)) * [3, 4]
    if towns:
        crowded = count * 2 // 3
        place[:crowded] = rng.random((towns, 2))[rng.integers(0, towns, crowded)] * [3, 4] * 0.9 + rng.random((crowded, 2)) * 0.1
    value = 50 + 5 * np.sin(place[:, 0] * 2) + 3 * place[:, 1] + rng.normal(0, 0.5, count)
    return np.column_stack([40 + place[:, 0], place[:, 1], value])


@pytest.mark.parametrize("size", [7, 1024])
def test_variogram_of_all_pairs(spark, size):
    rng = np.random.default_rng(5)
    sets = {1: _snapshot(rng, 90), 2: _snapshot(rng, 2), 3: _snapshot(rng, 1)}
    points = spark.createDataFrame([(k, *map(float, p)) for k, own in sets.items() for p in own], POINTS)
    found = {(r["request_id"], r["bin"]): (r["lag"], r["gamma"], r["pairs"]) for r in kriging.empirical_variogram(points, size=size).collect()}
    wanted = {}
    for k, own in sets.items():
        first, second = np.triu_indices(len(own), 1)
        apart = own[first] - own[second]
        h, half = np.hypot(apart[:, 0], apart[:, 1]), apart[:, 2] ** 2 / 2
        width = np.ptp(h) / 20 if len(h) else 0
        bins = np.minimum(np.floor((h - h.min()) / width), 19) if width else np.zeros(len(h))
        wanted |= {(k, int(b)): (h[bins == b].mean(), half[bins == b].mean(), int((bins == b).sum())) for b in set(bins.tolist())}
    assert found.keys() == wanted.keys()
    assert all(found[key] == pytest.approx(wanted[key]) for key in wanted)


def test_one_inverse_leaves_every_point_out():
    rng = np.random.default_rng(9)
    for count, c0, c in ((2, 0.5, 10.0), (3, 0.1, 10.0), (40, 0.2, 20.0), (5, 0.0, 0.0)):
        lat, lon, z = _snapshot(rng, count).T
        est, var = kriging.left_out(lat, lon, z, c0, c, 1.3)
        for k in range(count):
            o = np.arange(count) != k
            e, v = kriging.krige(lat[o], lon[o], z[o], lat[k:k + 1], lon[k:k + 1], c0, c, 1.3)
            assert (est[k], var[k]) == pytest.approx((e[0], v[0]), rel=1e-6, abs=1e-7)


def test_local_kriging_finds_the_nearest_points(spark):
    rng = np.random.default_rng(3)
    sets = {1: _snapshot(rng, 900, towns=4), 2: _snapshot(rng, 30), 3: _snapshot(rng, 5), 4: _snapshot(rng, 1)}
    points = spark.createDataFrame([(k, *map(float, p)) for k, own in sets.items() for p in own], POINTS)
    area = "request_id long, lat_min double, lat_max double, lon_min double, lon_max double"
    requests = spark.createDataFrame([(k, 40.0, 43.0, 0.0, 4.0) for k in (1, 2, 3, 4, 5)], area)
    models = spark.createDataFrame([(k, 0.5, 20.0, 1.5, k == 4) for k in sets], "request_id long, c0 double, c double, a double, constant boolean")
    cells = kriging.krige_local(models, points, requests).toPandas().sort_values(["request_id", "cell_id"])
    assert cells.groupby("request_id").size().to_dict() == dict.fromkeys(sets, 1200)
    for k, own in sets.items():
        own, found = own[np.lexsort((own[:, 1], own[:, 0]))], cells[cells.request_id == k]
        assert set(found.neighbours) == {min(16, len(own))}
        for r in found.iloc[::37].itertuples():
            near = own[np.argsort(np.hypot(own[:, 0] - r.cell_lat, own[:, 1] - r.cell_lon), kind="stable")[:16]]
            at = np.array([r.cell_lat]), np.array([r.cell_lon])
            est, var = kriging.krige(*near.T, *at, 0.5, 20.0, 1.5) if k != 4 else (near[:1, 2], [np.nan])
            assert (r.estimate, r.variance) == pytest.approx((est[0], var[0]), rel=1e-6, abs=1e-6, nan_ok=True)


def test_large_grids_are_spread_over_tasks(spark):
    requests = spark.createDataFrame([(1, 0.0, 50.0, 0.0, 60.0)], "request_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    grid = kriging.kriging_grid(requests, tile_cells=5000)
    assert grid.count() == grid.select("cell_id").distinct().count() == 300000
    assert grid.select(F.spark_partition_id()).distinct().count() > 4
