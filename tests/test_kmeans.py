"""Lloyd's k-means: hand-sized cases and a brute-force NumPy comparison."""

from __future__ import annotations

import numpy as np
import pytest

from stationlab.operators import kmeans


def _train(spark, points, seeds, run_id=1):
    p = spark.createDataFrame([(run_id, [float(x) for x in v]) for v in points], "run_id long, features array<double>")
    s = spark.createDataFrame(
        [(run_id, i, [float(x) for x in v]) for i, v in enumerate(seeds)],
        "run_id long, cluster_id int, centre array<double>",
    )
    centres, trace = kmeans.train(p.checkpoint(), s, ["run_id"])
    c = sorted((r["cluster_id"], list(r["centre"]), r["n"], r["passes"]) for r in centres.collect())
    t = sorted((r["pass"], r["max_shift"], r["cost"]) for r in trace.collect())
    return c, t


def test_two_pairs_converge_after_two_passes(spark):
    c, t = _train(spark, [[0], [2], [10], [12]], [[0], [10]])
    assert [x[1] for x in c] == [[1.0], [11.0]]
    assert [x[2] for x in c] == [2, 2]
    assert {x[3] for x in c} == {2}
    assert len(t) == 2


def test_tie_goes_to_lowest_cluster(spark):
    p = spark.createDataFrame([(1, [0.0]), (1, [1.0]), (1, [2.0])], "run_id long, features array<double>")
    s = spark.createDataFrame([(1, 0, [0.0]), (1, 1, [2.0])], "run_id long, cluster_id int, centre array<double>")
    centres, _ = kmeans.first_pass(p, s, ["run_id"])
    got = sorted((r["cluster_id"], list(r["centre"]), r["n"]) for r in centres.collect())
    assert got == [(0, [0.5], 2), (1, [2.0], 1)]


def test_equal_seeds_leave_one_cluster_empty(spark):
    c, _ = _train(spark, [[5], [5], [5]], [[5], [5]])
    assert [x[2] for x in c] == [3, 0]
    assert [x[1] for x in c] == [[5.0], [5.0]]


def _numpy_lloyd(x, seeds, passes=20, tol=0.01):
    cents = np.array(seeds, dtype=float)
    for p in range(1, passes + 1):
        d = np.sqrt(((x[:, None, :] - cents[None, :, :]) ** 2).sum(-1))
        lab = d.argmin(1)
        new = cents.copy()
        n = np.bincount(lab, minlength=len(cents))
        for k in range(len(cents)):
            if n[k]:
                new[k] = x[lab == k].mean(0)
        shift = np.sqrt(((new - cents) ** 2).sum(-1)).max()
        cents = new
        if shift < tol:
            break
    return cents, n, p


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_numpy_lloyd(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal(m, 1.5, size=(40, 2)) for m in (0, 6, 12)])
    seeds = x[rng.choice(len(x), 3, replace=False)]
    c, t = _train(spark, x.tolist(), seeds.tolist())
    want_c, want_n, want_p = _numpy_lloyd(x, seeds)
    assert np.allclose([x[1] for x in c], want_c, atol=1e-9)
    assert [x[2] for x in c] == list(want_n)
    assert c[0][3] == want_p
    costs = [row[2] for row in t]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    assert sum(x[2] for x in c) == len(x)


def test_models_share_one_copy_of_their_points(spark):
    rng = np.random.default_rng(4)
    x = {run: rng.normal(0, 4, size=(50, 2)).round(1) for run in (1, 2)}
    points = spark.createDataFrame([(run, v.tolist()) for run, own in x.items() for v in own], "run_id long, features array<double>")
    seeds = [(run, j, i, own[i].tolist()) for run, own in x.items() for j in (1, 2, 4) for i in range(j)]
    blocks = kmeans.point_blocks(points, ["run_id"]).checkpoint()
    centres, _ = kmeans.train_blocks(blocks, spark.createDataFrame(seeds, "run_id long, j int, cluster_id int, centre array<double>"), ["run_id", "j"])
    costs = {(r["run_id"], r["j"]): r["cost"] for r in kmeans.block_costs(blocks, centres, ["run_id", "j"]).collect()}
    assert len(costs) == 6
    for (run, j), cost in costs.items():
        cents, _, _ = _numpy_lloyd(x[run], x[run][:j])
        assert cost == pytest.approx((np.square(x[run][:, None] - cents[None]).sum(-1).min(1)).sum())
