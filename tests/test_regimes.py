"""Hand-written cases: regime labels of places, centre rounding, legends per month."""

from __future__ import annotations

from stationlab.operators import kmeans, regimes


def test_places_take_the_nearest_centre_and_empty_months_none(spark):
    spine = spark.createDataFrame(
        [(1, float(i), 0.0, 2005, 1, means) for i, means in enumerate([[1.0], [5.0], [9.0], None])],
        "run_id long, latitude float, longitude float, year int, month int, means array<double>",
    )
    rounded = spark.createDataFrame(
        [(1, 0, [0.0], "cold"), (1, 1, [10.0], "warm")], "run_id long, cluster_id int, rounded array<double>, label string"
    )
    labels = regimes.cluster_map(spine, rounded)
    assert {r["latitude"]: r["cluster_id"] for r in labels.collect()} == {0.0: 0, 1.0: 0, 2.0: 1, 3.0: None}
    months = {(r["cluster_id"], r["locations"], r["label"]) for r in regimes.clusters_per_month(labels, rounded).collect()}
    assert months == {(0, 2, "cold"), (1, 1, "warm")}


def test_many_centres_are_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "BROADCAST_CENTRES", 0)
    points = spark.createDataFrame([(1, [float(x)]) for x in (0, 2, 10, 12)], "run_id long, features array<double>")
    seeds = spark.createDataFrame([(1, 0, [0.0]), (1, 1, [10.0])], "run_id long, cluster_id int, centre array<double>")
    centres, _ = kmeans.train(points, seeds, ["run_id"])
    assert sorted((r["cluster_id"], r["centre"], r["n"], r["passes"]) for r in centres.collect()) == [
        (0, [1.0], 2, 2), (1, [11.0], 2, 2),
    ]


def test_centres_round_by_their_exact_binary_value(spark):
    centres = spark.createDataFrame([(1, 0, [2.675, 0.125], 4)], "run_id long, cluster_id int, centre array<double>, n long")
    runs = spark.createDataFrame([(1, ["tmpf", "dwpf"])], "run_id long, indicators array<string>")
    assert regimes.rounded_centres(centres, runs).first()["rounded"] == [2.67, 0.12]
