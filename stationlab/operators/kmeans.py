"""Lloyd's k-means over many independent models at once, as DataFrame passes.

A *model* is identified by key columns (``run_id``, or ``run_id`` and
``j`` for a sweep over cluster counts).  Points carry their model key and a
``features`` array; centres carry the key, ``cluster_id`` (0..k-1) and a
``centre`` array.  Training first packs the points, where they lie, into blocks
of a few thousand.  One pass then:

1. joins each block to its model's centres, one small row per model;
2. assigns the points of a block to their nearest centre with NumPy, by Euclidean
   distance on raw values, ties to the lowest cluster_id, and returns one row of
   sums per cluster and block;
3. adds these up per cluster and moves each centre to the mean of its points; a
   centre without points stays put.

A model stops after the pass whose largest centre move is below the
tolerance, or after ``max_passes``.  The state, one row per model, is
checkpointed to the session's shared checkpoint folder after every pass, so
lineage stays flat and a lost executor never replays earlier passes; the
driver only ever receives the number of centres still moving.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions.geometry import euclidean
from stationlab.operators.periods import MAX_DIMENSIONS
from stationlab.session import checkpoint_root

TOLERANCE = 0.01
MAX_PASSES = 20
# Centre rows up to which the centres are broadcast to the points.  Beyond it both
# sides are shuffled, each model over this many join keys, as one may hold most points.
BROADCAST_CENTRES = 200_000
SPREAD = 64
BLOCK_POINTS = 4096


def centre_arrays(centres: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per model: ``cents``, its centres ordered by cluster_id."""
    ordered = F.sort_array(F.collect_list(F.struct("cluster_id", "centre")))
    return centres.groupBy(*keys).agg(ordered.alias("_cl")).select(
        *keys, F.transform("_cl", lambda x: x["centre"]).alias("cents")
    )


def with_model(
    rows: DataFrame, models: DataFrame, keys: Sequence[str], centre_rows: int, how: str = "inner"
) -> DataFrame:
    """rows, each with the row of its model; models hold centre_rows centres in all."""
    if centre_rows <= BROADCAST_CENTRES:
        return rows.join(F.broadcast(models), list(keys), how)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    copies = models.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def assign(
    points: DataFrame, centres: DataFrame, keys: Sequence[str], vector: str = "features", how: str = "inner"
) -> DataFrame:
    """Points with ``cluster_id`` of the nearest centre and ``distance``, ties to the
    lowest; both are null where the ``vector`` column is."""
    joined = with_model(points, centre_arrays(centres, keys), keys, centres.count(), how)
    distances = F.transform("cents", lambda c: euclidean(F.col(vector), c))
    nearest = F.array_min("_d")
    return (
        joined.withColumn("_d", F.when(F.col(vector).isNotNull(), distances))
        .withColumn("cluster_id", (F.array_position("_d", nearest) - 1).cast("int"))
        .withColumn("distance", nearest)
        .drop("_d", "cents")
    )


def key_types(rows: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)


def point_blocks(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The points of each model as matrices of up to BLOCK_POINTS rows, one per
    row of the result; no point leaves its partition."""
    keys = list(keys)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby(keys):
                for start in range(0, len(group), BLOCK_POINTS):
                    matrix = np.stack(group["features"].iloc[start:start + BLOCK_POINTS]).astype("float64")
                    yield pd.DataFrame([[*key, matrix.tobytes()]], columns=[*keys, "block"])

    schema = key_types(points, keys) + ", block binary"
    return points.select(*keys, "features").mapInPandas(pack, schema)


def block_sums(matrix: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per centre: points nearest to it, their sum, and their squared distances."""
    squares = np.zeros((len(matrix), len(centres)))
    for i in range(matrix.shape[1]):
        squares += (matrix[:, i, None] - centres[None, :, i]) ** 2
    distances = np.sqrt(squares)
    label = distances.argmin(axis=1)
    k = len(centres)
    sums = np.stack([np.bincount(label, column, minlength=k) for column in matrix.T], axis=1)
    return np.bincount(label, minlength=k), sums, np.bincount(label, distances.min(axis=1) ** 2, minlength=k)


def cluster_sums(blocks: DataFrame, models: DataFrame, keys: Sequence[str], centre_rows: int) -> DataFrame:
    """Per block, model and cluster with points in it: n, sums of the features, _sq.

    Blocks may be keyed by some of the keys only; a block is then read once and
    scored against all models that share them.
    """
    shared = [key for key in keys if key in blocks.columns]
    own = [key for key in keys if key not in shared]
    flat = F.flatten(F.transform("cents", lambda c: c["centre"])).alias("flat")
    rivals = models.groupBy(*shared).agg(F.collect_list(F.struct(*own, flat, F.size("cents").alias("k"))).alias("rivals"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                for model in row["rivals"]:
                    centres = np.asarray(model["flat"], dtype="float64").reshape(model["k"], -1)
                    matrix = np.frombuffer(row["block"]).reshape(-1, centres.shape[1])
                    n, sums, squares = block_sums(matrix, centres)
                    hit = np.flatnonzero(n)
                    yield pd.DataFrame({
                        **{key: [(row if key in shared else model)[key]] * len(hit) for key in keys},
                        "cluster_id": hit, "n": n[hit], "sums": list(sums[hit]), "_sq": squares[hit],
                    })

    schema = key_types(models, keys) + ", cluster_id int, n long, sums array<double>, _sq double"
    return with_model(blocks, rivals, shared, centre_rows).mapInPandas(add_up, schema)


def moved(models: DataFrame, sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The models after one pass: its number, cents with their new n and centre, the
    largest centre move and the cost of the assignment."""
    old = models.select(*keys, "pass", F.inline("cents")).select(
        *keys, "pass", "cluster_id", F.lit(0).cast("long").alias("n"), F.lit(None).cast("array<double>").alias("sums"),
        F.lit(0.0).alias("_sq"), F.col("centre").alias("_old"),
    )
    slots = [F.sum(F.try_element_at("sums", F.lit(i + 1))).alias(f"_s{i}") for i in range(MAX_DIMENSIONS)]
    totals = old.unionByName(sums, allowMissingColumns=True).groupBy(*keys, "cluster_id").agg(
        F.max("pass").alias("pass"), F.max("_old").alias("_old"), F.sum("n").alias("n"), F.sum("_sq").alias("_sq"), *slots
    )
    means = F.slice(F.array(*[F.col(f"_s{i}") / F.col("n") for i in range(MAX_DIMENSIONS)]), 1, F.size("_old"))
    new = totals.withColumn("centre", F.when(F.col("n") > 0, means).otherwise(F.col("_old")))
    return new.groupBy(*keys).agg(
        (F.max("pass") + 1).alias("pass"),
        F.sort_array(F.collect_list(F.struct("cluster_id", "centre", "n"))).alias("cents"),
        F.max(euclidean(F.col("_old"), F.col("centre"))).alias("max_shift"),
        F.sum("_sq").alias("cost"),
    )


def starting_models(seeds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per model with its seeds as centres."""
    seed = F.struct("cluster_id", F.col("centre").cast("array<double>").alias("centre"), F.lit(0).cast("long").alias("n"))
    return seeds.groupBy(*keys).agg(F.lit(0).alias("pass"), F.sort_array(F.collect_list(seed)).alias("cents"))


def first_pass(points: DataFrame, seeds: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """One update from the seeds: (centres with n, per-model shift)."""
    checkpoint_root(points.sparkSession)
    models = starting_models(seeds, keys)
    sums = cluster_sums(point_blocks(points, keys), models, keys, seeds.count())
    after = moved(models, sums, keys).checkpoint()
    stats = after.select(*keys, "max_shift", (F.col("max_shift") < TOLERANCE).alias("converged"))
    return after.select(*keys, F.inline("cents")).select(*keys, "cluster_id", "n", "centre"), stats


def train(points: DataFrame, seeds: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Train every model on the points that carry its keys; see train_blocks."""
    checkpoint_root(points.sparkSession)
    return train_blocks(point_blocks(points, keys).checkpoint(), seeds, keys)


def train_blocks(
    blocks: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str],
    max_passes: int = MAX_PASSES,
    tolerance: float = TOLERANCE,
) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd passes over packed points for every model until each converges.

    Returns (centres, trace): centres has keys, cluster_id, centre, n (from
    the last assignment, against the centres before its update) and passes;
    trace has keys, pass, max_shift and cost of every pass.
    """
    keys = list(keys)
    models = starting_models(seeds, keys).checkpoint()
    passes = []
    for _ in range(max_passes):
        moving = models.agg(F.sum(F.size("cents"))).first()[0]
        if not moving and passes:
            break
        after = moved(models, cluster_sums(blocks, models, keys, moving or 0), keys)
        done = (F.col("max_shift") < tolerance) | (F.col("pass") >= max_passes)
        passes.append(after.withColumn("done", done).checkpoint())
        models = passes[-1].filter(~F.col("done")).select(*keys, "pass", "cents")
    trace = reduce(DataFrame.unionByName, passes)
    centres = trace.filter("done").select(*keys, F.col("pass").alias("passes"), F.inline("cents"))
    return (
        centres.select(*keys, "cluster_id", "centre", "n", "passes"),
        trace.select(*keys, "pass", "max_shift", "cost"),
    )


def block_costs(blocks: DataFrame, centres: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per model, the squared distances of its points to their nearest centre, added up."""
    models = starting_models(centres, keys)
    return cluster_sums(blocks, models, keys, centres.count()).groupBy(*keys).agg(F.sum("_sq").alias("cost"))


def nearest_cost(points: DataFrame, centres: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per model: rows, sum of squared distances to the nearest centre and
    mean distance."""
    a = assign(points, centres, keys)
    return a.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("distance") * F.col("distance")).alias("cost"),
        F.avg("distance").alias("mean_distance"),
    )
