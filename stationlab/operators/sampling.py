"""Exactly-k uniform samples without replacement, per group, at any scale.

Each row gets a uniform key in [0, 1) from a 64-bit hash of the seed, the
group and the row's identity, so a fixed seed draws the same rows however
the data is partitioned or recomputed after an executor loss.  The k rows
with the smallest keys form a uniformly random k-subset.

To find them without gathering a whole group (one run may hold a third of
all rows) each group first keeps only rows whose key lies under a
threshold sized to let through about k + 5 sqrt(k) + 10 rows; a group left
with fewer than k candidates raises its threshold and is scanned again, so
the result is always exact.  The final ranking runs over those few
candidates only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_MANTISSA = (1 << 53) - 1


def uniform_key(seed: int, columns: Sequence[str]) -> Column:
    """A deterministic uniform number in [0, 1) per row."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def sample_k(
    rows: DataFrame,
    sizes: DataFrame,
    group: str,
    order: Sequence[str],
    seed: int = 0,
    max_rounds: int = 8,
) -> DataFrame:
    """``k`` rows per group chosen uniformly without replacement.

    ``sizes`` holds ``group``, ``k`` and ``rows`` (the group's row count);
    ``order`` names the columns that identify a row within its group.
    Returns the sampled rows with ``sample_rank`` 0..k-1 in key order.
    """
    keyed = rows.withColumn("_u", uniform_key(seed, [group, *order]))
    margin = F.col("k") + F.lit(5.0) * F.sqrt(F.col("k").cast("double")) + F.lit(10.0)
    limits = sizes.select(
        group, "k", F.least(F.lit(1.0), margin / F.col("rows").cast("double")).alias("_t")
    ).checkpoint()
    for _ in range(max_rounds):
        got = (
            keyed.join(limits, group)
            .filter(F.col("_u") < F.col("_t"))
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("_got"))
        )
        check = limits.join(got, group, "left").withColumn("_got", F.coalesce("_got", F.lit(0)))
        short = (F.col("_got") < F.col("k")) & (F.col("_t") < 1.0)
        if check.filter(short).limit(1).count() == 0:
            break
        limits = check.select(
            group, "k", F.when(short, F.least(F.lit(1.0), F.col("_t") * 4)).otherwise(F.col("_t")).alias("_t")
        ).checkpoint()
    else:
        limits = limits.withColumn("_t", F.lit(1.0)).checkpoint()
    cands = keyed.join(limits, group).filter(F.col("_u") < F.col("_t"))
    w = Window.partitionBy(group).orderBy("_u", *order)
    return (
        cands.withColumn("sample_rank", F.row_number().over(w) - 1)
        .filter(F.col("sample_rank") < F.col("k"))
        .drop("_u", "_t", "k")
    )
