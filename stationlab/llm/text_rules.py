"""Judge texts by rules on their statistics, and by what is usual where they come from.

Short texts and those that repeat themselves fail fixed rules.  The others are
compared with the texts of their language and source: a minimum covariance
determinant estimate gives the centre and spread of the least scattered three
quarters, so that junk cannot stretch the measure it is judged by, and texts
too far from it are rejected.

The estimate starts from medians and quartile ranges.  Each step keeps the
nearest three quarters of a group and measures them anew, which can only lower
the determinant, until it no longer falls.  Every step reads one short row per
text and aggregates it; groups never meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.columns import bound
from stationlab.session import checkpoint_root

BLANKS = r"[\x20\x09-\x0D]+"
#: Texts that share so many words in a row with themselves repeat these words.
WINDOW = 8
LEAST_WORDS, MOST_REPEATED = 20, 0.3

#: Statistics compared within a group, and the least spread taken for usual.
#: The arcsine of a share's root spreads small and large shares alike.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("asin(sqrt(n_symbols / (n_symbols + word_chars)))", 0.04),
    "line_copies": ("asin(sqrt(n_dup_lines / (n_lines + 5)))", 0.12),
    "word_copies": ("asin(sqrt(n_repeat_words / n_words))", 0.12),
}
SIZE = len(STATISTICS)
#: The share of a group that its estimate rests on.
CORE = 0.75
#: Smaller groups are judged together.
LEAST_GROUP = 50
MOST_STEPS = 12
#: Up to so many groups (some 100 bytes each) go to every task; more are spread
#: over copies, so that no task gets all texts of a large group.
MOST_SENT, COPIES = 100_000, 64

#: Joins texts with a table of one row per group: (texts, groups, how).
Join = Callable[[DataFrame, DataFrame, str], DataFrame]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows that occur twice or more in the text.

    Windows are told apart by 64-bit hashes; within one text of a million words
    two of them agree by chance once in forty million texts.
    """
    hashes = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))

    def again(placed: Column) -> Column:
        equal = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        found = F.filter(placed, lambda x, k: equal(x, F.get(placed, k - 1)) | equal(x, F.get(placed, k + 1)))
        return F.array_sort(F.transform(found, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0), lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(bound(placed, again), covered))

    return bound(hashes, count).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of counts: words, their characters, symbols, lines, lines and words that repeat."""

    def counts(words: Column, lines: Column) -> Column:
        length = F.aggregate(words, F.lit(0), lambda total, w: total + F.length(w))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            length.cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\n\x0b\f\r", "") != "")
    return bound(F.struct(words.alias("words"), lines.alias("lines")), lambda own: counts(own["words"], own["lines"]))


def chi_square(x: float, freedom: int) -> float:
    """The chance that a chi-square variable of even freedom stays below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < share else (low, middle)
    return low


def widening(share: float) -> float:
    """What makes the covariance of the nearest share of normal data that of all."""
    return share / chi_square(chi_square_quantile(share, SIZE), SIZE + 2)


def whitened(spread: DataFrame) -> DataFrame:
    """spread with w_i_j: the inverse of the Cholesky factor of its c_i_j, and its log determinant."""
    out = spread
    for j in range(SIZE):
        below = {
            f"l_{i}_{j}": F.col(f"c_{i}_{j}") - reduce(add, [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)], F.lit(0.0))
            for i in range(j, SIZE)
        }
        out = out.withColumns(below).withColumn(f"l_{j}_{j}", F.sqrt(f"l_{j}_{j}"))
        out = out.withColumns({f"l_{i}_{j}": F.col(f"l_{i}_{j}") / F.col(f"l_{j}_{j}") for i in range(j + 1, SIZE)})
    for i in range(SIZE):
        own = {f"w_{i}_{i}": 1 / F.col(f"l_{i}_{i}")}
        for j in range(i):
            own[f"w_{i}_{j}"] = -reduce(add, [F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)]) / F.col(f"l_{i}_{i}")
        out = out.withColumns(own)
    size = reduce(add, [F.ln(f"l_{i}_{i}") for i in range(SIZE)])
    return out.select(
        "group", size.alias("log_size"), *[f"m_{i}" for i in range(SIZE)], *[f"w_{i}_{j}" for i in range(SIZE) for j in range(i + 1)]
    )


def floor(i: int) -> Column:
    return F.lit(list(STATISTICS.values())[i][1] ** 2)


def first_estimate(texts: DataFrame) -> DataFrame:
    """Median and quartile range of each statistic, taken as if unrelated."""
    quartiles = texts.groupBy("group").agg(*[F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i in range(SIZE)])
    spread = lambda i: F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2) + floor(i)
    return whitened(quartiles.select(
        "group",
        *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(SIZE)],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(SIZE) for j in range(i + 1)],
    ))


def estimate(texts: DataFrame, share: float) -> DataFrame:
    """Mean and covariance of texts that are the nearest share of their groups."""
    means = [F.avg(f"x_{i}").alias(f"m_{i}") for i in range(SIZE)]
    pairs = [
        (F.covar_pop(f"x_{i}", f"x_{j}") * widening(share) + (floor(i) if i == j else 0)).alias(f"c_{i}_{j}")
        for i in range(SIZE) for j in range(i + 1)
    ]
    return whitened(texts.groupBy("group").agg(*means, *pairs))


def join_for(groups: int) -> Join:
    """How texts meet so many groups, however many texts one of them holds."""
    if groups <= MOST_SENT:
        return lambda texts, table, how: texts.join(F.broadcast(table), "group", how)

    def spread(texts: DataFrame, table: DataFrame, how: str) -> DataFrame:
        texts = texts.withColumn("copy", F.pmod(F.xxhash64("doc_id", *[f"x_{i}" for i in range(SIZE)]), F.lit(COPIES)))
        copies = table.withColumn("copy", F.explode(F.expr(f"sequence(0L, {COPIES - 1}L)")))
        return texts.join(copies, ["group", "copy"], how).drop("copy")

    return spread


def with_distance(texts: DataFrame, groups: DataFrame, join: Join) -> DataFrame:
    """texts with the squared Mahalanobis distance from the centre of their group."""
    off = [F.col(f"x_{i}") - F.col(f"m_{i}") for i in range(SIZE)]
    parts = [F.pow(reduce(add, [F.col(f"w_{i}_{j}") * off[j] for j in range(i + 1)]), 2) for i in range(SIZE)]
    return join(texts, groups, "inner").select(*texts.columns, reduce(add, parts).alias("distance"))


def group_estimates(texts: DataFrame, join: Join) -> DataFrame:
    """The minimum covariance determinant estimate of every group, then of all near it."""
    groups = first_estimate(texts).checkpoint()
    sizes = None
    for _ in range(MOST_STEPS):
        measured = with_distance(texts, groups, join)
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = join(measured, limits, "inner").where("distance <= limit")
        groups = estimate(core, CORE).checkpoint()
        before, sizes = sizes, groups.select("group", F.col("log_size").alias("before"))
        if before is not None and groups.join(before, "group").where("log_size < before - 0.01").isEmpty():
            break
    near = with_distance(texts, groups, join).where(F.col("distance") <= chi_square_quantile(0.975, SIZE))
    return estimate(near, 0.975)


def judged_texts(docs: DataFrame, tail: float = 1e-8) -> DataFrame:
    """One row per row of docs: doc_id, counts, base_failed, distance and kept.

    base_failed marks texts of fewer than 20 words and those with over 30 % of
    their words in repeated windows.  The others are kept unless they lie further
    from the centre of their language and source than a share `tail` of normal
    data would.  Groups of fewer than 50 such texts are judged together, and a
    remainder that is still smaller is kept, with a null distance.  A null text
    has no words; null languages and sources are values of their own.  Repeated
    rows count as often as they occur; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", F.to_json(F.struct("lang", "source")).alias("group"), text_statistics(text).alias("own"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MOST_REPEATED))
    own = own.select("doc_id", "group", "own.*").withColumn("base_failed", failed)
    own = own.withColumns({
        f"x_{i}": F.when(~F.col("base_failed"), F.expr(rule)) for i, (rule, _) in enumerate(STATISTICS.values())
    }).checkpoint()

    passed = own.where("NOT base_failed")
    large = passed.groupBy("group").count().where(F.col("count") >= LEAST_GROUP).select("group", F.lit(True).alias("large")).checkpoint()
    join = join_for(large.count() + 1)
    passed = join(passed, large, "left").withColumn("group", F.when(F.col("large"), F.col("group")).otherwise("")).drop("large")
    passed = passed.checkpoint()
    groups = group_estimates(passed, join).checkpoint()
    if passed.where("group = ''").limit(LEAST_GROUP).count() < LEAST_GROUP:
        groups = groups.where("group <> ''")
    judged = join(passed, groups.select("group"), "left_anti").withColumn("distance", F.lit(None).cast("double"))
    judged = with_distance(passed, groups, join).unionByName(judged)
    judged = judged.unionByName(own.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    near = F.coalesce(F.col("distance") <= chi_square_quantile(1 - tail, SIZE), F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "distance",
    )
