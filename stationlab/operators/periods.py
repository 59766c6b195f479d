"""Clustering runs: validity checks, period selection and training rows.

A run names k, indicators, a period and a training area.  Its period
follows one rule: the years must be equal; then the
coarsest time unit that differs decides the range and finer bounds are
ignored (so 3 March 17h to 28 May 17h selects all of March to May).
Reversed bounds select nothing, and an end hour of 24 is accepted.

Selection is an equi-join on (year, month) between runs expanded to the
months they touch and the stored rows, followed by the exact day and hour
test; no run is compared with the rows of a whole year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.indicators import indicator_value_of, match_indicator
from stationlab.schema import INDICATORS, TIME_PARTS

MAX_DIMENSIONS = len(INDICATORS)

START = ("start_year", "start_month", "start_day", "start_hour")
END = ("end_year", "end_month", "end_day", "end_hour")


def checked_runs(runs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Runs with matched indicator names and the first failing pre-check.

    ``pre_status`` is 'bad_period', 'bad_k', 'bad_indicators' or
    'bad_seeds', or null when only the training row count is left to check.
    """
    matched = F.transform("indicators", lambda x: match_indicator(x))
    names_ok = (
        (F.size("indicators") > 0)
        & F.forall(matched, lambda x: x.isNotNull())
        & (F.size(F.array_distinct(matched)) == F.size(matched))
    )
    seed_facts = seeds.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_seed_rows"),
        F.countDistinct("cluster_id").alias("_seed_ids"),
        F.min("cluster_id").alias("_seed_min"),
        F.max("cluster_id").alias("_seed_max"),
        F.min(F.size("seed")).alias("_seed_dmin"),
        F.max(F.size("seed")).alias("_seed_dmax"),
    )
    j = runs.join(seed_facts, "run_id", "left")
    d = F.size("indicators")
    seeds_ok = (
        (F.coalesce(F.col("_seed_rows"), F.lit(0)) == F.col("k"))
        & (F.col("_seed_ids") == F.col("k"))
        & (F.col("_seed_min") == 0)
        & (F.col("_seed_max") == F.col("k") - 1)
        & (F.col("_seed_dmin") == d)
        & (F.col("_seed_dmax") == d)
    )
    pre = (
        F.when(F.col("start_year") != F.col("end_year"), F.lit("bad_period"))
        .when(F.col("k") < 1, F.lit("bad_k"))
        .when(~names_ok, F.lit("bad_indicators"))
        .when(~F.coalesce(seeds_ok, F.lit(False)), F.lit("bad_seeds"))
    )
    return j.select(
        *runs.columns,
        matched.alias("names"),
        pre.alias("pre_status"),
    )


def period_months(prefix: str = "") -> Column:
    """Months of the period that can hold rows (empty when reversed)."""
    m0, m1 = F.col("start_month"), F.col("end_month")
    return (
        F.when(m0 != m1, F.when(m0 <= m1, F.sequence(m0, m1)).otherwise(F.array().cast("array<int>")))
        .otherwise(F.array(m0))
    )


def in_period() -> Column:
    """The period rule applied to a row joined with its run (same year)."""
    m0, m1 = F.col("start_month"), F.col("end_month")
    d0, d1 = F.col("start_day"), F.col("end_day")
    h0, h1 = F.col("start_hour"), F.col("end_hour")
    month, day, hour = F.col("month"), F.col("day"), F.col("hour")
    return (
        F.when(m0 != m1, month.between(m0, m1))
        .when(d0 != d1, (month == m0) & day.between(d0, d1))
        .when(h0 != h1, (month == m0) & (day == d0) & hour.between(h0, h1))
        .otherwise((month == m0) & (day == d0) & (hour == h0))
    )


def run_months(runs: DataFrame) -> DataFrame:
    """year and month of every month that some run's period touches."""
    same_year = runs.filter(F.col("start_year") == F.col("end_year"))
    return same_year.select(F.col("start_year").alias("year"), F.explode(period_months()).alias("month")).distinct()


def period_observations(
    runs: DataFrame, table: DataFrame, keep: tuple[str, ...] = (), salt: int = 1
) -> DataFrame:
    """Stored rows of each run's period, with the run's columns attached.

    ``runs`` must hold the period columns; rows of other years never meet a
    run because the join key carries the year.  A (year, month) key has few
    distinct values, so for a large table ``salt`` > 1 spreads each month
    over that many join keys: rows get a hash salt and every run is
    repeated once per salt value.
    """
    run_cols = [c for c in runs.columns if c not in ("year", "month")]
    expanded = runs.filter(F.col("start_year") == F.col("end_year")).select(
        *run_cols,
        F.col("start_year").alias("year"),
        F.explode(period_months()).alias("month"),
    )
    cols = ["station_id", *TIME_PARTS, "latitude", "longitude", *INDICATORS, *keep]
    rows = table.select(*dict.fromkeys(cols))
    keys = ["year", "month"]
    if salt > 1:
        rows = rows.withColumn(
            "_salt", F.pmod(F.xxhash64("station_id", "day", "hour", "minute", "latitude", "longitude"), F.lit(salt))
        )
        expanded = expanded.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt - 1).cast("bigint"))))
        keys.append("_salt")
    out = rows.join(expanded, keys).filter(in_period())
    return out.drop("_salt") if salt > 1 else out


def period_rows(runs: DataFrame, minute_table: DataFrame) -> DataFrame:
    """Stored minute rows in each run's period (every run with equal years)."""
    obs = period_observations(runs.select("run_id", *START, *END), minute_table)
    return obs.select(
        "run_id", *TIME_PARTS,
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def features_of(names: str = "names") -> Column:
    """The run's indicators, in run order, as doubles."""
    return F.transform(names, lambda x: indicator_value_of(x))


def complete(features: str = "features") -> Column:
    return F.forall(features, lambda x: x.isNotNull())


def in_area() -> Column:
    lat = F.col("latitude").cast("double")
    lon = F.col("longitude").cast("double")
    return lat.between(F.col("lat_min"), F.col("lat_max")) & lon.between(F.col("lon_min"), F.col("lon_max"))


def _candidates(checked: DataFrame, minute_table: DataFrame) -> DataFrame:
    eligible = checked.filter(F.col("pre_status").isNull() | (F.col("pre_status") == "bad_seeds"))
    obs = period_observations(
        eligible.select("run_id", "names", "lat_min", "lat_max", "lon_min", "lon_max", *START, *END),
        minute_table,
    )
    return (
        obs.filter(in_area())
        .withColumn("features", features_of())
        .filter(complete())
        .select("run_id", *TIME_PARTS, "features")
    )


def candidates(runs: DataFrame, seeds: DataFrame, minute_table: DataFrame) -> DataFrame:
    """Complete rows in the period and area of every run that may be trained.

    The three functions below take them as found, so that a job can compute them
    once.
    """
    return _candidates(checked_runs(runs, seeds), minute_table)


def run_status(
    runs: DataFrame, seeds: DataFrame, minute_table: DataFrame, found: DataFrame | None = None
) -> DataFrame:
    """One row per run: status and training row count.

    status is the first of 'bad_period', 'bad_k', 'bad_indicators',
    'bad_seeds', 'too_few_rows' that applies, else 'ok'; rows is null for
    the first three.
    """
    checked = checked_runs(runs, seeds)
    found = _candidates(checked, minute_table) if found is None else found
    counts = found.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"))
    j = checked.join(counts, "run_id", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    early = F.coalesce(F.col("pre_status").isin("bad_period", "bad_k", "bad_indicators"), F.lit(False))
    status = (
        F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
        .when(rows < F.col("k"), F.lit("too_few_rows"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "run_id",
        status.alias("status"),
        F.when(~early, rows).alias("rows"),
    )


def valid_runs(
    runs: DataFrame, seeds: DataFrame, minute_table: DataFrame, found: DataFrame | None = None
) -> DataFrame:
    """Runs whose status is 'ok', with matched names and training count."""
    status = run_status(runs, seeds, minute_table, found).filter(F.col("status") == "ok")
    checked = checked_runs(runs, seeds).drop("pre_status")
    return checked.join(status.select("run_id", "rows"), "run_id")


def training_rows(
    runs: DataFrame, seeds: DataFrame, minute_table: DataFrame, found: DataFrame | None = None
) -> DataFrame:
    """Training observations of every valid run: period rows in the area
    with every run indicator present, features in run order."""
    checked = checked_runs(runs, seeds)
    cands = _candidates(checked, minute_table) if found is None else found
    counts = cands.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"))
    ok = (
        checked.filter(F.col("pre_status").isNull())
        .join(counts, "run_id")
        .filter(F.col("_rows") >= F.col("k"))
        .select("run_id")
    )
    return cands.join(ok, "run_id")
