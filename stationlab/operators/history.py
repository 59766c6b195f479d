"""How one indicator varies at one station: capped history, monthly and
seasonal statistics, the 2001-2009 year by month grid, request status.

Every request of a request table is answered in the same job.  Statistics come
from summaries of each station, indicator and month, made once however many
requests ask for them.  The cap ("the earliest ``row_limit`` rows of the station")
is a running sum over their row counts.  Only the month where it falls is read
row by row, and a month of one station holds at most one row per minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.calendar import season_of_month
from stationlab.functions.indicators import indicator_value, match_indicator
from stationlab.schema import INDICATORS, TIME_PARTS

MATRIX_YEARS = (2001, 2009)


def _stats(value: Column) -> list[Column]:
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.stddev_pop(value).alias("std"),
    ]


def checked_history_requests(requests: DataFrame) -> DataFrame:
    """Requests with the matched indicator name and a validity flag.

    A request is valid when its indicator matches and ``row_limit`` is null
    (no cap) or at least 1.
    """
    ind = match_indicator("indicator")
    limit_ok = F.col("row_limit").isNull() | (F.col("row_limit") >= 1)
    return requests.select(
        "request_id",
        "station_id",
        "row_limit",
        ind.alias("indicator_name"),
        (ind.isNotNull() & limit_ok).alias("is_valid"),
    )


def months_within_limit(months: DataFrame) -> DataFrame:
    """The months (with month_rows) that a request reads, and whether it reads them whole."""
    before = Window.partitionBy("request_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("row_limit")
    return (
        months.withColumn("rows_before", F.coalesce(F.sum("month_rows").over(before), F.lit(0)))
        .filter(cap.isNull() | (F.col("rows_before") < cap))
        .withColumn("whole_month", cap.isNull() | (F.col("rows_before") + F.col("month_rows") <= cap))
    )


def rows_before_the_cap(rows: DataFrame) -> DataFrame:
    """Of the months where caps fall, the rows up to them in time order."""
    by_time = Window.partitionBy("request_id", "year", "month").orderBy("day", "hour", "minute")
    ranked = rows.withColumn("_rank", F.row_number().over(by_time))
    return ranked.filter(F.col("rows_before") + F.col("_rank") <= F.col("row_limit")).drop("_rank")


def station_history_rows(requests: DataFrame, station_minute: DataFrame) -> DataFrame:
    """Per valid request, the station's earliest ``row_limit`` rows in time
    order, then without rows whose indicator is null.

    Rows with a null indicator count toward the cap, as the stored history
    is read before nulls are dropped.
    """
    req = checked_history_requests(requests).filter("is_valid").drop("is_valid")
    months = station_minute.groupBy("station_id", "year", "month").agg(
        F.count(F.lit(1)).alias("month_rows")
    )
    rows = station_minute.select("station_id", *TIME_PARTS, *INDICATORS).join(
        months_within_limit(req.join(months, "station_id")), ["station_id", "year", "month"]
    )
    kept = rows.filter("whole_month").unionByName(rows_before_the_cap(rows.filter("NOT whole_month")))
    value = indicator_value("indicator_name")
    return (
        kept.select("request_id", *TIME_PARTS, value.alias("value"))
        .filter(F.col("value").isNotNull())
    )


def month_summaries(requests: DataFrame, station_minute: DataFrame) -> DataFrame:
    """Row count and statistics per month of every station and indicator asked for."""
    asked = requests.groupBy("station_id").agg(F.collect_set("indicator_name").alias("asked"))
    rows = station_minute.join(asked, "station_id").withColumn("indicator_name", F.explode("asked"))
    return (
        rows.select("station_id", "indicator_name", "year", "month", indicator_value("indicator_name").alias("value"))
        .groupBy("station_id", "indicator_name", "year", "month")
        .agg(F.count(F.lit(1)).alias("month_rows"), *_stats(F.col("value")))
    )


def request_months(requests: DataFrame, station_minute: DataFrame) -> DataFrame:
    """n, mean, min, max and population deviation of every month that a valid request reads.

    Months whose rows all lack the indicator have n = 0.
    """
    req = checked_history_requests(requests).filter("is_valid").drop("is_valid")
    months = months_within_limit(req.join(month_summaries(req, station_minute), ["station_id", "indicator_name"]))
    columns = ("request_id", "year", "month", "n", "mean", "min", "max", "std")
    cut = months.filter("NOT whole_month").select(*req.columns, "year", "month", "rows_before")
    rows = station_minute.select("station_id", *TIME_PARTS, *INDICATORS).join(cut, ["station_id", "year", "month"])
    capped = (
        rows_before_the_cap(rows).withColumn("value", indicator_value("indicator_name"))
        .groupBy("request_id", "year", "month").agg(*_stats(F.col("value")))
    )
    return months.filter("whole_month").select(*columns).unionByName(capped.select(*columns))


def monthly_stats(months: DataFrame) -> DataFrame:
    """Those of request_months that have values."""
    return months.filter("n > 0")


def seasonal_stats(months: DataFrame) -> DataFrame:
    """request_months put together by season, as if all their values were pooled.

    A season joins a few months a year.  Each adds its spread and the distance of
    its mean from that of the months before, so that close values keep their digits.
    """
    pooled = F.expr("""aggregate(parts, struct(0D AS n, 0D AS mean, 0D AS squares), (a, x) -> struct(
        a.n + x.n AS n,
        a.mean + (x.mean - a.mean) * (x.n / (a.n + x.n)) AS mean,
        a.squares + x.n * x.std * x.std + (x.mean - a.mean) * (x.mean - a.mean) * a.n * (x.n / (a.n + x.n)) AS squares))""")
    seasons = monthly_stats(months).groupBy("request_id", season_of_month("month").alias("season")).agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.collect_list(F.struct(F.col("n").cast("double").alias("n"), "mean", "std")).alias("parts"),
    )
    return seasons.withColumn("pooled", pooled).select(
        "request_id", "season", "n", "pooled.mean", "min", "max", F.sqrt(F.col("pooled.squares") / F.col("n")).alias("std")
    )


def year_month_matrix(
    requests: DataFrame, monthly: DataFrame, years: tuple[int, int] = MATRIX_YEARS
) -> DataFrame:
    """Nine rows (2001-2009) per valid request; m1..m12 are monthly means,
    0 where a month has no data.  Other years and months are ignored."""
    first, last = years
    spine = (
        checked_history_requests(requests)
        .filter("is_valid")
        .select("request_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    )
    cells = (
        monthly.filter(F.col("year").between(first, last) & F.col("month").between(1, 12))
        .groupBy("request_id", "year")
        .agg(*[F.max(F.when(F.col("month") == m, F.col("mean"))).alias(f"m{m}") for m in range(1, 13)])
    )
    out = spine.join(cells, ["request_id", "year"], "left")
    return out.select(
        "request_id",
        F.col("year").cast("int").alias("year"),
        *[F.coalesce(F.col(f"m{m}"), F.lit(0.0)).alias(f"m{m}") for m in range(1, 13)],
    )


def history_request_status(requests: DataFrame, months: DataFrame) -> DataFrame:
    """One row per request: matched indicator, status and history row count.

    status is the first of 'bad_indicator', 'bad_limit', 'no_station',
    'no_values' that applies, else 'ok'.  A valid request without any month in
    request_months asks for an unknown station.
    """
    counts = months.groupBy("request_id").agg(F.sum("n").alias("rows"))
    joined = checked_history_requests(requests).join(counts, "request_id", "left")
    known = F.col("rows").isNotNull()
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("indicator_name").isNull(), F.lit("bad_indicator"))
        .when(F.col("row_limit") < 1, F.lit("bad_limit"))
        .when(~known, F.lit("no_station"))
        .when(rows == 0, F.lit("no_values"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        F.col("indicator_name").alias("indicator"),
        status.alias("status"),
        rows.alias("rows"),
    )
