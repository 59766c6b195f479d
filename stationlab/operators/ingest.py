"""From raw report lines to typed, stored observations.

A line is accepted when its report time starts with the D-D-D D:D digit
pattern and both coordinates are decimal numbers.  Accepted lines become
typed observations; the others are quarantined with a reason.  All of it is
one narrow pass of built-in expressions over the feed, so it scales with
the number of input splits and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.parsing import (
    decimal_or_null,
    has_valid_time,
    is_damaged_number,
    is_decimal,
    missing_text,
    time_parts,
)
from stationlab.schema import INDICATORS, NUMERIC_FIELDS, STORED_COLUMNS, TEXT_FIELDS, TIME_PARTS

PARSED_COLUMNS = (
    "ingest_seq", "station_id", "year", "month", "day", "hour", "minute",
    "latitude", "longitude", *NUMERIC_FIELDS, *TEXT_FIELDS,
)

DAY = ("year", "month", "day")
#: Parsed lines that a task should hold; they take some 70 MB to sort.
LINES_PER_TASK = 100_000
#: Up to so many parts, a task deals out its rows while it reads them.  For more, Spark
#: collects and sorts all rows of the task first (spark.shuffle.sort.bypassMergeThreshold).
PARTS_WHILE_READING = 200
#: Lines that a task may hold before a feed is dealt into more parts than that.
MOST_LINES_PER_TASK = 1_000_000


def accepted_condition() -> Column:
    """True for a line the loader accepts."""
    return has_valid_time("valid") & is_decimal("lat") & is_decimal("lon")


def rejection_reason() -> Column:
    """'bad_valid', 'bad_coordinates' or null for an accepted line."""
    return (
        F.when(~has_valid_time("valid"), F.lit("bad_valid"))
        .when(~(is_decimal("lat") & is_decimal("lon")), F.lit("bad_coordinates"))
    )


def damaged_condition() -> Column:
    """True when any numeric field is neither 'M' nor a decimal number."""
    return F.exists(F.array(*NUMERIC_FIELDS), is_damaged_number)


def typed_lines(feed: DataFrame, columns: Collection[str], *others: Column) -> DataFrame:
    """The parsed columns of every line, accepted or not, and any other columns.

    A feed that has its time parts as columns already keeps them.

    All numeric fields are read by one expression over an array.  Written out
    field by field, they make a generated method too long for the JVM to compile,
    which is then interpreted and takes several times as long.
    """
    numbers = [c for c in ("latitude", "longitude", *NUMERIC_FIELDS) if c in columns]
    raw = {"latitude": "lat", "longitude": "lon"}
    texts = F.array(*[F.col(raw.get(c, c)) for c in numbers]).cast("array<string>")
    times = [name if name in feed.columns else part for name, part in zip(TIME_PARTS, time_parts("valid"), strict=True)]
    parsed = feed.select(
        F.col("ingest_seq").cast("bigint").alias("ingest_seq"),
        F.col("station").alias("station_id"),
        *times,
        F.transform(texts, decimal_or_null).alias("_numbers"),
        *[missing_text(f).alias(f) for f in TEXT_FIELDS],
        *[c for c in ("source_file",) if c in columns],
        *others,
    )
    place = {c: i for i, c in enumerate(numbers)}
    wanted = [c for c in (*PARSED_COLUMNS, "source_file") if c in columns]
    return parsed.select(
        *[F.col("_numbers")[place[c]].alias(c) if c in place else F.col(c) for c in wanted], *parsed.columns[len(parsed.columns) - len(others):]
    )


def parse_reports(feed: DataFrame, columns: Collection[str] = PARSED_COLUMNS) -> DataFrame:
    """Typed observations of the accepted lines; repeated lines all stay.

    ``station_id`` is the station text verbatim; the numeric fields become
    doubles (null for 'M', empty, null or other text); text fields keep
    everything but 'M'.  ``columns`` are the parsed columns to return, and
    ``source_file`` if it is among them; the text behind the others is not read.
    """
    return typed_lines(feed.filter(accepted_condition()), columns)


@dataclass(frozen=True)
class SortedLines:
    """The lines of a feed, read once and told apart; call release after use."""

    lines: DataFrame

    def release(self) -> None:
        """Free the executors' disks of the lines."""
        self.lines.unpersist()

    def stored(self) -> DataFrame:
        """As storage_rows, with source_file."""
        return self.lines.filter("reason IS NULL").drop("reason", "valid", "damaged")

    def rejected(self) -> DataFrame:
        """As rejected_reports."""
        return self.lines.filter("reason IS NOT NULL").select(
            "ingest_seq", "source_file", F.col("station_id").alias("station"), "valid", "reason"
        )

    def file_counts(self) -> DataFrame:
        """As ingest_file_counts."""
        return count_lines(self.lines, F.col("reason").isNull(), F.col("damaged"))


def task_count(spark: SparkSession, lines: int) -> int:
    """Over how many tasks to deal so many lines.

    More lines make more tasks, not larger ones, up to PARTS_WHILE_READING.  From there
    tasks grow to MOST_LINES_PER_TASK first: sorting those takes less memory than
    collecting all that a task reads from a large split of the feed.
    """
    parts = min(-(-lines // LINES_PER_TASK), max(PARTS_WHILE_READING, -(-lines // MOST_LINES_PER_TASK)))
    return max(spark.sparkContext.defaultParallelism, parts)


def sort_lines(feed: DataFrame) -> SortedLines:
    """Read and match the text of the feed a single time, for rows, quarantine and counts.

    The parsed lines are kept on the executors' disks, dealt by day.  Every layout's
    key holds the day, so upserts find the lines of a key together and shuffle nothing
    more.  (A checkpoint would forget how the lines are dealt.)  They are kept as narrow
    as they are stored, with the time's text of rejected lines only.
    """
    parts = task_count(feed.sparkSession, feed.count())
    dealt = feed.select("*", *time_parts("valid")[:len(DAY)]).repartitionByRange(parts, *DAY)
    reason = rejection_reason()
    facts = (reason.alias("reason"), F.when(reason.isNotNull(), F.col("valid")).alias("valid"), damaged_condition().alias("damaged"))
    lines = to_storage(typed_lines(dealt, (*STORED_COLUMNS, "source_file"), *facts), "reason", "valid", "damaged")
    return SortedLines(lines.persist(StorageLevel.DISK_ONLY))


def rejected_reports(feed: DataFrame) -> DataFrame:
    """Quarantine: every line the loader cannot accept, with its reason."""
    return feed.filter(~accepted_condition()).select(
        F.col("ingest_seq").cast("bigint").alias("ingest_seq"),
        "source_file",
        "station",
        "valid",
        rejection_reason().alias("reason"),
    )


def field_errors(feed: DataFrame) -> DataFrame:
    """Numeric fields of accepted lines whose text is neither a number nor 'M'."""
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in NUMERIC_FIELDS]
    )
    return (
        feed.filter(accepted_condition() & damaged_condition())
        .select(F.col("ingest_seq").cast("bigint").alias("ingest_seq"), F.inline(pairs))
        .filter(is_damaged_number("raw"))
    )


def count_lines(lines: DataFrame, accepted: Column, damaged: Column) -> DataFrame:
    """Lines per file: all, accepted, rejected, and accepted ones with damaged fields."""
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & damaged, 1)).alias("damaged"),
    )


def ingest_file_counts(feed: DataFrame) -> DataFrame:
    """Per downloaded file: lines read, accepted, rejected and damaged.

    One aggregation with map-side combine; the flags are row expressions, so
    no join with the quarantine or the error list is needed.
    """
    return count_lines(feed, accepted_condition(), damaged_condition())


def to_storage(parsed: DataFrame, *others: str) -> DataFrame:
    """Project parsed observations onto the stored columns that they have, and any others
    named: coordinates and the 13 indicators narrowed to 32-bit floats, 8 fields dropped."""
    narrowed = {"latitude", "longitude", *INDICATORS}
    kept = [c for c in (*STORED_COLUMNS, "source_file") if c in parsed.columns]
    return parsed.select(*[F.col(c).cast("float").alias(c) if c in narrowed else F.col(c) for c in kept], *others)


def storage_rows(feed: DataFrame, columns: Collection[str] = STORED_COLUMNS) -> DataFrame:
    """Stored observations of every accepted line, with their feed position."""
    return to_storage(parse_reports(feed, columns))


def first_accepted_reports(feed: DataFrame, n: int = 1000) -> DataFrame:
    """Trial load: the first ``n`` accepted lines in feed order.

    Plans as a distributed top-n (each partition keeps its first n), so no
    stage sorts the whole feed.
    """
    return storage_rows(feed).orderBy("ingest_seq").limit(n)
