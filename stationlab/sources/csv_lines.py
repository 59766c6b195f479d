"""Downloaded CSV files as lines of text, each file under its own header.

Files may order their fields differently, lack some or have others.  Lines are
split here instead of by a CSV reader, so an empty field stays apart from one
that a broken download cut off.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.operators.ingest import accepted_condition, rejection_reason, storage_rows, task_count
from stationlab.operators.upsert import last_per_key
from stationlab.schema import RAW_FIELDS, STATION_MINUTE_KEY, STORED_COLUMNS
from stationlab.session import checkpoint_root

#: A comma and the field after it; quoted fields may hold commas and doubled quotes.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
LINES_PER_FILE = 1 << 40


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_id and text of the files of a folder.

    Every line takes at least a byte, so the start of its split plus its place
    there rises from line to line.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"),
    )
    first = lines.groupBy("file_name", "block").agg(F.min("row").alias("first"))
    return lines.join(first, ["file_name", "block"]).select(
        "file_name", (F.col("block") + F.col("row") - F.col("first")).alias("line_id"), "text"
    )


def fields(line: Column) -> Column:
    """The fields of a CSV line, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith('"'), inner(f)).otherwise(f))


def headers(lines: DataFrame) -> DataFrame:
    """Per file: the line and rank of its header, and where that has each of RAW_FIELDS.

    The first line of a file that is not blank is its header.
    """
    files = lines.filter(F.trim("text") != "").groupBy("file_name").agg(
        F.min("line_id").alias("first_line"), F.min_by("text", "line_id").alias("header")
    )
    files = files.withColumn("names", fields(F.col("header")))
    # Places count from 0; a field that the header lacks has none.
    places = [F.nullif(F.array_position("names", F.lit(f)).cast("int"), F.lit(0)) - 1 for f in RAW_FIELDS]
    # One row per file, so a single task can number them.
    return files.select(
        "file_name", "first_line", F.array(*places).alias("places"),
        (F.row_number().over(Window.orderBy("file_name")) - 1).cast("bigint").alias("file_rank"),
    )


def feed_of_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The raw feed (ingest_seq, source_file and the text fields) of CSV lines.

    lines has file_name, line_id and text; files are their headers.  ingest_seq rises by
    file name, then by line.
    """
    rows = lines.filter(F.trim("text") != "").join(files, "file_name").filter(F.col("line_id") > F.col("first_line"))
    rows = rows.withColumn("fields", fields(F.col("text")))
    return rows.select(
        (F.col("file_rank") * LINES_PER_FILE + F.col("line_id") - F.col("first_line")).alias("ingest_seq"),
        F.col("file_name").alias("source_file"),
        *[F.get("fields", F.col("places")[i]).alias(f) for i, f in enumerate(RAW_FIELDS)],
    )


def load_csv_lines(lines: DataFrame, table_dir: str) -> DataFrame:
    """Load CSV lines into a station-minute table, replacing its content.

    Writes station_minute, rejected (lines with file and reason) and file_counts
    under table_dir; returns the table as written.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    # Once the headers are kept, Spark knows their size: it sends few of them to the lines,
    # and shuffles the lines only to those of very many files.
    files = headers(lines).persist()
    files.count()
    feed = feed_of_lines(lines, files).checkpoint()
    files.unpersist()
    accepted = F.col("station").isNotNull() & accepted_condition()
    reason = F.coalesce(rejection_reason(), F.lit("no_station"))
    feed.filter(~accepted).select("ingest_seq", "source_file", "station", "valid", reason.alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{table_dir}/rejected")
    feed.groupBy("source_file").agg(
        F.count("*").alias("lines"), F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("rejected")
    ).write.mode("overwrite").parquet(f"{table_dir}/file_counts")
    rows = storage_rows(feed.filter(accepted), (*STORED_COLUMNS, "source_file")).persist(StorageLevel.DISK_ONLY)
    last_of_lines(rows).write.mode("overwrite").parquet(f"{table_dir}/station_minute")
    rows.unpersist()
    return spark.read.parquet(f"{table_dir}/station_minute")


def last_of_lines(rows: DataFrame) -> DataFrame:
    """The last row per station and minute, dealt and sorted for the table.

    Rows are dealt by columns of the key, so that the upsert shuffles nothing more.
    """
    dealt = rows.repartitionByRange(task_count(rows.sparkSession, rows.count()), "year", "month", "station_id")
    last = last_per_key(dealt, STATION_MINUTE_KEY).select("source_file", *STORED_COLUMNS)
    return last.sortWithinPartitions("station_id", "year", "month", "day")
