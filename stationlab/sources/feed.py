"""Reading the report feed and the request tables.

The feed arrives either as a Parquet table that already carries the feed
position (``ingest_seq``) and the downloaded file name (``source_file``) next
to the 31 raw text fields, or as the downloaded CSV files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.schema import RAW_FIELDS

FEED = "asos_reports"
HISTORY_REQUESTS = "history_requests"
MAP_REQUESTS = "map_requests"
CLUSTER_RUNS = "cluster_runs"
CLUSTER_SEEDS = "cluster_seeds"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw report feed: ingest_seq, source_file and the 31 text fields."""
    return read_table(spark, tables_dir, FEED)


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded CSV files read as text, fields bound by header name.

    Every column stays a string, so nothing is inferred and ``M`` stays
    visible to the parser.  Spark's CSV reader returns unquoted empty fields
    as null, like the fields missing from a line cut short.  Columns missing from the header come
    back null; extra columns are ignored.  Files read together must share
    one header.  ``ingest_seq`` orders lines by file, then by
    position in the file: the byte offset of the split and the row id inside
    it increase together, so their order is the file order.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    present = set(raw.columns)
    fields = [
        (F.col(f"`{c}`") if c in present else F.lit(None).cast("string")).alias(c)
        for c in RAW_FIELDS
    ]
    with_pos = raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        *fields,
    )
    # One row per input split (metadata-sized), ranked in file order.
    splits = with_pos.select("_path", "_block").distinct()
    ranked = splits.withColumn(
        "_split", F.row_number().over(Window.orderBy("_path", "_block")).cast("bigint") - 1
    )
    # Row ids increase inside a split; their low 33 bits are the position in
    # the Spark partition, so split rank and row id compose into one bigint.
    seq = F.col("_split") * F.lit(1 << 33) + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return with_pos.join(ranked, ["_path", "_block"]).select(
        seq.alias("ingest_seq"), "source_file", *RAW_FIELDS
    )
