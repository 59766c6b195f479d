"""Keeping the stored tables current while the report feed arrives as a stream.

The feed is read with Structured Streaming from a folder of Parquet files
(one file per download, say).  Each micro-batch goes through the same
parsing as the batch jobs and is applied with ``foreachBatch``:

* layouts: the batch's accepted lines join a table that holds the line with
  the largest ``ingest_seq`` per key, and can be read after every batch - so
  batch boundaries and a replayed batch change nothing, and late lines update
  old months whatever their age (no watermark drops them);
* quarantine: the batch's rejected lines are written under their batch
  id, replacing that batch's folder when a batch is replayed, so each
  rejected line appears once;
* per-file counts: a stateful streaming aggregation whose state lives in
  the checkpoint, written in full after each batch (one row per file);
* monthly statistics: after each batch, the statistics of the months it
  touched are recomputed from the table's rows of those months, so a correction
  retracts the value it replaces.

Progress is kept in the stream's checkpoint folder, so a stopped query
restarts after the last committed batch without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationlab.operators.climate import all_station_monthly_stats
from stationlab.operators.ingest import ingest_file_counts, rejected_reports, storage_rows, task_count
from stationlab.operators.upsert import UPSERTS
from stationlab.schema import INDICATORS, STATION_MINUTE_KEY
from stationlab.session import checkpoint_root
from stationlab.sources.growing import PARTITIONS, GrowingTable, new_segment


def feed_stream(
    spark: SparkSession, feed_dir: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The raw feed files of a folder as a stream.

    ``file_glob`` picks the feed's files when the folder holds other tables
    too; the schema is taken from the files present.
    """
    batch_reader = spark.read
    reader = spark.readStream
    if file_glob:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        reader = reader.option("pathGlobFilter", file_glob)
    schema = batch_reader.parquet(feed_dir).schema
    reader = reader.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_quarantine(rejected: DataFrame, batch_id: int, path: str) -> None:
    rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def _add_batch(batch: DataFrame, batch_id: int, table: GrowingTable) -> DataFrame:
    """Add a batch to the table and its rejected lines to the quarantine beside it.

    Returns the months of the lines it added.  Spark decodes every column of a batch each
    time it is read, so lines are counted on the way to the quarantine.
    """
    segment, seen = new_segment(), Observation()
    counted = batch.observe(seen, F.count(F.lit(1)).alias("lines"))
    _write_quarantine(rejected_reports(counted), batch_id, f"{table.path}/rejected")
    table.store_lines(storage_rows(batch).withColumn("segment", F.lit(segment)), seen.get["lines"])
    months = table.months_of(segment)
    table.add(segment, [f"batch {batch_id}"])
    table.tidy()
    return months


def maintain_layout(stream: DataFrame, out_dir: str, layout: str, start_from: str | None = None) -> DataFrame:
    """Keep the table of a layout in ``out_dir`` current with the stream, and return it.

    Rejected lines go to ``<out_dir>/rejected``.  A new table may ``start_from`` a
    folder that ``load_layout`` wrote.
    """
    table = GrowingTable(stream.sparkSession, out_dir, layout)
    if start_from and not table.version:
        table.start_from(start_from)
    _run(stream.writeStream.foreachBatch(lambda batch, number: _add_batch(batch, number, table)), f"{out_dir}/_checkpoint_{layout}")
    return table.read()


def quarantine(stream: DataFrame, out_dir: str) -> DataFrame:
    """Rejected lines of the whole stream, each once."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_quarantine(rejected_reports(batch), batch_id, f"{out_dir}/rejected")

    _run(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint_rejected")
    try:
        return spark.read.parquet(f"{out_dir}/rejected").drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], "ingest_seq bigint, source_file string, station string, valid string, reason string")


def file_counts(stream: DataFrame, out_dir: str) -> DataFrame:
    """Running per-file counts of lines read, accepted, rejected, damaged."""
    spark = stream.sparkSession
    counts = ingest_file_counts(stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/file_counts")

    _run(counts.writeStream.outputMode("complete").foreachBatch(apply), f"{out_dir}/_checkpoint_counts")
    return spark.read.parquet(f"{out_dir}/file_counts")


def stats_of_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly statistics of the given months from a table's stored rows.

    The months are named in a filter, so that only their folders are read, however long
    the record is.  Rows are dealt by station and month before they are compared, so that
    no task sorts all that it reads, and neither the upsert nor the statistics shuffle
    anything more.
    """
    named = [F.struct(*[F.lit(month[c]).alias(c) for c in PARTITIONS]) for month in months.dropna().collect()]
    wanted = rows.filter(F.struct(*PARTITIONS).isin(named))
    measures = wanted.select("ingest_seq", *STATION_MINUTE_KEY, *INDICATORS)
    parts = task_count(rows.sparkSession, measures.count())
    return all_station_monthly_stats(UPSERTS["station_minute"](measures.repartition(parts, "station_id", *PARTITIONS)))


def monthly_stats(stream: DataFrame, out_dir: str) -> DataFrame:
    """Monthly statistics of every station and indicator, kept current.

    The station-minute table is the state: after adding a batch, only the
    months the batch touched are recomputed and their partitions replaced.
    """
    spark = stream.sparkSession
    checkpoint_root(spark)
    table = GrowingTable(spark, out_dir)
    stats_path = f"{out_dir}/monthly_stats"

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = _add_batch(batch, batch_id, table)
        # One n = 0 row per touched month keeps its partition in the output,
        # so a month whose values all became null is replaced too.
        marks = touched.select(
            F.lit(None).cast("string").alias("station_id"), F.lit(None).cast("string").alias("indicator"),
            "year", "month", F.lit(0).cast("bigint").alias("n"),
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "min", "max", "std")],
        )
        stats = stats_of_months(table.rows(), touched).unionByName(marks)
        # Dealt by month, a month is one file and not one from every task.
        (
            stats.repartition(*PARTITIONS).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS)
            .parquet(stats_path)
        )

    _run(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint_monthly")
    return spark.read.parquet(stats_path).filter(F.col("n") > 0).select(
        "station_id", "indicator", "year", "month", "n", "mean", "min", "max", "std"
    )
