"""Turn the documents of a folder into packed training sequences.

STAGES lists the steps in order.  Each takes (spark, docs, sf_dir) and works on
what the one before kept; run() writes every result as Parquet and reads it back
for the next.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.best_fit import pack_documents
from stationlab.llm.near_copies import near_copies
from stationlab.llm.personal_data import redacted
from stationlab.llm.quality import quality_score
from stationlab.llm.queries import held_out
from stationlab.llm.repeated_chunks import without_repeated_chunks
from stationlab.llm.token_codec import shared_vocabulary
from stationlab.session import work_dir
from stationlab.sources.feed import read_table

LEAST_QUALITY = 0.7


def measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of docs, with n_chars as the text now has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier takes for good text."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return docs.where(quality_score(docs, labels) >= LEAST_QUALITY)


def line_chunks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that occur before."""
    left = without_repeated_chunks(docs.select("doc_id", "text", F.struct("*").alias("row")))
    own = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return measured(left.select(*own), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    first = near_copies(docs, words=4, distance=4).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return measured(redacted(docs), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in sequences of 2048 tokens."""
    return pack_documents(docs, shared_vocabulary(spark), capacity=2048)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", line_chunks),
    ("near-duplicates", near_duplicates),
    ("personal data", private_data),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir; the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
