"""Each operator over the tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.best_fit import pack_documents
from stationlab.llm.exact_copies import exact_copies
from stationlab.llm.near_copies import near_copies
from stationlab.llm.nearest_vectors import nearest_vectors
from stationlab.llm.packed_matrices import id_matrices
from stationlab.llm.personal_data import personal_data
from stationlab.llm.quality import quality_scores
from stationlab.llm.repeated_chunks import without_repeated_chunks
from stationlab.llm.repeated_passages import without_repeated_passages
from stationlab.llm.text_rules import judged_texts
from stationlab.llm.token_codec import shared_vocabulary, token_digests
from stationlab.sources.feed import read_table

def held_out() -> Column:
    """Documents whose quality labels are never learned: a quarter, by their doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def packed_id_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as matrices of 2048 token ids a row."""
    return id_matrices(read_table(spark, tables_dir, "documents"), shared_vocabulary(spark))


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), shared_vocabulary(spark))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts, per document."""
    return token_digests(read_table(spark, tables_dir, "documents"), shared_vocabulary(spark))


def exact_text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those equal but for white space."""
    return exact_copies(read_table(spark, tables_dir, "documents"))


def near_text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with almost the same four-word runs."""
    return near_copies(read_table(spark, tables_dir, "documents"), words=4, distance=4)


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest products for every twentieth embedding."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), held_out())


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left once passages of 13 or more words occur only once."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents"), count=13)


def text_without_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the chunks of lines that occur before."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_chunks(docs)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold addresses and numbers of persons."""
    return personal_data(read_table(spark, tables_dir, "documents"))


def text_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are unlike others of their language and source, or fail fixed rules."""
    return judged_texts(read_table(spark, tables_dir, "documents"))
