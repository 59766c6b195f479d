"""Remove chunks of several lines that occur before in the corpus.

A hash rolls over the hashes of three lines and decides where chunks end.  The
ends depend on the lines around them alone, so a passage is cut the same way
wherever it stands, and however many lines precede it.

Chunks are counted by their hash.  Those that occur twice or more are compared
byte for byte with the first one, which stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.columns import bound
from stationlab.session import checkpoint_root

#: Lines that decide together whether the last of them ends a chunk, and how often one does.
WINDOW, LINES_PER_CHUNK = 3, 3
#: A hash that many chunks share meets them in so many parts, and an original one
#: part for every so many of its copies, so that no task gets all of them.
PARTS, COPIES_PER_PART = 16, 1000


def chunks(text: Column) -> Column:
    """The chunks of a text in order, each an array of lines; null for a null text."""

    def cut(lines: Column, hashes: Column) -> Column:
        last = F.size(lines) - 1
        ends = F.filter(
            F.sequence(F.lit(0), last),
            lambda i: (i == last) | (i >= WINDOW - 1) & (F.pmod(F.xxhash64(F.slice(hashes, i - WINDOW + 2, WINDOW)), F.lit(LINES_PER_CHUNK)) == 0),
        )
        start = lambda ends, k: F.coalesce(F.get(ends, k - 1) + 1, F.lit(0))
        return bound(ends, lambda own: F.transform(own, lambda end, k: F.slice(lines, start(own, k) + 1, end - start(own, k) + 1)))

    split = lambda lines: bound(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: cut(lines, hashes))
    return F.when(text.isNotNull(), bound(F.split(text, "\n", -1), split))


def repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, gone): the places of chunks that have an equal one before them."""
    found = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.posexplode(chunks(F.col("text"))).alias("place", "lines")
    ).where(F.size("lines") > 1)
    found = found.select("doc_id", "place", F.array_join("lines", "\n").alias("chunk")).withColumn("hash", F.xxhash64("chunk"))
    counted = (
        found.groupBy("hash").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").withColumn("part", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")))
    )
    again = found.withColumn("part", F.pmod(F.xxhash64("doc_id", "place"), F.lit(PARTS))).join(counted, ["hash", "part"])
    again = again.withColumn("leads", F.struct("doc_id", "place") == F.col("first"))
    parts = F.expr(f"1 + n div {COPIES_PER_PART}")
    again = again.select("hash", "doc_id", "place", "chunk", "leads", parts.alias("parts")).checkpoint()
    first = again.where("leads").dropDuplicates(["hash"]).select(
        "hash", F.col("chunk").alias("original"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("part")
    )
    copies = again.where("NOT leads").withColumn("part", F.expr("pmod(xxhash64(place, doc_id), parts)"))
    gone = copies.join(first, ["hash", "part"]).where(F.col("chunk") == F.col("original"))
    return gone.groupBy("doc_id").agg(F.collect_set("place").alias("gone"))


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """docs with text, n_lines and n_removed: what is left of each document.

    A chunk goes if an equal one stands in a document with a smaller doc_id, or
    earlier in its own; chunks of one line always stay.  Null texts stay null.
    Rows without doc_id keep all their lines; rows that repeat a doc_id count as
    one document and so all stay.  Other columns pass through unchanged.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.select("doc_id", "text")
    found = repeated(own).select(F.col("doc_id").alias("_of"), F.col("gone").alias("_gone"))
    joined = docs.join(found, docs["doc_id"] == found["_of"], "left")
    places = lambda own: F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("_gone"))
    kept = bound(chunks(F.col("text")), lambda own: F.flatten(F.transform(places(own), lambda i: own[i])))
    rest = F.when(F.col("_gone").isNull(), F.split("text", "\n", -1)).otherwise(kept)
    total = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1)))
    left = F.when(F.col("text").isNull(), 0).otherwise(F.size("_rest"))
    return (
        joined.withColumn("_rest", rest)
        .withColumns({"n_lines": total, "n_removed": total - left, "text": F.array_join("_rest", "\n")})
        .drop("_of", "_gone", "_rest")
    )
