"""Score texts for quality with word vectors and a small neural network.

Word vectors come from random indexing over all documents: every word has a
fixed sparse random vector, and its own vector is the sum of those of its
neighbours.  Words share a fixed number of rows by their hash, so the table has
the same size for any corpus.  A text is the mean and the spread of its words'
vectors.  A network with one hidden layer turns that into a probability, which a
temperature fitted on rows kept out of training calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.byte_bpe import string_buffers
from stationlab.llm.word_hashes import BY_KIND, text_blocks, word_hashes, words

WORDS = 1 << 13
SIZE = 32
SIGNS = 4
NEIGHBOURS = 2
SLICES = 16
BLOCK_BYTES = 1 << 19
#: Labelled rows that the network is fitted on, at most.
LABELLED_ROWS = 20_000
HIDDEN = 32
EPOCHS = 120


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each word in the table, and each text's first word."""
    starts, lengths, first = words(data, offsets, BY_KIND)
    return (word_hashes(data, starts, lengths) & np.uint64(WORDS - 1)).astype(np.int64), first


def blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = string_buffers(column)
    for i, j in text_blocks(offsets, BLOCK_BYTES):
        yield word_rows(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few entries of each word's random vector."""
    rng = np.random.default_rng(17)
    places = rng.permuted(np.tile(np.arange(SIZE), (WORDS, 1)), axis=1)[:, :SIGNS]
    return places, rng.choice([-1.0, 1.0], (WORDS, SIGNS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all words, from every document, of length one around their mean."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(WORDS * SIZE)
        for batch in batches:
            for row, first in blocks(batch.column(0)):
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in range(1, NEIGHBOURS + 1):
                    near = np.flatnonzero(text[step:] == text[:-step])
                    for a, b in ((near, near + step), (near + step, near)):
                        for k in range(SIGNS):
                            at = row[a] * SIZE + places[row[b], k]
                            total += np.bincount(at, signs[row[b], k], WORDS * SIZE)
        parts = [p.astype("<f4").tobytes() for p in np.split(total, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(p.as_py(), "<f4") for p in table["sums"]], axis=0, dtype=np.float64)
        return pa.table({"slice": table["slice"][:1], "sums": pa.array([total.astype("<f4").tobytes()], pa.binary())})

    schema = "slice int, sums binary"
    partial = docs.select("text").mapInArrow(gather, schema).withColumn("part", F.spark_partition_id() % 64)
    partial = partial.groupBy("slice", "part").applyInArrow(lambda t: add(t.select(["slice", "sums"])), schema)
    total = np.zeros((SLICES, WORDS * SIZE // SLICES))
    for row in partial.groupBy("slice").applyInArrow(add, schema).collect():
        total[row["slice"]] = np.frombuffer(row["sums"], "<f4")
    total = total.reshape(WORDS, SIZE)
    total = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    return (total - total.mean(axis=0)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean and the spread of its words' vectors, and its length."""
    out = []
    for row, first in blocks(column):
        count = np.diff(first)
        own = vectors[row]
        sums = np.zeros((len(count), 2 * SIZE + 1))
        filled = np.flatnonzero(count)
        if len(filled):
            n = count[filled, None]
            mean = np.add.reduceat(own, first[filled], axis=0) / n
            square = np.add.reduceat(own * own, first[filled], axis=0) / n
            sums[filled] = np.hstack((mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.log1p(n)))
        out.append(sums)
    return np.concatenate(out) if out else np.zeros((0, 2 * SIZE + 1))


@dataclass
class Network:
    """Two layers of weights; logits are divided by the temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.centre) / self.scale @ a + b) @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit by Adam on four fifths of the rows and calibrate on the last fifth.

    Without labels of both kinds every text gets the share of label 1, or one
    half if there are no labels at all.
    """
    width = 2 * SIZE + 1
    if len(set(y.tolist())) < 2:
        share = np.clip((y.sum() + 0.5) / (len(y) + 1), 0.01, 0.99)
        zero = [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])]
        return Network(np.zeros(width), np.ones(width), zero)
    rng = np.random.default_rng(23)
    order = rng.permutation(len(y))
    fit, check = order[len(y) // 5 :], order[: len(y) // 5]
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3, [
        rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
    ])
    first, second, step = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(fit), -(-len(fit) // 256)):
            z = (x[rows] - net.centre) / net.scale
            a, b, c, d = net.weights
            hidden = np.tanh(z @ a + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d[0], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, c) * (1 - hidden**2)
            slopes = [z.T @ back + 1e-3 * a, back.sum(axis=0), hidden.T @ error + 1e-3 * c, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = 0.003 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                net.weights[i] = net.weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    if len(check):
        logits, sign = net.logits(x[check]), 2 * y[check] - 1
        loss = {t: np.logaddexp(0, -sign * logits / t).mean() for t in np.geomspace(0.5, 8, 60)}
        net.temperature = float(min(loss, key=loss.get))
    return net


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """A column of docs: how likely its text has label 1, from 0 to 1.

    docs has doc_id and text, labels doc_id and quality (0 or 1).  All documents
    shape the word vectors; the network sees at most LABELLED_ROWS labelled ones,
    picked by the hash of their doc_id.  Null counts as empty, and empty texts
    are scored too.
    """
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column(1), vectors).astype("<f8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in x], pa.binary())], ["quality", "x"])

    chosen = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED_ROWS)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = known.mapInArrow(pool, "quality int, x binary").collect()
    x = np.array([np.frombuffer(r["x"], "<f8") for r in rows]).reshape(-1, 2 * SIZE + 1)
    y = np.array([r["quality"] for r in rows], np.float64)
    order = np.lexsort((*x.T, y))
    model = docs.sparkSession.sparkContext.broadcast((vectors, fit_network(x[order], y[order])))

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        table, net = model.value
        return pd.Series(net.score(pooled(pa.array(text, pa.large_string()), table)))

    return score(F.col("text"))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, least: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from least up) of every document.

    held_out is a condition on doc_id; labels of those rows are not learned.
    """
    score = quality_score(docs, labels.where(~held_out))
    return docs.select(
        F.col("doc_id").cast("long"), held_out.alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= least).cast("int"))
