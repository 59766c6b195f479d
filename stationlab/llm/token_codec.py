"""Encode and decode every text of a table with a byte-level BPE vocabulary."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.byte_bpe import ByteBpe, string_buffers

VOCABULARY = "byte_bpe_50k.json"


def shared_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary for all tasks; a few MB, whatever the texts.

    path defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    return spark.sparkContext.broadcast(
        ByteBpe.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    )


def token_digests(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Token count and SHA-256 of the ids and of the text decoded from them.

    A null text counts as empty: no tokens, and the digests of no bytes.
    Repeated rows give repeated results; columns other than doc_id and text
    are not read.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.value
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for _, ids, ends in bpe.encode_all(*string_buffers(batch.column(1))):
                for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False):
                    own = ids[a:b]
                    counts.append(b - a)
                    of_ids.append(hashlib.sha256(own.astype("<u4")).hexdigest())
                    of_text.append(hashlib.sha256(bpe.decode_bytes(own)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
