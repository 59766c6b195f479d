"""Find documents whose texts are equal but for white space.

A cuckoo filter indexes the digests of live texts.  It can delete as well as
insert, so when a better copy of a text turns up the former one leaves the
index.  A hit in the filter is checked against the full digest kept in the same
bucket, and a filter that overflows is rebuilt at twice the size from those.

Copies are merged in two steps.  First every task merges the rows that it reads,
so a text with very many copies sends one row per task.  Then the digests are
dealt out to buckets, and an index of each bucket merges what arrives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.session import checkpoint_root

WHITE_SPACE = b" \t\n\v\f\r"
SLOTS = 4
MOVES = 200
#: Texts that a task indexes before it sends them on.
TEXTS_IN_MEMORY = 200_000

#: What is known of a text: code points and doc_id of its best copy, and copies.
Copy = tuple[int, int | None, int]


class CuckooIndex:
    """Live 32-byte digests with what is known of their texts."""

    def __init__(self, buckets: int = 1024):
        self.buckets = buckets
        self.tags: list[list[int]] = [[] for _ in range(buckets)]
        self.entries: list[list[tuple[bytes, Copy]]] = [[] for _ in range(buckets)]
        self.size = 0

    def _home(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2], "little"), int.from_bytes(digest[2:10], "little") & (self.buckets - 1)

    def _other(self, tag: int, bucket: int) -> int:
        return bucket ^ (((tag + 1) * 0x5BD1E995) & (self.buckets - 1))

    def find(self, digest: bytes) -> tuple[int, int] | None:
        """Bucket and slot of a live digest; its tag alone is no proof."""
        tag, bucket = self._home(digest)
        for at in (bucket, self._other(tag, bucket)):
            if tag in self.tags[at]:
                for slot, (own, _) in enumerate(self.entries[at]):
                    if own == digest:
                        return at, slot
        return None

    def get(self, digest: bytes) -> Copy | None:
        place = self.find(digest)
        return self.entries[place[0]][place[1]][1] if place else None

    def remove(self, digest: bytes) -> bool:
        place = self.find(digest)
        if place:
            self.tags[place[0]].pop(place[1])
            self.entries[place[0]].pop(place[1])
            self.size -= 1
        return bool(place)

    def insert(self, digest: bytes, copy: Copy) -> None:
        """Add a digest that is not live; others may move to their second bucket."""
        tag, bucket = self._home(digest)
        entry = (digest, copy)
        if len(self.tags[bucket]) >= SLOTS:
            bucket = self._other(tag, bucket)
        for move in range(MOVES):
            if len(self.tags[bucket]) < SLOTS:
                self.tags[bucket].append(tag)
                self.entries[bucket].append(entry)
                self.size += 1
                return
            slot = move % SLOTS
            self.tags[bucket][slot], tag = tag, self.tags[bucket][slot]
            self.entries[bucket][slot], entry = entry, self.entries[bucket][slot]
            bucket = self._other(tag, bucket)
        held = [*self.items(), entry]
        self.__init__(2 * self.buckets)
        for digest, copy in held:
            self.insert(digest, copy)

    def items(self) -> Iterator[tuple[bytes, Copy]]:
        return (entry for bucket in self.entries for entry in bucket)

    def merge(self, digest: bytes, copy: Copy) -> None:
        """Count a copy; the longer original, then the smaller doc_id, stays live."""
        live = self.get(digest)
        if live:
            self.remove(digest)
            best = min(live, copy, key=lambda c: (-c[0], c[1] is None, c[1]))
            copy = (best[0], best[1], live[2] + copy[2])
        self.insert(digest, copy)


def text_digests(docs: DataFrame) -> DataFrame:
    """SHA-256 of every text without its white space, and its length with it."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            found = [
                hashlib.sha256((t.as_py() or b"").translate(None, WHITE_SPACE)).digest() for t in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["doc_id", "n_chars", "digest"]
            )

    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), length.alias("n_chars"), "text").mapInArrow(
        digests, "doc_id long, n_chars long, digest binary"
    )


def merged(rows: DataFrame, by_bucket: bool) -> DataFrame:
    """Merge the copies among the rows of each task, or of each bucket in it."""

    def send(index: CuckooIndex) -> pa.RecordBatch:
        found = list(index.items())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([d for d, _ in found], pa.binary()),
                *(pa.array([c[i] for _, c in found], pa.int64()) for i in range(3)),
            ],
            ["digest", "n_chars", "doc_id", "copies"],
        )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, held = CuckooIndex(), None
        for batch in batches:
            for digest, *copy, bucket in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if index.size >= TEXTS_IN_MEMORY and not (by_bucket and bucket == held):
                    yield send(index)
                    index = CuckooIndex()
                held = bucket
                index.merge(digest, tuple(copy))
        yield send(index)

    return rows.select("digest", "n_chars", "doc_id", "copies", "bucket").mapInArrow(
        merge, "digest binary, n_chars long, doc_id long, copies long"
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of docs (doc_id, text), which of its equals stays.

    Texts are equal if they are the same without their white space; null counts
    as empty.  The row with the most characters in its original text stays, then
    the one with the smallest doc_id; repeated rows of that doc_id all stay.
    """
    checkpoint_root(docs.sparkSession)
    rows = text_digests(docs).checkpoint()
    bucket = F.conv(F.substring(F.hex("digest"), 61, 4), 16, 10).cast("int")
    local = merged(rows.withColumns({"copies": F.lit(1).cast("long"), "bucket": F.lit(0)}), by_bucket=False)
    dealt = local.withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket")
    groups = merged(dealt, by_bucket=True).select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size")
    )
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
