"""Write a corpus as matrices of token ids, ready for a training loop.

Each task packs the documents it has read, so no id is shuffled.  Pieces are
placed best-fit, longest first: a segment tree over the free room of the open
sequences finds the fullest one that still takes a piece.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.best_fit import ended_documents, piece_bounds

SCHEMA = (
    "sequence_id long, input_ids binary, segment_ends array<int>, position_resets array<int>, "
    "doc_ids array<long>, starts array<long>"
)

#: Ids that a task gathers before it packs them and lets them go.
IDS_IN_MEMORY = 1 << 24


class RoomTree:
    """Segment tree over free room 0..capacity: how many sequences have it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def smallest_from(self, need: int) -> int:
        """The least room of at least need that some sequence has; -1 if none."""
        node = need + self.leaves
        if self.count[node]:
            return need
        while node > 1 and (node & 1 or not self.count[node + 1]):
            node >>= 1
        if node <= 1:
            return -1
        node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces of each sequence, in order, as positions in lengths."""
    tree, with_room, packed = RoomTree(capacity), defaultdict(list), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = tree.smallest_from(length)
        if room < 0:
            room = capacity
            target = len(packed)
            packed.append([])
        else:
            target = with_room[room].pop()
            tree.add(room, -1)
        packed[target].append(piece)
        if room > length:
            with_room[room - length].append(target)
            tree.add(room - length, 1)
    return packed


def id_matrices(docs: DataFrame, vocabulary: Broadcast, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per sequence of capacity ids, padded with end_id.

    input_ids holds the ids as little-endian unsigned 16-bit integers, or 32-bit
    ones for vocabularies over 65,536 entries.  segment_ends starts with 0 and
    rises by each segment's length; position_resets are the places at which
    position ids start from 0 again.  doc_ids and starts tell which document
    each segment is from, and how many of its ids came before, so that whole
    documents can be put together again.  A null text counts as empty: end_id
    alone.  Repeated rows are written as often as they occur.
    """
    kind = "<u2" if len(vocabulary.value.piece_len) <= 1 << 16 else "<u4"

    def rows(held: list[tuple[int, int, np.ndarray]], first: int) -> pa.RecordBatch:
        packed = best_fit_decreasing(np.array([len(ids) for *_, ids in held]), capacity)
        matrix = np.full((len(packed), capacity), end_id, kind)
        ends, owners, starts = [], [], []
        for line, members in zip(matrix, packed, strict=True):
            at = [0]
            for i in members:
                line[at[-1] : at[-1] + len(held[i][2])] = held[i][2]
                at.append(at[-1] + len(held[i][2]))
            ends.append(at)
            owners.append([held[i][0] for i in members])
            starts.append([held[i][1] for i in members])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(range(first, first + len(packed)), pa.int64()),
                pa.array([line.tobytes() for line in matrix], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([at[:-1] for at in ends], pa.list_(pa.int32())),
                pa.array(owners, pa.list_(pa.int64())),
                pa.array(starts, pa.list_(pa.int64())),
            ],
            ["sequence_id", "input_ids", "segment_ends", "position_resets", "doc_ids", "starts"],
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for i, ids in ended_documents(vocabulary.value, batch.column(1), end_id):
                bounds = piece_bounds(len(ids), capacity)
                ids = ids.astype(kind)
                held += [(doc_ids[i], a, ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                size += len(ids)
                if size >= IDS_IN_MEMORY:
                    yield (done := rows(held, first))
                    held, size, first = [], 0, first + len(done)
        if held:
            yield rows(held, first)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, SCHEMA)
