"""Pack documents into as few fixed-length sequences as possible.

Only the lengths matter to a packing, and there are at most `capacity` of them.
So the whole corpus shrinks to a count per length, and the plan is made on those
counts: patterns of lengths, each used many times.  Its cost does not grow with
the number of documents.

The plan first applies Martello and Toth's dominance rule: going down from the
longest piece, a small set that holds it and dominates every other such set is
part of some optimal packing, so it is fixed and taken off the counts.  What no
rule covers is packed best-fit, longest first.

Pieces then find their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.byte_bpe import ByteBpe, string_buffers
from stationlab.session import checkpoint_root

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = PIECES + ", sequence_id long, offset long"

#: Pieces of one length are ranked in at least so many parts, and in more once the
#: commonest length has more than so many pieces a part.
RANK_PARTS = 64
RANK_ROWS = 1_000_000

Pattern = tuple[tuple[int, ...], int]


def ended_documents(
    bpe: ByteBpe, column: pa.Array, end_id: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ids) of every text of a column, each with end_id after its last id."""
    for first, ids, ends in bpe.encode_all(*string_buffers(column)):
        ids = np.insert(ids, ends[1:], end_id).astype("<u4")
        ends = ends + np.arange(len(ends))
        for i, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist(), strict=False)):
            yield first + i, ids[a:b]


def piece_bounds(length: int, capacity: int) -> list[int]:
    """Bounds of a document's pieces; all but the first hold capacity ids."""
    first = length % capacity or capacity
    return [0, *range(first, length + 1, capacity)]


def pieces(docs: DataFrame, vocabulary: Broadcast, capacity: int) -> DataFrame:
    """The pieces of every document, with length and CRC-32 of their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, rows = batch.column(0).to_pylist(), []
            for i, ids in ended_documents(vocabulary.value, batch.column(1)):
                bounds = piece_bounds(len(ids), capacity)
                rows += [
                    (doc_ids[i], k, a, b - a, zlib.crc32(ids[a:b]))
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))
                ]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


# -- planning on counts ---------------------------------------------------------


def best_pair(left: np.ndarray, room: int) -> int:
    """Largest sum of two remaining pieces that is at most room; 0 if none."""
    sizes = np.flatnonzero(left[: room + 1])
    if not len(sizes):
        return 0
    at = np.searchsorted(sizes, room - sizes, "right") - 1
    fits = at >= 0
    same = fits & (sizes[np.maximum(at, 0)] == sizes) & (left[sizes] < 2)
    at = np.where(same, at - 1, at)
    fits = at >= 0
    return int((sizes[fits] + sizes[at[fits]]).max(initial=0))


def dominating_sets(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Fix sets that dominate every other set with the same longest piece.

    left holds the pieces of each length, and loses those that are fixed.  With
    `room` left beside the longest piece and `mate` the longest piece that fits
    there, these sets dominate:
      the piece alone, if nothing fits;
      the piece and its mate, if the mate fills the room, if no two pieces fit
      together, or if no three fit and no two are longer together than the mate.
    """
    fixed = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            room = capacity - longest
            sizes = np.flatnonzero(left[: room + 1])
            left[longest] += 1
            if not len(sizes):
                times, chosen = int(left[longest]), (longest,)
            else:
                mate = int(sizes[-1])
                smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
                two, three = smallest[:2].sum(), smallest.sum()
                alone = len(smallest) < 2 or two > room
                at_most_two = len(smallest) < 3 or three > room
                if not (mate == room or alone or at_most_two and best_pair(left, room) <= mate):
                    break
                chosen = (longest, mate)
                times = int(left[longest] // 2 if mate == longest else min(left[longest], left[mate]))
                times = max(times, 1)
            for size in chosen:
                left[size] -= times
            fixed.append((chosen, times))
    return fixed


def best_fit(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over counts: equal bins are filled together."""
    open_bins: dict[int, list[Pattern]] = defaultdict(list)
    for size in range(capacity, 0, -1):
        count = int(left[size])
        while count:
            room = min((r for r, bins in open_bins.items() if r >= size and bins), default=0)
            held, times = open_bins[room].pop() if room else ((), count)
            each = min((room or capacity) // size, count)
            filled = min(times, count // each)
            if room and times > filled:
                open_bins[room].append((held, times - filled))
            open_bins[(room or capacity) - each * size].append((held + (size,) * each, filled))
            count -= filled * each
    return [p for bins in open_bins.values() for p in bins]


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns of lengths and how often each is used; they hold every piece."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    fixed = dominating_sets(left, capacity)
    return fixed + best_fit(left, capacity)


def places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted.

    The piece of a length with rank r lies in the last row of that length whose
    first rank f is at most r, in sequence `first sequence + r - f`.
    """
    rows, used, sequence = [], defaultdict(int), 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


# -- operator -------------------------------------------------------------------


def ranked(parts: DataFrame, commonest: int) -> DataFrame:
    """Number the pieces of each length from 0, without one task per length.

    commonest is the number of pieces that share the commonest length.
    """
    count = max(RANK_PARTS, commonest // RANK_ROWS + 1)
    parts = parts.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(count)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
        .select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    return (
        parts.withColumn("_row", F.row_number().over(order) - 1)
        .join(offsets, ["length", "_part"])
        .withColumn("rank", F.col("_row") + F.col("_before"))
    )


def pack_documents(docs: DataFrame, vocabulary: Broadcast, capacity: int = 2048) -> DataFrame:
    """Place every document of docs (doc_id, text) in sequences of capacity ids.

    A document is its ids and one closing id 0; a null text counts as empty and
    so holds that id alone.  Only documents longer than capacity are cut.  One
    row per piece tells its sequence and its place there; sequences have no gaps.
    Repeated rows are packed as often as they occur.  An empty table gives none.
    """
    checkpoint_root(docs.sparkSession)
    parts = pieces(docs, vocabulary, capacity).checkpoint()
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = places(plan(counts, capacity))
    keys = table[:, 0] << 48 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            row = table[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            columns = [batch.column(i) for i in range(5)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    own = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked(parts, max(counts.values(), default=0)).select(*own, F.col("rank").cast("long")).mapInArrow(place, PLACES)
