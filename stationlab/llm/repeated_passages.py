"""Remove passages that documents repeat from documents with a smaller doc_id.

A window is a run of so many words.  Few windows repeat, so a count-min sketch
comes first.  It has as many counters as the texts have bytes, which is too many
for one machine, so it lies in slices over the tasks.  Documents are dealt into
buckets of some megabytes.  Every bucket tells each slice which counters its
windows reach, and each slice tells the buckets which of those reached two.  The
sketch can only overestimate, so no repeated window is lost.

A second pass groups the windows that may repeat, and no others, exactly, by 128
bits of hash.  Buckets settle by themselves what repeats inside them, and ask
about each different window once.  A window that fills a third of all documents
thus counts once per bucket.

The texts are shuffled once; all passes read them from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.byte_bpe import string_buffers
from stationlab.llm.word_hashes import BY_BLANKS, PRIMES, mix, word_hashes, words

#: Counters that a window has in the sketch.
DEPTH = 2
BUCKET_BYTES = 2 << 20
#: A slice holds 2^20 counters, more once there are over 4096 slices, and never over 2^26.
SLICE_BITS = (20, 26)
SLICES_BITS = 12


def packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which shuffles compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each of the sorted keys with its rows."""
    starts = changes(keys)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=False):
        yield int(keys[start]), slice(start, end)


class Groups:
    """Equal windows side by side, in an order of groups that their hashes alone decide."""

    def __init__(self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray):
        self.order = np.argsort(high)
        if len(changes(high[self.order])) != len(changes(high[self.order], low[self.order])):
            self.order = np.lexsort((low, high))
        self.high, self.low = high[self.order], low[self.order]
        starts = changes(self.high, self.low)
        self.high, self.low, self.sizes = self.high[starts], self.low[starts], np.diff(starts, append=len(high))
        doc_ids = doc_ids[self.order]
        self.first_doc = np.minimum.reduceat(doc_ids, starts) if len(starts) else doc_ids
        #: Per window in order: a smaller doc_id has it too.
        self.later = doc_ids > np.repeat(self.first_doc, self.sizes)


class Words:
    """The words of some documents, numbered through, and the windows that they form."""

    def __init__(self, docs: pa.Table, count: int):
        texts, ids = docs["text"].combine_chunks(), docs["doc_id"].combine_chunks()
        data, offsets = string_buffers(texts)
        self.data = data[offsets[0] : offsets[-1]]
        self.starts, self.lengths, self.first = words(self.data, offsets - offsets[0], BY_BLANKS)
        doc = np.repeat(np.arange(len(docs)), np.diff(self.first))
        total = max(0, len(doc) - count + 1)
        named = ids.is_valid().to_numpy(zero_copy_only=False)
        self.at = np.flatnonzero((doc[:total] == doc[len(doc) - total :]) & named[doc[:total]])
        self.doc_ids = ids.fill_null(0).to_numpy()[doc[self.at]]
        self.count = count

    def hashes(self, seed: int) -> np.ndarray:
        word = word_hashes(self.data, self.starts, self.lengths, seed)
        total = max(0, len(word) - self.count + 1)
        window = np.zeros(total, np.uint64)
        for k in range(self.count):
            window = window * PRIMES[3] + word[k : k + total]
        return mix(window[self.at])

    def groups(self) -> Groups:
        return Groups(self.hashes(0), self.hashes(1), self.doc_ids)

    def without(self, at: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Words removed per document with the windows that start at these words, and digests of the rest."""
        covered = np.zeros(len(self.starts) + 1, np.int32)
        covered[at] += 1
        covered[at + self.count] -= 1
        kept = np.cumsum(covered[:-1]) == 0
        number = np.concatenate(([0], np.cumsum(kept)))[self.first]
        starts, ends = self.starts[kept], (self.starts + self.lengths)[kept]
        # All but a document's last kept word take the blank after them along.
        more = np.ones(len(starts), bool)
        more[number[1:][np.diff(number) > 0] - 1] = False
        data = self.data.copy()
        data[ends[more]] = 0x20
        edge = np.zeros(len(data) + 1, np.int8)
        edge[starts] += 1
        edge[ends + more] -= 1
        data = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
        size = np.concatenate(([0], np.cumsum(ends + more - starts)))[number]
        digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(size.tolist(), size[1:].tolist(), strict=False)]
        return np.diff(self.first) - np.diff(number), digests


class Sketch:
    """Which counters of which slices a window reaches."""

    def __init__(self, text_bytes: int):
        self.width_bits = max(SLICE_BITS[0] + 1, text_bytes.bit_length())
        self.slice_bits = min(max(SLICE_BITS[0], self.width_bits - SLICES_BITS), SLICE_BITS[1])
        self.slices_bits = self.width_bits - self.slice_bits

    def reached(self, high: np.ndarray, row: int) -> tuple[np.ndarray, np.ndarray]:
        """The counters that windows reach, sorted, and which of them each window has."""
        return np.unique(mix(high ^ PRIMES[row]) >> np.uint64(64 - self.width_bits), return_inverse=True)

    def slices(self, counters: np.ndarray, row: int) -> Iterator[tuple[int, slice]]:
        for number, own in runs(counters >> np.uint64(self.slice_bits)):
            yield row << self.slices_bits | number, own


def columns(rows: list[tuple], **kinds: pa.DataType) -> pa.Table:
    values = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.table({name: pa.array(v, kind) for (name, kind), v in zip(kinds.items(), values, strict=True)})


def sketch_answers(docs: DataFrame, sketch: Sketch, count: int) -> DataFrame:
    """(of_bucket, slice, twice): a bit for each counter that the bucket reached, set if others did too."""

    def reach(table: pa.Table) -> pa.Table:
        high, rows = Words(table, count).hashes(0), []
        for row in range(DEPTH):
            counters, _ = sketch.reached(high, row)
            for number, own in sketch.slices(counters, row):
                inside = (counters[own] & np.uint64((1 << sketch.slice_bits) - 1)).astype(np.uint32)
                rows.append((table["bucket"][0].as_py(), number, packed(np.diff(inside, prepend=np.uint32(0)))))
        return columns(rows, of_bucket=pa.int64(), slice=pa.int32(), counters=pa.binary())

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << sketch.slice_bits, np.uint8)
        for own in table["counters"]:
            own = np.cumsum(unpacked(own.as_py(), "<u4"))
            total[own] = np.minimum(total[own] + 1, 2)
        twice = [np.packbits(total[np.cumsum(unpacked(own.as_py(), "<u4"))] > 1).tobytes() for own in table["counters"]]
        return pa.table({"of_bucket": table["of_bucket"], "slice": table["slice"], "twice": pa.array(twice, pa.binary())})

    reached = docs.groupBy("bucket").applyInArrow(reach, "of_bucket long, slice int, counters binary")
    return reached.groupBy("slice").applyInArrow(add, "of_bucket long, slice int, twice binary")


def repeated_groups(docs: DataFrame, sketch: Sketch, count: int) -> DataFrame:
    """(of_bucket, found): groups of equal windows in a bucket that a smaller doc_id of another bucket has."""

    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if len(table):
            groups = Words(table, count).groups()
            twice = dict(zip(answers["slice"].to_pylist(), answers["twice"].to_pylist(), strict=True))
            live = np.ones(len(groups.high), bool)
            for row in range(DEPTH):
                counters, own_counter = sketch.reached(groups.high, row)
                reached = np.zeros(len(counters), bool)
                for number, own in sketch.slices(counters, row):
                    reached[own] = np.unpackbits(np.frombuffer(twice[number], np.uint8), count=own.stop - own.start)
                live &= reached[own_counter]
            group = np.flatnonzero(live)
            high, low, first = groups.high[group], groups.low[group], groups.first_doc[group]
            for part, own in runs(high >> np.uint64(64 - sketch.slices_bits)):
                packs = (packed(x[own]) for x in (high, low, first, group.astype(np.int32)))
                rows.append((table["bucket"][0].as_py(), part, *packs))
        binary = dict.fromkeys(("high", "low", "first", "groups"), pa.binary())
        return columns(rows, of_bucket=pa.int64(), part=pa.int32(), **binary)

    def settle(table: pa.Table) -> pa.Table:
        high, low, first, group = (
            [unpacked(v.as_py(), kind) for v in table[name]]
            for name, kind in (("high", "<u8"), ("low", "<u8"), ("first", "<i8"), ("groups", "<i4"))
        )
        asked = Groups(*(np.concatenate(x) for x in (high, low, first)))
        later = np.zeros(len(asked.order), bool)
        later[asked.order] = asked.later
        ends = np.cumsum([len(g) for g in group])[:-1]
        found = [packed(g[own]) for g, own in zip(group, np.split(later, ends), strict=True)]
        return pa.table({"of_bucket": table["of_bucket"], "found": pa.array(found, pa.binary())})

    answers = sketch_answers(docs, sketch, count)
    asked = docs.groupBy("bucket").cogroup(answers.groupBy("of_bucket")).applyInArrow(
        ask, "of_bucket long, part int, high binary, low binary, first binary, groups binary"
    )
    return asked.groupBy("part").applyInArrow(settle, "of_bucket long, found binary")


def without_repeated_passages(docs: DataFrame, count: int = 13) -> DataFrame:
    """What is left of every document of docs (doc_id, text).

    Words are parted by white space.  A word goes if it lies in a run of count
    words that also starts in a document with a smaller doc_id.  Returns doc_id,
    n_words, n_removed and the SHA-256 of the kept words joined by spaces.  A
    null text has no words.  Rows without a doc_id keep all their words and take
    none from others; rows that share a doc_id take none from each other.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(text_bytes // BUCKET_BYTES + 1))
    docs = docs.select(F.col("doc_id").cast("long"), "text", bucket.alias("bucket"))

    def keep(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return columns([], doc_id=pa.int64(), n_words=pa.int64(), n_removed=pa.int64(), kept_sha256=pa.string())
        own = Words(table, count)
        groups = own.groups()
        gone = np.zeros(len(groups.sizes), bool)
        for found in answers["found"]:
            gone[unpacked(found.as_py(), "<i4")] = True
        removed, digests = own.without(own.at[groups.order[groups.later | np.repeat(gone, groups.sizes)]])
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(own.first), "n_removed": removed, "kept_sha256": digests})

    found = repeated_groups(docs, Sketch(text_bytes), count)
    return docs.groupBy("bucket").cogroup(found.groupBy("of_bucket")).applyInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
