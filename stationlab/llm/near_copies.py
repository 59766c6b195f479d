"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints within `distance` bits are found by the generalised pigeonhole
principle.  The 64 bits are split into parts, each with a threshold of its own;
if the thresholds plus one add up to distance + 1, every such pair agrees within
the threshold of some part.  Correlated bits share a part, so that the others
tell more.  Dynamic programming picks the thresholds with the least estimated
work, from bit statistics of all fingerprints.

Pairs that meet in a part are compared inside the tasks, which pass on at most
one link per fingerprint and bucket instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.components import components
from stationlab.session import checkpoint_root

BITS = 64
SEED = 42
#: Fingerprints of a bucket that one task compares; larger ones are split.
BUCKET_ROWS = 20_000
#: Cost of a shuffled probe, in comparisons of two fingerprints.
PROBE_COST = 300.0
SHINGLES_AT_ONCE = 1 << 15


# -- fingerprints ------------------------------------------------------------------


def fingerprint(text: bytes, words: int) -> int:
    """Majority bits of the XXH64 of every run of so many words."""
    import xxhash

    text = b" ".join(text.lower().split())
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(text)]
    if len(ends) > words:
        ends = ends[words - 1 :]
    else:
        starts, ends = [0], [len(text)]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(ends), SHINGLES_AT_ONCE):
        pairs = zip(starts[i : i + SHINGLES_AT_ONCE], ends[i : i + SHINGLES_AT_ONCE], strict=False)
        hashes = np.array([digest(text[a:b], SEED) for a, b in pairs], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.array([fingerprint(t.as_py() or b"", words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


# -- parts and thresholds -------------------------------------------------------------


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both of two bits, for all pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            own = batch.column(0).to_numpy()
            for i in range(0, len(own), 1 << 14):
                bits = np.unpackbits(own[i : i + (1 << 14)].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                bits = bits.astype(np.float32)
                both += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(both.astype(np.int64).ravel())], ["cell", "n"]
        )

    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in cells.collect():
        both[row["cell"]] = row["n"]
    return prints.count(), both.reshape(BITS, BITS)


def correlated_parts(total: int, both: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into parts of about equal size, each of correlated bits."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = set(range(BITS)), []
    for i in range(count):
        size = -(-len(free) // (count - i))
        own = [min(free)]
        free.remove(own[0])
        while len(own) < size:
            best = max(sorted(free), key=lambda bit: tie[bit, own].sum())
            own.append(best)
            free.remove(best)
        parts.append(sorted(own))
    return parts


def within(share: np.ndarray, most: int) -> float:
    """Chance that two fingerprints differ in at most so many of these bits."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for p in 2 * share * (1 - share):
        chance = chance * (1 - p) + np.concatenate(([0], chance[:-1])) * p
    return float(chance.sum())


def thresholds(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts with the threshold of each, at the least estimated work.

    For every number of parts, least[s] is the least work of the parts so far
    whose thresholds plus one add up to s.
    """
    share, best = np.diag(both) / max(total, 1), None
    for count in range(1, distance + 2):
        least: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in correlated_parts(total, both, count):
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = dict(least)
            for used, (work, chosen) in least.items():
                for limit in range(min(distance + 1 - used, 3)):
                    probes = sum(comb(len(part), i) for i in range(limit + 1))
                    met = total * total / 2 * within(share[part], limit)
                    cost = work + total * probes * PROBE_COST + met
                    if used + limit + 1 not in step or cost < step[used + limit + 1][0]:
                        step[used + limit + 1] = (cost, [*chosen, (part, limit)])
            least = step
        found = least.get(distance + 1)
        if found and (best is None or found[0] < best[0]):
            best = found
    return best[1]


# -- comparisons --------------------------------------------------------------------


def probes(prints: DataFrame, chosen: list[tuple[list[int], int]]) -> DataFrame:
    """Every fingerprint in the buckets in which it may meet others.

    A bucket is a part and a value of its bits.  A fingerprint lives in one
    bucket of each part, and also visits those within the part's threshold.
    """
    rows = []
    for number, (part, limit) in enumerate(chosen):
        mask = int(np.array(sum(1 << b for b in part), np.uint64).view(np.int64))
        flips = [sum(1 << b for b in c) for n in range(limit + 1) for c in combinations(part, n)]
        flips = [int(np.array(f, np.uint64).view(np.int64)) for f in flips]
        value = F.col("fingerprint").bitwiseAND(F.lit(mask))
        visits = F.explode(F.array(*(F.lit(f) for f in flips))) if limit else F.lit(0).cast("long")
        rows.append(
            prints.withColumn("flip", visits).select(
                F.lit(number).alias("part"), value.bitwiseXOR(F.col("flip")).alias("value"),
                "fingerprint", "doc_id",
            )
        )
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def split_large(rows: DataFrame) -> DataFrame:
    """Give large buckets a grid of cells in which every two of their rows meet."""
    large = (
        rows.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_ROWS)
        .select("part", "value", F.ceil(F.col("n") * 2 / BUCKET_ROWS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    return rows.join(large, ["part", "value"], "left").withColumn(
        "cell", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(cells))
    )


def lowest_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining what the links a, b tie together."""
    while len(a):
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label != label[label]).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def linked(group: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by group, the first row of each one's component in it.

    Row i is compared with row i + shift for ever larger shifts; pairs that are
    already tied together are passed over.
    """
    count = len(group)
    size = np.diff(np.append(np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))), count))
    left = np.repeat(np.cumsum(size), size) - np.arange(count)
    label, at, shift = np.arange(count), np.flatnonzero(left > 1), 1
    while len(at):
        near = np.bitwise_count(prints[at] ^ prints[at + shift]) <= distance
        a = at[near]
        a = a[label[a] != label[a + shift]]
        label = lowest_labels(label, a, a + shift)
        shift += 1
        at = at[left[at] > shift]
    return label


def links(rows: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that tie together the doc_ids which meet and are near."""

    def find(table: pa.Table) -> pa.RecordBatch:
        part, value, cell, own, doc_id = (table.column(i).to_numpy() for i in range(5))
        new = (part[1:] != part[:-1]) | (value[1:] != value[:-1]) | (cell[1:] != cell[:-1])
        label = linked(np.concatenate(([0], np.cumsum(new))), own.view(np.uint64), distance)
        tied = np.flatnonzero(doc_id != doc_id[label])
        return pa.RecordBatch.from_arrays([pa.array(doc_id[tied]), pa.array(doc_id[label[tied]])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = [batch.column(i).to_numpy() for i in range(3)]
            last = np.flatnonzero(np.logical_or.reduce([k != k[-1] for k in keys]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if held and (cut or any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(3))):
                yield find(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield find(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield find(pa.Table.from_batches(held))

    keys = ["part", "value", "cell"]
    return (
        rows.select(*keys, "fingerprint", "doc_id").repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(compare, "a long, b long")
    )


def near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and component of every document of docs (doc_id, text).

    Texts are compared in lower case (A to Z) by their runs of so many words;
    those with fewer words count as one run.  Null, empty and blank texts have
    fingerprint zero and are linked like any others.  A component is named by
    its smallest doc_id.  Repeated rows give repeated results.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, words).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").checkpoint()
    chosen = thresholds(*bit_statistics(prints), distance)
    found = components(links(split_large(probes(prints, chosen)), distance))
    named = prints.join(found, prints["doc_id"] == found["id"], "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return rows.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
