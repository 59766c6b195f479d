"""Find and collapse passages that repeat a few words over and over.

A run is a stretch of words that copies itself every `period` words, at least
four times, and extends as far as it can.  Runs are found scale by scale.  At
scale s, a hash of the next s words decides which positions are looked at: those
where it is the least of s neighbours.  The choice depends on the 2 s words that
follow alone, so a run with a period from s to 2 s has its chosen positions one
period apart, and two neighbours with equal contexts propose the period.  Where
a period of s / 4 or less rules, hashes tie everywhere; such stretches are known
from the smaller scales and left out.  Each proposal is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.byte_bpe import string_buffers
from stationlab.llm.word_hashes import BY_BLANKS, PRIMES, mix, text_blocks, words

#: A run repeats its period so often, and has so many words, at least.
LEAST_COPIES, LEAST_WORDS = 4, 6
#: Texts are worked on in blocks of about so many bytes.
BLOCK_BYTES = 4 << 20
UNCHOSEN = np.uint64(2**64 - 1)

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each value and those after it, count (a power of two) in all."""
    width = 1
    while width < count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return values


def stretch(codes: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the words around `at` that equal those one period on.

    codes begin and end with codes that occur once, so every stretch ends.
    """
    end, step = at, 16
    while True:
        differs = codes[end : end + step][: len(codes) - end - period] != codes[end + period : end + period + step]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = end + step, 2 * step
    start, step = at, 16
    while True:
        low = max(0, start - step)
        differs = codes[low:start] != codes[low + period : start + period]
        if differs.any():
            return start - int(differs[::-1].argmax()), end + period
        start, step = low, 2 * step


def find_runs(codes: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in word codes, by start, then period.

    Words that part texts must have codes of their own, at both ends too; no
    text has more than `longest` words.
    """
    runs, scale = [], 1
    grams = mix(codes.astype(np.uint64) * PRIMES[0] + PRIMES[1])
    while LEAST_COPIES * scale <= longest:
        contexts = mix((grams[:-scale] ^ PRIMES[2]) * PRIMES[0] + grams[scale:])
        ids = grams.copy()
        for start, length, period in runs:
            if LEAST_COPIES * period <= scale <= length:
                ids[start : start + length - scale + 1] = UNCHOSEN
        least = least_of_next(ids, scale)
        size = min(len(least), len(contexts))
        chosen = np.flatnonzero((ids[:size] == least[:size]) & (ids[:size] != UNCHOSEN))
        own = contexts[chosen]
        order = np.argsort(own, kind="stable")
        apart = np.diff(chosen[order])
        close = np.flatnonzero((np.diff(own[order]) == 0) & (apart >= scale) & (apart < 2 * scale))
        first, periods = chosen[order[close]], apart[close]
        order = np.lexsort((first, periods))
        last, reach = 0, 0
        for at, period in zip(first[order].tolist(), periods[order].tolist(), strict=True):
            if period == last and at + period < reach:
                continue
            start, end = stretch(codes, at, period)
            last, reach = period, end
            if end - start >= LEAST_COPIES * period:
                runs.append((start, end - start, period))
        grams, scale = contexts, 2 * scale
    return sorted({run for run in runs if run[1] >= LEAST_WORDS}, key=lambda run: (run[0], run[2]))


def collapse(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """n_words, runs and collapsed text of the texts in UTF-8 data."""
    offsets = offsets - offsets[0]
    _, lengths, firsts = words(data, offsets, BY_BLANKS)
    ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    spelled = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(data[BY_BLANKS[data] > 0]))
    counts = np.diff(firsts)

    # Text t's words stand after t + 1 codes that part texts.
    codes = np.arange(-1, -len(lengths) - len(counts) - 2, -1)
    place = np.arange(len(lengths)) + np.repeat(np.arange(len(counts)), counts) + 1
    codes[place] = spelled.dictionary_encode().indices.to_numpy()
    found = np.array(find_runs(codes, int(counts.max(initial=0))), np.int64).reshape(-1, 3)

    kept = np.ones(len(codes), bool)
    for start, length, period in found.tolist():
        kept[start + period : start + length] = False
    kept = kept[place]
    before = np.concatenate(([0], np.cumsum(kept)))[firsts].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(before), spelled.filter(pa.array(kept))), " ")

    begins = firsts + np.arange(len(firsts)) + 1
    bounds = np.searchsorted(found[:, 0], begins).astype(np.int32)
    found[:, 0] -= np.repeat(begins[:-1], np.diff(bounds))
    runs = pa.StructArray.from_arrays([pa.array(column) for column in found.T], ["start", "length", "period"])
    return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), runs), collapsed]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length, period) and the text without repetition.

    Words part at ASCII white space and are numbered from 0.  Of each run, the
    first period stays in `collapsed`, whose words are joined by one space; a
    word inside any run after that run's first period goes.  A null text counts
    as empty: no words, no runs, an empty text.  Repeated rows give repeated
    results; columns other than doc_id and text are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column(1))
            for a, b in text_blocks(offsets, BLOCK_BYTES):
                columns = collapse(data[offsets[a] : offsets[b]], offsets[a : b + 1])
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *columns], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document of periodic_runs: its longest run, and digests of all.

    Of runs that are equally long, the first one counts, then the shortest period.
    """
    order = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    top = found.withColumn("top", F.array_max(order))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
