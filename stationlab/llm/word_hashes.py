"""Find and hash the words of many UTF-8 texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PRIMES = tuple(np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: Byte classes: a word is a run of bytes of one class; 0 parts words.
BLANK_BYTES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
BY_BLANKS = np.ones(256, np.uint8)
BY_BLANKS[BLANK_BYTES] = 0
BY_KIND = np.full(256, 3, np.uint8)
BY_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
BY_KIND[0x30:0x3A] = 2
BY_KIND[BLANK_BYTES] = 0


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * PRIMES[1]
    return h ^ (h >> np.uint64(29))


def text_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges (first, end) of texts with about size bytes together."""
    i, last = 0, len(offsets) - 1
    while i < last:
        j = min(last, max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1))
        yield i, j
        i = j


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every word, and per text the number of its first word.

    offsets count from the start of data; the last result has an end entry too.
    """
    kind = classes[data]
    new = np.concatenate(([True], kind[1:] != kind[:-1])) if len(kind) else np.zeros(0, bool)
    new[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(data)))
    real = kind[starts] > 0
    starts, lengths = starts[real], lengths[real]
    return starts, lengths, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    padded = np.frombuffer(data.tobytes() + bytes(8), np.uint8)
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    h = mix((lengths.astype(np.uint64) + np.uint64(seed)) * PRIMES[0])
    live, at = np.arange(len(starts)), 0
    while len(live):
        part = eights[starts[live] + at] & MASKS[np.minimum(lengths[live] - at, 8)]
        h[live] = mix((h[live] ^ part) * PRIMES[0] + PRIMES[2])
        at += 8
        live = live[lengths[live] > at]
    return h
