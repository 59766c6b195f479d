"""Byte-level BPE: encode and decode many texts at once with NumPy.

The vocabulary is a tokenizer.json of the byte-level BPE kind, split into words
by the usual pattern ('s 't 're 've 'm 'll 'd, then runs of letters, numbers or
other characters with at most one space before them, then white space).

* Words are found on the UTF-8 bytes of a whole batch by comparing the class of
  each character with that of its neighbours.
* A direct-mapped table remembers the ids of words up to 23 bytes.  Its keys are
  the words' bytes themselves, so a hit is exact.
* All words not in the table are merged together: their symbols lie in one flat
  array, and in each round every word merges its lowest-ranked pair, found by
  binary search over the sorted pair keys.

Ids, and the texts decoded from them, equal those of the tokenizers library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Regex, pre_tokenizers

LETTER, NUMBER, OTHER, SPACE, BLANK = 1, 2, 3, 4, 5
#: No version of Unicode has letters or numbers from here on.
LAST_PLANES = 0x40000

#: Code points of the Unicode property White_Space.
WHITE_SPACE = (
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

#: Longest word that the table of known words takes: 23 bytes and the length.
KEY_BYTES = 23
NO_RANK = np.iinfo(np.int32).max

#: A place where a long text can be cut without changing its words.
SAFE_CUT = re.compile(rb"[0-9A-Za-z](?= [0-9A-Za-z])")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def slices(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices starts[i], starts[i] + 1, ... of lengths[i] entries each, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizers library tells letters and numbers.

    Its version of Unicode is not Python's own, so the library is asked.
    """
    points = np.array([*range(0xD800), *range(0xE000, LAST_PLANES)])
    text = "".join(map(chr, points.tolist()))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        found = np.ones(len(points), bool)
        for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(text):
            found[start:end] = False
        classes[points[found]] = kind
    classes[list(WHITE_SPACE)] = BLANK
    classes[0x20] = SPACE
    return classes


class ByteBpe:
    """Encoder and decoder for one vocabulary; small enough to be broadcast."""

    def __init__(self, spec: dict):
        model, symbols = spec["model"], byte_symbols()
        vocab = model["vocab"]
        self.specials = {
            t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])
        }
        size = 1 + max([*vocab.values(), *self.specials.values()])
        pieces = [b""] * size
        for token, token_id in vocab.items():
            pieces[token_id] = bytes(symbols[c] for c in token) if set(token) <= symbols.keys() else token.encode()
        for content, token_id in self.specials.items():
            pieces[token_id] = content
        self.piece_len = np.array([len(p) for p in pieces], np.int64)
        self.piece_start = np.cumsum(self.piece_len) - self.piece_len
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.byte_id = np.zeros(256, np.int32)
        for char, byte in symbols.items():
            self.byte_id[byte] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_rank = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.classes = character_classes()
        self._reset()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def __getstate__(self) -> dict:
        """Without the table of known words, which each process fills for itself."""
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def _reset(self, bits: int = 19) -> None:
        self._bits = bits
        self._keys = np.zeros((3, 1 << bits), np.uint64)
        self._at = np.zeros(1 << bits, np.int64)
        self._count = np.zeros(1 << bits, np.int32)
        self._pool = np.zeros(1 << 20, np.int32)
        self._used = 0

    # -- words ---------------------------------------------------------------

    def _characters(self, data: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
        """First byte of each character (None: every byte) and its class."""
        if not (data & 0x80).any():
            return None, self.classes[:128][data]
        first = np.flatnonzero((data & 0xC0) != 0x80)
        lead = data[first]
        classes = self.classes[:128][lead & 0x7F]
        wide = np.flatnonzero(lead >= 0xC0)
        at, lead = first[wide], lead[wide].astype(np.int64)
        tail = [data[np.minimum(at + i, len(data) - 1)].astype(np.int64) & 0x3F for i in (1, 2, 3)]
        points = np.where(
            lead < 0xE0, (lead & 0x1F) << 6 | tail[0],
            np.where(
                lead < 0xF0, (lead & 0x0F) << 12 | tail[0] << 6 | tail[1],
                (lead & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2],
            ),
        )
        classes[wide] = self.classes[points]
        return first, classes

    def _words(self, data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Byte offsets at which words start; none reaches over a break."""
        first, kind = self._characters(data)
        count = len(kind)
        at = np.unique(breaks[breaks < len(data)])
        at = at if first is None else np.searchsorted(first, at)
        opens = np.zeros(count + 1, bool)
        opens[at] = opens[count] = True
        white = kind >= SPACE
        before = np.concatenate(([False], white[:-1])) & ~opens[:-1]
        after_white = np.concatenate((white[1:], [True])) | opens[1:]
        changed = np.concatenate(([True], kind[1:] != kind[:-1])) | opens[:-1]
        after_space = np.concatenate(([False], kind[:-1] == SPACE)) & ~opens[:-1]
        starts = np.where(white, ~before | ~after_white, changed & ~after_space)
        # Contractions: an apostrophe that opens a word takes s, t, m, d, re, ve or ll.
        byte = data if first is None else data[first]
        quote = np.flatnonzero((byte == 0x27) & starts & ~opens[1:])
        if len(quote):
            one, two = byte[quote + 1], byte[np.minimum(quote + 2, count - 1)]
            short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
            long = ((one == 0x72) | (one == 0x76)) & (two == 0x65) | (one == 0x6C) & (two == 0x6C)
            long &= (quote + 2 < count) & ~opens[np.minimum(quote + 2, count)]
            starts[quote[short | long] + 1] = False
            rest = quote + np.where(short, 2, 3)
            rest = rest[(short | long) & (rest < count)]
            starts[rest[kind[rest] == LETTER]] = True
        offsets = np.flatnonzero(starts)
        return offsets if first is None else first[offsets]

    # -- merges --------------------------------------------------------------

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the merge of symbols at and at + 1; NO_RANK where there is none."""
        next_at = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at].astype(np.int64) << 32 | symbols[next_at]
        pair = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[pair] == keys) & (word[at] == word[next_at]) & (next_at > at)
        return np.where(found, self.pair_rank[pair], NO_RANK)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words to the end; word numbers rise from 0.

        Returns the ids of all words end to end, and how many each word has.
        """
        done_ids, done_words = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        words = int(word[-1]) + 1 if len(word) else 0
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            opens = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(opens, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, opens), lengths)
            over = lowest == NO_RANK
            if over.any():
                done_ids.append(symbols[over])
                done_words.append(word[over])
                live = ~over
                symbols, word, rank, lowest = symbols[live], word[live], rank[live], lowest[live]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            # In a row of equal symbols only every second pair can merge.
            run = np.concatenate(([True], np.diff(hit) != 1))
            begin = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - begin) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            hit -= np.arange(len(hit))
            rank[hit] = self._ranks(symbols, word, hit)
            left = hit[hit > 0] - 1
            rank[left] = self._ranks(symbols, word, left)
        ids, of = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=words)

    def _learn(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode these words into the pool: where each one's ids lie, and how many."""
        symbols = self.byte_id[data[slices(lengths, starts)]]
        ids, count = self._merge(symbols, np.repeat(np.arange(len(starts)), lengths))
        for content, token_id in self.specials.items():
            for i in np.flatnonzero(lengths == len(content)):
                if data[starts[i] : starts[i] + lengths[i]].tobytes() == content:
                    at = int(count[:i].sum())
                    ids = np.concatenate((ids[:at], [token_id], ids[at + count[i] :])).astype(np.int32)
                    count[i] = 1
        while self._used + len(ids) > len(self._pool):
            self._pool = np.concatenate((self._pool, np.zeros_like(self._pool)))
        self._pool[self._used : self._used + len(ids)] = ids
        at = self._used + np.cumsum(count) - count
        self._used += len(ids)
        return at, count

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self._used > 1 << 23:
            self._reset(self._bits)
        if offsets[-1] == offsets[0]:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        inside, breaks = [], [offsets]
        raw = data.tobytes()
        for content in self.specials:
            at = raw.find(content)
            while at >= 0:
                end = at + len(content)
                if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end, "left"):
                    inside.append((at, end))
                    breaks.append(np.array([at, end]))
                at = raw.find(content, end)
        starts = self._words(data, np.concatenate(breaks))
        for at, end in inside:
            starts = starts[(starts <= at) | (starts >= end)]
        lengths = np.diff(np.append(starts, len(data)))
        at = np.zeros(len(starts), np.int64)
        count = np.zeros(len(starts), np.int64)

        long = np.flatnonzero(lengths > KEY_BYTES)
        if len(long):
            at[long], count[long] = self._learn(data, starts[long], lengths[long])
        rest = np.flatnonzero(lengths <= KEY_BYTES)
        padded = np.frombuffer(raw + bytes(32), np.uint8)
        eights = np.ndarray((len(data) + 24,), "<u8", padded, strides=(1,))
        mask = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        key = np.empty((3, len(rest)), np.uint64)
        for i in range(3):
            key[i] = eights[starts[rest] + 8 * i] & mask[np.clip(lengths[rest] - 8 * i, 0, 8)]
        key[2] |= lengths[rest].astype(np.uint64) << np.uint64(56)
        mixed = key[0] * np.uint64(0x9E3779B97F4A7C15) ^ key[1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ key[2] * np.uint64(0x165667B19E3779F9)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        slot = (mixed >> np.uint64(64 - self._bits)).astype(np.int64)
        while len(rest):
            hit = (self._keys[:, slot] == key).all(axis=0)
            at[rest[hit]], count[rest[hit]] = self._at[slot[hit]], self._count[slot[hit]]
            rest, key, slot = rest[~hit], key[:, ~hit], slot[~hit]
            if len(rest):
                taken, one = np.unique(slot, return_index=True)
                self._keys[:, taken] = key[:, one]
                self._at[taken], self._count[taken] = self._learn(data, starts[rest[one]], lengths[rest[one]])
        ids = self._pool[slices(count, at)]
        ends = np.concatenate(([0], np.cumsum(count)))
        return ids, ends[np.searchsorted(starts, offsets)]

    # -- interface -----------------------------------------------------------

    def encode_all(
        self, data: np.ndarray, offsets: np.ndarray, chunk: int = 1 << 21
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encode texts that lie end to end in data, text i from offsets[i] to offsets[i + 1].

        Yields (first text, ids, ends) for a few texts at a time: the ids of text
        first + j lie from ends[j] to ends[j + 1].  Longer texts than chunk are
        encoded in parts, cut where no word is split, so memory stays bounded.
        """
        i, last = 0, len(offsets) - 1
        while i < last:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + chunk, "right")) - 1)
            j = min(j, last)
            if offsets[j] - offsets[i] <= 2 * chunk:
                ids, ends = self._encode(data, offsets[i : j + 1])
            else:
                cuts, raw = [int(offsets[i])], data[offsets[i] : offsets[i + 1]].tobytes()
                while (found := SAFE_CUT.search(raw, cuts[-1] - cuts[0] + chunk)):
                    cuts.append(cuts[0] + found.end())
                cuts.append(int(offsets[i + 1]))
                parts = [self._encode(data, np.array(c))[0] for c in zip(cuts, cuts[1:], strict=False)]
                ids = np.concatenate(parts)
                ends = np.array([0, len(ids)])
            yield i, ids, ends
            i = j

    def encode(self, text: str) -> list[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return [i for _, ids, _ in self.encode_all(data, np.array([0, len(data)])) for i in ids.tolist()]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The text of these ids in UTF-8; broken characters become U+FFFD."""
        raw = self.piece_bytes[slices(self.piece_len[ids], self.piece_start[ids])].tobytes()
        return raw.decode("utf-8", "replace").encode()


def string_buffers(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string column; nulls have no bytes."""
    import pyarrow as pa
    import pyarrow.compute as pc

    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets
