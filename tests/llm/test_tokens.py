"""Byte-level BPE and the two packings against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationlab.llm.best_fit import best_fit, dominating_sets, pack_documents, plan
from stationlab.llm.packed_matrices import best_fit_decreasing, id_matrices
from stationlab.llm.token_codec import VOCABULARY, shared_vocabulary, token_digests

# Made-up texts for the edges of the word pattern and of UTF-8.
ODD = [
    None, "", " ", "\n\n a  b ", "don't we'll 'sup ' s !'s\n's 're'll", "aaaaaaaaaaa aaaa",
    "x<|endoftext|>  <|endoftext|> y", "漢字 123४५ 😀😀 é́ \x00\x00a \xa0x", "'", "1's't",
    "ab" * 3000, "word " * 3000, "same text", "same text",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return shared_vocabulary(spark)


def documents(spark, texts):
    rows = [(i, t, "clash", "clash", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, rank string, piece int")


def test_random_texts_encode_like_the_library(tokenizer, vocabulary):
    rng = random.Random(3)
    parts = ["a", "b", "'", "s", "re", "ll", " ", "  ", "\n", "1", "!", "é", "漢", "<|endoftext|>", "don", "\xa0"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert vocabulary.value.encode(text) == ids, repr(text)


def test_every_character_has_the_class_of_the_library(tokenizer, vocabulary):
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(f"x{chr(p)}d{chr(p)}7 " for p in points[i : i + 4096]) for i in range(0, len(points), 4096)]
    for text, wanted in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert vocabulary.value.encode(text) == wanted.ids


def test_long_texts_are_cut_only_between_words(tokenizer, vocabulary):
    text = "it's one  word\n and 2 more, 漢字 " * 400
    data = np.frombuffer(text.encode(), np.uint8)
    parts = list(vocabulary.value.encode_all(data, np.array([0, len(data)]), chunk=500))
    assert len(parts) == 1
    assert parts[0][1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_digests(spark, tokenizer, vocabulary):
    rows = {r.doc_id: r for r in token_digests(documents(spark, ODD), vocabulary).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_holds_every_document(spark, tokenizer, vocabulary):
    capacity = 64
    rows = pack_documents(documents(spark, ODD), vocabulary, capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(ODD):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // capacity)))
        assert all(r.length == capacity for r in own[1:])
        at = 0
        for r in own:
            assert r.start == at
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity


def test_packing_an_empty_table(spark, vocabulary):
    empty = documents(spark, ODD).limit(0)
    assert pack_documents(empty, vocabulary).collect() == []
    assert id_matrices(empty, vocabulary).collect() == []
    assert token_digests(empty, vocabulary).collect() == []


def fewest_bins(lengths, capacity):
    """Brute force: try every open bin for each piece, longest first."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            at = rooms.index(room)
            place(i + 1, [*rooms[:at], room - lengths[i], *rooms[at + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best[0]


def test_fixed_sets_belong_to_an_optimal_packing():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.randrange(5, 25)
        lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 9))]
        left = np.bincount(lengths, minlength=capacity + 1)
        fixed = dominating_sets(left, capacity)
        rest = [n for n in range(capacity + 1) for _ in range(left[n])]
        taken = [n for chosen, times in fixed for n in chosen * times]
        assert sorted(taken + rest) == sorted(lengths)
        assert all(sum(chosen) <= capacity for chosen, _ in fixed)
        assert sum(t for _, t in fixed) + fewest_bins(rest, capacity) == fewest_bins(lengths, capacity)


def test_plan_uses_every_piece_once():
    rng = random.Random(6)
    for _ in range(100):
        lengths = [rng.randrange(1, 41) for _ in range(rng.randrange(0, 300))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        packed = [n for chosen, times in plan(counts, 40) for n in chosen * times]
        assert sorted(packed) == sorted(lengths)
        left = np.bincount(lengths, minlength=41) if lengths else np.zeros(41, int)
        assert all(sum(chosen) <= 40 for chosen, _ in best_fit(left, 40))


def test_segment_tree_finds_the_fullest_sequence():
    rng = random.Random(7)
    for _ in range(200):
        lengths = np.array([rng.randrange(1, 33) for _ in range(rng.randrange(1, 60))])
        rooms = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 32) - length)
        packed = best_fit_decreasing(lengths, 32)
        assert sorted(i for own in packed for i in own) == list(range(len(lengths)))
        assert sorted(32 - lengths[own].sum() for own in packed) == sorted(rooms)


def test_matrices_give_back_every_document(spark, tokenizer, vocabulary):
    capacity, parts, lengths = 64, defaultdict(dict), defaultdict(int)
    for r in id_matrices(documents(spark, ODD), vocabulary, capacity).collect():
        ids = np.frombuffer(r.input_ids, "<u2")
        assert len(ids) == capacity
        assert r.position_resets == r.segment_ends[:-1]
        assert not ids[r.segment_ends[-1] :].any()
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.segment_ends, r.segment_ends[1:], strict=False):
            parts[doc_id][start] = ids[a:b].tolist()
            lengths[doc_id] += b - a
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert [n for _, own in sorted(parts[i].items()) for n in own] == [*ids, 0]
