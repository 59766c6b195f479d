"""Text operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stationlab.llm import repeated_passages
from stationlab.llm.components import components
from stationlab.llm.exact_copies import CuckooIndex, exact_copies
from stationlab.llm.near_copies import near_copies, thresholds
from stationlab.llm.nearest_vectors import nearest_vectors
from stationlab.llm.personal_data import counted_examples, personal_data, redacted
from stationlab.llm.quality import quality_scores
from stationlab.llm.repeated_chunks import chunks, without_repeated_chunks
from stationlab.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, hash string, digest string, spans int, size int, n_words int"
BLANK = r"[\x20\x09-\x0D]"


def table(spark, texts):
    """Documents with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


def prose(rng, count):
    return " ".join(rng.choice(["sun", "rain", "Wind", "cloud", "fog", "hail", "été"]) + str(rng.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    base = [prose(rng, n) for n in (40, 60, 80, 200, 12, 13)]
    shared = prose(rng, 30)
    near = base[3].split()
    near[100] = "changed"
    return [
        *base, None, "", " \n\t", "one", "One", base[0], base[0].replace(" ", "\n"), base[1] + "  ",
        " ".join(near), f"{prose(rng, 20)} {shared} {prose(rng, 9)}", f"{prose(rng, 5)} {shared}", f"{shared} {shared}",
        "same word " * 500,
    ]


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(BLANK, "", text or "")].append((-len(text or ""), i))
    rows = {r.doc_id: r for r in exact_copies(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for own, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            digest = hashlib.sha256(own.encode()).hexdigest()
            assert tuple(rows[i]) == (i, keep, len(members), i == keep, digest)


def test_cuckoo_index_grows_and_deletes():
    index, digests = CuckooIndex(4), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for i, digest in enumerate(digests):
        index.insert(digest, (0, i, 1))
    for digest in digests[::2]:
        assert index.remove(digest)
    assert index.size == 1500
    assert [index.get(d) is None for d in digests] == [i % 2 == 0 for i in range(3000)]


def test_near_copies(spark, texts):
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(table(spark, texts)).collect()}
    assert rows == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component, strict=True))}


def test_windows_with_half_a_hash_in_common():
    groups = repeated_passages.Groups(*(np.array(x, np.uint64) for x in ([5, 3, 5, 5], [1, 1, 2, 1])), np.array([9, 1, 2, 8]))
    assert groups.first_doc.tolist() == [1, 8, 2]
    assert sorted(groups.order[groups.later].tolist()) == [0]


def test_repeated_passages_of_rows_that_share_or_lack_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(4, passage), (4, passage), (None, passage), (7, passage + " end"), (None, None)]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found.collect()) == [
        (0, 0, 0), (0, 20, 0), (4, 20, 0), (4, 20, 0), (7, 21, 20)
    ]


@pytest.mark.parametrize("total", [0, 1000, 10**9, 10**13])
def test_thresholds_cover_the_distance(total):
    chosen = thresholds(total, np.full((64, 64), total / 4) + np.eye(64) * total / 4, 4)
    assert sum(limit + 1 for _, limit in chosen) == 5
    bits = [b for part, _ in chosen for b in part]
    assert len(bits) == len(set(bits))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 99), (99, 99)], "a long, b long")
    found = {r.id: r.component_id for r in components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_repeated_passages(spark, texts, monkeypatch):
    # Buckets of a few documents, so that passages repeat inside them and across.
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 3000)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, own in enumerate(words):
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    rows = {r.doc_id: tuple(r)[1:] for r in without_repeated_passages(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, own in enumerate(words):
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert rows[i] == (len(own), len(gone), hashlib.sha256(left.encode()).hexdigest())


def test_repeated_chunks(spark):
    rng = random.Random(4)
    passage = [prose(rng, 6) for _ in range(40)]
    other = [prose(rng, 6) for _ in range(30)]
    texts = ["\n".join(passage), "\n".join(other[:7] + passage + other[7:]), "\n".join(other[8:9]), None, "", "\n".join(passage)]
    rows = {r.doc_id: r for r in without_repeated_chunks(table(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 2, 3, 4)] == [texts[i] for i in (0, 2, 3, 4)]
    left = rows[1].text.split("\n")
    assert set(other) <= set(left)
    assert len(left) == rows[1].n_lines - rows[1].n_removed
    assert rows[1].n_removed > 20
    assert rows[5].n_removed > 20
    assert rows[1].hash == "x"


def test_repeated_chunks_against_plain_python(spark):
    """Chunks as the operator cuts them; which of them go is worked out here."""
    rng = random.Random(7)
    pool = [[prose(rng, 3) for _ in range(rng.randrange(3, 25))] for _ in range(12)]
    texts = ["\n".join(line for _ in range(rng.randrange(6)) for line in rng.choice(pool)) for _ in range(60)] + ["x\n" * 40, None]
    docs = table(spark, texts)
    cut = {r.doc_id: r.own for r in docs.select("doc_id", chunks(F.col("text")).alias("own")).collect()}
    assert all("\n".join(line for chunk in cut[i] for line in chunk) == text for i, text in enumerate(texts) if text is not None)
    assert 2 < np.mean([len(chunk) for own in cut.values() for chunk in own or []]) < 6
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        left = []
        for chunk in cut[i] or []:
            if len(chunk) == 1 or tuple(chunk) not in seen:
                left += chunk
            seen.add(tuple(chunk))
        wanted[i] = text if text is None else "\n".join(left)
    assert {r.doc_id: r.text for r in without_repeated_chunks(docs).collect()} == wanted


def test_long_texts_take_linear_time(spark):
    text = "\n".join(f"line {i} of it" for i in range(200_000))
    start = time.monotonic()
    rows = {r.doc_id: r for r in without_repeated_chunks(table(spark, [text, text])).select("doc_id", "n_lines", "n_removed").collect()}
    assert rows[0].n_removed == 0
    assert rows[1].n_removed > 100_000
    assert time.monotonic() - start < 60


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = [
        "write to ann.b@mail.example.com, or 10.0.0.255 now", "card 4111 1111 1111 1111 and +1 (212) 555-0100",
        "999.1.1.1 4111111111111112 v1.2.3", None, "", "é😀 a@b.co" + " x" * 50, "a." * 20000 + "a@b" + ".c" * 20000,
    ]
    rows = {r.doc_id: r for r in personal_data(table(spark, texts)).collect()}
    spans = {0: "email:9:31,ip:36:46", 1: "card:5:24,phone:29:46", 2: "", 3: "", 4: "", 5: "email:3:9", 6: f"email:0:{len(texts[6])}"}
    for i, own in spans.items():
        assert rows[i].base_sha256 == hashlib.sha256(own.encode()).hexdigest()
        assert set(filter(None, own.split(","))) <= set(rows[i].spans.split(","))
    assert (rows[1].n_card, rows[1].n_phone, rows[1].n_email, rows[1].n_ip) == (1, 1, 0, 0)
    clean = {r.doc_id: r for r in redacted(table(spark, texts)).collect()}
    assert clean[0].text == "write to [EMAIL], or [IP] now"
    assert clean[5].text == "é😀 [EMAIL]" + " x" * 50
    assert clean[3].text is None
    assert clean[0].spans == 1


def test_trees_find_other_formats(spark):
    """Made-up addresses and numbers, strict in some texts and written otherwise in others."""
    rng = random.Random(6)
    phone = lambda: f"({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    texts = [f"{prose(rng, 9)} mail a{i}@host{i % 7}.example.com or call +1 {phone()} {prose(rng, 9)}" for i in range(300)]
    planted = [f"{prose(rng, 9)} alice{i} (at) example (dot) com {prose(rng, 4)} call {phone()} {prose(rng, 3)}" for i in range(60)]
    clean = [f"{prose(rng, 20)} at noon. On 2005-03-{i + 10} order 88{i}12345 {prose(rng, 20)}" for i in range(60)]
    rows = {r.doc_id: r for r in personal_data(table(spark, texts + planted + clean)).collect()}
    for i, text in enumerate(planted, len(texts)):
        at, call = text.index("alice"), text.index("(", text.index("call"))
        assert rows[i].spans.split(",") == [f"email:{at}:{text.index('com', at) + 3}", f"phone:{call}:{call + 14}"]
    assert {rows[i].spans for i in range(len(texts) + len(planted), len(rows))} == {""}


def test_trees_learn_from_every_example(spark):
    # A made-up address; each time it stands in a text, it gives eight examples.
    texts = [" ".join(["ann@mail.example.com"] * 1500)] * 2
    counted = counted_examples(table(spark, texts)).agg(F.sum("equal"), F.count("*")).first()
    assert counted[0] == 2 * 1500 * 8
    assert counted[1] < 50


def test_a_text_full_of_addresses(spark):
    text = " ".join(f"user{i}@mail.example.com" for i in range(50_000))
    start = time.monotonic()
    (row,) = personal_data(table(spark, [text])).collect()
    assert (row.n_email, len(row.spans.split(","))) == (50_000, 50_000)
    (row,) = redacted(table(spark, [text])).collect()
    assert row.text == " ".join(["[EMAIL]"] * 50_000)
    assert time.monotonic() - start < 90


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    good = [prose(rng, 60) for _ in range(150)]
    junk = [" ".join(w + rng.choice(["$$$", "###"]) for w in prose(rng, 60).split()) for _ in range(150)]
    texts = [*good, *junk, None, ""]
    labels = spark.createDataFrame([(i, int(i < 150), "z") for i in range(300)] + [(5, None, "z")], "doc_id long, quality int, text string")
    rows = quality_scores(table(spark, texts), labels, F.col("doc_id") % 3 == 0).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert sum(r.predicted == int(r.doc_id < 150) for r in held) >= 0.95 * len(held)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = {i: rng.normal(0, 0.2, 6).round(1).tolist() for i in range(900)}
    vectors |= {i: vectors[0] for i in range(900, 930)}
    odd = [(2000, None), (2001, [0.1, None] * 3), (2002, [float("nan")] * 6), (2003, []), (2020, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, shard string")
    found = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    ids = np.array(list(vectors))
    whole = np.floor(64 * np.array(list(vectors.values()), np.float32).astype(float)).astype(int)
    assert set(found) == {int(i) for i in ids if i % 20 == 0}
    for query, own in found.items():
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert sorted(own) == [(k + 1, int(ids[i]), int(scores[i])) for k, i in enumerate(best)]


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        exact_copies(empty), near_copies(empty), without_repeated_passages(empty), without_repeated_chunks(empty),
        personal_data(empty), redacted(empty), quality_scores(empty, labels, F.lit(False)), nearest_vectors(vectors, F.lit(True)),
    ):
        assert result.collect() == []
