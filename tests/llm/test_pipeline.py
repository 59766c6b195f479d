"""The corpus pipeline from raw documents to packed sequences, on a few made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng, count):
    return " ".join(rng.choice(["sun", "rain", "wind", "cloud", "fog"]) + str(rng.randrange(300)) for _ in range(count))


def test_pipeline_keeps_clean_texts_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(12)
    good = [prose(rng, 80) for _ in range(200)]
    junk = [" ".join(w + rng.choice(["$$$", "###"]) for w in prose(rng, 80).split()) for _ in range(200)]
    # A made-up address, an exact copy, an empty text and a row that occurs twice.
    good[7] += " write to ann@mail.example.com"
    rows = [*enumerate(good + junk), (900, good[3]), (901, None), (5, good[5])]
    folder = str(tmp_path)
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, left = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = docs.checkpoint()
        assert docs.columns == documents.columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert len(left[0].keys() & set(range(200))) >= 195
    assert len(left[0].keys() & set(range(200, 400))) <= 5
    assert left[0].keys() == left[1].keys()
    assert 900 not in left[2] and 3 in left[2]
    assert left[3][7].endswith("write to [EMAIL]")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == left[3].keys()
