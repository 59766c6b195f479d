"""Repetition, text rules and conversation repair against plain Python."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from stationlab.llm import text_rules
from stationlab.llm.byte_bpe import string_buffers
from stationlab.llm.conversation_repair import COMPLETE, FOLLOWS, answered, cheapest, repair_report, repaired_conversations
from stationlab.llm.periodic_runs import collapse, periodic_runs, run_digests
from stationlab.llm.text_rules import judged_texts

SCHEMA = "doc_id long, text string, lang string, source string, runs int, n_words int, distance int, `group` string"
TURNS = "conv_id long, turn long, role string, text string, id int, fault string, place int"


def table(spark, rows):
    """Documents with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, text, lang, source, 1, 2, 3, "x") for i, text, lang, source in rows], SCHEMA)


def runs_of(words):
    """All runs, by comparing every word with those any period on."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period))
            if i > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def left_of(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def repetitive(rng):
    words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(90))]
    cycle = [rng.choice("abé") for _ in range(rng.randrange(1, 20))]
    if rng.random() < 0.5:
        cycle = (cycle[:2] * 20)[: len(cycle)]
    at = rng.randrange(len(words) + 1)
    words[at:at] = (cycle * 9)[: rng.randrange(len(cycle), 8 * len(cycle) + 1)]
    return words


def test_runs_in_made_up_words():
    rng = random.Random(1)
    for _ in range(400):
        texts = [repetitive(rng) for _ in range(rng.randrange(1, 6))]
        _, runs, left = collapse(*string_buffers(pa.array([" ".join(words) for words in texts])))
        for words, own, rest in zip(texts, runs.to_pylist(), left.to_pylist(), strict=True):
            wanted = runs_of(words)
            assert [tuple(run.values()) for run in own] == wanted
            assert rest == left_of(words, wanted)


def test_runs_of_documents(spark):
    long = " ".join(f"w{i % 70000}" for i in range(300000))
    texts = [None, "", " \n", "a " * 5, "a\n" * 6, "one two three " * 4, long, "a " * 200000, "a " * 6]
    rows = {r.doc_id: r for r in periodic_runs(table(spark, [(i, t, "en", None) for i, t in enumerate(texts)])).collect()}
    assert [[tuple(run) for run in rows[i].runs] for i in range(9)] == [
        [], [], [], [], [(0, 6, 1)], [(0, 12, 3)], [(0, 300000, 70000)], [(0, 200000, 1)], [(0, 6, 1)],
    ]
    assert [rows[i].collapsed for i in (0, 3, 4, 5, 7)] == ["", "a a a a a", "a", "one two three", "a"]
    top = run_digests(periodic_runs(table(spark, [(1, "x y " * 4 + "z " * 8 + "x y " * 4, "en", "s")]))).first()
    assert (top.n_runs, top.start, top.length, top.period, top.exponent_milli) == (3, 0, 8, 2, 4000)


def sentence(rng, count):
    return " ".join(rng.choice(["sun", "rain", "wind", "cloudy", "été"]) + str(rng.randrange(400)) for _ in range(count))


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_text_rules(spark, monkeypatch, most_sent):
    monkeypatch.setattr(text_rules, "MOST_SENT", most_sent)
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randrange(20, 400)), "en", "hot" if i % 3 else f"s{i % 2}") for i in range(900)]
    rows += [(900 + i, re.sub(" ", "$$$ ", sentence(rng, 100)), "en", "hot") for i in range(100)]
    passage = sentence(rng, 30)
    odd = [None, "", " ", sentence(rng, 19), f"{passage} {passage}", f"{sentence(rng, 300)} {passage}\n{passage}\n{passage}", "a b\n\na b\n \na b", "x " * 100000]
    rows += [(2000 + i, text, None, None) for i, text in enumerate(odd)]
    rows.append(rows[0])
    found = defaultdict(list)
    for r in judged_texts(table(spark, rows)).collect():
        found[r.doc_id].append(r)
    assert sum(map(len, found.values())) == len(rows)
    assert len(found[0]) == 2
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        again = len({k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)})
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        failed = len(words) < 20 or 100 * again > 30 * len(words)
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), again, failed
        assert tuple(found[i][0])[1:7] == counts
        assert found[i][0].kept == (not failed and not 900 <= i < 1000)


def by_uniform_cost(turns):
    """Cost and letters of the cheapest repair, by Dijkstra's search over whole strings."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(turns) and state in COMPLETE:
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(heap, (cost + 3, edits + "I", i, answered(state)))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, answered(state)))
                if initial in FOLLOWS[state]:
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, FOLLOWS[state][initial]))


def test_cheapest_edits():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [(rng.choice("suax "), rng.choice([None] * 4 + ["blank", "duplicate", "truncated"])) for _ in range(rng.randrange(14))]
        assert cheapest(turns, 0, COMPLETE, True) == by_uniform_cost(turns)


def test_conversations(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! \n"),
        (2, 0, "user", "Why"), (2, 2, "user", "Why?"), (2, 5, "assistant", "So."), (2, 5, "assistant", "So."),
        (3, 0, None, "Who speaks?"), (4, None, "user", None), (4, 1, "assistant", "Yes."), (None, 1, "user", "Lost."),
    ]
    frame = spark.createDataFrame([(*turn, 1, "x", 2) for turn in turns], TURNS)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None, 5)], "conv_id long")
    edits = repaired_conversations(frame)
    found = {r.conv_id: tuple(r)[1:8] for r in repair_report(edits, ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 2, 8, "DKKD"), 3: (0, 0, 0, 0, 0, 4, "D"), 4: (0, 1, 0, 0, 0, 7, "DIK"),
        None: (0, 0, 0, 0, 0, 3, "KI"), 5: (0, 0, 0, 0, 0, 0, ""),
    }
    kept = edits.where("conv_id = 4 AND edit <> 'D'").orderBy("place").collect()
    assert [(r.role, r.text) for r in kept] == [("user", ""), ("assistant", "Yes.")]


@pytest.mark.parametrize("parts", [1, 7])
def test_a_conversation_over_many_tasks(spark, parts):
    rng = random.Random(parts)
    turns = [(7, i, rng.choice(["system", "user", "assistant"]), rng.choice(["a.", "no", f"{i}.", f"{i}!", f"{i}"])) for i in range(700)]
    frame = spark.createDataFrame([(*turn, 1, "x", 2) for turn in turns], TURNS).repartition(parts)
    seen, facts = set(), []
    for _, _, role, text in turns:
        facts.append((role[0], "duplicate" if (role, text) in seen else None if text[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    (row,) = repair_report(repaired_conversations(frame), frame).collect()
    assert (row.cost, row.audit) == by_uniform_cost(facts)


def test_empty_tables(spark):
    docs, turns = table(spark, [(1, "x", "en", "s")]).limit(0), spark.createDataFrame([], TURNS)
    for result in (periodic_runs(docs), judged_texts(docs), repaired_conversations(turns), repair_report(repaired_conversations(turns), turns)):
        assert result.collect() == []
