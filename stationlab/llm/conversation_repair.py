"""Repair the structure of conversations by the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, up to an assistant's.  Turns may be kept (K), given another role
(R), deleted (D), or inserted empty (I).  An iterative-deepening A* search finds
the cheapest edits: depth first, in the order of the letters, under a cost bound
that rises until a path is accepted.  That path is the answer, so among equally
cheap ones the first by letters wins.

Turns are sorted over all tasks by conversation and turn and searched in blocks
of 32.  Most conversations are one block.  For those that are longer, or may go
on in the next task, each block lists its cheapest edits from and to every state;
a conversation then only has to choose between these, from a few bytes a turn.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationlab.session import checkpoint_root

#: What was said last: nothing, then turns of the system, a user, an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NOTHING, ASSISTANT)
#: In a list of a block's options, the end state of a finished conversation.
CLOSED = 4

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
BLANKS = r" \t\n\u000B\f\r"
ROWS = 32

BATCH = 1000
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

OPTION = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int32()), ("edits", pa.string())])
BLOCKS = pa.schema([
    ("conv_id", pa.int64()), ("number", pa.int64()), ("ids", pa.list_(pa.int64())), ("initials", pa.string()), ("options", pa.list_(OPTION)),
])
EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("id", pa.int64()), ("new_role", pa.string())])
REPORT = pa.schema([
    ("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
])


def answered(state: int) -> int:
    """The state after a turn by whoever has to speak next."""
    return ASSISTANT if state == USER else USER


def cheapest(turns: list[tuple[str, str]], start: int, ends: tuple[int, ...], closing: bool) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that lead from start to one of ends.

    turns are (initial of the role, fault).  Turns may be inserted after the last
    one only when closing.
    """
    least = {"blank": DELETE, "duplicate": DELETE, "truncated": TRUNCATED}
    ahead = [0]
    for _, fault in reversed(turns):
        ahead.append(ahead[-1] + least.get(fault, 0))
    ahead.reverse()
    #: What a state is known to cost at least, from the searches that failed there.
    failed: dict[tuple[int, int], float] = {}

    def moves(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i == len(turns):
            if closing:
                yield "I", INSERT, i, answered(state)
            return
        initial, fault = turns[i]
        yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, answered(state)
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            if initial in FOLLOWS[state]:
                yield "K", more, i + 1, FOLLOWS[state][initial]
            yield "R", REROLE + more, i + 1, answered(state)

    def visit(i: int, state: int, budget: float) -> str | None:
        if i == len(turns) and state in ends:
            return ""
        needed = math.inf
        for letter, cost, j, after in moves(i, state):
            if cost + failed.get((j, after), ahead[j]) <= budget:
                rest = visit(j, after, budget - cost)
                if rest is not None:
                    return letter + rest
            needed = min(needed, cost + failed.get((j, after), ahead[j]))
        failed[i, state] = needed
        return None

    bound = ahead[0]
    while (edits := visit(0, start, bound)) is None:
        bound = failed[0, start]
    return bound, edits


def options(turns: list[tuple[str, str]]) -> list[tuple[int, int, int, str]]:
    """(start, end, cost, edits) between all states that a block can join, by edits."""
    greeted = any(initial == "s" and fault not in ("blank", "duplicate") for initial, fault in turns)
    found = []
    for start in FOLLOWS:
        for end in FOLLOWS:
            if end in (USER, ASSISTANT) or end == start or (start, end) == (NOTHING, SYSTEM) and greeted:
                found.append((start, end, *cheapest(turns, start, (end,), False)))
        complete = COMPLETE if start == NOTHING else (ASSISTANT,)
        found.append((start, CLOSED, *cheapest(turns, start, complete, True)))
    return sorted(found, key=lambda option: option[3])


def with_faults(turns: DataFrame) -> DataFrame:
    """turns with an id and the first fault of each: blank, duplicate, truncated or none."""
    said = F.expr(f"trim(TRAILING '{BLANKS}' FROM coalesce(text, ''))")
    rows = turns.select(
        F.monotonically_increasing_id().alias("id"), F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    ).checkpoint()
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(F.struct("turn", "id")).alias("first"))
    first = first.select(F.col("first.id").alias("id"), F.lit(True).alias("new"))
    fault = (
        F.when(said == "", "blank").when(F.col("new").isNull(), "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.join(first, "id", "left").withColumn("fault", fault).drop("new")


def blocks(turns: DataFrame) -> DataFrame:
    """Conversations in blocks of turns, each with the edits it may get."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, done, held, whole = TaskContext.get().partitionId() << 33, [], [], False

        def close(last: bool) -> None:
            facts = [(row["initial"], row["fault"]) for row in held]
            found = [(NOTHING, CLOSED, *cheapest(facts, NOTHING, COMPLETE, True))] if whole and last else options(facts)
            done.append({
                "conv_id": held[0]["conv_id"], "number": number + len(done), "ids": [row["id"] for row in held],
                "initials": "".join(row["initial"] for row in held),
                "options": [dict(zip(("start", "end", "cost", "edits"), o, strict=True)) for o in found],
            })
            held.clear()

        for row in (row for batch in batches for row in batch.to_pylist()):
            if held and (other := row["conv_id"] != held[0]["conv_id"]) | (len(held) == ROWS):
                # A task's first conversation may have begun in the one before, its last may go on.
                close(last=other)
                whole = other
                if len(done) == BATCH:
                    yield pa.RecordBatch.from_pylist(done, BLOCKS)
                    number, done[:] = number + BATCH, []
            held.append(row)
        if held:
            close(last=False)
        yield pa.RecordBatch.from_pylist(done, BLOCKS)

    # Short keys suffice to deal the turns; the rest of the order holds within a task.
    keys = [F.asc("conv_id"), F.asc("turn"), F.asc("role"), F.left("text", F.lit(64)).asc()]
    initial = F.rpad(F.left(F.coalesce("role", F.lit("")), F.lit(1)), 1, " ").alias("initial")
    ordered = turns.repartitionByRange(*keys).sortWithinPartitions(*keys, "text", "id")
    return ordered.select("id", "conv_id", initial, "fault").mapInArrow(search, from_arrow_schema(BLOCKS))


def choose(found: pd.DataFrame) -> pd.DataFrame:
    """Which option each block of one conversation takes."""
    found = found.sort_values("number")
    listed = [[(o["start"], o["end"], o["cost"]) for o in own] for own in found["options"]]
    ahead = [{CLOSED: 0}]
    for own in reversed(listed):
        best = {}
        for start, end, cost in own:
            if end in ahead[-1]:
                best[start] = min(best.get(start, math.inf), cost + ahead[-1][end])
        ahead.append(best)
    ahead.reverse()
    state, taken = NOTHING, []
    for own, now, then in zip(listed, ahead, ahead[1:], strict=False):
        pick = next(i for i, (start, end, cost) in enumerate(own) if start == state and end in then and cost + then[end] == now[state])
        taken.append(pick)
        state = own[pick][1]
    return pd.DataFrame({"number": found["number"], "pick": taken})


def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit of each block, with the role that it gives."""
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            state, turns = block["start"], iter(zip(block["ids"], block["initials"], strict=True))
            for k, edit in enumerate(block["edits"]):
                own, initial = (None, None) if edit == "I" else next(turns)
                if edit != "D":
                    state = FOLLOWS[state][initial] if edit == "K" else answered(state)
                role = {USER: "user", ASSISTANT: "assistant"}[state] if edit in "IR" else None
                rows.append({"conv_id": block["conv_id"], "place": block["number"] << 7 | k, "edit": edit, "id": own, "new_role": role})
        yield pa.RecordBatch.from_pylist(rows, EDITS)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit: conv_id, place, edit, fault, turn, old_role, role and text.

    Within a conversation, place orders the rows.  Those other than D make the
    repaired conversation.  Turns are taken by turn (nulls first), then role and
    text.  A turn's fault is blank (nothing but ASCII white space), duplicate (its
    role and text came before) or truncated (its last character ends no sentence).
    Keeping is free, a new role or an insertion costs 3, a deletion 4; a truncated
    turn that stays costs 3 more.  Blank and duplicate turns must go.

    A null text is blank, and a turn whose role is null, empty or unknown can't be
    kept as it is.  Rows without conv_id count as one conversation.  Other columns
    are not read.
    """
    checkpoint_root(turns.sparkSession)
    rows = with_faults(turns).checkpoint()
    found = blocks(rows).checkpoint()
    costs = F.transform("options", lambda o: F.struct(o["start"], o["end"], o["cost"])).alias("options")
    picks = found.where(F.size("options") > 1).select("conv_id", "number", costs).groupBy("conv_id").applyInPandas(choose, "number long, pick int")
    taken = F.col("options")[F.coalesce("pick", F.lit(0))]
    chosen = found.join(picks, "number", "left").select("conv_id", "number", "ids", "initials", taken["start"].alias("start"), taken["edits"].alias("edits"))
    edits = chosen.mapInArrow(spelled, from_arrow_schema(EDITS))
    # Inserted turns have no row to meet; keys of their own spread them over the tasks.
    edits = edits.withColumn("id", F.coalesce("id", -1 - F.col("place")))
    return edits.join(rows.drop("conv_id"), "id", "left").select(
        "conv_id", "place", "edit", "fault", "turn", F.col("role").alias("old_role"),
        F.coalesce("new_role", "role").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of conversations (conv_id), and a digest of its repair.

    gaps counts turn numbers that are missing between the first and the last one,
    illegal the neighbours whose roles may not follow each other, as they came.
    The digest covers `role:text` of the repaired turns, joined by newlines.  It
    reads a conversation in order, so one task does, row by row.  Conversations
    without any turn get zeros.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, done = (row for batch in batches for row in batch.to_pylist()), []
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            counts, audit, digest = Counter(), bytearray(), hashlib.sha256()
            low = high = before = None
            for row in own:
                edit, fault = row["edit"], row["fault"]
                audit += edit.encode()
                counts["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if edit != "I":
                    counts[fault] += 1
                    initial = (row["old_role"] or "")[:1]
                    counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if row["turn"] is not None and row["turn"] != high:
                        low, high = row["turn"] if low is None else low, row["turn"]
                        counts["turns"] += 1
                if edit != "D":
                    digest.update(b"\n" if counts["said"] else b"")
                    digest.update(f"{row['role']}:{row['text']}".encode())
                    counts["said"] += 1
            gaps = 0 if low is None else high - low + 1 - counts["turns"]
            done.append({"conv_id": conv_id, "gaps": gaps, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}
                        | {name: counts[name] for name in ("blank", "duplicate", "truncated", "illegal", "cost")})
            if len(done) == BATCH:
                yield pa.RecordBatch.from_pylist(done, REPORT)
                done = []
        yield pa.RecordBatch.from_pylist(done, REPORT)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = ordered.mapInArrow(report, from_arrow_schema(REPORT))
    ids = conversations.select(F.col("conv_id").cast("long").alias("own_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, F.col("own_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("own_id").alias("conv_id"), *[F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in REPORT.names[1:]]
    )
