"""Repairing the structure of chat conversations at the least cost.

A conversation is well formed if its roles read: perhaps one system turn, then pairs of user and assistant. Each
turn is kept, given another role or deleted, and empty turns may be inserted. Only the role and the fault of
a turn matter for that, so equal consecutive turns are collapsed into runs. What a run does to the least
remaining cost is a power of one small min-plus matrix; powers of two are cached, so a run of
thousands of turns takes a few products. The edits are then unrolled from front to back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripscope.session import work_dir

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 60
CACHED_TURNS = 1024

# Progress through a conversation: nothing yet, or the role of the last turn. NEXT is where a turn of the wanted role leads.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ENDING = (0, 2 * INSERT, INSERT, 0)
KEEPS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

Costs = tuple[int, ...]


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: (edit, cost, next state). A turn is its role initial and its fault (blank, duplicate, truncated or -)."""
    role, fault = turn
    edits = [("D", DELETE, state)]
    if fault not in "bd":
        more = TRUNCATED * (fault == "t")
        edits += [("K", more, KEEPS[role][state])] if state in KEEPS.get(role, {}) else []
        edits.append(("R", REROLE + more, NEXT[state]))
    return edits


@lru_cache(maxsize=4096)
def _power(turn: str, k: int) -> tuple[Costs, ...]:
    """The least cost from each state to each other over 2**k such turns, with insertions before any of them."""
    if k:
        half = _power(turn, k - 1)
        return tuple(tuple(min(a + half[m][j] for m, a in enumerate(row)) for j in range(4)) for row in half)
    costs = []
    for state in range(4):
        row, paid = [NEVER] * 4, 0
        for _ in range(4):  # after at most three insertions the states repeat
            for _, cost, after in _edits(turn, state):
                row[after] = min(row[after], paid + cost)
            state, paid = NEXT[state], paid + INSERT
        costs.append(tuple(row))
    return tuple(costs)


def _before(turn: str, n: int, ahead: Costs) -> Costs:
    """The least remaining cost in each state before n such turns, given that after them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            ahead = tuple(min(a + b for a, b in zip(row, ahead, strict=True)) for row in _power(turn, k))
    return ahead


def _unroll(turn: str, n: int, state: int, ahead: Costs) -> tuple[str, int]:
    """The edits of n equal turns, and the state after them; only differences within ``ahead`` matter."""
    least = min(ahead)
    return (_unroll_cached if n <= CACHED_TURNS else _unroll_halves)(turn, n, state, tuple(a - least for a in ahead))


def _unroll_halves(turn: str, n: int, state: int, ahead: Costs) -> tuple[str, int]:
    if n > 1:
        first = 1 << (n - 1).bit_length() - 1
        edits, state = _unroll(turn, first, state, _before(turn, n - first, ahead))
        more, state = _unroll(turn, n - first, state, ahead)
        return edits + more, state
    left, edits = _before(turn, 1, ahead), ""
    while True:  # the alphabet decides between equally cheap edits: delete, insert, keep, rerole
        options = [*_edits(turn, state), ("I", INSERT, None)]
        for edit, cost, after in sorted(options):
            if cost + (left[NEXT[state]] if after is None else ahead[after]) == left[state]:
                break
        edits += edit
        if after is not None:
            return edits, after
        state = NEXT[state]


_unroll_cached = lru_cache(maxsize=1 << 14)(_unroll_halves)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of repairing runs of (turn, count), and the edits as letters D, I, K and R, the first in the alphabet of all cheapest ones."""
    ahead = [ENDING]
    for turn, n in reversed(runs):
        ahead.append(_before(turn, n, ahead[-1]))
    cost, state, parts = ahead.pop()[NOTHING], NOTHING, []
    for turn, n in runs:
        edits, state = _unroll(turn, n, state, ahead.pop())
        parts.append(edits)
    return cost, "".join(parts) + "I" * (ENDING[state] // INSERT)


def _judge(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each."""
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    stripped = F.rtrim("text", F.lit(BLANKS))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = F.when(stripped == "", "b").when(F.col("copy") > 1, "d").when(~F.substring(stripped, -1, 1).isin(SENTENCE_ENDS), "t").otherwise("-")
    initial = F.substring("role", 1, 1)
    return (turns.repartition("id").withColumn("copy", earlier)
            .select("id", "turn", "role", "text", F.row_number().over(Window.partitionBy("id").orderBy(*order)).cast("long").alias("place"),
                    F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"), fault).alias("kind")))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits([(r["kind"], r["n"]) for r in runs]) for runs in batch["runs"].to_pylist()]
        columns = {name: batch[name] for name in batch.schema.names if name != "runs"}
        yield pa.RecordBatch.from_pydict(columns | {"cost": pa.array([c for c, _ in found], pa.int64()), "audit": pa.array([a for _, a in found], pa.string())})


def audit_conversations(judged: DataFrame) -> DataFrame:
    """Per conversation: gaps between turn numbers, turns by fault, illegal neighbours, and the cheapest edits with their cost."""
    own = Window.partitionBy("id").orderBy("place")
    seen = judged.select("id", "turn", "place", "kind", F.lag("kind").over(own).alias("last"), F.lag("turn").over(own).alias("last_turn"))
    pair = F.concat(F.substring("last", 1, 1), F.substring("kind", 1, 1))
    starts = F.collect_list(F.when(F.col("last").isNull() | (F.col("last") != F.col("kind")), F.struct("place", "kind")))
    faults = [F.count_if(F.col("kind").endswith(letter)).alias(name) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))]
    different = F.count_if(F.col("turn").isNotNull() & (F.col("last_turn").isNull() | (F.col("last_turn") != F.col("turn"))))
    counted = seen.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - different, F.lit(0)).alias("gaps"), *faults,
        F.count_if(F.col("last").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(starts).alias("starts"), F.count("*").alias("turns"))
    ends = F.concat(F.transform(F.slice("starts", 2, F.size("starts")), lambda s: s["place"]), F.array(F.col("turns") + 1))
    runs = F.zip_with("starts", ends, lambda s, end: F.struct(s["kind"].alias("kind"), (end - s["place"]).alias("n")))
    kind = judged.schema["id"].dataType.simpleString()
    return counted.select("id", "gaps", "blank", "duplicate", "truncated", "illegal", runs.alias("runs")).mapInArrow(
        _audit, f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit, which comes before its turns."""
    letters, at, state, place, current = "", 0, NOTHING, 0, None
    out: tuple[list, ...] = ([], [], [], [])

    def write(role: str | None, text: str) -> None:
        nonlocal state, place
        state = NEXT[state] if role is None else {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        place += 1
        for column, value in zip(out, (current, place, role or ("user" if state == USER else "assistant"), text), strict=True):
            column.append(value)

    def insert() -> None:
        nonlocal at
        while letters[at:at + 1] == "I":
            write(None, "")
            at += 1

    def written(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = pa.RecordBatch.from_arrays([pa.array(out[0], batch["id"].type), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string()), pa.array(out[3], pa.string())],
                                          ["id", "place", "role", "text"])
        for column in out:
            column.clear()
        return done

    batch = None
    for batch in batches:
        for owner, audit, role, text in zip(*(batch[c].to_pylist() for c in ("id", "audit", "role", "text")), strict=True):
            if audit is not None:
                insert()
                letters, at, state, place, current = audit, 0, NOTHING, 0, owner
                continue
            insert()
            if letters[at] != "D":
                write(role if letters[at] == "K" else None, text)
            at += 1
        yield written(batch)
    if batch is not None:
        insert()
        yield written(batch)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Audit every conversation in columns ``turn``, ``role`` and ``text``, and repair it.

    Returns the audits, one row for each id, and the repaired turns (id, place from 1, role, text), where the turns of a
    conversation lie together in one partition, in order. Turns are taken by number, nulls first, then by role and text. A null
    role or text counts as one blank; turns with a null id take no part. A turn's first fault counts: blank,
    duplicate (an earlier one has its role and text) or truncated (no sentence end). Blank and duplicate turns are always deleted.

    Texts are sorted on disk where they exceed memory. What one task holds of a conversation in memory is its runs and its
    audit, a letter for each turn, however long the texts are.
    """
    spark = turns.sparkSession
    blank = F.lit(" ")
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    paths = [work_dir(spark, name) for name in ("judged-turns", "conversation-audits")]
    _judge(rows).write.parquet(paths[0])
    judged = spark.read.parquet(paths[0])
    audit_conversations(judged).write.parquet(paths[1])
    audits = spark.read.parquet(paths[1])
    none = F.lit(None).cast("string")
    both = audits.select("id", F.lit(0).cast("long").alias("place"), "audit", none.alias("role"), none.alias("text")).union(
        judged.select("id", "place", none, "role", "text"))
    kind = judged.schema["id"].dataType.simpleString()
    return audits, both.repartition("id").sortWithinPartitions("id", "place").mapInArrow(_apply, f"id {kind}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, kind = None, None, None
    for batch in batches:
        done, kind = [], batch["id"].type
        for owner, place, role, text in zip(*(batch[c].to_pylist() for c in ("id", "place", "role", "text")), strict=True):
            if place == 1:
                done += [(current, digest.hexdigest())] if digest else []
                current, digest = owner, sha256()
            digest.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of ``repair_conversations``, as lines of role:text; one without turns has no row."""
    return repaired.mapInArrow(_digest, f"id {repaired.schema['id'].dataType.simpleString()}, sha256 string")
