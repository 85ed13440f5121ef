"""Conversation repair, centroid clustering and packing against plain Python."""

import json
import os
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm import centroids, conversations, packing

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def _cheapest(turns: list[str]) -> tuple[int, str]:
    """The least (cost, edits) over every way to edit each turn, with up to two insertions before each and at the end."""
    best = (99, "")
    ways = [("", "")] + [("I" * n, "".join(p)) for n in (1, 2) for p in product("ua", repeat=n)]

    def go(i, cost, edits, roles):
        nonlocal best
        if cost > best[0] or not re.fullmatch(r"s?(ua)*u?", roles):
            return
        for marks, added in ways:
            if i == len(turns):
                if WELL_FORMED.fullmatch(roles + added):
                    best = min(best, (cost + 3 * len(marks), edits + marks))
                continue
            role, fault = turns[i]
            more = 3 * (fault == "t")
            now, done, paid = roles + added, edits + marks, cost + 3 * len(marks)
            go(i + 1, paid + 4, done + "D", now)
            if fault not in "bd":
                go(i + 1, paid + more, done + "K", now + role)
                for other in "ua":
                    go(i + 1, paid + 3 + more, done + "R", now + other)

    go(0, 0, "", "")
    return best


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = np.random.default_rng(3)
    kinds = [r + f for r in "suao" for f in "-tbd"]
    for _ in range(150):
        turns = [kinds[i] for i in rng.choice(len(kinds), rng.integers(0, 5), p=None)]
        runs = []
        for t in turns:
            if runs and runs[-1][0] == t:
                runs[-1] = (t, runs[-1][1] + 1)
            else:
                runs.append((t, 1))
        assert conversations.cheapest_edits(runs) == _cheapest(turns), turns


@pytest.mark.parametrize("kind", ["u-", "ut", "a-", "s-", "o-", "ub"])
def test_long_runs_equal_single_turns(kind):
    for n in (7, 2500):
        assert conversations.cheapest_edits([("s-", 1), (kind, n), ("a-", 2)]) == conversations.cheapest_edits([("s-", 1)] + [(kind, 1)] * n + [("a-", 2)])


def test_conversations_with_every_fault(spark):
    # Made-up chats: a repeated question, a cut-off answer, a blank turn, missing numbers, null values and an unknown role.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "user", "Why?"), (1, 5, "assistant", "Becau"),
            (2, None, "user", "Hi!"), (2, None, "user", "Hi!"), (2, 3, None, "What now?"),
            (3, 0, "assistant", None), (None, 0, "user", "Lost."), (4, 0, "user", "A?"), (4, 1, "assistant", "B. \n")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, place string")
    audits, repaired = conversations.repair_conversations(table)
    assert {r["id"]: tuple(r)[1:] for r in audits.collect()} == {
        1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 0, 1, 0, 2, 7, "KDR"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 0, "KK")}
    lines = {1: ["system:Be kind.", "user:Why?", "assistant:Becau"], 2: ["user:Hi!", "assistant:What now?"], 4: ["user:A?", "assistant:B. \n"]}
    assert {r["id"]: r["sha256"] for r in conversations.conversation_digests(repaired).collect()} == {
        i: sha256("\n".join(x).encode()).hexdigest() for i, x in lines.items()}
    audits, repaired = conversations.repair_conversations(table.limit(0))
    assert audits.isEmpty() and conversations.conversation_digests(repaired).isEmpty()


def test_one_long_conversation_is_repaired_across_batches(spark):
    turns = spark.range(30_000).select(F.lit(7).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                       F.concat(F.lit("Line "), F.col("id").cast("string"), F.lit(".")).alias("text"))
    audits, repaired = conversations.repair_conversations(turns)
    assert audits.first()["cost"] == 3 * 15_000
    edits = audits.first()["audit"]
    assert edits.count("K") + edits.count("R") == 30_000 and "D" not in edits
    ends = repaired.agg(F.count("*"), F.count_if(F.expr("role = IF(place % 2 = 1, 'user', 'assistant')")), F.max("place")).first()
    assert ends[0] == ends[1] == ends[2] == 30_000 + edits.count("I")


def _plain_clusters(rows, starts, rounds):
    points, centres = np.array([v for _, v in rows], dtype=object), [list(s) for s in starts]
    assign = lambda: [min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centres)) for p in points]
    for _ in range(rounds):
        owners = [i for _, i in assign()]
        for c in range(len(centres)):
            own = [p for p, o in zip(points, owners) if o == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(rows, assign())), centres


def test_clusters_match_plain_python(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), [int(x) for x in rng.integers(-40, 40, 5) + 60 * (i % 4)]) for i in range(200)]
    rows += [(7, rows[7][1])] * 40 + [(900, [10**7] * 5)]  # repeated rows, and one far away
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>").withColumn("cluster", F.lit("x"))
    starts = [rows[i][1] for i in (3, 3, 10, 11, 50, 61, 62)]  # two starts are equal: the second stays empty
    placed, centres = centroids.cluster_vectors(df, starts, rounds=3)
    want, middle = _plain_clusters(rows, starts, 3)
    assert sorted(tuple(r) for r in placed.collect()) == want and centres == middle
    assert centroids.cluster_vectors(df.limit(0), starts)[0].isEmpty() and centroids.cluster_vectors(df, [])[0].isEmpty()
    same = centroids.cluster_vectors(df, [rows[0][1]] * 3, rounds=0)[0]  # no two pivots differ
    assert {r["cluster"] for r in same.collect()} == {0}


def test_pruning_never_rules_out_the_nearest():
    rng = np.random.default_rng(6)
    rows, around = rng.integers(-300, 300, (500, 64)), rng.integers(-300, 300, (40, 64))
    pivots = centroids.choose_pivots(around)
    cluster, distance = centroids.nearest_centroids(rows, centroids._distances(rows, pivots), pivots, around)
    exact = ((rows[:, None, :] - around[None]) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_packed_documents_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [(1, "one two three"), (2, None), (3, ""), (4, "long words " * 300), (4, "again"), (None, "no id"), (5, "ünï 日本")] * 3
    docs = spark.createDataFrame([(*t, 9) for t in texts], "doc_id long, text string, offset int").repartition(3)
    pieces = packing.pack_documents(docs, file, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    flat, docs_seen = [], []
    for r in rows:
        assert r["sequence_id"] * 64 + r["offset"] == len(flat) and 0 < len(r["ids"]) <= 64 - r["offset"]
        if r["start"] == 0:
            docs_seen.append((r["id"], []))
        assert r["start"] == len(docs_seen[-1][1])
        docs_seen[-1][1].extend(r["ids"])
        assert len(docs_seen[-1][1]) <= r["doc_tokens"]
        flat += r["ids"]
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in texts]
    key = lambda d: (str(d[0]), d[1])
    assert sorted(docs_seen, key=key) == sorted(want, key=key)
    whole = packing.full_sequences(pieces).orderBy("sequence_id").collect()
    assert [x for r in whole for x in r["ids"]] == flat and all(len(r["ids"]) == 64 for r in whole[:-1])
    assert packing.pack_documents(docs.limit(0), file).isEmpty()


def test_token_ids_equal_those_of_the_library():
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)}  x" for c in [*range(0x3100), 0xFEFF, 0x1F642]]
    texts += ["", "we'll DON'T  \n\n x\t", " " * 60_000 + "x", "x" + " \n" * 30_000, "<|endoftext|>"]
    for file in files:
        with open(file, encoding="utf-8") as opened:
            definition = opened.read()
        library = Tokenizer.from_str(definition)
        library.encode_special_tokens = True
        assert (packing._merge_ranks(json.loads(definition)) is None) == ("word" in file)
        assert packing.token_encoder(definition)(texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]
