"""Corpus operators against plain Python on small tables with nulls, empty and long texts, ties and repeated rows."""

import hashlib
import pickle
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tripscope.llm import components, hashing, language_id, licences, pieces, repeats, similar_texts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed: int = 3, n: int = 60) -> list[tuple[int, str | None]]:
    """Made-up documents: random words, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(60)]
    rows, base = [], [rng.choice(words) for _ in range(120)]
    for i in range(n):
        if i % 3 == 0:  # near copies with a few words changed
            text = list(base)
            for _ in range(rng.randint(0, 6)):
                text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = [rng.choice(words) for _ in range(rng.randint(0, 80))]
            if i % 5 == 0:
                text[10:10] = passage
        rows.append((i * 2, " ".join(text)))
    odd = [None, "", "  \n ", "one", "two words", "Two\tWORDS", "é x " * 20, "same words " * 5000, "same words " * 5000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "note", 7) for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, component_id int")


def test_word_hashes_follow_words():
    texts = ["a b", None, "", "b", "  A\x0bb\n", "ab", "a" * 5000 + " b"]
    hashes, firsts = hashing.word_hashes(pa.array(texts, pa.string()))
    assert np.diff(firsts).tolist() == [len(WORD.findall(t or "")) for t in texts]
    words = [w for t in texts for w in WORD.findall(t or "")]
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words)) == len(set(hashes.tolist()))
    folded, _ = hashing.word_hashes(pa.array(["A b", "a B"]), fold_case=True)
    assert folded[0] == folded[2] and folded[1] == folded[3]


def test_repeats_match_brute_force(spark, docs):
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    rows = dict(_texts())
    words = {i: WORD.findall(t or "") for i, t in rows.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    assert len(got) == len(rows)
    for i, own in words.items():
        gone = [False] * len(own)
        for k in range(len(own) - 12):
            if first[tuple(own[k:k + 13])] < i:
                gone[k:k + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), sum(gone))
        assert got[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        assert sum(s["end"] - s["start"] for s in got[i]["removed_spans"]) == sum(gone)
        assert got[i]["kept_text"] == (kept if any(gone) else rows[i])


def test_windows_take_little_memory_at_a_time(monkeypatch):
    monkeypatch.setattr(hashing, "_powers", {})
    rng = random.Random(1)
    text = " ".join(str(rng.randrange(10**5)) for _ in range(700))
    batch = pa.RecordBatch.from_arrays([pa.array([text] * 1500)], ["text"])  # 6 MB
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part, *_ in repeats._hashed_slices([batch], "text", repeats.WINDOW_WORDS))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1500
    assert peak < 40e6


def test_rows_without_an_id_lose_nothing(spark):
    text = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in repeats.remove_repeats(df).collect()) == [0, 0, 20, 20]
    groups = sorted(similar_texts.similar_documents(df).collect(), key=lambda r: r["id"] or 0)
    assert [r["component_id"] for r in groups] == [None, 1, 1, 1]
    empty = df.limit(0)
    assert repeats.remove_repeats(empty).count() == similar_texts.similar_documents(empty).count() == 0


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_similar_documents_match_brute_force(spark, docs, shingle, percent):
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_documents(docs, shingle=shingle, percent=percent).collect()}
    sets = {}
    for i, t in _texts():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (7, 7), (51, 50)], "a long, b long")
    got = defaultdict(set)
    for r in components.connected_components(links).collect():
        got[r["component"]].add(r["id"])
    assert {k: v | {k} for k, v in got.items()} == {1: set(range(1, 41)), 50: {50, 51}}


def test_languages_of_held_out_texts(spark):
    # Made-up training texts in two languages.
    rows = [(i, " ".join(random.Random(i).choices(pool, k=12)), lang) for i in range(200)
            for lang, pool in [("en", ["the", "and", "with", "this", "which"]), ("de", ["der", "und", "nicht", "über", "schön"])][i % 2:i % 2 + 1]]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(train)
    odd = spark.createDataFrame([("Nicht ÜBER und", 1.5), ("with which", 2.5), ("123 !?", 0.5), ("", 0.0), (None, None)], "text string, score double")
    got = language_id.identify_languages(odd, model).collect()
    assert [r["lang_pred"] for r in got] == ["de", "en", "und", "und", "und"]
    assert all(0.5 < r["score"] <= 1 for r in got[:2]) and [r["score"] for r in got[2:]] == [0, 0, 0]
    nothing = language_id.fit_languages(train.where("false"))
    assert {r["lang_pred"] for r in language_id.identify_languages(odd, nothing).collect()} == {"und"}


def test_licence_notices_match_a_direct_dice(spark):
    lines = ["Licensed under the Apache License, Version 2.0.", "licensed under the apache licence version 2.0", "x " * 300, "Released under the MIT License",
             "This work is licensed under the GNU General Public License, version 3.", "", "MIT"]
    df = spark.createDataFrame([(1, "\r\n".join(lines), 1), (2, None, 2), (3, "", 3)], "doc_id long, text string, licences int")
    got = {r["doc_id"]: [(f["line"], f["licence"], round(f["dice"], 6)) for f in r["licences"]] for r in licences.scan_licences(df, least_dice=0.6).collect()}

    def pairs(text):
        w = re.findall(r"(?:[^\W_]|\.(?=\d))+", text.lower())
        return set(zip(w, w[1:], strict=False))

    want = []
    for i, line in enumerate(lines, 1):
        scores = [(2 * len(pairs(line) & pairs(n)) / max(1, len(pairs(line)) + len(pairs(n))), -k, name) for k, (name, n) in enumerate(licences.NOTICES)]
        dice, _, name = max(scores)
        if dice >= 0.6:
            want.append((i, name, round(dice, 6)))
    assert got == {1: want, 2: [], 3: []} and len(want) >= 4


def test_licences_across_lines_and_within_prose(spark):
    texts = dict(licences.licence_texts())
    rows = [("MIT", 3, "Copyright (c) 2031 Some Body\n\n" + texts["MIT"]), ("BSD-2-Clause", 1, texts["BSD-2-Clause"]), ("BSD-3-Clause", 1, " ".join(texts["BSD-3-Clause"].split())),
            ("GPL-3.0", 1, texts["GPL-3.0"].lstrip()), ("GPL-2.0", 2, "Intro.\n" + texts["GPL-2.0"].lstrip()), ("MIT", 1, "The MIT License (MIT)"),
            ("GPL-3.0", 2, "Notes.\nThis work is licensed under the GNU General\nPublic License, version 3. More follows here."),
            ("CC-BY-NC-4.0", 1, "Licensed under CC BY-NC 4.0, see the file LICENSE for details."),
            ("Apache-2.0", 1, licences.HEADERS[0][1].replace(". ", ".\n")), (None, 0, "A licence to print money, they said, under the general public. " * 9)]
    df = spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "doc_id int, text string")
    got = {r["doc_id"]: [(f["licence"], f["line"]) for f in r["licences"]] for r in licences.scan_licences(df).collect()}
    assert got == {i: [(name, line)] if name else [] for i, (name, line, _) in enumerate(rows)}


def test_toxicity_chain_on_held_out_texts(spark):
    # Made-up words stand for abuse; rude texts are usually toxic as well.
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        words = rng.choices([f"w{k}" for k in range(300)], k=30)
        rude, toxic = i % 3 == 0, i % 6 == 0
        rows.append((i, " ".join(words + ["Blarg!"] * rude + ["zonk,"] * toxic), int(rude), int(toxic) if i % 50 else None))
    table = spark.createDataFrame(rows, "doc_id long, text string, rude int, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 800").select("doc_id", "rude", "toxic"), ["rude", "toxic"])
    scored = toxicity.predict_toxicity(table, model).where("doc_id >= 800 AND toxic IS NOT NULL").collect()
    assert np.mean([(r["toxic_probability"] >= 0.5) == bool(r["toxic"]) for r in scored]) > 0.98
    assert np.mean([(r["rude_probability"] >= 0.5) == bool(r["rude"]) for r in scored]) > 0.98
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(r["toxic_probability"] < 0.5 for r in toxicity.predict_toxicity(odd, model).collect())
    one_sided = toxicity.fit_toxicity(table, table.selectExpr("doc_id", "0 AS rude"), ["rude"])
    assert toxicity.predict_toxicity(odd, one_sided).first()["rude_probability"] < 0.01


def _edited_copies(rng: random.Random, n: int) -> list[list[str]]:
    """Made-up copies of one text that drift apart, so that some are like others but not like the first, and copies of that drift."""
    text = [f"w{rng.randrange(5000)}" for _ in range(150)]
    out = [text]
    while len(out) < n:
        edited = list(rng.choice(out[-4:] if len(out) % 3 else out[:1]))
        for k in range(7 if len(out) % 9 == 0 else 1):  # a large edit starts a group of its own
            edited[rng.randrange(150)] = f"x{len(out)}.{k}"
        out.append(edited)
    return out


@pytest.mark.parametrize("level", [1, 13])
def test_large_groups_lose_no_link_across_blocks(spark, monkeypatch, level):
    monkeypatch.setattr(similar_texts, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(similar_texts, "COMMON_LEVEL", level)
    rng = random.Random(level)
    rows = [(i, " ".join(t)) for i, t in enumerate(_edited_copies(rng, 90) + _edited_copies(rng, 40))]
    got = {r["id"]: r["component_id"] for r in similar_texts.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2, percent=92).collect()}
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(20):
        for i in sets:
            root[i] = min(root[j] for j in sets if 100 * len(sets[i] & sets[j]) >= 92 * len(sets[i] | sets[j]))
    assert got == root and len(set(root.values())) > 2


def test_documents_of_other_sizes_do_not_meet(spark):
    """Sets that share enough tokens, but could not be similar whatever else they hold, are never compared."""
    sizes = {1: 100, 2: 90, 3: 50, 4: 200, 5: 179}
    sets = spark.createDataFrame([(i, n, 1, [7, 8], 2) for i, n in sizes.items()], "id long, n long, need long, prefix array<long>, rare int")
    assert {r["id"] for r in similar_texts._meetings(sets, 90).collect()} == {1, 2}


def test_whole_sets_are_compared_only_where_outlines_are_alike(spark):
    """Documents that meet by a chance passage part again; near copies stay together, also where their outlines differ in length."""
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(30)]
    texts = {i: passage + [f"w{rng.randrange(5000)}" for _ in range(470 + 3 * i)] for i in range(12)}
    texts[12] = texts[0] + [f"x{i}" for i in range(20)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "id long, text string")
    signed = similar_texts._signatures(docs, 3, 90)
    assert signed.select("outline").rdd.map(lambda r: len(r[0])).distinct().count() == 2
    meetings = signed.selectExpr("0L AS place", "id", "n").localCheckpoint()
    assert {tuple(r) for r in similar_texts._likely_groups(signed, meetings, 90).collect()} == {(0, 0), (0, 12)}


def test_a_sent_piece_model_leaves_its_kept_pairs_behind():
    model = pieces.load_piece_model()
    texts = pa.array(["The weather was made up for this test.", None, "", "Été à Köln"])
    before = pieces.encode_texts(model, texts)
    sent = pickle.dumps(model)
    assert len(sent) < 10_000_000
    assert pieces.encode_texts(pickle.loads(sent), texts).equals(before)
