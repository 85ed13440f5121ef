"""Piece encoding, vector search, fingerprints, archives and mixing."""

import gzip
import os
import random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripscope.llm import fingerprints, mixing, pieces, top_products, warc
from tripscope.session import work_dir

# Made-up texts with every kind of white space, unknown characters and very long words.
ODD_TEXTS = ["", " ", "  a", "a  b\n c\t d  ", "aaaaaaa", "naïve 日本語 🙂🙂 x", "\x00\x01", "-----=====", " " * 9, " " * 40 + "x", "a" * 300,
             "The quick brown fox, 1234567890.", "internationalisation's über-Größe"]


def _library_and_model(tmp_path, kind: int, byte_fallback: bool):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = kind, byte_fallback
    if not byte_fallback:
        for piece in proto.pieces:
            if piece.type == pieces.BYTE:
                piece.type = pieces.UNUSED
    path = tmp_path / "pieces.model"
    path.write_bytes(proto.SerializeToString())
    return sentencepiece.SentencePieceProcessor(model_file=str(path)), pieces.load_piece_model(str(path))


@pytest.mark.parametrize("kind", [1, 2])
def test_piece_ids_equal_those_of_the_library(tmp_path, kind):
    library, model = _library_and_model(tmp_path, kind, byte_fallback=True)
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice("aberstnio  .é\n") for _ in range(rng.randint(1, 60))) for _ in range(300)]
    ids = pieces.encode_texts(model, pa.array(texts))
    if kind == 2:
        assert ids.to_pylist() == library.encode(texts)
    else:  # several segmentations can share the best total score
        score = lambda found: sum(library.get_score(i) if not library.is_byte(i) else 0 for i in found)
        assert [score(x) for x in ids.to_pylist()] == pytest.approx([score(x) for x in library.encode(texts)])
    assert pieces.decode_ids(model, ids).to_pylist() == texts


def test_encoding_keeps_rows_and_nulls(spark):
    model = pieces.load_piece_model()
    df = spark.createDataFrame([(1, None), (2, ""), (3, "Hello there"), (3, "Hello there")], "piece_ids long, text string").withColumnRenamed("piece_ids", "n")
    got = pieces.decode(pieces.encode(df, model), model).orderBy("n").collect()
    assert [r["decoded_text"] for r in got] == [None, "", "Hello there", "Hello there"] and got[0]["piece_ids"] is None and got[1]["piece_ids"] == []


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 40)  # several buckets and query blocks from a small table
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.floor(rng.normal(size=6) * 5 * (1 + i % 7))]) for i in range(300)]
    rows += [(300 + i, rows[9][1]) for i in range(30)]  # ties
    odd = [(901, None), (902, [1.0, None]), (903, [float("nan")]), (904, [float("inf")]), (None, [1.0]), (905, [3.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_products.top_products(df, df.where("vec_id % 3 = 0")).collect())
    usable = [(i, np.pad(v, (0, 6 - len(v)))) for i, v in [*rows, odd[-1]]]
    want = []
    for q, v in usable:
        if q % 3 == 0:
            best = sorted((-float(v @ w), i) for i, w in usable if i != q)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(want)
    few = df.where("vec_id IN (3, 6)")
    assert top_products.top_products(few, few).count() == 2 and top_products.top_products(df.limit(0), df.limit(0)).count() == 0


def test_top_products_beyond_a_row_repeated_over_several_buckets(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 20)
    # The query's own copies fill the middle buckets; its best matches beside five long rows are the shortest rows.
    long = [(i, [4.0, 100.0 + i]) for i in range(40)]
    short = [(1000 + i, [5.0 + i / 64, 0.0]) for i in range(60)]
    df = spark.createDataFrame(long + [(500, [20.0, 0.0])] * 200 + short, "vec_id long, embedding array<double>")
    got = [tuple(r)[1:] for r in top_products.top_products(df, df.where("vec_id = 500").limit(1)).orderBy("rank").collect()]
    assert got == [(k + 1, 1059 - k, 20 * (5 + (59 - k) / 64)) for k in range(5)]


@pytest.mark.parametrize("width", [3, 40])
def test_best_of_a_block_for_any_floor(monkeypatch, width):
    monkeypatch.setattr(top_products, "QUERIES_AT_ONCE", 7)  # several batches from a small table
    rng = np.random.default_rng(8)
    rows, asked = np.floor(rng.normal(size=(200, width)) * 9), np.floor(rng.normal(size=(60, width)) * 9)
    rows[::5], rows[150:170], asked[7] = asked[:40] + (rng.random((40, width)) < 0.1), rows[3], 0  # near matches, ties and a query of zeros
    ids, own = rng.integers(0, 150, 200), np.arange(60) * 2  # some ids come twice, some belong to queries
    scores = asked @ rows.T
    floors = np.where(rng.random(60) < 0.3, -np.inf, np.sort(scores, axis=1)[np.arange(60), rng.integers(150, 200, 60)])
    table = lambda vectors, **columns: pa.table({**columns, "vector": pa.array(vectors.tolist())})
    got = top_products._best_of_block(4)(table(rows, id=ids), table(asked, id=own, floor=floors))
    want = [(q, i, -s) for q, floor, row in zip(own, floors, scores) for s, i in sorted((-s, i) for s, i in zip(row, ids) if i != q and s >= floor)[:4]]
    assert sorted(zip(*(got[c].to_pylist() for c in ("query_id", "id", "score")))) == sorted(want)
    assert top_products._best_of_block(4)(table(rows[:2], id=ids[:2]), table(asked[:1], id=ids[:1], floor=np.array([-np.inf]))).num_rows == (ids[0] != ids[1])


def test_vectors_are_worked_out_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def counted(vector):
        calls.add(1)
        return vector

    rows = [(i, [float(i), 1.0]) for i in range(1, 20)] + [(20, None), (21, [float("nan")]), (22, [None]), (23, [float("-inf")]), (24, []), (25, [1e200, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products.top_products(df.select("vec_id", counted("embedding").alias("embedding")), df.where("vec_id IN (1, 21, 24)"), k=3)
    got = sorted((r["query_id"], r["rank"], r["id"]) for r in found.collect())
    assert got == [(1, 1, 25), (1, 2, 19), (1, 3, 18), (24, 1, 1), (24, 2, 2), (24, 3, 3)] and calls.value == len(rows)


def test_fingerprints(spark):
    rng = random.Random(4)
    text = [f"word{rng.randrange(999)}" for _ in range(200)]
    near = text[:190] + [f"changed{i}" for i in range(10)]
    far = [f"other{rng.randrange(999)}" for _ in range(200)]
    rows = [(1, " ".join(text)), (2, " ".join(text)), (3, " ".join(near)), (4, " ".join(far)), (5, None), (6, ""), (7, "one")]
    got = {r["id"]: r["fingerprint"] for r in fingerprints.fingerprints(spark.createDataFrame(rows, "id long, text string"), ["id"]).collect()}
    differ = lambda a, b: ((got[a] ^ got[b]) & (2**64 - 1)).bit_count()
    assert differ(1, 2) == 0 and differ(1, 3) < 14 < 20 < differ(1, 4) and got[5] == got[6] == 0 != got[7]


def test_near_fingerprints_match_brute_force(spark):
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values for k in (1, 3, 4)]
    signed = [v - 2**64 if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "fingerprint long")
    got = {tuple(r) for r in fingerprints.near_fingerprints(df, df).collect()}
    assert got == {(a, b) for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_archives_round_trip(spark):
    pages = [(5, "http://a/ä b", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://c", None), (8, "http://d", ""), (7, "x", "y\r\n\r\n" * 9), (None, "n", "n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "archive-test")
    index = warc.normalise_archives(warc.write_archives(df, f"{folder}/streams"), f"{folder}/members")
    got = {r["record_id"]: r for r in warc.read_records(index).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 8: ("response", None), 9: ("revisit", 8), 7: ("response", None)}
    assert bytes(got[7]["payload"]) == b"y\r\n\r\n" * 9 and got[5]["payload_bytes"] == len("<p>é</p>".encode()) and got[5]["url"] == "http://a/%C3%A4%20b"
    row = index.where("record_id LIKE '%:7>'").first()
    with open(urlparse(row["archive"]).path, "rb") as file:  # a record can be read on its own
        file.seek(row["offset"])
        assert gzip.decompress(file.read(row["length"])).startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_mixing_meets_its_targets(spark):
    # Made-up domains, each with words of its own; a third of the documents are labelled.
    rng = random.Random(8)
    pools = {"news": ["vote", "mayor", "press"], "code": ["loop", "stack", "null"], "mail": ["dear", "regards", "invite"]}
    rows = []
    for i in range(900):
        domain = ["news", "news", "code", "news", "mail", "news"][i % 6]
        rows.append((i, " ".join(rng.choices(pools[domain] + ["the"], k=rng.randint(5, 60))), domain))
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, rate string")
    labelled = table.where("doc_id div 6 % 3 = 0 AND doc_id < 5000").select("doc_id", F.col("rate").alias("domain"))
    weights = {"news": 0.3, "code": 0.5, "mail": 0.2}
    mixed = mixing.mix_domains(table, labelled, weights).collect()
    total = np.sum([r["n_tokens"] for r in mixed])
    shares = np.sum([np.array(r["posteriors"]) * r["n_tokens"] * r["rate"] for r in mixed], axis=0) / total
    assert len(mixed) == 902 and shares == pytest.approx(list(weights.values()), abs=0.001)
    assert all(r["rate"] >= 0 and abs(r["copies"] - r["rate"]) < 1 for r in mixed)
    assert all(sum(r["posteriors"]) == pytest.approx(1) for r in mixed)
    kept = mixing.mix_domains(table, labelled, weights, least_rate=1.0, growth=2.0).collect()
    assert min(r["copies"] for r in kept) >= 1
    assert mixing.mix_domains(table.limit(0), labelled.limit(0), weights).count() == 0


def test_mixing_stays_near_targets_out_of_reach(spark):
    # Every document has to stay, so the second domain cannot fall to a hundredth of 1.2 times the tokens.
    docs = spark.createDataFrame([(10, [0.9, 0.1])] * 50 + [(10, [0.2, 0.8])] * 50, "n_tokens long, posteriors array<double>")
    rates = [r["rate"] for r in docs.withColumn("rate", mixing.fit_rates(docs, [0.99, 0.01], least_rate=1.0, growth=1.2)).collect()]
    closest = (0.45 * (1.188 - 0.1) + 0.05 * (0.012 - 0.4)) / (0.45**2 + 0.05**2)  # least squares over the rate of the first half
    assert sorted(rates) == pytest.approx([1.0] * 50 + [closest] * 50, abs=0.001)


def test_the_mixing_stage_reaches_its_token_shares(spark, sf_dir):
    import corpus_pipeline

    labels = mixing.label_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    others = labels.where("domain <> 'good'").select("doc_id", F.lit(True).alias("other"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")  # without a third of the good ones, the shares are off
    docs = docs.join(others, "doc_id", "left").where("other OR doc_id % 3 > 0").select(*docs.columns)
    copies = corpus_pipeline.mix_to_target_shares(spark, docs, sf_dir).groupBy("doc_id").count()
    rows = mixing.domain_posteriors(docs, labels, list(corpus_pipeline.TOKEN_SHARES)).join(copies, "doc_id", "left").collect()
    tokens = np.array([np.array(r["posteriors"]) * r["n_tokens"] for r in rows])
    before, after = tokens.sum(axis=0), np.array([r["count"] for r in rows]) @ tokens
    miss = lambda found: np.abs(found / found.sum() - list(corpus_pipeline.TOKEN_SHARES.values())).sum()
    assert miss(after) < miss(before) / 2 and all(r["count"] >= 1 for r in rows)


def test_stages_keep_the_columns_of_documents(spark, sf_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id < 150")
    for name, stage in corpus_pipeline.STAGES:
        columns, path = docs.columns, work_dir(spark, "stage-test")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.count() > 100 and (docs.columns == columns or name == corpus_pipeline.STAGES[-1][0])
    assert docs.where("n_pieces <> size(piece_ids)").isEmpty()


def test_stages_take_empty_and_null_documents(spark, sf_dir):
    import corpus_pipeline

    schema = spark.read.parquet(f"{sf_dir}/documents.parquet").schema
    text = "some words that are long enough to look like a text of their own"
    odd = [(None, text, "en", None, None), (1, None, None, "s", 0), (2, "", "en", "s", 0), (3, text, "en", None, 5), (3, text, "en", None, 5)]
    for rows in ([], odd):
        docs = spark.createDataFrame(rows, schema)
        for _, stage in corpus_pipeline.STAGES:
            path = work_dir(spark, "stage-odd")
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
        assert docs.count() == (3 if rows else 0)


def test_empty_pages_and_labels(spark):
    from tripscope.llm import toxicity

    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = work_dir(spark, "archive-empty")
    assert warc.read_records(warc.normalise_archives(warc.write_archives(pages, f"{folder}/a"), f"{folder}/b")).count() == 0
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert toxicity.predict_toxicity(docs, model).first()["toxic_probability"] < 0.01


def test_buckets_are_copied_only_to_queries_that_reach_them(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=4) * 1.02**i, 3)]) for i in range(1000)]  # lengths differ widely
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sizes, joined = [], top_products.bounded_broadcast
    monkeypatch.setattr(top_products, "bounded_broadcast", lambda pairs, most: sizes.append(pairs.count()) or joined(pairs, most))
    got = sorted(tuple(r)[:3] for r in top_products.top_products(df, df).collect())
    points = np.array([v for _, v in rows])
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert got == sorted((q, k + 1, int(i)) for q in range(1000) for k, i in enumerate(np.argsort(-scores[q], kind="stable")[:5]))
    assert sizes[0] < 20 * 19 / 3
