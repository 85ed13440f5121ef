"""Language identification by naive Bayes over hashed character n-grams.

A model is a small matrix: for each language, the log-probability of every
n-gram bucket. It is learned from labelled documents on the cluster, broadcast,
and applied to whole batches of texts at a time with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tripscope.llm.frames import without
from tripscope.llm.hashing import text_slices

BUCKETS = 1 << 16
TRAINING_ROWS = 50_000
EVIDENCE_GRAMS = 200
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in order, their log priors, and log-probabilities (languages x buckets)."""

    languages: list[str]
    priors: np.ndarray
    grams: np.ndarray


@cache
def _letter_codes() -> np.ndarray:
    """The lower-case code point of every letter; a blank for every other code point."""
    codes = np.full(0x110000, 0x20, dtype=np.uint32)
    for code in range(0x33480):  # no letters are assigned above
        if (char := chr(code)).isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


def _gram_buckets(texts: pa.Array, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of the n-grams that end or centre on each letter, and the number of letters before each text."""
    texts = texts.fill_null("")
    whole = " ".join(["", *texts.to_pylist(), ""])
    codes = _letter_codes()[np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)]
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64) + 1)])
    at = np.flatnonzero(codes != 0x20)
    pairs = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77)
    triples = pairs * np.uint32(0xC2B2AE3D) + codes[at + 1] * np.uint32(0x27D4EB2F) + np.uint32(1)
    return [((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(12)) % np.uint32(buckets)
            for x in (pairs, triples)], np.searchsorted(at, starts)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                  buckets: int = BUCKETS, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn a model from the rows whose label is not null.

    At most about ``training_rows`` rows are read, chosen by a hash of the id
    so that a rerun learns the same model. Without labelled rows the model
    knows no language and calls every text ``und``.
    """
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(id_col).alias("pick"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    share = training_rows / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.pmod("pick", F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                labels = part["label"].dictionary_encode()
                grams, firsts = _gram_buckets(part["text"], buckets)
                of = np.repeat(labels.indices.to_numpy().astype(np.int64), np.diff(firsts)) * buckets
                counts = sum(np.bincount(of + g, minlength=len(labels.dictionary) * buckets) for g in grams)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [labels.dictionary.take(pa.array(seen // buckets)), pa.array(seen % buckets), pa.array(counts[seen])],
                    ["label", "bucket", "n"])

    rows = labelled.select("text", "label").mapInArrow(count, "label string, bucket long, n long")
    table = rows.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    languages = sorted(sizes)
    counts = np.full((len(languages), buckets), 0.1)
    where = np.searchsorted(languages, table["label"].to_numpy()) if languages else []
    counts[where, table["bucket"].to_numpy()] += table["n"].to_numpy()
    shares = np.array([sizes[x] for x in languages], dtype=float)
    return LanguageModel(languages, np.log(shares / shares.sum()),
                         np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       evidence_grams: int = EVIDENCE_GRAMS) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of those names are replaced.

    ``lang_pred`` is the likeliest language (on a tie, the first by name), or
    ``und`` with score 0 where the text is null or has no letter. ``score`` is
    its posterior probability. Neighbouring n-grams overlap, so a long text
    counts as ``evidence_grams`` independent ones at most; a text in two
    languages therefore scores lower than one in a single language.
    """
    docs = without(docs, "lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in text_slices(batch, text_col):
                grams, firsts = _gram_buckets(part[text_col], known.grams.shape[1])
                n = np.diff(firsts)
                fit = np.zeros((len(known.languages), len(n)))
                for k, row in enumerate(known.grams):
                    sums = np.concatenate([[0.0], np.cumsum(sum(row[g] for g in grams), dtype=float)])
                    fit[k] = (sums[firsts[1:]] - sums[firsts[:-1]]) * np.minimum(1, evidence_grams / np.maximum(2 * n, 1))
                    fit[k] += known.priors[k]
                best, top = np.full(len(n), UNKNOWN, dtype=object), np.zeros(len(n))
                if known.languages:
                    likely = fit.argmax(axis=0)
                    odds = np.exp(fit - fit.max(axis=0))
                    best = np.where(n > 0, np.array(known.languages, dtype=object)[likely], UNKNOWN)
                    top = np.where(n > 0, 1 / odds.sum(axis=0), 0.0)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(best, pa.string()), pa.array(top)],
                                                 [*names, "lang_pred", "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *T.DataType.fromDDL("lang_pred string, score double").fields]))


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
