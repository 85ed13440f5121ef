"""Toxicity by a classifier chain.

Categories are predicted one after the other. The linear model of each also
sees the probabilities of the categories before it. While it is trained, these
come from models that have not seen the row (out-of-fold predictions), so it
learns to trust them as far as they will hold on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tripscope.llm.frames import without
from tripscope.llm.hashing import SEPARATORS, text_slices, word_hashes

SLOTS = 1 << 18
FEATURES = 400
FOLDS = 5
TRAINING_ROWS = 20_000
RIDGE = 1.0
LEAST_ROWS = 2  # with a word; rarer ones tell nothing of other texts

#: White space and all ASCII characters that are not letters.
BETWEEN_LETTERS = SEPARATORS | (np.arange(256) < 128) & ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


@dataclass(frozen=True)
class ChainModel:
    """Per category: the hash slots it looks at, their weights, those of the probabilities before it, and the intercept."""

    categories: list[str]
    slots: list[np.ndarray]
    weights: list[np.ndarray]


def _word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash slot of every distinct word, both as written between blanks and as letters only."""
    found = []
    for salt, separators in ((0, SEPARATORS), (1, BETWEEN_LETTERS)):
        hashes, firsts = word_hashes(texts, fold_case=True, separators=separators)
        owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
        found.append(owner * SLOTS + ((hashes >> np.uint64(8 + 18 * salt)) % np.uint64(SLOTS)).astype(np.int64))
    return np.divmod(np.unique(np.concatenate(found)), SLOTS)


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _fit_logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weights, ridge = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], RIDGE)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = _probability(inputs @ weights)
        step = np.linalg.solve((inputs * (p * (1 - p) + 1e-9)[:, None]).T @ inputs + np.diag(ridge), inputs.T @ (labels - p) - ridge * weights)
        weights += step * min(1, 5 / np.abs(step).max(initial=1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _telling_slots(rows: np.ndarray, slots: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The slots whose presence is most surprising, by chi-square, if it had nothing to do with the label."""
    seen, with_label = np.bincount(slots, minlength=SLOTS), np.bincount(slots, labels[rows], SLOTS)
    expected = seen * labels.mean()
    surprise = np.where(seen >= LEAST_ROWS, (with_label - expected)**2 / np.maximum(expected * (1 - labels.mean()), 1e-9), 0)
    return np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])


def _design(rows: np.ndarray, slots: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    at = np.searchsorted(chosen, slots)
    hit = np.flatnonzero(chosen[np.minimum(at, len(chosen) - 1)] == slots)
    table = np.zeros((n, len(chosen)))
    table[rows[hit], at[hit]] = 1
    return table


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text",
                 training_rows: int = TRAINING_ROWS) -> ChainModel:
    """Train a chain on at most ``training_rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has the id and a 0/1 column for each category, to be predicted in the order given.
    Rows with a null label are left out for that category only. A category that is never
    seen with both outcomes is predicted by its overall share.
    """
    labels = labels.where(F.col(id_col).isNotNull()).select(id_col, *(F.col(c).cast("double").alias(f"label{i}") for i, c in enumerate(categories)))
    names = [f"label{i}" for i in range(len(categories))]
    picked = labels.orderBy(F.xxhash64(id_col), id_col, *names).limit(training_rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, slots = _word_slots(part["text"])
                offsets = np.searchsorted(rows, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([part["fold"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(slots, pa.int32())),
                                                  *(part[n] for n in names)], ["fold", "slots", *names])

    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(picked), id_col).select(
        "text", F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(FOLDS)).cast("int").alias("fold"), *names)
    table = sample.mapInArrow(words, T.DataType.fromDDL("fold int, slots array<int>, " + ", ".join(f"{n} double" for n in names))).toArrow()
    lists = table["slots"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int32()))
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    n, folds = table.num_rows, table["fold"].to_numpy()
    rows, slots = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    before, model = np.zeros((n, 0)), ChainModel(categories, [], [])
    for i in range(len(categories)):
        label = table[f"label{i}"].to_numpy().astype(float)
        known = np.isfinite(label)
        share = label[known].mean() if known.any() else 0.0
        if not 0 < share < 1:
            model.slots.append(np.zeros(1, dtype=np.int64))
            model.weights.append(np.append(np.zeros(1 + i), np.log((share + 1e-6) / (1 - share + 1e-6))))
            before = np.column_stack([before, np.full(n, share)])
            continue

        def fit(train: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Words and weights from the given rows alone, and the probability of every row."""
            own = train[rows]
            chosen = _telling_slots((np.cumsum(train) - 1)[rows[own]], slots[own], label[train])
            inputs = np.column_stack([_design(rows, slots, chosen, n), before])
            weights = _fit_logistic(inputs[train], label[train])
            return chosen, weights, _probability(inputs @ weights[:-1] + weights[-1])

        chosen, weights, _ = fit(known)
        model.slots.append(chosen)
        model.weights.append(weights)
        unseen = np.full(n, share)
        for fold in range(FOLDS if i + 1 < len(categories) else 0):
            held = folds == fold
            if (known & ~held).any():
                unseen[held] = fit(known & ~held)[2][held]
        before = np.column_stack([before, unseen])
    return model


def predict_toxicity(docs: DataFrame, model: ChainModel, text_col: str = "text") -> DataFrame:
    """Add ``<category>_probability`` for every category; columns of those names are replaced.

    A null or empty text is judged as a text without words.
    """
    added = [f"{c}_probability" for c in model.categories]
    docs = without(docs, *added)
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                rows, slots = _word_slots(part[text_col])
                before = np.zeros((part.num_rows, 0))
                for chosen, weights in zip(model.slots, model.weights, strict=True):
                    inputs = np.column_stack([_design(rows, slots, chosen, part.num_rows), before])
                    before = np.column_stack([before, _probability(inputs @ weights[:-1] + weights[-1])])
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), *(pa.array(p) for p in before.T)], [*names, *added])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *(T.StructField(a, T.DoubleType()) for a in added)]))


def run_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probabilities that each document is of low quality and toxic, and whether the latter is more likely than not."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    model = fit_toxicity(docs, labels, ["low_quality", "toxic"])
    return predict_toxicity(docs, model).select("doc_id", "low_quality_probability", "toxic_probability", (F.col("toxic_probability") >= 0.5).alias("toxic"))
