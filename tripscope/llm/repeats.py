"""Removal of passages that an earlier document already holds.

Every window of ``window`` words names one of the short word
sequences inside it, that with the smallest hash, as its anchor. Two equal
windows name the same anchor, so only documents that share an anchor can share
a window, and most anchors occur in one document and are dropped at once.
Exact copies of whole texts are settled before, by their digest. Windows around the shared
anchors are matched by their hashes, so no pairs of documents are formed, whose number would grow with
the square of how often a passage occurs; runs of matching windows make up the maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from tripscope.llm.frames import unused_name, without
from tripscope.llm.hashing import HASHED_BYTES, sequence_hashes, sliding_minimum, text_slices, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor and text index of every window, and the first word of each text."""
    words, firsts = word_hashes(texts)
    anchor = min(ANCHOR_WORDS, window)
    hashes = sequence_hashes(words, window)
    anchors = sliding_minimum(sequence_hashes(words, anchor), window - anchor + 1)[:len(hashes)]
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))[:len(hashes)]
    whole = np.arange(len(hashes)) + window <= firsts[owner + 1]
    return hashes[whole].view(np.int64), anchors[whole].view(np.int64), owner[whole], firsts


def _hashed_slices(batches: Iterable[pa.RecordBatch], text_col: str, window: int) -> Iterator[tuple]:
    """All rows, a few at a time, each time with what :func:`_windows` finds in their texts."""
    for batch in batches:
        for part in text_slices(batch, text_col, HASHED_BYTES):
            yield part, *_windows(part[text_col], window)


def _distinct_in_text(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]


def _listed(lists: pa.Array, values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each value stands in the list of the text it belongs to."""
    found = np.zeros(len(values), dtype=bool)
    bounds = np.searchsorted(owner, np.arange(len(lists) + 1))
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    for i in np.flatnonzero(lengths):
        at = slice(bounds[i], bounds[i + 1])
        found[at] = np.isin(values[at], lists[int(i)].values.to_numpy())
    return found


def _copied(part: pa.RecordBatch, text_col: str, digests: str) -> np.ndarray:
    """Whether each text is an exact copy of that of a document with a smaller id."""
    copied = np.zeros(part.num_rows, dtype=bool)
    for i in np.flatnonzero(part[digests].is_valid()):
        text = part[text_col][int(i)].as_py()
        copied[i] = text is not None and hashlib.md5(text.encode()).hexdigest() in part[digests][int(i)].as_py()
    return copied


def _exact_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digests): the texts of each id that a smaller id also has."""
    digests = docs.select(F.col(id_col).cast("long").alias("id"), F.md5(text_col).alias("digest")).dropna()
    first = digests.groupBy("digest").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    return digests.join(first, "digest").where("lo < id").groupBy("id").agg(F.collect_set("digest").alias("digests"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Cut from every text the passages of ``window`` words or more that a document with a smaller id also holds.

    Keeps all rows and columns and adds

    * ``n_words``, ``n_removed``: words of the text and how many of them were cut,
    * ``removed_spans``: the maximal repeats as (start, end) word positions,
    * ``kept_text``: the text itself where nothing was cut, else the kept words joined by one space,
    * ``kept_sha256``: SHA-256 of all kept words joined by one space.

    Columns of those names are replaced. A null text has no words and a null
    ``kept_text``. A row with a null id loses nothing and is nobody's source.
    Rows that share an id are judged one by one and never against each other.
    Equality of windows is equality of their 64-bit hashes.
    """
    docs = without(docs, "n_words", "n_removed", "removed_spans", "kept_text", "kept_sha256")
    names = docs.columns
    key, copies, listed = (unused_name(docs, f"repeat_{x}") for x in ("id", "copies", "hashes"))
    schema = T.StructType([*docs.schema.fields, *T.DataType.fromDDL(
        "n_words long, n_removed long, removed_spans array<struct<start:int,end:int>>,"
        " kept_text string, kept_sha256 string").fields])

    def with_lists(frame: DataFrame, lists: DataFrame, name: str) -> DataFrame:
        """All passes join the same rows on the same key, so the texts are shuffled once."""
        return frame.join(lists.toDF(key, name), F.col(id_col).cast("long") == F.col(key), "left").drop(key)

    def distinct(part: pa.RecordBatch, values: np.ndarray, owner: np.ndarray, name: str) -> pa.RecordBatch:
        """(value, id) once for each text that is no copy and has an id."""
        sources = part[id_col].is_valid().to_numpy(zero_copy_only=False) & ~_copied(part, text_col, copies)
        values, owner = _distinct_in_text(values[sources[owner]], owner[sources[owner]])
        return pa.RecordBatch.from_arrays([pa.array(values), part[id_col].cast(pa.int64()).take(pa.array(owner))], [name, "id"])

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, anchors, owner, _ in _hashed_slices(batches, text_col, window):
            yield distinct(part, anchors, owner, "anchor")

    def windows_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, anchors, owner, _ in _hashed_slices(batches, text_col, window):
            near = _listed(part[listed], anchors, owner)
            yield distinct(part, hashes[near], owner[near], "window")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for part, hashes, _, owner, firsts in _hashed_slices(batches, text_col, window):
            gone = _listed(part[listed], hashes, owner) | _copied(part, text_col, copies)[owner]
            inner = np.arange(len(hashes)) - np.searchsorted(owner, owner)
            at = (firsts[owner] + inner)[gone]
            edge = np.zeros(firsts[-1] + 1, dtype=np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + window, -1)
            covered = np.cumsum(edge)[:-1] > 0
            n_removed, spans, kept, digests = [], [], [], []
            for i, text in enumerate(part[text_col].to_pylist()):
                words = (text or "").encode().split()
                here = covered[firsts[i]:firsts[i + 1]]
                cut_words = int(here.sum())
                if cut_words:
                    words = list(compress(words, ~here))
                    turns = np.flatnonzero(np.diff(here, prepend=False, append=False))
                    spans.append([{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2], strict=True)])
                else:
                    spans.append([])
                joined = b" ".join(words)
                kept.append(joined.decode() if cut_words else text)
                n_removed.append(cut_words)
                digests.append(hashlib.sha256(joined).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*(part[n] for n in names), pa.array(np.diff(firsts), pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(spans, pa.list_(span)), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
                [f.name for f in schema])

    marked = with_lists(docs, _exact_copies(docs, id_col, text_col), copies)
    anchors = marked.mapInArrow(anchors_of, "anchor long, id long")
    shared = anchors.groupBy("anchor").count().where("count > 1")
    seeds = anchors.join(shared.select("anchor"), "anchor").groupBy("id").agg(F.collect_list("anchor"))
    windows = with_lists(marked, seeds, listed).mapInArrow(windows_at, "window long, id long")
    earlier = windows.groupBy("window").agg(F.min("id").alias("lo"), F.count("*").alias("n")).where("n > 1")
    found = (windows.join(earlier.select("window", "lo"), "window").where("lo < id")
             .groupBy("id").agg(F.collect_list("window")))
    return with_lists(marked, found, listed).mapInArrow(cut, schema)


def run_remove_repeats(spark, data_dir: str) -> DataFrame:
    """Words kept of each document once passages of earlier documents are cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
