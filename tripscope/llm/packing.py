"""Packing tokenised documents into training sequences of one fixed length.

All documents are laid end to end and cut every ``length`` tokens, so only the
very last sequence can stay short. Where a document starts is a prefix sum: its task notes the tokens
before it while tokenising, and the driver adds up one total for each task.
Nothing is shuffled, and a document of any length is cut like the others.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripscope.llm.frames import list_parts
from tripscope.llm.hashing import text_slices
from tripscope.session import work_dir

SEQUENCE_TOKENS = 2048
END_ID = 1


# How byte-level BPE splits a text before merging: contractions, then words, numbers and signs with one blank before them, then white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_BLANK = re.compile(r"\s{50000}")


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """The tokens of a plain byte-level BPE tokenizer as bytes; None if its ids don't follow the order of its merges, or it does more than merge."""
    model, before = definition["model"], definition["pre_tokenizer"] or {}
    plain = (model["type"] == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
             and not any((definition["normalizer"], model.get("dropout"), model.get("ignore_merges"), model.get("continuing_subword_prefix"), model.get("end_of_word_suffix"))))
    if not plain:
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # such files write these bytes as they are, the others from U+0100 on
    letters = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*shown}))}
    special = {t["content"] for t in definition["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return ranks if merged == sorted(merged) and len(ranks) == 256 + len(merged) else None


@lru_cache(maxsize=2)
def token_encoder(definition: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to token ids, as the ``tokenizers`` library gives them without special tokens.

    Plain byte-level BPE runs in ``tiktoken``, which is several times faster and gives equal ids. It can't
    take very long runs of white space; such texts, and other tokenizers, go to the library itself.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True  # a text that spells a special token stays text
    slow = lambda text: library.encode(text, add_special_tokens=False).ids
    ranks = _merge_ranks(json.loads(definition))
    if ranks is None:
        return lambda texts: [slow(t) for t in texts]
    fast = Encoding("merges", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda texts: [slow(t) if len(t) >= 50_000 and LONG_BLANK.search(t) else fast(t) for t in texts]


def tokenise(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """The token ids of every text, ``end_id`` behind them: (id, ids, task, before).

    ``task`` numbers the task that read the document and ``before`` counts the tokens that it had made until then, so
    a stored copy of the result knows the order of its rows. A null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, before = token_encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [np.array([*found, end_id], dtype=np.int32) for found in encoder(part["text"].fill_null("").to_pylist())]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], lists, pa.array(np.full(len(ids), task)), pa.array(before + offsets[:-1])], ["id", "ids", "task", "before"])
                before += int(offsets[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, f"id {kind}, ids array<int>, task long, before long")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut all documents, laid end to end, into sequences of ``length`` tokens.

    Returns a row for each piece of a document that lies in one sequence: (id, start, ids, doc_tokens, sequence_id,
    offset). ``start`` counts the tokens of the document before the piece, ``offset`` those of the sequence. Every
    token, the end token of each document included, lies in exactly one piece. A null or empty text is
    a piece of one end token; repeated rows and null ids are packed like any others, and an empty table gives no row. The
    order of the documents is that in which the tasks read them. Their ids are stored once in the session's shared folder.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "token-ids")
    tokenise(docs, tokenizer_file, id_col, text_col, end_id).write.parquet(path)
    stored = spark.read.parquet(path)
    totals = sorted(tuple(r) for r in stored.groupBy("task").agg(F.max(F.col("before") + F.size("ids"))).collect())  # a row for each task
    first = np.zeros(totals[-1][0] + 1 if totals else 1, dtype=np.int64)
    first[[task for task, _ in totals]] = np.cumsum([0, *(n for _, n in totals)])[:-1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, edges = list_parts(batch["ids"])
            sizes = np.diff(edges)
            begins = first[batch["task"].to_numpy()] + batch["before"].to_numpy()
            pieces = (begins + sizes - 1) // length - begins // length + 1
            owner = np.repeat(np.arange(len(sizes)), pieces)
            window = begins[owner] // length + np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            at = np.maximum(window * length, begins[owner])
            start = at - begins[owner]
            lists = pa.ListArray.from_arrays(pa.array(np.append(edges[owner] + start, edges[-1]), pa.int32()), pa.array(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner)), pa.array(start), lists, pa.array(sizes[owner]), pa.array(window), pa.array(at - window * length)],
                ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = stored.schema["id"].dataType.simpleString()
    return stored.mapInArrow(cut, f"id {kind}, start long, ids array<int>, doc_tokens long, sequence_id long, offset long")


def full_sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence, ready for training: (sequence_id, ids). A group never exceeds one sequence."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, edges = list_parts(batch["ids"])
        tokens = tokens.astype("<u4")
        sums = [crc32(tokens[a:b].data) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        columns = {name: batch[name] for name in ("id", "start", "doc_tokens", "sequence_id", "offset")}
        yield pa.RecordBatch.from_pydict(columns | {"length": pa.array(np.diff(edges), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})


def run_pack_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every document lies in sequences of 2048 tokens, with a checksum of each piece."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), file)
    summed = pieces.mapInArrow(_checksums, "id long, start long, doc_tokens long, sequence_id long, offset long, length long, ids_crc32 long")
    return summed.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
