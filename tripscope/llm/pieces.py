"""SentencePiece encoding and decoding of whole text columns.

A text is cut into words where no piece can cross, and each distinct word of a
batch is segmented once. Words of equal length advance together, one character
per step: the hashes of all substrings that end there are looked up among the
sorted hashes of the pieces, and each word keeps the best piece and where it
starts. Following these pointers back gives the segmentation.

For a unigram model the best piece is the one with the highest total score. A
BPE model has no such sum: there the piece must follow from the merge rules.
A sequence of pieces is what merging yields exactly if merging would keep
every two neighbours apart, so a piece may only follow one it is compatible
with. At every character just one piece does. Both give the ids of the
SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tripscope.llm.frames import without
from tripscope.llm.hashing import mix, span_hashes, text_slices

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.inf
PAIR_SLOTS = 1 << 20
ENCODED_BYTES = 1 << 20  # of text at a time; each takes about a hundred more while it is encoded
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _text_hash(text: str) -> int:
    value = 0
    for char in text:
        value = (value * int(BASE) + ord(char) + 1) % 2**64
    return value


@dataclass
class PieceModel:
    """A vocabulary as arrays over its symbols: the pieces by id, then single characters that only occur inside pieces."""

    pieces: list[str]
    kinds: np.ndarray
    scores: np.ndarray
    merges: bool
    dummy_prefix: bool
    unknown_id: int
    byte_ids: np.ndarray | None
    hashes: np.ndarray = field(init=False)
    keys: np.ndarray = field(init=False)
    key_symbols: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        usable = np.flatnonzero(np.isin(self.kinds, (NORMAL, USER_DEFINED)))
        symbols = {self.pieces[i]: int(i) for i in usable}
        inner = sorted({c for p in symbols for c in p} - symbols.keys())
        names = [*self.pieces, *inner]
        symbols |= {c: len(self.pieces) + i for i, c in enumerate(inner)}
        self.size = len(names)
        self.lengths = np.array([len(n) for n in names])
        self.longest = max((len(s) for s in symbols), default=1)
        self.hashes = np.array([_text_hash(n) for n in names], dtype=np.uint64)
        rank = {s: -self.scores[i] for s, i in symbols.items() if len(s) > 1}
        self.ranks = np.array([rank.get(n, -1.0) for n in names])
        values, counts = np.unique(self.ranks[self.ranks >= 0], return_counts=True)
        self.tied = np.isin(self.ranks, values[counts > 1])
        self.left = self.right = np.arange(self.size)
        if self.merges:
            self.rank_of, self.symbols, self.names = rank, symbols, names
            self.left, self.right = np.arange(self.size), np.arange(self.size)
            for piece in rank:
                parts = self.merge(piece)
                if len(parts) == 2:
                    self.left[symbols[piece]], self.right[symbols[piece]] = symbols[parts[0]], symbols[parts[1]]
                else:  # merging never yields it
                    del symbols[piece]
        order = sorted(symbols.values(), key=lambda i: self.hashes[i])
        self.key_symbols = np.array(order, dtype=np.int64)
        self.keys = self.hashes[self.key_symbols]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[mix(self.keys) >> np.uint64(44)] = True
        inside = {ord(c) for s in symbols if len(s) > 1 for c in s}
        self.alone = np.ones(0x110000, dtype=bool)
        self.alone[list(inside)] = False
        self._forget_pairs()

    def _forget_pairs(self) -> None:
        self.pair_keys = np.full(PAIR_SLOTS, -1, dtype=np.int64)
        self.pair_fits = np.zeros(PAIR_SLOTS, dtype=bool)

    def __getstate__(self) -> dict:
        """Without the kept pairs, which every process finds for itself."""
        return {k: v for k, v in self.__dict__.items() if k not in ("pair_keys", "pair_fits")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget_pairs()

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a text by rank; of a whole piece, the two parts that the last merge joins."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank_of.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER or len(parts) == 2 and text in self.rank_of:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The symbol with each hash, or -1."""
        found = np.full(len(hashes), -1)
        likely = np.flatnonzero(self.maybe[mix(hashes) >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == hashes[likely], self.key_symbols[at], -1)
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves symbol a and symbol b after it apart; results are kept for later batches."""
        keys = a * self.size + b
        slots = (mix(keys.astype(np.uint64)) % np.uint64(PAIR_SLOTS)).astype(np.int64)
        fits = self.pair_fits[slots]
        new = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(new):
            keys_new, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            result = self._stay_apart(a[first], b[first])
            fits[new] = result[back]
            self.pair_keys[slots[first]], self.pair_fits[slots[first]] = keys_new, result
        return fits

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges inside both symbols, latest first; at no time may joining the two edges have come next."""
        apart = np.ones(len(a), dtype=bool)
        rows, x, y, ends = np.arange(len(a)), a, b, np.full(len(a), NEVER)
        while len(rows):
            power = np.power(BASE, self.lengths[y].astype(np.uint64))
            joined = self.lookup(self.hashes[x] * power + self.hashes[y])
            crossed = (joined >= 0) & (self.ranks[joined] < ends)
            apart[rows[crossed]] = False
            undo_x = self.ranks[x] > self.ranks[y]
            ends = np.where(undo_x, self.ranks[x], self.ranks[y] + 0.5)  # of equal merges the left one comes first
            going = ~crossed & (np.maximum(self.ranks[x], self.ranks[y]) >= 0)
            x, y = np.where(undo_x, self.right[x], x)[going], np.where(undo_x, y, self.left[y])[going]
            rows, ends = rows[going], ends[going]
        for i in np.flatnonzero(self.tied[a] & self.tied[b]):
            left, right = self.names[a[i]], self.names[b[i]]
            apart[i] = self.merge_all(left + right) == [left, right]
        return apart

    def merge_all(self, text: str) -> list[str]:
        parts = self.merge(text)
        return [text] if len(parts) == 2 and text in self.rank_of else parts


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a ``.model`` file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    kind, rules = proto.trainer_spec.model_type, proto.normalizer_spec
    if kind not in (1, 2) or rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("only unigram and BPE models without text normalisation are supported")
    kinds = np.array([p.type for p in proto.pieces])
    bytes_ = np.flatnonzero(kinds == BYTE)
    return PieceModel([p.piece for p in proto.pieces], kinds, np.array([p.score for p in proto.pieces], dtype=float),
                      kind == 2, rules.add_dummy_prefix, int(np.flatnonzero(kinds == UNKNOWN)[0]), bytes_ if len(bytes_) == 256 else None)


def _segment(model: PieceModel, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of many words of one length (rows of code points), one after the other, and how many each has.

    A character outside the vocabulary becomes ``model.size`` plus its code point.
    """
    n, length = codes.shape
    hashes = np.zeros((length + 1, n), dtype=np.uint64)
    for i in range(length):
        hashes[i + 1] = hashes[i] * BASE + codes[:, i].astype(np.uint64) + np.uint64(1)
    best = np.full((length + 1, n), -np.inf)
    best[0] = 0
    last, back = np.zeros((length + 1, n), dtype=np.int64), np.zeros((length + 1, n), dtype=np.int32)
    unknown = model.scores[model.kinds == NORMAL].min() - 10
    powers = np.cumprod(np.full(model.longest, BASE))
    for end in range(1, length + 1):
        for start in range(end - 1, max(end - model.longest, 0) - 1, -1):
            found = model.lookup(hashes[end] - hashes[start] * powers[end - start - 1])
            if start == end - 1:
                strange = (found < 0) | (found >= len(model.pieces))
                symbols = np.where(strange, model.size + codes[:, start], found)
                rows, score = np.arange(n), np.where(strange, unknown, model.scores[np.where(strange, 0, found)])
            else:
                rows = np.flatnonzero(found >= 0)
                symbols = found[rows]
                score = model.scores[symbols]
            if model.merges:
                score = np.zeros(len(rows))
                pairs = np.flatnonzero((last[start][rows] < model.size) & (symbols < model.size)) if start else []
                if len(pairs):
                    score[pairs] = np.where(model.compatible(last[start][rows[pairs]], symbols[pairs]), 0, -np.inf)
            value = best[start][rows] + score
            better = value > best[end][rows]
            rows = rows[better]
            best[end][rows], last[end][rows], back[end][rows] = value[better], symbols[better], start
    out, at, each = np.full((n, length), -1, dtype=np.int64), np.full(n, length), np.arange(n)
    for column in range(length - 1, -1, -1):
        going = at > 0
        out[going, column] = last[at[going], each[going]]
        at[going] = back[at[going], each[going]]
    return out[out >= 0], (out >= 0).sum(axis=1)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """The piece ids of every text; null for a null."""
    filled = texts.fill_null("")
    prefix = SPACE if model.dummy_prefix else ""
    strings = [prefix + t if t else "" for t in filled.to_pylist()]
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(codes == 0x20, np.uint32(ord(SPACE)), codes)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in strings])]).astype(np.int64)
    cut = np.zeros(len(codes) + 1, dtype=bool)
    cut[bounds] = True
    if len(codes) > 1:
        alone, space = model.alone[codes], codes == ord(SPACE)
        cut[1:-1] |= alone[1:] | alone[:-1] | space[1:] & ~space[:-1]
    starts = np.flatnonzero(cut)
    starts, ends = starts[:-1], starts[1:]
    _, first, word = np.unique(span_hashes(codes.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    ids, sizes, offsets, total = [], np.zeros(len(first), dtype=np.int64), np.zeros(len(first), dtype=np.int64), 0
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        rows = codes[starts[first[group]][:, None] + np.arange(lengths[group[0]])]
        symbols, counts = _segment(model, rows)
        spelled = symbols >= model.size
        if spelled.any():  # spell characters outside the vocabulary in bytes
            owner = np.repeat(np.arange(len(group)), counts)
            chars, which = np.unique(symbols[spelled] - model.size, return_inverse=True)
            spellings = [model.byte_ids[list(chr(c).encode())] if model.byte_ids is not None else np.array([model.unknown_id]) for c in chars]
            widths = np.ones(len(symbols), dtype=np.int64)
            widths[spelled] = np.array([len(s) for s in spellings])[which]
            flat, begin = np.concatenate([symbols, *spellings]), np.arange(len(symbols))
            begin[spelled] = (len(symbols) + np.cumsum([0, *(len(s) for s in spellings)])[:-1])[which]
            symbols, counts = flat[_ragged(begin, widths)], np.bincount(owner, widths, len(group)).astype(np.int64)
        ids.append(symbols.astype(np.int32))
        sizes[group], offsets[group] = counts, total + np.cumsum(counts) - counts
        total += len(symbols)
    ids = np.concatenate([*ids, np.zeros(0, dtype=np.int32)])[_ragged(offsets[word], sizes[word])]
    at = np.concatenate([[0], np.cumsum(sizes[word])])[np.searchsorted(starts, bounds)]
    if model.byte_ids is None:  # a run of unknown characters is one unknown piece
        kept = np.ones(len(ids), dtype=bool)
        kept[1:] = (ids[1:] != model.unknown_id) | (ids[:-1] != model.unknown_id)
        kept[at[at < len(ids)]] = True
        ids, at = ids[kept], np.concatenate([[0], np.cumsum(kept)])[at]
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids), mask=texts.is_null())


def decode_ids(model: PieceModel, lists: pa.ListArray) -> pa.Array:
    """The text of every list of piece ids; null for a null. Bytes that form no character become U+FFFD."""
    spelled = {int(x): bytes([i]) for i, x in enumerate(model.byte_ids)} if model.byte_ids is not None else {}
    table = pa.array([spelled[i] if i in spelled else b"" if model.kinds[i] == CONTROL else " ⁇ ".encode() if i == model.unknown_id
                      else p.replace(SPACE, " ").encode() for i, p in enumerate(model.pieces)], pa.large_binary())
    texts = table.take(lists.flatten())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[:len(texts) + 1]
    data = texts.buffers()[2].to_pybytes() if len(texts) else b""
    at = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())])
    cuts = offsets[at] if len(texts) else at
    skip = 1 if model.dummy_prefix else 0
    return pa.array([None if gone else data[a + (skip and data[a:a + 1] == b" "):b].decode(errors="replace")
                     for a, b, gone in zip(cuts[:-1], cuts[1:], lists.is_null().to_pylist(), strict=True)], pa.string())


def _with_column(docs: DataFrame, model: PieceModel, source: str, name: str, kind: str, convert, slices) -> DataFrame:
    docs = without(docs, name)
    shared, names = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), convert(shared.value, part[source])], [*names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, *T.DataType.fromDDL(f"`{name}` {kind}").fields]))


def _encode_repeats(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """The piece ids of all texts; equal neighbours, such as copies of a repeated document, are encoded once."""
    new = np.ones(len(texts), dtype=bool)
    if len(texts) > 1:
        new[1:] = ~pc.equal(texts[1:], texts[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
    if new.all():
        return encode_texts(model, texts)
    return encode_texts(model, texts.filter(pa.array(new))).take(pa.array(np.cumsum(new) - 1))


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the piece ids of every text, as the SentencePiece library encodes it; a null text has null ids, an empty one none."""
    return _with_column(docs, model, text_col, ids_col, "array<int>", _encode_repeats, lambda b: text_slices(b, text_col, ENCODED_BYTES))


def decode(docs: DataFrame, model: PieceModel, ids_col: str = "piece_ids", text_col: str = "decoded_text") -> DataFrame:
    """Add the text that the piece ids spell; null ids give a null text."""
    return _with_column(docs, model, ids_col, text_col, "string", decode_ids,
                        lambda b: (b.slice(i, 256) for i in range(0, b.num_rows, 256)))


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = load_piece_model()
    return decode(encode(docs, model), model).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("text").eqNullSafe(F.col("decoded_text")).alias("restored"))
