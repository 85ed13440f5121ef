"""Vectorised 64-bit hashes of the words and word sequences of Arrow text.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
so a text is cut exactly as the pattern ``[^\\x20\\x09-\\x0D]+`` cuts it. A
hash is a polynomial over random byte values, taken from running sums, so a
whole batch costs a few passes over its bytes whatever the word lengths are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
HASHED_BYTES = 1 << 19  # of text at a time; their hashes take many times as much memory
POWERS_STEP = 1 << 17
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_VALUES = np.random.default_rng(20310101).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept, and grown when needed."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full((n // POWERS_STEP + 1) * POWERS_STEP, base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:  # one huge text must not pin its table in memory
            _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text; no text is cut."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64)
    start = 0
    if len(sizes):
        for cut in np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1:
            yield batch.slice(start, cut - start)
            start = int(cut)
        yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (nulls are empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span values[start:end]; equal spans have equal hashes wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts])


def word_hashes(texts: pa.Array, fold_case: bool = False, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the first word index of each text (one more at the end).

    ``fold_case`` makes A-Z equal to a-z; ``separators`` says of each byte value whether it stands between words.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joints = offsets[1:-1]  # a word never runs on into the next text
    joints = joints[inside[joints] & inside[joints + 1]]
    starts[joints] = True
    ends[joints] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = span_hashes((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data], starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every n consecutive words; the caller drops those that cross texts."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers_of(_BASE, len(words)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * _powers_of(_INVERSE, len(words) + 1)[:len(words) - n + 1] + np.uint64(n))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
