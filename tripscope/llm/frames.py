"""Helpers for DataFrames and Arrow streams that several operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, or a longer name if the frame has such a column already."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def without(df: DataFrame, *names: str) -> DataFrame:
    """The frame without columns that an operator is about to write itself."""
    written = {n.lower() for n in names}
    return df.select(*(df[c] for c in df.columns if c.lower() not in written))


def list_parts(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists of a column without nulls, end to end, and where each list starts (one more at the end)."""
    edges = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.to_numpy(zero_copy_only=False)[edges[0]:edges[-1]], edges - edges[0]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold complete groups of a stream sorted by ``key``, many small groups at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if held and (last or held[-1][key][-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
