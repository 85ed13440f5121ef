"""SimHash fingerprints of texts, and the search for those that differ in a few bits.

Every pair of neighbouring words is a term. The bits of its hash vote for or
against each bit of the fingerprint, with the length of the term as weight, so
that pairs of short function words count less. Texts that share most terms
differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

BITS = 64
LANES = (1 << 32) + 1
RADIUS = 3
BLOCKS = 6


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of each text as a long, next to the columns ``keys`` that identify it.

    A null text, or one without words, has fingerprint 0. Rows with equal keys
    count as one text whose terms vote together. Votes are summed two bits to a
    long, before and after the one shuffle, which carries sums only.
    """
    words = F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+")
    pairs = F.when(F.size("words") > 1, F.zip_with(
        F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1),
        lambda a, b: F.concat(a, F.lit(" "), b))).otherwise(F.col("words"))
    keep = [F.col(k).alias(f"key{i}") for i, k in enumerate(keys)]
    names = [f"key{i}" for i in range(len(keys))]
    terms = docs.select(*keep, words.alias("words")).select(*names, F.explode(pairs).alias("term"))
    hashed = terms.select(*names, F.xxhash64("term").alias("h"), F.length("term").cast("long").alias("weight"))
    votes = hashed.groupBy(*names).agg(F.sum("weight").alias("weight"), *(
        F.sum(F.shiftright("h", i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"v{i}") for i in range(BITS // 2)))
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low, high = F.col(f"v{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"v{i}", 32)
        for votes_for, bit in ((low, i), (high, i + 32)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("weight"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return votes.select(*(F.col(n).alias(k) for n, k in zip(names, keys, strict=True)), bits.alias("fingerprint"))


def differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree, from 0 to 1; about half for unrelated texts."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def near_fingerprints(known: DataFrame, wanted: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (wanted, known) of distinct fingerprints that differ in ``radius`` bits or fewer.

    The 64 bits are cut into ``blocks``. Of two fingerprints that close, at least ``blocks`` - ``radius`` blocks
    agree; so one table for each such choice of blocks, looked up by the bits in them,
    finds every pair. More blocks make longer keys, for larger collections, and more tables.
    Both frames hold a column ``fingerprint``; nulls are left out.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks))

    def tables(frame: DataFrame, name: str) -> DataFrame:
        return (frame.select(F.col("fingerprint").alias(name)).dropna().distinct().select(name, F.posexplode(masks).alias("table", "mask"))
                .select(name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("bits")))

    return (tables(wanted, "wanted").join(tables(known, "known"), ["table", "bits"])
            .where(differing_bits("wanted", "known") <= radius).select("wanted", "known").distinct())
