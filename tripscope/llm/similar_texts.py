"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word shingles.

Two sets that are similar enough share tokens among the first few of each, if
both are sorted alike, rare shingles first. A longer prefix must share more:
with m tokens added to the shortest prefix, m more have to match. Each document
picks the length whose estimated cost is least, posting lists read plus
candidates left to verify. Documents are then brought together under the smallest id that holds
one of their shared prefix tokens. The larger the corpus, the more of them meet there by chance.
So they are first compared on outlines: how many shingles fall into each of a few hash
slots, which never makes two sets less similar than they are. Only what outlines
leave together is compared on whole sets, and each set is sent there once.

Both comparisons run in blocks of bounded size. A block reports a spanning forest of its links, never
all pairs. Where many documents meet, every block also holds the first of them. Those that are
linked to it in their own block are settled; only the others, and what the triangle inequality leaves as their
partners, are compared across blocks. So thousands of near copies take linear work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tripscope.llm.components import connected_components
from tripscope.llm.frames import list_parts, whole_groups
from tripscope.llm.hashing import HASHED_BYTES, mix, sequence_hashes, text_slices, word_hashes
from tripscope.operators.joins import bounded_broadcast
from tripscope.session import work_dir

FREQUENCY_SLOTS = 1 << 20
SLOTS_PER_ROW = 1 << 12
EXTENSIONS = tuple(sorted({int(1.5**i) for i in range(32)}))
LEAST_EXTENSION = 1 / 24  # of the size of a set
VERIFY_COST = 1 / 64  # of one shingle of a candidate, in postings read
BLOCK_DOCUMENTS = 512
BROADCAST_ROWS = 5_000_000
COMMON_LEVEL = 13  # a shingle of a lower level has fewer than 2**13 holders
OUTLINE_BITS = 6  # an outline has 2**6 slots at least,
SLOT_BITS = 2  # and one for 2**2 to 2**3 shingles of a larger set

NO_PLACE = -(1 << 63)
COMPARED = ["a", "b", "place", "distance", "linked"]


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles with the index of their text; a text of fewer words is one shingle."""
    words, firsts = word_hashes(texts, fold_case=True)
    lengths = np.diff(firsts)
    hashes = sequence_hashes(words, size)
    owner = np.repeat(np.arange(len(texts)), lengths)
    starts = np.arange(len(hashes))
    whole = starts + size <= firsts[owner[:len(hashes)] + 1]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    whole_texts = [sequence_hashes(words[firsts[i]:firsts[i + 1]], int(lengths[i]))[0] for i in short]
    return (np.concatenate([hashes[whole], np.array(whole_texts, dtype=np.uint64)]),
            np.concatenate([owner[:len(hashes)][whole], short]))


def _outlines(hashes: np.ndarray, owner: np.ndarray, n: np.ndarray) -> pa.Array:
    """How many of the distinct hashes of each set fall into each slot, a byte for each; the number of slots is a power of two that follows the size n."""
    slots = 1 << np.maximum(np.log2(np.maximum(n, 1)).astype(np.int64) - SLOT_BITS, OUTLINE_BITS)
    firsts = np.concatenate([[0], np.cumsum(slots)])
    at = firsts[owner] + (hashes & (slots[owner] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(at, minlength=firsts[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(firsts.astype(np.int32)), pa.py_buffer(counts)])


def shingle_levels(docs: DataFrame, shingle: int, slots: int = FREQUENCY_SLOTS) -> np.ndarray:
    """How common shingles are: the base-2 logarithm of the count in each of ``slots`` hash slots.

    The table has a fixed size whatever the corpus, so it can be broadcast. It
    only sets the order of tokens; a shared slot costs time, never a match.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, dtype=np.int32)
        for batch in batches:
            for part in text_slices(batch, "text", HASHED_BYTES):
                np.add.at(counts, (_shingles(part["text"], shingle)[0] % np.uint64(slots)).astype(np.int64), 1)
        if counts.any():
            rows = counts.reshape(-1, SLOTS_PER_ROW)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array([r.tobytes() for r in rows])], ["row", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch["row"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[row] = sums.get(row, 0) + np.frombuffer(counts, dtype=np.int32).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([np.log2(s + 1).astype(np.uint8).tobytes() for s in sums.values()])], ["row", "levels"])

    levels = np.zeros((slots // SLOTS_PER_ROW, SLOTS_PER_ROW), dtype=np.uint8)
    parts = docs.mapInArrow(count, "row long, counts binary").repartition("row").mapInArrow(add, "row long, levels binary")
    for r in parts.collect():  # one byte for each slot
        levels[r["row"]] = np.frombuffer(r["levels"], dtype=np.uint8)
    return levels.ravel()


def _signatures(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document: size, digest and outline of its set, its prefix tokens, how many a partner must share, and how many are rare; these come first."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, shingle))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = levels.value
        for batch in batches:
            for part in text_slices(batch, "text", HASHED_BYTES):
                hashes, owner = _shingles(part["text"], shingle)
                rank = owner * 256 + common[hashes % np.uint64(len(common))]
                order = np.lexsort((hashes, rank))
                hashes, rank = hashes[order], rank[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (rank[1:] != rank[:-1])
                hashes, rank = hashes[new], rank[new]
                firsts = np.searchsorted(rank, np.arange(part.num_rows + 1) * 256)
                n = np.diff(firsts)
                required = -(-n * percent // 100)
                digest = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
                digest = [(d[firsts[1:]] - d[firsts[:-1]]).view(np.int64) for d in digest]
                read = np.concatenate([[0.0], np.cumsum(np.exp2(rank % 256))])
                least = np.minimum((n * LEAST_EXTENSION).astype(int) + 1, required)
                extra, lowest = least, np.full(len(n), np.inf)
                for more in EXTENSIONS[:np.searchsorted(EXTENSIONS, required.max(initial=1), "right")]:
                    more = np.clip(more, least, required)
                    postings = read[firsts[:-1] + n - required + more] - read[firsts[:-1]]
                    cost = postings * (1 + VERIFY_COST * n / np.maximum(more, 1))
                    extra, lowest = np.where(cost < lowest, more, extra), np.minimum(cost, lowest)
                length = n - required + extra
                # A partner has ``required`` shingles at least, and so a least extension of its own.
                partner = np.minimum((required * LEAST_EXTENSION).astype(int) + 1, -(-required * percent // 100))
                need = np.minimum(extra, partner)
                inside = np.arange(len(hashes)) - np.repeat(firsts[:-1], n) < np.repeat(length, n)
                prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                                                  pa.array(hashes[inside].view(np.int64)))
                rare = np.bincount(rank[inside & (rank % 256 < COMMON_LEVEL)] // 256, minlength=len(n)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(n), pa.array(digest[0]), pa.array(digest[1]), pa.array(need), prefix, pa.array(rare),
                     _outlines(hashes, rank // 256, n)],
                    ["id", "n", "d1", "d2", "need", "prefix", "rare", "outline"])

    return docs.mapInArrow(sign, "id long, n long, d1 long, d2 long, need long, prefix array<long>, rare int, outline binary")


def _with_company(places: DataFrame, percent: int) -> DataFrame:
    """The rows (place, n, ...) whose place also holds another set of nearly their size n; the sizes of similar sets differ by ``percent`` at most.

    Sizes are compared through bands, of which a place has few, so no place is gathered in one task.
    """
    rows = places.withColumn("band", F.floor(F.log("n") / (math.log(100 / percent) + 1e-9)))
    by_size = Window.partitionBy("place").orderBy("band")
    bands = (rows.groupBy("place", "band").agg(F.count("*").alias("members"), F.min("n").alias("least"), F.max("n").alias("most"))
             .select("place", "band", "members", F.lead("least").over(by_size).alias("larger"), F.lag("most").over(by_size).alias("smaller")))
    near = (F.col("members") > 1) | (100 * F.col("n") >= percent * F.col("larger")) | (100 * F.col("smaller") >= percent * F.col("n"))
    return rows.join(bands, ["place", "band"]).where(near).select(*places.columns)


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Where documents meet: (place, id, n) such that any two similar ones have a place in common.

    A place is the smallest id under a shared prefix token. Partners of a
    document share at least ``need`` tokens with it; so it can stay away from
    the places that hold fewer than half of these, and so can its partners.
    Places without another set of nearly its size do not count.
    """
    def tokens(first: Column, n: Column) -> DataFrame:
        return sets.select("id", "need", F.explode(F.slice("prefix", first, n)).alias("token"))

    # The few holders of a rare token are brought together once; those of a common one are counted where they are first.
    holders = Window.partitionBy("token")
    rare = tokens(F.lit(1), F.col("rare")).select("id", "need", F.min("id").over(holders).alias("place"), F.count("*").over(holders).alias("holders"))
    common = tokens(F.col("rare") + 1, F.size("prefix"))
    counted = common.groupBy("token").agg(F.count("*").alias("holders"), F.min("id").alias("place"))
    shared = rare.unionByName(common.join(counted.where("holders > 1"), "token").drop("token"))
    places = (shared.where("holders > 1").groupBy("id", "place")
              .agg(F.count("*").alias("tokens"), F.first("need").alias("need")))
    path = work_dir(sets.sparkSession, "shingle-places")  # read twice; without it all tokens would be shuffled twice
    places.join(sets.select("id", "n"), "id").write.parquet(path)
    places = _with_company(sets.sparkSession.read.parquet(path), percent)
    own = Window.partitionBy("id")
    return (places.withColumn("all", F.sum("tokens").over(own))
            .withColumn("fewest", F.sum("tokens").over(own.orderBy("tokens", "place")))
            .where((F.col("all") >= F.col("need")) & (F.col("fewest") > F.floor((F.col("need") - 1) / 2))).select("place", "id", "n"))


def _common_shingles(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The size of each set of shingles, and of what each two have in common."""
    tokens, offsets = list_parts(lists)
    n = np.diff(offsets)
    _, columns, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    kept = counts[columns] > 1
    columns = (np.cumsum(counts > 1) - 1)[columns[kept]]
    rows = np.repeat(np.arange(len(n)), n)[kept]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(n), len(n)), dtype=np.float32)
    width = 8192
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        at = slice(*np.searchsorted(columns, (start, start + width)))
        held = np.zeros((len(n), width), dtype=np.float32)
        held[rows[at], columns[at] - start] = 1
        common += held @ held.T
    return n, common.astype(np.int64)


def _common_outlines(outlines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The size of each set, and the most that each two can have in common by their outlines; longer outlines are folded to the shortest."""
    rows = [np.frombuffer(o, dtype=np.uint8) for o in outlines.to_pylist()]
    slots = min(map(len, rows))
    counts = np.array([r.reshape(-1, slots).sum(axis=0, dtype=np.int32) for r in rows])
    return counts.sum(axis=1, dtype=np.int64), np.array([np.minimum(counts, row).sum(axis=1, dtype=np.int64) for row in counts])


def _forest(groups: pa.Table, percent: int, common_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """For every group of sets, links (a, b) from each id to the first id of its component in the group.

    In a group with a ``place``, every other id ``a`` is also reported with its distance from the smallest one, and whether it is linked to that.
    """
    keys, ids, places = (groups[c].to_numpy() for c in ("block", "id", "place"))
    sets = groups["set"].combine_chunks()
    if isinstance(sets, pa.ChunkedArray):
        sets = sets.chunk(0)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a < 2:
            continue
        n, common = common_of(sets.slice(a, b - a))
        linked = (common > 0) & (100 * common >= percent * (n[:, None] + n[None, :] - common))
        linked |= np.eye(b - a, dtype=bool)
        label = np.arange(b - a)
        while True:
            nearer = np.where(linked, label[None, :], b - a).min(axis=1)
            nearer = nearer[nearer]
            if (nearer == label).all():
                break
            label = nearer
        joined = label != np.arange(b - a)
        links = int(joined.sum())
        yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][joined]), pa.array(ids[a:b][label[joined]]), pa.nulls(links, pa.int64()), pa.nulls(links, pa.float64()),
                                          pa.nulls(links, pa.bool_())], COMPARED)
        if places[a] != NO_PLACE:
            first = ids[a:b].argmin()
            distance = 1 - common[first] / np.maximum(n[first] + n - common[first], 1)
            other = np.arange(b - a) != first
            yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][other]), pa.nulls(b - a - 1, pa.int64()), pa.array(places[a:b][other]), pa.array(distance[other]),
                                              pa.array((label == label[first])[other])], COMPARED)


def _whole_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """The rows of ``docs`` (id, block, place, text) with the set of shingles in place of the text."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", HASHED_BYTES):
                hashes, owner = _shingles(part["text"], shingle)
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                offsets = np.searchsorted(owner[new], np.arange(part.num_rows + 1))
                sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[new].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["id"], part["block"], part["place"], sets], ["id", "block", "place", "set"])

    return docs.mapInArrow(sets_of, "id long, block long, place long, set array<long>")


def _links(meetings: DataFrame, percent: int, sets_of: Callable[[DataFrame], DataFrame],
           common_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links (a, b) that connect all similar documents that meet, found by comparing sets block by block.

    ``sets_of`` adds the column ``set`` to rows (id, block, place), and ``common_of`` compares the sets of a block.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, "block"):
            yield from _forest(groups, percent, common_of)

    def compared(placed: DataFrame) -> DataFrame:
        """Sets compared within each block of ``placed`` (id, block, place), which is broadcast while it is small, so that texts stay where they are."""
        return (sets_of(bounded_broadcast(placed, BROADCAST_ROWS)).repartition("block").sortWithinPartitions("block")
                .mapInArrow(compare, "a long, b long, place long, distance double, linked boolean").checkpoint())

    def sized(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("place").agg(F.count("*").alias("count"), F.min("id").alias("first")).where("count > 1")
        return rows.join(sizes, "place").withColumn("blocks", F.ceil(F.col("count") / BLOCK_DOCUMENTS)).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))

    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    met = sized(meetings).withColumn("part", F.explode(F.when(F.col("id") == F.col("first"), every).otherwise(F.array("own"))))
    found = compared(met.select("id", F.xxhash64("place", "part").alias("block"), F.when(F.col("blocks") > 1, F.col("place")).otherwise(NO_PLACE).alias("place")))
    # Of two similar sets, one is at most 1 - percent / 100 farther from a third than the other.
    nearest = found.where("NOT linked").groupBy("place").agg(F.min("distance").alias("nearest"))
    left = found.where("place IS NOT NULL").join(nearest, "place").where(F.col("distance") >= F.col("nearest") - (1 - percent / 100) - 1e-9)
    links = found.where("b IS NOT NULL").select("a", "b")
    if left.isEmpty():
        return links
    pairs = sized(left.select("place", F.col("a").alias("id"))).withColumn("other", F.explode(every))
    across = compared(pairs.select("id", F.xxhash64("place", F.least("own", "other"), F.greatest("own", "other")).alias("block"), F.lit(NO_PLACE).alias("place")))
    return links.unionByName(across.select("a", "b"))


def _likely_groups(signed: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Groups (place, id) of documents with similar outlines: similar documents are in one group, and each document is in one at most.

    Only outlines of nearly the same length are compared, so that those of long texts need not be folded to a few slots.
    """
    def level(n: Column) -> Column:
        return F.greatest(F.length(F.bin(n)), F.lit(OUTLINE_BITS + SLOT_BITS + 1))

    smallest = F.ceil(F.col("n") * percent / 100)  # that a similar set can be
    by_length = meetings.withColumn("level", F.explode(F.sequence(level(smallest), level(F.col("n"))))).select(F.xxhash64("place", "level").alias("place"), "id")
    outlines = signed.select("id", F.col("outline").alias("set"))
    groups = connected_components(_links(by_length, percent, lambda placed: outlines.join(placed, "id").select("id", "block", "place", "set"), _common_outlines))
    return groups.select(F.col("component").alias("place"), "id").unionByName(groups.select(F.col("component").alias("place"), F.col("component").alias("id")).distinct())


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns (id, n_shingles, component_id), one row for each row of ``docs``:
    the size of its set and the smallest id that can be reached over links. Case
    is folded for A-Z only. A text of fewer than ``shingle`` words is one
    shingle; one without words, or null, has an empty set and is linked with
    nothing. A row with a null id takes no part and has a null component. Rows that
    share an id count as one node. The test of each pair is exact, up to
    collisions of 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    path = work_dir(spark, "shingle-signatures")
    _signatures(texts, shingle, percent).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.where("n > 0 AND id IS NOT NULL").groupBy("n", "d1", "d2").agg(
        F.min("id").alias("first"), F.first("need").alias("need"), F.first("prefix").alias("prefix"), F.first("rare").alias("rare"))
    sets = classes.select(F.col("first").alias("id"), "n", "need", "prefix", "rare")
    meetings = _meetings(sets, percent).checkpoint()
    groups = _likely_groups(signed, meetings, percent)
    found = connected_components(_links(groups, percent, lambda placed: _whole_sets(texts.join(placed, "id"), shingle), _common_shingles))
    classes = classes.select("n", "d1", "d2", "first").join(found, F.col("first") == F.col("id"), "left").select(
        "n", "d1", "d2", F.coalesce("component", "first").alias("component_id"))
    return signed.select("id", "n", "d1", "d2").join(classes, ["n", "d1", "d2"], "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity 0.9."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs, shingle=3, percent=90).withColumnRenamed("id", "doc_id")
