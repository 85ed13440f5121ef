"""Exact top-k search by inner product, pruned by vector length.

Candidates are put into buckets of similar length, the longest first. Each
query first meets the longest ones; its k-th best score there is a floor that
later candidates have to reach. For every other bucket the floor, divided by
the lengths of query and bucket, is a cosine that its members must reach. Buckets
where that exceeds one are never visited. In the others, a high cosine selects
candidates by the query's strongest coordinates, a low one by their length,
and only what is left is multiplied out, many queries at a time. Queries that reach equally far
are searched together, so a bucket is copied only to the blocks of queries that can reach it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripscope.operators.joins import bounded_broadcast
from tripscope.session import checkpoint_root, work_dir

BLOCK_ROWS = 2048
MOST_BUCKETS = 1024
STRONG_COORDINATES = 8
COORDINATE_COSINE = 0.5
QUERIES_AT_ONCE = 64
MOST_PAIRS = 1_000_000  # of buckets and query blocks, to be broadcast


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    rows = np.repeat(np.arange(len(lists)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _best_of_block(k: int):
    """The k best candidates of a block for each query that can reach its floor there."""
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if candidates.num_rows and queries.num_rows:
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (candidates, queries))
            columns = np.ascontiguousarray(_matrix(candidates["vector"], width).T)  # a coordinate of all candidates lies together
            asked, ids, own = _matrix(queries["vector"], width), candidates["id"].to_numpy(), queries["id"].to_numpy()
            lengths2, sizes2 = (columns**2).sum(axis=0), (asked**2).sum(axis=1)
            lengths, sizes, floors = np.sqrt(lengths2), np.sqrt(sizes2), queries["floor"].to_numpy()
            floors = np.where(np.isfinite(floors), floors - 1e-9 * (1 + np.abs(floors)), floors)  # bounds are rounded, products compared exactly below

            def multiply(asking: np.ndarray, near: np.ndarray) -> None:
                scores = asked[asking] @ columns[:, near]
                good = (scores >= floors[asking, None]) & (ids[near] != own[asking, None])
                if len(near) > k and np.isneginf(floors[asking]).any():  # without a floor, the k-th best score is one
                    good &= scores >= np.partition(np.where(good, scores, -np.inf), -k, axis=1)[:, -k, None]
                query, row = np.nonzero(good)
                score, found = scores[query, row], ids[near[row]]
                order = np.lexsort((found, -score, query))
                best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
                out.append((own[asking[query[best]]], found[best], score[best]))

            strong = np.argsort(-np.abs(asked), axis=1)[:, :STRONG_COORDINATES]
            rest2 = np.maximum(sizes2 - (np.take_along_axis(asked, strong, axis=1)**2).sum(axis=1), 0)
            reaching = ~(sizes * lengths.max() < floors)
            # Strong coordinates tell candidates apart only if the others cannot reach the floor without them.
            by_coordinates = reaching & (floors > np.maximum(COORDINATE_COSINE * sizes, np.sqrt(rest2)) * lengths.max())
            for i in np.flatnonzero(by_coordinates):
                some, query = columns[strong[i]], asked[i, strong[i]]
                rest = np.sqrt(np.maximum(lengths2 - (some**2).sum(axis=0), 0) * rest2[i])
                multiply(np.array([i]), np.flatnonzero(query @ some + rest >= floors[i]))
            by_length = np.flatnonzero(reaching & ~by_coordinates)
            for i in range(0, len(by_length), QUERIES_AT_ONCE):
                asking = by_length[i:i + QUERIES_AT_ONCE]
                multiply(asking, np.flatnonzero((np.outer(sizes[asking], lengths) >= floors[asking, None]).any(axis=0)))
        fields = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), fields, strict=True)))
    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """For every query the k rows of ``vectors`` with the largest inner product, the query's own id excepted.

    Returns (query_id long, rank int from 1, id long, score double); a tie goes to the
    smaller id, and a query with fewer than k candidates gets them all. Vectors or ids that are
    null, and vectors with null, NaN or infinite components, take no part. Of
    two vectors the shorter counts as filled up with zeros. Scores are exact
    for integers whose products stay below 2**53. Vectors are stored once with their
    lengths in the session's shared folder, and every later step reads only them.
    """
    def measured(frame: DataFrame) -> DataFrame:
        """Ids, vectors and their lengths, which are null for those that take no part. A filter here would work out each vector again."""
        rows = frame.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        usable = (F.col("length") < float("inf")) | finite  # the squares of finite numbers can add up to infinity
        return rows.where("id IS NOT NULL").withColumn("length", length).withColumn("length", F.when(usable, F.col("length")))

    def share(salt: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1 << 20))

    spark = vectors.sparkSession
    checkpoint_root(spark)
    paths = [work_dir(spark, name) for name in ("searched-vectors", "asking-vectors")]
    # Equal lengths are told apart by a minute share of a hash, so that no bucket outgrows the others.
    measured(vectors).withColumn("place", -F.col("length") * (1 + share(1) * 1e-12)).write.parquet(paths[0])
    measured(queries).write.parquet(paths[1])
    vectors, queries = (spark.read.parquet(path).where("length IS NOT NULL") for path in paths)
    n, n_queries = vectors.count(), queries.count()
    buckets = max(1, min(MOST_BUCKETS, -(-n // BLOCK_ROWS)))
    parts, query_blocks = max(1, -(-n // (BLOCK_ROWS * buckets))), max(1, -(-n_queries // BLOCK_ROWS))
    edges = vectors.agg(F.percentile_approx("place", [i / buckets for i in range(1, buckets)] or [0.5], 100 * buckets)).first()[0] or []
    edges = F.array(*(F.lit(float(e)) for e in edges[:buckets - 1])).cast("array<double>")
    placed = vectors.select("id", "vector", "length", F.size(F.filter(edges, lambda e: e < F.col("place"))).alias("bucket"),
                            F.pmod(share(2), F.lit(parts)).alias("part"))
    reach = {r[0]: r[1] for r in placed.groupBy("bucket").agg(F.max("length")).collect()}  # a row for each bucket
    reach = F.array(*(F.struct(F.lit(b).alias("bucket"), F.lit(float(r)).alias("length")) for b, r in sorted(reach.items()))).cast(
        "array<struct<bucket:int,length:double>>")
    longest = placed.where("bucket = 0 AND part = 0").withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = queries.withColumn("queries", F.pmod(share(3), F.lit(query_blocks)).cast("int"))
    keys = ["bucket", "part", "queries"]

    def search(rows: DataFrame, asking: DataFrame) -> DataFrame:
        return (rows.groupBy(*keys).cogroup(asking.groupBy(*keys))
                .applyInArrow(_best_of_block(k), "query_id long, id long, score double"))

    first = search(longest, asked.select(
        "id", "vector", F.lit(float("-inf")).alias("floor"), F.lit(0).alias("bucket"), F.lit(0).cast("long").alias("part"), "queries")).checkpoint()
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    floored = queries.join(floors, "id", "left").fillna(float("-inf"), ["floor"]).withColumn(
        "needed", F.when(F.col("length") > 0, F.col("floor") / F.col("length")).otherwise(float("-inf")))
    order = F.col("needed") * (1 + share(3) * 1e-12) + share(3) * 1e-30  # tells equal ones apart, too
    cuts = floored.agg(F.percentile_approx(order, [i / query_blocks for i in range(1, query_blocks)] or [0.5], 100 * query_blocks)).first()[0] or []
    cuts = F.array(*(F.lit(float(c)) for c in cuts[:query_blocks - 1])).cast("array<double>")
    visits = (floored.withColumn("queries", F.size(F.filter(cuts, lambda c: c < order)))
              .withColumn("reached", F.filter(reach, lambda r: r["length"] * F.col("length") * (1 + 1e-9) >= F.col("floor")))
              .withColumn("bucket", F.explode("reached.bucket"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
              .where("bucket > 0 OR part > 0"))
    wanted = bounded_broadcast(visits.select(F.col("bucket").alias("bucket"), F.col("queries").alias("queries")).distinct(), MOST_PAIRS)
    candidates = placed.where("bucket > 0 OR part > 0").join(wanted, "bucket")
    found = first.union(search(candidates, visits.select("id", "vector", "floor", *keys)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings, in steps of 1/256, of every fiftieth embedding."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite).select("vec_id", steps.alias("embedding"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
