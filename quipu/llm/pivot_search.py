"""Exact top-k search by inner product, with a pivot table to rule vectors out.

Distances from every vector to a set of pivots are worked out once.  By the triangle
inequality, the pivots give a lower bound on the distance of any two vectors, the
largest over all pivots counts, and so an upper bound on their inner product.
Vectors are tried in the order of that bound until no untried one can enter the top k.

The same bound spares whole groups.  Vectors are grouped by their nearest pivot, and each
group keeps its least and greatest distance to every pivot.  A query first meets its most
promising group, and then only those that can still beat the scores found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quipu.llm.common import saved, table

PIVOTS = 32
TOP = 5
#: Queries and candidates that meet in one task.
QUERY_BLOCK = 10_000
CANDIDATE_BLOCK = 20_000
#: Candidates tried between two looks at the bounds.
STEP = 256


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, vec) with each component x as floor(256 x); unusable vectors are left out.

    Unusable are vectors without an id, null ones and those with null or non-finite components.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~F.coalesce(bad, F.lit(True)))
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vec")))


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column as rows; shorter ones are filled up with zeros."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.asarray(column.value_lengths())
    width = int(ends.max()) if len(ends) else 0
    out = np.zeros((len(ends), width))
    out[np.arange(width) < ends[:, None]] = flat
    return out


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(x.shape[1], pivots.shape[1])
    x, pivots = (np.pad(a, ((0, 0), (0, width - a.shape[1]))) for a in (x, pivots))
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def best_of_block(q_ids, q, q_far, c_ids, c, c_far, top: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of the ``top`` best vectors of one block for each query.

    Stops for a query once the bound of the next vectors lies under its ``top``-th
    score; equal bounds are still tried, so ties go to the smaller id.
    """
    out = []
    c_norm, q_norm = (c * c).sum(1), (q * q).sum(1)
    for k in range(len(q_ids)):
        nearest = np.abs(c_far - q_far[k]).max(axis=1)
        # The margin covers rounding in the distances; scores themselves are exact integers.
        bound = (c_norm + q_norm[k] - nearest * nearest) / 2 + 1e-6 * (c_norm + q_norm[k]) + 1
        order = np.argsort(-bound)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), STEP):
            if len(scores) >= top and bound[order[at]] < scores[top - 1]:
                break
            tried = order[at:at + STEP]
            tried = tried[c_ids[tried] != q_ids[k]]
            ids, scores = np.concatenate([ids, c_ids[tried]]), np.concatenate([scores, c[tried] @ q[k]])
            best = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[best], scores[best]
        out += zip([int(q_ids[k])] * len(ids), ids.tolist(), scores.astype(np.int64).tolist())
    return out


def with_pivots(vectors: DataFrame, anchor: np.ndarray) -> DataFrame:
    """Add each vector's distance to every pivot, its squared length and the number of its nearest pivot."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vec"))
            far = pivot_distances(x, anchor)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vec"), pa.array(list(far), pa.list_(pa.float64())),
                 pa.array((x * x).sum(1)), pa.array(far.argmin(1).astype(np.int32))], names=["vec_id", "vec", "far", "norm", "cell"])

    return vectors.select("vec_id", "vec").mapInArrow(measure, "vec_id long, vec array<long>, far array<double>, norm double, cell int")


def with_promise(queries: DataFrame, groups: list) -> DataFrame:
    """Add ``promise``: per group, a score that no inner product with its vectors exceeds."""
    numbers = [int(g.cell) for g in groups]
    least, most = (np.array([g[name] for g in groups]) for name in ("least", "most"))
    longest = np.array([g.longest for g in groups])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, norm = matrix(batch.column("far"))[:, None, :], batch.column("norm").to_numpy()[:, None]
            apart = np.maximum(np.maximum(far - most, least - far), 0).max(axis=2)
            sizes = norm + longest
            bound = np.minimum((sizes - apart * apart) / 2, np.sqrt(norm * longest)) + 1e-6 * sizes + 1
            promise = [[{"cell": c, "bound": b} for c, b in zip(numbers, row)] for row in bound.tolist()]
            yield batch.append_column("promise", pa.array(promise, pa.list_(pa.struct([("cell", pa.int32()), ("bound", pa.float64())]))))

    schema = "vec_id long, vec array<long>, far array<double>, norm double, cell int, promise array<struct<cell int, bound double>>"
    return queries.mapInArrow(rate, schema).withColumn("first", F.array_max(F.transform("promise", lambda g: F.struct(g.bound, g.cell))).cell)


def still_promising(queries: DataFrame, found: DataFrame, top: int) -> DataFrame:
    """Each query with every further group (``cell``) that can still enter its ``top`` best."""
    to_beat = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= top, F.min("score")).alias("to_beat"))
    open_groups = F.filter("promise", lambda g: (g.cell != F.col("first")) & (F.col("to_beat").isNull() | (g.bound >= F.col("to_beat"))))
    return queries.join(to_beat, "vec_id", "left").select("vec_id", "vec", "far", F.explode(open_groups.cell).alias("cell"))


def best_in_groups(queries: DataFrame, vectors: DataFrame, sizes: dict[int, int], top: int) -> DataFrame:
    """(query_id, vec_id, score): the best of the group that each query row names in ``cell``.

    Large groups are split, and so are the queries of a group, so that a task holds one
    block of each.  Vectors of a group that no query names stay where they are.
    """
    asked = {r.cell: r["count"] for r in queries.groupBy("cell").count().collect()}
    # One entry for each pivot at most.
    blocks = [(c, 1 + n // QUERY_BLOCK, 1 + sizes[c] // CANDIDATE_BLOCK) for c, n in asked.items()]
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = lambda df: df.select("vec_id", "vec", "far", "cell").join(
        F.broadcast(df.sparkSession.createDataFrame(blocks, "cell int, q_blocks int, c_blocks int")), "cell")
    q = sides(queries).withColumn("qb", own("q_blocks")).withColumn("cb", every("c_blocks"))
    c = sides(vectors).withColumn("cb", own("c_blocks")).withColumn("qb", every("q_blocks"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list = []
        if left.num_rows and right.num_rows:
            a, b = left.combine_chunks(), right.combine_chunks()
            columns = lambda t: (t["vec_id"].to_numpy(), matrix(t["vec"].combine_chunks()), matrix(t["far"].combine_chunks()))
            (qi, qx, qf), (ci, cx, cf) = columns(a), columns(b)
            width = max(qx.shape[1], cx.shape[1])
            qx, cx = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (qx, cx))
            out = best_of_block(qi, qx, qf, ci, cx, cf, top)
        return pa.table([pa.array([r[k] for r in out], pa.int64()) for k in range(3)], names=["query_id", "vec_id", "score"])

    keys = ["cell", "qb", "cb"]
    return q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")


def ranked(found: DataFrame, top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def top_products(queries: DataFrame, vectors: DataFrame, top: int = TOP, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` highest inner products per query.

    Both tables are (vec_id, vec).  A query never meets the vector of its own id.
    Ties go to the smaller id; repeated ids count each.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    if not chosen.num_rows:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).where("false")
    anchor = matrix(chosen.column("vec").combine_chunks())
    # The pivot table: distances are worked out once and read by both passes.
    vectors = saved(with_pivots(vectors, anchor), "vector-pivots")
    each = lambda reduce: F.array(*[reduce(F.col("far")[i]) for i in range(len(anchor))])
    groups = vectors.groupBy("cell").agg(F.count("*").alias("n"), F.max("norm").alias("longest"), each(F.min).alias("least"), each(F.max).alias("most")).collect()
    sizes = {g.cell: g.n for g in groups}
    queries = saved(with_promise(with_pivots(queries, anchor), groups), "query-pivots")
    first = best_in_groups(queries.withColumn("cell", F.col("first")), vectors, sizes, top)
    first = saved(ranked(first, top).drop("rank"), "first-found")
    rest = saved(still_promising(queries, first, top), "open-groups")
    return ranked(first.unionByName(best_in_groups(rest, vectors, sizes, top)), top)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = quantised(table(spark, data_dir, "embeddings"))
    return top_products(vectors.where("vec_id % 50 = 0"), vectors)
