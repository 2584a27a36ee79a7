"""Approximate nearest neighbours by cosine, from a graph that links each vector to near ones.

The graph starts from chance meetings in small groups.  Then every vector introduces its
neighbours to each other, round after round, and each keeps the nearest it has met: the
neighbour of a neighbour is likely to be a neighbour.  A search enters the graph at a few
hundred vectors and follows the links of the best it has seen until none of them leads on.

Vectors are compared by 8-bit codes while the graph is built and searched; the result is
ranked by exact cosines.  Equal vectors are one node, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quipu.llm.common import saved, table

TOP = 5
#: Neighbours that each vector keeps.
DEGREE = 32
#: Vectors that meet by chance at the start; each joins two such groups.
GROUP = 128
#: Introductions that a vector takes from one neighbour in one round.
INTRODUCTIONS = 6
#: The graph is done once a round renews less than this share of its links.
SETTLED = 0.2
#: Vectors at which a search may enter, and the number of best ones whose links it follows.
ENTRIES, BEAM = 1_000, 128
#: Vectors that one task of a search compares queries with.
BLOCK = 20_000

LINK = "node long, near long, score float"


class Index(NamedTuple):
    nodes: DataFrame  # node, embedding, code, members
    links: DataFrame  # node, near: array of linked nodes


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) without vectors that are null, zero or hold null or non-finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return (vectors.where("vec_id is not null and embedding is not null").where(~F.coalesce(bad, F.lit(True)) & some)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("embedding")))


def with_codes(vectors: DataFrame, width: int) -> DataFrame:
    """Add ``code``: the components as 8-bit numbers, the largest as 127; shorter vectors end in zeros."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for x in batch["embedding"]:
                x = np.asarray(x.values)
                codes.append(np.pad(np.rint(x / np.abs(x).max() * 127), (0, width - len(x))).astype(np.int8).tobytes())
            yield batch.append_column("code", pa.array(codes, pa.binary()))

    return vectors.mapInArrow(coded, ", ".join(f"{n} {t}" for n, t in vectors.dtypes) + ", code binary")


def unit_rows(codes: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Codes as vectors of length 1."""
    x = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that never part a group of equal keys; groups are small."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        keys = rows[key].to_numpy()
        other = np.flatnonzero(keys != keys[-1]) if len(keys) else []
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield rows.slice(0, cut)
        rest = rows.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def introduced(parties: DataFrame, most: int) -> DataFrame:
    """(node, near, score): whom each node meets in its groups, if nearer than its farthest neighbour.

    ``parties`` has party, node, code, floor (the score to beat) and fresh.  Two nodes that
    are both not fresh have met before.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "party"):
            party, node, floor, fresh = (rows[c].to_numpy() for c in ("party", "node", "floor", "fresh"))
            x = unit_rows(rows["code"])
            ends = [*(np.flatnonzero(party[1:] != party[:-1]) + 1), len(party)]
            out, start = [], 0
            for end in ends:
                score = x[start:end] @ x[start:end].T
                known = ~(fresh[start:end, None] | fresh[None, start:end])
                score[known | (node[start:end, None] == node[None, start:end])] = -2
                k = min(most, end - start)
                best = np.argpartition(-score, k - 1, axis=1)[:, :k]
                value = np.take_along_axis(score, best, 1)
                i, j = np.nonzero(value > floor[start:end, None])
                out.append((node[start + i], node[start + best[i, j]], value[i, j]))
                start = end
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([o[c] for o in out])) for c in range(3)], ["node", "near", "score"])

    return parties.repartition("party").sortWithinPartitions("party").mapInArrow(meet, LINK)


def nearest(known: DataFrame | None, met: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of old and new acquaintances; ``fresh`` marks the new ones."""
    rows = met.select("node", "near", "score", F.lit(True).alias("fresh"))
    if known is not None:
        rows = rows.union(known.select("node", "near", "score", F.lit(False)))
    once = rows.repartition("node").groupBy("node", "near").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "near"))
    return once.withColumn("place", place).where(F.col("place") <= most).drop("place")


def floors(links: DataFrame, most: int) -> DataFrame:
    """(node, floor): the score that a new neighbour has to beat."""
    return links.groupBy("node").agg(F.when(F.count("*") >= most, F.min("score")).otherwise(-1.0).cast("float").alias("floor"))


def build(vectors: DataFrame, degree: int = DEGREE, top: int = TOP, settled: float = SETTLED) -> Index:
    """Index (vec_id, embedding) for searches of up to ``top`` neighbours.

    A node stands for all rows with its vector and names the ``top`` + 1 smallest ids, as no
    search can need more.  Every round is written to the shared work folder.
    """
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (usable(vectors).distinct().withColumn("place", place).where(F.col("place") <= top + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members")))
    numbered = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "graph-vectors")
    size = numbered.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("embedding")), F.lit(1)).alias("width")).first()
    nodes = saved(with_codes(numbered, size.width), "graph-nodes")

    groups = 1 + size.n // GROUP
    group = lambda seed: F.pmod(F.xxhash64(F.lit(seed), F.col("node")), F.lit(groups))
    chance = nodes.select(F.explode(F.array(group(1), group(2) + groups)).alias("party"), "node", "code",
                          F.lit(-1.0).cast("float").alias("floor"), F.lit(True).alias("fresh"))
    links = saved(nearest(None, introduced(chance, degree), degree), "graph-links")
    while True:
        # Each node invites its neighbours, and joins them itself.
        guests = (links.select(F.col("node").alias("party"), F.col("near").alias("node"), "fresh")
                  .union(nodes.select("node", "node", F.lit(False))))
        parties = guests.join(nodes.select("node", "code"), "node").join(floors(links, degree), "node", "left").fillna(-1.0, ["floor"])
        links = saved(nearest(links, introduced(parties, INTRODUCTIONS), degree), "graph-links")
        renewed = links.agg(F.avg(F.col("fresh").cast("double"))).first()[0]
        if not renewed or renewed < settled:
            break
    # Links are followed both ways; a node that very many name keeps the nearest of them.
    back = F.row_number().over(Window.partitionBy("near").orderBy(F.desc("score"), "node"))
    backward = links.withColumn("place", back).where(F.col("place") <= degree).select(F.col("near").alias("node"), F.col("node").alias("near"))
    both = links.select("node", "near").union(backward).groupBy("node").agg(F.collect_set("near").alias("near"))
    return Index(nodes, saved(both, "graph-both-ways"))


def compared(wanted: DataFrame, nodes: DataFrame, parts: int, most: int) -> DataFrame:
    """(node, near, score): the best of the nodes that each query wants to see.

    ``wanted`` has query, code, floor and near (array).  Requests are dealt to the blocks of
    vectors they name, and each block sends back only the best above the floor.
    """
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for query, code, floor, near in zip(*(batch[c].to_pylist() for c in ("query", "code", "floor", "near"))):
                near = np.array(near, np.int64)
                part = near % parts
                order = np.argsort(part, kind="stable")
                names, starts = np.unique(part[order], return_index=True)
                out += [(p, query, code, floor, ids) for p, ids in zip(names.tolist(), np.split(near[order], starts[1:]))]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.float32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], ["part", "query", "code", "floor", "near"])

    def compare(asked: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and block.num_rows:
            ids, x = block["node"].to_numpy(), unit_rows(block["code"])
            order = np.argsort(ids)
            ids, x = ids[order], x[order]
            for query, ray, floor, near in zip(asked["query"].to_pylist(), unit_rows(asked["code"]), asked["floor"].to_numpy(), asked["near"].combine_chunks()):
                near = near.values.to_numpy()
                score = x[np.searchsorted(ids, near)] @ ray
                best = np.argsort(-score)[:most]
                best = best[score[best] > floor]
                out.append((np.full(len(best), query), near[best], score[best]))
        columns = [np.concatenate([o[k] for o in out]) if out else [] for k in range(3)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float32()))], names=["node", "near", "score"])

    requests = wanted.select("query", "code", "floor", "near").mapInArrow(dealt, "part long, query long, code binary, floor float, near array<long>")
    blocks = nodes.select((F.col("node") % parts).alias("part"), "node", "code")
    return requests.groupBy("part").cogroup(blocks.groupBy("part")).applyInArrow(compare, LINK)


def search(queries: DataFrame, index: Index, top: int = TOP, beam: int = BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` nearest found for each query (vec_id, embedding).

    A query never meets a row of its own id.  Equal cosines go to the smaller id.
    """
    nodes, links = index
    width = nodes.select(F.length("code")).first()
    if width is None:
        return queries.select(F.lit(0).cast("long").alias("query_id"), F.lit(1).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score")).where("false")
    # Components beyond the longest indexed vector meet only zeros.
    rays = usable(queries).distinct().withColumn("query", F.monotonically_increasing_id())
    asked = saved(with_codes(rays.withColumn("whole", F.col("embedding")).withColumn("embedding", F.slice("embedding", 1, width[0])), width[0]), "graph-queries")
    parts = 1 + max(nodes.count(), 50 * asked.count()) // BLOCK
    door = nodes.orderBy(F.xxhash64("node")).limit(ENTRIES).select("node", "code").toArrow()
    door_ids, door_rows = door["node"].to_numpy(), unit_rows(door["code"])

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = unit_rows(batch["code"]) @ door_rows.T
                best = np.argsort(-score, axis=1)[:, :beam]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["query"].to_numpy(), best.shape[1])), pa.array(door_ids[best].ravel()),
                                                  pa.array(np.take_along_axis(score, best, 1).ravel())], ["node", "near", "score"])

    seen = saved(nearest(None, asked.select("query", "code").mapInArrow(enter, LINK), beam), "graph-beam")
    while not (open_ := seen.where("fresh")).isEmpty():
        near = F.array_distinct(F.flatten(F.collect_list("steps.near")))
        ways = (open_.select(F.col("node").alias("query"), F.col("near").alias("node"))
                .join(links.select("node", F.struct("near").alias("steps")), "node").groupBy("query").agg(near.alias("near")))
        floor = floors(seen, beam).withColumnRenamed("node", "query")
        wanted = ways.join(floor, "query").join(asked.select("query", "code"), "query")
        seen = saved(nearest(seen, compared(wanted, nodes, parts, beam), beam), "graph-beam")

    size = lambda x: F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v))
    dot = F.aggregate(F.zip_with("whole", "embedding", lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0), lambda total, v: total + v)
    hits = (seen.select(F.col("node").alias("query"), F.col("near").alias("node"))
            .join(asked.select("query", F.col("vec_id").alias("query_id"), "whole"), "query").join(nodes.select("node", "embedding", "members"), "node")
            .select("query_id", "query", (dot / (size(F.col("whole")) * size(F.col("embedding")))).alias("score"), F.explode("members").alias("vec_id"))
            .where("vec_id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours found for every fiftieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return search(vectors.where("vec_id % 50 = 0"), build(vectors))
