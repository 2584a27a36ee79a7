"""Boosted trees for many rows: the steps of ``GBTClassifier``, with sums over packed blocks of rows.

Every tree is fitted to what the trees before it leave unexplained, level by level.  A level
needs the number of rows and the sum of their residuals per node, feature and bin.  Each task
adds these up over its own rows, and only the sums travel.  Of two sibling nodes the smaller
is counted and the other follows from their parent.

Several models can be fitted side by side: each level of all their trees is then one job.

Residuals are rounded to whole multiples of a small step, so all sums are exact and the
trees depend neither on the number of tasks nor on the order of the rows.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Generator, Iterator
from types import SimpleNamespace
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Executors run these functions without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1 << 16
#: Residuals are counted in steps of 1 / STEPS; they lie within 4 of zero.
STEPS = 1 << 16
#: One row in a sum that holds rows and residuals at once; sums over a block stay exact in a double.
ONE_ROW = float(1 << 36)
LEFT_OUT = np.iinfo(np.int32).min
#: Bin bounds come from about so many rows, or from all if there are fewer; every row is then binned and counted.
BOUND_ROWS = 100_000
#: With fewer rows to a task, starting it would take longer than adding them up.
ROWS_PER_TASK = 100_000
#: So many levels of a tree have few enough nodes to compare every row with each of them.
COMPARED_LEVELS = 5


class Block(NamedTuple):
    """Some rows of a model: two features' bins to a code, and what changes from tree to tree."""
    model: int
    codes: np.ndarray     # pair of features x row
    key: np.ndarray       # decides which trees a row takes part in
    sign: np.ndarray      # 1 for label 1, else -1
    margin: np.ndarray    # sum of the trees so far
    residual: np.ndarray  # in steps; LEFT_OUT if the next tree does without the row


class Tree(NamedTuple):
    """Nodes by place: the children of node i are 2i + 1 and 2i + 2; a node without a feature is a leaf."""
    feature: np.ndarray
    cut: np.ndarray       # rows whose bin is above it go right
    rows: np.ndarray
    total: np.ndarray     # sum of residuals
    gain: np.ndarray

    def values(self) -> np.ndarray:
        return self.total / np.maximum(self.rows, 1)


def bin_bounds(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 bounds between distinct values, with about as many values between any two."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    if len(distinct) <= bins:
        last = np.arange(len(distinct) - 1)
    else:
        upto = np.cumsum(counts)
        last = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, bins) / bins))
        last = last[last < len(distinct) - 1]
    return (distinct[last] + distinct[last + 1]) / 2


def places(codes: np.ndarray, tree: Tree, levels: int, bits: int) -> np.ndarray:
    """The node of every row after so many levels; below a leaf, rows keep to the left."""
    n, low, upper = codes.shape[1], (1 << bits) - 1, min(levels, COMPARED_LEVELS)
    # In the upper levels it is faster to compare all rows with each of the few nodes than to look up each row's own node.
    place = np.zeros(n, np.uint8)
    for level in range(upper):
        right = np.zeros(n, bool)
        for i in range(2 ** level):
            feature, cut = int(tree.feature[2 ** level - 1 + i]), int(tree.cut[2 ** level - 1 + i])
            if feature >= 0:
                own = codes[feature // 2]
                above = (own & np.uint16(low)) > np.uint16(cut) if feature % 2 else own > np.uint16(cut << bits | low)
                right |= above & (place == np.uint8(i))
        place += place
        place += right
    at = place.astype(np.intp)
    at += 2 ** upper - 1
    if levels == upper:
        return at
    flat, row = codes.ravel(), np.arange(n)
    first = tree.feature % 2 == 0
    start = np.maximum(tree.feature, 0) // 2 * n
    # The first feature of a pair fills the code's upper bits, so the other one does not change on which side it lies.
    mask = np.where(tree.feature < 0, 0, np.where(first, low << bits, low)).astype(np.uint16)
    cut = np.where(tree.feature < 0, 0, np.where(first, tree.cut << bits, tree.cut)).astype(np.uint16)
    for _ in range(levels - upper):
        own = flat.take(start.take(at) + row)
        own &= mask.take(at)
        right = own > cut.take(at)
        at += at
        at += 1
        at += right
    return at


def level_sums(block: Block, tree: Tree, level: int, slots: np.ndarray, bits: int) -> np.ndarray:
    """(rows or residuals, counted node, feature, bin): sums over a block; ``slots`` numbers the counted nodes of the level."""
    bins, n_slots = 1 << bits, slots.max() + 1
    slot = slots.take(places(block.codes, tree, level, bits) - (2 ** level - 1))
    chosen = np.flatnonzero((slot >= 0) & (block.residual != LEFT_OUT))
    offset, weight = slot.take(chosen) << 2 * bits, block.residual.take(chosen) + ONE_ROW
    sums = np.empty((n_slots, 2 * len(block.codes), bins))
    for pair, codes in enumerate(block.codes):
        cells = np.bincount(codes.take(chosen) + offset, weight, n_slots << 2 * bits).reshape(n_slots, bins, bins)
        sums[:, 2 * pair], sums[:, 2 * pair + 1] = cells.sum(2), cells.sum(1)
    rows = np.rint(sums / ONE_ROW)
    return np.stack([rows, sums - rows * ONE_ROW]).astype(np.int64)


def takes_part(key: np.ndarray, number: int, share: float) -> np.ndarray:
    """Whether rows belong to the sample of the tree of this number: well-mixed bits of key and number, below the share."""
    x = key + np.uint32(number * 0x9E3779B9 & 0xFFFFFFFF)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x = (x ^ (x >> np.uint32(shift))) * np.uint32(factor)
    return (x ^ (x >> np.uint32(16))) < share * 2.0 ** 32


def after_tree(block: Block, tree: Tree | None, number: int, cfg, bits: int) -> Block:
    """The block with the residuals that tree ``number`` is fitted to, once ``tree``, the one before it, is added."""
    if tree is None:
        margin, residual = block.margin, block.sign.astype(np.float64)
    else:
        values, leaf = tree.values(), tree.feature < 0
        for i in range(len(values) // 2):  # what lies below a leaf counts as the leaf
            if leaf[i]:
                values[2 * i + 1] = values[i]
        weight = 1.0 if number == 1 else cfg.step_size
        margin = block.margin + (weight * values).astype(np.float32).take(places(block.codes, tree, cfg.max_depth, bits))
        residual = 4.0 * block.sign / (1.0 + np.exp(np.minimum(2.0 * block.sign * margin, 80.0)))
    steps = np.rint(residual * STEPS).astype(np.int32)
    return block._replace(margin=margin, residual=np.where(takes_part(block.key, number, cfg.subsampling_rate), steps, LEFT_OUT))


class SpreadRows:
    """Blocks of one or more models spread over the cluster; each level is one job that returns a task's sums."""

    def __init__(self, blocks: RDD, cfgs: list, bits: int):
        self.blocks, self.cfgs, self.bits, self.old = blocks, cfgs, bits, []

    def add(self, trees: list[Tree | None], number: int) -> None:
        cfgs, bits = self.cfgs, self.bits
        self.old.append(self.blocks)
        self.blocks = self.blocks.map(lambda b: after_tree(b, trees[b.model], number, cfgs[b.model], bits)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if number % cfgs[0].checkpoint_interval == 0:
            self.blocks.localCheckpoint()

    def sums(self, asked: dict[int, tuple[Tree, int, np.ndarray]]) -> dict[int, np.ndarray]:
        """Per model the sums of the (tree, level, slots) it asks for."""
        bits = self.bits

        def add_up(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
            total = {}
            for b in blocks:
                if b.model in asked:
                    total[b.model] = total.get(b.model, 0) + level_sums(b, *asked[b.model], bits)
            yield from total.items()

        found = dict.fromkeys(asked, 0)
        for model, own in self.blocks.mapPartitions(add_up).collect():
            found[model] = found[model] + own
        while self.old:  # the newer blocks are held by now
            self.old.pop().unpersist()
        return found

    def close(self) -> None:
        for blocks in (*self.old, self.blocks):
            blocks.unpersist()


def best_splits(sums: np.ndarray, allowed: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Per node: (gain, feature, cut, rows on the left, their sum) of the split that explains most; a gain of 0 if none is possible."""
    left, total = np.cumsum(sums, axis=-1)[..., :-1], sums.sum(axis=-1, keepdims=True)
    (n_left, s_left), (n_right, s_right), (n, s) = left, total - left, total
    squares = lambda rows, summed: (summed / STEPS) ** 2 / np.maximum(rows, 1)
    gain = squares(n_left, s_left) + squares(n_right, s_right) - squares(n, s)
    gain = np.where((n_left >= least) & (n_right >= least) & allowed[:, :, None], gain, 0.0).reshape(len(allowed), -1)
    best, node = gain.argmax(axis=1), np.arange(len(allowed))
    pick = lambda table: table.reshape(len(allowed), -1)[node, best]
    return gain[node, best], best // left.shape[-1], best % left.shape[-1], pick(n_left), pick(s_left)


def grow(number: int, n_features: int, cfg) -> Generator[tuple[Tree, int, np.ndarray], np.ndarray, Tree]:
    """One tree, a level at a time: asks for the sums of (tree, level, slots) and goes on once they are sent."""
    size = 2 ** (cfg.max_depth + 1) - 1
    tree = Tree(np.full(size, -1), np.zeros(size, int), np.zeros(size, np.int64), np.zeros(size), np.zeros(size))
    n_tried = int(np.ceil(float(cfg.feature_subset) * n_features))
    chance = np.random.default_rng([cfg.seed, number])
    nodes, counted, parents = np.array([0]), np.array([0]), None
    for level in range(cfg.max_depth):
        slots = np.full(2 ** level, -1)
        slots[counted - (2 ** level - 1)] = np.arange(len(counted))
        sums = (yield tree, level, slots)[:, :, :n_features]
        if level == 0:
            tree.rows[0], tree.total[0] = sums[0, 0, 0].sum(), sums[1, 0, 0].sum() / STEPS
        else:
            # ``nodes`` holds each counted node, then its sibling.
            sums = np.stack([sums, parents - sums], axis=2).reshape(2, len(nodes), *sums.shape[2:])
        allowed = chance.random((2 ** level, n_features)).argsort(axis=1)[nodes - (2 ** level - 1)] < n_tried
        gain, feature, cut, n_left, s_left = best_splits(sums, allowed, cfg.min_instances_per_node)
        split = gain > 1e-9 * tree.rows[nodes]
        at, left = nodes[split], 2 * nodes[split] + 1
        tree.feature[at], tree.cut[at], tree.gain[at] = feature[split], cut[split], gain[split] / tree.rows[at]
        tree.rows[left], tree.total[left] = n_left[split], s_left[split] / STEPS
        tree.rows[left + 1], tree.total[left + 1] = tree.rows[at] - tree.rows[left], tree.total[at] - tree.total[left]
        # Children that are too small to be split need no sums.
        on = np.maximum(tree.rows[left], tree.rows[left + 1]) >= 2 * cfg.min_instances_per_node
        if not on.any():
            break
        left, parents = left[on], sums[:, split][:, on]
        counted = np.where(tree.rows[left] <= tree.rows[left + 1], left, left + 1)
        nodes = np.stack([counted, 2 * left + 1 - counted], axis=1).ravel()
    return tree


def boost(rows: SpreadRows, n_features: list[int], cfgs: list) -> list[list[Tree]]:
    """The trees of every model; all models are at the same level of the same tree."""
    forests: list[list[Tree]] = [[] for _ in cfgs]
    for number in range(cfgs[0].max_iter):
        rows.add([trees[-1] if trees else None for trees in forests], number)
        growing = [grow(number, n, cfg) for n, cfg in zip(n_features, cfgs)]
        found = dict.fromkeys(range(len(cfgs)))
        while found:
            asked = {}
            for model, sums in found.items():
                try:
                    asked[model] = growing[model].send(sums)
                except StopIteration as grown:
                    forests[model].append(grown.value)
            found = rows.sums(asked) if asked else {}
    return forests


def packed(rows: DataFrame, bounds: list[np.ndarray], bits: int, model: int) -> RDD:
    """The rows (``key``, ``features``, ``label``) as blocks of this model."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def block() -> pa.RecordBatch:
            codes, keys, signs = (np.concatenate(part, axis=-1) for part in zip(*held))
            return pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in (codes, keys, signs)], names=["codes", "key", "sign"])

        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                if n + batch.num_rows > BLOCK_ROWS:
                    yield block()
                    held, n = [], 0
                values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                bins = np.zeros((len(bounds) + len(bounds) % 2, batch.num_rows), np.uint16)
                for i, own in enumerate(bounds):
                    bins[i] = np.searchsorted(own, values[:, i])
                label = batch.column("label").to_numpy(zero_copy_only=False)
                held.append((bins[::2] << bits | bins[1::2], batch.column("key").to_numpy(zero_copy_only=False).astype(np.uint32),
                             np.where(label > 0, 1, -1).astype(np.int8)))
                n += batch.num_rows
        if held:
            yield block()

    def unpack(row) -> Block:
        key = np.frombuffer(row.key, np.uint32)
        return Block(model, np.frombuffer(row.codes, np.uint16).reshape(-1, len(key)), key, np.frombuffer(row.sign, np.int8),
                     np.zeros(len(key), np.float32), np.zeros(len(key), np.int32))

    return rows.mapInArrow(pack, "codes binary, key binary, sign binary").rdd.map(unpack)


def boosted_trees(train: DataFrame, n_rows: int, cfg) -> tuple[list[Tree], list[np.ndarray]]:
    """(trees, bin bounds per feature) fitted to rows with ``loan_id``, ``features`` and ``label``; ``cfg`` is a ``BoostConfig``."""
    return boosted_side_by_side([(train, n_rows, cfg)])[0]


def boosted_side_by_side(fits: list[tuple]) -> list[tuple[list[Tree], list[np.ndarray]]]:
    """What ``boosted_trees`` gives for each (rows, number of rows, settings), in as many jobs as a single model takes.

    The settings may differ in anything but the number of trees.
    """
    context = fits[0][0].sparkSession.sparkContext
    cfgs = [SimpleNamespace(**vars(cfg)) for _, _, cfg in fits]
    bits = max(1, (max(cfg.max_bins for cfg in cfgs) - 1).bit_length())
    all_bounds, blocks = [], []
    for model, (train, n_rows, cfg) in enumerate(fits):
        rows = train.select(F.xxhash64(F.lit(cfg.seed), "loan_id").bitwiseAND(F.lit(0xFFFFFFFF)).alias("key"), "features", "label")
        some = rows if n_rows <= BOUND_ROWS else rows.where(F.col("key") < int(BOUND_ROWS / n_rows * 2 ** 32))
        features = some.select("features").toArrow().column("features").combine_chunks()
        values = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
        all_bounds.append([bin_bounds(values[:, i], cfg.max_bins) for i in range(values.shape[1])])
        tasks = max(2, min(context.defaultParallelism, n_rows // ROWS_PER_TASK))
        blocks.append(packed(rows.repartition(tasks, "key"), all_bounds[-1], bits, model))
    together = blocks[0] if len(blocks) == 1 else context.union(blocks).coalesce(max(2, context.defaultParallelism))
    spread = SpreadRows(together, cfgs, bits)
    try:
        return list(zip(boost(spread, [len(bounds) for bounds in all_bounds], cfgs), all_bounds))
    finally:
        spread.close()


def saved_nodes(number: int, tree: Tree, bounds: list[np.ndarray]) -> list[tuple]:
    """The nodes of a tree as a saved model lists them: each before its children, the left one first."""
    values, out = tree.values(), []

    def walk(at: int) -> int:
        own = len(out)
        out.append(None)
        leaf = tree.feature[at] < 0
        left, right = (-1, -1) if leaf else (walk(2 * at + 1), walk(2 * at + 2))
        split = (-1, [], -1) if leaf else (int(tree.feature[at]), [float(bounds[tree.feature[at]][tree.cut[at]])], -1)
        # The spread within a node is not known, and predictions do without it.
        out[own] = (number, (own, float(values[at]), float("nan"), [float(tree.rows[at]), float(tree.total[at]), float("nan")], int(tree.rows[at]),
                             -1.0 if leaf else float(tree.gain[at]), left, right, split))
        return own

    walk(0)
    return out


def save_model(spark: SparkSession, path: str, trees: list[Tree], bounds: list[np.ndarray], cfg) -> None:
    """Save the trees as a ``GBTClassificationModel``."""
    uid = f"GBTClassifier_{uuid4().hex[:12]}"

    def described(kind: str, name: str, **more) -> str:
        params = {"featuresCol": "_fv", "labelCol": "label", "maxDepth": cfg.max_depth, "maxBins": cfg.max_bins, "seed": cfg.seed, "impurity": "variance",
                  "minInstancesPerNode": cfg.min_instances_per_node}
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": name,
                           "paramMap": params | more.pop("params", {}), "defaultParamMap": {}, **more})

    whole = described("classification.GBTClassificationModel", uid, numFeatures=len(bounds), numTrees=len(trees), params={
        "maxIter": cfg.max_iter, "stepSize": cfg.step_size, "subsamplingRate": cfg.subsampling_rate, "featureSubsetStrategy": cfg.feature_subset})
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    each = [(i, described("regression.DecisionTreeRegressionModel", f"{uid}_{i}"), 1.0 if i == 0 else cfg.step_size) for i in range(len(trees))]
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [node for i, tree in enumerate(trees) for node in saved_nodes(i, tree, bounds)]
    spark.createDataFrame(nodes, "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
                          "gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, "
                          "numCategories int>>").coalesce(1).write.parquet(f"{path}/data")
