"""Boosted trees for many rows: exact sums however the rows lie, and a saved model that predicts what the trees say."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quipu.operators import boosting as B
from quipu.operators import model as M

CFG = M.BoostConfig(max_iter=4, max_depth=3, min_instances_per_node=20)


@pytest.fixture(scope="module")
def loans(spark):
    # Made-up loans: the label follows the first two features; some ids are missing or repeated.
    ids = F.when(F.col("id") % 50 > 0, F.col("id") % 2500)
    rows = spark.range(3000).select(ids.alias("loan_id"), *(F.rand(k).alias(f"x{k}") for k in range(3)), F.rand(9).alias("u"))
    rows = rows.select("loan_id", F.array("x0", "x1", F.floor(F.col("x2") * 3).cast("double")).alias("features"),
                       (F.col("u") < 0.2 + 0.4 * F.col("x0") + 0.3 * F.col("x1")).cast("double").alias("label"))
    return rows.localCheckpoint()


def test_trees_do_not_depend_on_where_rows_lie(loans, monkeypatch):
    two, bounds = B.boosted_trees(loans, 3000, CFG)
    monkeypatch.setattr(B, "ROWS_PER_TASK", 700)
    four, _ = B.boosted_trees(loans.orderBy(F.desc("label")).repartition(5), 3000, CFG)
    assert len(bounds[2]) == 2 and len(two) == len(four) == 4
    assert all(np.array_equal(a, b) for one, other in zip(two, four) for a, b in zip(one, other))


def test_rows_reach_the_same_nodes_by_comparing_and_by_looking_up(monkeypatch):
    chance = np.random.default_rng(5)
    codes = chance.integers(0, 1024, (3, 2000)).astype(np.uint16)
    tree = B.Tree(chance.integers(-1, 6, 31), chance.integers(0, 31, 31), *np.zeros((3, 31)))
    bins = np.stack([codes >> 5, codes & 31], axis=1).reshape(6, -1)
    at = np.zeros(2000, int)
    for level in range(5):
        for compared in (0, 2, 5):
            monkeypatch.setattr(B, "COMPARED_LEVELS", compared)
            assert np.array_equal(B.places(codes, tree, level, 5), at)
        right = (tree.feature[at] >= 0) & (bins[tree.feature[at], np.arange(2000)] > tree.cut[at])
        at = 2 * at + 1 + right


def test_first_split_explains_most(loans):
    whole = M.BoostConfig(max_iter=1, max_depth=1, min_instances_per_node=20, subsampling_rate=1.0, feature_subset="1.0")
    (tree,), bounds = B.boosted_trees(loans, 3000, whole)
    rows = loans.collect()
    x, y = np.array([r.features for r in rows]), np.array([2 * r.label - 1 for r in rows])
    squares = lambda side: y[side].sum() ** 2 / max(side.sum(), 1)
    gains = {(f, k): squares(x[:, f] <= b) + squares(x[:, f] > b) for f, own in enumerate(bounds) for k, b in enumerate(own)
             if min((x[:, f] <= b).sum(), (x[:, f] > b).sum()) >= 20}
    best = max(gains, key=gains.get)
    left = x[:, best[0]] <= bounds[best[0]][best[1]]
    assert (tree.feature[0], tree.cut[0]) == best
    assert tree.values()[1:3] == pytest.approx([y[left].mean(), y[~left].mean()])


def test_many_rows_give_a_model_that_follows_their_trees(loans, monkeypatch):
    """Beyond the limit rows are packed; the model is of the usual kind and adds up the same trees."""
    monkeypatch.setattr(M, "MLLIB_ROWS", 1000)
    model, (trees, bounds) = M.fit_classifier(loans, CFG), B.boosted_trees(loans, 3000, CFG)
    assert model.getNumTrees == 4 and model.treeWeights == [1.0, 0.05, 0.05, 0.05]

    def margin(x):
        total = 0.0
        for weight, tree in zip(model.treeWeights, trees):
            at = 0
            while tree.feature[at] >= 0:
                at = 2 * at + 1 + (x[tree.feature[at]] > bounds[tree.feature[at]][tree.cut[at]])
            total += weight * tree.values()[at]
        return total

    rows = M.predict(model, loans).select("features", "p_bajo").collect()
    assert [r.p_bajo for r in rows] == pytest.approx([1 / (1 + np.exp(-2 * margin(r.features))) for r in rows])


def test_models_fitted_side_by_side_share_jobs_and_equal_single_ones(spark, loans):
    few = loans.withColumn("features", F.slice("features", 1, 2)).where("label = 1 or loan_id % 3 > 0")
    large = M.BoostConfig(max_iter=4, max_depth=3, min_instances_per_node=500)
    fits = [(loans, 3000, CFG), (few, few.count(), CFG), (loans, 3000, large)]
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext

    def jobs(group, fit):
        context.setJobGroup(group, group)
        try:
            return fit(), len(tracker.getJobIdsForGroup(group))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)

    together, n_together = jobs("together", lambda: B.boosted_side_by_side(fits))
    single, n_single = jobs("single", lambda: [B.boosted_trees(*fit) for fit in fits])
    assert n_together < n_single * 0.7
    for (trees, bounds), (own_trees, own_bounds) in zip(together, single):
        assert all(np.array_equal(a, b) for a, b in zip(bounds, own_bounds))
        assert len(trees) == len(own_trees) == 4 and all(np.array_equal(a, b) for one, other in zip(trees, own_trees) for a, b in zip(one, other))
