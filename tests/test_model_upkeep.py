"""Attribution, calibration, cross-validation and the switch to a newer model."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quipu.operators import calibration
from quipu.operators import features as FT
from quipu.operators import model as M
from quipu.plans import modelling, scoring
from quipu.sources import tables
from quipu.sources.schemas import LABEL

SMALL = M.BoostConfig(max_iter=5, max_depth=3, min_instances_per_node=40)


@pytest.fixture(scope="module")
def bundle_dir(spark, sf001):
    return modelling.train(spark, sf001, SMALL)


def node(left=-1, right=-1, feature=0, threshold=0.0, rows=1.0, prediction=0.0):
    return {"leftChild": left, "rightChild": right, "prediction": prediction, "impurityStats": [rows],
            "split": {"featureIndex": feature, "leftCategoriesOrThreshold": [threshold]}}


def test_explained_decisions_add_up_to_the_model(spark, sf001, bundle_dir):
    bundle = M.load_bundle(spark, bundle_dir)
    apps = tables.load_application_batch(spark, sf001)
    rows = scoring.explain_decisions(apps, bundle).toPandas()
    assert rows.groupby("application_id").feature.nunique().eq(20).all() and rows.base.nunique() == 1
    per = rows.groupby("application_id").agg(total=("aporte", "sum"), margin=("margen", "first"))
    assert np.allclose(per.total + rows.base[0], per.margin)
    predicted = scoring.batch_decisions(apps, bundle).select("application_id", "p_bajo").toPandas().set_index("application_id").p_bajo
    assert np.allclose(1 / (1 + np.exp(-2 * per.margin)), predicted[per.index])
    assert rows.valor[rows.feature == "EstadoCivil"].isna().all()
    given = apps.select("application_id", "monto").toPandas().set_index("application_id").monto
    shown = rows[rows.feature == "monto"].set_index("application_id").valor
    assert np.allclose(shown, given[shown.index], equal_nan=True)


def test_folds_are_even_and_depend_on_ids_only(spark):
    df = spark.range(1000).select(F.col("id").alias("loan_id"), (F.col("id") % 7 == 0).cast("int").alias(LABEL))
    fold = lambda d: {r.loan_id: r.fold for r in FT.even_folds(d, 3).collect()}
    a = fold(df)
    assert a == fold(df.repartition(13, "loan_id").orderBy(F.desc("loan_id")))
    for label in (0, 1):
        sizes = np.bincount([f for i, f in a.items() if (i % 7 == 0) == label])
        assert len(sizes) == 3 and sizes.max() - sizes.min() <= 1


def rising_fit(y, w):
    """Least squares over all ways to cut the values into blocks of one mean each."""
    best = None
    for cuts in itertools.product([0, 1], repeat=len(y) - 1):
        blocks = np.cumsum([0, *cuts])
        means = np.array([np.average(y[blocks == b], weights=w[blocks == b]) for b in range(blocks[-1] + 1)])
        if (np.diff(means) >= 0).all():
            error = (w * (means[blocks] - y) ** 2).sum()
            if best is None or error < best[0] - 1e-12:
                best = error, means[blocks]
    return best[1]


def test_calibration_is_the_best_rising_fit(spark, tmp_path):
    r = np.random.default_rng(2)
    p = r.integers(1, 10, 60) / 10
    label = (r.random(60) < 0.8 - 0.4 * (p > 0.5) + 0.3 * (p > 0.8)).astype(int)
    correction = calibration.fit(spark.createDataFrame(list(zip(p.tolist(), label.tolist())), "p double, y int"), "p", "y")
    x = np.unique(p)
    want = rising_fit(np.array([label[p == v].mean() for v in x]), np.array([(p == v).sum() for v in x]).astype(float))
    asked = [*x.tolist(), 0.0, 0.15, 1.0]
    calibration.save(spark, correction, str(tmp_path))
    loaded = calibration.load(spark, str(tmp_path))
    rows = spark.createDataFrame([(v,) for v in asked], "p double").select("p", calibration.apply(loaded, "p").alias("c")).collect()
    got = {row.p: row.c for row in rows}
    assert np.allclose([got[v] for v in x], want)
    assert got[0.0] == got[x[0]] and got[1.0] == got[x[-1]] and got[0.15] == pytest.approx((got[0.1] + got[0.2]) / 2)
    assert np.mean([got[v] for v in p]) == pytest.approx(label.mean())
    assert calibration.load(spark, str(tmp_path / "none")) is None


def test_training_uses_the_chosen_leaf(spark, tmp_path):
    assert modelling.with_chosen_leaf(spark, str(tmp_path), M.BoostConfig()).min_instances_per_node is None
    for leaf in (300, 30):
        modelling.save_leaf_choice(spark, str(tmp_path), leaf)
    assert modelling.with_chosen_leaf(spark, str(tmp_path) + "/", M.BoostConfig()).min_instances_per_node == 30
    assert modelling.with_chosen_leaf(spark, str(tmp_path), SMALL) == SMALL
