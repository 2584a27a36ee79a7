"""Distributed ranks: exact quantiles, exact stratified split and ROC AUC vs brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quipu.operators.features import stratified_split
from quipu.operators.ranking import exact_quantiles, mann_whitney_auc, running_totals


def _np_quantile(values, q):
    v = np.sort(np.asarray([x for x in values if x is not None and not np.isnan(x)], dtype=float))
    if len(v) == 0:
        return None
    return float(np.quantile(v, q, method="linear"))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3)), min_size=0, max_size=40))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).first()
    for i, q in enumerate([0.25, 0.5, 0.75]):
        want = _np_quantile(values, q)
        if want is None:
            assert got[f"q{i}"] is None
        else:
            assert got[f"q{i}"] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_even_count_median_is_mean_of_middles(spark):
    df = spark.createDataFrame([(1,), (2,), (10,), (20,), (None,)], "s int")
    assert exact_quantiles(df, ["s"], [0.5]).first().q0 == 6.0


def test_running_totals_across_partitions(spark):
    df = spark.range(0, 1000).selectExpr("id % 3 AS g", "id AS o", "1 AS w")
    out = running_totals(df, ["g"], ["o"], "w", "cum", buckets=7).collect()
    by_group = {}
    for r in sorted(out, key=lambda r: (r.g, r.o)):
        by_group[r.g] = by_group.get(r.g, 0) + 1
        assert r.cum == by_group[r.g]


def test_split_counts_and_determinism(spark):
    rows = [(i, 1 if i % 5 else 0) for i in range(1, 503)]
    df = spark.createDataFrame(rows, "loan_id long, Class_202309FM int")
    a = {r.loan_id: r.split for r in stratified_split(df.repartition(3)).collect()}
    b = {r.loan_id: r.split for r in stratified_split(df.repartition(11)).collect()}
    assert a == b
    for label in (0, 1):
        ids = [i for i, lab in rows if lab == label]
        n_test = sum(1 for i in ids if a[i] == "test")
        assert n_test == -(-len(ids) * 2 // 10)
    assert set(a.values()) == {"train", "test"} and len(a) == len(rows)


def test_auc_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(300), 2)  # rounded so that ties occur
    labels = (rng.random(300) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "p double, y int")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert mann_whitney_auc(df, "p", "y").first().roc_auc == pytest.approx(brute, abs=1e-12)


def test_auc_single_label_is_null(spark):
    df = spark.createDataFrame([(0.3, 1), (0.6, 1)], "p double, y int")
    assert mann_whitney_auc(df, "p", "y").first().roc_auc is None


def test_split_exact_with_many_hash_buckets(spark, monkeypatch):
    import quipu.operators.features as FT
    monkeypatch.setattr(FT, "ROWS_PER_SPLIT_BUCKET", 50)
    rows = [(i, 1 if i % 4 else 0) for i in range(1, 4001)]
    df = spark.createDataFrame(rows, "loan_id long, Class_202309FM int")
    a = {r.loan_id: r.split for r in stratified_split(df.repartition(4)).collect()}
    b = {r.loan_id: r.split for r in stratified_split(df.repartition(9)).collect()}
    assert a == b
    for label in (0, 1):
        ids = [i for i, lab in rows if lab == label]
        assert sum(1 for i in ids if a[i] == "test") == -(-len(ids) * 2 // 10)


def test_split_leaves_most_rows_where_they_are(spark, monkeypatch):
    """Exact with repeated ids too; only rows near the end of the test rows are moved to be ranked."""
    import quipu.operators.features as FT
    monkeypatch.setattr(FT, "ROWS_PER_SPLIT_BUCKET", 50)
    df = spark.range(0, 4000, 1, 4).select((F.col("id") % 1500).alias("loan_id"), F.when(F.col("id") % 7 > 0, F.col("id") % 2).alias("Class_202309FM"),
                                           F.spark_partition_id().alias("was")).localCheckpoint()
    rows = stratified_split(df).withColumn("now", F.spark_partition_id()).collect()
    assert sum(r.was != r.now for r in rows) < 400
    for label in (0, 1):
        n = df.where(F.col("Class_202309FM") == label).count()
        own = [r.split for r in rows if r.Class_202309FM == label]
        assert len(own) == n and own.count("test") == -(-n * 2 // 10)


def test_running_totals_many_value_buckets(spark):
    df = spark.range(0, 5000).selectExpr("id % 2 AS g", "(id * 7919) % 5000 AS o", "id % 3 AS w")
    out = running_totals(df, ["g"], ["o"], "w", "cum", buckets=23).collect()
    acc = {}
    for r in sorted(out, key=lambda r: (r.g, r.o)):
        acc[r.g] = acc.get(r.g, 0) + r.w
        assert r.cum == acc[r.g]


def test_exact_quantiles_when_brackets_miss(spark, monkeypatch):
    import quipu.operators.ranking as RK
    monkeypatch.setattr(RK, "APPROX_ACCURACY", 20)  # coarse brackets, some of which have to be widened
    rng = np.random.default_rng(11)
    x = rng.normal(size=3001).round(3)
    y = rng.integers(0, 40, size=3001).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = {r.column_name: r for r in RK.exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75], partitions=9).collect()}
    for name, values in (("x", x), ("y", y)):
        for i, q in enumerate([0.25, 0.5, 0.75]):
            assert got[name][f"q{i}"] == pytest.approx(float(np.quantile(values, q)), abs=1e-12)
