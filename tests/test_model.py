"""Model mechanics on the smallest tables with a small boosting profile."""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from quipu.operators import features as FT
from quipu.operators import metrics as MT
from quipu.operators import model as M
from quipu.plans import modelling

SMALL = M.BoostConfig(max_iter=8, max_depth=3, min_instances_per_node=50)


@pytest.fixture(scope="module")
def bundle_dir(spark, sf001):
    return modelling.train(spark, sf001, SMALL)


def test_bundle_contents(spark, bundle_dir):
    rows = spark.read.parquet(f"{bundle_dir}/training_rows")
    assert rows.select(F.size("features").alias("n")).distinct().collect()[0].n == len(FT.FEATURE_ORDER) == 20
    metrics = {r.metric: r.value for r in spark.read.parquet(f"{bundle_dir}/metrics").collect()}
    assert set(metrics) == {"accuracy", "precision", "recall", "f1", "roc_auc"}
    imp = spark.read.parquet(f"{bundle_dir}/importances").collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0) and all(r.importance >= 0 for r in imp)


def test_probabilities_and_roundtrip(spark, bundle_dir):
    b = M.load_bundle(spark, bundle_dir)
    rows = spark.read.parquet(f"{bundle_dir}/training_rows")
    pred = M.predict(b.model, rows).collect()
    assert all(abs(r.p_alto + r.p_bajo - 1.0) < 1e-12 for r in pred)
    assert all(r.prediccion == (1 if r.p_bajo > r.p_alto else 0) for r in pred if r.p_bajo != r.p_alto)
    other = spark.newSession()
    again = {r.loan_id: r.p_bajo for r in M.predict(M.load_bundle(other, bundle_dir).model,
                                                    other.read.parquet(f"{bundle_dir}/training_rows")).collect()}
    assert all(again[r.loan_id] == r.p_bajo for r in pred)


def test_metrics_follow_confusion(spark, bundle_dir):
    b = M.load_bundle(spark, bundle_dir)
    test = M.predict(b.model, spark.read.parquet(f"{bundle_dir}/training_rows").where("split = 'test'"))
    conf = {(r.actual, r.predicted): r.n for r in MT.confusion(test).collect()}
    n = sum(conf.values())
    s = MT.summary_metrics(MT.confusion(test)).first()
    assert s.accuracy == pytest.approx((conf[(0, 0)] + conf[(1, 1)]) / n)
    lift = MT.baseline_lift(MT.confusion(test)).first()
    support1 = conf[(1, 0)] + conf[(1, 1)]
    assert lift.baseline == pytest.approx(max(support1, n - support1) / n)


def test_unseen_category_and_missing_feature(spark):
    mapping = FT.fit_label_encoder(spark.createDataFrame([("CASADO",), (None,), ("SOLTERO",)], "EstadoCivil string"),
                                   "EstadoCivil")
    codes = {r.value: r.code for r in mapping.collect()}
    assert codes == {"CASADO": 0, "SOLTERO": 1, "nan": 2}
    df = spark.createDataFrame([("VIUDO",), (None,)], "EstadoCivil string")
    got = [r.EstadoCivil_encoded for r in FT.apply_label_encoder(df, mapping, "EstadoCivil").collect()]
    assert sorted(got) == [-1, 2]
    scaler = FT.fit_scaler(spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "monto double, Sexo double"),
                           ["monto", "Sexo"])
    params = FT.scaler_params(scaler)
    assert params["monto"] == (2.0, 1.0) and params["Sexo"] == (5.0, 0.0)
    out = FT.apply_scaler(spark.createDataFrame([(3.0, 5.0)], "monto double, Sexo double"), params).first()
    assert (out.monto, out.Sexo) == (1.0, 0.0)


def test_calibration_matches_pandas(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    p = np.append(rng.random(500), [1.0, 0.0, 0.1])
    y = (rng.random(503) < p).astype(int)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(p, y)], "p_bajo double, label double")
    got = {r.bin: r for r in MT.calibration(df).collect()}
    bins = np.minimum(np.floor(p * 10), 9).astype(int)
    for b in np.unique(bins):
        sel = bins == b
        assert got[b].n == sel.sum()
        assert got[b].p_media == pytest.approx(p[sel].mean()) and got[b].tasa_observada == pytest.approx(y[sel].mean())


def test_regional_stream_matches_batch_and_refreshes_factors(spark, sf001, bundle_dir, tmp_path):
    from quipu.operators import regions as R
    from quipu.plans.scoring import regional_scores
    from quipu.sources import tables
    from quipu.streaming import streams as S

    bundle = M.load_bundle(spark, bundle_dir)
    # Made-up factors for the test: every application names LIMA, except odd rows with no region.
    apps = tables.load_applications_raw(spark, sf001).withColumn(
        "departamento", F.when(F.col("application_id") % 3 == 0, F.lit(None)).otherwise(F.lit(" lima ")))
    offices = spark.createDataFrame([(1, "CUSCO")], "office_id long, region string")
    intensity = spark.createDataFrame([("LIMA", 0.7), ("CUSCO", 0.2)], "region string, intensity double")
    latest_path = str(tmp_path / "latest")
    spark.createDataFrame([(1.5,)], "anomalia double").write.parquet(latest_path)

    def resolve(batch):
        return R.resolve_external_factors(batch, offices, intensity, spark.read.parquet(latest_path))

    ids = sorted(r.application_id for r in apps.select("application_id").distinct().collect())
    cut = ids[len(ids) // 2]
    first = apps.where(F.col("application_id") <= cut)
    paths = S.StreamPaths(str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    first.coalesce(1).write.mode("append").parquet(paths.source)
    S.regional_decision_stream(spark, paths, apps.schema, bundle, resolve).awaitTermination()
    # The factor source changes between runs; resubmitted copies of early ids arrive again.
    spark.createDataFrame([(-0.5,)], "anomalia double").write.mode("overwrite").parquet(latest_path)
    apps.where(F.col("application_id") > cut).unionByName(first.limit(5)).coalesce(1) \
        .write.mode("append").parquet(paths.source)
    S.regional_decision_stream(spark, paths, apps.schema, bundle, resolve).awaitTermination()

    out = S.decisions_so_far(spark, paths)
    assert out.count() == len(ids) == out.select("application_id").distinct().count()
    live = out.where("fuente_datos = 'TIEMPO_REAL'")
    early = {r.temperatura_anomalia for r in live.where(F.col("application_id") <= cut).collect()}
    late = {r.temperatura_anomalia for r in live.where(F.col("application_id") > cut).collect()}
    assert early == {1.5} and late == {-0.5}
    assert {r.covid_intensity for r in live.collect()} == {0.7}

    batch = tables.doubles_nan_to_null(first)
    expect = regional_scores(resolve(batch), batch.columns, bundle)  # latest is now -0.5
    cols = ["application_id", "clase", "confianza", "score_difuso"]
    static = out.where(F.col("application_id") <= cut).where("fuente_datos = 'ESTATICOS'").select(*cols)
    assert sorted(static.collect()) == sorted(expect.where("fuente_datos = 'ESTATICOS'").select(*cols).collect())


def test_batch_decisions_report_inputs_as_given(spark, sf001, bundle_dir):
    from quipu.plans.scoring import EXPORTED_INPUTS, batch_decisions
    from quipu.sources import tables

    apps = tables.load_application_batch(spark, sf001)
    got = batch_decisions(apps, M.load_bundle(spark, bundle_dir)).select("application_id", *EXPORTED_INPUTS)
    given = apps.select("application_id", *EXPORTED_INPUTS)
    assert got.schema == given.schema
    assert sorted(got.collect()) == sorted(given.collect())


def test_scoring_odd_applications_one_row_per_id(spark, data_root, bundle_dir):
    import os

    from quipu.plans.applications import external_factors
    from quipu.plans.scoring import batch_decisions, regional_scores
    from quipu.sources import tables

    odd = os.path.join(data_root, "odd")
    bundle = M.load_bundle(spark, bundle_dir)
    ids = tables.read_table(spark, odd, "applications").select("application_id").distinct().count()
    batch = batch_decisions(tables.load_application_batch(spark, odd), bundle)
    assert batch.count() == batch.select("application_id").distinct().count() == ids
    assert batch.where(F.col("clase").isNull() | F.col("confianza").isNull()).count() == 0
    apps = tables.load_application_batch(spark, odd)
    regional = regional_scores(external_factors(spark, odd, apps), apps.columns, bundle)
    assert regional.count() == regional.select("application_id").distinct().count() == ids
    assert regional.where(F.col("covid_intensity").isNull() | F.col("temperatura_anomalia").isNull()).count() == 0


def test_only_training_makes_a_model(spark, tmp_path):
    """The newest saved model of a folder is used, also by a new process; without one, scoring fails."""
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        modelling.load(spark, folder)
    columns = modelling.REGISTRY_SCHEMA
    rows = [(folder, str(M.BoostConfig()), "old", dt.datetime(2024, 1, 1)), (folder, str(M.BoostConfig()), "new", dt.datetime(2024, 2, 1))]
    spark.createDataFrame(rows, columns).write.mode("append").parquet(modelling._registry(spark))
    assert modelling.bundle_path(spark, folder + "/") == "new"


def test_nearly_all_trees_split(spark):
    # Made-up loans: the label follows one feature weakly.
    loans = spark.range(6000).select(F.col("id").alias("loan_id"), *(F.rand(k).alias(f"x{k}") for k in range(3)), F.rand(9).alias("u"))
    loans = loans.select("loan_id", F.array("x0", "x1", "x2").alias("features"), (F.col("u") < 0.6 + 0.3 * F.col("x0")).cast("double").alias("label"))
    model = M.fit_classifier(loans, M.BoostConfig(max_iter=20))
    again = M.fit_classifier(loans.repartition(7, "u"), M.BoostConfig(max_iter=20))
    assert sum(t.numNodes > 1 for t in model.trees) >= 19
    assert model.toDebugString.split("\n", 1)[1] == again.toDebugString.split("\n", 1)[1]


def test_files_are_scored_like_the_table(spark, sf001, bundle_dir, tmp_path):
    from quipu.plans.scoring import batch_decisions, score_application_files
    from quipu.sources import tables
    from quipu.sources.sinks import write_csv

    apps = tables.read_table(spark, sf001, "applications")
    write_csv(apps.select(*reversed(apps.columns)).repartition(3), str(tmp_path / "in"))
    got = score_application_files(spark, str(tmp_path / "in"), bundle_dir, str(tmp_path / "out"))
    want = batch_decisions(tables.load_application_batch(spark, sf001), M.load_bundle(spark, bundle_dir))
    want = want.select("application_id", "clase", "confianza", "score_difuso", "monto", "SalarioNormalizado", "ScoreOriginacionMicro")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert spark.read.parquet(str(tmp_path / "out" / "class_distribution")).count() == 3
    with pytest.raises(FileNotFoundError):
        score_application_files(spark, str(tmp_path / "in"), str(tmp_path / "none"))
