"""Report layout, order of feature importances, and what appending to the feedback log keeps."""

import datetime as dt

from pyspark.sql import functions as F

from quipu.operators.decisions import render_report
from quipu.operators.model import BoostConfig
from quipu.plans import modelling
from quipu.plans.feedback import append_feedback
from quipu.session import new_run_dir
from quipu.sources import schemas as S

NOW = dt.datetime(2024, 5, 6, 7, 8, 9)


def test_report_layout(spark):
    row = spark.createDataFrame([("OTRA_CLASE", 87.25, 41.5, 12.75, 87.25)],
                                "clase string, confianza double, score_difuso double, prob_alto double, prob_bajo double")
    text = render_report(row, F.lit(NOW).cast("timestamp_ntz")).first().report
    rule = "=" * 60
    assert text.split("\n") == [
        rule, "REPORTE DE EVALUACIÓN DE RIESGO CREDITICIO", rule, "", "Fecha: 2024-05-06 07:08:09", "",
        "CLASIFICACIÓN: OTRA_CLASE", "Confianza: 87.3%", "Score Difuso: 41.50/100", "",
        "PROBABILIDADES:", "  ALTO_RIESGO: 12.8%", "  BAJO_RIESGO: 87.3%", "",
        "RECOMENDACIÓN:", "  Requiere evaluación manual", "", rule]


def test_top_features_by_importance_then_name(spark):
    bundle = new_run_dir(spark, "test-importances")
    found = [("b", 0.2), ("a", 0.2), ("c", 0.5), ("d", 0.0), ("e", 0.1)]
    spark.createDataFrame(found, "feature string, importance double").write.parquet(f"{bundle}/importances")
    modelling.register(spark, modelling._registry(spark), bundle, BoostConfig(), bundle, NOW)
    assert [tuple(r) for r in modelling.top_features(spark, bundle, 4).collect()] == [(1, "c", 0.5), (2, "a", 0.2), (3, "b", 0.2), (4, "e", 0.1)]


def test_appending_keeps_the_log_and_repeats(spark, tmp_path):
    record = ("EVAL_1", NOW, NOW, "BAJO_RIESGO", "BAJO_RIESGO", True, 1.0, 2.0, 3.0, "{}")
    rows = spark.createDataFrame([dict(zip([f.name for f in S.FEEDBACK_SCHEMA.fields], record))], S.FEEDBACK_SCHEMA)
    path = str(tmp_path / "log")
    rows.write.parquet(path)
    append_feedback(path, rows.withColumn("submission_id", F.lit(7)))
    log = spark.read.parquet(path)
    assert log.columns == [f.name for f in S.FEEDBACK_SCHEMA.fields] and log.count() == 2 and log.distinct().count() == 1
