"""Feedback metrics: a recorded outcome log, and the retraining thresholds."""

import datetime as dt

import pytest

from quipu.operators.feedback import accuracy, crosstab, outcome_records, retrain_dataset, retrain_signal

# (predicted, real) of eleven logged evaluations with known outcomes.
RECORDED = ([("ALTO_RIESGO", "ALTO_RIESGO")] * 3 + [("BAJO_RIESGO", "BAJO_RIESGO")] * 5
            + [("BAJO_RIESGO", "MEDIO_RIESGO")] + [("MEDIO_RIESGO", "MEDIO_RIESGO")] * 2)


def _log(spark, pairs):
    return spark.createDataFrame([(p, r, p == r) for p, r in pairs],
                                 "prediccion_sistema string, resultado_real string, correcto boolean")


def test_recorded_accuracy_and_crosstab(spark):
    log = _log(spark, RECORDED)
    a = accuracy(log).first()
    assert (a.total, a.correctas, a.incorrectas) == (11, 10, 1)
    assert a.accuracy == pytest.approx(90.909090909)
    assert retrain_signal(accuracy(log)).first().reentrenar is False
    ct = {r.prediccion_sistema: r for r in crosstab(log).collect()}
    assert (ct["ALTO_RIESGO"].ALTO_RIESGO, ct["BAJO_RIESGO"].BAJO_RIESGO, ct["BAJO_RIESGO"].MEDIO_RIESGO) == (3, 5, 1)
    assert (ct["MEDIO_RIESGO"].MEDIO_RIESGO, ct["MEDIO_RIESGO"].ALTO_RIESGO) == (2, 0)
    assert (ct["All"].ALTO_RIESGO, ct["All"].BAJO_RIESGO, ct["All"].MEDIO_RIESGO, ct["All"].All) == (3, 5, 3, 11)


@pytest.mark.parametrize("n,correct,expected", [(49, 0, False), (50, 37, True), (60, 45, False), (0, 0, False)])
def test_retrain_thresholds(spark, n, correct, expected):
    pairs = [("BAJO_RIESGO", "BAJO_RIESGO")] * correct + [("BAJO_RIESGO", "ALTO_RIESGO")] * (n - correct)
    log = _log(spark, pairs) if pairs else spark.createDataFrame(
        [], "prediccion_sistema string, resultado_real string, correcto boolean")
    sig = retrain_signal(accuracy(log)).first()
    assert sig.reentrenar is expected and sig.total == n
    assert retrain_dataset(log).count() == (n if n >= 50 else 0)


def test_outcome_records_console_and_api(spark):
    at = dt.datetime(2024, 5, 1, 10, 20, 30)
    rows = [
        (1, at, "console", "", " 2", "3", None, None, None, None, None),
        (2, at, "console", "EVAL_1", "x", "1", None, None, None, None, None),
        (3, at, "api", "EVAL_2", "ALTO_RIESGO", "ALTO_RIESGO", at, 100.0, 80.0, 90.0, '{"monto": 100.0}'),
    ]
    df = spark.createDataFrame(rows, "submission_id long, submitted_at timestamp_ntz, channel string, "
                                     "id_evaluacion string, prediccion string, resultado string, "
                                     "fecha_evaluacion timestamp_ntz, monto double, score_difuso double, "
                                     "confianza double, datos_entrada string")
    got = {r.submission_id: r for r in outcome_records(df).collect()}
    assert got[1].id_evaluacion == "MANUAL_20240501102030"
    assert (got[1].prediccion_sistema, got[1].resultado_real, got[1].correcto) == ("MEDIO_RIESGO", "ALTO_RIESGO", False)
    assert (got[2].prediccion_sistema, got[2].correcto) == ("BAJO_RIESGO", True)
    assert got[1].monto == 0.0 and got[1].datos_cliente == "{}" and got[1].fecha_evaluacion == at
    assert got[3].correcto is True and got[3].datos_cliente == '{"monto": 100.0}'
