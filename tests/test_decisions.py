"""Override policy, fuzzy-only decisions and key factors on hand-built rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quipu.operators.decisions import NOTE_GREY, NOTE_MODEL, NOTE_VETO, fuzzy_only_decision, hybrid_decision, key_factors

RANK = {"BAJO_RIESGO": 0, "MEDIO_RIESGO": 1, "ALTO_RIESGO": 2}


def _decide(spark, rows):
    df = spark.createDataFrame(rows, "id int, score_difuso double, prediccion int, p_alto double, p_bajo double")
    return {r.id: r for r in hybrid_decision(df).collect()}


def test_policy_thresholds(spark):
    scores = [49.999999999, 50.0, 55.0, 75.0, 75.5, 76.0, 76.000000001, 94.58333333]
    rows = [(i, s, 1, 0.2, 0.8) for i, s in enumerate(scores)]
    rows += [(100 + i, s, 0, 0.7, 0.3) for i, s in enumerate(scores)]
    got = _decide(spark, rows)
    expect_low = ["BAJO_RIESGO", "MEDIO_RIESGO", "MEDIO_RIESGO", "MEDIO_RIESGO", "BAJO_RIESGO", "BAJO_RIESGO",
                  "ALTO_RIESGO", "ALTO_RIESGO"]
    for i, cls in enumerate(expect_low):
        assert got[i].clase == cls
        assert got[100 + i].clase == "ALTO_RIESGO" and got[100 + i].nota_decision == NOTE_MODEL
    grey = got[2]
    assert (grey.confianza, grey.prob_alto, grey.prob_bajo, grey.nota_decision) == (55.0, 40.0, 60.0, NOTE_GREY)
    veto = got[7]
    assert veto.confianza == pytest.approx(94.58333333) and veto.prob_alto == 95.0 and veto.nota_decision == NOTE_VETO
    assert got[0].confianza == pytest.approx(80.0) and got[0].prediccion_numerica == 1


def test_veto_keeps_larger_model_confidence(spark):
    got = _decide(spark, [(1, 93.66666666666666, 1, 0.02, 0.98)])
    assert got[1].confianza == pytest.approx(98.0) and got[1].clase == "ALTO_RIESGO"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 100), st.floats(0, 1)), min_size=1, max_size=30))
def test_policy_never_lowers_model_risk(spark, cases):
    rows = [(i, s, 1 if p > 0.5 else 0, 1 - p, p) for i, (s, p) in enumerate(cases)]
    for r in _decide(spark, rows).values():
        model = "BAJO_RIESGO" if r.prediccion == 1 else "ALTO_RIESGO"
        assert RANK[r.clase] >= RANK[model]


def test_fuzzy_only_formulas(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 34.999), (3, 35.0), (4, 50.0), (5, 65.0), (6, 100.0)],
                               "id int, score_difuso double")
    got = {r.id: r for r in fuzzy_only_decision(df).collect()}
    assert got[1].clase == "BAJO_RIESGO" and got[1].confianza == 100.0 and got[1].w_bajo == 100.0
    assert got[3].clase == "MEDIO_RIESGO" and got[3].confianza == 70.0 and got[3].w_medio == pytest.approx(70.0)
    assert got[4].w_bajo == 0.0 and got[4].w_alto == 0.0 and got[4].w_medio == 100.0
    assert got[5].clase == "ALTO_RIESGO" and got[5].confianza == 80.0
    assert got[6].confianza == 100.0 and got[6].w_alto == 100.0 and got[6].w_medio == 0.0


def test_key_factors_order_and_defaults(spark):
    df = spark.createDataFrame(
        [(1, 20000.0, 1500.0, 4, 350, 0.7), (2, None, None, 40, 720, 0.1), (3, 5000.0, 1500.0, 20, 600, 0.5)],
        "application_id int, monto double, SalarioNormalizado double, iAntiguedadBancarizado int, "
        "ScoreOriginacionMicro int, covid_intensity double")
    got = {}
    for r in key_factors(df).collect():
        got.setdefault(r.application_id, []).append((r.orden, r.factor, r.polaridad))
    assert got[1] == [(1, "ratio_deuda_ingreso", "NEGATIVO"), (2, "iAntiguedadBancarizado", "NEGATIVO"),
                      (3, "ScoreOriginacionMicro", "NEGATIVO"), (4, "covid_intensity", "NEGATIVO")]
    assert got[2] == [(1, "ratio_deuda_ingreso", "POSITIVO"), (2, "iAntiguedadBancarizado", "POSITIVO"),
                      (3, "ScoreOriginacionMicro", "POSITIVO")]
    assert 3 not in got
