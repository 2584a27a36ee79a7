"""Fuzzy scoring: recorded scores, derived cases, laws and edges."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quipu.operators.applications import prepare_applications
from quipu.operators.fuzzy import OUTPUT_TRIANGLES, _centroid, centroid_function, with_band, with_fuzzy_score

# Applicant inputs and the scores recorded for them in the service's decision log:
# amount, income, months banked, over-indebtedness score, prior debt, covid, score.
RECORDED = [
    (2300, 1200, 6, 700, 1200, 0.0, 50.3372317494941),
    (20000, 4500, 60, 720, 15000, 0.2, 45.52993005260885),
    (20000, 950, 2, 250, 500, 0.9, 94.58333333333331),
    (5000, 1800, 14, 500, 2000, 0.4, 54.99999999999999),
    (4500, 1500, 10, 500, 1000, 0.7, 54.99999999999999),
    (15000, 3500, 36, 650, 8000, 0.3, 32.91407868137163),
    (40000, 1500, 36, 350, 8000, 0.4, 50.0),
    (20000, 1500, 4, 350, 2000, 0.3, 93.66666666666666),
]

# Direct rule-base inputs (ratio, tenure, score, debt, covid) and their scores.
DIRECT = [
    (1.5, 48, 850, 0.2, 0.1, 24.07718295, "MUY_BAJO"),
    (4.0, 18, 550, 0.5, 0.4, 55.0, "MEDIO"),
    (8.0, 2, 250, 0.9, 0.8, 79.25601040, "ALTO"),
    (10, 3, 250, 0.4, 0.7, 73.07692308, "ALTO"),
]


def test_recorded_scores(spark):
    rows = [(i, float(m), float(s), t, sc, float(p), c)
            for i, (m, s, t, sc, p, c, _) in enumerate(RECORDED)]
    df = spark.createDataFrame(rows, "id int, monto double, SalarioNormalizado double, "
                               "iAntiguedadBancarizado int, Score_Sobreendeudamiento int, "
                               "MaxMontoInterno double, covid_intensity double")
    got = {r.id: (r.score_difuso, r.rule_fired)
           for r in with_fuzzy_score(prepare_applications(df)).collect()}
    for i, rec in enumerate(RECORDED):
        assert got[i][0] == pytest.approx(rec[-1], abs=1e-9)
    assert got[6][1] is False and got[0][1] is True


def test_direct_inputs_and_bands(spark):
    df = spark.createDataFrame(
        [(i, float(r), t, s, float(d), float(c)) for i, (r, t, s, d, c, _, _) in enumerate(DIRECT)],
        "id int, ratio_deuda_ingreso double, iAntiguedadBancarizado int, "
        "Score_Sobreendeudamiento int, MaxMontoInterno_normalizado double, covid_intensity double")
    got = {r.id: r for r in with_band(with_fuzzy_score(df)).collect()}
    for i, case in enumerate(DIRECT):
        assert got[i].score_difuso == pytest.approx(case[5], abs=1e-8)
        assert got[i].interpretacion_difusa == case[6]


def test_centroid_no_rule_and_range():
    import numpy as np
    rng = np.random.default_rng(7)
    cuts = rng.random((500, 5)) * (rng.random((500, 5)) > 0.4)
    scores = _centroid(cuts)
    assert np.all((scores >= 0) & (scores <= 100))
    assert _centroid(np.zeros((1, 5)))[0] == 50.0


def test_null_inputs_take_defaults(spark):
    # All inputs NULL: ratio 0, tenure 0, score 500, debt 0, covid 0 (explicit here).
    df = spark.createDataFrame([(1, None, None, None, None, 0.0)],
                               "id int, ratio_deuda_ingreso double, iAntiguedadBancarizado int, "
                               "Score_Sobreendeudamiento int, MaxMontoInterno_normalizado double, "
                               "covid_intensity double")
    dflt = spark.createDataFrame([(1, 0.0, 0, 500, 0.0, 0.0)],
                                 "id int, ratio_deuda_ingreso double, iAntiguedadBancarizado int, "
                                 "Score_Sobreendeudamiento int, MaxMontoInterno_normalizado double, "
                                 "covid_intensity double")
    a = with_fuzzy_score(df).first().score_difuso
    b = with_fuzzy_score(dflt).first().score_difuso
    assert a == b and not math.isnan(a)


def test_scores_do_not_depend_on_how_many_rows_are_scored_at_once():
    cuts = np.random.default_rng(3).random((300, 5)) * (np.arange(300)[:, None] % 3 > 0)
    whole, few = (centroid_function(OUTPUT_TRIANGLES, rows_at_once=n)(cuts) for n in (300, 7))
    assert np.array_equal(whole, few) and whole[0] == 50.0
    assert len(centroid_function(OUTPUT_TRIANGLES)(cuts[:0])) == 0
