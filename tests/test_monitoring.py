"""Backtest and loan exports, with expected rows worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from quipu.plans.files import prepare_export_lines, read_export_lines
from quipu.operators.rule_weights import learned_weights
from quipu.plans.scoring import suggested_amounts
from quipu.sources import schemas as S

T = [dt.datetime(2025, m, 1) for m in (1, 4, 7)]


def test_export_files_to_prepared_loans(spark, tmp_path):
    values = {c: "1" for c in S.LOAN_COLUMNS} | {"fechaotorgamiento": "2021-03-14", "EstadoCivil": "SINGLE", "monto": "500.5"}
    line = lambda columns, **new: ";".join({**values, **new}[c] for c in columns)
    turned = S.LOAN_COLUMNS[::-1]
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join(["﻿" + ";".join(S.LOAN_COLUMNS), line(S.LOAN_COLUMNS, monto="700"), f'"{line(S.LOAN_COLUMNS)}" ']))
    (folder / "b.csv").write_text("\n".join([";".join(turned), line(turned), line(turned, Class_202309FM="7")]))
    factors = spark.createDataFrame([(0.5, 0.0)], "covid_intensity double, temperatura_anomalia double")
    out = prepare_export_lines(read_export_lines(spark, str(folder)), factors, str(tmp_path / "out")).collect()
    assert sorted((r.file_name[-5:], r.line_no, r.monto, r.anio, r.mes) for r in out) == [("a.csv", 2, 700.0, 2021, 3), ("a.csv", 3, 500.5, 2021, 3)]
    assert spark.read.parquet(str(tmp_path / "out/dedup_report")).first().removed == 1


OUTCOME = "outcome_id long, application_id long, reported_at timestamp_ntz, Saldo double, AtrasoMaximo int"


def by_amount(apps):
    """A stand-in for the model: low risk up to each applicant's limit."""
    return apps.withColumn("clase", F.when(F.col("monto") <= F.col("tope"), "BAJO_RIESGO").otherwise("ALTO_RIESGO")) \
               .withColumns({"score_difuso": F.lit(40.0), "confianza": F.lit(0.8)})


def test_largest_amount_of_low_risk(spark, tmp_path):
    rows = [(1, 1000.0, 1000.0), (2, 1000.0, 720.0), (3, 1000.0, 49.0), (4, None, 10.0), (5, 0.0, 10.0), (6, -5.0, -9.0)]
    apps = spark.createDataFrame(rows, "application_id long, monto double, tope double")
    got = {r.application_id: r.monto_sugerido for r in suggested_amounts(apps, by_amount, str(tmp_path / "offers")).collect()}
    assert got == {1: 1000.0, 2: 700.0, 3: None, 4: None, 5: None, 6: None}


def test_a_misleading_rule_loses_weight(spark):
    """Rule 1 calls for a very high score but holds for good loans beside rule 10; rule 2 tells the truth."""
    strengths = lambda *held: [0.8 if rule in held else 0.0 for rule in range(1, 16)]
    rows = [(strengths(1, 10), False)] * 60 + [(strengths(2, 10), True)] * 30 + [(strengths(10), False)] * 30
    weights = learned_weights(spark.createDataFrame(rows, "reglas array<double>, mora boolean"))
    assert weights[0] < 0.3 and weights[1] == 1 and all(0 <= w <= 1 for w in weights)
    assert all(w == 1 for rule, w in enumerate(weights, 1) if rule not in (1, 2, 10))
    assert learned_weights(spark.createDataFrame(rows[:60], "reglas array<double>, mora boolean")) == [1.0] * 15
