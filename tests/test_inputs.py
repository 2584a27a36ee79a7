"""Inputs: loan cleaning steps, application checks, request bodies and raw export lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quipu.operators.applications import prepare_applications, validate_applications
from quipu.operators.loans import dedup_loans, with_debt_income_ratio, with_grant_date_parts, with_recoded_marital
from quipu.operators.regions import intensity_from_location_counts, region_case_stats
from quipu.plans.files import parse_lines, repair_lines
from quipu.sources.schemas import LOAN_COLUMNS, loan_schema


def test_ratio_edges(spark):
    df = spark.createDataFrame([(1, 1000.0, 0.0), (2, 1000.0, -1e-5), (3, None, 10.0), (4, -5.0, 10.0),
                                (5, 1e9, 1.0), (6, 100.0, None)], "loan_id int, monto double, SalarioNormalizado double")
    got = {r.loan_id: r.ratio_deuda_ingreso for r in with_debt_income_ratio(df).collect()}
    assert got[1] == 10.0 and got[2] is None and got[3] is None and got[4] == 0.0 and got[5] == 10.0
    assert got[6] is None


def test_grant_dates(spark):
    texts = ["2021-03-15", " 2021-03-15 ", "20210315", "2021-03-15 10:11:12", "15/03/2021", "2021-02-31",
             "N/D", "", None, "2021-13-01"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "loan_id int, fechaotorgamiento string")
    got = {r.loan_id: (r.fecha, r.anio, r.mes) for r in with_grant_date_parts(df).collect()}
    assert got[0] == (dt.datetime(2021, 3, 15), 2021, 3) == got[1][:1] + got[0][1:]
    assert got[2][0] == dt.datetime(2021, 3, 15) and got[3][0] == dt.datetime(2021, 3, 15, 10, 11, 12)
    for i in range(4, 10):
        assert got[i] == (None, None, None)


def test_marital_recode_is_exact(spark):
    vals = ["MARRIED", "married", " SINGLE", "CASADO", None, "WIDOWED", "UNKNOWN"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "loan_id int, EstadoCivil string")
    got = [r.EstadoCivil for r in with_recoded_marital(df).orderBy("loan_id").collect()]
    assert got == ["CASADO", "OTRO", "OTRO", "OTRO", "OTRO", "VIUDO", "OTRO"]


def test_dedup_treats_nulls_as_equal(spark):
    base = [None] * len(LOAN_COLUMNS)
    other = list(base)
    other[LOAN_COLUMNS.index("monto")] = 5.0
    rows = [(3, *base), (1, *base), (2, *other), (2, *other)]
    out = dedup_loans(spark.createDataFrame(rows, loan_schema())).collect()
    assert sorted(r.loan_id for r in out) == [1, 2]


def test_prepare_applications_defaults_and_nan(spark):
    df = spark.createDataFrame([(1, 1000.0, 500.0, 60000.0, None, None), (2, 1000.0, 500.0, -1.0, 0.9, 1.5)],
                               "application_id int, monto double, SalarioNormalizado double, MaxMontoInterno double, "
                               "covid_intensity double, temperatura_anomalia double")
    got = {r.application_id: r for r in prepare_applications(df).collect()}
    assert got[1].covid_intensity == 0.3 and got[1].temperatura_anomalia == 0.0
    assert got[1].MaxMontoInterno_normalizado == 1.0 and got[2].MaxMontoInterno_normalizado == 0.0
    assert got[2].covid_intensity == 0.9 and got[1].ratio_deuda_ingreso == pytest.approx(2.0, rel=1e-6)


def test_validation_lists_every_failure(spark):
    nan = float("nan")
    df = spark.createDataFrame([
        (1, 0.0, 400, 16, -1.0, 1200, 500),
        (2, nan, None, None, nan, None, None),
        (3, 100.0, 360, 100, 0.0, 0, 1000),
    ], "application_id int, monto double, PlazoReal int, EdadDesembolsoNormalizada int, SalarioNormalizado double, "
       "ScoreOriginacionMicro int, Score_Sobreendeudamiento int")
    got = {r.application_id: (r.valido, r.errores) for r in validate_applications(df).collect()}
    assert got[1] == (False, ["monto", "PlazoReal", "EdadDesembolsoNormalizada", "SalarioNormalizado",
                              "ScoreOriginacionMicro"])
    assert got[2] == (False, ["monto", "SalarioNormalizado"])
    assert got[3] == (True, [])


def test_repair_and_parse_lines(spark):
    header = "\ufeffmonto;PlazoReal;" + ";".join(c for c in LOAN_COLUMNS if c not in ("monto", "PlazoReal")) + \
             ";AtrasoMaximo_202309FM"
    n_rest = len(LOAN_COLUMNS) - 2
    body1 = '"1500.5;12;' + ";".join([""] * n_rest) + ';3"'
    body2 = "  2500;x;" + ";".join(["CAÑETE" if i == 0 else "" for i in range(n_rest)]) + ";\t"
    rows = [("f1", 1, bytearray(header.encode("utf-8"))), ("f1", 2, bytearray(body1.encode("utf-8"))),
            ("f1", 3, bytearray(body2.encode("latin-1")))]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line binary")
    repaired = repair_lines(lines)
    texts = {r.line_no: r.text for r in repaired.collect()}
    assert not texts[1].startswith("\ufeff") and '"' not in texts[2] and "CAÑETE" in texts[3]
    again = repair_lines(repaired.select("file_name", "line_no", F.encode("text", "UTF-8").alias("line")))
    assert {r.line_no: r.text for r in again.collect()} == texts
    parsed = {r.line_no: r for r in parse_lines(repaired).collect()}
    assert parsed[2].monto == 1500.5 and parsed[2].PlazoReal == 12 and parsed[2].Class_202309FM is None
    assert parsed[3].monto == 2500.0 and parsed[3].PlazoReal is None


def test_parse_rejects_missing_column(spark):
    rows = [("f", 1, "monto;PlazoReal"), ("f", 2, "1;2")]
    with pytest.raises(ValueError, match="lacks columns"):
        parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, text string")).collect()


def test_region_matching_substring_names(spark):
    regions = spark.createDataFrame([("PAMPA", 1, "MEDIO"), ("PAMPAGRANDE", 2, "BAJO"), ("LIMA", 3, "ALTO")],
                                    "region string, position int, risk_class string")
    cases = spark.createDataFrame([("PAMPA",), ("PAMPAGRANDE",), ("PAMPAGRANDE",), (" lima region",), (None,)],
                                  "DEPARTAMENTO string")
    per_loc = cases.where("DEPARTAMENTO IS NOT NULL").groupBy("DEPARTAMENTO").agg(F.count("*").alias("_n"))
    inten = {r.region: r.n for r in intensity_from_location_counts(per_loc, regions).collect()}
    assert inten == {"PAMPA": 3, "PAMPAGRANDE": 2, "LIMA": 1}
    stats = {r.region: r.casos for r in region_case_stats(cases, regions).collect()}
    assert stats == {"PAMPA": 1, "PAMPAGRANDE": 0, "LIMA": 1}


def test_repaired_text_folders_keep_line_order(spark, sf001, tmp_path):
    import glob
    import os

    from quipu.plans.files import repair_loan_file
    out = str(tmp_path / "repair")
    lines = repair_loan_file(spark, sf001, out_dir=out)
    for folder in glob.glob(os.path.join(out, "text", "file_name=*")):
        name = folder.split("file_name=", 1)[1]
        text = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
            with open(part, encoding="utf-8") as fh:
                text += fh.read().splitlines()
        want = [r.text for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        assert text == want
