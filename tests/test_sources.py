"""CSV sources, logged payloads, form codes and the exact region match."""

from pyspark.sql import functions as F

from quipu.operators.applications import decode_marital_code
from quipu.operators.regions import intensity_from_location_counts
from quipu.sources.sinks import write_csv
from quipu.sources.tables import parse_client_data, read_applications_csv, read_feedback_csv
from quipu.sources.schemas import FEEDBACK_SCHEMA


def test_applications_csv_binds_by_name(spark, tmp_path):
    path = tmp_path / "apps.csv"
    # Made-up applicants; columns reordered, one extra, one bad number.
    path.write_text("monto,application_id,EstadoCivil,PlazoReal,extra\n"
                    "1500.5,1,CASADO,12,x\n"
                    "abc,2,\"SOLTERO, J\",24,y\n", encoding="utf-8")
    got = {r.application_id: r for r in read_applications_csv(spark, str(path)).collect()}
    assert got[1].monto == 1500.5 and got[1].PlazoReal == 12 and got[1].SalarioNormalizado is None
    assert got[2].monto is None and got[2].EstadoCivil == "SOLTERO, J" and got[2].extra == "y"


def test_feedback_csv_round_trip(spark, tmp_path):
    import datetime as dt
    t = dt.datetime(2024, 3, 1, 8, 30, 5)
    rows = [("EVAL_1", t, t, "BAJO_RIESGO", "BAJO_RIESGO", True, 100.0, 50.3372317494941, 80.0,
             "{'monto': 100.0, 'EstadoCivil': 'CASADO'}"),
            ("EVAL_1", t, t, "ALTO_RIESGO", "MEDIO_RIESGO", False, 0.0, 0.0, 0.0, 'say "hi", then\nleave')]
    log = spark.createDataFrame(rows, FEEDBACK_SCHEMA)
    back = write_csv(log, str(tmp_path / "log"), FEEDBACK_SCHEMA, quote_all=True)
    assert sorted(back.collect()) == sorted(log.collect())
    assert sorted(read_feedback_csv(spark, str(tmp_path / "log")).collect()) == sorted(log.collect())
    header_only = tmp_path / "empty.csv"
    header_only.write_text(",".join(f.name for f in FEEDBACK_SCHEMA.fields) + "\n")
    assert read_feedback_csv(spark, str(header_only)).count() == 0


def test_logged_payloads(spark):
    texts = ['{"monto": 10.5, "PlazoReal": 12}', "{'monto': 7.0, 'EstadoCivil': 'VIUDO'}", "None", "nan", "{}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, datos_cliente string")
    got = {r.i: r.p for r in df.select("i", parse_client_data().alias("p")).collect()}
    assert got[0].monto == 10.5 and got[0].PlazoReal == 12
    assert got[1].monto == 7.0 and got[1].EstadoCivil == "VIUDO"
    assert got[2] is None and got[3] is None and got[4].monto is None


def test_marital_codes(spark):
    df = spark.createDataFrame([("1",), (" 5",), ("9",), (None,), ("x",)], "c string")
    assert [r.s for r in df.select(decode_marital_code(F.col("c")).alias("s")).collect()] == \
        ["SOLTERO", "CONVIVIENTE", "SOLTERO", "SOLTERO", "SOLTERO"]


def test_exact_region_match_sums_variants_once(spark):
    regions = spark.createDataFrame([("PAMPA", 1), ("PAMPAGRANDE", 2)], "region string, position int")
    locs = spark.createDataFrame([("PAMPA", 3), (" pampa ", 1), ("PAMPAGRANDE", 5), ("PAMPA REGION", 2)],
                                 "DEPARTAMENTO string, _n long")
    exact = {r.region: r.n for r in intensity_from_location_counts(locs, regions, "exact").collect()}
    sub = {r.region: r.n for r in intensity_from_location_counts(locs, regions).collect()}
    assert exact == {"PAMPA": 4, "PAMPAGRANDE": 5}
    assert sub == {"PAMPA": 11, "PAMPAGRANDE": 5}
