"""Factors as known on a date, alarms, vintages, name matching and accuracy windows, against plain loops."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quipu.operators import feedback as FB
from quipu.operators import regions as R
from quipu.plans.files import repair_lines
from quipu.sources import tables
from quipu.streaming import streams as S

DAY = dt.date(2021, 1, 1)


def test_factors_known_on_the_grant_date(spark):
    r = random.Random(4)
    day = lambda: DAY + dt.timedelta(r.randrange(200))
    cases = [(r.choice(["LIMA", " lima norte", "CUSCO", None, "x"]), r.choice([day(), None])) for _ in range(300)]
    temps = [(i, r.choice([None, 1.5, -0.25, float(i)]), r.choice([day().replace(day=1), None])) for i in range(25)]
    loans = [(i, r.choice(["LIMA", "CUSCO", "PUNO"]), r.choice([day(), day(), DAY, None])) for i in range(120)]
    offices = spark.createDataFrame([(1, "LIMA"), (2, "CUSCO"), (3, "PUNO")], "office_id int, region string")
    got = R.with_known_factors(spark.createDataFrame(loans, "loan_id long, region string, fecha date"),
                               spark.createDataFrame(cases, "DEPARTAMENTO string, fecha date"),
                               spark.createDataFrame(temps, "reading_id long, TempDiff double, mes date"), offices)
    want = set()
    for i, region, fecha in loans:
        casos, anomaly = 0, 0.0
        if fecha:
            casos = sum(d is not None and d < fecha and region in (where or "").upper() for where, d in cases)
            before = [(m, k, t) for k, t, m in temps if m and t is not None and m < fecha.replace(day=1)]
            anomaly = max(before)[2] if before else 0.0
        want.add((i, region, fecha, casos, min(casos / 100_000, 1.0), anomaly))
    assert set(map(tuple, got.select("loan_id", "region", "fecha", "casos", "covid_intensity", "temperatura_anomalia").collect())) == want
    assert got.count() == len(loans)


def test_alarms_follow_the_level(spark):
    """A made-up log of two classes: one steady, one that fails for some weeks."""
    r = random.Random(9)
    log = []
    for i in range(1500):
        when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=r.randrange(120 * 24))
        log += [("BAJO_RIESGO", when, r.random() < 0.9), ("ALTO_RIESGO", when, r.random() < (0.3 if when.month == 3 else 0.85))]
    log += log[:40]
    want = {}
    for c in ("BAJO_RIESGO", "ALTO_RIESGO"):
        level = 0.0
        for when, hit in sorted(((w, h) for p, w, h in log if p == c), key=lambda x: (x[0], not x[1])):
            before, level = level, max(0.0, level + (not hit) - 0.25)
            m = want.setdefault((c, when.date().replace(day=1)), [0, 0.0, 0.0, 0, None])
            m[0], m[1], m[2] = m[0] + 1, max(m[1], level), level
            if before < 10 <= level:
                m[3], m[4] = m[3] + 1, m[4] or when
    got = FB.accuracy_alarms(spark.createDataFrame(log, "prediccion_sistema string, fecha_feedback timestamp_ntz, correcto boolean").repartition(7))
    assert {(r.prediccion_sistema, r.mes): list(r)[2:] for r in got.collect()} == want
    alarms = {k: v[3] for k, v in want.items() if v[3]}
    assert alarms and all(c == "ALTO_RIESGO" and m.month in (3, 4) for c, m in alarms)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_region_names(spark):
    names = ["LIMA", "PAMPA", "PAMPAGRANDE", "PUERTO LINDO", "PUERTO LINDA", "CAÑAVERAL"]
    typed = ["lima", " Region  LIMA\t", "LIMA REGION", "LIMB", "LIMAREGION", "PAMPAGRAND", "PAMPO", "PUERTO LIND", "puerto\n lindo", "CANAVERAL", "CAAVERL", "", "REGION"]
    got = {r.texto: r for r in R.match_names(spark.createDataFrame([(t,) for t in typed], "texto string"),
                                             spark.createDataFrame(list(zip(names, range(6))), "region string, position int")).collect()}
    assert len(got) == len(typed)
    for t in typed:
        plain = " ".join(w for w in t.upper().split() if w != "REGION")
        near = [(edits(plain, n), n) for n in names if edits(plain, n) <= 2 and 3 * edits(plain, n) < len(n)]
        best = [n for d, n in near if d == min(near)[0]]
        state = "desconocido" if not near else "directo" if min(near)[0] == 0 else "corregido" if len(best) == 1 else "ambiguo"
        want = (best[0] if state in ("directo", "corregido") else None, min(near)[0] if near else None, state)
        assert (got[t].region, got[t].distancia, got[t].estado) == want, t
    assert {r.estado for r in got.values()} == {"directo", "corregido", "ambiguo", "desconocido"}


def test_accuracy_windows_count_late_outcomes(spark, tmp_path):
    """The published windows equal those of the whole log, also after a restart."""
    r = random.Random(1)
    rows = [(dt.datetime(2024, 3, 1) + dt.timedelta(hours=r.randrange(2000)), r.random() < 0.7) for _ in range(200)]
    schema = "fecha_evaluacion timestamp_ntz, correcto boolean"
    paths = S.StreamPaths(str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))
    for part in (rows[:90], rows[90:]):
        spark.createDataFrame(part, schema).repartition(3).write.mode("append").parquet(paths.source)
        S.accuracy_window_stream(spark, paths, spark.createDataFrame([], schema).schema, files_per_batch=2).awaitTermination()
    want = {}
    for when, hit in rows:
        monday = when.date() - dt.timedelta(when.weekday())
        for k in range(4):
            w = want.setdefault(monday - dt.timedelta(7 * k), [0, 0])
            w[0], w[1] = w[0] + 1, w[1] + hit
    got = {r.inicio: [r.total, r.correctas] for r in S.latest_accuracy_windows(spark, paths).collect()}
    assert got == want


def test_byte_order_mark_before_latin_letters(spark):
    lines = [("a", 1, b"\xef\xbb\xbfPlazoReal;A\xd1O"), ("a", 2, b"\xef\xbb\xbfx"), ("b", 1, b'\xef\xbb\xbf"monto"'), ("c", 1, b"\xd1;1")]
    got = {(r.file_name, r.line_no): r.text for r in repair_lines(spark.createDataFrame(lines, "file_name string, line_no int, line binary")).collect()}
    assert got == {("a", 1): "PlazoReal;AÑO", ("a", 2): "\ufeffx", ("b", 1): "monto", ("c", 1): "Ñ;1"}


@pytest.mark.parametrize("folder", ["in", "with space"])
def test_application_files_in_any_column_order(spark, tmp_path, folder):
    path = tmp_path / folder
    path.mkdir()
    (path / "1.csv").write_text('application_id,monto,EstadoCivil,nota\n1,10.5,"a, ""b""\nc",x\n')
    (path / "2.csv").write_text("EstadoCivil,application_id,monto\nCASADO,2,\n ,3,7\n")
    (path / "3.csv").write_text("application_id,monto,EstadoCivil,nota\n4,1,,\n")
    (path / "4.csv").write_text("")
    got = tables.read_applications_csv(spark, str(path)).orderBy("application_id").select("application_id", "monto", "EstadoCivil", "nota").collect()
    assert [tuple(r) for r in got] == [(1, 10.5, 'a, "b"\nc', "x"), (2, None, "CASADO", None), (3, 7.0, " ", None), (4, 1.0, None, None)]
