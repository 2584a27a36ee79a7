"""Streams over small test-built files: restart from checkpoint, retries, exactly-once output."""

import datetime as dt

from pyspark.sql import functions as F
from quipu.streaming import streams as S
from quipu.streaming.sinks import BatchTable, IdLog

T0 = dt.datetime(2024, 1, 1)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_feedback_stream_survives_restart(spark, tmp_path):
    schema = ("id_evaluacion string, fecha_evaluacion timestamp_ntz, fecha_feedback timestamp_ntz, "
              "prediccion_sistema string, resultado_real string, correcto boolean, monto double, "
              "score_difuso double, confianza double, datos_cliente string")

    def row(i, p, r):
        return (f"EVAL_{i}", T0, T0, p, r, p == r, 0.0, 0.0, 0.0, "{}")

    paths = S.StreamPaths(str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    first = [row(1, "BAJO_RIESGO", "BAJO_RIESGO"), row(2, "BAJO_RIESGO", "ALTO_RIESGO")]
    second = [row(3, "ALTO_RIESGO", "ALTO_RIESGO"), row(1, "BAJO_RIESGO", "BAJO_RIESGO")]  # a repeat counts again
    _land(spark, first, schema, paths.source)
    _run([S.feedback_metrics_stream(spark, paths, spark.createDataFrame([], schema).schema)])
    _land(spark, second, schema, paths.source)
    _run([S.feedback_metrics_stream(spark, paths, spark.createDataFrame([], schema).schema)])
    counts = {(r.prediccion_sistema, r.resultado_real): r.n for r in S.latest_feedback_counts(spark, paths).collect()}
    assert counts == {("BAJO_RIESGO", "BAJO_RIESGO"): 2, ("BAJO_RIESGO", "ALTO_RIESGO"): 1,
                      ("ALTO_RIESGO", "ALTO_RIESGO"): 1}
    m = S.latest_feedback_metrics(spark, paths).first()
    assert (m.total, m.reentrenar) == (4, False) and abs(m.accuracy - 75.0) < 1e-9


def test_case_stream_equals_batch(spark, tmp_path):
    regions = spark.createDataFrame([("LIMA", 1, "ALTO"), ("PAMPA", 2, "MEDIO")],
                                    "region string, position int, risk_class string")
    schema = "case_id long, DEPARTAMENTO string, FECHA_RESULTADO string, EDAD int, SEXO string"
    paths = S.StreamPaths(str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    st = spark.createDataFrame([], schema).schema
    _land(spark, [(1, "LIMA", "20200101", 30, "F"), (2, " lima region", "", 40, "M")], schema, paths.source)
    _run([S.case_count_stream(spark, paths, st, regions)])
    _land(spark, [(3, "PAMPAGRANDE", "20200102", 50, "F"), (4, None, None, None, None)], schema, paths.source)
    _run([S.case_count_stream(spark, paths, st, regions)])
    got = {r.region: (r.n, r.intensity) for r in S.latest_case_counts(spark, paths).collect()}
    assert got == {"LIMA": (2, 2 / 100000), "PAMPA": (1, 1 / 100000)}


def test_batch_table_replay_keeps_one_attempt(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"))
    df = spark.range(3).withColumn("v", F.col("id") * 2)
    table.write(df, 0)
    replay = BatchTable(str(tmp_path / "t"))  # a restarted process replays batch 0
    replay.write(df, 0)
    replay.write(df.where("id > 0"), 1)
    assert table.all_batches(spark).count() == 5
    assert replay.latest(spark).count() == 2


def test_published_factor_resolver_follows_case_stream(spark, tmp_path):
    from quipu.operators.regions import NO_MATCH_INTENSITY

    regions = spark.createDataFrame([("LIMA", 1, "ALTO"), ("PAMPA", 2, "MEDIO")],
                                    "region string, position int, risk_class string")
    offices = spark.createDataFrame([(7, "PAMPA")], "office_id long, region string")
    latest = spark.createDataFrame([(0.25,)], "anomalia double")
    schema = "case_id long, DEPARTAMENTO string, FECHA_RESULTADO string, EDAD int, SEXO string"
    paths = S.StreamPaths(str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    resolve = S.published_factor_resolver(spark, paths, offices, lambda: latest)
    apps = spark.createDataFrame([(1, "lima", 0), (2, None, 7), (3, None, 0)],
                                 "application_id long, departamento string, IdOficinaDesembolso long")

    def factors():
        return {r.application_id: (r.region, r._covid, r._anomalia) for r in resolve(apps).collect()}

    assert factors() == {1: ("LIMA", NO_MATCH_INTENSITY, 0.25), 2: ("PAMPA", NO_MATCH_INTENSITY, 0.25),
                         3: ("LIMA", NO_MATCH_INTENSITY, 0.25)}
    _land(spark, [(1, "LIMA", "20200101", 30, "F"), (2, "PAMPA", "20200101", 30, "F"),
                  (3, "PAMPA", "20200102", 40, "M")], schema, paths.source)
    _run([S.case_count_stream(spark, paths, spark.createDataFrame([], schema).schema, regions)])
    assert factors() == {1: ("LIMA", 1 / 100000, 0.25), 2: ("PAMPA", 2 / 100000, 0.25),
                         3: ("LIMA", 1 / 100000, 0.25)}


def test_ids_are_handled_once_however_late_they_return(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(IdLog, "FAN", 2)
    log, seen = IdLog(str(tmp_path / "ids"), "id"), set()
    batches = [[1, 2, 2], [3, None], [None, 1, 4], [5], [900, -7, 3], [2, 6, 6], [4, 900, 1]]
    for k, ids in enumerate(batches):
        rows = spark.createDataFrame([(i, str(i)) for i in ids], "id long, name string")
        new = [r.id for r in log.unseen(rows, k).collect()]
        assert len(new) == len(set(new)) and set(new) == set(ids) - seen
        log.add(log.unseen(rows, k), k)
        if k in (1, 4):  # a restarted stream handles its last batch again, with the same result
            log = IdLog(str(tmp_path / "ids"), "id")
            assert {r.id for r in log.unseen(rows, k).collect()} == set(new)
            log.add(log.unseen(rows, k), k)
        seen |= set(ids)
    # Seven batches are one table of four, one of two, and one of a single batch.
    assert [len(log._folders(spark, level, index)) for level, index in ((2, 0), (1, 2), (0, 6))] == [1, 1, 1]
    everything = [r.id for r in log.before(spark, 7).collect()]
    assert len(everything) == len(seen) and set(everything) == seen
