"""Values that must pass through unchanged, and tables that are empty, odd or damaged."""

import pytest
from pyspark.sql import functions as F

from quipu.functions.columns import parse_timestamp
from quipu.operators import feedback, features, regions
from quipu.plans.files import parse_lines, repair_lines
from quipu.session import new_run_dir
from quipu.sources import schemas as S
from quipu.sources.sinks import write_csv
from quipu.sources.tables import load_case_reports


def test_constant_column_over_many_partitions(spark):
    df = spark.range(3000).select(F.lit(0.37).alias("x")).repartition(30)
    params = features.scaler_params(features.fit_scaler(df, ["x"]))
    assert features.apply_scaler(df, params).agg(F.max(F.abs("x"))).head()[0] < 1e-9


def test_time_in_a_spring_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-14 02:30:00",), ("1965-11-07 01:30:00",), ("2021-02-30 00:00:00",)], "t string")
        rows = df.select(parse_timestamp("t", ["yyyy-MM-dd HH:mm:ss"]).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in rows] == ["2021-03-14 02:30:00", "1965-11-07 01:30:00", None]


def test_csv_keeps_spaces_and_empty_text(spark):
    df = spark.createDataFrame([(" a ", 1), ("", 2), ("x\"y, z", 3)], "t string, n int")
    back = write_csv(df, new_run_dir(spark, "csv"), df.schema, quote_all=True)
    assert {r.n: r.t for r in back.collect()} == {1: " a ", 2: "", 3: "x\"y, z"}


def test_crosstab_of_an_empty_log(spark):
    rows = feedback.crosstab(spark.createDataFrame([], "prediccion_sistema string, resultado_real string")).collect()
    assert [tuple(r) for r in rows] == [("All", 0, 0, 0, 0)]


def test_coordinates_without_a_default_region(spark):
    dims = spark.createDataFrame([("CUSCO", -13.5, -72.0)], "region string, lat double, lon double")
    out = regions.with_region_coordinates(spark.createDataFrame([("CUSCO",), ("PUNO",)], "region string"), dims)
    assert sorted((r.region, r.lat) for r in out.collect()) == [("CUSCO", -13.5), ("PUNO", None)]


def test_unreadable_case_reports_give_no_rows(spark, tmp_path):
    (tmp_path / "case_reports.parquet").write_bytes(b"not a table at all, made up for the test")
    assert load_case_reports(spark, str(tmp_path)).collect() == []


def loan_lines(spark, header, *lines):
    rows = [("f", k + 1, x.encode()) for k, x in enumerate([header, *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def test_mark_is_removed_from_the_first_line_only(spark):
    rows = repair_lines(loan_lines(spark, "﻿a;b", "﻿c;d", "e \u0085")).orderBy("line_no").collect()
    assert [r.text for r in rows] == ["a;b", "﻿c;d", "e \u0085"]


def test_loan_fields_are_taken_as_written(spark):
    header = ";".join([*S.LOAN_COLUMNS, "extra", "extra"])
    fields = dict.fromkeys(S.LOAN_COLUMNS, "") | {"EstadoCivil": " SINGLE", "monto": "12.5d", "Saldo": " 12.5"}
    row = parse_lines(repair_lines(loan_lines(spark, header, ";".join([*fields.values(), "1", "2"])))).head()
    assert (row.EstadoCivil, row.monto, row.Saldo, row.Ocupacion) == (" SINGLE", None, 12.5, None)


def test_loan_file_without_a_header_is_an_error(spark):
    lines = repair_lines(loan_lines(spark, "a")).withColumn("line_no", F.lit(2))
    with pytest.raises(Exception, match="without a header"):
        parse_lines(lines).collect()
