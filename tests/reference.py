"""Helpers that run reference SQL in DuckDB and compare it with a Spark job."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from quipu.plans import applications, regions, files
TABLES = ["loan_history", "loan_file_lines", "case_reports", "temperature_readings", "regions", "offices",
          "applications", "api_requests", "feedback_log", "outcome_reports"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, cols: list[str]) -> list[tuple]:
    out = []
    for r in sdf.select(*cols).collect():
        out.append(tuple(_norm(r[c]) if not hasattr(r[c], "isoformat") else _norm(pd.Timestamp(r[c]))
                         for c in cols))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same(spark_result, duck_result: pd.DataFrame, name: str) -> None:
    cols = list(duck_result.columns)
    missing = [c for c in cols if c not in spark_result.columns]
    assert not missing, f"{name}: Spark result lacks {missing}"
    got, want = spark_rows(spark_result, cols), rows(duck_result, cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert all(close(x, y) for x, y in zip(g, w)), f"{name}: {g} != {w}"
