"""Readers for the service's Parquet tables.

Each reader selects columns by name with explicit types, so a reordered or
widened source still binds correctly; Catalyst prunes unused columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import logging
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quipu.functions.columns import nan_to_null, parse_date
from quipu.sources import schemas as S
from quipu.sources.sinks import CSV_OPTIONS

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as problem:
        log.warning("no readable table at %s: %s", path, str(problem).partition("\n")[0])
        return None


def doubles_nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    dbl = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in dbl}) if dbl else df


def select_typed(df: DataFrame, types: dict[str, str], what: str) -> DataFrame:
    """Select the named columns with their types; a missing column is an error."""
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(c).cast(S.spark_type(t)).alias(c) for c, t in types.items()])


def load_loans(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The loan export: ``loan_id`` plus the 24 model columns, typed, by name.

    ``extra`` names further columns to keep (e.g. the arrears column) when present.
    """
    raw = read_table(spark, data_dir, "loan_history")
    typed = {"loan_id": "bigint", **S.LOAN_COLUMN_TYPES}
    missing = [c for c in typed if c not in raw.columns]
    if missing:
        raise ValueError(f"loan export lacks required columns: {', '.join(missing)}")
    cols = [F.col(c).cast(S.spark_type(t)).alias(c) for c, t in typed.items()]
    cols += [F.col(c) for c in extra if c in raw.columns]
    return raw.select(*cols)


def load_case_reports(spark: SparkSession, data_dir: str | None, path: str | None = None) -> DataFrame:
    """Case reports with whichever of the four columns exist, plus the parsed date.

    A missing or unreadable source gives an empty table with the four columns.
    """
    src = path or (table_path(data_dir, "case_reports") if data_dir else None)
    raw = _try_read(spark, src) if src else None
    if raw is None:
        schema = T.StructType([T.StructField(c, S.spark_type(t)) for c, t in S.CASE_COLUMN_TYPES.items()])
        raw = spark.createDataFrame([], schema)
    keep = [F.col(c).cast(S.spark_type(t)).alias(c) for c, t in S.CASE_COLUMN_TYPES.items()
            if c in raw.columns]
    out = raw.select(*keep)
    if "FECHA_RESULTADO" in out.columns:
        out = out.withColumn("fecha", parse_date("FECHA_RESULTADO", ["yyyyMMdd", "yyyy-MM-dd"]))
    return out


def load_temperature(spark: SparkSession, data_dir: str | None, path: str | None = None) -> DataFrame:
    """Temperature readings with their order column; NaN anomalies become NULL.

    ``mes`` is the month of ``AnioMes`` (yyyy-MM, yyyyMM or MM/yyyy). A missing
    source gives an empty table.
    """
    src = path or (table_path(data_dir, "temperature_readings") if data_dir else None)
    raw = _try_read(spark, src) if src else None
    if raw is None:
        raw = spark.createDataFrame([], S.TEMPERATURE_SCHEMA)
    out = doubles_nan_to_null(raw)
    if "AnioMes" in out.columns:
        out = out.withColumn("mes", parse_date("AnioMes", ["yyyy-MM", "yyyyMM", "MM/yyyy"]))
    return out


def load_applications_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, one row per ``application_id`` (resubmissions are copies); NaN kept."""
    return read_table(spark, data_dir, "applications").dropDuplicates(["application_id"])


def load_application_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, one row per id, NaN doubles as NULL, no range checks."""
    return doubles_nan_to_null(load_applications_raw(spark, data_dir))


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regions")


def load_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offices")


def load_feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "feedback_log")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.FEEDBACK_SCHEMA.fields])


def application_schema_ddl() -> str:
    """Typed columns of an application batch (the applicant fields plus ids and factors)."""
    fields = {"application_id": "bigint", "received_at": "timestamp_ntz"}
    for c in ["monto", "PlazoReal", "TasaEfectiva", "EdadDesembolsoNormalizada", "SalarioNormalizado",
              "Dependientes", "NivelInstruccion", "EstadoCivil", "Sexo", "iAntiguedadBancarizado",
              "MaxMontoInterno", "ScoreOriginacionMicro", "Score_Sobreendeudamiento",
              "Bal_TotalActivosNormalizado", "NetoIngresosNegocioNormalizado",
              "LiquidezDisponibleNormalizado", "SegmentoCartera", "apoyogobierno", "IdOficinaDesembolso"]:
        fields[c] = S.LOAN_COLUMN_TYPES[c]
    fields.update({"covid_intensity": "double", "temperatura_anomalia": "double", "departamento": "string"})
    return ", ".join(f"{k} {v}" for k, v in fields.items())


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The text files of a folder, those with the same first line together."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # A file's first block is read by one task from its first line on.
    headers = lines.where("start = 0").groupBy("file").agg(F.first("value").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [[unquote(file) for file in group.files] for group in groups]


def read_applications_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated application files with a header, unvalidated.

    Columns are bound by header name, in any order, which may differ from file to file.  Empty fields, and values that
    do not parse as their type, become NULL; a quoted empty field is empty text.  Absent
    columns are NULL, and extra columns are kept as text.  Quoted line breaks keep Spark
    from splitting a file, so large batches should come as several files.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, "nullValue": "\u0000"}, enforceSchema="false")
    parts = [reader.csv(files) for files in files_by_header(spark, path)] or [reader.csv(path)]
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    fields = [item.split(" ") for item in application_schema_ddl().split(", ")]
    typed = [(F.col(name).try_cast(kind) if name in raw.columns else F.lit(None).cast(kind)).alias(name)
             for name, kind in fields]
    known = {name for name, _ in fields}
    return raw.select(*typed, *[F.col(c) for c in raw.columns if c not in known])


def read_feedback_csv(spark: SparkSession, path: str) -> DataFrame:
    """The feedback log kept as CSV (header, double-quote escaping); a header-only file is empty."""
    return spark.read.options(**CSV_OPTIONS).schema(S.FEEDBACK_SCHEMA).csv(path)


# Applicant fields read back from a logged payload (JSON or a Python-style dict).
CLIENT_DATA_DDL = ("monto double, PlazoReal int, TasaEfectiva double, EdadDesembolsoNormalizada int, "
                   "SalarioNormalizado double, EstadoCivil string, iAntiguedadBancarizado int, "
                   "Score_Sobreendeudamiento int, covid_intensity double")


def parse_client_data(c: str = "datos_cliente"):
    """Struct of applicant fields from a logged payload; 'None', 'nan' or junk give NULL.

    Python-style dicts use single quotes, which the JSON reader accepts.
    """
    text = F.col(c)
    ok = text.startswith("{")
    return F.when(ok, F.from_json(text, CLIENT_DATA_DDL, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}))
