"""Jobs over incoming applications that need no trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quipu.functions import fuzzy_terms as ft
from quipu.operators import applications as A
from quipu.operators import decisions as D
from quipu.operators import fuzzy as FZ
from quipu.operators import regions as R
from quipu.plans.regions import latest_anomaly
from quipu.session import new_run_dir, write_and_reload
from quipu.sources import tables
from quipu.sources.schemas import RISK_CLASSES

MEMBERSHIP_COLUMNS = [f"{v.name}_{t}" for v in ft.FUZZY_INPUTS for t in v.terms]
CUT_COLUMNS = [ft.cut_column(t) for t in ft.OUTPUT_TERMS]


def load_application_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications, one row per id, typed, NaN as NULL, unvalidated."""
    return tables.load_application_batch(spark, data_dir)


def prepared_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.prepare_applications(tables.load_application_batch(spark, data_dir))


def prepare_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_applications(spark, data_dir).select(
        "application_id", "ratio_deuda_ingreso", "MaxMontoInterno_normalizado",
        "covid_intensity", "temperatura_anomalia")


def capped_prior_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = tables.load_application_batch(spark, data_dir)
    return apps.select("application_id",
                       A.capped_prior_debt(F.col("MaxMontoInterno")).alias("MaxMontoInterno_normalizado"))


def decode_form_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = tables.load_application_batch(spark, data_dir)
    return apps.select("application_id", A.decode_education(F.col("NivelInstruccion")).alias("NivelInstruccion"))


def validate_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Range checks per application (NaN fails), listing every failed rule.

    Writes the checked applications and routes the invalid ones, with their
    errors, to a rejects table next to them.
    """
    path = out_dir or new_run_dir(spark, "validate_applications")
    checked = write_and_reload(A.validate_applications(tables.load_applications_raw(spark, data_dir)),
                               f"{path}/checked")
    checked.where(~F.col("valido")).write.parquet(f"{path}/rejects")
    return checked.select("application_id", "valido", "errores")


def split_valid_applications(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(valid applications, rejected applications with their errors)."""
    checked = A.validate_applications(tables.load_applications_raw(spark, data_dir))
    return checked.where("valido").drop("errores", "valido"), checked.where(~F.col("valido"))


def application_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: missing cells, range-rule failures, row count and repeated rows."""
    raw = tables.read_table(spark, data_dir, "applications")
    fails = A.rule_failures(raw)
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        is_dbl = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        miss = (F.col(f.name).isNull() | F.isnan(f.name)) if is_dbl else F.col(f.name).isNull()
        aggs.append(F.count_if(miss).alias(f"m{i}"))
        aggs.append(F.count_if(fails[f.name]).alias(f"r{i}") if f.name in fails else F.lit(0).alias(f"r{i}"))
    # Distinct ids in their own narrow aggregate: a distinct inside the wide one would expand every row.
    ids = raw.select("application_id").distinct().agg(F.count(F.lit(1)).alias("_ids"))
    wide = raw.agg(*aggs).crossJoin(ids)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").cast("long").alias("n_null"),
                 F.col(f"r{i}").cast("long").alias("n_fuera_rango")) for i, f in enumerate(fields)]))
    return wide.select(stack.alias("s"), "_rows", "_ids").select(
        "s.*", F.col("_rows").cast("long").alias("n_filas"),
        (F.col("_rows") - F.col("_ids")).cast("long").alias("n_repetidos"))


def fuzzy_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FZ.with_memberships(prepared_applications(spark, data_dir))
    return m.select("application_id", *MEMBERSHIP_COLUMNS)


def fuzzy_rule_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    c = FZ.with_cuts(FZ.with_memberships(prepared_applications(spark, data_dir)))
    return c.select("application_id", *CUT_COLUMNS, "rule_fired")


def scored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared applications with fuzzy score, ``rule_fired`` and band."""
    return FZ.with_band(FZ.with_fuzzy_score(prepared_applications(spark, data_dir)))


def fuzzy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_applications(spark, data_dir).select("application_id", "score_difuso", "rule_fired")


def fuzzy_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_applications(spark, data_dir).select("application_id", "score_difuso", "interpretacion_difusa")


def fuzzy_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.fuzzy_only_decision(scored_applications(spark, data_dir))


def fuzzy_only_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuzzy_decisions(spark, data_dir).select(
        "application_id", "clase", "confianza", "score_difuso", "w_bajo", "w_medio", "w_alto",
        "interpretacion_difusa")


def key_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.key_factors(tables.load_application_batch(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, min and max of confidence and fuzzy score over fuzzy-only decisions."""
    d = fuzzy_decisions(spark, data_dir)
    return d.agg(F.count(F.lit(1)).alias("n"),
                 F.avg("confianza").alias("conf_media"), F.min("confianza").alias("conf_min"),
                 F.max("confianza").alias("conf_max"), F.avg("score_difuso").alias("score_medio"),
                 F.min("score_difuso").alias("score_min"), F.max("score_difuso").alias("score_max"))


def class_distribution(decisions: DataFrame, class_col: str = "clase") -> DataFrame:
    """Count and % per risk class; all three classes appear, absent ones with 0."""
    spark = decisions.sparkSession
    counts = decisions.groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    total = decisions.agg(F.count(F.lit(1)).alias("_total"))
    classes = spark.createDataFrame([(c, i) for i, c in enumerate(RISK_CLASSES)], f"{class_col} string, _ord int")
    out = classes.join(counts, class_col, "left").crossJoin(F.broadcast(total))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(class_col, n.alias("n"),
                      F.try_divide(F.lit(100.0) * n, F.nullif(F.col("_total"), F.lit(0)).cast("double")).alias("pct"),
                      "_ord")


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_distribution(fuzzy_decisions(spark, data_dir)).drop("_ord")


def office_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = tables.load_application_batch(spark, data_dir).select("application_id", "IdOficinaDesembolso")
    with_region = R.office_region(apps, tables.load_offices(spark, data_dir))
    return R.with_region_coordinates(with_region, tables.load_regions(spark, data_dir)).select(
        "application_id", "region", "lat", "lon")


def external_factors(spark: SparkSession, data_dir: str, apps: DataFrame) -> DataFrame:
    """Applications with resolved ``region``, ``_covid`` and ``_anomalia``."""
    intensity = R.region_case_intensity(tables.load_case_reports(spark, data_dir),
                                        tables.load_regions(spark, data_dir))
    return R.resolve_external_factors(apps, tables.load_offices(spark, data_dir), intensity,
                                      latest_anomaly(spark, data_dir))


def resolve_external_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = tables.load_application_batch(spark, data_dir)
    out = external_factors(spark, data_dir, apps)
    return out.select("application_id", "region", F.col("_covid").alias("covid_intensity"),
                      F.col("_anomalia").alias("temperatura_anomalia"))
