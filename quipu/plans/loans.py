"""Jobs over the loan history: loading, cleaning steps, profiles, preparation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators import loans as L
from quipu.operators import profile as P
from quipu.operators import regions as R
from quipu.operators.fuzzy import with_band, with_fuzzy_score
from quipu.plans.regions import global_factors
from quipu.session import new_run_dir, write_and_reload
from quipu.sources import schemas as S
from quipu.sources import tables

log = logging.getLogger(__name__)

# Columns of the prepared table returned by ``prepare_loan_dataset``.
PREPARED_COLUMNS = [
    "loan_id", "monto", "SalarioNormalizado", "ratio_deuda_ingreso", "MaxMontoInterno_normalizado",
    "anio", "mes", "ScoreOriginacionMicro", "Score_Sobreendeudamiento", "iAntiguedadBancarizado",
    "EstadoCivil", "Class_202309FM", "covid_intensity", "temperatura_anomalia",
]


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan export with ``loan_id`` and the 24 typed model columns, repeats included."""
    return tables.load_loans(spark, data_dir)


def loan_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and missing cells per column of the loaded export."""
    return P.null_profile(tables.load_loans(spark, data_dir)).select(
        "column_name", "n_missing", F.col("_rows").alias("n_rows"))


def head_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` rows with the smallest ``loan_id`` (the export's order), all columns."""
    raw = tables.read_table(spark, data_dir, "loan_history")
    return raw.orderBy("loan_id").limit(n)


def deduplicated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans without repeats on the 24 model columns (smallest id kept)."""
    loans = tables.load_loans(spark, data_dir, extra=(S.ARREARS,))
    return L.dedup_loans(loans, carry=tuple(c for c in (S.ARREARS,) if c in loans.columns))


def dedup_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated_loans(spark, data_dir).select(*["loan_id", *S.LOAN_COLUMNS])


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: input rows, output rows and rows removed by deduplication."""
    n_in = tables.load_loans(spark, data_dir).agg(F.count(F.lit(1)).alias("input_rows"))
    n_out = deduplicated_loans(spark, data_dir).agg(F.count(F.lit(1)).alias("output_rows"))
    return n_in.crossJoin(n_out).withColumn("removed", F.col("input_rows") - F.col("output_rows"))


def _distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``loan_id`` (rows sharing an id are exact copies)."""
    return tables.load_loans(spark, data_dir, extra=(S.ARREARS,)).dropDuplicates(["loan_id"])


def debt_income_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_debt_income_ratio(_distinct_loans(spark, data_dir)).select("loan_id", "ratio_deuda_ingreso")


def minmax_prior_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior debt min-max scaled over all distinct loans (training form)."""
    loans = _distinct_loans(spark, data_dir)
    mm = loans.agg(F.min("MaxMontoInterno").alias("_min_prior"), F.max("MaxMontoInterno").alias("_max_prior"))
    return L.with_minmax_prior_debt(loans.crossJoin(F.broadcast(mm)), mm).select(
        "loan_id", "MaxMontoInterno_normalizado")


def loan_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_grant_date_parts(_distinct_loans(spark, data_dir)).select("loan_id", "fecha", "anio", "mes")


def impute_bureau_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL bureau scores filled with the exact median over all distinct loans."""
    loans = _distinct_loans(spark, data_dir)
    stats = L.loan_statistics(loans)
    return L.with_imputed_scores(loans.crossJoin(F.broadcast(stats))).select("loan_id", *L.BUREAU_SCORES)


def impute_zero_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_zero_fill(_distinct_loans(spark, data_dir)).select("loan_id", *L.ZERO_FILLED)


def recode_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_recoded_marital(_distinct_loans(spark, data_dir)).select("loan_id", "EstadoCivil")


def filter_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.valid_labels(tables.load_loans(spark, data_dir)).select("loan_id", S.LABEL)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated loans per label value, NULL included."""
    return deduplicated_loans(spark, data_dir).groupBy(S.LABEL).agg(F.count(F.lit(1)).alias("n"))


def arrears_class(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = _distinct_loans(spark, data_dir)
    return loans.select("loan_id", L.arrears_class().alias("riesgo_atraso"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the loan export (all columns), with the total."""
    raw = tables.read_table(spark, data_dir, "loan_history")
    prof = P.null_profile(raw)
    empty = prof.where(F.col("_rows") == 0).limit(1).count() > 0
    if empty:
        raise ValueError("the loan table is empty")
    return prof.select("column_name", "n_missing", "pct", "total_missing")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_table(spark, data_dir, "loan_history")
    return P.numeric_profile(raw, exclude=("loan_id",)).drop("ord")


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_table(spark, data_dir, "loan_history")
    return P.numeric_profile_approx(raw, exclude=("loan_id",)).drop("ord")


def monthly_origination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per grant month: count, amount, mean rate and late share."""
    dated = L.with_grant_date_parts(deduplicated_loans(spark, data_dir)).where(F.col("fecha").isNotNull())
    lab = F.col(S.LABEL)
    return dated.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto").alias("monto_total"),
        F.avg("TasaEfectiva").alias("tasa_media"),
        F.try_divide(F.count_if(lab == 0).cast("double"),
                     F.nullif(F.count_if(lab.isin(0, 1)), F.lit(0)).cast("double")).alias("tasa_mora"))


def attach_global_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct loan with the same global case-intensity and temperature factors."""
    loans = _distinct_loans(spark, data_dir).select("loan_id")
    return L.attach_factors(loans, global_factors(spark, data_dir))


def office_region(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = _distinct_loans(spark, data_dir).select("loan_id", "IdOficinaDesembolso")
    return R.office_region(loans, tables.load_offices(spark, data_dir))


def _written_once(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The deduplicated loans as a table in ``path``.

    Every statistic and every later step reads it instead of repeating the widest shuffle.
    """
    return write_and_reload(deduplicated_loans(spark, data_dir), f"{path}/deduplicated")


def prepared_loans(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The full training preparation (all 24 columns plus derived ones)."""
    deduped = _written_once(spark, data_dir, path or new_run_dir(spark, "prepared_loans"))
    return L.prepare_loans(deduped, global_factors(spark, data_dir))


def loans_with_local_factors(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Prepared loans with the factors of their own region and grant month, written as a table in ``path``.

    Loans of one region and month share their factors, so a model can learn from them,
    which it cannot from one average for all loans.
    """
    offices = tables.load_offices(spark, data_dir)
    loans = R.office_region(L.clean_loans(_written_once(spark, data_dir, path)), offices)
    cases = R.monthly_region_cases(tables.load_case_reports(spark, data_dir), offices)
    anomalies = R.anomaly_by_month(tables.load_temperature(spark, data_dir))
    return write_and_reload(R.with_local_factors(loans, cases, anomalies), f"{path}/prepared")


def attach_local_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case intensity and temperature anomaly of each prepared loan's own region and grant month."""
    prepared = loans_with_local_factors(spark, data_dir, new_run_dir(spark, "attach_local_factors"))
    return prepared.select("loan_id", "region", "anio", "mes", "casos", "covid_intensity", "temperatura_anomalia")


def attach_known_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared loans with the factors as they were known on the grant date, written as a table.

    A model trained on them doesn't look into the future, as it does with averages over all years.
    """
    path = new_run_dir(spark, "attach_known_factors")
    offices = tables.load_offices(spark, data_dir)
    loans = R.office_region(L.clean_loans(_written_once(spark, data_dir, path)), offices).withColumn("fecha", F.to_date("fecha"))
    known = R.with_known_factors(loans, tables.load_case_reports(spark, data_dir), tables.load_temperature(spark, data_dir), offices)
    prepared = write_and_reload(known, f"{path}/prepared")
    return prepared.select("loan_id", "region", "fecha", "casos", "covid_intensity", "temperatura_anomalia")


def write_prepared(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Run the preparation, writing the deduplicated and the prepared tables."""
    prepared = write_and_reload(prepared_loans(spark, data_dir, path), f"{path}/prepared")
    n_in = tables.load_loans(spark, data_dir).count()
    n_out = spark.read.parquet(f"{path}/deduplicated").count()
    spark.createDataFrame([(n_in, n_out, n_in - n_out)], "input_rows long, output_rows long, removed long") \
         .write.parquet(f"{path}/dedup_report")
    log.info("loan dedup removed %d of %d rows", n_in - n_out, n_in)
    return prepared


def prepare_loan_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training-data preparation, written to a new folder of the work area."""
    prepared = write_prepared(spark, data_dir, new_run_dir(spark, "prepare_loan_dataset"))
    return prepared.select(*PREPARED_COLUMNS)


def scored_loans(prepared: DataFrame, score_col: str = "score_riesgo_difuso") -> DataFrame:
    """Prepared loans with the fuzzy score of their own inputs, band and ``rule_fired``."""
    return with_band(with_fuzzy_score(prepared, score_col), score_col)


def fuzzy_score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_loans(prepared_loans(spark, data_dir)).select("loan_id", "score_riesgo_difuso", "rule_fired")


def fuzzy_band_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, late loans, late share and mean score per fuzzy band."""
    s = scored_loans(prepared_loans(spark, data_dir))
    return s.groupBy("interpretacion_difusa").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(S.LABEL) == 0).alias("n_mora"),
        F.avg("score_riesgo_difuso").alias("score_medio")).select(
        "interpretacion_difusa", "n", "n_mora", (F.col("n_mora") / F.col("n")).alias("tasa_mora"), "score_medio")


def region_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, amount, late share and mean fuzzy score per office region."""
    s = scored_loans(prepared_loans(spark, data_dir))
    s = R.office_region(s, tables.load_offices(spark, data_dir))
    return s.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto").alias("monto_total"),
        (F.count_if(F.col(S.LABEL) == 0) / F.count(F.lit(1))).alias("tasa_mora"),
        F.avg("score_riesgo_difuso").alias("score_medio"))


def arrears_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per (fuzzy band, arrears class), NULL arrears class kept."""
    s = scored_loans(prepared_loans(spark, data_dir))
    return s.select("interpretacion_difusa", L.arrears_class().alias("riesgo_atraso")) \
            .groupBy("interpretacion_difusa", "riesgo_atraso").agg(F.count(F.lit(1)).alias("n"))

