"""Cleaning and derivation of the loan history (training data preparation).

Order of the full preparation: deduplicate, debt-to-income ratio, min-max
prior debt, grant-date parts, median-imputed bureau scores, zero-filled
balances, recoded marital status, valid labels only, then the global
external factors.  Min, max and medians come from the deduplicated rows
before the label filter; they are computed in one aggregate plus one
distributed quantile job and joined back as a one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.functions.columns import parse_timestamp, recode
from quipu.operators.applications import debt_income_ratio
from quipu.operators.ranking import exact_quantiles
from quipu.sources import schemas as S

MINMAX_EPS = 1e-5
BUREAU_SCORES = ["ScoreOriginacionMicro", "Score_Sobreendeudamiento"]
ZERO_FILLED = ["iAntiguedadBancarizado", "Bal_TotalActivosNormalizado",
               "NetoIngresosNegocioNormalizado", "LiquidezDisponibleNormalizado"]
GRANT_DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyyMMdd"]

# Arrears classes by maximum days late: (name, first day, last day), inclusive.
ARREARS_CLASSES = [(S.LOW, 0, 15), (S.MEDIUM, 16, 60), (S.HIGH, 61, 9999)]


def dedup_loans(loans: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per group of rows equal on all 24 model columns (NULL equals NULL).

    Keeps the smallest ``loan_id``; ``carry`` columns are taken from that row.
    The aggregation is combined map-side, so a heavily repeated row is
    collapsed before the shuffle.
    """
    # One min_by per carried column: numbers keep the aggregate hash-based, a struct would sort every row.
    aggs = [F.min("loan_id").alias("_first"), *(F.min_by(c, "loan_id").alias(c) for c in carry)]
    out = loans.groupBy(*S.LOAN_COLUMNS).agg(*aggs)
    return out.select(F.col("_first").alias("loan_id"), *S.LOAN_COLUMNS, *carry)


def with_debt_income_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("ratio_deuda_ingreso",
                         debt_income_ratio(F.col("monto"), F.col("SalarioNormalizado")))


def loan_statistics(deduped: DataFrame) -> DataFrame:
    """One row: min/max prior debt and the exact median of each bureau score."""
    mm = deduped.agg(F.min("MaxMontoInterno").alias("_min_prior"),
                     F.max("MaxMontoInterno").alias("_max_prior"))
    med = exact_quantiles(deduped, BUREAU_SCORES, [0.5])
    med_row = med.groupBy().pivot("column_name", BUREAU_SCORES).agg(F.first("q0"))
    med_row = med_row.select(*[F.col(c).alias(f"_median_{c}") for c in BUREAU_SCORES])
    return mm.crossJoin(med_row)


def with_minmax_prior_debt(df: DataFrame, stats: DataFrame) -> DataFrame:
    """(x - min) / (max - min + 1e-5) over the whole history (training form)."""
    x = F.col("MaxMontoInterno")
    scaled = (x - F.col("_min_prior")) / (F.col("_max_prior") - F.col("_min_prior") + F.lit(MINMAX_EPS))
    return df.withColumn("MaxMontoInterno_normalizado", scaled)


def with_grant_date_parts(df: DataFrame) -> DataFrame:
    """``fecha`` parsed strictly from the grant date text, with year and month."""
    fecha = parse_timestamp("fechaotorgamiento", GRANT_DATE_FORMATS, trim=True)
    return (df.withColumn("fecha", fecha)
              .withColumn("anio", F.year("fecha"))
              .withColumn("mes", F.month("fecha")))


def with_imputed_scores(df: DataFrame) -> DataFrame:
    """NULL bureau scores take the exact median of that score (as doubles)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_median_{c}"))
                           for c in BUREAU_SCORES})


def with_zero_fill(df: DataFrame) -> DataFrame:
    return df.fillna(0, subset=ZERO_FILLED)


def with_recoded_marital(df: DataFrame) -> DataFrame:
    """English marital values to scoring codes, exact match; all else OTRO."""
    return df.withColumn("EstadoCivil", recode("EstadoCivil", S.MARITAL_RECODE, S.MARITAL_OTHER))


def valid_labels(df: DataFrame) -> DataFrame:
    if S.LABEL not in df.columns:
        raise ValueError(f"the loan table has no label column {S.LABEL}")
    return df.where(F.col(S.LABEL).isin(0, 1))


def arrears_class(days: str = S.ARREARS):
    d = F.col(days)
    expr = None
    for name, lo, hi in ARREARS_CLASSES:
        cond = d.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def attach_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Give every row the one-row global factors (a broadcast cross join)."""
    return df.crossJoin(F.broadcast(factors))


def clean_loans(deduped: DataFrame) -> DataFrame:
    """All steps between the dedup and the external factors.

    ``deduped`` is read several times, so it should be a written table.
    """
    stats = loan_statistics(deduped)
    out = with_debt_income_ratio(deduped).crossJoin(F.broadcast(stats))
    out = with_minmax_prior_debt(out, stats)
    out = with_grant_date_parts(out)
    out = with_imputed_scores(out)
    out = with_zero_fill(out)
    out = with_recoded_marital(out)
    out = valid_labels(out)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def prepare_loans(deduped: DataFrame, factors: DataFrame) -> DataFrame:
    """All steps after the dedup, with the same ``factors`` for every loan."""
    return attach_factors(clean_loans(deduped), factors)
