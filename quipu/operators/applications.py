"""Per-application derivations: scoring inputs, form-code cleanup and range checks.

All are narrow projections (no shuffle) and fuse into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.functions.columns import clip, recode, safe_ratio, strip_ws

DEFAULT_COVID = 0.3
DEFAULT_TEMPERATURE = 0.0
DEFAULT_EDUCATION = 4
PRIOR_DEBT_CAP = 50_000.0

# Range rules of an application, in reporting order: field, lower, upper (inclusive
# unless noted); ``monto`` must be strictly positive.
RANGE_RULES: list[tuple[str, float | None, float | None]] = [
    ("monto", 0.0, None),
    ("PlazoReal", 1, 360),
    ("EdadDesembolsoNormalizada", 18, 100),
    ("SalarioNormalizado", 0.0, None),
    ("ScoreOriginacionMicro", 0, 1000),
    ("Score_Sobreendeudamiento", 0, 1000),
]


def debt_income_ratio(monto: Column, income: Column) -> Column:
    """``monto / (income + 1e-5)`` clipped to [0, 10]; NULL stays NULL."""
    return clip(safe_ratio(monto, income), 0.0, 10.0)


def capped_prior_debt(prior: Column) -> Column:
    """Largest prior debt / 50,000, clipped to [0, 1] (scoring form)."""
    return clip(prior / F.lit(PRIOR_DEBT_CAP), 0.0, 1.0)


def prepare_applications(df: DataFrame) -> DataFrame:
    """Scoring inputs: ratio, capped prior debt and default external factors.

    Supplied ``ratio_deuda_ingreso`` / ``MaxMontoInterno_normalizado`` columns are
    kept; absent external-factor columns are added with their defaults.
    """
    cols = set(df.columns)
    new = {}
    if "ratio_deuda_ingreso" not in cols:
        new["ratio_deuda_ingreso"] = debt_income_ratio(F.col("monto"), F.col("SalarioNormalizado"))
    if "MaxMontoInterno_normalizado" not in cols:
        new["MaxMontoInterno_normalizado"] = capped_prior_debt(F.col("MaxMontoInterno"))
    new["covid_intensity"] = (F.coalesce(F.col("covid_intensity"), F.lit(DEFAULT_COVID))
                              if "covid_intensity" in cols else F.lit(DEFAULT_COVID))
    new["temperatura_anomalia"] = (
        F.coalesce(F.col("temperatura_anomalia"), F.lit(DEFAULT_TEMPERATURE))
        if "temperatura_anomalia" in cols else F.lit(DEFAULT_TEMPERATURE))
    return df.withColumns(new)


# Marital status codes of the entry form, 1-5; anything else is SOLTERO.
MARITAL_CODES = {"1": "SOLTERO", "2": "CASADO", "3": "DIVORCIADO", "4": "VIUDO", "5": "CONVIVIENTE"}
MARITAL_CODE_DEFAULT = "SOLTERO"


def decode_marital_code(c: Column) -> Column:
    """Form-entered marital code (1-5, surrounding spaces ignored) to its status name."""
    return recode(strip_ws(c.cast("string")), MARITAL_CODES, MARITAL_CODE_DEFAULT)


def decode_education(c: Column) -> Column:
    """Education code 1-8 as given; anything else (NULL, 0, 11, ...) becomes 4."""
    return F.when(c.between(1, 8), c.cast("int")).otherwise(F.lit(DEFAULT_EDUCATION))


def rule_failures(df: DataFrame) -> dict[str, Column]:
    """Per rule field, a boolean column: true when the value breaks the rule.

    NULL passes; NaN fails (Spark orders NaN above every number, so it is tested
    explicitly).
    """
    out = {}
    types = dict(df.dtypes)
    for field, lo, hi in RANGE_RULES:
        x = F.col(field)
        if field == "monto":
            ok = x > F.lit(lo)
        elif hi is None:
            ok = x >= F.lit(lo)
        else:
            ok = (x >= F.lit(lo)) & (x <= F.lit(hi))
        bad = x.isNotNull() & ~ok
        if types.get(field) in ("double", "float"):
            bad = F.isnan(x) | bad
        out[field] = F.coalesce(bad, F.lit(False))
    return out


def validate_applications(df: DataFrame) -> DataFrame:
    """Add ``errores`` (failing fields in rule order) and ``valido``."""
    fails = rule_failures(df)
    names = [F.when(fails[f], F.lit(f)) for f, _, _ in RANGE_RULES]
    return (df.withColumn("errores", F.array_compact(F.array(*names)))
              .withColumn("valido", F.size("errores") == 0))
