"""Risk decisions: fuzzy-only, model-only and the hybrid override policy.

``s`` is the fuzzy score (0-100, higher is riskier) and ``c`` is 100 times
the larger model class probability.  Label 1 of the model means the loan is
repaid (low risk), so ``p_bajo`` = P(label 1) and ``p_alto`` = P(label 0).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quipu.functions.columns import recode
from quipu.sources.schemas import HIGH, LOW, MEDIUM, RECOMMENDATION_UNKNOWN, RECOMMENDATIONS

NOTE_VETO = "VETO POR RIESGO DIFUSO EXTREMO"
NOTE_GREY = "AJUSTE HÍBRIDO (ZONA GRIS)"
NOTE_MODEL = "Basada en Modelo ML"
NOT_APPLIED = "NO APLICADO"


@dataclass(frozen=True)
class Policy:
    """Override thresholds: the policy only ever raises the model's risk."""
    veto_above: float = 76.0        # model BAJO and s > veto_above -> ALTO
    grey_from: float = 50.0         # model BAJO and grey_from <= s <= grey_to -> MEDIO
    grey_to: float = 75.0
    veto_prob_high: float = 95.0
    grey_prob_high: float = 40.0


def model_class(pred: Column) -> Column:
    return F.when(pred == 1, F.lit(LOW)).otherwise(F.lit(HIGH))


def with_model_outputs(df: DataFrame) -> DataFrame:
    """From ``prediccion``, ``p_alto``, ``p_bajo``: model class and confidence ``c``."""
    return (df.withColumn("_model_class", model_class(F.col("prediccion")))
              .withColumn("_c", F.lit(100.0) * F.greatest(F.col("p_alto"), F.col("p_bajo"))))


def hybrid_decision(df: DataFrame, policy: Policy = Policy(), score_col: str = "score_difuso") -> DataFrame:
    """Apply the override policy to model outputs and the fuzzy score."""
    s = F.col(score_col)
    df = with_model_outputs(df)
    low = F.col("_model_class") == F.lit(LOW)
    veto = low & (s > F.lit(policy.veto_above))
    grey = low & (s >= F.lit(policy.grey_from)) & (s <= F.lit(policy.grey_to))
    out = df.select(
        "*",
        F.when(veto, F.lit(HIGH)).when(grey, F.lit(MEDIUM)).otherwise(F.col("_model_class")).alias("clase"),
        F.col("prediccion").cast("int").alias("prediccion_numerica"),
        F.when(veto, F.lit(policy.veto_prob_high)).when(grey, F.lit(policy.grey_prob_high))
         .otherwise(F.lit(100.0) * F.col("p_alto")).alias("prob_alto"),
        F.when(veto, F.lit(100.0 - policy.veto_prob_high)).when(grey, F.lit(100.0 - policy.grey_prob_high))
         .otherwise(F.lit(100.0) * F.col("p_bajo")).alias("prob_bajo"),
        F.when(veto, F.greatest(F.col("_c"), s)).when(grey, s).otherwise(F.col("_c")).alias("confianza"),
        F.when(veto, F.lit(NOTE_VETO)).when(grey, F.lit(NOTE_GREY)).otherwise(F.lit(NOTE_MODEL))
         .alias("nota_decision"),
    )
    return with_recommendation(out.drop("_model_class", "_c"))


def model_only_decision(df: DataFrame) -> DataFrame:
    """Model class and confidence with no override (never MEDIO)."""
    df = with_model_outputs(df)
    return df.withColumn("clase", F.col("_model_class")).withColumn("confianza", F.col("_c")) \
             .drop("_model_class", "_c")


def fuzzy_only_decision(df: DataFrame, score_col: str = "score_difuso") -> DataFrame:
    """Class, confidence and class weights from the fuzzy score alone."""
    s = F.col(score_col)
    return df.select(
        "*",
        F.when(s < 35, F.lit(LOW)).when(s < 65, F.lit(MEDIUM)).otherwise(F.lit(HIGH)).alias("clase"),
        F.when(s < 35, F.lit(100.0) - F.lit(20.0) * s / F.lit(35.0))
         .when(s < 65, F.lit(70.0))
         .otherwise(F.lit(80.0) + F.lit(20.0) * (s - F.lit(65.0)) / F.lit(35.0)).alias("confianza"),
        F.when(s < 50, F.lit(100.0) - s).otherwise(F.lit(0.0)).alias("w_bajo"),
        F.when((s > 30) & (s < 70), F.lit(100.0) - F.lit(2.0) * F.abs(F.lit(50.0) - s))
         .otherwise(F.lit(0.0)).alias("w_medio"),
        F.when(s > 50, s).otherwise(F.lit(0.0)).alias("w_alto"),
    )


def with_recommendation(df: DataFrame, class_col: str = "clase") -> DataFrame:
    return df.withColumn("recomendacion", recode(class_col, RECOMMENDATIONS, RECOMMENDATION_UNKNOWN))


def key_factors(df: DataFrame, id_col: str = "application_id") -> DataFrame:
    """Up to four explaining factors per row, numbered among those present.

    ratio (unclipped; NULL income counts as 1, NULL amount as 0) > 5 negative,
    < 2 positive; months banked < 12 negative, > 36 positive; credit score
    < 500 negative, > 700 positive; case intensity > 0.6 negative.
    """
    ratio = F.try_divide(F.coalesce(F.col("monto"), F.lit(0.0)),
                         F.coalesce(F.col("SalarioNormalizado"), F.lit(1.0)) + F.lit(1e-5))
    tenure = F.coalesce(F.col("iAntiguedadBancarizado"), F.lit(0)).cast("double")
    score = F.coalesce(F.col("ScoreOriginacionMicro"), F.lit(0)).cast("double")
    covid = F.coalesce(F.col("covid_intensity"), F.lit(0.0))

    def factor(name: str, value: Column, neg: Column, pos: Column | None) -> Column:
        pol = F.when(neg, F.lit("NEGATIVO"))
        if pos is not None:
            pol = pol.when(pos, F.lit("POSITIVO"))
        return F.when(pol.isNotNull(), F.struct(F.lit(name).alias("factor"), value.alias("valor"),
                                                pol.alias("polaridad")))

    items = F.array_compact(F.array(
        factor("ratio_deuda_ingreso", ratio, ratio > 5, ratio < 2),
        factor("iAntiguedadBancarizado", tenure, tenure < 12, tenure > 36),
        factor("ScoreOriginacionMicro", score, score < 500, score > 700),
        factor("covid_intensity", covid, covid > 0.6, None),
    ))
    return df.select(id_col, F.posexplode(items).alias("pos", "f")).select(
        id_col, (F.col("pos") + 1).cast("int").alias("orden"),
        "f.factor", "f.valor", "f.polaridad")


def render_report(df: DataFrame, as_of: Column) -> DataFrame:
    """Add ``report``: the plain-text risk report of each decision."""
    rule = "=" * 60
    rec = recode("clase", RECOMMENDATIONS, RECOMMENDATION_UNKNOWN)
    lines = [
        F.lit(rule), F.lit("REPORTE DE EVALUACIÓN DE RIESGO CREDITICIO"), F.lit(rule), F.lit(""),
        F.concat(F.lit("Fecha: "), F.date_format(as_of, "yyyy-MM-dd HH:mm:ss")), F.lit(""),
        F.concat(F.lit("CLASIFICACIÓN: "), F.col("clase")),
        F.format_string("Confianza: %.1f%%", F.col("confianza")),
        F.format_string("Score Difuso: %.2f/100", F.col("score_difuso")), F.lit(""),
        F.lit("PROBABILIDADES:"),
        F.format_string("  ALTO_RIESGO: %.1f%%", F.col("prob_alto")),
        F.format_string("  BAJO_RIESGO: %.1f%%", F.col("prob_bajo")), F.lit(""),
        F.lit("RECOMENDACIÓN:"), F.concat(F.lit("  "), rec), F.lit(""), F.lit(rule),
    ]
    return df.withColumn("report", F.concat_ws("\n", *lines))
