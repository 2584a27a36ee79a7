"""Scoring jobs: hybrid, model-only and regional decisions, exports and reports.

The application batch is scanned once; fuzzy scoring, feature transform,
model inference and the override policy are all narrow (per-row) steps, so
a scoring job has no shuffle besides the resubmission dedup and the
broadcast joins of fixed dimensions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.columns import nan_to_null
from quipu.operators import applications as A
from quipu.operators import attribution
from quipu.operators import decisions as D
from quipu.operators import features as FT
from quipu.operators import fuzzy as FZ
from quipu.operators import model as M
from quipu.plans import modelling
from quipu.plans.applications import class_distribution, external_factors
from quipu.session import new_run_dir, write_and_reload
from quipu.sources import schemas as S
from quipu.sources import tables
from quipu.sources.sinks import write_csv

DECISION_COLUMNS = ["application_id", "clase", "prediccion_numerica", "prob_alto", "prob_bajo", "confianza",
                    "score_difuso", "interpretacion_difusa", "nota_decision", "recomendacion"]
ML_ONLY_SCORE = 50.0


def score_prepared(prepared: DataFrame, bundle: M.ModelBundle, policy: D.Policy = D.Policy()) -> DataFrame:
    """Hybrid decisions for prepared applications (inputs already derived)."""
    scored = FZ.with_band(FZ.with_fuzzy_score(prepared))
    feats = FT.transform_features(scored.withColumn(FT.FUZZY_FEATURE, F.col("score_difuso")),
                                  bundle.params, bundle.encoder)
    return D.hybrid_decision(M.predict(bundle.model, feats), policy)


def hybrid_decisions(spark: SparkSession, data_dir: str, apps: DataFrame | None = None,
                     policy: D.Policy = D.Policy()) -> DataFrame:
    bundle = modelling.load(spark, data_dir)
    apps = apps if apps is not None else tables.load_application_batch(spark, data_dir)
    return score_prepared(A.prepare_applications(apps), bundle, policy)


def decide_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship hybrid decision per application, written as a decisions table."""
    out = hybrid_decisions(spark, data_dir).select(*DECISION_COLUMNS)
    return write_and_reload(out, out_dir or new_run_dir(spark, "decide_applications"))


def align_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application's model feature vector in the trained order (saved transform)."""
    bundle = modelling.load(spark, data_dir)
    scored = FZ.with_fuzzy_score(A.prepare_applications(tables.load_application_batch(spark, data_dir)))
    feats = FT.transform_features(scored.withColumn(FT.FUZZY_FEATURE, F.col("score_difuso")),
                                  bundle.params, bundle.encoder)
    return feats.select("application_id", "features")


def _model_only(bundle: M.ModelBundle, prepared: DataFrame) -> DataFrame:
    feats = FT.transform_features(prepared.withColumn(FT.FUZZY_FEATURE, F.lit(ML_ONLY_SCORE)),
                                  bundle.params, bundle.encoder)
    out = D.model_only_decision(M.predict(bundle.model, feats))
    return out.withColumn("score_difuso", F.lit(ML_ONLY_SCORE)) \
              .withColumn("interpretacion_difusa", F.lit(D.NOT_APPLIED))


def ml_only_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = modelling.load(spark, data_dir)
    prepared = A.prepare_applications(tables.load_application_batch(spark, data_dir))
    return _model_only(bundle, prepared).select("application_id", "clase", "confianza", "score_difuso",
                                                "interpretacion_difusa")


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid, model-only and fuzzy-only results side by side.

    One scan and one feature build; the model-only vector differs only in
    the fuzzy slot (fixed at 50, scaled), so inference runs twice on the same
    rows with no self-join.
    """
    bundle = modelling.load(spark, data_dir)
    prepared = A.prepare_applications(tables.load_application_batch(spark, data_dir))
    fuzzy = D.fuzzy_only_decision(FZ.with_band(FZ.with_fuzzy_score(prepared)))
    fuzzy = fuzzy.select(
        "*", F.col("clase").alias("fuzzy_clase"), F.col("confianza").alias("fuzzy_confianza"),
        F.col("score_difuso").alias("fuzzy_score")).drop("clase", "confianza")
    feats = FT.transform_features(fuzzy.withColumn(FT.FUZZY_FEATURE, F.col("score_difuso")),
                                  bundle.params, bundle.encoder)
    fixed = FT.scaled_literal(bundle.params, FT.FUZZY_FEATURE, ML_ONLY_SCORE)
    ml_vector = F.concat(F.array(F.lit(fixed)), F.slice("features", 2, len(FT.FEATURE_ORDER) - 1))
    hybrid = D.hybrid_decision(M.predict(bundle.model, feats))
    hybrid = hybrid.select("*", F.col("clase").alias("hybrid_clase"),
                           F.col("confianza").alias("hybrid_confianza")) \
                   .drop("clase", "confianza", "prediccion", "p_alto", "p_bajo") \
                   .withColumn("features", ml_vector)
    both = D.model_only_decision(M.predict(bundle.model, hybrid))
    return both.select("application_id", "hybrid_clase", "hybrid_confianza",
                       F.col("fuzzy_score").alias("hybrid_score"),
                       F.col("clase").alias("ml_clase"), F.col("confianza").alias("ml_confianza"),
                       F.lit(ML_ONLY_SCORE).alias("ml_score"),
                       "fuzzy_clase", "fuzzy_confianza", "fuzzy_score")


REGIONAL_COLUMNS = ["application_id", "fuente_datos", "covid_intensity", "temperatura_anomalia",
                    "clase", "confianza", "score_difuso"]


def regional_scores(resolved: DataFrame, app_columns: list[str], bundle: M.ModelBundle) -> DataFrame:
    """Hybrid decisions from applications whose region factors are resolved.

    ``resolved`` carries ``_covid`` and ``_anomalia`` (see ``external_factors``);
    a row with a named ``departamento`` takes them in place of its own static
    factors and is marked TIEMPO_REAL, the rest keep theirs (ESTATICOS).
    """
    live = F.col("departamento").isNotNull()
    apps = resolved.select(
        *[c for c in app_columns if c not in ("covid_intensity", "temperatura_anomalia")],
        F.when(live, F.col("_covid")).otherwise(F.col("covid_intensity")).alias("covid_intensity"),
        F.when(live, F.col("_anomalia")).otherwise(F.col("temperatura_anomalia")).alias("temperatura_anomalia"),
        F.when(live, F.lit("TIEMPO_REAL")).otherwise(F.lit("ESTATICOS")).alias("fuente_datos"))
    # Report the factors as used (after defaults), not as the model's scaler rewrites them.
    prepared = A.prepare_applications(apps).withColumns(
        {"_covid_used": F.col("covid_intensity"), "_anomalia_used": F.col("temperatura_anomalia")})
    out = score_prepared(prepared, bundle)
    return out.withColumns({"covid_intensity": F.col("_covid_used"),
                            "temperatura_anomalia": F.col("_anomalia_used")}).select(*REGIONAL_COLUMNS)


def regional_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid decisions where a named region supplies both external factors."""
    bundle = modelling.load(spark, data_dir)
    apps = tables.load_application_batch(spark, data_dir)
    return regional_scores(external_factors(spark, data_dir, apps), apps.columns, bundle)


# Applicant inputs the batch export reports as given (the feature transform scales them in place).
EXPORTED_INPUTS = ["monto", "SalarioNormalizado", "ScoreOriginacionMicro"]


def batch_decisions(apps: DataFrame, bundle: M.ModelBundle) -> DataFrame:
    """Model class with no override, confidence and fuzzy score per application."""
    prepared = A.prepare_applications(apps)
    scored = FZ.with_fuzzy_score(prepared).withColumns({f"_given_{c}": F.col(c) for c in EXPORTED_INPUTS})
    feats = FT.transform_features(scored.withColumn(FT.FUZZY_FEATURE, F.col("score_difuso")),
                                  bundle.params, bundle.encoder)
    out = D.model_only_decision(M.predict(bundle.model, feats))
    return out.withColumns({c: F.col(f"_given_{c}") for c in EXPORTED_INPUTS}) \
              .drop(*[f"_given_{c}" for c in EXPORTED_INPUTS])


def export_decisions(apps: DataFrame, bundle: M.ModelBundle, path: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Score ``apps``, write the results CSV and its summaries to ``path``; return the export rows.

    ``as_of`` (default: now) stamps every exported row.
    """
    as_of = as_of or _dt.datetime.now().replace(microsecond=0)
    decisions = write_and_reload(batch_decisions(apps, bundle).select(
        "application_id", "clase", "confianza", "score_difuso", "monto", "SalarioNormalizado",
        "ScoreOriginacionMicro"), f"{path}/decisions")
    export = decisions.select(
        "application_id", F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss").alias("fecha"),
        "clase", "confianza", "score_difuso", "monto", F.col("SalarioNormalizado").alias("ingreso"),
        F.col("ScoreOriginacionMicro").alias("score_crediticio"))
    result = write_csv(export, f"{path}/results", export.schema)
    summary = decisions.agg(F.count(F.lit(1)).alias("n"), F.avg("confianza").alias("conf_media"),
                            F.min("confianza").alias("conf_min"), F.max("confianza").alias("conf_max"),
                            F.avg("score_difuso").alias("score_medio"), F.min("score_difuso").alias("score_min"),
                            F.max("score_difuso").alias("score_max"))
    summary.write.parquet(f"{path}/summary")
    class_distribution(decisions).drop("_ord").write.parquet(f"{path}/class_distribution")
    return result


def batch_decisions_export(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Score the application table and export the results."""
    apps = tables.load_application_batch(spark, data_dir)
    return export_decisions(apps, modelling.load(spark, data_dir), out_dir or new_run_dir(spark, "batch_decisions_export"), as_of)


def score_application_files(spark: SparkSession, path: str, model_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score CSV application files with the model saved in ``model_dir`` and export the results.

    Resubmitted applications are scored once.  A missing path or model is an error.
    """
    bundle = M.load_bundle(spark, model_dir)
    apps = tables.doubles_nan_to_null(tables.read_applications_csv(spark, path).dropDuplicates(["application_id"]))
    return export_decisions(apps, bundle, out_dir or new_run_dir(spark, "score_application_files")).drop("fecha")


def render_decision_reports(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """One plain-text report per decided application, written as a report table."""
    as_of = as_of or _dt.datetime.now().replace(microsecond=0)
    decisions = hybrid_decisions(spark, data_dir)
    reports = D.render_report(decisions, F.lit(as_of).cast("timestamp_ntz")).select("application_id", "report")
    return write_and_reload(reports, out_dir or new_run_dir(spark, "render_decision_reports"))


def explain_decisions(apps: DataFrame, bundle: M.ModelBundle) -> DataFrame:
    """One row per application and feature: its value as given and its share in the model's sum.

    A positive share speaks for repayment.  ``base`` plus an application's shares is ``margen``.
    """
    scored = FZ.with_fuzzy_score(A.prepare_applications(apps), FT.FUZZY_FEATURE)
    shown = [F.lit(None).cast("double") if c in FT.CATEGORICAL_FEATURES else nan_to_null(F.col(c).cast("double"))
             for c in (name.removesuffix("_encoded") for name in FT.FEATURE_ORDER)]
    feats = FT.transform_features(scored.withColumn("valores", F.array(*shown)), bundle.params, bundle.encoder)
    explained = attribution.with_contributions(feats.select("application_id", "valores", "features"),
                                               attribution.load_trees(apps.sparkSession, f"{bundle.path}/model"))
    names = F.array(*[F.lit(name.removesuffix("_encoded")) for name in FT.FEATURE_ORDER])
    each = F.explode(F.arrays_zip(names.alias("feature"), "valores", "aportes")).alias("f")
    return explained.select("application_id", each, "base", "margen").select(
        "application_id", "f.feature", F.col("f.valores").alias("valor"), F.col("f.aportes").alias("aporte"), "base", "margen")


def explain_model_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of an applicant's own figures moved the model's decision, and how far."""
    return explain_decisions(tables.load_application_batch(spark, data_dir), modelling.load(spark, data_dir))


#: Smaller amounts tried for a counter-offer, in percent of the amount asked for.
OFFER_STEPS = range(95, 0, -5)


def suggested_amounts(apps: DataFrame, decide: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """(application_id, clase, monto, monto_sugerido): the largest tried amount that ``decide`` rates low risk.

    ``decide`` adds ``clase`` to applications.  One rated low risk keeps its own amount;
    without a positive amount, or with none that would do, the suggestion is NULL.
    Only applications that need an offer are decided again.
    """
    asked = apps.withColumn("_asked", F.col("monto").cast("double"))
    decided = write_and_reload(decide(asked).select("application_id", "clase", F.col("_asked").alias("monto")), f"{path}/decisions")
    low = F.col("clase") == S.LOW
    open_cases = asked.join(decided.where(~low & (F.col("monto") > 0)).select("application_id"), "application_id", "left_semi")
    tried = open_cases.withColumn("_step", F.explode(F.array(*[F.lit(p) for p in OFFER_STEPS])))
    tried = tried.withColumn("monto", F.col("_asked") * F.col("_step") / 100).withColumn("_tried", F.col("monto"))
    offers = decide(tried).where(low).groupBy("application_id").agg(F.max("_tried").alias("_offer"))
    suggestion = F.when(low & (F.col("monto") > 0), F.col("monto")).otherwise(F.col("_offer"))
    return decided.join(offers, "application_id", "left").select("application_id", "clase", "monto", suggestion.alias("monto_sugerido"))


def suggest_loan_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """A counter-offer for each application not rated low risk: the largest smaller amount that would be."""
    bundle = modelling.load(spark, data_dir)
    return suggested_amounts(tables.load_application_batch(spark, data_dir),
                             lambda apps: score_prepared(A.prepare_applications(apps), bundle), new_run_dir(spark, "suggest_loan_amount"))
