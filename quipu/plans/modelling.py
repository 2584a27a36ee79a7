"""Training, evaluation and persistence of the risk classifier.

``train_risk_model`` runs the whole job: prepare loans, fuzzy-score them,
split 80/20 within each label, fit the encoder and scaler on the training
rows, fit boosted trees, evaluate on the test rows and save a bundle.  The
evaluation queries read the rows the training job wrote, so they see
exactly the split, encoding and scaling the model was trained with.

Every trained bundle is noted in a table in the shared work folder, so scoring
jobs use the newest one for their data folder, also in a later Spark application.
They fail when there is none.  A model that ``refresh_risk_model`` found better is noted
in a second table: scoring uses the newest of both, while the hold-out figures here
always describe the newest model of ``train_risk_model``.
"""

from __future__ import annotations

import datetime as _dt
import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quipu.operators import features as FT
from quipu.operators import metrics as MT
from quipu.operators import model as M
from quipu.operators.ranking import mann_whitney_auc
from quipu.plans.loans import prepared_loans, scored_loans, write_prepared
from quipu.session import ensure_checkpoint_dir, new_run_dir, work_dir, write_and_reload
from quipu.sources.schemas import LABEL

TRAINING_ROW_COLUMNS = ["loan_id", LABEL, "label", "split", "EstadoCivil", "EstadoCivil_encoded",
                        *FT.SCALED_FEATURES, *FT.CODED_FEATURES, "features"]
REGISTRY_SCHEMA = "data_dir string, config string, path string, trained_at timestamp_ntz"
LEAF_SCHEMA = "data_dir string, leaf int, chosen_at timestamp_ntz"
METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc"]
PREDICTION_COLUMNS = ["loan_id", LABEL, "label", "split", "prediccion", "p_alto", "p_bajo"]

def evaluate(test_predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(confusion table, one-row metrics incl. roc_auc) of predictions on test rows."""
    conf = MT.confusion(test_predictions, "label", "prediccion")
    metrics = MT.summary_metrics(conf).crossJoin(mann_whitney_auc(test_predictions, "p_bajo", "label"))
    return conf, metrics


def feature_rows(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training and test rows with features, scaler, encoder), written to ``run``; no model is fitted."""
    scored = scored_loans(write_prepared(spark, data_dir, run), FT.FUZZY_FEATURE)
    split = write_and_reload(FT.stratified_split(scored), f"{run}/split")
    train_rows = split.where(F.col("split") == "train")
    encoder = FT.fit_label_encoder(train_rows, "EstadoCivil")
    scaler = FT.fit_scaler(train_rows, FT.SCALED_FEATURES)
    rows = FT.transform_features(split, FT.scaler_params(scaler), encoder).withColumn("label", F.col(LABEL).cast("double"))
    return write_and_reload(rows.select(*TRAINING_ROW_COLUMNS), f"{run}/training_rows"), scaler, encoder


def train(spark: SparkSession, data_dir: str, cfg: M.BoostConfig = M.BoostConfig(),
          out_dir: str | None = None) -> str:
    """Run the whole training job; returns the bundle folder."""
    ensure_checkpoint_dir(spark)
    run = out_dir or new_run_dir(spark, "train_risk_model")
    trained_at = _dt.datetime.now()
    rows, scaler, encoder = feature_rows(spark, data_dir, run)
    train_rows = rows.where(F.col("split") == "train").select("loan_id", "features", "label")
    asked, cfg = cfg, M.with_leaf_size(with_chosen_leaf(spark, data_dir, cfg), train_rows.count())
    model = M.fit_classifier(train_rows, cfg)
    test_pred = write_and_reload(
        # The split leaves all test rows in a few files; predicting them takes every core.
        M.predict(model, rows.where(F.col("split") == "test").repartition(spark.sparkContext.defaultParallelism, "loan_id")).select(*PREDICTION_COLUMNS),
        f"{run}/test_predictions")
    _, metrics = evaluate(test_pred)
    row = metrics.first()
    metrics_long = spark.createDataFrame([(m, row[m]) for m in METRIC_NAMES], "metric string, value double")
    M.save_bundle(run, model, scaler, encoder, M.importances(spark, model), metrics_long, cfg,
                  trained_at.replace(microsecond=0))
    register(spark, _registry(spark), data_dir, asked, run, trained_at)
    return run


def _registry(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/quipu/trained-models"


def _refreshed(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/quipu/refreshed-models"


def register(spark: SparkSession, registry: str, data_dir: str, cfg: M.BoostConfig, path: str, trained_at: _dt.datetime) -> None:
    """Note a saved bundle, so that later jobs find it."""
    (spark.createDataFrame([(data_dir.rstrip("/"), str(cfg), path, trained_at)], REGISTRY_SCHEMA)
     .write.mode("append").parquet(registry))


def _leaf_choices(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/quipu/leaf-sizes"


def save_leaf_choice(spark: SparkSession, data_dir: str, leaf: int) -> None:
    (spark.createDataFrame([(data_dir.rstrip("/"), leaf, _dt.datetime.now())], LEAF_SCHEMA)
     .write.mode("append").parquet(_leaf_choices(spark)))


def with_chosen_leaf(spark: SparkSession, data_dir: str, cfg: M.BoostConfig) -> M.BoostConfig:
    """The settings with the leaf size last chosen for these data, unless they name one."""
    if cfg.min_instances_per_node is not None:
        return cfg
    try:
        known = spark.read.schema(LEAF_SCHEMA).parquet(_leaf_choices(spark))
    except AnalysisException:  # nothing was tuned yet
        return cfg
    row = known.where(F.col("data_dir") == data_dir.rstrip("/")).orderBy(F.desc("chosen_at")).select("leaf").first()
    return replace(cfg, min_instances_per_node=row.leaf) if row else cfg


def _newest(spark: SparkSession, registries: list[str], data_dir: str, cfg: M.BoostConfig) -> str | None:
    found = []
    for registry in registries:
        try:
            known = spark.read.schema(REGISTRY_SCHEMA).parquet(registry)
        except AnalysisException:  # nothing was noted there yet
            continue
        row = (known.where((F.col("data_dir") == data_dir.rstrip("/")) & (F.col("config") == str(cfg)))
               .orderBy(F.desc("trained_at"), "path").select("trained_at", "path").first())
        found += [tuple(row)] if row else []
    return max(found)[1] if found else None


def saved_bundle(spark: SparkSession, data_dir: str, cfg: M.BoostConfig = M.BoostConfig()) -> str | None:
    """Folder of the newest bundle trained from ``data_dir`` with these settings, by any application."""
    return _newest(spark, [_registry(spark)], data_dir, cfg)


def bundle_path(spark: SparkSession, data_dir: str, cfg: M.BoostConfig = M.BoostConfig()) -> str:
    """Folder of the newest saved bundle for ``data_dir``; without one, an error: scoring never trains."""
    path = saved_bundle(spark, data_dir, cfg)
    if path is None:
        raise FileNotFoundError(f"no trained model for {data_dir} in {_registry(spark)}; run train_risk_model first")
    return path


def path_in_use(spark: SparkSession, data_dir: str, cfg: M.BoostConfig = M.BoostConfig()) -> str:
    """Folder of the model that scoring uses: the newest one trained or refreshed."""
    return _newest(spark, [_registry(spark), _refreshed(spark)], data_dir, cfg) or bundle_path(spark, data_dir, cfg)


_lock = threading.Lock()
_loaded: dict[tuple, M.ModelBundle] = {}


def load(spark: SparkSession, data_dir: str, path: str | None = None) -> M.ModelBundle:
    """The bundle in use, or that in ``path``, loaded once per session (a 200-tree load takes seconds)."""
    path = path or path_in_use(spark, data_dir)
    key = (id(spark), spark.sparkContext.applicationId, path)
    with _lock:
        if key not in _loaded:
            _loaded[key] = M.load_bundle(spark, path)
        return _loaded[key]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the saved model was trained and tested on."""
    return spark.read.parquet(f"{bundle_path(spark, data_dir)}/training_rows")


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job; returns the hold-out metrics, one row per metric."""
    return spark.read.parquet(f"{train(spark, data_dir)}/metrics")


def _split_loans(spark: SparkSession, data_dir: str, job: str, *columns: str) -> DataFrame:
    """``columns`` of every prepared loan with its ``split``, as a written table."""
    run = new_run_dir(spark, job)
    loans = write_and_reload(prepared_loans(spark, data_dir, run).select("loan_id", LABEL, *columns), f"{run}/loans")
    return write_and_reload(FT.stratified_split(loans), f"{run}/split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test, for every prepared loan."""
    return _split_loans(spark, data_dir, "stratified_split").select("loan_id", LABEL, "split")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded marital status of every prepared loan (fitted on training rows)."""
    loans = _split_loans(spark, data_dir, "label_encode", "EstadoCivil")
    encoder = FT.fit_label_encoder(loans.where("split = 'train'"), "EstadoCivil")
    return FT.apply_label_encoder(loans, encoder, "EstadoCivil").select("loan_id", "EstadoCivil", "EstadoCivil_encoded")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled numeric features of every prepared loan (fitted on training rows)."""
    loans = _split_loans(spark, data_dir, "standard_scale", *FT.NUMERIC_FEATURES)
    scaler = FT.fit_scaler(loans.where("split = 'train'"), FT.NUMERIC_FEATURES)
    return FT.apply_scaler(loans, FT.scaler_params(scaler)).select("loan_id", *FT.NUMERIC_FEATURES)


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector and label of every prepared loan."""
    return feature_rows(spark, data_dir, new_run_dir(spark, "features"))[0].select("loan_id", "features", "label")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    b = load(spark, data_dir, bundle_path(spark, data_dir))
    return M.predict(b.model, training_rows(spark, data_dir))


def predict_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir).select("loan_id", "prediccion", "p_alto", "p_bajo")


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out predictions the training job wrote with its bundle."""
    return spark.read.parquet(f"{bundle_path(spark, data_dir)}/test_predictions")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = MT.confusion(_test_predictions(spark, data_dir))
    return MT.summary_metrics(conf)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mann_whitney_auc(_test_predictions(spark, data_dir), "p_bajo", "label")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.confusion(_test_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.classification_report(MT.confusion(_test_predictions(spark, data_dir)))


def baseline_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.baseline_lift(MT.confusion(_test_predictions(spark, data_dir)))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed repayment share against predicted probability, per 0.1-wide bin of the test rows."""
    return MT.calibration(_test_predictions(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most important features (ties by name), ranked 1..n."""
    imp = spark.read.parquet(f"{bundle_path(spark, data_dir)}/importances")
    top = imp.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(n).collect()
    return spark.createDataFrame([(i + 1, r.feature, r.importance) for i, r in enumerate(top)],
                                 "rank int, feature string, importance double")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bundle to a new folder, reload it in a new session, compare predictions."""
    src = load(spark, data_dir, bundle_path(spark, data_dir))
    dst = new_run_dir(spark, "model_roundtrip")
    imp = spark.read.parquet(f"{src.path}/importances")
    metrics = spark.read.parquet(f"{src.path}/metrics")
    meta = spark.read.parquet(f"{src.path}/meta").first()
    M.save_bundle(dst, src.model, src.scaler, src.encoder, imp, metrics, M.BoostConfig(), meta.trained_at)
    other = spark.newSession()
    reloaded = M.load_bundle(other, dst)
    rows = training_rows(spark, data_dir)
    saved = M.predict(src.model, rows).select("loan_id", F.col("p_bajo").alias("p_bajo_saved"))
    again = M.predict(reloaded.model, other.read.parquet(f"{src.path}/training_rows")).select(
        "loan_id", F.col("p_bajo").alias("p_bajo_loaded"))
    again.write.parquet(f"{dst}/reloaded_predictions")
    return saved.join(spark.read.parquet(f"{dst}/reloaded_predictions"), "loan_id")


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored metrics, feature count and training time of the saved bundle."""
    path = bundle_path(spark, data_dir)
    metrics = spark.read.parquet(f"{path}/metrics")
    wide = metrics.groupBy().pivot("metric", METRIC_NAMES).agg(F.first("value"))
    meta = spark.read.parquet(f"{path}/meta").select("n_features", "trained_at")
    return wide.crossJoin(meta)
