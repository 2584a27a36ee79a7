"""Gradient-boosted risk classifier (MLlib) and its saved bundle.

A bundle folder holds everything scoring needs: the fitted model, the
encoder and scaler tables, feature importances, hold-out metrics and a
one-row metadata table (feature order, training time).
"""

from __future__ import annotations

import datetime as _dt
from ast import literal_eval
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.boosting import boosted_side_by_side, save_model
from quipu.operators.features import FEATURE_ORDER, scaler_params
from quipu.session import new_run_dir


@dataclass(frozen=True)
class BoostConfig:
    """Boosted-tree settings: 200 trees of depth 7, learning rate 0.05, 0.8 sampling.

    MLlib fits each leaf to the mean pseudo-residual (no Newton step, no L2
    term), so large leaves are its guard against overfitting on a weak, noisy
    label.  There is no minimum gain: every tree splits as far as its leaves allow.
    Without a leaf size, leaves hold a twentieth of the rows, 800 at most, which did
    well on held-back training rows; ``tune_risk_model`` chooses one by cross-validation.
    """
    max_iter: int = 200
    max_depth: int = 7
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    min_instances_per_node: int | None = None
    max_bins: int = 32
    seed: int = 42
    checkpoint_interval: int = 10


LARGEST_LEAF = 800
ROWS_PER_TASK = 20_000
#: Up to so many rows MLlib's own fit spends its time on starting jobs, not on rows.
MLLIB_ROWS = 100_000


def with_leaf_size(cfg: BoostConfig, n_rows: int) -> BoostConfig:
    """The settings with a leaf size for so many training rows, unless they name one."""
    return cfg if cfg.min_instances_per_node else replace(cfg, min_instances_per_node=max(1, min(LARGEST_LEAF, n_rows // 20)))


def fit_classifier(train: DataFrame, cfg: BoostConfig = BoostConfig()) -> GBTClassificationModel:
    """Fit on rows with ``loan_id``, ``features`` (array<double>) and ``label`` (double).

    Each boosting level is one pass over the data, spread over all cores if there are rows
    enough for them.  MLlib fits few rows; many go through the same steps over packed rows
    (``boosting``), which is faster and draws its samples differently.  Sampling goes by the rows'
    ids, so the model depends neither on how files are laid out nor on the order of the rows.
    """
    return fit_classifiers([(train, cfg)])[0]


def fit_classifiers(fits: list[tuple[DataFrame, BoostConfig]], at_once: int = 1) -> list[GBTClassificationModel]:
    """A model as of ``fit_classifier`` for each (rows, settings); the settings agree in the number of trees.

    Models with many rows share their jobs.  The others are fitted ``at_once`` side by side, as
    most of a small fit is waiting for the next job.
    """
    sized = [(train, n, with_leaf_size(cfg, n)) for train, cfg in fits for n in (train.count(),)]
    many = [i for i, (_, n, _) in enumerate(sized) if n > MLLIB_ROWS]
    models = {}
    for i, (trees, bounds) in zip(many, boosted_side_by_side([sized[i] for i in many]) if many else []):
        train, _, cfg = sized[i]
        path = new_run_dir(train.sparkSession, "boosted_trees")
        save_model(train.sparkSession, path, trees, bounds, cfg)
        models[i] = GBTClassificationModel.load(path)
    few = [i for i in range(len(sized)) if i not in models]
    with ThreadPoolExecutor(at_once) as pool:
        models.update(zip(few, pool.map(lambda i: _fit_few_rows(*sized[i]), few)))
    return [models[i] for i in range(len(sized))]


def _fit_few_rows(train: DataFrame, n: int, cfg: BoostConfig) -> GBTClassificationModel:
    tasks = min(train.sparkSession.sparkContext.defaultParallelism, 1 + n // ROWS_PER_TASK)
    train = train.repartition(tasks, "loan_id").sortWithinPartitions("loan_id")
    gbt = GBTClassifier(
        featuresCol="_fv", labelCol="label", maxIter=cfg.max_iter, maxDepth=cfg.max_depth,
        stepSize=cfg.step_size, subsamplingRate=cfg.subsampling_rate,
        featureSubsetStrategy=cfg.feature_subset, minInstancesPerNode=cfg.min_instances_per_node,
        maxBins=cfg.max_bins, seed=cfg.seed, cacheNodeIds=False,
        checkpointInterval=cfg.checkpoint_interval)
    return gbt.fit(train.select(array_to_vector("features").alias("_fv"), "label"))


def predict(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``prediccion`` (0/1), ``p_alto`` = P(label 0) and ``p_bajo`` = P(label 1)."""
    m = model.copy()
    m.setFeaturesCol("_fv").setPredictionCol("_pred").setProbabilityCol("_prob") \
     .setRawPredictionCol("_raw")
    scored = m.transform(df.withColumn("_fv", array_to_vector("features")))
    p = vector_to_array("_prob")
    return (scored.withColumn("p_alto", p[0]).withColumn("p_bajo", p[1])
                  .withColumn("prediccion", F.col("_pred").cast("int"))
                  .drop("_fv", "_pred", "_prob", "_raw"))


def importances(spark: SparkSession, model: GBTClassificationModel,
                names: list[str] = FEATURE_ORDER) -> DataFrame:
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)],
                                 "feature string, importance double")


@dataclass
class ModelBundle:
    path: str
    model: GBTClassificationModel
    scaler: DataFrame
    encoder: DataFrame
    params: dict

    @property
    def feature_order(self) -> list[str]:
        return list(FEATURE_ORDER)


def save_bundle(path: str, model: GBTClassificationModel, scaler: DataFrame, encoder: DataFrame,
                imp: DataFrame, metrics: DataFrame, cfg: BoostConfig,
                trained_at: _dt.datetime) -> None:
    spark = scaler.sparkSession
    model.write().save(f"{path}/model")
    scaler.write.parquet(f"{path}/scaler")
    encoder.write.parquet(f"{path}/encoder")
    imp.write.parquet(f"{path}/importances")
    metrics.write.parquet(f"{path}/metrics")
    meta = spark.createDataFrame(
        [(trained_at, len(FEATURE_ORDER), ",".join(FEATURE_ORDER), str(asdict(cfg)))],
        "trained_at timestamp_ntz, n_features int, features string, config string")
    meta.write.parquet(f"{path}/meta")


def saved_settings(spark: SparkSession, path: str) -> BoostConfig:
    """The settings that a saved model was trained with."""
    return BoostConfig(**literal_eval(spark.read.parquet(f"{path}/meta").first().config))


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load a saved bundle; fails when the folder holds no trained model."""
    try:
        model = GBTClassificationModel.load(f"{path}/model")
    except Exception as exc:  # surfaced with the folder that was tried
        raise FileNotFoundError(f"no trained model in {path}") from exc
    scaler = spark.read.parquet(f"{path}/scaler")
    encoder = spark.read.parquet(f"{path}/encoder")
    return ModelBundle(path, model, scaler, encoder, scaler_params(scaler))
