"""Correction of predicted probabilities by observed outcomes: isotonic regression, kept as a few points of a line."""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SCHEMA = "fitted_at timestamp_ntz, predicted array<double>, corrected array<double>"


class Correction(NamedTuple):
    predicted: list[float]  # ascending
    corrected: list[float]  # never falls


def fit(rows: DataFrame, prob_col: str, label_col: str) -> Correction:
    """The rising function of the prediction with the least squared error from the labels.

    Equal predictions are counted together first, so the fit sees each value once.
    Without rows the prediction is left as it is.
    """
    per_value = rows.groupBy(F.col(prob_col).cast("double").alias("p")).agg(
        F.avg(F.col(label_col).cast("double")).alias("y"), F.count("*").cast("double").alias("w"))
    if per_value.isEmpty():
        return Correction([0.0, 1.0], [0.0, 1.0])
    model = IsotonicRegression(featuresCol="p", labelCol="y", weightCol="w").fit(per_value)
    # A mean of ones and zeros can leave [0, 1] by a rounding error.
    return Correction(model.boundaries.toArray().tolist(), np.clip(model.predictions.toArray(), 0.0, 1.0).tolist())


def apply(correction: Correction, prob_col: str) -> Column:
    """The corrected probability: straight lines between the points, level beyond the outermost."""
    x, y = (np.array(part) for part in correction)

    def correct(p: pd.Series) -> pd.Series:
        at = np.clip(np.searchsorted(x, p, side="right") - 1, 0, len(x) - 1)
        # Held between its neighbours, so that rounding can't break the order.
        return pd.Series(np.clip(np.interp(p, x, y), y[at], y[np.minimum(at + 1, len(x) - 1)]))

    return pandas_udf(correct, "double")(F.col(prob_col))


def save(spark: SparkSession, correction: Correction, bundle_path: str) -> None:
    """Add the correction to a saved model; the newest counts."""
    spark.createDataFrame([(_dt.datetime.now(), *correction)], SCHEMA).write.mode("append").parquet(f"{bundle_path}/calibration")


def load(spark: SparkSession, bundle_path: str) -> Correction | None:
    """The newest correction saved with a model, if any."""
    try:
        row = spark.read.schema(SCHEMA).parquet(f"{bundle_path}/calibration").orderBy(F.desc("fitted_at")).first()
    except AnalysisException:
        return None
    return Correction(row.predicted, row.corrected)
