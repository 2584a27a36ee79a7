"""Fuzzy risk scoring of whole tables.

Memberships (19 terms) and output cuts (5 terms) are built-in column
expressions.  The centroid of the clipped output is the one step Spark
cannot express cheaply, so it runs as a vectorised pandas UDF over Arrow
batches of the five cut columns.

Centroid definition: knots are the integers 0..100 plus, for each output
term (a, b, c) with cut w, the points a + w(b - a) and c - w(c - b), sorted.
At each knot y = max_k min(w_k, term_k(x)); trapezoids between consecutive
knots give area and first moment, and the score is moment / area, or 50 when
the area is 0 (no rule fired).  Scores are rounded to 9 decimals so that
thresholds are not decided by floating-point noise.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quipu.functions import fuzzy_terms as ft

SCORE_DIGITS = 9
NO_RULE_SCORE = 50.0
_CUTS = [ft.cut_column(t) for t in ft.OUTPUT_TERMS]


def centroid_function(triangles: np.ndarray, no_rule: float = NO_RULE_SCORE, rows_at_once: int = 128):
    """A pure-NumPy centroid over an (n, k) array of cuts for k output triangles.

    The returned closure refers only to NumPy and the given arrays, so Spark
    ships it to the Python workers by value: executors need no copy of this
    package to run it.
    """
    tri = np.asarray(triangles, dtype=float)
    a, b, c = tri[:, 0], tri[:, 1], tri[:, 2]
    flat_left, flat_right = a == b, b == c
    rise_den, fall_den = np.where(flat_left, 1.0, b - a), np.where(flat_right, 1.0, c - b)

    def some(cuts: np.ndarray) -> np.ndarray:
        grid = np.broadcast_to(np.arange(101, dtype=float), (len(cuts), 101))
        x = np.sort(np.concatenate([grid, a + cuts * (b - a), c - cuts * (c - b)], axis=1), axis=1)
        y = np.zeros_like(x)
        for k in range(len(tri)):
            rise = np.where(x < a[k], 0.0, 1.0) if flat_left[k] else (x - a[k]) / rise_den[k]
            fall = np.where(x > c[k], 0.0, 1.0) if flat_right[k] else (c[k] - x) / fall_den[k]
            np.maximum(y, np.minimum(cuts[:, k, None], np.minimum(rise, fall)), out=y)
        x1, x2, y1, y2 = x[:, :-1], x[:, 1:], y[:, :-1], y[:, 1:]
        dx = x2 - x1
        area = np.sum(dx * (y1 + y2) / 2.0, axis=1)
        moment = np.sum(dx * (x1 * (2.0 * y1 + y2) + x2 * (y1 + 2.0 * y2)) / 6.0, axis=1)
        return np.where(area > 0, moment / np.where(area > 0, area, 1.0), no_rule)

    def centroid(cuts: np.ndarray) -> np.ndarray:
        # A few rows at a time, so that all steps find their numbers in the processor's cache.
        parts = [some(cuts[i:i + rows_at_once]) for i in range(0, len(cuts), rows_at_once)]
        return np.concatenate(parts) if parts else np.empty(0)

    return centroid


OUTPUT_TRIANGLES = np.array(list(ft.OUTPUT_TERMS.values()), dtype=float)
_centroid = centroid_function(OUTPUT_TRIANGLES)


def make_centroid_udf(triangles: np.ndarray = OUTPUT_TRIANGLES):
    """Vectorised (Arrow) UDF of the centroid of five cut columns."""
    centroid = centroid_function(triangles)

    def centroid_batch(w1: pd.Series, w2: pd.Series, w3: pd.Series, w4: pd.Series,
                       w5: pd.Series) -> pd.Series:
        cuts = np.column_stack([w.to_numpy(dtype=float) for w in (w1, w2, w3, w4, w5)])
        return pd.Series(centroid(cuts))

    return pandas_udf(centroid_batch, T.DoubleType())


centroid_udf = make_centroid_udf()


def with_memberships(df: DataFrame) -> DataFrame:
    """Add the 19 membership degrees ``<input>_<term>`` of the five risk inputs."""
    inputs = {f"_x_{v.name}": ft.clipped_input(v) for v in ft.FUZZY_INPUTS}
    out = df.withColumns(inputs).withColumns(ft.membership_columns())
    return out.drop(*inputs)


def with_cuts(df: DataFrame, weights: Sequence[float] | None = None) -> DataFrame:
    """Add the five output cuts ``w_<term>`` and ``rule_fired`` (any cut > 0)."""
    cuts = ft.cut_columns(weights)
    out = df.withColumns(cuts)
    return out.withColumn("rule_fired", F.greatest(*[F.col(c) for c in _CUTS]) > F.lit(0.0))


def with_fuzzy_score(df: DataFrame, score_col: str = "score_difuso",
                     keep_terms: bool = False, weights: Sequence[float] | None = None) -> DataFrame:
    """Add the fuzzy risk score (0-100, 9 dp) and ``rule_fired`` to every row.

    ``weights`` (one per rule, 0 to 1) replace the default, by which all rules count alike.
    """
    member_cols = [f"{v.name}_{t}" for v in ft.FUZZY_INPUTS for t in v.terms]
    scored = with_cuts(with_memberships(df), weights)
    raw = centroid_udf(*[F.col(c) for c in _CUTS])
    scored = scored.withColumn(score_col, F.round(raw, SCORE_DIGITS))
    if not keep_terms:
        scored = scored.drop(*member_cols, *_CUTS)
    return scored


def with_band(df: DataFrame, score_col: str = "score_difuso",
              band_col: str = "interpretacion_difusa") -> DataFrame:
    return df.withColumn(band_col, ft.score_band(F.col(score_col)))
