"""How much each fuzzy rule should count, learned from repayment.

The weights rise towards the largest gap between the mean scores of late and other loans,
measured in their standard deviations.  For bell-shaped scores this gap orders weights as
the area under the ROC curve does, and unlike the area it is made of plain sums over rows:
every step is one pass that adds up scores and slopes where the rows lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.functions import fuzzy_terms as ft
from quipu.operators.fuzzy import OUTPUT_TRIANGLES, centroid_function

#: First step along the slope.  A step that gains nothing is tried again at a third of its length.
STRIDE = 0.5
LEAST_STRIDE = 0.02
MAX_PASSES = 12
LEAST_GAIN = 1e-4
#: Small, but not 0: a loan on which only one rule holds keeps its place in the order.
LEAST_WEIGHT = 0.01


def score_sums(rows: DataFrame, weights: np.ndarray) -> dict[bool, np.ndarray]:
    """Sums over the rows under these weights, apart for late (True) and other loans.

    ``rows`` has ``reglas`` (the strength of every rule) and ``mora``.  The sums are the
    number of rows, the score, its square, its slope along each weight, and score times slope.
    """
    centroid = centroid_function(OUTPUT_TRIANGLES)
    terms = list(ft.OUTPUT_TERMS)
    term_of = np.array([terms.index(term) for _, term in ft.RULES])
    n_terms, n_rules = len(terms), len(term_of)
    nudge = 1e-3

    def measure(strengths: np.ndarray) -> np.ndarray:
        weighted = strengths * weights
        cuts = np.stack([np.max(weighted[:, term_of == t], axis=1, initial=0.0) for t in range(n_terms)], axis=1)
        score = centroid(cuts)
        slope = np.zeros_like(strengths)
        for t in range(n_terms):
            # A term that no rule cuts stays as it is, so its slope is 0.
            cut = np.flatnonzero(cuts[:, t] > 0)
            lowered, per_cut = cuts[cut], np.zeros(len(cuts))
            lowered[:, t] *= 1 - nudge
            per_cut[cut] = (score[cut] - centroid(lowered)) / (cuts[cut, t] * nudge)
            own = term_of == t
            # Only the rule that sets a cut moves it.
            slope[:, own] = per_cut[:, None] * strengths[:, own] * (weighted[:, own] == cuts[:, [t]])
        return np.column_stack([np.ones(len(score)), score, score * score, slope, slope * score[:, None]])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 3 + 2 * n_rules))
        for batch in batches:
            strengths = batch.column("reglas").flatten().to_numpy(zero_copy_only=False).reshape(-1, n_rules)
            late = batch.column("mora").to_numpy(zero_copy_only=False).astype(bool)
            found = measure(strengths)
            sums += found[~late].sum(0), found[late].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([False, True]), pa.array(list(sums), pa.list_(pa.float64()))], names=["mora", "sums"])

    parts = rows.select("reglas", "mora").mapInArrow(add_up, "mora boolean, sums array<double>")
    total = parts.groupBy("mora").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(3 + 2 * n_rules)]).alias("sums"))
    return {r.mora: np.array(r.sums) for r in total.collect()}


def gap_and_slope(late: np.ndarray, other: np.ndarray) -> tuple[float, np.ndarray]:
    """Gap between the mean scores in standard deviations, and its slope along each weight."""
    n_rules = (len(late) - 3) // 2
    means, spreads, mean_slopes, spread_slopes = [], [], [], []
    for sums in (late, other):
        mean, square, *rest = sums[1:] / sums[0]
        slope, product = np.array(rest[:n_rules]), np.array(rest[n_rules:])
        means.append(mean)
        spreads.append(square - mean * mean)
        mean_slopes.append(slope)
        spread_slopes.append(2 * (product - mean * slope))
    spread = max(sum(spreads), 1e-9)
    apart = means[0] - means[1]
    return apart / spread ** 0.5, (mean_slopes[0] - mean_slopes[1]) / spread ** 0.5 - apart * sum(spread_slopes) / (2 * spread ** 1.5)


def learned_weights(rows: DataFrame) -> list[float]:
    """One weight from ``LEAST_WEIGHT`` to 1 per rule, from weights of 1 uphill; all 1 when only one kind of loan occurs.

    A rule that holds for no row keeps its 1, as nothing slopes along its weight.
    """
    weights, stride = np.ones(len(ft.RULES)), STRIDE
    sums = score_sums(rows, weights)
    if not all(side in sums and sums[side][0] for side in (True, False)):
        return weights.tolist()
    gap, slope = gap_and_slope(sums[True], sums[False])
    for _ in range(MAX_PASSES):
        free = np.where(((weights >= 1) & (slope > 0)) | ((weights <= LEAST_WEIGHT) & (slope < 0)), 0, slope)
        if not np.abs(free).max() > 0 or stride < LEAST_STRIDE:
            break
        trial = np.clip(weights + stride * free / np.abs(free).max(), LEAST_WEIGHT, 1)
        sums = score_sums(rows, trial)
        reached, its_slope = gap_and_slope(sums[True], sums[False])
        if reached < gap + LEAST_GAIN:
            stride /= 3
        else:
            weights, gap, slope = trial, reached, its_slope
    return weights.tolist()
