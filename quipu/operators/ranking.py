"""Exact ranks, running totals and quantiles without a single-task window.

A window ``OVER (ORDER BY x)`` with no partition moves every row into one
task.  Instead every row gets a bucket that is a pure function of the row
and monotone in the order (a seeded-hash prefix, or the number of bucket
bounds below its value, with the bounds computed once and kept as a small
local table).  Each (group, bucket) is ranked in its own task; per-bucket
totals (one row per group and bucket) give each bucket its offset, and a
broadcast join of those offsets turns local sums into global ones.  Because
buckets depend on the data only, recomputing any part of the plan (a lost
executor, a re-planned branch) gives the same ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quipu.functions.columns import nan_to_null
from quipu.session import maybe_broadcast

APPROX_ACCURACY = 10_000


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_buckets(df: DataFrame, group_cols: Sequence[str], value_col: str, buckets: int) -> DataFrame:
    """Add ``_bucket`` = number of per-group bounds strictly below the value.

    The bounds are approximate quantiles of the value, collected once (at most
    groups x buckets numbers) and joined back as a local table, so the bucket
    of a row never changes between recomputations.
    """
    spark = df.sparkSession
    probs = [i / buckets for i in range(1, buckets)]
    if not probs:
        return df.withColumn("_bucket", F.lit(0))
    agg = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value_col).cast("double"), probs, APPROX_ACCURACY).alias("_bounds"))
    rows = agg.collect()
    schema = agg.schema
    bounds = spark.createDataFrame(rows, schema)
    joined = df.join(F.broadcast(bounds), list(group_cols)) if group_cols else df.crossJoin(F.broadcast(bounds))
    value = F.col(value_col).cast("double")
    # Binary search: each step moves on by a halved stride while the bound there is still below the value.
    strides = F.array(*[F.lit(1 << k) for k in reversed(range(len(probs).bit_length()))])
    below = F.aggregate(strides, F.lit(0), lambda at, step: F.when(
        F.get(F.col("_bounds"), at + step - 1) < value, at + step).otherwise(at))
    return joined.withColumn("_bucket", below).drop("_bounds")


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                   weight: str | Column, out_col: str = "cum", buckets: int | None = None,
                   bucket_col: str | None = None) -> DataFrame:
    """Add ``out_col`` = running sum of ``weight`` within each group in the given order.

    ``bucket_col``, when given, must be non-decreasing along the order within a
    group; otherwise buckets come from the first order column's value.  The
    order must be total within a group for the sums to be deterministic.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    df = df.withColumn("_w", w)
    if bucket_col is None:
        first = order_cols[0]
        if not isinstance(first, str):
            raise ValueError("without a bucket column the first order column must be a column name")
        df = value_buckets(df, group_cols, first, _buckets(df, buckets))
        bucket_col = "_bucket"
    local = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = df.withColumn("_local", F.sum("_w").over(local))
    totals = df.groupBy(*group_cols, bucket_col).agg(F.sum("_w").alias("_tot"))
    before = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    out = ranked.join(maybe_broadcast(offsets), [*group_cols, bucket_col])
    out = out.withColumn(out_col, F.col("_local") + F.col("_off")).drop("_local", "_off", "_w")
    return out.drop("_bucket") if bucket_col == "_bucket" else out


def _brackets(clean: DataFrame, left: Sequence[tuple[int, int]], sizes: Sequence[int], slack: float) -> list[tuple[int, float, float, list[int]]]:
    """(column, low, high, ranks): disjoint ranges of values that should hold the wanted (column, rank) pairs.

    Each column takes one approximate sketch, however many ranks are wanted of it.
    """
    by_column: dict[int, list[int]] = {}
    for i, r in left:
        by_column.setdefault(i, []).append(r)
    near = clean.agg(*[F.percentile_approx(f"c{i}", [p for r in own for p in (max(0.0, r / sizes[i] - slack), min(1.0, r / sizes[i] + slack))],
                                           APPROX_ACCURACY) for i, own in by_column.items()]).first()
    out: list[tuple[int, float, float, list[int]]] = []
    for (i, own), bounds in zip(by_column.items(), near):
        for r, low, high in zip(own, bounds[::2], bounds[1::2]):
            if out and out[-1][0] == i and low <= out[-1][2]:
                _, start, end, ranks = out.pop()
                out.append((i, min(start, low), max(end, high), [*ranks, r]))
            else:
                out.append((i, low, high, [r]))
    return out


def values_at_ranks(df: DataFrame, cols: Sequence[str], ranks: Callable[[int], Sequence[int]],
                    partitions: int | None = None) -> dict[str, tuple[int, dict[int, float]]]:
    """Per column: the number of values, and the exact value at each wanted rank (1 = smallest).

    ``ranks`` gives the wanted ranks for a number of values; NULL and NaN are not
    values.  Approximate quantiles bracket every rank first.  Only values inside a
    bracket, a few in ten thousand, are then counted and ranked; a rank that its
    bracket misses gets a wider one, in the end the whole column.
    """
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])
    sizes = clean.agg(*[F.count(f"c{i}") for i in range(len(cols))]).first()
    left = [(i, r) for i, n in enumerate(sizes) if n for r in sorted(set(ranks(n)))]
    found: dict[tuple[int, int], float] = {}
    slack = 2.0 / APPROX_ACCURACY
    while left:
        brackets = _brackets(clean, left, sizes, slack)
        below = clean.agg(*[F.count_if(F.col(f"c{i}") < low) for i, low, _, _ in brackets]).first()
        # Brackets of one column are disjoint, so a value has at most one place.
        places: dict[int, list[Column]] = {}
        for k, (i, low, high, _) in enumerate(brackets):
            place = F.struct(F.lit(k).alias("item"), F.col(f"c{i}").alias("value"))
            places.setdefault(i, []).append(F.when(F.col(f"c{i}").between(low, high), place))
        inside = F.array_compact(F.array(*[F.coalesce(*own) for own in places.values()]))
        counts = clean.select(F.explode(inside).alias("s")).groupBy("s.item", "s.value").agg(F.count("*").alias("n")).persist()
        try:
            ranked = running_totals(counts, ["item"], ["value"], "n", "cum", partitions)
            wanted = F.array(*[F.array(*[F.lit(r - b).cast("long") for r in own]) for (_, _, _, own), b in zip(brackets, below)])[F.col("item")]
            here = F.filter(wanted, lambda t: (F.col("cum") - F.col("n") < t) & (t <= F.col("cum")))
            hits = ranked.select("item", "value", F.explode(here).alias("rank")).collect()
        finally:
            counts.unpersist()
        found.update({(brackets[h.item][0], h["rank"] + below[h.item]): h.value for h in hits})
        left, slack = [want for want in left if want not in found], slack * 20
    return {c: (sizes[i], {r: v for (k, r), v in found.items() if k == i}) for i, c in enumerate(cols)}


def exact_quantiles(df: DataFrame, value_cols: Sequence[str], probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation (position q * (n - 1)) per column.

    Returns one row per column with ``column_name``, ``n`` and ``q<i>`` for each
    probability (NULL when the column has no values); NULL and NaN are ignored.
    The result is a handful of statistics and is returned as a local table.
    """
    around = lambda n: [rank for q in probs for rank in (floor(q * (n - 1)) + 1, ceil(q * (n - 1)) + 1)]
    rows = []
    for c, (n, values) in values_at_ranks(df, value_cols, around, partitions).items():
        row = []
        for q in probs if n else []:
            at = q * (n - 1)
            low, high = values[floor(at) + 1], values[ceil(at) + 1]
            row.append(low + (high - low) * (at - floor(at)))
        rows.append((c, n, *(row or [None] * len(probs))))
    ddl = "column_name string, n bigint, " + ", ".join(f"q{i} double" for i in range(len(probs)))
    return df.sparkSession.createDataFrame(rows, ddl)


def ceil_share(n: Column, share: float) -> Column:
    """ceil(share * n), computed so that e.g. 0.2 * 10 gives exactly 2."""
    scaled = F.lit(int(round(share * 1_000_000))) * n
    return F.ceil(scaled / F.lit(1_000_000)).cast("long")


def mann_whitney_auc(df: DataFrame, score_col: str, label_col: str,
                     partitions: int | None = None) -> DataFrame:
    """ROC AUC: P(score of a random positive > score of a random negative), ties 1/2.

    Counts per distinct score are taken first; a running total of negatives in
    score order gives, for every score, the negatives ranked below it.
    Returns one row, ``roc_auc``, NULL when only one label occurs.
    """
    per_score = df.groupBy(score_col).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"),
        F.count_if(F.col(label_col) == 0).alias("_neg"))
    ranked = running_totals(per_score, [], [score_col], "_neg", "_cum_neg", partitions)
    u = ranked.agg(
        F.sum(F.col("_pos") * ((F.col("_cum_neg") - F.col("_neg")) + F.col("_neg") / 2.0)).alias("_u"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return u.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                           F.col("_u") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))

