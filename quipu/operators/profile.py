"""Data-quality profiles of a table: missing values and descriptive statistics.

Each profile is one wide aggregate over the table (a single scan with
partial aggregation), reshaped into one row per column afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quipu.functions.columns import is_missing, nan_to_null
from quipu.operators.ranking import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
APPROX_ACCURACY = 10_000   # rank error at most count / 10,000


def _is_double(f: T.StructField) -> bool:
    return isinstance(f.dataType, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType))
            and f.name not in exclude]


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: missing cells (NULL, or NaN in doubles), % of rows (2 dp), and the total."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(f.name, _is_double(f))).alias(f"m{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("n_missing"),
                 F.lit(i).alias("ord")) for i, f in enumerate(fields)]))
    long = wide.select("_rows", stack.alias("s")).select("_rows", "s.*")
    total = sum(F.col(f"m{i}") for i in range(len(fields))) if fields else F.lit(0)
    long = long.crossJoin(wide.select(total.alias("total_missing")))
    return long.select(
        "column_name", "n_missing",
        F.round(F.try_divide(F.lit(100.0) * F.col("n_missing"), F.col("_rows").cast("double")), 2).alias("pct"),
        F.col("total_missing").cast("long").alias("total_missing"), "ord", "_rows")


def _moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: count, mean, sample std, min and max (NaN ignored)."""
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"a{i}"), F.stddev_samp(c).alias(f"s{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    wide = clean.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ord"), F.col(f"n{i}").alias("count"),
                 F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)]))
    return wide.select(stack.alias("s")).select("s.*")


def numeric_profile(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Exact descriptive statistics per numeric column, quartiles by linear interpolation."""
    cols = numeric_columns(df, exclude)
    moments = _moments(df, cols)
    quart = exact_quantiles(df, cols, QUARTILES).select(
        "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    out = moments.join(F.broadcast(quart), "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "ord")


def numeric_profile_approx(df: DataFrame, exclude: tuple[str, ...] = (),
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``numeric_profile`` but with bounded-memory approximate quartiles."""
    cols = numeric_columns(df, exclude)
    moments = _moments(df, cols)
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    qs = clean.agg(*[F.percentile_approx(c, QUARTILES, accuracy).alias(f"q{i}") for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}")[0].alias("p25"),
                 F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"))
        for i, c in enumerate(cols)]))
    quart = qs.select(stack.alias("s")).select("s.*")
    out = moments.join(F.broadcast(quart), "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "ord")
