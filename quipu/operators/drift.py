"""How far the values of columns have moved from a reference table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.functions.columns import nan_to_null
from quipu.operators.ranking import values_at_ranks

BINS = 10
#: Shares below this count as this, so that an empty bin gives a finite index.
LEAST_SHARE = 0.0001


def stability_index(reference: DataFrame, current: DataFrame, cols: Sequence[str], period: str) -> DataFrame:
    """(feature, <period>, n, pct_null, psi): one row per column and period of ``current``.

    The reference's deciles cut each column into bins; NULL and NaN are one more bin.
    psi sums (q - p) * ln(q / p) over the bins' shares p in the reference and q in the
    period.  Both tables are binned and counted before anything is shuffled.
    """
    deciles = values_at_ranks(reference, cols, lambda n: [-(-k * n // BINS) for k in range(1, BINS)])

    def binned(df: DataFrame, *keys: str) -> DataFrame:
        def bin_of(c: str):
            x = nan_to_null(F.col(c).cast("double"))
            below = sum(((x > cut).cast("int") for cut in sorted(set(deciles[c][1].values()))), F.lit(0))
            return F.when(x.isNull(), F.lit(-1)).otherwise(below)
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in cols]))
        return df.select(*keys, cells.alias("s")).groupBy(*keys, "s.feature", "s.bin").agg(F.count("*").alias("n"))

    # From here on there is one row per column, period and bin.
    bins = F.sequence(F.lit(-1), F.lit(BINS - 1))
    counts = lambda df, *keys: df.groupBy(*keys, "feature").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("by_bin"))
    now = counts(binned(current, period), period)
    then = counts(binned(reference)).select("feature", F.col("n").alias("ref_n"), F.col("by_bin").alias("ref_by_bin"))
    share = lambda by_bin, n, b: F.greatest(F.lit(LEAST_SHARE), F.coalesce(
        F.try_element_at(F.col(by_bin), b) / F.col(n), F.lit(0.0)))
    term = lambda b: ((share("by_bin", "n", b) - share("ref_by_bin", "ref_n", b))
                      * F.ln(share("by_bin", "n", b) / share("ref_by_bin", "ref_n", b)))
    return now.join(then, "feature", "left").select(
        "feature", period, "n", (100.0 * F.coalesce(F.try_element_at("by_bin", F.lit(-1)), F.lit(0)) / F.col("n")).alias("pct_null"),
        F.aggregate(bins, F.lit(0.0), lambda total, b: total + term(b)).alias("psi"))
