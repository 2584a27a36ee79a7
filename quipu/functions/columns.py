"""Null-safe column building blocks shared by the jobs.

All helpers return ``Column`` expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] keeping NULL as NULL (``least``/``greatest`` would not)."""
    c = col(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, is_double: bool) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF), like ``str.strip``."""
    return F.regexp_replace(col(c), r"^\s+|\s+\z", "")


def safe_ratio(num: str | Column, den: str | Column, eps: float = 1e-5) -> Column:
    """``num / (den + eps)``; NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(col(num), col(den) + F.lit(eps))


def parse_timestamp(c: str | Column, formats: Iterable[str], trim: bool = False) -> Column:
    """First format that parses the whole text (strict calendar), else NULL.

    The result is a TIMESTAMP_NTZ: parsed wall-clock time without a zone.
    """
    c = col(c)
    if trim:
        c = strip_ws(c)
    # Read as UTC and rebuilt from the distance to 1970, so the session's zone never shifts a time.
    parsed = [F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " xx")) for fmt in formats]
    seconds = (F.unix_micros(F.coalesce(*parsed)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def parse_date(c: str | Column, formats: Iterable[str], trim: bool = False) -> Column:
    return parse_timestamp(c, formats, trim).cast("date")


def recode(c: str | Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Exact-match lookup in a literal map, with a default for anything else."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), col(c))
    return F.coalesce(looked_up, F.lit(default)) if default is not None else looked_up


def half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero."""
    return F.round(col(c), digits)


def half_even(c: str | Column, digits: int) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(col(c), digits)
