"""The fuzzy rule base for loan risk, and its membership expressions.

Five inputs with nineteen triangular terms, one 0-100 risk output with five
terms, and fifteen unweighted AND rules.  Memberships and rule strengths are
plain column expressions; only the centroid of the clipped output needs a
vectorised helper (see ``quipu.operators.fuzzy``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quipu.functions.columns import clip


@dataclass(frozen=True)
class FuzzyInput:
    name: str          # short name used in membership column names
    column: str        # input column
    lo: float          # universe range; inputs are clipped to it
    hi: float
    default: float     # value used for NULL input
    terms: dict[str, tuple[float, float, float]]


# Input variables: (left, peak, right) triangle per term.
FUZZY_INPUTS: list[FuzzyInput] = [
    FuzzyInput("ratio", "ratio_deuda_ingreso", 0, 10, 0.0, {
        "bajo": (0, 0, 2), "moderado": (1, 3, 5), "alto": (4, 6, 8), "critico": (7, 10, 10)}),
    FuzzyInput("tenure", "iAntiguedadBancarizado", 0, 120, 0.0, {
        "nuevo": (0, 0, 6), "regular": (3, 12, 24), "estable": (18, 36, 60), "veterano": (48, 120, 120)}),
    FuzzyInput("score", "Score_Sobreendeudamiento", 0, 1000, 500.0, {
        "critico": (0, 0, 300), "riesgoso": (200, 400, 600), "aceptable": (500, 700, 850),
        "excelente": (800, 1000, 1000)}),
    FuzzyInput("debt", "MaxMontoInterno_normalizado", 0, 1, 0.0, {
        "baja": (0, 0, 0.3), "media": (0.2, 0.5, 0.7), "alta": (0.6, 1, 1)}),
    FuzzyInput("covid", "covid_intensity", 0, 1, 0.0, {
        "sin_impacto": (0, 0, 0.2), "bajo": (0.1, 0.3, 0.5), "moderado": (0.4, 0.6, 0.8),
        "alto": (0.7, 1, 1)}),
]

# Output variable (risk 0-100): (left, peak, right) triangle per term, low to high.
OUTPUT_TERMS: dict[str, tuple[float, float, float]] = {
    "muy_bajo": (0, 0, 25),
    "bajo": (15, 35, 50),
    "medio": (40, 55, 70),
    "alto": (60, 75, 90),
    "muy_alto": (85, 100, 100),
}

# Rules: antecedent terms (all must hold; strength = minimum), then output term.
RULES: list[tuple[tuple[str, ...], str]] = [
    (("ratio.critico", "tenure.nuevo"), "muy_alto"),
    (("score.critico", "debt.alta"), "muy_alto"),
    (("ratio.alto", "score.riesgoso"), "alto"),
    (("covid.alto", "ratio.alto"), "alto"),
    (("tenure.nuevo", "debt.alta"), "alto"),
    (("ratio.moderado", "tenure.regular"), "medio"),
    (("score.riesgoso", "covid.moderado"), "medio"),
    (("debt.media", "ratio.moderado"), "medio"),
    (("ratio.bajo", "tenure.estable"), "bajo"),
    (("score.excelente", "debt.baja"), "muy_bajo"),
    (("tenure.veterano", "score.aceptable"), "bajo"),
    (("ratio.bajo", "covid.sin_impacto"), "muy_bajo"),
    (("ratio.moderado", "tenure.estable", "score.aceptable"), "bajo"),
    (("ratio.alto", "tenure.veterano", "score.excelente"), "medio"),
    (("covid.alto", "tenure.nuevo", "ratio.moderado"), "alto"),
]

# Score bands: upper bounds (exclusive) and names, low to high; above the last is MUY_ALTO.
SCORE_BANDS: list[tuple[float, str]] = [
    (25, "MUY_BAJO"), (45, "BAJO"), (65, "MEDIO"), (85, "ALTO")]
TOP_BAND = "MUY_ALTO"


def membership_column(var: str, term: str) -> str:
    return f"{var}_{term.split('.')[-1]}"


def cut_column(term: str) -> str:
    return f"w_{term}"


def triangle(x: Column, a: float, b: float, c: float) -> Column:
    """Degree of a triangular term at x; a side with equal ends is 1 at the peak."""
    a, b, c = float(a), float(b), float(c)
    if a == b:
        return F.when(x < F.lit(a), F.lit(0.0)).otherwise(
            F.greatest(F.lit(0.0), (F.lit(c) - x) / F.lit(c - b)))
    if b == c:
        return F.when(x > F.lit(c), F.lit(0.0)).otherwise(
            F.greatest(F.lit(0.0), (x - F.lit(a)) / F.lit(b - a)))
    return F.greatest(F.lit(0.0), F.least((x - F.lit(a)) / F.lit(b - a),
                                          (F.lit(c) - x) / F.lit(c - b)))


def clipped_input(v: FuzzyInput) -> Column:
    """The input as the rule base sees it: NULL takes the default, then clip."""
    x = F.coalesce(F.col(v.column).cast("double"), F.lit(float(v.default)))
    return clip(x, float(v.lo), float(v.hi))


def membership_columns() -> dict[str, Column]:
    """The 19 membership degrees, named ``<input>_<term>``; they read ``_x_<input>``."""
    out = {}
    for v in FUZZY_INPUTS:
        x = F.col(f"_x_{v.name}")
        for term, (a, b, c) in v.terms.items():
            out[f"{v.name}_{term}"] = triangle(x, a, b, c)
    return out


def rule_strengths() -> list[Column]:
    """Strength of each rule, in the order of ``RULES``: the least degree of its terms."""
    return [F.least(*[F.col(a.replace(".", "_")) for a in antecedents]) for antecedents, _ in RULES]


def cut_columns(weights: Sequence[float] | None = None) -> dict[str, Column]:
    """Cut of each output term: maximum over its rules of the rule strength, times the rule's weight if given."""
    by_term: dict[str, list[Column]] = {t: [] for t in OUTPUT_TERMS}
    for i, (strength, (_, term)) in enumerate(zip(rule_strengths(), RULES)):
        by_term[term].append(strength if weights is None else strength * F.lit(float(weights[i])))
    out = {}
    for term, strengths in by_term.items():
        if not strengths:
            out[cut_column(term)] = F.lit(0.0)
        elif len(strengths) == 1:
            out[cut_column(term)] = strengths[0]
        else:
            out[cut_column(term)] = F.greatest(*strengths)
    return out


def score_band(score: Column) -> Column:
    expr = None
    for bound, name in SCORE_BANDS:
        expr = F.when(score < F.lit(float(bound)), F.lit(name)) if expr is None else \
            expr.when(score < F.lit(float(bound)), F.lit(name))
    return expr.otherwise(F.lit(TOP_BAND))
