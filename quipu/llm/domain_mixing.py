"""Mixing documents to target weights when membership in a domain is a matter of degree.

A classifier learned from labelled rows gives each document a probability per domain.
Non-negative rates, one per document, then make the expected tokens of every domain
meet its target, by least squares with projected gradient steps.  Everything is
DataFrame expressions; each step sends one number per domain to the driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.common import saved, table, unused

log = logging.getLogger(__name__)

#: Labelled documents the classifier learns from, at most.
MAX_TRAINING_ROWS = 20_000
#: Words the classifier looks at, at most: those that tell most about the domain.
VOCABULARY = 4_000
#: Relative error at which the rate solver stops.
TOLERANCE = 0.002
#: It also stops once this many steps have lowered the error by less than this share: then the targets can't be met.
PATIENCE, PROGRESS = 20, 0.01

#: Wanted shares of tokens by language.
TARGETS = {"en": 0.56, "de": 0.16, "fr": 0.16, "es": 0.12}
#: Room above the least total, so that small errors of the fit thin nothing out.
ROOM = 1.01

#: Words, and runs of other signs.
TOKENS = r"\p{L}+|[^\p{L}\s]+"


def text_key(text: str = "text") -> Column:
    """Equal texts share a key, and so one classification."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")), F.length(text))


def tokens_of(text: str = "text") -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TOKENS), F.lit(0))


def reviewed_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain): the language of documents that reviewers labelled good and not toxic."""
    good = labels.where("quality = 1 and toxic = 0").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def word_weights(docs: DataFrame, labelled: DataFrame, domains: list[str], max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(word, weights): log-probability of each telling word per domain, at most VOCABULARY rows.

    The row of the empty word holds the domains' own log-shares.
    """
    chosen = (labelled.where(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    words = F.explode(F.concat(F.array(F.lit("")), F.array_distinct(tokens_of())))
    seen = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", words.alias("word"))
            .groupBy("word").agg(*(F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains))))
    seen = saved(seen, "domain-words")
    sizes = seen.where("word = ''").select(F.array(*(F.col(f"n{k}").cast("double") for k in range(len(domains))))).head()
    sizes = sizes[0] if sizes else [0.0] * len(domains)
    shares = [(F.col(f"n{k}") + 0.02) / (n + 1.0) for k, n in enumerate(sizes)]
    mean = sum((F.log(s) for s in shares), F.lit(0.0)) / len(domains)
    # A word tells much if it is common somewhere and its shares differ.
    telling = sum((s * F.abs(F.log(s) - mean) for s in shares), F.lit(0.0))
    own = [F.lit(float(np.log((n + 1) / (sum(sizes) + len(sizes))))) for n in sizes]
    return (seen.where("word != ''").orderBy(telling.desc(), "word").limit(VOCABULARY - 1)
            .select("word", F.array(*(F.log(s) for s in shares)).alias("weights"))
            .union(docs.sparkSession.range(1).select(F.lit("").alias("word"), F.array(*own).alias("weights"))))


def domain_posteriors(docs: DataFrame, weights: DataFrame, n_domains: int) -> DataFrame:
    """(doc_id, text_key, tokens, posterior) per row of ``docs``; tokens are words and runs of signs.

    Texts without a telling word, null and empty ones included, have the domains' shares.
    """
    rows = docs.select("doc_id", text_key().alias("text_key"), tokens_of().alias("words"))
    words = F.explode(F.concat(F.array(F.lit("")), F.array_distinct("words")))
    # The rows of a text are together, so they are summed before the shuffle.  Sums stay with
    # the document; repeated ids and copies only scale them, and the count takes that back out.
    summed = (rows.select("doc_id", "text_key", F.size("words").cast("long").alias("tokens"), words.alias("word"))
              .join(F.broadcast(weights), "word").groupBy("doc_id", "text_key", "tokens")
              .agg(F.count_if(F.col("word") == "").alias("copies"), *(F.sum(F.col("weights")[k]).alias(f"s{k}") for k in range(n_domains))))
    scores = [F.col(f"s{k}") / F.col("copies") for k in range(n_domains)]
    top = F.array_max(F.array(*scores))
    parts = [F.exp(s - top) for s in scores]
    whole = sum(parts, F.lit(0.0))
    return summed.select("doc_id", "text_key", "tokens", F.array(*(p / whole for p in parts)).alias("posterior"), "copies")


def fit_rates(rows: DataFrame, targets: list[float]) -> tuple[Column, list[float]]:
    """An expression for each row's rate, and the domain totals it gives.

    Minimises the squared error of the expected totals over non-negative rates,
    starting from rate 1, by projected gradient steps with momentum.  Steps are measured
    in tokens, so documents of equal posterior get equal rates whatever their length.  A
    row's rate follows from the few gradient vectors alone, so no rate is stored between
    steps and a lost executor costs nothing but its scan.
    """
    n = len(targets)
    p = [F.col("posterior")[k] for k in range(n)]
    mass = F.col("tokens") * F.col("copies")
    gram_row = rows.agg(*(F.sum(mass * p[i] * p[j]) for i in range(n) for j in range(n))).head()
    gram = np.array([x or 0.0 for x in gram_row], float).reshape(n, n)
    scale = np.sqrt(np.maximum(np.diag(gram), 1e-9))
    step = 1 / max(1e-9, float(np.linalg.eigvalsh(gram / np.outer(scale, scale)).max()))
    #: Per step: what each domain takes off a rate, and the share of the move that is made again.
    steps: list[list[float]] = []

    def moved(r: Column, s: Column) -> Column:
        rate = F.greatest(F.lit(0.0), r["ahead"] - sum((p[k] * s[k] for k in range(n)), F.lit(0.0)))
        return F.struct(rate.alias("rate"), (rate + s[n] * (rate - r["rate"])).alias("ahead"))

    def rates() -> Column:
        start = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"))
        return F.aggregate(F.array(*(F.array(*map(F.lit, s)) for s in steps)), start, moved) if steps else start

    target = np.array(targets)
    errors: list[float] = []
    pace = 1.0
    while True:
        found = rows.select(rates().alias("r"), mass.alias("mass"), *(p[k].alias(f"p{k}") for k in range(n)))
        sums = found.agg(*(F.sum(F.col(f"r.{which}") * F.col("mass") * F.col(f"p{k}")) for which in ("rate", "ahead") for k in range(n))).head()
        got, ahead = np.array([x or 0.0 for x in sums], float).reshape(2, n)
        errors.append(float(np.linalg.norm((got - target) / scale)))
        stuck = len(errors) > PATIENCE and min(errors[-PATIENCE:]) > (1 - PROGRESS) * min(errors[:-PATIENCE])
        if stuck or float(np.abs(got - target).max()) <= TOLERANCE * max(target.sum(), 1e-9):
            return rates()["rate"], got.tolist()
        last, pace = pace, (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        steps.append([*(step * (ahead - target) / scale ** 2).tolist(), (last - 1) / pace])


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, total: float | None = None) -> DataFrame:
    """(doc_id, text_key, tokens, posterior, copies, rate, repeats) per different row of ``docs``.

    ``rate`` is how often the document should appear on average and ``repeats`` that
    number rounded up or down by a hash of the row, so that repeats meet the rates on
    average and never change between runs.  ``total`` is the number of tokens wanted; by
    default, the least at which no domain is thinned out but those with a target of 0.
    Without any text there are no tokens to balance and all rates are 1.  Targets that
    can't be met together are approached as far as possible; ``reached_shares`` shows how far.
    """
    domains = list(targets)
    weights = saved(word_weights(docs, labelled, domains), "word-weights")
    rows = saved(domain_posteriors(docs, weights, len(domains)), "posteriors")
    mass = F.col("tokens") * F.col("copies")
    natural = [x or 0.0 for x in rows.agg(*(F.sum(mass * F.col("posterior")[k]) for k in range(len(domains)))).head()]
    total = total or ROOM * max((natural[k] / targets[d] for k, d in enumerate(domains) if targets[d] > 0), default=0.0)
    rate, reached = fit_rates(rows, [total * targets[d] for d in domains])
    missed = {d: round(got / total, 4) for d, got in zip(domains, reached) if total and abs(got / total - targets[d]) > 5 * TOLERANCE}
    if missed:
        log.warning("these shares of tokens miss their targets: %s", missed)
    chance = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1_000_000)) / 1_000_000
    return (rows.withColumn("rate", F.round(rate, 6)).withColumn("repeats", F.floor(F.col("rate") + chance).cast("int"))
            .select("doc_id", "text_key", "tokens", "posterior", "copies", "rate", "repeats"))


def reached_shares(plan: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """(domain, target, reached): the share of tokens that each domain gets under the rates of a mix."""
    mass = F.col("tokens") * F.col("copies") * F.col("rate")
    domain = F.array(*[F.struct(F.lit(d).alias("domain"), F.lit(float(t)).alias("target"), F.sum(mass * F.col("posterior")[k]).alias("tokens"))
                       for k, (d, t) in enumerate(targets.items())])
    totals = plan.agg(F.sum(mass).alias("whole"), domain.alias("domains"))
    return totals.select("whole", F.inline("domains")).select("domain", "target", F.try_divide("tokens", "whole").alias("reached"))


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix wants it."""
    mixed_id, mixed_key, repeats = (unused(docs, name) for name in ("mixed_id", "mixed_key", "repeats"))
    plan = saved(mix(docs, labelled, targets).select(F.col("doc_id").alias(mixed_id), F.col("text_key").alias(mixed_key), F.col("repeats").alias(repeats)), "mix")
    return (docs.join(plan, F.col("doc_id").eqNullSafe(F.col(mixed_id)) & (text_key() == F.col(mixed_key)))
            .withColumn(repeats, F.explode(F.array_repeat(F.lit(0), F.col(repeats)))).select(*docs.columns))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities and sampling rate of every document."""
    docs = table(spark, data_dir, "documents")
    return mix(docs, reviewed_domains(docs, table(spark, data_dir, "labels"))).drop("text_key")
