"""Quality rules whose limits follow the corpus: quantile sketches per language and source.

Every text is measured once.  Mergeable KLL sketches of each measure, one per
language and source, give the quartiles; a text fails a rule when it lies far
outside them.  Groups too small to speak for themselves use the merged sketch of
their language, and small languages that of the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.common import WORD, saved, table

#: Symbols that prose seldom holds.
SYMBOLS = re.compile(r"[#*$%&|<>]")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: A measure fails above the upper quartile plus this many times the spread of the middle half.
FENCE = 4.0
#: The least spread that is taken for each measure, for groups whose quartiles coincide.
MEASURES = {"symbol_share": 0.01, "repeat_line_share": 0.15, "repeat_word_share": 0.08, "capital_share": 0.05, "word_length": 1.0}
#: A group of so many texts weighs as much as the next wider group in its own limits.
HALF_TRUSTED = 20
SKETCH_SIZE = 400

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def measure(text: str | None) -> tuple[int, ...]:
    """Counts of one text, in the order of COUNTS.

    Repeated words are those inside a three-word window that occurs more than once
    in the text, its first occurrence included.  Repeated lines are lines with a
    word that equal an earlier line.
    """
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        at = np.flatnonzero(np.fromiter((seen[w] > 1 for w in windows), bool, len(windows)))
        covered = np.zeros(n, bool)
        for k in range(3):
            covered[at + k] = True
        repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if WORD.search(line)]
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    capitals = int(((raw >= 65) & (raw <= 90)).sum())
    return (n, sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated, len(lines), capitals)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every row's whole text."""
    kept = ["doc_id", "lang", "source"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(np.ascontiguousarray(rows[:, k])) for k in range(len(COUNTS)))], kept + COUNTS)

    return (docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("lang", "source")), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)))


def with_shares(counts: DataFrame) -> DataFrame:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counts.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "repeat_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"), "capital_share": share("n_capitals", "word_chars"),
        "word_length": share("word_chars", "n_words")})


def adaptive_limits(rows: DataFrame) -> DataFrame:
    """(lang, source, limit per measure) for each language and source in ``rows``.

    One pass sketches each group with map-side partial sketches; wider groups
    merge those sketches and read no text again.
    """
    sketches = saved(rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(m), F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES)), "sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(F.col(m)).alias(m) for m in MEASURES)]

    def limits(sketched: DataFrame, level: str) -> DataFrame:
        q = lambda m, at: F.kll_sketch_get_quantile_double(F.col(m), F.lit(at))
        fence = {m: q(m, 0.75) + FENCE * F.greatest(q(m, 0.75) - q(m, 0.25), F.lit(least)) for m, least in MEASURES.items()}
        return sketched.select(*(c for c in ("lang", "source") if c in sketched.columns),
                               F.struct("n", *(e.alias(m) for m, e in fence.items())).alias(level))

    own = limits(sketches, "own").alias("o")
    lang = limits(sketches.groupBy("lang").agg(*merged), "wide").alias("w")
    every = limits(sketches.agg(*merged).where("n > 0"), "every")
    # Each group speaks for itself as far as its size carries, and the wider one fills up the rest.
    blend = lambda level, m, rest: (F.col(f"{level}.n") * F.col(f"{level}.{m}") + HALF_TRUSTED * rest) / (F.col(f"{level}.n") + HALF_TRUSTED)
    pick = lambda m: blend("own", m, blend("wide", m, F.col(f"every.{m}")))
    return (own.join(lang, F.col("o.lang").eqNullSafe(F.col("w.lang"))).crossJoin(F.broadcast(every))  # one row
            .select("o.lang", "o.source", *(pick(m).alias(f"{m}_limit") for m in MEASURES)))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, the fixed base rule and the adaptive verdict for every row of ``docs``.

    ``kept`` is false when the base rule fails (fewer than 50 words, or over half
    of them repeated) or when any measure lies above its group's limit;
    ``failed_rules`` names those.  Null texts count as empty.  Null languages and
    sources form groups of their own.  An empty table gives no rows.
    """
    rows = with_shares(saved(measured(docs), "text-measures"))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # Texts that the base rule rejects say nothing about what is usual.
    limits = adaptive_limits(rows.where(~base)).withColumnsRenamed({"lang": "l", "source": "s"})
    failed = F.array_compact(F.array(*(F.when(F.col(m) > F.col(f"{m}_limit"), F.lit(m)) for m in MEASURES)))
    return (rows.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules")))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge(table(spark, data_dir, "documents"))
