"""Personal data: pattern spans, and terms that give a protected person away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Some plain words reveal the same people: a name that nearly always stands beside
one address discloses it wherever it occurs.  The corpus tells which: a term is
disclosing when it stands near one protected entity in several different contexts
and most of its occurrences in the whole corpus are near that entity.  Those terms
are treated like the entity itself.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.common import saved, table, unused

KINDS = ("email", "ip", "card", "phone")
#: What stands in the text in place of a span.
GENERALISED = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "term": "<NAME>"}

#: Words on each side of an entity that count as near it.
NEAR_WORDS = 5
#: Different contexts in which a term must stand near the entity.
MIN_CONTEXTS = 3
#: Share of a term's occurrences near one entity from which it discloses that entity.
DISCLOSURE = 0.5
#: Size of the filter that spares most words the exact join; a fuller filter costs time, not results.
FILTER_SLOTS = 1 << 22

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{2,}")
DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of all pattern matches, sorted; ends are exclusive.

    The search takes time in proportion to the text: an address is looked for from
    its @ sign, and runs of digits are never entered twice.
    """
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, 0, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    found.sort()
    return found


def term_hash(term: str) -> int:
    return xxhash.xxh64_intdigest(term.lower()) - (1 << 63)


def entity_of(text: str, span: tuple[int, int, int]) -> int:
    """Hash of an entity, the same for all ways to space or punctuate its digits."""
    start, kind, end = span
    value = text[start:end].lower() if kind < 2 else "".join(DIGIT.findall(text[start:end]))
    return xxhash.xxh64_intdigest(f"{kind}:{value}") - (1 << 63)


def entity_contexts(docs: DataFrame) -> DataFrame:
    """(term, entity, context, n): terms near each entity, and a hash of the words around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for t in batch.column("text"):
                text = t.as_py() or ""
                spans = pattern_spans(text)
                places = [m.span() for m in TERM.finditer(text)] if spans else []
                starts, ends = [a for a, _ in places], [b for _, b in places]
                for span in spans:
                    # The nearest whole words, however far away they are.
                    last, next_ = bisect_right(ends, span[0]), bisect_left(starts, span[2])
                    before = [text[a:b] for a, b in places[max(0, last - NEAR_WORDS):last]]
                    after = [text[a:b] for a, b in places[next_:next_ + NEAR_WORDS]]
                    context = xxhash.xxh64_intdigest(" ".join([*before, "@", *after]).lower()) - (1 << 63)
                    entity = entity_of(text, span)
                    seen.update((term_hash(w), entity, context) for w in {x.lower() for x in before + after})
            keys = np.array(list(seen), np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(keys[:, k])) for k in range(3)), pa.array(list(seen.values()), pa.int64())],
                                             ["term", "entity", "context", "n"])

    return docs.select("text").mapInArrow(run, "term long, entity long, context long, n long")


def term_totals(docs: DataFrame, slots: np.ndarray) -> DataFrame:
    """(term, total): occurrences in the corpus of every term that passes the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = shared.value
        for batch in batches:
            seen: Counter = Counter()
            for t in batch.column("text"):
                seen.update(TERM.findall((t.as_py() or "").lower()))
            terms = np.fromiter(map(term_hash, seen), np.int64, len(seen))
            good = passes[terms % FILTER_SLOTS]
            yield pa.RecordBatch.from_arrays([pa.array(terms[good]), pa.array(np.fromiter(seen.values(), np.int64, len(seen))[good])], ["term", "n"])

    return docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("total"))


def filter_slots(terms: DataFrame) -> np.ndarray:
    """Which of FILTER_SLOTS slots hold a term; at most that many numbers reach the driver."""
    used = terms.select(F.pmod("term", F.lit(FILTER_SLOTS)).cast("int").alias("slot")).distinct().toArrow()
    slots = np.zeros(FILTER_SLOTS, bool)
    slots[used.column("slot").to_numpy()] = True
    return slots


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """(term, entity, share) of terms that give a protected entity away.

    Copied passages count as one context, so duplicates prove nothing.
    """
    near = saved(entity_contexts(docs).groupBy("term", "entity", "context").agg(F.sum("n").alias("n")), "entity-contexts")
    near = near.groupBy("term", "entity").agg(F.sum("n").alias("n"), F.count("*").alias("contexts")).where(F.col("contexts") >= MIN_CONTEXTS)
    near = saved(near, "near-terms")
    totals = term_totals(docs, filter_slots(near))
    return (near.join(totals, "term").withColumn("share", F.col("n") / F.col("total"))
            .where(F.col("share") >= DISCLOSURE).select("term", "entity", "share"))


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(text_key, term_spans): where disclosing terms stand, per different text that has any."""
    shared = docs.sparkSession.sparkContext.broadcast(filter_slots(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = shared.value
        any_term = passes.any()
        for batch in batches:
            out = []
            if any_term:
                for key, t in zip(batch.column("text_key"), batch.column("text")):
                    for m in TERM.finditer(t.as_py() or ""):
                        if passes[(h := term_hash(m[0])) % FILTER_SLOTS]:
                            out.append((key.as_py(), h, m.start(), m.end()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["text_key", "term", "start", "stop"])

    hits = docs.select(F.md5("text").alias("text_key"), "text").mapInArrow(run, "text_key string, term long, start long, stop long")
    return (hits.join(terms.select("term").distinct(), "term").groupBy("text_key")
            .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("term_spans")))


def without_spans(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each (start, end, kind) replaced by its kind; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], GENERALISED[kind]]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, report: bool = True) -> DataFrame:
    """``docs`` with ``text`` cleaned, and with ``report`` the columns n_email ... n_phone, base_sha256, spans.

    Spans read kind:start:end in code points of the given text, in order, joined by
    commas; ``base_sha256`` digests those of the patterns alone.  Null texts stay
    null and have no spans.  Repeated rows are each treated; columns that already
    bear one of the added names are replaced.
    """
    added = {**{f"n_{k}": "long" for k in KINDS}, "base_sha256": "string", "spans": "string"} if report else {}
    docs = docs.drop(*added).withColumn("text", F.col("text").cast("string"))
    names = docs.columns
    terms = saved(disclosing_terms(docs), "disclosing-terms")
    key, more_spans = unused(docs, "text_key"), unused(docs, "term_spans")
    found = saved(term_spans(docs, terms), "term-spans").withColumnsRenamed({"text_key": key, "term_spans": more_spans})
    joined = docs.join(found, F.md5("text") == F.col(key), "left").drop(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, digests, all_spans = [], [], [], []
            for t, more in zip(batch.column("text"), batch.column(more_spans)):
                text = t.as_py()
                base = pattern_spans(text or "")
                spelled = [f"{KINDS[k]}:{a}:{b}" for a, k, b in base]
                digests.append(hashlib.sha256(",".join(spelled).encode()).hexdigest())
                counts.append([sum(k == kind for _, k, _ in base) for kind in range(4)])
                spans = [(a, k, b) for a, k, b in base]
                if more.is_valid:
                    spans = sorted(spans + [(m["start"], 4, m["stop"]) for m in more.as_py()])
                    spelled = [f"{[*KINDS, 'term'][k]}:{a}:{b}" for a, k, b in spans]
                all_spans.append(",".join(spelled))
                texts.append(text if text is None else without_spans(text, [(a, b, [*KINDS, "term"][k]) for a, k, b in spans]) if spans else text)
            n = np.array(counts, np.int64).reshape(-1, 4)
            own = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            facts = [*(pa.array(np.ascontiguousarray(n[:, k])) for k in range(4)), pa.array(digests, pa.string()), pa.array(all_spans, pa.string())]
            yield pa.RecordBatch.from_arrays(own + facts[:len(added)], [*names, *added])

    return joined.mapInArrow(run, docs.withColumns({c: F.lit(None).cast(t) for c, t in added.items()}).schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = sanitise(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans")
