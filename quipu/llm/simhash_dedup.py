"""Near-duplicates by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in few bits meet half-way: each emits every variant
of itself within half the allowed distance, and the two share a variant.  An odd
distance leaves one bit over.  Fingerprints at an odd distance differ in parity,
so only those of odd parity take the longer step, and of any 2h+1 differing bits
h+1 lie in the same half of the word, so the longer step stays within a half.
For a distance of 3 that makes 65 variants, or 1,057, in place of 43,745.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.common import saved, table, unused
from quipu.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Variants that one task compares, on average; more fingerprints mean more tasks.
VARIANTS_PER_TASK = 20_000_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle.
    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist())], ">u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):  # bounds the unpacked bits of very long texts
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) per row of ``docs``; the 64 bits are held in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [simhash(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(made, np.uint64).view(np.int64))], ["doc_id", "simhash"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, simhash long"))


def ball_masks(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks that every fingerprint is changed by, and those of odd parity besides."""
    half = max_bits // 2
    bits = [1 << i for i in range(64)]
    near = [sum(c) for r in range(half + 1) for c in combinations(bits, r)]
    far = [sum(c) for side in (bits[:32], bits[32:]) for c in combinations(side, half + 1)] if max_bits % 2 else []
    return np.array(near, np.uint64), np.array(far, np.uint64)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, parts: int | None = None) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct values in ``simhash``.  Variants are dealt to
    ``parts`` tasks by their own hash, by default as many as keep each task's share
    of them bounded.  What travels is each fingerprint once for
    a task and two bytes for each variant.  All fingerprints that share a variant
    are within reach of any one that is near it, so each is linked to the smallest
    of those: the links connect the same groups as all pairs would, and their
    number stays below the number of variants.  Each link is verified by its bits.
    """
    near, far = ball_masks(max_bits)
    masks = np.concatenate([near, far])
    n_near = len(near)
    if parts is None:
        spread = prints.count() * len(masks) // VARIANTS_PER_TASK
        parts = max(8, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), spread)
    odd = np.uint64(0x9E3779B97F4A7C15)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("simhash").to_numpy().view(np.uint64)
            for at in range(0, len(every), 2_000):
                own = every[at:at + 2_000]
                parity = np.bitwise_count(own) & 1
                for kind in (0, 1):
                    x = own[parity == kind]
                    m = masks if kind else near
                    to = (((x[:, None] ^ m) * odd >> np.uint64(40)) % np.uint64(parts)).astype(np.int32).ravel()
                    order = np.argsort(to, kind="stable")
                    cuts = np.searchsorted(to[order], np.arange(parts + 1))
                    who, code = np.divmod(order, len(m))
                    rows = [(p, x.tobytes(), who[a:b].astype(np.uint16).tobytes(), code[a:b].astype(np.uint16).tobytes())
                            for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    # Only the fingerprints that a task needs go to it.
                    out = []
                    for p, _, w, c in rows:
                        used, again = np.unique(np.frombuffer(w, np.uint16), return_inverse=True)
                        out.append((p, x[used].tobytes(), again.astype(np.uint16).tobytes(), c))
                    if out:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([r[0] for r in out], pa.int32()), *(pa.array([r[k] for r in out], pa.binary()) for k in (1, 2, 3))],
                            ["part", "prints", "who", "codes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list] = {}
        for batch in batches:
            for r in batch.to_pylist():
                by_part.setdefault(r["part"], []).append(r)
        for rows in by_part.values():
            own = [np.frombuffer(r["prints"], np.uint64)[np.frombuffer(r["who"], np.uint16)] for r in rows]
            own = np.concatenate(own)
            code = np.concatenate([np.frombuffer(r["codes"], np.uint16) for r in rows])
            variant = own ^ masks[code]
            order = np.argsort(variant)
            variant = variant[order]
            same = variant[1:] == variant[:-1]
            shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            variant, own, code = variant[shared], own[order][shared], code[order][shared]
            order = np.lexsort((own, code >= n_near, variant))  # the smallest near one first
            variant, own = variant[order], own[order]
            new = np.concatenate([[True], variant[1:] != variant[:-1]]) if len(variant) else np.zeros(0, bool)
            first = own[new][np.cumsum(new) - 1] if len(variant) else own
            good = (first != own) & (np.bitwise_count(first ^ own) <= max_bits)
            links = np.unique(np.stack([first[good], own[good]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(links[:, 0]).view(np.int64)), pa.array(np.ascontiguousarray(links[:, 1]).view(np.int64))], ["a", "b"])

    # Dealt by another value than the column they are grouped by, or Spark would leave them in few tasks.
    emitted = prints.select("simhash").repartition(parts, F.xxhash64("simhash")).mapInArrow(emit, "part int, prints binary, who binary, codes binary")
    return emitted.repartition(parts, "part").mapInArrow(meet, "a long, b long").distinct()


def linked(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, simhash, component, component_id) per row of ``docs``.

    Groups differ in ``component``, a fingerprint, even where texts of two groups share an id.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    groups = prints.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    found = saved(connected_components(near_links(groups, max_bits)), "print-components")
    groups = groups.join(found.withColumnRenamed("node", "simhash"), "simhash", "left")
    groups = groups.select("simhash", "least", F.coalesce("component", "simhash").alias("component"))
    roots = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(roots, "component").select("simhash", "component", "component_id"), "simhash")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    component_id is the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits, the row's own included.  Equal fingerprints meet
    in a plain aggregation first, so copies never multiply.  Null and empty texts
    have the fingerprint 0 and are linked like any other.  Null ids take part but
    never name a component unless all ids of it are null.
    """
    return linked(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id; null ids come last.

    A row is known by its id and fingerprint together, so texts that share an id stay apart.
    """
    own_print, first_id, first_print = (unused(docs, name) for name in ("own_print", "first_id", "first_print"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "simhash")).alias("first")
    firsts = saved(linked(docs).groupBy("component").agg(first).select(
        F.col("first.doc_id").alias(first_id), F.col("first.simhash").alias(first_print)), "firsts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [simhash((t.as_py() or "").encode()) for t in batch.column("text")]
            yield batch.append_column(own_print, pa.array(np.array(made, np.uint64).view(np.int64)))

    marked = docs.mapInArrow(run, docs.select("*", F.lit(0).cast("long").alias(own_print)).schema)
    kept = marked.join(firsts, F.col("doc_id").eqNullSafe(F.col(first_id)) & (F.col(own_print) == F.col(first_print)), "left_semi")
    return kept.dropDuplicates(["doc_id", own_print]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
