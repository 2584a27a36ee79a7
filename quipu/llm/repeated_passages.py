"""Exact removal of long passages that occur more than once in a corpus.

A passage is any run of MATCH bytes.  Sorting a suffix for every byte of a large
corpus is out of reach, so the index keeps a sparse suffix array: of the suffixes
that start in a stretch of text, the one whose first PREFIX bytes have the least
hash.  The choice depends on the text alone, so equal passages choose equal suffixes,
and the array is ordered by that hash of the prefix.

The arrays form a family of levels.  A new batch gets its own array, is merge-scanned
against every level for prefixes that occur there too, and then joins the levels:
two of equal size merge into one of twice the size, so a suffix is rewritten only a
logarithmic number of times.  Prefixes found twice are the candidates for long
matches.  Only the text around those is compared passage by passage, at every byte, by
64-bit hashes of the passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.common import saved, table

#: Length of the passages to remove, in bytes.
MATCH = 400
#: Bytes of a suffix that order it.  A match holds MATCH - PREFIX + 1 suffixes of this length.
PREFIX = 300
#: Batches in which a whole table enters the index.
BATCHES = 4
#: Text that is hashed at a time, in bytes.
STRETCH = 1 << 20
#: Slots of the filter that spares most text the exact comparison.  A full filter costs time, not results.
FILTER_SLOTS = 1 << 24

_RANDOM = np.random.default_rng(400)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BASE = int(_RANDOM.integers(1 << 62, 1 << 63)) | 1
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([np.ones(1, np.uint64), np.full(STRETCH + 2 * MATCH, base % (1 << 64), np.uint64)]).cumprod(dtype=np.uint64)


class Hashes:
    """Hashes of any substrings of a text, each from two running sums."""

    powers: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, data: np.ndarray):
        if Hashes.powers is None:
            Hashes.powers = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
        up, self.down = Hashes.powers
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        places = self.down[start] if isinstance(start, np.ndarray) else self.down[:len(self.sums)][start]
        h = (self.sums[stop] - self.sums[start]) * places
        h ^= h >> np.uint64(32)
        h *= _MIX
        return h ^ (h >> np.uint64(29))

    def all(self, length: int) -> np.ndarray:
        return self.of(slice(0, len(self.sums) - length), slice(length, None))


def sections(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Hashes]]:
    """Group the starts of all passages of a text by the suffix that stands for them.

    Yields, for each stretch of the text: its offset, then per section its first start,
    its number of starts, the hash of the suffix's prefix, the hash of all text that
    its passages touch; and the stretch's hashes.
    """
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(0, len(data) - MATCH + 1), STRETCH):
        hashes = Hashes(data[at:at + STRETCH + MATCH - 1])
        prefix = hashes.all(PREFIX)
        # The upper bits decide and the position breaks ties, so that the leftmost wins.
        least = (prefix >> np.uint64(21) << np.uint64(21)) | np.arange(len(prefix), dtype=np.uint64)
        span, reach = MATCH - PREFIX + 1, 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < span:
            least = np.minimum(least[:reach - span], least[span - reach:])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        n = np.diff(first, append=len(least))
        chosen = (least[first] & np.uint64((1 << 21) - 1)).astype(np.int64)
        yield at, first, n, prefix[chosen], hashes.of(first, first + n - 1 + MATCH), hashes


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def suffix_array(texts: DataFrame) -> DataFrame:
    """(prefix, n): the sparse suffix array of a batch, with the number of suffixes per prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s[3] for t in batch.column("text") for s in sections(t.as_py())]
            yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found) if found else np.zeros(0, np.uint64))], ["prefix"])

    return texts.select("text").mapInArrow(run, "prefix long").groupBy("prefix").agg(F.count("*").alias("n"))


class SuffixIndex:
    """Levels of sparse suffix arrays; level k stands for 2**k batches."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch and return the prefixes that now occur more than once because of it."""
        own = saved(suffix_array(texts), "suffix-array")
        found = own.where("n > 1").select("prefix")
        for level in self.levels.values():
            found = found.union(own.select("prefix").join(level, "prefix", "left_semi"))
        found = saved(found.distinct(), "repeated-prefixes")
        merged, k = own.select("prefix"), 0
        while k in self.levels:
            merged, k = merged.union(self.levels.pop(k)), k + 1
        self.levels[k] = saved(merged.distinct().sortWithinPartitions("prefix"), "suffix-level") if k else merged
        return found


def slot_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit per slot that holds a key.  What reaches the driver has a fixed size."""
    words = keys.select(F.expr(f"shiftright(pmod({column}, {FILTER_SLOTS}L), 6)").alias("word"),
                        F.expr(f"shiftleft(1L, cast(pmod({column}, 64L) as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(FILTER_SLOTS // 64, np.uint64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(FILTER_SLOTS - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def candidate_sections(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """(text_key, first, starts, prefix, content, copies): sections whose prefix may occur twice."""
    shared = texts.sparkSession.sparkContext.broadcast(slot_filter(repeated, "prefix"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = [], []
            for key, t in zip(batch.column("text_key").to_pylist(), batch.column("text")):
                for at, first, n, prefix, content, _ in sections(t.as_py()):
                    hit = in_filter(shared.value, prefix)
                    if hit.any():
                        keys += [key] * int(hit.sum())
                        parts.append((first[hit] + at, n[hit], prefix[hit], content[hit]))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *map(_signed, columns)], ["text_key", "first", "starts", "prefix", "content"])

    found = texts.select("text_key", "text").mapInArrow(run, "text_key long, first long, starts long, prefix long, content long")
    return found.groupBy(*found.columns).agg(F.count("*").alias("copies")).join(repeated, "prefix", "left_semi")


def partly_repeated(texts: DataFrame, mixed: DataFrame) -> DataFrame:
    """(content, offsets): the passages that occur elsewhere in sections that as a whole do not.

    ``mixed`` has the prefixes that stand in different surroundings.  All passages
    around them are compared by their hash; each task sends equal sections once.
    """
    shared = texts.sparkSession.sparkContext.broadcast(slot_filter(mixed, "prefix"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            parts = []
            for t in batch.column("text"):
                for _, first, n, prefix, content, hashes in sections(t.as_py()):
                    hit = np.flatnonzero(in_filter(shared.value, prefix))
                    if len(hit):
                        hit = hit[[c not in sent and not sent.add(c) for c in content[hit].tolist()]]
                    if len(hit):
                        offset = np.arange(n[hit].sum()) - np.repeat(np.cumsum(n[hit]) - n[hit], n[hit])
                        start = np.repeat(first[hit], n[hit]) + offset
                        parts.append((hashes.of(start, start + MATCH), np.repeat(content[hit], n[hit]), offset))
            if len(sent) > 2_000_000:  # sending a section again is harmless
                sent.clear()
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([*map(_signed, columns)], ["passage", "content", "at"])

    passages = saved(texts.select("text").mapInArrow(run, "passage long, content long, at long"), "passages")
    twice = passages.groupBy("passage").count().where("count > 1").select("passage")
    return passages.join(twice, "passage", "left_semi").groupBy("content").agg(F.collect_set(F.col("at").cast("int")).alias("offsets"))


def repeated_sections(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """(text_key, spots): for each text, sections with passages that occur elsewhere.

    A spot is (first, starts, offsets); without offsets every start of it counts.
    """
    found = saved(candidate_sections(texts, repeated), "sections")
    contents = found.groupBy("prefix", "content").agg(F.sum("copies").alias("n"))
    contents = saved(contents, "contents")
    mixed = contents.groupBy("prefix").agg(F.count("*").alias("ways")).where("ways > 1").select("prefix")
    partly = saved(partly_repeated(texts, mixed), "partly-repeated")
    known = (contents.join(partly, "content", "left").where("n > 1 or offsets is not null")
             .select("prefix", "content", F.when(F.col("n") == 1, F.col("offsets")).alias("offsets")))
    return (found.join(known, ["prefix", "content"]).groupBy("text_key")
            .agg(F.collect_list(F.struct("first", "starts", "offsets")).alias("spots")))


def without_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row of ``docs``.

    ``kept`` holds the UTF-8 bytes of the text that no repeated passage covers.
    Passages never reach across documents; a passage that starts twice in one
    document is repeated too, and overlaps count.  Null texts count as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).withColumn("text_key", F.xxhash64("text", F.length("text")))
    long = texts.where(F.length("text") >= MATCH)
    index, repeated = SuffixIndex(), None
    for k in range(batches):
        new = index.add(long.where(F.pmod("text_key", F.lit(batches)) == k))
        repeated = new if repeated is None else repeated.union(new)
    spots = saved(repeated_sections(long, saved(repeated.distinct(), "all-repeated")), "repeated-sections")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            out = []
            for t, found in zip(batch.column("text"), batch.column("spots")):
                text = t.as_py()
                if not found.is_valid:
                    out.append((len(text), 0, 0, text))
                    continue
                edge = np.zeros(len(text) + 1, np.int64)
                for spot in found.as_py():
                    if spot["offsets"] is None:
                        edge[spot["first"]] += 1
                        edge[spot["first"] + spot["starts"] - 1 + MATCH] -= 1
                    else:
                        starts = np.array(spot["offsets"], np.int64) + spot["first"]
                        edge[starts] += 1
                        edge[starts + MATCH] -= 1
                covered = np.cumsum(edge)[:-1] > 0
                spans = int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum())
                out.append((len(text), int(covered.sum()), spans, np.frombuffer(text, np.uint8)[~covered].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([r[k] for r in out], pa.binary() if k == 3 else pa.int64()) for k in range(4))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spots, "text_key", "left").select("doc_id", "text", "spots")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are gone, as counts and a digest."""
    return (without_repeats(table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
