"""Text quality: logistic regression over hashed word n-grams, trained by FTRL.

Follow-the-regularised-leader keeps two numbers per weight and sets weights of
weak evidence to exactly zero, so a document's score is a sparse dot product.
Training reads a bounded, hash-chosen sample of the labelled rows; scoring is
one pass over whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.common import labelled_sample, remainder, table

#: Weights: 2**18 hashed features.  Index 0 is the intercept.
FEATURE_BITS = 18
#: Labelled documents used for training, at most.
MAX_TRAINING_ROWS = 20_000
#: A document with this score or more is good.
GOOD = 0.7

TOKEN = re.compile(r"\w+|[^\w\s]+")


class WordHashes(dict):
    """Hash of each word seen, computed once; emptied when it grows large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh32_intdigest(word)
        return value


def ngram_features(text: str | None, hashes: WordHashes, bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's hashed words and word pairs, with unit length.

    A word that comes again at once, or after one other, counts as a shared
    feature, whatever the word.
    Values grow with the logarithm of the count.  A text without words has only
    the intercept.
    """
    words = TOKEN.findall(text or "")
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:]
    two[one[:-1] == one[1:]] = 7
    two[1:][one[:-2] == one[2:]] = 11
    both = np.concatenate([one, two]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
    both.sort()
    first = np.flatnonzero(np.diff(both, prepend=np.uint64(1 << bits)))
    counts = np.diff(first, append=len(both))
    values = np.log1p(counts)
    values /= max(1e-9, float(np.sqrt((values * values).sum())))
    return (np.concatenate([[0], both[first].astype(np.int32)]).astype(np.int32),
            np.concatenate([[0.3], values]).astype(np.float32))


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], bits: int = FEATURE_BITS, passes: int = 4,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights after ``passes`` over the rows in the given order."""
    z = np.zeros(1 << bits)
    n = np.zeros(1 << bits)
    for _ in range(passes):
        for index, value, label in rows:
            zi, ni = z[index], n[index]
            w = np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
            p = 1 / (1 + np.exp(-float(w @ value)))
            g = (p - label) * value
            z[index] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[index] = ni + g * g
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Train on at most ``max_rows`` labelled documents.

    Features are made where the texts lie; one task then trains on the sample's
    sparse rows, in an order set by the ids.  Without labelled rows all weights
    are zero and every score is 0.5.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            made = [ngram_features(t, hashes) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([i.tobytes() for i, _ in made], pa.binary()), pa.array([v.tobytes() for _, v in made], pa.binary())],
                ["doc_id", "label", "indices", "vals"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(r["indices"], np.int32), np.frombuffer(r["vals"], np.float32), r["label"], r["doc_id"])
                for b in batches for r in b.to_pylist()]
        rows.sort(key=lambda r: xxhash.xxh32_intdigest(str(r[3])))
        yield pa.RecordBatch.from_arrays([pa.array([train_ftrl([r[:3] for r in rows]).tobytes()], pa.binary())], ["weights"])

    sample = labelled_sample(docs, labels, label, max_rows)
    rows = sample.mapInArrow(features, "doc_id long, label int, indices binary, vals binary")
    return np.frombuffer(rows.repartition(1).mapInArrow(train, "weights binary").head()[0], np.float32)


def score(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 per row in ``column``.

    Null and empty texts get the intercept's probability.  A column that is
    already called ``column`` is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights)
    kept = docs.drop(column)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, hashes = shared.value, WordHashes()
        for batch in batches:
            out = np.empty(batch.num_rows)
            for k, text in enumerate(batch.column("text")):
                index, value = ngram_features(text.as_py(), hashes)
                out[k] = w[index] @ value
            yield batch.append_column(column, pa.array(1 / (1 + np.exp(-out))))

    return kept.mapInArrow(scored, kept.select("*", F.lit(0.0).alias(column)).schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    A quarter of the ids (crc32 modulo 4 equal to 2) is held out from training.
    """
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    weights = fit(docs, labels.where(remainder("doc_id", 4) != 2))
    return (score(docs.select("doc_id", "text"), weights)
            .select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= GOOD).cast("int").alias("predicted")))
