"""Packing into length buckets that waste the least padding.

Documents are cut into pieces that fit the model's context.  The histogram of piece
lengths has at most one row per length, so dynamic programming on it finds the
bucket boundaries with the least padding of all.  Inside each bucket, pieces form
batches of a fixed token budget.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quipu.llm.common import saved, table

CONTEXT = 4096
BUCKETS = 16
#: Tokens in a batch, padding included.
BATCH_TOKENS = 131_072
#: Pieces and tokens that are numbered together at most, on average.
PIECES_PER_SLOT, TOKENS_PER_SLOT = 50_000, 8_000_000

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(docs: DataFrame, vocabulary: str | None) -> Callable[[], tiktoken.Encoding]:
    """Makes the tokenizer inside a task.

    ``vocabulary`` is a file of byte-level merge ranks, by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def make() -> tiktoken.Encoding:
        merges = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.value.splitlines())}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    return make


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) per row of ``docs``; null and empty texts have no tokens."""
    make = encoder(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = make()
        for batch in batches:
            n = [sum(map(len, token_runs(encoding, t.as_py() or ""))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_tokens long")


def token_pieces(docs: DataFrame, context: int = CONTEXT, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, row_id, piece, first_token, n_tokens, tokens): every row's tokens in pieces of at most ``context``.

    ``row_id`` tells rows apart that repeat a document.  It is made anew in every run, so save the result before reading it twice.
    """
    make = encoder(docs, vocabulary)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "row_id", "piece", "first_token", "n_tokens", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = make()
        for batch in batches:
            out, size = [], 0
            for doc_id, row_id, text in zip(*(batch.column(c) for c in ("doc_id", "row_id", "text"))):
                runs = [np.array(r, np.int32) for r in token_runs(encoding, text.as_py() or "")]
                tokens = np.concatenate(runs) if runs else np.zeros(0, np.int32)
                for k, at in enumerate(range(0, len(tokens), context)):
                    own = tokens[at:at + context]
                    out.append((doc_id.as_py(), row_id.as_py(), k, at, len(own), own))
                size += len(tokens)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], names)
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row_id"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, row_id long, piece long, first_token long, n_tokens long, tokens array<int>")


def token_runs(encoding: tiktoken.Encoding, text: str, step: int = 100_000) -> Iterator[list[int]]:
    """The tokens of a text; very long ones are taken a stretch at a time, cut before a space."""
    at = 0
    while len(text) - at > step:
        cut = text.rfind(" ", at + 1, at + step)
        while cut > at and (text[cut - 1].isspace() or not text[cut + 1].isalnum()):
            cut = text.rfind(" ", at + 1, cut)
        if cut <= at:
            break
        yield encoding.encode_ordinary(text[at:cut])
        at = cut
    yield encoding.encode_ordinary(text[at:])


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length classes with the least total padding.

    ``histogram`` counts pieces per length.  Each class pads to its largest length,
    so only lengths that occur can be bounds.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(x)] for x in lengths], np.float64)
    number = np.concatenate([[0.0], np.cumsum(counts)])
    # Padded tokens of the first i lengths in k classes; the tokens themselves are the same in all cases.
    cost = np.where(np.arange(len(lengths) + 1) == 0, 0.0, np.inf)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        total = cost[None, :-1] + lengths[:, None] * (number[1:, None] - number[None, :-1])
        total[np.triu_indices(len(lengths), 1)] = np.inf
        choices.append(total.argmin(axis=1))
        cost = np.concatenate([[0.0], total.min(axis=1)])
    bounds, end = [], len(lengths)
    for chosen in reversed(choices):
        if not end:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(chosen[end - 1])
    return sorted(bounds)


def pack(counts: DataFrame, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, first_token, n_tokens, bucket_length, batch_id, slot.

    Documents longer than ``context`` give several pieces; none is dropped or cut
    short.  A batch holds as many pieces as fit ``batch_tokens`` when padded to the
    bucket's length, one at least, and only the last batch of a bucket may hold
    fewer.  Documents without tokens give no piece.  Rows that repeat an id are
    packed each.  The order inside a bucket follows a hash of the id.
    """
    pieces = (counts.where("n_tokens > 0")
              .select("doc_id", "n_tokens", F.posexplode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(context))).alias("piece", "first_token"))
              .withColumn("n_tokens", F.least(F.lit(context), F.col("n_tokens") - F.col("first_token"))))
    return in_batches(pieces.select("doc_id", F.col("piece").cast("long"), F.col("first_token").cast("long"), F.col("n_tokens").cast("long")),
                      context, buckets, batch_tokens)


def in_batches(pieces: DataFrame, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add bucket_length, batch_id and slot to pieces (doc_id, piece, n_tokens), as ``pack`` describes; other columns stay."""
    columns = pieces.columns
    pieces = saved(pieces, "pieces")
    # At most ``context`` rows.
    histogram = {r.n_tokens: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    bounds = best_boundaries(histogram, buckets)
    slots = 1 + max(sum(histogram.values()) // PIECES_PER_SLOT, sum(n * k for n, k in histogram.items()) // TOKENS_PER_SLOT)
    bucket = F.lit(context)
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound)).otherwise(bucket)
    dealt = pieces.withColumn("bucket_length", bucket.cast("long")).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)))
    # A bucket may hold most pieces, so each is numbered in parts; the parts' sizes give the rest.
    sizes = dealt.groupBy("bucket_length", "part").count()
    before = F.sum("count").over(Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("bucket_length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("bucket_length", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "piece"))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    at = F.col("before") + F.col("own") - 1
    return (dealt.withColumn("own", own).join(offsets, ["bucket_length", "part"])
            .select(*columns, "bucket_length",
                    F.concat_ws("-", "bucket_length", F.floor(at / per_batch).cast("string")).alias("batch_id"), (at % per_batch).cast("long").alias("slot")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, cut to the context and placed in a batch."""
    return pack(token_counts(table(spark, data_dir, "documents")))
