"""The documents that fit each query text best, by the words they share.

Documents are cut down to the words that occur in a query.  Those with the same words, the
same counts and the same length penalty score alike for every query, so they form a class:
found by a hash, confirmed by comparison and scored once.  A class then stands for its
members in ascending order of their ids.

Scores are whole numbers, so that equal documents tie exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quipu.llm.common import saved, table

TOP = 10
#: Queries scored in one pass over the documents; more of them take more passes.
ITEM_BLOCK = 500
#: Classes and words multiplied at once.
CLASS_STEP, WORD_STEP = 1_000, 4_096
#: Letters and digits stay, A-Z in lower case, and so does every byte beyond ASCII; the rest parts words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def query_words(items: DataFrame) -> DataFrame:
    """(item_id, word), each word once; rows with one id count as one query, rows without id as none."""
    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i, w) for i, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()) for w in set(words(text))]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.binary())], ["item_id", "word"])

    texts = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(parted, "item_id long, word binary").distinct()


def word_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, bag): all words of a document, and (word number, count) pairs of those in the vocabulary."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags = [], []
            for text in batch["text"]:
                found = words(text.as_py())
                counts = Counter(map(vocabulary.get, found))
                counts.pop(None, None)
                lengths.append(len(found))
                bags.append(np.array(sorted(counts.items()), "<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(counted, "doc_id long, n long, bag binary"))


def entries_of(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word number, count) of every pair in the bags."""
    raw = bags.to_pylist()
    pairs = np.frombuffer(b"".join(raw), "<i4").reshape(-1, 2)
    return np.repeat(np.arange(len(raw)), [len(b) // 8 for b in raw]), pairs[:, 0], pairs[:, 1].astype(np.int64)


def document_frequencies(bags: DataFrame, n_words: int) -> np.ndarray:
    """In how many documents each word of the vocabulary stands."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(entries_of(batch["bag"])[1], minlength=n_words)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "df"])

    rows = bags.select("bag").mapInArrow(held, "word long, df long").groupBy("word").agg(F.sum("df").alias("df")).toArrow()
    out = np.zeros(n_words, np.int64)
    out[rows["word"].to_numpy()] = rows["df"].to_numpy()
    return out


def classes(bags: DataFrame, n_docs: int, n_words: int, top: int) -> DataFrame:
    """(bag, m, members): documents that score alike, with the ``top`` smallest ids, as no query can name more.

    Each task keeps only that many of a class before rows are exchanged, however many copies there are.
    """
    penalty = F.expr(f"100 - 90 + ((90 * n * {n_docs}L) div {max(n_words, 1)}L)")
    alike = ["print", "bag", "m"]
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))
    return (bags.where("doc_id is not null and length(bag) > 0").withColumn("m", penalty).withColumn("print", F.xxhash64("bag", "m"))
            .withColumn("place", place).where(F.col("place") <= top)
            .groupBy(*alike).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).select("bag", "m", "members"))


def class_scores(row: np.ndarray, word: np.ndarray, tf: np.ndarray, m: np.ndarray, weights: np.ndarray,
                 pair_word: np.ndarray, pair_item: np.ndarray, n_items: int) -> np.ndarray:
    """Scores (class x item).  ``pair_word`` is ascending and says which items hold a word.

    Products of a few thousand words stay far below 2^53, so floating point adds them exactly.
    """
    scores = np.zeros((len(m), n_items), np.int64)
    part = weights[word] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[row]))
    for at in range(0, len(weights), WORD_STEP):
        here = (word >= at) & (word < at + WORD_STEP)
        lo, hi = np.searchsorted(pair_word, [at, at + WORD_STEP])
        width = min(WORD_STEP, len(weights) - at)
        bags, held = np.zeros((len(m), width)), np.zeros((width, n_items))
        bags[row[here], word[here] - at] = part[here]
        held[pair_word[lo:hi] - at, pair_item[lo:hi]] = 1
        scores += (bags @ held).astype(np.int64)
    return scores


def search_block(docs: DataFrame, pairs: pa.Table, top: int) -> DataFrame:
    """(item_id, doc_id, score) of the best documents of every task, for one block of queries."""
    terms = sorted(set(pairs["word"].to_pylist()))
    vocabulary = {w: i for i, w in enumerate(terms)}
    item_ids, pair_item = np.unique(pairs["item_id"].to_numpy(), return_inverse=True)
    pair_word = np.array([vocabulary[w] for w in pairs["word"].to_pylist()], np.int64)
    order = np.argsort(pair_word, kind="stable")
    pair_word, pair_item = pair_word[order], pair_item[order]

    bags = saved(word_bags(docs, vocabulary), "word-bags")
    totals = bags.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    held = document_frequencies(bags, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(item_ids)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(n)]
        least = np.ones(n, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, CLASS_STEP):
                part = batch.slice(at, CLASS_STEP)
                members = part["members"].to_pylist()
                first = np.array([ids[0] for ids in members])
                scores = class_scores(*entries_of(part["bag"]), part["m"].to_numpy(), weights, pair_word, pair_item, n)
                for item in np.flatnonzero((scores >= least).any(axis=0)):
                    rows = np.flatnonzero(scores[:, item] >= least[item])
                    # A document has at least as many before it as its class has classes before it.
                    rows = rows[np.lexsort((first[rows], -scores[rows, item]))[:top]]
                    ids = np.concatenate([found[item][0], *(members[r] for r in rows)]).astype(np.int64)
                    own = np.concatenate([found[item][1], np.repeat(scores[rows, item], [len(members[r]) for r in rows])])
                    kept = np.lexsort((ids, -own))[:top]
                    found[item] = ids[kept], own[kept]
                    if len(kept) == top:
                        least[item] = own[kept[-1]]
        sizes = [len(ids) for ids, _ in found]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(item_ids, sizes)), pa.array(np.concatenate([ids for ids, _ in found])),
                                          pa.array(np.concatenate([own for _, own in found]))], ["item_id", "doc_id", "score"])

    return classes(bags, totals.docs, totals.words, top).mapInArrow(best, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents (doc_id, text) of each query (item_id, text).

    Only scores above 0 count; ties go to the smaller id.  Missing texts have no words.
    Documents without an id count in the statistics but are never named, repeated rows are
    named once each.  Queries are taken in blocks, and only a block's words go to every task.
    """
    pairs = saved(query_words(items), "query-words")
    blocks = 1 + pairs.select("item_id").distinct().count() // ITEM_BLOCK
    hits = None
    for block in range(blocks):
        own = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            part = search_block(docs, own, top)
            hits = part if hits is None else hits.union(part)
    if hits is None:
        hits = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
