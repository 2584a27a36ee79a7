"""Toxicity of restored text: a noisy channel undoes disguised spelling before words are judged.

Writers hide words as "1d10t", "i d i o t" or "idiooot".  A character model counted
over all documents says which letters are likely; a channel model says which signs
stand for which letters, and that letters may be repeated or spaced out.  Viterbi
decoding finds the most likely letters behind each suspicious stretch.  Words of the
restored text are then judged by how surely the labelled documents tie them to
toxicity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.common import labelled_sample, remainder, table

#: Labelled documents used to judge words, at most.
MAX_TRAINING_ROWS = 40_000
#: Width of the confidence bound on a word's toxic share, in standard deviations.
CONFIDENCE = 2.5
#: A word counts when the lower bound of its toxic share is at least this.
TOXIC_SHARE = 0.4

#: Letters that a sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Log-probabilities of the channel: a sign for a letter, a mark or a digit that means nothing,
#: a letter typed again, letters spaced out, a true gap between single letters.
SIGN, MARK, DIGIT, AGAIN, JOINED, GAP = (log(p) for p in (0.1, 0.02, 0.0001, 0.05, 0.3, 0.3))

#: Characters of the model: 0 is anything between words, 1-26 a-z, 27-59 the accented letters
#: from U+00DF to U+00FF, 60 all further Latin letters.
ALPHABET = 61
_CODES = np.array([c - 96 if 97 <= c <= 122 else c - 0xDF + 27 if 0xDF <= c <= 0xFF else 60 if 0x100 <= c < 0x250 else 0 for c in range(0x251)])
_CODE_LIST = _CODES.tolist()

WORDS = re.compile(r"[^\W\d_]+")
_SIGNS = re.escape("".join(STANDS_FOR))
#: A token that may hide a word: signs among letters, a letter twice, letters parted by marks.
DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS}]+[^\W\d_]|(?:^|[^\w])[{_SIGNS}]+[^\W\d_]|[^\W\d_][0-9$@]+(?:$|\W)|([^\W\d_])\1|^\w(?:[.*_-]\w){{2,}}$")
TWICE = re.compile(r"(.)\1+")
#: A letter held down.  No word has it more than three times in a row, so the rest tells nothing.
HELD = re.compile(r"([^\W\d_])\1{3,}")
#: Single signs with white space between them, and punctuation at the ends.
SPACED = re.compile(r"(?<!\S)(?:[^\w\s]|_)*\S(?:\s+\S){2,}(?:[^\w\s]|_)*(?!\S)")
#: White space other than one space: a gap between words, if the letters have narrower ones.
WIDE = re.compile(r"\s{2,}|[^\S ]")
#: A token without the punctuation at its ends.
CORE = re.compile(r"[^\W_](?:.*[^\W_])?", re.S)
PARTED = re.compile(r".(?:[ .*_-].)+", re.S)


def codes(text: str) -> np.ndarray:
    """Model characters of a text in lower case."""
    return _CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 0x250)]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each character after the two before it, counted over all documents.

    Each task sums its own counts; at most one number per character triple reaches
    the driver, however many documents there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ALPHABET ** 3, np.int64)
        pending: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for t in batch.column("text"):
                c = codes(f"  {(t.as_py() or '').lower()}  ")
                triple = (c[:-2] * ALPHABET + c[1:-1]) * ALPHABET + c[2:]
                pending.append(triple)
                held += len(triple)
                if held > 4_000_000:
                    counts += np.bincount(np.concatenate(pending), minlength=len(counts))
                    pending, held = [], 0
        if pending:
            counts += np.bincount(np.concatenate(pending), minlength=len(counts))
        seen = counts.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["triple", "n"])

    found = docs.select("text").mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(ALPHABET ** 3, 0.01)
    counts[found.column("triple").to_numpy()] += found.column("n").to_numpy()
    counts = counts.reshape(ALPHABET, ALPHABET, ALPHABET)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def lattice(stretch: str) -> list[list[tuple[str, float]]]:
    """For each sign of a stretch, what may have been meant and the cost of writing it so."""
    parted = bool(PARTED.fullmatch(stretch))
    columns = []
    for k, sign in enumerate(stretch):
        if parted and k % 2:
            columns.append([("", JOINED), (" ", GAP)])
        elif sign.isalpha():
            columns.append([(sign, 0.0)] + [("", AGAIN)] * (k > 0 and stretch[k - 1] == sign))
        else:
            columns.append([(letter, SIGN) for letter in STANDS_FOR.get(sign, "")] + [(" ", DIGIT if sign.isdigit() else MARK)])
    return columns


def restore(stretch: str, model: np.ndarray) -> str:
    """The most likely letters behind a stretch in lower case, by Viterbi over pairs of characters."""
    # Letters so far are linked, each to those before it: copying them at every step would take
    # time with the square of a long stretch.
    best = {(0, 0): (0.0, None)}
    for options in [*lattice(HELD.sub(r"\1\1\1", stretch)), [(" ", 0.0)]]:
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (p, text) in best.items():
            for letter, cost in options:
                if letter == "" or (letter == " " and b == 0):
                    key, q, now = (a, b), p + cost, text
                else:
                    c = _CODE_LIST[min(ord(letter), 0x250)]
                    key, q, now = (b, c), p + cost + model.item(a, b, c), (text, letter)
                if key not in step or step[key][0] < q:
                    step[key] = (q, now)
        best = step
    text, letters = max(best.values(), key=lambda found: found[0])[1], []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def likelihood(word: str, model: np.ndarray) -> float:
    """Log-probability of a word's letters."""
    c = codes(f"  {word} ")
    return float(model[c[:-2], c[1:-1], c[2:]].sum())


class TokenWords(dict):
    """The words behind each token, worked out once; emptied when it grows large.

    With ``only``, other words are left out.  These words are also held against a token
    with repeated letters one by one, for the most likely letters may leave out one too many.
    """

    def __init__(self, model: np.ndarray, only=None):
        super().__init__()
        self.model, self.only = model, only
        self.alike: dict[str, list[str]] = {}
        for word in only or ():
            self.alike.setdefault(TWICE.sub(r"\1", word), []).append(word)

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) > 300_000:
            self.clear()
        plain = token.lstrip("\"'(").rstrip(".,;:!?\"')")
        if plain.isalpha():
            words, hidden = {plain}, [plain] if TWICE.search(plain) else []
        else:
            words = set(WORDS.findall(token))
            # A sign at either end may be a letter or punctuation, so both are tried.
            hidden = [s for s in {token, *(m[0] for m in [CORE.search(token)] if m)} if PARTED.fullmatch(s) or DISGUISED.search(s)]
        for stretch in hidden:
            words.update(restore(stretch, self.model).split())
        if self.alike:
            words.update([w for word in words if TWICE.search(word) for w in self.typed_again(word)])
        value = self[token] = tuple(words if self.only is None else words & self.only)
        return value

    def typed_again(self, written: str) -> list[str]:
        """Those of the wanted words that are likelier than what is written, given that letters may repeat."""
        alike = [w for w in self.alike.get(TWICE.sub(r"\1", written), ()) if len(w) < len(written)]
        return [w for w in alike if likelihood(w, self.model) + AGAIN * (len(written) - len(w)) > likelihood(written, self.model)]


def spaced_out(text: str) -> Iterator[str]:
    """Stretches of single signs, as one and cut at wide gaps, with one space between signs."""
    for stretch in SPACED.findall(text):
        yield " ".join(stretch.split())
        yield from WIDE.split(stretch)


def restored_words(text: str | None, tokens: TokenWords) -> set[str]:
    """Different words of a whole text, those behind disguised spelling included."""
    text = (text or "").lower()
    return set().union(*map(tokens.__getitem__, {*text.split(), *spaced_out(text)}))


def word_evidence(docs: DataFrame, labels: DataFrame, model: np.ndarray, label: str = "toxic",
                  max_rows: int = MAX_TRAINING_ROWS) -> tuple[dict[str, float], float]:
    """The toxic share of each telling word, and that of texts without any.

    A share is the lower confidence bound over at most ``max_rows`` labelled
    documents, so that words seen a few times prove nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenWords(shared.value)
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for t, y in zip(batch.column("text"), batch.column("label").to_pylist()):
                words = restored_words(t.as_py(), tokens)
                words.add("")
                seen.update(words)
                if y:
                    toxic.update(words)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()),
                                              pa.array([toxic[w] for w in seen], pa.int64())], ["word", "n", "toxic"])

    sample = labelled_sample(docs, labels, label, max_rows)
    counts = sample.mapInArrow(run, "word string, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    # The plain share is above its lower bound, so this leaves out no telling word.
    rows = counts.where((F.col("toxic") >= TOXIC_SHARE * F.col("n")) | (F.col("word") == "")).where("n > 2 or word = ''").collect()
    base = next((r.toxic / r.n for r in rows if r.word == ""), 0.0)
    z = CONFIDENCE ** 2
    bound = lambda k, n: (k + z / 2 - CONFIDENCE * sqrt(k * (n - k) / n + z / 4)) / (n + z)
    return {r.word: b for r in rows if r.word and (b := bound(r.toxic, r.n)) >= max(TOXIC_SHARE, base)}, base


def score(docs: DataFrame, model: np.ndarray, evidence: dict[str, float], base: float) -> DataFrame:
    """``docs`` with the probability of toxicity in ``score``.

    Telling words count as independent witnesses.  Texts without any, empty and null
    ones included, score half the toxic share of the labelled documents.  A column
    already called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, evidence))
    kept = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, share = shared.value
        tokens = TokenWords(letters, only=share.keys())
        for batch in batches:
            out = np.empty(batch.num_rows)
            for k, t in enumerate(batch.column("text")):
                clean = 1 - min(base, 0.5) / 2
                for word in restored_words(t.as_py(), tokens):
                    clean *= 1 - share[word]
                out[k] = 1 - clean
            yield batch.append_column("score", pa.array(out))

    return kept.mapInArrow(run, kept.select("*", F.lit(0.0).alias("score")).schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    A fifth of the ids (crc32 a multiple of 5) is held out from training.
    """
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    model = character_model(docs)
    evidence, base = word_evidence(docs, labels.where(remainder("doc_id", 5) != 0), model)
    return score(docs, model, evidence, base).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
