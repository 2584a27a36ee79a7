"""Lexical search and the neighbour graph against brute force."""

import math
import re
from collections import Counter

import numpy as np

from quipu.llm import lexical_search, neighbour_graph
from tests.llm.conftest import prose

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """Every document scored for every query, word by word."""
    bags = [(i, words(t)) for i, t in docs]
    n_docs, n_words = sum(bool(w) for _, w in bags), sum(len(w) for _, w in bags)
    df = Counter(t for _, w in bags for t in set(w))
    out = []
    for item, text in items:
        hits = []
        for doc, own in bags:
            tf, m = Counter(own), 100 - 90 + (90 * len(own) * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * tf[t]) // (1000 * tf[t] + 8 * m)) for t in set(words(text)))
            if score > 0 and doc is not None:
                hits.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(hits)[:top], 1)]
    return out


def test_lexical_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CLASS_STEP", 7)
    monkeypatch.setattr(lexical_search, "WORD_STEP", 11)
    docs = [(i, prose(i % 90, 5 + i % 70)) for i in range(200)] + [(300 + i, "Copy of THE and 42 é É") for i in range(40)]
    docs += [(500, None), (501, ""), (502, " \n"), (None, "the copy of"), (503, prose(3, 30_000)), (7, prose(7, 12)), (7, prose(7, 12)), (504, "\x00the\x85")]
    items = [(1, "copy THE of of"), (2, None), (3, "zz-unknown"), (4, docs[3][1]), (5, "é É 42"), (6, prose(50, 60)), (-7, "and\x00the")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n long").repartition(5)
    got = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    want = sorted(ranked(docs, items, 10))
    assert sorted(map(tuple, got)) == want
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 2)
    again = lexical_search.search(frame, spark.createDataFrame(items + items[:1], "item_id long, text string"), 10).collect()
    assert sorted(map(tuple, again)) == want


def test_lexical_search_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search(empty, items).collect() == []
    assert lexical_search.search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.where("false")).collect() == []


def cosines(x, q):
    return x @ q / np.sqrt((x * x).sum(1)) / math.sqrt(q @ q)


def test_graph_search_finds_nearly_all(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(3_000, 48)).astype(np.float32)
    x[100:160] = x[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 48), (5100, [float("nan")] * 48), (5150, [None] * 48), (5200, []), (None, x[0].tolist()), rows[50], rows[51]]
    vectors = spark.createDataFrame([(*v, 1) for v in rows + odd], "vec_id long, embedding array<float>, node int")
    index = neighbour_graph.build(vectors)
    got = {}
    for h in neighbour_graph.search(vectors.where("vec_id % 50 = 0"), index).orderBy("query_id", "rank").collect():
        got.setdefault(h.query_id, []).append((h.vec_id, h.score))
    assert sorted(got) == list(range(0, 3000, 50))
    x, hits = x.astype(float), 0
    for q, found in got.items():
        score = cosines(x, x[q])
        order = [i for i in np.lexsort((np.arange(len(x)), -score.round(12))) if i != q][:5]
        assert len(found) == 5 and all(abs(score[i] - s) < 1e-12 for i, s in found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        hits += len({i for i, _ in found} & set(order))
    assert hits / (5 * len(got)) >= 0.95
    assert [i for i, _ in got[100]] == [101, 102, 103, 104, 105] and [i for i, _ in got[150]] == [100, 101, 102, 103, 104]


def test_graph_search_with_few_vectors_and_other_lengths(spark):
    schema = "vec_id long, embedding array<float>"
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0])], schema)
    asked = spark.createDataFrame([(0, [1.0, 0.0]), (9, [0.0, 3.0, 4.0])], schema)
    got = [tuple(r) for r in neighbour_graph.search(asked, neighbour_graph.build(vectors)).orderBy("query_id", "rank").collect()]
    assert [g[:3] for g in got] == [(0, 1, 2), (0, 2, 1), (9, 1, 1), (9, 2, 0), (9, 3, 2)]
    assert np.allclose([g[3] for g in got], [1, 0.5**0.5, 0.6 * 0.5**0.5, 0, 0])
    assert neighbour_graph.search(asked, neighbour_graph.build(vectors.where("false"))).collect() == []
    assert neighbour_graph.search(asked.where("false"), neighbour_graph.build(vectors)).collect() == []
