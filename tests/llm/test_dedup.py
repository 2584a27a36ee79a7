"""Near-duplicates and repeated passages against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from quipu.llm import repeated_passages, simhash_dedup
from quipu.llm.components import connected_components
from tests.llm.conftest import prose


def plain_simhash(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "one two", "A b C d", prose(1, 300), "Été ÉTÉ x y"])
def test_simhash(text):
    assert simhash_dedup.simhash(text.encode()) == plain_simhash(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
def test_every_near_pair_is_connected(spark, max_bits):
    r = random.Random(max_bits)
    prints = {r.getrandbits(64) for _ in range(60)}
    for x in list(prints):
        for _ in range(4):
            y = x
            for b in r.sample(range(64), r.randint(1, max_bits + 1)):
                y ^= 1 << b
            prints.add(y)
    prints = sorted(prints)
    group = {x: x for x in prints}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, x in enumerate(prints):
        for y in prints[:i]:
            if (x ^ y).bit_count() <= max_bits:
                group[root(x)] = root(y)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash_dedup.near_links(spark.createDataFrame([(signed(x),) for x in prints], "simhash long"), max_bits)
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits for a, b in links.collect())
    found = dict(connected_components(links).collect())
    pairs = {(root(x) == root(y)) == (found.get(signed(x), signed(x)) == found.get(signed(y), signed(y))) for x in prints for y in prints}
    assert pairs == {True}


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901), (901, 900), (7, 7)], "a long, b long"))
    found = dict(connected_components(links).collect())
    assert found == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_copies_share_a_component(odd_docs):
    rows = simhash_dedup.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[5].component_id == by_id[6].component_id == 5
    assert by_id[1].component_id == by_id[2].component_id == by_id[3].component_id == 1
    assert by_id[1].fingerprint == "0" * 16


def plain_removal(texts: list[bytes], m: int) -> list[np.ndarray]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - m + 1):
            seen[t[i:i + m]] = seen.get(t[i:i + m], 0) + 1
    out = []
    for t in texts:
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - m + 1):
            if seen[t[i:i + m]] > 1:
                hit[i:i + m] = True
        out.append(hit)
    return out


def test_removed_bytes(spark):
    shared = prose(77, 90)
    texts = [prose(i, 150) for i in range(12)]
    texts += [texts[0], texts[1][:500] + "!" + texts[1][500:], texts[2][:420], texts[2][100:499], "ab" * 500, "z" * 400, "z" * 401,
              *(prose(100 + i, 20 + i) + shared[i:] + prose(200 + i, 30) for i in range(8)), "é" * 399, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    raw = [(t or "").encode() for t in texts]
    for k, (text, hit) in enumerate(zip(raw, plain_removal(raw, repeated_passages.MATCH))):
        spans = int((np.diff(hit.astype(int), prepend=0) == 1).sum())
        assert (rows[k].n_bytes, rows[k].n_removed, rows[k].n_spans) == (len(text), hit.sum(), spans), k
        assert hashlib.sha256(rows[k].kept).digest() == hashlib.sha256(np.frombuffer(text, np.uint8)[~hit].tobytes()).digest()


def test_levels_merge_when_equal(spark):
    index = repeated_passages.SuffixIndex()
    batch = lambda k: spark.createDataFrame([(prose(k, 200).encode(),)], "text binary")
    found = [index.add(batch(k)).count() for k in (1, 2, 3, 1, 4)]
    assert found[:3] == [0, 0, 0] and found[3] > 0 and found[4] == 0
    assert sorted(index.levels) == [0, 2]


def test_long_texts_are_hashed_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "STRETCH", 700)
    monkeypatch.setattr(repeated_passages.Hashes, "powers", None)
    text = prose(5, 400).encode()
    starts = [at + int(f) + i for at, first, n, *_ in repeated_passages.sections(text) for f, c in zip(first, n) for i in range(c)]
    assert starts == list(range(len(text) - repeated_passages.MATCH + 1))
