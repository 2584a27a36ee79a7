"""Archive, packing, mixing and search."""

import base64
import hashlib
import itertools

import numpy as np
import pytest

from pyspark.sql import functions as F

from quipu.llm import domain_mixing, length_buckets, pivot_search, web_archive
from quipu.session import new_run_dir
from tests.llm.conftest import prose


def test_archive_gives_every_page_back(spark):
    pages = [(3, "http://a.example/", "<p>é</p>"), (1, "http://b.example/", "<p>é</p>"), (2, None, None), (9, "x\r\nWARC-Type: evil", ""), (4, "u", "WARC/1.1\r\n" * 3)]
    folder = new_run_dir(spark, "test-archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, date="2024-01-01T00:00:00Z")
    assert spark.read.parquet(folder + "/payloads").count() == 3
    records = web_archive.read_archive(spark, folder)
    rows = {r.page_id: r for r in web_archive.record_facts(records).collect()}
    first = {3: 1, 9: 2}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        r = rows[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", first[page_id]) if page_id in first else ("response", None))
    assert {bytes(r.payload) for r in records.collect()} == {(h or "").encode() for _, _, h in pages}


def test_damaged_payload_is_noticed(spark):
    folder = new_run_dir(spark, "test-archive")
    web_archive.write_archive(spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], "page_id long, url string, html string"), folder)
    rows = spark.read.parquet(folder + "/payloads").collect()
    swapped = spark.createDataFrame([(rows[0].address, rows[1].packed), (rows[1].address, rows[0].packed)], "address string, packed binary")
    other = new_run_dir(spark, "test-archive")
    swapped.write.parquet(other + "/payloads")
    spark.read.parquet(folder + "/records").write.parquet(other + "/records")
    with pytest.raises(Exception, match="damaged"):
        web_archive.read_archive(spark, other).collect()


@pytest.mark.parametrize("buckets", range(1, 8))
def test_boundaries_waste_least(buckets):
    histogram = {1: 5, 2: 1, 5: 3, 9: 2, 10: 7, 30: 1}
    waste = lambda bounds: sum((min(b for b in bounds if b >= n) - n) * k for n, k in histogram.items())
    best = min(waste({*c, 30}) for c in itertools.combinations(histogram, min(buckets, 6) - 1))
    assert waste(length_buckets.best_boundaries(histogram, buckets)) == best


def test_every_token_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(length_buckets, "PIECES_PER_SLOT", 40)
    counts = [(i, (i * 37) % 300) for i in range(200)] + [(900, 10_000), (901, None), (902, 0)]
    rows = length_buckets.pack(spark.createDataFrame(counts, "doc_id long, n_tokens long"), context=256, buckets=4, batch_tokens=1024).collect()
    total = {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        assert r.n_tokens <= r.bucket_length <= 256
    assert total == {i: n for i, n in counts if n}
    batches = {}
    for r in rows:
        batches.setdefault((r.bucket_length, r.batch_id), []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and len(s) * length <= 1024 for (length, _), s in batches.items())
    for length in {k[0] for k in batches}:
        assert sum(len(s) < 1024 // length for (own, _), s in batches.items() if own == length) <= 1


def test_texts_come_back_from_packed_tokens(spark):
    texts = [(1, prose(1, 60_000)), (2, None), (3, ""), (4, "a" * 300 + " é\n\n  😀 x"), (5, prose(5, 300)), (5, prose(5, 300)), (5, "other"), (None, "no id")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    encoding = length_buckets.encoder(docs, None)()
    rows = length_buckets.in_batches(length_buckets.token_pieces(docs, context=512), context=512).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert len(r.tokens) == r.n_tokens <= r.bucket_length
        found.setdefault((r.doc_id, r.row_id), []).extend(r.tokens)
    assert sorted((str(i), encoding.decode(t)) for (i, _), t in found.items()) == sorted((str(i), t) for i, t in texts if t)


def test_token_counts_of_long_texts(spark):
    rows = [(1, prose(1, 60_000)), (2, None), (3, ""), (4, "a" * 300)]
    n = dict(length_buckets.token_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert n[2] == n[3] == 0 and n[1] > 60_000 and n[4] > 0


def test_search_is_exact(spark):
    r = np.random.default_rng(1)
    x = np.concatenate([r.normal(size=(300, 8)), np.ones((20, 8)) * 0.3]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, [None] * 8), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8)]
    vectors = pivot_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted(map(tuple, pivot_search.top_products(vectors.where("vec_id % 50 = 0 or vec_id = 305"), vectors).collect()))
    q = np.floor(x.astype(float) * 256)
    want = []
    for k in [*range(0, 320, 50), 305]:
        scores = q @ q[k]
        order = [j for j in np.lexsort((np.arange(320), -scores)) if j != k][:5]
        want += [(k, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(order)]
    assert got == sorted(want)


def test_search_skips_groups_that_cannot_win(spark):
    """Vectors in tight, distant clusters: a query needs few of the groups and still finds the true best."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * 40
    x = np.floor((centres[np.arange(600) % 12] + rng.normal(size=(600, 8))) * 256).astype(int)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vec array<long>")
    anchor = x[:12].astype(float)
    placed = pivot_search.with_pivots(vectors, anchor)
    each = lambda reduce: F.array(*[reduce(F.col("far")[i]) for i in range(12)])
    groups = placed.groupBy("cell").agg(F.max("norm").alias("longest"), each(F.min).alias("least"), each(F.max).alias("most")).collect()
    asked = pivot_search.with_promise(placed.where("vec_id % 50 = 0"), groups)
    found = pivot_search.best_in_groups(asked.withColumn("cell", F.col("first")), placed, {g.cell: 600 for g in groups}, 5)
    assert pivot_search.still_promising(asked, found, 5).count() < 12 * 11 / 4
    got = {(r.query_id, r["rank"]): r.score for r in pivot_search.top_products(vectors.where("vec_id % 50 = 0"), vectors).collect()}
    assert got == {(k, n + 1): s for k in range(0, 600, 50) for n, s in enumerate(sorted((int(x[j] @ x[k]) for j in range(600) if j != k), reverse=True)[:5])}


def test_mix_without_a_domain_and_with_only_one(spark):
    docs = spark.createDataFrame([(i, prose(i, 80, lang), lang) for i, lang in enumerate(["en"] * 30 + ["de"] * 30)], "doc_id long, text string, lang string")
    labelled = docs.selectExpr("doc_id", "lang as domain")
    shares = {r.domain: r.reached for r in domain_mixing.reached_shares(domain_mixing.mix(docs, labelled, {"en": 1.0, "de": 0.0}), {"en": 1.0, "de": 0.0}).collect()}
    assert shares["en"] > 0.99 and shares["de"] < 0.01
    assert all(r.rate >= 0.99 for r in domain_mixing.mix(docs, labelled, {"en": 1.0}).collect())


def test_mix_comes_as_near_as_it_can(spark, caplog):
    """All documents are half one language, half the other, so no rates can favour one; the miss is reported."""
    docs = spark.createDataFrame([(i, prose(i, 80, "en") + " " + prose(i, 80, "de")) for i in range(40)], "doc_id long, text string")
    labelled = docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 'en', 'de') as domain").where("false")
    plan = domain_mixing.mix(docs, labelled, {"en": 0.9, "de": 0.1})
    shares = {r.domain: r.reached for r in domain_mixing.reached_shares(plan, {"en": 0.9, "de": 0.1}).collect()}
    assert shares["en"] == pytest.approx(0.5) and "miss" in caplog.text


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 60 + i % 50, lang), lang) for i, lang in enumerate(["en"] * 200 + ["de"] * 60 + ["fr"] * 40)]
    rows += [(900, prose(1, 100, "en") + " " + prose(2, 100, "de"), None), (901, None, None), (902, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    targets = {"en": 0.5, "de": 0.25, "fr": 0.25}
    plan = domain_mixing.mix(docs, docs.selectExpr("doc_id", "lang as domain").where("doc_id < 900"), targets).collect()
    assert len(plan) == len(rows) and all(r.rate >= 0 and abs(r.repeats - r.rate) < 1 for r in plan)
    got = sum(np.array(r.posterior) * r.tokens * r.rate for r in plan)
    assert np.allclose(got / got.sum(), list(targets.values()), atol=0.01)
    assert all(r.repeats >= 1 for r in plan if r.tokens)
