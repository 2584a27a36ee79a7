"""The numeric cores against plain versions of the same method, and the jobs over a small data folder."""

import hashlib
import itertools
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quipu.llm import (domain_mixing, personal_data, quality_classifier, quality_rules, repeated_passages, simhash_dedup,
                       toxicity, web_archive)
from tests.llm.conftest import prose


@pytest.mark.parametrize("token", ["b4d", "p.u.g", "1d10t", "baad", "a$$", "t e n", "w0oo", "_l33t"])
def test_restored_letters_are_the_likeliest_of_all(token):
    model = np.log(np.random.default_rng(len(token)).dirichlet(np.ones(toxicity.ALPHABET), (toxicity.ALPHABET,) * 2))
    best = None
    for choice in itertools.product(*toxicity.lattice(token), [(" ", 0.0)]):
        total, written = 0.0, "  "
        for letter, cost in choice:
            total += cost
            # A gap at the start of a text or after another gap changes nothing.
            if letter and not (letter == " " and toxicity.codes(written[-1])[0] == 0):
                written += letter
                total += model[tuple(toxicity.codes(written[-3:]))]
        if best is None or total > best[0]:
            best = total, written.strip()
    assert toxicity.restore(token, model) == best[1]


def test_weights_equal_a_plain_loop():
    r = np.random.default_rng(5)
    rows = [(np.sort(r.choice(32, 6, replace=False)).astype(np.int32), r.random(6).astype(np.float32), int(r.random() < 0.4)) for _ in range(60)]
    alpha, beta, l1, l2 = 0.5, 1.0, 0.05, 0.1
    z, n = [0.0] * 32, [0.0] * 32

    def weight(i):
        return 0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for _ in range(2):
        for index, value, label in rows:
            w = {int(i): weight(i) for i in index}
            p = 1 / (1 + math.exp(-sum(w[int(i)] * float(v) for i, v in zip(index, value))))
            for i, v in zip(index, value):
                g = (p - label) * float(v)
                z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * w[int(i)]
                n[i] += g * g
    got = quality_classifier.train_ftrl(rows, bits=5, passes=2, alpha=alpha, beta=beta, l1=l1, l2=l2)
    assert np.allclose(got, [weight(i) for i in range(32)], atol=1e-5) and np.abs(got).max() > 0.1


def test_rates_are_the_least_squares_solution(spark):
    """Two domains: what non-negative rates can reach is the cone between the two purest documents."""
    share, tokens = np.linspace(0.4, 0.7, 13), np.arange(13) * 10 + 50
    rows = spark.createDataFrame([(int(t), 1, [float(s), float(1 - s)]) for s, t in zip(share, tokens)], "tokens long, copies long, posterior array<double>")
    p = np.stack([share, 1 - share], 1)
    scale = np.sqrt((tokens[:, None] * p * p).sum(0))
    for target in ([900.0, 600.0], [1400.0, 100.0], [100.0, 1400.0]):
        rate, reached = domain_mixing.fit_rates(rows, target)
        own = np.array([r.rate for r in rows.select(rate.alias("rate"), "tokens").orderBy("tokens").collect()])
        assert (own >= 0).all() and np.allclose((own * tokens) @ p, reached)
        error = lambda totals: np.linalg.norm((totals - np.array(target)) / scale)
        onto = lambda ray: ray * max(0.0, (ray / scale ** 2) @ target / ((ray / scale ** 2) @ ray))
        if share[0] <= target[0] / sum(target) <= share[-1]:
            assert np.allclose(reached, target, atol=domain_mixing.TOLERANCE * sum(target))
        else:
            best = min(error(onto(ray)) for ray in (p[0], p[-1]))
            assert best * 0.9999 <= error(np.array(reached)) <= best * (1 + domain_mixing.PROGRESS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with made-up documents: one in four junk, one in five rude, some copied, one null."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [f"{prose(i, 90)}{' ## %%' * 60 * (i % 4 == 0)}{' blorgface' * (i % 5 == 0)}" for i in range(120)]
    texts += [texts[1], texts[2] + " end", prose(900, 100) + texts[3], None, ""]
    docs = [(i, t, "en", "abc"[i % 3]) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, f"https://site.example/{i}", html) for i, html in enumerate(["<p>é</p>", "<p>b</p>", "<p>é</p>", None, "", "<p>é</p>"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path, dict(enumerate(texts))


@pytest.mark.parametrize("job, folds, fold, limit, truth", [
    (toxicity.toxicity_scores, 5, 0, 0.5, lambda i: i % 5 == 0), (quality_classifier.quality_scores, 4, 2, 0.7, lambda i: i % 4 > 0)])
def test_scores_name_the_rows_held_out(spark, folder, job, folds, fold, limit, truth):
    path, texts = folder
    rows = job(spark, path).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= limit) for r in rows)
    unseen = [r.predicted == truth(r.doc_id) for r in rows if r.held_out and r.doc_id < 120]
    assert len(unseen) > 10 and np.mean(unseen) > 0.9


def test_groups_of_near_copies(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicate_documents(spark, path).collect()}
    assert set(rows) == set(texts) and all(len(r.fingerprint) == 16 for r in rows.values())
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    group = {i: i for i in texts}
    for _ in texts:
        joined = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
        if joined == group:
            break
        group = joined
    assert {i: r.component_id for i, r in rows.items()} == group and group[120] == 1 and group[124] == 123


def test_bytes_that_stay(spark, folder):
    path, texts = folder
    raw, n = {i: (t or "").encode() for i, t in texts.items()}, repeated_passages.MATCH
    starts = {}
    for i, t in raw.items():
        for at in range(len(t) - n + 1):
            starts.setdefault(t[at:at + n], []).append((i, at))
    gone = {i: np.zeros(len(t), bool) for i, t in raw.items()}
    for places in starts.values():
        for i, at in places if len(places) > 1 else []:
            gone[i][at:at + n] = True
    rows = repeated_passages.documents_without_repeats(spark, path).collect()
    assert len(rows) == len(texts) and sum(r.n_removed > 0 for r in rows) >= 6
    for r in rows:
        out, text = gone[r.doc_id], raw[r.doc_id]
        kept = bytes(b for b, g in zip(text, out) if not g)
        spans = int((np.diff(out.astype(int), prepend=0) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), int(out.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_pages_refer_to_the_first_of_their_kind(spark, folder):
    rows = web_archive.archived_pages(spark, folder[0]).orderBy("page_id").collect()
    assert [(r.payload_bytes, r.record_type, r.refers_to) for r in rows] == [
        (9, "response", None), (8, "response", None), (9, "revisit", 0), (0, "response", None), (0, "revisit", 3), (9, "revisit", 0)]
    assert len({r.payload_digest for r in rows}) == 3 and all(len(r.payload_digest) == 32 for r in rows)


def test_rules_keep_nothing_that_fails_the_base(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in quality_rules.judged_documents(spark, path).collect()}
    assert set(rows) == set(texts)
    for i, r in rows.items():
        assert r.n_words == len((texts[i] or "").split()) and not (r.base_failed and r.kept)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_share_of_a_term_that_stands_by_an_address(spark):
    """People and addresses made up for the test; a name counts only if most of its places are by the address."""
    rows = [f"{prose(i, 30)} Zebulon at zeb@mail.example {prose(50 + i, 30)}" for i in range(6)] + ["Zebulon alone"] * 2
    rows += [f"{prose(i + 200, 30)} Common at com@mail.example {prose(250 + i, 30)}" for i in range(6)] + ["Common alone"] * 60
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.term: r.share for r in personal_data.disclosing_terms(docs).where(F.col("entity").isNotNull()).collect()}
    assert found[personal_data.term_hash("zebulon")] == pytest.approx(6 / 8) and personal_data.term_hash("common") not in found
