"""Every operator and pipeline stage on awkward rows and on empty tables."""

import pytest

import corpus_pipeline
from quipu.llm import (domain_mixing, length_buckets, personal_data, pivot_search, quality_classifier, quality_rules,
                       repeated_passages, simhash_dedup, toxicity, web_archive)
from quipu.session import new_run_dir
from tests.llm.conftest import prose


def scored_toxicity(docs, labels):
    model = toxicity.character_model(docs)
    return toxicity.score(docs, model, *toxicity.word_evidence(docs, labels, model))


OPERATORS = {
    "near duplicates": lambda d, l: simhash_dedup.near_duplicates(d), "toxicity": scored_toxicity,
    "rules": lambda d, l: quality_rules.judge(d), "personal data": lambda d, l: personal_data.sanitise(d),
    "repeats": lambda d, l: repeated_passages.without_repeats(d),
    "quality": lambda d, l: quality_classifier.score(d, quality_classifier.fit(d, l)),
    "token counts": lambda d, l: length_buckets.token_counts(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(name, odd_docs, labels):
    assert len(OPERATORS[name](odd_docs, labels).collect()) == odd_docs.count()
    assert OPERATORS[name](odd_docs.where("false"), labels.where("false")).collect() == []


def test_mixing(odd_docs, labels):
    reviewed = domain_mixing.reviewed_domains(odd_docs, labels)
    assert domain_mixing.mix(odd_docs, reviewed).selectExpr("count(distinct doc_id)").head()[0] == 9
    assert domain_mixing.mix(odd_docs.where("false"), reviewed.where("false")).collect() == []


def test_empty_archive_and_search(spark):
    folder = new_run_dir(spark, "test-archive")
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archive.read_archive(spark, folder).collect() == []
    vectors = pivot_search.quantised(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert pivot_search.top_products(vectors, vectors).collect() == []


def test_pipeline_stages(spark, odd_docs, labels):
    folder = new_run_dir(spark, "test-tables")
    labels.write.parquet(folder + "/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, odd_docs, folder)
        out.collect()
        assert stage(spark, odd_docs.where("false"), folder).collect() == [], name
        if name != "packing":
            assert out.columns == odd_docs.columns, name


def test_one_of_each_group_stays(spark, odd_docs):
    kept = [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, odd_docs, "").collect()]
    assert sorted(kept, key=str) == sorted([1, 4, 5, 7, 8, None, 10], key=str)


def test_one_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    a, b, c, d = (prose(seed, 100) for seed in range(4))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, c), (None, c), (None, d), (None, d)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)
