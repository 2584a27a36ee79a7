"""Prepare a training corpus: keep good text, drop near-copies, hide personal data, balance, pack.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns batches of token pieces, ready to train on.  Stages are written
as Parquet in the shared work folder and read back, so a lost executor costs one
stage at most.

    spark-submit corpus_pipeline.py FOLDER_WITH_TABLES OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import domain_mixing, length_buckets, personal_data, quality_classifier, simhash_dedup
from quipu.llm.common import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = quality_classifier.fit(docs, table(spark, sf_dir, "labels"))
    scored = quality_classifier.score(docs, weights, "pipeline_quality")
    return scored.where(F.col("pipeline_quality") >= quality_classifier.GOOD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return simhash_dedup.one_of_each_group(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    clean = personal_data.sanitise(docs, report=False)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else clean


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each language has its share of the tokens."""
    return domain_mixing.mixed(docs, domain_mixing.reviewed_domains(docs, table(spark, sf_dir, "labels")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of pieces of near-equal length, with their tokens; ``row_id`` tells repeats of a document apart."""
    return length_buckets.in_batches(length_buckets.token_pieces(docs))


STAGES = [("quality classifier", keep_good), ("near duplicates", drop_near_copies), ("personal data", hide_personal_data),
          ("mixing", balance), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
