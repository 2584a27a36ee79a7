"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.session import new_run_dir, write_and_reload

#: A word is a run of characters other than ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    The written copy cuts the lineage: a lost executor costs one stage, not the
    whole job, and later plans see the table's true size.
    """
    return write_and_reload(df, new_run_dir(df.sparkSession, f"llm-{name}"))


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have, made from ``name``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``: a fold that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents.

    Rows are chosen by a hash of the id, so the choice depends neither on file
    layout nor on order.  Null ids and null labels are left out; an id labelled
    more than once takes its largest label.  Only the chosen ids, at most
    ``max_rows`` of them, are broadcast.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
