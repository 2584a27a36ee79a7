"""A content-addressed web archive: payloads stored once, record headers kept exactly.

The archive is two tables.  ``payloads`` holds the bytes of each different payload,
compressed, under its SHA-256.  ``records`` holds the WARC header block of every
capture, byte for byte, with the address of its payload.  A join gives the original
records back, and every payload is checked against its address on the way.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.common import table
from quipu.session import new_run_dir

#: Smaller payloads are stored with each record's own response, never as a revisit.
MIN_REVISIT_BYTES = 0

HTTP_BLOCK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def header(page_id: int | None, url: str | None, date: str, n_bytes: int, sha1: str, refers_to: int | None, revisit: bool) -> bytes:
    """All bytes of a record up to its payload.  Line breaks in an address are escaped."""
    http = HTTP_BLOCK.format(n_bytes).encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    lines.append(f"WARC-Payload-Digest: sha1:{sha1}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if revisit else n_bytes)}"]
    return "\r\n".join([*lines, "", ""]).encode("utf-8", "replace") + http


def write_archive(pages: DataFrame, folder: str, date: str | None = None, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as an archive into a new folder.

    The record with the smallest page_id among equal payloads is the response and
    the others revisit it.  Null pages have an empty payload.  Repeated rows are
    repeated records; a record without an id revisits whenever another has one.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("address"), pa.array([pack(p.as_py()) for p in batch.column("payload")], pa.binary())], ["address", "packed"])

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("address"), pa.array([header(r["page_id"], r["url"], date, r["n_bytes"], base64.b32encode(bytes.fromhex(r["sha1"])).decode(), r["first_id"], r["revisit"])
                                                    for r in batch.to_pylist()], pa.binary())], ["address", "header"])

    addressed = pages.withColumn("address", F.sha2("payload", 256))
    # Copies within a task meet before the shuffle, so a payload that fills much of the web travels once per task.
    (addressed.select("address", "payload").mapInArrow(compress, "address string, packed binary")
     .dropDuplicates(["address"]).write.parquet(f"{folder}/payloads"))
    facts = addressed.select("page_id", "url", "address", F.sha1("payload").alias("sha1"), F.length("payload").cast("long").alias("n_bytes"))
    first = facts.groupBy("address").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("n_bytes") >= min_revisit_bytes) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    facts.join(first, "address").withColumn("revisit", revisit).mapInArrow(heads, "address string, header binary").write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(header, payload) of every record, the payload of revisits included.

    Raises if a payload does not match its address.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_up = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            payloads = [open_up(p.as_py()) for p in batch.column("packed")]
            for address, payload in zip(batch.column("address").to_pylist(), payloads):
                if hashlib.sha256(payload).hexdigest() != address:
                    raise ValueError(f"payload {address} is damaged")
            yield pa.RecordBatch.from_arrays([batch.column("header"), pa.array(payloads, pa.binary())], ["header", "payload"])

    records, payloads = (spark.read.parquet(f"{folder}/{part}") for part in ("records", "payloads"))
    return records.join(payloads, "address").select("address", "header", "packed").mapInArrow(unpack, "header binary, payload binary")


def record_facts(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, target_uri, parsed from the records read."""
    text = F.col("header").cast("string")
    field = lambda name, value: F.regexp_extract(text, rf"(?md)^{name}: {value}\r$", 1)
    number = lambda name: F.nullif(field(name, "<urn:page:(-?[0-9]+)>"), F.lit("")).cast("long")
    return records.select(
        number("WARC-Record-ID").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"), field("WARC-Type", "([a-z]+)").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"), field("WARC-Target-URI", "([^\r]*)").alias("target_uri"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    folder = new_run_dir(spark, "llm-archive")
    write_archive(table(spark, data_dir, "pages"), folder)
    return record_facts(read_archive(spark, folder)).drop("target_uri")
