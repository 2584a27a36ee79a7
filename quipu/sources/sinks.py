"""Writers for exports: CSV with a header and RFC-4180 quoting, and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, schema: T.StructType | None = None,
              quote_all: bool = False) -> DataFrame:
    """Write ``df`` as CSV to a new folder and return the export read back with ``schema``."""
    opts = dict(CSV_OPTIONS)
    if quote_all:
        opts["quoteAll"] = "true"
    df.write.mode("errorifexists").options(**opts).csv(path)
    # Only an unquoted empty field is NULL; a quoted one is empty text.
    reader = df.sparkSession.read.options(**{**opts, "nullValue": "\u0000"})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_text_lines(df: DataFrame, path: str, partition_col: str) -> None:
    """Write the single string column besides ``partition_col`` as text, one folder per value."""
    df.write.mode("errorifexists").partitionBy(partition_col).text(path)
