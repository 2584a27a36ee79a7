"""Raw loan export files: repair the lines, then parse them by header name.

Lines arrive as raw bytes with their file name and line number.  Each line
is decoded on its own (UTF-8 when valid, else Latin-1), trimmed, stripped of
double quotes and of a leading byte-order mark.  Parsing splits on ';' and
binds every field to the column named in its file's header, so files with
reordered or extra columns parse correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.columns import strip_ws
from quipu.operators import loans as L
from quipu.operators.ranking import running_totals
from quipu.plans.loans import PREPARED_COLUMNS
from quipu.plans.regions import global_factors
from quipu.session import maybe_broadcast, new_run_dir, write_and_reload
from quipu.sources import schemas as S
from quipu.sources import tables
from quipu.sources.sinks import write_text_lines

# A plain decimal number; Java's own suffixes, as in 12.5d, are not numbers here.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOM = "\ufeff"  # byte-order mark, removed from the start of a file's first line


def repair_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line bytes) -> (file_name, line_no, text) clean UTF-8."""
    # The mark goes before decoding, as Latin-1 would make three letters of it.
    marked = (F.col("line_no") == 1) & (F.substring("line", 1, 3) == F.unhex(F.lit("EFBBBF")))
    raw = F.when(marked, F.expr("substring(line, 4)")).otherwise(F.col("line"))
    as_utf8 = raw.cast("string")
    text = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(raw, "ISO-8859-1"))
    without_mark = lambda t: F.when(F.col("line_no") == 1, F.regexp_replace(t, "^" + BOM, "")).otherwise(t)
    text = F.regexp_replace(strip_ws(without_mark(text)), '"', "")
    text = strip_ws(without_mark(text))
    return lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), text.alias("text"))


def repair_loan_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair every raw line and write one UTF-8 text folder per input file.

    Part files of a folder, taken in name order, hold the file's lines in order.
    """
    path = out_dir or new_run_dir(spark, "repair_loan_file")
    lines = tables.read_table(spark, data_dir, "loan_file_lines").dropDuplicates(["file_name", "line_no"])
    repaired = write_and_reload(repair_lines(lines), f"{path}/lines")
    # Range partitioning keeps each file's lines in order across part files and splits a
    # very large file over several tasks instead of sending it to one.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = repaired.repartitionByRange(n, "file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    write_text_lines(ordered.select("file_name", "text"), f"{path}/text", "file_name")
    return repaired


def parse_lines(repaired: DataFrame) -> DataFrame:
    """Typed 24-column loan rows from repaired lines, bound by each file's header."""
    headers = repaired.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("text"), ";").alias("_header"))
    missing = headers.select("file_name", F.array_except(
        F.array(*[F.lit(c) for c in S.LOAN_COLUMNS]), F.col("_header")).alias("_missing")) \
        .where(F.size("_missing") > 0)
    bad = missing.limit(1).collect()
    if bad:
        raise ValueError(f"loan file {bad[0].file_name} lacks columns: {', '.join(bad[0]._missing)}")
    body = repaired.where(F.col("line_no") > 1)
    no_header = F.raise_error(F.concat(F.lit("loan file without a header line: "), "file_name")).cast("array<string>")
    joined = (body.join(maybe_broadcast(headers), "file_name", "left")
              .withColumn("_header", F.coalesce("_header", no_header)).withColumn("_fields", F.split(F.col("text"), ";", -1)))
    cols = []
    for c, t in S.LOAN_COLUMN_TYPES.items():
        # The first column of that name counts.
        v = F.get("_fields", F.array_position("_header", F.lit(c)).cast("int") - 1)
        if t == "string":
            cols.append(F.when(v != "", v).alias(c))
        else:
            cols.append(F.when(strip_ws(v).rlike(NUMBER), strip_ws(v)).try_cast(S.spark_type(t)).alias(c))
    return joined.select("file_name", "line_no", *cols)


def parse_loan_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair and parse the loan export files; write the typed loan table."""
    path = out_dir or new_run_dir(spark, "parse_loan_file")
    lines = tables.read_table(spark, data_dir, "loan_file_lines").dropDuplicates(["file_name", "line_no"])
    repaired = write_and_reload(repair_lines(lines), f"{path}/repaired")
    return write_and_reload(parse_lines(repaired), f"{path}/loans")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line bytes) of the export files at ``path``.

    Large files are split; each block numbers its own lines and the blocks' sizes give the rest.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("line"))
    lines = write_and_reload(lines, new_run_dir(spark, "export_lines"))
    numbered = running_totals(lines, ["file_name"], ["at"], F.lit(1), "line_no", bucket_col="block")
    return numbered.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")


def prepare_export_lines(lines: DataFrame, factors: DataFrame, path: str) -> DataFrame:
    """Prepared loans from raw export lines, written to ``path`` with all columns.

    Of loans equal in all 24 columns, the one in the first file by name, then on the
    first line, stays.  ``path``/dedup_report counts the others.  A file that lacks one
    of the columns is an error.
    """
    repaired = write_and_reload(repair_lines(lines), f"{path}/repaired")
    loans = write_and_reload(parse_lines(repaired), f"{path}/loans")
    deduped = L.dedup_loans(loans.withColumn("loan_id", F.struct("file_name", "line_no")))
    deduped = write_and_reload(deduped.select("loan_id.*", *S.LOAN_COLUMNS), f"{path}/deduplicated")
    n_in, n_out = loans.count(), deduped.count()
    (lines.sparkSession.createDataFrame([(n_in, n_out, n_in - n_out)], "input_rows long, output_rows long, removed long")
     .write.parquet(f"{path}/dedup_report"))
    return write_and_reload(L.prepare_loans(deduped, factors), f"{path}/prepared")


def prepare_loan_exports(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """From raw export files to the prepared training table in one run.

    The lines come from the files at ``export_path`` or, without one, from the table of raw lines.
    """
    lines = (read_export_lines(spark, export_path) if export_path else
             tables.read_table(spark, data_dir, "loan_file_lines").dropDuplicates(["file_name", "line_no"]))
    prepared = prepare_export_lines(lines, global_factors(spark, data_dir), new_run_dir(spark, "prepare_loan_exports"))
    return prepared.select("file_name", "line_no", *[c for c in PREPARED_COLUMNS if c != "loan_id"])
