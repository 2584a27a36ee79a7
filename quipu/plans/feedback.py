"""Jobs over the outcome feedback log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quipu.operators import feedback as FB
from quipu.session import new_run_dir, write_and_reload
from quipu.sources import schemas as S
from quipu.sources import tables
from quipu.sources.sinks import write_csv


def feedback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.accuracy(tables.load_feedback_log(spark, data_dir))


def feedback_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.distribution(tables.load_feedback_log(spark, data_dir))


def feedback_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.crosstab(tables.load_feedback_log(spark, data_dir))


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.retrain_signal(FB.accuracy(tables.load_feedback_log(spark, data_dir)))


def retrain_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.retrain_dataset(tables.load_feedback_log(spark, data_dir)).select(
        "id_evaluacion", "prediccion_sistema", "resultado_real", "correcto", "monto", "datos_cliente")


def feedback_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.accuracy_by_month(tables.load_feedback_log(spark, data_dir))


def feedback_drift_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accuracy of past decisions split by the predicted class."""
    return FB.accuracy_by_month_and_class(tables.load_feedback_log(spark, data_dir))


def accuracy_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early warning per predicted class, before accuracy over the whole log has fallen."""
    return FB.accuracy_alarms(tables.load_feedback_log(spark, data_dir))


def append_feedback(log_path: str, records: DataFrame) -> None:
    """Append records to the feedback-log table (union-all; nothing deduplicated)."""
    cols = [f.name for f in S.FEEDBACK_SCHEMA.fields]
    records.select(*cols).write.mode("append").parquet(log_path)


def new_log(spark: SparkSession, data_dir: str) -> str:
    """Start a log table in the work area from the current log; the input tables are never modified."""
    path = new_run_dir(spark, "feedback_log")
    tables.load_feedback_log(spark, data_dir).write.parquet(path)
    return path


def record_feedback(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Turn outcome submissions into log records and append them to a copy of the log.

    Without ``log_path`` the job starts a new log table in the work area from
    the current log, then appends; the input tables are never modified.
    """
    records = write_and_reload(
        FB.outcome_records(tables.read_table(spark, data_dir, "outcome_reports")),
        new_run_dir(spark, "record_feedback_records"))
    append_feedback(log_path or new_log(spark, data_dir), records)
    return records


def export_feedback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the log to CSV (header, quoted text) and return the export read back."""
    log = tables.load_feedback_log(spark, data_dir)
    path = out_dir or new_run_dir(spark, "export_feedback")
    return write_csv(log, path, S.FEEDBACK_SCHEMA, quote_all=True)

