"""Structured Streaming jobs over arriving files.

* decisions: applications -> hybrid decisions, once per id, each micro-batch in
  its own committed folder.
* regional decisions: applications -> hybrid decisions with region factors
  resolved again for every micro-batch, so each batch sees the factor
  sources (e.g. the case-count stream's per-region table) as they stand.
* request validation: scoring requests -> typed valid requests and a
  quarantine, two folders of one file sink.
* feedback metrics: running (prediction, outcome) counts; after each batch
  the counts, accuracy and retraining flag are published as a table.
* accuracy windows: accuracy of the decisions of each sliding four-week window,
  corrected after every batch however late an outcome comes.
* case counts: running counts per raw location; after each batch they are
  matched to the region dimension and published.

Decision streams look the ids of each batch up in a log of the ids decided before, so
a resubmission is dropped however late it comes, no late row is shut out, and no state
grows with the stream.  Request validation keeps the ids already seen in the
checkpointed state store, which Spark partitions by key across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quipu.operators import applications as A
from quipu.operators import feedback as FB
from quipu.operators import regions as R
from quipu.operators.model import ModelBundle
from quipu.plans.requests import parse_requests
from quipu.plans.scoring import regional_scores, score_prepared
from quipu.sources import schemas as S
from quipu.sources.tables import doubles_nan_to_null
from quipu.streaming.sinks import BatchTable, IdLog

STREAM_DECISION_COLUMNS = ["application_id", "received_at", "clase", "prediccion_numerica", "confianza",
                           "score_difuso", "interpretacion_difusa", "nota_decision"]


@dataclass
class StreamPaths:
    source: str        # folder the input files arrive in
    sink: str          # output folder
    checkpoint: str    # checkpoint folder of the query


def _source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """Files as they arrive; all that wait form one micro-batch unless the caller sets a number."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _decide_once(apps: DataFrame, paths: StreamPaths, decide: Callable[[DataFrame], DataFrame], available_now: bool) -> StreamingQuery:
    """Write ``decide(rows)`` for the rows of every micro-batch whose application is new.

    A replayed batch sees the ids of the batches before it only, so it gives the same rows
    again, and readers take one committed attempt.
    """
    table, seen = BatchTable(paths.sink), IdLog(f"{paths.sink}/ids", "application_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            new = seen.unseen(batch, batch_id)
            table.write(decide(new).withColumn("batch_id", F.lit(batch_id)), batch_id)
            seen.add(new, batch_id)
        finally:
            batch.unpersist()

    return _run(apps.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint), available_now)


def decision_stream(spark: SparkSession, paths: StreamPaths, schema: StructType, bundle: ModelBundle,
                    files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score arriving applications once per id; the model is loaded once per query."""
    apps = doubles_nan_to_null(_source(spark, paths.source, schema, files_per_batch))
    return _decide_once(apps, paths, lambda new: score_prepared(A.prepare_applications(new), bundle).select(*STREAM_DECISION_COLUMNS), available_now)


def regional_decision_stream(spark: SparkSession, paths: StreamPaths, schema: StructType, bundle: ModelBundle,
                             resolve: Callable[[DataFrame], DataFrame], files_per_batch: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Regional hybrid decisions on arriving applications, once per id.

    ``resolve`` adds ``region``, ``_covid`` and ``_anomalia`` to a batch of
    applications: ``published_factor_resolver`` (per-region counts committed
    by the case-count stream) or ``external_factors`` over the raw sources.
    It runs inside every micro-batch, so refreshed factors reach the next
    batch without a restart.  Each batch is written to its own committed folder of
    a ``BatchTable``, so a replayed batch never duplicates output.
    """
    apps = doubles_nan_to_null(_source(spark, paths.source, schema, files_per_batch))
    return _decide_once(apps, paths, lambda new: regional_scores(resolve(new), apps.columns, bundle), available_now)


def decisions_so_far(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    """Every committed decision of a stream, regional or not."""
    return BatchTable(paths.sink).all_batches(spark)


def published_factor_resolver(spark: SparkSession, case_paths: StreamPaths, offices: DataFrame,
                              latest: Callable[[], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A resolver for ``regional_decision_stream`` fed by the case-count stream.

    Each call reads the per-region table the case stream last committed (one
    row per region) instead of rescanning every case report, and ``latest()``
    for the current temperature anomaly.  Before the case stream's first
    batch every named region gets the no-match intensity.
    """
    empty = spark.createDataFrame([], "region string, intensity double")

    def resolve(batch: DataFrame) -> DataFrame:
        counts = latest_case_counts(spark, case_paths)
        return R.resolve_external_factors(batch, offices, counts if counts is not None else empty, latest())

    return resolve


def validated_requests(requests: DataFrame) -> DataFrame:
    """Parsed requests plus ``valid_final``: schema-valid and within the range rules."""
    parsed = parse_requests(requests)
    checked = A.validate_applications(parsed)
    return checked.withColumn("valid_final", F.col("valid") & F.col("valido"))


def request_validation_stream(spark: SparkSession, paths: StreamPaths, schema: StructType,
                              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Check arriving requests once per id and sort them into ``queue=valid`` and ``queue=quarantine``.

    Both folders belong to one sink with one commit log, so each request is parsed once
    and lands in exactly one of them.  Valid requests carry all their typed fields, ready
    to be scored; rejected ones carry their raw body and the reason.
    """
    reqs = _source(spark, paths.source, schema, files_per_batch).dropDuplicates(["request_id"])
    out = validated_requests(reqs).select(
        "request_id", "received_at", "endpoint", "departamento", "valid", "valid_final", "reason",
        F.when(~F.col("valid"), F.col("body")).alias("body"), *S.REQUEST_REQUIRED, *S.REQUEST_OPTIONAL,
        F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("queue"))
    writer = (out.writeStream.format("parquet").partitionBy("queue")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.sink).outputMode("append"))
    return _run(writer, available_now)


def feedback_metrics_stream(spark: SparkSession, paths: StreamPaths, schema: StructType,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running counts per (prediction, outcome); metrics published after every batch."""
    counts_table = BatchTable(f"{paths.sink}/counts")
    metrics_table = BatchTable(f"{paths.sink}/metrics")

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select("prediccion_sistema", "resultado_real", F.col("count").alias("n"))
        counts_table.write(counts, batch_id)
        agg = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                         F.coalesce(F.sum(F.when(F.col("prediccion_sistema") == F.col("resultado_real"),
                                                 F.col("n"))), F.lit(0)).alias("correctas"))
        acc = agg.select("total", "correctas", (F.col("total") - F.col("correctas")).alias("incorrectas"),
                         F.try_divide(F.lit(100.0) * F.col("correctas"), F.col("total").cast("double"))
                         .alias("accuracy"))
        metrics_table.write(FB.retrain_signal(acc).withColumn("batch_id", F.lit(batch_id)), batch_id)

    log = _source(spark, paths.source, schema, files_per_batch)
    counts = log.groupBy("prediccion_sistema", "resultado_real").count()
    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", paths.checkpoint))
    return _run(writer, available_now)


def latest_feedback_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    return BatchTable(f"{paths.sink}/counts").latest(spark)


def latest_feedback_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    return BatchTable(f"{paths.sink}/metrics").latest(spark)


def accuracy_window_stream(spark: SparkSession, paths: StreamPaths, schema: StructType, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Accuracy per sliding window of four weeks from each Monday, by the time of the decision.

    The state is two counts per window, so no watermark has to shut late outcomes out.
    """
    table = BatchTable(paths.sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.withColumn("accuracy", F.lit(100.0) * F.col("correctas") / F.col("total")), batch_id)

    monday = F.date_trunc("week", "fecha_evaluacion").cast("date")
    starts = F.explode(F.array(*[F.date_sub(monday, 7 * k) for k in range(4)]))
    counts = (_source(spark, paths.source, schema, files_per_batch).select(starts.alias("inicio"), "correcto")
              .groupBy("inicio").agg(F.count("*").alias("total"), F.count_if("correcto").alias("correctas")))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", paths.checkpoint), available_now)


def latest_accuracy_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    return BatchTable(paths.sink).latest(spark)


def case_count_stream(spark: SparkSession, paths: StreamPaths, schema: StructType, regions: DataFrame,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running case counts per raw location, matched to regions after every batch."""
    table = BatchTable(paths.sink)
    dims = regions.select("region", "position").cache()

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_location = batch.select("DEPARTAMENTO", F.col("count").alias("_n"))
        table.write(R.intensity_from_location_counts(per_location, dims).drop("position"), batch_id)

    cases = _source(spark, paths.source, schema, files_per_batch)
    counts = cases.where(F.col("DEPARTAMENTO").isNotNull()).groupBy("DEPARTAMENTO").count()
    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", paths.checkpoint))
    return _run(writer, available_now)


def latest_case_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame | None:
    return BatchTable(paths.sink).latest(spark)
