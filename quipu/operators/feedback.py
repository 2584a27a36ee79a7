"""Outcome feedback: accuracy, distributions, cross-tab and the retraining signal.

Every metric is a single partial + final aggregate over the log; the
cross-tab pivots the at most (classes x classes) counts, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quipu.functions.columns import recode, strip_ws
from quipu.sources.schemas import HIGH, LOW, MEDIUM, RISK_CLASSES

RETRAIN_MIN_ROWS = 50
RETRAIN_BELOW_ACCURACY = 75.0
# Menu codes of console submissions and the class each stands for; anything else is LOW.
CONSOLE_CODES = {"1": LOW, "2": MEDIUM, "3": HIGH}


def accuracy(log: DataFrame) -> DataFrame:
    """One row: total, correct, incorrect and accuracy % (NULL for an empty log)."""
    agg = log.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("correcto")).alias("correctas"))
    return agg.select(
        "total", "correctas", (F.col("total") - F.col("correctas")).alias("incorrectas"),
        F.try_divide(F.lit(100.0) * F.col("correctas"), F.col("total").cast("double")).alias("accuracy"))


def retrain_signal(acc: DataFrame, min_rows: int = RETRAIN_MIN_ROWS,
                   below: float = RETRAIN_BELOW_ACCURACY) -> DataFrame:
    """``reentrenar`` = at least ``min_rows`` rows and accuracy strictly below ``below``."""
    flag = (F.col("total") >= F.lit(min_rows)) & F.coalesce(F.col("accuracy") < F.lit(below), F.lit(False))
    return acc.select(flag.alias("reentrenar"), "total", "accuracy")


def distribution(log: DataFrame, col: str = "resultado_real") -> DataFrame:
    counts = log.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = log.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"))


def crosstab(log: DataFrame, pred: str = "prediccion_sistema", real: str = "resultado_real",
             classes: list[str] = sorted(RISK_CLASSES), margin: str = "All") -> DataFrame:
    """Predicted-by-real counts with row and column totals ('All')."""
    pair_counts = log.groupBy(pred, real).agg(F.count(F.lit(1)).alias("_n"))
    cells = [F.coalesce(F.sum(F.when(F.col(real) == F.lit(c), F.col("_n"))), F.lit(0)).alias(c)
             for c in classes]
    cells.append(F.coalesce(F.sum("_n"), F.lit(0)).alias(margin))
    # A plain aggregate has its row even when the log is empty.
    total = pair_counts.agg(*cells).select(F.lit(margin).alias(pred), *classes, margin)
    return pair_counts.groupBy(pred).agg(*cells).unionByName(total).select(
        pred, *[F.col(c).cast("long") for c in [*classes, margin]])


def accuracy_by_month(log: DataFrame) -> DataFrame:
    mes = F.trunc(F.col("fecha_feedback"), "month").cast("date")
    agg = log.groupBy(mes.alias("mes")).agg(F.count(F.lit(1)).alias("total"),
                                            F.count_if(F.col("correcto")).alias("correctas"))
    return agg.withColumn("accuracy", F.lit(100.0) * F.col("correctas") / F.col("total"))


def accuracy_by_month_and_class(log: DataFrame) -> DataFrame:
    """Accuracy per feedback month and predicted class, to see which class drifts first."""
    mes = F.trunc(F.col("fecha_feedback"), "month").cast("date")
    agg = log.groupBy(mes.alias("mes"), "prediccion_sistema").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("correcto")).alias("correctas"))
    return agg.withColumn("accuracy", F.lit(100.0) * F.col("correctas") / F.col("total"))


def retrain_dataset(log: DataFrame, min_rows: int = RETRAIN_MIN_ROWS) -> DataFrame:
    """The whole log when it holds at least ``min_rows`` rows, else no rows."""
    n = log.agg(F.count(F.lit(1)).alias("_rows"))
    return log.crossJoin(F.broadcast(n)).where(F.col("_rows") >= F.lit(min_rows)).drop("_rows")


def outcome_records(reports: DataFrame) -> DataFrame:
    """Feedback-log records from outcome submissions (console codes or API class names)."""
    console = F.col("channel") == F.lit("console")

    def decode(c: str):
        mapped = recode(strip_ws(F.col(c)), CONSOLE_CODES, LOW)
        return F.when(console, mapped).otherwise(F.col(c))

    pred, real = decode("prediccion"), decode("resultado")
    manual_id = F.concat(F.lit("MANUAL_"), F.date_format("submitted_at", "yyyyMMddHHmmss"))
    ident = F.when(F.col("id_evaluacion").isNull() | (F.col("id_evaluacion") == ""), manual_id) \
             .otherwise(F.col("id_evaluacion"))
    ts = F.col("submitted_at").cast("timestamp_ntz")
    return reports.select(
        "submission_id", ident.alias("id_evaluacion"),
        F.coalesce(F.col("fecha_evaluacion").cast("timestamp_ntz"), ts).alias("fecha_evaluacion"),
        ts.alias("fecha_feedback"),
        pred.alias("prediccion_sistema"), real.alias("resultado_real"),
        (pred == real).alias("correcto"),
        F.coalesce(F.col("monto"), F.lit(0.0)).alias("monto"),
        F.coalesce(F.col("score_difuso"), F.lit(0.0)).alias("score_difuso"),
        F.coalesce(F.col("confianza"), F.lit(0.0)).alias("confianza"),
        F.coalesce(F.col("datos_entrada"), F.lit("{}")).alias("datos_cliente"))


#: An error adds 3 quarters to a class's level and a hit takes 1, so that it climbs only below 75% accuracy.
ALARM_QUARTERS = 40


def accuracy_alarms(log: DataFrame) -> DataFrame:
    """Per predicted class and month: how far errors have piled up, and alarms when they reach ten.

    A class's level runs through all its rows in order of time and never falls below 0.  It
    equals the running total less the lowest total so far, so days are summed in parallel
    and one small table of days carries the level from one to the next.
    """
    day = ["prediccion_sistema", "_dia"]
    rows = log.select("prediccion_sistema", "fecha_feedback", "correcto", F.to_date("fecha_feedback").alias("_dia"),
                      F.when(F.col("correcto"), -1).otherwise(3).alias("_step"))
    order = Window.partitionBy(*day).orderBy("fecha_feedback", F.desc("correcto")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_sum", F.sum("_step").over(order)).withColumn("_low", F.min("_sum").over(order)).withColumn("_at", F.count("*").over(order))
    days = rows.groupBy(*day).agg(F.sum("_step").alias("_total"), F.min("_sum").alias("_lowest"))
    earlier = Window.partitionBy("prediccion_sistema").orderBy("_dia").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    entering = F.col("_before") - F.least(F.lit(0), F.min(F.col("_before") + F.col("_lowest")).over(earlier))
    days = days.select(*day, entering.alias("_entering"))
    level = F.greatest(F.col("_entering") + F.col("_sum"), F.col("_sum") - F.col("_low"))
    rows = rows.join(days, day).withColumn("_level", level)
    alarm = (F.col("_step") > 0) & F.col("_level").between(ALARM_QUARTERS, ALARM_QUARTERS + 2)
    return rows.groupBy("prediccion_sistema", F.trunc("_dia", "month").alias("mes")).agg(
        F.count("*").alias("n"), (F.max("_level") / 4).alias("nivel_max"), (F.max_by("_level", F.struct("_dia", "_at")) / 4).alias("nivel_final"),
        F.count_if(alarm).alias("alarmas"), F.min(F.when(alarm, F.col("fecha_feedback"))).alias("primera_alarma"))
