"""Hold-out evaluation of a binary classifier from (actual, predicted) counts.

Everything derives from the four-cell confusion table, so the test rows are
scanned once; ROC AUC uses the distributed rank sum in ``ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = [0, 1]


def confusion(df: DataFrame, actual: str = "label", predicted: str = "prediccion") -> DataFrame:
    """Four rows (actual, predicted) with counts, zeros included."""
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"),
                        F.col(predicted).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    cells = spark.createDataFrame([(a, p) for a in LABELS for p in LABELS], "actual int, predicted int")
    return cells.join(counts, ["actual", "predicted"], "left") \
                .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def _cells(conf: DataFrame) -> DataFrame:
    """One row with tp/fp/fn/tn for label 1 (names n_<actual><predicted>)."""
    return conf.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n")))
                      .alias(f"n{a}{p}") for a in LABELS for p in LABELS])


def _div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def per_class(conf: DataFrame) -> DataFrame:
    """Per label: precision, recall, F1 (0/0 as 0) and support."""
    c = _cells(conf)
    rows = []
    for k in LABELS:
        o = 1 - k
        tp, fp, fn = F.col(f"n{k}{k}"), F.col(f"n{o}{k}"), F.col(f"n{k}{o}")
        prec, rec = _div(tp, tp + fp), _div(tp, tp + fn)
        rows.append(c.select(F.lit(str(k)).alias("clase"), prec.alias("precision"), rec.alias("recall"),
                             _div(F.lit(2.0) * prec * rec, prec + rec).alias("f1"),
                             (tp + fn).cast("long").alias("support")))
    return rows[0].unionByName(rows[1])


def classification_report(conf: DataFrame) -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg'."""
    pc = per_class(conf)
    tot = pc.agg(
        F.sum("support").alias("_n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    c = _cells(conf)
    acc = _div(F.col("n00") + F.col("n11"), F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11"))
    accuracy = c.crossJoin(tot).select(F.lit("accuracy").alias("clase"), F.lit(None).cast("double").alias("precision"),
                                       F.lit(None).cast("double").alias("recall"), acc.alias("f1"),
                                       F.col("_n").cast("long").alias("support"))
    macro = tot.select(F.lit("macro avg").alias("clase"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("_n").cast("long").alias("support"))
    weighted = tot.select(F.lit("weighted avg").alias("clase"), _div(F.col("wp"), F.col("_n")).alias("precision"),
                          _div(F.col("wr"), F.col("_n")).alias("recall"), _div(F.col("wf"), F.col("_n")).alias("f1"),
                          F.col("_n").cast("long").alias("support"))
    return pc.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def summary_metrics(conf: DataFrame) -> DataFrame:
    """One row: accuracy and support-weighted precision, recall and F1."""
    rep = classification_report(conf)
    return rep.agg(
        F.max(F.when(F.col("clase") == "accuracy", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("clase") == "weighted avg", F.col("precision"))).alias("precision"),
        F.max(F.when(F.col("clase") == "weighted avg", F.col("recall"))).alias("recall"),
        F.max(F.when(F.col("clase") == "weighted avg", F.col("f1"))).alias("f1"))


def baseline_lift(conf: DataFrame) -> DataFrame:
    """Majority-class accuracy, model accuracy and the relative improvement in %."""
    c = _cells(conf)
    n = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    base = _div(F.greatest(F.col("n00") + F.col("n01"), F.col("n10") + F.col("n11")), n)
    model = _div(F.col("n00") + F.col("n11"), n)
    return c.select(base.alias("baseline"), model.alias("modelo")).withColumn(
        "mejora_pct", F.try_divide(F.col("modelo") - F.col("baseline"), F.col("baseline")) * F.lit(100.0))


def calibration(pred: DataFrame, prob_col: str = "p_bajo", label_col: str = "label",
                bins: int = 10) -> DataFrame:
    """Per probability bin of width 1/bins: rows, mean predicted probability of
    label 1 and the observed share of label 1 (a probability of 1 falls in the top bin)."""
    b = F.least(F.floor(F.col(prob_col) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return pred.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(prob_col).alias("p_media"),
        F.avg(F.col(label_col).cast("double")).alias("tasa_observada")).select(
        "bin", (F.col("bin") / F.lit(float(bins))).alias("p_desde"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("p_hasta"), "n", "p_media", "tasa_observada")
