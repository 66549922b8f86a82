"""Evaluation of a 0/1 prediction (or a score) against the proxy label, as aggregates."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: tn, fp, fn, tp over rows where both label and prediction are present."""
    y, p = F.col(label), F.col(pred)
    both = y.isNotNull() & p.isNotNull()
    return df.agg(F.count_if(both & (y == 0) & (p == 0)).cast(T.LongType()).alias("tn"),
                  F.count_if(both & (y == 0) & (p == 1)).cast(T.LongType()).alias("fp"),
                  F.count_if(both & (y == 1) & (p == 0)).cast(T.LongType()).alias("fn"),
                  F.count_if(both & (y == 1) & (p == 1)).cast(T.LongType()).alias("tp"))


def confusion_matrix(df: DataFrame, label: str, pred: str) -> DataFrame:
    """tn, fp, fn, tp and matrix = [[tn, fp], [fn, tp]]."""
    c = confusion_counts(df, label, pred)
    return c.withColumn("matrix", F.array(F.array("tn", "fp"), F.array("fn", "tp")))


def _safe_ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double")), F.lit(0.0))


def metric_columns(tp, fp, fn, digits: int | None = 4):
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    f1 = _safe_ratio(2 * tp, 2 * tp + fp + fn)
    if digits is not None:
        precision, recall, f1 = (F.bround(precision, digits), F.bround(recall, digits), F.bround(f1, digits))
    return precision, recall, f1


def binary_metrics_from_counts(counts: DataFrame, digits: int | None = 4) -> DataFrame:
    p, r, f = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), digits)
    return counts.select(p.alias("precision"), r.alias("recall"), f.alias("f1"))


def binary_metrics(df: DataFrame, label: str, pred: str, digits: int | None = 4) -> DataFrame:
    """Precision, recall and F1 of class 1; a zero denominator gives 0; rounded half-even."""
    return binary_metrics_from_counts(confusion_counts(df, label, pred), digits)


def bround_value(x: float | None, digits: int = 4) -> float | None:
    """Half-even rounding of a double's decimal value, as Spark's ``bround`` does."""
    if x is None:
        return None
    from decimal import ROUND_HALF_EVEN, Decimal

    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


def metrics_from_counts(tp: int, fp: int, fn: int, digits: int | None = 4) -> tuple:
    """(precision, recall, f1) of class 1 from confusion counts; zero denominators give 0."""
    def ratio(a, b):
        return 0.0 if b == 0 else a / b
    values = (ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn))
    return values if digits is None else tuple(bround_value(v, digits) for v in values)


def f1_value(tp: int, fp: int, fn: int) -> float:
    den = 2 * tp + fp + fn
    return 0.0 if den == 0 else 2 * tp / den


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    c = confusion_counts(df, label, pred)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    p1, r1, f1 = metric_columns(tp, fp, fn, None)
    p0, r0, f0 = metric_columns(tn, fn, fp, None)
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1

    def wavg(a, b):
        return _safe_ratio(a * s0 + b * s1, total)

    rows = F.array(
        F.struct(F.lit("Normal").alias("report_row"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("Suspicious").alias("report_row"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("report_row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _safe_ratio(tn + tp, total).alias("f1"), total.alias("support")),
        F.struct(F.lit("macro avg").alias("report_row"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1) / 2).alias("f1"), total.alias("support")),
        F.struct(F.lit("weighted avg").alias("report_row"), wavg(p0, p1).alias("precision"), wavg(r0, r1).alias("recall"),
                 wavg(f0, f1).alias("f1"), total.alias("support")),
    )
    return c.select(F.explode(rows).alias("_r")).select(
        "_r.report_row", "_r.precision", "_r.recall", "_r.f1", F.col("_r.support").cast(T.LongType()).alias("support"))


def roc_auc_value(df: DataFrame, label: str, score: str) -> tuple[float | None, int, int]:
    """(AUC, positives, negatives) of ``score`` against ``label``; ties count one half.

    Uses Spark ML's exact evaluator (no down-sampling), which sorts and accumulates the
    per-score counts across the cluster. None when a class is absent.
    """
    rows = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y")).filter(
        F.col("s").isNotNull() & F.col("y").isNotNull() & ~F.isnan("s"))
    counts = rows.agg(F.count_if(F.col("y") == 1).alias("p"), F.count_if(F.col("y") == 0).alias("n")).first()
    pos, neg = int(counts["p"]), int(counts["n"])
    if pos == 0 or neg == 0:
        return None, pos, neg
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(rows)), pos, neg


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: auc, positives, negatives."""
    auc, pos, neg = roc_auc_value(df, label, score)
    spark = df.sparkSession
    schema = T.StructType([T.StructField("auc", T.DoubleType()), T.StructField("positives", T.LongType()),
                           T.StructField("negatives", T.LongType())])
    return spark.createDataFrame([(auc, pos, neg)], schema)


def estimate_contamination(df: DataFrame, label: str, digits: int = 3, low: float = 0.01, high: float = 0.5) -> DataFrame:
    """label_mean and contamination = mean rounded half-even, clamped to [low, high]."""
    mean = F.avg(F.col(label).cast("double"))
    row = df.agg(mean.alias("label_mean"))
    return row.select("label_mean", F.least(F.greatest(F.bround("label_mean", digits), F.lit(low)), F.lit(high)).alias("contamination"))
