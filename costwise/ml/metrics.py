"""Classification report and ROC AUC over DataFrames of labels and scores.

Both reduce the rows with one distributed aggregation; only the handful of
resulting counts are combined on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costwise.session import freeze

REPORT_SCHEMA = T.StructType([
    T.StructField("class_label", T.StringType(), False),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType()),
])


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def report_rows(counts: dict[tuple[bool, bool], int]) -> list[tuple]:
    """Rows of the report from (label, prediction) -> count."""
    total = sum(counts.values())
    rows, per_class = [], []
    for cls in (False, True):
        tp = counts.get((cls, cls), 0)
        support = sum(v for (lab, _), v in counts.items() if lab == cls)
        predicted = sum(v for (_, pred), v in counts.items() if pred == cls)
        p, r = _div(tp, predicted), _div(tp, support)
        f1 = _div(2 * p * r, p + r)
        per_class.append((p, r, f1, support))
        rows.append(("true" if cls else "false", p, r, f1, support))
    correct = counts.get((False, False), 0) + counts.get((True, True), 0)
    rows.append(("accuracy", None, None, _div(correct, total), total))
    macro = [sum(c[i] for c in per_class) / 2 for i in range(3)]
    rows.append(("macro avg", *macro, total))
    weighted = [_div(sum(c[i] * c[3] for c in per_class), total) for i in range(3)]
    rows.append(("weighted avg", *weighted, total))
    return rows


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and
    weighted averages.  Undefined ratios are 0."""
    grouped = df.groupBy(F.col(label).cast("boolean").alias("l"),
                         F.col(prediction).cast("boolean").alias("p")).count().collect()
    counts = {(r["l"], r["p"]): r["count"] for r in grouped if r["l"] is not None}
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.createDataFrame(report_rows(counts), REPORT_SCHEMA)


def roc_areas(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group, ties counted one half: the group's
    columns, auc (null if only one class occurs), positives and negatives.

    AUC = sum over scores s of pos(s) (neg_below(s) + neg(s) / 2) / (P N).
    Rows are first reduced to positive and negative counts per distinct score,
    so tied rows meet in partial sums.  The counts are dealt out by ranges of
    scores; running sums within a range start from the total of the group's
    ranges below it.  Groups have non-null keys.
    """
    by = list(by)
    rows = df.select(*by, F.col(score).cast("double").alias("_s"),
                     F.col(label).cast("boolean").alias("_y")).where(
        F.col("_s").isNotNull() & F.col("_y").isNotNull())
    per_score = freeze(rows.groupBy(*by, "_s").agg(F.count_if("_y").alias("pos"), F.count_if(~F.col("_y")).alias("neg"))
                       .repartitionByRange(*by, "_s").withColumn("_range", F.spark_partition_id()))
    # One row for each range of a group, so ordering them is cheap.
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (per_score.groupBy(*by, "_range").agg(F.sum("neg").alias("_neg"))
              .select(*by, "_range", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)).alias("_start")))
    lower = Window.partitionBy(*by, "_range").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_start") + F.coalesce(F.col("_lower"), F.lit(0))
    sums = (per_score.withColumn("_lower", F.sum("neg").over(lower)).join(ranges, [*by, "_range"]).groupBy(*by)
            .agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
                 F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
                 F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_w")))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return sums.select(*by, F.try_divide("_w", pairs).alias("auc"), "positives", "negatives")


def roc_auc_value(df: DataFrame, label: str, score: str) -> tuple[float | None, int, int]:
    """(auc or None, positives, negatives) of the whole table."""
    return tuple(roc_areas(df, label, score).first())


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: auc, positives, negatives of the whole table."""
    return roc_areas(df, label, score)
