"""Evaluation metrics as distributed aggregates.

Every metric can be computed per group (for example per tuning trial), so a
whole grid is evaluated in one job. Exact ROC areas and curves aggregate by
distinct score first, then use range-partitioned running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwork.operators.ranking import running_totals

EPS = 1e-7


def _score_table(df: DataFrame, label: str, score: str, groups: Sequence[str]) -> DataFrame:
    y = F.col(label).cast("double")
    return df.groupBy(*groups, F.col(score).alias("__s")).agg(
        F.sum(F.when(y == 1.0, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(y == 1.0, 0).otherwise(1)).cast("long").alias("neg"))


def _group_start(df: DataFrame, groups: Sequence[str], cols: dict[str, Column]) -> DataFrame:
    """Subtract, per group, the running value at the group's first row."""
    if not groups:
        return df.select("*", *[c.alias(k) for k, c in cols.items()])
    withv = df.select("*", *[c.alias(f"__g_{k}") for k, c in cols.items()])
    starts = withv.groupBy(*groups).agg(*[F.min(f"__g_{k}").alias(f"__m_{k}") for k in cols])
    out = withv.join(starts, list(groups))
    return out.select(*df.columns, *[(F.col(f"__g_{k}") - F.col(f"__m_{k}")).alias(k) for k in cols])


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", groups: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve, ties counting half; one class gives null.

    Returns one row per group with rows, positives and auc.
    """
    groups = list(groups)
    table = _score_table(df, label, score, groups)
    cum = running_totals(table, [*[F.col(g) for g in groups], F.col("__s")], {"__cn": F.col("neg")})
    below = _group_start(cum, groups, {"__below": F.col("__cn") - F.col("neg")})
    agg = below.groupBy(*groups).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("__below") + F.col("neg") / 2.0)).alias("A"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("A") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*groups, (F.col("P") + F.col("N")).alias("rows"), F.col("P").alias("positives"), auc.alias("auc"))


def hard_label_auc(df: DataFrame, label: str = "label", prediction: str = "prediction",
                   groups: Sequence[str] = ()) -> DataFrame:
    """AUC of 0/1 predictions: (TPR + TNR) / 2; null when a class is absent."""
    y = F.col(label).cast("double") == 1.0
    p = F.col(prediction).cast("double") == 1.0
    agg = df.groupBy(*groups).agg(
        F.sum(y.cast("long")).alias("P"), F.sum((~y).cast("long")).alias("N"),
        F.sum((y & p).cast("long")).alias("TP"), F.sum((~y & ~p).cast("long")).alias("TN"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 (F.col("TP") / F.col("P") + F.col("TN") / F.col("N")) / 2.0)
    return agg.select(*groups, auc.alias("auc"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction", groups: Sequence[str] = ()) -> DataFrame:
    ok = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return df.groupBy(*groups).agg(F.avg(ok).alias("accuracy"))


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction", groups: Sequence[str] = ()) -> DataFrame:
    err = F.pow(F.col(prediction).cast("double") - F.col(label).cast("double"), 2)
    return df.groupBy(*groups).agg(F.sqrt(F.avg(err)).alias("rmse"), F.avg(err).alias("mse"))


def log_loss_expr(label: Column, p: Column) -> Column:
    q = F.least(F.greatest(p.cast("double"), F.lit(EPS)), F.lit(1 - EPS))
    y = label.cast("double")
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def log_loss(df: DataFrame, label: str = "label", score: str = "score", groups: Sequence[str] = ()) -> DataFrame:
    """Mean binary cross-entropy with p clipped to [1e-7, 1 - 1e-7]."""
    return df.groupBy(*groups).agg(F.avg(log_loss_expr(F.col(label), F.col(score))).alias("log_loss"))


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes: Sequence[int],
                     groups: Sequence[str] = ()) -> DataFrame:
    """Counts by (actual, predicted), every cell present, empty cells 0."""
    spark = df.sparkSession
    counts = df.groupBy(*groups, F.col(label).cast("int").alias("actual"),
                        F.col(prediction).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    if groups:
        # every group gets the full (fixed, tiny) grid of class cells
        keys = df.select(*groups).distinct()
        grid = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in classes for p in classes])
        cells = keys.select(*groups, F.inline(grid))
    full = cells.join(counts, [*groups, "actual", "predicted"], "left")
    return full.select(*groups, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def precision_recall_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score t: precision, recall and coverage of score >= t."""
    table = _score_table(df, label, score, [])
    cum = running_totals(table, [F.col("__s")], {"__cp": F.col("pos"), "__cc": F.col("pos") + F.col("neg")},
                         with_grand_total=True)
    tp = F.col("__cp__total") - (F.col("__cp") - F.col("pos"))
    at_least = F.col("__cc__total") - (F.col("__cc") - F.col("pos") - F.col("neg"))
    return cum.select(F.col("__s").cast("double").alias("threshold"),
                      (tp / at_least).alias("precision"),
                      F.when(F.col("__cp__total") > 0, tp / F.col("__cp__total")).alias("recall"),
                      (at_least / F.col("__cc__total")).alias("coverage"))


def coverage_at_lowest_threshold(curve: DataFrame) -> DataFrame:
    """Share of rows scoring at or above the lowest threshold where recall is still 1."""
    full = curve.where(F.col("recall") >= 1.0)
    return full.agg(F.max("threshold").alias("threshold")).join(curve, "threshold").select("threshold", "coverage")
