"""Binned-count logistic click model and the head sample of the display log."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.operators.encoding import bins_from_edges, exact_edges, fill_missing
from clickwork.operators.metrics import EPS, log_loss, log_loss_expr, roc_auc
from clickwork.operators.splits import split_holdout
from clickwork.session import shared_dir
from clickwork.sources.delimited import write_headered_csv
from clickwork.sources.tables import DENSE_FIELDS, SPARSE_FIELDS, read_table


ITERATIONS = 30
CONVERGED = 1e-7  # fall of the mean log loss


def _binned_rows(spark: SparkSession, sf_dir: str, n_bins: int, seed: int) -> DataFrame:
    """``split, label, places``: for each of the 13 counts its decile as a place among all weights.

    Place 0 is the bias. The bins are fitted on train only; the rows are stored, since every iteration reads them.
    """
    df = fill_missing(read_table(spark, sf_dir, "display_features").select("row_id", "label", *DENSE_FIELDS),
                      dense=DENSE_FIELDS)
    folder = shared_dir(spark, "binned-ctr")
    split_holdout(df, "row_id", 0.2, 0.0, seed=seed).write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    edges = exact_edges(split.where("split = 'train'"), "row_id", DENSE_FIELDS, n_bins)
    places = [bins_from_edges(F.col(c), edges[c]) + (1 + i * n_bins) for i, c in enumerate(DENSE_FIELDS)]
    split.select("split", "label", F.array(F.lit(0), *places).alias("places")).write.parquet(f"{folder}/binned")
    return spark.read.parquet(f"{folder}/binned")


def _places(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("places").flatten()).reshape(batch.num_rows, -1)


def _probability(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[places].sum(axis=1)))


def _slopes(train: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log loss, gradient and curvature at these weights, from one pass over the rows."""
    size = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + size + size * size)
        for batch in batches:
            at, label = _places(batch), np.asarray(batch.column("label")) == 1
            p, fields = _probability(at, weights), at.shape[1]
            sums[0] += len(p)
            sums[1] -= np.log(np.clip(np.where(label, p, 1 - p), EPS, 1)).sum()
            sums[2:2 + size] += np.bincount(at.ravel(), np.repeat(label - p, fields), size)
            pairs = (at[:, :, None] * size + at[:, None, :]).ravel()
            sums[2 + size:] += np.bincount(pairs, np.repeat(p * (1 - p), fields * fields), size * size)
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(sums[filled])], ["cell", "value"])
    total = np.zeros(2 + size + size * size)
    # one number for each pair of bins, whatever the number of rows
    for cell, value in train.select("label", "places").mapInArrow(run, "cell long, value double").groupBy("cell").sum("value").collect():
        total[cell] = value
    return total[1] / max(total[0], 1), total[2:2 + size], total[2 + size:].reshape(size, size)


def fit_regression(train: DataFrame, size: int, iterations: int = ITERATIONS) -> list[np.ndarray]:
    """The weights after each Newton iteration of an unpenalised logistic regression, until it has converged."""
    found, weights, before = [], np.zeros(size), np.inf
    while True:
        loss, gradient, curvature = _slopes(train, weights)
        if len(found) > 1 and loss > before:
            return found[:-1]
        if len(found) == iterations or before - loss < CONVERGED:
            return found
        before = loss
        weights = weights + np.linalg.lstsq(curvature, gradient, rcond=1e-10)[0]
        found.append(weights)


def _scored(rows: DataFrame, steps: list[np.ndarray]) -> DataFrame:
    """``split, label, iteration, score`` of every row with the weights of every iteration, from one pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch)
            for number, weights in enumerate(steps, 1):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("split"), batch.column("label"), pa.array(np.full(len(at), number, np.int32)),
                     pa.array(_probability(at, weights))], ["split", "label", "iteration", "score"])
    return rows.select("split", "label", "places").mapInArrow(run, "split string, label int, iteration int, score double")


def learning_curve(scored: DataFrame) -> DataFrame:
    """``iteration, train_loss, test_loss, test_auc`` with the weights held after each iteration."""
    loss = log_loss_expr(F.col("label"), F.col("score"))
    losses = scored.groupBy("iteration").agg(*[
        F.avg(F.when(F.col("split") == name, loss)).alias(f"{name}_loss") for name in ("train", "test")])
    areas = roc_auc(scored.where("split = 'test'"), "label", "score", ["iteration"])
    return losses.join(areas.select("iteration", F.col("auc").alias("test_auc")), "iteration", "left")


def binned_ctr_learning_curve(spark: SparkSession, sf_dir: str, iterations: int = ITERATIONS) -> DataFrame:
    """Losses and held-out ROC area after every iteration of the binned click regression."""
    rows = _binned_rows(spark, sf_dir, 10, 42)
    return learning_curve(_scored(rows, fit_regression(rows.where("split = 'train'"), 1 + 10 * len(DENSE_FIELDS), iterations)))


def binned_ctr_logistic(spark: SparkSession, sf_dir: str, n_bins: int = 10, seed: int = 42) -> DataFrame:
    """Logistic regression on one-hot deciles of the 13 counts; per-split metrics.

    The learning curve is written to the shared folder beside the result.
    """
    rows = _binned_rows(spark, sf_dir, n_bins, seed)
    steps = fit_regression(rows.where("split = 'train'"), 1 + n_bins * len(DENSE_FIELDS))
    learning_curve(_scored(rows, steps)).write.parquet(shared_dir(spark, "binned-ctr-history"))
    last = _scored(rows, steps[-1:])
    return roc_auc(last, "label", "score", ["split"]).join(log_loss(last, "label", "score", ["split"]), "split").select(
        "split", F.col("rows").cast("long"), F.col("positives").cast("long"), "auc", "log_loss")


SAMPLE_COLUMNS = ["label", *DENSE_FIELDS, *SPARSE_FIELDS]


def display_log_sample_split(spark: SparkSession, sf_dir: str, train_rows: int = 200_000,
                             test_rows: int = 40_000) -> DataFrame:
    """The first rows by row_id as a training sample and the next ones as a test
    sample, each written as headered CSV; returns what each file holds."""
    df = read_table(spark, sf_dir, "display_features")
    ids = df.select("row_id").orderBy("row_id")
    last = [ids.limit(n).agg(F.max("row_id")).first()[0] for n in (train_rows, train_rows + test_rows)]
    sample = F.when(F.col("row_id") <= F.lit(last[0]), F.lit("train")).otherwise(F.lit("test"))
    tagged = df.where(F.col("row_id") <= F.lit(last[1])).withColumn("sample", sample).cache()
    out = shared_dir(spark, "display-samples")
    for name in ("train", "test"):
        part = tagged.where(F.col("sample") == name).orderBy("row_id").select(*SAMPLE_COLUMNS)
        write_headered_csv(part, f"{out}/{name}", SAMPLE_COLUMNS)
    stats = tagged.groupBy("sample").agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id"),
                                         F.max("row_id").alias("last_row_id"))
    names = spark.createDataFrame([("train",), ("test",)], "sample string")
    res = names.join(stats, "sample", "left")
    return res.select("sample", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "first_row_id", "last_row_id")


SAMPLE_SPLIT_SQL = """
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS r FROM display_features),
t AS (SELECT CASE WHEN r < 200000 THEN 'train' WHEN r < 240000 THEN 'test' END AS sample, row_id FROM r),
s AS (SELECT * FROM (VALUES ('train'), ('test')) v(sample))
SELECT s.sample, count(t.row_id)::BIGINT AS rows, min(t.row_id) AS first_row_id, max(t.row_id) AS last_row_id
FROM s LEFT JOIN t USING (sample) GROUP BY s.sample
"""
