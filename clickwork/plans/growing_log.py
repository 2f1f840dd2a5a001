"""Jobs that follow a display click log as it grows, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.operators.dictionaries import add_values, dictionary, open_dictionary
from clickwork.operators.encoding import fill_missing, to_long
from clickwork.operators.online import WEIGHTS, learn_rows, score_rows
from clickwork.operators.ranking import exact_rank
from clickwork.session import shared_dir
from clickwork.sources.parts import StoredParts, no_rows
from clickwork.sources.tables import DENSE_FIELDS, SPARSE_FIELDS, read_table


def in_batches(log: DataFrame, batches: int) -> DataFrame:
    """The log stored in ``batches`` equal stretches of its rows by row_id, with the number of each in ``batch``."""
    folder = shared_dir(log.sparkSession, "log-batches")
    ranked = exact_rank(log, ["row_id"], rank_col="__place", total_col="__rows")
    batch = (F.floor(F.col("__place") * batches / F.col("__rows")) + 1).cast("int")
    ranked.withColumn("batch", batch).drop("__place", "__rows").write.partitionBy("batch").parquet(folder)
    return log.sparkSession.read.parquet(folder)


def display_vocabulary_growth(spark: SparkSession, sf_dir: str, batches: int = 10) -> DataFrame:
    """Dictionaries of the categorical fields after the log arrived in batches, with the version that brought each value.

    A batch is compared with the stored dictionary, never with earlier rows.
    """
    log = in_batches(read_table(spark, sf_dir, "display_clicks").select("row_id", *SPARSE_FIELDS), batches)
    store = open_dictionary(spark, shared_dir(spark, "display-dictionary"))
    values = to_long(fill_missing(log, sparse=SPARSE_FIELDS), "batch", SPARSE_FIELDS).select("batch", "field", "value")
    for batch in range(1, batches + 1):
        add_values(store, batch, values.where(F.col("batch") == batch))
    return dictionary(store)


VOCABULARY_GROWTH_SQL = f"""
WITH placed AS (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS place, count(*) OVER () AS n FROM display_clicks),
filled AS (SELECT (10 * place // n + 1)::INTEGER AS batch, {", ".join(f"coalesce({c}, '-1') AS {c}" for c in SPARSE_FIELDS)} FROM placed),
long AS (UNPIVOT filled ON {", ".join(SPARSE_FIELDS)} INTO NAME field VALUE value),
v AS (SELECT field, value, min(batch) AS version, count(*)::BIGINT AS count FROM long GROUP BY field, value)
SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY version, value) + 1)::BIGINT AS id, version, count FROM v
"""


def click_inputs(log: DataFrame) -> DataFrame:
    """The log with its categories in ``values``, and in ``counts`` a one for the bias and the logarithms of its counts."""
    values = [F.struct(F.lit(c).alias("field"), F.coalesce(c, F.lit("-1")).alias("value")) for c in SPARSE_FIELDS]
    counts = [F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0))) for c in DENSE_FIELDS]
    return log.select("row_id", "batch", "label", F.array(*values).alias("values"), F.array(F.lit(1.0), *counts).alias("counts"))


def follow_clicks(log: DataFrame, batches: int, folder: str) -> DataFrame:
    """``row_id, batch, label, score`` for a log in numbered batches, each scored before the model learns from it.

    Scores and weights are stored after every batch. A call with the same folder goes on after the last stored batch.
    """
    spark = log.sparkSession
    kept = "row_id long, batch int, label int, values array<struct<field:string,value:string>>, counts array<double>, score double"
    scores, weights = StoredParts(spark, f"{folder}/scores", kept), StoredParts(spark, f"{folder}/weights", WEIGHTS)
    done, inputs = weights.folders(), click_inputs(log)
    for batch in range(1, batches + 1):
        if str(batch) in done:
            continue
        held = weights.read(str(batch - 1)) if batch > 1 else no_rows(spark, WEIGHTS)
        scores.add(str(batch), score_rows(inputs.where(F.col("batch") == batch), held, "row_id"))
        weights.add(str(batch), learn_rows(held, scores.read(str(batch)), "label"))
    return scores.read().select("row_id", "batch", "label", "score")


def display_ctr_online(spark: SparkSession, sf_dir: str, batches: int = 20) -> DataFrame:
    """Click probabilities of a linear model that learns as the log grows and never rereads old rows."""
    log = in_batches(read_table(spark, sf_dir, "display_clicks"), batches)
    return follow_clicks(log, batches, shared_dir(spark, "online-clicks"))
