"""A linear click model whose weights live in a table and follow the log batch by batch.

No value dictionary has to fit into one machine: rows meet their weights in a join,
and the changes of a weight are summed where its value is. Each weight remembers how
much it has seen (its curvature) and moves less the more that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHTS = "field string, value string, weight double, curvature double"
PRIOR = 10.0  # curvature of a value before its first row
DAMPING = 5.0  # all weights of a row move at once, so each goes only part of the way
COUNT = "count"  # field of the weights of the counts; their value is the place of the count


def score_rows(rows: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """Add ``score``, the predicted click probability. ``key`` is unique; values without a weight count 0.

    ``rows`` has ``values``, an array of ``field, value``, and ``counts``, an array of as many doubles in every row.
    """
    common = {int(r["value"]): r["weight"] for r in weights.where(F.col("field") == COUNT).collect()}  # one row per count
    held = F.lit([common.get(i, 0.0) for i in range(max(common, default=0) + 1)])
    products = F.zip_with("counts", held, lambda x, w: x * F.coalesce(w, F.lit(0.0)))
    sums = rows.select(key, F.inline("values")).join(weights, ["field", "value"]).groupBy(key).agg(F.sum("weight").alias("__sum"))
    total = F.aggregate(products, F.coalesce("__sum", F.lit(0.0)), lambda a, b: a + b)
    # rounded, so that the order of the sum doesn't show
    return rows.join(sums, key, "left").withColumn("score", 1 / (1 + F.exp(-F.round(total, 12)))).drop("__sum")


def learn_rows(weights: DataFrame, scored: DataFrame, label: str) -> DataFrame:
    """The weights after one more batch, which ``score_rows`` has scored with them."""
    entry = lambda field, value, x: F.struct(field.alias("field"), value.alias("value"), x.alias("x"))
    entries = F.concat(F.transform("values", lambda v: entry(v["field"], v["value"], F.lit(1.0))),
                       F.transform("counts", lambda x, i: entry(F.lit(COUNT), i.cast("string"), x)))
    miss, spread = F.col(label) - F.col("score"), F.col("score") * (1 - F.col("score"))
    sums = scored.select(miss.alias("miss"), spread.alias("spread"), F.inline(entries)).groupBy("field", "value").agg(
        F.sum(F.col("miss") * F.col("x")).alias("slope"), F.sum(F.col("spread") * F.col("x") * F.col("x")).alias("more"))
    curvature = F.coalesce("curvature", F.lit(PRIOR)) + F.coalesce("more", F.lit(0.0))
    step = F.coalesce("slope", F.lit(0.0)) / curvature / DAMPING
    return weights.join(sums, ["field", "value"], "full").select(
        "field", "value", (F.coalesce("weight", F.lit(0.0)) + step).alias("weight"), curvature.alias("curvature"))
