"""Mergeable summary statistics that count missing values (NaN or null).

A partial summary holds n, mean, second central moment m2, min, max and the
missing count. Partials merge with the pooled-moment rule, so summaries of any
split of the data combine to the summary of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])
    long_df = df.select(*keys, F.inline(entries))
    return long_df.withColumn("x", F.when(F.isnan("x"), F.lit(None).cast("double")).otherwise(F.col("x")))


def partial_summaries(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(keys..., column, n, mean, m2, min, max, missing) per group."""
    long_df = to_long_values(df, keys, columns)
    g = long_df.groupBy(*keys, "column").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("__var"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.sum(F.col("x").isNull().cast("long")).alias("missing"))
    return g.select(*keys, "column", F.col("n").cast("long"), "mean",
                    (F.coalesce(F.col("__var"), F.lit(0.0)) * F.col("n")).alias("m2"), "min", "max",
                    F.col("missing").cast("long"))


def merge_summaries(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge partials per (keys..., column): n sums, means pool by count, m2 adds
    the within and between parts, min/max/missing combine."""
    keys = list(keys)
    g = [*keys, "column"]
    first = parts.groupBy(*g).agg(
        F.sum("n").alias("N"), F.sum(F.col("n") * F.coalesce("mean", F.lit(0.0))).alias("__s"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.sum("missing").alias("missing"))
    first = first.withColumn("__mean", F.when(F.col("N") > 0, F.col("__s") / F.col("N")))
    joined = parts.join(first.select(*g, "__mean"), g)
    second = joined.groupBy(*g).agg(F.sum(F.when(F.col("n") > 0, F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("__mean"), 2))
                                          .otherwise(F.lit(0.0))).alias("m2"))
    out = first.join(second, g)
    return out.select(*g, F.col("N").cast("long").alias("n"), F.col("__mean").alias("mean"), "m2", "min", "max",
                      F.col("missing").cast("long"))


def summary_table(merged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Final form: n, mean, population deviation sqrt(m2 / n), min, max, missing; n = 0 gives nulls."""
    ok = F.col("n") > 0
    return merged.select("column", "n", F.when(ok, F.col("mean")).alias("mean"),
                         F.when(ok, F.sqrt(F.col("m2") / F.col("n"))).alias("stddev"),
                         F.when(ok, F.col("min")).alias("min"), F.when(ok, F.col("max")).alias("max"), "missing")
