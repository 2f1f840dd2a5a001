"""Feature encoders: gap filling, vocabularies, one-hot offsets, scaling, bins.

Vocabularies are DataFrames, never driver dictionaries, so a field with
hundreds of millions of values is handled like one with three. Fitted scalar
state (a min and max per column, a handful of bin edges) is small and is kept
as plain numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.operators.ranking import exact_rank

MISSING_SPARSE = "-1"


def fill_missing(df: DataFrame, sparse: Sequence[str] = (), dense: Sequence[str] = (),
                 sparse_value: str = MISSING_SPARSE, dense_value: float = 0.0) -> DataFrame:
    """Sparse fields get ``'-1'`` (as text), dense fields get 0."""
    cols = []
    for c in df.columns:
        if c in sparse:
            cols.append(F.coalesce(F.col(c).cast("string"), F.lit(sparse_value)).alias(c))
        elif c in dense:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(dense_value)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def to_long(df: DataFrame, key: str | Sequence[str], fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (key, field): ``field``, ``position`` (1-based) and ``value`` as text.

    A generator inside each task; no shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(i + 1).alias("position"),
                 F.col(f).cast("string").alias("value"))
        for i, f in enumerate(fields)])
    return df.select(*keys, *keep, F.inline(entries))


def field_values(long_df: DataFrame) -> DataFrame:
    """Every distinct (field, value); for tables that need no ids."""
    return long_df.select("field", "value").distinct()


def field_vocabulary(long_df: DataFrame, start: int = 0, with_counts: bool = True) -> DataFrame:
    """Per field, every distinct value with ``id`` = start + its rank in byte order.

    Partial aggregation collapses hot values before the shuffle, and the rank
    is computed over range partitions, so no single task sees a whole field.
    """
    distinct = long_df.groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = exact_rank(distinct, [F.col("value")], rank_col="id", total_col=None, within=["field"])
    out = ranked.withColumn("id", (F.col("id") + F.lit(start)).cast("long"))
    cols = ["field", "value", "id"] + (["count"] if with_counts else [])
    return out.select(*cols)


def field_cardinality(vocab: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per field: position, cardinality and one-hot offset (sum of earlier cardinalities)."""
    from pyspark.sql import Window
    spark = vocab.sparkSession
    positions = spark.createDataFrame([(f, i + 1) for i, f in enumerate(fields)], "field string, position int")
    counts = vocab.groupBy("field").agg(F.count(F.lit(1)).alias("cardinality"))
    joined = F.broadcast(positions).join(counts, "field", "left").fillna(0, ["cardinality"])
    # one row per field: a single small window is fine here
    w = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return joined.select("position", "field", F.col("cardinality").cast("long").alias("cardinality"),
                         F.coalesce(F.sum("cardinality").over(w), F.lit(0)).cast("long").alias("offset"))


def attach_ids(df: DataFrame, vocab: DataFrame, fields: Sequence[str], suffix: str = "_id") -> DataFrame:
    """Add ``<field>_id`` for every field by joining the wide rows to each field's part of a stored vocabulary.

    Spark broadcasts the parts that are small, so only fields with very many values shuffle the rows.
    """
    for f in fields:
        part = vocab.where(F.col("field") == f).select(F.col("value").alias(f"__{f}"), F.col("id").alias(f"{f}{suffix}"))
        df = df.join(part, F.col(f) == F.col(f"__{f}"), "left").drop(f"__{f}")
    return df


def min_max_state(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Fit a min-max scaler: one aggregate pass, two numbers per column."""
    row = df.agg(*[F.min(c).alias(f"mn_{c}") for c in cols], *[F.max(c).alias(f"mx_{c}") for c in cols]).first()
    return {c: (row[f"mn_{c}"], row[f"mx_{c}"]) for c in cols}


def min_max_scale(col: Column, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); a constant column gives 0; new data is not clipped."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (col - F.lit(float(lo))) / F.lit(float(hi - lo))


def bins_from_edges(col: Column, edges: Sequence[float]) -> Column:
    """Right-closed bin of ``col``: the number of inner edges strictly below it.

    ``edges`` are sorted distinct cut points; the first and last (min and max)
    are not inner, so values outside the fitted range take the end bins.
    """
    inner = list(edges)[1:-1]
    if not inner:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in inner]), lambda e: col > e)).cast("int")


def distinct_sorted(values: Sequence[float]) -> list[float]:
    out: list[float] = []
    for v in sorted(float(x) for x in values):
        if not out or v != out[-1]:
            out.append(v)
    return out


def approx_edges(df: DataFrame, cols: Sequence[str], n_bins: int = 10, accuracy: int = 10000) -> dict[str, list[float]]:
    """Approximate equal-frequency edges per column from mergeable quantile sketches."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    row = df.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in cols]).first()
    return {c: distinct_sorted(row[c]) for c in cols}


def exact_edges(df: DataFrame, key: str, cols: Sequence[str], n_bins: int = 10) -> dict[str, list[float]]:
    """Exact interpolated equal-frequency edges (linear interpolation between ranks).

    Values of all columns are ranked together over range partitions; only the
    two neighbouring order statistics of every cut point reach the driver.
    """
    long_df = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("x")) for c in cols])))
    ranked = exact_rank(long_df, [F.col("x"), F.col(key)], rank_col="r", total_col="n", within=["field"])
    counts = {r["field"]: r["n"] for r in ranked.select("field", "n").distinct().collect()}
    wanted = []
    plan = {}
    for c in cols:
        n = counts.get(c, 0)
        plan[c] = []
        for i in range(n_bins + 1):
            pos = (n - 1) * i / n_bins
            lo, hi = int(pos // 1), int(-(-pos // 1))
            plan[c].append((lo, hi, pos - lo))
            wanted += [(c, lo), (c, hi)]
    if not wanted:
        return {c: [] for c in cols}
    spark = df.sparkSession
    picks = spark.createDataFrame(sorted(set(wanted)), "field string, r long")
    got = {(r["field"], r["r"]): r["x"] for r in ranked.join(F.broadcast(picks), ["field", "r"]).select("field", "r", "x").collect()}
    edges = {}
    for c in cols:
        vals = [got[(c, lo)] + (got[(c, hi)] - got[(c, lo)]) * frac for lo, hi, frac in plan[c]] if plan[c] and counts.get(c) else []
        edges[c] = distinct_sorted(vals)
    return edges
