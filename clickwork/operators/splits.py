"""Seeded, keyed splits and folds that do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.functions.hashing import key_hash, unit_hash
from clickwork.operators.ranking import exact_rank


def split_weighted(df: DataFrame, key: str, weights: Sequence[float] = (8, 1, 1),
                   names: Sequence[str] = ("train", "validation", "test"), seed: int = 42,
                   split_col: str = "split") -> DataFrame:
    """Approximate weighted split: a uniform hash of the key against cumulative weights.

    Rows sharing a key share a split; no shuffle is needed.
    """
    total = float(sum(weights))
    u = unit_hash(f"split{seed}|", F.col(key))
    expr = None
    acc = 0.0
    for w, name in list(zip(weights, names))[:-1]:
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(split_col, expr)


def _ceil_share(n: Column, share: float) -> Column:
    # ceil(share * n) computed on integers to avoid floating error at exact multiples
    num = int(round(share * 1_000_000))
    return ((n * num + 999_999) / 1_000_000).cast("long")


CELL_BITS, HASH_BITS, FEW_ROWS = 12, 60, 10_000


def _smallest(keys: DataFrame, wanted: int, key: str) -> Column:
    """Condition that holds for exactly ``wanted`` rows of ``keys``: those first in the order of hash and key.

    Rows are counted in cells of the hash, then in cells of the one cell that holds the limit, until that holds few
    rows. So some thousand counts or keys reach the driver, and the rows are neither sorted nor shuffled.
    """
    low, width, left, rest = 0, HASH_BITS, wanted, keys
    while width > 0:
        width -= CELL_BITS
        cells = rest.groupBy(F.shiftright("__h", width).alias("cell")).count().orderBy("cell").collect()
        for cell in cells:
            if left < cell["count"]:
                break
            left -= cell["count"]
        else:
            return F.lit(True)
        low = cell["cell"] << width
        rest = keys.where((F.col("__h") >= low) & (F.col("__h") < low + (1 << width)))
        if cell["count"] <= FEW_ROWS:
            break
    first = rest.orderBy("__h", "__key").limit(left + 1).collect()[-1]
    return (F.col("__h") < first["__h"]) | ((F.col("__h") == first["__h"]) & (F.col(key) < F.lit(first["__key"])))


def split_holdout(df: DataFrame, key: str, test_share: float = 0.2, validation_share: float = 0.2,
                  seed: int = 42, split_col: str = "split") -> DataFrame:
    """Exact split: the first ceil(test_share * n) rows by a seeded key hash are
    test, the next ceil(validation_share * m) of the remaining m are validation.

    ``key`` is unique and never null. The split is a plain condition on it, so the rows stay where they are.
    """
    keyed = df.withColumn("__h", key_hash(f"holdout{seed}", F.col(key)))
    keys = keyed.select("__h", F.col(key).alias("__key"))
    sizes = keys.select(F.count(F.lit(1)).alias("n")).withColumn("test", _ceil_share(F.col("n"), test_share)) \
        .withColumn("validation", _ceil_share(F.col("n") - F.col("test"), validation_share)).first()
    split = F.when(_smallest(keys, sizes["test"], key), F.lit("test"))
    if sizes["validation"]:
        split = split.when(_smallest(keys, sizes["test"] + sizes["validation"], key), F.lit("validation"))
    return keyed.withColumn(split_col, split.otherwise(F.lit("train"))).drop("__h")


def assign_folds(df: DataFrame, key: str, k: int = 3, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Near-equal shuffled folds: rank by a seeded key hash, fold = rank mod k."""
    ranked = exact_rank(df.withColumn("__h", key_hash(f"fold{seed}", F.col(key))),
                        [F.col("__h"), F.col(key)], rank_col="__r", total_col=None)
    return ranked.withColumn(fold_col, F.pmod(F.col("__r"), F.lit(k)).cast("int")).drop("__h", "__r")
