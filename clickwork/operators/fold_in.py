"""Vectors for users who rated after the last factorisation, from its unchanged item vectors.

A user's best vector solves a small least-squares system. Its entries are sums
over the user's ratings, so Spark adds them up on both sides of the shuffle, and
one user's ratings never have to meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _solve(rank: int, regularisation: float):
    upper = np.triu_indices(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]).astype(np.float64)
            count, products, right = np.split(sums, [1, 1 + len(upper[0])], axis=1)
            left = np.zeros((batch.num_rows, rank, rank))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = products
            left[:, range(rank), range(rank)] += regularisation * count
            vectors = np.linalg.solve(left, right[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(vectors), pa.list_(pa.float64()))], ["id", "features"])
    return run


def fold_in(ratings: DataFrame, factors: DataFrame, rank: int, regularisation: float) -> DataFrame:
    """``id, features`` for every ``id`` of ``ratings`` (``id, other, rating``) with a rating of a known ``other``.

    ``factors`` holds ``other, features`` with vectors of length ``rank``. The vector minimises the squared error over
    the k known ratings plus ``regularisation`` * k times its squared length. Rank squared over two sums are kept for
    each user, so this suits ranks up to about 50. ``regularisation`` must be above 0.
    """
    known = ratings.where("rating is not null").join(factors, "other").select(
        "id", "rating", F.col("features").cast("array<double>").alias("v"))
    v = [F.col("v")[i] for i in range(rank)]
    sums = known.groupBy("id").agg(
        F.count(F.lit(1)).alias("k"), *[F.sum(v[i] * v[j]).alias(f"a{i}_{j}") for i in range(rank) for j in range(i, rank)],
        *[F.sum(v[i] * F.col("rating")).alias(f"b{i}") for i in range(rank)])
    return sums.mapInArrow(_solve(rank, regularisation), "id long, features array<double>")
