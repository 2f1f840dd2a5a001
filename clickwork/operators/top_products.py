"""For each of many vectors, the vectors of another table with the largest inner products.

All pairs would be users times items. But a product is at most the product of both
lengths, so the other table is sorted by length and stored in blocks, each with the
length of its longest vector. The first block gives every query some good candidates.
Only blocks whose bound reaches the weakest of them can hold better ones; as bounds
fall from block to block, these are the next few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwork.operators.ranking import exact_rank
from clickwork.session import shared_dir

BLOCK_ROWS = 4096
QUERY_ROWS = 50_000  # queries that one task compares with a block
SLACK = 1 + 1e-5  # scores are rounded to single precision, bounds are not

_BEST = "array<struct<other:long,score:float>>"
_PAIR = pa.struct([("other", pa.int64()), ("score", pa.float32())])


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(rows, -1) if rows else flat.reshape(0, 1)


def best_of_block(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[dict]]:
    """Per query the k largest products; of equal ones those with the smallest id. ``ids`` ascend."""
    found, k = [], min(k, len(ids))
    for start in range(0, len(queries), 1024):
        scores = (queries[start:start + 1024] @ vectors.T).astype(np.float32)
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        for row, limit in zip(scores, least):
            at = np.flatnonzero(row >= limit)
            at = at[np.argsort(-row[at], kind="stable")[:k]]
            found.append([{"other": o, "score": s} for o, s in zip(ids[at].tolist(), row[at].tolist())])
    return found


def _blocks(vectors: DataFrame, folder: str, block_rows: int) -> DataFrame:
    """``block, bound, ids, vectors``: the longest vectors first."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    ranked = exact_rank(vectors.select("id", "features", (-length).alias("shorter")), ["shorter", "id"], "place", None)
    (ranked.groupBy(F.floor(F.col("place") / block_rows).alias("block"))
     .agg(F.max(-F.col("shorter")).alias("bound"), F.array_sort(F.collect_list(F.struct("id", "features"))).alias("rows"))
     .select("block", "bound", F.col("rows.id").alias("ids"), F.flatten("rows.features").alias("vectors"))
     .write.parquet(folder))
    return vectors.sparkSession.read.parquet(folder)


def first_candidates(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``id, features, best, last``: candidates from the first block, and the last block that may hold better ones."""
    # one number per block, and one block of bounded size, reach the driver
    bounds = np.array([r["bound"] for r in blocks.select("block", "bound").orderBy("block").collect()])
    first = blocks.where("block = 0").first()
    if first is None:
        return queries.select("id", "features", F.array().cast(_BEST).alias("best"), F.lit(0).cast("long").alias("last"))
    ids = np.array(first["ids"])
    vectors = np.array(first["vectors"], np.float64).reshape(len(ids), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("features"), batch.num_rows)
            best = best_of_block(rows, ids, vectors, k)
            weakest = np.array([b[-1]["score"] if len(b) == k else -np.inf for b in best])
            reach = np.linalg.norm(rows, axis=1)[:, None] * bounds * SLACK + 1e-30
            last = (reach >= weakest[:, None]).sum(axis=1) - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.list_(_PAIR)), pa.array(last, pa.int64())],
                                             ["id", "features", "best", "last"])
    return queries.select("id", "features").mapInArrow(run, f"id long, features array<float>, best {_BEST}, last long")


def top_products(queries: DataFrame, others: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id, rank, other, score``: for every query the k rows of ``others`` with the largest inner products.

    Both tables have a unique ``id`` and ``features`` (arrays of floats of one length). Equal scores are ranked by the
    smaller ``other``. The result is the same as if all pairs had been scored.
    """
    spark, folder = queries.sparkSession, shared_dir(queries.sparkSession, "top-products")
    queries, others = (t.select(F.col("id").cast("long"), F.col("features").cast("array<float>")) for t in (queries, others))
    blocks = _blocks(others, f"{folder}/blocks", block_rows)
    first_candidates(queries, blocks, k).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    found = first.select("id", F.inline("best"))
    open_queries = first.where("last > 0")
    if count := open_queries.count():
        parts = -(-count // QUERY_ROWS)
        wanted = open_queries.select("id", "features", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
                                     F.explode(F.sequence(F.lit(1).cast("long"), "last")).alias("block"))
        copies = blocks.where("block > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

        def compare(rows: pa.Table, block: pa.Table) -> pa.Table:
            rows, block = rows.combine_chunks(), block.combine_chunks()
            if not rows.num_rows:
                return pa.table({"id": pa.array([], pa.int64()), "best": pa.array([], pa.list_(_PAIR))})
            ids = np.array(block.column("ids")[0].as_py())
            vectors = np.array(block.column("vectors")[0].as_py(), np.float64).reshape(len(ids), -1)
            best = best_of_block(_matrix(rows.column("features").combine_chunks(), rows.num_rows), ids, vectors, k)
            return pa.table({"id": rows.column("id"), "best": pa.array(best, pa.list_(_PAIR))})
        more = wanted.groupBy("block", "part").cogroup(copies.groupBy("block", "part")).applyInArrow(compare, f"id long, best {_BEST}")
        found = found.union(more.select("id", F.inline("best")))
    # at most k candidates from each block that was looked at
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "id", "rank", "other", F.col("score").cast("double").alias("score"))
