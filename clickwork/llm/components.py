"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwork.session import shared_dir


def _hang_on_lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's nodes with the lowest node that the batch's own edges connect them to."""
    for batch in batches:
        nodes, at = np.unique(np.concatenate([np.asarray(c) for c in batch.columns]), return_inverse=True)
        a, b = np.split(at, 2)
        low = np.arange(len(nodes))
        while True:
            least = np.minimum(low[a], low[b])
            new = low.copy()
            for side in (a, b, low[a], low[b]):
                np.minimum.at(new, side, least)
            new = new[new]
            if np.array_equal(new, low):
                break
            low = new
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[low])], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the ``(a, b)`` edges (long); root is the smallest reachable node.

    Each round joins what the edges of a batch connect, without a shuffle, then compares the batches' answers
    for every node. Where they differ, the answers themselves are the edges of the next, much smaller graph. All
    rounds are kept as files in the shared folder, so a lost executor costs one task.
    """
    spark, folder = edges.sparkSession, shared_dir(edges.sparkSession, "components")
    edges.select("a", "b").write.parquet(f"{folder}/edges")
    edges, rounds = spark.read.parquet(f"{folder}/edges"), []
    while not rounds or edges.head(1):
        path = f"{folder}/{len(rounds)}"
        (edges.mapInArrow(_hang_on_lowest, "node long, root long")
         .withColumn("low", F.min("root").over(Window.partitionBy("node"))).distinct().write.parquet(path))
        rounds.append(spark.read.parquet(path))
        edges = rounds[-1].where("root <> low").select(F.col("root").alias("a"), F.col("low").alias("b"))
    found = None
    for answers in reversed(rounds):
        own = answers.select("node", "low").distinct()
        if found is not None:
            own = own.join(found.select(F.col("node").alias("low"), "root"), "low", "left").withColumn(
                "low", F.coalesce("root", "low"))
        found = own.select("node", F.col("low").alias("root"))
    return found
