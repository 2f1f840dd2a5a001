"""A Merkle manifest of a dataset: an append-only log of hashes that proves single documents.

Every document is a leaf. The leaves of a source, ordered by doc_id, form a tree in
which three neighbours make a parent; the roots of all sources, ordered by source, form
one more tree. Its root stands for the whole dataset.

The trees are built as an append log. A builder takes an aligned block of ``3 ** LEVELS``
leaves and writes each node as soon as it is complete, so children come before their
parent. The tops of the blocks are the leaves of the next, much smaller round. Because
blocks are aligned, the place of any node in its block's log follows from the sizes of the
subtrees before it (:func:`log_position`), and a proof is read from the log by computing
where the siblings are. Documents only pass through as hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwork.operators.ranking import exact_rank
from clickwork.session import shared_dir

ARITY = 3
LEVELS = 6  # a builder's block has 729 leaves at most
DIGEST = 64  # hex digits
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, ``:`` and its value; ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All sibling hashes of a proof, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _hash(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def tree_height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while ARITY ** height < leaves:
        height += 1
    return height


def log_position(level: int, index: int, leaves: int, height: int) -> int:
    """Place in the log of node ``index`` of ``level``, in a block of so many leaves and levels.

    Before it stand all nodes that were complete earlier: at its own and lower levels those that end no later
    than it does, at higher levels those that end before it begins.
    """
    begin = index * ARITY ** level
    end = min(begin + ARITY ** level, leaves)
    return (sum(-(-end // ARITY ** k) for k in range(level + 1))
            + sum(begin // ARITY ** k for k in range(level + 1, height + 1)) - 1)


def append_log(leaves: list[bytes], height: int) -> bytes:
    """The nodes of a block in the order in which they are complete."""
    log, open_runs = [], [[] for _ in range(height + 1)]

    def complete(level: int, node: bytes) -> None:
        log.append(node)
        if level < height:
            open_runs[level].append(node)
            if len(open_runs[level]) == ARITY:
                close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        complete(level + 1, _hash(b"".join(run)))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if open_runs[level]:
            close(level)
    return b"".join(log)


def read_proof(log: bytes, leaf: int, leaves: int, height: int) -> list[dict[str, str]]:
    """The siblings of a leaf, level by level, from their places in the log."""
    steps, index, width = [], leaf, leaves
    for level in range(height):
        first = index - index % ARITY
        run = []
        for i in range(first, min(first + ARITY, width)):
            at = DIGEST * log_position(level, i, leaves, height)
            run.append(log[at:at + DIGEST].decode() if i != index else None)
        own = run.index(None)
        steps.append({"before": "".join(run[:own]), "after": "".join(run[own + 1:])})
        index, width = index // ARITY, -(-width // ARITY)
    return steps


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each block its log and the hash of its top node."""
    for batch in batches:
        logs = [append_log([leaf.encode() for leaf in leaves], height)
                for leaves, height in zip(batch.column("leaves").to_pylist(), batch.column("height").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(logs, pa.binary()), pa.array([log[-DIGEST:].decode() for log in logs], pa.string())],
            [*batch.schema.names, "log", "top"])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each leaf of a block: its proof, continued by that of the block."""
    for big in batches:
        for row in range(big.num_rows):
            batch = big.slice(row, 1)
            log, height, above = (batch.column(c)[0].as_py() for c in ("log", "height", "above"))
            rows = batch.column("rows").flatten()
            proofs = [read_proof(log, i, len(rows), height) + above for i in range(len(rows))]
            of = batch.column("of").take(pa.array([0] * len(rows)))
            yield pa.RecordBatch.from_arrays([rows, of, pa.array(proofs, pa.list_(_STEP))], ["row", "of", "proof"])


def _grow(nodes: DataFrame, folder: str, most: int) -> DataFrame:
    """The blocks of all trees of ``nodes`` (``tree, place, n_leaves, hash`` and further columns), with their logs.

    ``above`` continues the proofs of a block's leaves up to ``root``, the top of the tree. ``most``: leaves of the
    largest tree.
    """
    spark, size = nodes.sparkSession, ARITY ** LEVELS
    height = F.lit(LEVELS)
    for h in reversed(range(LEVELS)):
        height = F.when(F.col("n_leaves") <= ARITY ** h, h).otherwise(height)
    blocks = nodes.groupBy("tree", "n_leaves", F.floor(F.col("place") / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "n_leaves", "place")])))
        .alias("rows")).withColumn("height", height).withColumn("leaves", F.col("rows.hash"))
    built = T.StructType([*blocks.schema.fields, T.StructField("log", T.BinaryType()), T.StructField("top", T.StringType())])
    blocks.mapInArrow(_build, built).drop("leaves").write.parquet(f"{folder}/{most}")
    blocks = spark.read.parquet(f"{folder}/{most}")
    if most <= size:
        return blocks.withColumn("above", F.array().cast(PROOF)).withColumnRenamed("top", "root")
    tops = blocks.where(F.col("n_leaves") > size).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("n_leaves") / size).alias("n_leaves"), F.col("top").alias("hash"))
    upper = _proofs(_grow(tops, folder, -(-most // size))).select(
        "tree", F.col("place").alias("block"), F.col("proof").alias("above"), "root")
    return blocks.join(upper, ["tree", "block"], "left").withColumn("root", F.coalesce("root", "top")).withColumn(
        "above", F.coalesce("above", F.array().cast(PROOF))).drop("top")


def _proofs(blocks: DataFrame) -> DataFrame:
    """One row per leaf, with its proof and the columns that it came with."""
    row = blocks.schema["rows"].dataType.elementType.simpleString()
    found = blocks.select("rows", "log", "height", "above", F.struct("tree", "root").alias("of")).mapInArrow(
        _prove, f"row {row}, of struct<tree:string,root:string>, proof {PROOF}")
    return found.select("row.*", "of.*", "proof")


def document_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """``doc_id, source, leaf, received, subroot, root, proof`` for every row of ``docs``.

    ``docs`` has the columns ``FIELDS``; others are ignored. ``proof`` lists, from the leaf up, the hashes
    ``before`` and ``after`` the own node; :func:`folded_root` leads from a leaf and a proof to the root.
    ``received`` is the text of the same document as someone else holds it; the column of that name is the leaf
    which this text gives, to be checked against the manifest. Without it, it equals ``leaf``.

    Nulls count as values of their own: a null source is the first source, a null doc_id the first document.
    Repeated rows are leaves of their own; rows that share a doc_id are ordered by hash. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, shared_dir(docs.sparkSession, "manifest")
    fields = [F.col(c) for c in FIELDS]
    leaf = leaf_hash(*fields)
    # trees go by a name that is never null and keeps the order of the sources
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    docs.select("doc_id", tree.alias("tree"), leaf.alias("hash"),
                (leaf if received is None else leaf_hash(*fields[:-1], received)).alias("received")
                ).write.parquet(f"{folder}/leaves")
    leaves = exact_rank(spark.read.parquet(f"{folder}/leaves"), ["doc_id", "hash", "received"], "place", "n_leaves", ["tree"])
    blocks = _grow(leaves, f"{folder}/documents", leaves.agg(F.max("n_leaves")).first()[0] or 0)

    subroots = blocks.where("block = 0").select(F.col("tree").alias("name"), F.col("root").alias("hash"))
    sources = exact_rank(subroots, ["name"], "place", "n_leaves").withColumn("tree", F.lit(""))
    above = _proofs(_grow(sources, f"{folder}/sources", sources.count())).select(
        F.col("name").alias("tree"), F.col("root").alias("whole"), F.col("proof").alias("rest"))
    blocks = blocks.join(above, "tree").withColumn("above", F.concat("above", "rest")).withColumn(
        "root", F.concat_ws(" ", "root", "whole"))
    return _proofs(blocks).select(
        "doc_id", F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("source"), F.col("hash").alias("leaf"),
        "received", F.substring("root", 1, DIGEST).alias("subroot"), F.substring("root", -DIGEST, DIGEST).alias("root"), "proof")
