"""Near-duplicate groups by chosen paths: trees that branch sets of word n-grams by minwise tokens.

A set is represented by ``TOKENS`` minwise tokens: two sets agree in a token with the
probability of their Jaccard similarity. In a tree, every node chooses at random by which token, now and then
by which two, its sets go on; those with the same token stay together. On average a pair at the threshold stays
together in one node of each level, while pairs below it part. A set knows its own path, so several levels
cost no exchange. Small nodes are compared exhaustively, on the full sets, large ones branch
on. One tree finds a pair at the threshold with a probability of about 0.7, ``TREES`` independent trees miss fewer
than one in 100,000.

Only groups are wanted, not all pairs. So nodes whose sets are connected already are left out. For that, sets with much the
same tokens are sorted next to each other and linked first; without that step large groups of copies
would stay in one node for many levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwork.llm.components import connected_components
from clickwork.llm.id_filter import only_likely
from clickwork.llm.words import pieces, scramble, shingle_set
from clickwork.session import shared_dir
from clickwork.sources.tables import read_table

TOKENS = 64
TREES = 10
DEPTHS = (3, 6, 10, 16, 24)  # levels at which nodes are counted
FEW_SETS = 16  # nodes of so many sets are compared exhaustively,
NODE_SETS, NODE_ITEMS = 1024, 2_000_000  # and larger ones that stay within these limits
ALIKE_TOKENS = 3  # sets that agree in the first tokens are linked first

_NO_ID = -2**63  # stands for a null doc_id
_SETS = "doc_id long, n_shingles long, set_id long, tokens binary"
_PLACED = "set_id long, node long"
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**31, TOKENS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, TOKENS, np.uint32)


def minwise_tokens(items: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` random orders, the first item of the set."""
    items, least = (items >> np.uint64(32)).astype(np.uint32), np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(items), 4096):
        np.minimum(least, (items[start:start + 4096, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def _set_id(items: np.ndarray) -> int:
    return xxh3_64_intdigest(items.tobytes()) - 2**63


def _as_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [shingle_set(text, width) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([minwise_tokens(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_id", "tokens"])
    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of consecutive sets that agree in their first tokens; long groups are cut, with one set in both parts."""
    group, last, size = TaskContext.get().partitionId() << 33, None, 0
    for batch in batches:
        groups, ids = [], []
        for set_id, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            head = tokens[:4 * ALIKE_TOKENS]
            if last is None or head != last[1] or size == FEW_SETS:
                group += 1
                if last is not None and head == last[1]:
                    groups.append(group)
                    ids.append(last[0])
                size = 1
            groups.append(group)
            ids.append(set_id)
            last, size = (set_id, head), size + 1
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(groups, pa.int64())], ["set_id", "node"])


def descend(tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray, levels: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``tokens`` and the nodes that they reach from ``nodes``, so many levels further down."""
    again = np.uint64(int((100 / percent - 1) * 2**64))
    for _ in range(levels):
        first = scramble(nodes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(TOKENS)
        other = (first + np.uint64(1) + scramble(nodes ^ np.uint64(0x14057B7EF767814F)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
        both = scramble(nodes ^ np.uint64(0x2545F4914F6CDD1D)) < again
        rows, chosen = np.r_[rows, rows[both]], np.r_[first, other[both]]
        nodes = scramble(np.r_[nodes, nodes[both]] + chosen * np.uint64(0x9E3779B97F4A7C15)) ^ tokens[rows, chosen.astype(np.int64)]
        nodes = scramble(nodes * np.uint64(0xD1342543DE82EF95))
    return rows, nodes


def _descend(depth: int, deeper: int, percent: int):
    """From the nodes at ``depth``, or at 0 from the roots of all trees, to those at ``deeper``."""
    roots = scramble(np.arange(1, TREES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 4096):
            n = batch.num_rows
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint32).reshape(n, TOKENS)
            if depth:
                rows, nodes = np.arange(n), np.asarray(batch.column("node")).view(np.uint64)
            else:
                rows, nodes = np.tile(np.arange(n), TREES), np.repeat(roots, n)
            rows, nodes = descend(tokens, rows, nodes, deeper - depth, percent)
            yield pa.RecordBatch.from_arrays([batch.column("set_id").take(pa.array(rows)), pa.array(nodes.view(np.int64))],
                                             ["set_id", "node"])
    return run


def common_items(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, items, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[items] > 1
    owner, items = owner[shared], np.unique(items[shared], return_inverse=True)[1]
    order, both = np.argsort(items), np.zeros((len(sets), len(sets)), np.int64)
    owner, items = owner[order], items[order]
    for first in range(0, int(items[-1]) + 1 if len(items) else 0, 4096):
        part = slice(*np.searchsorted(items, (first, first + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], items[part] - first] = 1
        both += (held @ held.T).astype(np.int64)
    return both


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Compares all sets with each other; returns as many similar pairs as it takes to connect all similar sets."""
    if len(sets) < 2:
        return []
    both, sizes, links = common_items(sets), np.array([len(s) for s in sets]), []
    similar, new = 100 * both >= percent * (sizes[:, None] + sizes - both), np.ones(len(sets), bool)
    for start in range(len(sets)):
        reached = [start] if new[start] else []
        new[start] = False
        for i in reached:
            others = np.flatnonzero(similar[i] & new)
            new[others] = False
            reached += others.tolist()
            links += [(i, j) for j in others.tolist()]
    return links


def _compare(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, sets = [], []
        for set_id, text in zip(*(table.column(c).to_pylist() for c in ("set_id", "text"))):
            items = shingle_set(text, width)
            if _set_id(items) == set_id:  # else another text under a repeated doc_id
                ids.append(set_id)
                sets.append(items)
        links = linked_pairs(sets, percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})
    return run


def _open_nodes(placed: DataFrame) -> DataFrame:
    """The nodes that hold sets of several groups; of nodes with the same sets only one."""
    nodes = placed.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.bit_xor("set_id").alias("sets"),
                                       F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    return nodes.groupBy("size", "sets").agg(F.min("node").alias("node")).select("node")


def path_groups(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space, compared with A-Z in lower case. A text with fewer than ``width``
    words is one n-gram; a text without words, or null, has none and is in a group of its own. ``component_id``
    is the smallest doc_id of the group, and ``kept`` marks the row that has it. Repeated rows stay and share their group.
    A null doc_id never names a group with other ids in it. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, shared_dir(docs.sparkSession, "chosen-paths")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def confirmed(placed: DataFrame, name: str) -> DataFrame:
        """Links between the sets of each node, found on the full sets."""
        texts = placed.join(only_likely(docs, placed, "doc_id"), "doc_id").select("node", "set_id", "text")
        return stored(texts.groupBy("node").applyInArrow(_compare(width, percent), "a long, b long"), f"{name}-links")

    all_sets = stored(docs.mapInArrow(_as_sets(width), _SETS), "sets")
    firsts = stored(all_sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n"), F.any_value("tokens").alias("tokens")), "distinct")
    links = spark.createDataFrame([], "a long, b long")

    placed = stored(firsts.select("set_id", "tokens").repartitionByRange("tokens", "set_id").sortWithinPartitions("tokens", "set_id")
                    .mapInArrow(_neighbours, _PLACED), "alike")
    for depth in (0, *DEPTHS):
        if depth:
            start = firsts.select("set_id", "tokens") if depth == DEPTHS[0] else large.join(firsts.select("set_id", "tokens"), "set_id")
            placed = stored(start.mapInArrow(_descend(above, depth, percent), _PLACED), f"depth-{depth}")
        above = depth
        groups = connected_components(links).withColumnRenamed("node", "set_id")
        placed = placed.join(groups, "set_id", "left").withColumn("grp", F.coalesce("root", "set_id"))
        nodes = stored(_open_nodes(placed), f"nodes-{depth}")
        placed = stored(only_likely(placed, nodes, "node").join(nodes, "node").join(
            firsts.select("set_id", "doc_id", "n"), "set_id").select("node", "set_id", "doc_id", "n"), f"open-{depth}")
        sizes = placed.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("items"))
        fits = (F.col("size") <= FEW_SETS) | ((F.col("size") <= NODE_SETS) & (F.col("items") <= NODE_ITEMS))
        placed = stored(placed.join(sizes, "node").withColumn("fits", fits), f"sized-{depth}")
        links = links.union(confirmed(placed.where("fits"), f"depth-{depth}"))
        large = placed.where("not fits").select("node", "set_id", "doc_id", "size")
        if depth and not large.head(1):
            break
    else:  # sets with much the same tokens throughout: every two blocks of a node meet
        blocks = F.ceil(2 * F.col("size") / FEW_SETS)
        meet = large.withColumn("own", F.pmod(F.xxhash64("set_id"), blocks)).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        meet = meet.withColumn("node", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")))
        links = links.union(confirmed(meet, "blocks"))

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    classes = firsts.join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    real_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))
    lowest = classes.groupBy("root").agg(F.min(real_id).alias("component_id"))
    named = classes.join(lowest, "root").select("set_id", "component_id")
    return all_sets.join(named, "set_id", "left").select(
        real_id.alias("doc_id"), "n_shingles", F.coalesce("component_id", real_id).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, similarity of 0.85 or more."""
    return path_groups(read_table(spark, sf_dir, "documents"))
