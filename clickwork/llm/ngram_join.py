"""Near-duplicate groups: an exact Jaccard join of word n-gram sets with prefix trees.

Every text becomes the set of its distinct word n-grams. The job finds all
pairs of sets with a Jaccard similarity of at least the threshold and returns
the groups that these pairs connect. Three steps keep it in proportion to the
input:

1. *Which sets can have a partner at all?* Of each set only the n-grams with the
   smallest hashes are looked at, so many that two similar sets must have
   several of them in common. They are counted over all documents. A set too few
   of whose n-grams occur elsewhere has no partner and leaves.
2. *Which sets belong together?* Of the n-grams that a remaining set shares, the
   rarest go on, again so many that similar sets have one in common. Sets with
   a common rare n-gram form a family.
3. *Which sets are similar?* The whole sets of a family are put into one prefix
   tree (:mod:`clickwork.llm.prefix_tree`), which checks the exact similarity.
   A large family is cut into blocks. The blocks are joined on their own first;
   sets that this leaves outside the family's main group then meet every block.

Equal sets are one set throughout, so copies cost nothing after the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.llm.components import connected_components
from clickwork.llm.id_filter import only_likely
from clickwork.llm.prefix_tree import link_sets
from clickwork.llm.words import pieces, shingle_set
from clickwork.session import default_parallelism, shared_dir
from clickwork.sources.tables import read_table
from xxhash import xxh3_64_intdigest

BATCH_DOCS = 4096
BLOCK_ITEMS = 200_000  # n-grams that one prefix tree holds, except when a single text has more
ANCHORS = 64  # sets of a large family that all its blocks get, which ties the blocks together

_SETS = "doc_id long, n_shingles long, set_id long, batch long, least binary"
_SPREAD = "bucket int, batch long, items binary, counts binary"
_SHARED = "batch long, items binary, counts binary"


def _spare(n, percent: int):
    """How many items of a set of n may be missing from a similar set."""
    return n - (n * percent + 99) // 100


def _extra(n):
    """How many of the looked-at items similar sets have in common beyond the first."""
    return n * 3 // 20


def _as_sets(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        for batch in pieces(batches):
            sizes, ids, least, numbers = [], [], [], []
            for text in batch.column(1).to_pylist():
                items = shingle_set(text, width)
                n = len(items)
                sizes.append(n)
                ids.append(xxh3_64_intdigest(items.tobytes()) - 2**63 if n else None)
                least.append(items[:_spare(n, percent) + 1 + _extra(n)].tobytes() if n else b"")
                numbers.append((part << 32) + row // BATCH_DOCS)
                row += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(numbers, pa.int64()), pa.array(least, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "batch", "least"])
    return run


def _joined(column: pa.Array, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _spread(buckets: int):
    """Each batch's distinct items and their counts, dealt out by hash range."""
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.asarray(batch.column(0))
            for number in np.unique(numbers):
                own = batch.filter(pa.array(numbers == number))
                items, counts = np.unique(_joined(own.column(1), np.uint64), return_counts=True)
                cuts = [0, *np.searchsorted(items, edges), len(items)]
                rows = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                counts = counts.astype(np.uint16)  # at most BATCH_DOCS
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in rows], pa.int32()), pa.array([number] * len(rows), pa.int64()),
                     pa.array([items[a:b].tobytes() for _, a, b in rows], pa.binary()),
                     pa.array([counts[a:b].tobytes() for _, a, b in rows], pa.binary())],
                    ["bucket", "batch", "items", "counts"])
    return run


def _count_shared(table: pa.Table) -> pa.Table:
    """Tell each batch which of its items occur in at least two documents, and in how many."""
    table = table.combine_chunks()
    packed = table.column("items").to_pylist()
    items, counts = np.frombuffer(b"".join(packed), np.uint64), _joined(table.column("counts"), np.uint16)
    order = np.argsort(items)
    ordered = items[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    totals = np.add.reduceat(counts[order].astype(np.int64), starts)
    total = np.empty(len(items), np.uint32)
    total[order] = np.repeat(np.minimum(totals, 2**32 - 1), np.diff(np.r_[starts, len(items)]))
    batches, out, at = table.column("batch").to_pylist(), [], 0
    for number, text in zip(batches, packed):
        end = at + len(text) // 8
        keep = total[at:end] > 1
        if keep.any():
            out.append((number, items[at:end][keep].tobytes(), total[at:end][keep].tobytes()))
        at = end
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table({"batch": pa.array(columns[0], pa.int64()), "items": pa.array(columns[1], pa.binary()),
                     "counts": pa.array(columns[2], pa.binary())})


def _rarest_shared(percent: int):
    """Of each set that can have a partner: the rarest shared items, one of which the partner has too."""
    def run(sets: pa.Table, shared: pa.Table) -> pa.Table:
        items, counts = _joined(shared.column("items"), np.uint64), _joined(shared.column("counts"), np.uint32)
        order = np.argsort(items)
        items, counts = items[order], counts[order]
        out_items, out_sets, done = [], [], set()
        for set_id, n, least in zip(*(sets.column(c).to_pylist() for c in ("set_id", "n_shingles", "least"))):
            if set_id in done or not len(items):
                continue
            done.add(set_id)
            own = np.frombuffer(least, np.uint64)
            at = np.minimum(np.searchsorted(items, own), len(items) - 1)
            at = at[items[at] == own]
            in_common = 1 + _extra((n * percent + 99) // 100)
            take = len(at) - in_common + 1  # the unshared ones come first and match nothing
            if take > 0:
                chosen = items[at[np.lexsort((at, counts[at]))[:take]]]
                out_items.append(chosen)
                out_sets.append(np.full(take, set_id))
        return pa.table({"item": np.concatenate([np.empty(0, np.uint64), *out_items]).view(np.int64),
                         "set_id": np.concatenate([np.empty(0, np.int64), *out_sets])})
    return run


def _families(keys: DataFrame) -> DataFrame:
    """``(node, root)`` of the sets that a chain of common items connects."""
    leaders = keys.groupBy("item").agg(F.min("set_id").alias("a"), F.max("set_id").alias("top")).where("a <> top")
    return connected_components(keys.join(leaders, "item").select("a", F.col("set_id").alias("b")))


def _linked(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(a, b)`` set ids that connect the similar sets of each block; those of one ``grp`` are connected."""
    def run(table: pa.Table) -> pa.Table:
        ids, groups, sets = [], [], []
        for set_id, grp, text in zip(*(table.column(c).to_pylist() for c in ("set_id", "grp", "text"))):
            items = shingle_set(text, width)
            if xxh3_64_intdigest(items.tobytes()) - 2**63 == set_id:  # else another text under a repeated doc_id
                ids.append(set_id)
                groups.append(grp)
                sets.append(items)
        links = link_sets(sets, groups, percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})
    return texts.groupBy("family", "block", "other").applyInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space, compared with A-Z in lower case.
    A text with fewer than ``width`` words is one n-gram; a text without words,
    or null, has none and is in a group of its own. ``component_id`` is the smallest
    doc_id of the group. Repeated rows stay and share their group; other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = default_parallelism(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = shared_dir(spark, "ngram-sets")
    docs.mapInArrow(_as_sets(width, percent), _SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    filled = sets.where("set_id is not null")

    shared = (filled.select("batch", "least").mapInArrow(_spread(buckets), _SPREAD)
              .groupBy("bucket").applyInArrow(_count_shared, _SHARED))
    keys = (filled.select("batch", "set_id", "n_shingles", "least").groupBy("batch")
            .cogroup(shared.groupBy("batch")).applyInArrow(_rarest_shared(percent), "item long, set_id long"))
    keys.write.parquet(f"{folder}/keys")
    families = _families(spark.read.parquet(f"{folder}/keys"))

    firsts = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = families.select(F.col("node").alias("set_id"), F.col("root").alias("family")).join(firsts, "set_id")
    sizes = members.groupBy("family").agg(F.count("*").alias("size"), F.sum("n").alias("items"))
    members.join(sizes, "family").select(
        "set_id", "doc_id", "family", F.expr(f"cast(ceil(items / {BLOCK_ITEMS}) as int)").alias("blocks"),
        F.expr(f"pmod(xxhash64(set_id), size) < {ANCHORS}").alias("anchor")).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members").withColumn("block", F.expr("pmod(xxhash64(set_id, 1), blocks)"))

    def join_blocks(placed: DataFrame, name: str) -> DataFrame:
        placed = placed.distinct()
        texts = placed.join(only_likely(docs, placed, "doc_id"), "doc_id").select(
            "family", "block", "other", "set_id", "grp", "text")
        _linked(texts, width, percent).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    all_blocks = F.expr("sequence(0L, blocks - 1L)")
    links = join_blocks(
        members.select("doc_id", "set_id", F.col("set_id").alias("grp"), "family", F.lit(-1).alias("other"),
                       F.explode(F.when(F.col("anchor"), all_blocks).otherwise(F.array("block"))).alias("block")),
        "links")
    wide = members.where("blocks > 1")
    if wide.head(1):
        groups = connected_components(links).withColumnRenamed("node", "set_id")
        wide = wide.join(groups, "set_id", "left").withColumn("grp", F.coalesce("root", "set_id"))
        main = (wide.groupBy("family", "grp").count()
                .groupBy("family").agg(F.max_by("grp", F.struct("count", "grp")).alias("main")))
        wide = wide.join(main, "family")
        outside = wide.where("grp <> main").withColumn("other", F.col("block"))
        columns = ["doc_id", "set_id", "grp", "family", "other", "block"]
        meet = wide.join(outside.select("family", "other").distinct(), "family").select(*columns)
        meet = meet.union(outside.withColumn("block", F.explode(all_blocks)).select(*columns))
        links = links.union(join_blocks(meet, "outside"))

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    classes = firsts.join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(lowest, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, similarity of 0.8 or more."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
