"""Fluency of documents: stupid-backoff scores from the word pairs of the whole corpus.

A word scores the share of its pair among all followers of the word before it.
If no other document has the pair, it scores ``BACKOFF`` times its own share of
all words. A document's own counts are taken off first, else every text would
know itself.

The count tables are partitioned by hash. Documents are gathered in batches; a
batch sends each of its distinct pairs and words once, with the count, to the
partition of its hash, and gets back how often it occurs elsewhere. So a frequent
pair costs one entry for each batch, not one for each occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.llm.words import split_words, window_hashes, word_hashes
from clickwork.session import default_parallelism
from clickwork.sources.tables import read_table

BACKOFF = 0.4
BATCH_BYTES = 16 << 20  # text in a batch, on average
_ALL = np.uint64(2**64 - 1)  # stands for every word; its count is the size of the corpus


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, hashes of the pairs that end with each word (0 for a first word), words per text."""
    words = [word_hashes(split_words(t)) for t in texts]
    pairs = [np.r_[np.zeros(min(1, len(w)), np.uint64), window_hashes(w, 2)] for w in words]
    empty = [np.empty(0, np.uint64)]
    return np.concatenate(empty + words), np.concatenate(empty + pairs), np.array([len(w) for w in words], np.int64)


def _tables(words: np.ndarray, pairs: np.ndarray):
    """Distinct hashes and their counts, ascending; then for each word and each pair its place among them."""
    items, at, counts = np.unique(np.r_[words, pairs, np.full(1, _ALL)], return_inverse=True, return_counts=True)
    counts[-1] += len(words) - 1
    return items, counts, at[:len(words)], at[len(words):-1]


def _send(buckets: int):
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)

    def run(table: pa.Table) -> pa.Table:
        words, pairs, _ = _grams(table.column("text").to_pylist())
        items, counts, _, _ = _tables(words, pairs)
        cuts = [0, *np.searchsorted(items, edges), len(items)]
        parts = list(zip(cuts, cuts[1:]))
        return pa.table({"batch": pa.array([table.column("batch")[0].as_py()] * buckets, pa.int32()),
                         "bucket": pa.array(range(buckets), pa.int32()),
                         "items": pa.array([items[a:b].tobytes() for a, b in parts], pa.binary()),
                         "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in parts], pa.binary())})
    return run


def _count(table: pa.Table) -> pa.Table:
    """How often each item of a batch occurs in other batches, in the order in which it was sent."""
    packed = table.column("counts").to_pylist()
    items = np.frombuffer(b"".join(table.column("items").to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(packed), np.uint32).astype(np.float64)
    elsewhere = np.zeros(len(items), np.float32)
    if len(items):
        order = np.argsort(items)
        ordered = items[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        totals = np.add.reduceat(counts[order], starts)
        elsewhere[order] = np.repeat(totals, np.diff(np.r_[starts, len(items)])) - counts[order]
    ends = np.cumsum([len(p) // 4 for p in packed])
    return table.select(["batch", "bucket"]).append_column(
        "elsewhere", pa.array([part.tobytes() for part in np.split(elsewhere, ends[:-1])], pa.binary()))


def _own_counts(at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every position, how often the same text has the same item."""
    order = np.lexsort((at, text))
    new = np.r_[True, (at[order][1:] != at[order][:-1]) | (text[order][1:] != text[order][:-1])]
    starts = np.flatnonzero(new)
    out = np.empty(len(at), np.int64)
    out[order] = np.repeat(np.diff(np.r_[starts, len(at)]), np.diff(np.r_[starts, len(at)]))
    return out


def _score(docs: pa.Table, counted: pa.Table) -> pa.Table:
    words, pairs, sizes = _grams(docs.column("text").to_pylist())
    items, counts, word_at, pair_at = _tables(words, pairs)
    order = np.argsort(np.asarray(counted.column("bucket")))
    sent = counted.column("elsewhere").to_pylist()
    total = np.frombuffer(b"".join(sent[i] for i in order), np.float32) + counts.astype(np.float64)
    scores, seen = np.zeros(len(sizes)), np.zeros(len(sizes), np.int64)
    if len(words):
        text = np.repeat(np.arange(len(sizes)), sizes)
        rest = total[-1] - sizes[text]  # words in other documents
        word = total[word_at] - _own_counts(word_at, text)
        pair = total[pair_at] - _own_counts(pair_at, text)
        first = np.r_[True, text[1:] != text[:-1]]
        known = ~first & (pair > 0.5)
        before = np.r_[1.0, word[:-1]]
        share = np.where(known, pair / np.maximum(np.maximum(before, pair), 1), BACKOFF * np.maximum(word, 0.5) / np.maximum(rest, 1))
        scores = np.bincount(text, np.log(np.minimum(share, 1)), len(sizes))
        seen = np.bincount(text, known, len(sizes)).astype(np.int64)
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(sizes), "n_known_pairs": pa.array(seen),
                     "log_score": pa.array(scores),
                     "word_score": pa.array(scores / np.maximum(sizes, 1), mask=sizes == 0)})


def backoff_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_known_pairs, log_score, word_score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``log_score`` sums the natural logarithms over the words, ``word_score`` is their mean; higher is more
    fluent. Words are runs without ASCII white space, A-Z in lower case. Words that no other document has count
    as half an occurrence. Null and empty texts have no words, a sum of 0 and no mean. Repeated rows count as
    documents of their own; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = default_parallelism(docs.sparkSession)
    batches = max(1, -(-size // BATCH_BYTES))
    docs = docs.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int"))
    counted = (docs.groupBy("batch").applyInArrow(_send(buckets), "batch int, bucket int, items binary, counts binary")
               .groupBy("bucket").applyInArrow(_count, "batch int, bucket int, elsewhere binary"))
    return docs.groupBy("batch").cogroup(counted.groupBy("batch")).applyInArrow(
        _score, "doc_id long, n_words long, n_known_pairs long, log_score double, word_score double")


def document_fluency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under the language model of all other documents."""
    return backoff_scores(read_table(spark, sf_dir, "documents"))
