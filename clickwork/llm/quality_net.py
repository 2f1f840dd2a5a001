"""Text quality from a small convolutional network over UTF-8 bytes.

The network reads the whole text. Learned filters run over overlapping spans of
``SPAN`` bytes, one every ``STEP`` bytes; the strongest response of each filter
is kept for every chunk of ``CHUNK`` spans (half of which the next chunk shares).
A hidden layer looks at each chunk, the strongest and the mean response over all
chunks describe the text, and a logistic output turns them into one probability.
Only the text is an input.

Training runs on the driver, on at most ``TRAIN_DOCS`` labelled texts (see
:func:`training_sample`); scoring is one pass over all texts in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwork.llm.words import pieces
from clickwork.sources.tables import read_table

WIDTH, STEP, SPAN = 4, 4, 8  # byte vector width, bytes between spans, bytes in a span
FILTERS, HIDDEN, CHUNK = 32, 16, 64
TRAIN_DOCS, TRAIN_BYTES = 6000, 4096
THRESHOLD = 0.3


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def new_parameters(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def weights(*shape):
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    return {"byte": rng.normal(0, 1, (256, WIDTH)).astype(np.float32),
            "conv": weights(SPAN * WIDTH, FILTERS), "conv0": np.zeros(FILTERS, np.float32),
            "chunk": weights(FILTERS, HIDDEN), "chunk0": np.zeros(HIDDEN, np.float32),
            "out": weights(2 * HIDDEN, 1)[:, 0], "out0": np.zeros(1, np.float32)}


def _blocks(data: np.ndarray) -> np.ndarray:
    """The bytes in rows of STEP, padded with zeros to at least one half chunk and one row more."""
    half = CHUNK // 2
    rows = max(1, -(-len(data) // (STEP * half))) * half + 1
    padded = np.zeros(rows * STEP, np.uint8)
    padded[:len(data)] = data
    return padded.reshape(rows, STEP)


def _responses(p: dict[str, np.ndarray], blocks: np.ndarray) -> np.ndarray:
    """Filter responses per span: each span is one row of bytes and the next one."""
    vectors = p["byte"][blocks].reshape(len(blocks), STEP * WIDTH)
    half = STEP * WIDTH
    return vectors[:-1] @ p["conv"][:half] + vectors[1:] @ p["conv"][half:] + p["conv0"]


def score_text(p: dict[str, np.ndarray], text: str | None) -> float:
    """Probability of good quality; a long text is read in parts, so memory stays bounded."""
    data, half, most = _bytes(text), CHUNK // 2, []
    part = STEP * half * 1024
    for start in range(0, max(1, len(data)), part):
        piece = _responses(p, _blocks(data[start:start + part + STEP]))
        count = max(1, -(-len(data[start:start + part]) // (STEP * half)))
        most.append(piece[:count * half].reshape(count, half, FILTERS).max(axis=1))
    halves = np.concatenate(most)
    chunks = np.maximum(halves, np.r_[halves[1:], halves[-1:]])
    hidden = np.maximum(np.maximum(chunks, 0) @ p["chunk"] + p["chunk0"], 0)
    z = np.concatenate([hidden.max(axis=0), hidden.mean(axis=0)]) @ p["out"] + p["out0"][0]
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _gradient(p: dict[str, np.ndarray], blocks: np.ndarray, label: int, weight: float, g: dict) -> float:
    """Add one text's gradient to ``g``; returns its loss."""
    half = CHUNK // 2
    r = _responses(p, blocks)
    n = len(r) // half
    cut = r.reshape(n, half, FILTERS)
    at = cut.argmax(axis=1)
    halves = np.take_along_axis(cut, at[:, None], axis=1)[:, 0]
    after = np.minimum(np.arange(n) + 1, n - 1)
    later = halves[after] > halves
    chunks = np.where(later, halves[after], halves)
    active = np.maximum(chunks, 0)
    pre = active @ p["chunk"] + p["chunk0"]
    hidden = np.maximum(pre, 0)
    top = hidden.argmax(axis=0)
    features = np.concatenate([hidden[top, np.arange(HIDDEN)], hidden.mean(axis=0)])
    prob = 1 / (1 + np.exp(-np.clip(features @ p["out"] + p["out0"][0], -30, 30)))
    d = np.float32((prob - label) * weight)
    g["out"] += d * features
    g["out0"] += d
    d_hidden = np.repeat((d * p["out"][HIDDEN:] / n)[None], n, axis=0)
    d_hidden[top, np.arange(HIDDEN)] += d * p["out"][:HIDDEN]
    d_hidden *= pre > 0
    g["chunk"] += active.T @ d_hidden
    g["chunk0"] += d_hidden.sum(axis=0)
    d_chunks = (d_hidden @ p["chunk"].T) * (chunks > 0)
    d_halves = np.where(later, 0, d_chunks)
    np.add.at(d_halves, after, np.where(later, d_chunks, 0))
    spans = at + (np.arange(n) * half)[:, None]  # the span that gave each strongest response
    rows = np.stack([blocks[spans], blocks[spans + 1]], axis=2).reshape(n, FILTERS, SPAN)
    seen = p["byte"][rows].reshape(n, FILTERS, SPAN * WIDTH)
    g["conv"] += np.einsum("nfk,nf->kf", seen, d_halves)
    g["conv0"] += d_halves.sum(axis=0)
    back = (d_halves[:, :, None] * p["conv"].T[None]).reshape(-1, WIDTH)
    for k in range(WIDTH):
        g["byte"][:, k] += np.bincount(rows.ravel(), back[:, k], 256).astype(np.float32)
    return float(-np.log(max(1e-9, prob if label else 1 - prob)) * weight)


def fit(texts: list[str | None], labels: list[int], epochs: int = 6, batch: int = 32, rate: float = 0.004,
        seed: int = 7) -> dict[str, np.ndarray]:
    """Train with Adam; both labels weigh the same in total. Texts beyond ``TRAIN_BYTES`` give one window per epoch."""
    p = new_parameters(seed)
    if not texts:
        return p
    rng = np.random.default_rng(seed)
    data = [_bytes(t) for t in texts]
    share = np.clip(np.mean(labels), 0.02, 0.98)
    mean = {k: np.zeros_like(v) for k, v in p.items()}
    square = {k: np.zeros_like(v) for k, v in p.items()}
    step = 0
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        order = rng.permutation(len(data))
        for start in range(0, len(order), batch):
            g = {k: np.zeros_like(v) for k, v in p.items()}
            own = order[start:start + batch]
            for i in own:
                at = int(rng.integers(0, max(1, len(data[i]) - TRAIN_BYTES + 1)))
                _gradient(p, _blocks(data[i][at:at + TRAIN_BYTES]), labels[i],
                          0.5 / (share if labels[i] else 1 - share) / len(own), g)
            step += 1
            for k in p:
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.001 * (g[k] ** 2 - square[k])
                p[k] -= pace * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return p


def held_out() -> F.Column:
    """Every fifth document by a checksum of its id is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def text_window(size: int) -> Column:
    """So many characters of ``text``, from a place that a hash of the id chooses."""
    places = F.greatest(F.length("text") - size, F.lit(0)) + 1
    return F.col("text").substr(F.pmod(F.xxhash64("doc_id", F.lit("window")), places).cast("int") + 1, F.lit(size))


def training_sample(docs: DataFrame, labels: DataFrame, size: int = TRAIN_DOCS) -> tuple[list[str], list[int]]:
    """Up to ``size`` labelled texts outside the held-out part, half of each label, chosen by a hash of the id.

    The classes are evened out because poor texts are rare. Of a long text comes a window of 64 KB, which begins
    anywhere in it; scoring always reads whole texts.
    """
    own = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").where(~held_out())
    chosen = None
    for label in (0, 1):
        part = own.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", text_window(65536).alias("text")).where("text is not null")
            .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(size).collect())
    return [r["text"] for r in rows], [r["quality"] for r in rows]


def score_documents(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with a column ``score``, replacing one of that name; null and empty texts get the score of no bytes."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("score")
    names = [f"_{i}" for i in range(len(docs.columns))]  # Arrow needs distinct names
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        for batch in pieces(batches):
            scores = pa.array([score_text(p, t) for t in batch.column(text).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, "score"])
    plain = docs.toDF(*names)
    schema = T.StructType([*plain.schema, T.StructField("score", T.DoubleType())])
    return plain.mapInArrow(run, schema).toDF(*docs.columns, "score")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.3)."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit(*training_sample(docs, read_table(spark, sf_dir, "labels")))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
