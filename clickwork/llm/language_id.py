"""Language of a text from averaged subword vectors.

Every run of three and of four bytes is hashed to one of ``BUCKETS`` vectors. A
text is the mean of its vectors; a linear softmax layer names the language.
Vectors and layer are trained together by stochastic gradient descent on at most
``TRAIN_DOCS`` texts per language. Texts kept back from training set the
temperature of the scores and the score below which an answer is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.llm.quality_net import held_out, text_window
from clickwork.llm.words import pieces
from clickwork.sources.tables import read_table

BUCKETS, WIDTH = 1 << 16, 16
TRAIN_DOCS, TRAIN_BYTES = 1500, 2048
RIGHT_SHARE = 0.99  # of the accepted answers
MAX_LANGUAGES = 1000

_LETTER = re.compile(r"[^\W\d_]")  # also finds characters such as ½ and Ⅷ


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def subwords(data: np.ndarray) -> np.ndarray:
    """Bucket numbers of all runs of three and four bytes."""
    b = np.concatenate([[32], data, [32, 32]]).astype(np.uint32)
    three = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    four = three[:-1] * np.uint32(0x27D4EB2F) + b[3:] * np.uint32(0x165667B1)
    return np.concatenate([three >> np.uint32(16), four >> np.uint32(16)])


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Scores per bucket and language: vectors times layer, which is all that prediction needs."""

    def __init__(self, names: list[str], table: np.ndarray, bias: np.ndarray, heat: float = 1.0, least: float = 0.0):
        self.names, self.table, self.bias, self.heat, self.least = names, table, bias, heat, least

    def logits(self, text: str) -> np.ndarray:
        data, total, count = _bytes(text), self.bias * 0, 0
        for start in range(0, len(data), 1 << 20):
            found = subwords(data[start:start + (1 << 20)])
            total = total + self.table[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / max(1, count) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability, and whether the answer can be relied on; ``und`` for a text without letters."""
        if not text or not self.names or not has_letter(text):
            return "und", 0.0, False
        p = _softmax(self.logits(text) / self.heat)
        best = int(p.argmax())
        return self.names[best], float(p[best]), bool(p[best] >= self.least)


def fit(texts: list[str], languages: list[str], epochs: int = 5, rate: float = 0.5, seed: int = 3) -> LanguageModel:
    """Train on four of five texts and calibrate on the rest."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(names)), np.float32), np.zeros(len(names), np.float32)
    wanted = np.array([names.index(x) for x in languages], np.int64)
    data = [_bytes(t) for t in texts]
    order = rng.permutation(len(data))
    kept, train = order[:len(order) // 5], order[len(order) // 5:]
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            at = int(rng.integers(0, max(1, len(data[i]) - TRAIN_BYTES + 1)))
            found, counts = np.unique(subwords(data[i][at:at + TRAIN_BYTES]), return_counts=True)
            part = (counts / counts.sum()).astype(np.float32)
            mean = part @ vectors[found]
            error = _softmax(mean @ layer + bias)
            error[wanted[i]] -= 1
            back = layer @ error
            layer -= pace * np.outer(mean, error)
            bias -= 0.1 * pace * error
            vectors[found] -= pace * len(found) ** 0.5 * part[:, None] * back
    model = LanguageModel(names, vectors @ layer, bias)
    if len(kept):
        _calibrate(model, [texts[i] for i in kept], wanted[kept])
    return model


def _calibrate(model: LanguageModel, texts: list[str], wanted: np.ndarray) -> None:
    """Choose the temperature with the least log loss, then the lowest score above which enough answers are right."""
    z = np.array([model.logits(t) for t in texts])
    heats = np.geomspace(0.05, 5, 40)
    loss = [-np.log(_softmax(z / h)[np.arange(len(z)), wanted] + 1e-12).mean() for h in heats]
    model.heat = float(heats[int(np.argmin(loss))])
    p = _softmax(z / model.heat)
    score, right = p.max(axis=1), p.argmax(axis=1) == wanted
    order = np.argsort(-score)
    good = np.flatnonzero(np.cumsum(right[order]) >= RIGHT_SHARE * np.arange(1, len(order) + 1))
    model.least = float(score[order][good[-1]]) if len(good) else 1.0


def training_sample(docs: DataFrame, size: int = TRAIN_DOCS) -> tuple[list[str], list[str]]:
    """Up to ``size`` texts of each language outside the held-out part, by a hash of the id.

    Of a long text comes a window of 16 KB, which begins anywhere in it.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null").where(~held_out())
    groups = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES + 1).collect()
    if len(groups) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    # a share of each language that yields some more texts than wanted, so that few are ranked
    shares = F.lit(None).cast("double")
    for g in groups:
        shares = F.when(F.col("lang") == g["lang"], min(1.0, 1.5 * size / g["count"] + 50 / g["count"])).otherwise(shares)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    few = known.select("doc_id", "lang", text_window(16384).alias("text"), place.alias("place"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id", "text"))
    rows = few.where(F.col("place") < shares).withColumn("rank", rank).where(F.col("rank") <= size) \
        .orderBy("place", "doc_id").collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` with ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs`` (``doc_id``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, accepted``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return with_language(docs, fit(*training_sample(docs))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
