"""Remove passages that already occurred, by sentences and by words.

From every sentence on, the shortest run of at least ``RUN`` sentences and
``MIN_WORDS`` words is hashed. A run that occurs more than once stays where it is
first, in the order of doc_id and place; elsewhere its sentences are removed.
A sentence of ``LONG`` words is a run by itself. Shorter passages are left alone:
phrases such as a greeting repeat without being copies.

A changed word, or a cut within a sentence, breaks such runs. So stretches of
``STRETCH`` words are hashed too, wherever sentences end. The smallest hash of every
``CHOICE`` neighbours is kept: copies choose the same places, any copy of
``STRETCH + CHOICE - 1`` words has one, and the stretches chosen in it leave no gap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickwork.llm.words import pieces, scramble, split_words, window_hashes, word_hashes
from clickwork.session import shared_dir
from clickwork.sources.tables import read_table

RUN, MIN_WORDS, LONG = 2, 12, 40
STRETCH, CHOICE = 27, 24
BY_WORD = 1 << 30  # added to the place of a stretch, which counts words and not sentences

_END = re.compile(r"[.!?…。！？]+[\"'»”’)]*\s+|[。！？]+|\n\s*")
_SPACED_WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+[ \t\n\r\x0b\x0c]*")


def split_sentences(text: str) -> list[str]:
    """The text in pieces that end after a sentence or line, with the white space that follows; joined they give it."""
    cuts = [0, *(m.end() for m in _END.finditer(text))]
    if cuts[-1] < len(text):
        cuts.append(len(text))
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def run_lengths(words: list[int], run: int, min_words: int) -> np.ndarray:
    """Sentences in the run that begins with each sentence, given their words; 0 where the text ends before."""
    total, start = np.cumsum([0, *words]), np.arange(len(words))
    ends = np.maximum(start + run, np.searchsorted(total, total[:-1] + min_words))
    ends = np.where(np.array(words, np.int64) >= LONG, start + 1, ends)
    return np.where(ends <= len(words), ends - start, 0)


def stretch_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the chosen stretches."""
    if len(words) < STRETCH + CHOICE - 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = word_hashes(words)
    for step in (1, 3, 9):  # 3, 9 and 27 words
        n = len(hashes) - 2 * step
        hashes = scramble(hashes[:n] * np.uint64(3) + hashes[step:n + step] * np.uint64(5) + hashes[2 * step:])
    least = np.lib.stride_tricks.sliding_window_view(hashes, CHOICE).argmin(axis=1) + np.arange(len(hashes) - CHOICE + 1)
    places = least[np.r_[True, least[1:] != least[:-1]]]
    return hashes[places], places


def run_hashes(text: str | None, run: int = RUN, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all runs and stretches. Case and white space don't matter.

    Sentences without words are passed over, so an empty line within a copy doesn't hide it.
    """
    words = [split_words(s) for s in split_sentences(text)] if text else []
    places = np.array([i for i, w in enumerate(words) if w], np.int64)
    words = [w for w in words if w]
    hashes = np.fromiter((xxh3_64_intdigest(b" ".join(w)) for w in words), np.uint64, len(words))
    lengths = run_lengths([len(w) for w in words], run, min_words)
    found = np.zeros(len(lengths), np.uint64)
    for n in np.unique(lengths[lengths > 0]):  # few, as every sentence has a word
        at = np.flatnonzero(lengths == n)
        found[at] = window_hashes(hashes, int(n))[at]
    stretches, first_words = stretch_hashes([w for s in words for w in s])
    return np.r_[found[lengths > 0], stretches], np.r_[places[lengths > 0], first_words + BY_WORD]


def without_runs(text: str, starts: list[int], run: int = RUN, min_words: int = MIN_WORDS) -> tuple[str, int]:
    """The text without the runs and stretches at these places, and the number of sentences that lost words."""
    sentences = split_sentences(text)
    words = [len(split_words(s)) for s in sentences]
    filled = [i for i, n in enumerate(words) if n]
    lengths = run_lengths([words[i] for i in filled], run, min_words)
    order, first = {i: n for n, i in enumerate(filled)}, np.cumsum([0, *words])
    drop = np.zeros(first[-1], bool)
    for at in starts:
        if at >= BY_WORD:
            drop[at - BY_WORD:at - BY_WORD + STRETCH] = True
        else:
            n = order[at]
            drop[first[at]:first[filled[n + lengths[n] - 1] + 1]] = True
    kept, changed = [], 0
    for sentence, a, b in zip(sentences, first, first[1:]):
        gone = drop[a:b]
        changed += bool(gone.any())
        if not gone.any():
            kept.append(sentence)
        elif not gone.all():
            parts = _SPACED_WORD.findall(sentence)
            kept += [part for part, out in zip(parts, gone) if not out]
            if gone[-1] and "\n" in parts[-1]:
                kept.append("\n")  # what follows stays on its own line
    return "".join(kept), changed


def _as_runs(run: int, min_words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids, hashes, places = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for doc_id, text, sign in zip(*(column.to_pylist() for column in batch.columns)):
                found, at = run_hashes(text, run, min_words)
                ids.append(np.full(len(found), doc_id, np.int64))
                hashes.append(found)
                places.append((np.int64(sign) << 32) + at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate([np.empty(0, np.int64), *ids])),
                 pa.array(np.concatenate(places))], ["hash", "doc_id", "at"])
    return make


def _without(run: int, min_words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, counts = [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = 0
                if text and starts:
                    text, gone = without_runs(text, starts, run, min_words)
                texts.append(text)
                counts.append(gone)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32())],
                                             ["doc_id", "text", "n_removed"])
    return make


def remove_repeated_sentences(docs: DataFrame, run: int = RUN, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text, n_removed`` for every row of ``docs`` (``doc_id``, ``text``), without repeated passages.

    ``n_removed`` counts the sentences that were removed, wholly or in part.
    Rows with the same doc_id are one document if their texts are equal, and different ones if not. Rows without
    doc_id and null texts stay as they are. A document that is a copy from end to end becomes empty. Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("sign", F.hash("text"))
    folder = shared_dir(docs.sparkSession, "sentence-runs")
    (docs.where("doc_id is not null").mapInArrow(_as_runs(run, min_words), "hash long, doc_id long, at long")
     .write.parquet(f"{folder}/runs"))
    runs = docs.sparkSession.read.parquet(f"{folder}/runs")
    place = F.struct("doc_id", "at")  # the upper half of ``at`` tells apart different texts under one id
    # partial sums shrink a passage that very many documents share to one row per task
    (runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
     .where("first <> last").select("hash", "first").write.parquet(f"{folder}/repeated"))
    repeated = docs.sparkSession.read.parquet(f"{folder}/repeated")  # a table, so that the join can split a hot passage
    # in a text that repeats a few words over and over, stretches that overlap the first one belong to it
    overlap = ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("at").bitwiseAND(BY_WORD) != 0)
               & (F.col("at") - F.col("first.at") < STRETCH))
    later = runs.join(repeated, "hash").where((place != F.col("first")) & ~overlap)
    starts = later.groupBy("doc_id", F.shiftright("at", 32).cast("int").alias("sign")).agg(
        F.collect_set(F.col("at").bitwiseAND(F.lit((1 << 32) - 1))).alias("starts"))
    return docs.join(starts, ["doc_id", "sign"], "left").select("doc_id", "text", "starts").mapInArrow(
        _without(run, min_words), "doc_id long, text string, n_removed int")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages that another document, or an earlier place, already has."""
    return remove_repeated_sentences(read_table(spark, sf_dir, "documents"))
