"""Stretches of a text in which the same words come again and again.

A run is a stretch of words that repeats with a period at least ``EXPONENT`` times and
that no neighbouring word continues. Two places of a run that are one period apart begin
the longest equal word sequences, different words stand before them and different words
after them: a maximal pair. In turn, a maximal pair whose places are close to each other
in relation to its length spans exactly one run, so runs are found by listing such pairs.

They come from the intervals of the sorted suffixes, bottom up: the suffixes of an interval begin
with the same words, and those of its parts differ in the next word. Each interval keeps its places in
lists by the word before them, so that only lists of different words are compared, and the smaller
part looks for near places in the larger one.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.llm.words import pieces, window_hashes

EXPONENT = 4  # a run holds its period at least so many times
SHORTEST = 6  # words
WINDOW = 5  # words; the two sequences of a pair are at least so long: 3 periods, and 6 words less the period

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: numbers in the order of the 2**k words that begin at each place, equal for equal words."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        ahead = np.zeros(n, np.int64)
        step = 1 << (len(ranks) - 1)
        ahead[:n - step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + ahead, return_inverse=True)[1])
    return ranks


def _common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common."""
    n, found = len(ranks[0]), np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        i, j = a + found, b + found
        inside = (i < n) & (j < n)
        same = inside.copy()
        same[inside] = ranks[k][i[inside]] == ranks[k][j[inside]]
        found += same.astype(np.int64) << k
    return found


def _merge(one: dict, two: dict, length: int, pairs: dict) -> dict:
    """Join two parts of an interval and note the near pairs between them; the lists are sorted."""
    if sum(map(len, one.values())) > sum(map(len, two.values())):
        one, two = two, one
    reach = length // (EXPONENT - 1)
    for word, places in one.items():
        for other, theirs in two.items():
            if other != word:
                for i in places:
                    for j in theirs[bisect_left(theirs, i - reach):bisect_right(theirs, i + reach)]:
                        key, gap = (min(i, j), length + abs(i - j)), abs(i - j)
                        if key[1] >= SHORTEST and gap < pairs.get(key, gap + 1):
                            pairs[key] = gap
    for word, places in one.items():
        two[word] = sorted(two[word] + places) if word in two else places
    return two


def _runs_between(words: np.ndarray, places: np.ndarray) -> dict[tuple[int, int], int]:
    """``(start, length): period`` of the runs whose first two periods begin at ``places``."""
    ranks = _ranks(words)
    places = places[np.argsort(ranks[-1][places])]
    lengths = _common_words(ranks, places[:-1], places[1:]).tolist()
    before = np.r_[-1, words[:-1]][places].tolist()
    pairs: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, dict]] = []
    for place, word, length in zip(places.tolist(), before, [*lengths, 0]):
        part = {word: [place]}
        while stack and stack[-1][0] > length:
            depth, left = stack.pop()
            part = _merge(part, left, depth, pairs)
        if length < WINDOW:
            stack.clear()
        elif stack and stack[-1][0] == length:
            stack.append((length, _merge(part, stack.pop()[1], length, pairs)))
        else:
            stack.append((length, part))
    return pairs


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a text, by start, then period.

    Both sequences of a pair consist of windows that the text repeats, so only stretches of repeated windows are
    looked at. A place can begin a pair only if its stretch goes on for the length that the nearest equal window demands.
    """
    numbers: dict = {}
    ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    if len(ids) < SHORTEST or len(numbers) == len(ids):
        return []
    windows = window_hashes(ids.astype(np.uint64), WINDOW)
    order = np.argsort(windows, kind="stable")
    gaps = np.where(windows[order][1:] == windows[order][:-1], np.diff(order), len(ids))
    nearest = np.empty(len(windows), np.int64)
    nearest[order] = np.minimum(np.r_[gaps, len(ids)], np.r_[len(ids), gaps])
    edges = np.flatnonzero(np.diff(np.r_[False, nearest < len(ids), False]))
    runs = []
    for first, end in edges.reshape(-1, 2).tolist():
        rest = np.arange(end - first, 0, -1) + WINDOW - 1
        places = np.flatnonzero(rest >= (EXPONENT - 1) * nearest[first:end])
        if len(places) > 1:
            found = _runs_between(ids[first:end + WINDOW - 1], places)
            runs += [(start + first, length, period) for (start, length), period in found.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repetitions(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words, of each run only its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found, texts = [], []
        for text in batch.column(1).to_pylist():
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = find_runs(words)
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            texts.append(b" ".join(without_repetitions(words, runs)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.list_(_RUN)), pa.array(texts, pa.binary())], ["doc_id", "runs", "text"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists start, length and period in words, by start and period. ``text`` has the words that are left when
    each run keeps only its first period, joined by single spaces. Words are runs without ASCII white space; case counts.
    A null or empty text has no runs and gives an empty text. Repeated rows are handled one by one.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))


def strongest_run(runs):
    """The run with the most periods; of equal ones the earliest, then that with the shortest period; null without runs."""
    def better(best, run):
        more = run["length"] * best["period"] - best["length"] * run["period"]
        return F.when(best.isNull() | (more > 0), run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)
