"""Cutting names that are written without spaces into words, with a word list learned from the names.

A sequence of characters counts as a word if it is frequent, stands in varying
surroundings, and can't be cut into two parts of which the same holds. A name is then
cut so that its words are the most probable ones together. Brackets are words of their
own, and runs of ASCII letters and digits stay whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.functions.text import BRACKETS

LONGEST = 6  # characters of a learned word
LEAST_COUNT = 3
FREE = 1.0  # entropy (nats) of the neighbouring characters from which on a sequence begins or ends there
UNKNOWN = 4.0  # how much less probable than the rarest word a character outside the word list is, in nats

_PIECES = f"{BRACKETS}|[A-Za-z0-9]+|(?:(?!{BRACKETS})[^A-Za-z0-9])+"


def _chains(names: DataFrame) -> DataFrame:
    """``name, at, chain``: the stretches of each name that may have to be cut, with their place among the pieces."""
    pieces = F.regexp_extract_all("name", F.lit(_PIECES), 0)
    return names.select("name", F.posexplode(pieces).alias("at", "chain")).where(
        (F.length("chain") > 1) & ~F.col("chain").rlike("^[A-Za-z0-9]"))


def _sequences(chain: Column) -> Column:
    """All sequences of up to ``LONGEST`` characters with their place and neighbours; null at the ends of the chain."""
    n = F.length(chain)
    ends = lambda i: F.sequence(i, F.least(i + LONGEST - 1, n))
    one = lambda i, j: F.struct(
        i.alias("first"), (j - i + 1).alias("size"), chain.substr(i, j - i + 1).alias("word"),
        F.when(i > 1, chain.substr(i - 1, F.lit(1))).alias("before"), F.when(j < n, chain.substr(j + 1, F.lit(1))).alias("after"))
    return F.flatten(F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(ends(i), lambda j: one(i, j))))


def _freedom(found: DataFrame, side: str) -> DataFrame:
    """Entropy of the characters on one side of each sequence. Every end of a chain counts as another character."""
    counts = found.groupBy("word", side).agg(F.count(F.lit(1)).alias("n"))
    weight = F.when(F.col(side).isNull(), F.lit(0.0)).otherwise(F.col("n") * F.log("n"))
    return counts.groupBy("word").agg(F.sum("n").alias("count"), (F.log(F.sum("n")) - F.sum(weight) / F.sum("n")).alias(side))


def learn_words(names: DataFrame) -> DataFrame:
    """``word, count`` learned from the distinct values of ``name``."""
    found = _chains(names.select("name").distinct()).select(F.inline(_sequences(F.col("chain"))))
    known = _freedom(found, "before").join(_freedom(found, "after").drop("count"), "word").where(F.col("count") >= LEAST_COUNT)
    size = F.length("word")
    # a real cut: many different characters follow what stands before it, and many precede what comes after it
    cuts = known.where(size > 2).select("word", F.explode(F.sequence(F.lit(1), size - 1)).alias("at")).select(
        "word", F.col("word").substr(F.lit(1), F.col("at")).alias("left"), F.expr("substr(word, at + 1)").alias("right"))
    cut = cuts.join(known.where(F.col("after") >= FREE).select(F.col("word").alias("left")), "left").join(
        known.where(F.col("before") >= FREE).select(F.col("word").alias("right")), "right")
    free = (F.col("before") >= FREE) & (F.col("after") >= FREE)
    return known.where(free | (size == 1)).join(cut.select("word").distinct(), "word", "left_anti").select("word", "count")


def _best_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cuts = []
        for chain, words, rare in zip(*(batch.column(c).to_pylist() for c in ("chain", "words", "rare"))):
            costs = {(w["first"] - 1, w["size"]): w["cost"] for w in words if w["cost"] is not None}
            best = [(0.0, 0)] + [(math.inf, 0)] * len(chain)
            for i in range(len(chain)):
                for size in range(1, min(LONGEST, len(chain) - i) + 1):
                    cost = costs.get((i, size), rare + UNKNOWN if size == 1 else math.inf) + best[i][0]
                    if cost < best[i + size][0]:
                        best[i + size] = cost, i
            path, end = [], len(chain)
            while end:
                path.append(chain[best[end][1]:end])
                end = best[end][1]
            cuts.append(path[::-1])
        yield pa.RecordBatch.from_arrays([batch.column("chain"), pa.array(cuts, pa.list_(pa.string()))], ["chain", "cut"])


def cut_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, words`` for every distinct ``name``; the words joined give the name. A null name has no words.

    ``words`` has ``word`` and ``count``. Each chain of characters is looked up in it by a join, so the list may be of any size.
    """
    names = names.select("name").distinct()
    total = words.agg(F.log(F.sum("count")).alias("all"), (F.log(F.sum("count")) - F.log(F.min("count"))).alias("rare"))
    costs = words.join(F.broadcast(total)).select("word", (F.col("all") - F.log("count")).alias("cost"))  # one row of totals
    chains = _chains(names)
    looked_up = chains.select("chain").distinct().select("chain", F.inline(_sequences(F.col("chain")))).join(costs, "word", "left")
    lists = looked_up.groupBy("chain").agg(F.collect_list(F.struct("first", "size", "cost")).alias("words")).join(
        F.broadcast(total.select(F.coalesce("rare", F.lit(0.0)).alias("rare"))))
    cuts = lists.select("chain", "words", "rare").mapInArrow(_best_path, "chain string, cut array<string>")
    by_name = chains.join(cuts, "chain").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("at", "cut"))).alias("cuts"))
    pieces = F.regexp_extract_all("name", F.lit(_PIECES), 0)
    cut = F.flatten(F.transform(pieces, lambda piece, at: F.coalesce(F.try_element_at(F.col("cuts"), at), F.array(piece))))
    return names.join(by_name, "name", "left").select("name", cut.alias("words"))
