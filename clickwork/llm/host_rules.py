"""Quality rules for documents and for the hosts that they come from.

Simple rules mark single documents. A host whose documents fail too often is
dropped as a whole, since what passes there is mostly luck. The failure rate of a
host with few documents is uncertain, so it is drawn towards the common rate: a
beta distribution is fitted to the rates of all hosts and serves as the prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.llm.words import pieces, window_hashes, word_hashes
from clickwork.session import shared_dir
from clickwork.sources.tables import read_table

MIN_WORDS, REPEAT_PERCENT, WINDOW = 10, 20, 5
HOST_LIMIT = 0.5  # failure rate from which a host is dropped

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(hashes: np.ndarray, width: int = WINDOW) -> int:
    """Words inside any run of ``width`` words that the text has at least twice."""
    windows = window_hashes(hashes, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:len(windows)] += twice
    edges[width:] -= twice
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated runs. Words are split at ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(word_hashes(words))


def judge_documents(docs: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """The counts of every row of ``docs``, ``base_failed``, the host's ``host_rate`` and ``kept``.

    A document fails with fewer than 10 words, or with over a fifth of its words in repeated runs. It is kept if
    it doesn't fail and the drawn-in failure rate of its host is below ``limit``. Rows without a host form one
    host. Null texts count as empty. Rows stay as often as they occur; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts = np.array([text_counts(t) for t in batch.column(2).to_pylist()], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, counts.T.copy())],
                                             ["doc_id", "host", *_COUNTS])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    folder = shared_dir(docs.sparkSession, "text-counts")  # so that the host rates don't read the texts again
    docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host).cast("string"), F.lit("")),
                F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, host string, " + ", ".join(f"{c} long" for c in _COUNTS)).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder).withColumn("base_failed", failed)
    return rows.join(host_rates(rows), "host").withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") < limit)) \
        .select("doc_id", *_COUNTS, "base_failed", "kept", "host_rate")


def host_rates(rows: DataFrame) -> DataFrame:
    """``host, host_rate``: (failures + a) / (documents + a + b), with a and b from the hosts' mean and variance.

    The variance that chance alone gives hosts of their size is taken off first. If nothing is left, all hosts
    are alike and get nearly the common rate.
    """
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("var"),
                      F.avg(1 / F.col("n")).alias("chance"))
    even = F.col("mean") * (1 - F.col("mean"))
    spread = F.greatest(F.col("var") - even * F.col("chance"), even / 1000)
    weight = F.when(even > 0, even / spread - 1).otherwise(1.0)
    prior = prior.select("mean", F.greatest(weight, F.lit(0.01)).alias("weight"))
    return hosts.join(F.broadcast(prior)).select(  # one row
        "host", ((F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate"))


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge_documents(read_table(spark, sf_dir, "documents"))
