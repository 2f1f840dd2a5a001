"""Token counts of the documents in flat token files that have no index.

Such a file is nothing but token ids of a fixed width, one document after the
other, each closed by an end-of-document id. Large files are read in blocks by
many tasks. Each block is searched for the id in one vector operation; a running
maximum over the blocks of a file then tells where a document that crosses blocks
began.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20


def _open(path: str) -> pa.NativeFile:
    url = urlsplit(path)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file(unquote(url.path))
    system, inside = fs.FileSystem.from_uri(path)
    return system.open_input_file(inside)


def _search(separator: int, kind: str, head: int):
    """Separators of each block, and the first ``head`` tokens of every document that begins in it."""
    width = np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with _open(path) as file:  # a few tokens more, for the head of a document that begins at the end
                    data = np.frombuffer(file.read_at(min(BLOCK_BYTES + head * width, size - start), start), kind)
                ends = np.flatnonzero(data[:BLOCK_BYTES // width] == separator)
                begins = np.r_[np.zeros(int(start == 0), np.int64), ends + 1]
                heads = [data[i:i + head].tolist() for i in begins] if head else [[]] * len(begins)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([start]), pa.array([size // width]),
                     pa.array([(ends + start // width).tolist()], pa.list_(pa.int64())),
                     pa.array([heads], pa.list_(pa.list_(pa.int64())))], ["file", "start", "size", "ends", "heads"])
    return run


def count_file_tokens(spark: SparkSession, path: str, separator: int, kind: str = "<u2", head: int = 0) -> DataFrame:
    """``file, position, n_tokens, head``: one row per document of the token files under ``path``.

    ``position`` numbers the documents of a file from 0. ``n_tokens`` doesn't count the separator. ``head`` holds
    the first tokens of a document, as many as asked for, which is where control tokens stand; it ends at the end
    of the file at the latest and may run into the next document if this one is shorter. Tokens after the last
    separator are one more document; a separator at the end starts none. Two separators in a row enclose a
    document of 0 tokens. Empty files have no documents. A file that is no whole number of tokens is an error.
    ``kind`` is a NumPy name such as ``<u2`` or ``<u4``.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of tokens: "), "path")).cast("long"))
    blocks = files.where("length > 0").select(
        "path", whole.alias("size"), F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(BLOCK_BYTES))).alias("start"))
    found = blocks.repartition("path", "start").mapInArrow(
        _search(separator, kind, head),
        "file string, start long, size long, ends array<long>, heads array<array<long>>")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "*", F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        F.last(F.try_element_at("heads", F.lit(-1)), ignorenulls=True).over(earlier).alias("open"))
    # the document that is open when a block begins comes first, those that begin in the block follow
    is_last = F.col("start") + BLOCK_BYTES >= F.col("size") * width
    rest = F.greatest(F.col("last"), F.coalesce(F.array_max("ends"), F.lit(-1))) + 1 < F.col("size")
    stops = F.when(is_last & rest, F.concat("ends", F.array("size"))).otherwise(F.col("ends"))
    heads = F.when(F.col("start") == 0, F.col("heads")).otherwise(F.concat(F.array("open"), "heads"))
    documents = stitched.select("file", "before", "last", stops.alias("stops"), heads.alias("heads")).select(
        "file", "before", F.posexplode(F.arrays_zip(
            F.col("stops"), F.slice(F.concat(F.array("last"), "stops"), F.lit(1), F.size("stops")).alias("froms"),
            F.slice("heads", F.lit(1), F.size("stops")).alias("heads"))).alias("n", "d"))
    return documents.select("file", (F.col("before") + F.col("n")).alias("position"),
                            (F.col("d.stops") - F.col("d.froms") - 1).alias("n_tokens"), F.col("d.heads").alias("head"))
