"""Narrow a large table to rows with certain ids before it is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB at most, whatever the number of ids


def only_likely(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` may be in ``ids``: none that is there is lost, a few others stay.

    The ids set bits of a bitmap of fixed size, which every task gets. Join the
    result with ``ids`` for the exact rows; then only few rows are shuffled.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    bits = (ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("__bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("__bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "__bucket")
            .where(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0)
            .drop("__bucket", "__bits"))
