"""Portable hashes: deterministic in every run, task split and engine.

``unit_hash`` and ``key_hash`` are built on MD5 so that any SQL engine with an
``md5`` function can reproduce them exactly; ``hash_bucket`` uses Spark's
64-bit xxHash for speed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _text(*parts) -> Column:
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat(*[c.cast("string") for c in cols])


def unit_hash(*parts) -> Column:
    """u(s): the first 8 hex digits of MD5(s) as an integer, divided by 2^32.

    ``parts`` are concatenated as text; plain Python values become literals.
    The result is uniform on [0, 1).
    """
    digest = F.md5(_text(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def unit_hash_of(text: str) -> float:
    """:func:`unit_hash` of one Python string."""
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / TWO_POW_32


def key_hash(seed, *parts) -> Column:
    """A 60-bit non-negative integer hash of ``seed:parts`` (first 15 MD5 hex digits)."""
    digest = F.md5(_text(str(seed), ":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def unit_hash_sql(expr: str) -> str:
    """DuckDB form of :func:`unit_hash` for reference SQL."""
    return f"(('0x' || substr(md5({expr}), 1, 8))::BIGINT / 4294967296.0)"


def key_hash_sql(seed, expr: str) -> str:
    """DuckDB form of :func:`key_hash`."""
    return f"('0x' || substr(md5('{seed}:' || ({expr})::VARCHAR), 1, 15))::BIGINT"


def hash_bucket(field: str, value: Column, num_buckets: int, mask_zero: bool = False) -> Column:
    """Map a (field, value) pair into ``[0, num_buckets)`` with a 64-bit string hash.

    With ``mask_zero``, a written zero such as ``0`` or ``-0.00`` maps to 0 and
    every other value to ``[1, num_buckets)``.
    """
    text = value.cast("string")
    h = F.xxhash64(F.lit(field), text)
    if not mask_zero:
        return F.pmod(h, F.lit(num_buckets)).cast("bigint")
    is_zero = F.trim(text).rlike(r"^[+-]?(0+(\.0*)?|\.0+)$")
    return F.when(F.coalesce(is_zero, F.lit(False)), F.lit(0).cast("bigint")) \
        .otherwise((F.pmod(h, F.lit(num_buckets - 1)) + 1).cast("bigint"))
