"""Words of a text as 64-bit hashes, and Arrow batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """Words are runs of anything but ASCII white space; A-Z become lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> _SHIFT)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One order-sensitive hash per run of ``width`` consecutive items; none if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = hashes[:n] * _MIX
    for k in range(1, width):
        h = (h + hashes[k:k + n]) * _MIX
    return scramble(h)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct shingles; a shorter text is one shingle, a text without words has none."""
    hashes = word_hashes(split_words(text))
    if len(hashes) == 0:
        return hashes
    shingles = np.sort(window_hashes(hashes, min(width, len(hashes))))
    return shingles[np.r_[True, shingles[1:] != shingles[:-1]]]


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that Python holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
