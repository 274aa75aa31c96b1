"""Word splitting and per-word caches shared by the text operators.

Tasks receive text as Arrow batches. Columns are read as UTF-8 bytes, because
lower-casing, mapping and splitting ASCII is much faster on bytes than on text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Longest stretch of rows turned into Python objects at once, in bytes of text.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one piece stay near SLICE_BYTES (one row at least)."""
    for batch in batches:
        rows = batch.num_rows
        step = max(1, int(rows * SLICE_BYTES / max(1, batch.column(column).nbytes)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as bytes; null becomes the empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def separators(keep) -> bytes:
    """A table for bytes.translate: A-Z in lower case, bytes that ``keep`` refuses as spaces."""
    lowered = bytes(range(256)).lower()
    return bytes(b if keep(b) else 0x20 for b in lowered)


class WordCache(dict):
    """Values by word, computed on first sight; emptied when full so that memory stays bounded."""

    def __init__(self, compute, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


#: What the last task of this worker process kept for the next ones, by its name.
_kept: dict = {}


def let_go() -> None:
    """Free what earlier tasks kept, before something else that is large is built."""
    _kept.clear()


def kept(name, make):
    """A large table that later tasks of the process use again; it holds one such table at a time."""
    if name not in _kept:
        let_go()
        _kept[name] = make()
    return _kept[name]


def word_hash(word: bytes) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))
