"""64-bit hashes of words and byte windows, computed over many texts at once.

A text's bytes get random 64-bit values, weighted by powers of an odd number
and summed up; the hash of any span is then one subtraction and one product,
so the words or windows of a whole batch of texts cost a few array operations.
Equal spans always hash alike; spans that differ collide with a probability of
about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALNUM = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Bytes of words between ASCII white space.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, out=up), np.cumprod(down, out=down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Texts:
    """A few megabytes of texts laid end to end, one zero byte after each."""

    def __init__(self, texts: list[bytes | None], lower: bool = True):
        parts = [t or b"" for t in texts]
        self.data = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)  # the bytes; a text's own zero bytes stay
        if lower:
            self.data = _LOWER[self.data]
        self.lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths + 1)])[:-1].astype(np.int64)
        size = 1 << max(21, int(len(self.data)).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * self._up[:len(self.data)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, end)."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of the window of ``width`` bytes at every offset (also across text ends)."""
        n = max(0, len(self.data) - width + 1)
        return mix((self._sums[width:width + n] - self._sums[:n]) * self._down[:n])

    def words(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word of the given byte kind."""
        inside = kind[self.data]
        inside[self.starts + self.lengths] = False
        edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        return start, end, np.searchsorted(self.starts, start, side="right") - 1


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Rows in runs of at most ``limit`` text bytes (a longer text stands alone)."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        begin = held = 0
        for i, text in enumerate(texts):
            size = len(text or b"") + 1
            if held and held + size > limit:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, held = i, 0
            held += size
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]
