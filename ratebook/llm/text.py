"""Vectorised hashing of the words of many texts at once.

Words are runs of bytes of an alphabet. Every byte value stands for a random
64-bit number, and a word's hash is a polynomial over them, so prefix sums over
a whole block of texts give the hash of any word, or of any part of one.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C13
BLOCK_BYTES = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def alphabet(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A number for each byte value: 0 for separators, A-Z as a-z if ``fold_case``."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: The ASCII white space that separates words; everything else belongs to them.
WHITE_SPACE = b"\t\n\v\f\r "
#: Letters, digits and every byte of a non-ASCII character stay.
NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 2**64)
    up, down = np.full(size, BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of about ``limit`` bytes: (first row, offsets of the texts, bytes). Nulls count as empty.

    A text is never cut; one that is longer than the limit is a block of its own.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


class Words:
    """The words of one block of texts: ``text`` is the row within the block of each."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, letters: np.ndarray):
        values = letters[data]
        inside = values != 0
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        before = np.concatenate(([False], inside[:-1])) if len(data) else inside
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        self.start = np.flatnonzero(inside & (begins[:-1] | ~before))
        self.end = np.flatnonzero(inside & (begins[1:] | ~after)) + 1
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        size = 1 << max(21, len(data).bit_length())
        up, self._down = _powers(size)
        values *= up[: len(data)]
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))

    def hashes(self, first: int | None = None) -> np.ndarray:
        """Of each word, or of its ``first`` bytes (the whole word if it is shorter)."""
        end = self.end if first is None else np.minimum(self.end, self.start + first)
        return mixed((self._sums[end] - self._sums[self.start]) * self._down[self.start])
