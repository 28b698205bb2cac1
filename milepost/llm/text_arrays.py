"""Words and word shingles of many texts at once, as numpy arrays.

A word is a maximal run of characters other than space and the control
characters tab to carriage return.  Words are hashed to 64 bits straight from
the UTF-8 bytes of an Arrow column, with A-Z read as a-z, so that no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


BYTE_CODES = _byte_codes()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray     # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins in data; one more for the end
    start: np.ndarray    # where each word begins in data
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of runs of texts of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at]
        at = upto


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of a run of texts given by bytes and offsets."""
    size = len(data)
    cut = np.zeros(size + 1, bool)
    cut[offsets] = True
    word = ~IS_SPACE[data]
    start = np.flatnonzero(word & (cut[:-1] | ~np.concatenate(([False], word[:-1]))))
    end = np.flatnonzero(word & (cut[1:] | ~np.concatenate((word[1:], [False])))) + 1
    up, down = _powers(1 << max(20, int(size).bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:size], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes.

    A text of fewer than ``size`` words has its whole word sequence as the
    only shingle; a text without words has none.
    """
    steps = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(words.hashes) - size + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs += mix(words.hashes[k:k + count] + steps[k])  * steps[k]
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            own = words.hashes[a:b]
            yield np.array([(mix(own + steps[:b - a]) * steps[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)])
        else:
            yield np.zeros(0, np.uint64)
