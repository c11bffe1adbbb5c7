"""Words of a batch of texts as 64-bit hashes, found with numpy on the Arrow buffers.

The corpus operators that run in Python compare, count and join words; none needs the words'
text. So a text column is never turned into Python strings: word bounds and hashes are array
operations over its bytes, a block at a time, and memory follows the block and the word count.

Only ASCII letters are lower-cased. Two different words share a hash with a chance of about
2**-64 a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_WHITE_SPACE = b"\t\n\x0b\x0c\r "
# Bytes that belong to words: all but ASCII white space; or ASCII digits, letters and all else.
VISIBLE = np.array([byte not in _WHITE_SPACE for byte in range(256)])
ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1), modulo 2**64."""
    factors = np.full(count, base & (2**64 - 1), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the bounds of each text's words.

    Text i has the words ``hashes[bounds[i]:bounds[i + 1]]``; a null or empty text has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[:offsets[-1]]
    hashes, starts, at, end = [], [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = _block_end(data, word_bytes, at, end)
        block = data[at:stop]
        edge = np.zeros(len(block) + 1, bool)  # where a text begins, a word cannot go on
        edge[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at] = True
        inside = np.concatenate(([False], word_bytes[block], [False]))
        first = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        last = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        up, down = (_UP, _DOWN) if len(block) <= BLOCK_BYTES else (
            _powers(_BASE, len(block)), _powers(_INVERSE, len(block)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[block] * up[:len(block)])))
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _block_end(data: np.ndarray, word_bytes: np.ndarray, at: int, end: int) -> int:
    """The end of the block that starts at ``at``: behind its last byte outside words."""
    size = BLOCK_BYTES
    while at + size < end:
        gaps = np.flatnonzero(~word_bytes[data[at:at + size]])
        if len(gaps):
            return at + int(gaps[-1]) + 1
        size *= 2  # a single word fills the block
    return end
