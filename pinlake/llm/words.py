"""Words of whole texts as arrays: where each starts and ends, and a hash.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. The functions work on an Arrow column as it
comes from Spark, on the text bytes in place, so that a task handles millions
of words without a Python object for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash

SEPARATORS = b" \t\n\v\f\r"
_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
# Keeps the lowest 0 to 8 bytes of a 64-bit number.
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_LONG_WORD = 256


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """The words of a run of texts.

    ``first[i]`` to ``first[i + 1]`` are the words of text i; ``start`` and
    ``end`` are byte offsets into ``data``; ``hash`` is a 64-bit word hash.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array) -> Words:
    """Find and hash the words of every text of a column."""
    data, offsets = text_bytes(texts)
    inside = ~_IS_SEPARATOR[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # A text's first and last byte bound a word even if the neighbouring text touches it.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, first, start, end, _hashes(data, start, end - start))


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time, all words at once; the few very long ones singly."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    out = mix(out ^ (eights[start] & _LOW_BYTES[np.minimum(length, 8)]))
    more = np.flatnonzero((length > 8) & (length <= _LONG_WORD))
    at = 8
    while len(more):
        rest = np.minimum(length[more] - at, 8)
        out[more] = mix(out[more] ^ (eights[start[more] + at] & _LOW_BYTES[rest]))
        at += 8
        more = more[length[more] > at]
    for i in np.flatnonzero(length > _LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[start[i] : start[i] + length[i]].tobytes())
    return out


def windows(words: Words, size: int, base: int = 0xD6E8FEB86659FD93) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each position, and whether they lie in one text."""
    n = len(words.hash)
    total = np.zeros(max(n - size + 1, 0), np.uint64)
    for k, power in enumerate(_powers(base, size)):
        total += words.hash[k : k + len(total)] * power
    whole = np.zeros(n, bool)
    stop = np.repeat(words.first[1:], words.counts())
    whole[:] = np.arange(n) + size <= stop
    out = np.zeros(n, np.uint64)
    out[: len(total)] = mix(total)
    return out, whole


def cover(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mark, of n words, those inside the windows that start at the distinct places ``at``."""
    change = np.zeros(n + size + 1, np.int32)
    change[at] += 1
    change[at + size] -= 1
    return np.cumsum(change[:n]) > 0


def pieces(texts: pa.Array, most_bytes: int = 1 << 20):
    """Cut a column so that each part has about ``most_bytes`` of text, or is one text."""
    sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)
