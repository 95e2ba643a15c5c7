"""Word positions and rolling hashes of whole texts, computed on the UTF-8 bytes of Arrow batches.

A text column's Arrow buffer already holds every text of a batch back to back, so words are found with one table lookup per
byte and hashed with prefix sums; no text is turned into Python strings. Two words or word sequences that are equal always
get equal hashes. Hashes are 64 bits wide; callers for which a chance collision would matter take two with different seeds.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that part words. SPACES: blank and the control characters tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a digit nor a lower-case letter; text is lower-cased first.
SYMBOLS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Texts are hashed in slices of about this many bytes, which bounds the memory of the prefix sums.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: text i owns words[offsets[i]:offsets[i + 1]], whose bytes are data[start:end]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def lower_table() -> np.ndarray:
    """Byte to byte, A-Z to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES):
    """(first, last) row ranges of at most 65,536 texts and about `limit` bytes; one longer text is a range of its own."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, min(first + 65536, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1))
        yield first, last
        first = last


def find_words(texts: pa.Array, separators: bytes, lower: bool = False) -> Words:
    data, text_offsets = text_bytes(texts)
    if lower:
        data = lower_table()[data]
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # The next text follows without a separator: each text begins and ends a word of its own.
    filled = np.flatnonzero(np.diff(text_offsets))
    first[text_offsets[filled]] = inside[text_offsets[filled]]
    last[text_offsets[filled + 1] - 1] = inside[text_offsets[filled + 1] - 1]
    start = np.flatnonzero(first)
    return Words(data, start, np.flatnonzero(last) + 1, np.searchsorted(start, text_offsets))


@lru_cache(4)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = (int(np.random.default_rng(seed).integers(1 << 62)) << 2 | 3) % (1 << 64)
    out = []
    for x in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, x, np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(seed, 1 << max(16, int(size).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_words(words: Words, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    table = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    up, down = powers(seed, len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(table[words.data] * up[: len(words.data)], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * down[words.start] + (words.end - words.start).astype(np.uint64) * _ODD)


def hash_windows(hashes: np.ndarray, offsets: np.ndarray, width: int, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `width` words inside one text, and the index of the run's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = powers(seed, len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    out = mix((sums[width:] - sums[:n]) * down[:n])
    left = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n)
    first = np.flatnonzero(left >= width)
    return out[first], first


def covered(first: np.ndarray, width: int | np.ndarray, size: int) -> np.ndarray:
    """Marks each of `size` words that lies in a run of `width` words beginning at one of `first`."""
    edges = np.bincount(first, minlength=size + 1) - np.bincount(first + width, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0
