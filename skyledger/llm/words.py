"""Vectorised word and shingle hashes over Arrow text columns.

Texts are handled as UTF-8 bytes in slices of about a megabyte, so memory stays
flat whatever the batch.  A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.  Hashes are 64-bit and the
same in every process.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15
LONG_RANGE = 2_048
WORD_BYTES = np.ones(256, np.uint8)
WORD_BYTES[[32, 9, 10, 11, 12, 13]] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_S32, _S29 = np.uint64(32), np.uint64(29)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes; a one-to-one map for each salt."""
    h = (h ^ np.uint64(salt)) * _M1
    h ^= h >> _S32
    h *= _M2
    h ^= h >> _S29
    return h


def text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts of about ``budget`` bytes together."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    i = 0
    while i < n:
        j = min(n, i + SLICE_ROWS, max(i + 1, int(np.searchsorted(offs, offs[i] + budget, "right")) - 1))
        yield i, raw[offs[i]:offs[j]], offs[i:j + 1] - offs[i]
        i = j


@dataclass
class Words:
    """The words of a slice of texts: their byte ranges, the text each lies in, and per text the first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the words of each text; texts that touch in ``data`` never share a word."""
    inside = WORD_BYTES[data]
    edge = np.zeros(len(data) + 1, np.uint8)
    edge[offsets] = 1
    before = np.empty_like(inside)
    before[:1] = 0
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & ((before ^ 1) | edge[:-1]))
    after = np.empty_like(inside)
    after[-1:] = 0
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & ((after ^ 1) | edge[1:])) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, start, end, row, first)


def hash_ranges(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time, or by a digest where it is very long."""
    if (far := np.flatnonzero(length > LONG_RANGE)).size:
        out = np.empty(len(start), np.uint64)
        near = np.flatnonzero(length <= LONG_RANGE)
        out[near] = hash_ranges(data, start[near], length[near])
        for i in far:
            digest = blake2b(data[start[i]:start[i] + length[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    loads = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    out = mix(length.astype(np.uint64), 0x5851F42D)
    at, left, live = start, length, None
    while len(at):
        part = loads[at] & _KEEP[np.minimum(left, 8)]
        if live is None:
            out = mix(out ^ part)
        else:
            out[live] = mix(out[live] ^ part)
        more = np.flatnonzero(left > 8)
        live = more if live is None else live[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def hash_words(words: Words) -> np.ndarray:
    return hash_ranges(words.data, words.start, words.end - words.start)


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words as (text row, hash, first word).

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle; a text without words has none.
    """
    n = len(hashes)
    if not n:
        return words.row, hashes, np.arange(0)
    last = words.first[1:][words.row]
    first = words.first[:-1][words.row]
    where = np.arange(n)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    out = padded[:n].copy()
    for k in range(1, size):
        out *= _M2
        out += padded[k:k + n]
    short = np.flatnonzero((where == first) & (last - first < size))
    for i in short:
        out[i] = mix(np.bitwise_xor.accumulate(mix(hashes[i:last[i]] + np.arange(last[i] - i, dtype=np.uint64)))[-1:])[0]
    keep = where + size <= last
    keep[short] = True
    at = np.flatnonzero(keep)
    return words.row[at], mix(out[at], size), at
