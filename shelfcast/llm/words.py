"""Word and shingle hashes of whole texts, computed on Arrow buffers.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return; A-Z are lower-cased. A shingle is a run
of `n` consecutive words; a text with fewer words than that has one shingle,
the whole sequence. Hashes have 64 bits: among 10^9 distinct shingles a
collision has a chance of about 3%, and it changes one set by one element.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer text is still taken whole.
CHUNK = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(int(_P), -1, 2**64))
_Q = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {int(b): _powers(b, CHUNK + 1) for b in (_P, _P_INVERSE)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    ready = _POWERS[int(base)]
    return ready[:n] if n <= len(ready) else _powers(base, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; on many values several times as fast as np.unique, which hashes them."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))[: len(x)]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes, offsets of each text) of a string column; null texts are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1] if at else np.zeros(1)
    at = at.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data, at


def find_words(data: np.ndarray, at: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, starts, ends, index of each text's first word and the end) of adjacent texts.

    apart: 256 flags, true for the bytes that part words.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(at), np.int64)
    space = apart[data]
    cut = np.zeros(n + 1, bool)
    cut[at] = True
    start = np.flatnonzero(~space & (cut[:-1] | np.concatenate(([True], space[:-1]))))
    end = np.flatnonzero(~space & (cut[1:] | np.concatenate((space[1:], [True])))) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_P, n), out=total[1:])
    h = (total[end] - total[start]) * _power(_P_INVERSE, n)[start] + (end - start).astype(np.uint64)
    return mix(h), start, end, np.searchsorted(start, at)


def text_runs(texts: pa.Array, chunk: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of the first text, bytes, offsets) for runs of about `chunk` bytes; a longer text is taken whole."""
    data, at = text_bytes(texts)
    a, n = 0, len(at) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(at, at[a] + chunk, side="right")) - 1)
        yield a, data[at[a] : at[b]], at[a : b + 1] - at[a]
        a = b


def word_hashes(texts: pa.Array, chunk: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of the first text, word hashes, bounds) for runs of about `chunk` bytes.

    Text `first + i` has the words `bounds[i]` to `bounds[i + 1]`.
    """
    for first, data, at in text_runs(texts, chunk):
        words, _, _, bounds = find_words(data, at)
        yield first, words, bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes, bounds) of the texts that `words` and `bounds` describe."""
    count = np.diff(bounds)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    out = np.concatenate(([0], np.cumsum(size)))
    if not len(words):
        return np.zeros(0, np.uint64), out
    padded = np.concatenate((words, np.zeros(n - 1, np.uint64)))
    total, factor = np.zeros(len(words), np.uint64), 1
    for j in range(n):
        total += padded[j : j + len(words)] * np.uint64(factor)
        factor = factor * int(_Q) % 2**64
    first = np.repeat(bounds[:-1] - out[:-1], size) + np.arange(out[-1])
    h = total[first]
    for i in np.flatnonzero((count > 0) & (count < n)):
        own, factor = int(count[i]), 1
        for w in words[bounds[i] : bounds[i + 1]]:
            own = (own + int(w) * factor) % 2**64
            factor = factor * int(_Q) % 2**64
        h[out[i]] = own
    return mix(h), out
