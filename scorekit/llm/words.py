"""Word hashes of text columns, computed over whole Arrow batches.

Words are maximal runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), so UTF-8 text can be cut and hashed as bytes
without decoding. Hashes are 64-bit and the same in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_HASH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_SEEDED = np.random.default_rng(20240517)
_AS_IS = _SEEDED.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _AS_IS.copy()
_FOLDED[65:91] = _AS_IS[97:123]
_PLACE = _SEEDED.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (one more entry
    than texts). Nulls count as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold about ``limit`` bytes of text each, one row at least."""
    at = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and don't overlap.

    ``fold_case`` takes A-Z as a-z. Spans are hashed a megabyte of text at a time, so
    memory doesn't grow with the length of a text.
    """
    table = _FOLDED if fold_case else _AS_IS
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _HASH_BYTES, "right")))
        origin, stop = int(starts[first]), int(ends[last - 1])
        up, down = _powers(stop - origin + 1)
        total = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum(table[data[origin:stop]] * up[:stop - origin], out=total[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (total[b] - total[a]) * down[a]
        first = last
    return mix(out)


_KEPT: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if n > _HASH_BYTES + 1:
        return _make_powers(n)
    if "usual" not in _KEPT:
        _KEPT["usual"] = _make_powers(_HASH_BYTES + 1)
    return _KEPT["usual"]


def _make_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


@dataclass
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray     # bytes of all texts
    starts: np.ndarray   # first byte of each word in data
    ends: np.ndarray     # one past its last byte
    hashes: np.ndarray   # 64-bit hash of each word
    first: np.ndarray    # index of each text's first word; one more entry than texts
    text_at: np.ndarray  # first byte of each text in data

    @property
    def texts(self) -> int:
        return len(self.first) - 1


def split_words(texts: pa.Array, fold_case: bool = True) -> Words:
    data, at = text_bytes(texts)
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=solid[1:-1])
    begins = solid[1:-1] & ~solid[:-2]
    finishes = solid[1:-1] & ~solid[2:]
    if len(data):
        inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
        begins[inner] = solid[1:-1][inner]
        finishes[inner - 1] = solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, hash_spans(data, starts, ends, fold_case),
                 np.searchsorted(starts, at), at)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence; one without words
    has none.
    """
    count = np.diff(words.first)
    h = words.hashes
    sums = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        sums += h[k:k + len(sums)] * _PLACE[k]
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    where = np.arange(at[-1]) + np.repeat(words.first[:-1] - at[:-1], runs)
    short = np.flatnonzero((count > 0) & (count < size))
    out = sums[np.minimum(where, max(0, len(sums) - 1))] if len(sums) else np.zeros(at[-1], np.uint64)
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = count[short] > k
        whole[there] += h[words.first[short[there]] + k] * _PLACE[k]
    out[at[short]] = whole + count[short].astype(np.uint64)
    return mix(out), at


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + length - 1``, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
