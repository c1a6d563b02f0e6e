"""Benchmark items inside documents.

A window of words slides over every document and gets a SimHash: each word votes on the 64
bits with its length as weight. Items have such fingerprints too. A multi-index of four
16-bit blocks finds every item fingerprint within ``RADIUS`` bits of a window's: two
fingerprints that close differ by at most two bits in one of the blocks. The passage at each
such place is then compared with the item by weighted shingles.

Windows are about as long as the items; items of similar length share a window length. A
window only starts at every ``step``-th word, and items are fingerprinted at ``step``
successive offsets, so a copied item meets one of its fingerprints wherever it stands.
Longer items are also fingerprinted by their first, middle and last third: changed words that
stand side by side leave one third as it was.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.words import Words, ranges, slices, split_words

RADIUS = 11
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Text of benchmark items that tasks hold at once; a larger benchmark takes several passes.
ITEM_BYTES = 256 << 10
_LENGTH_RATIO = 1.5
_BLOCKS = 4
_PARTS = 3
#: Shorter items are no near copies once a word inside them is changed.
_LEAST_IN_PARTS = 48
_HEAVIEST = 8
#: Words whose votes are summed at once.
_PIECE = 1 << 14


def _near_values() -> np.ndarray:
    """The 16-bit numbers with at most two bits set: what to flip to reach a block's neighbours."""
    single = [0, *(1 << k for k in range(16))]
    return np.unique([a | b for a in single for b in single]).astype(np.int64)


@dataclass
class WindowIndex:
    """Fingerprints of items of similar length, and where to find them by block."""

    window: int
    step: int
    prints: np.ndarray     # 64-bit fingerprints
    item: np.ndarray       # item of each
    offset: np.ndarray     # first word of the fingerprinted part in the item
    list_at: np.ndarray    # for each block: where the list of each 16-bit value begins
    lists: list[np.ndarray]

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of given and indexed fingerprints within the radius."""
        given, found = [], []
        for block in range(_BLOCKS):
            value = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            starts = self.list_at[block][value]
            lengths = self.list_at[block][value + 1] - starts
            hit = np.flatnonzero(lengths)
            left = np.repeat(hit, lengths[hit])
            right = self.lists[block][ranges(starts[hit], lengths[hit])]
            close = np.bitwise_count(prints[left] ^ self.prints[right]) <= RADIUS
            given.append(left[close])
            found.append(right[close])
        return np.concatenate(given), np.concatenate(found)


def _weights(words: Words) -> np.ndarray:
    return np.minimum(words.ends - words.starts, _HEAVIEST).astype(np.int32)


def _votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of the votes for each bit, a row per bit and one for all weights.

    Sums wrap around at 2^16; the words of a window never weigh that much.
    """
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.zeros((65, len(hashes) + 1), np.uint16)
    weights = weights.astype(np.uint16)
    np.cumsum(np.ascontiguousarray(bits.T) * weights, axis=1, dtype=np.uint16, out=votes[:64, 1:])
    np.cumsum(weights, dtype=np.uint16, out=votes[64, 1:])
    return votes


def _prints(votes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """SimHash of the ``window`` words from each start."""
    inside = votes.take(starts + window, axis=1) - votes.take(starts, axis=1)
    return np.ascontiguousarray(np.packbits(2 * inside[:64] > inside[64], axis=0, bitorder="little").T).view(np.uint64).ravel()


def _weighted_shingles(hashes: np.ndarray, weights: np.ndarray) -> dict[tuple, int]:
    return {tuple(hashes[k:k + SHINGLE_WORDS].tolist()): int(weights[k:k + SHINGLE_WORDS].sum())
            for k in range(len(hashes) - SHINGLE_WORDS + 1)}


@dataclass
class ItemIndex:
    ids: list
    lengths: np.ndarray
    shingles: list[dict[tuple, int]]
    windows: list[WindowIndex]


def _window_index(votes: np.ndarray, window: int, step: int, first: np.ndarray, item: np.ndarray, offset: np.ndarray) -> WindowIndex:
    """The windows that begin at ``offset`` and the next ``step - 1`` words of each item."""
    item, offset = np.repeat(item, step), (offset[:, None] + np.arange(step)).ravel()
    prints = _prints(votes, first[item] + offset, window)
    flips = _near_values()
    list_at, lists = [], []
    for block in range(_BLOCKS):
        value = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
        near = (value[:, None] ^ flips).ravel()
        order = np.argsort(near, kind="stable")
        list_at.append(np.concatenate([[0], np.cumsum(np.bincount(near, minlength=1 << 16))]))
        lists.append(order // len(flips))
    return WindowIndex(window, step, prints, item, offset, list_at, lists)


def index_items(ids: list, texts: pa.Array) -> ItemIndex:
    words = split_words(texts)
    weights, lengths = _weights(words), np.diff(words.first)
    shingles = [_weighted_shingles(words.hashes[a:b], weights[a:b]) for a, b in zip(words.first, words.first[1:])]
    votes = _votes(words.hashes, weights)   # at most ITEM_BYTES of text
    windows, left = [], np.unique(lengths[lengths >= SHINGLE_WORDS])
    while len(left):
        shortest = int(left[0])
        of_size = np.flatnonzero((lengths >= shortest) & (lengths < max(shortest + 1, shortest * _LENGTH_RATIO)))
        left = left[left > lengths[of_size].max()]
        step = max(1, shortest // 5)
        windows.append(_window_index(votes, shortest - step + 1, step, words.first, of_size, np.zeros(len(of_size), np.int64)))
        if shortest >= _LEAST_IN_PARTS:
            part = shortest // _PARTS
            step = part // 3
            offsets = (lengths[of_size, None] - part) * np.arange(_PARTS) // (_PARTS - 1)
            windows.append(_window_index(votes, part - step + 1, step, words.first, np.repeat(of_size, _PARTS), offsets.ravel()))
    return ItemIndex(ids, lengths, shingles, windows)


def find_items(words: Words, index: ItemIndex, min_similarity: float) -> list[tuple[int, int, int, int, float]]:
    """``(text, item, first word, words, similarity)`` of the best copy of each item in each text."""
    weights = _weights(words)
    text_of = np.repeat(np.arange(words.texts), np.diff(words.first))
    within, until = np.arange(len(text_of)) - words.first[text_of], words.first[text_of + 1]
    places = set()
    longest = max((w.window for w in index.windows), default=0)
    for piece in range(0, len(text_of), _PIECE):
        stop = min(len(text_of), piece + _PIECE)
        votes = _votes(words.hashes[piece:stop + longest], weights[piece:stop + longest])
        for windows in index.windows:
            at = np.arange(piece, stop)
            at = at[(within[piece:stop] % windows.step == 0) & (at + windows.window <= until[piece:stop])]
            given, found = windows.near(_prints(votes, at - piece, windows.window))
            start = np.maximum(at[given] - windows.offset[found], words.first[text_of[at[given]]])
            places.update(zip(text_of[at[given]].tolist(), windows.item[found].tolist(), start.tolist()))
    best: dict[tuple[int, int], tuple[int, int, float]] = {}
    for text, item, start in places:
        end = min(start + int(index.lengths[item]), int(words.first[text + 1]))
        here, there = _weighted_shingles(words.hashes[start:end], weights[start:end]), index.shingles[item]
        shared = sum(w for s, w in here.items() if s in there)
        similarity = shared / max(1, sum(here.values()) + sum(there.values()) - shared)
        found = (start - int(words.first[text]), end - start, similarity)
        if similarity >= min_similarity and (similarity, -start) > (best.get((text, item), (0, 0, 0.0))[2], -math.inf):
            best[text, item] = found
    return [(text, item, *found) for (text, item), found in sorted(best.items())]


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_id_column: str = "item_id", item_text_column: str = "text",
                         min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document and benchmark item it contains: the document's id, the item's id,
    ``first_word`` (from 0), ``n_words`` and ``similarity``.

    Items of fewer than five words have no shingles and are not looked for. Null texts hold
    nothing. Each of several rows with one id is searched.
    """
    items = items.select(F.col(item_id_column).alias("item"), F.col(item_text_column).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / ITEM_BYTES))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    item_type = items.schema["item"].dataType
    schema = texts.select("id").schema.add("item", item_type).add("first_word", "integer").add("n_words", "integer").add("similarity", "double")
    found = None
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            index_items(some.column("item").to_pylist(), some.column("text").combine_chunks()))

        def run(batches: Iterator[pa.RecordBatch], index=index, item_type=some.schema.field("item").type) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    rows = find_items(split_words(part.column("text")), index.value, min_similarity)
                    text, item, first, n, similarity = zip(*rows) if rows else ((), (), (), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(text, pa.int64())), pa.array([index.value.ids[i] for i in item], item_type),
                         pa.array(first, pa.int32()), pa.array(n, pa.int32()), pa.array(similarity, pa.float64())],
                        ["id", "item", "first_word", "n_words", "similarity"])

        one = texts.mapInArrow(run, schema)
        found = one if found is None else found.unionByName(one)
    return found.withColumnsRenamed({"id": id_column, "item": item_id_column})
