"""Passages that several documents share, word for word or nearly so.

1. Seeds: runs of ``SEED_WORDS`` words, of which each stretch of ``SEED_WINDOW`` keeps the one
   with the smallest hash, so equal passages keep equal seeds.
2. Every seed is matched with its occurrence in the smallest document id. A seed that many
   documents share gives one match per document, not one per pair. Runs nearly as long as a
   passage are matched in the same way: where earlier documents hold a passage in pieces, its
   seeds lead to those, but its long runs lead to a document that holds them whole.
3. The matches of two documents are chained: in order in both, with a cost for gaps. A Fenwick
   tree finds the best chain to extend.
4. The words around each chain are fetched once per document and region and aligned, which
   gives the exact borders of every passage in it and the share of equal words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.tables import materialise, whole_groups
from scorekit.llm.words import Words, mix, slices, split_words
from scorekit.operators.joins import sized_broadcast

MIN_WORDS = 50
MIN_SIMILARITY = 0.8
SEED_WORDS = 8
SEED_WINDOW = 8
#: Seeds that this many documents of a batch share are matched within the batch.
_COMMON = 8
_GAP_COST = 0.1
_ANCHOR_WORDS = 3
_SEED_GAIN = 4.0
_REGION = 32
_MARGIN = 16
_PLACE = np.random.default_rng(3).integers(1, 1 << 63, SEED_WORDS, dtype=np.uint64) | np.uint64(1)


def long_run(min_words: int) -> int:
    """Words of a long run: each stretch of ``min_words`` words has ``SEED_WINDOW`` of them."""
    return max(SEED_WORDS, min_words - SEED_WINDOW + 1)


def seeds(words: Words, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, text, first word)`` of the seeds and long runs of all texts of at least ``min_words`` words.

    Hashes of long runs are odd, those of seeds even.
    """
    runs = np.zeros(max(0, len(words.hashes) - SEED_WORDS + 1), np.uint64)
    for k in range(SEED_WORDS):
        runs += words.hashes[k:k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    size = long_run(min_words)
    long_runs = np.zeros(max(0, len(words.hashes) - size + 1), np.uint64)
    for k in _steps(size):
        long_runs = long_runs * _PLACE[0] + runs[k:k + len(long_runs)]
    long_runs = mix(long_runs)
    count = np.diff(words.first)
    text_of = np.repeat(np.arange(words.texts), count)
    enough = count[text_of] >= min_words
    short, long = _lowest(runs, SEED_WORDS, text_of, enough), _lowest(long_runs, size, text_of, enough)
    at = np.concatenate([short, long])
    hashes = np.concatenate([runs[short] & ~np.uint64(1), long_runs[long] | np.uint64(1)])
    return hashes.view(np.int64), text_of[at], at - words.first[text_of[at]]


def _steps(size: int) -> np.ndarray:
    """Where seeds begin that together cover ``size`` words."""
    return np.append(np.arange(0, size - SEED_WORDS, SEED_WORDS), size - SEED_WORDS)


def _lowest(runs: np.ndarray, size: int, text_of: np.ndarray, enough: np.ndarray) -> np.ndarray:
    """Places of the runs of ``size`` words with the smallest hash of ``SEED_WINDOW`` successive ones in a text."""
    span = size + SEED_WINDOW - 1
    n = len(text_of) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    smallest = runs[:n].copy()
    at = np.arange(n)
    for k in range(1, SEED_WINDOW):
        other = runs[k:k + n]
        lower = other < smallest
        smallest[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + k
    return np.unique(at[(text_of[:n] == text_of[span - 1:]) & enough[:n]])


def _find_seeds(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch):
                seed, text, at = seeds(split_words(part.column("text")), min_words)
                found.append((seed, part.column("id").to_numpy(zero_copy_only=False)[text], at))
            seed, doc, at = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            order = np.lexsort((at, doc, seed))
            seed, doc, at = seed[order], doc[order], at[order]
            edge = np.flatnonzero(np.concatenate([[True], seed[1:] != seed[:-1]])) if len(seed) else np.zeros(0, np.int64)
            times = np.diff(np.append(edge, len(seed)))
            first = np.repeat(edge, times)
            common = (np.repeat(times, times) >= _COMMON) & (doc != doc[first])
            yield pa.RecordBatch.from_arrays([
                pa.array(seed), pa.array(doc.astype(np.int64)), pa.array(at.astype(np.int32)),
                pa.array(doc[first].astype(np.int64), mask=~common), pa.array(at[first].astype(np.int32), mask=~common)],
                ["seed", "doc", "at", "other", "other_at"])
    return run


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of each seed with its first occurrence; rows come sorted by seed, document and word."""
    names = ["doc", "at", "other", "other_at", "long"]
    last = (None, 0, 0)
    for batch in batches:
        matched = batch.filter(batch.column("other").is_valid())
        if matched.num_rows:
            long = pa.array(matched.column("seed").to_numpy() & 1 == 1)
            yield pa.RecordBatch.from_arrays([*(matched.column(c) for c in names[:-1]), long], names)
        open_ = batch.filter(batch.column("other").is_null())
        if not open_.num_rows:
            continue
        seed, doc, at = (open_.column(c).to_numpy() for c in ("seed", "doc", "at"))
        edge = np.flatnonzero(np.concatenate([[True], seed[1:] != seed[:-1]]))
        times = np.diff(np.append(edge, len(seed)))
        other, other_at = np.repeat(doc[edge], times), np.repeat(at[edge], times)
        if seed[0] == last[0]:
            other[:times[0]], other_at[:times[0]] = last[1:]
        last = (seed[-1], other[-1], other_at[-1])
        keep = np.flatnonzero(other != doc)
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (doc, at, other, other_at, seed & 1 == 1)], names)


def chain_matches(at: np.ndarray, other_at: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Best chains of matches between two documents as ``(start, end, other start, other end)``.

    Matches of a chain are in order in both documents. A match adds ``_SEED_GAIN`` and a gap
    costs ``_GAP_COST`` a word on either side; a chain is not extended at a loss. Each match
    belongs to one chain at most.
    """
    order = np.lexsort((-other_at, at))
    x, y = at[order].tolist(), other_at[order].tolist()
    rank = (np.unique(other_at, return_inverse=True)[1] + 1)[order].tolist()
    size = max(rank)
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (size + 1)
    score, back = [0.0] * len(x), [-1] * len(x)
    for i in range(len(x)):
        best, k = (-1e18, -1), rank[i] - 1
        while k:
            best = max(best, tree[k])
            k &= k - 1
        gain = best[0] - _GAP_COST * (x[i] + y[i])
        if gain > 0:
            score[i], back[i] = _SEED_GAIN + gain, best[1]
        else:
            score[i] = _SEED_GAIN
        value, k = (score[i] + _GAP_COST * (x[i] + y[i]), i), rank[i]
        while k <= size:
            if value > tree[k]:
                tree[k] = value
            k += k & -k
    used, chains = [False] * len(x), []
    for i in sorted(range(len(x)), key=score.__getitem__, reverse=True):
        if used[i]:
            continue
        k = first = i
        while k >= 0 and not used[k]:
            used[k] = True
            first, k = k, back[k]
        chains.append((x[first], x[i] + SEED_WORDS, y[first], y[i] + SEED_WORDS))
    return chains


def _pair_chains(at: np.ndarray, other_at: np.ndarray, long: np.ndarray, size: int, least: int) -> list[tuple[int, int, int, int]]:
    """Chains of at least ``least`` words between two documents.

    Long runs that the chains of seeds leave out are filled in with seeds. The passage around
    them may go on where its seeds lead to other documents, so such chains are widened.
    """
    x, y = at[~long], other_at[~long]
    chains = chain_matches(x, y) if len(x) else []
    long_x, long_y = at[long], other_at[long]
    loose = np.ones(len(long_x), bool)
    for start, end, other_start, other_end in chains:
        if end - start >= least:
            loose &= ((long_x < start - SEED_WINDOW) | (long_x + size > end + SEED_WINDOW)
                      | (long_y < other_start - SEED_WINDOW) | (long_y + size > other_end + SEED_WINDOW))
    if loose.any():
        steps = _steps(size)
        filled = np.column_stack([(long_x[:, None] + steps).ravel(), (long_y[:, None] + steps).ravel()])
        x, y = np.unique(np.concatenate([np.column_stack([x, y]), filled]), axis=0).T
        wide = []
        for start, end, other_start, other_end in chain_matches(x, y):
            if end - start >= least:
                before = min(size, start, other_start)
                wide.append((start - before, end + size, other_start - before, other_end + size))
        return wide
    return [chain for chain in chains if chain[1] - chain[0] >= least]


def _chain(min_words: int):
    least, size = min_words - 2 * SEED_WINDOW, long_run(min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "doc"):
            doc, at, other, other_at, long = (group.column(c).to_numpy() for c in ("doc", "at", "other", "other_at", "long"))
            cuts = [0, *(np.flatnonzero(other[1:] != other[:-1]) + 1).tolist(), len(other)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                if long[a:b].any() or at[b - 1] + SEED_WORDS - at[a] >= least:
                    rows += [(int(doc[0]), int(other[a]), *chain) for chain
                             in _pair_chains(at[a:b], other_at[a:b], long[a:b], size, least)]
            if rows:
                doc, other, *ends = (np.array(c) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(other), *(pa.array(e.astype(np.int32)) for e in ends)],
                                                 ["doc", "other", "start", "end", "other_start", "other_end"])
    return run


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            ids, rows = part.column("id").to_pylist(), []
            for k, regions in enumerate(part.column("regions").to_pylist()):
                here = words.hashes[words.first[k]:words.first[k + 1]].astype(np.uint32)
                rows += [(ids[k], r["from"], r["to"], here[r["from"]:r["to"]].tobytes()) for r in regions]
            id_, from_, to, cut = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(id_, pa.int64()), pa.array(from_, pa.int32()), pa.array(to, pa.int32()),
                                              pa.array(cut, pa.binary())], ["id", "from", "to", "words"])


def align(here: np.ndarray, there: np.ndarray, shift: int, min_words: int = MIN_WORDS,
          min_similarity: float = MIN_SIMILARITY) -> list[tuple[int, int, int, int]]:
    """``(start, end, other start, equal words)`` of every passage of ``here`` that ``there`` holds too.

    ``shift`` is where the first word of ``here`` would stand in ``there`` if nothing was added
    or left out between them. What such a straight comparison leaves over is matched freely.
    """
    equal = np.full(len(here), -1)
    low, high = max(0, -shift), min(len(here), len(there) - shift)
    if low < high:
        straight = np.flatnonzero(here[low:high] == there[low + shift:high + shift]) + low
        equal[straight] = straight + shift
    found = _stretches(equal >= 0, min_words, min_similarity)
    if _covered(found) < 0.7 * min(len(here), len(there)):
        turned = _turned(here, there)
        others = _stretches(turned >= 0, min_words, min_similarity)
        if _covered(others) > _covered(found) or not found:
            return _passages(turned, others)
    passages = _passages(equal, found)
    ends = [(0, 0), *((end, int(equal[end - 1]) + 1) for _, end in found)]
    begins = [*((start, int(equal[start])) for start, _ in found), (len(here), len(there))]
    for (a, c), (b, d) in zip(ends, begins):
        if b - a >= min_words and d - c >= min_similarity * min_words:
            turned = _turned(here[a:b], there[c:d])
            passages += [(a + start, a + end, c + other, n) for start, end, other, n
                         in _passages(turned, _stretches(turned >= 0, min_words, min_similarity))]
    return sorted(passages)


def _turned(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Where each word of ``here`` stands in ``there`` when words may be added or left out, or -1.

    Runs of words that occur once on each side hold the alignment, as many as are in order on
    both. Only what lies between them is compared word by word, so time grows little faster than length.
    """
    turned = np.full(len(here), -1)
    a = c = 0
    for b, d in [*_anchors(here, there), (len(here), len(there))]:
        if (b < a or d < c) and b - a != d - c:
            continue  # overlaps the run before and doesn't go on with it
        if a < b and c < d:
            for x, y, n in SequenceMatcher(None, here[a:b].tolist(), there[c:d].tolist(), autojunk=False).get_matching_blocks():
                turned[a + x:a + x + n] = np.arange(c + y, c + y + n)
        end = min(b + _ANCHOR_WORDS, len(here))
        turned[b:end] = np.arange(d, d + end - b)
        a, c = end, d + end - b
    return turned


def _anchors(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int]]:
    """Starts of runs that occur once on each side, the longest series that rises on both."""
    sides = []
    for words in (here, there):
        runs = np.zeros(max(0, len(words) - _ANCHOR_WORDS + 1), np.uint64)
        for k in range(_ANCHOR_WORDS):
            runs += words[k:k + len(runs)].astype(np.uint64) * _PLACE[k]
        values, first, times = np.unique(runs, return_index=True, return_counts=True)
        sides.append((values[times == 1], first[times == 1]))
    (values, at), (other_values, other) = sides
    _, left, right = np.intersect1d(values, other_values, assume_unique=True, return_indices=True)
    order = np.argsort(at[left])
    at, other = at[left][order], other[right][order]
    ends: list[int] = []      # the smallest end of a rising series of each length, as values and as places
    places, back = [], np.full(len(at), -1)
    for k, value in enumerate(other.tolist()):
        length = bisect_left(ends, value)
        back[k] = places[length - 1] if length else -1
        ends[length:length + 1], places[length:length + 1] = [value], [k]
    series = []
    k = places[-1] if places else -1
    while k >= 0:
        series.append(k)
        k = back[k]
    return [(int(at[k]), int(other[k])) for k in reversed(series)]


def _covered(stretches: list[tuple[int, int]]) -> int:
    return sum(end - start for start, end in stretches)


def _passages(equal: np.ndarray, stretches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    return [(start, end, int(equal[start]), int((equal[start:end] >= 0).sum())) for start, end in stretches]


def _stretches(equal: np.ndarray, min_words: int, min_similarity: float) -> list[tuple[int, int]]:
    """All separate stretches of at least ``min_words`` words with a share of ``min_similarity`` equal ones.

    The best stretch comes first, then what is left and right of it. One with too few equal
    words is cut at its worst part.
    """
    found, left = [], [(0, len(equal))]
    while left:
        low, high = left.pop()
        if high - low < min_words or equal[low:high].sum() < min_similarity * min_words:
            continue
        start, end = (low + k for k in _best_stretch(equal[low:high]))
        if equal[start:end].sum() < min_similarity * (end - start):
            worst = _best_stretch(~equal[start:end], 2, -1)
            start, end = start + worst[0], start + worst[1]
        elif end - start >= min_words:
            found.append((start, end))
        left += [(low, start), (end, high)]
    return sorted(found)


def _best_stretch(marked: np.ndarray, gain: int = 1, loss: int = -2) -> tuple[int, int]:
    """The stretch with the largest sum of ``gain`` for each marked word and ``loss`` for each other."""
    total = np.concatenate([[0], np.cumsum(np.where(marked, gain, loss))])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    return int(np.flatnonzero(total[:end + 1] == lowest[end])[-1]), end


def _align(min_words: int, min_similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                here, there = np.frombuffer(r["words"], np.uint32), np.frombuffer(r["other_words"], np.uint32)
                shift = (r["other_start"] - r["other_from"]) - (r["start"] - r["from"])
                rows += [(r["doc"], r["from"] + start, r["from"] + end, r["other"], r["other_from"] + other, equal / (end - start))
                         for start, end, other, equal in align(here, there, shift, min_words, min_similarity)]
            doc, start, end, other, other_start, similarity = zip(*rows) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(other, pa.int64()),
                 pa.array(other_start, pa.int32()), pa.array(similarity, pa.float64())],
                ["doc", "start", "end", "other", "other_start", "similarity"])
    return run


def _region(start, end) -> tuple[F.Column, F.Column]:
    """A wider stretch of words with round borders, so that many chains ask for the same."""
    low = F.greatest(F.lit(0), F.floor((start - _MARGIN) / _REGION) * _REGION)
    return low.cast("int"), (F.ceil((end + _MARGIN) / _REGION) * _REGION).cast("int")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS,
                      min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller id also holds.

    Columns: the id, ``start`` and ``end`` (words, from 0, end excluded), ``other_id``,
    ``other_start`` and ``similarity``, the share of equal words. A passage is reported in
    every document but the first; one that several earlier documents hold may be reported more
    than once. Ids are integers; rows without one, null and short texts have no passages, and
    rows that repeat an id are taken as one document.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    matches = (
        texts.mapInArrow(_find_seeds(min_words), "seed long, doc long, at int, other long, other_at int")
        # Seeds that are matched already can go anywhere, so a common one doesn't fill a task.
        .repartition(F.when(F.col("other").isNull(), F.col("seed")).otherwise(F.col("doc"))).sortWithinPartitions("seed", "doc", "at")
        .mapInArrow(_match, "doc long, at int, other long, other_at int, long boolean")
    )
    chains = (matches.repartition("doc").sortWithinPartitions("doc", "other", "at")
              .mapInArrow(_chain(min_words), "doc long, other long, start int, end int, other_start int, other_end int"))
    here, there = _region(F.col("start"), F.col("end")), _region(F.col("other_start"), F.col("other_end"))
    chains = materialise(chains.select("*", here[0].alias("from"), here[1].alias("to"),
                                       there[0].alias("other_from"), there[1].alias("other_to")), "chains")
    wanted = (
        chains.selectExpr("doc AS id", "from", "to").unionByName(chains.selectExpr("other AS id", "other_from AS from", "other_to AS to"))
        .distinct().groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("regions"))
    )
    # Texts only move if there are too many regions to broadcast.
    cut = materialise(texts.join(sized_broadcast(wanted), "id").mapInArrow(_cut_regions, "id long, from int, to int, words binary"), "regions")
    own = cut.selectExpr("id AS doc", "from", "to", "words")
    other = cut.selectExpr("id AS other", "from AS other_from", "to AS other_to", "words AS other_words")
    return (
        chains.join(own, ["doc", "from", "to"]).join(other, ["other", "other_from", "other_to"])
        .mapInArrow(_align(min_words, min_similarity), "doc long, start int, end int, other long, other_start int, similarity double")
        .distinct().withColumnsRenamed({"doc": id_column, "other": "other_id"})
    )


def remove_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the words of ``passages(id, start, end)`` cut out of their texts.

    The rest of a text stays as it was; white space after a cut word goes with it. Texts only
    move if there are too many passages to broadcast.
    """
    spans = sized_broadcast(passages.groupBy(F.col(id_column).cast("long").alias("cut_id")).agg(
        F.collect_set(F.struct("start", "end")).alias("cut_spans")))
    joined = docs.join(spans, docs[id_column].cast("long") == spans["cut_id"], "left").drop("cut_id")
    columns = docs.columns
    untouched = joined.where("cut_spans IS NULL").select(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                words, texts = split_words(part.column(text_column)), []
                for k, spans in enumerate(part.column("cut_spans").to_pylist()):
                    origin, stop = int(words.text_at[k]), int(words.text_at[k + 1])
                    keep = np.ones(stop - origin, bool)
                    begins = np.append(words.starts[words.first[k]:words.first[k + 1]], stop) - origin
                    for span in spans:
                        keep[begins[min(span["start"], len(begins) - 1)]:begins[min(span["end"], len(begins) - 1)]] = False
                    texts.append(words.data[origin:stop][keep].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()) if c == text_column else part.column(c) for c in columns], columns)

    return untouched.unionByName(joined.where("cut_spans IS NOT NULL").mapInArrow(run, docs.schema))
