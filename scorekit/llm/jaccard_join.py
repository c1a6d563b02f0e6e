"""Documents that share most of their word shingles, joined by T-occurrence search.

Two documents link when their shingle sets have a Jaccard similarity of at least a given
share. A set of ``n`` shingles can only link with a set that holds at least ``T`` of them,
so the search looks for documents that occur ``T`` times in the inverted lists of its
shingles. It merges the short lists and looks the few survivors up in the long ones.

How the work is spread over a cluster:

1. Each text becomes a small record: the size of its shingle set, a 128-bit digest of the
   set and up to ``SKETCH_KEYS`` keys, the smallest shingle of each slice of the hash range.
   Equal sets collapse to one node here, so exact copies cost nothing further.
2. Nodes with a common key among the first ``UNIT_KEYS`` form a search unit. A pair at the
   threshold misses all of these with a probability of about 0.2^12; sets no larger than the
   number of keys are keyed by all their shingles. Units with the same members are searched
   once, and units too large for one task are searched as pairs of parts.
3. Inside a unit the search walks from document to document and takes every linked one
   out of the unit, so a large group of copies doesn't cost the square of its size. It
   returns one link per document found, not all pairs.
4. Components of those links are the components of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.components import connected_components
from scorekit.llm.tables import materialise, whole_groups
from scorekit.llm.words import mix, ranges, shingles, slices, split_words

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH_KEYS = 24
UNIT_KEYS = 12
#: Shingles that one search unit holds at most: 32 MB of hashes.
UNIT_SHINGLES = 4_000_000
_SMALL_UNIT = 24
_SAMPLE = 64
_LONG_LIST = 32


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, at = shingles(split_words(texts), size)
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        yield np.unique(hashes[start:end])


def sketch_keys(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest shingle of each slice of the hash range, 0 for an empty slice; of a set
    with fewer shingles than slices, all of them."""
    if len(shingle_set) <= SKETCH_KEYS:
        return shingle_set
    smallest = np.zeros(SKETCH_KEYS, np.uint64)
    slice_of = (mix(shingle_set) % np.uint64(SKETCH_KEYS)).astype(np.int64)
    smallest[slice_of[::-1]] = shingle_set[::-1]
    return smallest


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                count, high, low, keys = [], [], [], []
                for found in shingle_sets(part.column("text"), size):
                    count.append(len(found))
                    high.append(np.bitwise_xor.reduce(mix(found)) if len(found) else 0)
                    low.append(np.add.reduce(found) if len(found) else 0)
                    keys.append(sketch_keys(found).view(np.int64))
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(count, pa.int64()),
                    pa.array(np.array(high, np.uint64).view(np.int64)), pa.array(np.array(low, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(ends, np.concatenate(keys)),
                ], ["id", "n_shingles", "high", "low", "keys"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                packed = [found.tobytes() for found in shingle_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(packed, pa.binary())], ["node", "shingles"])
    return run


class InvertedLists:
    """Inverted lists over the shingle sets of one search unit."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens, self.token_of = np.unique(np.concatenate(sets), return_inverse=True)
        self.token_at = np.concatenate([[0], np.cumsum(self.sizes)])
        members = np.repeat(np.arange(len(sets)), self.sizes)
        self._fill(self.token_of, members, len(tokens))

    def _fill(self, tokens: np.ndarray, members: np.ndarray, n_tokens: int) -> None:
        """Lists one after another, each in member order; ``places`` makes a member of a list
        one number, so that many lists can be probed in one binary search."""
        self.places = np.sort(tokens * len(self.sizes) + members)
        self.members = self.places % len(self.sizes)
        self.list_at = np.concatenate([[0], np.cumsum(np.bincount(tokens, minlength=n_tokens))])

    def keep(self, wanted: np.ndarray) -> None:
        """Shorten the lists to the members marked in ``wanted``."""
        places = self.places[wanted[self.members]]
        self._fill(places // len(self.sizes), places % len(self.sizes), len(self.list_at) - 1)

    def search(self, query: int, min_percent: int) -> np.ndarray:
        """Members of the lists whose set links with the set of ``query``, itself included."""
        size = int(self.sizes[query])
        tokens = self.token_of[self.token_at[query]:self.token_at[query + 1]]
        starts = self.list_at[tokens]
        lengths = self.list_at[tokens + 1] - starts
        needed = -(-size * min_percent // 100)
        order = np.argsort(lengths, kind="stable")
        mean = max(2.0, float(lengths.mean()))
        n_long = min(needed - 1, int(needed / (0.1 * np.log2(mean) + 1)), int((lengths > _LONG_LIST).sum()))
        short, long = order[:size - n_long], order[size - n_long:]
        merged = np.sort(self.members[ranges(starts[short], lengths[short])])
        if not len(merged):
            return merged
        edge = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
        found, times = merged[edge], np.diff(np.append(edge, len(merged)))
        fits = (times >= needed - n_long) & (100 * self.sizes[found] >= min_percent * size) \
            & (100 * size >= min_percent * self.sizes[found])
        found, times = found[fits], times[fits]
        if len(found) and n_long:
            wanted = (tokens[long, None] * len(self.sizes) + found).ravel()
            at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            times = times + (self.places[at] == wanted).reshape(n_long, -1).sum(axis=0)
        return found[100 * times >= min_percent * (size + self.sizes[found] - times)]


def link_forest(sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links that join each set to the one it was found from.

    Found sets leave the lists, so each is found once; every set is searched from once.
    """
    lists = InvertedLists(sets)
    free = np.ones(len(sets), bool)
    n_free = listed = len(sets)
    forest = []
    for first in range(len(sets)):
        if not free[first]:
            continue
        free[first] = False
        n_free -= 1
        waiting = [first]
        while waiting and n_free:
            at = waiting.pop()
            found = lists.search(at, min_percent)
            found = found[free[found]]
            free[found] = False
            n_free -= len(found)
            forest += [(at, other) for other in found.tolist()]
            waiting += found.tolist()
            if n_free < listed // 2:
                lists.keep(free)
                listed = n_free
    return forest


def possible_partners(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Which sets of a unit may link with another one.

    Sizes must be close enough. In small units the smallest hashes must overlap as well: of
    ``_SAMPLE`` they share about four fifths in a linked pair, and less than a third never in
    practice.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes)
    near = 100 * sizes[order][:-1] >= min_percent * sizes[order][1:]
    likely = np.zeros(len(sets), bool)
    likely[order[:-1][near]] = likely[order[1:][near]] = True
    if len(sets) > _SMALL_UNIT:
        return likely
    members, likely = np.flatnonzero(likely).tolist(), np.zeros(len(sets), bool)
    samples = {k: set(sets[k][:_SAMPLE].tolist()) for k in members}
    for i, a in enumerate(members):
        for b in members[i + 1:]:
            if not (likely[a] and likely[b]) and 3 * len(samples[a] & samples[b]) >= min(len(samples[a]), len(samples[b])):
                likely[a] = likely[b] = True
    return likely


def _search(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in whole_groups(batches, "unit"):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in unit.column("shingles")]
            likely = np.flatnonzero(possible_partners(sets, min_percent))
            if not len(likely):
                continue
            nodes = unit.column("node").to_numpy()[likely]
            forest = np.array(link_forest([sets[k] for k in likely], min_percent), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[forest[:, 0]]), pa.array(nodes[forest[:, 1]])], ["a", "b"])
    return run


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links. Ids are integers. Null and
    empty texts have no shingles and link with nothing. Rows that repeat an id count as one
    document for links. A row without an id gets a null component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = materialise(texts.mapInArrow(
        _sketches(shingle_words), "id long, n_shingles long, high long, low long, keys array<long>"), "sketches")
    nodes = materialise(
        sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("high", "low")
        .agg(F.min(F.struct("id", "n_shingles", "keys")).alias("first"))
        .select("high", "low", F.col("first.id").alias("node"), "first.n_shingles", "first.keys"), "nodes")
    links = _links(texts, nodes, shingle_words, min_percent)
    components = connected_components(links).withColumnRenamed("id", "node")
    return (
        sketches.join(nodes.select("high", "low", "node"), ["high", "low"], "left")
        .join(components, "node", "left")
        .select(F.col("id").alias(id_column), "n_shingles",
                F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id"))
    )


def _links(texts: DataFrame, nodes: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    keyed = nodes.select("node", "n_shingles", F.size(F.array_remove("keys", 0)).alias("n_keys"),
                         F.posexplode("keys").alias("slice", "key")).where("key <> 0")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = materialise(keyed.join(shared, "key"), "members")
    # A linked pair shares about four fifths of its keys; a sixth leaves a wide margin.
    likely = members.groupBy("node").agg(F.count("*").alias("n"), F.max("n_keys").alias("n_keys")).where("6 * n >= n_keys")
    members = materialise(members.join(likely.select("node"), "node"), "members")
    members = members.where((F.col("slice") < UNIT_KEYS) | (F.col("n_shingles") <= SKETCH_KEYS))
    lists = (members.groupBy("key")
             .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("mixed"),
                  F.sum(F.xxhash64("node").bitwiseAND(0xFFFFFFFF)).alias("added"), F.sum("n_shingles").alias("total"))
             .where("n > 1"))
    units = (lists.groupBy("n", "mixed", "added").agg(F.min("key").alias("key"), F.max("total").alias("total"))
             .select("key", F.ceil(F.col("total") / (UNIT_SHINGLES // 2)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = members.join(units, "key").withColumn("part", part)
    whole = placed.where("parts <= 2").select("node", F.xxhash64("key").alias("unit"))
    split = (placed.where("parts > 2")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("other <> part")
             .select("node", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("unit")))
    placed = whole.unionByName(split)
    sets = (texts.withColumnRenamed("id", "node").join(placed.select("node").distinct(), "node", "left_semi")
            .mapInArrow(_sets(shingle_words), "node long, shingles binary"))
    return (placed.join(sets, "node").repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(_search(min_percent), "a long, b long"))
