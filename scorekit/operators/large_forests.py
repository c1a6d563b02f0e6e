"""Random forests of limited depth on tables of any size.

All trees of a forest grow together, one level at a time. For each level Spark counts the drawn
lines by tree, node, feature and bin: every task counts its own lines, and the counts of a tree are
added up and give the best splits. Lines are packed to a few bytes and stay where they are. A task
finds a line's node by following the splits so far, so that nothing is kept for each line and tree.

Only the finished nodes reach the driver, at most ``2 ** DEEPEST`` or so for each tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from scorekit.operators.trees import BIN_BITS, Features, draw_features, purity, unpack

#: Counts double with each level, so deeper trees need another way.
DEEPEST = 10
#: Bytes of packed lines that a task holds.
TASK_BYTES = 64_000_000
#: Lines followed at a time, few enough for a core's cache.
CHUNK = 2 ** 15
BINS = 2 ** BIN_BITS
#: A cell counts draws, and those of class 1 as so many more.
ONE = 2.0 ** 26
SPLITS = "feature array<int>, cut array<int>, count array<long>, ones array<long>, left array<long>, left_ones array<long>, gain array<double>"
#: How often a line is drawn, by a random number of 16 bits: once on average.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(2 ** 16) + 0.5) / 2 ** 16).astype(np.uint8)


@dataclass(frozen=True)
class Layout:
    """Where lines keep each feature, in one byte a column: the ``column``, and the ``code`` that a category has in it.

    Numbers have the code -1, and their bytes are bins. A column of many categories takes several bytes, in which
    0 means none of theirs.
    """

    column: np.ndarray
    code: np.ndarray
    width: int

    @staticmethod
    def of(features: Features) -> Layout:
        column, width = np.zeros(len(features.column), int), 0
        part, code = np.divmod(features.category - 1, BINS - 1)
        for source in np.unique(features.column):
            own = features.column == source
            column[own] = width + np.maximum(part[own], 0)
            width = column[own].max() + 1
        return Layout(column, np.where(features.category < 0, -1, code + 1), int(width))

    def pack(self, x: np.ndarray, features: Features) -> np.ndarray:
        """The bytes of lines, line after line."""
        out = np.zeros((x.shape[1], self.width), np.uint8)
        for column in range(self.width):
            own = np.flatnonzero(self.column == column)
            found = x[features.column[own[0]]]
            if self.code[own[0]] >= 0:
                first, last = features.category[own].min(), features.category[own].max()
                found = np.where((found >= first) & (found <= last), found - first + 1, 0)
            out[:, column] = found
        return out.ravel()

    def columns(self, tried: np.ndarray) -> np.ndarray:
        """The different columns of the features ``tried`` at each node, filled up with ``width``."""
        found = np.sort(self.column[tried], axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = self.width
        found.sort(axis=1)
        return found[:, (found < self.width).any(axis=0)]


@dataclass(frozen=True)
class Step:
    """The splits of a level's open nodes: feature, last bin that goes left, and the open nodes on both sides.

    The last node stands for all closed ones.
    """

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray

    def table(self, layout: Layout) -> np.ndarray:
        """The next node by node and byte."""
        code, byte = layout.code[self.feature][:, None], np.arange(BINS)
        right = np.where(code < 0, byte > self.cut[:, None], byte == code)
        return np.where(right, self.below[:, 1:], self.below[:, :1]).astype(np.int64).ravel()


@dataclass
class GrowingTree:
    """The nodes of a tree, level by level, and which of the last level can still split."""

    levels: list[dict[str, np.ndarray]] = field(default_factory=lambda: [_leaves(np.zeros(1, int), np.zeros(1, int))])
    steps: list[Step] = field(default_factory=list)
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, int))

    def split(self, best: dict[str, np.ndarray], features: Features, leaf: int) -> None:
        """Add a level below the open nodes from their ``best`` splits."""
        level, splits = self.levels[-1], np.flatnonzero(best["feature"] >= 0)
        for name in ("feature", "count", "ones", "gain"):
            level[name][self.open] = best[name]
        parent = self.open[splits]
        level["threshold"][parent] = features.threshold(best["feature"][splits], best["cut"][splits])
        level["left"][parent] = sum(len(one["left"]) for one in self.levels) + 2 * np.arange(len(splits))
        count, ones = (np.stack([best[left][splits], (best[both] - best[left])[splits]], axis=1).ravel()
                       for both, left in (("count", "left"), ("ones", "left_ones")))
        still_open = np.flatnonzero((count >= 2 * leaf) & (ones > 0) & (ones < count))
        place = np.full(len(count), len(still_open))
        place[still_open] = np.arange(len(still_open))
        below = np.full((len(self.open) + 1, 2), len(still_open))
        below[splits] = place.reshape(-1, 2)
        self.steps.append(Step(np.append(np.maximum(best["feature"], 0), 0), np.append(best["cut"], 0), below))
        self.levels.append(_leaves(count, ones))
        self.open = still_open


def _leaves(count: np.ndarray, ones: np.ndarray) -> dict[str, np.ndarray]:
    n = len(count)
    return {"feature": np.full(n, -1), "threshold": np.zeros(n), "left": np.full(n, -1), "count": count, "ones": ones, "gain": np.full(n, -1.0)}


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``; without the check of places, which are all valid, it takes half the time."""
    return values.take(places, mode="clip")


def count_draws(packed: np.ndarray, value: np.ndarray, weight: np.ndarray, layout: Layout, steps: list[Step], tried: np.ndarray) -> np.ndarray:
    """Sums of ``value`` times ``weight`` by place in :meth:`Layout.columns`, open node and byte.

    ``tried`` has a row of features for each open node. Indicators of one column share its sums.
    """
    nodes = len(tried)
    tables = [(layout.column[step.feature], step.table(layout), len(below.feature) - 1 if below else nodes)
              for step, below in zip(steps, [*steps[1:], None])]
    places = np.vstack([layout.columns(tried), np.zeros((1, layout.columns(tried).shape[1]), int)]).T
    sums = np.zeros((len(places), (nodes + 1) * BINS))

    def cells(at: np.ndarray, node: np.ndarray, column: np.ndarray) -> np.ndarray:
        found = pick(column, node)
        found += at
        cell = node << BIN_BITS
        cell += pick(packed, found)
        return cell

    for start in range(0, len(value), CHUNK):
        line = np.flatnonzero(weight[start:start + CHUNK] != 0) + start
        drawn, at, node = pick(value, line) * pick(weight, line), line * layout.width, np.zeros(len(line), np.int64)
        for column, table, closed in tables:
            node = pick(table, cells(at, node, column))
            inside = np.flatnonzero(node < closed)
            if len(inside) < 0.8 * len(node):
                drawn, at, node = pick(drawn, inside), pick(at, inside), pick(node, inside)
        for total, column in zip(sums, places):
            used = column < layout.width
            if not used.all():
                inside = np.flatnonzero(pick(used, node))
                drawn, at, node = pick(drawn, inside), pick(at, inside), pick(node, inside)
            total += np.bincount(cells(at, node, column), drawn, len(total))
    return sums.reshape(len(places), nodes + 1, BINS)[:, :-1]


def as_indicators(sums: np.ndarray, code: np.ndarray) -> np.ndarray:
    """``sums`` by tried feature, node and byte with bins 0 and 1 for features that tell whether a category holds."""
    choice, node = np.nonzero(code >= 0)
    own, out = sums[choice, node, code[choice, node]], sums.copy()
    out[choice, node] = 0
    out[choice, node, 0], out[choice, node, 1] = sums[choice, node].sum(axis=1) - own, own
    return out


def best_splits(total: np.ndarray, ones: np.ndarray, tried: np.ndarray, leaf: int) -> dict[str, np.ndarray]:
    """The best split of each node from its draws by tried feature, node and bin; feature -1 where none helps."""
    left, left_ones = total.cumsum(axis=2), ones.cumsum(axis=2)
    count, positive = left[0, :, -1], left_ones[0, :, -1]
    right, right_ones = count[:, None] - left, positive[:, None] - left_ones
    score = np.where((left >= leaf) & (right >= leaf), purity(left_ones, left) + purity(right_ones, right), -1.0)
    node, before = np.arange(len(count)), purity(positive, count)
    choice, cut = np.divmod(score.transpose(1, 0, 2).reshape(len(count), -1).argmax(axis=1), BINS)
    best = score[choice, node, cut]
    helps = best > before * (1 + 1e-12)
    return {"feature": np.where(helps, tried[node, choice], -1), "cut": cut, "count": count.astype(int), "ones": positive.astype(int),
            "left": left[choice, node, cut].astype(int), "left_ones": left_ones[choice, node, cut].astype(int),
            "gain": np.where(helps, (best - before) / np.maximum(count, 1), -1.0)}


def split_level(blocks: DataFrame, features: Features, steps: dict[int, list[Step]], tried: dict[int, np.ndarray], leaf: int, seed: int) -> DataFrame:
    """The best splits of the open nodes of each tree, from the features ``tried`` at them."""
    layout = Layout.of(features)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["block", "lines", "x", "label", "held"]), *batches]).sort_values("block")
        if len(rows):
            x, label, _ = unpack(rows)
            packed, value = layout.pack(x, features), 1.0 + ONE * label
            for tree in tried:
                # The same draws at every level.
                numbers = np.random.SFC64([seed, tree, int(rows["block"].iloc[0])]).random_raw(len(value) // 4 + 1).view(np.uint16)
                sums = count_draws(packed, value, pick(DRAWS, numbers[:len(value)]), layout, steps[tree], tried[tree])
                yield pd.DataFrame({"tree": [tree], "sums": [sums.tobytes()]})

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        tree = int(rows["tree"].iloc[0])
        features, columns = tried[tree], layout.columns(tried[tree])
        shape = (columns.shape[1], len(columns), BINS)
        total, ones = np.zeros(shape), np.zeros(shape)
        for sums in rows["sums"]:
            both = np.frombuffer(sums).reshape(shape)
            positive = np.floor(both / ONE)
            total += both - positive * ONE
            ones += positive
        place = (columns[:, None] == layout.column[features][:, :, None]).argmax(axis=2).T
        total, ones = (as_indicators(sums[place, np.arange(len(columns))], layout.code[features].T) for sums in (total, ones))
        return pd.DataFrame([{"tree": tree, **best_splits(total, ones, features, leaf)}])

    return blocks.mapInPandas(count, "tree int, sums binary").groupBy("tree").applyInPandas(choose, f"tree int, {SPLITS}")


def grow_levels(blocks: DataFrame, lines: int, features: Features, tried: int, leaf: int, depth: int, size: int, seed: int) -> DataFrame:
    """A forest of ``size`` trees on packed ``lines``: one row per tree with its nodes."""
    spark = blocks.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(lines * Layout.of(features).width / TASK_BYTES))
    blocks = blocks.repartition(tasks).checkpoint()
    trees = [GrowingTree() for _ in range(size)]
    for level in range(depth):
        growing = {i: tree for i, tree in enumerate(trees) if len(tree.open)}
        if not growing:
            break
        choices = {i: draw_features(np.random.default_rng([seed, i, level]), len(tree.open), len(features.column), tried) for i, tree in growing.items()}
        for row in split_level(blocks, features, {i: tree.steps for i, tree in growing.items()}, choices, leaf, seed).collect():
            trees[row["tree"]].split({name: np.array(row[name]) for name in row.asDict() if name != "tree"}, features, leaf)
    types = {"feature": pa.int32(), "threshold": pa.float64(), "left": pa.int32(), "count": pa.int64(), "ones": pa.int64(), "gain": pa.float64()}
    nodes = {name: pa.array([np.concatenate([level[name] for level in tree.levels]) for tree in trees], pa.list_(kind)) for name, kind in types.items()}
    return spark.createDataFrame(pa.table({"tree": pa.array(range(size), pa.int32()), **nodes}))
