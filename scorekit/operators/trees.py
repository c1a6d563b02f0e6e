"""Random forests whose trees are grown whole, each in one task, for deep trees and for many settings at once.

MLlib grows a forest level by level over all lines. That suits shallow trees; deep ones have so
many small nodes that it passes over the lines again and again. Here Spark deals the lines, packed
to a few bytes each, to groups of trees, and a group grows its trees from its own bootstrap draws.

One tree serves many settings. The best split of a node doesn't depend on the depth limit or on the
lines needed to split, so a tree with stricter limits is the same tree cut off earlier, and a
smaller forest is the first trees of a larger one.

A tree needs all its lines, so this is for up to ``TREE_LINES`` lines, about 25 MB when packed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.operators.features import ChurnFeaturizerModel

#: The most lines of which trees are grown whole.
TREE_LINES = 1_000_000
TREES_PER_TASK = 10
UNLIMITED = 2 ** 31
BIN_BITS = 6
BLOCKS = "forest int, block long, lines int, x binary, label binary, held binary"
TREE = "feature array<int>, threshold array<double>, left array<int>, count array<int>, ones array<int>, gain array<double>"


@dataclass(frozen=True)
class Features:
    """How packed columns stand for features: one per number, in bins, and one per category column.

    Feature ``i`` is the bin in column ``column[i]``, or whether that column holds ``category[i]``
    (-1 for numbers). ``cuts`` has the upper bound of each bin but the last, for each number.
    """

    column: np.ndarray
    category: np.ndarray
    cuts: list[np.ndarray]

    def threshold(self, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """The largest feature value that goes left."""
        out = np.full(len(feature), 0.5)
        for number, bounds in enumerate(self.cuts):
            at = feature == number
            out[at] = bounds[cut[at]]
        return out


@dataclass(frozen=True)
class Growth:
    """Trees that differ only in where they are cut off: ``stops`` are pairs of depth limit and lines needed to split."""

    tried: int
    leaf: int
    stops: tuple[tuple[int, int], ...]


def learn_features(lines: DataFrame, featurizer: ChurnFeaturizerModel) -> Features:
    """Bins of about equally many ``lines`` for each number of a fitted featurizer."""
    numbers = len(featurizer.getOrDefault(featurizer.numericCols))
    sizes = [max(0, len(v) - 1) for v in featurizer.getOrDefault(featurizer.vocabulary)]
    values = lines.select(featurizer.feature_array().alias("_f")).select(*[F.col("_f")[i].alias(f"f{i}") for i in range(numbers)])
    shares = [i / 2 ** BIN_BITS for i in range(1, 2 ** BIN_BITS)]
    cuts = [np.unique(q) for q in values.approxQuantile(values.columns, shares, 0.001)] if numbers else []
    column = [*range(numbers), *[numbers + i for i, size in enumerate(sizes) for _ in range(size)]]
    category = [*[-1] * numbers, *[c + 1 for size in sizes for c in range(size)]]
    return Features(np.array(column), np.array(category), cuts)


def pack_lines(lines: DataFrame, featurizer: ChurnFeaturizerModel, features: Features, label: str, held, forest: int = 0) -> DataFrame:
    """``lines`` in blocks of a few thousand; ``held`` tells which of them are scored and not learnt from."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = np.zeros((features.column.max() + 1, batch.num_rows), np.uint16)
            for i, cuts in enumerate(features.cuts):
                x[i] = np.searchsorted(cuts, values[:, i])
            for i in np.flatnonzero(features.category > 0):
                x[features.column[i], values[:, i] > 0] = features.category[i]
            columns = [[forest], [first + number], [batch.num_rows], [x.tobytes()],
                       *[[batch.column(i).to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()] for i in (1, 2)]]
            types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["forest", "block", "lines", "x", "label", "held"])

    return lines.select(featurizer.feature_array().alias("x"), F.col(label).cast("int").alias("label"),
                        held.cast("int").alias("held")).mapInArrow(pack, BLOCKS)


def draw_features(rng: np.random.Generator, nodes: int, features: int, tried: int) -> np.ndarray:
    """``tried`` different features for each node."""
    drawn = np.empty((nodes, tried), np.int64)
    for i, last in enumerate(range(features - tried, features)):
        pick = rng.integers(0, last + 1, nodes)
        drawn[:, i] = np.where((drawn[:, :i] == pick[:, None]).any(axis=1), last, pick)
    return drawn


def count_cells(cell: np.ndarray, weight: np.ndarray, ones: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells that occur, in order, with their draws and those of class 1."""
    if cells <= 4 * len(cell):
        total = np.bincount(cell, weight, cells)
        found = np.flatnonzero(total)
        return found, total[found], np.bincount(cell, ones, cells)[found]
    # Many small nodes: sort the lines, which carry their draws in the low bits, and not touch empty cells.
    packed = np.sort((cell.astype(np.uint32 if cells < 2 ** 24 else np.uint64) << 8) | (weight.astype(np.uint8) << 1) | (ones > 0))
    cell, draws = packed >> 8, (packed >> 1 & 127).astype(float)
    start = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    return cell[start].astype(np.int64), np.add.reduceat(draws, start), np.add.reduceat(draws * (packed & 1), start)


def purity(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Draws times the chance that two of them are of the same class; the best split has the largest sum."""
    return (ones ** 2 + (total - ones) ** 2) / np.maximum(total, 1)


def best_cuts(cell: np.ndarray, total: np.ndarray, ones: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node its best purity after a split, -1 without a valid one, and the last bin that goes left."""
    node = cell >> BIN_BITS
    start = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    length = np.diff(np.append(start, len(node)))
    all_total, all_ones = (np.repeat(np.add.reduceat(v, start), length) for v in (total, ones))
    left, left_ones = (np.cumsum(v) for v in (total, ones))
    left, left_ones = (v - np.repeat(v[start] - own[start], length) for v, own in ((left, total), (left_ones, ones)))
    right, right_ones = all_total - left, all_ones - left_ones
    score = np.where((left >= leaf) & (right >= leaf), purity(left_ones, left) + purity(right_ones, right), -1.0)
    best = np.maximum.reduceat(score, start)
    hits = np.flatnonzero(score == np.repeat(best, length))[::-1]
    first = np.empty(len(start), np.int64)
    first[np.repeat(np.arange(len(start)), length)[hits]] = hits  # the first of equal ones is written last
    return best, cell[first] & (2 ** BIN_BITS - 1)


def grow_tree(x: np.ndarray, label: np.ndarray, weight: np.ndarray, held: np.ndarray, features: Features, growth: Growth,
              rng: np.random.Generator) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Grow one tree from the lines' draws, all nodes of a level at once.

    Returns its nodes, level by level, and for each stop the share of class 1 in the leaf of each ``held`` line.
    """
    flat, n = x.ravel(), x.shape[1]
    deepest, smallest = max(d for d, _ in growth.stops), max(2 * growth.leaf, min(s for _, s in growth.stops))

    def value(line: np.ndarray, node: np.ndarray, feature: np.ndarray) -> np.ndarray:
        found, category = flat[(features.column[feature] * n)[node] + line], features.category[feature][node]
        return np.where(category < 0, found, found == category)

    line = np.flatnonzero(weight)
    draws, node = weight[line].astype(float), np.zeros(len(line), np.int64)
    ones = draws * label[line]
    total, positive = np.array([draws.sum()]), np.array([ones.sum()])
    moving, at = np.arange(len(held)), np.zeros(len(held), np.int64)
    share = {split: np.full(len(held), positive[0] / total[0]) for _, split in growth.stops}
    scores, levels, nodes, depth = {}, [], 1, 0
    while True:
        scores |= {(d, s): share[s].copy() for d, s in growth.stops if d == depth}
        level = {"feature": np.full(len(total), -1), "threshold": np.zeros(len(total)), "left": np.full(len(total), -1),
                 "count": total.astype(int), "ones": positive.astype(int), "gain": np.full(len(total), -1.0)}
        levels.append(level)
        open_ = np.flatnonzero((total >= smallest) & (positive > 0) & (positive < total)) if depth < deepest else np.array([], int)
        if not len(open_):
            break
        place = np.full(len(total), -1)
        place[open_] = np.arange(len(open_))
        node = place[node]
        line, draws, ones, node = (v[node >= 0] for v in (line, draws, ones, node))
        before = purity(positive[open_], total[open_])
        best, feature, cut = before * (1 + 1e-12), np.full(len(open_), -1), np.zeros(len(open_), np.int64)
        for tried in draw_features(rng, len(open_), len(features.column), growth.tried).T:
            cells = count_cells((node << BIN_BITS) + value(line, node, tried), draws, ones, len(open_) << BIN_BITS)
            score, bins = best_cuts(*cells, growth.leaf)
            better = score > best
            best[better], feature[better], cut[better] = score[better], tried[better], bins[better]
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        parent = open_[split]
        level["feature"][parent], level["threshold"][parent] = feature[split], features.threshold(feature[split], cut[split])
        level["left"][parent], level["gain"][parent] = nodes + 2 * np.arange(len(split)), (best - before)[split] / total[parent]
        child = np.full(len(open_), -1)
        child[split] = 2 * np.arange(len(split))
        line, draws, ones, node = (v[child[node] >= 0] for v in (line, draws, ones, node))
        node = child[node] + (value(line, node, feature) > cut[node])

        at = place[at]
        goes = (at >= 0) & (child[at] >= 0)
        moving, at = moving[goes], at[goes]
        size = total[open_][at]
        at = child[at] + (value(held[moving], at, feature) > cut[at])
        total, positive = (np.bincount(node, v, 2 * len(split)) for v in (draws, ones))
        for s, shares in share.items():
            shares[moving[size >= s]] = (positive / total)[at[size >= s]]
        nodes, depth = nodes + len(total), depth + 1
    tree = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    return tree, np.array([scores.get(stop, share[stop[1]]) for stop in growth.stops])


def by_tree_group(blocks: DataFrame, trees: int, grow: Callable[[pd.DataFrame, int, range], pd.DataFrame], schema: str) -> DataFrame:
    """Deal each forest's blocks to all groups of its trees and run ``grow`` on each, with the forest and its trees."""
    spark = blocks.sparkSession
    forests = sorted(r[0] for r in blocks.select("forest").distinct().collect())
    groups = [(f, start) for f in forests for start in range(0, trees, TREES_PER_TASK)]
    dealt = spark.createDataFrame([(f, start, i) for i, (f, start) in enumerate(groups)], "forest int, start int, place int")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        start = int(rows["start"].iloc[0])
        return grow(rows.sort_values("block"), int(rows["forest"].iloc[0]), range(start, min(trees, start + TREES_PER_TASK)))

    return (blocks.join(F.broadcast(dealt), on="forest").repartitionById(len(groups), F.col("place"))
            .groupBy("place").applyInPandas(run, schema))


def unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed columns, labels and the numbers of the held lines of a forest's blocks."""
    x = np.concatenate([np.frombuffer(x, np.uint16).reshape(-1, n) for x, n in zip(rows["x"], rows["lines"])], axis=1)
    label, held = (np.frombuffer(b"".join(rows[c]), np.uint8) for c in ("label", "held"))
    return x, label, held


def bootstrap(held: np.ndarray, seed: int, forest: int, tree: int) -> np.ndarray:
    """How often each line that isn't held was drawn for a tree."""
    return np.where(held == 0, np.random.default_rng([seed, forest, tree]).poisson(1.0, len(held)), 0)


def score_growths(blocks: DataFrame, features: dict[int, Features], growths: dict[int, list[Growth]], sizes: list[int], seed: int) -> DataFrame:
    """``forest``, ``line``, ``label`` and a score of every held line in each setting.

    ``features`` and ``growths`` are by forest; the growths of all forests have the same stops. Column
    ``s{i}`` is for the i-th combination of growth, stop and forest size, the last varying fastest.
    """
    names = [f"s{i}" for i in range(sum(len(g.stops) for g in next(iter(growths.values()))) * len(sizes))]

    def grow(rows: pd.DataFrame, forest: int, trees: range) -> pd.DataFrame:
        x, label, held = unpack(rows)
        lines = np.flatnonzero(held)
        sums = np.zeros((len(names), len(lines)))
        for tree in trees:
            weight = bootstrap(held, seed, forest, tree)
            found = np.concatenate([grow_tree(x, label, weight, lines, features[forest], g, np.random.default_rng([seed, forest, tree, i]))[1]
                                    for i, g in enumerate(growths[forest])])
            for i, size in enumerate(sizes):
                if tree < size:
                    sums[i::len(sizes)] += found / size
        return pd.DataFrame({"forest": forest, "line": lines, "label": label[lines], **dict(zip(names, sums))})

    parts = by_tree_group(blocks, max(sizes), grow, f"forest int, line int, label int, {', '.join(f'{c} double' for c in names)}")
    # Rounded, since sums in another order differ in their last digits, and equal lines must tie.
    return parts.groupBy("forest", "line", "label").agg(*[F.round(F.sum(c), 12).alias(c) for c in names])


def grow_forest(blocks: DataFrame, features: Features, growth: Growth, size: int, seed: int) -> DataFrame:
    """One row per tree with its nodes; ``label`` and ``score`` have the held lines' sums over some of the trees."""
    def grow(rows: pd.DataFrame, forest: int, trees: range) -> pd.DataFrame:
        x, label, held = unpack(rows)
        lines, grown = np.flatnonzero(held), []
        sums = np.zeros(len(lines))
        for tree in trees:
            nodes, scores = grow_tree(x, label, bootstrap(held, seed, forest, tree), lines, features, growth,
                                      np.random.default_rng([seed, forest, tree, 0]))
            sums += scores[0] / size
            grown.append({"tree": tree, **nodes, "label": None, "score": None})
        grown[0] |= {"label": label[lines].astype(np.int32), "score": sums}
        return pd.DataFrame(grown)

    return by_tree_group(blocks, size, grow, f"tree int, {TREE}, label array<int>, score array<double>").checkpoint()


def held_scores(trees: DataFrame, label: str) -> DataFrame:
    """``label`` and ``score`` of each line that was held back while :func:`grow_forest` grew the ``trees``."""
    parts = trees.where("score IS NOT NULL").select(F.posexplode(F.arrays_zip("label", "score")).alias("line", "_s"))
    return (parts.groupBy("line", F.col("_s.label").alias(label)).agg(F.round(F.sum("_s.score"), 12).alias("score"))
            .drop("line"))


def write_pipeline(trees: DataFrame, featurizer: ChurnFeaturizerModel, forest: RandomForestClassifier, path: str) -> None:
    """Keep grown trees behind their featurizer as an MLlib pipeline, which ``PipelineModel.load`` reads.

    The tasks write the nodes, so that a large forest needn't fit into the driver's memory.
    """
    spark = trees.sparkSession
    uid = f"RandomForestClassificationModel_{uuid.uuid4().hex[:12]}"
    DefaultParamsWriter.saveMetadata(PipelineModel([]), path, spark, paramMap={"stageUids": [featurizer.uid, uid], "language": "Python"})
    featurizer.write().save(PipelineSharedReadWrite.getStagePath(featurizer.uid, 0, 2, f"{path}/stages"))
    stage = PipelineSharedReadWrite.getStagePath(uid, 1, 2, f"{path}/stages")

    def metadata(kind: str, name: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": name, "defaultParamMap": {}, **more})

    settings = {param.name: value for param, value in forest.extractParamMap().items()}
    whole = metadata("RandomForestClassificationModel", uid, paramMap=settings, numFeatures=len(featurizer.feature_names()), numClasses=2,
                     numTrees=forest.getNumTrees())
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{stage}/metadata")
    one = metadata("DecisionTreeClassificationModel", f"dtc_{uuid.uuid4().hex[:12]}", paramMap={})
    trees.select(F.col("tree").alias("_1"), F.lit(one).alias("_2"), F.lit(1.0).alias("_3")).write.parquet(f"{stage}/treesMetadata")
    node = F.col("n")
    ones, zeros, inner = node["ones"].cast("double"), (node["count"] - node["ones"]).cast("double"), node["left"] >= 0
    share = ones / node["count"]
    data = trees.select("tree", F.posexplode(F.arrays_zip(*[c.split()[0] for c in TREE.split(", ")])).alias("id", "n")).select(
        F.col("tree").alias("treeID"), F.struct(
            "id", (ones > zeros).cast("double").alias("prediction"), (2 * share * (1 - share)).alias("impurity"),
            F.array(zeros, ones).alias("impurityStats"), node["count"].cast("long").alias("rawCount"), node["gain"].alias("gain"),
            node["left"].alias("leftChild"), F.when(inner, node["left"] + 1).otherwise(-1).alias("rightChild"),
            F.struct(node["feature"].alias("featureIndex"), F.when(inner, F.array(node["threshold"])).otherwise(F.array().cast("array<double>"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split")).alias("nodeData"))
    data.write.parquet(f"{stage}/data")
