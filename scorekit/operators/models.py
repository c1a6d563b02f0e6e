"""Random-forest training and scoring, as MLlib pipelines.

Forest parameters are given the way the churn scripts state them (number of
trees, maximum depth, minimum lines per leaf and per split, features considered
per split) and mapped onto MLlib:

- an unlimited depth becomes MLlib's largest depth, 30;
- "features per split" becomes an explicit count, ``floor(sqrt(n))`` for
  ``'sqrt'`` and ``max(1, floor(share * n))`` for a share, so MLlib does not round up;
- MLlib has no minimum-lines-to-split; a split minimum ``s`` is enforced as
  ``minInstancesPerNode = max(leaf, ceil(s / 2))``, the nearest rule MLlib offers
  (a node of fewer than ``s`` lines then cannot split). This is stricter than a
  plain split minimum and is documented as such.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.io import new_version_path
from scorekit.operators.features import ChurnFeaturizer
from scorekit.operators.large_forests import DEEPEST, grow_levels
from scorekit.operators.trees import BIN_BITS, UNLIMITED, Growth, learn_features, pack_lines, write_pipeline

MAX_SPARK_DEPTH = 30
#: A partition of training lines is cached whole, with a count and a node for each tree: about 2 KB a line for 100 trees.
TRAINING_LINES = 150_000
#: From more training lines than this, forests of limited depth grow from counts of packed lines, in a fraction of MLlib's time.
MLLIB_LINES = 100_000


@dataclass(frozen=True)
class ForestParams:
    n_estimators: int = 100
    max_depth: int | None = 10
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    max_features: str | float = "sqrt"
    seed: int = 42
    max_bins: int = 64

    def features_per_split(self, n_features: int) -> int:
        if self.max_features == "sqrt":
            return max(1, math.isqrt(n_features))
        if self.max_features in (None, "all"):
            return n_features
        return max(1, math.floor(float(self.max_features) * n_features))

    def min_instances(self) -> int:
        return max(int(self.min_samples_leaf), math.ceil(int(self.min_samples_split) / 2))

    def growth(self, n_features: int) -> Growth:
        """How trees are grown whole: without MLlib's largest depth, and with the plain lines needed to split."""
        split = max(int(self.min_samples_split), 2 * int(self.min_samples_leaf))  # smaller nodes can't split anyway
        depth = UNLIMITED if self.max_depth is None else int(self.max_depth)
        return Growth(self.features_per_split(n_features), int(self.min_samples_leaf), ((depth, split),))

    def depth(self) -> int:
        return MAX_SPARK_DEPTH if self.max_depth is None else min(int(self.max_depth), MAX_SPARK_DEPTH)


def forest(params: ForestParams, n_features: int, label: str = "label", features: str = "features",
           weight: str | None = None) -> RandomForestClassifier:
    rf = RandomForestClassifier(
        labelCol=label, featuresCol=features, numTrees=int(params.n_estimators),
        maxDepth=params.depth(), minInstancesPerNode=params.min_instances(),
        featureSubsetStrategy=str(params.features_per_split(n_features)), seed=int(params.seed),
        maxBins=int(params.max_bins), bootstrap=True, cacheNodeIds=True, maxMemoryInMB=512)
    if weight:
        rf.setWeightCol(weight)
    return rf


def check_two_classes(train: DataFrame, label: str) -> int:
    """The number of training lines; fails unless they have both classes."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    if sorted(counts) != [0, 1]:
        raise ValueError(f"training needs both classes 0 and 1, found {sorted(counts)}")
    return sum(counts.values())


def spread_training(train: DataFrame, lines: int, most: int = TRAINING_LINES) -> DataFrame:
    """``train`` in partitions of about ``most`` lines or fewer, so that tasks don't grow with the table."""
    parts = math.ceil(lines / most)
    if parts > 1 and train.rdd.getNumPartitions() < parts:
        return train.repartition(parts)
    return train


def fit_pipeline(train: DataFrame, numeric: list[str], categorical: list[str], label: str,
                 params: ForestParams = ForestParams(), missing_category: str = "nan",
                 weight: str | None = None) -> PipelineModel:
    """Fit featurizer then forest on ``train``; both see training lines only."""
    lines = check_two_classes(train, label)
    featurizer_model = ChurnFeaturizer(numericCols=numeric, categoricalCols=categorical,
                                       missingCategory=missing_category).fit(train)
    n_features = len(featurizer_model.feature_names())
    rf = forest(params, n_features, label=label, weight=weight)
    if lines > MLLIB_LINES and not weight and params.depth() <= DEEPEST and params.max_bins == 2 ** BIN_BITS:
        features = learn_features(train, featurizer_model)
        blocks = pack_lines(train, featurizer_model, features, label, F.lit(False))
        trees = grow_levels(blocks, lines, features, params.features_per_split(n_features), params.min_instances(),
                            params.depth(), int(params.n_estimators), int(params.seed))
        path = new_version_path(train.sparkSession, "grown_forests")
        write_pipeline(trees, featurizer_model, rf, path)
        return PipelineModel.load(path)
    prepared = featurizer_model.transform(spread_training(train, lines)).withColumn(label, F.col(label).cast("double"))
    rf_model = rf.fit(prepared)
    return PipelineModel(stages=[featurizer_model, rf_model])


def score_positive(model: PipelineModel, df: DataFrame, score_col: str = "score") -> DataFrame:
    """Add the predicted probability of class 1; model output columns are dropped."""
    scored = model.transform(df)
    return (scored.withColumn(score_col, vector_to_array(F.col("probability")).getItem(1))
            .drop("features", "rawPrediction", "probability", "prediction"))


def apply_cutoff(score, cutoff) -> "F.Column":
    """1 when the score is at least the cutoff; a null or NaN score predicts nothing."""
    s = F.when(~F.isnan(score), score)
    return F.when(s.isNotNull(), (s >= cutoff).cast("int"))
