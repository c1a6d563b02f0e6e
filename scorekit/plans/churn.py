"""Churn jobs: load and check the two customer exports, split, fit features and a
random forest, score and report.

Each public function takes a SparkSession and the folder holding
``churn_source_a`` and ``churn_source_b`` and returns its result as a DataFrame.
Jobs that leave tables or models behind write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from statistics import mean, pstdev

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from scorekit.functions.cells import present, unicode_trim
from scorekit.io import (checkpoint_spread, list_versions, mark_complete, new_version_path, read_table,
                         write_and_reload, write_version)
from scorekit.operators.features import (ChurnFeaturizer, fit_medians, fit_modes, fit_scaling,
                                         fit_vocabulary)
from scorekit.operators.metrics import (METRIC_EXPRS, accuracy_expr, classification_report,
                                        confusion_counts, normalise_metric, roc_auc)
from scorekit.operators.models import ForestParams, apply_cutoff, check_two_classes, fit_pipeline, forest, score_positive
from scorekit.operators.labels import apply_label_codes, fit_label_codes
from scorekit.operators.patterns import MIN_SHARE, pattern_shares
from scorekit.operators.profiles import column_profile, row_audit, source_overlap, split_drift
from scorekit.operators.splits import group_folds, nested_samples, number_copies, stratified_assign, stratified_folds
from scorekit.operators.thresholds import best_threshold, threshold_sweep
from scorekit.operators.trees import (TREE_LINES, grow_forest, held_scores, learn_features, pack_lines, score_growths,
                                      write_pipeline)
from scorekit.plans.runs import experiment_best_run
from scorekit.sources.csv import read_csv_exports
from scorekit.sources.churn import (DEFAULT_COLUMNS, SOURCE_COL, labelled_rows, load_sources,
                                    typed_lines, union_sources)

SOURCES = ("churn_source_a", "churn_source_b")
ROLES = DEFAULT_COLUMNS
LINE_KEY = [SOURCE_COL, "customer_id", "copy"]
SEED = 42
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2
N_FOLDS = 3
CONFIGURED_CUTOFF = 0.146465
DECISION_SCHEMA = "cutoff double, label_words array<string>"
DEFAULT_FOREST = ForestParams(n_estimators=100, max_depth=10, seed=SEED)
WEIGHTED_FOREST = ForestParams(n_estimators=5, max_depth=6, min_samples_leaf=50, min_samples_split=50,
                               max_features="sqrt", seed=SEED)
WEIGHTED_CUTOFF = 0.681818
# Forest settings tried by the grid search, in grid order (the last varies fastest).
PARAM_GRID = {
    "max_depth": [None, 12, 24],
    "max_features": ["sqrt", "0.25"],
    "min_samples_leaf": [1, 20],
    "min_samples_split": [2, 32],
    "n_estimators": [100, 200],
}


# ---------------------------------------------------------------- inputs


def read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SOURCES}


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_sources(read_exports(spark, data_dir), ROLES)[0]


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labelled lines with identical lines numbered by ``copy``.

    Checkpointed into the shared folder: splits, folds and fits read it several
    times, and later stages restart from it rather than from the raw exports.
    """
    lines = number_copies(labelled_rows(valid_lines(spark, data_dir), ROLES), [SOURCE_COL, "customer_id"])
    return lines.checkpoint()


def split_lines(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Labelled lines with ``split`` 'train' or 'test' (exact stratified quotas)."""
    return stratified_assign(labelled_lines(spark, data_dir), ROLES.label, LINE_KEY, test_share, seed,
                             salt="holdout", kept_name="train", held_name="test")


def numeric_columns(df: DataFrame) -> list[str]:
    return ROLES.numeric([c for c in df.columns if c not in ("copy", "split", "fold", "weight")])


# ---------------------------------------------------------------- loading and checks


def churn_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sources(read_exports(spark, data_dir), ROLES)


def churn_load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined typed table and the quarantine; return the typed lines."""
    typed = typed_lines(union_sources(read_exports(spark, data_dir), ROLES), ROLES).checkpoint()
    invalid = F.col("invalid_column").isNotNull()
    write_version(typed.filter(invalid).select(SOURCE_COL, ROLES.key, F.col("invalid_column").alias("column_name")),
                  "churn_quarantine")
    return write_and_reload(typed.filter(~invalid).drop("invalid_column"), "churn_lines")


def churn_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(valid_lines(spark, data_dir), ROLES)


def churn_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_audit(union_sources(read_exports(spark, data_dir), ROLES), ROLES, TEST_SHARE)


def churn_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_exports(spark, data_dir), ROLES)


def churn_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = read_exports(spark, data_dir)
    return source_overlap(load_sources(frames, ROLES)[0], frames, ROLES, *SOURCES)


def churn_split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_drift(valid_lines(spark, data_dir), ROLES, *SOURCES)


def churn_drift_patterns(spark: SparkSession, data_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Combinations of customer values whose share differs between the exports, even where each
    column alone agrees. Numbers count as low or high, split at the median of both files."""
    frames = read_exports(spark, data_dir)
    lines = load_sources(frames, ROLES)[0]
    shared = [c for c in lines.columns if c not in ROLES.excluded and all(c in df.columns for df in frames.values())]
    medians = {r["column_name"]: r["median"] for r in fit_medians(lines, ROLES.numeric(shared)).collect()}
    values = {c: F.lower(unicode_trim(F.col(c))) if c in ROLES.categorical else F.col(c).cast("string")
              for c in shared if c in (*ROLES.categorical, ROLES.label)}
    values |= {c: F.when(F.col(c) < median, "low").when(F.col(c).isNotNull(), "high") for c, median in medians.items()}
    items = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), value) for c, value in values.items()]))
    return pattern_shares(lines.select(SOURCE_COL, items.alias("items")), *SOURCES, min_share)


def churn_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and feature position of each column of the typed customer table."""
    cols = valid_lines(spark, data_dir).columns
    ROLES.check(cols, "customer table")
    numeric = ROLES.numeric(cols)
    order = numeric + list(ROLES.categorical)
    rows = []
    for i, c in enumerate(cols):
        role = ("label" if c == ROLES.label else "excluded" if c in ROLES.excluded
                else "categorical" if c in ROLES.categorical else "numeric")
        rows.append((i, c, role, order.index(c) if c in order else None))
    schema = StructType([StructField("position", IntegerType()), StructField("column_name", StringType()),
                         StructField("role", StringType()), StructField("feature_index", IntegerType())])
    return spark.createDataFrame(rows, schema)


def churn_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churn rate per gender, subscription type and contract length, with all
    subtotals (null: any value). Spellings that differ in case or outer white space are one segment."""
    lines = churn_labelled_rows(spark, data_dir).dropDuplicates([SOURCE_COL, ROLES.key])
    segments = lines.select(ROLES.label, *[
        F.coalesce(F.lower(unicode_trim(F.col(c))), F.lit("nan")).alias(c) for c in ROLES.categorical])
    return (segments.cube(*ROLES.categorical)
            .agg(F.count(F.lit(1)).alias("customers"), F.sum(ROLES.label).cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def churn_encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of the label on valid labelled lines, its class code and line count."""
    from scorekit.functions.cells import parse_label
    stacked = union_sources(read_exports(spark, data_dir), ROLES)
    keep_raw = replace(ROLES, excluded=(*ROLES.excluded, "_raw"))
    typed = typed_lines(stacked.withColumn("_raw", F.col(ROLES.label)), keep_raw)
    kept = typed.filter(F.col("invalid_column").isNull() & F.col(ROLES.label).isNotNull())
    return (kept.groupBy(F.col("_raw").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
            .select("raw", parse_label(F.col("raw")).alias("code"), "n"))


# ---------------------------------------------------------------- CSV exports


def import_csv(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Exports kept as CSV files, by source name, stacked by column name as text; missing cells are null."""
    stacked = union_sources(read_csv_exports(spark, paths), ROLES)
    return stacked.select(*[c if c in ROLES.excluded else present(F.col(c)).alias(c) for c in stacked.columns])


def train_from_csv(spark: SparkSession, paths: dict[str, str], test_share: float = TEST_SHARE, seed: int = SEED,
                   cutoff: float = CONFIGURED_CUTOFF) -> DataFrame:
    """Train and test the forest on CSV exports whose label is a word; one row per split and class.

    Classes are numbered in the sorted order of the training words, and the second one is
    the positive class. The model is kept with its cutoff and words as ``churn_csv_model``.
    """
    with_word = replace(ROLES, excluded=(*ROLES.excluded, "word"))
    stacked = union_sources(read_csv_exports(spark, paths), ROLES)
    worded = stacked.withColumn("word", present(F.col(ROLES.label))).withColumn(ROLES.label, F.lit(None).cast("string"))
    valid = typed_lines(worded, with_word).filter("invalid_column IS NULL AND word IS NOT NULL").drop("invalid_column", ROLES.label)
    lines = number_copies(valid, [SOURCE_COL, ROLES.key]).checkpoint()
    split = stratified_assign(lines, "word", LINE_KEY, test_share, seed, salt="holdout", kept_name="train", held_name="test")
    codes = fit_label_codes(split.filter("split = 'train'"), "word")
    coded = checkpoint_spread(apply_label_codes(split, "word", codes, out=ROLES.label))
    train = coded.filter("split = 'train'").drop("word")
    model = _fit(train, replace(DEFAULT_FOREST, seed=seed))
    save_model(spark, model, "churn_csv_model", cutoff, list(codes))
    scored = score_positive(model, coded).withColumn("prediction", apply_cutoff(F.col("score"), F.lit(cutoff)))
    report = classification_report(confusion_counts(scored, ["split"], label=ROLES.label), ["split"])
    words = spark.createDataFrame([(word, code, str(code)) for word, code in codes.items()], "label string, code int, row_label string")
    return report.join(F.broadcast(words), on="row_label").select(
        "split", "label", "code", "support", "precision", "recall", "f1")


# ---------------------------------------------------------------- splits


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_lines(spark, data_dir).select(*LINE_KEY, ROLES.label, "split")


def validation_lines(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE,
                     validation_share: float = VALIDATION_SHARE, seed: int = SEED) -> DataFrame:
    """Labelled lines with split 'fit', 'val' or 'test'."""
    split = split_lines(spark, data_dir, test_share, seed)
    train = stratified_assign(split.filter(F.col("split") == "train").drop("split"), ROLES.label, LINE_KEY,
                              validation_share, seed, salt="validation", kept_name="fit", held_name="val")
    return train.unionByName(split.filter(F.col("split") == "test"))


def churn_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_lines(spark, data_dir).select(*LINE_KEY, ROLES.label, "split")


def fold_lines(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    train = split_lines(spark, data_dir).filter(F.col("split") == "train")
    return stratified_folds(train, ROLES.label, LINE_KEY, k, SEED)


def churn_stratified_folds(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    return fold_lines(spark, data_dir, k).select(*LINE_KEY, ROLES.label, "fold")


def churn_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_lines(spark, data_dir).filter(F.col("split") == "train")
    return (train.groupBy(F.col(ROLES.label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("label")))


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """label, n and the balanced weight n_train / (classes * n) per class.

    The per-class counts (one row per class) are the only values brought to the driver.
    """
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    total, classes = sum(counts.values()), len(counts)
    rows = [(int(c), int(n), total / (classes * n)) for c, n in sorted(counts.items())]
    return train.sparkSession.createDataFrame(rows, "label int, n bigint, weight double")


def churn_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_lines(spark, data_dir).filter(F.col("split") == "train")
    return class_weights(train, ROLES.label)


# ---------------------------------------------------------------- fitted statistics


def churn_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = churn_labelled_rows(spark, data_dir)
    return fit_medians(rows, numeric_columns(rows))


def churn_feature_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 100000) -> DataFrame:
    rows = churn_labelled_rows(spark, data_dir)
    return fit_medians(rows, numeric_columns(rows), approx_accuracy=accuracy)


def churn_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = churn_labelled_rows(spark, data_dir)
    medians = {r["column_name"]: r["median"] for r in fit_medians(rows, numeric_columns(rows)).collect()}
    return fit_scaling(rows, medians)


def churn_impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_modes(churn_labelled_rows(spark, data_dir), list(ROLES.categorical))


def churn_one_hot_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_vocabulary(churn_labelled_rows(spark, data_dir), list(ROLES.categorical))


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_lines(spark, data_dir)
    model = ChurnFeaturizer(numericCols=numeric_columns(rows), categoricalCols=list(ROLES.categorical)).fit(rows)
    return rows.select(*LINE_KEY, ROLES.label, model.feature_array().alias("features"))


# ---------------------------------------------------------------- models


def _fit(train: DataFrame, params: ForestParams = DEFAULT_FOREST, missing_category: str = "nan",
         weight: str | None = None) -> PipelineModel:
    return fit_pipeline(train, numeric_columns(train), list(ROLES.categorical), ROLES.label,
                        params, missing_category, weight)


def split_metrics(scored: DataFrame, by: list[str], cutoff: float | Column) -> DataFrame:
    """n, accuracy, roc_auc and weighted precision, recall and F1 per group."""
    pred = scored.withColumn("prediction", apply_cutoff(F.col("score"), F.lit(cutoff)))
    counts = confusion_counts(pred, by, label=ROLES.label)
    weighted = (classification_report(counts, by).filter(F.col("row_label") == "weighted avg")
                .select(*by, F.col("precision").alias("precision_w"), F.col("recall").alias("recall_w"),
                        F.col("f1").alias("f1_w")))
    auc = roc_auc(scored, by, label=ROLES.label).select(*by, "roc_auc")
    return (counts.select(*by, F.col("n").cast("long"), accuracy_expr().alias("accuracy"))
            .join(auc, on=by, how="left").join(weighted, on=by, how="left")
            .select(*by, "n", "accuracy", "roc_auc", "precision_w", "recall_w", "f1_w"))


def save_model(spark: SparkSession, model: PipelineModel, name: str, cutoff: float,
               label_words: list[str] | None = None) -> str:
    """Save a fitted pipeline with its decision cutoff, and the words its classes stand for,
    as a new version under the shared folder."""
    return _keep(spark, lambda path: model.write().save(path), name, cutoff, label_words)


def _keep(spark: SparkSession, write: Callable[[str], None], name: str, cutoff: float, label_words: list[str] | None = None) -> str:
    path = new_version_path(spark, name)
    write(f"{path}/model")
    spark.createDataFrame([(float(cutoff), label_words)], DECISION_SCHEMA).coalesce(1).write.json(f"{path}/decision")
    mark_complete(spark, path)
    return path


def fit_deep(lines: DataFrame, test: Column, params: ForestParams) -> tuple[Callable[[str], None], DataFrame]:
    """Fit a forest that may be deep on the ``lines`` that aren't ``test`` lines.

    Returns a function that writes the pipeline to a path, and the label and score of the test lines.
    """
    train = lines.filter(~test)
    if check_two_classes(train, ROLES.label) > TREE_LINES:
        model = _fit(train, params)
        return lambda path: model.write().save(path), score_positive(model, lines.filter(test)).select(ROLES.label, "score")
    featurizer = ChurnFeaturizer(numericCols=numeric_columns(lines), categoricalCols=list(ROLES.categorical)).fit(train)
    features, n_features = learn_features(train, featurizer), len(featurizer.feature_names())
    blocks = pack_lines(lines, featurizer, features, ROLES.label, test).checkpoint()
    trees = grow_forest(blocks, features, params.growth(n_features), params.n_estimators, params.seed)
    return (lambda path: write_pipeline(trees, featurizer, forest(params, n_features, label=ROLES.label), path),
            held_scores(trees, ROLES.label))


@dataclass(frozen=True)
class KeptModel:
    """A saved model as read back: the pipeline, its cutoff and its class words, if it has any."""

    pipeline: PipelineModel
    cutoff: float
    label_words: list[str] | None


def load_model(spark: SparkSession, name_or_path: str) -> KeptModel:
    """The newest complete model saved under a name such as ``churn_model``, or the one at a path."""
    path = name_or_path
    if "/v=" not in path:
        versions = list_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"no model is kept under {name_or_path!r}")
        path = versions[-1]
    decision = spark.read.schema(DECISION_SCHEMA).json(f"{path}/decision").first()
    return KeptModel(PipelineModel.load(f"{path}/model"), decision["cutoff"], decision["label_words"])


def trained_model(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED):
    """The split lines (persisted) and the default forest fitted on their training part."""
    split = checkpoint_spread(split_lines(spark, data_dir, test_share, seed))
    model = _fit(split.filter(F.col("split") == "train"), replace(DEFAULT_FOREST, seed=seed))
    return split, model


def churn_train_evaluate(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED,
                         cutoff: float = CONFIGURED_CUTOFF) -> DataFrame:
    """Train the forest, keep it with its cutoff, and measure it on the training and the test lines."""
    split, model = trained_model(spark, data_dir, test_share, seed)
    # Saving the model and scoring the lines are independent Spark jobs: run them side by side.
    with ThreadPoolExecutor(max_workers=1) as pool:
        saved = pool.submit(save_model, spark, model, "churn_model", cutoff)
        scored = score_positive(model, split).checkpoint()
        saved.result()
    return split_metrics(scored, ["split"], cutoff)


def churn_fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default forest on the training lines, keep it, and list its features
    with their importances."""
    _, model = trained_model(spark, data_dir)
    path = save_model(spark, model, "churn_forest", CONFIGURED_CUTOFF)
    names = model.stages[0].feature_names()
    importances = model.stages[1].featureImportances.toArray().tolist()
    rows = [(i, n, float(v), path, model.stages[1].getNumTrees) for i, (n, v) in enumerate(zip(names, importances))]
    return spark.createDataFrame(rows, "feature_index int, feature string, importance double, model_path string, "
                                       "num_trees int")


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer column in the forest's impurity decrease, to see what drives churn scores."""
    split, model = trained_model(spark, data_dir)
    featurizer, trees = model.stages
    shares = dict.fromkeys([*numeric_columns(split), *ROLES.categorical], 0.0)
    columns = list(featurizer.getOrDefault(featurizer.numericCols))
    for column, categories in zip(featurizer.getOrDefault(featurizer.categoricalCols),
                                  featurizer.getOrDefault(featurizer.vocabulary)):
        columns += [column] * (len(categories) - 1)
    for column, share in zip(columns, trees.featureImportances.toArray().tolist()):
        shares[column] += share
    ranked = sorted(shares.items(), key=lambda item: -item[1])
    return spark.createDataFrame([(c, float(v), i) for i, (c, v) in enumerate(ranked, 1)],
                                 "feature string, importance double, rank int")


def churn_file_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each export and test on both, to see whether a model carries over between the files."""
    lines = checkpoint_spread(churn_labelled_rows(spark, data_dir))
    scored = []
    for source in SOURCES:
        path = save_model(spark, _fit(lines.filter(F.col(SOURCE_COL) == source)), f"churn_model_{source}", CONFIGURED_CUTOFF)
        kept = load_model(spark, path)
        scored.append(score_positive(kept.pipeline, lines).select(
            F.lit(source).alias("train_source"), F.col(SOURCE_COL).alias("eval_source"), ROLES.label, "score"))
    return split_metrics(scored[0].unionByName(scored[1]).checkpoint(), ["train_source", "eval_source"], CONFIGURED_CUTOFF)


def experiment_refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each experiment's best logged configuration, keep the model and report its test
    metrics beside the logged AUC. Experiments with equal forest settings share one fit."""
    log = read_table(spark, data_dir, "run_log").select("run_id", "params_json", "threshold").distinct()
    best = experiment_best_run(spark, data_dir).join(log, on="run_id", how="left").collect()  # a row per experiment
    split = checkpoint_spread(split_lines(spark, data_dir))
    fitted: dict[ForestParams, tuple[Callable[[str], None], DataFrame]] = {}
    scored, picks = None, []
    for row in best:
        cutoff = None
        if row["run_id"] is not None:
            params = json.loads(row["params_json"])
            forest_params = ForestParams(
                n_estimators=params.get("n_estimators", 100), max_depth=params.get("max_depth", 10),
                min_samples_leaf=params.get("min_samples_leaf", 1), seed=params.get("random_state", SEED))
            if forest_params not in fitted:
                fitted[forest_params] = fit_deep(split, F.col("split") == "test", forest_params)
            write, test_scores = fitted[forest_params]
            cutoff = CONFIGURED_CUTOFF if row["threshold"] is None else row["threshold"]
            _keep(spark, write, f"experiment_best_{row['run_id']}", cutoff)
            one = test_scores.select(
                F.lit(row["experiment"]).alias("experiment"), F.lit(cutoff).alias("cutoff"), ROLES.label, "score")
            scored = one if scored is None else scored.unionByName(one)
        picks.append((row["experiment"], row["run_id"], cutoff, row["test_roc_auc"]))
    out = spark.createDataFrame(picks, "experiment string, run_id long, cutoff double, logged_roc_auc double")
    if scored is None:
        scored = spark.createDataFrame([], f"experiment string, cutoff double, {ROLES.label} int, score double")
    metrics = split_metrics(scored.checkpoint(), ["experiment"], F.col("cutoff"))
    return out.join(metrics, on="experiment", how="left").select(
        "experiment", "run_id", "cutoff", F.col("n").alias("n_test"), "accuracy", "roc_auc", "f1_w", "logged_roc_auc")


def churn_score_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    split, model = trained_model(spark, data_dir)
    return score_positive(model, split).select(*LINE_KEY, "split", "score")


def churn_score_customers(spark: SparkSession, data_dir: str, cutoff: float = CONFIGURED_CUTOFF) -> DataFrame:
    """Score one line per (source, customer) of the valid lines, labelled or not; write the table."""
    _, model = trained_model(spark, data_dir)
    return score_customers(valid_lines(spark, data_dir), model, cutoff, write=True)


def score_customers(valid: DataFrame, model: PipelineModel, cutoff: float, write: bool = False) -> DataFrame:
    one = valid.dropDuplicates([SOURCE_COL, "customer_id"])
    scored = (score_positive(model, one)
              .select(SOURCE_COL, "customer_id", "score",
                      apply_cutoff(F.col("score"), F.lit(cutoff)).alias("prediction")))
    return write_and_reload(scored, "churn_customer_scores") if write else scored


def score_reasons(customers: DataFrame, model: PipelineModel, typical: dict[str, float | str], top: int,
                  key: list[str]) -> DataFrame:
    """``score`` per ``key``, and the ``reasons`` and ``effects`` of the features that raise it most.

    A feature's effect is how far the score falls when the feature alone takes its ``typical`` value.
    Each customer is scored once as given and once for each feature, all side by side in one task.
    """
    def variant(number: int, changed: str | None) -> Column:
        return F.struct(F.lit(number).alias("_variant"), *[(F.lit(v) if c == changed else F.col(c)).alias(c) for c, v in typical.items()])

    variants = F.array(variant(-1, None), *[variant(i, c) for i, c in enumerate(typical)])
    others = [c for c in customers.columns if c not in typical]
    scored = score_positive(model, customers.select(*others, F.explode(variants).alias("_v")).select(*others, "_v.*"))
    one = scored.groupBy(*key).agg(*[F.max(F.when(F.col("_variant") == i, F.col("score"))).alias(name) for i, name in
                                     [(-1, "score"), *[(i, f"_score_{i}") for i in range(len(typical))]]])
    effects = F.array(*[F.struct((F.col(f"_score_{i}") - F.col("score")).alias("change"), F.lit(i).alias("i"), F.lit(c).alias("feature"))
                        for i, c in enumerate(typical)])
    best = F.slice(F.array_sort(F.filter(effects, lambda effect: effect["change"] < 0)), 1, top)
    return one.withColumn("_best", best).select(
        *key, "score", F.col("_best.feature").alias("reasons"), F.transform("_best", lambda effect: -effect["change"]).alias("effects"))


def churn_score_reasons(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The features that raise each customer's churn score most, for a retention team to address."""
    split, model = trained_model(spark, data_dir)
    train = split.filter(F.col("split") == "train")
    found = {r["column_name"]: r["median"] for r in fit_medians(train, numeric_columns(train)).collect()}
    found |= {r["column_name"]: r["mode"] for r in fit_modes(train, list(ROLES.categorical)).collect()}
    typical = {c: found[c] for c in [*numeric_columns(train), *ROLES.categorical] if c in found}
    customers = checkpoint_spread(valid_lines(spark, data_dir).dropDuplicates([SOURCE_COL, ROLES.key]))
    return score_reasons(customers, model, typical, top, [SOURCE_COL, ROLES.key])


def churn_out_of_fold_scores(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Score every labelled line with a forest that saw no line of its customer.

    Cutoffs and error analyses that rest on these scores aren't flattered by customers who stand
    in both exports or more than once in one.
    """
    folds = checkpoint_spread(group_folds(labelled_lines(spark, data_dir), ROLES.label, ROLES.key, k, seed))
    columns = [*LINE_KEY, ROLES.label, "fold", "score"]

    def score(fold: int) -> DataFrame:
        model = _fit(folds.filter(F.col("fold") != fold), replace(DEFAULT_FOREST, seed=seed))
        return score_positive(model, folds.filter(F.col("fold") == fold)).select(*columns).checkpoint()

    with ThreadPoolExecutor(max_workers=k) as pool:  # the forests don't depend on each other
        scored = list(pool.map(score, sorted(r["fold"] for r in folds.select("fold").distinct().collect())))
    return reduce(DataFrame.unionByName, scored, folds.withColumn("score", F.lit(None).cast("double")).select(*columns).limit(0))


def churn_train_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    split = checkpoint_spread(split_lines(spark, data_dir))
    train = split.filter(F.col("split") == "train")
    weights = class_weights(train, ROLES.label).select(F.col("label").alias(ROLES.label), "weight")
    weighted = train.join(F.broadcast(weights), on=ROLES.label, how="inner")  # one row per class
    model = _fit(weighted, WEIGHTED_FOREST, weight="weight")
    return split_metrics(score_positive(model, split).checkpoint(), ["split"], WEIGHTED_CUTOFF)


def churn_cross_validated_auc(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    folds = checkpoint_spread(fold_lines(spark, data_dir, k))

    def measure(f: int) -> DataFrame:
        model = _fit(folds.filter(F.col("fold") != f))
        scored = score_positive(model, folds.filter(F.col("fold") == f))
        return roc_auc(scored, [], label=ROLES.label).select(
            F.lit(f).alias("fold"), (F.col("positives") + F.col("negatives")).alias("n_eval"), "roc_auc")

    with ThreadPoolExecutor(max_workers=k) as pool:  # the forests don't depend on each other
        results = list(pool.map(measure, range(k)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    total = folds.count()
    return out.select("fold", (F.lit(total) - F.col("n_eval")).cast("long").alias("n_fit"),
                      F.col("n_eval").cast("long"), F.col("roc_auc").alias("auc"))


def grid_params(grid: dict = PARAM_GRID) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, values)) for values in product(*[grid[k] for k in keys])]


def setting_params(setting: dict) -> ForestParams:
    """Forest parameters of one setting of the grid."""
    share = setting["max_features"]
    return ForestParams(n_estimators=setting["n_estimators"], max_depth=setting["max_depth"],
                        min_samples_leaf=setting["min_samples_leaf"], min_samples_split=setting["min_samples_split"],
                        max_features=share if share == "sqrt" else float(share), seed=SEED)


def fold_aucs(folds: DataFrame, settings: list[dict], k: int = N_FOLDS, parallelism: int | None = None) -> list[list[float]]:
    """AUC of every forest setting on every fold of ``folds``, which has a ``fold`` column.

    Settings that only cut trees off elsewhere, or take fewer of them, share their trees, and the
    trees of all folds grow side by side. A fold that lacks a class to fit or to score counts 0.5.
    """
    counts = {(r["fold"], r[ROLES.label]): r["count"] for r in folds.groupBy("fold", ROLES.label).count().collect()}
    if sum(counts.values()) > TREE_LINES:
        return fold_aucs_by_level(folds, settings, k, parallelism)
    usable = [f for f in range(k) if len({c for fold, c in counts if fold != f}) == 2 == len({c for fold, c in counts if fold == f})]
    if not usable:
        return [[0.5] * k for _ in settings]
    params = [setting_params(setting) for setting in settings]
    sizes = sorted({p.n_estimators for p in params})
    alike: dict[tuple, list[tuple[int, int]]] = {}
    for p in params:
        stops = alike.setdefault((p.max_features, p.min_samples_leaf), [])
        stops += [stop for stop in p.growth(1).stops if stop not in stops]
    order = [(*key, stop, size) for key, stops in alike.items() for stop in stops for size in sizes]
    column = [order.index((p.max_features, p.min_samples_leaf, p.growth(1).stops[0], p.n_estimators)) for p in params]

    def prepare(f: int):
        held = F.col("fold") == f
        train = folds.filter(~held)
        featurizer = ChurnFeaturizer(numericCols=numeric_columns(folds), categoricalCols=list(ROLES.categorical)).fit(train)
        features, n_features = learn_features(train, featurizer), len(featurizer.feature_names())
        growths = [replace(ForestParams(max_features=share, min_samples_leaf=leaf).growth(n_features), stops=tuple(stops))
                   for (share, leaf), stops in alike.items()]
        return pack_lines(folds, featurizer, features, ROLES.label, held, f).checkpoint(), features, growths

    with ThreadPoolExecutor(max_workers=k) as pool:
        prepared = dict(zip(usable, pool.map(prepare, usable)))
    scores = score_growths(reduce(DataFrame.unionAll, [blocks for blocks, _, _ in prepared.values()]), {f: p[1] for f, p in prepared.items()},
                           {f: p[2] for f, p in prepared.items()}, sizes, SEED).checkpoint()
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("setting"), F.col(f"s{i}").alias("score")) for i in sorted(set(column))]))
    measured = {(r["forest"], r["setting"]): r["roc_auc"] for r in
                roc_auc(scores.select("forest", "label", each.alias("_s")).select("forest", "label", "_s.*"), ["forest", "setting"]).collect()}
    return [[measured[f, i] if f in usable else 0.5 for f in range(k)] for i in column]


def fold_aucs_by_level(folds: DataFrame, settings: list[dict], k: int = N_FOLDS, parallelism: int | None = None) -> list[list[float]]:
    """:func:`fold_aucs` for more lines than one tree's task should hold.

    Per fold, the featurizer is fitted once and its output cached; the forests of
    all distinct settings are then fitted and scored concurrently (``parallelism`` at a
    time, by default one per task slot), each a distributed MLlib job, and one grouped
    AUC measures all their scores. A fold that lacks a class to fit or to score counts 0.5.
    """
    spark = folds.sparkSession
    parallelism = parallelism or max(2, spark.sparkContext.defaultParallelism)
    numeric = numeric_columns(folds)
    # Settings that MLlib can't tell apart share a forest.
    first_like: dict[tuple, int] = {}
    same_as = []
    for i, setting in enumerate(settings):
        p = setting_params(setting)
        same_as.append(first_like.setdefault((p.n_estimators, p.depth(), p.min_instances(), p.max_features), i))
    distinct = sorted(set(same_as))
    classes = {(r["fold"], r[ROLES.label]) for r in folds.select("fold", ROLES.label).distinct().collect()}

    aucs = [[0.5] * k for _ in settings]
    for f in range(k):
        if len({c for fold, c in classes if fold != f}) < 2 or len({c for fold, c in classes if fold == f}) < 2:
            continue
        fit_part = folds.filter(F.col("fold") != f)
        eval_part = folds.filter(F.col("fold") == f)
        featurizer = ChurnFeaturizer(numericCols=numeric, categoricalCols=list(ROLES.categorical)).fit(fit_part)
        n_features = len(featurizer.feature_names())
        prepared = featurizer.transform(fit_part).withColumn(ROLES.label, F.col(ROLES.label).cast("double")).cache()
        evaluated = featurizer.transform(eval_part).cache()
        scores = new_version_path(spark, "churn_grid_scores")

        def fit_and_score(i: int) -> None:
            model = forest(setting_params(settings[i]), n_features, label=ROLES.label).fit(prepared)
            score = vector_to_array("probability").getItem(1).alias("score")
            model.transform(evaluated).select(ROLES.label, score).write.parquet(f"{scores}/setting={i}")

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(fit_and_score, distinct))
        measured = {r["setting"]: r["roc_auc"] for r in roc_auc(spark.read.parquet(scores), ["setting"], label=ROLES.label).collect()}
        for i, first in enumerate(same_as):
            aucs[i][f] = measured[first]
        prepared.unpersist()
        evaluated.unpersist()
    return aucs


def churn_grid_search(spark: SparkSession, data_dir: str, grid: dict = PARAM_GRID, k: int = N_FOLDS,
                      parallelism: int | None = None) -> DataFrame:
    """Mean and population std of fold AUC per forest setting; rank, best flag; the
    best setting is refitted on all training lines and kept."""
    # Many forests train at once here, so the folds keep their natural partitioning:
    # spreading each fit over every core as well would only add scheduling overhead.
    folds = fold_lines(spark, data_dir, k).checkpoint()
    combos = grid_params(grid)
    rows = [[c, mean(aucs), pstdev(aucs)] for c, aucs in zip(combos, fold_aucs(folds, combos, k, parallelism))]
    means = [r[1] for r in rows]
    out = []
    best_done = False
    for c, mean_auc, std_auc in rows:
        rank = 1 + sum(1 for m in means if m > mean_auc)
        best = rank == 1 and not best_done
        best_done = best_done or best
        out.append((c["max_depth"], c["max_features"], c["min_samples_leaf"], c["min_samples_split"],
                    c["n_estimators"], float(mean_auc), float(std_auc), rank, best))
    best_combo = next(combos[i] for i, r in enumerate(out) if r[-1])
    _keep(spark, fit_deep(folds, F.lit(False), setting_params(best_combo))[0], "churn_grid_best", CONFIGURED_CUTOFF)
    schema = ("max_depth int, max_features string, min_samples_leaf int, min_samples_split int, "
              "n_estimators int, mean_auc double, std_auc double, rank int, best boolean")
    return spark.createDataFrame(out, schema)


def churn_halving_search(spark: SparkSession, data_dir: str, grid: dict = PARAM_GRID, k: int = N_FOLDS,
                         rounds: int = 4, parallelism: int | None = None) -> DataFrame:
    """Search the forest settings in rounds that keep the best third, each on three times the lines.

    Most settings are only ever fitted on a small class-proportional sample, and the last few on
    all training lines. One row per setting: the rounds it took part in, and the lines and mean
    fold AUC of its last one. The winner is refitted on all training lines and kept as
    ``churn_halving_best``.
    """
    train = split_lines(spark, data_dir).filter(F.col("split") == "train")
    parts = [3 ** (rounds - 1 - r) for r in range(rounds)]
    lines = nested_samples(train, ROLES.label, LINE_KEY, parts, SEED).checkpoint()
    settings = grid_params(grid)
    running, results = list(range(len(settings))), {}
    for r in range(rounds):
        sample = lines.filter(F.col("sample") <= r).drop("sample")
        folds = stratified_folds(sample, ROLES.label, LINE_KEY, k, SEED).checkpoint()
        n_lines = folds.count()
        aucs = fold_aucs(folds, [settings[i] for i in running], k, parallelism)
        results |= {i: (r + 1, n_lines, mean(fold)) for i, fold in zip(running, aucs)}
        ranked = sorted(running, key=lambda i: (-results[i][2], i))
        running = sorted(ranked[:-(-len(ranked) // 3)])
    best = ranked[0]
    refit = fit_deep(lines.drop("sample"), F.lit(False), setting_params(settings[best]))[0]
    _keep(spark, refit, "churn_halving_best", CONFIGURED_CUTOFF)
    rows = [(s["max_depth"], s["max_features"], s["min_samples_leaf"], s["min_samples_split"], s["n_estimators"],
             *results[i], i == best) for i, s in enumerate(settings)]
    return spark.createDataFrame(rows, "max_depth int, max_features string, min_samples_leaf int, min_samples_split int, "
                                       "n_estimators int, rounds int, n_lines long, mean_auc double, best boolean")


def churn_threshold_tune(spark: SparkSession, data_dir: str, metric: str = "f1", test_share: float = TEST_SHARE,
                         validation_share: float = VALIDATION_SHARE, seed: int = SEED) -> DataFrame:
    """Tune the cutoff on validation lines, refit on fit + validation lines and compare
    the test metric at 0.5, the configured cutoff and the tuned cutoff."""
    metric, params = normalise_metric(metric), replace(DEFAULT_FOREST, seed=seed)
    lines = checkpoint_spread(validation_lines(spark, data_dir, test_share, validation_share, seed))
    with ThreadPoolExecutor(max_workers=2) as pool:  # the refit doesn't depend on the cutoff
        model, refit = pool.map(lambda parts: _fit(lines.filter(F.col("split").isin(parts)), params, missing_category="mode"),
                                [["fit"], ["fit", "val"]])
    val_scored = score_positive(model, lines.filter(F.col("split") == "val"))
    best = best_threshold(threshold_sweep(val_scored, [], label=ROLES.label), [], metric).collect()[0]
    tuned, val_metric = float(best["threshold"]), float(best["value"])
    save_model(spark, refit, "churn_tuned_model", tuned)
    test_scored = score_positive(refit, lines.filter(F.col("split") == "test"))
    y = F.col(ROLES.label)
    aggs = []
    for name, cut in (("default", 0.5), ("configured", CONFIGURED_CUTOFF), ("tuned", tuned)):
        p = F.col("score") >= F.lit(cut)
        aggs += [F.count_if((y == 1) & p).alias(f"tp_{name}"), F.count_if((y == 0) & p).alias(f"fp_{name}"),
                 F.count_if((y == 1) & ~p).alias(f"fn_{name}"), F.count_if((y == 0) & ~p).alias(f"tn_{name}")]
    out = test_scored.agg(*aggs)
    for name in ("default", "configured", "tuned"):
        out = out.withColumns({c: F.col(f"{c}_{name}") for c in ("tp", "fp", "fn", "tn")})
        out = out.withColumn(f"test_at_{name}", METRIC_EXPRS[metric]())
    return out.select(F.lit(metric).alias("metric"), F.lit(tuned).alias("threshold"),
                      F.lit(val_metric).alias("val_metric"), "test_at_default", "test_at_configured",
                      "test_at_tuned")
