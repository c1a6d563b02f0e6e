"""Feature statistics and the featurizer used in front of the forest.

Statistics are fitted on training lines only and applied to every split:

- numeric columns: median fill, then centring and scaling by the population
  standard deviation (1 when it is 0); a column with no value is dropped;
- categorical columns: a missing cell becomes the text ``'nan'`` (trainer) or is
  filled with the column's most frequent value (tuner); then one indicator per
  sorted category except the first, unseen categories giving all zeros.

Each fit is one aggregation pass whose result has one row per column or per
category; only those fitted values reach the driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MISSING_CATEGORY = "nan"
#: Exact medians order about ``4 / BRACKET_ACCURACY`` of a column's values.
BRACKET_ACCURACY = 10_000


def _unpivot(df: DataFrame, cols: list[str], value_type: str) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.column_name", "_kv.value")


def fit_medians(df: DataFrame, numeric: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """One row per numeric column with a value: column_name, n_present, median.

    Exact by default (the mean of the two middle values for an even count).
    With ``approx_accuracy`` the median is a value of the column whose rank is
    within ``n / approx_accuracy`` of the middle, from one pass.
    """
    schema = "column_name string, n_present long, median double"
    spark = df.sparkSession
    if not numeric:
        return spark.createDataFrame([], schema)
    if approx_accuracy:
        row = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(numeric)],
                     *[F.percentile_approx(c, 0.5, approx_accuracy).cast("double").alias(f"m{i}")
                       for i, c in enumerate(numeric)]).first()
        return spark.createDataFrame([(c, row[f"n{i}"], row[f"m{i}"]) for i, c in enumerate(numeric) if row[f"n{i}"]],
                                     schema)
    # Approximate quantiles just below and above the middle bracket it. Only the distinct
    # values between them are ordered; those below are merely counted.
    near = F.lit(2.0 / BRACKET_ACCURACY)
    row = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(numeric)],
                 *[F.percentile_approx(c, F.array(0.5 - near, 0.5 + near), BRACKET_ACCURACY).alias(f"b{i}")
                   for i, c in enumerate(numeric)]).first()
    brackets = {c: (float(row[f"b{i}"][0]), float(row[f"b{i}"][1])) for i, c in enumerate(numeric) if row[f"n{i}"]}
    counts = {c: row[f"n{i}"] for i, c in enumerate(numeric)}
    medians = _middle_values(df, brackets, counts)
    missed = {c: (float("-inf"), float("inf")) for c in brackets if c not in medians}
    if missed:
        medians |= _middle_values(df, missed, counts)
    return spark.createDataFrame([(c, counts[c], medians[c]) for c in brackets], schema)


def _middle_values(df: DataFrame, brackets: dict[str, tuple[float, float]], counts: dict[str, int]) -> dict[str, float]:
    """Exact median of each column whose middle lies inside its bracket; others are left out."""
    if not brackets:
        return {}
    cells = []
    for c, (low, high) in brackets.items():
        value = F.col(c).cast("double")
        # Null stands for "below the bracket" and sorts first.
        cells.append(F.when(value <= high, F.struct(
            F.lit(c).alias("column_name"), F.when(value >= low, value).alias("value"),
            F.lit((counts[c] + 1) // 2).alias("lower"), F.lit(counts[c] // 2 + 1).alias("upper"))))
    runs = (df.select(F.explode(F.array_compact(F.array(*cells))).alias("_c")).select("_c.*")
            .groupBy("column_name", "value", "lower", "upper").agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy("column_name").orderBy(F.asc_nulls_first("value")))
    ranked = runs.withColumn("last", upto).withColumn("first", F.col("last") - F.col("n") + 1)

    def at(rank: str):
        return F.max(F.when(F.col(rank).between(F.col("first"), F.col("last")), F.col("value")))

    middle = ranked.groupBy("column_name").agg(at("lower").alias("a"), at("upper").alias("b"))
    return {r["column_name"]: r["a"] * 0.5 + r["b"] * 0.5 for r in middle.collect()
            if r["a"] is not None and r["b"] is not None}


def fit_scaling(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """One row per kept numeric column: column_name, mean and scale of the median-filled values."""
    cols = list(medians)
    filled = [F.coalesce(F.col(c), F.lit(medians[c])) for c in cols]
    aggs = []
    for i, e in enumerate(filled):
        aggs += [F.avg(e).alias(f"a{i}"), F.stddev_pop(e).alias(f"s{i}")]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"a{i}").alias("mean"),
                 F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
        for i, c in enumerate(cols)])).alias("_s")).select("_s.*")


def fit_modes(df: DataFrame, categorical: list[str]) -> DataFrame:
    """One row per categorical column: column_name, mode (most frequent present text,
    ties to the smallest in code-point order) and n, its count."""
    counts = (_unpivot(df, categorical, "string").filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("column_name", F.col("value").alias("mode"), "n"))


def fit_vocabulary(df: DataFrame, categorical: list[str], missing: str = MISSING_CATEGORY) -> DataFrame:
    """One row per (column_name, category): position in code-point order and slot
    (position - 1, null for the dropped first category). Missing cells count as ``missing``."""
    values = _unpivot(df, categorical, "string").select(
        "column_name", F.coalesce("value", F.lit(missing)).alias("category")).distinct()
    w = Window.partitionBy("column_name").orderBy("category")
    return (values.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("slot", F.when(F.col("position") > 0, F.col("position") - 1).cast("int")))


class _FeaturizerParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns",
                            TypeConverters.toListString)
    missingCategory = Param(Params._dummy(), "missingCategory",
                            "'nan' to treat a missing category as the text 'nan', 'mode' to fill it "
                            "with the training mode", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], missingCategory=MISSING_CATEGORY,
                         outputCol="features")


class ChurnFeaturizer(Estimator, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits fillers, scaling and one-hot vocabularies; produces a dense feature vector."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, missingCategory=MISSING_CATEGORY,
                 outputCol="features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ChurnFeaturizerModel":
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        mode = self.getOrDefault(self.missingCategory)
        if not numeric and not categorical:
            raise ValueError("no feature columns")
        medians = {r["column_name"]: r["median"] for r in fit_medians(dataset, numeric).collect()} if numeric else {}
        kept = [c for c in numeric if c in medians]
        scaling = ({r["column_name"]: (r["mean"], r["scale"]) for r in fit_scaling(dataset, {c: medians[c] for c in kept}).collect()}
                   if kept else {})
        fills: dict[str, str] = {}
        source = dataset
        if categorical and mode == "mode":
            fills = {r["column_name"]: r["mode"] for r in fit_modes(dataset, categorical).collect()}
            source = dataset.select(*[F.coalesce(F.col(c), F.lit(fills.get(c))).alias(c) for c in categorical])
        vocab: dict[str, list[str]] = {c: [] for c in categorical}
        if categorical:
            for r in fit_vocabulary(source, categorical).orderBy("column_name", "position").collect():
                vocab[r["column_name"]].append(r["category"])
        if not kept and not any(len(v) > 1 for v in vocab.values()):
            raise ValueError("no usable feature: every numeric column is empty and no categorical has two values")
        model = ChurnFeaturizerModel(
            numericCols=kept,
            categoricalCols=categorical,
            missingCategory=mode,
            outputCol=self.getOrDefault(self.outputCol),
            centres=[scaling[c][0] for c in kept],
            scales=[scaling[c][1] for c in kept],
            medians=[medians[c] for c in kept],
            fills=[fills.get(c, MISSING_CATEGORY) for c in categorical],
            vocabulary=[vocab[c] for c in categorical],
        )
        return model


class ChurnFeaturizerModel(Model, _FeaturizerParams, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "fill value per numeric column", TypeConverters.toListFloat)
    centres = Param(Params._dummy(), "centres", "mean per numeric column", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "scale per numeric column", TypeConverters.toListFloat)
    fills = Param(Params._dummy(), "fills", "fill per categorical column", TypeConverters.toListString)
    vocabulary = Param(Params._dummy(), "vocabulary", "sorted categories per categorical column",
                       TypeConverters.identity)

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, missingCategory=MISSING_CATEGORY,
                 outputCol="features", medians=None, centres=None, scales=None, fills=None, vocabulary=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def feature_names(self) -> list[str]:
        names = list(self.getOrDefault(self.numericCols))
        for c, cats in zip(self.getOrDefault(self.categoricalCols), self.getOrDefault(self.vocabulary)):
            names += [f"{c}={v}" for v in cats[1:]]
        return names

    def feature_array(self):
        """The feature values as an ``array<double>`` column expression."""
        parts = []
        for c, med, mu, sd in zip(self.getOrDefault(self.numericCols), self.getOrDefault(self.medians),
                                  self.getOrDefault(self.centres), self.getOrDefault(self.scales)):
            parts.append((F.coalesce(F.col(c).cast("double"), F.lit(med)) - F.lit(mu)) / F.lit(sd))
        missing_mode = self.getOrDefault(self.missingCategory)
        for c, fill, cats in zip(self.getOrDefault(self.categoricalCols), self.getOrDefault(self.fills),
                                 self.getOrDefault(self.vocabulary)):
            fill_value = MISSING_CATEGORY if missing_mode != "mode" else fill
            value = F.coalesce(F.col(c).cast("string"), F.lit(fill_value))
            for v in cats[1:]:
                parts.append((value == F.lit(v)).cast("double"))
        return F.array(*parts)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(self.feature_array()))
