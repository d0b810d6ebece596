"""Delay models on MLlib: pipelines, repeatable splits, grid search, scoring.

The delay model predicts ``ArrDelay`` from ``DepDelay``, ``TaxiOut``,
``DepTime`` and ``CRSArrTime`` with a linear model, a regression tree or a
four-tree forest. Rows are split 75/25 and into three cross-validation
folds by seeded hashes of each cleaned line, so the same rows land in the
same parts whatever the partitioning. Tuning is MLlib's ``CrossValidator``
with a fold column. It works on weighted points that stand for the rows, whose
number doesn't grow with the table. A linear fit and its error depend only on the
sums of the columns and of their products, so a few points with the same sums do;
with categories, a few for each combination of them. A tree sees only which bin
each feature lies in, so rows in equal bins are two points.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.flights import CATEGORICAL_FEATURES, CATEGORICAL_NUMERIC_FEATURES, LABEL, MODEL_FEATURES
from tarmac.models.points import WEIGHT, Cuts, bin_cuts, binned_points, binning_sql, category_points
from tarmac.operators.features import category_ranks
from tarmac.operators.profiling import pair_moment_sums
from tarmac.operators.sampling import assign_folds, assign_split
from tarmac.plans.preparation import ROW_KEY, drop_null_features, prepare_model_table
from tarmac.sources.workspace import remove_scratch, scratch_dir

# Tuning grids of the delay models.
REG_PARAMS = [0.0, 0.5]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]
MAX_DEPTHS = [5, 10]
MAX_BINS = [10, 15]
FOREST_TREES = 4

SPLIT_SEED = 123
FOLD_SEED = 7
MODEL_SEED = 42
NUM_FOLDS = 3
TRAIN_WEIGHTS = (0.75, 0.25)

# Folder each algorithm's tuned model is saved to, by algorithm code.
MODEL_FOLDERS = {1: "linear_regression", 2: "decision_tree", 3: "random_forest"}

LINEAR_REPORT_SCHEMA = T.StructType([
    T.StructField("grid_index", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("cv_rmse", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
    T.StructField("test_rmse", T.DoubleType()),
])

TREE_REPORT_SCHEMA = T.StructType([
    T.StructField("grid_index", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("max_bins", T.IntegerType()),
    T.StructField("cv_rmse", T.DoubleType()),
    T.StructField("is_best", T.BooleanType()),
    T.StructField("test_rmse", T.DoubleType()),
])


def rmse_evaluator(label: str = LABEL, weight: str | None = None) -> RegressionEvaluator:
    """Root mean squared error of ``prediction`` against the label, of weighted rows if ``weight`` names their column."""
    evaluator = RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")
    return evaluator.setWeightCol(weight) if weight else evaluator


@dataclass
class ModelSpec:
    """An algorithm: its pipeline, grid and how its grid points are reported."""
    code: int
    folder: str
    pipeline: Pipeline
    grid: list
    report_schema: T.StructType
    param_names: tuple
    # Grid points with equal keys are one model; by default each is its own.
    fit_key: Callable[[tuple], tuple] = tuple
    # Number columns whose sums and sums of products settle the fit; none if it needs the rows.
    summed: tuple[str, ...] = ()
    # Otherwise, what turns rows with part and fold, and the grid points to fit, into weighted points and their grid.
    condensed: Callable[[DataFrame, list], tuple[DataFrame, list]] | None = None

    def grid_values(self) -> list[tuple]:
        return [tuple(pm[p] for p in self.param_names) for pm in self.grid]

    def distinct_fits(self) -> tuple[list, list[int]]:
        """The grid points to fit, and for every grid point which of them it equals."""
        keys = [self.fit_key(values) for values in self.grid_values()]
        fitted = list(dict.fromkeys(keys))
        return [self.grid[keys.index(key)] for key in fitted], [fitted.index(key) for key in keys]


def elastic_net_key(values: tuple) -> tuple:
    """Without a penalty, its L1 share makes no difference."""
    return values if values[0] else values[:1]


def linear_spec(features: Sequence[str] = MODEL_FEATURES, label: str = LABEL) -> ModelSpec:
    """Elastic-net least squares; grid regParam x elasticNetParam (regParam slowest)."""
    reg = LinearRegression(featuresCol="features", labelCol=label, weightCol=WEIGHT)
    grid = (ParamGridBuilder().addGrid(reg.regParam, REG_PARAMS)
            .addGrid(reg.elasticNetParam, ELASTIC_NET_PARAMS).build())
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), reg])
    return ModelSpec(1, MODEL_FOLDERS[1], pipe, grid, LINEAR_REPORT_SCHEMA,
                     (reg.regParam, reg.elasticNetParam), elastic_net_key, (*features, label))


def tree_spec(code: int, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL,
              seed: int = MODEL_SEED) -> ModelSpec:
    """Regression tree (code 2) or four-tree forest (code 3), variance impurity.

    Grid maxDepth x maxBins, maxDepth slowest.
    """
    options = {"featuresCol": "features", "labelCol": label, "weightCol": WEIGHT, "impurity": "variance", "seed": seed}
    if code == 2:
        reg = DecisionTreeRegressor(**options)
    elif code == 3:
        reg = RandomForestRegressor(numTrees=FOREST_TREES, **options)
    else:
        raise ValueError(f"no tree model for algorithm {code}")
    grid = ParamGridBuilder().addGrid(reg.maxDepth, MAX_DEPTHS).addGrid(reg.maxBins, MAX_BINS).build()
    binning = SQLTransformer()
    pipe = Pipeline(stages=[binning, VectorAssembler(inputCols=[f"{c}_bin" for c in features], outputCol="features"), reg])

    def condensed(rows: DataFrame, fits: list) -> tuple[DataFrame, list]:
        cuts = bin_cuts(rows, features, MAX_BINS)
        points = binned_points(rows, label, list(cuts.values()), ("part", "fold"))
        return points, binned_fits(pipe, fits, cuts)

    return ModelSpec(code, MODEL_FOLDERS[code], pipe, grid, TREE_REPORT_SCHEMA,
                     (reg.maxDepth, reg.maxBins), condensed=condensed)


def binned_fits(pipeline: Pipeline, fits: list, cuts: Mapping[int, Cuts]) -> list:
    """The grid points of a ``tree_spec`` pipeline, each with the cuts for its number of bins."""
    binning, reg = pipeline.getStages()[0], pipeline.getStages()[-1]
    return [{**fit, binning.statement: binning_sql(cuts[fit[reg.maxBins]])} for fit in fits]


class CategoryIndexer(Estimator, HasInputCols, HasOutputCols):
    """MLlib's string index, most frequent first, of rows that stand for as many as their weight says."""

    def __init__(self, input_cols: list[str], output_cols: list[str], weight: str | None = None):
        super().__init__()
        self._set(inputCols=input_cols, outputCols=output_cols)
        self.weight = weight

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        ranks = category_ranks(dataset, self.getInputCols(), self.weight).orderBy("category_index").collect()
        return PipelineModel([
            StringIndexerModel.from_labels([r.category for r in ranks if r.column_name == a], a, b, handleInvalid="keep")
            for a, b in zip(self.getInputCols(), self.getOutputCols())])


class KnownLastDropper(Estimator, HasInputCol, HasOutputCol):
    """Drops the last known category from a one-hot vector whose last position means unseen.

    The known categories would otherwise add up to the intercept. How many there
    are is read from the vector column's attributes at each fit.
    """

    def __init__(self, input_col: str, output_col: str):
        super().__init__()
        self._set(inputCol=input_col, outputCol=output_col)

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        size = dataset.schema[self.getInputCol()].metadata["ml_attr"]["num_attrs"]
        return VectorSlicer(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                            indices=[i for i in range(size) if i != size - 2])


def categorical_linear_spec(label: str = LABEL, weight: str | None = None) -> ModelSpec:
    """The linear model with one-hot carrier, departure hour and arrival hour.

    Categories are indexed on the data each fit sees. Of k known categories the
    first k - 1 have a position each and the last is all zero; a category unseen
    in a fit has a position of its own, never an error. The pipeline fits plain rows,
    or weighted points if ``weight`` names their column, which tuning needs.
    """
    idx = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    hot = [f"{c}_hot" for c in CATEGORICAL_FEATURES]
    vec = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    reg = LinearRegression(featuresCol="features", labelCol=label)
    if weight:
        reg.setWeightCol(weight)
    grid = (ParamGridBuilder().addGrid(reg.regParam, REG_PARAMS)
            .addGrid(reg.elasticNetParam, ELASTIC_NET_PARAMS).build())
    pipe = Pipeline(stages=[
        CategoryIndexer(CATEGORICAL_FEATURES, idx, weight),
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=False),
        *(KnownLastDropper(a, b) for a, b in zip(hot, vec)),
        VectorAssembler(inputCols=CATEGORICAL_NUMERIC_FEATURES + vec, outputCol="features"),
        reg,
    ])

    def condensed(rows: DataFrame, fits: list) -> tuple[DataFrame, list]:
        return category_points(rows, [*CATEGORICAL_NUMERIC_FEATURES, label], ("part", "fold", *CATEGORICAL_FEATURES)), fits

    return ModelSpec(1, MODEL_FOLDERS[1], pipe, grid, LINEAR_REPORT_SCHEMA,
                     (reg.regParam, reg.elasticNetParam), elastic_net_key, condensed=condensed if weight else None)


def spec_for(code: int) -> ModelSpec:
    """The model of an algorithm code: 1 linear, 2 tree, 3 forest."""
    return linear_spec() if code == 1 else tree_spec(code)


def moment_points(rows: DataFrame, columns: Sequence[str], by: Sequence[str]) -> list[tuple]:
    """A few weighted points per value of ``by`` with the same number, means and covariances as its rows.

    Each is the values of ``by``, the weight and the columns. The sums are taken
    exactly in one pass; rows must have no nulls.
    """
    points = []
    for row in pair_moment_sums(rows, columns, by).collect():
        n, size = int(row["n"]), range(len(columns))
        sums = [Fraction(row[f"s{i}"]) for i in size]
        spread = np.array([[float((n * Fraction(row[f"p{min(i, j)}_{max(i, j)}"]) - sums[i] * sums[j]) / n ** 2)
                            for j in size] for i in size])
        mean = np.array([float(total / n) for total in sums])
        scale = np.sqrt(np.diag(spread))
        varied = np.flatnonzero(scale)
        steps = np.zeros((max(1, len(varied)), len(columns)))
        if len(varied):
            values, vectors = np.linalg.eigh(spread[np.ix_(varied, varied)] / np.outer(scale[varied], scale[varied]))
            steps[:, varied] = (vectors * np.sqrt(len(varied) * values.clip(0))).T * scale[varied]
        key, weight = [row[c] for c in by], n / (2 * len(steps))
        points += [(*key, weight, *(mean + side * step).tolist()) for step in steps for side in (1, -1)]
    return points


def parted_model_rows(model_rows: DataFrame) -> DataFrame:
    """Keyed model rows with their part (train or test) and fold."""
    parted = assign_split(model_rows, ROW_KEY, TRAIN_WEIGHTS, ("train", "test"), SPLIT_SEED)
    return assign_folds(parted, ROW_KEY, NUM_FOLDS, FOLD_SEED)


def summed_model_rows(spark: SparkSession, model_rows: DataFrame, columns: Sequence[str]) -> tuple[int, DataFrame, DataFrame]:
    """The number of rows, and ``moment_points`` in place of (train with a fold column, test)."""
    points = moment_points(parted_model_rows(model_rows), columns, ("part", "fold"))
    schema = f"part string, fold int, {WEIGHT} double, " + ", ".join(f"{c} double" for c in columns)
    found = spark.createDataFrame(points, schema).coalesce(1)
    return round(sum(p[2] for p in points)), found.where("part = 'train'"), found.where("part = 'test'")


def split_model_rows(model_rows: DataFrame, seed: int = SPLIT_SEED,
                     fold_seed: int = FOLD_SEED) -> tuple[DataFrame, DataFrame]:
    """Split keyed model rows into (train with a fold column, test)."""
    parted = assign_split(model_rows, ROW_KEY, TRAIN_WEIGHTS, ("train", "test"), seed)
    train = assign_folds(parted.where(F.col("part") == "train"), ROW_KEY, NUM_FOLDS, fold_seed)
    test = parted.where(F.col("part") == "test")
    return train.drop("part"), test.drop("part")


def keyed_model_rows(raw: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                     group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Model-table rows with a line fingerprint, rows with a null feature skipped."""
    return drop_null_features(prepare_model_table(raw, keep_row_key=True, group_cols=group_cols),
                              features)


@dataclass
class TuningResult:
    cv_model: CrossValidatorModel
    report: list[tuple]
    best_index: int
    test_rmse: float | None
    n_rows: int


class TooFewRows(ValueError):
    """The model rows cannot fill every cross-validation fold of the training part."""

    def __init__(self, n_rows: int):
        super().__init__(f"{n_rows} model rows are too few to cross-validate")
        self.n_rows = n_rows


def tune(spark: SparkSession, model_rows: DataFrame, spec: ModelSpec, model_dir: str | None,
         parallelism: int | None = None) -> TuningResult:
    """Cross-validate ``spec`` on the training part, refit the best, score the test part.

    ``model_rows`` must carry ``row_key``. All fits work on points that stand for
    the rows (``spec.summed``, ``spec.condensed``), and grid points that are one
    model are fitted once. Trees read the rows twice to find their points.
    ``parallelism`` grid points are fitted at once (by default all of them,
    at most eight). The tuning result (best model included) is saved to
    ``model_dir``, replacing what is there, when given. The test error is
    null if no row falls into the test part; ``TooFewRows`` is raised if a
    fold stays empty.
    """
    fits, which = spec.distinct_fits()
    parallelism = parallelism or min(len(fits), 8)
    staged = None
    try:
        if spec.summed:
            n_rows, train, test = summed_model_rows(spark, model_rows, spec.summed)
        else:
            rows = parted_model_rows(model_rows)
            points, fits = spec.condensed(rows, fits) if spec.condensed else (rows.withColumn(WEIGHT, F.lit(1.0)), fits)
            staged = scratch_dir(spark, "model-points")
            points.write.parquet(staged)
            points = spark.read.schema(points.schema).parquet(staged)
            n_rows = round(points.agg(F.sum(WEIGHT)).first()[0] or 0)
            train, test = points.where("part = 'train'"), points.where("part = 'test'")
        if train.select("fold").distinct().count() < NUM_FOLDS:
            raise TooFewRows(n_rows)
        evaluator = rmse_evaluator(weight=WEIGHT)
        cv = CrossValidator(estimator=spec.pipeline, estimatorParamMaps=fits,
                            evaluator=evaluator, numFolds=NUM_FOLDS, foldCol="fold",
                            parallelism=parallelism, seed=MODEL_SEED)
        cv_model = cv.fit(train)
        if model_dir:
            cv_model.write().overwrite().save(model_dir)
        metrics = [cv_model.avgMetrics[i] for i in which]
        best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
        test_rmse = None if test.isEmpty() else float(evaluator.evaluate(cv_model.bestModel.transform(test)))
    finally:
        if staged:
            remove_scratch(spark, staged)
    return TuningResult(cv_model, grid_report(spec, metrics, best, test_rmse), best, test_rmse, n_rows)


def grid_report(spec: ModelSpec, metrics: Sequence[float], best: int, test_rmse: float | None) -> list[tuple]:
    """One row per grid point: its parameters and error, and the test error of the best."""
    return [(i, *values, float(metrics[i]), i == best, test_rmse if i == best else None)
            for i, values in enumerate(spec.grid_values())]


def report_frame(spark: SparkSession, spec: ModelSpec, result: TuningResult) -> DataFrame:
    """The grid report (one row per grid point) as a DataFrame."""
    rows = []
    for r in result.report:
        i, a, b, cv_rmse, is_best, test_rmse = r
        if spec.report_schema is TREE_REPORT_SCHEMA:
            a, b = int(a), int(b)
        else:
            a, b = float(a), float(b)
        rows.append((i, a, b, cv_rmse, is_best, test_rmse))
    return spark.createDataFrame(rows, spec.report_schema)


def train_delay_model(spark: SparkSession, raw: DataFrame, code: int, model_root: str | None,
                      parallelism: int | None = None) -> tuple[TuningResult, DataFrame]:
    """Clean landed rows, tune algorithm ``code`` and save it under ``model_root``."""
    spec = spec_for(code)
    model_dir = f"{model_root.rstrip('/')}/{spec.folder}" if model_root else None
    rows = keyed_model_rows(raw)
    if spec.summed:
        result = tune(spark, rows, spec, model_dir, parallelism)
    else:
        staged = scratch_dir(spark, "model-rows")
        try:
            rows.select(ROW_KEY, *MODEL_FEATURES, LABEL).write.parquet(staged)
            result = tune(spark, spark.read.parquet(staged), spec, model_dir, parallelism)
        finally:
            remove_scratch(spark, staged)
    return result, report_frame(spark, spec, result)


def load_best_model(model_dir: str) -> PipelineModel:
    """The best pipeline of a saved tuning result."""
    return CrossValidatorModel.load(model_dir).bestModel
