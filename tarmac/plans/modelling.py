"""Model jobs of the delay models over a folder of tables.

``run_training`` is the training entry point: it checks a landed
file and an algorithm code, reads the file as text, cleans it, tunes the
chosen model and saves it. The other jobs fit, reuse or describe the delay
models over the ``ontime_raw`` table of a table folder.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.feature import VectorAssembler

from tarmac.flights import CATEGORICAL_FEATURES, LABEL, MODEL_FEATURES
from tarmac.models import many, monthly, training
from tarmac.operators import features as feats
from tarmac.operators.sampling import assign_split, sample_rows as hash_sample
from tarmac.plans import preparation
from tarmac.plans.reports import analysis_table
from tarmac.plans.requests import ALGORITHMS, NOT_AN_INTEGER, UNKNOWN_ALGORITHM, ALGORITHM_PATTERN
from tarmac.plans.requests import validate_train_requests as validate_requests
from tarmac.sources.csv import read_landed_text
from tarmac.sources.landing import check_landed_path
from tarmac.sources.tables import read_table
from tarmac.sources.workspace import remove_scratch, replace_folder, scratch_dir

RAW = "ontime_raw"


class RefusedInput(ValueError):
    """The training entry point refused its input; the message is the reason."""


def check_algorithm(text: str | None) -> int:
    """The algorithm code typed by a requester, or ``RefusedInput``."""
    m = re.fullmatch(ALGORITHM_PATTERN, text or "", flags=re.ASCII)
    if m is None:
        raise RefusedInput(NOT_AN_INTEGER)
    code = int(m.group(1))
    if code not in ALGORITHMS:
        raise RefusedInput(UNKNOWN_ALGORITHM)
    return code


def run_training(spark: SparkSession, data_path: str, algorithm: str, model_root: str,
                 parallelism: int | None = None) -> DataFrame:
    """Entry point: check the file and code, read the file as text, tune and save.

    Refuses a path that does not exist, does not end in csv or csv.bz2 (any
    case) or is empty, and an algorithm code other than 1, 2 or 3, by
    raising ``RefusedInput`` with the entry point's message. Returns the
    grid report of the tuned model, saved under ``model_root``.
    """
    ok, reason = check_landed_path(spark, data_path)
    if not ok:
        raise RefusedInput(reason)
    code = check_algorithm(algorithm)
    raw = read_landed_text(spark, data_path)
    _, report = training.train_delay_model(spark, raw, code, model_root, parallelism)
    return report


def _raw(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, RAW)


def model_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of the model table with no null feature."""
    return preparation.drop_null_features(preparation.prepare_model_table(_raw(spark, table_dir)))


def model_save_reload(spark: SparkSession, table_dir: str, model_root: str | None = None) -> DataFrame:
    """Tune the linear model, save it twice, reload it and compare predictions.

    One row: the rows scored and the largest absolute difference between
    the predictions of the fitted and the reloaded best model.
    """
    root = model_root or scratch_dir(spark, "models")
    result, _ = training.train_delay_model(spark, _raw(spark, table_dir), 1, root)
    folder = f"{root}/{training.MODEL_FOLDERS[1]}"
    result.cv_model.write().overwrite().save(folder)
    reloaded = training.load_best_model(folder)
    rows = model_rows(spark, table_dir)
    first = (result.cv_model.bestModel.transform(rows)
             .withColumnRenamed("prediction", "p0").drop("features"))
    both = reloaded.transform(first)
    return both.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.coalesce(F.max(F.abs(F.col("prediction") - F.col("p0"))), F.lit(0.0))
                    .cast("double").alias("max_abs_diff"))


def saved_linear_model(spark: SparkSession, table_dir: str, model_root: str | None) -> PipelineModel:
    """The best linear model saved under ``model_root``; tuned and saved there first if there is none."""
    root = model_root or scratch_dir(spark, "models")
    folder = f"{root}/{training.MODEL_FOLDERS[1]}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        training.train_delay_model(spark, _raw(spark, table_dir), 1, root)
    return training.load_best_model(folder)


def score_test_flights(spark: SparkSession, table_dir: str, model_root: str | None = None) -> DataFrame:
    """Score the held-out part with the saved best linear model: n_test and rmse.

    Tunes and saves the linear model first when ``model_root`` holds none.
    """
    best = saved_linear_model(spark, table_dir, model_root)
    keyed = training.keyed_model_rows(_raw(spark, table_dir))
    _, test = training.split_model_rows(keyed)
    scored = best.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2))).alias("rmse"))


def predict_missing_delays(spark: SparkSession, table_dir: str, model_root: str | None = None) -> DataFrame:
    """Departed flights without an arrival delay on record, with the saved linear model's prediction.

    Tunes and saves the linear model first when ``model_root`` holds none.
    """
    best = saved_linear_model(spark, table_dir, model_root)
    return best.transform(preparation.flights_without_delay(_raw(spark, table_dir))).drop("features")


def _monthly_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return preparation.clean_flights(_raw(spark, table_dir), keep_cols=tuple(monthly.MONTH))


def backtest_delay_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """Error of each delay model on every month, trained on all months before it."""
    return monthly.backtest_delay_models(_monthly_rows(spark, table_dir))


def promote_delay_model(spark: SparkSession, table_dir: str, model_root: str | None = None) -> DataFrame:
    """Retrain the linear model month by month and keep the better one under ``model_root``; one row per decision."""
    root = model_root or scratch_dir(spark, "models")
    return monthly.promote_delay_model(_monthly_rows(spark, table_dir), f"{root}/{training.MODEL_FOLDERS[1]}")


def feature_drift_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each month's features and delays are distributed from those of all earlier months."""
    return monthly.feature_drift(_monthly_rows(spark, table_dir))


def model_feature_importance(spark: SparkSession, table_dir: str, model_root: str | None = None) -> DataFrame:
    """Each feature's share of the variance that the saved tree and forest explain.

    One row per model and feature. Tunes and saves both models first when no
    ``model_root`` that holds them is given.
    """
    if model_root is None:
        model_root = scratch_dir(spark, "models")
        staged = scratch_dir(spark, "model-rows")
        try:
            # Both are tuned on the same rows, cleaned once.
            training.keyed_model_rows(_raw(spark, table_dir)).select(preparation.ROW_KEY, *MODEL_FEATURES, LABEL).write.parquet(staged)
            for code in (2, 3):
                training.tune(spark, spark.read.parquet(staged), training.spec_for(code), f"{model_root}/{training.MODEL_FOLDERS[code]}")
        finally:
            remove_scratch(spark, staged)
    out = []
    for code in (2, 3):
        folder = training.MODEL_FOLDERS[code]
        model = training.load_best_model(f"{model_root}/{folder}").stages[-1]
        out += [(folder, name, float(share)) for name, share in zip(MODEL_FEATURES, model.featureImportances.toArray())]
    return spark.createDataFrame(out, "model string, feature string, importance double")


RUN_SCHEMA = T.StructType([
    T.StructField("data_file", T.StringType()),
    T.StructField("algorithm_code", T.IntegerType()),
    T.StructField("model_folder", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("best_cv_rmse", T.DoubleType()),
])


def run_train_requests(spark: SparkSession, table_dir: str, model_root: str | None = None,
                       concurrent_runs: int = 8) -> DataFrame:
    """Run the training job of every accepted request, in request order.

    All requests are validated before any runs. The landed rows of every
    requested file are cleaned in one job (deduplicating within each file) and
    cross-validated together (``tarmac.models.many``), each distinct (file,
    algorithm) pair once. The best models are then fitted on their file's points,
    ``concurrent_runs`` at a time (Spark runs their jobs side by side);
    requests repeating a pair share its result, which is identical because
    splits, folds and seeds are fixed. Each model is then saved once, in the
    order of its last request, so every folder ends with the model of the
    last request for that algorithm. What was stored on the way is deleted
    once every run has finished. A file with too few usable rows to
    cross-validate gets its row count, a null error and no saved model.
    """
    root = model_root or scratch_dir(spark, "models")
    requests = read_table(spark, table_dir, "train_requests")
    files = read_table(spark, table_dir, "input_files")
    checked = validate_requests(requests, files)
    accepted_df = (checked.where("accepted")
                   .join(requests.select("request_id", "data_file", "requested_at"), "request_id"))
    runs = (accepted_df.groupBy("data_file", "algorithm_code")
            .agg(F.max(F.struct("requested_at", "request_id")).alias("last")).orderBy("last").collect())
    pairs = accepted_df.select(F.col("data_file").alias("src_file"), "algorithm_code").distinct()
    raw = _raw(spark, table_dir).join(pairs.select("src_file").distinct(), "src_file", "left_semi")
    passing: list[str] = []

    def stored(df: DataFrame, purpose: str, *by: str) -> DataFrame:
        passing.append(scratch_dir(spark, purpose))
        (df.hint("rebalance", *by) if by else df).write.partitionBy(*by).parquet(passing[-1])
        return spark.read.schema(df.schema).parquet(passing[-1])

    try:
        keyed = training.parted_model_rows(training.keyed_model_rows(raw, group_cols=("src_file",)))
        rows = stored(keyed.select("src_file", "part", "fold", *MODEL_FEATURES, LABEL), "model-rows")
        n_rows = {r.src_file: r["count"] for r in rows.groupBy("src_file").count().collect()}
        cuts = stored(many.file_cuts(rows), "model-cuts")
        # Partitioned by file, so that each fit reads only its own points.
        linear = stored(many.linear_points(rows), "linear-points", "src_file")
        trees = stored(many.tree_points(rows, cuts), "tree-points", "src_file")
        errors = {(r.src_file, r.algorithm_code): r.errors for points, codes in ((linear, "= 1"), (trees, "> 1"))
                  for r in many.grid_errors(points, pairs.where(f"algorithm_code {codes}")).collect()}
        cuts_of = {r.src_file: r for r in cuts.collect()}

        first = {run.algorithm_code: run for run in reversed(runs) if (run.data_file, run.algorithm_code) in errors}

        def tune_run(run) -> tuple[float, str] | None:
            """The best error and where the model is saved: the first in its final folder, others beside it."""
            found = errors.get((run.data_file, run.algorithm_code))
            if found is None:
                return None
            points = (linear if run.algorithm_code == 1 else trees).where(F.col("src_file") == run.data_file)
            result = many.fit_best(points, training.spec_for(run.algorithm_code), found, cuts_of.get(run.data_file), n_rows[run.data_file])
            saved = f"{root}/{training.MODEL_FOLDERS[run.algorithm_code]}"
            if run is not first[run.algorithm_code]:
                saved += f"-{uuid.uuid4().hex[:12]}"
            result.cv_model.write().overwrite().save(saved)
            return result.report[result.best_index][3], saved

        out = []
        with ThreadPoolExecutor(max_workers=max(1, concurrent_runs)) as pool:
            for run, result in zip(runs, pool.map(tune_run, runs)):
                folder = training.MODEL_FOLDERS[run.algorithm_code]
                if result and run is not first[run.algorithm_code]:
                    replace_folder(spark, result[1], f"{root}/{folder}")
                out.append((run.data_file, run.algorithm_code, folder, n_rows.get(run.data_file, 0), result and result[0]))
    finally:
        for path in passing:
            remove_scratch(spark, path)
    done = spark.createDataFrame(out, RUN_SCHEMA)
    return (accepted_df.select("request_id", "data_file", "algorithm_code")
            .join(done, ["data_file", "algorithm_code"])
            .select("request_id", "algorithm_code", "model_folder", "n_rows", "best_cv_rmse"))


TERMS = ["intercept"] + MODEL_FEATURES


def _linear_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = model_rows(spark, table_dir)
    return VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(rows)


def linear_fit_exact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ordinary least squares of ArrDelay on the four features (normal equations).

    One row per term with its coefficient, the rows used and the RMSE.
    """
    data = _linear_rows(spark, table_dir).select("features", LABEL).persist()
    try:
        model = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0,
                                 solver="normal").fit(data)
        coefs = [float(model.intercept)] + [float(c) for c in model.coefficients]
        n, rmse = model.transform(data).agg(
            F.count(F.lit(1)), F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2)))).first()
    finally:
        data.unpersist()
    schema = "term string, coefficient double, n_rows bigint, rmse double"
    return spark.createDataFrame([(t, c, n, rmse) for t, c in zip(TERMS, coefs)], schema)


def elastic_net_grid_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coefficients of the six elastic-net grid points fitted on all clean rows.

    MLlib's normal-equation solver aggregates the Gram matrix in one pass
    per fit and, for an L1 term, solves on it with OWL-QN to a tight
    tolerance; the input is persisted for the fits. Without a penalty the
    three settings of its L1 share are one model, fitted once.
    """
    data = _linear_rows(spark, table_dir).select("features", LABEL).persist()
    out, fitted = [], {}
    try:
        i = 0
        for reg in training.REG_PARAMS:
            for en in training.ELASTIC_NET_PARAMS:
                key = training.elastic_net_key((reg, en))
                if key not in fitted:
                    fitted[key] = LinearRegression(
                        featuresCol="features", labelCol=LABEL, regParam=reg, elasticNetParam=en,
                        solver="normal", maxIter=1000, tol=1e-12).fit(data)
                model = fitted[key]
                coefs = [float(model.intercept)] + [float(c) for c in model.coefficients]
                out += [(i, float(reg), float(en), t, c) for t, c in zip(TERMS, coefs)]
                i += 1
    finally:
        data.unpersist()
    schema = ("grid_index int, reg_param double, elastic_net_param double, term string, "
              "coefficient double")
    return spark.createDataFrame(out, schema)


def linear_regression_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tune the one-hot carrier/hour linear model like the numeric one."""
    spec = training.categorical_linear_spec(weight=training.WEIGHT)
    rows = training.keyed_model_rows(_raw(spark, table_dir),
                                     ["DepDelay", "TaxiOut", "ProcDepTime", "ProcArrTime"])
    result = training.tune(spark, rows, spec, None)
    return training.report_frame(spark, spec, result)


def decision_tree_fit(spark: SparkSession, table_dir: str, max_depth: int = 5,
                      max_bins: int = 32) -> DataFrame:
    """Fit one regression tree on all clean rows and return its nodes.

    One row per node in preorder: node_id (root 0, children 2i+1 and 2i+2),
    depth, is_leaf, feature, threshold (go left when value <= threshold),
    prediction, impurity and the training rows that reached the node.
    """
    data = _linear_rows(spark, table_dir).select("features", LABEL).persist()
    try:
        model = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, impurity="variance",
                                      maxDepth=max_depth, maxBins=max_bins,
                                      seed=training.MODEL_SEED).fit(data)
    finally:
        data.unpersist()
    out = []
    stack = [(model._java_obj.rootNode(), 0, 0)]
    while stack:
        node, node_id, depth = stack.pop()
        count = int(node.impurityStats().count())
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            out.append((node_id, depth, False, MODEL_FEATURES[split.featureIndex()],
                        float(split.threshold()), float(node.prediction()),
                        float(node.impurity()), count))
            stack.append((node.rightChild(), 2 * node_id + 2, depth + 1))
            stack.append((node.leftChild(), 2 * node_id + 1, depth + 1))
        else:
            out.append((node_id, depth, True, None, None, float(node.prediction()),
                        float(node.impurity()), count))
    schema = ("node_id long, depth int, is_leaf boolean, feature string, threshold double, "
              "prediction double, impurity double, n_rows long")
    return spark.createDataFrame(out, schema)


def sample_rows(spark: SparkSession, table_dir: str, fraction: float = 0.9,
                seed: int = 42) -> DataFrame:
    """A repeatable 90% sample of the analysis table, without replacement."""
    return hash_sample(analysis_table(spark, table_dir), fraction, seed)


def train_test_split(spark: SparkSession, table_dir: str, seed: int = training.SPLIT_SEED) -> DataFrame:
    """The model table with ``part`` ('train' or 'test'), split 75/25 by seeded hash."""
    keyed = preparation.prepare_model_table(_raw(spark, table_dir), keep_row_key=True)
    parted = assign_split(keyed, preparation.ROW_KEY, training.TRAIN_WEIGHTS, ("train", "test"), seed)
    return parted.drop(preparation.ROW_KEY)


def string_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Carrier codes indexed by frequency over the model table."""
    table = preparation.prepare_model_table(_raw(spark, table_dir))
    return feats.string_index_report(table, "UniqueCarrier")


def one_hot_encode(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-hot layout of the carrier and hour categories of the model table."""
    table = preparation.prepare_model_table(_raw(spark, table_dir))
    return feats.one_hot_report(table, CATEGORICAL_FEATURES)


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four model features as a vector per flight (rows with a null skipped)."""
    table = preparation.prepare_model_table(_raw(spark, table_dir))
    return feats.assemble_features(table, MODEL_FEATURES, keep=[LABEL], handle_invalid="skip")

