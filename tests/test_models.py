"""Delay models: exact fits, grid search reports, persistence and the entry point."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.tuning import CrossValidatorModel

from tarmac.flights import MODEL_FEATURES
from tarmac.models import training
from tarmac.plans import modelling
from tarmac.sources.tables import read_table
from tarmac.sources.workspace import scratch_dir


def _xy(spark, table_dir):
    rows = modelling.model_rows(spark, table_dir).select(*MODEL_FEATURES, "ArrDelay").collect()
    x = np.array([[float(r[c]) for c in MODEL_FEATURES] for r in rows])
    y = np.array([float(r.ArrDelay) for r in rows])
    return x, y


def test_linear_fit_exact_matches_least_squares(spark, sf0001):
    x, y = _xy(spark, sf0001)
    design = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    rows = {r.term: r for r in modelling.linear_fit_exact(spark, sf0001).collect()}
    for term, b in zip(["intercept"] + MODEL_FEATURES, beta):
        assert rows[term].coefficient == pytest.approx(b, rel=1e-7, abs=1e-7)
    rmse = float(np.sqrt(np.mean((design @ beta - y) ** 2)))
    assert rows["intercept"].rmse == pytest.approx(rmse, rel=1e-7)
    assert rows["intercept"].n_rows == len(y)


def _elastic_net(x, y, lam, alpha, iters=20000):
    """Independent coordinate descent on the standardized elastic-net objective."""
    n = len(y)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sy = y.std()
    z = (x - mu) / sd
    yc = y - y.mean()
    c = np.zeros(x.shape[1])
    for _ in range(iters):
        old = c.copy()
        for j in range(len(c)):
            r = yc - z @ c + z[:, j] * c[j]
            rho = z[:, j] @ r / n
            denom = z[:, j] @ z[:, j] / n + lam * (1 - alpha) / sy
            c[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0.0) / denom
        if np.max(np.abs(c - old)) < 1e-13:
            break
    b = c / sd
    return np.concatenate([[y.mean() - mu @ b], b])


def test_elastic_net_grid_matches_independent_solver(spark, sf0001):
    x, y = _xy(spark, sf0001)
    got = {}
    for r in modelling.elastic_net_grid_fit(spark, sf0001).collect():
        got.setdefault(r.grid_index, {})[r.term] = (r.reg_param, r.elastic_net_param, r.coefficient)
    assert sorted(got) == list(range(6))
    for i, terms in got.items():
        lam, alpha, _ = terms["intercept"]
        want = _elastic_net(x, y, lam, alpha)
        for term, w in zip(["intercept"] + MODEL_FEATURES, want):
            assert terms[term][2] == pytest.approx(w, rel=1e-4, abs=1e-6), (i, term)


@pytest.fixture(scope="module")
def tuned(spark, sf0001):
    root = scratch_dir(spark, "test-models")
    raw = read_table(spark, sf0001, "ontime_raw")
    out = {}
    for code in (1, 2, 3):
        result, report = training.train_delay_model(spark, raw, code, root)
        out[code] = (result, report.collect())
    return root, out


def test_grid_reports(tuned):
    _, out = tuned
    for code, size in ((1, 6), (2, 4), (3, 4)):
        result, rows = out[code]
        assert [r.grid_index for r in rows] == list(range(size))
        best = min(rows, key=lambda r: (r.cv_rmse, r.grid_index))
        assert [r.grid_index for r in rows if r.is_best] == [best.grid_index]
        assert all((r.test_rmse is None) != r.is_best for r in rows)
    tree_rows = out[2][1]
    assert [(r.max_depth, r.max_bins) for r in tree_rows] == [(5, 10), (5, 15), (10, 10), (10, 15)]
    lin = out[1][1]
    assert [(r.reg_param, r.elastic_net_param) for r in lin][:4] == [
        (0.0, 0.0), (0.0, 0.5), (0.0, 1.0), (0.5, 0.0)]


def test_models_beat_predicting_the_mean(tuned, spark, sf0001):
    _, out = tuned
    _, y = _xy(spark, sf0001)
    for code in (1, 2, 3):
        best = [r for r in out[code][1] if r.is_best][0]
        assert best.test_rmse < float(np.std(y))


def test_saved_forest_has_four_trees(tuned):
    root, _ = tuned
    forest = CrossValidatorModel.load(f"{root}/random_forest").bestModel.stages[-1]
    assert forest.getNumTrees == 4
    tree = CrossValidatorModel.load(f"{root}/decision_tree").bestModel.stages[-1]
    assert tree.depth <= 10


def test_score_test_flights_reproduces_test_rmse(tuned, spark, sf0001):
    root, out = tuned
    best = [r for r in out[1][1] if r.is_best][0]
    row = modelling.score_test_flights(spark, sf0001, root).first()
    assert row.rmse == pytest.approx(best.test_rmse, rel=1e-9)
    n = modelling.model_rows(spark, sf0001).count()
    assert abs(row.n_test - n / 4) <= 3 * np.sqrt(0.1875 * n) + 1


def test_model_save_reload_is_exact(spark, sf0001):
    row = modelling.model_save_reload(spark, sf0001).first()
    assert row.max_abs_diff == 0.0
    assert row.n_rows == modelling.model_rows(spark, sf0001).count()


def test_decision_tree_structure(spark, sf0001):
    nodes = modelling.decision_tree_fit(spark, sf0001).collect()
    assert max(n.depth for n in nodes) <= 5
    by_id = {n.node_id: n for n in nodes}
    assert by_id[0].n_rows == modelling.model_rows(spark, sf0001).count()
    for n in nodes:
        if not n.is_leaf:
            assert by_id[2 * n.node_id + 1].n_rows + by_id[2 * n.node_id + 2].n_rows == n.n_rows


def test_categorical_model_scores_unseen_levels(spark):
    spec = training.categorical_linear_spec()
    seen = spark.createDataFrame(
        [(float(d), float(t), c, h, h + 1, float(d + t + (5 if c == "AA1" else 0)))
         for i, (d, t, c, h) in enumerate(
             [(i % 17, i % 9, ["AA1", "BB2"][i % 2], i % 5) for i in range(200)])],
        "DepDelay double, TaxiOut double, UniqueCarrier string, ProcDepTime long, "
        "ProcArrTime long, ArrDelay double")
    model = spec.pipeline.fit(seen)
    unseen = spark.createDataFrame([(1.0, 2.0, "ZZ9", 23, 23, 0.0)], seen.schema)
    assert model.transform(unseen).first().prediction is not None


def test_run_training_refuses_bad_inputs(spark):
    root = scratch_dir(spark, "test-refusals")
    with pytest.raises(modelling.RefusedInput, match="No such file"):
        modelling.run_training(spark, f"{root}/missing.csv", "1", root)
    spark.createDataFrame([("x",)], "a string").write.mode("overwrite").text(f"{root}/flights.txt")
    with pytest.raises(modelling.RefusedInput, match="Not in CSV"):
        modelling.run_training(spark, f"{root}/flights.txt", "1", root)
    spark.createDataFrame([], "a string").coalesce(1).write.mode("overwrite").text(f"{root}/empty.csv")
    with pytest.raises(modelling.RefusedInput, match="Empty File"):
        modelling.run_training(spark, f"{root}/empty.csv", "1", root)
    spark.createDataFrame([("x",)], "a string").write.mode("overwrite").text(f"{root}/ok.csv")
    for code, message in (("two", "not an integer"), ("1.0", "not an integer"),
                          ("4", "should be 1, 2 or 3"), ("0", "should be 1, 2 or 3")):
        with pytest.raises(modelling.RefusedInput, match=message):
            modelling.run_training(spark, f"{root}/ok.csv", code, root)


def test_check_algorithm_accepts_signs_and_padding():
    assert [modelling.check_algorithm(t) for t in (" 2", "3 ", "+3", "02")] == [2, 3, 3, 2]


def test_run_train_requests_covers_accepted(spark, sf0001):
    from tarmac.plans import reports
    accepted = {r.request_id: r.algorithm_code for r in
                reports.validate_train_requests(spark, sf0001).where("accepted").collect()}
    rows = modelling.run_train_requests(spark, sf0001).collect()
    assert {r.request_id: r.algorithm_code for r in rows} == accepted
    for r in rows:
        assert r.model_folder == training.MODEL_FOLDERS[r.algorithm_code]
        assert r.best_cv_rmse > 0 and r.n_rows > 0


def test_run_training_reads_bzip2_landed_files(spark, sf0001):
    from tarmac.flights import FLIGHT_COLUMNS
    path = scratch_dir(spark, "test-bz2-landed") + "/ontime.csv.bz2"
    (read_table(spark, sf0001, "ontime_raw").select(*FLIGHT_COLUMNS).write.mode("overwrite")
     .option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("compression", "bzip2").csv(path))
    rows = modelling.run_training(spark, path, " 1", scratch_dir(spark, "test-bz2-models")).collect()
    assert len(rows) == 6 and sum(r.is_best for r in rows) == 1


def test_linear_fit_recovers_departure_delay_effect(spark, sf001):
    rows = {r.term: r.coefficient for r in modelling.linear_fit_exact(spark, sf001).collect()}
    assert rows["DepDelay"] == pytest.approx(1.0, abs=0.05)
    assert 0.8 < rows["TaxiOut"] < 1.05


def test_tune_refuses_too_few_rows(spark, sf0001):
    rows = training.keyed_model_rows(read_table(spark, sf0001, "ontime_raw")).limit(2)
    with pytest.raises(training.TooFewRows):
        training.tune(spark, rows, training.spec_for(1), None)


def test_tune_needs_folds_but_no_test_rows(spark, sf0001):
    rows = training.keyed_model_rows(read_table(spark, sf0001, "ontime_raw"))
    train, _ = training.split_model_rows(rows)
    result = training.tune(spark, train.drop("fold"), training.spec_for(1), None)
    assert result.test_rmse is None and len(result.report) == 6 and result.report[result.best_index][3] > 0
    unpenalised = [r[3] for r in result.report[:3]]
    assert unpenalised == [unpenalised[0]] * 3 and result.best_index not in (1, 2)


def test_categories_have_one_position_less_than_values_and_one_for_unseen(spark):
    spec = training.categorical_linear_spec()
    known = [("A", 1, 5), ("A", 1, 5), ("A", 2, 6), ("B", 1, 5), ("B", 1, 5), ("C", 2, 6)]
    schema = "UniqueCarrier string, ProcDepTime int, ProcArrTime int"
    encoder = Pipeline(stages=spec.pipeline.getStages()[:-2]).fit(spark.createDataFrame(known, schema))
    rows = encoder.transform(spark.createDataFrame([("A", 1, 5), ("B", 2, 6), ("C", 1, 5), ("new", 9, 9)], schema)).collect()
    assert [r.UniqueCarrier_vec.toArray().tolist() for r in rows] == [[1, 0, 0], [0, 1, 0], [0, 0, 0], [0, 0, 1]]
    assert [r.ProcDepTime_vec.toArray().tolist() for r in rows] == [[1, 0], [0, 0], [1, 0], [0, 1]]


def test_feature_importances_are_those_of_the_saved_models(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "ontime_raw")
    for code in (2, 3):
        training.train_delay_model(spark, raw, code, str(tmp_path))
    rows = modelling.model_feature_importance(spark, sf0001, str(tmp_path)).collect()
    for folder in ("decision_tree", "random_forest"):
        own = [r.importance for r in rows if r.model == folder]
        assert len(own) == 4 and min(own) >= 0 and abs(sum(own) - 1) < 1e-9


def test_a_later_request_replaces_an_earlier_model(spark, sf0001, tmp_path):
    runs = modelling.run_train_requests(spark, sf0001, str(tmp_path)).collect()
    requests = {r.request_id: r for r in read_table(spark, sf0001, "train_requests").collect()}
    raw = read_table(spark, sf0001, "ontime_raw")
    saved = [r for r in runs if r.best_cv_rmse is not None]
    assert saved
    last = max(saved, key=lambda r: (requests[r.request_id].requested_at, r.request_id))
    own = training.keyed_model_rows(raw.where(raw.src_file == requests[last.request_id].data_file))
    result = training.tune(spark, own, training.spec_for(last.algorithm_code), None)
    assert abs(result.report[result.best_index][3] - last.best_cv_rmse) < 1e-6
    kept = CrossValidatorModel.load(f"{tmp_path}/{last.model_folder}")
    assert abs(min(kept.avgMetrics) - last.best_cv_rmse) < 1e-9


def test_linear_tuning_on_sums_equals_tuning_on_rows(spark):
    rows = spark.range(900).selectExpr(
        "xxhash64(id) AS row_key", "cast(pmod(hash(id, 1), 90) - 20 AS int) AS DepDelay", "cast(pmod(hash(id, 2), 30) AS int) AS TaxiOut",
        "cast(pmod(hash(id, 3), 2400) AS int) AS DepTime", "cast(pmod(hash(id, 3), 2400) / 2 + pmod(hash(id, 4), 900) AS int) AS CRSArrTime"
    ).selectExpr("*", "cast(DepDelay + TaxiOut / 3 + DepTime / 200 + pmod(hash(row_key), 25) AS int) AS ArrDelay")
    summed = training.tune(spark, rows, training.linear_spec(), None)
    spec = training.linear_spec()
    spec.summed = ()
    regression = spec.pipeline.getStages()[-1]
    regression.clear(regression.weightCol)
    whole = training.tune(spark, rows, spec, None)
    assert summed.n_rows == whole.n_rows and summed.best_index == whole.best_index
    assert abs(summed.test_rmse - whole.test_rmse) < 1e-6
    assert all(abs(a - b) < 1e-6 for a, b in zip(summed.cv_model.avgMetrics, whole.cv_model.avgMetrics))
    a, b = (r.cv_model.bestModel.stages[-1] for r in (summed, whole))
    assert abs(a.intercept - b.intercept) < 1e-6 and abs(a.coefficients.toArray() - b.coefficients.toArray()).max() < 1e-6


def test_feature_importances_clean_the_rows_once_for_both_models(spark, sf0001, monkeypatch):
    cleaned, clean = [], training.keyed_model_rows
    monkeypatch.setattr(training, "keyed_model_rows", lambda raw: cleaned.append(raw) or clean(raw))
    rows = modelling.model_feature_importance(spark, sf0001).collect()
    assert len(cleaned) == 1 and len(rows) == 8
