"""Profiles and grouped statistics on small made-up tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import grouped, profiling


def test_correlation_ignores_nulls_pair_by_pair(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (None, 9), (4, 4), (7, None)], "a int, b int")
    rows = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df).collect()}
    assert rows[("a", "b")] == pytest.approx(0.981981, abs=1e-6)
    assert rows[("b", "a")] == rows[("a", "b")]
    assert rows[("a", "a")] == 1.0 and rows[("b", "b")] == 1.0


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(2031, 1), (2031, 2), (2031, 5)], "y int, x int")
    rows = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df).collect()}
    assert rows[("y", "x")] is None and rows[("y", "y")] is None
    assert rows[("x", "x")] == 1.0


def test_correlation_with_doubles_and_one_row(spark):
    df = spark.createDataFrame([(1.5, 2.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df).collect()}
    assert rows[("a", "b")] is None


def test_correlation_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, 200)
    y = 2 * x + rng.integers(-20, 20, 200)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(x, y)], "x int, y int")
    got = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df).collect()}
    assert got[("x", "y")] == pytest.approx(float(np.corrcoef(x, y)[0, 1]), rel=1e-12)


def test_distinct_counts_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    assert profiling.distinct_counts(df).first().n_distinct == 3
    assert profiling.distinct_counts_approx(df).first().n_distinct == 3


def test_null_attribution_without_nulls_is_null(spark):
    df = spark.createDataFrame([(1, 1), (2, 0)], "a int, Cancelled int")
    rows = {r.column_name: r for r in
            profiling.null_attribution(df, F.col("Cancelled") == 1).collect()}
    assert rows["a"].share is None and rows["a"].n_null == 0


def test_null_profile(spark):
    df = spark.createDataFrame([(None, "NA"), (1, None)], "a int, b string")
    rows = {r.column_name: r for r in profiling.null_profile(df).collect()}
    assert (rows["a"].n_null, rows["a"].null_frac, rows["a"].has_null) == (1, 0.5, True)
    assert rows["b"].n_non_null == 1


def test_grouped_mean_error(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", None), ("b", 7), (None, 5)],
                               "k string, y int")
    rows = {r.k: r for r in grouped.grouped_mean_error(df, ["k"], [("y", "y")]).collect()}
    assert set(rows) == {"a", "b"}
    a = rows["a"]
    assert (a.y_count, a.y_mean, a.y_error) == (2, 2.0, pytest.approx(1.0))
    assert a.y_std == pytest.approx(math.sqrt(2))
    assert rows["b"].y_std is None and rows["b"].y_error is None


def test_grouped_all_null_values(spark):
    df = spark.createDataFrame([("a", None)], "k string, y int")
    r = grouped.grouped_mean_error(df, ["k"], [("y", "y")]).first()
    assert (r.y_count, r.y_mean, r.y_std) == (0, None, None)


def test_box_statistics_example(spark):
    df = spark.createDataFrame([(1, v) for v in [1, 2, 4, 9]], "k int, v int")
    r = grouped.box_statistics(df, "k", "v").first()
    assert (r.n, r.q1, r.median, r.q3) == (4, 1.75, 3.0, 5.25)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1, 9, 0)


def test_box_statistics_outliers(spark):
    values = [10] * 20 + [11, 12, 100, -50]
    df = spark.createDataFrame([(1, v) for v in values], "k int, v int")
    r = grouped.box_statistics(df, "k", "v").first()
    assert r.n_outliers == 4 and r.lower_whisker == 10 and r.upper_whisker == 10


def test_approx_percentiles_are_values_within_rank_error(spark):
    values = list(range(1000))
    df = spark.createDataFrame([(1, v) for v in values], "k int, v int")
    r = grouped.approx_percentiles(df, ["k"], "v", [("p50", 0.5), ("p99", 0.99)]).first()
    assert r.n == 1000
    assert abs(r.p50 - 999 * 0.5) <= 10 and abs(r.p99 - 999 * 0.99) <= 10


def test_scatter_density_bins_downwards(spark):
    df = spark.createDataFrame([(-1, 5), (9, 15), (None, 1)], "x int, y int")
    rows = {(r.x_bin, r.y_bin): r.n for r in
            grouped.scatter_density(df, [("x", "y")], {"x": 10, "y": 10}).collect()}
    assert rows == {(-1, 0): 1, (0, 1): 1}


def test_table_shape_and_split(spark):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    shape = {r.column_name: r for r in profiling.table_shape(df).collect()}
    assert (shape["n"].ordinal, shape["n"].data_type, shape["s"].n_cols) == (1, "int", 2)
    text, other = profiling.split_columns_by_type(df)
    assert (text.columns, other.columns) == (["s"], ["n"])


def test_imputation_changes_only_nulls(spark, odd):
    from tarmac.plans import reports
    table = reports.analysis_table(spark, odd).select("UniqueCarrier", "TailNum", "Origin", "Dest")
    keyed = table.withColumn("_id", F.monotonically_increasing_id()).persist()
    filled = profiling.impute_most_frequent(keyed, ["UniqueCarrier", "TailNum", "Origin", "Dest"])
    before = {r._id: r for r in keyed.collect()}
    after = {r._id: r for r in filled.collect()}
    assert before.keys() == after.keys()
    for i, b in before.items():
        for c in ("UniqueCarrier", "TailNum", "Origin", "Dest"):
            if b[c] is not None:
                assert after[i][c] == b[c]
            else:
                assert after[i][c] is not None
    keyed.unpersist()


def test_all_keys_profile_equals_single_profiles(spark, sf0001):
    from tarmac.plans import reports
    combined = {(r.key_name, r.key_value): r for r in
                reports.delay_profile_all_keys(spark, sf0001).collect()}
    singles = {
        "DayOfWeek": reports.delay_by_day_of_week, "Month": reports.delay_by_month,
        "DayofMonth": reports.delay_by_day_of_month, "DepHour": reports.delay_by_dep_hour,
        "ArrHour": reports.delay_by_arr_hour, "Origin": reports.delay_by_origin,
        "Dest": reports.delay_by_dest,
    }
    seen = 0
    for key, job in singles.items():
        for r in job(spark, sf0001).collect():
            c = combined[(key, str(r[key]))]
            assert (c.arr_count, c.res_count) == (r.arr_count, r.res_count)
            assert c.arr_mean == pytest.approx(r.arr_mean) and c.res_mean == pytest.approx(r.res_mean)
            seen += 1
    pair = reports.delay_by_carrier_and_weekday(spark, sf0001).collect()
    for r in pair:
        c = combined[("UniqueCarrier|DayOfWeek", f"{r.UniqueCarrier}|{r.DayOfWeek}")]
        assert c.arr_count == r.arr_count
    carriers = [k for k in combined if k[0] == "UniqueCarrier"]
    assert seen + len(pair) + len(carriers) == len(combined)


def test_percentile_ranks_are_the_nearest_for_every_small_group(spark):
    df = spark.sql("select n as k, v from range(1, 101) as t(n) lateral view explode(sequence(1, n)) as v")
    named = [(f"p{p}", p / 100) for p in (25, 50, 90, 99)]
    for r in grouped.approx_percentiles(df, ["k"], "v", named).collect():
        assert r.n == r.k
        assert all(abs(r[name] - 1 - (r.n - 1) * p) <= 0.5 + 1e-9 for name, p in named)


def test_distinct_counts_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string")
    for count in (profiling.distinct_counts, profiling.distinct_counts_approx):
        assert sorted(map(tuple, count(empty).collect())) == [("a", 0), ("b", 0)]


def test_correlations_of_large_values_do_not_overflow(spark):
    top = 2**31 - 1
    df = spark.createDataFrame([(top, -top), (top - 1, 1 - top), (-top, top), (5, -5), (top, -top)], "a int, b int")
    assert [round(r["corr"], 9) for r in profiling.pair_correlations(df, [("a", "b"), ("a", "a")]).collect()] == [-1.0, 1.0]


def test_cause_profile_by_hand(spark):
    df = spark.createDataFrame([("A", 0, 0, 30, 10), ("A", 0, 1, None, None), ("A", 1, 0, 0, None), ("B", 0, 0, None, None)],
                               "c string, Cancelled int, Diverted int, x int, y int")
    got = {tuple(r) for r in grouped.cause_profile(df, "c", {"x": "x", "y": "y"}).collect()}
    assert got == {("A", 3, 1, 1, 2, 30, 10, 0.75, 0.25), ("B", 1, 0, 0, 0, 0, 0, None, None)}


def test_previous_row_of_a_key_by_hand(spark):
    rows = [("n1", 1, 5), ("n1", 1, 9), ("n1", 2, 7), ("n1", 4, 1), ("000000", 1, 1), ("000000", 2, 2), (None, 3, 3), ("n1", None, 8)]
    df = spark.createDataFrame(rows, "k string, d int, v int").selectExpr("k", "cast(date_from_unix_date(d) as timestamp_ntz) as t", "v")
    got = grouped.with_previous(df, "k", "t", "v", ["000000"]).selectExpr("k", "day(t) - 1", "v", "day(Prevt) - 1", "Prevv").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((*r, *p)) for r, p in zip(
        rows, [(None, None), (None, None), (1, 9), (2, 7)] + [(None, None)] * 4))


def test_unreadable_rows_by_hand(spark):
    df = spark.createDataFrame([("1", "?", "x"), ("NA", None, "?"), ("12\n", " NA", "y")], "a string, b string, c string")
    assert [(r.c, r.unreadable_columns) for r in profiling.unreadable_rows(df, ["b", "a"]).collect()] == [("x", "b"), ("y", "a,b")]
