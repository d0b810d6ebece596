"""Cleaning rules on small made-up landed lines."""

from __future__ import annotations

from tarmac.flights import FLIGHT_COLUMNS, raw_text_schema
from tarmac.operators import cleaning, profiling
from tarmac.plans import preparation


def raw_line(**values):
    """A made-up landed text line: every flight column '0' unless given; load columns added."""
    row = {c: "0" for c in FLIGHT_COLUMNS}
    row.update({"UniqueCarrier": "AB1", "DepTime": "730", "CRSArrTime": "900",
                "ArrDelay": "5", "DepDelay": "2", "TaxiOut": "10", "Cancelled": "0"})
    row.update(values)
    return tuple(row[c] for c in FLIGHT_COLUMNS) + (row.get("src_file", "f1.csv"), None)


def raw_frame(spark, lines):
    return spark.createDataFrame(lines, raw_text_schema(with_load_columns=True))


def test_clean_merges_lines_differing_only_in_leakage_or_file(spark):
    df = raw_frame(spark, [raw_line(TaxiIn="3"), raw_line(TaxiIn="4"),
                           raw_line(src_file="f2.csv")])
    assert preparation.clean_flights(df).count() == 1


def test_clean_keeps_rows_that_become_identical_after_casting(spark):
    df = raw_frame(spark, [raw_line(DepTime="0730"), raw_line(DepTime="730"),
                           raw_line(FlightNum="99")])
    rows = preparation.clean_flights(df).collect()
    assert len(rows) == 3
    assert len({tuple(r) for r in rows}) == 1


def test_clean_filters_and_fills(spark):
    df = raw_frame(spark, [
        raw_line(Cancelled="1"), raw_line(Cancelled=None, FlightNum="2"),
        raw_line(Cancelled="NA", FlightNum="3"), raw_line(Cancelled="0.7", FlightNum="4"),
        raw_line(ArrDelay="NA", FlightNum="5"), raw_line(TaxiOut="NA", FlightNum="6"),
    ])
    rows = preparation.clean_flights(df).collect()
    assert sorted(r.TaxiOut for r in rows) == [0, 10]
    assert preparation.clean_flights(df).columns == [
        "DepTime", "CRSArrTime", "UniqueCarrier", "ArrDelay", "DepDelay", "TaxiOut"]


def test_model_table_hours(spark):
    df = raw_frame(spark, [raw_line(DepTime="2400", CRSArrTime="5")])
    r = preparation.prepare_model_table(df).first()
    assert (r.ProcDepTime, r.ProcArrTime) == (24, 0)


def test_cast_integer_columns_requires_every_column(spark):
    df = spark.createDataFrame([("1",)], "Year string")
    try:
        cleaning.cast_integer_columns(df)
    except ValueError as err:
        assert "missing" in str(err)
    else:
        raise AssertionError("a missing column must fail the cast")


def test_drop_ignores_absent_columns(spark):
    df = spark.createDataFrame([(1, 2)], "ArrTime int, Keep int")
    assert cleaning.drop_leakage_columns(df).columns == ["Keep"]


def test_sparse_columns_threshold_is_strict(spark):
    rows = [(None if i < 8 else 1, None if i < 9 else 1, i) for i in range(10)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    report = {r.column_name: r for r in profiling.sparse_column_report(df, 0.8).collect()}
    assert (report["a"].dropped, report["b"].dropped, report["c"].dropped) == (False, True, False)
    assert profiling.drop_sparse_columns(df, 0.8).columns == ["a", "c"]


def test_sparse_columns_empty_table(spark):
    df = spark.createDataFrame([], "a int")
    r = profiling.sparse_column_report(df).first()
    assert (r.n_rows, r.null_frac, r.dropped) == (0, None, False)


def test_find_sparse_rows(spark):
    cols = [f"c{i}" for i in range(10)]
    nine = tuple([None] * 9 + [1])
    ten = tuple([None] * 10)
    df = spark.createDataFrame([nine, ten, ten], ", ".join(f"{c} int" for c in cols))
    rows = profiling.find_sparse_rows(df, 0.9).collect()
    assert [r.n_null for r in rows] == [10, 10]


def test_impute_most_frequent_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,), (None,)],
                               "x string")
    got = sorted(r.x for r in profiling.impute_most_frequent(df).collect())
    assert got == ["a", "a", "a", "a", "a", "b", "b", "c"]


def test_impute_leaves_all_null_column(spark):
    df = spark.createDataFrame([(None, "z")], "x string, y string")
    r = profiling.impute_most_frequent(df).first()
    assert (r.x, r.y) == (None, "z")


def test_filter_overnight(spark):
    df = spark.createDataFrame([(2300, 100), (800, 900), (None, 5)], "CRSDepTime int, CRSArrTime int")
    assert cleaning.filter_overnight(df).count() == 1


def test_filter_not_cancelled_typed(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "Cancelled int")
    assert [r.Cancelled for r in cleaning.filter_not_cancelled(df).collect()] == [0]
    assert [r.Cancelled for r in cleaning.filter_cancelled(df).collect()] == [1]


def test_cleaning_funnel_counts_never_increase(spark, sf0001):
    from tarmac.sources.tables import read_table
    rows = preparation.cleaning_funnel(read_table(spark, sf0001, "ontime_raw")).orderBy("step_order")
    counts = [r.n_rows for r in rows.collect()]
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] >= counts[4]


def test_clean_flights_plan_has_one_shuffle(spark, sf001):
    from tarmac.plans import reports
    plan = reports.clean_flights(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_clean_flights_filters_reach_below_dedup(spark, sf001):
    from tarmac.plans import reports
    df = reports.clean_flights(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The cancelled/label filter sits under the deduplicating aggregate.
    assert optimized.index("Aggregate") < optimized.index("Filter")


def test_redelivery_by_file(spark):
    import datetime
    t0, t1 = datetime.datetime(2031, 2, 1), datetime.datetime(2031, 3, 1)

    def at(line, src, when):
        return line[:-2] + (src, when)

    lines = [at(raw_line(), "a.csv", t0), at(raw_line(), "a.csv", t0),
             at(raw_line(FlightNum="7"), "a.csv", t0),
             at(raw_line(TaxiIn="9"), "b.csv", t1), at(raw_line(FlightNum="8"), "b.csv", t1),
             at(raw_line(DepTime="0730"), "b.csv", t1)]
    df = raw_frame(spark, lines)
    got = {r.src_file: (r.n_rows, r.n_distinct_lines, r.n_seen_earlier)
           for r in preparation.redelivery_by_file(df).collect()}
    # b.csv repeats the first line (differing only in a leakage column); '0730' is a new line.
    assert got == {"a.csv": (3, 2, 0), "b.csv": (3, 3, 1)}


def test_text_variants(spark):
    # Made-up carrier codes with case and padding noise.
    df = spark.createDataFrame([("AB1",), ("AB1",), ("ab1",), ("AB1 ",), ("CD2",), (None,)],
                               "UniqueCarrier string")
    got = sorted((r.normalized, r.spelling, r.n_rows, r.n_spellings)
                 for r in profiling.text_variants(df, "UniqueCarrier").collect())
    assert got == [("AB1", "AB1", 2, 3), ("AB1", "AB1 ", 1, 3), ("AB1", "ab1", 1, 3)]


def test_late_lines_by_file(spark):
    lines = ([raw_line(Month="3", FlightNum=str(i), src_file="m3.csv") for i in range(5)]
             + [raw_line(Month="2", src_file="m3.csv"), raw_line(Month="NA", src_file="m3.csv"),
                raw_line(Month="4", src_file="m3.csv"),
                raw_line(Month="1", src_file="tie.csv"), raw_line(Month="2", src_file="tie.csv"),
                raw_line(Year="2032", Month="1", src_file="jan.csv"), raw_line(Year="2032", Month="1", src_file="jan.csv"),
                raw_line(Year="2031", Month="12", src_file="jan.csv")])
    got = {r.src_file: (r.covered_year, r.covered_month, r.n_rows, r.n_late, r.n_unreadable_month)
           for r in preparation.late_lines_by_file(raw_frame(spark, lines)).collect()}
    assert got == {"m3.csv": (0, 3, 8, 1, 1), "tie.csv": (0, 1, 2, 0, 0), "jan.csv": (2032, 1, 3, 1, 0)}


def test_duplicates_are_exact_for_texts_with_control_characters(spark):
    # Made-up texts that look like breaks between columns or like missing values.
    texts = [None, "", "a", "\x1e", "\x1f", "\x1ee", "\x1eb", "a\x1f", "\x1fa", "\x1e\x1f", "\x1fe"]
    rows = [(a, n, b) for a in texts for b in texts for n in (1, None)]
    df = spark.createDataFrame(rows + rows[::3], "a string, n int, b string")
    got = [tuple(r) for r in cleaning.drop_duplicate_rows(df).collect()]
    assert len(got) == len(rows) and set(got) == set(rows)
