"""Column expressions: integer reading, clock hours, timestamps, residual delay."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tarmac.functions import departure_timestamp, hhmm_hour, lenient_int, residual_delay
from tarmac.functions.parsing import lenient_ints


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_lenient_int_readable_values(spark):
    values = [" 12 ", "12.7", "-12.7", "+5", "0730", "12.", "-0", "2147483647"]
    got = [r.i for r in _one_col(spark, values).select(lenient_int("v").alias("i")).collect()]
    assert got == [12, 12, -12, 5, 730, 12, 0, 2147483647]


def test_lenient_int_unreadable_values_are_null(spark):
    # Made-up dirty inputs: padding with a non-breaking space, full-width digits, exponents.
    values = [None, "", "NA", " NA", ".5", "1e2", "?", "１２", " 12",
              "99999999999", "2147483648", "1 2", "12a"]
    got = [r.i for r in _one_col(spark, values).select(lenient_int("v").alias("i")).collect()]
    assert got == [None] * len(values)


def test_lenient_ints_read_as_lenient_int(spark):
    # Made-up dirty inputs.
    values = [None, "", "NA", " 12 ", "12.7", "-0", "1 2", ".5", "+5", "99999999999"]
    df = _one_col(spark, values).select(lenient_int("v").alias("one"), lenient_ints(["v", "v"]).alias("all"))
    assert all(r["all"] == [r.one, r.one] for r in df.collect())


def test_hhmm_hour(spark):
    df = _one_col(spark, [5, 730, 2359, 2400, None], "int")
    got = [r.h for r in df.select(hhmm_hour("v").alias("h")).collect()]
    assert got == [0, 7, 23, 24, None]
    assert dict(df.select(hhmm_hour("v").alias("h")).dtypes)["h"] == "bigint"


def test_departure_timestamp_rules(spark):
    rows = [(2008, 1, 3, 5), (2008, 1, 3, 760), (2008, 1, 3, 2400), (2031, 2, 30, 1200),
            (2031, 4, 31, 1200), (2031, 1, 31, 2359), (None, 1, 3, 5), (2031, 1, 3, None)]
    df = spark.createDataFrame(rows, "y int, m int, d int, t int")
    got = [r.ts for r in df.select(departure_timestamp("y", "m", "d", "t").alias("ts")).collect()]
    assert got == [datetime.datetime(2008, 1, 3, 0, 5), None, None, None, None,
                   datetime.datetime(2031, 1, 31, 23, 59), None, None]
    assert dict(df.select(departure_timestamp("y", "m", "d", "t").alias("ts")).dtypes)["ts"] \
        == "timestamp_ntz"


def test_residual_delay(spark):
    df = spark.createDataFrame([(10, 3), (None, 3), (5, None), (-4, 6)], "ArrDelay int, DepDelay int")
    got = [r.r for r in df.select(residual_delay().alias("r")).collect()]
    assert got == [7, None, None, -10]


def test_no_python_udf_in_expressions(spark):
    df = _one_col(spark, ["1"]).select(lenient_int("v"), hhmm_hour(F.lit(730)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
