"""Walking through the months: linear errors against NumPy, months without earlier ones, unreadable labels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tarmac.flights import KEPT_RAW_COLUMNS, raw_text_schema
from tarmac.operators.profiling import pair_moment_sums
from tarmac.plans import modelling
from tarmac.plans.preparation import flights_without_delay

MODEL = "Year int, Month int, DepDelay int, TaxiOut int, DepTime int, CRSArrTime int, ArrDelay int"


def test_moment_sums_of_extreme_integers_are_exact(spark):
    top, low = 2**31 - 1, -2**31
    values = [(top, low), (low, low), (top, top), (-3, 5), (0, None)] * 3
    for kind in ("int", "long"):
        row = pair_moment_sums(spark.createDataFrame(values, f"a {kind}, b {kind}"), ["a", "b"]).where("mask = 0").first()
        pairs = [v for v in values if v[1] is not None]
        assert (row.n, row.s0, row.p0_0, row.p0_1, row.p1_1) == (
            len(pairs), *(sum(v) for v in zip(*((a, a * a, a * b, b * b) for a, b in pairs))))


def test_only_flown_flights_without_a_delay_get_a_prediction(spark):
    line = {"Year": "2031", "Month": "2", "DayofMonth": "x", "UniqueCarrier": "AA ", "FlightNum": "007", "Origin": "A", "Dest": "B",
            "DepDelay": "+5", "TaxiOut": "NA", "DepTime": "0730", "CRSArrTime": "900", "ArrDelay": "?", "Cancelled": "0"}
    lines = [line, line, {**line, "ArrDelay": "3"}, {**line, "Cancelled": "1"}, {**line, "DepDelay": "NA"}, {**line, "ArrDelay": None}]
    schema = raw_text_schema()
    found = flights_without_delay(spark.createDataFrame([tuple(x.get(c) for c in schema.names) for x in lines], schema)).collect()
    assert [tuple(r) for r in found] == [(2031, 2, None, "AA ", "007", "A", "B", 5, 0, 730, 900)] * 2
    assert set(line) <= set(KEPT_RAW_COLUMNS)


def test_missing_delays_are_predicted_by_the_saved_model(spark, sf001, tmp_path):
    found = modelling.predict_missing_delays(spark, sf001, str(tmp_path)).toPandas()
    assert len(found) and found.prediction.notna().all()
    features = np.c_[np.ones(len(found)), found[["DepDelay", "TaxiOut", "DepTime", "CRSArrTime"]].to_numpy(float)]
    fit = np.linalg.lstsq(features, found.prediction, rcond=None)[0]
    assert np.allclose(features @ fit, found.prediction, atol=1e-6)
    again = modelling.predict_missing_delays(spark, sf001, str(tmp_path)).toPandas()
    assert sorted(again.prediction) == sorted(found.prediction)
