"""Jobs that link flights: reference SQL on the tables, and small worked examples."""

from __future__ import annotations

import datetime

import pytest

from tarmac.flights import typed_schema
from tarmac.operators import network
from tarmac.operators.grouped import with_previous
from tarmac.plans import modelling, network_sql, reports
from tarmac.plans.preparation import add_departure_timestamps

from duck import assert_same

JOBS = [
    (reports.aircraft_rotations, network_sql.AIRCRAFT_ROTATIONS_SQL),
    (reports.delay_propagation, network_sql.DELAY_PROPAGATION_SQL),
    (reports.missed_connections, network_sql.MISSED_CONNECTIONS_SQL),
    (reports.airport_congestion, network_sql.AIRPORT_CONGESTION_SQL),
    (modelling.feature_drift_by_month, network_sql.FEATURE_DRIFT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,query", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, query):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", query)


def flights(spark, *rows):
    """Typed flights of 3 March 2031 with the given columns; the others are plausible constants."""
    usual = {"Year": 2031, "Month": 3, "DayofMonth": 3, "DayOfWeek": 1, "UniqueCarrier": "AA", "FlightNum": 1, "TailNum": "N1",
             "Origin": "X", "Dest": "Y", "CRSDepTime": 800, "CRSArrTime": 900, "DepDelay": 0, "ArrDelay": 0, "Cancelled": 0,
             "TaxiOut": 10, "TaxiIn": 5}
    schema = typed_schema()
    return add_departure_timestamps(spark.createDataFrame([tuple({**usual, **row}.get(c) for c in schema.names) for row in rows], schema))


def at(hour, minute=0, day=3):
    return datetime.datetime(2031, 3, day, hour, minute)


def test_inherited_minutes_go_back_to_their_source(spark):
    rows = [{"CRSDepTime": 800 + 200 * k, "FlightNum": k, "DepDelay": dep, "ArrDelay": arr}
            for k, (dep, arr) in enumerate([(30, 30), (20, 40), (25, 10)])]
    found = network.delay_propagation(flights(spark, *rows, rows[0], {"DayofMonth": 4, "DepDelay": 9, "ArrDelay": 9})).orderBy("CSRDepTS").collect()
    assert [(r.inherited_minutes, r.own_minutes, r.passed_on_minutes) for r in found] == [(0, 30, 40), (20, 20, 5), (25, -15, 0), (0, 9, 0)]


def test_rotation_breaks_where_the_next_origin_differs(spark):
    route = [("A", "B", 700), ("B", "C", 900), ("D", "A", 1100), (None, "A", 1300), ("A", None, 1500)]
    found = network.aircraft_rotations(flights(spark, *({"Origin": a, "Dest": b, "CRSDepTime": t} for a, b, t in route),
                                               {"TailNum": "UNKNOW"}, {"TailNum": None})).orderBy("rotation").collect()
    assert [tuple(r) for r in found] == [
        ("N1", 1, 2, at(7), at(9), "A", "C", "D"), ("N1", 2, 1, at(11), at(11), "D", "A", None), ("N1", 3, 2, at(13), at(15), None, None, None)]


def test_connection_bounds_and_missed_flights(spark):
    first = {"Origin": "A", "Dest": "H", "CRSDepTime": 2200, "CRSArrTime": 10, "ArrDelay": 50}
    leaving = [(54, 0), (55, 0), (100, 0), (310, -120), (311, 0)]
    second = [{"Origin": "H", "Dest": "B", "DayofMonth": 4, "CRSDepTime": t, "CRSArrTime": 600, "DepDelay": d} for t, d in leaving]
    others = [{**second[2], "Dest": "A"}, {**second[2], "UniqueCarrier": "BB"}, {**second[2], "DepDelay": None}, {**second[2], "CRSDepTime": 160}]
    found = network.missed_connections(flights(spark, first, *second, *others)).collect()
    assert [tuple(r) for r in found] == [("A", "H", "B", 3, 1, 1 / 3)]


def test_congestion_counts_both_sides_of_midnight(spark):
    late = {"CRSDepTime": 2355, "CRSArrTime": 100, "TaxiOut": 10, "TaxiIn": None}
    found = network.airport_congestion(flights(spark, late, {**late, "FlightNum": 2, "DepDelay": 3}, {**late, "TaxiOut": 0})).orderBy("date").collect()
    assert [tuple(r) for r in found] == [
        ("X", at(0).date(), 7, 2, at(23, 58)), ("X", at(0, day=4).date(), 13, 2, at(0, day=4))]


def test_previous_flight_ignores_the_time_zone(spark):
    rows = [{"DayofMonth": 9, "CRSDepTime": t, "ArrDelay": t} for t in (130, 215, 305)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):  # where clocks skip from 02:00 to 03:00 that day
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = with_previous(flights(spark, *rows).select("TailNum", "CSRDepTS", "ArrDelay"), "TailNum", "CSRDepTS", "ArrDelay")
            assert {r.ArrDelay: r.PrevArrDelay for r in found.collect()} == {130: None, 215: 130, 305: 215}
            assert network.aircraft_rotations(flights(spark, *rows)).count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
