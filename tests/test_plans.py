"""Physical-plan checks: JVM-only expressions, shuffle counts, pushdown and pruning."""

from __future__ import annotations

import re

import pytest

from tarmac.plans import modelling, reports

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas")

JOBS = [
    reports.clean_flights, reports.prepare_model_table, reports.prepare_exploration_table,
    reports.delay_by_carrier, reports.delay_profile_all_keys, reports.cleaning_funnel,
    reports.null_profile_by_file, reports.distinct_counts, reports.distinct_counts_approx,
    reports.box_statistics, reports.box_statistics_approx, reports.scatter_density,
    reports.null_profile, reports.validate_train_requests, reports.redelivery_by_file,
    modelling.train_test_split, modelling.sample_rows, modelling.one_hot_encode,
    modelling.assemble_features,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_model_table_has_one_shuffle(spark, sf0001):
    assert _plan(reports.prepare_model_table(spark, sf0001)).count("Exchange") == 1


def test_all_profiles_share_one_shuffle(spark, sf0001):
    plan = _plan(reports.delay_profile_all_keys(spark, sf0001))
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1


def test_analysis_filters_reach_the_scan(spark, sf0001):
    plan = _plan(reports.prepare_exploration_table(spark, sf0001))
    assert "PushedFilters: [IsNotNull(Cancelled), EqualTo(Cancelled,0), IsNotNull(ArrDelay)]" in plan


def test_profile_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.delay_by_month(spark, sf0001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "TailNum" not in read_schema and "FlightNum" not in read_schema


@pytest.mark.parametrize("job, most", [(reports.drop_duplicate_rows, 1), (reports.prepare_model_table, 7)])
def test_lines_are_compared_as_few_texts(spark, sf0001, job, most):
    """Every text of a key takes memory of its own in each task that merges lines."""
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", _plan(job(spark, sf0001)))
    assert keys and all(len(k.split(", ")) <= most for k in keys)
