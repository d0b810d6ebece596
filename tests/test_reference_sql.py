"""Every SQL-expressible job equals its DuckDB reference SQL, on the regular and odd tables."""

from __future__ import annotations

import pytest

from tarmac.plans import modelling, reports
from tarmac.plans import reference_sql as sql

from duck import assert_same

JOBS = [
    (reports.filter_cancelled, sql.FILTER_CANCELLED_SQL),
    (reports.filter_overnight, sql.FILTER_OVERNIGHT_SQL),
    (reports.split_columns_by_type, sql.SPLIT_COLUMNS_BY_TYPE_SQL),
    (reports.impute_most_frequent, sql.IMPUTE_MOST_FREQUENT_SQL),
    (reports.hhmm_hour_features, sql.HHMM_HOUR_SQL),
    (reports.departure_timestamps, sql.DEPARTURE_TIMESTAMPS_SQL),
    (reports.residual_delay_table, sql.RESIDUAL_DELAY_SQL),
    (modelling.string_index, sql.STRING_INDEX_SQL),
    (modelling.one_hot_encode, sql.ONE_HOT_ENCODE_SQL),
    (modelling.assemble_features, sql.ASSEMBLE_FEATURES_SQL),
    (reports.delay_by_carrier, sql.DELAY_BY_CARRIER_SQL),
    (reports.delay_by_day_of_week, sql.delay_by_sql("DayOfWeek")),
    (reports.delay_by_month, sql.delay_by_sql("Month")),
    (reports.delay_by_day_of_month, sql.delay_by_sql("DayofMonth")),
    (reports.delay_by_dep_hour, sql.delay_by_sql("DepHour")),
    (reports.delay_by_arr_hour, sql.delay_by_sql("ArrHour")),
    (reports.delay_by_origin, sql.delay_by_sql("Origin")),
    (reports.delay_by_dest, sql.delay_by_sql("Dest")),
    (reports.delay_by_carrier_and_weekday, sql.delay_by_sql("UniqueCarrier", "DayOfWeek")),
    (reports.delay_by_carrier_and_month, sql.delay_by_sql("UniqueCarrier", "Month")),
    (reports.delay_by_route, sql.delay_by_sql("Origin", "Dest")),
    (reports.redelivery_by_file, sql.REDELIVERY_BY_FILE_SQL),
    (reports.carrier_code_variants, sql.CARRIER_CODE_VARIANTS_SQL),
    (reports.late_lines_by_file, sql.LATE_LINES_BY_FILE_SQL),
    (reports.delay_profile_all_keys, sql.DELAY_PROFILE_ALL_KEYS_SQL),
    (reports.csv_sink, sql.EXPLORATION_AS_TEXT_SQL),
    (reports.drop_leakage_columns, sql.DROP_LEAKAGE_COLUMNS_SQL),
    (reports.drop_duplicate_rows, sql.DROP_DUPLICATE_ROWS_SQL),
    (reports.cast_integer_columns, sql.CAST_INTEGER_COLUMNS_SQL),
    (reports.filter_not_cancelled, sql.FILTER_NOT_CANCELLED_SQL),
    (reports.drop_sparse_columns, sql.DROP_SPARSE_COLUMNS_SQL),
    (reports.find_sparse_rows, sql.FIND_SPARSE_ROWS_SQL),
    (reports.clean_flights, sql.CLEAN_FLIGHTS_SQL),
    (reports.prepare_model_table, sql.PREPARE_MODEL_TABLE_SQL),
    (reports.prepare_exploration_table, sql.PREPARE_EXPLORATION_TABLE_SQL),
    (reports.validate_input_files, sql.VALIDATE_INPUT_FILES_SQL),
    (reports.validate_train_requests, sql.VALIDATE_TRAIN_REQUESTS_SQL),
    (reports.cleaning_funnel, sql.CLEANING_FUNNEL_SQL),
    (reports.null_profile_by_file, sql.NULL_PROFILE_BY_FILE_SQL),
    (reports.table_shape, sql.TABLE_SHAPE_SQL),
    (reports.null_profile, sql.NULL_PROFILE_SQL),
    (reports.distinct_counts, sql.DISTINCT_COUNTS_SQL),
    (reports.null_attribution, sql.NULL_ATTRIBUTION_SQL),
    (reports.subset_has_no_label, sql.SUBSET_HAS_NO_LABEL_SQL),
    (reports.correlation_matrix, sql.CORRELATION_MATRIX_SQL),
    (reports.target_correlations, sql.TARGET_CORRELATIONS_SQL),
    (reports.correlation_compare, sql.CORRELATION_COMPARE_SQL),
    (reports.lookup_sorted, sql.LOOKUP_SORTED_SQL),
    (reports.box_statistics, sql.BOX_STATISTICS_SQL),
    (reports.scatter_density, sql.SCATTER_DENSITY_SQL),
    (reports.fill_null_constant, sql.FILL_NULL_CONSTANT_SQL),
    (reports.drop_null_label, sql.DROP_NULL_LABEL_SQL),
    (reports.drop_unused_columns, sql.DROP_UNUSED_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,query", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, query):
    table_dir = f"{data_root}/{folder}"
    assert_same(job(spark, table_dir), table_dir, query)


def test_lookup_is_in_month_order(spark, sf001):
    months = [r.Month for r in reports.lookup_sorted(spark, sf001).collect()]
    assert months == sorted(months)


def test_target_ranking_order(spark, sf001):
    rows = sorted(reports.target_correlations(spark, sf001).collect(), key=lambda r: r["rank"])
    defined = [r.corr for r in rows if r.corr is not None]
    assert defined == sorted(defined)
    assert [r.corr for r in rows][len(defined):] == [None] * (len(rows) - len(defined))
