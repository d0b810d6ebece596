"""Table-level jobs of the preparation and analysis steps.

Each function takes a SparkSession and a folder of Parquet tables
(``ontime_raw``, ``ontime_typed``, ``input_files``, ``train_requests``)
and returns a lazy DataFrame; the caller decides whether to collect, write
or stream it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    CANCELLED, FLIGHT_COLUMNS, INTEGER_COLUMNS, LABEL, LEAKAGE_COLUMNS, NO_AIRCRAFT, TYPED_TEXT_COLUMNS,
)
from tarmac.functions.clock import hhmm_hour, residual_delay
from tarmac.operators import cleaning, grouped, network, profiling
from tarmac.plans import preparation
from tarmac.sources.landing import validate_input_files as validate_files
from tarmac.sources.csv import read_csv_text, write_csv
from tarmac.sources.tables import read_table
from tarmac.sources.workspace import scratch_dir
from tarmac.plans.requests import validate_train_requests as validate_requests

RAW = "ontime_raw"
TYPED = "ontime_typed"

# Numeric columns of the analysis table, in table order.
ANALYSIS_NUMERIC = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "FlightNum", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut",
]

# (x, y) pairs of the delay scatter plots and the bin width of each variable.
SCATTER_PAIRS = [
    ("DepDelay", "ArrDelay"), ("Distance", "ArrDelay"), ("Distance", "ResDelay"),
    ("TaxiOut", "ArrDelay"), ("TaxiOut", "ResDelay"),
]
SCATTER_WIDTHS = {"DepDelay": 10, "ArrDelay": 10, "ResDelay": 10, "TaxiOut": 10, "Distance": 100}


def _raw(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, RAW)


def _typed(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, TYPED)


def analysis_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The analysis table built from the typed extract."""
    return preparation.prepare_exploration_table(_typed(spark, table_dir))


def typed_without_leakage(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed extract without the ten outcome columns."""
    return _typed(spark, table_dir).drop(*LEAKAGE_COLUMNS)


# --- cleaning steps over the landed text -------------------------------------------

def drop_leakage_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed lines without the ten outcome columns that would leak the label."""
    return cleaning.drop_leakage_columns(_raw(spark, table_dir))


def drop_duplicate_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per distinct landed line over its 19 non-leakage text columns."""
    return cleaning.drop_duplicate_rows(preparation.raw_flight_lines(_raw(spark, table_dir)))


def cast_integer_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed lines with the twelve numeric columns read as integers (unreadable text is null)."""
    return cleaning.cast_integer_columns(_raw(spark, table_dir), INTEGER_COLUMNS)


def filter_not_cancelled(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed lines whose Cancelled reads as 0, unchanged."""
    return cleaning.filter_not_cancelled(_raw(spark, table_dir), CANCELLED)


def clean_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    """The six-column cleaned table built from the landed lines."""
    return preparation.clean_flights(_raw(spark, table_dir))


def prepare_model_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The delay model's table: cleaned lines plus departure and arrival hours."""
    return preparation.prepare_model_table(_raw(spark, table_dir))


def cleaning_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows left after each cleaning step, to watch how much a landed batch loses."""
    return preparation.cleaning_funnel(_raw(spark, table_dir))


def null_profile_by_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing and unreadable values per landed file and column, to spot bad deliveries."""
    return profiling.null_profile_by_file(_raw(spark, table_dir), "src_file", FLIGHT_COLUMNS,
                                          INTEGER_COLUMNS)


# --- steps over the typed extract -----------------------------------------------------

def filter_cancelled(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cancelled flights of the typed extract, for null analysis."""
    return cleaning.filter_cancelled(_typed(spark, table_dir), CANCELLED)


def fill_null_constant(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed extract with missing taxi-out times set to 0."""
    return (cleaning.fill_null_constant(_typed(spark, table_dir), {"TaxiOut": 0})
            .select("UniqueCarrier", "ArrDelay", "DepDelay", "TaxiOut", "Cancelled"))


def drop_null_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed flights that have an arrival delay, the model's label."""
    return (cleaning.drop_null_label(_typed(spark, table_dir), LABEL)
            .select("UniqueCarrier", "ArrDelay", "DepDelay", "TaxiOut", "Cancelled", "Diverted"))


def drop_unused_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed extract without the thirteen columns the model does not use."""
    return cleaning.drop_unused_columns(_typed(spark, table_dir))


def drop_sparse_columns(spark: SparkSession, table_dir: str, threshold: float = 0.8) -> DataFrame:
    """Per column: null count and share, and whether it is sparse enough to drop."""
    return profiling.sparse_column_report(_typed(spark, table_dir), threshold)


def find_sparse_rows(spark: SparkSession, table_dir: str, threshold: float = 0.9) -> DataFrame:
    """Typed flights whose fields are almost all null, with their null count."""
    return profiling.find_sparse_rows(typed_without_leakage(spark, table_dir), threshold)


def table_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row count, column count and type of every column of the typed extract."""
    return profiling.table_shape(_typed(spark, table_dir))


def null_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null counts and shares per column of the typed extract without outcome columns."""
    return profiling.null_profile(typed_without_leakage(spark, table_dir))


def null_attribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per column, the share of its nulls that lie in cancelled flights."""
    df = typed_without_leakage(spark, table_dir)
    return profiling.null_attribution(df, F.col(CANCELLED) == 1)


def subset_has_no_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether any cancelled flight carries an arrival delay."""
    return profiling.subset_has_no_label(_typed(spark, table_dir), F.col(CANCELLED) == 1, LABEL)


def lookup_sorted(spark: SparkSession, table_dir: str, flight_num: int = 1423) -> DataFrame:
    """Every record of one flight number, in month order."""
    return cleaning.lookup_sorted(typed_without_leakage(spark, table_dir), "FlightNum", flight_num,
                                  "Month")


def departure_timestamps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Actual and scheduled departure timestamps of every typed flight."""
    df = _typed(spark, table_dir).select("Year", "Month", "DayofMonth", "DepTime", "CRSDepTime")
    return preparation.add_departure_timestamps(df)


# --- steps over the analysis table ----------------------------------------------------

def prepare_exploration_table(spark: SparkSession, table_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Build the analysis table, export it as a CSV folder and return it (typed).

    The export replaces earlier output in ``out_dir`` (a new scratch folder
    by default): integers as plain digits, timestamps as
    ``yyyy-MM-dd HH:mm:ss``, null as an empty field.
    """
    table = analysis_table(spark, table_dir)
    write_csv(table, out_dir or scratch_dir(spark, "analysis-table"))
    return table


def filter_overnight(spark: SparkSession, table_dir: str) -> DataFrame:
    """Analysis-table flights scheduled to arrive after midnight."""
    return cleaning.filter_overnight(analysis_table(spark, table_dir))


def split_columns_by_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which columns of the analysis table are text and which are not."""
    return profiling.split_columns_report(analysis_table(spark, table_dir))


def impute_most_frequent(spark: SparkSession, table_dir: str) -> DataFrame:
    """The analysis table's text columns with nulls filled by each column's mode."""
    df = analysis_table(spark, table_dir).select(*[c for c in TYPED_TEXT_COLUMNS
                                                   if c != "CancellationCode"])
    return profiling.impute_most_frequent(df)


def hhmm_hour_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Departure and arrival hours derived from the hhmm clock times."""
    return analysis_table(spark, table_dir).select(
        "DepTime", "CRSDepTime", "CRSArrTime",
        hhmm_hour("DepTime").alias("ProcDepTime"),
        hhmm_hour("CRSDepTime").alias("DepHour"),
        hhmm_hour("CRSArrTime").alias("ProcArrTime"),
        hhmm_hour("CRSArrTime").alias("ArrHour"),
    )


def residual_delay_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Arrival delay, departure delay and the delay gained or lost after pushback."""
    return analysis_table(spark, table_dir).select("ArrDelay", "DepDelay",
                                                   residual_delay().alias("ResDelay"))


def distinct_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct values per column of the analysis table (null counts once)."""
    return profiling.distinct_counts(analysis_table(spark, table_dir))


def distinct_counts_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate distinct values per column, for very wide or large tables."""
    return profiling.distinct_counts_approx(analysis_table(spark, table_dir))


def correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric analysis-table columns."""
    return profiling.correlation_matrix(analysis_table(spark, table_dir), ANALYSIS_NUMERIC)


def target_correlations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric columns ranked by their correlation with arrival delay."""
    return profiling.target_correlations(analysis_table(spark, table_dir), LABEL, ANALYSIS_NUMERIC)


def correlation_compare(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each column's correlation with arrival delay before and after cleaning."""
    processed = profiling.target_correlations(analysis_table(spark, table_dir), LABEL,
                                              ANALYSIS_NUMERIC)
    full_df = typed_without_leakage(spark, table_dir)
    full = profiling.target_correlations(full_df, LABEL, profiling.numeric_columns(full_df))
    return profiling.correlation_compare(processed, full)


def _analysis_with_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    return analysis_table(spark, table_dir).withColumns({
        "ResDelay": residual_delay(),
        "DepHour": hhmm_hour("CRSDepTime"),
        "ArrHour": hhmm_hour("CRSArrTime"),
    })


def delay_by(spark: SparkSession, table_dir: str, *keys: str) -> DataFrame:
    """Mean/standard-error delay profile of the analysis table by ``keys``."""
    return grouped.grouped_mean_error(_analysis_with_hours(spark, table_dir), list(keys))


def delay_by_carrier(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flagship profile: per carrier, over the cleaned landed flights."""
    clean = preparation.clean_flights(_raw(spark, table_dir))
    return grouped.grouped_mean_error(clean.withColumn("ResDelay", residual_delay()),
                                      ["UniqueCarrier"])


def delay_by_day_of_week(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile by day of week."""
    return delay_by(spark, table_dir, "DayOfWeek")


def delay_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile by month."""
    return delay_by(spark, table_dir, "Month")


def delay_by_day_of_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile by day of the month."""
    return delay_by(spark, table_dir, "DayofMonth")


def delay_by_dep_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile by scheduled departure hour."""
    return delay_by(spark, table_dir, "DepHour")


def delay_by_arr_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile by scheduled arrival hour."""
    return delay_by(spark, table_dir, "ArrHour")


def delay_by_origin(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile by origin airport."""
    return delay_by(spark, table_dir, "Origin")


def delay_by_dest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile by destination airport."""
    return delay_by(spark, table_dir, "Dest")


def delay_by_carrier_and_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each carrier's delay profile month by month, over the analysis table."""
    return delay_by(spark, table_dir, "UniqueCarrier", "Month")


def delay_by_route(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile per route (origin and destination airport)."""
    return delay_by(spark, table_dir, "Origin", "Dest")


def late_lines_by_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per landed file: the month it covers (from its lines) and its late lines."""
    return preparation.late_lines_by_file(_raw(spark, table_dir))


def carrier_code_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Carrier codes of the landed lines written more than one way (case, spaces)."""
    return profiling.text_variants(_raw(spark, table_dir), "UniqueCarrier")


def redelivery_by_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per landed file: rows, distinct lines and lines already delivered by an earlier file."""
    return preparation.redelivery_by_file(_raw(spark, table_dir))


def delay_by_carrier_and_weekday(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delay profile by carrier and day of week."""
    return delay_by(spark, table_dir, "UniqueCarrier", "DayOfWeek")


def delay_profile_all_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """All nine delay profiles of the analysis table from one scan and one shuffle."""
    df = _analysis_with_hours(spark, table_dir)
    keys = [(k, F.col(k)) for k in
            ["DayOfWeek", "Month", "UniqueCarrier", "DayofMonth", "DepHour", "ArrHour",
             "Origin", "Dest"]]
    keys.append(("UniqueCarrier|DayOfWeek",
                 F.concat(F.col("UniqueCarrier"), F.lit("|"), F.col("DayOfWeek").cast("string"))))
    return grouped.grouped_mean_error_many(df, keys)


def box_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact box-plot numbers of arrival delay by day of week."""
    return grouped.box_statistics(analysis_table(spark, table_dir), "DayOfWeek", LABEL)


def box_statistics_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quartiles of arrival delay by day of week, each the value at the nearest rank."""
    return grouped.approx_percentiles(analysis_table(spark, table_dir), ["DayOfWeek"], LABEL,
                                      [("q1", 0.25), ("median", 0.5), ("q3", 0.75)])


def delay_percentiles_by_carrier_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per carrier, at the nearest ranks."""
    clean = preparation.clean_flights(_raw(spark, table_dir))
    return grouped.approx_percentiles(clean, ["UniqueCarrier"], LABEL,
                                      [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)])


def scatter_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flights per 2-D bin for the five delay scatter pairs."""
    df = analysis_table(spark, table_dir).withColumn("ResDelay", residual_delay())
    return grouped.scatter_density(df, SCATTER_PAIRS, SCATTER_WIDTHS)


# --- landed files ----------------------------------------------------------------------

def validate_input_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether the training job accepts each landed file, with its error message."""
    return validate_files(read_table(spark, table_dir, "input_files"))


def validate_train_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each training request would run, with the entry point's reason."""
    return validate_requests(read_table(spark, table_dir, "train_requests"),
                             read_table(spark, table_dir, "input_files"))


def csv_sink(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the analysis table as a CSV folder, replacing earlier output, and read it back.

    Returns the folder's rows as the analysis step reads them: all text.
    """
    folder = out_dir or scratch_dir(spark, "export")
    write_csv(analysis_table(spark, table_dir), folder)
    return read_csv_text(spark, folder)


CAUSES = {"CarrierDelay": "carrier", "WeatherDelay": "weather", "NASDelay": "nas",
          "SecurityDelay": "security", "LateAircraftDelay": "late_aircraft"}


def delay_causes_by_carrier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cancelled, diverted and delayed flights per carrier, and what the delays came from."""
    return grouped.cause_profile(_typed(spark, table_dir), "UniqueCarrier", CAUSES)


def previous_flight_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each flight with the scheduled departure and arrival delay of its aircraft's previous flight."""
    flights = analysis_table(spark, table_dir).select(
        "UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest", "CSRDepTS", "ArrDelay")
    return grouped.with_previous(flights, "TailNum", "CSRDepTS", "ArrDelay", NO_AIRCRAFT)


def _flown(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed extract's flights that were not cancelled, with their departure timestamps."""
    return preparation.add_departure_timestamps(cleaning.filter_not_cancelled(_typed(spark, table_dir), CANCELLED))


def aircraft_rotations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unbroken chains of flights per aircraft, and where each breaks off."""
    return network.aircraft_rotations(_flown(spark, table_dir))


def airport_congestion(spark: SparkSession, table_dir: str) -> DataFrame:
    """Taxi minutes and the peak number of taxiing aircraft per airport and date."""
    return network.airport_congestion(_flown(spark, table_dir))


def delay_propagation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each flight's inherited, own and passed-on delay minutes."""
    return network.delay_propagation(analysis_table(spark, table_dir))


def missed_connections(spark: SparkSession, table_dir: str) -> DataFrame:
    """Connections per route through each hub, and how many of them delays broke."""
    return network.missed_connections(analysis_table(spark, table_dir))


def quarantine_unreadable_flights(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines with unreadable numbers, written to a table of their own (a new scratch folder by default)."""
    folder = out_dir or scratch_dir(spark, "quarantine")
    found = profiling.unreadable_rows(_raw(spark, table_dir), INTEGER_COLUMNS)
    found.write.mode("overwrite").parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)
