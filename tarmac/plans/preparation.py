"""Composed preparation jobs over flight tables.

``clean_flights`` turns landed text into the six-column table the delay
model is built from; ``prepare_model_table`` adds hour features;
``prepare_exploration_table`` turns the typed extract into the analysis
table. Each is a chain of ``df.transform`` steps that Catalyst collapses:
the cancelled and label filters are pushed below the deduplication and the
whole chain has a single shuffle (the deduplication).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.flights import (
    CANCELLED, CLEAN_COLUMNS, EXPLORATION_DROP, FLIGHT_KEY, INTEGER_COLUMNS, KEPT_RAW_COLUMNS, LABEL,
    LEAKAGE_COLUMNS, LOAD_COLUMNS, MODEL_FEATURES,
)
from tarmac.functions.clock import departure_timestamp, hhmm_hour
from tarmac.functions.hashing import row_fingerprint
from tarmac.functions.packing import BREAK, packed_text
from tarmac.functions.parsing import integer_or_null, lenient_int
from tarmac.operators import cleaning
from tarmac.operators.sampling import with_row_key
from tarmac.sources.csv import read_landed_text

ROW_KEY = "row_key"


def raw_flight_lines(raw: DataFrame) -> DataFrame:
    """The 19 non-leakage text columns of landed lines (load columns removed)."""
    return raw.drop(*LEAKAGE_COLUMNS).drop(*LOAD_COLUMNS)


def flown_lines(raw: DataFrame, columns: Sequence[str], keep_row_key: bool = False,
                group_cols: tuple[str, ...] = ()) -> DataFrame:
    """These columns of the distinct landed lines of flights that were not cancelled, with their numbers read.

    Steps: drop the leakage and load columns; keep flights whose Cancelled is
    0; read the numeric columns as integers; keep one of each set of identical
    lines (their text compared exactly); fill a null TaxiOut with 0.
    ``keep_row_key`` and ``group_cols`` are those of ``clean_flights``.

    What only tells lines apart is packed into one text: the columns that
    aren't asked for, and numbers written in an unusual way.
    """
    lines = raw.drop(*LEAKAGE_COLUMNS).drop(*[c for c in LOAD_COLUMNS if c not in group_cols])
    cleaning.require_columns(lines, INTEGER_COLUMNS)
    lines = cleaning.filter_not_cancelled(lines, CANCELLED)
    kept = [*group_cols, *columns]
    if keep_row_key:
        lines = with_row_key(lines, KEPT_RAW_COLUMNS, ROW_KEY)
        kept.append(ROW_KEY)
    numbers = [c for c in INTEGER_COLUMNS if c in columns]

    def spelling(col: str) -> Column:
        """The text of a number that doesn't follow from its value, such as 0730 or NA; else null."""
        value = integer_or_null(col, lines.schema[col].dataType)
        plain = F.coalesce(value.cast("string") == F.col(col).cast("string"), F.lit(False))
        return F.when(~plain, F.concat(F.lit(col), packed_text([col])))

    rest = F.concat_ws(BREAK, packed_text([c for c in lines.columns if c not in kept]), *map(spelling, numbers))
    df = cleaning.cast_integer_columns(lines.withColumn("_rest", rest), numbers)
    df = df.select(*kept, "_rest").dropDuplicates().drop("_rest")
    return cleaning.fill_null_constant(df, {"TaxiOut": 0})


def clean_flights(raw: DataFrame, keep_row_key: bool = False, group_cols: tuple[str, ...] = (),
                  keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """Clean landed flight text into DepTime, CRSArrTime, UniqueCarrier,
    ArrDelay, DepDelay, TaxiOut.

    These are the ``flown_lines`` without the unused columns and without the
    rows that lack an ArrDelay. Identical output rows are all kept.

    ``keep_row_key`` adds ``row_key``, a fingerprint of the deduplicated
    line, which tells output rows apart for repeatable splits.
    ``group_cols`` (e.g. ``('src_file',)``) are kept and deduplicate within
    each group, which cleans many landed files in one job. ``keep_cols`` are
    unused columns to keep (e.g. Year and Month).
    """
    df = flown_lines(raw, [*keep_cols, *CLEAN_COLUMNS], keep_row_key, group_cols)
    df = cleaning.drop_null_label(df, LABEL)
    extra = list(group_cols) + ([ROW_KEY] if keep_row_key else []) + list(keep_cols)
    return df.select(*extra, *CLEAN_COLUMNS)


def flights_without_delay(raw: DataFrame) -> DataFrame:
    """Flown flights whose ArrDelay is missing or unreadable but whose model features are known.

    Date, carrier, flight number and airports as written, and the features.
    """
    known = [*FLIGHT_KEY, *MODEL_FEATURES]
    df = flown_lines(raw, [*known, LABEL]).where(F.col(LABEL).isNull())
    return drop_null_features(df).select(*known)


def add_hour_features(df: DataFrame) -> DataFrame:
    """ProcDepTime and ProcArrTime: hours of DepTime and CRSArrTime (2400 gives 24)."""
    return df.withColumns({
        "ProcDepTime": hhmm_hour("DepTime"),
        "ProcArrTime": hhmm_hour("CRSArrTime"),
    })


def prepare_model_table(raw: DataFrame, keep_row_key: bool = False,
                        group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``clean_flights`` plus the two hour features: the delay model's table."""
    return add_hour_features(clean_flights(raw, keep_row_key, group_cols))


def drop_null_features(df: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Skip rows with a null in any model feature, as the assembler's skip mode does."""
    for c in features:
        df = df.where(F.col(c).isNotNull())
    return df


def add_departure_timestamps(df: DataFrame) -> DataFrame:
    """DepTS and CSRDepTS from the date columns and the hhmm departure times.

    A table that already has both columns is returned unchanged.
    """
    if "DepTS" in df.columns and "CSRDepTS" in df.columns:
        return df
    return df.withColumns({
        "DepTS": departure_timestamp("Year", "Month", "DayofMonth", "DepTime"),
        "CSRDepTS": departure_timestamp("Year", "Month", "DayofMonth", "CRSDepTime"),
    })


def prepare_exploration_table(typed: DataFrame) -> DataFrame:
    """Turn the typed extract into the analysis table (19 columns).

    Drops the leakage columns and CancellationCode, keeps flights with
    Cancelled = 0 and drops that column, drops rows without ArrDelay, and
    adds the two departure timestamps. Duplicates and null TaxiOut stay.
    """
    df = typed.drop(*EXPLORATION_DROP)
    df = cleaning.filter_not_cancelled(df, CANCELLED).drop(CANCELLED)
    df = cleaning.drop_null_label(df, LABEL)
    return add_departure_timestamps(df)


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows surviving each cleaning step, from one aggregation.

    Identical lines are counted in one grouped aggregate; the raw count is
    the sum of their multiplicities and each later step is a conditional
    count over the distinct lines, so the table is scanned once.
    """
    lines = raw_flight_lines(raw)
    read = [CANCELLED, LABEL, "TaxiOut"]
    rest = packed_text([c for c in lines.columns if c not in read]).alias("_rest")
    counted = lines.select(*read, rest).groupBy(*read, "_rest").agg(F.count(F.lit(1)).alias("_m"))
    not_cancelled = lenient_int(CANCELLED) == 0
    labelled = not_cancelled & lenient_int(LABEL).isNotNull()
    filled = labelled & lenient_int("TaxiOut").isNull()
    totals = counted.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("s1"),
        F.count(F.lit(1)).alias("s2"),
        F.count_if(not_cancelled).alias("s3"),
        F.count_if(labelled).alias("s4"),
        F.count_if(filled).alias("s5"),
    )
    steps = ["raw", "deduplicated", "not_cancelled", "labelled", "taxi_out_filled"]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("step"),
                 F.col(f"s{i + 1}").alias("n_rows"))
        for i, name in enumerate(steps)
    ])))


def redelivery_by_file(raw: DataFrame, file_col: str = "src_file",
                       loaded_col: str = "loaded_at") -> DataFrame:
    """Per landed file: its lines, distinct lines, and lines already delivered earlier.

    A line is its 19 non-leakage text columns (compared exactly, as the
    cleaning deduplicates them). ``n_seen_earlier`` counts the file's rows
    whose line first landed in a file loaded before this one. Lines are
    keyed by a 128-bit fingerprint; rows are first counted per (file, line)
    with map-side combining, then a window over each line's files (at most
    one row per file) finds its first load time, so a line repeated many
    times costs one row per file.
    """
    keyed = raw.select(
        file_col, loaded_col,
        row_fingerprint(KEPT_RAW_COLUMNS, 1).alias("_fp1"),
        row_fingerprint(KEPT_RAW_COLUMNS, 2).alias("_fp2"),
    )
    per_file = keyed.groupBy(file_col, loaded_col, "_fp1", "_fp2").agg(
        F.count(F.lit(1)).alias("_c"))
    line = Window.partitionBy("_fp1", "_fp2")
    dated = per_file.withColumn("_first", F.min(loaded_col).over(line))
    return dated.groupBy(file_col).agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_lines"),
        F.coalesce(F.sum(F.when(F.col("_first") < F.col(loaded_col), F.col("_c"))), F.lit(0))
        .cast("long").alias("n_seen_earlier"),
    )


def clean_landed_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read landed CSV files as text with their header and clean them (``clean_flights``)."""
    return clean_flights(read_landed_text(spark, paths))


def late_lines_by_file(raw: DataFrame, file_col: str = "src_file") -> DataFrame:
    """Per landed file: the month it covers and how many of its lines are late.

    A file's covered month is the most frequent readable Year and Month among
    its lines (ties to the earlier one), since nearly all lines of a monthly
    drop belong to its month; a late line is one of an earlier month. Lines
    are counted per (file, month) with map-side combining, so the window that
    picks each file's month sees a few rows per file.
    """
    counts = raw.groupBy(F.col(file_col), (lenient_int("Year") * 12 + lenient_int("Month") - 1).alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"))
    ranked = Window.partitionBy(file_col).orderBy(
        F.col("_month").isNull().asc(), F.col("_n").desc(), F.col("_month").asc())
    first = F.first(F.col("_month")).over(
        ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    covered = counts.withColumn("_covered", first)
    return covered.groupBy(file_col).agg(
        F.floor(F.first("_covered") / 12).cast("int").alias("covered_year"),
        (F.first("_covered") % 12 + 1).alias("covered_month"),
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_month") < F.col("_covered"), F.col("_n"))), F.lit(0))
        .cast("long").alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("_month").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("n_unreadable_month"),
    )
