"""Reference SQL for the reports, written independently for DuckDB.

Each constant states in plain SQL what one job of this package returns,
over views named like the tables (``ontime_raw``, ``ontime_typed``,
``input_files``, ``train_requests``). The test suite runs them with
DuckDB and compares the results with the Spark jobs. Long column lists are
generated from the column roles so that each statement stays readable.
"""

from __future__ import annotations

from tarmac.flights import (
    FLIGHT_COLUMNS, INTEGER_COLUMNS, KEPT_RAW_COLUMNS, LEAKAGE_COLUMNS, TYPED_TEXT_COLUMNS,
)

_INT_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *$"


def _int(col: str) -> str:
    """DuckDB text-to-integer under the landed-file rule."""
    return f"TRY_CAST(regexp_extract({col}, '{_INT_PATTERN}', 1) AS INTEGER)"


def _q(col: str) -> str:
    return f'"{col}"'


def _ts(t: str) -> str:
    """DuckDB timestamp of the row's date and an hhmm time; null when invalid."""
    return (f"CASE WHEN {t} BETWEEN 0 AND 2359 AND {t} % 100 < 60 THEN "
            f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:00', \"Year\", \"Month\", "
            f"\"DayofMonth\", {t} // 100, {t} % 100), '%Y-%m-%d %H:%M:%S') END")


def _hour(t: str) -> str:
    return f"CAST(floor({t} / 100.0) AS BIGINT)"


_LINES = ", ".join(_q(c) for c in KEPT_RAW_COLUMNS)

CLEAN_FLIGHTS_CTE = f"""
lines AS (SELECT DISTINCT {_LINES} FROM ontime_raw),
read AS (
  SELECT {_int('DepTime')} AS DepTime, {_int('CRSArrTime')} AS CRSArrTime, UniqueCarrier,
         {_int('ArrDelay')} AS ArrDelay, {_int('DepDelay')} AS DepDelay,
         {_int('TaxiOut')} AS TaxiOut, {_int('Cancelled')} AS Cancelled
  FROM lines),
clean AS (
  SELECT DepTime, CRSArrTime, UniqueCarrier, ArrDelay, DepDelay,
         coalesce(TaxiOut, 0) AS TaxiOut
  FROM read WHERE Cancelled = 0 AND ArrDelay IS NOT NULL)"""

CLEAN_FLIGHTS_SQL = f"WITH {CLEAN_FLIGHTS_CTE}\nSELECT * FROM clean"

MODEL_TABLE_CTE = CLEAN_FLIGHTS_CTE + f""",
model AS (
  SELECT *, {_hour('DepTime')} AS ProcDepTime, {_hour('CRSArrTime')} AS ProcArrTime FROM clean)"""

PREPARE_MODEL_TABLE_SQL = f"WITH {MODEL_TABLE_CTE}\nSELECT * FROM model"

_EXPLORATION_COLUMNS = [c for c in FLIGHT_COLUMNS
                        if c not in LEAKAGE_COLUMNS and c not in ("CancellationCode", "Cancelled")]

EXPLORATION_CTE = f"""
exploration AS (
  SELECT {", ".join(_q(c) for c in _EXPLORATION_COLUMNS)},
         {_ts('DepTime')} AS DepTS, {_ts('CRSDepTime')} AS CSRDepTS
  FROM ontime_typed WHERE Cancelled = 0 AND ArrDelay IS NOT NULL)"""

PREPARE_EXPLORATION_TABLE_SQL = f"WITH {EXPLORATION_CTE}\nSELECT * FROM exploration"

DROP_LEAKAGE_COLUMNS_SQL = (
    "SELECT " + ", ".join(_q(c) for c in KEPT_RAW_COLUMNS + ["src_file", "loaded_at"])
    + " FROM ontime_raw")

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {_LINES} FROM ontime_raw"

CAST_INTEGER_COLUMNS_SQL = "SELECT " + ", ".join(
    (f"{_int(_q(c))} AS {_q(c)}" if c in INTEGER_COLUMNS else _q(c))
    for c in FLIGHT_COLUMNS + ["src_file", "loaded_at"]) + " FROM ontime_raw"

FILTER_NOT_CANCELLED_SQL = f"SELECT * FROM ontime_raw WHERE {_int('Cancelled')} = 0"

FILTER_CANCELLED_SQL = "SELECT * FROM ontime_typed WHERE Cancelled = 1"

FILL_NULL_CONSTANT_SQL = """
SELECT UniqueCarrier, ArrDelay, DepDelay, coalesce(TaxiOut, 0) AS TaxiOut, Cancelled
FROM ontime_typed"""

DROP_NULL_LABEL_SQL = """
SELECT UniqueCarrier, ArrDelay, DepDelay, TaxiOut, Cancelled, Diverted
FROM ontime_typed WHERE ArrDelay IS NOT NULL"""

_UNUSED = {"Year", "Origin", "Dest", "FlightNum", "TailNum", "CancellationCode", "Cancelled",
           "CRSElapsedTime", "CRSDepTime", "Distance", "DayofMonth", "Month", "DayOfWeek"}

DROP_UNUSED_COLUMNS_SQL = ("SELECT " + ", ".join(_q(c) for c in FLIGHT_COLUMNS if c not in _UNUSED)
                           + " FROM ontime_typed")

_TYPED_NO_LEAKAGE = [c for c in FLIGHT_COLUMNS if c not in LEAKAGE_COLUMNS]


def _typed_type(c: str) -> str:
    return "string" if c in TYPED_TEXT_COLUMNS else "int"


DROP_SPARSE_COLUMNS_SQL = "WITH t AS (SELECT count(*) AS n, " + ", ".join(
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS z{i}" for i, c in enumerate(FLIGHT_COLUMNS)
) + " FROM ontime_typed)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, n AS n_rows, z{i} AS n_null, "
    f"CASE WHEN n > 0 THEN z{i} / n END AS null_frac, "
    f"coalesce(CASE WHEN n > 0 THEN z{i} / n END > 0.8, false) AS dropped FROM t"
    for i, c in enumerate(FLIGHT_COLUMNS))

FIND_SPARSE_ROWS_SQL = "WITH t AS (SELECT " + ", ".join(_q(c) for c in _TYPED_NO_LEAKAGE) + ", CAST(" + " + ".join(
    f"CAST({_q(c)} IS NULL AS INTEGER)" for c in _TYPED_NO_LEAKAGE
) + " AS INTEGER) AS n_null FROM ontime_typed)\nSELECT * FROM t WHERE n_null / 19.0 > 0.9"

TABLE_SHAPE_SQL = "WITH t AS (SELECT count(*) AS n FROM ontime_typed)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{_typed_type(c)}' AS data_type, "
    f"n AS n_rows, 29 AS n_cols FROM t"
    for i, c in enumerate(FLIGHT_COLUMNS))

NULL_PROFILE_SQL = "WITH t AS (SELECT count(*) AS n, " + ", ".join(
    f"count({_q(c)}) AS v{i}" for i, c in enumerate(_TYPED_NO_LEAKAGE)
) + " FROM ontime_typed)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, n - v{i} > 0 AS has_null, n - v{i} AS n_null, "
    f"CASE WHEN n > 0 THEN (n - v{i}) / n END AS null_frac, v{i} AS n_non_null FROM t"
    for i, c in enumerate(_TYPED_NO_LEAKAGE))

NULL_ATTRIBUTION_SQL = "WITH t AS (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS z{i}, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL AND Cancelled = 1) AS p{i}"
    for i, c in enumerate(_TYPED_NO_LEAKAGE)
) + " FROM ontime_typed)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, z{i} AS n_null, p{i} AS n_null_cancelled, "
    f"CASE WHEN z{i} > 0 THEN p{i} / z{i} END AS share FROM t"
    for i, c in enumerate(_TYPED_NO_LEAKAGE))

SUBSET_HAS_NO_LABEL_SQL = """
SELECT count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled,
       count(*) FILTER (WHERE Cancelled = 1 AND ArrDelay IS NOT NULL) AS n_cancelled_with_label,
       count(*) FILTER (WHERE Cancelled = 1 AND ArrDelay IS NOT NULL) = 0 AS holds
FROM ontime_typed"""

LOOKUP_SORTED_SQL = ("SELECT " + ", ".join(_q(c) for c in _TYPED_NO_LEAKAGE)
                     + " FROM ontime_typed WHERE FlightNum = 1423 ORDER BY \"Month\"")

DEPARTURE_TIMESTAMPS_SQL = f"""
SELECT "Year", "Month", "DayofMonth", DepTime, CRSDepTime,
       {_ts('DepTime')} AS DepTS, {_ts('CRSDepTime')} AS CSRDepTS
FROM ontime_typed"""

FILTER_OVERNIGHT_SQL = f"WITH {EXPLORATION_CTE}\nSELECT * FROM exploration WHERE CRSArrTime < CRSDepTime"

_EXPLORATION_TYPES = [(c, _typed_type(c)) for c in _EXPLORATION_COLUMNS] + [
    ("DepTS", "timestamp_ntz"), ("CSRDepTS", "timestamp_ntz")]

SPLIT_COLUMNS_BY_TYPE_SQL = f"WITH {EXPLORATION_CTE}, t AS (SELECT count(*) AS n FROM exploration)\n" + \
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
        f"'{'text' if t == 'string' else 'other'}' AS side, n AS n_rows FROM t"
        for c, t in _EXPLORATION_TYPES)

_IMPUTED = ["UniqueCarrier", "TailNum", "Origin", "Dest"]

IMPUTE_MOST_FREQUENT_SQL = f"WITH {EXPLORATION_CTE}\nSELECT " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM exploration WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)) AS {c}"
    for c in _IMPUTED) + " FROM exploration"

HHMM_HOUR_SQL = f"""WITH {EXPLORATION_CTE}
SELECT DepTime, CRSDepTime, CRSArrTime, {_hour('DepTime')} AS ProcDepTime,
       {_hour('CRSDepTime')} AS DepHour, {_hour('CRSArrTime')} AS ProcArrTime,
       {_hour('CRSArrTime')} AS ArrHour
FROM exploration"""

RESIDUAL_DELAY_SQL = f"""WITH {EXPLORATION_CTE}
SELECT ArrDelay, DepDelay, CAST(ArrDelay - DepDelay AS INTEGER) AS ResDelay FROM exploration"""

DISTINCT_COUNTS_SQL = f"WITH {EXPLORATION_CTE}, t AS (SELECT " + ", ".join(
    f"count(DISTINCT {_q(c)}) + coalesce(max(CAST({_q(c)} IS NULL AS BIGINT)), 0) AS d{i}"
    for i, (c, _) in enumerate(_EXPLORATION_TYPES)
) + " FROM exploration)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, d{i} AS n_distinct FROM t"
    for i, (c, _) in enumerate(_EXPLORATION_TYPES))

ANALYSIS_NUMERIC = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "FlightNum", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut",
]


def _corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN var_pop({_q(a)}) > 0 THEN 1.0 END"
    c = f"corr({_q(a)}, {_q(b)})"
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"


_PAIRS = [(a, b) for a in ANALYSIS_NUMERIC for b in ANALYSIS_NUMERIC]

CORRELATION_MATRIX_SQL = f"WITH {EXPLORATION_CTE}, m AS (SELECT " + ", ".join(
    f"{_corr(a, b)} AS c{i}" for i, (a, b) in enumerate(_PAIRS)
) + " FROM exploration)\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(c{i} AS DOUBLE) AS corr FROM m"
    for i, (a, b) in enumerate(_PAIRS))


def _target_corr(source: str, cols: list[str]) -> str:
    return f"(SELECT * FROM (SELECT " + ", ".join(
        f"{_corr(c, 'ArrDelay')} AS c{i}" for i, c in enumerate(cols)
    ) + f" FROM {source}) m, LATERAL (VALUES " + ", ".join(
        f"('{c}', CAST(c{i} AS DOUBLE))" for i, c in enumerate(cols)
    ) + ") AS v(column_name, corr))"


_TARGET = f"SELECT column_name, corr FROM {_target_corr('exploration', ANALYSIS_NUMERIC)}"

TARGET_CORRELATIONS_SQL = f"""WITH {EXPLORATION_CTE}, t AS ({_TARGET})
SELECT column_name, corr,
       CAST(row_number() OVER (ORDER BY corr ASC NULLS LAST, column_name ASC) AS INTEGER) AS rank
FROM t"""

_FULL_NUMERIC = [c for c in _TYPED_NO_LEAKAGE if _typed_type(c) == "int"]

CORRELATION_COMPARE_SQL = f"""WITH {EXPLORATION_CTE},
full_t AS (SELECT * FROM ontime_typed),
p AS ({_TARGET}),
f AS (SELECT column_name, corr FROM {_target_corr('full_t', _FULL_NUMERIC)})
SELECT p.column_name, p.corr AS processed, f.corr AS full, f.corr - p.corr AS diff
FROM p LEFT JOIN f ON p.column_name = f.column_name"""


def _stats(y: str, prefix: str) -> str:
    return (f"count({y}) AS {prefix}_count, avg({y}) AS {prefix}_mean, "
            f"stddev_samp({y}) AS {prefix}_std, "
            f"stddev_samp({y}) / sqrt(count({y})) AS {prefix}_error")


_DELAY_STATS = _stats("ArrDelay", "arr") + ", " + _stats("ResDelay", "res")

DELAY_BY_CARRIER_SQL = f"""WITH {CLEAN_FLIGHTS_CTE},
r AS (SELECT *, ArrDelay - DepDelay AS ResDelay FROM clean)
SELECT UniqueCarrier, {_DELAY_STATS} FROM r WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier"""

ANALYSIS_WITH_HOURS_CTE = EXPLORATION_CTE + f""",
a AS (SELECT *, ArrDelay - DepDelay AS ResDelay, {_hour('CRSDepTime')} AS DepHour,
             {_hour('CRSArrTime')} AS ArrHour FROM exploration)"""


def delay_by_sql(*keys: str) -> str:
    """Reference SQL of the delay profile of the analysis table by ``keys``."""
    k = ", ".join(_q(c) for c in keys)
    where = " AND ".join(f"{_q(c)} IS NOT NULL" for c in keys)
    return f"WITH {ANALYSIS_WITH_HOURS_CTE}\nSELECT {k}, {_DELAY_STATS} FROM a WHERE {where} GROUP BY {k}"


_PROFILE_KEYS = [("DayOfWeek", '"DayOfWeek"'), ("Month", '"Month"'),
                 ("UniqueCarrier", "UniqueCarrier"), ("DayofMonth", '"DayofMonth"'),
                 ("DepHour", "DepHour"), ("ArrHour", "ArrHour"), ("Origin", "Origin"),
                 ("Dest", "Dest"),
                 ("UniqueCarrier|DayOfWeek", "UniqueCarrier || '|' || CAST(\"DayOfWeek\" AS VARCHAR)")]

DELAY_PROFILE_ALL_KEYS_SQL = f"WITH {ANALYSIS_WITH_HOURS_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS key_name, CAST({expr} AS VARCHAR) AS key_value, {_DELAY_STATS} "
    f"FROM a WHERE ({expr}) IS NOT NULL GROUP BY {expr}"
    for name, expr in _PROFILE_KEYS)

REDELIVERY_BY_FILE_SQL = f"""
WITH per_file AS (SELECT src_file, loaded_at, {_LINES}, count(*) AS c FROM ontime_raw GROUP BY ALL),
first AS (SELECT {_LINES}, min(loaded_at) AS first_loaded FROM per_file GROUP BY ALL)
SELECT src_file, sum(c) AS n_rows, count(*) AS n_distinct_lines,
       CAST(coalesce(sum(c) FILTER (WHERE first_loaded < loaded_at), 0) AS BIGINT) AS n_seen_earlier
FROM per_file JOIN first ON """ + " AND ".join(
    f"per_file.{_q(c)} IS NOT DISTINCT FROM first.{_q(c)}" for c in KEPT_RAW_COLUMNS) + """
GROUP BY src_file"""

LATE_LINES_BY_FILE_SQL = f"""
WITH c AS (SELECT src_file, {_int('"Year"')} * 12 + {_int('"Month"')} - 1 AS month, count(*) AS n FROM ontime_raw GROUP BY ALL),
r AS (SELECT src_file, month, row_number() OVER (PARTITION BY src_file ORDER BY n DESC, month ASC) AS rn
      FROM c WHERE month IS NOT NULL),
cov AS (SELECT src_file, month AS covered FROM r WHERE rn = 1)
SELECT c.src_file, CAST(any_value(cov.covered) // 12 AS INT) AS covered_year, CAST(any_value(cov.covered) % 12 + 1 AS INT) AS covered_month, sum(n) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE month < cov.covered), 0) AS BIGINT) AS n_late,
       CAST(coalesce(sum(n) FILTER (WHERE month IS NULL), 0) AS BIGINT) AS n_unreadable_month
FROM c LEFT JOIN cov ON c.src_file = cov.src_file
GROUP BY c.src_file"""

CARRIER_CODE_VARIANTS_SQL = """
WITH s AS (SELECT UniqueCarrier AS spelling, count(*) AS n_rows, upper(trim(UniqueCarrier)) AS normalized
           FROM ontime_raw WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier),
c AS (SELECT *, count(*) OVER (PARTITION BY normalized) AS n_spellings FROM s)
SELECT normalized, spelling, n_rows, n_spellings FROM c WHERE n_spellings > 1"""

BOX_STATISTICS_SQL = f"""WITH {EXPLORATION_CTE},
t AS (SELECT "DayOfWeek" AS k, ArrDelay AS v FROM exploration
      WHERE "DayOfWeek" IS NOT NULL AND ArrDelay IS NOT NULL),
q AS (SELECT k, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q3 FROM t GROUP BY k)
SELECT q.k AS "DayOfWeek", any_value(n) AS n, any_value(q1) AS q1, any_value(med) AS median,
       any_value(q3) AS q3, any_value(q3 - q1) AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM t JOIN q ON t.k = q.k GROUP BY q.k"""

_SCATTER = [("DepDelay", "ArrDelay", 10, 10), ("Distance", "ArrDelay", 100, 10),
            ("Distance", "ResDelay", 100, 10), ("TaxiOut", "ArrDelay", 10, 10),
            ("TaxiOut", "ResDelay", 10, 10)]

SCATTER_DENSITY_SQL = f"""WITH {EXPLORATION_CTE},
r AS (SELECT *, ArrDelay - DepDelay AS ResDelay FROM exploration)
""" + "\nUNION ALL ".join(
    f"SELECT '{x}' AS x_name, '{y}' AS y_name, CAST(floor({x} / {wx}.0) AS BIGINT) AS x_bin, "
    f"CAST(floor({y} / {wy}.0) AS BIGINT) AS y_bin, count(*) AS n FROM r "
    f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY 3, 4"
    for x, y, wx, wy in _SCATTER)

VALIDATE_INPUT_FILES_SQL = """
SELECT src_file,
       CASE WHEN NOT (ends_with(lower(src_file), 'csv') OR ends_with(lower(src_file), 'csv.bz2'))
            THEN false WHEN size_bytes = 0 THEN false ELSE true END AS accepted,
       CASE WHEN NOT (ends_with(lower(src_file), 'csv') OR ends_with(lower(src_file), 'csv.bz2'))
            THEN '[ERROR] Not in CSV or CSV.BZ2 format'
            WHEN size_bytes = 0 THEN '[ERROR] Empty File' END AS reason
FROM input_files"""

_ALG = r"^\s*([+-]?[0-9]+)\s*$"

VALIDATE_TRAIN_REQUESTS_SQL = f"""
WITH j AS (
  SELECT r.request_id, f.src_file, f.size_bytes,
         coalesce(regexp_matches(r.algorithm, '{_ALG}'), false) AS is_int,
         CASE WHEN coalesce(regexp_matches(r.algorithm, '{_ALG}'), false)
              THEN TRY_CAST(regexp_extract(r.algorithm, '{_ALG}', 1) AS INTEGER) END AS code
  FROM train_requests r LEFT JOIN input_files f ON r.data_file = f.src_file),
v AS (
  SELECT request_id, code,
         CASE WHEN src_file IS NULL THEN 'No such file'
              WHEN NOT (ends_with(lower(src_file), 'csv') OR ends_with(lower(src_file), 'csv.bz2'))
                THEN '[ERROR] Not in CSV or CSV.BZ2 format'
              WHEN size_bytes = 0 THEN '[ERROR] Empty File'
              WHEN NOT is_int THEN '[ERROR] Algorithm is not an integer'
              WHEN code IS NULL OR code NOT IN (1, 2, 3) THEN '[ERROR] algorithm should be 1, 2 or 3'
         END AS reason
  FROM j)
SELECT request_id, reason IS NULL AS accepted, reason, code AS algorithm_code FROM v"""

CLEANING_FUNNEL_SQL = f"""
WITH m AS (SELECT {_LINES}, count(*) AS c FROM ontime_raw GROUP BY ALL),
t AS (
  SELECT sum(c) AS s1, count(*) AS s2,
         count(*) FILTER (WHERE {_int('Cancelled')} = 0) AS s3,
         count(*) FILTER (WHERE {_int('Cancelled')} = 0 AND {_int('ArrDelay')} IS NOT NULL) AS s4,
         count(*) FILTER (WHERE {_int('Cancelled')} = 0 AND {_int('ArrDelay')} IS NOT NULL
                          AND {_int('TaxiOut')} IS NULL) AS s5
  FROM m)
SELECT 1 AS step_order, 'raw' AS step, CAST(s1 AS BIGINT) AS n_rows FROM t
UNION ALL SELECT 2, 'deduplicated', s2 FROM t
UNION ALL SELECT 3, 'not_cancelled', s3 FROM t
UNION ALL SELECT 4, 'labelled', s4 FROM t
UNION ALL SELECT 5, 'taxi_out_filled', s5 FROM t"""

NULL_PROFILE_BY_FILE_SQL = "WITH g AS (SELECT src_file, count(*) AS n, " + ", ".join(
    f"count(*) FILTER (WHERE {_q(c)} IS NULL OR {_q(c)} = 'NA') AS m{i}"
    + (f", count(*) FILTER (WHERE NOT ({_q(c)} IS NULL OR {_q(c)} = 'NA') AND {_int(_q(c))} IS NULL) AS u{i}"
       if c in INTEGER_COLUMNS else "")
    for i, c in enumerate(FLIGHT_COLUMNS)
) + " FROM ontime_raw GROUP BY src_file)\n" + "\nUNION ALL ".join(
    f"SELECT src_file, '{c}' AS column_name, n AS n_rows, m{i} AS n_missing, "
    + (f"u{i}" if c in INTEGER_COLUMNS else "CAST(NULL AS BIGINT)") + " AS n_unreadable FROM g"
    for i, c in enumerate(FLIGHT_COLUMNS))

STRING_INDEX_SQL = f"""WITH {MODEL_TABLE_CTE},
c AS (SELECT UniqueCarrier, count(*) AS n_rows FROM model WHERE UniqueCarrier IS NOT NULL
      GROUP BY UniqueCarrier)
SELECT UniqueCarrier, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, UniqueCarrier ASC) - 1 AS DOUBLE)
         AS UniqueCarrier_idx
FROM c"""

ONE_HOT_ENCODE_SQL = f"""WITH {MODEL_TABLE_CTE},
v AS (SELECT 'UniqueCarrier' AS column_name, UniqueCarrier AS category FROM model
      UNION ALL SELECT 'ProcDepTime', CAST(ProcDepTime AS VARCHAR) FROM model
      UNION ALL SELECT 'ProcArrTime', CAST(ProcArrTime AS VARCHAR) FROM model),
c AS (SELECT column_name, category, count(*) AS n_rows FROM v WHERE category IS NOT NULL
      GROUP BY ALL),
i AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category ASC) - 1
               AS idx,
             count(*) OVER (PARTITION BY column_name) AS k FROM c)
SELECT column_name, category, n_rows, CAST(idx AS DOUBLE) AS category_index,
       CAST(k - 1 AS INTEGER) AS vector_size,
       CAST(CASE WHEN idx < k - 1 THEN idx END AS INTEGER) AS hot_position
FROM i"""

ASSEMBLE_FEATURES_SQL = f"""WITH {MODEL_TABLE_CTE}
SELECT ArrDelay, CAST(DepDelay AS DOUBLE) AS f0, CAST(TaxiOut AS DOUBLE) AS f1,
       CAST(DepTime AS DOUBLE) AS f2, CAST(CRSArrTime AS DOUBLE) AS f3
FROM model
WHERE DepDelay IS NOT NULL AND TaxiOut IS NOT NULL AND DepTime IS NOT NULL
  AND CRSArrTime IS NOT NULL"""

MODEL_SAVE_RELOAD_SQL = f"""WITH {MODEL_TABLE_CTE}
SELECT count(*) AS n_rows, CAST(0.0 AS DOUBLE) AS max_abs_diff FROM model
WHERE DepDelay IS NOT NULL AND TaxiOut IS NOT NULL AND DepTime IS NOT NULL
  AND CRSArrTime IS NOT NULL"""

LANDED_TEXT_SQL = "SELECT " + ", ".join(_q(c) for c in FLIGHT_COLUMNS) + " FROM ontime_raw"

TYPED_TABLE_SQL = "SELECT * FROM ontime_typed"

EXPLORATION_AS_TEXT_SQL = f"WITH {EXPLORATION_CTE}\nSELECT " + ", ".join(
    (f"strftime({_q(c)}, '%Y-%m-%d %H:%M:%S') AS {_q(c)}" if t == "timestamp_ntz"
     else f"CAST({_q(c)} AS VARCHAR) AS {_q(c)}")
    for c, t in _EXPLORATION_TYPES) + " FROM exploration"
