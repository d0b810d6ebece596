"""Column roles and schemas of the airline on-time flight records.

Operators elsewhere take column lists as arguments; this module is the one
place that knows which flight columns play which part.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of an on-time record, in file order.
FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Columns that describe the outcome of a flight and would leak the label.
LEAKAGE_COLUMNS = [
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
]

# Text columns of landed files that cleaning reads as integers.
INTEGER_COLUMNS = [
    "CRSDepTime", "CRSArrTime", "DepTime", "ArrDelay", "DepDelay", "Distance",
    "TaxiOut", "Cancelled", "Year", "DayOfWeek", "DayofMonth", "Month",
]

# Columns the delay model does not use, dropped after filtering.
UNUSED_COLUMNS = [
    "Year", "Origin", "Dest", "FlightNum", "TailNum", "CancellationCode",
    "Cancelled", "CRSElapsedTime", "CRSDepTime", "Distance", "DayofMonth",
    "Month", "DayOfWeek",
]

# Columns added by the loader: the file a line came from and its load time.
LOAD_COLUMNS = ["src_file", "loaded_at"]

# Text columns of the typed extract; every other flight column is an integer.
TYPED_TEXT_COLUMNS = ["UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"]

# Tail numbers that stand for no aircraft.
NO_AIRCRAFT = ["000000", "UNKNOW"]

# Lines equal in these columns report the same flight.
FLIGHT_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest"]

LABEL = "ArrDelay"
CANCELLED = "Cancelled"

# Features the delay models train on, in vector order.
MODEL_FEATURES = ["DepDelay", "TaxiOut", "DepTime", "CRSArrTime"]

# Columns the categorical linear model encodes, and its numeric features.
CATEGORICAL_FEATURES = ["UniqueCarrier", "ProcDepTime", "ProcArrTime"]
CATEGORICAL_NUMERIC_FEATURES = ["DepDelay", "TaxiOut"]

# The 19 raw columns that remain after the leakage and load columns go.
KEPT_RAW_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in LEAKAGE_COLUMNS]

# Columns of the cleaned table (in the order cleaning leaves them).
CLEAN_COLUMNS = ["DepTime", "CRSArrTime", "UniqueCarrier", "ArrDelay", "DepDelay", "TaxiOut"]
MODEL_TABLE_COLUMNS = CLEAN_COLUMNS + ["ProcDepTime", "ProcArrTime"]

# The analysis table keeps these columns of the typed extract, then adds timestamps.
EXPLORATION_DROP = LEAKAGE_COLUMNS + ["CancellationCode"]


def raw_text_schema(with_load_columns: bool = False) -> T.StructType:
    """All-text schema of a landed file; optionally with src_file and loaded_at."""
    fields = [T.StructField(c, T.StringType(), True) for c in FLIGHT_COLUMNS]
    if with_load_columns:
        fields += [
            T.StructField("src_file", T.StringType(), True),
            T.StructField("loaded_at", T.TimestampNTZType(), True),
        ]
    return T.StructType(fields)


def typed_schema() -> T.StructType:
    """Schema of the typed extract: five text columns, 24 integers."""
    return T.StructType([
        T.StructField(c, T.StringType() if c in TYPED_TEXT_COLUMNS else T.IntegerType(), True)
        for c in FLIGHT_COLUMNS
    ])
