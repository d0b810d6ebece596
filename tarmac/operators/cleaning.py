"""Cleaning operators: drops, deduplication, integer reading, filters, fills.

Every operator is a ``DataFrame -> DataFrame`` function meant for
``df.transform``; nothing runs until an action. Filters are plain
predicates, so Catalyst pushes them below deduplication and into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.flights import CANCELLED, INTEGER_COLUMNS, LABEL, LEAKAGE_COLUMNS, UNUSED_COLUMNS
from tarmac.functions.packing import packed_text, unpacked_text
from tarmac.functions.parsing import integer_or_null, lenient_int


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns; a name that is absent is ignored."""
    return df.drop(*cols)


def drop_leakage_columns(df: DataFrame, cols: Sequence[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Remove the outcome columns that would leak the arrival delay."""
    return drop_columns(df, cols)


def drop_unused_columns(df: DataFrame, cols: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Remove the columns the delay model does not use."""
    return drop_columns(df, cols)


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per distinct combination of ``subset`` (default: all columns).

    Values compare exactly and null equals null. Spark plans this as a
    partial aggregate before the shuffle, so repeated rows are merged
    map-side and a hot row never lands on one task in full. Text columns are
    packed into one for it, which takes a third of the memory.
    """
    if subset:
        return df.dropDuplicates(list(subset))
    texts = [f.name for f in df.schema.fields if f.dataType == StringType()]
    if len(texts) < 2:
        return df.dropDuplicates()
    others = [c for c in df.columns if c not in texts]
    distinct = df.select(*others, packed_text(texts).alias("_texts")).dropDuplicates()
    return distinct.select(*[unpacked_text("_texts", texts.index(c)).alias(c) if c in texts else c for c in df.columns])


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise an error that names the columns to cast that ``df`` lacks, if any."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns to cast are missing: {missing}")


def cast_integer_columns(df: DataFrame, cols: Sequence[str] = INTEGER_COLUMNS) -> DataFrame:
    """Read the named text columns as 32-bit integers; unreadable text becomes null.

    A named column that is missing raises an error, as the cleaning job did.
    """
    require_columns(df, cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: integer_or_null(c, types[c]) for c in cols})


def _flag_value(df: DataFrame, flag: str):
    dtype = df.schema[flag].dataType
    return lenient_int(flag) if isinstance(dtype, StringType) else F.col(flag)


def filter_not_cancelled(df: DataFrame, flag: str = CANCELLED) -> DataFrame:
    """Keep flights whose cancelled flag reads as 0; null and unreadable are dropped.

    A text flag is read with the landed-file integer rule, so the kept rows
    are returned unchanged.
    """
    return df.where(_flag_value(df, flag) == 0)


def filter_cancelled(df: DataFrame, flag: str = CANCELLED) -> DataFrame:
    """Keep flights whose cancelled flag reads as 1."""
    return df.where(_flag_value(df, flag) == 1)


def fill_null_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the named columns with constants, e.g. ``{'TaxiOut': 0}``."""
    return df.fillna(dict(values))


def drop_null_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Drop rows whose label is null."""
    return df.where(F.col(label).isNotNull())


def filter_overnight(df: DataFrame, dep: str = "CRSDepTime", arr: str = "CRSArrTime") -> DataFrame:
    """Flights scheduled to arrive on the clock before they depart (past midnight)."""
    return df.where(F.col(arr) < F.col(dep))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``."""
    return df.where(F.col(col) == F.lit(value))


def lookup_sorted(df: DataFrame, col: str = "FlightNum", value=1423,
                  order_by: str = "Month") -> DataFrame:
    """Every row with ``col == value``, ordered by ``order_by`` ascending."""
    return filter_equals(df, col, value).orderBy(F.col(order_by).asc())
