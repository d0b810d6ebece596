"""Reading numbers out of landed text.

Landed files carry numbers as text with noise: padding, signs, decimals,
exponents, full-width digits. Cleaning reads such a field as
an integer only when, after removing leading and trailing ASCII spaces, it
is an optional sign, one or more ASCII digits and optionally a '.' followed
by digits; the integer part (with its sign) is the value. Everything else,
and anything outside the 32-bit range, is null. The rule is one regular
expression plus ``try_cast``, so it stays inside whole-stage codegen and
never raises under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, NumericType, StringType

# Leading/trailing ASCII spaces, sign and digits (group 1), optional fraction.
INTEGER_TEXT_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"


def lenient_int(col: Column | str) -> Column:
    """Integer value of a text column under the landed-file rule, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, INTEGER_TEXT_PATTERN, 1).try_cast(IntegerType())


def lenient_ints(cols: Sequence[str]) -> Column:
    """The integers of many text columns as one array, each read as by ``lenient_int``.

    Written out for every column, the code for a row gets too long for the JVM to
    compile. Text that isn't an integer is null before the cast, since a cast
    that fails is slow and many columns are mostly NA.
    """
    def read(text: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(INTEGER_TEXT_PATTERN), 1)
        return F.get(found, F.lit(0)).try_cast(IntegerType())

    return F.transform(F.array(*cols), read)


def integer_or_null(col: str, data_type: DataType) -> Column:
    """``lenient_int`` for text columns; integer columns pass through."""
    if isinstance(data_type, StringType):
        return lenient_int(col)
    if isinstance(data_type, NumericType):
        return F.col(col).try_cast(IntegerType())
    raise TypeError(f"column {col} of type {data_type.simpleString()} is not a number")


def is_missing_text(col: Column | str, marker: str = "NA") -> Column:
    """True when a landed text value is null or exactly the missing marker."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(marker))
