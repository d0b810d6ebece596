"""Clock-time features of flights.

Clock times are integers ``hhmm`` (730 is 07:30; an actual midnight is
2400). The hour is ``floor(hhmm / 100)``, so 2400 gives hour 24. A
timestamp is built on the row's own date with no rollover past midnight,
and is null whenever the date or time does not exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hhmm_hour(col: Column | str) -> Column:
    """Hour of an hhmm clock time as a 64-bit integer; null stays null."""
    return F.floor(_c(col) / F.lit(100))


def departure_timestamp(year: Column | str, month: Column | str,
                        day: Column | str, hhmm: Column | str) -> Column:
    """Zone-less timestamp of a date and an hhmm time; null when invalid.

    Hour 24 or more, minute 60 or more, or a date that does not exist (30
    February) give null rather than an error or a rollover.
    """
    t = _c(hhmm)
    return F.call_function(
        "try_make_timestamp_ntz",
        _c(year), _c(month), _c(day), F.floor(t / F.lit(100)).cast("int"), t % F.lit(100), F.lit(0),
    )


def residual_delay(arr: Column | str = "ArrDelay", dep: Column | str = "DepDelay") -> Column:
    """Delay gained or lost after pushback: arrival minus departure delay."""
    return (_c(arr) - _c(dep)).cast("int")


def local_micros(ts: Column | str) -> Column:
    """Microseconds of a zone-less timestamp since 1970-01-01, whatever the session's time zone."""
    since = _c(ts) - F.lit("1970-01-01").cast("timestamp_ntz")
    days, hours, minutes = (F.extract(F.lit(unit), since).cast("long") for unit in ("DAY", "HOUR", "MINUTE"))
    seconds = F.extract(F.lit("SECOND"), since)
    return ((days * 24 + hours) * 60 + minutes) * 60_000_000 + (seconds * 1_000_000).cast("long")


def local_minute(ts: Column | str) -> Column:
    """Whole minutes of a zone-less timestamp since 1970-01-01."""
    return F.floor(local_micros(ts) / 60_000_000)
