"""Grouped statistics: mean and standard error profiles, box plots, 2-D bins.

All of these are a ``groupBy`` with algebraic aggregates (count, mean,
sample deviation) or sketches, so Spark pre-aggregates each task's rows
before the shuffle: a key that holds a third of the table still sends one
partial row per task. Exact quartiles first count (key, value) pairs, which
shrinks a group to its distinct values, and weight the percentile by those
counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import local_micros

# Default (prefix, column) pairs profiled by the delay reports.
DELAY_MEASURES = (("arr", "ArrDelay"), ("res", "ResDelay"))


def _stat_columns(y: Column, prefix: str) -> list[Column]:
    std = F.stddev_samp(y)
    return [
        F.count(y).alias(f"{prefix}_count"),
        F.avg(y.cast("double")).alias(f"{prefix}_mean"),
        std.alias(f"{prefix}_std"),
        (std / F.sqrt(F.count(y))).alias(f"{prefix}_error"),
    ]


def grouped_mean_error(df: DataFrame, keys: Sequence[str],
                       measures: Sequence[tuple[str, str]] = DELAY_MEASURES) -> DataFrame:
    """Per group: count of non-null values, mean, sample std and standard error.

    Rows with a null in any key are left out. A group of one value has a
    null deviation; a group without values has count 0 and null statistics.
    """
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    aggs: list[Column] = []
    for prefix, col in measures:
        aggs += _stat_columns(F.col(col), prefix)
    return keyed.groupBy(*keys).agg(*aggs)


def grouped_mean_error_many(df: DataFrame, keys: Sequence[tuple[str, Column]],
                            measures: Sequence[tuple[str, str]] = DELAY_MEASURES) -> DataFrame:
    """Several grouped profiles from one scan: (key_name, key_value) rows.

    Each input row is expanded into one row per key, in the same stage as
    the partial aggregation, so the shuffle carries one partial row per task
    and group rather than the expanded rows.
    """
    measure_cols = [F.col(c).alias(f"_y{i}") for i, (_, c) in enumerate(measures)]
    expanded = df.select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("key_name"), value.cast("string").alias("key_value"))
            for name, value in keys
        ])),
        *measure_cols,
    ).where(F.col("key_value").isNotNull())
    aggs: list[Column] = []
    for i, (prefix, _) in enumerate(measures):
        aggs += _stat_columns(F.col(f"_y{i}"), prefix)
    return expanded.groupBy("key_name", "key_value").agg(*aggs)


def box_statistics(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact box-plot numbers per group: quartiles, whiskers and outliers.

    Quartiles interpolate linearly at position (n - 1) p. Whiskers are the
    most extreme values within 1.5 IQR of the quartiles; outliers are the
    values beyond. (key, value) pairs are counted first, so each group is
    reduced to its distinct values before the weighted percentile.
    """
    counts = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(key, value).agg(F.count(F.lit(1)).alias("_c")))
    per_key = Window.partitionBy(key)
    q = F.percentile(F.col(value), [0.25, 0.5, 0.75], F.col("_c")).over(per_key)
    with_q = counts.withColumn("_q", q)
    q1, q2, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    iqr = q3 - q1
    lo, hi = q1 - F.lit(1.5) * iqr, q3 + F.lit(1.5) * iqr
    v = F.col(value)
    return (with_q.groupBy(key).agg(
        F.sum("_c").alias("n"),
        F.first(q1).alias("q1"),
        F.first(q2).alias("median"),
        F.first(q3).alias("q3"),
        F.first(iqr).alias("iqr"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("_c"))), F.lit(0)).cast("long")
        .alias("n_outliers"),
    ))


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                       named: Sequence[tuple[str, float]]) -> DataFrame:
    """Per group: exact n and, for each p, the value whose rank is nearest to (n - 1) p.

    (key, value) pairs are counted first, so a group is reduced to its
    distinct values before they are ranked.
    """
    keyed = df.where(F.col(value).isNotNull())
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    group = Window.partitionBy(*keys)
    counts = keyed.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = counts.withColumns({
        "_up_to": F.sum("_c").over(group.orderBy(value)), "_n": F.sum("_c").over(group)})
    nearest = [F.min(F.when(F.col("_up_to") > F.round((F.col("_n") - 1) * F.lit(p)), F.col(value))).alias(name)
               for name, p in named]
    return ranked.groupBy(*keys).agg(F.first("_n").alias("n"), *nearest)


def scatter_density(df: DataFrame, pairs: Sequence[tuple[str, str]],
                    widths: dict[str, float]) -> DataFrame:
    """Counts of rows per 2-D bin for several (x, y) pairs, from one scan.

    ``x_bin = floor(x / width(x))``; rows with a null x or y are left out of
    that pair; empty bins have no row.
    """
    expanded = df.select(F.inline(F.array(*[
        F.struct(
            F.lit(x).alias("x_name"), F.lit(y).alias("y_name"),
            F.floor(F.col(x) / F.lit(widths[x])).alias("x_bin"),
            F.floor(F.col(y) / F.lit(widths[y])).alias("y_bin"),
        )
        for x, y in pairs
    ]))).where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return expanded.groupBy("x_name", "y_name", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def cause_profile(df: DataFrame, key: str, causes: dict[str, str]) -> DataFrame:
    """Per group: flights, how many were cancelled, diverted or delayed, and minutes and shares by cause.

    ``causes`` maps cause columns to result names. A flight with a value for
    any cause, 0 included, counts as delayed. Shares are null where there are
    no delay minutes at all.
    """
    minutes = {name: F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(f"{name}_minutes") for column, name in causes.items()}
    sums = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("Cancelled") == 1).alias("n_cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("n_diverted"),
        F.count(F.coalesce(*causes)).alias("n_delayed"), *minutes.values())
    total = F.nullif(sum((F.col(f"{name}_minutes") for name in minutes), F.lit(0)), F.lit(0))
    return sums.withColumns({f"{name}_share": F.col(f"{name}_minutes") / total for name in minutes})


def with_previous(df: DataFrame, key: str, at: str, value: str, no_key: Sequence[str] = ()) -> DataFrame:
    """Add Prev<at> and Prev<value>: those of the latest earlier row of the same key.

    Of rows at one time, the one with the largest value counts. Both are null
    for the first row of a key, and for rows without a time or a key; no_key
    lists texts that stand for no key. Those rows do not meet in a group.
    """
    known = F.col(key).isNotNull() & ~F.coalesce(F.col(key).isin(*no_key), F.lit(False)) & F.col(at).isNotNull()
    earlier = (Window.partitionBy(key).orderBy(local_micros(at))
               .rangeBetween(Window.unboundedPreceding, -1))
    latest = F.max(F.struct(at, value)).over(earlier)
    found = df.where(known).withColumn("_latest", latest)
    rest = df.where(~known).withColumn("_latest", F.lit(None).cast(found.schema["_latest"].dataType))
    return found.union(rest).withColumns({f"Prev{at}": F.col("_latest")[at], f"Prev{value}": F.col("_latest")[value]}).drop("_latest")
