"""Profiling operators: shapes, null and distinct profiles, correlations.

Column profiles are one aggregate over the table (many aggregate
expressions, one scan) turned from one wide row into one row per column
with ``inline``. Distinct counts pair each value with its column name and
deduplicate the pairs in one shuffle. Correlations reduce the table to
exact co-moment sums per null pattern in one pass. Every aggregate here is
algebraic or a fixed-size sketch, so Spark combines it map-side and the
final merge sees one partial row per task and group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, LongType, NumericType, StringType

from tarmac.functions.parsing import is_missing_text, lenient_int


def _unpivot(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    return one_row.select(F.inline(F.array(*structs)))


def type_name(dtype) -> str:
    """Simple type name as Spark prints it: int, bigint, string, timestamp_ntz."""
    return dtype.simpleString()


def numeric_columns(df: DataFrame, kinds=(IntegerType, LongType)) -> list[str]:
    """Names of the integer columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: column_name, ordinal, data_type, n_rows, n_cols."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    return _unpivot(counted, [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col("_n").alias("n_rows"),
            F.lit(len(fields)).alias("n_cols"),
        )
        for i, f in enumerate(fields)
    ])


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: has_null, n_null, null_frac, n_non_null (one pass)."""
    cols = df.columns
    counted = df.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count(F.col(c)).alias(f"_v{i}") for i, c in enumerate(cols)])
    rows = _unpivot(counted, [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_n") - F.col(f"_v{i}")).alias("n_null"),
            F.col(f"_v{i}").alias("n_non_null"),
        )
        for i, c in enumerate(cols)
    ])
    return rows.select(
        "column_name",
        (F.col("n_null") > 0).alias("has_null"),
        "n_null",
        F.try_divide(F.col("n_null").cast("double"),
                     (F.col("n_null") + F.col("n_non_null")).cast("double")).alias("null_frac"),
        "n_non_null",
    )


def sparse_column_report(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per column: n_rows, n_null, null_frac and whether null_frac > threshold."""
    cols = df.columns
    counted = df.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    rows = _unpivot(counted, [
        F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("n_rows"),
                 F.col(f"_z{i}").alias("n_null"))
        for i, c in enumerate(cols)
    ])
    frac = F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double"))
    return rows.select(
        "column_name", "n_rows", "n_null", frac.alias("null_frac"),
        F.coalesce(frac > F.lit(threshold), F.lit(False)).alias("dropped"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Drop the columns whose null share is strictly above ``threshold``.

    Runs the one-pass report and collects it; it has one row per column.
    """
    report = sparse_column_report(df, threshold).where("dropped").select("column_name").collect()
    return df.drop(*[r.column_name for r in report])


def find_sparse_rows(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Rows whose share of null fields is strictly above ``threshold``, plus n_null."""
    cols = df.columns
    n_null = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).cast("int")
    return (df.withColumn("n_null", n_null)
            .where(F.col("n_null").cast("double") / F.lit(float(len(cols))) > F.lit(threshold)))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct values per column, a null counting as one value.

    Values are paired with their column name and deduplicated in one
    shuffle; repeated values are merged map-side, so a dominant value does
    not overload a task. Values are compared in their text form, which is
    exact for integers, text and timestamps.
    """
    cols = df.columns
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ])))
    distinct = pairs.distinct()
    return _every_column(df, distinct.groupBy("column_name").agg(
        (F.count("value") + F.max(F.col("value").isNull().cast("long"))).alias("n_distinct")))


def _every_column(df: DataFrame, counts: DataFrame) -> DataFrame:
    """The counts with a 0 for columns that have none, as all have in an empty table."""
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct")))


def distinct_counts_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per column (null counts as one value).

    Values are paired with their column name and each column keeps one
    fixed-size sketch, merged map-side; no value is shuffled, only sketches.
    ``rsd`` is the relative standard deviation of the estimate.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns
    ])))
    return _every_column(df, pairs.groupBy("column_name").agg(
        (F.approx_count_distinct("value", rsd)
         + F.max(F.col("value").isNull().cast("long"))).alias("n_distinct")))


def null_attribution(df: DataFrame, predicate: Column) -> DataFrame:
    """Per column: its nulls, its nulls where ``predicate`` holds, and their share."""
    cols = df.columns
    p = F.coalesce(predicate, F.lit(False))
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)],
                     *[F.count_if(F.col(c).isNull() & p).alias(f"_p{i}") for i, c in enumerate(cols)])
    rows = _unpivot(counted, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").alias("n_null"),
                 F.col(f"_p{i}").alias("n_null_cancelled"))
        for i, c in enumerate(cols)
    ])
    return rows.withColumn("share", F.try_divide(F.col("n_null_cancelled").cast("double"),
                                                 F.col("n_null").cast("double")))


def subset_has_no_label(df: DataFrame, predicate: Column, label: str) -> DataFrame:
    """One row: rows matching ``predicate``, those with a label, and whether none has one."""
    p = F.coalesce(predicate, F.lit(False))
    return (df.agg(F.count_if(p).alias("n_cancelled"),
                   F.count_if(p & F.col(label).isNotNull()).alias("n_cancelled_with_label"))
            .withColumn("holds", F.col("n_cancelled_with_label") == 0))


def pair_moment_sums(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact co-moment sums of ``cols`` per null pattern, and per value of ``by``.

    One row per null pattern (``mask``, bit i set when ``cols[i]`` is null)
    with the row count ``n``, the sum ``s{i}`` of each column and the sum
    ``p{i}_{j}`` (i <= j) of each product. Products of 32-bit integers are
    summed within a task as their upper and lower halves, which cannot overflow,
    and put together as decimals; wider integers are summed as decimals
    throughout, so the totals are exact. Floating-point columns are summed as
    doubles. Both levels are plain sums: one row per record, combined map-side,
    and the result has at most 2^len(cols) rows per group (in practice a handful).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exact = all(isinstance(types[c], IntegralType) for c in cols)
    halves = exact and not any(isinstance(types[c], LongType) for c in cols)
    kind = "long" if halves else "decimal(19,0)" if exact else "double"
    merge = "decimal(38,0)" if exact else "double"
    mask = sum((F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(cols)),
               F.lit(0))
    sums = {"n": F.lit(1).cast("long"), **{f"s{i}": F.col(c).cast(kind) for i, c in enumerate(cols)}}
    products = {f"p{i}_{j}": F.col(a).cast(kind) * F.col(cols[j]).cast(kind)
                for i, a in enumerate(cols) for j in range(i, len(cols))}
    if halves:
        upper = {f"{name}_upper": F.shiftright(product, 32) for name, product in products.items()}
        parts = {**sums, **upper, **{name: product.bitwiseAND(F.lit(0xFFFFFFFF)) for name, product in products.items()}}
    else:
        parts = {**sums, **products}
    per_task = df.groupBy(*by, mask.alias("mask"), F.spark_partition_id().alias("task")).agg(
        *[F.sum(value).alias(name) for name, value in parts.items()])

    def whole(name: str) -> Column:
        total = F.sum(F.col(name).cast(merge))
        if halves and name in products:
            total += F.sum(F.col(f"{name}_upper").cast(merge)) * F.lit(1 << 32).cast("decimal(10,0)")
        return total.cast(merge).alias(name)

    return per_task.groupBy(*by, "mask").agg(*[whole(name) for name in [*sums, *products]])


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation of each (a, b) pair over rows where both are non-null.

    The table is reduced to exact co-moment sums per null pattern in one
    distributed pass (``pair_moment_sums``); a pair's moments add up the
    patterns where both of its columns are present. That small table is
    combined on the driver with exact integer arithmetic for integer
    columns, so a constant column has a variance of exactly 0 and gives a
    null correlation, never an error; fewer than two rows give null too.
    One row per requested pair: pair_index, col_a, col_b, corr.
    """
    cols = sorted({c for p in pairs for c in p}, key=lambda c: df.columns.index(c))
    pos = {c: i for i, c in enumerate(cols)}
    patterns = [r.asDict() for r in pair_moment_sums(df, cols).collect()]

    def num(v):
        if v is None:
            return 0
        return int(v) if hasattr(v, "as_integer_ratio") and not isinstance(v, float) else v

    out = []
    for k, (a, b) in enumerate(pairs):
        i, j = pos[a], pos[b]
        lo, hi = min(i, j), max(i, j)
        n = sa = sb = saa = sbb = sab = 0
        for r in patterns:
            if r["mask"] & ((1 << i) | (1 << j)):
                continue
            n += num(r["n"])
            sa += num(r[f"s{i}"])
            sb += num(r[f"s{j}"])
            saa += num(r[f"p{i}_{i}"])
            sbb += num(r[f"p{j}_{j}"])
            sab += num(r[f"p{lo}_{hi}"])
        var_a = n * saa - sa * sa
        var_b = n * sbb - sb * sb
        cov = n * sab - sa * sb
        if a == b:
            corr = 1.0 if var_a > 0 else None
        elif var_a > 0 and var_b > 0:
            corr = float(cov) / math.sqrt(float(var_a) * float(var_b))
            corr = max(-1.0, min(1.0, corr))
        else:
            corr = None
        out.append((k, a, b, corr))
    schema = "pair_index int, col_a string, col_b string, corr double"
    return df.sparkSession.createDataFrame(out, schema)


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns.

    Nulls are dropped pair by pair. Each unordered pair is computed once and
    written both ways; the diagonal is 1.0 unless the column is constant.
    """
    cols = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    pairs = [(a, cols[j]) for i, a in enumerate(cols) for j in range(i, len(cols))]
    half = pair_correlations(df, pairs)
    mirrored = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return half.select("col_a", "col_b", "corr").unionByName(mirrored)


def target_correlations(df: DataFrame, target: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Each numeric column's correlation with ``target``, ranked ascending, nulls last.

    Ties rank by column name. The ranking window sees one row per column.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    rows = pair_correlations(df, [(c, target) for c in cols]).select(
        F.col("col_a").alias("column_name"), "corr")
    order = Window.orderBy(F.col("corr").asc_nulls_last(), F.col("column_name").asc())
    return rows.withColumn("rank", F.row_number().over(order))


def correlation_compare(processed: DataFrame, full: DataFrame) -> DataFrame:
    """Align two correlation rankings by column name: processed, full, diff.

    Both inputs have one row per column, so the join is of schema-sized tables.
    """
    p = processed.select("column_name", F.col("corr").alias("processed"))
    f = full.select("column_name", F.col("corr").alias("full"))
    return (p.join(f, "column_name", "left")
            .withColumn("diff", F.col("full") - F.col("processed")))


def split_columns_by_type(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two projections of the same rows: the text columns and all the others."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    other = [f.name for f in df.schema.fields if not isinstance(f.dataType, StringType)]
    return df.select(*text), df.select(*other)


def split_columns_report(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, side ('text' or 'other'), n_rows."""
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    return _unpivot(counted, [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.lit("text" if isinstance(f.dataType, StringType) else "other").alias("side"),
            F.col("_n").alias("n_rows"),
        )
        for f in df.schema.fields
    ])


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column; ties go to the smallest value.

    (column_name, value) pairs are counted in one shuffle with map-side
    combining; picking each column's winner is a min over structs, which is
    also combined map-side, so no group is ever gathered in one task.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ]))).where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("best"))
    return best.select("column_name", F.col("best.value").alias("mode"),
                       (-F.col("best.neg_n")).alias("n_rows"))


def impute_most_frequent(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill each text column's nulls with its most frequent value.

    The modes are one value per column, so they are collected and applied
    as literals; a column without any value stays null.
    """
    cols = list(cols) if cols is not None else text_columns(df)
    modes = {r.column_name: r.mode for r in column_modes(df, cols).collect()}
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType))
        for c in cols if modes.get(c) is not None
    })


def null_profile_by_file(raw: DataFrame, file_col: str, cols: Sequence[str],
                         integer_cols: Sequence[str], marker: str = "NA") -> DataFrame:
    """Per landed file and column: rows, missing values and unreadable integers.

    Missing is null or the ``marker`` text; unreadable (integer columns
    only) is neither missing nor readable under the landed-file integer
    rule. One grouped aggregate keyed by file; all counts combine map-side,
    so a file holding most of the rows costs no more than any other.
    """
    ints = set(integer_cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        missing = is_missing_text(c, marker)
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
        if c in ints:
            aggs.append(F.count_if(~missing & lenient_int(c).isNull()).alias(f"_u{i}"))
    grouped = raw.groupBy(file_col).agg(*aggs)
    return grouped.select(F.col(file_col).alias("src_file"), F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_n").alias("n_rows"),
            F.col(f"_m{i}").alias("n_missing"),
            (F.col(f"_u{i}") if c in ints else F.lit(None).cast("long")).alias("n_unreadable"),
        )
        for i, c in enumerate(cols)
    ])))


def text_variants(df: DataFrame, col: str) -> DataFrame:
    """Spellings of a text column that differ only by case or surrounding spaces.

    One row per spelling whose normalised value (trimmed, upper-cased) is
    written more than one way: normalized, spelling, n_rows (rows with that
    spelling) and n_spellings (ways the normalised value is written).
    Spellings are counted in one grouped aggregate, combined map-side; the
    window that counts spellings per normalised value sees one row per
    spelling.
    """
    spelled = (df.where(F.col(col).isNotNull())
               .groupBy(F.col(col).alias("spelling")).agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumn("normalized", F.upper(F.trim(F.col("spelling")))))
    counted = spelled.withColumn(
        "n_spellings", F.count(F.lit(1)).over(Window.partitionBy("normalized")))
    return (counted.where(F.col("n_spellings") > 1)
            .select("normalized", "spelling", "n_rows", "n_spellings"))


def unreadable_rows(raw: DataFrame, integer_cols: Sequence[str], marker: str = "NA") -> DataFrame:
    """Rows with a value that is neither missing nor readable as an integer.

    All columns stay as they are; unreadable_columns names the faulty ones, in
    table order, separated by commas.
    """
    names = [F.when(~is_missing_text(c, marker) & lenient_int(c).isNull(), c) for c in raw.columns if c in set(integer_cols)]
    return raw.withColumn("unreadable_columns", F.concat_ws(",", *names)).where("unreadable_columns <> ''")
