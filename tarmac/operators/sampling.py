"""Repeatable sampling, train/test splits and cross-validation folds.

Spark's ``sample`` and ``randomSplit`` draw from per-partition random
streams, so the chosen rows change with partitioning. Here every decision
is a seeded hash of row content, which gives the same rows whatever the
partitioning or file layout, needs no sort, and runs map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.hashing import row_fingerprint, uniform_from_hash


def sample_rows(df: DataFrame, fraction: float = 0.9, seed: int = 42,
                chunk_size: int = 100_000) -> DataFrame:
    """Keep each row independently with probability ``fraction``; no replacement.

    Identical rows are indistinguishable, so each one is told apart by its
    copy number: rows are counted per distinct content (a partial aggregate,
    combined map-side), copy ``i`` of a row is kept when the seeded hash of
    (content, i) falls below ``fraction``, and the kept copies are emitted
    again. The result depends only on the seed and the multiset of rows.

    A row with more than ``chunk_size`` copies has its copy numbers cut into
    chunks that are shuffled apart before emission, so a group of copies
    holding a large share of the table is re-emitted by many tasks, not one.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    content = row_fingerprint(cols, seed)
    size = F.lit(chunk_size).cast("long")
    few = (counted.where(F.col("_copies") <= size)
           .withColumns({"_first": F.lit(1).cast("long"), "_last": F.col("_copies")}))
    many = (counted.where(F.col("_copies") > size)
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.floor((F.col("_copies") - 1) / size))))
            .repartition(F.xxhash64(content, F.col("_chunk")))
            .withColumns({"_first": F.col("_chunk") * size + 1,
                          "_last": F.least(F.col("_copies"), (F.col("_chunk") + 1) * size)})
            .drop("_chunk"))
    ranges = few.unionByName(many)
    kept = (ranges
            .withColumn("_copy", F.explode(F.sequence(F.col("_first"), F.col("_last"))))
            .where(uniform_from_hash(F.xxhash64(content, F.col("_copy"))) < F.lit(fraction)))
    return kept.select(*cols)


def assign_split(df: DataFrame, key_col: str, weights: Sequence[float] = (0.75, 0.25),
                 names: Sequence[str] = ("train", "test"), seed: int = 123,
                 part_col: str = "part") -> DataFrame:
    """Add ``part_col`` naming the part each row falls in, by seeded hash of its key.

    ``key_col`` must tell rows apart (e.g. a fingerprint of the raw line
    taken right after deduplication). Parts are disjoint and cover the input.
    """
    total = float(sum(weights))
    u = uniform_from_hash(F.xxhash64(F.lit(seed), F.col(key_col)))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds, names):
        expr = (F.when(u < F.lit(bound), F.lit(name)) if expr is None
                else expr.when(u < F.lit(bound), F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(part_col, expr)


def assign_folds(df: DataFrame, key_col: str, num_folds: int = 3, seed: int = 7,
                 fold_col: str = "fold") -> DataFrame:
    """Add an integer fold in [0, num_folds) drawn from a seeded hash of the key."""
    h = F.xxhash64(F.lit(seed), F.lit("fold"), F.col(key_col))
    return df.withColumn(fold_col, F.pmod(h, F.lit(num_folds)).cast("int"))


def with_row_key(df: DataFrame, cols: Sequence[str], key_col: str = "row_key",
                 seed: int = 0) -> DataFrame:
    """Add a 64-bit fingerprint of ``cols`` that identifies rows unique in them."""
    return df.withColumn(key_col, row_fingerprint(cols, seed))
