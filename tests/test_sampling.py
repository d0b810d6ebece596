"""Repeatable sampling and splitting, independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tarmac.operators.sampling import assign_folds, assign_split, sample_rows, with_row_key


def test_split_is_disjoint_covering_and_partition_independent(spark):
    df = with_row_key(spark.range(5000).withColumn("v", F.col("id") % 7), ["id", "v"])
    one = assign_split(df.repartition(1), "row_key").select("id", "part")
    four = assign_split(df.repartition(4), "row_key").select("id", "part")
    a = {r.id: r.part for r in one.collect()}
    b = {r.id: r.part for r in four.collect()}
    assert a == b and len(a) == 5000
    n_train = sum(1 for p in a.values() if p == "train")
    assert abs(n_train - 3750) <= 3 * math.sqrt(0.1875 * 5000) + 1


def test_folds_cover_three_values(spark):
    df = with_row_key(spark.range(3000), ["id"])
    folds = {r.fold for r in assign_folds(df, "row_key").select("fold").distinct().collect()}
    assert folds == {0, 1, 2}


def test_sample_keeps_copies_independently(spark):
    # 4000 identical rows: copies must still be kept one by one, not all or none.
    df = spark.range(4000).select(F.lit(1).alias("x"))
    n = sample_rows(df, 0.9, 42).count()
    assert abs(n - 3600) <= 3 * math.sqrt(0.09 * 4000) + 1


def test_hot_copies_are_emitted_in_chunks_with_the_same_result(spark):
    # One made-up row repeated 4000 times plus distinct rows: chunked and unchunked agree.
    df = spark.range(4000).select(F.lit(1).alias("x")).unionByName(
        spark.range(500).select((F.col("id") + 2).alias("x")))
    whole = sorted(r.x for r in sample_rows(df, 0.9, 42).collect())
    chunked = sorted(r.x for r in sample_rows(df, 0.9, 42, chunk_size=97).collect())
    assert whole == chunked


def test_sample_is_repeatable_and_without_replacement(spark):
    df = spark.range(3000).select((F.col("id") % 500).alias("x"))
    a = sorted(r.x for r in sample_rows(df.repartition(3), 0.9, 42).collect())
    b = sorted(r.x for r in sample_rows(df.repartition(5), 0.9, 42).collect())
    assert a == b
    from collections import Counter
    assert all(c <= 6 for c in Counter(a).values())
