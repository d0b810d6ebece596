"""Stages of the corpus pipeline on a few rows."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, source string"


def numbered(word: str, n: int = 100, changed: tuple[int, ...] = ()) -> str:
    return " ".join(f"other{k}" if k in changed else f"{word}{k}" for k in range(n))


def test_near_copies_from_four_fifths_similarity_are_dropped(spark):
    # Two changed words of 100 leave 86 of 106 runs of five words in common, but under 85% of the runs of four.
    docs = spark.createDataFrame([(1, numbered("a"), None), (2, numbered("a", changed=(30, 60)), None),
                                  (3, numbered("a", changed=(20, 40, 60, 80)), None)], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_rows_without_an_id_pass_every_stage(spark, tmp_path):
    good = [numbered(word) + "." for word in ("house", "stone", "tree")]
    docs = spark.createDataFrame([(None, good[0], "a"), (None, good[1], "a"), (None, "short", "a"), (1, good[2], "a")], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.text for r in mixed) == good


def test_repeated_ids_leave_one_row_and_are_not_multiplied(spark):
    docs = spark.createDataFrame([(1, numbered("a"), "x"), (1, numbered("a"), "x"), (1, numbered("a", 90), "x"), (2, numbered("b"), "x")], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, numbered("a"), "x"), (2, numbered("b"), "x")]
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len(mixed) == 4 and sum(r.taken for r in mixed) == 400
