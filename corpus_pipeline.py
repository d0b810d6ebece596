"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, table_dir) and returns what it keeps of docs;
``run`` writes every stage's result to the shared scratch folder and hands it
to the next, so a lost executor repeats one stage at most. Rows without a
doc_id take part: their own text decides in the first and the last stage, and
the stages that compare documents by id leave them as they are. Columns that
documents have besides doc_id, text and source pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import discard, stored
from tarmac.llm.decontamination import without_items
from tarmac.llm.jaccard_join import similar_groups
from tarmac.llm.line_dedup import drop_shared_lines
from tarmac.llm.line_quality import fit_line_model, judge_documents, labelled_lines
from tarmac.llm.mixing import mix
from tarmac.sources import read_table

#: Texts count as copies from this Jaccard similarity of their word shingles.
SIMILAR_WORDS, SIMILAR_PERCENT = 5, 80
#: Benchmark items of fewer characters, such as a single word, do not give a document away.
LEAK_CHARS = 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that pass the quality rules and hold enough content lines, each row judged by its own text; empty texts go."""
    model = fit_line_model(labelled_lines(docs, read_table(spark, table_dir, "labels")))
    return judge_documents(docs, model, whole_rows=True)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; n_chars follows the text, and a null text becomes empty."""
    return drop_shared_lines(docs).selectExpr(*("length(text) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """The row with the longest text of each doc_id, and all rows without one."""
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    longest = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
               .agg(F.max_by(row, F.struct(F.length("text"), F.col("text"))).alias("row")).select("row.*"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(stored(longest, "longest-rows"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts, and all rows without an id.

    Of rows that share an id, the one with the longest text counts. Texts without words have no copies.
    """
    docs = one_row_per_id(docs)
    groups = similar_groups(docs, shingle_words=SIMILAR_WORDS, percent=SIMILAR_PERCENT)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without benchmark items of some length in their text; empty texts stay."""
    return without_items(docs, read_table(spark, table_dir, "benchmark"), least_chars=LEAK_CHARS)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The documents of the mix, with taken: the words to draw from each, repeats counted; empty texts go."""
    return mix(docs, whole_rows=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, table_dir, "documents")
    before: list[str] = []
    for name, stage in STAGES:
        written: list[str] = []
        docs = stored(stage(spark, docs, table_dir), name.replace(" ", "-"), written)
        discard(spark, before)
        before = written
    return docs
