"""Removal of long lines that many documents share.

Lines are exploded and compared by key: the line with white space stripped at
both ends and A-Z lower-cased. Keys are counted as 128-bit fingerprints, so
only fingerprints and positions are grouped and joined; the texts themselves
move once, to be put together again from the lines that stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import stored
from tarmac.sources import read_table

MIN_CHARS = 40
MIN_DOCS = 5

_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _long_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, position and fingerprint (a, b) of every line whose key is long enough."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    return (lines.select("doc_id", "position", line_key(F.col("line")).alias("key"))
            .where(F.length("key") >= min_chars)
            .select("doc_id", "position", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")))


def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines that at least min_docs documents hold, except in the largest doc_id.

    Returns every column of documents with the remaining lines as text, and
    n_lines (before dropping) and n_dropped. Lines split at line feeds; keys
    shorter than min_chars characters are never dropped. A null or empty text
    is one empty line and becomes empty text. doc_id is expected to be unique
    and not null: rows that share an id count as one document and lose the same
    positions; rows without an id keep all their lines. Columns named n_lines or
    n_dropped in the input are replaced. An empty table gives no rows.

    The shared lines are stored first. There are few next to all lines, so that
    Spark can mostly send them to every task instead of moving the lines.
    """
    lines = _long_lines(documents, min_chars)
    shared = stored(lines.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
                    .where(F.col("docs") >= min_docs).select("a", "b", "keeper"), "shared-lines")
    dropped = (lines.join(shared, ["a", "b"]).where(F.col("doc_id") != F.col("keeper"))
               .groupBy("doc_id").agg(F.collect_set("position").alias("dropped")))
    text = F.coalesce("text", F.lit(""))
    rest = F.struct("doc_id", *(F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")))
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.array_join(F.transform(F.array_except(positions, "dropped"), lambda i: F.get("lines", i)), "\n")
    return (documents.select("doc_id", rest.alias("rest"), text.alias("text")).join(dropped, "doc_id", "left")
            .withColumn("lines", F.when(F.col("dropped").isNotNull(), F.split("text", "\n", -1)))
            .select(*(F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"rest.`{c}`")
                      for c in documents.columns if c not in ("n_lines", "n_dropped")),
                    (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def shared_line_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: its lines, how many are dropped, and the SHA-256 of what stays."""
    kept = drop_shared_lines(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
