"""Mixing sources to target weights with whole blocks of words.

Every source gets a target: its weight's share of all words, but at most a
fixed number of passes over its own. Targets become whole blocks by
Sainte-Lague apportionment: blocks go one by one to the highest quotient
votes / (2 * blocks so far + 1), first among sources, then among each source's
shards. A shard's documents stand in seeded order, and its blocks are taken
from the front, and around again if they exceed one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.components import stored
from tarmac.llm.words import Texts, slices
from tarmac.sources import read_table

BLOCK_WORDS = 50
MAX_PASSES = 3
#: Documents of a shard, about.
SHARD_DOCS = 2000
SEED = 17


def apportion(rows: DataFrame, within: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """Deal whole seats in proportion to votes by highest quotients votes / (2 n + 1).

    Returns within, key and blocks. seats is the same in all rows of a group
    (equal values of the columns within); key is unique there, and decides
    ties. The dealing is not played through: rounding votes scaled to seats -+
    half the number of rows gives each row's least and greatest possible
    result, and only the quotients between them are ranked. A group without
    votes gets no seats.
    """
    group = Window.partitionBy(*within)
    total, n_rows = F.sum(votes).over(group), F.count("*").over(group)

    def share(of: F.Column) -> F.Column:
        return F.when(total > 0, F.round(F.greatest(of, F.lit(0)) * F.col(votes) / total)).otherwise(0).cast("long")

    ranged = (rows.withColumns({"_low": share(F.col(seats) - n_rows / 2 - 1), "_high": share(F.col(seats) + n_rows / 2 + 1)})
              .withColumn("_sure", F.sum("_low").over(group))
              .withColumn("_n", F.explode(F.sequence(F.col("_low") - 1, F.col("_high") - 1))))
    is_open = F.col("_n") >= F.col("_low")
    rank = F.row_number().over(group.orderBy(is_open.desc(), (F.col(votes) / (2 * F.col("_n") + 1)).desc(), key, "_n"))
    won = F.when(~is_open, F.col("_low")).when(F.col("_rank") <= F.col(seats) - F.col("_sure"), 1).otherwise(0)
    return ranged.withColumn("_rank", rank).groupBy(*within, key).agg(F.sum(won).alias("blocks"))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = MAX_PASSES) -> DataFrame:
    """Add target to a table of one row per source with its source_size in words.

    Sources in the order of their names, null last, take the weights in turn.
    Targets share the words of all sources by weight; none exceeds max_passes
    times its source's size, and what that cuts off is shared by the others.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights))
    full = F.col("_most") / F.col("_weight")
    before = everything.orderBy("_full", "_weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    level = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0)))
    # With the sources that fill up first set aside, the rest share one level of words per weight.
    return (sources.withColumn("_weight", weight).withColumn("_most", (max_passes * F.col("source_size")).cast("double"))
            .withColumn("_full", full).withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything))
            .withColumn("target", F.least("_most", F.col("_weight") * F.coalesce("_level", "_full")))
            .drop("_weight", "_most", "_full", "_level"))


def _sizes(text: str, carried: list[str]):
    """Rows of the carried columns and size, the words of the text column."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = Texts(part.column(text))
                sizes = np.diff(np.searchsorted(texts.word_starts(), texts.bounds)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*map(part.column, carried), pa.array(sizes)], [*carried, "size"])

    return rows


def _measured(rows: DataFrame, text: str, carried: list[str]) -> DataFrame:
    return rows.mapInArrow(_sizes(text, carried), StructType([*rows.select(carried).schema, StructField("size", LongType())]))


def shard_cuts(placed: DataFrame, quotas: DataFrame, max_passes: int, block_words: int) -> DataFrame:
    """Per shard: whole passes, and where in its seeded order the last, partial pass ends.

    The documents before cut belong to that pass, and those at cut with part of
    their words. These are several (same) only if they share an id or a text.
    """
    units = placed.groupBy("source", "shard", "order").agg(F.sum("size").alias("unit"), F.count("*").alias("same"))
    shard = Window.partitionBy("source", "shard")
    up_to = shard.orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    laid = units.withColumns({"all": F.sum("unit").over(shard), "before": F.sum("unit").over(up_to) - F.col("unit")})
    words = F.least(F.col("blocks") * block_words, max_passes * F.col("all"))
    passes = F.floor(words / F.nullif("all", F.lit(0)))
    part = words - passes * F.col("all") - F.col("before")
    return (laid.join(quotas, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("t")))
            .select("s", "t", passes.alias("passes"), F.col("order").alias("cut"), part.alias("part"), "unit", "same").where("part >= 0 and part < unit"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = MAX_PASSES,
        block_words: int = BLOCK_WORDS, seed: int = SEED, whole_rows: bool = False) -> DataFrame:
    """How many words of every document the mix takes; one row per input row.

    Columns: doc_id, size (words of the text), source_size, target (its
    source's), taken (words taken, repeats counted; at most max_passes times
    size). A null or empty text has size 0 and is never taken; a null source is
    a source of its own. The choice depends on seed, ids and sizes only; a row
    without an id goes by its text. Columns other than doc_id, source and text
    are ignored, and an empty table gives no rows. With whole_rows, the result
    is instead the rows of documents of which the mix takes words, with all
    their columns and taken, which replaces a column of that name.

    Only ids and sizes are sorted. Texts are read once more at the end, to be
    matched with a row per shard.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    sizes = stored(_measured(documents.select("doc_id", "source", key.alias("key"), "text"), "text", ["doc_id", "source", "key"]), "sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, max_passes)
    sources = (sources.withColumn("seats", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long"))
               .withColumn("all", F.lit(0)))
    blocks = apportion(sources, ["all"], "source", "target", "seats").select(F.col("source").alias("s"), "blocks")
    sources = stored(sources.join(blocks, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), "source_size", "target", F.col("blocks").alias("source_blocks"),
        F.ceil(F.col("docs") / SHARD_DOCS).alias("shards")), "targets")

    def place(rows: DataFrame) -> DataFrame:
        return (rows.join(sources, F.col("source").eqNullSafe(F.col("s"))).drop("s")
                .withColumns({"shard": F.pmod(F.xxhash64(F.lit(seed + 1), "key"), "shards"), "order": F.xxhash64(F.lit(seed), "key")}))

    placed = place(sizes)
    shards = placed.groupBy("source", "shard", "source_blocks").agg(F.sum("size").cast("double").alias("votes"))
    quotas = apportion(shards, ["source", "source_blocks"], "shard", "votes", "source_blocks").select(
        F.col("source").alias("s"), F.col("shard").alias("t"), "blocks")
    cuts = stored(shard_cuts(placed, quotas, max_passes, block_words), "cuts")

    last = (F.when(F.col("order") < F.col("cut"), F.col("size"))
            .when(F.col("order") == F.col("cut"), F.greatest(F.lit(0), F.least("size", F.col("part") - F.col("earlier")))).otherwise(0))
    taken = F.coalesce(F.col("passes") * F.col("size") + last, F.lit(0)).cast("long").alias("taken")
    several = not cuts.where("same > 1 and part > 0").isEmpty()

    def take(rows: DataFrame) -> DataFrame:
        rows = rows.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("t")), "left")
        if not several:
            return rows.withColumn("earlier", F.lit(0))
        at_cut = F.coalesce((F.col("order") == F.col("cut")) & (F.col("same") > 1), F.lit(False))
        earlier = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("size").rowsBetween(Window.unboundedPreceding, -1))
        return (rows.where(~at_cut).withColumn("earlier", F.lit(0).cast("long"))
                .union(rows.where(at_cut).withColumn("earlier", F.coalesce(earlier, F.lit(0)))))

    if not whole_rows:
        return take(placed).select("doc_id", "size", "source_size", "target", taken)
    # Numbered names, so that no column of documents meets one of the mix's own.
    names = {c: f"c{k}" for k, c in enumerate(documents.columns)}
    rows = documents.select(key.alias("key"), F.col("source"), *(F.col(f"`{c}`").alias(name) for c, name in names.items()))
    mixed = take(place(_measured(rows, names["text"], rows.columns)))
    return mixed.select(*(F.col(name).alias(c) for c, name in names.items() if c != "taken"), taken).where("taken > 0")


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """The mix of all rows of documents."""
    return mix(read_table(spark, table_dir, "documents"))
