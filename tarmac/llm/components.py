"""Connected components of large graphs by repeated contraction.

In each round every node moves to the neighbour (or itself) that ranks lowest
under a hash that changes by round, and the graph shrinks to the nodes moved
to. Grouping is by aggregates with partial sums and by joins that Spark can
split, so a hub with a third of all edges is no single task's work. Each
round's moves are written to the shared scratch folder, which also cuts the
lineage, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.workspace import remove_scratch, scratch_dir


def stored(df: DataFrame, purpose: str, passing: list[str] | None = None) -> DataFrame:
    """Write a table to the shared scratch folder and read it back; its folder is added to passing."""
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    if passing is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, passing: list[str]) -> None:
    """Delete tables that ``stored`` wrote, once nothing reads them any more."""
    while passing:
        remove_scratch(spark, passing.pop())


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root for every node of the edges (columns a and b, of one type).

    Nodes reachable from each other, and only those, share a root, which is one
    of them. Direction, repeats and self loops do not matter; rows with a null
    end are ignored. No edges give no rows.
    """
    edges = edges.where("a is not null and b is not null").select("a", "b")
    passing: list[str] = []
    links = stored(edges.union(edges.select("b", "a")).distinct(), "links", passing)
    moves = []
    while not links.isEmpty():
        rank = F.xxhash64(F.lit(len(moves)), "b")
        lowest = links.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), F.col("b"))).alias("best"))
        own = F.struct(F.xxhash64(F.lit(len(moves)), "a").alias("rank"), F.col("a").alias("b"))
        step = stored(lowest.select(F.col("a").alias("node"), F.least("best", own)["b"].alias("root")), "moves", passing)
        moves.append(step)
        links = stored(
            links.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b").where("x <> y")
            .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links", passing)
    if not moves:
        return links.toDF("node", "root")
    roots = moves.pop()
    while moves:
        later = roots.toDF("root", "last")
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    roots = stored(roots, "roots")
    discard(roots.sparkSession, passing)
    return roots
