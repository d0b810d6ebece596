"""Hard negatives for contrastive training: vectors of other labels that score just below a positive.

Vectors are compared by exact integer inner products. Candidates' components
are made non-negative by a bias and packed, several candidates side by side,
into the fields of one wide integer; multiplying it once by an anchor's
component and summing over the components gives all their products, which the
fields, wide enough for the largest sum, keep apart. Where the wide integer
fits the 53 bits that a double holds exactly, the sums are one matrix product.

Rows lie in blocks of bounded size, and anchors meet them block by block: first
the blocks that hold their own label, for the positives, then all, for the
negatives. A label lies in as many blocks as its size needs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.components import stored
from tarmac.sources import read_table

#: Components count in steps of 1 / SCALE.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Negatives score between these shares of the positive's score, in percent.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Rows of a block, at least (so that small tables use all cores) and about, and anchors that meet a block at once.
LEAST_ROWS = 512
BLOCK_ROWS = 32768
BLOCK_ANCHORS = 8192
#: Scores held at once while anchors are compared with a block.
TILE_SCORES = 1 << 21

FOUND = "anchor long, anchor_id long, positive_rank int, positive_id long, positive_score long, negative_id long, negative_score long"


def packed_scores(candidates: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, one row per anchor and one column per candidate.

    int64 where every sum stays below 2 ** 46, Python integers beyond.
    """
    n, length = candidates.shape
    if not length:
        return np.zeros((len(anchors), n), np.int64)
    low, bias = int(candidates.min()), int(anchors.min())
    width = max(1, (length * (int(candidates.max()) - low) * (int(anchors.max()) - bias)).bit_length())
    fields, kind = (53 // width, np.int64) if width <= 46 else (64, object)
    candidates, anchors = candidates.astype(kind), anchors.astype(kind)
    side = -(-n // fields)
    wide = np.zeros((side, length), kind)
    for k in range(fields):
        part = candidates[k * side: (k + 1) * side] - low
        wide[: len(part)] += part << k * width
    factor = np.float64 if kind is np.int64 else object
    sums = (anchors - bias).astype(factor) @ wide.astype(factor).T
    sums = sums.astype(kind)
    scores = np.concatenate([sums >> k * width & (1 << width) - 1 for k in range(fields)], 1)[:, :n]
    return scores + bias * candidates.sum(1) + (low * anchors.sum(1) - length * low * bias)[:, None]


def _matrix(column: pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), length), np.int64)
    out[np.arange(length) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _ranked(block: pa.Table, anchors: pa.Table):
    """Tiles of anchors with their keys: score and place in one number, so that keys order candidates.

    Of equal scores, the smaller vec_id has the greater key.
    """
    length = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (block, anchors))
    vectors, n = _matrix(block.column("vector"), length), block.num_rows
    tile = max(1, TILE_SCORES // n)
    for start in range(0, anchors.num_rows, tile):
        part = anchors.slice(start, tile)
        yield part, packed_scores(vectors, _matrix(part.column("vector"), length)) * n + np.arange(n)[::-1]


def _only(keys: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, int]:
    """The keys in ascending order, invalid ones as the number returned, which is below all others."""
    below = int(keys.min()) - 1
    keys[~valid] = below
    return np.sort(keys, axis=1), below


def _positives(count: int):
    """The best rows of the anchors' own labels in one block."""

    def best(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and anchors.num_rows:
            block = block.sort_by("vec_id")
            n, ids = block.num_rows, block.column("vec_id").to_numpy()
            rows, labels = block.column("row").to_numpy(), block.column("label").to_numpy()
            for part, keys in _ranked(block, anchors):
                own, label = part.column("row").to_numpy()[:, None], part.column("label").to_numpy()[:, None]
                keys, below = _only(keys, (labels == label) & (rows != own))
                for anchor, line in zip(own[:, 0].tolist(), keys[:, -count:].tolist()):
                    found += [(anchor, key // n, int(ids[n - 1 - key % n])) for key in line if key != below]
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["row", "score", "id"])

    return best


def _negatives(count: int, least: int, most: int):
    """The best rows of other labels in one block that lie in the range of each positive."""

    def best(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and anchors.num_rows:
            block = block.sort_by("vec_id")
            n, ids, labels = block.num_rows, block.column("vec_id").to_numpy(), block.column("label").to_numpy()
            for part, keys in _ranked(block, anchors):
                keys, below = _only(keys, labels != part.column("label").to_numpy()[:, None])
                columns = (part.column(c).to_pylist() for c in ("row", "vec_id", "positives"))
                for line, anchor, anchor_id, positives in zip(keys, *columns):
                    for positive in positives:
                        score = positive["score"]
                        end = np.searchsorted(line, (most * score // 100 + 1) * n)
                        for key in line[max(0, end - count): end].tolist():
                            if key != below and 100 * (key // n) >= least * score:
                                found.append((anchor, anchor_id, positive["place"], positive["id"], score, int(ids[n - 1 - key % n]), key // n))
        types = [pa.int32() if k == 2 else pa.int64() for k in range(7)]
        return pa.table([pa.array([f[k] for f in found], types[k]) for k in range(7)], [c.split()[0] for c in FOUND.split(", ")])

    return best


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE,
                   block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives of every anchor and each of its positives, best first.

    vectors has vec_id, embedding and label; is_anchor is a condition on its
    rows. Positives are the anchor's best other rows of its label; negatives are
    rows of other labels whose score lies within the given shares of the
    positive's. Equal scores go by smaller vec_id. Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score,
    positive_rank.

    Rows without vec_id, label or embedding, or with a null or non-finite
    component, take no part. Repeated rows count as rows of their own, also as
    anchors. Shorter vectors count as ending in zeros. Anchors without positives,
    and positives without negatives in range, give no rows. Scores must fit 64
    bits. Other columns are ignored; an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"),
                F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "vectors")
    size = (rows.groupBy("label").agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"))
            .agg(F.sum("n").alias("n"), F.max("n").alias("largest"), F.sum("anchors").alias("anchors")).first())
    n, cores = size.n or 1, vectors.sparkSession.sparkContext.defaultParallelism
    blocks, teams = max(-(-n // block_rows), min(4 * cores, n // LEAST_ROWS)), -(-(size.anchors or 1) // block_anchors)
    parts = -(-2 * (size.largest or 1) * blocks // n)

    def block_of(part: Column) -> Column:
        return F.pmod(F.xxhash64("label", part), F.lit(blocks))

    # Both sides of a cogroup need keys of one type: equal numbers of other types hash apart.
    every_team = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(teams - 1).cast("long")))
    candidates = (rows.withColumn("block", block_of(F.pmod(F.xxhash64("row"), F.lit(parts)))).withColumn("team", every_team)
                  .select("block", "team", "row", "vec_id", "label", "vector").groupBy("block", "team"))
    anchors = rows.where("is_anchor").toDF(*rows.columns).withColumn("team", F.pmod(F.xxhash64("row"), F.lit(teams)))

    own_blocks = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: block_of(p.cast("long"))))
    own = anchors.select(F.explode(own_blocks).alias("block"), "team", "row", "label", "vector").groupBy("block", "team")
    best = candidates.cogroup(own).applyInArrow(_positives(positives), "row long, score long, id long")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    best = (best.withColumn("place", place).where(F.col("place") <= positives)
            .groupBy("row").agg(F.collect_list(F.struct("place", "id", "score")).alias("positives")))

    others = (anchors.join(best, "row").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
              .select("block", "team", "row", "vec_id", "label", "vector", "positives").groupBy("block", "team"))
    found = candidates.cogroup(others).applyInArrow(_negatives(negatives, least_percent, most_percent), FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive_rank").orderBy(F.desc("negative_score"), "negative_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank"))


def mined_negatives(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vec_id of embeddings, with every seventh label moved on by one.

    The moved labels stand for the noise of labels in use.
    """
    vectors = read_table(spark, table_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
