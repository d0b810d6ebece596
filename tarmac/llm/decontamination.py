"""Finding benchmark items inside documents, exact or with a few characters changed.

An item may differ from the passage by an error budget, a share of its length.
Cut into one piece more than the budget allows errors, at least one piece must
appear unchanged (the pigeonhole principle). One automaton finds all pieces of
all items in a text; around each hit, bit-parallel edit distance (Myers)
decides whether the whole item is there within its budget.

Texts and items are compared in lower case with runs of white space as one
space. Short items, which a few errors could turn into other words, must appear
unchanged and as whole words. Spark deals the items into blocks of bounded size
in the shared folder, where the searching tasks read them, so a large benchmark
costs more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import slices
from tarmac.sources import read_table, scratch_dir

#: Changed, missing or added characters allowed, per 100 characters of an item.
ERROR_PERCENT = 7
#: Shorter items must match exactly, as whole words.
EXACT_CHARS = 40
#: Characters of items searched in one pass over the documents, about.
BLOCK_CHARS = 4_000_000

SCHEMA = "doc_id long, item_id long, distance long, match_end long, item_chars long"


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into budget + 1 pieces of nearly equal length, each with its place."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for place, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << place
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The least edit distance between an item and any part of text, and where that part ends."""
    full, last = (1 << length) - 1, 1 << length - 1
    plus, minus, score = full, 0, length
    best, end = length, 0
    for place, letter in enumerate(text, 1):
        same = masks.get(letter, 0)
        down = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        grow, shrink = minus | ~(across | plus) & full, plus & across
        if grow & last:
            score += 1
        elif shrink & last:
            score -= 1
            if score < best:
                best, end = score, place
        grow, shrink = grow << 1 & full, shrink << 1 & full
        plus, minus = shrink | ~(down | grow) & full, grow & down
    return best, end


class ItemFinder:
    """All items of one block, ready to be searched in any text."""

    def __init__(self, items: list[tuple[int, str]], error_percent: int):
        self.items = [(item_id, text, len(text) * error_percent // 100 if len(text) >= EXACT_CHARS else 0, letter_masks(text))
                      for item_id, text in items if text]
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget, _) in enumerate(self.items):
            for place, piece in pieces(text, budget):
                found.setdefault(piece, []).append((k, place))
        self.automaton = ahocorasick.Automaton()
        for piece, where in found.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, distance, end in the plain text, item's length) of every item that text holds, at its best place."""
        if not self.items:
            return []
        text = plain(text)
        best: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for end, (size, where) in self.automaton.iter(text):
            for k, place in where:
                _, item, budget, masks = self.items[k]
                start = end + 1 - size - place
                if best.get(k, (1,))[0] == 0 or tried.get(k) == start:
                    continue
                tried[k] = start
                if len(item) < EXACT_CHARS:
                    around = text[max(0, start - 1): start] + text[end + 1: end + 2]
                    if not any(map(str.isalnum, around)):
                        best[k] = (0, end + 1)
                    continue
                a = max(0, start - budget)
                distance, stop = best_match(masks, len(item), text[a: max(0, start + len(item) + budget)])
                if distance <= budget and distance < best.get(k, (budget + 1,))[0]:
                    best[k] = (distance, a + stop)
        return [(self.items[k][0], distance, end, len(self.items[k][1])) for k, (distance, end) in best.items()]


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> list[str]:
    """Deal the items into blocks in the shared folder and return the folders; null ids and empty texts are left out."""
    items = items.where("item_id is not null and length(text) > 0").select(F.col("item_id").cast("long"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0]
    if not chars:
        return []
    folder = scratch_dir(items.sparkSession, "items")
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + chars // block_chars))
    items.withColumn("block", block).repartition("block").write.partitionBy("block").parquet(folder)
    blocks = items.sparkSession.read.parquet(folder).select("block").distinct().collect()
    return [f"{folder}/block={row.block}" for row in sorted(blocks)]


@lru_cache(maxsize=1)
def block_finder(folder: str, error_percent: int) -> ItemFinder:
    """The finder of a block of items, read where it is needed and kept for the next task."""
    system, name = fs.FileSystem.from_uri(folder)
    rows = pq.read_table(name, filesystem=system, columns=["item_id", "text"], partitioning=None)
    return ItemFinder([(item_id, plain(text)) for item_id, text in zip(*(c.to_pylist() for c in rows.columns))], error_percent)


def find_items(documents: DataFrame, items: DataFrame, error_percent: int = ERROR_PERCENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, item_id, distance, match_end and item_chars for every benchmark item found in a document.

    match_end is where the passage ends in the document's plain form, item_chars
    the length of the item's. Each document and item appear at most once, at the
    least distance; repeated rows give repeated results. Null or empty texts hold
    nothing, and an empty benchmark gives no rows. Columns other than ids and
    texts are ignored.
    """

    def search_block(folder: str):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = block_finder(folder, error_percent)
            for batch in batches:
                for part in slices(batch):
                    rows = [(doc_id, *hit) for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                            if text for hit in finder.find(text)]
                    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                                                     [field.split()[0] for field in SCHEMA.split(", ")])

        return search

    found = documents.sparkSession.sql("select " + ", ".join(f"cast(null as {kind}) as {name}" for name, kind in map(str.split, SCHEMA.split(", ")))).limit(0)
    for folder in item_blocks(items, block_chars):
        found = found.union(documents.select("doc_id", "text").mapInArrow(search_block(folder), SCHEMA))
    return found


def without_items(documents: DataFrame, items: DataFrame, least_chars: int = 0, error_percent: int = ERROR_PERCENT,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of documents that hold no benchmark item of at least least_chars characters.

    Every row is judged by its own text, without a shuffle. Rows with a null or
    empty text stay; all columns are returned as they are.
    """

    def keep_clean(folder: str):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = block_finder(folder, error_percent)
            for batch in batches:
                for part in slices(batch):
                    yield part.filter(pa.array([not text or all(chars < least_chars for *_, chars in finder.find(text))
                                                for text in part.column("text").to_pylist()], pa.bool_()))

        return keep

    for folder in item_blocks(items, block_chars):
        documents = documents.mapInArrow(keep_clean(folder), documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every item of benchmark found in any row of documents."""
    return find_items(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
