"""Groups of documents whose word shingles overlap, by an exact Jaccard join.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. All sets are ordered alike (by hash), so that linked
documents must share shingles among the first few of each set, the prefix:

1. Longer prefixes than needed are counted. A document that shares too few of
   its prefix shingles with others cannot link and leaves (most do).
2. For the rest, rare shingles are indexed singly and frequent ones in
   combinations of two, with prefixes extended until the number of shingles
   a partner may lack can no longer break every index entry.
3. Documents under one index entry are compared first with one central
   document each, then, where groups remain apart, with all others in blocks.
   A bitmap of each set rules out most pairs without loss; the rest is
   verified on the whole sets.

No step drops an entry for its size, so no link between different texts is
lost. Copies with equal sets are represented by one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components, discard, stored
from tarmac.llm.words import Texts, shingles, slices
from tarmac.sources import read_table

SHINGLE_WORDS = 4
PERCENT = 85
#: Shingles beyond the needed prefix, as a share of the set: what a linked pair must share there.
EXTRA = 0.05
#: A shingle in more prefixes than this is indexed in combinations of two.
FREQUENT = 64
#: Sets of fewer shingles are indexed by single shingles only.
SMALL_SET = 100
#: Documents of one index entry that are compared in one block.
BLOCK = 1024
BITMAP_BITS = 2048
#: Other index entries that a row carries, to see which pairs have met before.
KNOWN_ENTRIES = 24


def extra_prefix(n: int) -> int:
    return max(1, int(EXTRA * n))


def needed_prefix(n: int, percent: int) -> int:
    """How many of n shingles a partner may lack, plus one."""
    return n - -(-n * percent // 100) + 1


def size_level(n: int, percent: int) -> int:
    """Levels of set size; linked sets lie in the same or in neighbouring levels."""
    return int(math.log(n) / -math.log(percent / 100) + 1e-9)


def index_entries(n: int, tokens: list[int], places: list[int], counts: list[int], percent: int) -> list[tuple[int, int, int]]:
    """(level, x, y) under which a set is indexed; y is 0 for a single shingle.

    tokens, places and counts: the prefix shingles that other sets hold too,
    their positions in the prefix, and in how many prefixes they lie. Frequent
    shingles fall into classes by hash. Single shingles each cost a partner one
    lacking shingle to miss; a class of m frequent ones costs m - 1. The walk
    ends when more would have to lack than a partner may.
    """
    out = []
    own = size_level(n, percent)
    for level in (own, own + 1):
        smallest = (100 / percent) ** level
        classes = max(1, int(EXTRA * smallest * percent / 100) - 1)
        pairs_from = FREQUENT if smallest * percent / 100 >= SMALL_SET else math.inf
        members: dict[int, list[int]] = {}
        wasted = 0
        for token, place, count in zip(tokens, places, counts):
            if place - wasted >= needed_prefix(n, percent):
                break
            if count <= pairs_from:
                out.append((level, token, 0))
                continue
            earlier = members.setdefault(token % classes, [])
            wasted += not earlier
            out += [(level, x, token) for x in earlier]
            earlier.append(token)
    return out


def _bitmap(tokens: np.ndarray) -> bytes:
    """Parity of the shingles per bit: two sets differ in at least as many shingles as bits."""
    return np.packbits(np.bincount((tokens >> np.uint64(20)).astype(np.int64) % BITMAP_BITS, minlength=BITMAP_BITS) & 1).tobytes()


def _shingle_rows(words: int, percent: int, whole: bool):
    """Rows of doc_id, set size and fingerprint, with the prefix or else the whole set and its bitmap."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = Texts(part.column("text")).words(fold=True)
                sets = [shingles(hashes[a:b], words) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(s) for s in sets], np.int64)
                kept = sets if whole else [s[: needed_prefix(len(s), percent) + extra_prefix(len(s))] for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in kept])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept).view(np.int64)))
                if whole:
                    more = [pa.array([_bitmap(s) for s in sets], pa.binary())]
                else:
                    more = [pa.array(np.array([f(s) for s in sets], np.uint64).view(np.int64))
                            for f in (lambda s: s.sum(dtype=np.uint64), lambda s: np.bitwise_xor.reduce(s * (s | np.uint64(1)), initial=np.uint64(0)))]
                names = ["doc_id", "n", "tokens", *(["bitmap"] if whole else ["f", "g"])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), tokens, *more], names)

    return rows


def _pairs_in_blocks(percent: int):
    """Pairs of different components under one index entry that the bitmaps do not rule out.

    Rows come sorted by block; a block's rows with side 0 are compared with each
    other's and those with side 1, side 1 not among itself. A pair that shares an
    earlier entry has met there and is not returned again.
    """

    def compare(rows: pa.Table) -> list[tuple[int, int]]:
        ids, n, root, side = (rows.column(c).to_numpy() for c in ("doc_id", "n", "root", "side"))
        bits = np.frombuffer(b"".join(rows.column("bitmap").to_pylist()), np.uint64).reshape(len(ids), -1)
        entry = rows.column("entry")[0].as_py()
        earlier = [frozenset(e for e in known if e < entry) for known in rows.column("known").to_pylist()]
        found = []
        for i in np.flatnonzero(side == 0):
            other = np.flatnonzero((root != root[i]) & ((side == 1) | (ids > ids[i]))
                                   & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])))
            if len(other):
                apart = np.bitwise_count(bits[other] ^ bits[i]).sum(1, dtype=np.int64)
                # Sets that link differ in at most (1 - t) / (1 + t) of their summed sizes.
                fits = other[apart * (100 + percent) <= (100 - percent) * (n[other] + n[i])]
                found += [(min(int(ids[i]), int(ids[j])), max(int(ids[i]), int(ids[j]))) for j in fits.tolist()
                          if earlier[i].isdisjoint(earlier[j])]
        return found

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> pa.RecordBatch:
            found = list(set(compare(pa.Table.from_batches(held))))
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("entry", "i", "j")], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if held and [held[-1].column(c)[-1].as_py() for c in ("entry", "i", "j")] != keys[a].tolist():
                    yield done()
                    held.clear()
                held.append(batch.slice(a, b - a))
        if held:
            yield done()

    return pairs


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    whole = sets.select("doc_id", "n", "tokens")
    both = pairs.join(whole.toDF("a", "n", "x"), "a").join(whole.toDF("b", "m", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.col("n") + F.col("m") - common)).select("a", "b")


def similar_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) per document.

    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words than a shingle counts as one shingle; a null or empty text has
    none and links with nothing. doc_id must be unique; rows without one are
    left out. Columns other than doc_id and text are ignored. An empty table
    gives no rows.
    """
    passing: list[str] = []
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    profiles = stored(documents.mapInArrow(_shingle_rows(shingle_words, percent, False),
                                           "doc_id long, n long, tokens array<long>, f long, g long"), "profiles")
    copies = profiles.where("n > 0").groupBy("n", "f", "g").agg(F.min("doc_id").alias("first"))

    # Documents that share enough of their prefix with others; of copies, the first.
    prefixes = profiles.select("doc_id", "n", F.explode("tokens").alias("token"))
    frequent = stored(prefixes.groupBy("token").agg(F.count("*").alias("count")).where("count > 1"), "shared", passing)
    extra = F.greatest(F.lit(1), F.floor(F.col("n") * EXTRA))
    # A linked partner may be smaller, so its prefix may end earlier and hold fewer common shingles.
    enough = F.greatest(F.lit(1), F.floor(F.col("n") * EXTRA * percent / 100))
    able = prefixes.join(frequent, "token").groupBy("doc_id", "n").agg(F.count("*").alias("common")).where(F.col("common") >= enough)
    # Stored, so that Spark knows how few ids there are and can leave the texts where they lie.
    able = stored(able.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id"), "able", passing)
    sets = stored(documents.join(able, "doc_id", "left_semi")
                  .mapInArrow(_shingle_rows(shingle_words, percent, True), "doc_id long, n long, tokens array<long>, bitmap binary"), "sets", passing)

    # Index entries, with the entries of equal members taken once.
    prefix = F.slice("tokens", 1, (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 + extra).cast("int"))
    held = (sets.select("doc_id", "n", F.posexplode(prefix).alias("place", "token")).join(frequent, "token")
            .groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("place", "token", "count"))).alias("held")))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = index_entries(row["n"], *([h[k] for h in row["held"]] for k in ("token", "place", "count")), percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_id"]] * len(found), pa.int64()), pa.array([row["n"] - len(row["held"])] * len(found), pa.int64()),
                     *(pa.array([f[k] for f in found], pa.int64()) for k in range(3))], ["doc_id", "alone", "level", "x", "y"])

    index = stored(held.mapInArrow(entries, "doc_id long, alone long, level long, x long, y long")
                   .select("doc_id", "alone", F.xxhash64("level", "x", "y").alias("entry")), "index", passing)
    members = index.groupBy("entry").agg(F.count("*").alias("size"), F.min(F.struct("alone", "doc_id"))["doc_id"].alias("centre"),
                                         F.bit_xor(F.xxhash64("doc_id")).alias("f"), F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("g"))
    lists = members.where("size > 1").groupBy("size", "f", "g").agg(F.min(F.struct("entry", "centre")).alias("e")).select("e.*", "size")
    index = stored(index.join(lists, "entry").select("entry", "size", "centre", "doc_id"), "entries", passing)

    # First everyone with the central document, then what is still apart, in blocks.
    a, b = F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")
    links = stored(_linked(index.where("doc_id <> centre").select(a, b).distinct(), sets, percent), "linked", passing)
    roots = connected_components(links).toDF("doc_id", "root")
    placed = index.join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    main = (placed.groupBy("entry", "root").agg(F.count("*").alias("of_root"))
            .groupBy("entry").agg(F.max(F.struct("of_root", "root")).alias("main")))
    apart = placed.join(main.select("entry", "main.*").withColumnRenamed("root", "main"), "entry").where("of_root < size")
    # Documents outside an entry's main group meet every block; those inside lie in one block each.
    side = (F.col("root") == F.col("main")).cast("int")
    inner, outer = F.ceil(F.col("of_root") / BLOCK), F.ceil((F.col("size") - F.col("of_root")) / BLOCK)
    mine = F.pmod(F.xxhash64("doc_id"), F.when(side == 1, inner).otherwise(outer))
    apart = apart.select("entry", "doc_id", "root", side.alias("side"), inner.alias("inner"), outer.alias("outer"), mine.alias("mine"))
    inside = apart.where("side = 1").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("outer") - 1))).withColumn("j", -1 - F.col("mine"))
    to_inside = apart.where("side = 0").withColumn("j", F.explode(F.sequence(-F.col("inner"), F.lit(-1)))).withColumn("i", F.col("mine"))
    among = apart.where("side = 0").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1)))
    among = among.withColumn("i", F.least("mine", "other")).withColumn("j", F.greatest("mine", "other"))
    columns = ["entry", "i", "j", "doc_id", "root", "side"]
    blocks = inside.select(columns).union(to_inside.select(columns)).union(among.select(columns))
    known = apart.groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_set("entry")), 1, KNOWN_ENTRIES).alias("known"))
    blocks = blocks.join(sets.select("doc_id", "n", "bitmap").join(known, "doc_id"), "doc_id")
    pairs = (blocks.repartition("entry", "i", "j").sortWithinPartitions("entry", "i", "j")
             .mapInArrow(_pairs_in_blocks(percent), "a long, b long").distinct())
    links = links.union(_linked(pairs, sets, percent))

    roots = connected_components(links).toDF("first", "root")
    discard(roots.sparkSession, passing)
    groups = copies.join(roots, "first", "left").withColumn("root", F.coalesce("root", "first"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(smallest, "root").select("n", "f", "g", "component_id")
    return (profiles.drop("tokens").join(groups, ["n", "f", "g"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of similar texts among all rows of documents."""
    return similar_groups(read_table(spark, table_dir, "documents"))
