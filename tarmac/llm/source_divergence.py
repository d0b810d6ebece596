"""How far the vocabulary of each source departs from its language and from the other sources.

The divergence of a term depends on two counts alone, so terms are grouped into
cells of equal counts. A cell is evaluated once, whatever its number of terms.
The most telling terms of a source are found by ranking cells: their numbers of
terms, added up from the greatest divergence on, show which cells reach the
wanted rank, and only those are expanded into terms again.

Shares are integers, in parts of a thousand million, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.components import stored
from tarmac.llm.words import slices
from tarmac.sources import read_table

MIN_DOCS = 3
TOP_TERMS = 200
WHOLE = 1_000_000_000
#: Terms that a task counts before it hands the counts on, by source.
HELD_TERMS = 800_000
DOCUMENT = 1 << 40
#: Text whose terms share a bucket, at most about, and the least number of buckets.
BUCKET_BYTES = 1 << 24
BUCKETS = 256
#: Counts that one task compares, about, and that it lays out at once.
PART_COUNTS = 200_000
TILE_COUNTS = 1 << 20

#: ASCII letters in lower case and all bytes of other characters; anything else separates terms.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

COUNTS = "bucket long, lang string, source string, terms array<string>, n array<long>, docs array<long>"


def _term_counts(buckets: int):
    """Occurrences and documents of every term per language and source, as one row of lists per bucket of terms.

    An empty term shows that a group exists.
    """

    def rows(lang: str, source: str, counts: dict[bytes, int]) -> pa.RecordBatch:
        counts[b""] = 0
        both = np.fromiter(counts.values(), np.int64, len(counts))
        bucket = np.fromiter(map(crc32, counts), np.int64, len(counts)) % buckets
        order = np.argsort(bucket, kind="stable")
        found, first = np.unique(bucket[order], return_index=True)
        ends = pa.array(np.append(first, len(order)).astype(np.int32))
        terms = pa.array(list(counts), pa.binary()).cast(pa.string()).take(pa.array(order))
        lists = [pa.ListArray.from_arrays(ends, values) for values in (terms, pa.array(both[order] % DOCUMENT), pa.array(both[order] // DOCUMENT))]
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()), *lists],
                                          [c.split()[0] for c in COUNTS.split(", ")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Both counts of a term in one number: documents in the upper bits.
        held: dict[tuple[str, str], dict[bytes, int]] = {}
        for batch in batches:
            for part in slices(batch):
                for text, lang, source in zip(*(part.column(c).to_pylist() for c in ("text", "lang", "source"))):
                    counts = held.setdefault((lang or "", source or ""), {})
                    known = counts.get
                    for term, n in Counter((text or "").encode().translate(_LETTERS).split()).items():
                        counts[term] = known(term, 0) + n + DOCUMENT
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield from (rows(*group, counts) for group, counts in held.items())
                    held.clear()
        yield from (rows(*group, counts) for group, counts in held.items())

    return count


def _merged_counts(min_docs: int):
    """Sums of the counts, which come sorted by bucket, for terms in enough documents of their language."""

    def laid_out(batch: pa.RecordBatch) -> pa.Table:
        rows = pa.array(np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy()))
        return pa.table([batch.column("lang").take(rows), batch.column("source").take(rows), *(batch.column(c).flatten() for c in ("terms", "n", "docs"))],
                        ["lang", "source", "term", "n", "docs"])

    def merge(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [("n", "sum"), ("docs", "sum")]
        own = pa.concat_tables(map(laid_out, batches)).group_by(["lang", "term", "source"], use_threads=False).aggregate(sums)
        own = own.rename_columns(["lang", "term", "source", "n", "docs"])
        whole = own.group_by(["lang", "term"], use_threads=False).aggregate(sums).rename_columns(["lang", "term", "of_lang", "all_docs"])
        whole = whole.filter(pc.or_(pc.equal(whole.column("term"), ""), pc.greater_equal(whole.column("all_docs"), min_docs)))
        found = own.join(whole, ["lang", "term"], join_type="inner", use_threads=False)
        yield from found.select(["lang", "source", "term", "n", "of_lang"]).to_batches()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = batch.column("bucket").to_numpy()
            # The batch's last bucket may go on in the next one.
            cut = int(np.searchsorted(buckets, buckets[-1]))
            if cut or waiting and waiting[-1].column("bucket")[-1].as_py() != buckets[-1]:
                yield from merge([*waiting, batch.slice(0, cut)])
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield from merge(waiting)

    return merged


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of its group, in parts of WHOLE, from 1; null if the language has no terms."""
    whole = F.nullif(total + terms, F.lit(0))
    wide = F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"), whole.cast("decimal(20,0)"))
    return F.lit(1) + F.when(count < (1 << 63) // WHOLE - 1, F.call_function("div", (count + 1) * WHOLE, whole)).otherwise(wide)


def divergence(p: Column, q: Column) -> Column:
    """(p - q) squared over q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _top_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language, by divergence."""
    cells = terms.groupBy("lang", "source", "n", "of_lang").agg(F.count("*").alias("size")).join(groups, ["lang", "source"])
    cells = (cells.withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
             .withColumn("q", share(F.col("of_lang"), F.col("lang_total"), F.col("terms")))
             .where("p > q").withColumn("value", divergence(F.col("p"), F.col("q"))))
    # Cells of equal value share their ranks.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
    higher = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("before", F.coalesce(F.sum("size").over(higher), F.lit(0))).where(F.col("before") < top).drop("size")
    cells = stored(cells.join(values, ["lang", "source", "value"]).select("lang", "source", "n", "of_lang", "value", "before"), "top-cells")
    place = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    return (terms.join(cells, ["lang", "source", "n", "of_lang"]).withColumn("place", place).where(F.col("place") <= top)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= top)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def _summed_divergence(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """For some terms of a language: the divergence of each source from each other, summed over the terms."""
    names = sources.column("source")
    total, kept = sources.column("total").to_numpy(), sources.column("terms").to_numpy()
    sums = np.zeros((len(names), len(names)), np.int64)
    if terms.num_rows:
        row = terms.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        column, n = pc.index_in(terms.column("source"), names.combine_chunks()).to_numpy(), terms.column("n").to_numpy()
        tile = max(1, TILE_COUNTS // len(names))
        for start in range(0, row.max() + 1, tile):
            here = (row >= start) & (row < start + tile)
            counts = np.zeros((min(tile, row.max() + 1 - start), len(names)), np.int64)
            counts[row[here] - start, column[here]] = n[here]
            # Python's integers where a product could exceed 64 bits.
            exact = counts if counts.max() < (1 << 63) // WHOLE - 1 else counts.astype(object)
            shares = (1 + WHOLE * (exact + 1) // (total + kept)).astype(np.uint64)
            for k in range(len(names)):
                apart = shares - shares[:, k: k + 1]
                sums[k] += (apart * apart // shares).sum(0).astype(np.int64)
    names, lang = names.to_pylist(), sources.column("lang").to_pylist()[:1]
    pairs = [(a, b) for a in range(len(names)) for b in range(len(names)) if a != b]
    return pa.table([pa.array(lang * len(pairs), pa.string()), pa.array([names[a] for a, _ in pairs], pa.string()),
                     pa.array([names[b] for _, b in pairs], pa.string()), pa.array([int(sums[pair]) for pair in pairs], pa.int64())],
                    ["lang", "source", "item", "value"])


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed divergence of each source from each other source of its language.

    A language's terms are dealt to as many tasks as their number needs, and each
    task gets the language's sources; there are few, as the result has a row per pair.
    """
    parts = 1 + terms.count() // PART_COUNTS
    dealt = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part"), "term", "source", "n").groupBy("lang", "part")
    sources = groups.toDF(*groups.columns).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    values = (dealt.cogroup(sources.groupBy("lang", "part")).applyInArrow(_summed_divergence, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return values.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def divergence_report(documents: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source of a language apart.

    Part "pair" compares a source with each other source of its language over
    all terms; part "term" lists the top terms that the source uses more than
    its language does. Terms are runs of letters, all characters beyond ASCII
    counting as such, with A-Z lower-cased; those in fewer than min_docs
    documents of a language are left out. Each row is a document of its own.
    Null texts, languages and sources count as empty. Equal values rank by item
    in UTF-8 order. Sources without terms still take part in pairs. Columns
    other than text, lang and source are ignored; an empty table gives no rows.
    """
    # Most terms are rare and go once the counts of all tasks meet. Until then, counts travel in lists, a bucket of terms at a time.
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = documents.select("text", "lang", "source").mapInArrow(_term_counts(max(BUCKETS, size // BUCKET_BYTES)), COUNTS)
    found = stored(counts.repartition("bucket").sortWithinPartitions("bucket")
                   .mapInArrow(_merged_counts(min_docs), "lang string, source string, term string, n long, of_lang long"), "terms")
    terms = found.where("term <> ''")
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = (terms.groupBy("lang", "term").agg(F.first("of_lang").alias("n"))
                 .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")))
    groups = stored(found.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
                    .na.fill(0, ["total", "terms", "lang_total"]), "groups")
    return _source_pairs(terms, groups).union(_top_terms(terms, groups, top))


def source_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """The divergence report over all rows of documents."""
    return divergence_report(read_table(spark, table_dir, "documents"))
