"""Resolving not-modified captures in web archives.

A crawler that is told "304 not modified" archives a revisit without content.
Each revisit is matched to the latest earlier full response for the same
canonical address, its validators are compared, and the response's headers are
brought up to date with those that a 304 may change.

An address's captures are cut into spans of time. Only the last response of
each span is carried on to the next ones, so an address with a third of all
captures is many small groups instead of one large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import stored
from tarmac.llm.urls import canonical_url

#: Header fields that a 304 response may renew.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def _folded(headers: Column) -> Column:
    """Header names in lower case; of repeated names, the last value."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(entries, F.expr("cast(map() as map<string, string>)"), lambda all_, e: F.map_concat(
        F.map_filter(all_, lambda k, _: k != e["key"]), F.create_map(e["key"], e["value"])))


def resolve_revisits(captures: DataFrame, span: str = "day") -> DataFrame:
    """For every revisit: the response it stands for, and its headers now.

    captures has record_id (unique), url, captured_at, kind ('response' or
    'revisit') and headers (map of text). Returns record_id, refers_to (the
    response's record_id), outcome and headers. Outcomes: 'resolved'; 'changed',
    if the revisit's ETag or else Last-Modified differs from the response's;
    'unchecked', if there is no validator to compare; 'missing' without an
    earlier response. refers_to and headers are null for 'changed' and
    'missing'. Captures without an address or time are never referred to and
    are 'missing' as revisits. Of responses at one instant, the largest
    record_id counts; one at the revisit's own instant is not earlier. span is
    the unit of time for cutting up an address's captures; results do not
    depend on it. Other columns are ignored; an empty table gives no rows.
    """
    response = F.col("kind") == "response"
    mine = F.when(response, F.struct("at", "record_id"))
    rows = stored(captures.where("kind in ('response', 'revisit')").select(
        "record_id", "kind", canonical_url(F.col("url")).alias("address"), F.date_trunc(span, "captured_at").alias("span"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at")), "captures")
    placed = rows.where("address is not null and at is not null")
    ends = placed.groupBy("address", "span").agg(F.max(mine).alias("end"))
    before = F.max("end").over(Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    carried = ends.select("address", "span", before.alias("carried"))
    earlier = F.max(mine).over(Window.partitionBy("address", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    found = (placed.withColumn("latest", earlier).where(~response).join(carried, ["address", "span"])
             .select("record_id", F.coalesce("latest", "carried")["record_id"].alias("refers_to")))

    headers = captures.select("record_id", "kind", _folded(F.coalesce("headers", F.expr("cast(map() as map<string, string>)"))).alias("headers"))
    revisits = headers.where(~response & (F.col("kind") == "revisit")).select("record_id", F.col("headers").alias("new")).join(found, "record_id", "left")
    both = revisits.join(headers.where(response).select(F.col("record_id").alias("refers_to"), F.col("headers").alias("old")), "refers_to", "left")
    tag = lambda c: F.regexp_replace(F.col(c)["etag"], "^W/", "")
    same = F.when(tag("new").isNotNull() & tag("old").isNotNull(), tag("new") == tag("old")).otherwise(
        F.col("new")["last-modified"] == F.col("old")["last-modified"])
    outcome = F.when(F.col("old").isNull(), "missing").when(same, "resolved").when(same.isNull(), "unchecked").otherwise("changed")
    renewed = F.map_filter("new", lambda k, _: k.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("old", lambda k, _: ~F.array_contains(F.map_keys(renewed), k)), renewed)
    good = F.col("outcome").isin("resolved", "unchecked")
    return both.withColumn("outcome", outcome).select(
        "record_id", F.when(good, F.col("refers_to")).alias("refers_to"), "outcome", F.when(good, merged).alias("headers"))
