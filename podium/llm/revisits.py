"""Resolve not-modified revisits of a web archive to the responses they refer to.

A crawler that gets "304 Not Modified" stores a revisit without a body. It stands for the
latest earlier full response of the same canonical URL, provided that the validators
agree: the entity tags if the revisit has one, else the modification dates. The resolved
headers are those of the full response, updated by what a 304 response may change.

The as-of join sorts no URL as a whole: each URL's captures are cut into slices of time,
and the last full response of a slice is carried to later ones. A URL that holds a large
part of all captures is therefore spread over many tasks. Bodies don't move: the result
names the capture that holds the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600

#: Headers that describe the stored body or the connection; a 304 response doesn't change them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range",
    "content-type", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """A key equal for addresses of one page: no scheme, `www.`, default port, fragment or
    trailing slash; host in small letters; query parameters sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, ":(80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    return F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))))


def _lowered(headers: Column) -> Column:
    """Headers with a value under small-letter names; of names that differ in case only, the last counts."""
    entries = F.transform(F.map_entries(F.map_filter(headers, lambda _, v: v.isNotNull())), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"])))


def _tag(etag: Column) -> Column:
    """An entity tag for weak comparison."""
    return F.regexp_replace(etag, "^W/", "")


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored headers with the update's in place, except `KEPT_HEADERS`."""
    kept = F.array(*map(F.lit, KEPT_HEADERS))
    changed = F.map_filter(update, lambda k, _: ~F.array_contains(kept, k))
    return F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(changed, k)), changed)


def resolve_revisits(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit: the capture it resolves to, the outcome and the merged headers.

    `captures`: capture_id long, url string, fetched_at timestamp, status int and headers
    map<string,string>. Status 304 is a revisit, 200 a full response; others are ignored.
    Outcomes: `resolved`; `changed`, if the validators disagree; `unverified`, if the
    revisit has no validator that the response has too; `missing`, without an earlier full
    response or without url or time. Only `resolved` has payload_id and headers. At equal
    times a full response is not earlier than a revisit; of equal full responses the one
    with the largest capture_id counts. Repeated capture_ids must be equal rows, and count
    once.
    """
    empty = F.create_map().cast("map<string,string>")
    used = (
        captures.select(F.col("capture_id").cast("long"), "url", "fetched_at", "status", F.coalesce("headers", empty).alias("headers"))
        .where("status IN (200, 304) AND capture_id IS NOT NULL")
        .withColumn("headers", _lowered(F.col("headers")))
    )
    events = used.select(
        "capture_id",
        F.xxhash64(canonical_url(F.col("url"))).alias("page"),
        F.when(F.col("url").isNotNull(), F.col("fetched_at")).alias("at"),
        (F.col("status") == 200).alias("is_full"),
        _tag(F.col("headers")["etag"]).alias("etag"),
        F.col("headers")["last-modified"].alias("modified"),
    ).dropDuplicates(["capture_id"])
    dated = events.where("at IS NOT NULL").withColumn("slice", F.floor(F.unix_timestamp("at") / slice_seconds))
    full = F.when(F.col("is_full"), F.struct("at", "capture_id", "etag", "modified"))
    carried = dated.where("is_full").groupBy("page", "slice").agg(F.max(full).alias("latest"))
    needed = dated.where("NOT is_full").select("page", "slice").distinct()
    over_slices = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = needed.join(carried, ["page", "slice"], "full").select("page", "slice", F.max("latest").over(over_slices).alias("carried"))
    in_slice = Window.partitionBy("page", "slice").orderBy("at", "is_full", "capture_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        dated.withColumn("latest", F.last(full, ignorenulls=True).over(in_slice))
        .where("NOT is_full")
        .join(earlier, ["page", "slice"], "left")
        .withColumn("source", F.coalesce("latest", "carried"))
        .select("capture_id", "etag", "modified", "source")
    )
    undated = events.where("at IS NULL AND NOT is_full").select("capture_id", "etag", "modified")
    found = found.unionByName(undated, allowMissingColumns=True)
    by_tag = F.col("etag").isNotNull() & F.col("source.etag").isNotNull()
    by_date = F.col("etag").isNull() & F.col("modified").isNotNull() & F.col("source.modified").isNotNull()
    agrees = F.when(by_tag, F.col("etag") == F.col("source.etag")).when(by_date, F.col("modified") == F.col("source.modified"))
    outcome = F.when(F.col("source").isNull(), "missing").when(agrees.isNull(), "unverified").when(agrees, "resolved").otherwise("changed")
    found = found.select("capture_id", outcome.alias("outcome"), F.when(outcome == "resolved", F.col("source.capture_id")).alias("payload_id"))
    headers = used.select("capture_id", "headers").dropDuplicates(["capture_id"])
    return (
        found.join(headers.withColumnRenamed("headers", "update"), "capture_id")
        .join(headers.select(F.col("capture_id").alias("payload_id"), F.col("headers").alias("stored")), "payload_id", "left")
        .select("capture_id", "payload_id", "outcome", F.when(F.col("payload_id").isNotNull(), merged_headers(F.col("stored"), F.col("update"))).alias("headers"))
    )
