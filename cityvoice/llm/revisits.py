"""Resolve "not modified" captures of a web archive.

A crawler that asks for a page it already holds may get the answer 304, which
has headers but no content. Such a revisit stands for the latest full response
of the same address before it, provided that its validators still match.

The search is an as-of join. Captures of one address are cut into hours; rows
are sorted only within an hour, and a small table of each hour's last full
response carries the result on to later hours, so that one address with a large
part of the archive still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cityvoice.session import shared_root

# A 304 may not change how the stored content is to be read.
FIXED_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no fragment, scheme, "www." or default port, host in lower case, a path at least."""
    bare = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    bare = F.regexp_replace(bare, r"(?i)^https?://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"(?s)^([^/?]*)", 1)), r":(80|443)$", "")
    rest = F.regexp_extract(bare, r"(?s)^[^/?]*(.*)$", 1)
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _header(headers: str, name: str) -> Column:
    return F.element_at(F.col(headers), name)


def _same_tag(a: Column, b: Column) -> Column:
    """Weak comparison of entity tags: the mark W/ does not count."""
    return F.regexp_replace(a, "^W/", "") == F.regexp_replace(b, "^W/", "")


def _told_apart(captures: DataFrame) -> DataFrame:
    """``captures`` with a struct as capture_id that tells those without an id apart, and a fingerprint of the whole row."""
    columns = ("url", "captured_at", "status", "headers", "payload")
    entries = F.array_sort(F.map_entries("headers"))
    unnamed = captures.where("capture_id is null").select("capture_id", *columns, F.monotonically_increasing_id().alias("number")).checkpoint()
    rows = captures.where("capture_id is not null").select("capture_id", *columns, F.lit(0).cast("long").alias("number")).union(unnamed)
    return rows.select(F.struct("capture_id", "number").alias("capture_id"), *columns, F.xxhash64("url", "captured_at", "status", entries, "payload").alias("row"))


def _one_each(rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each capture_id; of several always the same one, whichever ``columns`` are asked for."""
    return rows.groupBy("capture_id").agg(F.min_by(F.struct(*columns), "row").alias("one")).select("capture_id", "one.*")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give every "not modified" capture the content that it stands for.

    ``captures`` has capture_id, url, captured_at (timestamp), status (int),
    headers (map, names in lower case) and payload (string). Returns one row per
    capture: capture_id, url, captured_at, status, source_id, resolution,
    headers, payload.

    resolution is ``full`` for a response with content (status 200), ``resolved``
    for a 304 whose latest earlier full response agrees in ETag, or without an
    ETag on either side in Last-Modified; ``changed`` if these differ;
    ``unproven`` if they share neither; ``missing`` if there is no earlier full
    response; ``other`` for any other status. A resolved row has that response's
    id, payload and headers, updated by its own headers except those that
    describe the content. Of full responses at the same time the largest
    capture_id counts, and "earlier" means strictly before. Captures without an
    address or time are never matched. Rows that repeat a capture_id are one
    capture: one of them counts, with its headers and its payload. Each row
    without a capture_id is a capture of its own.
    """
    shared_root(captures.sparkSession)
    captures = _told_apart(captures)
    rows = _one_each(captures, "url", "captured_at", "status", "headers").select(
        "*", canonical_url(F.col("url")).alias("page"), F.date_trunc("hour", "captured_at").alias("hour")
    )
    full = F.col("status") == 200
    placed = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    keys = rows.where(placed & F.col("status").isin(200, 304)).select("capture_id", "page", "hour", "captured_at", "status")
    stored = F.when(full, F.struct("captured_at", "capture_id"))
    last = keys.groupBy("page", "hour").agg(F.max(stored).alias("last"))
    earlier_hours = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("page", "hour", F.max("last").over(earlier_hours).alias("carried"))
    before = Window.partitionBy("page", "hour").orderBy(F.unix_micros(F.col("captured_at"))).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        keys.withColumn("near", F.max(stored).over(before))
        .where("status = 304")
        .join(carried, ["page", "hour"])
        .select("capture_id", F.coalesce("near", "carried")["capture_id"].alias("source_id"))
        .where("source_id is not null")
    )
    sources = rows.where(full & placed).select(F.col("capture_id").alias("source_id"), F.col("headers").alias("source_headers"))
    matches = found.join(sources, "source_id")
    tag, source_tag = _header("headers", "etag"), _header("source_headers", "etag")
    date, source_date = _header("headers", "last-modified"), _header("source_headers", "last-modified")
    no_tags = tag.isNull() & source_tag.isNull()
    resolution = (
        F.when(full, "full")
        .when(F.coalesce(F.col("status") != 304, F.lit(True)), "other")
        .when(F.col("source_id").isNull(), "missing")
        .when(_same_tag(tag, source_tag) | (no_tags & (date == source_date)), "resolved")
        .when(_same_tag(tag, source_tag).isNotNull() | (no_tags & (date != source_date)), "changed")
        .otherwise("unproven")
    )
    own = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("source_headers", lambda name, _: ~F.array_contains(F.map_keys(own), name))
    resolved = F.col("resolution") == "resolved"
    # the content moves once, at the end: each capture asks for its own or for its source's
    content = _one_each(captures, "payload").where("payload is not null").withColumnRenamed("capture_id", "content_id")
    return (
        rows.join(matches, "capture_id", "left")
        .withColumn("resolution", resolution)
        .withColumn("content_id", F.when(resolved, F.col("source_id")).otherwise(F.col("capture_id")))
        .join(content, "content_id", "left")
        .select(
            "capture_id.capture_id", "url", "captured_at", "status",
            F.when(resolved, F.col("source_id.capture_id")).alias("source_id"),
            "resolution",
            F.when(resolved, F.map_concat(kept, own)).otherwise(F.col("headers")).alias("headers"),
            "payload",
        )
    )
