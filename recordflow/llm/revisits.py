"""Resolve not-modified revisits in web archives.

A crawler that gets "not modified" stores a revisit record without a payload.  Each is joined
to the latest earlier full response for the same canonical URL; the validators of both are
compared, and the headers that a not-modified answer may update are merged into the stored
ones.

The join runs on the order of URL and time.  Sampled splitters cut that order into ranges
of even size, so one very busy URL is spread over many tasks; what a range needs from the
ranges before it is the last response of each URL, carried over in a small second step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from recordflow.runtime import reliable_checkpoint

#: Headers that a not-modified answer may update in the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that only track visitors.  Others, such as ``ref``, may name another resource.
TRACKING = r"(?i)(^|&)(utm_[a-z]+|gclid|fbclid)=[^&]*"


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www.``, default port, fragment, tracking parameters and last slash; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?]*)", 1)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(bare, r"\?(.*)$", 1), TRACKING, ""), r"^&+", "")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), 0)["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record with the response it refers to.

    ``records`` has ``record_id``, ``record_type`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``payload_digest`` and ``headers`` (array of ``name``, ``value``).
    ``status`` is ``resolved``; ``changed`` when the first validator that both carry (payload
    digest, ETag, Last-Modified) differs; or ``missing`` without an earlier response.  Only
    resolved rows have ``refers_to`` and merged ``headers``.  Earlier means smaller in the order
    of time and record id.  Records without URL, time or type take no part as responses; such
    revisits are ``missing``.  Repeated records each give their row.  Payloads are not moved:
    ``refers_to`` names the record that holds one.
    """
    slim = (records.where(F.col("record_type").isin("response", "revisit"))
            .select("record_id", "record_type", "url", "captured_at", "payload_digest", "headers", canonical_url(F.col("url")).alias("page")))
    known = slim.where("page is not null and captured_at is not null")
    order = ["captured_at", "record_id", "record_type"]
    ranges = reliable_checkpoint(known.repartitionByRange("page", *order).withColumn("part", F.spark_partition_id()))
    response = F.when(F.col("record_type") == "response", F.struct("captured_at", "record_id", "payload_digest", "headers"))
    earlier = Window.partitionBy("part", "page").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = (ranges.groupBy("part", "page").agg(F.max_by(response, F.when(F.col("record_type") == "response", F.struct(*order))).alias("last"))
            .withColumn("carried", F.last("last", ignorenulls=True).over(before)).where("carried is not null").select("part", "page", "carried"))
    found = (ranges.withColumn("own", F.last(response, ignorenulls=True).over(earlier)).where("record_type = 'revisit'")
             .join(last, ["part", "page"], "left").withColumn("stored", F.coalesce("own", "carried")).drop("part", "own", "carried"))
    lost = slim.where("record_type = 'revisit' and (page is null or captured_at is null)").withColumn("stored", F.lit(None).cast(found.schema["stored"].dataType))
    return _merged(found.unionByName(lost))


def _merged(found: DataFrame) -> DataFrame:
    """Compare validators and merge permitted headers of revisits and their stored responses."""
    old, new = F.col("stored.headers"), F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>"))
    same = F.coalesce(F.col("payload_digest") == F.col("stored.payload_digest"),
                      _header(new, "etag") == _header(old, "etag"), _header(new, "last-modified") == _header(old, "last-modified"), F.lit(True))
    status = F.when(F.col("stored").isNull(), "missing").when(same, "resolved").otherwise("changed")
    updates = F.filter(new, lambda h: F.lower(h["name"]).isin(*PERMITTED))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter(F.coalesce(old, F.array().cast("array<struct<name:string,value:string>>")),
                               lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), updates)
    resolved = F.col("status") == "resolved"
    return (found.withColumn("status", status)
            .select("record_id", "url", "page", "captured_at", "status", F.when(resolved, F.col("stored.record_id")).alias("refers_to"),
                    F.when(resolved, F.coalesce("payload_digest", "stored.payload_digest")).alias("payload_digest"),
                    F.when(resolved, merged).alias("headers")))
