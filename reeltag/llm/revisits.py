"""Not-modified records of a web archive, resolved to the page they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Its page is the latest earlier full response for the same address, if the
validators of both agree.  The archived headers are then brought up to date with
those that a not-modified answer may change.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltag.llm.ranges import range_number
from reeltag.session import saved

#: Headers that describe the stored body or the connection, which a not-modified answer leaves alone.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """Address without scheme, ``www.``, default port, fragment, tracking parameters and last slash, host in lower case."""
    parts = F.regexp_replace(F.trim(url), r"#.*$", "")
    parts = F.regexp_replace(parts, r"(?<=[?&])(utm_\w+|ref)=[^&]*&?", "")
    rest = F.regexp_replace(parts, r"^\w+://", "")
    host = F.regexp_replace(F.lower(F.substring_index(F.regexp_replace(rest, r"\?", "/?"), "/", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*(.*)$", 1)
    return F.concat(host, F.regexp_replace(path, r"[/?&]+$", ""))


def _agree(a: Column, b: Column) -> Column:
    """True or false if both validators are there, else null; weak entity tags count like strong ones."""
    return F.regexp_replace(a, "^W/", "") == F.regexp_replace(b, "^W/", "")


def merged_headers(stored: Column, newer: Column) -> Column:
    """``stored`` headers, updated with the permitted ones of a not-modified answer; names in lower case."""
    changed = F.map_filter(newer, lambda k, _: ~k.isin(*KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda k, _: ~F.array_contains(F.map_keys(changed), k)), changed)


def _packed(body: Column) -> Column:
    """A body and its length; packed one by one, bodies take less disk on their way to the revisits."""

    @F.arrow_udf("binary")
    def pack(bodies: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", 1)
        return pa.array((codec.compress(b.as_buffer(), asbytes=True) if b.is_valid else None for b in bodies), pa.binary())

    return F.struct(pack(body.cast("binary")).alias("bytes"), F.octet_length(body).alias("length"))


def _unpacked(packed: Column) -> Column:
    @F.arrow_udf("binary")
    def unpack(bodies: pa.Array, lengths: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        return pa.array((codec.decompress(b.as_buffer(), n, asbytes=True) if b.is_valid else None
                         for b, n in zip(bodies, lengths.to_pylist())), pa.binary())

    return unpack(packed["bytes"], packed["length"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each revisit among ``records(record_id, url, ts, is_revisit, etag, last_modified, headers, body)``.

    Returns, for each revisit, record_id, response_id, outcome, headers and body.
    The outcome is ``resolved``, ``changed`` if a validator of the latest earlier
    response differs, or ``missing`` if there is none; only a resolved one has headers
    and a body.  Responses at the very same time are not earlier; among those at
    one time the largest record_id counts.  A null url or ts leaves a revisit
    missing.  Record ids are unique, and header names are in lower case.

    Times are split into ranges, so an address with very many records is searched
    in many tasks; each range starts from the last response before it.
    """
    # a record without an address gets a key of its own, which no other shares
    url = F.coalesce(canonical_url(F.col("url")), F.concat(F.lit(" "), F.col("record_id").cast("string")))
    # saved without the bodies, as every step below reads them
    facts = saved(records.select("record_id", url.alias("_url"), F.unix_micros(F.col("ts").cast("timestamp")).alias("_at"),
                                 "is_revisit", "etag", "last_modified", "headers"), "revisit_facts")
    slices = 4 * int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    response = F.when(~F.col("is_revisit") & F.col("_at").isNotNull(), F.struct(
        F.col("_at").alias("at"), F.col("record_id").alias("id"), "etag", "last_modified", "headers"))
    facts = facts.withColumn("_slice", range_number(facts, "_at", slices)).withColumn("_response", response)

    order = Window.partitionBy("_url", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    latest = lambda c: F.max_by(c, F.struct(c["at"], c["id"]))
    within = facts.withColumn("_own", latest(F.col("_response")).over(order)).where("is_revisit")
    ends = facts.where(F.col("_response").isNotNull()).groupBy("_url", "_slice").agg(latest(F.col("_response")).alias("_last"))
    asked = within.where(F.col("_own").isNull()).select("_url", "_slice").distinct()
    earlier = Window.partitionBy("_url").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (asked.join(ends, ["_url", "_slice"], "full")
               .withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last"))
    found = within.join(carried, ["_url", "_slice"], "left").withColumn("_found", F.coalesce("_own", "_before"))

    same = [_agree(F.col(c), F.col("_found")[c]) for c in ("etag", "last_modified")]
    outcome = (F.when(F.col("_found").isNull() | F.col("_at").isNull(), "missing")
               .when(F.coalesce(*same, F.lit(True)) & F.coalesce(same[1], F.lit(True)), "resolved").otherwise("changed"))
    none = F.create_map().cast("map<string,string>")
    resolved = saved(found.withColumn("outcome", outcome).select(
        "record_id", F.when(F.col("outcome") != "missing", F.col("_found.id")).alias("response_id"), "outcome",
        F.when(F.col("outcome") == "resolved", merged_headers(
            F.coalesce("_found.headers", none), F.coalesce("headers", none))).alias("headers")), "resolved_revisits")
    bodies = records.where(~F.col("is_revisit")).select(F.col("record_id").alias("_id"), _packed(F.col("body")).alias("_body"))
    return (resolved.join(bodies, (F.col("response_id") == F.col("_id")) & (F.col("outcome") == "resolved"), "left")
            .withColumn("body", _unpacked(F.col("_body")).cast(records.schema["body"].dataType)).drop("_id", "_body"))
