"""Resolve not-modified revisits of a web archive to the response they stand for.

When a crawler asks again for a page it knows, the server may answer "304 Not
Modified" without a body. The page then is what the latest earlier full response
held, if the validators agree, with some headers renewed by the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the body that was not sent again, or the connection.
KEPT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "connection", "transfer-encoding")
PERIOD = "day"


def canonical_url(url: str) -> Column:
    """URL with scheme and host in lower case, http and https alike, without
    default port, fragment and an empty path's slash."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^[A-Za-z]+://([^/?]*)", 1))
    rest = F.regexp_replace(plain, r"^[A-Za-z]+://[^/?]*", "")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.when(rest == "/", "").otherwise(rest))


def _lowered(headers: str) -> Column:
    """Headers with lower-case names; of a repeated name the last value."""
    names = F.transform(F.map_entries(headers), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    return F.aggregate(
        F.coalesce(names, F.array().cast("array<struct<key:string,value:string>>")),
        F.create_map().cast("map<string,string>"),
        lambda found, h: F.map_concat(F.map_filter(found, lambda k, _: k != h["key"]), F.map_from_entries(F.array(h))),
    )


def resolve_revisits(records: DataFrame, period: str = PERIOD) -> DataFrame:
    """The revisits among ``records`` (record_id, url, fetched_at, status,
    headers map), resolved: (record_id, url, fetched_at, base_id, outcome,
    headers).

    A record with status 304 is a revisit, one with status 200 a full response.
    base_id is the latest full response of the same canonical URL before the
    revisit (at equal times the largest record_id). outcome is

    - resolved: the ETags agree (weak ones too) or, if either has none, the
      Last-Modified dates do not differ; headers are those of the response,
      renewed by the revisit's except for those about the body
    - changed: the validators differ; headers are the revisit's
    - missing: there is no earlier response, or the revisit has no url or time
      to find it by; base_id is null

    Records without status are left out; null headers are empty.

    A URL's history is cut into periods. Within one, a window finds the latest
    response; across them it is enough to hand on one response per period. So a
    URL that is fetched all the time is spread over as many tasks as periods.
    """
    rows = records.where("url is not null and fetched_at is not null and status in (200, 304)").select(
        "record_id", "url", "fetched_at", "status", _lowered("headers").alias("headers"),
        canonical_url("url").alias("page"), F.date_trunc(period, "fetched_at").alias("period"),
    )
    response = F.when(F.col("status") == 200, F.struct("fetched_at", "record_id", "headers"))
    within = Window.partitionBy("page", "period").orderBy("fetched_at", F.col("status").desc(), "record_id")
    here = F.last(response, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    revisits = rows.withColumn("here", here).where("status = 304")
    order = F.struct("fetched_at", "record_id")
    last = rows.groupBy("page", "period").agg(F.max_by(response, F.when(F.col("status") == 200, order)).alias("last"))
    earlier = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.select("page", "period", F.last("last", ignorenulls=True).over(earlier).alias("handed")).where("handed is not null")
    found = revisits.join(handed, ["page", "period"], "left").withColumn("base", F.coalesce("here", "handed"))

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], "^W/", "")

    same_date = F.coalesce(F.col("headers")["last-modified"] == F.col("base.headers")["last-modified"], F.lit(True))
    valid = F.coalesce(tag("headers") == tag("base.headers"), same_date)
    outcome = F.when(F.col("base").isNull(), "missing").when(valid, "resolved").otherwise("changed")
    renewed = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    old = F.map_filter("base.headers", lambda name, _: ~F.map_contains_key(renewed, name))
    resolved = found.select(
        "record_id", "url", "fetched_at", F.col("base.record_id").alias("base_id"), outcome.alias("outcome"),
        F.when(outcome == "resolved", F.map_concat(old, renewed)).otherwise(F.col("headers")).alias("headers"),
    )
    # Added after the join, so that null urls are no page of their own with all its records in few tasks.
    unplaced = records.where("status = 304 and (url is null or fetched_at is null)").select(
        "record_id", "url", "fetched_at", F.lit(None).cast(records.schema["record_id"].dataType).alias("base_id"),
        F.lit("missing").alias("outcome"), _lowered("headers").alias("headers"),
    )
    return resolved.union(unplaced)
