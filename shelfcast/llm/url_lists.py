"""Judge captured URLs by the filter lists that were in force when they were fetched.

A list changes over time: entries are added, removed and added again. Its dated
changes become validity intervals, and every capture is joined with the interval
that holds its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.staging import stored

BUCKET_DAYS = 30


def _host(url: str) -> Column:
    """Lower-case host without user, port and final dot."""
    place = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.regexp_replace(place, r"\.$", ""))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of the entries of ``changes`` (list_name, domain,
    changed_at, listed): (list_name, domain, valid_from, valid_to).

    listed is true where the domain was added at changed_at and false where it
    was removed; of several changes at one time, an addition wins. valid_to is
    excluded, and null while the entry stands. Repeated additions make one
    interval. Changes with a null are left out.
    """
    times = changes.select("list_name", F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
    times = times.groupBy("list_name", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    turns = times.withColumn("was", F.coalesce(F.lag("listed").over(order), F.lit(False))).where("listed != was")
    turns = turns.withColumn("valid_to", F.lead("changed_at").over(order))
    return turns.where("listed").select("list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, changes: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Adds to ``captures`` (capture_id, url, fetched_at, ...) the entries in
    force at fetched_at: lists (names, sorted), domains (matching entries,
    sorted) and blocked. These replace columns of the same names.

    An entry matches its domain and all subdomains. Captures with a null or
    malformed url or without fetched_at match nothing. Rows that repeat a
    capture_id share their matches.

    Intervals and captures meet per domain and period of ``bucket_days``, so a
    long history of one domain is not paired with all of its captures. A domain
    with very many captures is a skewed join key, which Spark splits.
    """
    span = float(bucket_days * 86_400)
    intervals = stored(entry_intervals(changes), "list-intervals")
    newest = captures.agg(F.max("fetched_at")).first()[0]

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_timestamp(time) / span)

    last = F.greatest(F.coalesce("valid_to", F.lit(newest)), F.col("valid_from"))
    entries = intervals.where(F.col("valid_from") <= F.lit(newest)).withColumn(
        "bucket", F.explode(F.sequence(bucket(F.col("valid_from")), bucket(F.least(last, F.greatest(F.lit(newest), "valid_from")))))
    )
    labels = F.split(_host("url"), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = captures.select("capture_id", "fetched_at", parents.alias("parents")).where("fetched_at is not null and capture_id is not null")
    hosts = hosts.select("capture_id", "fetched_at", bucket(F.col("fetched_at")).alias("bucket"), F.explode("parents").alias("domain"))
    active = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (
        hosts.join(entries, ["domain", "bucket"])
        .where(active)
        .groupBy("capture_id")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"), F.array_sort(F.collect_set("domain")).alias("domains"))
    )
    none = F.array().cast("array<string>")
    others = [c for c in captures.columns if c.lower() not in ("lists", "domains", "blocked")]
    return captures.select(others).join(found, "capture_id", "left").select(
        *others, F.coalesce("lists", none).alias("lists"), F.coalesce("domains", none).alias("domains"), F.col("lists").isNotNull().alias("blocked")
    )
