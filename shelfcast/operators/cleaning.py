"""Cleaning of daily sales lines.

The daily job removes exact repeats, drops quantity outliers above a global
upper quantile, then keeps only shops and (item, shop) pairs that still trade.
Each step is a plain ``DataFrame -> DataFrame`` function so they compose with
``df.transform``.

Scale notes. De-duplication is one shuffle on all columns with map-side
combine; its result is stored once, since the threshold, the activity keys and the
output all read it. The exact quantile counts rows per value, sorts the values by
range over all tasks, and looks only into the range that holds the wanted rank.
Activity filters are left semi-joins against the distinct recent keys, which are
broadcast only after they were counted, so a hot shop or pair never lands whole in
one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import finite_or_null
from shelfcast.schemas import ITEM, PERIOD, QTY, SHOP
from shelfcast.session import staging_dir
from shelfcast.sources import store

DEFAULT_P = 0.99
SHOP_CUTOFF = 28
PAIR_CUTOFF = 22
# Key sets are broadcast up to this many keys (16 bytes each).
BROADCAST_KEYS = 1_000_000


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def distinct_lines(df: DataFrame) -> DataFrame:
    """``dedup_rows``, computed once into a table of the shared folder, for steps
    that read the lines several times."""
    return store.stage(dedup_rows(df), staging_dir(df.sparkSession, "distinct_lines"))


def _value_at(counts: DataFrame, ranges: list, rank: int) -> float:
    """The value that takes place ``rank`` (from 0) among all rows. ``ranges`` lists
    (part, rows) of the value ranges in ascending order."""
    for part, rows in ranges:
        if rank < rows:
            break
        rank -= rows
    up_to = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    inside = counts.where(F.col("part") == part).withColumn("up_to", up_to)
    return inside.where(F.col("up_to") > rank).agg(F.min("value")).first()[0]


def exact_quantile(df: DataFrame, target: str = QTY, p: float = DEFAULT_P) -> DataFrame:
    """One-row frame ``q``: exact linearly interpolated ``p``-quantile.

    NULL and NaN values are skipped; ``q`` is NULL when no value is left. No task
    holds more distinct values than one of the sorted ranges.
    """
    spark = df.sparkSession
    values = df.select(finite_or_null(target).cast("double").alias("value")).where("value is not null")
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("value")
    counts = store.stage(counts.withColumn("part", F.spark_partition_id()), staging_dir(spark, "value_counts"))
    ranges = [tuple(r) for r in counts.groupBy("part").agg(F.sum("n")).orderBy("part").collect()]
    total = sum(rows for _, rows in ranges)
    if not total:
        return spark.createDataFrame([(None,)], "q double")
    place = (total - 1) * p
    lower, upper = math.floor(place), math.ceil(place)
    q = low = _value_at(counts, ranges, lower)
    if upper > lower:
        q = (upper - place) * low + (place - lower) * _value_at(counts, ranges, upper)
    return spark.createDataFrame([(q,)], "q double")


def approx_quantile(
    df: DataFrame, target: str = QTY, p: float = DEFAULT_P, accuracy: int = 10_000
) -> DataFrame:
    """One-row frame ``q``: a value of the column whose rank is within
    ``1/accuracy`` of ``p`` (Greenwald-Khanna sketch, bounded memory)."""
    return df.select(
        F.percentile_approx(finite_or_null(target), F.lit(p), F.lit(accuracy)).alias("q")
    )


def exact_threshold(df: DataFrame, target: str = QTY, p: float = DEFAULT_P) -> Column:
    """The exact quantile as a constant."""
    return F.lit(exact_quantile(df, target, p).first()["q"]).cast("double")


def approx_threshold(
    df: DataFrame, target: str = QTY, p: float = DEFAULT_P, accuracy: int = 10_000
) -> Column:
    return approx_quantile(df, target, p, accuracy).scalar()


def trim_upper(df: DataFrame, threshold: Column, target: str = QTY) -> DataFrame:
    """Keep rows with ``target <= threshold``; NULL and NaN targets go.

    The bound is inclusive and there is no lower bound, so returns stay.
    """
    value = F.col(target)
    return df.where(~F.isnan(value) & (value <= threshold))


def trim_upper_quantile(df: DataFrame, target: str = QTY, p: float = DEFAULT_P) -> DataFrame:
    """Drop rows above the exact global ``p``-quantile of ``target``."""
    return trim_upper(df, exact_threshold(df, target, p), target)


def clean_basic(df: DataFrame, target: str = QTY, p: float = DEFAULT_P) -> DataFrame:
    """Drop exact repeats, then rows above the quantile of the distinct rows."""
    return trim_upper_quantile(distinct_lines(df), target, p)


def approx_clean_basic(
    df: DataFrame, target: str = QTY, p: float = DEFAULT_P, accuracy: int = 10_000
) -> DataFrame:
    """``clean_basic`` with a sketch-based threshold for very large inputs."""
    distinct = dedup_rows(df)
    return trim_upper(distinct, approx_threshold(distinct, target, p, accuracy), target)


def recent_keys(df: DataFrame, keys: Sequence[str] = (ITEM, SHOP), cutoff: int = PAIR_CUTOFF) -> DataFrame:
    """Distinct ``keys`` having a row with period strictly after ``cutoff``."""
    return df.where(F.col(PERIOD) > cutoff).select(*keys).distinct()


def counted_keys(keys: DataFrame) -> DataFrame:
    """``keys`` computed once, to be broadcast only if there are few of them."""
    return store.stage_sized(keys, staging_dir(keys.sparkSession, "keys"), BROADCAST_KEYS)


def keep_recent(df: DataFrame, keys: Sequence[str], cutoff: int) -> DataFrame:
    """Whole history of the keys seen after ``cutoff``; values unchanged."""
    return df.join(counted_keys(recent_keys(df, keys, cutoff)), list(keys), "left_semi").select(*df.columns)


def keep_active_shops(df: DataFrame, cutoff: int = SHOP_CUTOFF) -> DataFrame:
    return keep_recent(df, [SHOP], cutoff)


def keep_active_pairs(df: DataFrame, cutoff: int = PAIR_CUTOFF) -> DataFrame:
    return keep_recent(df, [ITEM, SHOP], cutoff)


def clean_sales(
    df: DataFrame,
    target: str = QTY,
    p: float = DEFAULT_P,
    shop_cutoff: int = SHOP_CUTOFF,
    pair_cutoff: int = PAIR_CUTOFF,
) -> DataFrame:
    """The daily cleaning stage, in order: repeats, outliers, shops, pairs.

    Activity is judged on the rows that survived the previous steps.
    """
    distinct = distinct_lines(df)
    kept = trim_upper(distinct, exact_threshold(distinct, target, p), target)
    return keep_active_pairs(keep_active_shops(kept, shop_cutoff), pair_cutoff)
