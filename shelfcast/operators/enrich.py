"""Attribute lookups along the snowflake: sales -> items -> categories, and
sales -> shops, plus the city and outlet kind derived from a shop's name.

Lookups match by key value (never by row position) and are left joins, so a
fact row is never dropped or multiplied: dimension keys are checked for
uniqueness first. A dimension is broadcast only after a measured size check
(``Dimension.broadcastable``); past the limit the join falls back to a
shuffle join, whose skewed partitions adaptive execution splits.

Derived shop attributes are computed on the shops table, which has one row per
shop, and then joined, instead of parsing the name again on every fact row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfcast.functions.shops import DEFAULT_LOCATION, shop_city, shop_location
from shelfcast.schemas import CATEGORY, ITEM, SHOP
from shelfcast.sources.tables import DuplicateKeyError

# Broadcast a dimension only when its measured payload is below this size.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose key was checked unique, with its size."""

    df: DataFrame
    key: str
    rows: int
    approx_bytes: int

    def broadcastable(self, limit: int = DEFAULT_BROADCAST_BYTES) -> bool:
        return self.approx_bytes <= limit


def profile_dimension(df: DataFrame, key: str, table: str = "dimension") -> Dimension:
    """Check that ``key`` is unique and measure the table, in one small job."""
    width = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if isinstance(f.dataType, StringType)
        else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = width[0]
    for w in width[1:]:
        row_bytes = row_bytes + w
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("keyed"),
        F.count_distinct(key).alias("distinct"),
        F.coalesce(F.sum(row_bytes.cast("long")), F.lit(0)).alias("bytes"),
    ).first()
    if stats["keyed"] != stats["distinct"]:
        raise DuplicateKeyError(f"{table} repeats its key {key!r}")
    return Dimension(df, key, int(stats["rows"]), int(stats["bytes"]))


def lookup(
    df: DataFrame,
    dim: Dimension,
    suffix: str = "_r",
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Left lookup of ``dim`` on its key; keeps every row of ``df``.

    Non-key dimension columns that collide with ``df`` get ``suffix``.
    """
    right = dim.df
    for name in right.columns:
        if name != dim.key and name in df.columns:
            right = right.withColumnRenamed(name, name + suffix)
    if dim.broadcastable(broadcast_limit):
        right = F.broadcast(right)
    joined = df.join(right, dim.key, "left")
    # A join on a column name moves the key to the front; restore the order.
    extra = [c for c in right.columns if c != dim.key]
    return joined.select(*df.columns, *extra)


def shop_attributes(shops: DataFrame) -> DataFrame:
    """Shops with ``shop_location`` and ``shop_city`` derived from the name."""
    return shops.select(
        SHOP, "shop_name", shop_location("shop_name").alias("shop_location"),
        shop_city("shop_name").alias("shop_city"),
    )


def item_attributes(items: Dimension, categories: Dimension) -> Dimension:
    """Items with their category name; keeps items whose category is missing."""
    joined = lookup(items.df, categories)
    # Every item repeats the name of its category.
    per_item = -(-categories.approx_bytes // max(1, categories.rows))
    return Dimension(joined, ITEM, items.rows, items.approx_bytes + items.rows * per_item)


def join_items(df: DataFrame, items: Dimension) -> DataFrame:
    return lookup(df, items)


def join_categories(items: DataFrame, categories: Dimension) -> DataFrame:
    return lookup(items, categories)


def join_shops(df: DataFrame, shops: Dimension) -> DataFrame:
    return lookup(df, shops)


def attach_attributes(df: DataFrame, items: Dimension, categories: Dimension, shops: Dimension) -> DataFrame:
    """Item, category and shop attributes plus shop city and location.

    A shop missing from ``shops`` (or with a NULL name) is located 'other'.
    """
    enriched_items = item_attributes(items, categories)
    shop_dim = Dimension(shop_attributes(shops.df), SHOP, shops.rows, shops.approx_bytes * 3)
    out = lookup(lookup(df, enriched_items), shop_dim)
    return out.withColumn("shop_location", F.coalesce(F.col("shop_location"), F.lit(DEFAULT_LOCATION)))


def enrich_sales(df: DataFrame, items: Dimension, categories: Dimension, shops: Dimension) -> DataFrame:
    """Daily lines with all attributes, at their own grain."""
    return attach_attributes(df, items, categories, shops)


__all__ = [
    "CATEGORY",
    "Dimension",
    "attach_attributes",
    "enrich_sales",
    "item_attributes",
    "join_categories",
    "join_items",
    "join_shops",
    "lookup",
    "profile_dimension",
    "shop_attributes",
]
