"""Small scalar expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(col: str | Column) -> Column:
    """NaN becomes NULL; aggregates then skip it like any missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def pair_key(item: str = "item_id", shop: str = "shop_id") -> Column:
    """Composite text key of an (item, shop) pair, item first: ``1042_5``."""
    return F.concat(F.col(item).cast("string"), F.lit("_"), F.col(shop).cast("string"))
