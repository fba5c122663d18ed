"""Features of panel rows and series that look back in time.

Both work on the panel's series form: one row per (item, shop) pair with a map of
its non-empty periods. A lag is a look-up in that map, so no window is sorted and
zeros are written only with the final rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import CATEGORY, ITEM, PERIOD, QTY, SHOP
from shelfcast.session import staging_dir
from shelfcast.sources import store

LAGS = (1, 2, 3, 6, 12)
GROUPS = {"item_mean": ITEM, "shop_mean": SHOP, "category_mean": CATEGORY}
# Groups are broadcast up to this many (at most 12 bytes for each of their periods).
BROADCAST_GROUPS = 50_000

# Demand is intermittent from this mean gap between selling months on, and erratic
# from this squared coefficient of variation on.
GAP_LIMIT, VARIATION_LIMIT = 1.32, 0.49


def group_totals(series: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (NULL is one of its own): number of pairs, and a map
    from period to their total."""
    pairs = F.array(F.struct(F.lit(None).cast("int").alias("key"), F.lit(1.0).alias("value")))
    entries = series.select(F.col(key).alias("_key"), F.inline(F.concat(F.map_entries("cells"), pairs)).alias("period", "units"))
    totals = entries.groupBy("_key", "period").agg(F.sum("units").alias("units"))
    known = F.when(F.col("period").isNotNull(), F.struct("period", "units"))
    return totals.groupBy("_key").agg(
        F.max(F.when(F.col("period").isNull(), F.col("units"))).alias(f"_{key}_pairs"),
        F.map_from_entries(F.collect_list(known)).alias(f"_{key}_totals"),
    )


def lag_features(series: DataFrame, lo: int | None, hi: int | None, lags: Sequence[int] = LAGS) -> DataFrame:
    """Panel rows of ``series`` (item_id, shop_id, item_category_id, cells) for the
    periods ``lo`` to ``hi``, with what was known before each.

    ``lag_<k>`` is the pair's quantity k periods earlier, zero-filled, and NULL
    before ``lo``. ``item_mean``, ``shop_mean`` and ``category_mean`` are the means
    of the previous period over all pairs of the group, NULL in the first period.
    """
    out = series
    for key in GROUPS.values():
        totals = store.stage_sized(group_totals(series, key), staging_dir(series.sparkSession, f"totals_{key}"), BROADCAST_GROUPS)
        out = out.join(totals, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
    periods = F.sequence(F.lit(lo), F.lit(hi)) if lo is not None else F.array().cast("array<int>")
    rows = out.select("*", F.explode(periods).alias(PERIOD))

    def units(cells: str, back: int) -> Column:
        return F.coalesce(F.try_element_at(F.col(cells), F.col(PERIOD) - back), F.lit(0.0))

    earlier = {f"lag_{k}": F.when(F.col(PERIOD) - k >= F.lit(lo), units("cells", k)) for k in lags}
    means = {
        name: F.when(F.col(PERIOD) > F.lit(lo), units(f"_{key}_totals", 1) / F.col(f"_{key}_pairs")) for name, key in GROUPS.items()
    }
    return rows.select(ITEM, SHOP, PERIOD, units("cells", 0).alias(QTY), *[c.alias(n) for n, c in (earlier | means).items()])


def demand_patterns(series: DataFrame, last_period: Column) -> DataFrame:
    """Sort each series into smooth, erratic, intermittent or lumpy demand.

    ``adi`` is the mean gap between selling months since the first one, and ``cv2``
    the squared coefficient of variation of their quantities, both rounded to six
    decimals before they are compared with the limits. A series that never sold
    (empty, or returns only) has the pattern 'none'.
    """
    selling = F.map_filter("cells", lambda _, units: units > 0)
    found = series.select(ITEM, SHOP, F.map_values(selling).alias("units"), F.array_min(F.map_keys(selling)).alias("first"))
    n = F.size("units")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)

    # The variance over the squared mean, in sums that are exact for whole units.
    square = total(F.col("units")) * total(F.col("units"))
    spread = n * total(F.transform("units", lambda x: x * x)) - square
    months = F.coalesce(last_period - F.col("first") + 1, F.lit(0)).cast("int")
    found = found.select(
        ITEM, SHOP, months.alias("months"), n.alias("selling_months"),
        F.when(n > 0, F.round(months / n, 6)).alias("adi"),
        F.when(n > 0, F.round(spread / square, 6)).alias("cv2"),
    )
    rare, varied = F.col("adi") >= GAP_LIMIT, F.col("cv2") >= VARIATION_LIMIT
    pattern = (
        F.when(F.col("selling_months") == 0, "none").when(rare & varied, "lumpy").when(rare, "intermittent")
        .when(varied, "erratic").otherwise("smooth")
    )
    return found.withColumn("pattern", pattern)
