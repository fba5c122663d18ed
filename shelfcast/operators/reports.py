"""Monitoring and summary reports over sales lines and the panel.

All are aggregations with map-side combine. Reports over the panel work on
its series form (one row per pair with a map of non-empty cells) instead of
the expanded rows: a pair has a row for every period of the range, so counts
of pairs per period are known without generating the zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import finite_or_null
from shelfcast.functions.shops import DEFAULT_LOCATION
from shelfcast.operators import cleaning
from shelfcast.operators.enrich import Dimension, lookup, shop_attributes
from shelfcast.operators.panel import period_total
from shelfcast.schemas import CATEGORY, ITEM, LOADED_AT, PERIOD, QTY, SALE_DATE, SALES_COLUMNS, SHOP
from shelfcast.session import staging_dir
from shelfcast.sources import store


def monthly_shop_totals(lines: DataFrame, shops: Dimension) -> DataFrame:
    """Units, lines and distinct items per shop and month, with the shop's
    city and location ('other' and NULL city for an unknown shop)."""
    totals = lines.groupBy(SHOP, PERIOD).agg(
        F.sum(QTY).alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(ITEM).alias("items"),
    )
    attrs = Dimension(
        shop_attributes(shops.df).select(SHOP, "shop_city", "shop_location"), SHOP, shops.rows, shops.approx_bytes
    )
    out = lookup(totals, attrs)
    return out.select(
        SHOP,
        PERIOD,
        "shop_city",
        F.coalesce("shop_location", F.lit(DEFAULT_LOCATION)).alias("shop_location"),
        F.col("units").cast("double").alias("units"),
        "lines",
        "items",
    )


def category_month_totals(series: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Per category and period of the panel: units, pairs and selling pairs.

    ``series`` is the panel in series form (pair, attributes, ``cells`` map).
    Every pair has a row for each period lo..hi, so ``pairs`` is the number of
    the category's series; only non-empty cells need to be expanded.
    """
    cells = series.select(
        CATEGORY, F.explode("cells").alias(PERIOD, QTY)
    ).groupBy(CATEGORY, PERIOD).agg(
        F.sum(QTY).alias("units"),
        F.count_if(F.col(QTY) != 0).alias("selling_pairs"),
    )
    per_category = series.groupBy(CATEGORY).agg(
        F.max("item_category_name").alias("item_category_name"),
        F.count(F.lit(1)).alias("pairs"),
    )
    grid = per_category.select(
        CATEGORY, "item_category_name", "pairs",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias(PERIOD),
    )
    joined = grid.join(
        cells,
        grid[CATEGORY].eqNullSafe(cells[CATEGORY]) & (grid[PERIOD] == cells[PERIOD]),
        "left",
    )
    return joined.select(
        grid[CATEGORY].alias(CATEGORY),
        grid[PERIOD].cast("int").alias(PERIOD),
        grid["item_category_name"],
        F.coalesce(cells["units"], F.lit(0.0)).alias("units"),
        grid["pairs"],
        F.coalesce(cells["selling_pairs"], F.lit(0)).cast("long").alias("selling_pairs"),
    )


def location_city_totals(series: DataFrame) -> DataFrame:
    """Per shop location and city of the panel: units, shops and pairs."""
    pair_units = F.aggregate(F.map_values("cells"), F.lit(0.0), lambda acc, v: acc + v)
    return series.groupBy("shop_location", "shop_city").agg(
        F.coalesce(F.sum(pair_units), F.lit(0.0)).alias("units"),
        F.count_distinct(SHOP).alias("shops"),
        F.count(F.lit(1)).alias("pairs"),
    )


def top_items_per_shop(lines: DataFrame, items: Dimension, k: int = 10) -> DataFrame:
    """The ``k`` items with the most units per shop, ties by item id.

    The row-number filter lets Spark keep only the top ``k`` per shop in each
    task before the shuffle (window group limit), so a big shop never sends
    all its items to one task.
    """
    units = lines.groupBy(SHOP, ITEM).agg(F.sum(QTY).alias("units"))
    order = Window.partitionBy(SHOP).orderBy(F.col("units").desc(), F.col(ITEM).asc())
    ranked = units.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = Dimension(items.df.select(ITEM, "item_name"), ITEM, items.rows, items.approx_bytes)
    out = lookup(ranked, names)
    return out.select(SHOP, F.col("rank").cast("int"), ITEM, "item_name", F.col("units").cast("double"))


def stage_counts(
    raw: DataFrame,
    p: float = cleaning.DEFAULT_P,
    shop_cutoff: int = cleaning.SHOP_CUTOFF,
    pair_cutoff: int = cleaning.PAIR_CUTOFF,
) -> DataFrame:
    """Rows, units and pairs left after each stage of ``clean_sales``.

    One pass instead of five: raw lines are collapsed to distinct rows with a
    multiplicity, each row is flagged with the stages it survives, and one
    aggregate per pair followed by one global aggregate yields all stages.
    """
    distinct = raw.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    distinct = store.stage(distinct, staging_dir(raw.sparkSession, "line_counts"))
    threshold = cleaning.exact_threshold(distinct, QTY, p)
    kept = ~F.isnan(QTY) & (F.col(QTY) <= threshold)
    flagged = distinct.withColumn("_kept", F.coalesce(kept, F.lit(False)))
    active_shops = cleaning.counted_keys(
        flagged.where(F.col("_kept") & (F.col(PERIOD) > shop_cutoff)).select(SHOP, F.lit(True).alias("_shop_active")).distinct()
    )
    flagged = flagged.join(active_shops, SHOP, "left").withColumn(
        "_shop_kept", F.col("_kept") & F.coalesce("_shop_active", F.lit(False))
    )
    units = finite_or_null(QTY)
    per_pair = flagged.groupBy(ITEM, SHOP).agg(
        F.sum("_n").alias("raw_rows"),
        F.sum(units * F.col("_n")).alias("raw_units"),
        F.count(F.lit(1)).alias("dedup_rows"),
        F.sum(units).alias("dedup_units"),
        F.count_if("_kept").alias("trim_rows"),
        F.sum(F.when(F.col("_kept"), units)).alias("trim_units"),
        F.count_if("_shop_kept").alias("shop_rows"),
        F.sum(F.when(F.col("_shop_kept"), units)).alias("shop_units"),
        F.max(F.when(F.col("_shop_kept"), F.col(PERIOD))).alias("_last_kept"),
    )
    pair_active = F.coalesce(F.col("_last_kept") > pair_cutoff, F.lit(False))
    totals = per_pair.agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("raw_units").alias("raw_units"),
        F.count_if(F.col("raw_rows") > 0).alias("raw_pairs"),
        F.sum("dedup_rows").alias("dedup_rows"),
        F.sum("dedup_units").alias("dedup_units"),
        F.count_if(F.col("dedup_rows") > 0).alias("dedup_pairs"),
        F.sum("trim_rows").alias("trim_rows"),
        F.sum("trim_units").alias("trim_units"),
        F.count_if(F.col("trim_rows") > 0).alias("trim_pairs"),
        F.sum("shop_rows").alias("shop_rows"),
        F.sum("shop_units").alias("shop_units"),
        F.count_if(F.col("shop_rows") > 0).alias("shop_pairs"),
        F.sum(F.when(pair_active, F.col("shop_rows"))).alias("pair_rows"),
        F.sum(F.when(pair_active, F.col("shop_units"))).alias("pair_units"),
        F.count_if(pair_active & (F.col("shop_rows") > 0)).alias("pair_pairs"),
    )
    stages = [("raw", "raw"), ("dedup", "dedup"), ("trim", "trim"), ("active_shops", "shop"), ("active_pairs", "pair")]
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(name).alias("stage"),
                F.coalesce(F.col(f"{prefix}_rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.col(f"{prefix}_units"), F.lit(0.0)).cast("double").alias("units"),
                F.coalesce(F.col(f"{prefix}_pairs"), F.lit(0)).cast("long").alias("pairs"),
            )
            for i, (name, prefix) in enumerate(stages)
        ]
    )
    return totals.select(F.inline(rows))


def shop_trading_windows(lines: DataFrame, shops: Dimension, cutoff: int = cleaning.SHOP_CUTOFF) -> DataFrame:
    """First and last month per shop, months and lines, and activity."""
    windows = lines.groupBy(SHOP).agg(
        F.min(PERIOD).alias("first_period"),
        F.max(PERIOD).alias("last_period"),
        F.count_distinct(PERIOD).cast("int").alias("months"),
        F.count(F.lit(1)).alias("lines"),
    )
    out = lookup(windows, Dimension(shops.df.select(SHOP, "shop_name"), SHOP, shops.rows, shops.approx_bytes))
    return out.select(
        SHOP, "shop_name", "first_period", "last_period", "months", "lines",
        (F.col("last_period") > cutoff).alias("active"),
    )


def pair_lifetimes(lines: DataFrame, cutoff: int = cleaning.PAIR_CUTOFF) -> DataFrame:
    """Selling life of every (item, shop) pair."""
    return lines.groupBy(ITEM, SHOP).agg(
        F.min(PERIOD).alias("first_period"),
        F.max(PERIOD).alias("last_period"),
        F.count_distinct(PERIOD).cast("int").alias("months"),
        period_total(QTY).alias("units"),
    ).withColumn("active", F.col("last_period") > cutoff)


def orphan_references(lines: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Broken links of the snowflake, one row per problem.

    Sales are first collapsed to one row per item (map-side combine), so the
    anti-join runs at item grain, not at line grain.
    """
    item_lines = lines.groupBy(ITEM).agg(F.count(F.lit(1)).alias("rows"))
    unknown_items = item_lines.join(items.select(ITEM), ITEM, "left_anti").select(
        F.lit("unknown_item").alias("kind"), F.col(ITEM).alias("id"), "rows"
    )
    unknown_categories = (
        items.where(F.col(CATEGORY).isNotNull())
        .join(categories.select(CATEGORY), CATEGORY, "left_anti")
        .groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("unknown_category").alias("kind"), F.col(CATEGORY).alias("id"), "rows")
    )
    missing = items.where(F.col(CATEGORY).isNull()).select(
        F.lit("missing_category").alias("kind"), F.col(ITEM).alias("id"), F.lit(1).cast("long").alias("rows")
    )
    return unknown_items.unionByName(unknown_categories).unionByName(missing)


def duplicate_report(lines: DataFrame) -> DataFrame:
    """Per month: lines, exact repeats, and re-sent copies (rows equal but
    for the load time)."""
    without_load = [c for c in SALES_COLUMNS if c != LOADED_AT]
    exact = lines.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    resent = exact.groupBy(*without_load).agg(
        F.sum("_n").alias("_lines"), F.count(F.lit(1)).alias("_distinct")
    )
    return resent.groupBy(PERIOD).agg(
        F.sum("_lines").alias("lines"),
        F.sum("_distinct").alias("_d7"),
        F.count(F.lit(1)).alias("_d6"),
    ).select(
        PERIOD,
        F.col("lines").cast("long"),
        (F.col("lines") - F.col("_d7")).cast("long").alias("exact_repeats"),
        (F.col("_d7") - F.col("_d6")).cast("long").alias("resent"),
    )


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Per month of sale: lines, lines loaded after that month ended, and
    the largest delay in whole days between sale date and load date."""
    month_end = F.add_months(F.trunc(SALE_DATE, "month"), 1).cast("timestamp_ntz")
    return lines.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(LOADED_AT) >= month_end).alias("late_lines"),
        F.max(F.datediff(F.to_date(LOADED_AT), F.col(SALE_DATE))).cast("int").alias("max_delay_days"),
    )
