"""Reports for monitoring the daily job and summarising the panel.

Each function takes ``(spark, source_dir)``. Reports over cleaned lines or
the panel read the lines that the first of them stored, until the source changes
(``prepare.published_cleaned``); each loads only the tables it uses. The ``*_SQL`` constants restate them for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import panel, reports
from shelfcast.plans.prepare import cleaned_lines, load_dimension, load_dimensions, panel_series
from shelfcast.plans.sales_jobs import CLEAN_SALES_SQL, SHOP_ATTRIBUTES_SQL, panel_sql
from shelfcast.sources import tables


def monthly_shop_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned units, lines and distinct items per shop and month."""
    return reports.monthly_shop_totals(cleaned_lines(spark, source_dir), load_dimension(spark, source_dir, "shops"))


def _series_and_bounds(spark: SparkSession, source_dir: str):
    dims = load_dimensions(spark, source_dir)
    lines = cleaned_lines(spark, source_dir)
    lo, hi = panel.bounds_columns(lines)
    return panel_series(lines, dims), lo, hi


def category_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel units, pairs and selling pairs per category and month."""
    series, lo, hi = _series_and_bounds(spark, source_dir)
    return reports.category_month_totals(series, lo, hi)


def location_city_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel units, shops and pairs per shop location and city."""
    series, _, _ = _series_and_bounds(spark, source_dir)
    return reports.location_city_totals(series)


def top_items_per_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling items of each shop after cleaning."""
    return reports.top_items_per_shop(cleaned_lines(spark, source_dir), load_dimension(spark, source_dir, "item_catalog"))


def clean_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, units and pairs after each cleaning stage."""
    return reports.stage_counts(tables.sales(spark, source_dir))


def shop_trading_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last trading month of each shop and its activity."""
    return reports.shop_trading_windows(tables.sales(spark, source_dir), load_dimension(spark, source_dir, "shops"))


def pair_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selling life of every (item, shop) pair."""
    return reports.pair_lifetimes(tables.sales(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown items in sales, unknown or missing categories in the catalog."""
    return reports.orphan_references(
        tables.sales(spark, source_dir),
        tables.item_catalog(spark, source_dir),
        tables.item_categories(spark, source_dir),
    )


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats and re-sent copies per month."""
    return reports.duplicate_report(tables.sales(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines loaded after their month ended, and the longest delay."""
    return reports.late_arrival_report(tables.sales(spark, source_dir))


# --- the same results in SQL----------------------------------------------------

PANEL_SQL = panel_sql(CLEAN_SALES_SQL)

MONTHLY_SHOP_TOTALS_SQL = f"""
WITH cleaned AS ({CLEAN_SALES_SQL}), a AS ({SHOP_ATTRIBUTES_SQL})
SELECT c.shop_id, c.date_block_num, a.shop_city, coalesce(a.shop_location, 'other') AS shop_location,
       sum(c.item_cnt_day) AS units, count(*) AS lines, count(DISTINCT c.item_id) AS items
FROM cleaned c LEFT JOIN a ON c.shop_id = a.shop_id
GROUP BY c.shop_id, c.date_block_num, a.shop_city, a.shop_location
"""

CATEGORY_MONTH_TOTALS_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT item_category_id, date_block_num, max(item_category_name) AS item_category_name,
       sum(item_cnt_day) AS units, count(*) AS pairs, count(*) FILTER (WHERE item_cnt_day <> 0) AS selling_pairs
FROM panel GROUP BY item_category_id, date_block_num
"""

LOCATION_CITY_TOTALS_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT shop_location, shop_city, sum(item_cnt_day) AS units, count(DISTINCT shop_id) AS shops,
       count(DISTINCT (item_id, shop_id)) AS pairs
FROM panel GROUP BY shop_location, shop_city
"""

TOP_ITEMS_PER_SHOP_SQL = f"""
WITH cleaned AS ({CLEAN_SALES_SQL}),
u AS (SELECT shop_id, item_id, sum(item_cnt_day) AS units FROM cleaned GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY units DESC, item_id) AS rank FROM u)
SELECT r.shop_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, i.item_name, r.units
FROM r LEFT JOIN item_catalog i ON r.item_id = i.item_id
WHERE r.rank <= 10
"""

CLEAN_STAGE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_train),
t AS (
  SELECT d.* FROM d
  WHERE NOT isnan(d.item_cnt_day)
    AND d.item_cnt_day <= (SELECT quantile_cont(item_cnt_day, 0.99) FROM d WHERE NOT isnan(item_cnt_day))
),
s AS (SELECT * FROM t WHERE shop_id IN (SELECT shop_id FROM t WHERE date_block_num > 28)),
p AS (SELECT * FROM s WHERE (item_id, shop_id) IN (SELECT (item_id, shop_id) FROM s WHERE date_block_num > 22)),
stages AS (
  SELECT 1 AS step, 'raw' AS stage, * FROM sales_train
  UNION ALL SELECT 2, 'dedup', * FROM d
  UNION ALL SELECT 3, 'trim', * FROM t
  UNION ALL SELECT 4, 'active_shops', * FROM s
  UNION ALL SELECT 5, 'active_pairs', * FROM p
)
SELECT CAST(step AS INTEGER) AS step, stage, count(*) AS rows,
       coalesce(sum(item_cnt_day) FILTER (WHERE NOT isnan(item_cnt_day)), 0.0) AS units,
       count(DISTINCT (item_id, shop_id)) AS pairs
FROM stages GROUP BY step, stage
"""

SHOP_TRADING_WINDOWS_SQL = """
SELECT s.shop_id, any_value(h.shop_name) AS shop_name, min(date_block_num) AS first_period,
       max(date_block_num) AS last_period, CAST(count(DISTINCT date_block_num) AS INTEGER) AS months,
       count(*) AS lines, max(date_block_num) > 28 AS active
FROM sales_train s LEFT JOIN shops h ON s.shop_id = h.shop_id
GROUP BY s.shop_id
"""

PAIR_LIFETIMES_SQL = """
SELECT item_id, shop_id, min(date_block_num) AS first_period, max(date_block_num) AS last_period,
       CAST(count(DISTINCT date_block_num) AS INTEGER) AS months,
       coalesce(sum(item_cnt_day) FILTER (WHERE NOT isnan(item_cnt_day)), 0.0) AS units,
       max(date_block_num) > 22 AS active
FROM sales_train GROUP BY item_id, shop_id
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'unknown_item' AS kind, item_id AS id, count(*) AS rows
FROM sales_train WHERE item_id NOT IN (SELECT item_id FROM item_catalog) GROUP BY item_id
UNION ALL
SELECT 'unknown_category', item_category_id, count(*)
FROM item_catalog
WHERE item_category_id IS NOT NULL
  AND item_category_id NOT IN (SELECT item_category_id FROM item_categories)
GROUP BY item_category_id
UNION ALL
SELECT 'missing_category', item_id, 1 FROM item_catalog WHERE item_category_id IS NULL
"""

DUPLICATE_REPORT_SQL = """
WITH d7 AS (SELECT date_block_num, count(*) AS n FROM (SELECT DISTINCT * FROM sales_train) GROUP BY ALL),
d6 AS (
  SELECT date_block_num, count(*) AS n
  FROM (SELECT DISTINCT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day FROM sales_train)
  GROUP BY ALL
),
l AS (SELECT date_block_num, count(*) AS n FROM sales_train GROUP BY ALL)
SELECT l.date_block_num, l.n AS lines, l.n - d7.n AS exact_repeats, d7.n - d6.n AS resent
FROM l JOIN d7 USING (date_block_num) JOIN d6 USING (date_block_num)
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT date_block_num, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at >= CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH AS TIMESTAMP))
         AS late_lines,
       CAST(max(CAST(loaded_at AS DATE) - sale_date) AS INTEGER) AS max_delay_days
FROM sales_train GROUP BY date_block_num
"""
