"""Jobs over the raw sales lines and the dimension tables.

Each function takes ``(spark, source_dir)`` and returns a DataFrame; the
heavy lifting lives in ``shelfcast.operators``. The ``*_SQL`` constants state
the same results in plain SQL over the source tables; the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast import schemas
from shelfcast.functions.columns import pair_key as pair_key_col
from shelfcast.functions.shops import shop_city as shop_city_col
from shelfcast.functions.shops import shop_location as shop_location_col
from shelfcast.operators import cleaning, enrich, panel
from shelfcast.plans.prepare import build_panel, load_dimensions
from shelfcast.schemas import ITEM, PERIOD, SALES_COLUMNS, SHOP
from shelfcast.session import configure, source_scoped_dir
from shelfcast.sources import store, tables


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines without exact repeats (all seven columns compared)."""
    return cleaning.dedup_rows(tables.sales(spark, source_dir))


def exact_quantile(spark: SparkSession, source_dir: str, p: float = cleaning.DEFAULT_P) -> DataFrame:
    """Exact 0.99 quantile of daily quantity over all raw lines."""
    return cleaning.exact_quantile(tables.sales(spark, source_dir), p=p)


def approx_quantile(spark: SparkSession, source_dir: str, p: float = cleaning.DEFAULT_P) -> DataFrame:
    """Sketch-based 0.99 quantile, rank error below 0.001 n."""
    return cleaning.approx_quantile(tables.sales(spark, source_dir), p=p)


def trim_upper_quantile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines at or below the global 0.99 quantile of quantity."""
    return cleaning.trim_upper_quantile(tables.sales(spark, source_dir))


def clean_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """De-duplicate, then trim at the quantile of the distinct lines."""
    return cleaning.clean_basic(tables.sales(spark, source_dir))


def approx_clean_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """``clean_basic`` with an approximate threshold."""
    return cleaning.approx_clean_basic(tables.sales(spark, source_dir))


def recent_keys(spark: SparkSession, source_dir: str, cutoff: int = cleaning.PAIR_CUTOFF) -> DataFrame:
    """(item, shop) pairs with a line after the cut-off."""
    return cleaning.recent_keys(tables.sales(spark, source_dir), [ITEM, SHOP], cutoff)


def keep_active_shops(spark: SparkSession, source_dir: str, cutoff: int = cleaning.SHOP_CUTOFF) -> DataFrame:
    """Whole history of shops with a line after the shop cut-off."""
    return cleaning.keep_active_shops(tables.sales(spark, source_dir), cutoff)


def keep_active_pairs(spark: SparkSession, source_dir: str, cutoff: int = cleaning.PAIR_CUTOFF) -> DataFrame:
    """Whole history of pairs with a line after the pair cut-off."""
    return cleaning.keep_active_pairs(tables.sales(spark, source_dir), cutoff)


def clean_sales(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily cleaning stage; publishes the cleaned table as a new
    version (the previous one is replaced whole) and returns it."""
    configure(spark)
    out = output_dir or source_scoped_dir(spark, "clean_sales", source_dir)
    cleaned = cleaning.clean_sales(tables.sales(spark, source_dir))
    version = store.publish(cleaned.sortWithinPartitions(PERIOD, SHOP), f"{out}/cleaned_sales")
    return spark.read.schema(schemas.SALES).parquet(version).select(*SALES_COLUMNS)


def fill_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with missing or NaN quantities set to 0."""
    return panel.fill_zero(tables.sales(spark, source_dir))


def shop_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """First word of each shop's name."""
    return tables.shops(spark, source_dir).select(SHOP, shop_city_col("shop_name").alias("shop_city"))


def shop_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kind of outlet of each shop, by ordered keyword rules."""
    return tables.shops(spark, source_dir).select(SHOP, shop_location_col("shop_name").alias("shop_location"))


def pair_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text key ``<item>_<shop>`` of every pair seen in sales."""
    pairs = tables.sales(spark, source_dir).select(ITEM, SHOP).distinct()
    return pairs.select(ITEM, SHOP, pair_key_col().alias("pair_key"))


def join_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with the item's name and category (NULL when unknown)."""
    items = enrich.profile_dimension(tables.item_catalog(spark, source_dir), ITEM, "item_catalog")
    return enrich.join_items(tables.sales(spark, source_dir), items)


def join_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog items with their category name (NULL when missing or unknown)."""
    cats = enrich.profile_dimension(tables.item_categories(spark, source_dir), schemas.CATEGORY, "item_categories")
    return enrich.join_categories(tables.item_catalog(spark, source_dir), cats)


def join_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with the shop's name (NULL when unknown)."""
    shops = enrich.profile_dimension(tables.shops(spark, source_dir), SHOP, "shops")
    return enrich.join_shops(tables.sales(spark, source_dir), shops)


def enrich_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with item, category and shop attributes, city and location."""
    dims = load_dimensions(spark, source_dir)
    return enrich.enrich_sales(tables.sales(spark, source_dir), dims.items, dims.categories, dims.shops)


def period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals per pair with the first known value of the payload."""
    return panel.period_rollup(
        tables.sales(spark, source_dir),
        first_columns=[schemas.SALE_DATE, schemas.PRICE, schemas.LOADED_AT],
    )


def period_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last month of the sales table."""
    return panel.period_bounds(tables.sales(spark, source_dir))


def pivot_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pair, one column per month 0..33."""
    return panel.pivot_periods(tables.sales(spark, source_dir), range(34))


def unpivot_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide matrix back to long rows, empty cells as 0."""
    return panel.unpivot_periods(panel.pivot_periods(tables.sales(spark, source_dir), range(34)))


def densify_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observed pair x every month of the range, zero-filled; the
    range and the task count come from one measuring scan of the lines."""
    lines = tables.sales(spark, source_dir)
    layout = panel.measure_layout(lines)
    tasks = layout.partitions(minimum=spark.sparkContext.defaultParallelism)
    cells = panel.period_rollup(lines)
    lo, hi = F.lit(layout.lo).cast("int"), F.lit(layout.hi).cast("int")
    return panel.expand_series(panel.series_maps(cells, partitions=tasks), lo, hi)


def sales_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched panel of the raw lines, without the cleaning stage."""
    dims = load_dimensions(spark, source_dir)
    lines = tables.sales(spark, source_dir)
    return build_panel(lines, dims, panel.measure_layout(lines))


def panel_size_estimate(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per shop: estimated item series and zero-filled panel rows.

    HyperLogLog++ keeps a fixed-size sketch per shop, so a shop with a huge
    assortment costs no more memory than a small one.
    """
    sales = tables.sales(spark, source_dir)
    bounds = panel.period_bounds(sales)
    n_periods = bounds.select("n_periods").scalar()
    items = sales.groupBy(SHOP).agg(F.approx_count_distinct(ITEM, rsd).alias("items"))
    return items.select(
        SHOP, F.col("items").cast("long"), (F.col("items") * n_periods).cast("long").alias("panel_rows")
    )


# --- ingest of a raw drop -------------------------------------------------

REASONS = ("missing_quantity", "unknown_item", "unknown_shop")


def classify_lines(lines: DataFrame, items: enrich.Dimension, shops: enrich.Dimension) -> DataFrame:
    """Lines with ``reason``: the first failed check, NULL when valid."""
    known_items = enrich.Dimension(
        items.df.select(ITEM).where(F.col(ITEM).isNotNull()).withColumn("_item_known", F.lit(True)),
        ITEM, items.rows, items.rows * 9,
    )
    known_shops = enrich.Dimension(
        shops.df.select(SHOP).where(F.col(SHOP).isNotNull()).withColumn("_shop_known", F.lit(True)),
        SHOP, shops.rows, shops.rows * 9,
    )
    checked = enrich.lookup(enrich.lookup(lines, known_items), known_shops)
    qty = F.col(schemas.QTY)
    reason = (
        F.when(qty.isNull() | F.isnan(qty), F.lit(REASONS[0]))
        .when(F.col("_item_known").isNull(), F.lit(REASONS[1]))
        .when(F.col("_shop_known").isNull(), F.lit(REASONS[2]))
    )
    return checked.select(*SALES_COLUMNS, reason.alias("reason"))


def run_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> tuple[str, str]:
    """Split a raw drop into valid lines (partitioned by month) and a
    quarantine with reasons. Each is published as a new version, so a rerun
    or a restart never leaves a row written twice."""
    configure(spark)
    out = output_dir or source_scoped_dir(spark, "sales_ingest", source_dir)
    items = enrich.profile_dimension(tables.item_catalog(spark, source_dir), ITEM, "item_catalog")
    shops = enrich.profile_dimension(tables.shops(spark, source_dir), SHOP, "shops")
    classified = classify_lines(tables.sales(spark, source_dir), items, shops)
    valid = classified.where(F.col("reason").isNull()).select(*SALES_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull())
    # Rows of a month come together in as many tasks as they fill, so a month has few files.
    valid_version = store.publish(valid.hint("rebalance", PERIOD), f"{out}/sales_valid", partition_by=[PERIOD])
    quarantine_version = store.publish(rejected, f"{out}/sales_quarantine")
    return valid_version, quarantine_version


def sales_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid lines of the drop, as stored by the ingest job."""
    valid_version, _ = run_ingest(spark, source_dir)
    return spark.read.schema(schemas.SALES).parquet(valid_version).select(*SALES_COLUMNS)


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected lines of the drop with the first reason, as stored."""
    _, quarantine_version = run_ingest(spark, source_dir)
    schema = StructType(schemas.SALES.fields + [StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(quarantine_version).select(*SALES_COLUMNS, "reason")


# --- the same results in SQL----------------------------------------------------

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM sales_train"

EXACT_QUANTILE_SQL = """
SELECT quantile_cont(item_cnt_day, 0.99) AS q
FROM sales_train WHERE NOT isnan(item_cnt_day)
"""

TRIM_UPPER_QUANTILE_SQL = """
SELECT s.* FROM sales_train s
WHERE NOT isnan(s.item_cnt_day)
  AND s.item_cnt_day <= (SELECT quantile_cont(item_cnt_day, 0.99) FROM sales_train
                         WHERE NOT isnan(item_cnt_day))
"""

CLEAN_BASIC_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_train)
SELECT d.* FROM d
WHERE NOT isnan(d.item_cnt_day)
  AND d.item_cnt_day <= (SELECT quantile_cont(item_cnt_day, 0.99) FROM d WHERE NOT isnan(item_cnt_day))
"""

RECENT_KEYS_SQL = "SELECT DISTINCT item_id, shop_id FROM sales_train WHERE date_block_num > 22"

KEEP_ACTIVE_SHOPS_SQL = """
SELECT * FROM sales_train
WHERE shop_id IN (SELECT shop_id FROM sales_train WHERE date_block_num > 28)
"""

KEEP_ACTIVE_PAIRS_SQL = """
SELECT s.* FROM sales_train s
WHERE (s.item_id, s.shop_id) IN (SELECT (item_id, shop_id) FROM sales_train WHERE date_block_num > 22)
"""

CLEAN_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_train),
t AS (
  SELECT d.* FROM d
  WHERE NOT isnan(d.item_cnt_day)
    AND d.item_cnt_day <= (SELECT quantile_cont(item_cnt_day, 0.99) FROM d WHERE NOT isnan(item_cnt_day))
),
s AS (SELECT * FROM t WHERE shop_id IN (SELECT shop_id FROM t WHERE date_block_num > 28))
SELECT * FROM s
WHERE (item_id, shop_id) IN (SELECT (item_id, shop_id) FROM s WHERE date_block_num > 22)
"""

FILL_ZERO_SQL = """
SELECT sale_date, date_block_num, shop_id, item_id, item_price,
       CASE WHEN item_cnt_day IS NULL OR isnan(item_cnt_day) THEN 0.0 ELSE item_cnt_day END AS item_cnt_day,
       loaded_at
FROM sales_train
"""

SHOP_CITY_SQL = r"""
SELECT shop_id, nullif(regexp_extract(shop_name, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+'), '') AS shop_city
FROM shops
"""

SHOP_LOCATION_SQL = """
SELECT shop_id,
  CASE
    WHEN contains(shop_name, 'ТЦ') OR contains(shop_name, 'ТРК') OR contains(shop_name, 'ТРЦ')
      OR contains(shop_name, 'МТРЦ') OR contains(shop_name, 'ТК') THEN 'shop. center'
    WHEN contains(shop_name, 'Онлайн') OR contains(shop_name, 'Интернет-магазин') THEN 'Online'
    ELSE 'other'
  END AS shop_location
FROM shops
"""

PAIR_KEY_SQL = """
SELECT DISTINCT item_id, shop_id, CAST(item_id AS VARCHAR) || '_' || CAST(shop_id AS VARCHAR) AS pair_key
FROM sales_train
"""

JOIN_ITEMS_SQL = """
SELECT s.*, i.item_name, i.item_category_id
FROM sales_train s LEFT JOIN item_catalog i USING (item_id)
"""

JOIN_CATEGORIES_SQL = """
SELECT i.item_id, i.item_name, i.item_category_id, c.item_category_name
FROM item_catalog i LEFT JOIN item_categories c ON i.item_category_id = c.item_category_id
"""

JOIN_SHOPS_SQL = """
SELECT s.*, h.shop_name FROM sales_train s LEFT JOIN shops h USING (shop_id)
"""

SHOP_ATTRIBUTES_SQL = SHOP_LOCATION_SQL.replace(
    "SELECT shop_id,", r"SELECT shop_id, shop_name, nullif(regexp_extract(shop_name, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+'), '') AS shop_city,"
)

ENRICH_SALES_SQL = f"""
WITH a AS ({SHOP_ATTRIBUTES_SQL})
SELECT s.*, i.item_name, i.item_category_id, c.item_category_name, a.shop_name,
       coalesce(a.shop_location, 'other') AS shop_location, a.shop_city
FROM sales_train s
LEFT JOIN item_catalog i ON s.item_id = i.item_id
LEFT JOIN item_categories c ON i.item_category_id = c.item_category_id
LEFT JOIN a ON s.shop_id = a.shop_id
"""

PERIOD_ROLLUP_SQL = """
SELECT item_id, shop_id, date_block_num,
  coalesce(sum(item_cnt_day) FILTER (WHERE NOT isnan(item_cnt_day)), 0.0) AS item_cnt_day,
  arg_min(sale_date, (loaded_at, sale_date)) FILTER (WHERE sale_date IS NOT NULL) AS first_sale_date,
  arg_min(item_price, (loaded_at, item_price)) FILTER (WHERE item_price IS NOT NULL) AS first_item_price,
  min(loaded_at) AS first_loaded_at
FROM sales_train GROUP BY ALL
"""

PERIOD_BOUNDS_SQL = """
SELECT min(date_block_num) AS lo, max(date_block_num) AS hi,
       max(date_block_num) - min(date_block_num) + 1 AS n_periods
FROM sales_train
"""

DENSIFY_PERIODS_SQL = """
WITH cells AS (
  SELECT item_id, shop_id, date_block_num,
         coalesce(sum(item_cnt_day) FILTER (WHERE NOT isnan(item_cnt_day)), 0.0) AS q
  FROM sales_train GROUP BY ALL
),
pairs AS (SELECT DISTINCT item_id, shop_id FROM sales_train),
periods AS (
  SELECT CAST(range AS INTEGER) AS date_block_num
  FROM range((SELECT min(date_block_num) FROM sales_train), (SELECT max(date_block_num) + 1 FROM sales_train))
)
SELECT p.item_id, p.shop_id, t.date_block_num, coalesce(c.q, 0.0) AS item_cnt_day
FROM pairs p JOIN periods t ON true
LEFT JOIN cells c ON c.item_id = p.item_id AND c.shop_id = p.shop_id AND c.date_block_num = t.date_block_num
"""

def _pivot_periods_sql(periods=range(34)) -> str:
    cells = ",\n  ".join(
        f'sum(q) FILTER (WHERE date_block_num = {p}) AS "{p}"' for p in periods
    )
    return f"""
WITH cells AS (
  SELECT item_id, shop_id, date_block_num,
         coalesce(sum(item_cnt_day) FILTER (WHERE NOT isnan(item_cnt_day)), 0.0) AS q
  FROM sales_train GROUP BY ALL
)
SELECT item_id, shop_id,
  {cells}
FROM cells GROUP BY item_id, shop_id
"""


PIVOT_PERIODS_SQL = _pivot_periods_sql()

UNPIVOT_PERIODS_SQL = """
WITH cells AS (
  SELECT item_id, shop_id, date_block_num,
         coalesce(sum(item_cnt_day) FILTER (WHERE NOT isnan(item_cnt_day)), 0.0) AS q
  FROM sales_train GROUP BY ALL
),
pairs AS (SELECT DISTINCT item_id, shop_id FROM sales_train),
periods AS (SELECT CAST(range AS INTEGER) AS date_block_num FROM range(0, 34))
SELECT p.item_id, p.shop_id, t.date_block_num, coalesce(c.q, 0.0) AS item_cnt_day
FROM pairs p JOIN periods t ON true
LEFT JOIN cells c ON c.item_id = p.item_id AND c.shop_id = p.shop_id AND c.date_block_num = t.date_block_num
"""

def panel_sql(lines_sql: str) -> str:
    """SQL of the enriched, zero-filled panel of the lines ``lines_sql``."""
    return f"""
WITH lines AS ({lines_sql}),
cells AS (
  SELECT item_id, shop_id, date_block_num,
         coalesce(sum(item_cnt_day) FILTER (WHERE NOT isnan(item_cnt_day)), 0.0) AS q
  FROM lines GROUP BY ALL
),
pairs AS (SELECT DISTINCT item_id, shop_id FROM lines),
periods AS (
  SELECT CAST(range AS INTEGER) AS date_block_num
  FROM range((SELECT min(date_block_num) FROM lines), (SELECT max(date_block_num) + 1 FROM lines))
),
a AS ({SHOP_ATTRIBUTES_SQL})
SELECT p.item_id, p.shop_id, t.date_block_num, coalesce(c.q, 0.0) AS item_cnt_day,
       i.item_name, i.item_category_id, k.item_category_name, a.shop_name,
       coalesce(a.shop_location, 'other') AS shop_location, a.shop_city
FROM pairs p JOIN periods t ON true
LEFT JOIN cells c ON c.item_id = p.item_id AND c.shop_id = p.shop_id AND c.date_block_num = t.date_block_num
LEFT JOIN item_catalog i ON p.item_id = i.item_id
LEFT JOIN item_categories k ON i.item_category_id = k.item_category_id
LEFT JOIN a ON p.shop_id = a.shop_id
"""


SALES_PANEL_SQL = panel_sql("SELECT * FROM sales_train")

SALES_QUARANTINE_SQL = """
SELECT s.*,
  CASE WHEN s.item_cnt_day IS NULL OR isnan(s.item_cnt_day) THEN 'missing_quantity'
       WHEN s.item_id NOT IN (SELECT item_id FROM item_catalog) THEN 'unknown_item'
       ELSE 'unknown_shop' END AS reason
FROM sales_train s
WHERE s.item_cnt_day IS NULL OR isnan(s.item_cnt_day)
   OR s.item_id NOT IN (SELECT item_id FROM item_catalog)
   OR s.shop_id NOT IN (SELECT shop_id FROM shops)
"""

SALES_INGEST_SQL = """
SELECT s.* FROM sales_train s
WHERE s.item_cnt_day IS NOT NULL AND NOT isnan(s.item_cnt_day)
  AND s.item_id IN (SELECT item_id FROM item_catalog)
  AND s.shop_id IN (SELECT shop_id FROM shops)
"""
