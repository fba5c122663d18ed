"""Jobs on the prepared panel: look-back features, kinds of demand, and what late
sales changed. The ``*_SQL`` constants restate them for tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import enrich, features, panel
from shelfcast.plans.prepare import cleaned_lines, load_dimension, read_panel
from shelfcast.plans.refresh import refresh_panel
from shelfcast.plans.report_jobs import PANEL_SQL
from shelfcast.schemas import CATEGORY, ITEM, PERIOD, QTY, SHOP
from shelfcast.session import staging_dir
from shelfcast.sources import store

# Load cut-offs a month apart, and the change in units that counts as one.
BEFORE, AFTER = datetime(2021, 7, 1), datetime(2021, 8, 1)
TOLERANCE = 0.000001


def panel_lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every panel row with the pair's earlier sales and the previous month's means
    of its item, shop and category."""
    lines = cleaned_lines(spark, source_dir)
    layout = panel.measure_layout(lines)
    series = panel.series_maps(panel.period_rollup(lines), partitions=layout.partitions(spark.sparkContext.defaultParallelism))
    items = load_dimension(spark, source_dir, "item_catalog")
    categories = enrich.Dimension(items.df.select(ITEM, CATEGORY), ITEM, items.rows, items.rows * 16)
    series = store.stage(enrich.lookup(series, categories), staging_dir(spark, "series"))
    return features.lag_features(series, layout.lo, layout.hi)


def demand_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The kind of demand of every item in every shop."""
    lines = cleaned_lines(spark, source_dir)
    _, last = panel.bounds_columns(lines)
    return features.demand_patterns(panel.series_maps(panel.period_rollup(lines)), last)


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells of two panels that differ, in the periods that both cover.

    A cell that only one of them has was 'added' or 'removed', one whose quantity
    differs was 'restated'; changed attributes do not count.

    Panels are zero-filled, so a pair that both have has all its cells in both, and its
    zeros are equal. Only cells with sales are compared, and the first cell of every
    pair, which tells whether a panel has the pair.
    """
    bounds = [side.agg(F.min(PERIOD).alias("lo"), F.max(PERIOD).alias("hi")).first() for side in (old, new)]
    if any(b["lo"] is None for b in bounds):
        lo, hi = 0, -1
    else:
        lo, hi = max(b["lo"] for b in bounds), min(b["hi"] for b in bounds)
    key, period = [ITEM, SHOP, PERIOD], F.col(PERIOD)
    telling = period.between(lo, hi) & ((F.col(QTY) != 0) | (period == lo))
    before, after = (
        side.where(telling).select(*key, F.col(QTY).alias(name)) for side, name in ((old, "units_before"), (new, "units_after"))
    )
    known = store.stage(before.join(after, key, "full"), staging_dir(old.sparkSession, "compared_cells"))
    presence = F.when(F.col("units_before").isNull(), "added").when(F.col("units_after").isNull(), "removed")
    one_sided = known.where(period == lo).withColumn("change", presence).where("change is not null")
    cells = one_sided.select(ITEM, SHOP, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(PERIOD), "change")
    units_before, units_after = (F.coalesce(F.col(name), F.lit(0.0)) for name in ("units_before", "units_after"))
    restated = F.when(F.abs(units_after - units_before) > TOLERANCE, "restated")
    joined = known.join(cells, key, "full").withColumn("change", F.coalesce("change", restated)).where("change is not null")
    return joined.select(
        *key, "change",
        F.when(F.col("change") != "added", units_before).alias("units_before"),
        F.when(F.col("change") != "removed", units_after).alias("units_after"),
    )


def panel_restatements(spark: SparkSession, source_dir: str, before: datetime = BEFORE, after: datetime = AFTER) -> DataFrame:
    """What sales that were loaded between two cut-offs changed in the panel. Each
    panel is prepared from the lines known at its cut-off."""
    versions = {cutoff: refresh_panel(spark, source_dir, cutoff) for cutoff in sorted({before, after})}
    return changed_cells(read_panel(spark, versions[before]), read_panel(spark, versions[after]))


PANEL_LAG_FEATURES_SQL = f"""
WITH p AS ({PANEL_SQL}),
item AS (SELECT item_id, date_block_num + 1 AS next, avg(item_cnt_day) AS m FROM p GROUP BY ALL),
shop AS (SELECT shop_id, date_block_num + 1 AS next, avg(item_cnt_day) AS m FROM p GROUP BY ALL),
cat AS (SELECT item_category_id AS c, date_block_num + 1 AS next, avg(item_cnt_day) AS m FROM p GROUP BY ALL)
SELECT p.item_id, p.shop_id, p.date_block_num, p.item_cnt_day,
  lag(item_cnt_day, 1) OVER w AS lag_1, lag(item_cnt_day, 2) OVER w AS lag_2, lag(item_cnt_day, 3) OVER w AS lag_3,
  lag(item_cnt_day, 6) OVER w AS lag_6, lag(item_cnt_day, 12) OVER w AS lag_12,
  item.m AS item_mean, shop.m AS shop_mean, cat.m AS category_mean
FROM p
LEFT JOIN item ON item.item_id = p.item_id AND item.next = p.date_block_num
LEFT JOIN shop ON shop.shop_id = p.shop_id AND shop.next = p.date_block_num
LEFT JOIN cat ON cat.c IS NOT DISTINCT FROM p.item_category_id AND cat.next = p.date_block_num
WINDOW w AS (PARTITION BY p.item_id, p.shop_id ORDER BY p.date_block_num)
"""

DEMAND_PATTERNS_SQL = f"""
WITH p AS ({PANEL_SQL}),
last AS (SELECT max(date_block_num) AS m FROM p),
s AS (
  SELECT item_id, shop_id,
    CAST(coalesce((SELECT m FROM last) - min(date_block_num) FILTER (WHERE item_cnt_day > 0) + 1, 0) AS INTEGER) AS months,
    CAST(count(*) FILTER (WHERE item_cnt_day > 0) AS INTEGER) AS selling_months,
    sum(item_cnt_day) FILTER (WHERE item_cnt_day > 0) AS total,
    sum(item_cnt_day * item_cnt_day) FILTER (WHERE item_cnt_day > 0) AS squares
  FROM p GROUP BY ALL
),
r AS (SELECT item_id, shop_id, months, selling_months, round(months / nullif(selling_months, 0), 6) AS adi,
  round((selling_months * squares - total * total) / (total * total), 6) AS cv2 FROM s)
SELECT *, CASE WHEN selling_months = 0 THEN 'none' WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi < 1.32 THEN 'erratic'
               WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM r
"""


def _panel_restatements_sql() -> str:
    def panel_at(cutoff: datetime) -> str:
        return PANEL_SQL.replace("FROM sales_train", f"FROM (SELECT * FROM sales_train WHERE loaded_at <= TIMESTAMP '{cutoff}')")

    return f"""
WITH a AS ({panel_at(BEFORE)}), b AS ({panel_at(AFTER)}),
lo AS (SELECT greatest((SELECT min(date_block_num) FROM a), (SELECT min(date_block_num) FROM b)) AS v),
hi AS (SELECT least((SELECT max(date_block_num) FROM a), (SELECT max(date_block_num) FROM b)) AS v),
j AS (
  SELECT item_id, shop_id, date_block_num, a.item_cnt_day AS units_before, b.item_cnt_day AS units_after
  FROM a FULL JOIN b USING (item_id, shop_id, date_block_num)
  WHERE date_block_num BETWEEN (SELECT v FROM lo) AND (SELECT v FROM hi)
)
SELECT item_id, shop_id, date_block_num,
  CASE WHEN units_before IS NULL THEN 'added' WHEN units_after IS NULL THEN 'removed' ELSE 'restated' END AS change,
  units_before, units_after
FROM j WHERE units_before IS NULL OR units_after IS NULL OR abs(units_before - units_after) > 0.000001
"""


PANEL_RESTATEMENTS_SQL = _panel_restatements_sql()
