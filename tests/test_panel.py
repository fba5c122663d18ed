"""Rollup, zero fill, pivot round trip and the panel's laws."""

import datetime

from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import panel


def lines(spark, rows, prices=None):
    data = []
    for i, (item, shop, period, qty) in enumerate(rows):
        price = prices[i] if prices else 1.0
        data.append((datetime.date(2019, 1, 1 + i), period, shop, item, price, qty, datetime.datetime(2019, 2, 1, 0, i)))
    return spark.createDataFrame(data, schemas.SALES)


F2 = [(0, 0, 0, 1.0), (0, 0, 0, 2.0), (0, 0, 2, 4.0), (1, 1, 1, 5.0), (1, 1, 1, -5.0), (2, 0, 2, 7.0)]


def test_zero_fill_by_hand(spark):
    got = {(r.item_id, r.shop_id, r.date_block_num): r.item_cnt_day for r in panel.densify_periods(lines(spark, F2)).collect()}
    assert got == {
        (0, 0, 0): 3.0, (0, 0, 1): 0.0, (0, 0, 2): 4.0,
        (1, 1, 0): 0.0, (1, 1, 1): 0.0, (1, 1, 2): 0.0,
        (2, 0, 0): 0.0, (2, 0, 1): 0.0, (2, 0, 2): 7.0,
    }


def test_period_without_rows_is_zero_filled(spark):
    rows = [r for r in F2 if r[:2] != (1, 1)]
    out = panel.densify_periods(lines(spark, rows))
    assert out.count() == 6
    assert out.where(F.col("date_block_num") == 1).agg(F.sum("item_cnt_day")).first()[0] == 0.0


def test_empty_input_gives_empty_panel(spark):
    assert panel.densify_periods(lines(spark, F2).limit(0)).count() == 0


def test_first_known_value_in_load_order(spark):
    df = lines(spark, [(0, 0, 0, 1.0), (0, 0, 0, 1.0), (0, 0, 0, 1.0)], prices=[None, 20.0, 10.0])
    row = panel.period_rollup(df, first_columns=["item_price"]).first()
    assert row["first_item_price"] == 20.0 and row["item_cnt_day"] == 3.0


def test_missing_quantities_sum_to_zero(spark):
    df = lines(spark, [(0, 0, 0, None), (0, 0, 0, float("nan"))])
    assert panel.period_rollup(df).first()["item_cnt_day"] == 0.0


def test_pivot_unpivot_round_trip_equals_densify(spark, sf_small):
    from shelfcast.sources import tables

    sales = tables.sales(spark, sf_small)
    dense = panel.densify_periods(sales, 0, 33)
    round_trip = panel.unpivot_periods(panel.pivot_periods(sales, range(34)))
    assert dense.exceptAll(round_trip).count() == 0 and round_trip.exceptAll(dense).count() == 0


def test_panel_laws(spark, sf_small):
    from shelfcast.sources import tables

    sales = tables.sales(spark, sf_small)
    dense = panel.densify_periods(sales)
    bounds = panel.period_bounds(sales).first()
    pairs = sales.select("item_id", "shop_id").distinct().count()
    assert dense.count() == pairs * bounds["n_periods"]
    per_pair = dense.groupBy("item_id", "shop_id").agg(F.sum("item_cnt_day").alias("a"))
    rolled = panel.period_rollup(sales).groupBy("item_id", "shop_id").agg(F.sum("item_cnt_day").alias("b"))
    assert per_pair.join(rolled, ["item_id", "shop_id"]).where(F.abs(F.col("a") - F.col("b")) > 1e-6).count() == 0


def test_layout_measures_range_and_pairs(spark):
    layout = panel.measure_layout(lines(spark, F2))
    assert (layout.lo, layout.hi, layout.pairs) == (0, 2, 3)
    assert layout.rows == 9
    assert layout.partitions(minimum=4) == 4
    assert layout.partitions(rows_per_task=2) == 5


def test_layout_of_empty_lines(spark):
    layout = panel.measure_layout(lines(spark, F2).limit(0))
    assert layout.rows == 0 and layout.partitions(minimum=2) == 2


def test_sized_series_give_the_same_panel(spark, sf_small):
    from shelfcast.sources import tables

    sales = tables.sales(spark, sf_small)
    layout = panel.measure_layout(sales)
    sized = panel.expand_series(
        panel.series_maps(panel.period_rollup(sales), partitions=layout.partitions(minimum=3)),
        F.lit(layout.lo), F.lit(layout.hi),
    )
    assert sized.rdd.getNumPartitions() == 3
    dense = panel.densify_periods(sales)
    assert dense.exceptAll(sized).count() == 0 and sized.exceptAll(dense).count() == 0


def test_measured_range_of_empty_lines_gives_empty_panel(spark):
    empty = lines(spark, F2).limit(0)
    layout = panel.measure_layout(empty)
    lo, hi = F.lit(layout.lo).cast("int"), F.lit(layout.hi).cast("int")
    series = panel.series_maps(panel.period_rollup(empty), partitions=layout.partitions(minimum=2))
    assert panel.expand_series(series, lo, hi).count() == 0
