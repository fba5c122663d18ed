"""Hand-computed cleaning cases: strict cut-offs, activity judged after the
trim, returns kept, NULL and NaN quantities dropped."""

import math

import pytest

from shelfcast import schemas
from shelfcast.operators import cleaning, reports

ROWS = [
    # (date_block_num, shop_id, item_id, item_cnt_day)
    (0, 0, 0, 1.0),    # kept: history of an active pair
    (0, 0, 0, 1.0),    # exact repeat of the row above
    (0, 0, 0, 2.0),    # kept
    (29, 0, 0, 3.0),   # kept; makes shop 0 active
    (22, 0, 1, 1.0),   # dropped: 22 is not after 22
    (23, 0, 2, -1.0),  # kept: a return counts as activity
    (28, 1, 0, 2.0),   # dropped: 28 is not after 28
    (25, 2, 1, 2.0),   # dropped: the shop's only recent row is trimmed
    (33, 2, 1, 100.0), # trimmed
    (30, 0, 1, None),  # missing quantity: trimmed, does not rescue the row at 22
]


def sales_frame(spark, rows, nan_for_missing=False):
    import datetime

    data = []
    for i, (p, s, it, q) in enumerate(rows):
        if q is None and nan_for_missing:
            q = math.nan
        data.append((datetime.date(2019, 1, 1), p, s, it, 10.0, q, datetime.datetime(2019, 1, 2, 0, 0, i if i != 1 else 0)))
    return spark.createDataFrame(data, schemas.SALES)


@pytest.mark.parametrize("nan", [False, True])
def test_stage_counts_by_hand(spark, nan):
    df = sales_frame(spark, ROWS, nan)
    distinct = cleaning.dedup_rows(df)
    assert distinct.count() == 9
    q = cleaning.exact_quantile(distinct).first()["q"]
    assert q == pytest.approx(93.21)
    assert cleaning.clean_basic(df).count() == 7
    assert cleaning.keep_active_shops(cleaning.clean_basic(df)).count() == 5
    cleaned = cleaning.clean_sales(df)
    assert sorted((r.date_block_num, r.item_id) for r in cleaned.collect()) == [(0, 0), (0, 0), (23, 2), (29, 0)]
    counts = [(r.stage, r.rows) for r in reports.stage_counts(df).orderBy("step").collect()]
    assert counts == [("raw", 10), ("dedup", 9), ("trim", 7), ("active_shops", 5), ("active_pairs", 4)]


def test_quantile_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 100)], "item_cnt_day double")
    assert cleaning.exact_quantile(df).first()["q"] == pytest.approx(97.09)


def test_quantile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,), (math.nan,)], "item_cnt_day double")
    assert cleaning.exact_quantile(df).first()["q"] is None
    assert cleaning.trim_upper_quantile(df).count() == 0


def test_approx_quantile_rank_bound(spark, sf_mid):
    from shelfcast.sources import tables

    sales = tables.sales(spark, sf_mid)
    q = cleaning.approx_quantile(sales).first()["q"]
    from pyspark.sql import functions as F

    values = sales.where(F.col("item_cnt_day").isNotNull() & ~F.isnan("item_cnt_day"))
    n = values.count()
    below = values.where(F.col("item_cnt_day") <= q).count()
    above = values.where(F.col("item_cnt_day") >= q).count()
    assert below >= 0.989 * n and above >= 0.009 * n
    assert values.where(F.col("item_cnt_day") == q).count() > 0


def test_dedup_is_idempotent(spark, odd_dir):
    from shelfcast.sources import tables

    once = cleaning.dedup_rows(tables.sales(spark, odd_dir))
    assert cleaning.dedup_rows(once).count() == once.count()
