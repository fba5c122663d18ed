"""Jobs whose result is not fixed exactly: checked against brute force."""

from pyspark.sql import functions as F

from shelfcast.operators import cleaning
from shelfcast.plans import backtest_jobs, sales_jobs
from shelfcast.sources import tables


def finite(df):
    return df.where(F.col("item_cnt_day").isNotNull() & ~F.isnan("item_cnt_day"))


def test_approx_clean_basic_keeps_rows_under_an_allowed_threshold(spark, odd_dir):
    distinct = cleaning.dedup_rows(tables.sales(spark, odd_dir))
    values = finite(distinct)
    n = values.count()
    kept = sales_jobs.approx_clean_basic(spark, odd_dir)
    q = kept.agg(F.max("item_cnt_day")).first()[0]
    below = values.where(F.col("item_cnt_day") <= q).count()
    above = values.where(F.col("item_cnt_day") >= q).count()
    assert below >= 0.989 * n and above >= 0.009 * n
    expected = values.where(F.col("item_cnt_day") <= q)
    assert kept.exceptAll(expected).count() == 0 and expected.exceptAll(kept).count() == 0


def test_panel_size_estimate_is_close(spark, sf_mid):
    est = sales_jobs.panel_size_estimate(spark, sf_mid)
    sales = tables.sales(spark, sf_mid)
    exact = sales.groupBy("shop_id").agg(F.count_distinct("item_id").alias("exact"))
    span = sales.agg(F.max("date_block_num") - F.min("date_block_num") + 1).first()[0]
    rows = est.join(exact, "shop_id").collect()
    assert len(rows) == exact.count()
    for r in rows:
        tolerance = 0.05 if r["exact"] >= 1000 else 0.10
        assert abs(r["items"] - r["exact"]) <= tolerance * r["exact"]
        assert abs(r["panel_rows"] - r["exact"] * span) <= tolerance * r["exact"] * span


def test_label_noise_query_statistics(spark, sf_mid):
    noised = backtest_jobs.label_noise(spark, sf_mid).withColumn("e", F.col("noisy_label") - F.col("label"))
    stats = noised.agg(F.avg("e"), F.stddev("e"), F.avg((F.abs("e") > 0.196).cast("double")), F.count("*")).first()
    assert stats[3] > 1000
    assert abs(stats[0]) < 0.005 and abs(stats[1] - 0.1) < 0.005 and abs(stats[2] - 0.05) < 0.01
    folds = noised.select("fold_id").distinct().count()
    assert folds == backtest_jobs.rolling_folds(spark, sf_mid).count()
