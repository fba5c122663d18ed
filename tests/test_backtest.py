"""Folds, metrics, winner selection and the parameter grid."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import folds, metrics
from shelfcast.plans import backtest_jobs


def panel_with_last(spark, last):
    return spark.createDataFrame([(0, 36, p, 1.0) for p in range(last + 1)],
                                 "item_id bigint, shop_id bigint, date_block_num int, item_cnt_day double")


def fold_rows(spark, last, width, start):
    return [(r.fold_id, r.train_lo, r.train_hi, r.valid_period)
            for r in folds.folds(panel_with_last(spark, last), start, width).orderBy("fold_id").collect()]


def test_fold_offsets(spark):
    six = fold_rows(spark, 33, 24, 3)
    assert len(six) == 6 and six[0] == (0, 4, 27, 28) and six[-1] == (5, 9, 32, 33)
    assert fold_rows(spark, 5, 2, 0) == [(0, 1, 2, 3), (1, 2, 3, 4), (2, 3, 4, 5)]
    assert fold_rows(spark, 28, 24, 3) == [(0, 4, 27, 28)]
    assert fold_rows(spark, 27, 24, 3) == []


def test_training_periods_precede_validation(spark):
    p = panel_with_last(spark, 33)
    assigned = folds.assign_folds(p, folds.folds(p))
    per_fold = assigned.groupBy("fold_id").agg(
        F.max(F.when(F.col("role") == "train", F.col("date_block_num"))).alias("t"),
        F.min(F.when(F.col("role") == "valid", F.col("date_block_num"))).alias("v"),
    )
    assert per_fold.where(F.col("t") >= F.col("v")).count() == 0


def preds(spark, rows):
    return spark.createDataFrame(rows, "run_id string, trial_id int, fold_id int, label double, prediction double")


def test_unweighted_fold_means(spark):
    p = preds(spark, [("r", 0, 0, 0.0, 3.0), ("r", 0, 0, 0.0, -4.0), ("r", 0, 1, 0.0, 1.0)])
    cv = metrics.cv_mean_metrics(metrics.fold_errors(p)).first()
    assert math.isclose(cv["rmse"], 2.267767, abs_tol=1e-6) and cv["mae"] == 2.25 and cv["n_folds"] == 2


def test_missing_prediction_makes_fold_nan(spark):
    p = preds(spark, [("r", 0, 0, 1.0, None), ("r", 0, 0, 1.0, 2.0), ("r", 0, 1, 1.0, 1.0)])
    rows = {r.fold_id: r for r in metrics.fold_errors(p).collect()}
    assert math.isnan(rows[0]["rmse"]) and rows[1]["mae"] == 0.0


def test_best_trial_last_tie_wins_nan_never(spark):
    scores = spark.createDataFrame(
        [("r", 0, 2.0), ("r", 1, 1.5), ("r", 2, 1.5), ("r", 3, math.nan)], "run_id string, trial_id int, mae double"
    )
    assert metrics.winners(scores, "mae").first()["trial_id"] == 2
    high = spark.createDataFrame([("r", 0, 1001.0), ("r", 1, 1002.0)], "run_id string, trial_id int, mae double")
    assert metrics.winners(high, "mae").first()["trial_id"] == 0
    assert metrics.winners(high, "mae", max_score=1000).count() == 0
    edge = spark.createDataFrame([("r", 0, 1000.0)], "run_id string, trial_id int, mae double")
    assert metrics.winners(edge, "mae", max_score=1000).count() == 1


def test_noise_statistics_and_repartitioning(spark):
    rows = spark.range(40000).select(
        F.lit(0).cast("int").alias("fold_id"), F.col("id").alias("item_id"), F.lit(1).alias("shop_id"),
        F.lit(5).alias("date_block_num"), F.lit(2.0).alias("item_cnt_day"), F.lit("train").alias("role"),
    )
    noised = folds.label_noise(rows).withColumn("e", F.col("noisy_label") - F.col("item_cnt_day"))
    stats = noised.agg(F.avg("e"), F.stddev("e"), F.avg((F.abs("e") > 0.196).cast("double"))).first()
    assert abs(stats[0]) < 0.005 and abs(stats[1] - 0.1) < 0.005 and abs(stats[2] - 0.05) < 0.01
    again = folds.label_noise(rows.repartition(7)).select("item_id", "noisy_label")
    assert noised.select("item_id", "noisy_label").exceptAll(again).count() == 0
    other = folds.label_noise(rows.withColumn("fold_id", F.lit(1))).select("item_id", F.col("noisy_label").alias("b"))
    corr = noised.join(other, "item_id").agg(F.corr("noisy_label", "b")).first()[0]
    assert abs(corr) < 0.05
    valid = folds.label_noise(rows.withColumn("role", F.lit("valid")))
    assert valid.where(F.col("noisy_label") != F.col("item_cnt_day")).count() == 0


def test_rolled_baseline_equals_per_fold_means(spark):
    # Sparse rows: item 2 starts late (no training rows in early folds),
    # item 3 has a NULL label and item 1 appears twice in one period.
    rows = [(1, 36, p, float(p % 5)) for p in range(0, 12)] + [(1, 36, 7, 2.0)]
    rows += [(2, 36, p, 1.5) for p in range(8, 12)] + [(3, 36, 9, None), (3, 36, 10, 4.0), (3, 36, 11, 1.0)]
    p = spark.createDataFrame(rows, "item_id long, shop_id long, date_block_num int, item_cnt_day double")
    fold_rows = folds.folds(p, start=1, width=6)
    assigned = folds.assign_folds(p, fold_rows)
    means = assigned.where(F.col("role") == "train").groupBy("fold_id", "item_id").agg(F.avg("item_cnt_day").alias("m"))
    expected = (
        assigned.where(F.col("role") == "valid")
        .join(means, ["fold_id", "item_id"], "left")
        .select("fold_id", "date_block_num", "item_id", F.col("item_cnt_day").alias("label"),
                F.coalesce("m", F.lit(0.0)).alias("prediction"))
    )
    got = folds.baseline_forecast(p, fold_rows, width=6)
    key = lambda r: (r.fold_id, r.item_id, r.label is None, r.label or 0.0, r.prediction)
    a, b = sorted(map(key, got.collect())), sorted(map(key, expected.collect()))
    assert len(a) == len(b) == 11
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and abs(x[4] - y[4]) < 1e-12


def _write_scores(spark, folder, prediction):
    """A made-up run of shop 1 whose only trial forecasts ``prediction`` where the label is 0."""
    values = {
        "run_id": "r1", "trial_id": 0, "shop_id": 1, "fold_id": 0, "label": 0.0, "prediction": prediction,
        "started_at": datetime(2024, 1, 1), "model_path": "models/0",
    }
    for table, schema in (("search_trials", schemas.TRIALS), ("backtest_predictions", schemas.PREDICTIONS)):
        row = tuple(values.get(name) for name in schema.fieldNames())
        spark.createDataFrame([row], schema).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_rescored_runs_replace_their_entries(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for prediction, expected in ((9.0, [9.0]), (1.0, [1.0]), (float("nan"), [])):
        _write_scores(spark, source, prediction)
        for job in (backtest_jobs.publish_best_trial, backtest_jobs.registry_current_models):
            found = job(spark, source, f"{out}/{job.__name__}").collect()
            assert [r.mae for r in found] == expected
