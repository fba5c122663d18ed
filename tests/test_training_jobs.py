"""Laws of the training jobs on the smallest table set."""

import pytest
from pyspark.sql import functions as F
from shelfcast.plans import training_jobs
from shelfcast.plans.prepare import published_panel
from shelfcast.session import source_scoped_dir


@pytest.fixture(scope="module")
def published(spark, sf_small):
    return training_jobs.train_and_publish(spark, sf_small).collect()


def test_winner_is_min_mae_of_written_trials(spark, sf_small, published):
    assert len(published) == 1
    winner = published[0]
    out = source_scoped_dir(spark, "training", sf_small)
    trials = spark.read.parquet(f"{out}/trials").where(F.col("run_id") == winner["run_id"])
    assert trials.count() == 12
    best = trials.where(~F.isnan("mae")).agg(F.min("mae")).first()[0]
    assert winner["mae"] == best and winner["mae"] <= winner["rmse"]


def test_cross_validate_rows_equal_validation_panel_rows(spark, sf_small):
    cv = training_jobs.cross_validate(spark, sf_small).orderBy("fold_id").collect()
    panel = published_panel(spark, sf_small).where("shop_id = 36")
    for r in cv:
        assert r["rows"] == panel.where(F.col("date_block_num") == r["valid_period"]).count()
        assert r["mae"] <= r["rmse"]


def test_every_shop_gets_the_winner_of_its_own_search(spark, sf_small):
    winners = {r["shop_id"]: r for r in training_jobs.train_every_shop(spark, sf_small).collect()}
    assert set(winners) == {r[0] for r in published_panel(spark, sf_small).select("shop_id").distinct().collect()}
    alone = training_jobs.train_and_publish(spark, sf_small).first()
    assert winners[36]["trial_id"] == alone["trial_id"]
    assert [winners[36][c] for c in ("rmse", "mae")] == pytest.approx([alone[c] for c in ("rmse", "mae")], rel=1e-12)


def test_settings_choose_features_and_folds(spark, sf_small):
    trials = training_jobs.train_with_settings(spark, sf_small).collect()
    assert sorted(r["trial_id"] for r in trials) == list(range(12)) and {r["folds"] for r in trials} == {6}
    best = min(trials, key=lambda r: (r["mae"], -r["trial_id"]))
    assert [r["trial_id"] for r in trials if r["published"]] == [best["trial_id"]]


def test_encoding_is_the_smoothed_training_mean(spark, sf_small):
    encoded = training_jobs.encode_features(spark, sf_small)
    train = encoded.where(F.col("role") == "train")
    global_mean = train.groupBy("fold_id").agg(F.avg("label").alias("g"))
    per_item = train.groupBy("fold_id", "item_id").agg(F.count("*").alias("n"), F.avg("label").alias("m"))
    expected = per_item.join(global_mean, "fold_id").select(
        "fold_id", "item_id", ((F.col("n") * F.col("m") + F.col("g")) / (F.col("n") + 1)).alias("want")
    )
    got = train.select("fold_id", "item_id", "item_id_encoded").distinct()
    diff = got.join(expected, ["fold_id", "item_id"]).where(F.abs(F.col("item_id_encoded") - F.col("want")) > 1e-9)
    assert got.count() == expected.count() and diff.count() == 0
    valid = encoded.where(F.col("role") == "valid").join(global_mean, "fold_id")
    assert valid.where(F.abs(F.col("date_block_num_encoded") - F.col("g")) > 1e-9).count() == 0
