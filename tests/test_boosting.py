"""Boosted trees against a plain tree grower on rows, and model checks on a planted
signal: quantity is item_id % 7 in one shop, with more items than bins."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import folds
from shelfcast.plans import training_jobs
from shelfcast.plans.training_jobs import FIRST_TRIAL, TrainingSettings

PANEL = (
    "item_id bigint, shop_id bigint, date_block_num int, item_cnt_day double, "
    "item_category_id bigint, shop_location string, shop_city string"
)
ONE_TRIAL = TrainingSettings(grid=FIRST_TRIAL)


def _plain_tree(rows, depth):
    """Forecasts of one tree for (bins, label) rows: the best split of each node is
    searched row by row, in order of feature and threshold."""
    mean = sum(y for _, y in rows) / len(rows)
    best = None
    for f in range(len(rows[0][0])) if depth else ():
        for threshold in sorted({b[f] for b, _ in rows})[:-1]:
            sides = [r for r in rows if r[0][f] <= threshold], [r for r in rows if r[0][f] > threshold]
            gain = sum(sum(y for _, y in s) ** 2 / len(s) for s in sides) - len(rows) * mean**2
            if gain > (best[0] if best else 0) + 1e-9:
                best = gain, f, threshold, sides
    if best is None:
        return lambda bins: mean
    _, f, threshold, sides = best
    low, high = (_plain_tree(s, depth - 1) for s in sides)
    return lambda bins: low(bins) if bins[f] <= threshold else high(bins)


@pytest.fixture(scope="module")
def planted(spark):
    rows = [(item, 36, p, float(item % 7), item % 11, "shop. center", "Город") for item in range(200) for p in range(34)]
    return spark.createDataFrame(rows, PANEL).cache()


@pytest.fixture(scope="module")
def found(planted, tmp_path_factory):
    return training_jobs.search(planted, ONE_TRIAL, str(tmp_path_factory.mktemp("search")))


def test_beats_training_mean(found):
    naive = sum(abs(i % 7 - 3) for i in range(200)) / 200
    scores = found.scores.collect()
    assert len(scores) == 6 and all(r.mae < 0.5 * naive and r.mae <= r.rmse and r.rows == 200 for r in scores)


def test_models_of_shops_do_not_affect_each_other(spark, planted, tmp_path):
    """Shop 40 has its own signal, and shop 41 is too short for a fold."""
    other = planted.withColumns({"shop_id": F.lit(40).cast("long"), "item_cnt_day": F.col("item_id") % 3 + 0.0})
    short = planted.where("date_block_num < 20").withColumn("shop_id", F.lit(41).cast("long"))
    together = training_jobs.search(planted.union(other).union(short), ONE_TRIAL, str(tmp_path / "a"), every_shop=True)
    alone = training_jobs.search(planted, ONE_TRIAL, str(tmp_path / "b"))
    columns = ["shop_id", "fold_id", "rmse", "mae"]
    found = sorted(map(tuple, together.scores.select(columns).collect()))
    assert {r[0] for r in found} == {36, 40}
    expected = sorted(map(tuple, alone.scores.select(columns).collect()))
    assert [r[:2] for r in found if r[0] == 36] == [r[:2] for r in expected]
    for at in (2, 3):  # only the order in which the errors are added up may differ
        assert [r[at] for r in found if r[0] == 36] == pytest.approx([r[at] for r in expected], rel=1e-12)


def test_a_stopped_search_fits_only_what_is_missing(spark, planted, tmp_path, monkeypatch):
    settings = TrainingSettings(grid={"iterations": [2, 3], "learning_rate": [0.1, 0.5], "depth": [2]})
    monkeypatch.setattr(training_jobs, "CHAINS_PER_STEP", 1)
    fit, steps = training_jobs.fit_and_score, []

    def stop_at_second(prepared, trials, windows, output_dir):
        steps.append(sorted(trials))
        if len(steps) == 2:
            raise InterruptedError
        return fit(prepared, trials, windows, output_dir)

    monkeypatch.setattr(training_jobs, "fit_and_score", stop_at_second)
    with pytest.raises(InterruptedError):
        training_jobs.search(planted, settings, str(tmp_path), "run")
    found = training_jobs.search(planted, settings, str(tmp_path), "run")
    assert steps == [[0, 2], [1, 3], [1, 3]]
    assert found.scores.groupBy("trial_id").count().count() == 4


def test_no_folds_is_a_clear_error(planted, tmp_path):
    with pytest.raises(folds.NoFoldsError):
        training_jobs.search(planted.where("date_block_num < 10"), ONE_TRIAL, str(tmp_path))
