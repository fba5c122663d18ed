"""Backtest inputs and scoring: one shop's panel, folds, noise, metrics,
trial results and the model registry.

Functions named after a job take ``(spark, source_dir)``. Scoring jobs read
stored backtest predictions; writers publish queryable tables partitioned by
run, replacing only the runs they rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import folds as fold_ops
from shelfcast.operators import metrics
from shelfcast.plans.prepare import published_panel, read_panel, run_prepare
from shelfcast.plans.report_jobs import PANEL_SQL
from shelfcast.schemas import ITEM, PERIOD, QTY, SHOP
from shelfcast.session import configure, source_scoped_dir
from shelfcast.sources import csv, store, tables

TRAINING_SHOP = 36


def prepare_panel(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily preparation job; returns the panel version it published."""
    published = run_prepare(spark, source_dir, output_dir)
    return read_panel(spark, published.panel_version)


def shop_panel(spark: SparkSession, source_dir: str, shop: int = TRAINING_SHOP) -> DataFrame:
    """Prepared panel rows of one shop, read from the published panel: the filter
    reaches the scan, and no raw line is cleaned again."""
    return fold_ops.select_group(published_panel(spark, source_dir), SHOP, shop)


def select_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows of the training shop."""
    return shop_panel(spark, source_dir)


def feature_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six model features and the label of the training shop's panel."""
    return fold_ops.feature_projection(shop_panel(spark, source_dir))


def period_split(spark: SparkSession, source_dir: str, start: int = 4, end: int = 28) -> DataFrame:
    """Training window [start, end) and validation month ``end``."""
    return fold_ops.period_split(shop_panel(spark, source_dir), start, end).select(
        ITEM, SHOP, PERIOD, QTY, "role"
    )


def rolling_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sliding folds of the training shop's panel with their row counts."""
    return fold_ops.rolling_folds(shop_panel(spark, source_dir))


def label_noise(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Training rows of every fold with a freshly noised label."""
    shop = shop_panel(spark, source_dir)
    assigned = fold_ops.assign_folds(shop, fold_ops.folds(shop))
    noised = fold_ops.label_noise(assigned.where(F.col("role") == "train"), seed=seed)
    return noised.select("fold_id", ITEM, PERIOD, F.col(QTY).alias("label"), "noisy_label")


def baseline_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-fold errors of the item-mean forecast, plus their mean (fold -1)."""
    shop = shop_panel(spark, source_dir)
    fold_rows = fold_ops.folds(shop)
    forecast = fold_ops.baseline_forecast(shop, fold_rows)
    per_fold = metrics.fold_errors(forecast, keys=("fold_id",)).join(
        fold_rows.select("fold_id", "valid_period"), "fold_id"
    )
    summary = per_fold.agg(
        F.lit(-1).alias("fold_id"),
        F.lit(None).cast("int").alias("valid_period"),
        F.sum("rows").cast("long").alias("rows"),
        F.avg("rmse").alias("rmse"),
        F.avg("mae").alias("mae"),
    )
    cols = ["fold_id", "valid_period", "rows", "rmse", "mae"]
    return per_fold.select(*cols).unionByName(summary.select(*cols))


def fold_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE and MAE of every fold of every stored trial."""
    return metrics.fold_errors(tables.backtest_predictions(spark, source_dir))


def fold_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root mean squared error of every fold of every stored trial."""
    return fold_metrics(spark, source_dir).select("run_id", "trial_id", "fold_id", "rows", "rmse")


def fold_mae(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute error of every fold of every stored trial."""
    return fold_metrics(spark, source_dir).select("run_id", "trial_id", "fold_id", "rows", "mae")


def cv_mean_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean of fold errors per trial."""
    return metrics.cv_mean_metrics(fold_metrics(spark, source_dir))


def best_trial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and metric, the trial with the lowest mean score."""
    return metrics.best_trial(cv_mean_metrics(spark, source_dir))


def write_metrics(
    spark: SparkSession, predictions: DataFrame, trials: DataFrame, output_dir: str
) -> tuple[str, str]:
    """Store per-fold metrics and per-trial results, partitioned by run.

    Rewriting a run replaces only that run's partitions.
    """
    configure(spark)
    per_fold = metrics.fold_errors(predictions)
    results = metrics.trial_results(trials, metrics.cv_mean_metrics(per_fold))
    fold_dir, trial_dir = f"{output_dir}/fold_metrics", f"{output_dir}/trials"
    store.overwrite_partitions(per_fold, fold_dir, ["run_id"])
    store.overwrite_partitions(results, trial_dir, ["run_id"])
    return fold_dir, trial_dir


def metrics_sink(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-trial results as read back from the stored trials table."""
    out = output_dir or source_scoped_dir(spark, "metrics", source_dir)
    trials = tables.search_trials(spark, source_dir)
    _, trial_dir = write_metrics(spark, tables.backtest_predictions(spark, source_dir), trials, out)
    stored = spark.read.schema(schemas.TRIAL_RESULTS).parquet(trial_dir)
    return stored.join(trials.select("run_id").distinct(), "run_id", "left_semi").select(
        *schemas.TRIAL_RESULTS.fieldNames()
    )


def publish_best_trial(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Winner of every run by lowest mean MAE, written to the registry of
    published trials (one row per run). A run that no longer has a winner
    loses its entry; entries of runs missing from the source stay."""
    configure(spark)
    out = output_dir or source_scoped_dir(spark, "published", source_dir)
    trials = tables.search_trials(spark, source_dir)
    cv = cv_mean_metrics(spark, source_dir)
    winners = metrics.published_winners(trials, cv)
    runs = trials.select("run_id").distinct()
    cols = ["run_id", "trial_id", SHOP, "iterations", "learning_rate", "depth", "rmse", "mae", "model_path"]
    published = store.stage(replace_runs(spark, winners.select(*cols), runs, out), out)
    return published.join(runs, "run_id", "left_semi").select(*cols)


def replace_runs(spark: SparkSession, rows: DataFrame, runs: DataFrame, table_dir: str) -> DataFrame:
    """``rows`` with the stored rows of ``table_dir`` whose run is not in ``runs``."""
    if store.current_version(spark, table_dir) is None:
        return rows
    stored = store.read_current(spark, table_dir, schema=rows.schema)
    return stored.join(runs, "run_id", "left_anti").select(*rows.columns).unionByName(rows)


def merge_registry(
    spark: SparkSession, candidates: DataFrame, registry_dir: str, runs: DataFrame | None = None
) -> DataFrame:
    """Merge per-run winners into the stored registry by shop: a shop keeps
    the winner of its latest run. Replaying a merge changes nothing, and the
    result does not depend on the order runs are merged in. Stored rows of
    ``runs`` (run_id, the runs scored now; default: those of ``candidates``)
    give way to the new ones, also where a run has no winner any more."""
    configure(spark)
    cols = [SHOP, "run_id", "trial_id", "rmse", "mae", "model_path", "run_started_at"]
    runs = candidates.select("run_id").distinct() if runs is None else runs
    merged = replace_runs(spark, candidates.select(*cols), runs, registry_dir)
    current = metrics.current_models(merged)
    ordered = current.select(*cols)
    version = store.publish(ordered.coalesce(1), registry_dir)
    return spark.read.schema(ordered.schema).parquet(version)


def registry_current_models(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model registry after merging every stored run."""
    out = output_dir or source_scoped_dir(spark, "registry", source_dir)
    trials = tables.search_trials(spark, source_dir)
    run_times = trials.groupBy("run_id").agg(F.min("started_at").alias("run_started_at"))
    winners = metrics.published_winners(trials, cv_mean_metrics(spark, source_dir)).join(run_times, "run_id")
    stored = merge_registry(spark, winners, out, run_times.select("run_id"))
    return stored.select(SHOP, "run_id", "trial_id", "rmse", "mae", "model_path")


# --- the same results in SQL----------------------------------------------------

PREPARE_PANEL_SQL = PANEL_SQL

SELECT_GROUP_SQL = f"SELECT * FROM ({PANEL_SQL}) WHERE shop_id = 36"

FEATURE_PROJECTION_SQL = f"""
SELECT item_id, date_block_num, shop_id, item_category_id, shop_location, shop_city, item_cnt_day
FROM ({PANEL_SQL}) WHERE shop_id = 36
"""

PERIOD_SPLIT_SQL = f"""
SELECT item_id, shop_id, date_block_num, item_cnt_day,
       CASE WHEN date_block_num = 28 THEN 'valid' ELSE 'train' END AS role
FROM ({PANEL_SQL}) WHERE shop_id = 36 AND date_block_num BETWEEN 4 AND 28
"""

ROLLING_FOLDS_SQL = f"""
WITH p AS (SELECT * FROM ({PANEL_SQL}) WHERE shop_id = 36),
f AS (
  SELECT CAST(k AS INTEGER) AS fold_id, CAST(k + 4 AS INTEGER) AS train_lo,
         CAST(k + 27 AS INTEGER) AS train_hi, CAST(k + 28 AS INTEGER) AS valid_period
  FROM range(0, greatest((SELECT max(date_block_num) FROM p) - 27, 0)) t(k)
)
SELECT f.*,
  (SELECT count(*) FROM p WHERE date_block_num BETWEEN f.train_lo AND f.train_hi) AS train_rows,
  (SELECT count(*) FROM p WHERE date_block_num = f.valid_period) AS valid_rows
FROM f
"""

BASELINE_BACKTEST_SQL = f"""
WITH p AS (SELECT * FROM ({PANEL_SQL}) WHERE shop_id = 36),
f AS (
  SELECT CAST(k AS INTEGER) AS fold_id, k + 4 AS train_lo, k + 27 AS train_hi, CAST(k + 28 AS INTEGER) AS valid_period
  FROM range(0, greatest((SELECT max(date_block_num) FROM p) - 27, 0)) t(k)
),
means AS (
  SELECT f.fold_id, p.item_id, avg(p.item_cnt_day) AS m
  FROM f JOIN p ON p.date_block_num BETWEEN f.train_lo AND f.train_hi GROUP BY ALL
),
e AS (
  SELECT f.fold_id, f.valid_period, coalesce(means.m, 0.0) - p.item_cnt_day AS err
  FROM f JOIN p ON p.date_block_num = f.valid_period
  LEFT JOIN means ON means.fold_id = f.fold_id AND means.item_id = p.item_id
),
per_fold AS (
  SELECT fold_id, valid_period, count(*) AS rows, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae
  FROM e GROUP BY ALL
)
SELECT * FROM per_fold
UNION ALL
SELECT -1, NULL, sum(rows), avg(rmse), avg(mae) FROM per_fold
"""

FOLD_METRICS_SQL = """
SELECT run_id, trial_id, fold_id, count(*) AS rows,
  CASE WHEN count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) > 0 THEN 'NaN'::DOUBLE
       ELSE sqrt(avg((prediction - label) * (prediction - label))) END AS rmse,
  CASE WHEN count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) > 0 THEN 'NaN'::DOUBLE
       ELSE avg(abs(prediction - label)) END AS mae
FROM backtest_predictions GROUP BY run_id, trial_id, fold_id
"""

FOLD_RMSE_SQL = f"SELECT run_id, trial_id, fold_id, rows, rmse FROM ({FOLD_METRICS_SQL})"

FOLD_MAE_SQL = f"SELECT run_id, trial_id, fold_id, rows, mae FROM ({FOLD_METRICS_SQL})"

CV_MEAN_METRICS_SQL = f"""
SELECT run_id, trial_id, CAST(count(DISTINCT fold_id) AS INTEGER) AS n_folds,
       avg(rmse) AS rmse, avg(mae) AS mae
FROM ({FOLD_METRICS_SQL}) GROUP BY run_id, trial_id
"""

BEST_TRIAL_SQL = f"""
WITH cv AS ({CV_MEAN_METRICS_SQL}),
long AS (
  SELECT run_id, trial_id, 'rmse' AS metric, rmse AS score FROM cv
  UNION ALL SELECT run_id, trial_id, 'mae', mae FROM cv
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, metric ORDER BY score, trial_id DESC) AS rk
  FROM long WHERE score IS NOT NULL AND NOT isnan(score)
)
SELECT run_id, metric, trial_id, score FROM r WHERE rk = 1
"""

PUBLISH_BEST_TRIAL_SQL = f"""
WITH cv AS ({CV_MEAN_METRICS_SQL}),
r AS (
  SELECT t.run_id, t.trial_id, t.shop_id, t.iterations, t.learning_rate, t.depth, cv.rmse, cv.mae, t.model_path,
         row_number() OVER (PARTITION BY t.run_id ORDER BY cv.mae, t.trial_id DESC) AS rk
  FROM search_trials t JOIN cv ON t.run_id = cv.run_id AND t.trial_id = cv.trial_id
  WHERE cv.mae IS NOT NULL AND NOT isnan(cv.mae)
)
SELECT run_id, trial_id, shop_id, iterations, learning_rate, depth, rmse, mae, model_path FROM r WHERE rk = 1
"""

REGISTRY_CURRENT_MODELS_SQL = f"""
WITH w AS ({PUBLISH_BEST_TRIAL_SQL}),
times AS (SELECT run_id, min(started_at) AS t FROM search_trials GROUP BY run_id),
r AS (
  SELECT w.*, row_number() OVER (PARTITION BY w.shop_id ORDER BY times.t DESC, w.run_id DESC) AS rk
  FROM w JOIN times USING (run_id)
)
SELECT shop_id, run_id, trial_id, rmse, mae, model_path FROM r WHERE rk = 1
"""

METRICS_SINK_SQL = f"""
WITH cv AS ({CV_MEAN_METRICS_SQL})
SELECT t.run_id, t.trial_id,
  MAP {{'iterations': CAST(t.iterations AS VARCHAR), 'learning_rate': CAST(t.learning_rate AS VARCHAR),
       'depth': CAST(t.depth AS VARCHAR), 'random_seed': CAST(t.random_seed AS VARCHAR),
       'loss_function': t.loss_function}} AS parameters,
  cv.rmse, cv.mae, t.model_path
FROM search_trials t LEFT JOIN cv ON t.run_id = cv.run_id AND t.trial_id = cv.trial_id
"""


def csv_sink(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare the panel and publish it as CSV; returns the CSV read back
    with the panel's schema."""
    out = output_dir or source_scoped_dir(spark, "panel_csv", source_dir)
    published = run_prepare(spark, source_dir, f"{out}/prepared")
    version = csv.write_csv(read_panel(spark, published.panel_version), f"{out}/panel_csv")
    return csv.read_csv(spark, version, schemas.PANEL)
