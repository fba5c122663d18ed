"""Backtest error metrics, trial scores and winner selection.

A trial's score is the unweighted mean of its per-fold errors, not an error
pooled over all rows: every fold weighs the same whatever its size. A fold
with any missing or NaN prediction scores NaN, and NaN never wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.schemas import SHOP

RUN_TRIAL = ["run_id", "trial_id"]
NAN = float("nan")


def fold_errors(
    predictions: DataFrame, keys: Sequence[str] = ("run_id", "trial_id", "fold_id"), weight: str | None = None
) -> DataFrame:
    """RMSE and MAE per fold of ``prediction - label``, with the row count. With
    ``weight``, a row stands for that many equal ones."""
    err = F.col("prediction") - F.col("label")
    broken = F.col("prediction").isNull() | F.isnan("prediction")
    if weight is None:
        rows, square, absolute = F.count(F.lit(1)), F.avg(err * err), F.avg(F.abs(err))
    else:
        n = F.col(weight)
        known = F.sum(F.when(err.isNotNull(), n))
        rows, square, absolute = F.sum(n), F.sum(n * err * err) / known, F.sum(n * F.abs(err)) / known
    out = predictions.groupBy(*keys).agg(
        rows.alias("rows"), F.sqrt(square).alias("_rmse"), absolute.alias("_mae"), F.count_if(broken).alias("_broken")
    )
    nan = F.lit(NAN)
    return out.select(
        *keys,
        "rows",
        F.when(F.col("_broken") > 0, nan).otherwise(F.col("_rmse")).alias("rmse"),
        F.when(F.col("_broken") > 0, nan).otherwise(F.col("_mae")).alias("mae"),
    )


def cv_mean_metrics(fold_metrics: DataFrame, keys: Sequence[str] = RUN_TRIAL) -> DataFrame:
    """Unweighted mean of fold RMSE and MAE per trial (NaN if any fold is)."""
    return fold_metrics.groupBy(*keys).agg(
        F.count_distinct("fold_id").cast("int").alias("n_folds"),
        F.avg("rmse").alias("rmse"),
        F.avg("mae").alias("mae"),
    )


def _is_score(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def winners(
    scores: DataFrame,
    metric: str = "mae",
    by: Sequence[str] = ("run_id",),
    max_score: float | None = None,
) -> DataFrame:
    """Per group, the row with the lowest finite ``metric``; on a tie the
    highest trial_id wins. Groups without a finite score give no row.

    ``max_score`` optionally rejects scores above a ceiling (inclusive).
    """
    cand = scores.where(_is_score(metric))
    if max_score is not None:
        cand = cand.where(F.col(metric) <= max_score)
    order = Window.partitionBy(*by).orderBy(F.col(metric).asc(), F.col("trial_id").desc())
    return cand.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def best_trial(cv: DataFrame, metrics: Sequence[str] = ("rmse", "mae")) -> DataFrame:
    """Per run and metric: the winning trial and its score."""
    long = cv.select(
        "run_id",
        "trial_id",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in metrics])),
    )
    return winners(long, "score", by=("run_id", "metric")).select("run_id", "metric", "trial_id", "score")


def parameter_map(trials: DataFrame) -> DataFrame:
    """Trials with their parameters as a map of decimal text."""
    names = ["iterations", "learning_rate", "depth", "random_seed", "loss_function"]
    entries = []
    for n in names:
        entries += [F.lit(n), F.col(n).cast("string")]
    return trials.withColumn("parameters", F.create_map(*entries))


def trial_results(trials: DataFrame, cv: DataFrame) -> DataFrame:
    """One row per trial: parameters, mean scores (NULL without
    predictions) and the model path."""
    with_params = parameter_map(trials)
    return with_params.join(cv, RUN_TRIAL, "left").select(
        "run_id", "trial_id", "parameters", "rmse", "mae", "model_path"
    )


def published_winners(trials: DataFrame, cv: DataFrame) -> DataFrame:
    """Per run, the trial with the lowest finite mean MAE and its details."""
    scored = trials.join(cv.select(*RUN_TRIAL, "rmse", "mae"), RUN_TRIAL, "inner")
    return winners(scored, "mae", by=("run_id",)).select(
        "run_id", "trial_id", SHOP, "iterations", "learning_rate", "depth", "rmse", "mae", "model_path"
    )


def current_models(timed_winners: DataFrame) -> DataFrame:
    """Per shop, the winner of its latest run (by ``run_started_at``, then
    run_id). Duplicate rows of one run, as left by a replayed merge, are
    harmless: they rank equal and one is kept."""
    order = Window.partitionBy(SHOP).orderBy(F.col("run_started_at").desc(), F.col("run_id").desc())
    return (
        timed_winners.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(SHOP, "run_id", "trial_id", "rmse", "mae", "model_path", "run_started_at")
    )
