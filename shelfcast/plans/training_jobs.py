"""Training jobs: backtest parameter settings on the panel, keep the errors in
queryable tables, save models and publish the winner.

Layout under a job's output folder (all on the shared file system)::

    runs/<run_id>/shops_<i>/chains_<j>   one published version each, with scores,
                                         trees and value bins of its models
    fold_metrics/run_id=<run_id>/...     errors per shop, trial and fold
    trials/run_id=<run_id>/...           scores and settings per shop and trial
    registry                             published winners

A search fits all folds and trials of many shops in one Spark job. It goes on in
steps of ``SHOPS_PER_STEP`` shops and ``CHAINS_PER_STEP`` chains of trials; each
is published when it is done, and a search that is started again with the same
run id fits only what is missing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import boosting, metrics, training
from shelfcast.operators import folds as fold_ops
from shelfcast.plans.prepare import SOURCES, published_panel
from shelfcast.schemas import ITEM, PERIOD, SHOP
from shelfcast.session import configure, new_run_id, source_scoped_dir, staging_dir
from shelfcast.sources import store, tables

TRAINING_SHOP = 36
SHOPS_PER_STEP, CHAINS_PER_STEP = 64, 3
# Features that a shop fixes: they cannot split the rows of one shop.
SHOP_FEATURES = (SHOP, "shop_location", "shop_city")


class NoScoreError(RuntimeError):
    """No trial of a search produced a finite score."""


@dataclass(frozen=True)
class TrainingSettings:
    """What a training job can be told. ``shop`` None means one model of all
    shops. A fixed parameter overrides one of the same name in the grid."""

    shop: int | None = TRAINING_SHOP
    features: Sequence[str] = fold_ops.FEATURES
    label: str = fold_ops.TARGET
    start: int = fold_ops.DEFAULT_START
    width: int = fold_ops.DEFAULT_WIDTH
    grid: Mapping[str, Sequence] = field(default_factory=lambda: training.GRID)
    fixed: Mapping[str, object] = field(default_factory=lambda: training.FIXED)
    noise_seed: int = 0

    def trials(self) -> dict[int, dict]:
        """Settings of each trial, numbered in grid order."""
        return dict(enumerate(training.param_grid(self.grid, self.fixed)))


# The first point of the default grid, for jobs that need a single model.
FIRST_TRIAL = {"iterations": [10], "learning_rate": [0.1], "depth": [4]}
# Product features only, over windows of one year that start late.
ONE_YEAR_WINDOWS = TrainingSettings(features=(ITEM, PERIOD, "item_category_id"), start=15, width=12)


@dataclass(frozen=True)
class Window:
    """One model's periods: it trains on [train_lo, train_hi] and forecasts
    [valid_lo, valid_hi]; both ends belong to the range."""

    scope: int
    fold_id: int
    train_lo: int
    train_hi: int
    valid_lo: int
    valid_hi: int


def fold_windows(last_periods: Mapping[int, int], start: int, width: int) -> list[Window]:
    """The sliding folds of each scope, from the last period of its panel."""
    return [
        Window(scope, k, start + 1 + k, start + k + width, start + 1 + k + width, start + 1 + k + width)
        for scope, last in sorted(last_periods.items())
        for k in range(last - width - start)
    ]


def last_periods(panel: DataFrame, per_shop: bool) -> dict[int, int]:
    """Last period of the panel, per shop or (as ``EVERYWHERE``) of all of them."""
    scope = F.col(SHOP) if per_shop else F.lit(boosting.EVERYWHERE)
    rows = panel.groupBy(scope.cast("long").alias("scope")).agg(F.max(PERIOD).alias("last")).collect()
    return {r["scope"]: r["last"] for r in rows if r["scope"] is not None}


@dataclass
class TrainingRows:
    """The rows of many models, counted by cell (``boosting.count_cells``), and the bins
    of their values."""

    cells: DataFrame
    values: DataFrame
    features: list[str]


def prepare_rows(panel: DataFrame, windows: Sequence[Window], settings: TrainingSettings, per_shop: bool) -> TrainingRows:
    """Assign panel rows to the models of ``windows``, noise the training labels,
    bin all features by the training rows, and count the rows by cell."""
    spark = panel.sparkSession
    features = [f for f in settings.features if not per_shop or f not in SHOP_FEATURES] or list(settings.features[:1])
    # At most SHOPS_PER_STEP shops times their folds.
    folds = spark.createDataFrame(
        [(w.scope, w.fold_id, w.train_lo, w.train_hi, w.valid_lo, w.valid_hi) for w in windows],
        "scope bigint, fold_id int, train_lo int, train_hi int, valid_lo int, valid_hi int",
    )
    scope = F.col(SHOP) if per_shop else F.lit(boosting.EVERYWHERE)
    first, last = min(w.train_lo for w in windows), max(w.valid_hi for w in windows)
    series = boosting.gather_series(panel.where(F.col(PERIOD).between(first, last)), features, settings.label)
    # Series take little space and much work, so they are dealt over all cores.
    series = series.withColumn("scope", scope.cast("long")).repartition(2 * spark.sparkContext.defaultParallelism, ITEM, SHOP)
    series = store.stage(series, staging_dir(spark, "series"))

    def by_month(assigned: DataFrame) -> DataFrame:
        """The rows of each series and fold, with role and noisy label."""
        months = assigned.select(*[c for c in assigned.columns if c != "months"], F.inline("months"))
        role = F.when(F.col(PERIOD).between(F.col("train_lo"), F.col("train_hi")), "train").when(
            F.col(PERIOD).between(F.col("valid_lo"), F.col("valid_hi")), "valid"
        )
        used = months.withColumn("role", role).where(F.col("role").isNotNull())
        return fold_ops.label_noise(used, settings.noise_seed, label="label").withColumn("label", F.col("noisy_label"))

    train = by_month(series.join(F.broadcast(folds), "scope")).where("role = 'train'")
    values = boosting.value_bins(train, features, boosting.bins_for(len(features)))
    folder = store.publish(values, staging_dir(spark, "value_bins"), partition_by=["feature"])
    values = spark.read.schema(boosting.VALUES).parquet(folder)
    rows = by_month(boosting.add_series_bins(series, values, features, folds)).select(
        *boosting.MODEL, "role", F.col(PERIOD).alias("period"), (F.col("__cell") + boosting.period_bin(features)).alias("cell"), "label"
    )
    return TrainingRows(store.stage(boosting.count_cells(rows), staging_dir(spark, "training_cells")), values, features)


def fit_and_score(prepared: TrainingRows, trials: Mapping[int, Mapping], windows: Sequence[Window], output_dir: str) -> str:
    """Fit ``trials`` on all models of ``prepared`` and publish, as one version of
    ``output_dir``: scores (scope, fold_id, period, trial_id, rows, rmse, mae,
    model_path) and the models of each scope's last fold. Returns its folder."""
    spark = prepared.cells.sparkSession
    folder = f"{output_dir}/{store.VERSIONS}/{store.new_version_id()}"
    learned = boosting.chains(trials)
    last = {w.scope: w.fold_id for w in windows}
    fitted = store.stage(boosting.fit(prepared.cells, learned, len(prepared.features), last), staging_dir(spark, "fitted"))
    last_folds = F.broadcast(spark.createDataFrame([(s, f) for s, f in last.items()], "scope bigint, fold_id int"))
    boosting.save_models(fitted.join(last_folds, boosting.MODEL), prepared.values.join(last_folds, boosting.MODEL), prepared.features, folder)

    addresses = [(t, i, trees) for i, chain in enumerate(learned) for t, trees in chain.trees.items()]
    addresses = spark.createDataFrame(addresses, "trial_id int, chain int, trees int")
    forecasts = fitted.where(F.col("trial_id").isNotNull()).select(*boosting.MODEL, "trial_id", "cell", "prediction")
    # Rows with the same cell and label have the same error.
    asked = prepared.cells.where("role = 'valid'").select(*boosting.MODEL, "period", "cell", "label", "rows")
    errors = metrics.fold_errors(asked.join(forecasts, [*boosting.MODEL, "cell"]), [*boosting.MODEL, "period", "trial_id"], weight="rows")
    address = boosting.model_path(folder, F.col("chain"), F.col("trees"))
    scores = (
        errors.join(F.broadcast(addresses), "trial_id")
        .join(last_folds.withColumn("saved", F.lit(True)), boosting.MODEL, "left")
        .select(*errors.columns, F.when(F.col("saved"), address).alias("model_path"))
    )
    scores.coalesce(1).write.parquet(f"{folder}/scores")
    store.write_marker(spark, f"{output_dir}/{store.POINTER}", folder)
    return folder


@dataclass
class Search:
    """A finished search: ``scores`` has one row per shop, trial and fold."""

    run_id: str
    trials: dict[int, dict]
    scores: DataFrame


def search(
    panel: DataFrame,
    settings: TrainingSettings,
    output_dir: str,
    run_id: str | None = None,
    every_shop: bool = False,
) -> Search:
    """Backtest every trial of ``settings`` on every fold of the panel of its shop,
    of all shops together, or of each shop apart (``every_shop``).

    Raises ``NoFoldsError`` when the panel is too short for a fold; with
    ``every_shop``, shops without a fold are left out.
    """
    spark = configure(panel.sparkSession)
    run_id = run_id or new_run_id("search")
    per_shop = every_shop or settings.shop is not None
    if per_shop and not every_shop:
        panel = fold_ops.select_group(panel, SHOP, settings.shop)
    windows = fold_windows(last_periods(panel, per_shop), settings.start, settings.width)
    if not windows:
        raise fold_ops.NoFoldsError(f"the panel is too short for a fold (start {settings.start}, width {settings.width})")
    trials = settings.trials()
    learned = boosting.chains(trials)
    scopes = sorted({w.scope for w in windows})
    folders = []
    for i in range(0, len(scopes), SHOPS_PER_STEP):
        chosen = set(scopes[i : i + SHOPS_PER_STEP])
        some, prepared = [w for w in windows if w.scope in chosen], None
        for j in range(0, len(learned), CHAINS_PER_STEP):
            ids = {t for chain in learned[j : j + CHAINS_PER_STEP] for t in chain.trees}
            step = f"{output_dir}/runs/{run_id}/shops_{i}/chains_{j}"
            done = store.current_version(spark, step)
            if done is None:
                if prepared is None:
                    rows = panel.where(F.col(SHOP).isin(*chosen)) if every_shop else panel
                    prepared = prepare_rows(rows, some, settings, per_shop)
                done = fit_and_score(prepared, {t: trials[t] for t in trials if t in ids}, some, step)
            folders.append(f"{done}/scores")
    scores = spark.read.parquet(*folders)
    shop = F.when(F.col("scope") != boosting.EVERYWHERE, F.col("scope")).alias(SHOP)
    return Search(run_id, trials, scores.select(shop, "trial_id", "fold_id", F.col("period").alias("valid_period"), "rows", "rmse", "mae", "model_path"))


def record_search(spark: SparkSession, found: Search, output_dir: str) -> DataFrame:
    """Write the errors per fold and the results per trial of a search, partitioned
    by run; returns the trials with settings, folds, mean errors and model path."""
    per_fold = found.scores.withColumn("run_id", F.lit(found.run_id))
    store.overwrite_partitions(per_fold.drop("model_path"), f"{output_dir}/fold_metrics", ["run_id"])
    means = per_fold.groupBy("run_id", SHOP, "trial_id").agg(
        F.count_distinct("fold_id").cast("int").alias("folds"), F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"),
        F.max("model_path").alias("model_path"),
    )
    rows = [
        (t, int(p["iterations"]), float(p["learning_rate"]), int(p["depth"]), int(p.get("random_seed", 42)), str(p.get("loss_function", "RMSE")))
        for t, p in found.trials.items()
    ]
    schema = "trial_id int, iterations int, learning_rate double, depth int, random_seed bigint, loss_function string"
    trials = means.join(F.broadcast(spark.createDataFrame(rows, schema)), "trial_id")
    table = metrics.parameter_map(trials).select("run_id", SHOP, "trial_id", "parameters", "rmse", "mae", "model_path")
    store.overwrite_partitions(table, f"{output_dir}/trials", ["run_id"])
    return trials


def publish_winners(spark: SparkSession, trials: DataFrame, registry_dir: str) -> DataFrame:
    """Pick each shop's lowest finite mean MAE (highest trial id on a tie) and write
    it to the registry, replacing the run's entries."""
    columns = ["run_id", "trial_id", "iterations", "learning_rate", "depth", "rmse", "mae", "model_path"]
    winner = metrics.winners(trials, "mae", by=("run_id", SHOP)).select(SHOP, *columns)
    winner = store.stage(winner, staging_dir(spark, "winners"))
    if winner.isEmpty():
        raise NoScoreError("no trial of the search has a finite mean MAE; nothing to publish")
    store.overwrite_partitions(winner, registry_dir, ["run_id"])
    return winner


def search_run_id(spark: SparkSession, source_dir: str, settings: TrainingSettings, kind: str) -> str:
    """Run id derived from the source files and the settings: a search on unchanged
    inputs resumes its stored steps, and a new drop of the tables gives a new run."""
    files = store.fingerprint(spark, [tables.table_path(source_dir, t) for t in SOURCES])
    parts = (files, settings.shop, tuple(settings.features), settings.label, settings.start, settings.width, settings.noise_seed)
    key = repr((parts, sorted((t, sorted(p.items())) for t, p in settings.trials().items())))
    return f"{kind}-{hashlib.sha1(key.encode('utf-8')).hexdigest()[:12]}"


def _searched(spark: SparkSession, source_dir: str, settings: TrainingSettings, kind: str = "search", **options) -> tuple[Search, str]:
    out = source_scoped_dir(spark, "training", source_dir)
    run_id = search_run_id(spark, source_dir, settings, kind)
    return search(published_panel(spark, source_dir), settings, out, run_id, **options), out


def grid_search(spark: SparkSession, source_dir: str, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Backtest a parameter grid on one shop's panel; one row per trial."""
    found, out = _searched(spark, source_dir, settings)
    trials = record_search(spark, found, out)
    return trials.select("trial_id", "iterations", "learning_rate", "depth", "rmse", "mae", "model_path")


def train_and_publish(spark: SparkSession, source_dir: str, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Grid search on one shop, then publish the trial with the lowest MAE. The
    results have a new run_id each time, also when stored fits were used."""
    found, out = _searched(spark, source_dir, settings)
    found.run_id = new_run_id("published")
    winner = publish_winners(spark, record_search(spark, found, out), f"{out}/registry")
    return winner.drop(SHOP)


def train_with_settings(spark: SparkSession, source_dir: str, settings: TrainingSettings = ONE_YEAR_WINDOWS) -> DataFrame:
    """``train_and_publish`` with settings of one's own: all trials with their number
    of folds, and which of them was published."""
    found, out = _searched(spark, source_dir, settings)
    found.run_id = new_run_id("published")
    trials = record_search(spark, found, out)
    winner = publish_winners(spark, trials, f"{out}/registry").first()["trial_id"]
    columns = ["trial_id", "iterations", "learning_rate", "depth", "folds", "rmse", "mae", "model_path"]
    return trials.select(*columns, (F.col("trial_id") == winner).alias("published"))


def train_every_shop(spark: SparkSession, source_dir: str, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """A search of its own for every shop with at least one fold, all in the same
    Spark jobs; each shop's winner goes to the registry. Shops do not affect each
    other's results."""
    found, out = _searched(spark, source_dir, settings, "every-shop", every_shop=True)
    winners = publish_winners(spark, record_search(spark, found, out), f"{out}/registry")
    return winners.drop("run_id")


def cross_validate(spark: SparkSession, source_dir: str, settings: TrainingSettings = TrainingSettings(grid=FIRST_TRIAL)) -> DataFrame:
    """One parameter setting over the sliding folds; one row per fold. The last
    fold's model is kept."""
    found, _ = _searched(spark, source_dir, settings)
    return found.scores.select("fold_id", "valid_period", "rows", "rmse", "mae")


def global_cross_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """``cross_validate`` over the panel of all shops together."""
    return cross_validate(spark, source_dir, TrainingSettings(shop=None, grid=FIRST_TRIAL))


def fit_predict(spark: SparkSession, source_dir: str, settings: TrainingSettings = TrainingSettings(grid=FIRST_TRIAL)) -> DataFrame:
    """One setting fitted on the last fold of one shop; its validation forecasts."""
    found, _ = _searched(spark, source_dir, settings)
    last = found.scores.orderBy(F.desc("fold_id")).first()
    panel = fold_ops.select_group(published_panel(spark, source_dir), SHOP, settings.shop)
    scored = boosting.BoostedModel.load(spark, last["model_path"]).transform(panel.where(F.col(PERIOD) == last["valid_period"]))
    return scored.select(ITEM, PERIOD, F.col(settings.label).alias("label"), "prediction")


def encode_features(spark: SparkSession, source_dir: str, shop: int = TRAINING_SHOP) -> DataFrame:
    """The encoded training set of every fold: each feature's target
    encoding as a column, the noisy label, and the assembled vector."""
    rows = fold_ops.feature_projection(fold_ops.select_group(published_panel(spark, source_dir), SHOP, shop))
    fold_rows = fold_ops.folds(rows)
    assigned = fold_ops.assign_folds(rows, fold_rows)
    frames = []
    for fold in fold_rows.orderBy("fold_id").collect():
        encoded = training.encode_fold(assigned, fold["fold_id"], fold["valid_period"])
        frames.append(encoded.train.withColumn("role", F.lit("train")))
        frames.append(encoded.valid.withColumn("role", F.lit("valid")))
    if not frames:
        raise fold_ops.NoFoldsError("the panel is too short for a fold")
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    arr = vector_to_array("features")
    names = list(fold_ops.FEATURES)
    return result.select(
        "fold_id", "role", ITEM, SHOP, PERIOD, "label",
        *[arr[i].alias(f"{n}_encoded") for i, n in enumerate(names)],
        "features",
    )
