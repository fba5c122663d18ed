"""Sliding-window backtest folds over a panel.

Fold ``k`` trains on ``width`` consecutive periods starting at
``start + 1 + k`` and validates on the period right after. With last period
``M`` there are ``M - width - start`` folds. The first window opens at
``start + 1``, one period after ``start``.

Rows are assigned to folds with an equi-join on the period against a small
fold-period table (at most folds x (width + 1) rows, bounded by the number of
periods squared), never with a range or cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.noise import gaussian_noise
from shelfcast.schemas import CATEGORY, ITEM, PERIOD, QTY, SHOP

FEATURES = (ITEM, PERIOD, SHOP, CATEGORY, "shop_location", "shop_city")
TARGET = QTY
DEFAULT_START = 3
DEFAULT_WIDTH = 24
NOISE_SIGMA = 0.1


class NoFoldsError(ValueError):
    """The panel is too short for a single fold."""


def select_group(df: DataFrame, by: str | Sequence[str] = SHOP, group=36) -> DataFrame:
    """Rows of one group; several keys take a tuple of values."""
    keys = [by] if isinstance(by, str) else list(by)
    values = [group] if isinstance(by, str) else list(group)
    cond = None
    for k, v in zip(keys, values):
        term = F.col(k) == F.lit(v)
        cond = term if cond is None else (cond & term)
    return df.where(cond)


def feature_projection(df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    return df.select(*features, target)


def period_split(df: DataFrame, start: int, end: int) -> DataFrame:
    """Rows with start <= period < end are 'train', period == end 'valid'."""
    role = F.when((F.col(PERIOD) >= start) & (F.col(PERIOD) < end), F.lit("train")).when(
        F.col(PERIOD) == end, F.lit("valid")
    )
    return df.withColumn("role", role).where(F.col("role").isNotNull())


def fold_table(last_period: Column, start: int = DEFAULT_START, width: int = DEFAULT_WIDTH) -> Column:
    """Array of fold structs (fold_id, train_lo, train_hi, valid_period)."""
    n = last_period - F.lit(width + start)
    ks = F.when(n >= 1, F.sequence(F.lit(0), n - 1))
    return F.transform(
        ks,
        lambda k: F.struct(
            k.cast("int").alias("fold_id"),
            (k + start + 1).cast("int").alias("train_lo"),
            (k + start + width).cast("int").alias("train_hi"),
            (k + start + 1 + width).cast("int").alias("valid_period"),
        ),
    )


def folds(panel: DataFrame, start: int = DEFAULT_START, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per fold of ``panel``; its last period comes from the data."""
    last = panel.agg(F.max(PERIOD).alias("m"))
    return last.select(F.inline(fold_table(F.col("m"), start, width)))


def fold_periods(fold_rows: DataFrame) -> DataFrame:
    """(fold_id, period, role) for every period a fold uses."""
    return fold_rows.select(
        "fold_id",
        "valid_period",
        F.explode(F.sequence("train_lo", "valid_period")).alias(PERIOD),
    ).select(
        "fold_id",
        F.col(PERIOD).cast("int").alias(PERIOD),
        F.when(F.col(PERIOD) == F.col("valid_period"), F.lit("valid")).otherwise(F.lit("train")).alias("role"),
    )


def assign_folds(panel: DataFrame, fold_rows: DataFrame) -> DataFrame:
    """Panel rows repeated once per fold that uses them, with their role.

    The fold-period table is tiny and bounded by the period count, so it is
    broadcast; the panel side is never shuffled.
    """
    return panel.join(F.broadcast(fold_periods(fold_rows)), PERIOD, "inner")


def rolling_folds(panel: DataFrame, start: int = DEFAULT_START, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Folds with the number of panel rows they train and validate on.

    The panel is read once: the fold table comes from the per-period counts.
    """
    per_period = panel.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("_n"))
    fold_rows = folds(per_period, start, width)
    counted = fold_periods(fold_rows).join(per_period, PERIOD, "left").groupBy("fold_id").agg(
        F.coalesce(F.sum(F.when(F.col("role") == "train", F.col("_n"))), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum(F.when(F.col("role") == "valid", F.col("_n"))), F.lit(0)).cast("long").alias("valid_rows"),
    )
    return fold_rows.join(counted, "fold_id", "left").select(
        "fold_id", "train_lo", "train_hi", "valid_period",
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
    )


def label_noise(
    assigned: DataFrame,
    seed: int = 0,
    sigma: float = NOISE_SIGMA,
    label: str = TARGET,
    keys: Sequence[str] = (ITEM, SHOP, PERIOD),
) -> DataFrame:
    """Add ``noisy_label``: label + N(0, sigma) on training rows, drawn anew
    per fold; validation rows keep their label.

    The draw is a function of (seed, fold, row key), so it survives retries
    and repartitioning.
    """
    # Both halves of a draw come from one digest, which Spark computes twice if they
    # stand inside a condition.
    noise = F.when(F.col("role") == "train", F.lit(1.0)).otherwise(F.lit(0.0)) * gaussian_noise(seed, "fold_id", *keys, sigma=sigma)
    return assigned.withColumn("noisy_label", F.col(label) + noise)


def baseline_forecast(
    panel: DataFrame, fold_rows: DataFrame, width: int = DEFAULT_WIDTH, label: str = TARGET
) -> DataFrame:
    """Validation rows of every fold with a naive forecast: the item's mean
    label over the fold's training rows, 0 when the item has none there.

    Every fold trains on the ``width`` periods right before its validation
    period, so per-(item, period) sums and counts are rolled over a range
    frame on the period. Each panel row is read once instead of being copied
    into every fold that trains on it, and a window partition holds at most
    one row per period of one item.
    """
    per_period = panel.groupBy(ITEM, PERIOD).agg(F.sum(label).alias("_s"), F.count(label).alias("_c"))
    window = Window.partitionBy(ITEM).orderBy(PERIOD).rangeBetween(-width, -1)
    rolled = per_period.select(
        ITEM, PERIOD, F.sum("_s").over(window).alias("_ts"), F.sum("_c").over(window).alias("_tc")
    )
    valid_periods = fold_rows.select("fold_id", F.col("valid_period").alias(PERIOD))
    valid = panel.join(F.broadcast(valid_periods), PERIOD, "inner")
    return valid.join(rolled, [ITEM, PERIOD], "left").select(
        "fold_id", PERIOD, ITEM, F.col(label).alias("label"),
        F.when(F.col("_tc") > 0, F.col("_ts") / F.col("_tc")).otherwise(F.lit(0.0)).alias("prediction"),
    )
