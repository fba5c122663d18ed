"""From daily lines to a dense item-by-shop monthly panel.

The panel has one row per observed (item, shop) pair and per period of the
global range, zero where the pair sold nothing. It is built without a join and
without a pairs-by-periods cross product:

1. ``period_rollup``: one row per (item, shop, period) cell. Partial
   aggregation runs map-side, so a hot pair is already collapsed to one row per
   task before the shuffle.
2. ``densify_periods``: the cells of one pair are gathered into a small map
   (at most one entry per period of the range, never the raw lines), then the
   range is generated with ``explode(sequence(lo, hi))`` and each period looks
   itself up in the map. Generation happens after the last shuffle, so the
   multiplied rows are never moved across the network.

Because the expansion multiplies rows after the shuffle, adaptive execution
cannot see its output size when it coalesces that shuffle: it would pack
series into tasks by their compact size and each task would then emit up to
``n_periods`` times as much. ``measure_layout`` estimates the output in one
scan without a shuffle, and ``series_maps`` can then gather the series into a
fixed number of tasks sized by output rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import finite_or_null
from shelfcast.schemas import ITEM, LOADED_AT, PERIOD, QTY, SHOP

CELL = [ITEM, SHOP, PERIOD]

# Zero-filled panel rows one task should produce (about 100-200 MB of rows).
ROWS_PER_TASK = 2_000_000


def fill_zero(df: DataFrame, columns: Sequence[str] = (QTY,)) -> DataFrame:
    """Replace NULL and NaN in the numeric ``columns`` with 0."""
    return df.na.fill(0, list(columns))


def period_total(qty: str = QTY) -> Column:
    """Sum of a group's quantities, NULL and NaN skipped, 0 when none is left."""
    return F.coalesce(F.sum(finite_or_null(qty)), F.lit(0.0))


def period_rollup(
    df: DataFrame,
    first_columns: Sequence[str] = (),
    order_by: str = LOADED_AT,
    qty: str = QTY,
) -> DataFrame:
    """Total per (item, shop, period), plus the first known value of each of
    ``first_columns`` in ``order_by`` order (``first_<name>``).

    "First known" is the value of the non-NULL row with the smallest
    ``order_by``; among equal ``order_by`` the smaller value wins.
    """
    firsts = []
    for name in first_columns:
        c = F.col(name)
        rank = F.when(c.isNotNull(), F.struct(F.col(order_by), c))
        firsts.append(F.min_by(c, rank).alias(f"first_{name}"))
    return df.groupBy(*CELL).agg(period_total(qty).alias(qty), *firsts)


def period_bounds(df: DataFrame) -> DataFrame:
    """One row: first and last period and the number of periods between."""
    return df.agg(F.min(PERIOD).alias("lo"), F.max(PERIOD).alias("hi")).select(
        "lo", "hi", (F.col("hi") - F.col("lo") + 1).alias("n_periods")
    )


def bounds_columns(df: DataFrame) -> tuple[Column, Column]:
    """First and last period of ``df`` as scalar-subquery columns."""
    bounds = df.agg(F.min(PERIOD).alias("lo"), F.max(PERIOD).alias("hi"))
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


@dataclass(frozen=True)
class PanelLayout:
    """Period range of a table of lines and the size of its zero-filled panel."""

    lo: int | None
    hi: int | None
    pairs: int

    @property
    def rows(self) -> int:
        if self.lo is None or self.hi is None:
            return 0
        return self.pairs * (self.hi - self.lo + 1)

    def partitions(self, minimum: int = 1, rows_per_task: int = ROWS_PER_TASK) -> int:
        return max(minimum, math.ceil(self.rows / rows_per_task))


def measure_layout(lines: DataFrame, relative_error: float = 0.02) -> PanelLayout:
    """Period bounds (exact) and number of pairs (HyperLogLog estimate) of
    ``lines`` in one scan; only per-task sketches reach the driver."""
    row = lines.agg(
        F.min(PERIOD).alias("lo"),
        F.max(PERIOD).alias("hi"),
        F.approx_count_distinct(F.xxhash64(ITEM, SHOP), relative_error).alias("pairs"),
    ).first()
    return PanelLayout(row["lo"], row["hi"], int(row["pairs"] or 0))


def series_maps(cells: DataFrame, qty: str = QTY, partitions: int | None = None) -> DataFrame:
    """One row per pair with a ``period -> total`` map of its non-empty cells.

    With ``partitions``, the series are hash-partitioned by pair into exactly
    that many tasks (the grouping reuses that shuffle, so none is added).
    """
    if partitions is not None:
        cells = cells.repartition(partitions, ITEM, SHOP)
    return cells.groupBy(ITEM, SHOP).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(PERIOD), F.col(qty)))).alias("cells")
    )


def expand_series(series: DataFrame, lo: Column, hi: Column, qty: str = QTY) -> DataFrame:
    """Generate every period lo..hi for each series row, zero where absent.

    Other columns of ``series`` are carried along (attributes joined at the
    pair grain before expansion).
    """
    periods = F.when(lo <= hi, F.sequence(lo, hi))
    carried = [c for c in series.columns if c not in (ITEM, SHOP, "cells")]
    return series.select(
        ITEM, SHOP, F.explode(periods).alias(PERIOD), "cells", *carried
    ).select(
        ITEM,
        SHOP,
        F.col(PERIOD).cast("int").alias(PERIOD),
        F.coalesce(F.try_element_at(F.col("cells"), F.col(PERIOD)), F.lit(0.0)).alias(qty),
        *carried,
    )


def densify_periods(
    df: DataFrame,
    lo: Column | int | None = None,
    hi: Column | int | None = None,
    qty: str = QTY,
) -> DataFrame:
    """Every observed pair x every period of [lo, hi], zero where it sold
    nothing. The range defaults to the input's own first and last period."""
    if lo is None or hi is None:
        lo_c, hi_c = bounds_columns(df)
        lo = lo_c if lo is None else lo
        hi = hi_c if hi is None else hi
    lo = F.lit(lo) if isinstance(lo, int) else lo
    hi = F.lit(hi) if isinstance(hi, int) else hi
    cells = period_rollup(df, qty=qty)
    return expand_series(series_maps(cells, qty), lo, hi, qty)


def pivot_periods(df: DataFrame, periods: Sequence[int], qty: str = QTY) -> DataFrame:
    """Wide matrix: one row per pair, one column per period (named by its
    number), NULL where the pair has no line in that period.

    The period list is explicit so Spark needs no extra job to discover it.
    """
    cells = period_rollup(df, qty=qty)
    wide = cells.groupBy(ITEM, SHOP).pivot(PERIOD, list(periods)).agg(F.sum(qty))
    return wide.select(ITEM, SHOP, *[F.col(str(p)).cast("double").alias(str(p)) for p in periods])


def unpivot_periods(wide: DataFrame, qty: str = QTY) -> DataFrame:
    """Long rows from the wide matrix, empty cells read as 0."""
    period_cols = [c for c in wide.columns if c not in (ITEM, SHOP)]
    long = fill_zero(wide, period_cols).unpivot([ITEM, SHOP], period_cols, PERIOD, qty)
    return long.select(ITEM, SHOP, F.col(PERIOD).cast("int").alias(PERIOD), F.col(qty).cast("double"))
