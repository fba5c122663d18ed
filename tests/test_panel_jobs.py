"""Look-back features, kinds of demand and restatements: against SQL on the small
tables, and their laws and boundaries on made-up series."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features
from shelfcast.plans import panel_jobs as J
from tests.oracle import compare

CASES = {
    "panel_lag_features": (J.panel_lag_features, J.PANEL_LAG_FEATURES_SQL),
    "demand_patterns": (J.demand_patterns, J.DEMAND_PATTERNS_SQL),
    "panel_restatements": (J.panel_restatements, J.PANEL_RESTATEMENTS_SQL),
}
SERIES = "item_id bigint, shop_id bigint, item_category_id bigint, cells map<int, double>"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    compare(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql)


def test_features_know_nothing_of_their_own_period(spark):
    """Changing one period alters no feature of that period or an earlier one."""
    rows = [(1, 1, 5, {0: 2.0, 3: 1.0}), (1, 2, 5, {1: 4.0}), (2, 1, None, {0: 1.0, 4: 7.0}), (3, 2, None, {2: -1.0})]
    changed = [(i, s, c, {**cells, 3: 100.0 + i}) for i, s, c, cells in rows]
    found = [
        {(r.item_id, r.shop_id, r.date_block_num): tuple(r)[4:] for r in features.lag_features(spark.createDataFrame(data, SERIES), 0, 5).collect()}
        for data in (rows, changed)
    ]
    assert len(found[0]) == 4 * 6
    assert all(found[0][key] == found[1][key] for key in found[0] if key[2] <= 3)
    assert all(found[0][key] != found[1][key] for key in found[0] if key[2] == 4)
    # lag_1, lag_2, lag_3, lag_6, lag_12 and the means over both pairs of the item, shop and category
    assert found[0][1, 1, 1] == (2.0, None, None, None, None, 1.0, 1.5, 1.0)
    assert found[0][3, 2, 1] == (0.0, None, None, None, None, 0.0, 0.0, 0.5)


@pytest.mark.parametrize(
    "cells, expected",
    [
        # A gap of exactly 1.32 (33 months, 25 of them selling) is intermittent.
        ({p: 1.0 for p in range(25)}, (33, 25, 1.32, 0.0, "intermittent")),
        ({p: 1.0 for p in range(26)}, (33, 26, 1.269231, 0.0, "smooth")),
        # Quantities 3 and 17 vary by exactly 0.7 ** 2 of their squared mean.
        ({31: 3.0, 32: 17.0}, (2, 2, 1.0, 0.49, "erratic")),
        ({31: 3.1, 32: 17.0}, (2, 2, 1.0, 0.478231, "smooth")),
        ({0: 3.0, 32: 17.0}, (33, 2, 16.5, 0.49, "lumpy")),
        ({4: -2.0, 5: 0.0}, (0, 0, None, None, "none")),
    ],
)
def test_limits_of_demand_patterns(spark, cells, expected):
    series = spark.createDataFrame([(1, 1, 1, cells)], SERIES)
    assert tuple(features.demand_patterns(series, F.lit(32)).first())[2:] == expected


def test_restatements_of_equal_and_swapped_cutoffs(spark, sf_small):
    first, second = datetime(2021, 7, 1), datetime(2021, 8, 1)
    assert J.panel_restatements(spark, sf_small, first, first).isEmpty()
    names = {"added": "removed", "removed": "added", "restated": "restated"}
    there = {(*r[:3], r.change, r.units_before, r.units_after) for r in J.panel_restatements(spark, sf_small, first, second).collect()}
    back = {(*r[:3], names[r.change], r.units_after, r.units_before) for r in J.panel_restatements(spark, sf_small, second, first).collect()}
    assert there and there == back


PANEL_CELLS = "item_id bigint, shop_id bigint, date_block_num int, item_cnt_day double"


def zero_filled(spark, series, periods):
    """Made-up panel of (item, shop) pairs with the sales of some periods."""
    return spark.createDataFrame([(*pair, p, sales.get(p, 0.0)) for pair, sales in series.items() for p in periods], PANEL_CELLS)


def test_changed_cells_of_made_up_panels(spark, monkeypatch):
    """Only sales and the first cells of pairs are compared, yet every cell of an added or removed pair is listed."""
    compared, stage = [], J.store.stage
    monkeypatch.setattr(J.store, "stage", lambda *args: compared.append(stage(*args)) or compared[-1])
    old = zero_filled(spark, {(1, 1): {2: 5.0, 30: 1.0}, (2, 1): {3: 1.0}, (3, 1): {}, (4, 1): {0: 9.0}}, range(0, 40))
    new = zero_filled(spark, {(1, 1): {2: 5.0, 31: -2.0}, (3, 1): {}, (4, 1): {}, (5, 2): {41: 4.0}}, range(1, 42))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in J.changed_cells(old, new).collect()}
    expected = {(1, 1, 30): ("restated", 1.0, 0.0), (1, 1, 31): ("restated", 0.0, -2.0)}
    expected |= {(2, 1, p): ("removed", 1.0 if p == 3 else 0.0, None) for p in range(1, 40)}
    expected |= {(5, 2, p): ("added", None, 0.0) for p in range(1, 40)}
    assert found == expected
    assert [c.count() for c in compared] == [9]


@pytest.mark.parametrize("periods", [range(0), range(5, 9)])
def test_panels_without_shared_periods_have_no_changed_cells(spark, periods):
    old, new = zero_filled(spark, {(1, 1): {2: 5.0}}, range(4)), zero_filled(spark, {(1, 1): {}, (2, 1): {6: 1.0}}, periods)
    assert J.changed_cells(old, new).isEmpty() and J.changed_cells(new, old).isEmpty()
