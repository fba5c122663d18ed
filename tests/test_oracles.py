"""Each job against the same result stated in SQL and run by DuckDB."""

import pytest

from shelfcast.plans import backtest_jobs as B
from shelfcast.plans import refresh as R
from shelfcast.plans import report_jobs as P
from shelfcast.plans import sales_jobs as S
from tests.oracle import compare

CASES = {
    "dedup_rows": (S.dedup_rows, S.DEDUP_ROWS_SQL),
    "exact_quantile": (S.exact_quantile, S.EXACT_QUANTILE_SQL),
    "trim_upper_quantile": (S.trim_upper_quantile, S.TRIM_UPPER_QUANTILE_SQL),
    "clean_basic": (S.clean_basic, S.CLEAN_BASIC_SQL),
    "recent_keys": (S.recent_keys, S.RECENT_KEYS_SQL),
    "keep_active_shops": (S.keep_active_shops, S.KEEP_ACTIVE_SHOPS_SQL),
    "keep_active_pairs": (S.keep_active_pairs, S.KEEP_ACTIVE_PAIRS_SQL),
    "clean_sales": (S.clean_sales, S.CLEAN_SALES_SQL),
    "fill_zero": (S.fill_zero, S.FILL_ZERO_SQL),
    "sales_ingest": (S.sales_ingest, S.SALES_INGEST_SQL),
    "sales_quarantine": (S.sales_quarantine, S.SALES_QUARANTINE_SQL),
    "shop_city": (S.shop_city, S.SHOP_CITY_SQL),
    "shop_location": (S.shop_location, S.SHOP_LOCATION_SQL),
    "pair_key": (S.pair_key, S.PAIR_KEY_SQL),
    "join_items": (S.join_items, S.JOIN_ITEMS_SQL),
    "join_categories": (S.join_categories, S.JOIN_CATEGORIES_SQL),
    "join_shops": (S.join_shops, S.JOIN_SHOPS_SQL),
    "enrich_sales": (S.enrich_sales, S.ENRICH_SALES_SQL),
    "period_rollup": (S.period_rollup, S.PERIOD_ROLLUP_SQL),
    "period_bounds": (S.period_bounds, S.PERIOD_BOUNDS_SQL),
    "pivot_periods": (S.pivot_periods, S.PIVOT_PERIODS_SQL),
    "unpivot_periods": (S.unpivot_periods, S.UNPIVOT_PERIODS_SQL),
    "densify_periods": (S.densify_periods, S.DENSIFY_PERIODS_SQL),
    "sales_panel": (S.sales_panel, S.SALES_PANEL_SQL),
    "prepare_panel": (B.prepare_panel, B.PREPARE_PANEL_SQL),
    "csv_sink": (B.csv_sink, B.PREPARE_PANEL_SQL),
    "panel_refresh_asof": (R.panel_refresh_asof, R.PANEL_REFRESH_ASOF_SQL),
    "monthly_shop_totals": (P.monthly_shop_totals, P.MONTHLY_SHOP_TOTALS_SQL),
    "category_month_totals": (P.category_month_totals, P.CATEGORY_MONTH_TOTALS_SQL),
    "location_city_totals": (P.location_city_totals, P.LOCATION_CITY_TOTALS_SQL),
    "top_items_per_shop": (P.top_items_per_shop, P.TOP_ITEMS_PER_SHOP_SQL),
    "clean_stage_counts": (P.clean_stage_counts, P.CLEAN_STAGE_COUNTS_SQL),
    "shop_trading_windows": (P.shop_trading_windows, P.SHOP_TRADING_WINDOWS_SQL),
    "pair_lifetimes": (P.pair_lifetimes, P.PAIR_LIFETIMES_SQL),
    "orphan_references": (P.orphan_references, P.ORPHAN_REFERENCES_SQL),
    "duplicate_report": (P.duplicate_report, P.DUPLICATE_REPORT_SQL),
    "late_arrival_report": (P.late_arrival_report, P.LATE_ARRIVAL_REPORT_SQL),
    "select_group": (B.select_group, B.SELECT_GROUP_SQL),
    "feature_projection": (B.feature_projection, B.FEATURE_PROJECTION_SQL),
    "period_split": (B.period_split, B.PERIOD_SPLIT_SQL),
    "rolling_folds": (B.rolling_folds, B.ROLLING_FOLDS_SQL),
    "baseline_backtest": (B.baseline_backtest, B.BASELINE_BACKTEST_SQL),
    "fold_metrics": (B.fold_metrics, B.FOLD_METRICS_SQL),
    "fold_rmse": (B.fold_rmse, B.FOLD_RMSE_SQL),
    "fold_mae": (B.fold_mae, B.FOLD_MAE_SQL),
    "cv_mean_metrics": (B.cv_mean_metrics, B.CV_MEAN_METRICS_SQL),
    "best_trial": (B.best_trial, B.BEST_TRIAL_SQL),
    "metrics_sink": (B.metrics_sink, B.METRICS_SINK_SQL),
    "publish_best_trial": (B.publish_best_trial, B.PUBLISH_BEST_TRIAL_SQL),
    "registry_current_models": (B.registry_current_models, B.REGISTRY_CURRENT_MODELS_SQL),
}

# Smaller set on the table copy with NULL and NaN quantities, repeated rows
# and missing predictions.
ODD_CASES = [
    "dedup_rows", "exact_quantile", "clean_basic", "clean_sales", "fill_zero", "sales_quarantine",
    "period_rollup", "densify_periods", "clean_stage_counts", "pair_lifetimes", "duplicate_report",
    "fold_metrics", "cv_mean_metrics", "best_trial", "metrics_sink", "publish_best_trial", "registry_current_models",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, sf_small, name):
    job, sql = CASES[name]
    compare(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_odd(spark, odd_dir, name):
    job, sql = CASES[name]
    compare(job(spark, odd_dir), odd_dir, sql)
