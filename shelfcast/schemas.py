"""Declared schemas of the input and output tables.

Inputs are always read with these schemas, never inferred, so a type drift in
an upstream drop fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names used throughout the library.
PERIOD = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
QTY = "item_cnt_day"
PRICE = "item_price"
SALE_DATE = "sale_date"
LOADED_AT = "loaded_at"
CATEGORY = "item_category_id"
PAIR = [ITEM, SHOP]

SALES = StructType(
    [
        StructField(SALE_DATE, DateType()),
        StructField(PERIOD, IntegerType()),
        StructField(SHOP, LongType()),
        StructField(ITEM, LongType()),
        StructField(PRICE, DoubleType()),
        StructField(QTY, DoubleType()),
        StructField(LOADED_AT, TimestampNTZType()),
    ]
)
SALES_COLUMNS = [f.name for f in SALES.fields]

ITEMS = StructType(
    [
        StructField(ITEM, LongType()),
        StructField("item_name", StringType()),
        StructField(CATEGORY, LongType()),
    ]
)

CATEGORIES = StructType(
    [
        StructField(CATEGORY, LongType()),
        StructField("item_category_name", StringType()),
    ]
)

SHOPS = StructType(
    [
        StructField(SHOP, LongType()),
        StructField("shop_name", StringType()),
    ]
)

TRIALS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("trial_id", IntegerType()),
        StructField(SHOP, LongType()),
        StructField("iterations", IntegerType()),
        StructField("learning_rate", DoubleType()),
        StructField("depth", IntegerType()),
        StructField("random_seed", LongType()),
        StructField("loss_function", StringType()),
        StructField("model_path", StringType()),
        StructField("started_at", TimestampNTZType()),
    ]
)

PREDICTIONS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("trial_id", IntegerType()),
        StructField("fold_id", IntegerType()),
        StructField(SHOP, LongType()),
        StructField(ITEM, LongType()),
        StructField(PERIOD, IntegerType()),
        StructField("label", DoubleType()),
        StructField("prediction", DoubleType()),
    ]
)

PANEL = StructType(
    [
        StructField(ITEM, LongType()),
        StructField(SHOP, LongType()),
        StructField(PERIOD, IntegerType()),
        StructField(QTY, DoubleType()),
        StructField("item_name", StringType()),
        StructField(CATEGORY, LongType()),
        StructField("item_category_name", StringType()),
        StructField("shop_name", StringType()),
        StructField("shop_location", StringType()),
        StructField("shop_city", StringType()),
    ]
)
PANEL_COLUMNS = [f.name for f in PANEL.fields]

FOLD_METRICS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("trial_id", IntegerType()),
        StructField("fold_id", IntegerType()),
        StructField("rows", LongType()),
        StructField("rmse", DoubleType()),
        StructField("mae", DoubleType()),
    ]
)

TRIAL_RESULTS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("trial_id", IntegerType()),
        StructField("parameters", MapType(StringType(), StringType())),
        StructField("rmse", DoubleType()),
        StructField("mae", DoubleType()),
        StructField("model_path", StringType()),
    ]
)

__all__ = [
    "SALES",
    "ITEMS",
    "CATEGORIES",
    "SHOPS",
    "TRIALS",
    "PREDICTIONS",
    "PANEL",
    "FOLD_METRICS",
    "TRIAL_RESULTS",
]
