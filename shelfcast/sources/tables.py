"""Readers for the sales snowflake and the backtest tables.

Every table is read with its declared schema. A source folder holds one
Parquet dataset per table, ``<source_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas

TABLE_SCHEMAS = {
    "sales_train": schemas.SALES,
    "item_catalog": schemas.ITEMS,
    "item_categories": schemas.CATEGORIES,
    "shops": schemas.SHOPS,
    "search_trials": schemas.TRIALS,
    "backtest_predictions": schemas.PREDICTIONS,
}

DIMENSION_KEYS = {
    "item_catalog": schemas.ITEM,
    "item_categories": schemas.CATEGORY,
    "shops": schemas.SHOP,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a source folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_train")


def item_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "item_catalog")


def item_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "item_categories")


def shops(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "shops")


def search_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "search_trials")


def backtest_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "backtest_predictions")


class DuplicateKeyError(ValueError):
    """A dimension table repeats its key, so a lookup would multiply rows."""
