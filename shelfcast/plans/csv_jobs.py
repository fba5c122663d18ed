"""The daily preparation job for shops that deliver CSV files without schemas and
want CSV back: clean the lines, store them, build the panel from them, store it.

A source folder holds ``<name>.csv``, a file or a folder of files with a header,
for each table. Both results replace their earlier version whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators import cleaning, enrich, panel
from shelfcast.plans.prepare import Dimensions, build_panel
from shelfcast.session import configure, source_scoped_dir, staging_dir
from shelfcast.sources import csv, store, tables

SCHEMAS = {
    "sales_train": schemas.SALES, "item_catalog": schemas.ITEMS,
    "item_categories": schemas.CATEGORIES, "shops": schemas.SHOPS,
}


def read_drop(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a CSV drop, its column types recognised from the values."""
    return csv.read_untyped(spark, f"{source_dir.rstrip('/')}/{name}.csv", SCHEMAS[name])


def prepare_from_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare the panel of a CSV drop; returns the stored panel, read back.

    The result equals that of ``prepare.run_prepare`` on the same tables in
    Parquet: texts keep blanks, quotes and line breaks, and NULL stays NULL.
    """
    configure(spark)
    out = output_dir or source_scoped_dir(spark, "prepare_csv", source_dir)
    cleaned = cleaning.clean_sales(read_drop(spark, source_dir, "sales_train"))
    lines = csv.read_csv(spark, csv.write_csv(cleaned, f"{out}/cleaned_sales"), schemas.SALES)
    # Dimensions are read several times; parse each file once.
    dims = Dimensions(*[
        enrich.profile_dimension(store.stage(read_drop(spark, source_dir, name), staging_dir(spark, name)), key, name)
        for name, key in tables.DIMENSION_KEYS.items()
    ])
    version = csv.write_csv(build_panel(lines, dims, panel.measure_layout(lines)), f"{out}/panel")
    return csv.read_csv(spark, version, schemas.PANEL)
