"""The daily preparation job: raw sales lines to the modelling panel.

Two stages, each published as a new table version (see ``sources.store``):

1. ``cleaned_sales``: ``clean_sales`` over the raw lines.
2. ``panel``: the cleaned lines rolled up per (item, shop, period), zero-filled
   over the global period range and enriched with item, category and shop
   attributes. It is read back from the published cleaned table, which cuts
   the lineage between the stages: a lost executor in stage 2 recomputes from
   stored files, not from the raw drop.

The panel is stored sorted by shop inside each file, so the Parquet statistics
let a one-shop read (training) skip most of the file. The series are sorted before
they are expanded, so the multiplied rows are never sorted, and the equal names of
a series stand together and take next to no space. It is not split into a folder per period: every task holds whole series
and would write a small file for every period.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import cleaning, enrich, panel
from shelfcast.schemas import ITEM, PANEL_COLUMNS, PERIOD, SHOP
from shelfcast.session import configure, source_scoped_dir
from shelfcast.sources import store, tables


SOURCES = ("sales_train", "item_catalog", "item_categories", "shops")


@dataclass(frozen=True)
class Dimensions:
    items: enrich.Dimension
    categories: enrich.Dimension
    shops: enrich.Dimension


def load_dimension(spark: SparkSession, source_dir: str, name: str) -> enrich.Dimension:
    """Read one dimension table and check that its key is unique."""
    return enrich.profile_dimension(tables.read_table(spark, source_dir, name), tables.DIMENSION_KEYS[name], name)


def load_dimensions(spark: SparkSession, source_dir: str) -> Dimensions:
    """Read the three dimension tables; their small checks run as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        return Dimensions(*pool.map(lambda name: load_dimension(spark, source_dir, name), tables.DIMENSION_KEYS))


def panel_series(lines: DataFrame, dims: Dimensions, partitions: int | None = None) -> DataFrame:
    """The panel in series form: one row per pair with its attributes and a
    ``cells`` map of its non-empty periods.

    Attributes are attached at the pair grain, before the period expansion,
    so the lookups see one row per series instead of one per period.
    """
    series = panel.series_maps(panel.period_rollup(lines), partitions=partitions)
    return enrich.attach_attributes(series, dims.items, dims.categories, dims.shops)


def build_panel(
    lines: DataFrame,
    dims: Dimensions,
    layout: panel.PanelLayout | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Roll up, zero-fill and enrich daily lines into the panel.

    With a ``layout`` measured on ``lines`` the period range is a constant
    and the series are spread over tasks by the rows they will expand to.
    Without one the range is a scalar subquery, and ``partitions`` (for
    example sized from a superset of the lines) or else adaptive execution
    sets the task count.
    """
    if layout is None:
        lo, hi = panel.bounds_columns(lines)
    else:
        lo, hi = F.lit(layout.lo).cast("int"), F.lit(layout.hi).cast("int")
        partitions = layout.partitions(minimum=lines.sparkSession.sparkContext.defaultParallelism)
    series = panel_series(lines, dims, partitions).sortWithinPartitions(SHOP, ITEM)
    return panel.expand_series(series, lo, hi).select(*PANEL_COLUMNS)


@dataclass(frozen=True)
class PreparedTables:
    """Folders of the table versions one run published."""

    cleaned_version: str
    panel_version: str


def run_prepare(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    p: float = cleaning.DEFAULT_P,
    shop_cutoff: int = cleaning.SHOP_CUTOFF,
    pair_cutoff: int = cleaning.PAIR_CUTOFF,
) -> PreparedTables:
    """Clean, store, build the panel from the stored lines, store it.

    A rerun after a stop publishes the same two tables; a stopped run never
    leaves a partial table visible.
    """
    configure(spark)
    out = output_dir or source_scoped_dir(spark, "prepare_panel", source_dir)
    dims = load_dimensions(spark, source_dir)
    cleaned_version = publish_cleaned(spark, source_dir, out, p=p, shop_cutoff=shop_cutoff, pair_cutoff=pair_cutoff)
    return PreparedTables(cleaned_version, publish_panel(spark, dims, cleaned_version, out))


def publish_cleaned(spark: SparkSession, source_dir: str, out: str, **rules) -> str:
    """Clean the raw lines into a new version of ``out``/cleaned_sales."""
    cleaned = cleaning.clean_sales(tables.sales(spark, source_dir), **rules)
    return store.publish(cleaned.sortWithinPartitions(PERIOD, SHOP), f"{out}/cleaned_sales")


def publish_panel(spark: SparkSession, dims: Dimensions, cleaned_version: str, out: str) -> str:
    """Build the panel of stored cleaned lines into a new version of ``out``/panel."""
    lines = read_cleaned(spark, cleaned_version)
    return store.publish(build_panel(lines, dims, panel.measure_layout(lines)), f"{out}/panel")


def read_panel(spark: SparkSession, version_dir: str) -> DataFrame:
    """A published panel version, columns in panel order."""
    return spark.read.schema(schemas.PANEL).parquet(version_dir).select(*PANEL_COLUMNS)


def read_cleaned(spark: SparkSession, version_dir: str) -> DataFrame:
    """A published cleaned-lines version, columns in sales order."""
    return spark.read.schema(schemas.SALES).parquet(version_dir).select(*schemas.SALES_COLUMNS)


def _prepared_dir(spark: SparkSession, source_dir: str, names: Sequence[str]) -> str:
    files = store.fingerprint(spark, [tables.table_path(source_dir, name) for name in names])
    return f"{source_scoped_dir(spark, 'prepared', source_dir)}/{files}"


def published_cleaned(spark: SparkSession, source_dir: str) -> str:
    """Folder of the cleaned lines of a source, cleaned once: the first job that
    needs them stores them, and later ones, also in other sessions, read them until
    the sales table changes."""
    configure(spark)
    out = _prepared_dir(spark, source_dir, ["sales_train"])
    return store.current_version(spark, f"{out}/cleaned_sales") or publish_cleaned(spark, source_dir, out)


def cleaned_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored cleaned lines of a source (see ``published_cleaned``)."""
    return read_cleaned(spark, published_cleaned(spark, source_dir))


def published_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored panel of a source, built once from its cleaned lines and read
    until one of the source tables changes."""
    out = _prepared_dir(spark, source_dir, SOURCES)
    version = store.current_version(spark, f"{out}/panel")
    if version is None:
        dims = load_dimensions(spark, source_dir)
        version = publish_panel(spark, dims, published_cleaned(spark, source_dir), out)
    return read_panel(spark, version)


def panel_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel of a source's cleaned lines as a lazy plan (nothing stored)."""
    return build_panel(cleaned_lines(spark, source_dir), load_dimensions(spark, source_dir))
