"""Incremental daily run: merge newly loaded lines into the stored raw
history, then rebuild the panel as of a load cut-off.

The history is a Parquet table partitioned by merge range
(``(previous cut-off, new cut-off]`` of load times). A merge writes its range
with dynamic partition overwrite and only then records the new cut-off, so a
merge replayed after a stop rewrites the same partition instead of adding
rows twice. The range filter on ``loaded_at`` is pushed down to the scan of
the landing table, so a daily merge reads only new row groups where the
landing files are in load order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import cleaning
from shelfcast.operators import panel as panel_ops
from shelfcast.plans.prepare import build_panel, load_dimensions, read_panel
from shelfcast.plans.sales_jobs import CLEAN_SALES_SQL, panel_sql
from shelfcast.schemas import LOADED_AT, SALES_COLUMNS
from shelfcast.session import configure, source_scoped_dir
from shelfcast.sources import store, tables

DEFAULT_CUTOFF = datetime(2021, 7, 1, 0, 0, 0)
_FMT = "%Y%m%dT%H%M%S%f"


def _stamp(t: datetime) -> str:
    return t.strftime(_FMT)


def merge_history(spark: SparkSession, landing: DataFrame, history_dir: str, cutoff: datetime) -> datetime:
    """Merge landing rows loaded after the recorded cut-off and at or before
    ``cutoff`` into the history; returns the cut-off reached.

    The first merge has no lower bound. The range is recorded before it is
    written: a merge that was stopped is done again first, over the same range,
    so that its rows are replaced and never stored twice.
    """
    done, started = f"{history_dir}/_CUTOFF", f"{history_dir}/_STARTED"
    recorded, begun = store.read_marker(spark, done), store.read_marker(spark, started)
    if begun and begun != recorded and begun != _stamp(cutoff):
        _merge_range(spark, landing, history_dir, recorded, begun)
        recorded = begun
    if recorded and cutoff <= datetime.strptime(recorded, _FMT):
        return datetime.strptime(recorded, _FMT)
    store.write_marker(spark, started, _stamp(cutoff))
    _merge_range(spark, landing, history_dir, recorded, _stamp(cutoff))
    return cutoff


def _merge_range(spark: SparkSession, landing: DataFrame, history_dir: str, after: str | None, upto: str) -> None:
    loaded = F.col(LOADED_AT)
    fresh = landing.where(loaded <= F.lit(datetime.strptime(upto, _FMT)).cast("timestamp_ntz"))
    if after:
        fresh = fresh.where(loaded > F.lit(datetime.strptime(after, _FMT)).cast("timestamp_ntz"))
    fresh = fresh.withColumn("merge_range", F.lit(f"{after or 'start'}-{upto}"))
    store.overwrite_partitions(fresh, f"{history_dir}/lines", ["merge_range"])
    store.write_marker(spark, f"{history_dir}/_CUTOFF", upto)


def history_as_of(spark: SparkSession, history_dir: str, cutoff: datetime) -> DataFrame:
    path = f"{history_dir}/lines"
    if not store.exists(spark, path):
        return spark.createDataFrame([], schemas.SALES)
    lines = spark.read.schema(schemas.SALES).parquet(path).select(*SALES_COLUMNS)
    return lines.where(F.col(LOADED_AT) <= F.lit(cutoff).cast("timestamp_ntz"))


def refresh_panel(
    spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF, output_dir: str | None = None
) -> str:
    """Merge new lines up to ``cutoff`` and publish the panel as of it;
    returns the published panel version."""
    configure(spark)
    scope = output_dir or source_scoped_dir(spark, "refresh", source_dir)
    history_dir = f"{scope}/history"
    dims = load_dimensions(spark, source_dir)
    merge_history(spark, tables.sales(spark, source_dir), history_dir, cutoff)
    history = history_as_of(spark, history_dir, cutoff)
    # Cleaning only removes lines, so the history's layout bounds the panel's.
    tasks = panel_ops.measure_layout(history).partitions(minimum=spark.sparkContext.defaultParallelism)
    cleaned = cleaning.clean_sales(history)
    # Each task's series come sorted by shop and item; sorting the expanded rows again would hold them all.
    return store.publish(build_panel(cleaned, dims, partitions=tasks), f"{scope}/panel_asof_{_stamp(cutoff)}")


def panel_refresh_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental run at the default cut-off, read back."""
    return read_panel(spark, refresh_panel(spark, source_dir))


def _panel_asof_sql() -> str:
    known = "SELECT * FROM sales_train WHERE loaded_at <= TIMESTAMP '2021-07-01 00:00:00'"
    cleaned = CLEAN_SALES_SQL.replace("FROM sales_train", f"FROM ({known})")
    return panel_sql(cleaned)


PANEL_REFRESH_ASOF_SQL = _panel_asof_sql()
