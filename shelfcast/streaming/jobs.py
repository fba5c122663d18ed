"""Structured Streaming over arriving sales lines and backtest predictions.

Sources are folders that receive Parquet files as data loads; Spark's file
source records which files each micro-batch took in the query's checkpoint,
so a stopped query resumes after its last committed batch.

Sinks are exactly-once by construction: ``foreachBatch`` writes each batch
into its own ``batch_id=<n>`` partition with dynamic partition overwrite. A
batch replayed after a failure has the same id and the same input, so it
replaces its own partition instead of adding rows twice.

The running period totals are one table that each batch updates in place: it is
partitioned by month and a hash of the pair, and a batch rewrites only the parts
that it touches. The trial scoreboard is stored as additive partial sums per batch;
its current value is their sum.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfcast import schemas
from shelfcast.functions.columns import finite_or_null
from shelfcast.operators import metrics
from shelfcast.operators.enrich import Dimension
from shelfcast.plans.sales_jobs import classify_lines
from shelfcast.schemas import ITEM, LOADED_AT, PERIOD, QTY, SALE_DATE, SALES_COLUMNS, SHOP
from shelfcast.session import configure
from shelfcast.sources import store

BATCH = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_stream(spark: SparkSession, source_path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``source_path``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent append of one micro-batch: replaces only its partition."""
    store.overwrite_partitions(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH])


def run_until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All committed batches of a sink table (empty when none)."""
    if not store.exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


# --- ingest --------------------------------------------------------------


def ingest_stream(
    spark: SparkSession,
    source_path: str,
    items: Dimension,
    shops: Dimension,
    paths: StreamPaths,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Validate arriving lines; append valid ones and quarantine the rest
    with the first reason they fail."""
    configure(spark)
    lines = read_stream(spark, source_path, schemas.SALES, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch, items, shops).persist()
        try:
            write_batch(classified.where(F.col("reason").isNull()).select(*SALES_COLUMNS),
                        paths.table("valid"), batch_id)
            write_batch(classified.where(F.col("reason").isNotNull()), paths.table("quarantine"), batch_id)
        finally:
            classified.unpersist()

    return run_until_caught_up(lines.writeStream.foreachBatch(handle), paths.checkpoint)


def ingested(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.table("valid"), schemas.SALES).select(*SALES_COLUMNS)


# --- running period totals -------------------------------------------------


SEEN_SCHEMA = f"row_key string, load_date date, load_month string, {BATCH} long"
TOTALS_SCHEMA = (
    f"{ITEM} bigint, {SHOP} bigint, {PERIOD} int, units double, lines bigint, last_loaded_at timestamp_ntz, part int"
)
# Parts per month of the stored totals.
PARTS = 4


def period_totals_stream(
    spark: SparkSession, source_path: str, paths: StreamPaths, files_per_batch: int = 1
) -> StreamingQuery:
    """Monthly units per pair, kept current as lines arrive, in whatever order.

    Exact repeats count once, however far apart they arrive: the keys of all
    counted lines are stored by load date, and a batch reads only those of its own
    load dates. What is new is merged into the stored totals (``merge_totals``).
    """
    configure(spark)
    lines = read_stream(spark, source_path, schemas.SALES, files_per_batch)
    # By default, load times would be written to the millisecond only.
    exact = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    row = F.to_json(F.struct(*SALES_COLUMNS), exact)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(*SALES_COLUMNS).dropDuplicates().withColumns(
            {"row_key": F.md5(row), "load_date": F.coalesce(F.to_date(LOADED_AT), F.lit("1970-01-01").cast("date"))}
        ).withColumn("load_month", F.date_format("load_date", "yyyy-MM"))
        fresh = keyed.join(seen_keys(spark, paths, keyed, batch_id), ["load_date", "row_key"], "left_anti").persist()
        try:
            keys = fresh.select("row_key", "load_date", "load_month", F.lit(batch_id).cast("long").alias(BATCH))
            keys = keys.hint("rebalance", "load_month").sortWithinPartitions("load_month", "load_date")
            store.overwrite_partitions(keys, paths.table("seen"), ["load_month", BATCH])
            merge_totals(spark, fresh, paths, batch_id)
        finally:
            fresh.unpersist()

    return run_until_caught_up(lines.writeStream.foreachBatch(handle), paths.checkpoint)


def seen_keys(spark: SparkSession, paths: StreamPaths, keyed: DataFrame, batch_id: int) -> DataFrame:
    """Keys that earlier batches stored for the load dates of ``keyed``. The dates of
    one batch are few. As constants, their months choose the folders to read, and they
    themselves the parts of files, which are sorted by date."""
    dates = [r[0] for r in keyed.select("load_date").distinct().collect()]
    months = sorted({f"{date:%Y-%m}" for date in dates})
    stored = read_batches(spark, paths.table("seen"), SEEN_SCHEMA)
    return stored.where(F.col("load_month").isin(months) & F.col("load_date").isin(dates) & (F.col(BATCH) < batch_id))


def merge_totals(spark: SparkSession, lines: DataFrame, paths: StreamPaths, batch_id: int) -> None:
    """Add new lines to the stored totals, rewriting only the parts they touch.

    The merged parts are written aside and noted under the batch id before they
    replace the old ones. A batch that was stopped on the way and comes again puts
    the noted parts in place, so nothing is counted twice or lost.
    """
    noted = f"{paths.table('merges')}/batch_{batch_id}"
    folder = store.read_marker(spark, noted)
    if folder is None:
        part = F.pmod(F.xxhash64(ITEM, SHOP), F.lit(PARTS)).cast("int").alias("part")
        new = lines.groupBy(ITEM, SHOP, PERIOD).agg(
            F.coalesce(F.sum(finite_or_null(QTY)), F.lit(0.0)).alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        ).select("*", part)
        touched = new.select(PERIOD, "part").distinct()  # at most the months times PARTS
        chosen = [tuple(r) for r in touched.collect()]
        if not chosen:
            return
        months = F.col(PERIOD).isin(list({m for m, _ in chosen} - {None})) | F.col(PERIOD).isNull()
        old = read_batches(spark, paths.table("totals"), TOTALS_SCHEMA).where(months & F.col("part").isin(list({p for _, p in chosen})))
        same_part = touched.select(F.col(PERIOD).alias("_month"), F.col("part").alias("_part"))
        old = old.join(F.broadcast(same_part), F.col(PERIOD).eqNullSafe(F.col("_month")) & (F.col("part") == F.col("_part")), "left_semi")
        merged = old.select(*new.columns).unionByName(new).groupBy(ITEM, SHOP, PERIOD, "part").agg(
            F.sum("units").alias("units"), F.sum("lines").alias("lines"), F.max("last_loaded_at").alias("last_loaded_at")
        )
        folder = store.publish(merged, f"{paths.table('merged')}/batch_{batch_id}")
        store.write_marker(spark, noted, folder)
    merged = spark.read.schema(TOTALS_SCHEMA).parquet(folder)
    store.overwrite_partitions(merged.hint("rebalance", PERIOD, "part"), paths.table("totals"), [PERIOD, "part"])


def current_period_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The running totals as of the last committed batch."""
    totals = read_batches(spark, paths.table("totals"), TOTALS_SCHEMA)
    return totals.select(ITEM, SHOP, PERIOD, "units", "lines", "last_loaded_at")


# --- late lines ------------------------------------------------------------

LATE_DAYS = 31


def _carry_path(paths: StreamPaths, batch_id: int) -> str:
    return f"{paths.table('carry')}/batch_{batch_id}"


def late_rows_stream(
    spark: SparkSession,
    source_path: str,
    paths: StreamPaths,
    files_per_batch: int = 1,
    late_days: int = LATE_DAYS,
) -> StreamingQuery:
    """Side output of lines whose sale date is more than ``late_days`` behind
    the newest sale date of lines loaded strictly earlier.

    The newest sale date so far is carried from batch to batch in a small
    progress record per batch id (so a replayed batch sees the same carry).
    Within a batch, lines are collapsed per load time first; the running
    maximum then runs over distinct load times only.
    """
    configure(spark)
    lines = read_stream(spark, source_path, schemas.SALES, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = store.read_marker(spark, _carry_path(paths, batch_id - 1)) if batch_id > 0 else None
        carry = json.loads(previous) if previous else {"all": None, "last_t": None, "before_last_t": None}
        per_t = batch.groupBy(LOADED_AT).agg(F.max(SALE_DATE).alias("_m"))
        per_t = max_before(per_t, LOADED_AT, "_m", "_prefix", spark.sparkContext.defaultParallelism)
        carry_all = F.lit(carry["all"]).cast("date")
        carry_before = F.lit(carry["before_last_t"]).cast("date")
        last_t = F.lit(carry["last_t"]).cast("timestamp_ntz")
        earlier = F.when(F.col(LOADED_AT) == last_t, carry_before).otherwise(carry_all)
        per_t = per_t.withColumn("_w", F.greatest(F.col("_prefix"), earlier)).persist()
        try:
            flagged = batch.join(per_t.select(LOADED_AT, "_w"), LOADED_AT)
            late = flagged.where(F.col(SALE_DATE) < F.date_sub(F.col("_w"), late_days)).select(
                *SALES_COLUMNS, F.datediff(F.col("_w"), F.col(SALE_DATE)).cast("int").alias("lag_days")
            )
            write_batch(late, paths.table("late"), batch_id)
            summary = per_t.agg(
                F.max(LOADED_AT).alias("t"), F.max("_m").alias("m"),
                F.max_by("_w", LOADED_AT).alias("w_last"),
            ).first()
        finally:
            per_t.unpersist()
        if summary["t"] is None:
            new_carry = carry
        else:
            seen = [d for d in (carry["all"], summary["m"].isoformat() if summary["m"] else None) if d]
            new_all = max(seen) if seen else None
            w_last = summary["w_last"].isoformat() if summary["w_last"] else None
            new_carry = {"all": new_all, "last_t": summary["t"].isoformat(sep=" "), "before_last_t": w_last}
        store.write_marker(spark, _carry_path(paths, batch_id), json.dumps(new_carry))

    return run_until_caught_up(lines.writeStream.foreachBatch(handle), paths.checkpoint)


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, buckets: int) -> DataFrame:
    """``df`` plus ``out_col``: the max of ``value_col`` over the rows with a
    smaller ``order_col`` (distinct per row; NULL sorts first), NULL if none.

    A running max over one global ordering would put every row in one task.
    Rows are bucketed by approximate quantiles of ``order_col`` instead (a
    scalar subquery, nothing collected), the per-bucket maxima are combined
    over earlier buckets (one row per bucket) and the rest is a window
    within each bucket. Any monotone bucketing gives the same exact result;
    the quantiles only balance the buckets.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, fractions, 10_000).alias("b")).scalar()
    if not fractions:
        bucket = F.lit(0)
    else:
        # 1 + number of bounds below the row's value: its first position in
        # the sorted bounds with the value added.
        merged = F.sort_array(F.concat(bounds, F.array(F.col(order_col))))
        bucket = F.coalesce(F.array_position(merged, F.col(order_col)) - 1, F.lit(0))
    bucketed = df.withColumn("_bucket", F.greatest(bucket, F.lit(0)))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = bucketed.groupBy("_bucket").agg(F.max(value_col).alias("_bm")).select(
        "_bucket", F.max("_bm").over(earlier).alias("_before")
    )
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.withColumn("_within", F.max(value_col).over(within)).join(F.broadcast(before), "_bucket")
    return out.select(*df.columns, F.greatest("_within", "_before").alias(out_col))


def late_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = StructType([*schemas.SALES.fields, StructField("lag_days", IntegerType())])
    return read_batches(spark, paths.table("late"), schema).select(*SALES_COLUMNS, "lag_days")


# --- live trial scoreboard ---------------------------------------------------


PARTIALS_SCHEMA = (
    "run_id string, trial_id int, fold_id int, rows bigint, sq double, ab double, broken bigint, batch_id bigint"
)


def trial_metrics_stream(
    spark: SparkSession, source_path: str, paths: StreamPaths, files_per_batch: int = 1
) -> StreamingQuery:
    """Per-fold error sums of arriving prediction rows, stored per batch.
    Sums are additive, so rows may arrive in any order and batching."""
    configure(spark)
    rows = read_stream(spark, source_path, schemas.PREDICTIONS, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        err = F.col("prediction") - F.col("label")
        broken = F.col("prediction").isNull() | F.isnan("prediction")
        partial = batch.groupBy("run_id", "trial_id", "fold_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(~broken, err * err)).alias("sq"),
            F.sum(F.when(~broken, F.abs(err))).alias("ab"),
            F.count_if(broken).alias("broken"),
        )
        write_batch(partial, paths.table("fold_partials"), batch_id)

    return run_until_caught_up(rows.writeStream.foreachBatch(handle), paths.checkpoint)


def scoreboard(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per trial: rows, folds and unweighted mean fold RMSE and MAE so far."""
    partials = read_batches(spark, paths.table("fold_partials"), PARTIALS_SCHEMA)
    folds = partials.groupBy("run_id", "trial_id", "fold_id").agg(
        F.sum("rows").alias("rows"), F.sum("sq").alias("sq"), F.sum("ab").alias("ab"),
        F.sum("broken").alias("broken"),
    )
    nan = F.lit(metrics.NAN)
    per_fold = folds.select(
        "run_id", "trial_id", "fold_id", "rows",
        F.when(F.col("broken") > 0, nan).otherwise(F.sqrt(F.col("sq") / F.col("rows"))).alias("rmse"),
        F.when(F.col("broken") > 0, nan).otherwise(F.col("ab") / F.col("rows")).alias("mae"),
    )
    return per_fold.groupBy("run_id", "trial_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct("fold_id").cast("int").alias("n_folds"),
        F.avg("rmse").alias("rmse"),
        F.avg("mae").alias("mae"),
    )
