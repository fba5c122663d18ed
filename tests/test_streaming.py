"""Streaming jobs: restart without loss or repeats, running totals equal to
the batch result, late-line detection and the trial scoreboard."""

import datetime
import tempfile

import pytest

from shelfcast import schemas
from shelfcast.operators import metrics
from shelfcast.sources import store
from shelfcast.streaming import jobs


def sale(i, sale_day, load_minute, qty=1.0, item=1, shop=1):
    return (
        datetime.date(2020, 1, 1) + datetime.timedelta(days=sale_day), 12, shop, item, 10.0, qty,
        datetime.datetime(2020, 3, 1) + datetime.timedelta(minutes=load_minute),
    )


def stage(spark, folder, name, rows, schema=schemas.SALES):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_totals_restart_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/job")
    first = [sale(0, 0, 0, 2.0), sale(0, 0, 0, 2.0), sale(1, 1, 1, None), sale(2, 2, 2, float("nan"))]
    second = [sale(3, 3, 3, 5.0), sale(3, 3, 3, 5.0), sale(4, 0, 4, 2.0)]  # last one re-sent with a new load time
    stage(spark, src, "a", first)
    jobs.period_totals_stream(spark, f"{src}/*", paths)
    stage(spark, src, "b", second)
    jobs.period_totals_stream(spark, f"{src}/*", paths)
    jobs.period_totals_stream(spark, f"{src}/*", paths)  # nothing new: no change
    row = jobs.current_period_totals(spark, paths).first()
    assert row["units"] == 9.0 and row["lines"] == 5


def test_totals_count_lines_that_arrive_days_late_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/job")
    days = 24 * 60
    late = [sale(1, 1, 0, 2.0), sale(2, 2, days, 3.0)]
    for name, rows in {"a": [sale(0, 0, 9 * days)], "b": late, "c": [*late, sale(0, 0, 9 * days)]}.items():
        stage(spark, src, name, rows)
        jobs.period_totals_stream(spark, f"{src}/*", paths)
    row = jobs.current_period_totals(spark, paths).first()
    assert row["units"] == 6.0 and row["lines"] == 3


def test_a_batch_rewrites_only_the_months_it_touches(spark, tmp_path):
    src, paths = str(tmp_path / "in"), jobs.StreamPaths(str(tmp_path / "job"))
    other_month = [(*sale(0, 0, 0)[:1], 11, *sale(0, 0, 0)[2:])]
    stage(spark, src, "a", [*other_month, sale(1, 1, 1)])
    jobs.period_totals_stream(spark, f"{src}/*", paths)
    files = {month: list((tmp_path / "job/totals" / f"date_block_num={month}").rglob("*.parquet")) for month in (11, 12)}
    stage(spark, src, "b", [sale(2, 2, 2, 4.0)])
    jobs.period_totals_stream(spark, f"{src}/*", paths)
    again = {month: list((tmp_path / "job/totals" / f"date_block_num={month}").rglob("*.parquet")) for month in (11, 12)}
    assert again[11] == files[11] and again[12] != files[12] and len(again[12]) == 1
    assert {(r.date_block_num, r.units, r.lines) for r in jobs.current_period_totals(spark, paths).collect()} == {(11, 1.0, 1), (12, 5.0, 2)}


def test_a_batch_stopped_while_merging_counts_once(spark, tmp_path, monkeypatch):
    """The second batch stops after its merged parts were noted, and comes again."""
    src, paths = str(tmp_path / "in"), jobs.StreamPaths(str(tmp_path / "job"))
    stage(spark, src, "a", [sale(0, 0, 0, 2.0)])
    jobs.period_totals_stream(spark, f"{src}/*", paths)
    stage(spark, src, "b", [sale(1, 1, 1, 3.0), sale(1, 1, 1, 1.0, item=2)])
    overwrite = store.overwrite_partitions

    def stop(df, path, by):
        if path.endswith("totals"):
            raise InterruptedError
        overwrite(df, path, by)

    monkeypatch.setattr(store, "overwrite_partitions", stop)
    with pytest.raises(Exception):
        jobs.period_totals_stream(spark, f"{src}/*", paths)
    monkeypatch.undo()
    for _ in range(2):
        jobs.period_totals_stream(spark, f"{src}/*", paths)
        found = {(r.item_id, r.units, r.lines) for r in jobs.current_period_totals(spark, paths).collect()}
        assert found == {(1, 5.0, 2), (2, 1.0, 1)}


def test_stored_keys_are_read_for_the_load_dates_of_a_batch_only(spark, tmp_path):
    src, paths = str(tmp_path / "in"), jobs.StreamPaths(str(tmp_path / "job"))
    stage(spark, src, "a", [sale(i, i, i * 24 * 60) for i in range(5)])
    jobs.period_totals_stream(spark, f"{src}/*", paths)
    batch = spark.createDataFrame([("x", datetime.date(2020, 3, 2))], "row_key string, load_date date")
    spark.conf.set("spark.sql.maxMetadataValueLength", 10_000)
    try:
        seen = jobs.seen_keys(spark, paths, batch, 1)
        plan = seen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataValueLength")
    assert seen.count() == 1
    assert "load_month" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert "load_date" in plan.partition("PushedFilters: [")[2].partition("]")[0]


def test_totals_tell_lines_apart_by_microseconds(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/job")
    line = sale(0, 0, 0, 2.0)
    for name, micros in {"a": 1, "b": 2, "c": 1}.items():
        stage(spark, src, name, [(*line[:-1], line[-1].replace(microsecond=micros))])
        jobs.period_totals_stream(spark, f"{src}/*", paths)
    row = jobs.current_period_totals(spark, paths).first()
    assert row["units"] == 4.0 and row["lines"] == 2


def test_streams_without_results_give_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/job")
    stage(spark, src, "a", [sale(0, 0, 0)])
    jobs.late_rows_stream(spark, f"{src}/*", paths)
    assert jobs.late_rows(spark, paths).count() == 0
    jobs.write_batch(spark.createDataFrame([], schemas.SALES), paths.table("valid"), 0)
    assert jobs.ingested(spark, paths).count() == 0
    stage(spark, f"{root}/none", "a", [])
    jobs.period_totals_stream(spark, f"{root}/none/*", jobs.StreamPaths(f"{root}/idle"))
    assert jobs.current_period_totals(spark, jobs.StreamPaths(f"{root}/idle")).count() == 0
    assert jobs.scoreboard(spark, jobs.StreamPaths(f"{root}/idle")).count() == 0


def test_ingest_replayed_batch_is_not_duplicated(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    path = f"{root}/valid"
    batch = spark.createDataFrame([sale(0, 0, 0)], schemas.SALES)
    jobs.write_batch(batch, path, 0)
    jobs.write_batch(batch, path, 0)
    assert spark.read.parquet(path).count() == 1


def test_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/job")
    stage(spark, src, "a", [sale(0, 100, 0), sale(1, 60, 0)])  # same load time: they do not judge each other
    stage(spark, src, "b", [sale(2, 68, 1), sale(3, 69, 1), sale(4, 10, 2)])
    jobs.late_rows_stream(spark, f"{src}/*", paths)
    late = sorted((r.sale_date.toordinal(), r.lag_days) for r in jobs.late_rows(spark, paths).collect())
    base = datetime.date(2020, 1, 1).toordinal()
    assert late == [(base + 10, 90), (base + 68, 32)]


def test_scoreboard_matches_batch_metrics(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, paths = f"{root}/in", jobs.StreamPaths(f"{root}/job")
    rows = [("r", t, f, 0, i, 28 + f, float(i % 3), float(i % 5) if (t, f) != (1, 1) else None)
            for t in range(2) for f in range(2) for i in range(7)]
    df = spark.createDataFrame(rows, schemas.PREDICTIONS)
    stage(spark, src, "a", rows[::2], schemas.PREDICTIONS)
    stage(spark, src, "b", rows[1::2], schemas.PREDICTIONS)
    jobs.trial_metrics_stream(spark, f"{src}/*", paths)
    live = {r.trial_id: r for r in jobs.scoreboard(spark, paths).collect()}
    batch = {r.trial_id: r for r in metrics.cv_mean_metrics(metrics.fold_errors(df)).collect()}
    assert live[0]["rmse"] == batch[0]["rmse"] and live[0]["rows"] == 14
    assert live[1]["mae"] != live[1]["mae"]  # NaN: a fold has a missing prediction


def test_bucketed_running_max_equals_one_window(spark):
    import datetime
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shelfcast.streaming.jobs import max_before

    rng = random.Random(7)
    base = datetime.datetime(2020, 1, 1)
    rows = [(base + datetime.timedelta(seconds=7 * i), datetime.date(2019, 1, 1) + datetime.timedelta(days=rng.randint(0, 400)))
            for i in range(2000)]
    rows += [(None, datetime.date(2021, 1, 1)), (base - datetime.timedelta(days=1), None)]
    df = spark.createDataFrame(rows, "loaded_at timestamp_ntz, _m date")
    whole = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    want = {r["loaded_at"]: r["_p"] for r in df.withColumn("_p", F.max("_m").over(whole)).collect()}
    for buckets in (1, 3, 8):
        got = {r["loaded_at"]: r["_p"] for r in max_before(df, "loaded_at", "_m", "_p", buckets).collect()}
        assert got == want and len(got) == len(rows)
