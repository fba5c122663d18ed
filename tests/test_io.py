"""CSV round trips and versioned table publishing."""

import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfcast import schemas
from shelfcast.plans import backtest_jobs, csv_jobs, prepare
from shelfcast.sources import csv, store, tables

# Item names made up for the test: quotes, commas, line breaks, blanks,
# Cyrillic, a no-break space and a long value.
NAMES = [
    (1, 'Омск ТЦ "Заря", 2', 5),
    (2, "  Сочи ТРЦ", None),
    (3, "line one\nline two", 7),
    (4, "trailing blanks   ", 8),
    (5, "", 9),
    (6, None, 10),
    (7, "Красино ТК", 11),
    (8, "x" * 5000 + ',"', 12),
]


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame(NAMES, schemas.ITEMS)
    folder = tempfile.mkdtemp(prefix="csv-test-") + "/catalog"
    csv.write_csv_file(df, folder)
    back = csv.read_csv(spark, folder, schemas.ITEMS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_publish_swaps_versions(spark):
    root = tempfile.mkdtemp(prefix="store-test-") + "/table"
    first = store.publish(spark.createDataFrame([(1,)], "a int"), root)
    assert store.current_version(spark, root) == first
    second = store.publish(spark.createDataFrame([(2,), (3,)], "a int"), root)
    assert store.current_version(spark, root) == second
    assert sorted(r.a for r in store.read_current(spark, root).collect()) == [2, 3]
    assert [r.a for r in spark.read.parquet(first).collect()] == [1]


def test_partition_overwrite_replaces_only_that_run(spark):
    root = tempfile.mkdtemp(prefix="store-test-") + "/runs"
    store.overwrite_partitions(spark.createDataFrame([("a", 1), ("b", 2)], "run_id string, v int"), root, ["run_id"])
    store.overwrite_partitions(spark.createDataFrame([("a", 5)], "run_id string, v int"), root, ["run_id"])
    got = sorted((r.run_id, r.v) for r in spark.read.parquet(root).collect())
    assert got == [("a", 5), ("b", 2)]


def _drop(tmp_path, name, text):
    (tmp_path / name).mkdir()
    (tmp_path / name / "part.csv").write_text(text, encoding="utf-8")
    return str(tmp_path / name)


def test_only_files_with_quoted_line_breaks_are_one_split(spark, tmp_path):
    assert not csv.has_line_breaks(spark, _drop(tmp_path, "plain", 'a,b\n1,"x, ""y"""\n2,\n'))
    broken = _drop(tmp_path, "broken", 'a,b\n1,"x\ny"\n2,"""\n"""\n')
    assert csv.has_line_breaks(spark, broken)
    assert [tuple(r) for r in csv.read_csv(spark, broken).collect()] == [("1", "x\ny"), ("2", '"\n"')]
    many = "a,b\n" + "".join(f'{i},"text, {i}"\n' for i in range(20_000))
    plain = _drop(tmp_path, "many", many)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = csv.read_csv(spark, plain)
        assert found.count() == 20_000 and found.rdd.getNumPartitions() > 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_types_are_recognised_from_all_values(spark, tmp_path):
    """Made-up columns: whole numbers, decimals, codes, dates, times and nothing."""
    text = (
        "n,q,code,day,at,none,late,name\n"
        "1,1,007,2021-07-01,2021-07-01T00:00:00.000001,,1,5\n"
        "-20,NaN,12,2021-08-31,2021-07-01T10:00:00,,x,\n"
        ",1.5e3,1,,,,2,7\n"
    )
    texts = csv.read_csv(spark, _drop(tmp_path, "typed", text))
    assert csv.recognised_types(texts, ["name"]) == {
        "n": "bigint", "q": "double", "code": "string", "day": "date", "at": "timestamp_ntz", "none": None,
        "late": "string", "name": "string",
    }


def test_wrong_or_missing_columns_are_errors(spark, tmp_path):
    with pytest.raises(ValueError, match="item_id holds string"):
        csv.read_untyped(spark, _drop(tmp_path, "wrong", "item_id,item_name,item_category_id\nx1,a,2\n"), schemas.ITEMS)
    with pytest.raises(ValueError, match="no column item_category_id"):
        csv.read_untyped(spark, _drop(tmp_path, "short", "item_id,item_name\n1,a\n"), schemas.ITEMS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_and_parquet_input_give_the_same_panel(spark, data_root, tmp_path, scale):
    source = f"{data_root}/{scale}"
    for name in csv_jobs.SCHEMAS:
        tables.read_table(spark, source, name).write.options(**csv.WRITE_OPTIONS).csv(f"{tmp_path}/{name}.csv")
    found = csv_jobs.prepare_from_csv(spark, str(tmp_path), str(tmp_path / "out"))
    expected = prepare.published_panel(spark, source)
    assert found.dtypes == expected.dtypes
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_panel_files_keep_series_together(spark, sf_small, tmp_path):
    """The rows of a series stand together, so that its names take no space."""
    version = prepare.run_prepare(spark, sf_small, str(tmp_path)).panel_version
    for part in tmp_path.glob("panel/_versions/*/*.parquet"):
        rows = pq.read_table(part, columns=["shop_id", "item_id", "date_block_num"]).to_pylist()
        keys = [(r["shop_id"], r["item_id"], r["date_block_num"]) for r in rows]
        assert keys == sorted(keys)
    assert prepare.read_panel(spark, version).count() > 0


def test_stored_csv_is_small_and_reads_back(spark, tmp_path):
    rows = spark.createDataFrame(NAMES * 200, schemas.ITEMS).coalesce(1)
    folder = csv.write_csv(rows, str(tmp_path / "names"))
    assert sum(f.stat().st_size for f in tmp_path.glob("names/_versions/*/*.csv*")) < 100_000
    assert Counter(csv.read_csv(spark, folder, schemas.ITEMS).collect()) == Counter(rows.collect())


@pytest.mark.parametrize("text, broken", [("one\ntwo", True), ("one\rtwo", True), ('"one", two', False), ("", False), (None, False)])
def test_written_csv_is_not_searched_for_line_breaks(spark, tmp_path, text, broken):
    """``write_csv`` notes line breaks, so that looking for them starts no job."""
    rows = spark.createDataFrame([(1, "plain", 5), (2, text, None), (3, None, 6)], schemas.ITEMS)
    folder = csv.write_csv(rows, str(tmp_path / "names"))
    group = f"line breaks {tmp_path}"
    spark.sparkContext.setJobGroup(group, "looking for line breaks")
    try:
        assert csv.has_line_breaks(spark, folder) == broken
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert Counter(csv.read_csv(spark, folder, schemas.ITEMS).collect()) == Counter(rows.collect())


def test_empty_tables_are_stored_as_csv(spark, tmp_path):
    for i, rows in enumerate([spark.createDataFrame([], schemas.ITEMS), spark.createDataFrame([], schemas.ITEMS).dropDuplicates()]):
        folder = csv.write_csv(rows, str(tmp_path / str(i)))
        assert csv.read_csv(spark, folder, schemas.ITEMS).isEmpty()


def test_csv_sink_reads_its_files_once(spark, sf_small, tmp_path, monkeypatch):
    """The panel's files are read as CSV only, not also as text to look for line breaks."""
    expected = prepare.published_panel(spark, sf_small)
    monkeypatch.setattr(type(spark.read), "text", lambda *args, **options: pytest.fail("the files were searched"))
    stored = backtest_jobs.csv_sink(spark, sf_small, str(tmp_path))
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
