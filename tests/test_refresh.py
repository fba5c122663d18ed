"""The incremental merge neither loses nor repeats lines."""

import datetime
import tempfile

import pyarrow.parquet as pq
import pytest

from shelfcast import schemas
from shelfcast.plans import refresh


def lines(spark, days):
    rows = [(datetime.date(2020, 1, 1), 12, 1, day, 1.0, 1.0, datetime.datetime(2020, 1, 1) + datetime.timedelta(days=day)) for day in days]
    return spark.createDataFrame(rows, schemas.SALES)


def at(day):
    return datetime.datetime(2020, 1, 1) + datetime.timedelta(days=day)


def items(spark, folder, day):
    return sorted(r.item_id for r in refresh.history_as_of(spark, folder, at(day)).collect())


def test_two_cutoffs_equal_one_and_old_lines_count(spark):
    folder, landing = tempfile.mkdtemp(prefix="refresh-test-"), lines(spark, [-60_000, 1, 2, 3])
    refresh.merge_history(spark, landing, folder, at(1))
    refresh.merge_history(spark, landing, folder, at(3))
    assert items(spark, folder, 3) == [-60_000, 1, 2, 3] and items(spark, folder, 1) == [-60_000, 1]


def test_a_merge_stopped_before_its_marker_is_not_stored_twice(spark, monkeypatch):
    folder, landing = tempfile.mkdtemp(prefix="refresh-test-"), lines(spark, [1, 2, 3])
    write = refresh.store.write_marker

    def stop(session, path, text):
        if path.endswith("_CUTOFF"):
            raise OSError("stopped for the test")
        write(session, path, text)

    with monkeypatch.context() as patched:
        patched.setattr(refresh.store, "write_marker", stop)
        with pytest.raises(OSError):
            refresh.merge_history(spark, landing, folder, at(2))
    refresh.merge_history(spark, landing, folder, at(3))
    assert items(spark, folder, 3) == [1, 2, 3]


def test_panel_is_stored_series_by_series(spark, sf_small, tmp_path):
    """Series are sorted before they are expanded; the expanded rows are not sorted again."""
    refresh.refresh_panel(spark, sf_small, output_dir=str(tmp_path))
    parts = list(tmp_path.glob("panel_asof_*/_versions/*/*.parquet"))
    for part in parts:
        rows = pq.read_table(part, columns=["shop_id", "item_id", "date_block_num"]).to_pylist()
        keys = [(r["shop_id"], r["item_id"], r["date_block_num"]) for r in rows]
        assert keys == sorted(keys)
    assert parts
