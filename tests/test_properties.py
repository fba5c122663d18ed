"""Property checks of the panel on generated lines."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import panel

line = st.tuples(
    st.integers(0, 4),   # item
    st.integers(0, 2),   # shop
    st.integers(0, 6),   # period
    st.one_of(st.none(), st.floats(-5, 50, allow_nan=False).map(lambda v: round(v, 2))),
)


def frame(spark, rows):
    data = [
        (datetime.date(2020, 1, 1), p, s, i, 1.0, q, datetime.datetime(2020, 2, 1, 0, 0, k % 60))
        for k, (i, s, p, q) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.SALES)


@settings(max_examples=8, deadline=None)
@given(st.lists(line, min_size=1, max_size=25))
def test_zero_fill_keeps_totals_and_shape(spark, rows):
    df = frame(spark, rows)
    dense = panel.densify_periods(df)
    pairs = len({(i, s) for i, s, _, _ in rows})
    periods = max(p for _, _, p, _ in rows) - min(p for _, _, p, _ in rows) + 1
    assert dense.count() == pairs * periods
    total = sum(q for *_, q in rows if q is not None)
    got = dense.agg(F.sum("item_cnt_day")).first()[0]
    assert abs(got - total) < 1e-6


@settings(max_examples=4, deadline=None)
@given(st.lists(line, min_size=1, max_size=25), st.integers(1, 5))
def test_result_ignores_partitioning(spark, rows, parts):
    df = frame(spark, rows)
    a = panel.densify_periods(df)
    b = panel.densify_periods(df.repartition(parts))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
