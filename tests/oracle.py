"""Compare a Spark result with the same query stated in SQL and run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("sales_train", "item_catalog", "item_categories", "shops", "search_trials", "backtest_predictions")


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # First to nine places: sums that differ in their last bits then agree on halves.
        return round(round(v, 9), 6) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_py"):
        return _norm(v.as_py())
    if type(v).__name__ == "Decimal":
        return round(float(v), 6) + 0.0
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, source_dir: str, sql: str):
    """Assert equal column names and equal rows as multisets."""
    spark_cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    sql_cols, sql_rows = duckdb_rows(source_dir, sql)
    assert spark_cols == sql_cols, (spark_cols, sql_cols)
    got, want = normalized(spark_rows), normalized(sql_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {len(spark_rows)} sql {len(sql_rows)}; spark-only {extra}; sql-only {missing}"
        )
