"""Work on a table of the caller's without clashes between column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(frame: DataFrame, used: Sequence[str]) -> tuple[DataFrame, dict[str, Column]]:
    """The columns ``used``, and all others in one struct ``row``, so that columns
    added while working cannot meet their names; and how to select each again."""
    others = {name: f"c{i}" for i, name in enumerate(frame.columns) if name.lower() not in used}
    fields = [F.col(f"`{name}`").alias(field) for name, field in others.items()]
    # A field of its own keeps the struct from being empty.
    rows = frame.select(F.struct(F.lit(True).alias("any"), *fields).alias("row"), *used)
    again = {name: F.col(f"row.{others[name]}" if name in others else name).alias(name) for name in frame.columns}
    return rows, again
