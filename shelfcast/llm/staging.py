"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.session import staging_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Compute ``frame`` once into a Parquet table and return a reader of it.

    Later steps start from the table, so a lost executor never makes them
    repeat what came before.
    """
    path = staging_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
