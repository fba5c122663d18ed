"""Durable table storage on any Hadoop-compatible file system.

Whole-table replacement is done by versions: each write goes to a new folder
``<table>/_versions/<id>`` and only then is the small ``<table>/_CURRENT``
pointer swapped by an atomic rename. Readers follow the pointer, so they see
the old table or the new one, never a half-written folder, and a job stopped
mid-write leaves the published version untouched. Nothing is deleted.

Per-run tables use Spark's dynamic partition overwrite instead, so rewriting
one run replaces only that run's partitions.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "_CURRENT"
VERSIONS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    fs, target = _fs(spark, path)
    jvm = spark._jvm
    staged = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(staged, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # rename onto an existing file fails on HDFS; use the FileContext rename
    # with OVERWRITE, which is atomic where the file system supports it.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fc.rename(staged, target, opts)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def new_version_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new version of ``table_dir`` and make it current.

    Returns the folder of the new version.
    """
    spark = df.sparkSession
    version_dir = f"{table_dir.rstrip('/')}/{VERSIONS}/{new_version_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(version_dir)
    _write_text_atomically(spark, f"{table_dir.rstrip('/')}/{POINTER}", version_dir)
    return version_dir


def stage(df: DataFrame, table_dir: str) -> DataFrame:
    """Compute ``df`` once into a new version of ``table_dir`` and return a
    reader of it with the same schema.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single
    time (a reliable RDD checkpoint of an unpersisted plan runs it twice), and
    later reads get Parquet column pruning and filter pushdown.
    """
    version_dir = publish(df, table_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def stage_sized(df: DataFrame, table_dir: str, broadcast_rows: int) -> DataFrame:
    """``stage`` for the small side of a join: it is broadcast if it turned out to
    have at most ``broadcast_rows`` rows, and otherwise left to a shuffle join."""
    stored = stage(df, table_dir)
    return F.broadcast(stored) if stored.count() <= broadcast_rows else stored


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the published version, or None if nothing was published."""
    return _read_text(spark, f"{table_dir.rstrip('/')}/{POINTER}")


def read_current(
    spark: SparkSession,
    table_dir: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    version_dir = current_version(spark, table_dir)
    if version_dir is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(version_dir)


def overwrite_partitions(df: DataFrame, table_dir: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_dir)
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a one-line marker file (progress records)."""
    _write_text_atomically(spark, path, text)


def read_marker(spark: SparkSession, path: str) -> str | None:
    return _read_text(spark, path)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths`` (names, sizes, modification
    times): equal inputs give equal digests, a new drop a new one."""
    digest = hashlib.sha1()
    for path in paths:
        fs, jpath = _fs(spark, path)
        if not fs.exists(jpath):
            digest.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
    return digest.hexdigest()[:16]
