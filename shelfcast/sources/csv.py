"""CSV sources and sinks that lose no text.

Conventions: UTF-8, a header row, comma separators, fields holding a comma,
quote or line break enclosed in double quotes with inner quotes doubled, NULL
as an empty unquoted field and an empty string as ``""``.

Spark's defaults differ in ways that corrupt such files: the default escape
character is a backslash (so a doubled quote splits the field), and the
writer trims leading and trailing blanks. Both are overridden here. Quoted line
breaks survive only with ``multiLine``, which makes a file one split; so a first
pass looks for them, and files without any are split over tasks. ``write_csv`` notes
whether there are any, so the files it wrote need no such pass.

Files that come without a schema have the types of their columns recognised from
all values (``read_untyped``).
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfcast.sources import store

# Spark reads a quoted empty field with the value of ``emptyValue`` and an
# unquoted empty field as NULL only if the two differ; a NUL character, which
# text columns do not carry, marks quoted empties until they are restored.
EMPTY_MARK = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}

# Types that are recognised, narrowest first, with a pattern for their texts. A
# number with a leading zero is a code, so its column stays text.
_PATTERNS = {
    "bigint": r"-?(0|[1-9][0-9]{0,17})",
    "double": r"-?((0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|Infinity)|NaN",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?",
}
# What a column of a recognised type may be read as.
_WIDER = {
    "bigint": {"bigint", "int", "double"}, "double": {"double"}, "date": {"date", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp_ntz"}, "string": {"string"},
}


def _line_breaks_note(path: str) -> str:
    """The file beside the CSV files at ``path`` that says if a field holds a line break."""
    return f"{path.rstrip('/')}.line_breaks"


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the CSV files at ``path`` may hold a line break, as noted by
    ``write_csv`` or else found in the files. Such a field leaves its first line with
    an odd number of quotes."""
    noted = store.read_marker(spark, _line_breaks_note(path))
    if noted is not None:
        return noted == "True"
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    # Most lines have no quote at all; counting quotes takes much longer than looking for one.
    return not spark.read.text(path).where(F.col("value").contains('"') & (quotes % 2 == 1)).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a declared schema, or all columns as text without one;
    malformed records fail the read. An empty unquoted field is NULL, ``""`` an
    empty string."""
    reader = spark.read.options(**READ_OPTIONS, multiLine=has_line_breaks(spark, path))
    df = (reader.schema(schema) if schema else reader).csv(path)
    restored = [
        F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*restored)


def recognised_types(df: DataFrame, text_columns: Collection[str] = ()) -> dict[str, str | None]:
    """The narrowest type that every value of each text column of ``df`` has, in one
    pass over all rows; None for columns without a value."""
    def fits(name: str, kind: str, pattern: str) -> Column:
        value = F.col(name)
        return F.when(value.isNotNull(), value.rlike(f"^({pattern})$") & value.try_cast(kind).isNotNull())

    tests = [
        F.bool_and(fits(name, kind, pattern)).alias(f"{i} {kind}")
        for i, name in enumerate(df.columns) for kind, pattern in _PATTERNS.items()
    ]
    found = df.agg(*tests).first().asDict()
    types: dict[str, str | None] = {}
    for i, name in enumerate(df.columns):
        outcome = {kind: found[f"{i} {kind}"] for kind in _PATTERNS}
        if name in text_columns:
            types[name] = "string"
        elif None in outcome.values():
            types[name] = None
        else:
            types[name] = next((kind for kind, ok in outcome.items() if ok), "string")
    return types


def read_untyped(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that come without a schema as the columns of ``schema``.

    Types are recognised from the values; text columns of ``schema`` stay text even
    where they look like numbers. A column that is missing, or whose values are not
    of a type that fits, is an error and not silently NULL.
    """
    texts = read_csv(spark, path)
    wanted = {f.name: f.dataType.simpleString() for f in schema.fields}
    missing = [name for name in wanted if name not in texts.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    texts = texts.select(*wanted)
    types = recognised_types(texts, [name for name, kind in wanted.items() if kind == "string"])
    wrong = [f"{name} holds {types[name]}, not {kind}" for name, kind in wanted.items() if types[name] and kind not in _WIDER[types[name]]]
    if wrong:
        raise ValueError(f"{path}: {'; '.join(wrong)}")
    return texts.select(*[F.col(name).cast(kind).alias(name) for name, kind in wanted.items()])


def write_csv(df: DataFrame, table_dir: str) -> str:
    """Publish ``df`` as a new CSV version of ``table_dir`` (a folder of part
    files); the previous version stays readable until the swap. Files are gzipped, as
    names repeated on every line would take many times the space of the data."""
    texts = [*map(F.lit, df.columns), *[F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)]]
    broken = reduce(or_, [text.contains(mark) for text in texts for mark in "\r\n"])
    seen = Observation()
    observed = df.observe(seen, F.bool_or(broken).alias("line_breaks"))
    version = store.publish(observed, table_dir, fmt="csv", options={**WRITE_OPTIONS, "compression": "gzip"})
    store.write_marker(df.sparkSession, _line_breaks_note(version), str(bool(seen.get["line_breaks"])))
    return version


def write_csv_file(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a single CSV part file in a new folder; returns it.
    For hand-offs to tools that expect one file; the data passes through one
    task, so use it for small tables only."""
    writer = df.coalesce(1).write.mode("errorifexists")
    for key, value in WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(folder)
    return folder
