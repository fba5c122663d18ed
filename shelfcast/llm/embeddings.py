"""Link near-duplicate embeddings by Euclidean p-stable hashing.

Vectors of length one that point the same way lie close together. Each hash
table projects them on random directions and cuts every projection into steps of
equal width; vectors that fall into the same steps share a bucket. Pairs within
a bucket are checked by their exact cosine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shelfcast.llm.graph import components
from shelfcast.llm.staging import stored
from shelfcast.llm.text import mix

MIN_COSINE = 0.95
TABLES = 16
PROJECTIONS = 10
STEP = 2.0
BLOCK_ROWS = 1_500


@cache
def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(size)
    return random.standard_normal((size, TABLES * PROJECTIONS)), random.uniform(0, STEP, TABLES * PROJECTIONS)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket of each vector (rows, length one) in each table (columns)."""
    directions, shift = _directions(vectors.shape[1])
    steps = np.floor((vectors @ directions + shift) / STEP).astype(np.int64).view(np.uint64)
    steps = steps.reshape(len(vectors), TABLES, PROJECTIONS)
    out = np.full((len(vectors), TABLES), vectors.shape[1], np.uint64)
    for i in range(PROJECTIONS):
        out = mix(out * np.uint64(31) + steps[:, :, i])
    return out.view(np.int64)


def _unit(rows: pa.Array) -> np.ndarray:
    vectors = np.array(rows.to_pylist(), np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@F.arrow_udf(ArrayType(LongType()))
def _bucket_list(vectors: pa.Array) -> pa.Array:
    out: list = [None] * len(vectors)
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        for i, row in zip(at, buckets(_unit(vectors.take(pa.array(at)))).tolist()):
            out[i] = row
    return pa.array(out, pa.list_(pa.int64()))


def _compare(min_cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links within one bucket, or between two blocks of a large one. A pair
        that shares several tables counts in the first of them."""
        table = table.sort_by("vec_id")
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        block, which = table.column("block").to_numpy(), table.column("hash_table")[0].as_py()
        vectors = _unit(table.column("embedding").combine_chunks())
        linked = vectors @ vectors.T >= min_cosine
        np.fill_diagonal(linked, False)
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            linked &= block[:, None] != block[None, :]
        places = buckets(vectors)
        left, right = np.nonzero(linked)
        seen = np.zeros(len(left), bool)
        for earlier in range(which):
            seen |= places[left, earlier] == places[right, earlier]
        left, right = left[~seen], right[~seen]
        links = np.bincount(left, copies[right], len(ids)).astype(np.int64)
        lowest = np.arange(len(ids))
        while True:
            lower = lowest.copy()
            np.minimum.at(lower, left, lowest[right])
            lower = lower[lower]
            if (lower == lowest).all():
                break
            lowest = lower
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "lowest": ids[lowest[some]]})

    return compare


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Near duplicates among ``embeddings`` (vec_id, embedding): (vec_id,
    n_links, component_id, kept).

    n_links counts the other vectors found with a cosine of at least
    ``min_cosine``; component_id is the smallest vec_id that links reach; kept
    marks it. Vectors that are null, empty, zero or hold nulls, NaN or infinity
    link with nothing; neither do vectors of different length. Other columns are
    ignored. Rows that repeat a vec_id should repeat its vector.

    Equal vectors are compared once and counted as often as they occur. Buckets
    of more than ``block_rows`` vectors are split into blocks, and each pair of
    blocks is a task of its own.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    placed = distinct.select("vec_id", "copies", "embedding", F.posexplode(_bucket_list("embedding")).alias("hash_table", "bucket"))
    sizes = placed.groupBy("hash_table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    dealt = placed.join(sizes, ["hash_table", "bucket"]).withColumn("blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = dealt.select("hash_table", "bucket", "low", "high", "block", "vec_id", "copies", "embedding")
    found = found.groupBy("hash_table", "bucket", "low", "high").applyInArrow(_compare(min_cosine), "vec_id long, links long, lowest long")
    found = stored(found, "vector-links")
    groups = components(found.select("vec_id", "lowest"))
    named = (
        distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    out = rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_embeddings(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
