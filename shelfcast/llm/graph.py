"""Connected components of an edge table, as alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.staging import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.hash("high", "low").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every node of ``edges``, component_id being the
    smallest id that its links reach.

    ``edges`` has two id columns; direction, repeats and self links do not
    matter, and links with a null end are ignored. Each round joins every node
    with the smallest node beside it, which about halves the depth of the
    trees; the rounds are stored tables, so a lost executor costs one round.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = stored(links.distinct(), "components")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("low", "high")).toDF("node", "beside")
        lowest = both.groupBy("node").agg(F.least(F.min("beside"), F.col("node")).alias("root"))
        large = both.join(lowest, "node").where("beside > node").select(F.col("beside").alias("high"), F.col("root").alias("low"))
        large = large.distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        rest = large.join(roots, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        links = stored(roots.toDF("high", "low").union(rest).distinct(), "components")
        if (now := _state(links)) == state:
            break
        state = now
    top = links.select(F.col("low").alias("id")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
        top.select("id", F.col("id").alias("component_id"))
    )
