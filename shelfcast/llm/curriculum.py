"""Mix document sources to target weights over the course of a training run.

Every source has a weight schedule over training time, from 0 (start) to 1
(end). Its integral fixes how much of the source the run takes; its shape fixes
when. A source's documents form one stream in a repeatable pseudo-random order.
Where a document starts in that stream says how much of the source must have
been consumed before it; the time at which the schedule's integral reaches that
amount is the document's training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import packed

#: (time, weight) points joined by straight lines. Sources take the schedules in
#: turn, in code-point order of their names; the integrals are 5, 2 and 1.
SCHEDULES = (
    ((0.0, 6.0), (0.5, 6.0), (1.0, 2.0)),
    ((0.0, 2.0), (1.0, 2.0)),
    ((0.0, 0.0), (0.5, 1.0), (1.0, 2.0)),
)
MAX_REPEATS = 3
ROWS_PER_BUCKET = 10_000
WORD = r"[^\x20\x09-\x0D]+"

Schedule = Sequence[tuple[float, float]]
RESULTS = ("size", "source_size", "target", "taken", "position", "repeat_positions")


def _areas(schedule: Schedule) -> list[float]:
    """Area under each straight piece of a schedule."""
    return [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]


def _time_of(share: Column, schedule: Schedule) -> Column:
    """Time at which the schedule has used ``share`` (0 to 1) of its integral."""
    areas = _areas(schedule)
    before, when = 0.0, F.lit(float(schedule[-1][0]))
    pieces = []
    for (t0, w0), (t1, w1), area in zip(schedule, schedule[1:], areas):
        pieces.append((t0, t1, w0, w1, before, area))
        before += area
    for t0, t1, w0, w1, start, area in reversed(pieces):
        if area == 0:
            continue
        need = F.greatest(share * sum(areas) - start, F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        speed = w0 + F.sqrt(F.greatest(w0 * w0 + 2 * slope * need, F.lit(0.0)))
        inside = t0 + F.when(speed > 0, F.least(2 * need / speed, F.lit(t1 - t0))).otherwise(0.0)
        when = F.when(share * sum(areas) < start + area, inside).otherwise(when)
    return when


def source_targets(
    sizes: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words to take from each source: (source, source_size, schedule, target).

    ``sizes`` has one row per source: (source, source_size). The targets share
    the sum of all sizes by weight; none passes ``max_repeats`` times its
    source's size, and what is left over goes to the others by weight. Filling
    the sources in order of limit / weight gives that without iterating. The
    windows run over one row per source.
    """
    weights = F.array(*[F.lit(float(sum(_areas(s)))) for s in schedules])
    ranked = sizes.withColumn(
        "schedule",
        (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules),
    )
    ranked = ranked.withColumn("weight", F.get(weights, F.col("schedule")))
    ranked = ranked.withColumn("most", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_words = F.sum("source_size").over(everything) - (F.sum("most").over(upto) - F.col("most"))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.col("level")
    return (
        ranked.withColumn("level", open_words / open_weight)
        .withColumn("level", F.first(F.when(level * F.col("weight") <= F.col("most"), level), True).over(everything))
        .withColumn("target", F.coalesce(F.least("most", level * F.col("weight")), F.col("most")))
        .select("source", "source_size", "schedule", "target")
    )


def mix_sources(
    documents: DataFrame,
    schedules: Sequence[Schedule] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Assign every document its place in the training run, sorted by it.

    Adds to ``documents`` (doc_id, text, source, ...):

    - size: words of the text; source_size: words of its source; target: words
      the mix takes from that source
    - taken: words the mix takes from this document, repeats counted. The copy
      at which a source's target is reached is used up to that word
    - repeat_positions: training time of each copy; position: the first of them

    A column of the input that has one of these names is replaced. Null or
    blank texts have size 0. They and documents that the mix does not reach
    have taken 0 and no position, and come last. Null is a source of its own.
    Repeated rows count as documents of their own. No row is dropped.

    The order within a source follows a hash of doc_id. Its leading bits cut
    each source into buckets of about ``rows_per_bucket`` documents; sums per
    bucket are added up first, so no task holds a whole source.
    """
    kept = [c for c in documents.columns if c.lower() not in RESULTS]
    count = documents.count()
    bits = max(0, (count // rows_per_bucket).bit_length())
    place = F.xxhash64(F.col("doc_id").cast("string"), F.lit("mix"))
    rows, again = packed(documents.select(*kept), ["doc_id", "source", "text"])
    rows = (
        rows.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("_place", place)
        .withColumn("_bucket", F.shiftright(place, 64 - bits) if bits else F.lit(0).cast("long"))
    )
    buckets = rows.groupBy("_source", "_bucket").agg(
        F.first("source").alias("source"), F.sum("size").alias("bucket_size")
    )
    sources = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), schedules, max_repeats)
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        buckets.withColumn("_before", F.sum("bucket_size").over(earlier) - F.col("bucket_size"))
        .join(sources, buckets["source"].eqNullSafe(sources["source"]))
        .select("_source", "_bucket", "_before", "source_size", "schedule", "target")
    )
    inside = (
        Window.partitionBy("_source", "_bucket")
        .orderBy("_place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.join(buckets, ["_source", "_bucket"]).withColumn(
        "_start", F.col("_before") + F.sum("size").over(inside) - F.col("size")
    )
    demand = F.round("target").cast("long")
    starts = [F.col("_start") + F.col("source_size") * i for i in range(max_repeats)]
    zero = F.lit(0).cast("long")
    taken = [F.greatest(zero, F.least("size", demand - start)) for start in starts]

    def position(start: Column) -> Column:
        share = start / F.greatest(demand, zero + 1)
        return F.coalesce(*[F.when(F.col("schedule") == i, _time_of(share, s)) for i, s in enumerate(schedules)])

    copies = F.array(*[F.when(words > 0, position(start)) for words, start in zip(taken, starts)])
    return (
        rows.withColumn("taken", sum(taken[1:], taken[0]))
        .withColumn("repeat_positions", F.array_compact(copies))
        .withColumn("position", F.get("repeat_positions", F.lit(0)))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
        .select(*again.values(), *RESULTS)
    )


def training_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of all documents, one row per document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    mixed = mix_sources(documents.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "position", "repeat_positions")
