"""Find benchmark items inside training documents.

A benchmark item leaks where a document holds one of its windows: ten
consecutive words, or the whole item if it is shorter. The search is a set
join. A window is the set of its word triples with their places; a document
that holds the window holds every triple, so it is enough to look up the
window's rarest one. The other triples are then checked at the places they
must have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import packed
from shelfcast.llm.staging import stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BROADCAST_ROWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), lambda word: word != "")


def _shingles(words: Column, length: int) -> Column:
    """Every run of ``length`` consecutive words (w0, w1, ...), in order. The
    last runs are cut off by the end and have nulls."""
    shifted = [F.slice(words, i + 1, F.size(words)).alias(f"w{i}") for i in range(length)]
    return F.arrays_zip(*shifted)


def _small(frame: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Send a frame to every executor if it has at most ``limit`` rows (a few
    words each); otherwise leave the join to Spark."""
    return F.broadcast(frame) if frame.limit(limit + 1).count() <= limit else frame


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of ``benchmark`` (item_id, text): (window_id, words,
    item_ids). Items without words have none."""
    words = F.col("words")
    last = F.greatest(F.size(words) - window_words, F.lit(0))
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(words, i + 1, window_words))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .select(F.xxhash64("words", F.size("words")).alias("window_id"), "words", "item_ids")
    )


def find_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Every occurrence of a benchmark window in ``documents``: (doc_id,
    text_hash, start, length, item_ids), start counting words from 0.

    Rows of ``documents`` are told apart by doc_id and text_hash (xxhash64 of
    the text), so repeated ids do not mix. The texts are read once: one pass
    keeps the places of all shingles that the benchmark has, and rarity,
    candidates and verification work on those.
    """
    windows = stored(benchmark_windows(benchmark, window_words), "benchmark-windows")
    length = F.least(F.lit(shingle_words), F.size("words"))
    lengths = [row[0] for row in windows.select(length).distinct().collect()]
    no_word = F.lit("")
    keys = [f"w{i}" for i in range(shingle_words)]

    def placed(frame: DataFrame, n: int, *keep: str) -> DataFrame:
        full = frame.select(*keep, F.posexplode(_shingles(F.col("words"), n)).alias("at", "shingle"))
        full = full.where(F.col(f"shingle.w{n - 1}").isNotNull())
        return full.select(*keep, "at", *[F.col(f"shingle.{k}") if i < n else no_word.alias(k) for i, k in enumerate(keys)])

    parts = [placed(windows.where(length == n), n, "window_id") for n in lengths]
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words"))
    texts = texts.withColumn("n_words", F.size("words"))
    found = [placed(texts, n, "doc_id", "text_hash", "n_words") for n in lengths]
    if not lengths:
        return texts.select(
            "doc_id", "text_hash", F.lit(0).alias("start"), F.lit(0).alias("length"), F.array(no_word).alias("item_ids")
        ).where(F.lit(False))
    for other in parts[1:]:
        parts[0] = parts[0].union(other)
    for other in found[1:]:
        found[0] = found[0].union(other)
    in_windows = stored(parts[0].withColumn("shingle_id", F.xxhash64(*keys)), "benchmark-shingles")
    known = _small(in_windows.select("shingle_id", *keys).distinct())
    row = ["doc_id", "text_hash"]
    places = stored(found[0].join(known, keys).select(*row, "n_words", "at", "shingle_id"), "shingle-places")

    # The prefix of a window for containment is one shingle: its rarest.
    rarity = places.groupBy("shingle_id").agg(F.count("*").alias("places"))
    prefix = (
        in_windows.join(rarity, "shingle_id", "left")
        .groupBy("window_id")
        .agg(F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "at", "shingle_id")).alias("rarest"), F.count("*").alias("parts"))
        .where("rarest.places > 0")
        .join(windows.select("window_id", F.size("words").alias("length")), "window_id")
        .select("window_id", "length", "parts", F.col("rarest.at").alias("offset"), F.col("rarest.shingle_id").alias("shingle_id"))
    )
    start = F.col("at") - F.col("offset")
    candidates = (
        places.join(prefix, "shingle_id")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select(*row, start.alias("start"), "window_id", "length", "parts")
        .distinct()
    )
    expected = candidates.join(in_windows.select("window_id", F.col("at").alias("offset"), "shingle_id"), "window_id")
    expected = expected.withColumn("at", F.col("start") + F.col("offset"))
    return (
        expected.join(places.select(*row, "at", "shingle_id").distinct(), [*row, "at", "shingle_id"])
        .groupBy(*row, "start", "window_id", "length", "parts")
        .agg(F.count("*").alias("matched"))
        .where("matched = parts")
        .join(windows.select("window_id", "item_ids"), "window_id")
        .select(*row, "start", "length", "item_ids")
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document the benchmark covers: (doc_id, text_hash,
    n_hit, items) for the documents with at least one window; n_hit counts
    words inside windows, items lists the item ids as sorted strings.

    Null, empty or repeated texts on either side are allowed; a text without
    words matches nothing. Items without an id mark words but are not listed.
    """
    row = ["doc_id", "text_hash"]
    found = stored(find_windows(documents, benchmark, window_words), "benchmark-hits")
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy(*row).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
    hits = found.select(*row, covered.alias("new")).groupBy(*row).agg(F.sum("new").alias("n_hit"))
    items = (
        found.select(*row, F.explode_outer("item_ids").alias("item_id"))
        .groupBy(*row)
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    return hits.join(items, row)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no ``window_words`` consecutive words of a
    benchmark item, with all their columns. Shorter items drop nothing: a few
    words such as "yes" also stand in documents that never saw the benchmark."""
    long_enough = benchmark.where(F.size(_words("text")) >= window_words)
    leaks = contamination(documents, long_enough, window_words).select(F.col("doc_id").alias("leak_id"), "text_hash")
    rows, again = packed(documents, ["doc_id", "text"])
    same = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return rows.join(leaks, same, "left_anti").select(*again.values())


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = contamination(documents, benchmark).withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    counted = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
