"""Group documents whose sets of word shingles nearly coincide.

The join is exact. Shingles are ordered by how many sets have them, then by hash.
Of two sets that are similar enough, the first shingle that they share stands near
the start of both, as few members differ. If it is rare, it is an index key by
itself. If it is frequent, so are all that they share; then the start is extended
until it must hold two shared ones in a row, and such combinations are the keys.
Sets with enough members of their own are thus indexed by those alone, and
boilerplate that thousands of documents share leads to few candidates. Every
candidate pair is checked on the whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import packed
from shelfcast.llm.graph import components
from shelfcast.llm.recurrence import distinct, frequency_filters, marked
from shelfcast.llm.staging import stored
from shelfcast.llm.text import mix, shingles, word_hashes

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
FREQUENT_DOCUMENTS = 8
COMBINED_SHINGLES = 2
STAR_ROUNDS = 2
STAR_KEYS = 16
PARITY_WORDS = 32
STAR_FOLD_WORDS = 1
PAIR_FOLD_WORDS = 16
BROADCAST_IDS = 4_000_000


def shingle_set(data: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a UTF-8 text, A-Z in lower case.
    A text of fewer words has its whole word sequence; one without words none."""
    words = word_hashes(data.lower() if data else None)
    if len(words) < size:
        return shingles(words, len(words)) ^ np.uint64(len(words)) if len(words) else words
    return distinct(shingles(words, size))


def indexed_length(size: int, percent: int, combined: int = COMBINED_SHINGLES) -> int:
    """How many of a set's first members to index. With a partner of any allowed
    size at most ``differ`` members differ in all. They cut the shared members
    into ``differ + 1`` runs at most, so the first ``enough`` shared ones hold a
    run of ``combined``; ``own`` members of the set itself can stand before."""
    own = size * (100 - percent) // 100
    differ = size * (100 - percent) // percent
    enough = (combined - 1) * (differ + 1) + 1
    return min(size, enough + own)


def _profiles(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, parity): size and digest of each set, and for
    each remainder of its hashes whether an odd number has it. Null digest for
    empty sets."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text").cast(pa.binary())]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            bits = 64 * PARITY_WORDS
            odd = [np.packbits(np.bincount((s % np.uint64(bits)).astype(int), minlength=bits) % 2 == 1) for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "parity": pa.array([x.view(np.int64) for x in odd], pa.list_(pa.int64())),
                }
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(profile, "doc_id long, n_shingles long, digest binary, parity array<long>")


def _small(ids: DataFrame) -> DataFrame:
    """Send a table of ids to every executor if it has at most BROADCAST_IDS
    rows; otherwise leave the join to Spark."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def index_keys(hashes: np.ndarray, shared: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Index keys of a set: of its first members those that other sets have, and
    before them, where these reach frequent ones, combinations of frequent ones.
    Also how many members are not frequent."""
    often = marked(common, hashes)
    rank = np.where(often, 2, marked(shared, hashes))
    order = np.argsort(rank, kind="stable")  # the hashes are sorted already
    hashes, rank = hashes[order], rank[order]
    first = len(hashes) * (100 - percent) // 100 + 1
    keys, own = hashes[:first][rank[:first] == 1], int((rank < 2).sum())
    if own >= first:
        return keys, own
    length = indexed_length(len(hashes), percent)
    runs = frequent = hashes[:length][rank[:length] == 2]
    for shift in range(1, COMBINED_SHINGLES):
        runs = mix(runs[:-1]) + frequent[shift:]
    return np.concatenate([runs, keys]), own


def _with_keys(texts: DataFrame, words: int, percent: int, frequent: int) -> DataFrame:
    """(doc_id, own, keys): the index keys of each text, 8 bytes each, and how many
    of its shingles are not frequent."""

    def hashes_of(text: bytes) -> np.ndarray:
        return shingle_set(text, words)

    filters = frequency_filters(texts.select("text"), hashes_of, (1, frequent))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (hashes_of(text.as_py()) for text in batch.column("text").cast(pa.binary()))
            found = [index_keys(s, filters.value[0], filters.value[1], percent) for s in sets]
            own, keys = pa.array([own for _, own in found], pa.int64()), pa.array([keys.tobytes() for keys, _ in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), own, keys], ["doc_id", "own", "keys"])

    return texts.mapInArrow(collect, "doc_id long, own long, keys binary")


def _read_keys(keys: bytes) -> np.ndarray:
    return np.frombuffer(keys, np.uint64)


def _index(sets: DataFrame, most: int | None = None, among: Broadcast | None = None) -> DataFrame:
    """(key, before, and the columns of ``sets`` but the keys): the first ``most``
    keys of each set, or those that the filter ``among`` has, each with the one
    before it."""
    names = [name for name in sets.columns if name != "keys"]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_read_keys(row.as_py())[:most] for row in batch.column("keys")]
            if among:
                keys = [k[marked(among.value[0], k)] for k in keys]
            rows = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            columns = {name: batch.column(name).take(rows) for name in names}
            before = [np.append(np.zeros(min(len(k), 1), np.uint64), k[:-1]) for k in keys]
            keys, before = (np.concatenate([np.zeros(0, np.uint64), *part]).view(np.int64) for part in (keys, before))
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys), "before": pa.array(before), **columns})

    return sets.mapInArrow(entries, ", ".join(f"{name} long" for name in ["key", "before", *names]))


def _verified(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose whole sets are similar enough."""
    ids = _small(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).tobytes() for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "set"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    sets = rows.mapInArrow(collect, "doc_id long, set binary").dropDuplicates(["doc_id"])

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    first = sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(first, "a").join(second, "b").where(similar("set_a", "set_b")).select("a", "b")


def _folds(words: int) -> dict[str, Column]:
    """The parities of fewer remainders: ``words`` columns of 64 bits."""
    parts = {f"fold_{word}": [F.col("parity")[i] for i in range(word, PARITY_WORDS, words)] for word in range(words)}
    return {name: reduce(Column.bitwiseXOR, part) for name, part in parts.items()}


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _changed(parities: Iterable[tuple[Column, Column]]) -> Column:
    """How many bits differ between two sets' parities."""
    return reduce(Column.__add__, [F.bit_count(left.bitwiseXOR(right)) for left, right in parities])


def _alike(left: str, right: str, changed: Column, percent: int) -> Column:
    """Whether sizes and parities leave a link possible: each member that only
    one of two sets has changes one parity."""
    sizes = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    near = F.least(*sizes) * 100 >= F.greatest(*sizes) * percent
    return near & (changed * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that sizes and all parities do not rule out."""
    sets = sets.join(_small(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), "doc_id", "left_semi")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.struct("n_shingles", "parity").alias(f"set_{side}")), side)
    changed = _changed((F.col("set_a.parity")[i], F.col("set_b.parity")[i]) for i in range(PARITY_WORDS))
    return pairs.where(_alike("set_a", "set_b", changed, percent)).select("a", "b")


def group_similar(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    frequent: int = FREQUENT_DOCUMENTS,
) -> DataFrame:
    """Connected groups of near duplicates: (doc_id, n_shingles, component_id).

    Two documents (doc_id, text) are linked when the shingles they share are at
    least ``percent`` % of those that either has. component_id is the smallest
    doc_id that links reach. Null and blank texts are linked with nothing. Rows
    that repeat a doc_id should repeat its text. Other columns are ignored.

    Equal sets count as one. To find the groups it is enough to check pairs of
    documents that are not yet in one group. First, for a few keys of each
    document, all that share a key are compared with one of them, which joins
    most of a large group without comparing all with all. Then the whole index
    is searched for keys that documents of different groups share, and every
    pair of these is checked.
    """
    profiles = stored(_profiles(documents, shingle_words), "shingle-profiles")
    texts = profiles.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")
    )
    texts = stored(texts, "distinct-sets")
    rows = documents.select(F.col("doc_id").cast("long"), "text").join(_small(texts.select("doc_id")), "doc_id", "left_semi")
    keyed = stored(_with_keys(rows, shingle_words, percent, frequent), "shingle-keys")
    # Each set with its keys and the folded parities that the next join compares.
    sets = keyed.join(texts, "doc_id").select("doc_id", "n_shingles", "parity", "own", "keys")
    folds = _folds(STAR_FOLD_WORDS)

    groups = texts.select("doc_id", F.col("doc_id").alias("component_id")).limit(0)
    index = stored(_index(sets.select("doc_id", "n_shingles", "own", *_named(folds), "keys"), most=STAR_KEYS), "shingle-index")
    checked = None
    member = ["doc_id", "n_shingles", *folds]
    for step in range(STAR_ROUNDS + 1):
        if step == STAR_ROUNDS:
            # Far fewer rows are left, and all pairs of a key are compared. Parities must be
            # long enough to tell sets of a thousand members apart, or nearly all pairs of a
            # key would leave the join.
            folds, member = _folds(PAIR_FOLD_WORDS), ["doc_id"]
            grouped = keyed.join(_small(groups), "doc_id", "left")
            apart = frequency_filters(grouped.select("keys", F.coalesce("component_id", "doc_id")), _read_keys)
            index = stored(_index(sets.select("doc_id", "n_shingles", "own", *_named(folds), "keys"), among=apart), "shingle-index")
        grouped = index.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
        # The first one taken has the least of its own: of copies, the one most like all others.
        central = F.lit(0) if step else F.col("own")
        members = grouped.groupBy("key", "component_id").agg(
            F.count("*").alias("n"),
            F.min(F.struct(central.alias("central"), F.xxhash64("doc_id", F.lit(step)).alias("order"), *member)).alias("one"),
        )
        keys = members.groupBy("key").agg(F.max(F.struct("n", -F.col("one.central"), "component_id", "one")).alias("main"), F.count("*").alias("groups"))
        keys = keys.where("groups > 1").select("key", F.col("main.component_id").alias("component_id"), "main.one.*")
        # First against one document of the key's largest group, at last against all.
        others, against = grouped, keys
        if step == STAR_ROUNDS:
            main = keys.select("key", F.col("component_id").alias("main_id"))
            others, against = grouped.join(main, "key").where("component_id != main_id"), grouped
        apart = (F.col("l.key") == F.col("r.key")) & (F.col("l.component_id") != F.col("r.component_id"))
        if step == STAR_ROUNDS:
            # A pair that also has the key before this one in common was found there.
            apart = apart & ((F.col("l.before") != F.col("r.before")) | (F.col("l.before") == 0))
        changed = _changed((F.col(f"l.{name}"), F.col(f"r.{name}")) for name in folds)
        others = others.alias("l").join(against.alias("r"), apart & _alike("l", "r", changed, percent))
        pairs = others.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"))
        pairs = _possible(stored(pairs.distinct(), "joined-pairs"), texts, percent)
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = stored(pairs, "candidate-pairs")
        found = stored(_verified(documents, pairs, shingle_words, percent), "links")
        checked = pairs if checked is None else checked.union(pairs)
        # The groups so far are stars, so a few more links take few rounds to follow.
        links = groups.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(found)
        groups = stored(components(links).withColumnRenamed("id", "doc_id"), "linked-groups")

    named = texts.join(groups, "doc_id", "left").select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    return profiles.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with all columns: that of
    the smallest doc_id. One without doc_id stays only if no other of its group
    has one. Of rows that repeat both doc_id and text one stays. Rows without
    words all stay.
    """
    used = ["doc_id", "text"]
    # Rows without doc_id are told apart by their text.
    number = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", F.lit("unnamed")))
    rows, again = packed(documents, used)
    rows = rows.withColumn("number", number)
    groups = stored(group_similar(rows.select(F.col("number").alias("doc_id"), "text"), shingle_words, percent), "document-groups")
    groups = groups.where("n_shingles > 0").select(F.col("doc_id").alias("number"), "component_id")

    unnamed = _small(stored(rows.where("doc_id is null").select("number").distinct(), "unnamed-documents"))
    led = groups.join(unnamed.select(F.col("number").alias("component_id")), "component_id", "left_semi")
    named = led.join(unnamed, "number", "left_anti").groupBy("component_id").agg(F.min("number").alias("first"))
    first = F.coalesce("first", "component_id")
    others = groups.join(_small(stored(named, "first-named")), "component_id", "left").where(F.col("number") != first).select("number")
    repeated = _small(stored(groups.groupBy("number").count().where("count > 1").select("number"), "repeated-documents"))

    kept = rows.join(others, "number", "left_anti")
    once = kept.join(repeated, "number", "left_anti")
    one_each = kept.join(repeated, "number", "left_semi").dropDuplicates(used)
    return once.union(one_each).select(*again.values())


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_similar(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
