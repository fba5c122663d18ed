"""Remove passages that other documents hold already.

A passage repeats if a run of words recurs in another document. Recurring runs
are confirmed exactly, compiled into Aho-Corasick automata over words, and the
documents are streamed through these to locate every occurrence.

Runs are dealt to automata by their anchor: the five-word phrase in them with the
smallest hash. Equal runs have equal anchors, so each stretch of a document
meets the one automaton that can know it, and the work stays proportional to the
text however many automata there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import packed
from shelfcast.llm.recurrence import filter_bits_for, frequency_filters, marked
from shelfcast.llm.staging import stored
from shelfcast.llm.text import shingles, word_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
STRETCHES_PER_AUTOMATON = 20_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPACES = r"[\x20\x09-\x0D]+"


def window_anchors(words: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """For every window of a text's word hashes, the smallest hash of a phrase in it."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    phrases, width, smallest = shingles(words, ANCHOR_WORDS), 1, window - ANCHOR_WORDS + 1
    lowest = phrases
    while width < smallest:
        step = min(width, smallest - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest


def _stretches(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, anchor, stretch): the runs of words in which every window
    seems to recur in another document, cut where the anchor changes."""
    bits = filter_bits_for(documents)
    anchors = frequency_filters(documents.select("text"), lambda text: window_anchors(word_hashes(text), window), filter_bits=bits)

    def recurring_windows(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = word_hashes(text)
        found = window_anchors(words, window)
        places = np.flatnonzero(marked(anchors.value[0], found))
        return places, found[places], shingles(words, window)[places] if len(places) else places.astype(np.uint64)

    windows = frequency_filters(documents.select("text"), lambda text: recurring_windows(text)[2], filter_bits=bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, keys, stretches = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                places, found, hashes = recurring_windows(text.as_py())
                again = marked(windows.value[0], hashes)
                places, found = places[again], found[again]
                if not len(places):
                    continue
                words = text.as_py().split()
                last = np.append((np.diff(places) != 1) | (found[1:] != found[:-1]), True)
                first = np.append(True, last[:-1])
                begin, end = places[first].tolist(), (places[last] + window).tolist()
                ids += [doc_id] * len(begin)
                starts += begin
                keys.append(found[first])
                stretches += [b" ".join(words[i:j]) for i, j in zip(begin, end)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(ids, pa.int64()),
                    "start": pa.array(starts, pa.int64()),
                    "anchor": pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)),
                    "stretch": pa.array(stretches, pa.binary()),
                }
            )

    return documents.mapInArrow(cut, "doc_id long, start long, anchor long, stretch binary")


def _split_common(stretches: DataFrame, window: int, limit: int) -> DataFrame:
    """Stretches with an anchor that more than ``limit`` different ones have are
    cut into single windows with anchors of their own, so that no automaton has
    to hold them all."""
    often = stored(stretches.groupBy("anchor").count().where(F.col("count") > limit).select("anchor"), "frequent-anchors")
    different = stretches.join(often, "anchor").groupBy("anchor").agg(F.approx_count_distinct("stretch").alias("n"))
    common = stored(different.where(F.col("n") > limit), "common-anchors")
    words = F.split(F.col("stretch").cast("string"), " ")
    starts = F.sequence(F.lit(0), F.size(words) - window)
    single = F.transform(starts, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(words, i + 1, window), " ").alias("words")))
    cut = stretches.join(common, "anchor", "left_semi").select("doc_id", "start", F.explode(single).alias("w"))
    cut = cut.select(
        "doc_id", (F.col("start") + F.col("w.at")).alias("start"), F.xxhash64("w.words").alias("anchor"), F.col("w.words").cast("binary").alias("stretch")
    )
    return stretches.join(common, "anchor", "left_anti").unionByName(cut)


def _locate(window: int):
    def locate(table: pa.Table) -> pa.Table:
        """For each stretch that a later document has, too, the runs of windows with
        the same first document: numbers of the first window and of the one after the
        last, and that document. Stretches without any are left out."""
        numbers: dict[bytes, int] = {}
        texts = [
            tuple(numbers.setdefault(word, len(numbers)) for word in stretch.as_py().split(b" "))
            for stretch in table.column("stretch")
        ]
        firsts, lasts = table.column("first").to_pylist(), table.column("last").to_pylist()
        only: dict[tuple, int] = {}
        shared: dict[tuple, tuple[int, int]] = {}
        for row, words in enumerate(texts):
            for i in range(len(words) - window + 1):
                phrase = words[i : i + window]
                other = only.setdefault(phrase, row)
                if other != row:
                    low, high = shared.get(phrase, (firsts[other], lasts[other]))
                    shared[phrase] = min(low, firsts[row]), max(high, lasts[row])
        del only
        # Windows that several stretches have are phrases of their own. The others
        # occur in one stretch alone, so each run of them is one longer phrase.
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for phrase, (first, last) in shared.items():
            if first < last:
                automaton.add_word(phrase, (first, 1))
        for words, first, last in zip(texts, firsts, lasts):
            if first < last:
                count = len(words) - window + 1
                ends = [i for i in range(count) if words[i : i + window] in shared] if shared else []
                start = 0
                for end in [*ends, count]:
                    if start < end:
                        automaton.add_word(words[start : end + window - 1], (first, end - start))
                    start = end + 1
        rows, offsets, starts, stops, owners = [], [0], [], [], []
        if len(automaton):
            automaton.make_automaton()
            for row, (words, last) in enumerate(zip(texts, lasts)):
                for end, (first, count) in automaton.iter(words):
                    if first < last:
                        stop = end - window + 2
                        start = stop - count
                        if len(stops) > offsets[-1] and first == owners[-1] and start <= stops[-1]:
                            starts[-1], stops[-1] = min(start, starts[-1]), stop
                        else:
                            starts.append(start)
                            stops.append(stop)
                            owners.append(first)
                if len(stops) > offsets[-1]:
                    rows.append(row)
                    offsets.append(len(stops))
        runs = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), pa.array(owners, pa.int64())], ["start", "stop", "first"])
        located = table.select(["anchor", "digest"]).take(pa.array(rows, pa.int64()))
        return located.append_column("runs", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs))

    return locate


def _repeated_runs(documents: DataFrame, window: int, per_automaton: int) -> DataFrame:
    """(doc_id, runs): the repeated windows of each document that has any, as pairs
    of numbers one after the other: where the first window of a run starts, and
    where the first one after it would."""
    rows = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    stretches = stored(_stretches(rows, window), "stretches")
    # Anchor and digest together name a stretch; its words are sent only to its automaton.
    stretches = _split_common(stretches, window, per_automaton // 4)
    shards = 1 + stretches.count() // per_automaton
    digest = F.xxhash64("stretch").alias("digest")
    # Equal stretches have the same automaton, so one shuffle serves both groupings.
    dealt = stretches.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).repartition("shard")
    distinct = dealt.groupBy("shard", "anchor", "stretch").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    located = distinct.select("*", digest).groupBy("shard").applyInArrow(
        _locate(window), "anchor long, digest long, runs array<struct<start: int, stop: int, first: long>>"
    )
    located = stored(located, "located-stretches")
    earlier = F.filter("runs", lambda run: run["first"] < F.col("doc_id"))
    at = F.col("start").cast("int")
    places = F.flatten(F.transform(earlier, lambda run: F.array(at + run["start"], at + run["stop"])))
    return (
        stretches.select("doc_id", "start", "anchor", digest).join(located, ["anchor", "digest"])
        .select("doc_id", places.alias("runs"))
        .where(F.size("runs") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS, per_automaton: int = STRETCHES_PER_AUTOMATON) -> DataFrame:
    """(doc_id, starts): where windows of ``window`` words start in a document
    that a document with a smaller doc_id holds too. Words count from 0.
    Documents without such a window are missing.
    """
    runs = F.sequence(F.lit(0), F.size("runs") - 2, F.lit(2))
    starts = F.transform(runs, lambda i: F.sequence(F.get("runs", i), F.get("runs", i + 1) - 1))
    return _repeated_runs(documents, window, per_automaton).select("doc_id", F.flatten(starts).alias("starts"))


def _cutter(window: int):
    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        """The text without the words of the windows in ``runs``."""
        out = []
        for text, found in zip(texts.cast(pa.binary()), runs):
            data = text.as_py()
            words = len(data.split()) if data else 0
            removed = 0
            if found.is_valid and words:
                change = np.zeros(words + 1, np.int64)
                places = found.values.to_numpy()
                np.add.at(change, places[::2], 1)
                np.add.at(change, places[1::2] + window - 1, -1)
                keep = np.cumsum(change[:-1]) == 0
                removed = int(words - keep.sum())
                parts, at = [], 0
                for kept, word in zip(keep, _WORD.finditer(data)):
                    if not kept:
                        parts.append(data[at : word.start()])
                        at = word.end()
                data = b"".join([*parts, data[at:]])
            out.append({"text": data, "n_words": words, "n_removed": removed})
        kind = pa.struct([("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
        return pa.array(out, kind).cast(pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return cut


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with the repeated words taken out of their text.

    A word goes if it lies in a window of ``window`` words that a document with a
    smaller doc_id also has; what is judged is the input, not what is left. Other
    characters, white space included, stay. Adds n_words (before) and n_removed,
    replacing columns of these names. Null texts stay null with 0 words, texts
    shorter than a window and rows without doc_id stay as they are, and no row is
    dropped. Rows that repeat a doc_id should repeat its text.
    """
    others = [c for c in documents.columns if c.lower() not in ("text", "n_words", "n_removed")]
    found = _repeated_runs(documents, window, STRETCHES_PER_AUTOMATON).withColumnRenamed("doc_id", "found_id")
    rows, again = packed(documents, ["doc_id", "text"])
    rows = rows.join(found, F.col("doc_id") == F.col("found_id"), "left")
    cut = rows.select("row", "doc_id", _cutter(window)("text", "runs").alias("cut"))
    return cut.select(*[again[c] for c in others], "cut.*")


def unrepeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words before and after the removal of repeated passages,
    and a checksum of the words that stay."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    kept = F.array_join(F.filter(F.split("text", _SPACES), lambda word: word != ""), " ")
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce(kept, F.lit("")), 256).alias("kept_sha256")
    )
