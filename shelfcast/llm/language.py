"""Identify languages by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters) of a
language by rank. A text is given the language whose profile puts the text's own
most frequent n-grams least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import staging_dir
from shelfcast.sources import store

MAX_GRAM = 3
PROFILE_SIZE = 400
DOCUMENTS_PER_LANGUAGE = 4_000
BROADCAST_LANGUAGES = 100_000
PIECE = 1 << 20
UNKNOWN = "und"

_CODE_BITS = np.uint64(21)
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as sorted numbers, and their counts.

    Letters are lower-cased and runs of anything else count as one space;
    n-grams that are only a space are left out. Long texts are counted piece by
    piece. Texts without letters have no n-grams.
    """
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for start in range(0, len(text or ""), PIECE):
        piece = text[start : start + PIECE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_letters()[codes], codes, _SPACE)
        codes = np.concatenate([[_SPACE], codes, [_SPACE]])
        codes = codes[(codes != _SPACE) | np.append(True, codes[:-1] != _SPACE)].astype(np.uint64)
        if len(codes) < 3:
            continue
        found, run = [codes], codes
        for n in range(2, MAX_GRAM + 1):
            run = (run[:-1] << _CODE_BITS) | codes[n - 1 :]
            found.append(run)
        every = np.sort(np.concatenate(found))
        firsts = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        new, times = every[firsts], np.diff(np.append(firsts, len(every)))
        new, times = new[new != _SPACE], times[new != _SPACE]
        if len(grams):
            new, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
            times = np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
        grams, counts = new, times
    return grams, counts


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by their number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


class LanguageProfiles(NamedTuple):
    """ranks[i, j]: rank of n-gram grams[j] in the profile of languages[i]."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def closest(self, text: str | None, size: int = PROFILE_SIZE) -> tuple[str, float]:
        """Language of the nearest profile and how close it is, from 0 (nothing
        in common) to 1 (the same ranks). Ties go to the first name."""
        top = _ranked(*gram_counts(text), size)
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = self.grams[at] == top
        place = np.arange(len(top))
        out = np.where(known, np.minimum(np.abs(self.ranks[:, at] - place), size), size).sum(axis=1)
        best = int(np.argmin(out))
        return self.languages[best], float(1 - out[best] / (size * len(top)))


def learn_profiles(
    documents: DataFrame, size: int = PROFILE_SIZE, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageProfiles:
    """Profiles of every language in ``documents`` (doc_id, text, lang).

    About ``documents_per_language`` documents of each language are counted,
    chosen by a hash of doc_id where they are read; rows without text or lang are
    left out. Each task adds up its own documents first. Only the profiles reach the
    driver.
    """
    known = documents.where("lang is not null and text is not null")
    shares = known.groupBy("lang").agg((F.lit(float(documents_per_language)) / F.count("*")).alias("share"))
    # Small enough to send around unless lang holds something else than languages.
    shares = store.stage_sized(shares, staging_dir(documents.sparkSession, "language-shares"), BROADCAST_LANGUAGES)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("language")), F.lit(1 << 20)) / float(1 << 20)
    chosen = known.select("doc_id", "lang", "text").join(shares, "lang").where(place < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found.setdefault(lang, []).append(gram_counts(text.as_py()))
            for lang, parts in found.items():
                grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams.astype(np.int64)), "n": pa.array(counts)})

    totals = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        totals.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .where(F.col("rank") < size)
        .collect()
    )
    languages = sorted({row.lang for row in rows})
    grams = np.array(sorted({row.gram for row in rows}), np.uint64)
    ranks = np.full((len(languages), len(grams)), 2 * size, np.int64)
    for row in rows:
        ranks[languages.index(row.lang), np.searchsorted(grams, np.uint64(row.gram))] = row.rank
    return LanguageProfiles(languages, grams, ranks)


def identify(spark: SparkSession, profiles: LanguageProfiles, text: str) -> Column:
    """Struct (lang, score) for the text in column ``text``; ``und`` with score 0
    if it is null or has no letter."""
    shared = spark.sparkContext.broadcast(profiles)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def closest(texts: pa.Array) -> pa.Array:
        found = [shared.value.closest(x.as_py()) for x in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return closest(F.col(text))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document. A third of the documents, by a checksum of
    their id, is never learnt from, so that the result can be tested on it."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify(spark, profiles, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
