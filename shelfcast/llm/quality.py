"""Score documents for quality with naive Bayes support vectors.

A text is the set of its byte n-grams (one to three bytes) and of a few signs of
stuttering. Each member weighs the log ratio of how often it occurs in good and
in poor texts; on these weighted, length-normalised vectors a linear hinge-loss
model is fitted by dual coordinate descent, and its margin is turned into a
probability on rows that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import mix, word_hashes

BITS = 18
MAX_GRAM = 3
PIECE = 1 << 20
STUTTER_SHARES = (0.0, 0.02, 0.1, 0.3)
TRAIN_ROWS = 8_000
PASSES = 12
COST = 1.0
PARTS = 3
KEEP_SCORE = 0.3


class QualityModel(NamedTuple):
    """Class log ratio and hinge-loss weight of each feature, the intercept, and
    the line from margins to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    scale: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        values = self.ratios[features]
        length = np.sqrt(values @ values)
        return float(self.intercept + (values @ self.weights[features] / length if length else 0.0))

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.margin(features) + self.shift, -500, 500))))


def text_features(data: bytes | None) -> np.ndarray:
    """Sorted feature numbers of a UTF-8 text; none for null and empty texts."""
    data = data or b""
    seen = np.zeros(1 << BITS, bool)
    for start in range(0, len(data), PIECE):
        letters = np.frombuffer(data[start : start + PIECE + MAX_GRAM - 1], np.uint8).astype(np.uint64)
        grams = letters
        for n in range(1, min(MAX_GRAM, len(letters)) + 1):
            if n > 1:
                grams = (grams[:-1] << np.uint64(8)) | letters[n - 1 :]
            seen[mix(grams | np.uint64(n << 32)) >> np.uint64(64 - BITS)] = True
    words = word_hashes(data)
    stutter = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0
    signs = np.array([i for i, share in enumerate(STUTTER_SHARES) if stutter > share], np.uint64)
    seen[mix(signs | np.uint64(1 << 40)) >> np.uint64(64 - BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


def _fit_margin(features: list[np.ndarray], labels: np.ndarray, passes: int, cost: float) -> QualityModel:
    """The linear hinge-loss model, fitted in its dual: each step solves for one
    row's multiplier, which stays between 0 and ``cost``."""
    good, poor = np.ones(1 << BITS), np.ones(1 << BITS)
    for members, label in zip(features, labels):
        (good if label > 0 else poor)[members] += 1
    ratios = np.log(good / good.sum()) - np.log(poor / poor.sum())
    vectors = [ratios[f] / (np.linalg.norm(ratios[f]) or 1.0) for f in features]
    norms = np.array([v @ v + 1.0 for v in vectors])
    weights, intercept, multipliers = np.zeros(1 << BITS), 0.0, np.zeros(len(labels))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            slack = labels[i] * (vectors[i] @ weights[features[i]] + intercept) - 1
            step = min(max(multipliers[i] - slack / norms[i], 0.0), cost) - multipliers[i]
            if step:
                multipliers[i] += step
                weights[features[i]] += step * labels[i] * vectors[i]
                intercept += step * labels[i]
    return QualityModel(ratios, weights, float(intercept), 1.0, 0.0)


def _probability_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift of the logistic curve that fits the margins best, by
    Newton steps on smoothed targets."""
    n_good, n_poor = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (target - chance) - 1e-3 * line
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        line = line + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(line[0]), 1e-3), float(line[1])


def fit_quality(features: list[np.ndarray], good: np.ndarray, passes: int = PASSES, cost: float = COST) -> QualityModel:
    """Fit the model to all rows. The probabilities come from margins that each
    row gets from a fit without its part of the rows. With rows of one class or
    none, all texts score the smoothed share of good rows."""
    labels = np.where(good, 1.0, -1.0)
    if len(set(labels)) < 2:
        odds = (good.sum() + 1) / ((~good).sum() + 1)
        return QualityModel(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 1.0, float(np.log(odds)))
    parts = np.zeros(len(labels), int)
    for label in (1.0, -1.0):
        parts[labels == label] = np.arange((labels == label).sum()) % PARTS
    margins = np.zeros(len(labels))
    for part in range(PARTS):
        rest = np.flatnonzero(parts != part)
        model = _fit_margin([features[i] for i in rest], labels[rest], passes, cost)
        for i in np.flatnonzero(parts == part):
            margins[i] = model.margin(features[i])
    scale, shift = _probability_line(margins, good)
    return _fit_margin(features, labels, passes, cost)._replace(scale=scale, shift=shift)


def train_quality(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit the model on ``labels`` (doc_id, quality 0/1) of ``documents``.

    At most ``train_rows`` labelled rows are used, those with the smallest hash
    of doc_id; null labels are left out. Tasks turn the texts into features;
    one task fits the bounded sample.
    """
    place = F.xxhash64(F.col("doc_id").cast("string"), F.lit("quality"))
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(place, "doc_id").limit(train_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text.as_py()).tobytes() for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())], ["doc_id", "quality", "features"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("features", "ascending")])
        features = [np.frombuffer(x.as_py(), np.int32) for x in table.column("features")]
        model = fit_quality(features, table.column("quality").to_numpy() == 1)
        rest = np.array(model[2:])
        return pa.table({"model": [np.concatenate([model.ratios, model.weights, rest]).tobytes()]}, pa.schema([("model", pa.binary())]))

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select(F.col("doc_id").cast("string"), F.col("quality").cast("int"), "text")
    features = rows.mapInArrow(extract, "doc_id string, quality int, features binary")
    fitted = features.groupBy().applyInArrow(fit, "model binary").collect()
    if not fitted:
        return fit_quality([], np.zeros(0, bool))
    numbers = np.frombuffer(fitted[0].model, np.float64)
    return QualityModel(numbers[: 1 << BITS], numbers[1 << BITS : 2 << BITS], *map(float, numbers[2 << BITS :]))


def quality_score(spark: SparkSession, model: QualityModel, text: str) -> Column:
    """Probability that the text in column ``text`` is good; null and empty
    texts get the score of a text without features."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text_features(x.as_py())) for x in texts.cast(pa.binary())], pa.float64())

    return score(F.coalesce(F.col(text), F.lit("")))


def drop_poor(documents: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents whose score is at least ``keep_score``, with all columns."""
    model = train_quality(documents, labels)
    return documents.where(quality_score(documents.sparkSession, model, "text") >= keep_score)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document. A fifth of the documents, by a checksum of
    their id, is never learnt from, so that the score can be tested on it."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(documents, labels.where(~held_out))
    scored = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(spark, model, "text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
