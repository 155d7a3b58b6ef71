"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The features are the n-grams of three to six characters of the lower-cased text, each counted once. A feature's value
is the log ratio of its share among toxic and other documents, and logistic regression weighs these values. What
decides is learned from labelled texts alone. N-grams are told apart by a hash of 20 bits, so the counts have a fixed
size however many texts and languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored

_LENGTHS = (3, 4, 5, 6)
_PIECE = 1 << 16  # characters hashed at a time, so that a long text needs no more memory
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = 20
# Holds down the weights. This and the number of features gave the best F1 in cross-validation inside training labels.
_PENALTY = 3.0


@dataclass(frozen=True)
class Model:
    """Hashes of the features in ascending order, what each adds to the score, and the score of an empty text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def ngrams(text: str) -> Iterator[np.ndarray]:
    """20-bit hashes of the character n-grams of a text with a space at either end, with repeats, in pieces."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    letters[(letters >= 9) & (letters <= 13)] = 32
    for start in range(0, len(letters), _PIECE):
        piece = letters[start:start + _PIECE + _LENGTHS[-1] - 1]
        total = np.zeros(len(piece), np.uint64)
        for length in range(1, min(_LENGTHS[-1], len(piece)) + 1):
            total = (total[:len(piece) - length + 1] + piece[length - 1:] + np.uint64(1)) * _MIX
            total ^= total >> np.uint64(31)
            if length in _LENGTHS:
                yield (total[:_PIECE] >> np.uint64(64 - _HASH_BITS)).astype(np.int32)


class Finder:
    """Finds which features of a sorted list occur in a text."""

    def __init__(self, features: np.ndarray):
        self.place = np.full(1 << _HASH_BITS, -1, np.int32)
        self.place[features] = np.arange(len(features))

    def places(self, text: str) -> np.ndarray:
        """Places in the list of the features that occur."""
        found = [self.place[hashes] for hashes in ngrams(text)]
        return np.unique(np.concatenate([places[places >= 0] for places in found])) if found else np.zeros(0, np.int32)


def _feature_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and other documents that hold each n-gram; every task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << _HASH_BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label"), strict=True):
                hashes = list(ngrams(text.as_py() or ""))
                if hashes:
                    held[int(label.as_py() == 1), np.unique(np.concatenate(hashes))] += 1
        found = np.flatnonzero(held.any(axis=0))
        for start in range(0, len(found), 1 << 16):
            part = found[start:start + (1 << 16)]
            yield pa.RecordBatch.from_pydict(
                {"feature": pa.array(part), "toxic": pa.array(held[1, part]), "other": pa.array(held[0, part])}
            )

    return labelled.select("text", "label").mapInArrow(count, "feature long, toxic long, other long").groupBy(
        "feature"
    ).agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _fitted(values: np.ndarray, rows: np.ndarray, columns: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse features by gradient steps with momentum; weights are held small.

    Both classes count the same in total, so that the rarer one is not missed.
    """
    x = values[columns]
    toxic = labels.sum()
    importance = np.where(labels == 1, len(labels) / (2 * max(toxic, 1)), len(labels) / (2 * max(len(labels) - toxic, 1)))
    weights, bias = np.zeros(len(values)), 0.0
    speed, squares = np.zeros(len(values) + 1), np.zeros(len(values) + 1)
    for step in range(1, 151):
        logits = np.bincount(rows, x * weights[columns], len(labels)) + bias
        error = importance * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels)
        slope = np.append(np.bincount(columns, x * error[rows], len(values)) + _PENALTY * weights, error.sum()) / len(labels)
        speed = 0.9 * speed + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope**2
        move = 0.03 * (speed / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def train(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_features: int = 2_500, min_count: int = 5
) -> Model:
    """Fit a model to ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, label``, 1 for toxic, else 0).

    At most ``max_documents`` labelled documents are used, those with the smallest hash of their id. Null labels and
    ids are skipped; of several labels for one id the largest counts. Features in fewer than ``min_count`` documents
    are left out; of the others those that tell the classes apart best are kept. With one class only, or no labels,
    every text gets the share of toxic labels.
    """
    usable = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    # The labels are few by their limit, so they go to the texts; only labelled texts are stored, and read from there.
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled")
    counts = labelled.groupBy("label").count().collect()
    toxic = sum(row["count"] for row in counts if row["label"] == 1)
    other = sum(row["count"] for row in counts if row["label"] != 1)
    share_toxic, share_other = (F.col("toxic") + 1) / (toxic + 2), (F.col("other") + 1) / (other + 2)
    ratio = F.log(share_toxic / share_other)
    best = _feature_counts(labelled).where(F.col("toxic") + F.col("other") >= min_count).select(
        "feature", ratio.alias("ratio"), (ratio * (share_toxic - share_other)).alias("gain")
    ).orderBy(F.desc("gain"), "feature").limit(max_features if toxic and other else 0).toPandas().sort_values("feature")
    features = best["feature"].to_numpy().astype(np.int32)
    ratios = best["ratio"].to_numpy().astype(float)
    if not len(features):
        return Model(features, ratios, float(np.log((toxic + 1) / (other + 1))))
    finder = docs.sparkSession.sparkContext.broadcast(Finder(features))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [finder.value.places(text or "").astype("<i4").tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "places": pa.array(places, pa.binary()), "label": batch.column("label").cast(pa.int32())
            })

    held = labelled.mapInArrow(hold, "places binary, label int").toPandas()
    places = [np.frombuffer(value, "<i4") for value in held["places"]]
    rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
    columns = np.concatenate([np.zeros(0, np.int32), *places])
    weights, bias = _fitted(ratios, rows, columns, (held["label"].to_numpy() == 1).astype(float))
    return Model(features, weights * ratios, bias)


def scored(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((Finder(model.features), model.weights, model.bias))

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        finder, weights, bias = shared.value
        logits = np.array([weights[finder.places(value or "")].sum() for value in texts]) + bias
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return docs.withColumn(score, probability(text))
