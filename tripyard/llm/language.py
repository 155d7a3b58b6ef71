"""Language of documents by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to five characters, the most frequent first. A document's profile is
compared with that of each language: every n-gram adds how far its two ranks lie apart, or the most possible if the
language's profile lacks it. The language with the smallest sum wins. N-grams stay within a word and its two ends, so
punctuation, digits and spacing do not count.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators import checked_broadcast

UNKNOWN = "und"
_LONGEST = 5
_PROFILE = 300  # n-grams in a profile
_PIECE = 1 << 17  # characters whose n-grams are counted at a time
_HELD = 1 << 21  # n-grams that a learning task keeps before it hands them on
_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=1)
def letters_and_marks() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that belongs to one, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(sys.maxunicode + 1)], np.uint8)


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text and how often each occurs; none if the text has no letter.

    An n-gram is a hash headed by its length, so that shorter ones come first.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = letters_and_marks()[points]
    if not (kinds == 2).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = kinds > 0
    # One space stands for all that lies between two words.
    kept = inside | np.concatenate([[True], inside[:-1]])
    points, space = np.where(inside, points, 32)[kept], ~inside[kept]
    found = []
    for start in range(0, len(points), _PIECE):
        piece = points[start:start + _PIECE + _LONGEST - 1].astype(np.uint64)
        gap = space[start:start + _PIECE + _LONGEST - 1]
        total, whole = np.zeros(len(piece), np.uint64), ~gap
        keys = []
        for length in range(1, min(_LONGEST, len(piece)) + 1):
            places = len(piece) - length + 1
            total = (total[:places] + piece[length - 1:] + np.uint64(1)) * _MIX
            total ^= total >> np.uint64(29)
            if length == 2:
                whole = np.ones(places, bool)
            elif length > 2:
                whole = whole[:places] & ~gap[length - 2:-1]
            chosen = total[:_PIECE][whole[:_PIECE]]
            keys.append((chosen >> np.uint64(4) | np.uint64(length << 60)).astype(np.int64))
        found.append(np.unique(np.concatenate(keys), return_counts=True))
    if len(found) == 1:
        return found[0]
    return added_up(np.concatenate([keys for keys, _ in found]), np.concatenate([counts for _, counts in found]))


def profile(text: str) -> np.ndarray:
    """The most frequent n-grams of a text; of equally frequent ones the shorter come first."""
    keys, counts = ngram_counts(text)
    return keys[np.argsort(-counts, kind="stable")[:_PROFILE]]


@dataclass(frozen=True)
class Profiles:
    """The learned languages, the n-grams of all their profiles in ascending order, and each one's rank in each language."""

    languages: list[str]
    keys: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        """The language nearest to the text and how near it is, from 0 to 1."""
        own = profile(text)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        place = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        ranks = np.where((self.keys[place] == own)[:, None], self.ranks[place], _PROFILE)
        apart = np.where(ranks < _PROFILE, np.abs(ranks - np.arange(len(own))[:, None]), _PROFILE).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (_PROFILE * len(own))


def _counted(labelled: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each language; tasks add up their own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                keys, counts = added_up(*map(np.concatenate, zip(*parts, strict=True)))
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(keys), pa.string()), "ngram": pa.array(keys), "n": pa.array(counts)
                })
            held.clear()

        size = 0
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                counts = ngram_counts(text.as_py())
                held.setdefault(lang.as_py(), []).append(counts)
                size += len(counts[0])
                if size > _HELD:
                    yield from handed_on()
                    size = 0
        yield from handed_on()

    return labelled.select("text", "lang").mapInArrow(count, "lang string, ngram long, n long").groupBy(
        "lang", "ngram"
    ).agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, max_documents: int = 4000) -> Profiles:
    """Learn a profile for each language of ``labelled`` (``doc_id, text, lang``).

    A language with more than about ``max_documents`` texts is learned from that many, chosen by a hash of their ids.
    Rows without text or language are skipped; a language whose texts have no letter is not learned.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counted = labelled.where("lang is not null").groupBy("lang")
    share = counted.agg((F.lit(float(max_documents)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = usable.join(checked_broadcast(share), "lang").where(drawn < F.col("share"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    best = _counted(sample).withColumn("rank", F.row_number().over(by_count) - 1).where(F.col("rank") < _PROFILE)
    rows = best.select("lang", "ngram", "rank").toPandas()
    languages = sorted(rows["lang"].unique())
    keys, place = np.unique(rows["ngram"].to_numpy(np.int64), return_inverse=True)
    ranks = np.full((len(keys), len(languages)), _PROFILE)
    ranks[place, np.searchsorted(languages, rows["lang"])] = rows["rank"]
    return Profiles(languages, keys, ranks)


def identified(docs: DataFrame, profiles: Profiles, carry: list[str], text: str = "text") -> DataFrame:
    """The language of every whole text: the columns in ``carry`` as struct ``document``, then ``lang_pred`` and ``score``.

    A text that is null or has no letter, and any text if no language was learned, gets ``und`` and score 0. Equally
    near languages are decided by name. Repeated rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.nearest(value or "") for value in texts], columns=["lang_pred", "score"])

    document = F.struct(*[F.col(f"`{name}`") for name in carry]).alias("document")
    return docs.select(document, judge(F.col(text)).alias("found")).select("document", "found.*")
