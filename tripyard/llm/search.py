"""Ranked lexical search: the best documents for each item, found in trees of documents.

Only terms that some item holds matter, so every document shrinks to a short vector of those terms and their
frequencies. Vectors start with their rarest term and go on to common ones; documents whose vectors begin alike share a
path of a tree. A node keeps the highest frequency of each term and the smallest length measure below it. Put into the
score they give a bound that no document below exceeds, so a depth-first search can pass over whole subtrees. For a
single document the bound is its score.

Tasks search the trees of their own documents and return the best of each item, which are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.tables import stored

# Letters and digits of ASCII stay, capitals become small, other ASCII characters separate; other bytes belong to terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_PIECE = 1 << 22  # bytes split into terms at a time
_ITEM_BYTES = 1 << 24  # text of the items that are searched for in one pass
_CELLS = 1 << 21  # about how many frequencies the documents of one tree hold
_NO_ID = np.iinfo(np.int64).max
_VECTOR = "doc_id long, n long, terms binary, counts binary"


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in pieces: runs of letters, digits and characters outside ASCII; A to Z in lower case."""
    folded = text.encode("utf-8", "surrogatepass").translate(_FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + _PIECE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


@dataclass(frozen=True)
class Item:
    """What is searched for: its terms as places in the frequency order, ascending, and what each weighs."""

    terms: np.ndarray
    weights: np.ndarray


def points(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score: more the more often it occurs, less in long documents."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * length)


class Best:
    """The highest-scoring documents found so far; of equal scores the smaller id is better."""

    def __init__(self, size: int):
        self.size = size
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document below this score cannot be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]


def _shared(a: bytes, b: bytes) -> int:
    """How many leading 4-byte terms two paths share."""
    size = min(len(a), len(b))
    different = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return (size - (different.bit_length() + 7) // 8) // 4


class DocumentTree:
    """Documents by their paths of terms from rare to common; nodes with one child are left out.

    ``vectors`` holds the terms (places in the frequency order, ascending) and their frequencies, none empty.
    Node 0 is the root. The children of a node have consecutive numbers, and leaves are documents.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]):
        paths = [held.astype(">u4").tobytes() for held, _ in vectors]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        alike = np.array([0, *(_shared(paths[a], paths[b]) for a, b in zip(order, order[1:], strict=False))])
        ranges, self.children = [(0, len(order))], []
        for low, high in ranges:  # grows while it is read: a node's children follow all nodes of its level
            first = len(ranges)
            if high - low > 1:
                inside = alike[low + 1:high]
                cuts = (np.flatnonzero(inside == inside.min()) + low + 1).tolist()
                ranges.extend(zip([low, *cuts], [*cuts, high], strict=True))
            self.children.append((first, len(ranges)))
        if len(order) == 1:  # a root needs a child to be searched
            ranges.append((0, 1))
            self.children = [(1, 2), (2, 2)]
        low = np.array([start for start, _ in ranges])
        self.leaf = np.array([first == last for first, last in self.children])
        self.ids = ids[order][low]
        self.lengths = lengths[order][low]
        place = np.empty(len(order), np.int64)
        place[low[self.leaf]] = np.flatnonzero(self.leaf)
        every = np.concatenate([vectors[i][0] for i in order])
        self.terms, rows = np.unique(every, return_inverse=True)
        self.tf = np.zeros((len(self.terms), len(ranges)), np.int64)
        self.tf[rows, np.repeat(place, [len(vectors[i][0]) for i in order])] = np.concatenate([vectors[i][1] for i in order])
        for node in np.flatnonzero(~self.leaf)[::-1].tolist():
            first, last = self.children[node]
            self.tf[:, node] = self.tf[:, first:last].max(axis=1)
            self.lengths[node] = self.lengths[first:last].min()

    def search(self, item: Item, best: Best) -> None:
        """Offer every document that may be among the best; subtrees whose bound is too low are passed over."""
        rows = np.searchsorted(self.terms, item.terms)
        held = self.terms[np.minimum(rows, len(self.terms) - 1)] == item.terms
        rows, weights = rows[held], item.weights[held]
        open_nodes = [(best.least, 0)] if len(rows) else []
        while open_nodes:
            bound, node = open_nodes.pop()
            if bound < best.least:
                continue
            first, last = self.children[node]
            bounds = weights @ points(self.tf[rows, first:last], self.lengths[first:last])
            hopeful = bounds >= best.least
            documents = np.flatnonzero(hopeful & self.leaf[first:last])
            if len(documents):
                best.offer(bounds[documents], self.ids[first + documents])
            inner = np.flatnonzero(hopeful & ~self.leaf[first:last])
            inner = inner[np.argsort(bounds[inner], kind="stable")]  # the most promising subtree is searched first
            open_nodes.extend(zip(bounds[inner].tolist(), (first + inner).tolist(), strict=True))


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of every document, and those of the vocabulary with their frequencies."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            totals, held, counts = [], [], []
            for text in batch.column("text"):
                total, found = 0, Counter()
                for piece in terms(text.as_py() or ""):
                    total += len(piece)
                    found.update(filter(known.__contains__, piece))
                totals.append(total)
                held.append(np.array([known[term] for term in found], "<i4").tobytes())
                counts.append(np.array(list(found.values()), "<i8").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(held, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "n", "terms", "counts"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(shrink, _VECTOR)


def _holding(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` terms; tasks add up their own documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            for value in batch.column("terms"):
                held[np.frombuffer(value.as_py(), "<i4")] += 1
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": pa.array(found), "df": pa.array(held[found])})

    rows = vectors.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    total = np.zeros(size, np.int64)
    for row in rows.collect():
        total[row["term"]] = row["df"]
    return total


def _found(vectors: DataFrame, order: np.ndarray, items: list[Item], scale: tuple[int, int], best: int) -> DataFrame:
    """The best documents of each task for each item."""
    shared = vectors.sparkSession.sparkContext.broadcast((order, items))
    n_docs, n_terms = scale

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, wanted = shared.value
        found = [Best(best) for _ in wanted]
        step = min(max(_CELLS // max(len(places), 1), 32), 2048)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                lengths = 75 + 25 * part.column("n").to_numpy(zero_copy_only=False) * n_docs // n_terms
                vectors = []
                for held, counts in zip(part.column("terms").to_pylist(), part.column("counts").to_pylist(), strict=True):
                    held = places[np.frombuffer(held, "<i4")]
                    rare_first = np.argsort(held)
                    vectors.append((held[rare_first], np.frombuffer(counts, "<i8")[rare_first]))
                tree = DocumentTree(ids, lengths, vectors)
                for item, top in zip(wanted, found, strict=True):
                    tree.search(item, top)
        sizes = [len(top.ids) for top in found]
        yield pa.RecordBatch.from_pydict({
            "item": pa.array(np.repeat(np.arange(len(found), dtype=np.int32), np.array(sizes, np.int64))),
            "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(top.ids for top in found)])),
            "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(top.scores for top in found)])),
        })

    return vectors.where(F.octet_length("terms") > 0).mapInArrow(search, "item int, doc_id long, score long")


def _ranked_part(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """Search for items that fit into every task."""
    spark = docs.sparkSession
    rows = items.collect()
    words = [Counter(term for piece in terms(row["text"]) for term in piece) for row in rows]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    vectors = stored(_vectors(docs, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    df = _holding(vectors, len(vocabulary))
    order = np.empty(len(df), np.int64)
    order[np.argsort(df, kind="stable")] = np.arange(len(df))
    wanted = []
    for counts in words:
        held = sorted((int(order[vocabulary[term]]), repeats, int(df[vocabulary[term]])) for term, repeats in counts.items())
        weights = [repeats * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for _, repeats, n in held]
        wanted.append(Item(np.array([place for place, _, _ in held], np.int64), np.array(weights, np.int64)))
    found = _found(vectors, order, wanted, (n_docs, n_terms), best).withColumn("part", F.spark_partition_id() % 256)
    by_score = [F.desc("score"), F.asc("doc_id")]
    # Ranked in two steps, so that no task gets the finds of all others for an item.
    for group in (["item", "part"], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*by_score)))
        found = found.where(F.col("rank") <= best)
    schema = items.select(F.lit(0).alias("item"), "item_id").schema
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], schema)
    return found.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(int(_NO_ID))).alias("doc_id"), "score"
    )


def ranked(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` highest-scoring documents (``doc_id, text``) for each item (``item_id, text``), fewer if fewer score.

    Returns ``item_id, rank, doc_id, score``; equal scores are ranked by ascending id, documents without an id last. A
    null text has no terms: such documents are never found and such items find nothing. Repeated documents are ranked
    one by one. Equal items count once, and items that share only their id are searched for one by one. Empty tables
    give an empty result, and other columns are ignored. Items go to every task; if they have much text, they are
    searched for in several passes.
    """
    distinct = items.select("item_id", "text").where("text is not null").distinct()
    size = distinct.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // _ITEM_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.unionByName, [_ranked_part(docs, distinct.where(part == i), best) for i in range(passes)])
