"""Near-duplicate documents by the Jaccard similarity of their word n-grams, found with a chosen-path join.

Every document is the set of its word n-grams. A set samples a few of its members in a way that all sets share and
goes into one bucket for each; sets that sampled the same member meet. Small buckets are compared pair by pair. In a
large bucket every set is compared with one pivot; sets close to it are settled and the others sample again within
the bucket, until every large bucket holds only sets that are connected by now. Independent runs are added until a
similar pair is found with the wanted probability. The comparisons use short sketches and only decide which documents
belong together; within such a group every pair is then compared exactly, block by block.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import components
from tripyard.llm.tables import stored

# Members that a pair of just the wanted similarity shares in its samples, on average. Sets that share less than half of
# their members meet ever more rarely below each other's buckets, so buckets of partly equal texts die out.
_SHARED_SAMPLES = 1.5
_SMALL_BUCKET = 12
_SKETCH = 128
# Estimated similarity to be grouped, and to a pivot to need no further comparison. Whatever has a Jaccard distance of
# 0.2 to a settled set is at most 0.2 further from the pivot, so it is grouped with the pivot as well; 0.1 is for errors.
_MAYBE, _SETTLED = 0.35, 0.65
_BLOCK = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    values ^= values >> np.uint64(32)
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


_POWERS = np.cumprod(np.full(1 << 12, _MIX, np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, computed over the whole text at once.

    Letters are weighted by their place in the word and summed up; white space is any of space and tab to carriage
    return. Letters beyond place 4,096 of a word reuse the weights.
    """
    data = np.frombuffer(text, np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    return np.add.reduceat(letters * _POWERS[place % len(_POWERS)], begins)


def shingles(text: str, width: int) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 32-bit hashes; a shorter text is one n-gram of all its words."""
    words = word_hashes(text.encode("utf-8", "surrogatepass"))
    width = min(width, len(words))
    if not width:
        return np.zeros(0, np.uint32)
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = _scrambled(total + words[i:i + count])
    return np.unique((total >> np.uint64(32)).astype(np.uint32))


def sketch(members: np.ndarray) -> bytes:
    """The smallest of each of 128 hashes of a set's members, 16 bits each; equal places estimate the similarity."""
    seeds = _scrambled(np.arange(1, _SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
    smallest = np.full(_SKETCH, np.iinfo(np.uint64).max)
    for start in range(0, len(members), 4096):
        part = _scrambled(members[start:start + 4096].astype(np.uint64))
        np.minimum(smallest, (part[:, None] * seeds).min(axis=0), out=smallest)
    return (_scrambled(smallest) >> np.uint64(48)).astype("<u2").tobytes()


def sampled(members: np.ndarray, node: int, similarity: float) -> np.ndarray:
    """The buckets below ``node`` that a set goes into: one for each member it samples there."""
    mixed = _scrambled(members.astype(np.uint64) + np.uint64(node % (1 << 64)))
    share = _SHARED_SAMPLES / similarity / max(len(members), 1)
    below = mixed if share >= 1 else mixed[mixed < np.uint64(int(share * 2**64))]
    return _scrambled(below ^ _MIX).astype(np.int64)


def runs_needed(recall: float) -> int:
    """Runs after which a pair of just the wanted similarity has met with probability ``recall``.

    The samples that a pair shares branch like a family tree with ``_SHARED_SAMPLES`` children on average; a run
    misses the pair if the tree dies out.
    """
    missed = 0.0
    for _ in range(100):
        missed = math.exp(_SHARED_SAMPLES * (missed - 1))
    return math.ceil(math.log(1 - recall) / math.log(missed))


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: ``doc_id``, ``set_id`` (equal for equal sets, null without words), members and sketch."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingles(text or "", width) for text in part.column("text").to_pylist()]
                ids = [
                    int(_scrambled(np.add.reduce(_scrambled(s.astype(np.uint64)), keepdims=True)).astype(np.int64)[0])
                    if len(s) else None
                    for s in sets
                ]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").cast(pa.int64()), "set_id": pa.array(ids, pa.int64()),
                    "members": pa.array([s.astype("<u4").tobytes() for s in sets], pa.binary()),
                    "sketch": pa.array([sketch(s) if len(s) else b"" for s in sets], pa.binary()),
                })

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, set_id long, members binary, sketch binary")


def _buckets(sets: DataFrame, similarity: float) -> DataFrame:
    """The buckets (``node``) that each set goes into below the nodes it is in: ``set_id, members, nodes``."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nodes = [], []
            for set_id, members, parents in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                values = np.frombuffer(members, "<u4")
                below = np.concatenate([sampled(values, parent, similarity) for parent in parents])
                ids.append(np.full(len(below), set_id))
                nodes.append(below)
            if ids:
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array(np.concatenate(nodes), pa.int64()), "set_id": pa.array(np.concatenate(ids), pa.int64())
                })

    return sets.select("set_id", "members", "nodes").mapInArrow(sample, "node long, set_id long").distinct()


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal places of two sketches."""
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(side), "<u2").reshape(len(side), _SKETCH) for side in (a, b))
    return pd.Series((left == right).mean(axis=1))


def candidate_groups(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Groups of all sets that may be similar: ``node, root`` for each set that has a smaller one in its group."""
    known = sets.where("set_id is not null")
    sketches = known.select("set_id", "sketch")
    runs = F.array(*[F.lit(run) for run in range(1, runs_needed(recall) + 1)]).cast("array<long>")
    nodes = stored(_buckets(known.withColumn("nodes", runs), similarity), "buckets")
    alike = F.pandas_udf(_likeness, "double")
    roots = strays = None
    while True:
        shared = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("set_id").alias("pivot")).where("n > 1")
        members = stored(nodes.join(shared, "node"), "buckets")
        small = members.where(F.col("n") <= _SMALL_BUCKET)
        pairs = small.alias("x").join(small.alias("y"), "node").where("x.set_id < y.set_id").selectExpr(
            "x.set_id as a", "y.set_id as b"
        )
        large = members.where((F.col("n") > _SMALL_BUCKET) & (F.col("set_id") != F.col("pivot")))
        pairs = pairs.union(large.select("pivot", "set_id"))
        pairs = (pairs if strays is None else pairs.union(strays)).distinct()
        # Stored, a short list of sets has a known size and is broadcast: the table of all sets is then not shuffled.
        needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "compared-sets")
        looked_up = sketches.join(needed, "set_id", "left_semi").dropDuplicates(["set_id"])
        compared = stored(
            pairs.join(looked_up.select(F.col("set_id").alias("a"), F.col("sketch").alias("left")), "a")
            .join(looked_up.select(F.col("set_id").alias("b"), F.col("sketch").alias("right")), "b")
            .select("a", "b", alike("left", "right").alias("likeness")).where(F.col("likeness") >= _MAYBE),
            "compared",
        )
        # What is close to the pivot needs no more comparisons: whatever is similar to it is grouped with the pivot too.
        settled = compared.where(F.col("likeness") >= _SETTLED).selectExpr("a as pivot", "b as set_id")
        found = compared.select("a", "b")
        roots = components(found if roots is None else found.union(roots.select("node", "root")))
        rest = stored(
            large.select("node", "pivot", "set_id").join(settled, ["pivot", "set_id"], "left_anti")
            .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("node", "set_id", F.coalesce("root", "set_id").alias("root")),
            "unsettled",
        )
        # Only links between groups matter, so buckets of one group are done. Where one group holds most of a bucket, the
        # few sets outside it are compared with all others at once.
        groups = rest.groupBy("node", "root").agg(F.count("*").alias("n")).groupBy("node").agg(
            F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("inside"),
            (F.sum("n") - F.max("n")).alias("outside"),
        ).where("outside > 0")
        rest = rest.join(groups, "node")
        settles = (F.col("outside") <= _SMALL_BUCKET) & (F.col("outside") < F.col("inside"))
        few = rest.where(settles)
        strays = stored(
            few.where("root != main").alias("x").join(few.alias("y"), "node").where("x.root != y.root").select(
                F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")
            ).distinct(),
            "strays",
        )
        rest = stored(rest.where(~settles).groupBy("set_id").agg(F.collect_set("node").alias("nodes")), "unsettled-sets")
        again = known.select("set_id", "members").join(rest, "set_id").dropDuplicates(["set_id"])
        nodes = stored(_buckets(again, similarity), "buckets")
        if nodes.isEmpty() and strays.isEmpty():
            return roots


def linked(sets: list[np.ndarray], blocks: list[int], similarity: float) -> np.ndarray:
    """Which sets are similar, as a symmetric matrix; with two different blocks only pairs across them count."""
    lengths = np.array([len(s) for s in sets], np.float32)
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths.astype(int))
    shared = counts[which] > 1
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[which[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        begin, end = np.searchsorted(column, [start, start + 4096])
        members = np.zeros((len(sets), 4096), np.float32)
        members[row[begin:end], column[begin:end] - start] = 1
        common += members @ members.T
    similar = common >= similarity * (lengths[:, None] + lengths - common) - 1e-3
    np.fill_diagonal(similar, False)
    block = np.array(blocks)
    return similar & (block[:, None] != block) if len(set(blocks)) > 1 else similar


def exact_links(groups: DataFrame, similarity: float) -> DataFrame:
    """Compare all sets of each group: ``set_id, links, peer``, where ``peer`` connects sets that are similar.

    ``groups`` has ``root, set_id, copies, members``. A group is cut into blocks of about 128 sets and each pair of
    blocks is compared in one task, so a group of any size spreads over the cluster. ``links`` counts documents.
    """
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    pairs = (
        groups.join(sizes, "root").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
            "set_id", "copies", "members",
        )
        .repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 256)
                for row in batch.slice(start, 256).to_pylist())
        for (_, low, high), members in itertools.groupby(rows, key=lambda r: (r["root"], r["low"], r["high"])):
            part = list(members)
            if low != high and len({row["block"] for row in part}) < 2:
                continue
            similar = linked([np.frombuffer(r["members"], "<u4") for r in part], [r["block"] for r in part], similarity)
            ids = np.array([row["set_id"] for row in part])
            peer, before = ids, None
            while before is None or (peer != before).any():
                before = peer
                peer = np.minimum(peer, np.where(similar, peer, np.iinfo(np.int64).max).min(axis=1))
            yield pa.RecordBatch.from_pydict({
                "set_id": pa.array(ids), "links": pa.array(similar @ np.array([row["copies"] for row in part])),
                "peer": pa.array(peer),
            })

    return pairs.mapInArrow(compare, "set_id long, links long, peer long")


def similar_documents(
    docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999
) -> DataFrame:
    """The group of near duplicates of every document: ``doc_id, class_id, n_links``.

    Documents are linked if the Jaccard similarity of their sets of ``width`` consecutive words is at least
    ``similarity``; ``class_id`` is the smallest id among all that are connected by links, and ``n_links`` counts the
    documents that a document is linked with. Null texts and texts without words are similar to nothing. Texts of
    fewer words are one n-gram. ``doc_id`` identifies a document; a repeated row counts as a copy. Other columns are
    ignored. A pair of just the wanted similarity is found with probability ``recall``, a closer one more surely.
    """
    sets = stored(shingle_sets(docs, width), "shingles")
    root_of = candidate_groups(sets, similarity, recall)
    groups = root_of.select("root", F.col("node").alias("set_id")).union(root_of.select("root", "root").distinct())
    copies = sets.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    members = sets.select("set_id", "members").join(groups, "set_id").dropDuplicates(["set_id"])
    found = stored(exact_links(members.join(copies, "set_id"), similarity), "links")
    classes = components(found.select(F.col("set_id").alias("a"), F.col("peer").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    texts = copies.where("set_id is not null").join(links, "set_id", "left").join(
        classes.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("root", F.coalesce("root", "set_id"))
    first = texts.groupBy("root").agg(F.min("first_id").alias("class_id"))
    texts = texts.join(first, "root").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sets.select("doc_id", "set_id").join(texts, "set_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
