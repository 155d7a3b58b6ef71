"""Mixing sources to target weights with Sainte-Laguë apportionment.

The documents of each source stand in a seeded order and are cut into blocks of equal word counts. Blocks are
awarded one by one to the source with the highest quotient of its target, so every shard of the mix gets whole
numbers of blocks in nearly the target proportions. A source takes its blocks in the seeded order and starts over
when its target exceeds its size; only documents at the end of a source's share are cut.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_BITS = 12  # each source's seeded order is summed up in 4,096 buckets, so that no task holds a whole source


@dataclass(frozen=True)
class Share:
    """What one source gives to the mix; ``cuts`` holds the words taken up to the end of each shard, from 0."""

    source: str | None
    size: int
    target: float
    cuts: tuple[int, ...]


def targets(sizes: list[int], weights: list[float], total: float, most_repeats: float) -> list[float]:
    """Divide ``total`` by weight; what exceeds ``most_repeats`` times a source's size is shared out again."""
    out = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size and weights[i] > 0]
    while free:
        unit = total / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most_repeats * sizes[i]]
        for i in full or free:
            out[i] = most_repeats * sizes[i] if full else weights[i] * unit
            total -= out[i]
        free = [i for i in free if i not in set(full)] if full else []
    return out


def quotas(wanted: list[float], most: list[int], seats: int) -> list[int]:
    """Award ``seats`` blocks to the highest quotients wanted/1, wanted/3, wanted/5 and so on, at most ``most`` each.

    The last price at which not all are awarded is found by bisection; only the few awards left are made one by one.
    Equal quotients go to the earlier source. More seats never take a block away from a source.
    """
    seats = min(seats, sum(m for m, w in zip(most, wanted, strict=True) if w > 0))

    def awarded(price: float) -> list[int]:
        return [min(m, int((w / price + 1) / 2)) for w, m in zip(wanted, most, strict=True)]

    if not seats:
        return [0] * len(wanted)
    high, low = 2 * max(wanted), min(w for w in wanted if w > 0) / (2 * max(most) + 1) / 2
    for _ in range(200):
        price = math.sqrt(high * low)
        high, low = (high, price) if sum(awarded(price)) > seats else (price, low)
    out = awarded(high)
    queue = [(-w / (2 * n + 1), i) for i, (w, n, m) in enumerate(zip(wanted, out, most, strict=True)) if n < m and w > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(out)):
        _, i = heapq.heappop(queue)
        out[i] += 1
        if out[i] < most[i]:
            heapq.heappush(queue, (-wanted[i] / (2 * out[i] + 1), i))
    return out


def shares(
    sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most_repeats: int = 2,
    shards: int = 8, block_words: int = 32,
) -> list[Share]:
    """Apportion a mix of ``total`` words over the sources, shard by shard."""
    names = list(sizes)
    amounts = targets([sizes[n] for n in names], [weights[n] for n in names], total, most_repeats)
    blocks = [-(-sizes[n] // block_words) for n in names]
    most = [most_repeats * n for n in blocks]
    seats = round(sum(amounts) / block_words)
    cuts = [quotas(amounts, most, seats * shard // shards) for shard in range(shards + 1)]

    def words(i: int, taken: int) -> int:
        return taken // blocks[i] * sizes[names[i]] + taken % blocks[i] * block_words if blocks[i] else 0

    return [
        Share(name, sizes[name], amounts[i], tuple(words(i, cut[i]) for cut in cuts)) for i, name in enumerate(names)
    ]


def source_sizes(measured: DataFrame) -> dict[str | None, int]:
    """Words per source, by code point with the null source last: one entry for each source that a mix names."""
    rows = measured.groupBy("source").agg(F.sum("size").alias("size")).collect()
    return {row["source"]: row["size"] for row in sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))}


def mixed(measured: DataFrame, plan: list[Share], seed: int) -> DataFrame:
    """Add to each document what the mix takes of it: ``source_size``, ``target`` and ``pieces``.

    ``measured`` has ``doc_id, source, size`` and any other columns. ``pieces`` lists ``shard, first, words``: the
    mix takes ``words`` words of the document from word ``first`` (0 is the first) into that shard. It is empty for
    documents that the mix leaves out. Documents are ordered by a seeded hash of their id, so reruns agree; repeated
    rows stand side by side and are taken separately. Columns that already have the name of an added one are replaced.
    """
    spark = measured.sparkSession
    measured = measured.drop("source_size", "target", "pieces")
    table = spark.createDataFrame(
        [(i, s.source, s.size, float(s.target), list(s.cuts)) for i, s in enumerate(plan)],
        "_no int, _source string, source_size long, target double, _cuts array<long>",
    )
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = (
        measured.join(table, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_order", order).withColumn("_bucket", F.shiftright("_order", 64 - _BUCKET_BITS))
    )
    all_before = Window.partitionBy("_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy("_no", "_bucket").agg(F.sum("size").alias("_words")).select(
        "_no", "_bucket", F.coalesce(F.sum("_words").over(all_before), F.lit(0)).alias("_before")
    )
    bucket = Window.partitionBy("_no", "_bucket").orderBy("_order", "doc_id", "size")
    earlier = F.coalesce(F.sum("size").over(bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def piece(lap: Column, shard: Column) -> Column:
        begin = F.greatest(F.col("_start") + lap * F.col("source_size"), F.element_at("_cuts", shard))
        end = F.least(F.col("_start") + lap * F.col("source_size") + F.col("size"), F.element_at("_cuts", shard + 1))
        return F.struct(
            (shard - 1).cast("int").alias("shard"),
            (begin - F.col("_start") - lap * F.col("source_size")).alias("first"), (end - begin).alias("words"),
        )

    laps = F.sequence(F.lit(0), F.ceil(F.element_at("_cuts", -1) / F.greatest("source_size", F.lit(1))).cast("int"))
    parts = F.flatten(F.transform(laps, lambda lap: F.transform(
        F.sequence(F.lit(1), F.size("_cuts") - 1), lambda shard: piece(lap, shard)
    )))
    return (
        placed.withColumn("_earlier", earlier).join(buckets, ["_no", "_bucket"])
        .withColumn("_start", F.col("_before") + F.col("_earlier"))
        .withColumn("pieces", F.filter(parts, lambda p: p["words"] > 0))
        .drop("_no", "_source", "_cuts", "_order", "_bucket", "_earlier", "_before", "_start")
    )


def cut_text(text: Column, first: Column, words: Column) -> Column:
    """``words`` words of a text from word ``first``, each with the white space after it."""
    split = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    # White space before the first word makes up a piece of its own.
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(split, (first + lead + 1).cast("int"), words.cast("int")), "")
