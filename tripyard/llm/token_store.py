"""Token ids on disk, compressed with a grammar and readable at any place.

Documents are encoded in the order of their ids and kept in shards of bounded size. In every shard the most frequent
pairs of neighbouring ids are replaced by new symbols, again and again. A shard stores the replaced pairs as rules,
how many ids each rule stands for, and the symbols that are left, so any stretch of ids can be read by expanding only
the symbols that cover it.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm.tables import shuffle_partitions, stored, with_running_total

SHARD_SCHEMA = (
    "doc_ids array<long>, symbol_ends array<long>, token_ends array<long>, first_rule long, rules binary, "
    "rule_lengths binary, symbols binary, n_tokens long"
)
_SHARD_TOKENS = 2_000_000
_ROUNDS = 12
_RULES_A_ROUND = 512
_LEAST_COUNT = 8  # a rule costs as much as a few ids, so rarer pairs are left alone
_BUCKETS = 1 << 18
_CACHED_WORDS = 300_000
# White space to the tokenizer and to Python alike; the separators that only Python counts as white space are not in it.
_ODD_SEPARATORS = str.maketrans(dict.fromkeys("\x1c\x1d\x1e\x1f", ""))


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, remembering the words it has seen."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(found.ids, "<u4").tobytes()
            for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """Ids of each text, followed by ``end_id``."""
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        # A text with separators that split() would drop counts as one word.
        split = [text.split() if len(text.translate(_ODD_SEPARATORS)) == len(text) else [text] for text in texts]
        new = list(set(itertools.chain.from_iterable(split)).difference(self.words))
        self.words.update(zip(new, self._ids(new), strict=True))
        end = end_id.to_bytes(4, "little")
        return [np.frombuffer(b"".join([*map(self.words.__getitem__, words), end]), "<u4") for words in split]


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def _frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """The most frequent pairs, most frequent first, of those that occur often enough to save space.

    Counts of hashed pairs first rule out the many rare ones; only what may be frequent is sorted and counted exactly.
    """
    hashed = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
    often = np.bincount(hashed, minlength=_BUCKETS)
    least = max(_LEAST_COUNT, np.partition(often, -_RULES_A_ROUND)[-_RULES_A_ROUND])
    found, counts = np.unique(pairs[(often >= least)[hashed]], return_counts=True)
    order = np.argsort(-counts, kind="stable")[:_RULES_A_ROUND]
    return found[order[counts[order] >= _LEAST_COUNT]]


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Replace frequent pairs by rules: the symbols left, their ends per document, the first rule and the rules.

    ``ends`` holds where each document ends in ``ids``; no pair reaches over such an end. Symbols below the first
    rule are ids; symbol ``first + i`` stands for the two symbols of rule ``i``. A pair that overlaps one to its left
    that is replaced stays.
    """
    symbols = ids.astype(np.uint32)
    first = next_symbol = int(symbols.max(initial=0)) + 1
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    rules = [np.zeros((0, 2), np.uint32)]
    for _ in range(_ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        inner = ~last[:-1]
        frequent = _frequent_pairs(pairs[inner]) if inner.any() else np.zeros(0, np.uint64)
        if not len(frequent):
            break
        ordered = np.argsort(frequent)
        at = np.minimum(np.searchsorted(frequent[ordered], pairs), len(frequent) - 1)
        place = np.flatnonzero((frequent[ordered][at] == pairs) & inner)
        # In a run of overlapping pairs every second one is replaced, from the left.
        run_start = np.maximum.accumulate(np.where(np.diff(place, prepend=-2) > 1, np.arange(len(place)), 0))
        place = place[(np.arange(len(place)) - run_start) % 2 == 0]
        symbols[place] = next_symbol + ordered[at[place]]
        kept = np.ones(len(symbols), bool)
        kept[place + 1] = False
        last[place] = last[place + 1]
        symbols, last = symbols[kept], last[kept]
        rules.append(np.stack([frequent >> np.uint64(32), frequent & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        next_symbol += len(frequent)
    # Empty documents have no last symbol: their end is that of the document before.
    with_ids = np.diff(ends, prepend=0) > 0
    filled = np.concatenate([[0], np.flatnonzero(last) + 1])
    return symbols, filled[np.cumsum(with_ids)], first, np.concatenate(rules)


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths: list[int] = []
    for pair in rules.tolist():  # a rule only uses ids and earlier rules
        lengths.append(sum(lengths[symbol - first] if symbol >= first else 1 for symbol in pair))
    return np.array(lengths, np.int64)


def expand(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for."""
    while len(symbols) and (composed := symbols >= first).any():
        repeated = np.repeat(symbols, 1 + composed)
        place = np.flatnonzero(composed) + np.arange(composed.sum())
        pair = rules[symbols[composed].astype(np.int64) - first]
        repeated[place], repeated[place + 1] = pair[:, 0], pair[:, 1]
        symbols = repeated
    return symbols


def read_ids(shard: dict, start: int, count: int) -> np.ndarray:
    """``count`` ids of a shard from its id ``start``, expanding only the symbols that cover them."""
    symbols, rules = np.frombuffer(shard["symbols"], "<u4"), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    lengths, first = np.frombuffer(shard["rule_lengths"], "<i8"), shard["first_rule"]
    sizes = np.ones(len(symbols), np.int64)
    composed = symbols >= first
    sizes[composed] = lengths[symbols[composed].astype(np.int64) - first]
    ends = np.cumsum(sizes)
    begin, end = np.searchsorted(ends, [start, start + count - 1], side="right") if count > 0 else (0, -1)
    ids = expand(symbols[begin:end + 1], first, rules)
    skipped = start - (int(ends[begin - 1]) if begin else 0)
    return ids[skipped:skipped + count] if count > 0 else ids[:0]


def _shard(doc_ids: list[int | None], ids: list[np.ndarray]) -> dict:
    ends = np.cumsum([len(i) for i in ids])
    symbols, symbol_ends, first, rules = compress(np.concatenate(ids), ends)
    return {
        "doc_ids": doc_ids, "symbol_ends": symbol_ends.tolist(), "token_ends": ends.tolist(), "first_rule": first,
        "rules": rules.astype("<u4").tobytes(), "rule_lengths": expansion_lengths(first, rules).astype("<i8").tobytes(),
        "symbols": symbols.astype("<u4").tobytes(), "n_tokens": int(ends[-1]),
    }


def write_shards(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) and store them as shards in ascending ``doc_id`` order.

    Returns the stored table: one row per shard with the columns of ``SHARD_SCHEMA``, ``part`` and ``shard`` (their
    order is the order of the documents) and ``start``, the ids before the shard. ``end_id`` ends every document, so
    a null or empty text has that id alone. Null ids come first, and rows with the same id are ordered by their text.
    A shard is closed after two million ids; a longer document has a shard of its own.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        doc_ids, ids, size, shard = [], [], 0, 0
        for batch in itertools.chain(batches, [None]):
            step = 200  # texts are encoded a few at a time, so that long ones do not add up
            for start in range(0, batch.num_rows if batch else 1, step):
                if batch:
                    part = batch.slice(start, step)
                    texts = [text or "" for text in part.column("text").to_pylist()]
                    found = zip(part.column("doc_id").to_pylist(), encoder.encode(texts, end_id), strict=True)
                else:
                    found = [(None, None)]
                for doc_id, tokens in found:
                    if ids and (tokens is None or size + len(tokens) > _SHARD_TOKENS):
                        row = _shard(doc_ids, ids) | {"shard": shard}
                        yield pa.RecordBatch.from_pylist([row], schema=_arrow_schema())
                        doc_ids, ids, size, shard = [], [], 0, shard + 1
                    if tokens is not None:
                        doc_ids.append(doc_id)
                        ids.append(tokens)
                        size += len(tokens)

    ordered = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs), "doc_id")
    shards = stored(
        ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, SHARD_SCHEMA + ", shard int")
        .withColumn("part", F.spark_partition_id()),
        "token-shards",
    )
    starts = with_running_total(shards.select("part", "shard", "n_tokens"), "n_tokens", ["part", "shard"], "start")
    return shards.join(starts.drop("n_tokens"), ["part", "shard"])


def _arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([
        ("doc_ids", longs), ("symbol_ends", longs), ("token_ends", longs), ("first_rule", pa.int64()),
        ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary()), ("n_tokens", pa.int64()),
        ("shard", pa.int32()),
    ])


def read_documents(shards: DataFrame) -> DataFrame:
    """Read stored shards back: ``doc_id, start, n_tokens, ids_crc32`` for every document.

    ``start`` counts the ids of all documents before; the checksum covers the ids as little-endian unsigned 32-bit
    integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            symbols = np.frombuffer(shard["symbols"], "<u4")
            ids = expand(symbols, shard["first_rule"], np.frombuffer(shard["rules"], "<u4").reshape(-1, 2))
            begins = [0, *shard["token_ends"][:-1]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": pa.array([shard["start"] + begin for begin in begins], pa.int64()),
                "n_tokens": pa.array(np.diff([0, *shard["token_ends"]]), pa.int64()),
                "ids_crc32": pa.array(
                    [
                        zlib.crc32(ids[begin:end].astype("<u4").tobytes())
                        for begin, end in zip(begins, shard["token_ends"], strict=True)
                    ],
                    pa.int64(),
                ),
            })

    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
