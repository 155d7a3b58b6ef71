"""Byte-level BPE encoding and decoding with a segment tree over the ranks of adjacent pairs.

Every pre-token is a row of symbols. The leaves of its segment tree hold the merge rank of each adjacent pair, so
the root names the leftmost pair of lowest rank. That pair is merged, at most three leaves change and each change
climbs to the root in logarithmic time, until no pair can merge. Many pre-tokens advance together: one step merges
one pair in each of them with array operations.

A text is a run of words. Those seen before come from a cache of bounded size; only new ones reach the tree.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode white space. A pre-token never runs from a character outside it into one inside it.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# The split pattern of byte-level BPE vocabularies.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CACHED_WORDS = 300_000
_NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = itertools.count(256)
    return [chr(value if value in printable else next(shifted)) for value in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary read from the JSON of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.byte_ids = np.array([vocab[letter] for letter in letters], np.int64)
        values = {letter: value for value, letter in enumerate(letters)}
        self.token_bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.size = len(self.token_bytes)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.words: dict[str, bytes] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; no rank where the pair cannot merge or a side is missing (-1)."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], _NO_MERGE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols`` (padded with -1 to a power of two) to the end; merged-away places are -1."""
        rows, width = symbols.shape
        after = np.tile(np.arange(1, width + 1), (rows, 1))
        before = np.tile(np.arange(-1, width - 1), (rows, 1))
        tree = np.full((rows, 2 * width), _NO_MERGE)
        ranks = self._pair_ranks(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(rows, width - 1)
        tree[:, width:-1] = np.where(ranks == _NO_MERGE, _NO_MERGE, ranks * width + np.arange(width - 1))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != _NO_MERGE)
        while len(row):
            rank, place = np.divmod(tree[row, 1], width)
            gone = after[row, place]
            following = after[row, gone]
            new = self.merged[rank]
            symbols[row, place] = new
            symbols[row, gone] = -1
            after[row, place] = following
            inside = following < width
            before[row[inside], following[inside]] = place[inside]
            right = np.where(inside, symbols[row, np.minimum(following, width - 1)], -1)
            previous = before[row, place]
            left = np.where(previous >= 0, symbols[row, previous], -1)
            leaf = np.concatenate([gone, place, np.maximum(previous, 0)])
            rank = np.concatenate([
                np.full(len(row), _NO_MERGE), self._pair_ranks(new, right), self._pair_ranks(left, new)
            ])
            # A first symbol has no pair to its left: its missing neighbour must not overwrite leaf 0.
            changed = np.ones(len(leaf), bool)
            changed[2 * len(row):] = previous >= 0
            tripled = np.tile(row, 3)[changed]
            leaf, rank = leaf[changed], rank[changed]
            tree[tripled, width + leaf] = np.where(rank == _NO_MERGE, _NO_MERGE, rank * width + leaf)
            node = (width + leaf) >> 1
            while node[0]:
                tree[tripled, node] = np.minimum(tree[tripled, 2 * node], tree[tripled, 2 * node + 1])
                node >>= 1
            row = row[tree[row, 1] != _NO_MERGE]
        return symbols

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[bytes]:
        """Ids of each pre-token as little-endian unsigned 32-bit integers; those of similar length share one array."""
        data = [text.encode("utf-8", "surrogatepass") for text in pre_tokens]
        out = [b""] * len(data)
        by_width: dict[int, list[int]] = {}
        for i, value in enumerate(data):
            by_width.setdefault(max(2, 1 << (len(value) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, (1 << 18) // width)
            for start in range(0, len(members), step):
                part = members[start:start + step]
                flat = np.frombuffer(b"".join(data[i] for i in part), np.uint8)
                lengths = np.array([len(data[i]) for i in part])
                symbols = np.full((len(part), width), -1, np.int64)
                symbols[np.arange(width) < lengths[:, None]] = self.byte_ids[flat]
                symbols = self._merge(symbols)
                kept = symbols >= 0
                ids = symbols[kept].astype("<u4").tobytes()
                ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
                for i, begin, end in zip(part, [0, *ends], ends, strict=False):
                    out[i] = ids[begin:end]
        return out

    def _learn(self, words: set[str]) -> None:
        """Put the ids of new words into the cache, encoding each distinct pre-token once."""
        split = {word: _PRE_TOKEN.findall(word) for word in words}
        distinct = list(set(itertools.chain.from_iterable(split.values())))
        ids = dict(zip(distinct, self.encode_pre_tokens(distinct), strict=True))
        for word, parts in split.items():
            self.words[word] = b"".join(map(ids.__getitem__, parts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; strings of special tokens become their ids."""
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        split = []
        for text in texts:
            words: list[str] = []
            pieces = self._special_split.split(text) if self._special_split else [text]
            for piece in pieces:
                words.extend([piece] if piece in self.special else _WORD.findall(piece))
            split.append(words)
        self.words.update({text: i.to_bytes(4, "little") for text, i in self.special.items()})
        self._learn(set(itertools.chain.from_iterable(split)).difference(self.words))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> ByteBpe:
    """The vocabulary of a tokenizer file, kept for all tasks of a Python worker."""
    return ByteBpe(tokenizer_json)


def round_trip(docs: DataFrame, tokenizer_json: str, carry: list[str], text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again: the columns in ``carry``, then ``n_tokens, ids_sha256, decoded``.

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit integers. A null text counts as empty:
    no ids and an empty decoded text. Texts of any length are encoded whole. Columns in ``carry`` that have the name
    of a result are replaced by it.
    """
    carried = [F.col(f"`{name}`") for name in carry if name not in ("n_tokens", "ids_sha256", "decoded")]
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded string")
    def coded(texts: pd.Series) -> pd.DataFrame:
        bpe = vocabulary(tokenizer.value)
        rows = []
        for start in range(0, len(texts), 200):  # a few texts at a time, so that long ones do not add up
            for ids in bpe.encode([value or "" for value in texts.iloc[start:start + 200]]):
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), bpe.decode(ids)))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded"])

    return docs.select(*carried, coded(F.col(text)).alias("_coded")).select(*carried, "_coded.*")
