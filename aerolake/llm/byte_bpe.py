"""Byte-level BPE: texts to token ids and back, by a rank file as the tiktoken library reads it.

A text is split by a pattern, and each piece is merged on its own: of all neighbouring pairs of tokens, the one
whose joint bytes have the lowest rank merges first, the leftmost of equals. A segment tree over the byte
positions of a piece holds the rank of the pair that starts at each position. Its root names the next merge,
which changes three leaves and the nodes above them, so a piece of n bytes takes n log n steps even if it is one
endless word. The pieces of many texts merge side by side as rows of one array, and each distinct piece once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F

from aerolake.llm.pieces import PieceIds, by_size, lists

#: How the rank files' vocabularies split a text before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Array cells merged at once, which bounds a worker's memory.
_CELLS = 1 << 21
_NEVER = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids, from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes by one rank file; one lives in each Python worker."""

    def __init__(self, path: str, pattern: str):
        self.ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known = PieceIds()
        self.octets = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.none = max(self.tokens) + 1  # stands beside the ends of a piece and merges with nothing
        pairs = {self._pair(self.ranks[token[:i]], self.ranks[token[i:]]): rank
                 for token, rank in self.ranks.items() for i in range(1, len(token))
                 if token[:i] in self.ranks and token[i:] in self.ranks}
        self.pairs = np.array([*sorted(pairs), _NEVER])
        self.merged = np.array([*(pairs[p] for p in sorted(pairs)), 0])

    def _pair(self, left, right):
        return left * (self.none + 1) + right

    def _leaf(self, left, right, at):
        """What the tree holds of a pair: its rank, then its position, so that the least is the leftmost."""
        pair = self._pair(left, right)
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.merged[found] << 32 | at, _NEVER)

    def _merge(self, pieces: list[bytes], leaves: int) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens each piece has, and the ids of all; no piece has over `leaves` - 2 bytes, a power of two."""
        rows, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64)
        at = np.arange(leaves)
        ids = np.full((rows, leaves), self.none)
        ids[(at > 0) & (at <= lengths[:, None])] = self.octets[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.tile(at + 1, (rows, 1)), np.tile(at - 1, (rows, 1))
        tree = np.full((rows, 2 * leaves), _NEVER)
        tree[:, leaves:-1] = self._leaf(ids[:, :-1], ids[:, 1:], at[:-1])
        level = leaves
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        row = np.arange(rows)
        while (row := row[tree[row, 1] != _NEVER]).size:
            first = tree[row, 1]
            token, here = first >> 32, first & 0xFFFFFFFF
            gone, left = after[row, here], before[row, here]
            right = after[row, gone]
            ids[row, here], ids[row, gone] = token, self.none
            after[row, here], before[row, right] = right, here
            node = leaves + np.stack([left, here, gone])
            tree[row, node] = np.stack([self._leaf(ids[row, left], token, left),
                                        self._leaf(token, ids[row, right], here), np.full(len(row), _NEVER)])
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        live = ids != self.none
        return live.sum(axis=1), ids[live]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces not met before."""
        whole = [p for p in pieces if p.encode() in self.ranks]
        self.known.add(whole, [1] * len(whole), [self.ranks[p.encode()] for p in whole])
        alike: dict[int, list[str]] = {}
        for piece in pieces.difference(whole):
            alike.setdefault(1 << (len(piece.encode()) + 1).bit_length(), []).append(piece)
        for leaves, group in alike.items():
            step = max(1, _CELLS // leaves)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.add(part, *self._merge([p.encode() for p in part], leaves))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.split(text) for text in texts]
        self._learn(self.known.missing(split))
        return self.known.spell(split)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = PATTERN) -> Codec:
    return Codec(path, pattern)


def encode(text, path: str, pattern: str = PATTERN):
    """The token ids of a text column, without special tokens. A null text has no ids, like an empty one.

    `path` names the rank file, which each executor reads.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return lists([x for part in by_size(texts) for x in codec(path, pattern).encode(part)])

    # Else the planner may repeat the encoding for each use of its result.
    return ids.asNondeterministic()(text)


def decode(ids, path: str):
    """The bytes that a column of token ids stands for; null ids give no bytes."""
    @F.arrow_udf("binary")
    def octets(tokens: pa.Array) -> pa.Array:
        return pa.array([codec(path).decode(t.values.to_numpy().tolist() if t.is_valid else []) for t in tokens], pa.binary())

    return octets(ids)


def round_trip(text, path: str, pattern: str = PATTERN):
    """A struct of `ids`, the token ids of a text column as `encode` gives them, and `decoded`, their bytes.

    One Python worker does both, so an executor holds half the workers that `encode` and `decode` together need.
    """
    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        ids, decoded = [], []
        for part in by_size(texts):
            found = codec(path, pattern).encode(part)
            decoded += [codec(path, pattern).decode(x.tolist()) for x in found]
            ids += found
        return pa.StructArray.from_arrays([lists(ids), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both.asNondeterministic()(text)
