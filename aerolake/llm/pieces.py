"""Texts as token ids when a text is cut into pieces that are encoded on their own, each distinct one once."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa

#: Characters worked on at once, and pieces remembered; both bound a worker's memory and nothing else.
CHARS, PIECES = 1 << 20, 500_000


def by_size(texts: pa.Array, chars: int = CHARS):
    """Lists of texts, nulls as empty ones, that have about so many characters together."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """An Arrow list of each array of 32-bit numbers."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *arrays]))


def gather(ids: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of chosen pieces in a row, and where each begins and ends; `ends` says the same of all pieces."""
    lengths = ends[places + 1] - ends[places]
    found = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.repeat(ends[places] - found[:-1], lengths) + np.arange(found[-1])], found


class PieceIds:
    """The ids of the pieces met so far, in one array, and the texts spelled with them."""

    def __init__(self, limit: int = PIECES):
        self.limit = limit
        self.places: dict[str, int] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def missing(self, split: list[list[str]]) -> set[str]:
        """The pieces not known yet; forgets all others first if they are too many."""
        if len(self.places) > self.limit:
            self.__init__(self.limit)
        return set(filterfalse(self.places.__contains__, chain.from_iterable(split)))

    def add(self, pieces: list[str], lengths: Iterable[int], ids: Iterable[int]) -> None:
        """Remember new pieces, with how many ids each has and the ids of all in a row."""
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.asarray(lengths, np.int64))])
        self.ids = np.concatenate([self.ids, np.asarray(ids, np.int32)])

    def find(self, pieces: Iterable[str], n: int) -> np.ndarray:
        """The places of n known pieces."""
        return np.fromiter(map(self.places.__getitem__, pieces), np.int64, n)

    def spell(self, split: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text from its pieces."""
        counts = np.cumsum([0, *map(len, split)])
        ids, ends = gather(self.ids, self.ends, self.find(chain.from_iterable(split), counts[-1]))
        cuts = ends[counts]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
