"""Find documents that contain benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, units after them and names become placeholders of their type. Windows of
a template are hashed and looked up among those of the benchmark. In a window that is found, equal slots of the
question must be equal in the document too and unequal ones unequal, as they are if only the parameters changed.
Questions are also looked up whole and word for word, since short ones and those of many numbers have no such windows.

The benchmark is looked up in blocks of bounded size that every executor holds, one pass over the documents for
each block, so documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.pieces import by_size

#: Words of a template in a window, and how many of them at least are no placeholders.
WINDOW, LITERAL = 8, 5
#: The share of a question's windows that a document must have.
SHARE = 0.3
#: Characters of benchmark text looked up in one pass.
BLOCK_CHARS = 1 << 24
#: Characters of a document read together, and by how many at least the next span of a longer one overlaps them.
_SPAN, _OVERLAP = 1 << 19, 1 << 12

NUMBERS = "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million"
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonnes pound pounds ounce ounces ml l litre litres liter "
         "liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years dollar dollars "
         "euro euros cent cents percent degree degrees metre metres meter meters watt watts volt volts")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_WORD, _NUMBER, _NAME, _UNIT = range(4)
_LETTER = np.array([chr(i).isalnum() for i in range(1 << 16)])
_DIGIT = np.array([chr(i).isdecimal() for i in range(1 << 16)])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _lower(text: str) -> str:
    """Lower case with each character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class Reading(NamedTuple):
    """The words of all texts in a row: text number, type and hash of each, and which of them begin a slot of the template."""

    owner: np.ndarray
    kinds: np.ndarray
    words: np.ndarray
    slots: np.ndarray


def read(texts: list[str]) -> Reading:
    """Tell the types of words. Names in a row share a slot. A capital makes a name only within a sentence."""
    text = "\n".join(texts)
    codes, low = _codes(text), _codes(_lower(text)).astype(np.uint64)
    plane = np.minimum(codes, 0xFFFF)
    digit = np.concatenate([[False], _DIGIT[plane], [False]])
    point = ((codes == ord(".")) | (codes == ord(","))) & digit[:-2] & digit[2:]
    inside = _LETTER[plane] | point | (codes > 0xFFFF)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((low + np.uint64(1)) * _powers(_BASE, len(low)), dtype=np.uint64)])
    words = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(low) + 1)[starts]
    words = (words ^ words >> np.uint64(31)) * _MIX
    stops = np.concatenate([[0], np.cumsum(np.isin(codes, [ord(c) for c in ".!?:\n"]) & ~inside)])
    first = np.ones(len(starts), bool)
    first[1:] = stops[starts[1:]] > stops[ends[:-1]]
    kinds = np.full(len(starts), _WORD)
    kinds[(codes[starts] != low[starts]) & ~first] = _NAME
    kinds[digit[1:][starts] | np.isin(words, _number_words())] = _NUMBER
    counted = np.concatenate([[False], kinds[:-1] == _NUMBER])[:len(kinds)] & ~first
    kinds[counted & np.isin(words, _unit_words())] = _UNIT
    kept = np.ones(len(kinds), bool)
    kept[1:] = ~((kinds[1:] == _NAME) & (kinds[:-1] == _NAME))
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    return Reading(owner, kinds, words, np.flatnonzero(kept))


_LISTS: dict[str, np.ndarray] = {}


def _listed(words: str) -> np.ndarray:
    """Hashes of listed words, as `read` gives them; empty while it works on the list itself."""
    if words not in _LISTS:
        _LISTS[words] = np.empty(0, np.uint64)
        _LISTS[words] = read([words]).words
    return _LISTS[words]


def _number_words() -> np.ndarray:
    return _listed(NUMBERS)


def _unit_words() -> np.ndarray:
    return _listed(UNITS)


class Windows(NamedTuple):
    """Windows with enough literal words: text number, template hash, first word, slot after it, and if a name is read as a word."""

    owner: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    after: np.ndarray
    plain: np.ndarray


def _windows(text: Reading, size: int, plain: bool = False) -> Windows:
    """All windows of so many slots, or with `plain` those that begin with a name, read as the word that it is.

    A question within a sentence begins with a capital like a name, but is listed with a word in that place.
    """
    kinds, words = text.kinds[text.slots], text.words[text.slots]
    masked = np.where(kinds == _WORD, words, kinds.astype(np.uint64))
    if plain:
        first = np.flatnonzero(text.kinds[:-1] == _NAME)
        after = np.searchsorted(text.slots, first + 1, "right") - 1
    else:
        first, after = text.slots, np.arange(1, len(text.slots) + 1)
    fits = after + size - 1 <= len(text.slots)
    first, after = first[fits], after[fits]
    literal = (text.kinds[first] == _WORD) | plain
    hashes = np.where(literal, text.words[first], text.kinds[first].astype(np.uint64))
    literal = literal.astype(np.int64)
    for i in range(size - 1):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _MIX + masked[after + i]
        literal += kinds[after + i] == _WORD
    last = text.slots[after + size - 2]
    at = np.flatnonzero((text.owner[first] == text.owner[last]) & (literal >= LITERAL))
    return Windows(text.owner[first[at]], hashes[at], first[at], after[at], np.full(len(at), plain))


def _patterns(text: Reading, found: Windows, size: int) -> np.ndarray:
    """A number per window that tells which of its slots are equal: for each slot, the place of its first equal."""
    spread = np.column_stack([found.first, text.slots[found.after[:, None] + np.arange(size - 1)]])
    spread[found.plain, 1] = found.first[found.plain] + 1
    kinds = text.kinds[spread]
    kinds[found.plain, 0] = _WORD
    values = np.where(kinds == _WORD, np.arange(size, dtype=np.uint64), text.words[spread])
    firsts = (values[:, :, None] == values[:, None, :]).argmax(axis=2)
    return firsts @ (size ** np.arange(size, dtype=np.int64))


class Runs:
    """Hashes of any runs of words, whatever their types."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)])
        self.shifts = _powers(_INVERSE, len(words) + 1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.shifts[starts]


class Whole:
    """Whole questions: by the hash of their first words the lengths to try, and by the hash of all words the questions."""

    def __init__(self, text: Reading, ids: np.ndarray):
        lengths = np.bincount(text.owner, minlength=len(ids))
        starts, runs = np.cumsum(lengths) - lengths, Runs(text.words)
        some = np.flatnonzero(lengths)
        hashes = runs.hashes(starts[some], lengths[some])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.ids, self.heads = hashes[order], ids[some][order], {}
        for size in np.unique(np.minimum(lengths[some], WINDOW)):
            own = some[np.minimum(lengths[some], WINDOW) == size]
            pairs = np.unique(np.rec.fromarrays([runs.hashes(starts[own], size), lengths[own]], names="head,length"))
            self.heads[int(size)] = pairs["head"].copy(), pairs["length"].copy()

    def find(self, text: Reading) -> Iterator[tuple[int, int]]:
        """Number of a text and question, for all questions that stand in it word for word."""
        runs, n = Runs(text.words), len(text.words)
        for size, (heads, lengths) in self.heads.items():
            own = runs.hashes(np.arange(max(0, n - size + 1)), size)
            low = np.searchsorted(heads, own)
            at = np.flatnonzero(heads[np.minimum(low, len(heads) - 1)] == own)
            tries = np.searchsorted(heads, own[at], "right") - low[at]
            start = np.repeat(at, tries)
            length = lengths[np.repeat(low[at] - np.cumsum(tries) + tries, tries) + np.arange(len(start))]
            fits = start + length <= n
            start, length = start[fits], length[fits]
            fits = text.owner[start] == text.owner[start + length - 1]
            start, length = start[fits], length[fits]
            hashes = runs.hashes(start, length)
            ends = zip(text.owner[start], np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right"), strict=True)
            for owner, a, b in set(ends):
                for item in self.ids[a:b]:
                    yield int(owner), int(item)


class Index:
    """One block of questions: whole, and by window size the sorted hashes of their templates with pattern and question."""

    def __init__(self, items: list[tuple[int, str]]):
        text, ids = read([text for _, text in items]), np.array([item for item, _ in items])
        self.whole, self.longest = Whole(text, ids), max(len(text) for _, text in items)
        lengths = np.bincount(text.owner[text.slots], minlength=len(items))
        self.tables, self.totals = {}, defaultdict(int)
        for size in range(LITERAL, WINDOW + 1):
            found = _windows(text, size)
            own = np.flatnonzero(np.minimum(lengths, WINDOW)[found.owner] == size)
            if not len(own):
                continue
            found = Windows(*[x[own[np.argsort(found.hashes[own], kind="stable")]] for x in found])
            self.tables[size] = (found.hashes, _patterns(text, found, size), ids[found.owner])
            for item in ids[found.owner]:
                self.totals[int(item)] += 1

    def find(self, text: Reading) -> Iterator[tuple[int, int, int]]:
        """Number of a text, question, and place of a window in the index, for all windows found."""
        for size, (hashes, patterns, ids) in self.tables.items():
            for plain in (False, True):
                windows = _windows(text, size, plain)
                low = np.searchsorted(hashes, windows.hashes)
                at = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == windows.hashes)
                if not len(at):
                    continue
                found = Windows(*[x[at] for x in windows])
                high = np.searchsorted(hashes, found.hashes, "right")
                for owner, a, b, p in zip(found.owner, low[at], high, _patterns(text, found, size), strict=True):
                    for k in range(a, b):
                        if patterns[k] == p:
                            yield int(owner), int(ids[k]), size << 32 | k

    def _meet(self, texts: list[str], met: list[dict[int, set]], whole: list[set]) -> None:
        """Add the windows that each text has of a question, and the questions that it has word for word."""
        text = read(texts)
        for owner, item, window in self.find(text):
            met[owner][item].add(window)
        for owner, item in self.whole.find(text):
            whole[owner].add(item)

    def _judged(self, met: dict[int, set], whole: set) -> list[int]:
        return sorted(whole | {i for i, windows in met.items() if len(windows) >= SHARE * self.totals[i]})

    def leaks(self, texts: list[str]) -> list[list[int]]:
        """Per text, the questions that it has word for word or enough windows of."""
        met, whole = [defaultdict(set) for _ in texts], [set() for _ in texts]
        self._meet(texts, met, whole)
        return list(map(self._judged, met, whole))

    def long_leaks(self, text: str) -> list[int]:
        """`leaks` of a text of any length: read in spans that overlap by a question, and judged as a whole."""
        met, whole, overlap = defaultdict(set), set(), max(_OVERLAP, 2 * self.longest)
        for i in range(0, max(1, len(text)), _SPAN):
            self._meet([text[i:i + _SPAN + overlap]], [met], [whole])
        return self._judged(met, whole)


def _blocks(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over the questions, read piece by piece."""
    items, chars = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        items.append((row[0], row[1]))
        chars += len(row[1])
        if chars >= BLOCK_CHARS:
            yield Index(items)
            items, chars = [], 0
    if items:
        yield Index(items)


def _lookup(index: Broadcast) -> Column:
    """The questions of one block that the column `text` contains."""
    @F.arrow_udf("array<bigint>")
    def leaks(texts: pa.Array) -> pa.Array:
        rows = []
        for *short, last in by_size(texts, _SPAN):
            rows += index.value.leaks(short) if short else []
            rows.append(index.value.long_leaks(last))
        return pa.array(rows, pa.list_(pa.int64()))

    return leaks("text")


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with `leaked_items`: ids of the benchmark questions that each one contains, perhaps none.

    A question counts if the document has all its words in a row, in upper or lower case, or at least 30 % of its
    windows of eight words, or of all its words if they are fewer. A question of one or two common words thus
    counts wherever these stand. Null and empty texts contain none. Rows of the benchmark without id or text are
    ignored; rows that share an id count as one question.
    """
    found = F.array().cast("array<bigint>")
    for index in _blocks(benchmark):
        found = F.array_union(found, _lookup(docs.sparkSession.sparkContext.broadcast(index)))
    return docs.withColumn("leaked_items", found)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark question."""
    return with_leaks(docs, benchmark).where("size(leaked_items) = 0").drop("leaked_items")
