"""BPE with word ends: texts to token ids and back, with the frequent words of a corpus in a transducer.

Most of a text consists of words that come again and again. They are counted over the whole corpus, encoded once and
compiled into a minimal acyclic transducer: an automaton that reads a word byte by byte and emits token ids on its way.
Words that end alike share states, and ids stand as near to the start as they can, so words that begin alike do too.
The automaton is one flat array in a file that Spark hands to every executor, where all Python workers map the same
pages of memory. Words that it doesn't hold are merged pair by pair, many side by side. The ids are therefore those of the tokenizer
file whatever the lexicon holds; its size only decides how many words take the short way.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm.common import saved
from aerolake.llm.pieces import PieceIds, by_size, lists
from aerolake.session import scratch_path
from aerolake.sources import fs

#: Words in the transducer at most; it takes a few tens of MB at that size.
WORDS = 1 << 17
#: Ends every word in the automaton, which therefore has one final state; words that contain it are left out.
_END = 0


#: Words that a worker remembers from one part of the texts to the next, before it forgets all of them.
_REMEMBERED = 1 << 18
#: Symbols up to which pieces are merged side by side; longer ones take a heap, so an endless word stays affordable.
_WIDE = 64
_NEVER = np.int32(np.iinfo(np.int32).max)


def _spelling() -> dict[int, str]:
    """How the files write each byte: printable ones as they are, the others from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Merger:
    """Exact ids of runs of characters without blanks or line ends, as the tokenizer file gives them."""

    def __init__(self, path: str):
        library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            written = json.load(file)
        ids, suffix = written["model"]["vocab"], written["model"]["end_of_word_suffix"]
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.added = {token["content"]: token["id"] for token in written["added_tokens"]}
        self.tokens = {i: token for token, i in [*ids.items(), *self.added.items()]}
        self.marks = re.compile("|".join(map(re.escape, self.added)) or "(?!)")
        self.spelling, self.known = _spelling(), PieceIds(_REMEMBERED)
        self.inner, self.final = np.zeros(512, np.int32), np.zeros(512, np.int32)  # ids of single symbols
        for symbol in self.spelling.values():
            self.inner[ord(symbol)], self.final[ord(symbol)] = ids[symbol], ids[symbol + suffix]
        merges = [tuple(pair) for pair in written["model"]["merges"]]
        self.joint = np.array([*(ids[a + b] for a, b in merges), 0], np.int32)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        self.ranks = np.array([*np.argsort(keys), _NEVER], np.int32)
        self.pairs = np.array([*np.sort(keys), -1])
        self.rank = dict(zip(keys.tolist(), range(len(keys))))

    def pieces(self, run: str) -> list[str]:
        """What the tokenizer merges on its own, with bytes as the file writes them.

        Latin words, perhaps with a full stop or comma, need no more than lower case; the library splits all others.
        """
        stem = run[:-1] if run[-1:] in (".", ",") else run
        if stem.isalpha() and max(stem) < "\u0250" and (low := stem.lower()).isalpha():
            if not low.isascii():
                low = low.encode().decode("latin-1").translate(self.spelling)
            return [low] if stem is run else [low, run[-1]]
        if not run:
            return []
        if "|>" in run and (mark := self.marks.search(run)):  # special tokens that a text writes out count as such
            return [*self.pieces(run[:mark.start()]), mark.group(), *self.pieces(run[mark.end():])]
        return [piece for piece, _ in self.split(self.normalize(run))]

    def _symbols(self, pieces: list[str]) -> np.ndarray:
        points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        ids = self.inner[points]
        last = np.cumsum(list(map(len, pieces))) - 1
        ids[last] = self.final[points[last]]
        return ids

    def _long(self, piece: str) -> list[int]:
        """Merges with the pairs of one piece in a heap."""
        ids = self._symbols([piece]).tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        found = [(rank, i) for i in range(len(ids) - 1) if (rank := self.rank.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(found)
        while found:
            rank, i = heapq.heappop(found)
            j = after[i]
            if ids[i] < 0 or j == len(ids) or self.rank.get(ids[i] << 32 | ids[j]) != rank:
                continue  # one of the two has merged with another neighbour since
            ids[i], ids[j], after[i] = int(self.joint[rank]), -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids):
                    rank = self.rank.get(ids[left] << 32 | ids[after[left]])
                    if rank is not None:
                        heapq.heappush(found, (rank, left))
        return [i for i in ids if i >= 0]

    def _found(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; nothing merges with a missing neighbour, which is -1."""
        pair = np.where(right < 0, -2, left.astype(np.int64) << 32 | right)
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER)

    def merge(self, pieces: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece of at most `width` symbols has, and the ids of all in a row.

        Each piece is a row. In every round each row joins its pair of lowest rank, the leftmost of equals, and what
        follows moves up.
        """
        at = np.arange(width + 2)
        ids = np.full((len(pieces), width + 2), -1, np.int32)
        ids[at < np.fromiter(map(len, pieces), np.int64)[:, None]] = self._symbols(pieces)
        ranks = self._found(ids[:, :-1], ids[:, 1:])
        row = np.arange(len(pieces))
        while len(row):
            now = ranks[row]
            first = now.argmin(axis=1)
            best = now[np.arange(len(row)), first]
            go = best < _NEVER
            row, first, best, now = row[go], first[go], best[go], now[go]
            moved = np.minimum(at + (at > first[:, None]), width + 1)
            new = np.take_along_axis(ids[row], moved, axis=1)
            here = np.arange(len(row))
            new[here, first] = self.joint[best]
            now = np.take_along_axis(now, np.minimum(moved[:, :-1], width), axis=1)
            now[here, first] = self._found(new[here, first], new[here, first + 1])
            left = np.maximum(first - 1, 0)
            now[here, left] = self._found(new[here, left], new[here, left + 1])
            ids[row], ranks[row] = new, now
        return (ids >= 0).sum(axis=1), ids[ids >= 0]

    def encode(self, runs: list[str]) -> list[np.ndarray]:
        """The ids of each run."""
        split, known = [self.pieces(run) for run in runs], self.known
        sized: dict[int, list[str]] = {}
        for piece in known.missing(split):
            width = 0 if piece in self.added else len(piece) + 3 & ~3
            sized.setdefault(width if width <= _WIDE else _WIDE + 1, []).append(piece)
        for width, group in sized.items():
            if width == 0:
                known.add(group, [1] * len(group), [self.added[mark] for mark in group])
            elif width > _WIDE:
                merged = [self._long(piece) for piece in group]
                known.add(group, list(map(len, merged)), list(chain.from_iterable(merged)))
            else:
                known.add(group, *self.merge(group, width))
        return known.spell(split)


def compile_words(words: Iterable[tuple[bytes, tuple[int, ...]]]) -> np.ndarray:
    """The minimal transducer of words and their ids, as one array that `Transducer` reads.

    The words come in ascending order, each once. The states of the last word's path stay open; all others are
    finished, and a finished state equal to an earlier one is replaced by that.
    """
    register: dict[tuple, int] = {}
    arcs: list[list] = []

    def finish(state: dict) -> int:
        key = tuple((label, *arc) for label, arc in state.items())
        if key not in register:
            register[key] = len(register) + 1
            arcs.append([(register[key] << 8 | label, to, ids) for label, to, ids in key])
        return register[key]

    path: list[dict] = [{}]  # label -> (next state, ids), the arc to the open next state last
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            done = path.pop()
            label = last[len(path) - 1]
            path[-1][label] = (finish(done) if done else 0, path[-1][label][1])

    for word, ids in words:
        word += bytes([_END])
        shared = next(i for i, (a, b) in enumerate(zip(word, last + b"\xff\xff")) if a != b) if last else 0
        close(shared)
        for i in range(shared):  # ids that only some of the words on an arc emit move on to the arcs after it
            _, old = path[i][word[i]]
            same = next((k for k, (a, b) in enumerate(zip(old, ids)) if a != b), min(len(old), len(ids)))
            if same < len(old):
                path[i][word[i]] = (0, old[:same])
                path[i + 1].update({label: (to, old[same:] + more) for label, (to, more) in path[i + 1].items()})
            ids = ids[same:]
        for label in word[shared:]:
            path[-1][label] = (0, ids)
            path.append({})
            ids = ()
        last = word
    close(0)
    start = finish(path[0])
    flat = sorted(arc for state in arcs for arc in state)
    ends = np.cumsum([0, *(len(ids) for _, _, ids in flat)])
    return np.concatenate([[len(flat), start], [key for key, _, _ in flat], [to for _, to, _ in flat], ends,
                           [i for _, _, ids in flat for i in ids]]).astype(np.int32)


class Transducer:
    """Looks many words up side by side, one byte of each at a time."""

    def __init__(self, table: np.ndarray):
        n, self.start = int(table[0]), int(table[1])
        self.keys, self.to, self.ends, self.ids = np.split(table[2:], [n, 2 * n, 3 * n + 1])

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words it holds, how many ids each of those has, and the ids of all in a row."""
        words = [word + bytes([_END]) for word in words]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        taken = np.zeros(len(text), np.int64)  # the arc that each byte takes
        row, state, at = np.arange(len(words)), np.full(len(words), self.start), 0
        held = np.zeros(len(words), bool)
        while len(row) and len(self.keys):
            key = state << 8 | text[first[row] + at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            row, arc = row[known], arc[known]
            taken[first[row] + at] = arc
            at += 1
            ended = lengths[row] == at
            held[row[ended]] = True
            row, state = row[~ended], self.to[arc[~ended]].astype(np.int64)
        arcs = taken[np.repeat(held, lengths)]
        sizes = (self.ends[arcs + 1] - self.ends[arcs]).astype(np.int64) if len(arcs) else arcs
        done = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[arcs] - done[:-1], sizes) + np.arange(done[-1])] if len(arcs) else arcs
        return held, np.diff(done[np.concatenate([[0], np.cumsum(lengths[held])])]), ids


def runs(text: str) -> list[str]:
    """What stands between blanks and line ends; no token reaches across one."""
    return text.replace("\n", " ").split(" ")


class Codec:
    """Encodes and decodes by one tokenizer file and one transducer; one lives in each Python worker."""

    def __init__(self, path: str, table: np.ndarray):
        self.merger, self.lexicon, self.known = Merger(path), Transducer(table), PieceIds(_REMEMBERED)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split, known = [runs(text) for text in texts], self.known
        words = list(known.missing(split))
        held, lengths, ids = self.lexicon.find([word.encode() for word in words])
        known.add([word for word, there in zip(words, held) if there], lengths, ids)
        rest = [word for word, there in zip(words, held) if not there]
        merged = self.merger.encode(rest)
        known.add(rest, list(map(len, merged)), np.concatenate([np.empty(0, np.int32), *merged]))
        return known.spell(split)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.merger.tokens.__getitem__, ids))


@lru_cache(1)
def _merger(path: str) -> Merger:
    return Merger(path)


@lru_cache(1)
def _codec(path: str, file: str) -> Codec:
    return Codec(path, np.memmap(SparkFiles.get(file), np.int32, "r"))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur, summed over a part of the texts at a time."""
    for batch in batches:
        for texts in by_size(batch.column("text"), 1 << 22):
            counts = Counter(chain.from_iterable(map(runs, texts)))
            del counts[""]
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def frequent_words(docs: DataFrame, limit: int = WORDS) -> DataFrame:
    """`(word, n)`: the most frequent runs of all texts, at most `limit` and each met twice or more.

    Counts fall into classes an eighth of a doubling wide; whole classes are taken, from the highest down.
    """
    parts = docs.select("text").mapInArrow(_counts, "word string, n bigint")
    counts = saved(parts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "words")
    level = F.floor(8 * F.log2("n"))
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)  # a few hundred at most
    held = np.cumsum([row["count"] for row in sizes]) <= limit
    lowest = min((row["level"] for row, fits in zip(sizes, held) if fits), default=None)
    return counts.where(level >= lowest if lowest is not None else F.lit(False))


def lexicon(docs: DataFrame, path: str, limit: int = WORDS) -> str:
    """Compile the frequent words of `docs` and hand the transducer to all executors; returns its file's name."""
    @F.arrow_udf("array<int>")
    def merged(words: pa.Array) -> pa.Array:
        return lists(_merger(path).encode(words.to_pylist()))

    spark = docs.sparkSession
    rows = frequent_words(docs, limit).where(~F.contains("word", F.lit("\0"))).select("word", merged("word").alias("ids"))
    table = compile_words(sorted((row.word.encode(), tuple(row.ids)) for row in rows.collect()))  # `limit` rows at most
    file = f"{scratch_path(spark, 'lexicon')}.words"
    fs.write_bytes(spark, file, table.tobytes())
    spark.sparkContext.addFile(file)
    return file.rsplit("/", 1)[-1]


def coded(docs: DataFrame, path: str, limit: int = WORDS) -> DataFrame:
    """The documents with `coded`, a struct of `ids` and `decoded`, the text that the ids stand for.

    `path` names the tokenizer file, which each executor reads. Null and empty texts have no ids. Repeated rows stay as
    they are, and so do all columns but an older `coded`. Decoded tokens keep their spelling in the file, with blanks between.
    """
    file = lexicon(docs, path, limit)

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids, decoded = [], []
        for part in by_size(texts):
            found = _codec(path, file).encode(part)
            decoded += [_codec(path, file).decode(x.tolist()) for x in found]
            ids += found
        return pa.StructArray.from_arrays([lists(ids), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return docs.withColumn("coded", both.asNondeterministic()(F.col("text")))
