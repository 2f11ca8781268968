"""How two tokenizers cut the same texts: which tokens of one stand for which of the other.

Wherever tokens of both end at the same byte, a group ends; the tokens within a group correspond. Texts are aligned in
byte ranges. What one range yields is a fragment: an open beginning up to the first common end, closed groups, and an
open rest, as either tokenizer may have tokens there whose partners lie in the next range. Two neighbouring fragments
compose into one by closing what is open between them. It doesn't matter in which order neighbours compose, so the
fragments of a very long document are made in many tasks and merged as a tree.

Most words come again and again, and both tokenizers start anew at every blank. A short text is therefore composed of
words that were each aligned once.

Texts are only cut where a tokenizer would cut them anyway, each tokenizer at its own next place, so ids are those of
the whole text. A range without such a place is as long as its endless word.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerolake.llm.byte_bpe import PATTERN
from aerolake.llm.common import saved
from aerolake.llm.pieces import PieceIds, by_size

#: Characters of a byte range, and how many fragments compose in one task.
RANGE, FAN = 1 << 16, 16
#: Links of neighbouring documents that share one look-up of corpus-wide counts.
_BLOCK = 1 << 20
#: Units that a worker remembers, and characters of text that it aligns at once.
_REMEMBERED = 3 << 16
_CHARS = 1 << 18
#: Bits of a token id.
_ID = 20
_MASK = (1 << _ID) - 1
#: Before a blank or line end that follows other characters, both tokenizers start anew.
_UNITS = re.compile(r"(?<=\S)(?=[ \n])")
#: Where the byte-level tokenizer starts anew besides: between a letter and a mark.
_MARKS = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-zÀ-ɏぁ-ヿ一-鿿가-힣])(?=[,.;:!?()、。「」])")
#: A fragment in a table; a text has under 2 GB, so 32 bits hold every place.
_FRAGMENT = "row bigint, part int, doc_id bigint, " + ", ".join(
    f"{field} array<int>" for field in ("a_ids", "a_ends", "b_ids", "b_ends", "cuts"))
_ALIGNED = ("doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
            "link_a array<int>, link_b array<int>, link_n array<bigint>")


class Fragment(NamedTuple):
    """Tokens of both tokenizers that a byte range holds, with the byte where each ends, and the common ends.

    The first of `cuts` ends the open beginning and the last begins the open rest; between them lie closed groups.
    """
    a_ids: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_ends: np.ndarray
    cuts: np.ndarray

    def __add__(self, after: Fragment) -> Fragment:
        """The fragment of both ranges: ends in what was open between them are compared anew."""
        last = self.cuts[-1] if len(self.cuts) else -1
        first = after.cuts[0] if len(after.cuts) else np.iinfo(np.int64).max
        opened = [np.concatenate([mine[np.searchsorted(mine, last, "right"):], its[:np.searchsorted(its, first)]])
                  for mine, its in ((self.a_ends, after.a_ends), (self.b_ends, after.b_ends))]
        closed = np.intersect1d(*opened, assume_unique=True)
        return Fragment(*(np.concatenate(pair) for pair in zip(self[:4], after[:4])),
                        np.concatenate([self.cuts, closed, after.cuts]))


class Side:
    """One tokenizer: the ids of texts unit by unit, each distinct one once, and the bytes of its tokens."""

    def __init__(self, encode, octets: list[bytes]):
        self.encode, self.octets = encode, octets
        self.sizes = np.array(list(map(len, octets)))
        self.forget()

    def forget(self) -> None:
        self.known = PieceIds(_REMEMBERED)

    def ids(self, split: list[list[str]]) -> list[np.ndarray]:
        """The ids of texts that are cut into units."""
        units = list(self.known.missing(split))
        found = self.encode(units)
        self.known.add(units, list(map(len, found)), list(chain.from_iterable(found)))
        return self.known.spell(split)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.octets.__getitem__, ids)) == text


def _byte_level(path: str) -> Side:
    """A byte-level BPE file that numbers its tokens in the order of its merges; special tokens are plain text."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as they are; others from U+0100 on
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    made = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    octets = [bytes(map(byte.__getitem__, token)) for token in sorted(model["vocab"], key=model["vocab"].get)]
    if made != sorted(made) or len(octets) != max(model["vocab"].values()) + 1:
        raise ValueError(f"{path} doesn't number its tokens in the order of its merges")
    library = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks={token: i for i, token in enumerate(octets)}, special_tokens={})
    return Side(lambda units: list(map(library.encode_ordinary, units)), octets)


def _pieces(path: str) -> Side:
    """A sentencepiece model whose pieces hold blanks only at their start."""
    library = SentencePieceProcessor(model_file=path)
    names = [library.id_to_piece(i) for i in range(library.vocab_size())]
    octets = [bytes([int(name[3:-1], 16)]) if library.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    # No piece holds a line end, so what follows one is encoded as in the middle of a text.
    return Side(lambda units: [ids[2:] for ids in library.encode(["\n" + unit for unit in units], num_threads=1)], octets)


@lru_cache(1)
def _sides(byte_level: str, pieces: str) -> tuple[Side, Side]:
    return _byte_level(byte_level), _pieces(pieces)


def _ranges(text: str) -> Iterator[tuple[str, int, str, int]]:
    """A text in byte ranges: what each tokenizer reads of it, and the byte where that starts."""
    def parts(places: re.Pattern) -> list[tuple[str, int]]:
        cuts, at = [0], RANGE
        while at < len(text) and (cut := places.search(text, at)):
            cuts.append(cut.start())
            at = (cut.start() // RANGE + 1) * RANGE
        found, begun = [], 0
        for start, end in zip(cuts, [*cuts[1:], len(text)]):
            found.append((start // RANGE, text[start:end], begun))
            begun += len(text[start:end].encode())
        return found

    ours, theirs = ({n: (part, begun) for n, part, begun in parts(places)} for places in (_MARKS, _UNITS))
    for n in sorted(ours.keys() | theirs.keys()):
        yield *ours.get(n, ("", 0)), *theirs.get(n, ("", 0))


def fragments(sides: tuple[Side, Side], ranges: list[tuple[str, int, str, int]]) -> list[Fragment | None]:
    """The fragment of each range; None if the tokens of either tokenizer don't spell their text."""
    a, b = sides
    ours, theirs = ([_UNITS.split(r[side]) for r in ranges] for side in (0, 2))
    found = []
    for (a_text, a_start, b_text, b_start), a_ids, b_ids in zip(ranges, a.ids(ours), b.ids(theirs)):
        if not (a.spells(a_ids.tolist(), a_text.encode()) and b.spells(b_ids.tolist(), b_text.encode())):
            found.append(None)
            continue
        a_ends, b_ends = a_start + np.cumsum(a.sizes[a_ids]), b_start + np.cumsum(b.sizes[b_ids])
        found.append(Fragment(a_ids, a_ends, b_ids, b_ends, a_ends[np.isin(a_ends, b_ends, assume_unique=True)]))
    return found


def _tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Summary(NamedTuple):
    """What stretches of text add to the documents that hold them, each stretch closed at both ends."""
    counts: np.ndarray  # columns: tokens of both tokenizers, groups
    groups: list[str]
    sizes: np.ndarray  # distinct links of each stretch
    links: np.ndarray  # a << _ID | b for linked ids, stretch by stretch
    times: np.ndarray


class Summarizer:
    """Turns fragments into summaries; one lives in each Python worker."""

    def __init__(self, sides: tuple[Side, Side]):
        # Each id as text with what follows it: another id of its group, or the end of its side.
        self.written = [np.array([f"{i}{mark}" for mark in (",", end) for i in range(len(side.octets))], object)
                        for side, end in zip(sides, "|;")]

    def __call__(self, fragment: Fragment, bounds: np.ndarray) -> Summary:
        """Summaries of the stretches that end at `bounds`, all of them common ends."""
        cuts, stretches = fragment.cuts, np.searchsorted(bounds, fragment.cuts)
        sides, written = [], []
        for ids, ends, names in zip(fragment[:4:2], fragment[1:4:2], self.written):
            group = np.searchsorted(cuts, ends)
            written.append((group, names[ids + np.isin(ends, cuts, assume_unique=True) * (len(names) // 2)]))
            # Equal ids of a group count together, so a long group of few different tokens has few links.
            sides.append(_tally(group << _ID | ids, np.ones(len(ids), np.int64)))
        (a_group, a_text), (b_group, b_text) = written
        text = np.empty(len(a_text) + len(b_text), object)
        text[np.arange(len(a_text)) + np.searchsorted(b_group, a_group)] = a_text
        at_b = np.arange(len(b_text)) + np.searchsorted(a_group, b_group, "right")
        text[at_b] = b_text
        last = np.searchsorted(fragment.b_ends, bounds)
        text[at_b[last]] = [name[:-1] + "\n" for name in b_text[last]]
        (a, a_times), (b, b_times) = sides
        starts = np.searchsorted(b, a >> _ID << _ID)
        sizes = np.searchsorted(b, (a >> _ID) + 1 << _ID) - starts
        other = _spread(starts, sizes)
        keys = np.repeat(stretches[a >> _ID] << 2 * _ID | (a & _MASK) << _ID, sizes) | b[other] & _MASK
        links, times = _tally(keys, np.repeat(a_times, sizes) * b_times[other])
        counts = [np.bincount(np.searchsorted(bounds, ends), minlength=len(bounds)) for ends in (fragment.a_ends, fragment.b_ends, cuts)]
        return Summary(np.stack(counts, axis=1), "".join(text.tolist()).split("\n")[:-1],
                       np.bincount(links >> 2 * _ID, minlength=len(bounds)), links & (1 << 2 * _ID) - 1, times)


def _documents(doc_ids: pa.Array, found: Summary, block: int) -> pa.RecordBatch:
    """A row for each document from its summary."""
    ends = pa.array(np.cumsum([0, *found.sizes]), pa.int32())
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_ids, "block": np.full(len(doc_ids), block),
        **{name: found.counts[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups"))},
        "n_links": np.diff(np.concatenate([[0], np.cumsum(found.times)])[ends.to_numpy()]), "groups": pa.array(found.groups, pa.string()),
        "link_a": pa.ListArray.from_arrays(ends, (found.links >> _ID).astype(np.int32)),
        "link_b": pa.ListArray.from_arrays(ends, (found.links & _MASK).astype(np.int32)),
        "link_n": pa.ListArray.from_arrays(ends, found.times)})


class Units:
    """Aligns each distinct unit once and remembers what it adds to a text; forgets all units if they are too many."""

    def __init__(self, sides: tuple[Side, Side], summarize: Summarizer):
        self.sides, self.summarize = sides, summarize
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.texts, self.spelled = [], np.empty(0, bool)
        self.counts, self.ends = np.empty((0, 3), np.int64), np.zeros(1, np.int64)
        self.links, self.times = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, units: list[str]) -> None:
        octets = [unit.encode() for unit in units]
        tokens = [side.encode(units) for side in self.sides]
        good = np.array([all(side.spells(ids, unit) for side, ids in zip(self.sides, both)) for *both, unit in zip(*tokens, octets)])
        bounds = np.cumsum([len(unit) for unit, fits in zip(octets, good) if fits])
        flat = [np.fromiter(chain.from_iterable(ids for ids, fits in zip(found, good) if fits), np.int64) for found in tokens]
        ends = [np.cumsum(side.sizes[ids]) for side, ids in zip(self.sides, flat)]
        cuts = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
        found = self.summarize(Fragment(flat[0], ends[0], flat[1], ends[1], cuts), bounds)
        order = [*np.flatnonzero(good), *np.flatnonzero(~good)]
        missing = len(units) - len(bounds)
        self.places.update((units[i], len(self.texts) + n) for n, i in enumerate(order))
        self.texts += [*found.groups, *[""] * missing]
        self.spelled = np.concatenate([self.spelled, good[order]])
        self.counts = np.concatenate([self.counts, found.counts, np.zeros((missing, 3), np.int64)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*found.sizes, *[0] * missing])])
        self.links, self.times = np.concatenate([self.links, found.links]), np.concatenate([self.times, found.times])

    def documents(self, texts: list[str]) -> Summary:
        split = [_UNITS.split(text) if text else [] for text in texts]
        if len(self.places) > _REMEMBERED:
            self.forget()
        if new := list(set(chain.from_iterable(split)) - self.places.keys()):
            self.learn(new)
        sizes = np.fromiter(map(len, split), np.int64)
        place, doc = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64), np.repeat(np.arange(len(split)), sizes)
        wrong = np.bincount(doc, ~self.spelled[place], len(split)) > 0
        place, sizes, doc = place[~wrong[doc]], np.where(wrong, 0, sizes), doc[~wrong[doc]]
        ends = np.cumsum([0, *sizes])
        counts = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(self.counts[place], axis=0)])[ends]
        written = [self.texts[i] for i in place.tolist()]
        held = self.ends[place + 1] - self.ends[place]
        at = _spread(self.ends[place], held)
        links, times = _tally(np.repeat(doc, held) << 2 * _ID | self.links[at], self.times[at])
        return Summary(np.diff(counts, axis=0), [";".join(written[a:b]) for a, b in zip(ends[:-1], ends[1:])],
                       np.bincount(links >> 2 * _ID, minlength=len(split)), links & (1 << 2 * _ID) - 1, times)


@lru_cache(1)
def _units(paths: tuple[str, str]) -> Units:
    return Units(_sides(*paths), _summarizer(paths))


@lru_cache(1)
def _summarizer(paths: tuple[str, str]) -> Summarizer:
    return Summarizer(_sides(*paths))


def _short(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    number, links = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        done = 0
        for texts in by_size(batch.column("text"), _CHARS):
            found = _units(paths).documents([f" {text}" if text else "" for text in texts])
            links += len(found.links)
            if links > _BLOCK:
                number, links = number + 1, len(found.links)
            yield _documents(batch.column("doc_id").slice(done, len(texts)), found, number << 1)
            done += len(texts)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Long documents in byte ranges, a document at a time."""
    row = TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            parts = list(_ranges(f" {text.as_py()}"))
            a, a_at, b, b_at = zip(*parts)
            yield pa.RecordBatch.from_pydict({
                "row": np.full(len(parts), row), "part": np.arange(len(parts), dtype=np.int32),
                "doc_id": pa.array([doc_id] * len(parts), pa.int64()), "a": a, "a_at": a_at, "b": b, "b_at": b_at})
            row += 1


def _table(keys: dict, found: list[Fragment | None]) -> dict:
    return keys | {name: pa.array([None if f is None else f[i].astype(np.int32) for f in found], pa.list_(pa.int32()))
                   for i, name in enumerate(Fragment._fields)}


def _read(columns: dict[str, pa.Array]) -> list[Fragment | None]:
    rows = zip(*(columns[name] for name in Fragment._fields))
    return [Fragment(*(value.values.to_numpy().astype(np.int64) for value in row)) if row[0].is_valid else None for row in rows]


def _tokenized(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):  # one range at a time
            row = batch.slice(i, 1)
            ranges = list(zip(*(row.column(name).to_pylist() for name in ("a", "a_at", "b", "b_at"))))
            keys = {name: row.column(name) for name in ("row", "part", "doc_id")}
            yield pa.RecordBatch.from_pydict(_table(keys, fragments(_sides(*paths), ranges)))
    for side in _sides(*paths):
        side.forget()


def _composed(rows: pa.Table) -> tuple[dict, Fragment | None]:
    """The keys and the one fragment of neighbouring ones; none if any is missing."""
    rows = rows.sort_by("part").combine_chunks()
    found = _read({name: rows[name].chunk(0) for name in Fragment._fields})
    whole = None if None in [f and 1 for f in found] else reduce(Fragment.__add__, found)
    first = rows.slice(0, 1)
    return {"row": first["row"], "part": pa.array([first["part"][0].as_py() // FAN], pa.int32()), "doc_id": first["doc_id"]}, whole


def _compose(rows: pa.Table) -> pa.Table:
    keys, whole = _composed(rows)
    return pa.table(_table(keys, [whole]))


def _long(rows: pa.Table, paths: tuple[str, str]) -> pa.Table:
    """A long document from its last fragments. Its links are looked up on their own."""
    keys, whole = _composed(rows)
    nothing = Summary(np.zeros((1, 3), np.int64), [""], np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    found = _summarizer(paths)(whole, whole.cuts[-1:]) if whole else nothing
    return pa.Table.from_batches([_documents(keys["doc_id"].combine_chunks(), found, keys["row"][0].as_py() << 1 | 1)])


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of two tokenizers in every text, which both read with a blank before it.

    `byte_level` names a byte-level BPE file and `pieces` a sentencepiece model, which each executor reads. Returned are
    `doc_id`, how many tokens each has (`n_a`, `n_b`), their `groups`, written as `a1,a2|b1;a3|b2,b3` by id, how many there
    are (`n_groups`), how many pairs of tokens share one (`n_links`), and those pairs by id (`link_a`, `link_b`, with `link_n` occurrences); `block` numbers neighbouring
    documents. Null and empty texts have no tokens. Nor have texts that either tokenizer's tokens don't spell byte by
    byte. Repeated rows are returned as often as they come, and rows without an id too.
    """
    docs, paths = docs.select(F.col("doc_id").cast("long"), "text"), (byte_level, pieces)
    size = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(size <= RANGE).mapInArrow(lambda batches: _short(batches, paths), _ALIGNED)
    ranges = docs.where(size > RANGE).mapInArrow(
        _cut, "row bigint, part int, doc_id bigint, a string, a_at bigint, b string, b_at bigint")
    parts = saved(ranges.repartition("row", "part").mapInArrow(lambda batches: _tokenized(batches, paths), _FRAGMENT), "fragments")
    last = parts.agg(F.max("part")).first()[0] or 0
    while last >= FAN:
        parts, last = parts.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(_compose, _FRAGMENT), last // FAN
    # Composed and summed up by one function, so that no task needs two Python workers.
    return short.unionByName(parts.groupBy("row").applyInArrow(lambda rows: _long(rows, paths), _ALIGNED))


def with_counts(aligned: DataFrame) -> DataFrame:
    """Set each document's links beside those of all others: adds `n_best` and `count_sum`, drops the links.

    An id pair's count is the number of documents that link it. `count_sum` adds it up over a document's links, and
    `n_best` counts the links that no other pair with the same first id surpasses, ties included. `aligned` is read three
    times, so it should be a stored table. Documents look the counts up by block: each pair of a block is asked for once.
    """
    pair = F.explode(F.arrays_zip("link_a", "link_b")).alias("pair")
    asked = saved(aligned.select("block", pair).groupBy("block", "pair.link_a", "pair.link_b").agg(F.count("*").alias("n")), "links")
    counts = asked.groupBy("link_a", "link_b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("link_a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "link_a").select("link_a", "link_b", "count", (F.col("count") == F.col("highest")).alias("best"))
    table = asked.drop("n").join(known, ["link_a", "link_b"])
    kept = [name for name in aligned.columns if name not in ("block", "link_a", "link_b", "link_n")]
    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def look_up(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        a, b, count, best = (pairs[name].to_numpy() for name in ("link_a", "link_b", "count", "best"))
        keys = a.astype(np.int64) << 32 | b
        order = np.argsort(keys)
        own = [rows[name].combine_chunks() for name in ("link_a", "link_b", "link_n")]
        mine_a, mine_b, n = (values.flatten().to_numpy() for values in own)
        place = order[np.searchsorted(keys, mine_a.astype(np.int64) << 32 | mine_b, sorter=order)] if len(keys) else mine_a
        ends = np.cumsum([0, *own[0].value_lengths().to_pylist()])
        for name, values in (("n_best", n * best[place]), ("count_sum", n * count[place])):
            sums = np.concatenate([[0], np.cumsum(values)])
            rows = rows.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]], pa.int64()))
        return rows.select(schema.names)

    return aligned.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(look_up, schema)
