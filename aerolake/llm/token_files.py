"""Token ids as files of bit-packed blocks, in document order.

Each file is a Parquet file whose rows are blocks of whole documents: `part` and `block` give the order, `before`
the ids that come earlier in the part, `doc_ids` the documents, `ends` where each one ends among the block's ids,
and `words` the ids themselves in little-endian 64-bit words. The low four bits of a word select how many ids it
holds and how wide they are; the widest layout, a single id of 60 bits, is the escape for ids that fit no other.
Every 256 ids begin a new word, and `offsets` counts the words before each such run. Runs are thus packed and read
side by side as arrays, not id by id.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from aerolake.llm.common import running_totals, small_side
from aerolake.llm.pieces import PieceIds, by_size, gather, lists

#: Ids in a word by selector, and the bits of each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: Ids that are packed on their own.
RUN = 256
#: What may follow a word without a blank; the first stands for nothing.
MARKS = ["", ".", ","]
#: Words whose letters have one lower-case form each and can't merge with the next one.
LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_BLOCK = "part int, block int, before bigint, doc_ids array<bigint>, ends array<int>, offsets array<int>, words binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Ids of at most 60 bits as words, and the number of words before each run of ids.

    Each word takes as many of the next ids as one layout can hold; past the end of a run come zeros.
    """
    runs = -(-len(ids) // RUN)
    padded = np.zeros((runs, RUN + COUNTS[0]), np.uint64)
    full = np.zeros(runs * RUN, np.uint64)
    full[:len(ids)] = ids
    padded[:, :RUN] = full.reshape(runs, RUN)
    choice = np.full(padded.shape, len(COUNTS) - 1)
    for selector in range(len(COUNTS) - 2, -1, -1):
        fits, reach = padded >> np.uint64(WIDTHS[selector]) == 0, 1  # whether the next `reach` ids are all narrow enough
        while reach < COUNTS[selector]:
            step = min(reach, COUNTS[selector] - reach)
            fits[:, :-step] &= fits[:, step:]
            reach += step
        choice[fits] = selector
    begins, run, here = np.zeros(padded.shape, bool), np.arange(runs), np.zeros(runs, np.int64)
    while len(run):
        begins[run, here] = True
        here = here + COUNTS[choice[run, here]]
        run, here = run[here < RUN], here[here < RUN]
    starts, selectors, padded = np.flatnonzero(begins), choice[begins], padded.reshape(-1)
    words = selectors.astype("<u8")
    for selector in np.unique(selectors):
        chosen = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector]):
            words[chosen] |= padded[starts[chosen] + k] << np.uint64(4 + k * WIDTHS[selector])
    sizes = begins.sum(axis=1)
    return (np.cumsum(sizes) - sizes).astype(np.int32), words.tobytes()


def unpack(offsets: np.ndarray, words: bytes, n: int) -> np.ndarray:
    """The first n ids of packed words."""
    words = np.frombuffer(words, "<u8")
    selectors = (words & np.uint64(15)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    own = np.repeat(np.arange(len(offsets)), np.diff([*offsets, len(words)]))
    starts = before - before[offsets][own] + own * RUN
    ids = np.zeros(len(offsets) * RUN + COUNTS[0], np.uint64)
    for k in range(COUNTS[0]):  # a run's ids come after the zeros that end the run before it
        chosen = np.flatnonzero((COUNTS[selectors] > k) & (starts + k < (own + 1) * RUN))
        width = WIDTHS[selectors[chosen]].astype(np.uint64)
        ids[starts[chosen] + k] = words[chosen] >> (np.uint64(4) + np.uint64(k) * width) & (np.uint64(1) << width) - np.uint64(1)
    return ids[:n]


def _words(run: str) -> int:
    """How many words the tokenizer makes of a run of characters, if it is a plain word, perhaps with a mark; else 0."""
    stem = run[:-1] if run[-1] in ".," else run
    plain = stem.isalpha() and (stem.isascii() or stem.lower().isalpha() and unicodedata.is_normalized("NFC", stem))
    return plain and 1 + (stem is not run)


class WordEncoder:
    """Ids of texts by a tokenizer file whose tokens never reach across white space.

    Each distinct run of other characters is encoded once and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Nothing that the tokenizer does before it looks for tokens changes lower-case ASCII words.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.known = PieceIds()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _add_joined(self, tokenizer: Tokenizer, runs: dict[str, int]) -> bool:
        """Encode runs with so many words each as one text, cut again after the tokens that end words."""
        joined = tokenizer.encode_batch_fast([" ".join(runs)], add_special_tokens=False)  # without offsets
        ids = np.array(joined[0].ids, np.int64)
        cuts, words = np.flatnonzero(self.ends[ids]) + 1, np.cumsum([0, *runs.values()])
        if len(cuts) != words[-1]:
            return False
        self.known.add(list(runs), np.diff(np.concatenate([[0], cuts])[words]), ids)
        return True

    def _learn(self, runs: set[str]) -> None:
        """Remember new runs. Words go through the tokenizer as one text; only other runs go one by one."""
        plain = {run: 1 for run in runs if run.isascii() and run.isalpha()}
        if self._add_joined(self.words, plain):
            runs = runs - plain.keys()
        accented = {run: n for run in runs if run and not run.isascii() and (n := _words(run))}
        if self._add_joined(self.tokenizer, accented):
            runs = runs - accented.keys()
        rest = list(runs)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        self.known.add(rest, list(map(len, found)), list(chain.from_iterable(found)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Latin words are looked up in lower case and apart from a mark that follows them."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        runs = coded.dictionary
        mark = sum(pc.ends_with(runs, m).to_numpy(zero_copy_only=False) * i for i, m in enumerate(MARKS) if m)
        stems = pc.if_else(pa.array(mark > 0), pc.utf8_slice_codeunits(runs, 0, -1), runs)
        plain = pc.match_substring_regex(stems, LATIN_WORD)
        pieces = pc.if_else(plain, pc.utf8_lower(stems), runs).dictionary_encode()
        names = [*MARKS, *pieces.dictionary.to_numpy(zero_copy_only=False).tolist()]
        self._learn(self.known.missing([names]))
        marks, place = np.split(self.known.find(names, len(names)), [len(MARKS)])
        pairs = np.stack([place[pieces.indices.to_numpy()], marks[mark * plain.to_numpy(zero_copy_only=False)]], axis=1)
        ids, ends = gather(self.known.ids, self.known.ends, pairs.reshape(-1))
        ids, ends = gather(ids, ends[::2], coded.indices.to_numpy())
        cuts = ends[split.offsets.to_numpy()]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, before, block = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        done = 0
        for texts in by_size(batch.column("text")):
            doc_ids = batch.column("doc_id").slice(done, len(texts))
            done += len(texts)
            ids = list(chain.from_iterable((x, [end_id]) for x in _encoder(path).encode(texts)))
            ends = np.cumsum(list(map(len, ids)))[1::2]
            offsets, words = pack(np.concatenate(ids))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "before": pa.array([before], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), doc_ids.cast(pa.int64())),
                "ends": lists([ends.astype(np.int32)]), "offsets": lists([offsets]), "words": pa.array([words], pa.binary())})
            before, block = before + int(ends[-1]), block + 1


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of every text, each followed by `end_id`, to a new folder in ascending `doc_id` order.

    Null texts count as empty. Rows without an id come first; repeated rows are written as often as they come.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _blocks(batches, tokenizer, end_id), _BLOCK).write.parquet(folder)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Each block's document ids, the ids before each document, where documents begin and end, and the token ids."""
    for batch in batches:
        for first, doc_ids, ends, offsets, words in zip(*batch.columns, strict=True):
            cuts = np.concatenate([[0], ends.values.to_numpy()])
            ids = unpack(offsets.values.to_numpy(), words.as_py(), cuts[-1])
            yield doc_ids.values, pa.array(cuts[:-1] + first.as_py(), pa.int64()), cuts, ids


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, starts, cuts, ids in _decoded(batches):
        yield pa.RecordBatch.from_pydict({
            "doc_id": doc_ids, "start": starts, "ids": pa.ListArray.from_arrays(cuts.astype(np.int32), ids.astype(np.int32))})


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, starts, cuts, ids in _decoded(batches):
        content = memoryview(ids.astype("<u4")).cast("B")
        sums = [zlib.crc32(content[4 * a:4 * b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_pydict({
            "doc_id": doc_ids, "start": starts, "n_ids": pa.array(np.diff(cuts), pa.int64()), "crc32": pa.array(sums, pa.int64())})


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of a folder, each with the number of ids in all blocks before it."""
    blocks = spark.read.schema(_BLOCK).parquet(folder)
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("ids"))
    starts = running_totals(sizes, [], "part", ["ids"], 4096).select("part", F.col("before_ids").alias("earlier"))
    return blocks.join(small_side(starts), "part").select(F.col("before") + F.col("earlier"), "doc_ids", "ends", "offsets", "words")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """`(doc_id, start, ids)` of each document in a folder: `start` counts the ids of all documents before it."""
    return _placed(spark, folder).mapInArrow(_documents, "doc_id bigint, start bigint, ids array<int>")


def checksums(spark: SparkSession, folder: str) -> DataFrame:
    """`(doc_id, start, n_ids, crc32)` of each document in a folder, to compare copies without moving their ids.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    return _placed(spark, folder).mapInArrow(_checksums, "doc_id bigint, start bigint, n_ids bigint, crc32 bigint")
