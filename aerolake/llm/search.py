"""Ranked lexical search: the best documents for each query, found by the Best Position Algorithm.

Each term of a query has an impact list: the documents that hold it, by what it adds to their scores, highest first.
The search reads the next unread entry of every list and looks the documents up in the other lists at once, so
positions far down a list also become known. What counts is each list's best position, up to which all entries are
known: a document not met yet lies behind the best position of every list and scores at most the sum of the impacts
there. That sum falls faster than with the positions last read. The search ends once it is strictly below the k-th
score, so equal scores, which go to the smaller id, are never lost.

Documents are searched in parts of bounded size, each with its own impact lists, and the parts' best merge in the end.
Every part starts from the k-th score of the parts before it in its task. Only terms of the queries are ever listed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import saved

#: What ranks of equal words: saturation and length weight of the score, in whole numbers.
BASE, LENGTH, SATURATION = 100, 90, 8
#: Characters of queries that are answered at once.
QUERY_CHARS = 1 << 22
#: Entries of impact lists that a task holds at once, and bytes of text that it splits at once.
_ENTRIES, _BYTES = 1 << 21, 1 << 20
#: Entries read from each list between two looks at the threshold.
_STEP = 16
#: Upper case to lower; all other ASCII characters but digits and letters separate terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in parts of bounded size."""
    octets = (text or "").encode("utf-8", "surrogatepass").translate(_TERMS)
    start = 0
    while start < len(octets):
        end = octets.find(b" ", start + _BYTES)
        end = len(octets) if end < 0 else end
        yield octets[start:end].split()
        start = end


def _entries(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document: how many terms it has, and which query terms, how often each."""
    for batch in batches:
        lengths, ends, found, times = [], [0], [], []
        for text in batch.column("text"):
            counts, n = Counter(), 0
            for part in terms(text.as_py()):
                n += len(part)
                counts.update(map(numbers.get, part))
            del counts[None]
            lengths.append(n)
            found.extend(counts.keys())
            times.extend(counts.values())
            ends.append(len(found))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int64()))],
            ["doc_id", "n_terms", "terms", "times"])


class ImpactLists:
    """The impact lists of a part of the documents, with direct access to each document's entries."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.doc_ids = doc_ids
        by_doc = np.lexsort((docs, terms))
        self.docs, self.terms, self.impacts = docs[by_doc], terms[by_doc], impacts[by_doc]
        self.ranked = np.lexsort((-self.impacts, self.terms))  # places in the lists, highest impact first
        self.position = np.empty(len(docs), np.int64)
        self.position[self.ranked] = np.arange(len(docs))

    def best(self, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents, leaving out those below `floor`."""
        starts, ends = np.searchsorted(self.terms, query), np.searchsorted(self.terms, query, "right")
        starts, ends = starts[starts < ends], ends[starts < ends]
        known = [np.zeros(end - start, bool) for start, end in zip(starts, ends)]
        at = starts.copy()  # the first entry of each list that is not known
        met, ids, scores = np.zeros(len(self.doc_ids), bool), np.empty(0, np.int64), np.empty(0, np.int64)
        step = _STEP
        while True:
            ahead = at < ends
            limit = int(self.impacts[self.ranked[at[ahead]]].sum())
            if not ahead.any() or limit < floor:
                return ids[scores > 0], scores[scores > 0]
            new = np.unique(np.concatenate([self.docs[self.ranked[a:min(a + step, e)]] for a, e in zip(at, ends)]))
            new = new[~met[new]]
            met[new] = True
            total = np.zeros(len(new), np.int64)
            for i, (start, end) in enumerate(zip(starts, ends)):  # direct access to the documents in every list
                place = np.minimum(np.searchsorted(self.docs[start:end], new), end - start - 1) + start
                there = self.docs[place] == new
                total[there] += self.impacts[place[there]]
                known[i][self.position[place[there]] - start] = True
                rest = known[i][at[i] - start:]
                at[i] = end if rest.all() else at[i] + int(rest.argmin())
            ids, scores = np.concatenate([ids, self.doc_ids[new]]), np.concatenate([scores, total])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            if len(ids) == k:
                floor = max(floor, int(scores[-1]))
            step *= 2


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, mean: tuple[int, int],
            k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of each query among those of a task."""
    documents, length = mean
    top = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def search(part: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(part).combine_chunks()
        doc_ids, n = table["doc_id"].to_numpy(), table["n_terms"].to_numpy()
        docs = np.repeat(np.arange(len(n)), np.diff(table["terms"].chunk(0).offsets.to_numpy()))
        found, times = table["terms"].chunk(0).flatten().to_numpy(), table["times"].chunk(0).flatten().to_numpy()
        norm = BASE - LENGTH + LENGTH * n * documents // length
        impacts = weights[found] * (1_000_000_000 * times // (1000 * times + SATURATION * norm[docs]))
        lists = ImpactLists(doc_ids, docs, found, impacts)
        for i, query in enumerate(queries):
            ids, scores = top[i]
            more, added = lists.best(query, k, int(scores[-1]) if len(ids) == k else 1)
            ids, scores = np.concatenate([ids, more]), np.concatenate([scores, added])
            first = np.lexsort((ids, -scores))[:k]
            top[i] = ids[first], scores[first]

    part, size = [], 0
    for batch in batches:
        some = pc.greater(pc.list_value_length(batch.column("terms")), 0)
        held = batch.filter(pc.and_(some, batch.column("doc_id").is_valid()))
        if held.num_rows:
            part.append(held)
            size += len(held.column("terms").flatten())
        if size >= _ENTRIES:
            search(part)
            part, size = [], 0
    if part:
        search(part)
    sizes = [len(ids) for ids, _ in top]
    yield pa.RecordBatch.from_pydict({
        "query": np.repeat(np.arange(len(queries), dtype=np.int32), sizes),
        "doc_id": np.concatenate([ids for ids, _ in top]), "score": np.concatenate([scores for _, scores in top])})


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[list[bytes]]]]:
    """The ids of the queries and their distinct terms, a bounded number of characters at a time."""
    ids, found, size = [], [], 0
    for query, text in queries.where("text is not null").distinct().toLocalIterator():
        ids.append(query)
        found.append(sorted({term for part in terms(text) for term in part}))
        size += len(text)
        if size >= QUERY_CHARS:
            yield ids, found
            ids, found, size = [], [], 0
    if ids:
        yield ids, found


def _weight(documents: int, holding: int) -> int:
    """Terms weigh more the fewer documents hold them."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """`(item_id, rank, doc_id, score)`: the k best documents for each row of `queries`, best first.

    `queries` has columns `item_id` and `text`, `docs` has `doc_id` and `text`. Fewer than k documents are returned if
    fewer score above 0; equal scores rank by ascending `doc_id`. Null and empty texts have no terms, neither find anything
    nor are found. Repeated queries count once, repeated documents as often as they come. Documents without an id count in
    the statistics but are not returned. The queries pass through in blocks; each block reads the documents once.
    """
    spark, queries = docs.sparkSession, queries.select("item_id", "text")
    item = queries.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {item}, rank int, doc_id bigint, score bigint")
    for ids, found in _blocks(queries):
        numbers = {term: i for i, term in enumerate(sorted({term for query in found for term in query}))}
        entries = saved(docs.select("doc_id", "text").mapInArrow(
            lambda batches, numbers=numbers: _entries(batches, numbers),
            "doc_id bigint, n_terms bigint, terms array<int>, times array<bigint>"), "query-terms")
        documents, length = entries.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(len(numbers), np.int64)
        for term, n in entries.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = _weight(documents, n)
        wanted = [np.array([numbers[term] for term in query], np.int32) for query in found]
        best = entries.mapInArrow(lambda batches, a=wanted, b=weights, c=(documents, length): _search(batches, a, b, c, k),
                                  "query int, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {item}")
        top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        results = results.unionByName(saved(top.select(*results.columns), "found"))
    return results
