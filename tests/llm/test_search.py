"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from aerolake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c.group().lower(), term) for term in TERM.findall(text or "")]


def _ranking(docs, queries, k):
    docs = [(i, Counter(_terms(text))) for i, text in docs]
    n, length = sum(bool(d) for _, d in docs), sum(sum(d.values()) for _, d in docs)
    df = Counter(term for _, d in docs for term in d)
    for item, text in set(queries):
        scores = []
        for i, d in docs:
            norm = 10 + 90 * sum(d.values()) * n // max(length, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 8 * norm))
                                for t in set(_terms(text)) if d[t]), i))
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k]))


def test_search_equals_scoring_all(spark):
    rng = random.Random(2)
    words = ["Ash", "elm", "OAK", "fir", "ñandú", "Ñandú", "x1", "the", "the", "the", "the"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "elm " * 500), (304, docs[5][1]), (305, docs[5][1]), (None, "elm fir")]
    queries = [(1, "the elm-oak"), (2, "ÑANDÚ ñandú"), (3, "the"), (4, None), (5, "nowhere"), (6, " ".join(words)), (6, " ".join(words))]
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", search.F.lit(1)).repartition(5),
                          spark.createDataFrame(queries, "item_id int, text string"), 4)
    assert sorted(map(tuple, found.collect())) == sorted(_ranking(docs, queries, 4))


def test_blocks_of_queries(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "ash elm"), (2, "elm oak")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "ash"), ("b", "elm"), ("c", "oak ash")], "item_id string, text string")
    whole = sorted(map(tuple, search.search(docs, queries).collect()))
    monkeypatch.setattr(search, "QUERY_CHARS", 1)
    assert sorted(map(tuple, search.search(docs, queries).collect())) == whole
    assert search.search(docs.limit(0), queries).count() == search.search(docs, queries.limit(0)).count() == 0


def test_search_stops_early():
    """The best document leads both lists, so few of the others are looked at."""
    n = 10_000
    docs, terms = np.tile(np.arange(n), 2), np.repeat([0, 1], n)
    impacts = np.tile(n - np.arange(n), 2)
    lists = search.ImpactLists(np.arange(n), docs, terms, impacts)
    looked_up = []
    lists.position = type("Counted", (), {"__getitem__": lambda self, at, held=lists.position: (looked_up.append(len(at)), held[at])[1]})()
    ids, scores = lists.best(np.array([0, 1]), 3, 1)
    assert ids.tolist() == [0, 1, 2] and scores.tolist() == [2 * n, 2 * n - 2, 2 * n - 4]
    assert sum(looked_up) < 100
