"""SimHash groups against a brute-force search of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from aerolake.llm import simhash
from aerolake.llm.components import components

SCHEMA = "doc_id long, text string, lang string, fp string"


def _plain_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute(prints):
    """Smallest id that each id reaches over links of at most three bits."""
    root = {d: d for d, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(prints):
        for b, y in prints[i + 1:]:
            if (x ^ y).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in root}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "tie tie tie tie"]
    for _ in range(40):  # made-up texts with copies that differ in a few words
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 300]))]
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows = [(i * 7, t, "en", "clash") for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [(d, _plain_fingerprint(t)) for d, t, _, _ in rows]
    assert {r.doc_id: r.fp % 2**64 for r in found} == dict(prints)
    assert {r.doc_id: r.component_id for r in found} == _brute(prints)


def test_links_at_every_distance(spark):
    rng = random.Random(6)
    prints = []
    for i in range(60):  # chains whose members differ from the one before in one to five bits
        x = rng.getrandbits(64)
        for k in range(5):
            prints.append((i * 10 + k, x))
            for b in rng.sample(range(64), 1 + (i + k) % 5):
                x ^= 1 << b
    signed = [(x - 2**64 if x >> 63 else x, d) for d, x in prints]
    nodes = spark.createDataFrame(signed, "fp long, node long")
    found = {r.u: r.v for r in components(simhash._links(simhash._screened(nodes))).collect()}
    assert {d: found.get(d, d) for d, _ in prints} == _brute(prints)


def test_one_per_group_keeps_columns_and_rows_without_id(spark):
    rows = [(1, "same text here now", "en", "a"), (2, "same text here now", "de", "b"), (3, "other words stand here", None, None),
            (3, "other words stand here", None, None), (None, "same text here now", "en", "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(None, 5)]
    found = components(spark.createDataFrame(links, "u long, v long"))
    assert {(r.u, r.v) for r in found.collect()} == {(i, 0) for i in range(1, 201)} | {(i, 1000) for i in range(1001, 1100)}
    assert components(found.where(F.lit(False))).count() == 0
