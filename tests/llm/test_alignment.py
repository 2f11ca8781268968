"""Alignment of two tokenizers against plain loops over their libraries' tokens."""

import operator
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerolake.llm import alignment
from aerolake.llm.common import saved

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up texts with odd blanks, marks, scripts and a character that no piece spells.
ODD = [None, "", " ", "one two, three", "  a  b\n\n  c\n \n d ", "x\t y\x1c z !\x1c", "中文。日本語、テキスト " * 20, "▁x", "<|endoftext|> hi",
       "ababab" * 40, "1234 567", "\n\nfoo\n", "é é́ ﬁ", "a\x00 b", "'s 'SS it's", "👩‍👩‍👧‍👦 x", "one two, three"]


@pytest.fixture(scope="module")
def libraries():
    byte_level = Tokenizer.from_file(BYTES)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=PIECES)


def _groups(libraries, text):
    """Cut both token lists wherever they have spelled equally many bytes."""
    if not text or "▁" in text:
        return []
    byte_level, pieces = libraries
    sides = alignment._sides(BYTES, PIECES)
    lists = [byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)]
    groups, group, done = [], ([], []), [0, 0]
    while any(lists):
        side = 0 if lists[0] and done[0] <= done[1] else 1
        token = lists[side].pop(0)
        group[side].append(token)
        done[side] += len(sides[side].octets[token])
        if done[0] == done[1]:
            groups.append(group)
            group = ([], [])
    return groups


def test_alignment_equals_plain_loops(spark, libraries):
    rng = random.Random(5)
    long = " ".join(rng.choice(["ash,", "(elm)", "oak.", "fir"]) for _ in range(40_000))  # made up, in several ranges
    texts = [*ODD, long]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, row int")
    aligned = saved(alignment.align(docs, BYTES, PIECES), "aligned")
    expected = {i: _groups(libraries, t) for i, t in enumerate(texts)}
    for row in aligned.collect():
        groups = expected[row.doc_id]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
    links = {i: [(a, b) for g in found for a in g[0] for b in g[1]] for i, found in expected.items()}
    count = Counter(pair for found in links.values() for pair in set(found))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for row in alignment.with_counts(aligned).collect():
        found = links[row.doc_id]
        assert row.n_links == len(found)
        assert row.count_sum == sum(count[pair] for pair in found)
        assert row.n_best == sum(count[pair] == highest[pair[0]] for pair in found)


def test_fragments_compose_in_any_order(monkeypatch):
    monkeypatch.setattr(alignment, "RANGE", 7)
    sides, rng = alignment._sides(BYTES, PIECES), random.Random(3)
    for text in filter(None, ODD):
        whole = alignment.fragments(sides, [(text, 0, text, 0)])[0]
        parts = alignment.fragments(sides, list(alignment._ranges(text)))
        if whole is None:
            assert None in [p and 1 for p in parts]
            continue
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [operator.add(*parts[i:i + 2])]
        assert [x.tolist() for x in parts[0]] == [x.tolist() for x in whole]


def test_empty_table(spark):
    aligned = saved(alignment.align(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES), "aligned")
    assert alignment.with_counts(aligned).count() == 0
