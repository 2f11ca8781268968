"""The quality model against a plain Kneser-Ney model, and benchmark look-up on made-up questions."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import decontaminate, quality

DOCS = "doc_id long, text string, lang string, block string, n long"


def _plain_costs(texts):
    """Probability of a character after the three before it, computed level by level from dictionaries."""
    levels = {4: Counter("".join(t)[i:i + 4] for t in (["\n\n\n", x] for x in texts) for i in range(len("".join(t)) - 3))}
    for k in (3, 2, 1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])
    off, after = {}, {}
    for k, counts in levels.items():
        n = [sum(1 for c in counts.values() if c == i) for i in (1, 2, 3, 4)]
        off[k] = [0.5, 1.0, 1.5]
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            off[k] = [min(i + 0.95, max(0.05, i + 1 - (i + 2) * y * n[i + 1] / n[i])) for i in range(3)]
        after[k] = defaultdict(lambda: [0, 0.0])
        for g, c in counts.items():
            after[k][g[:-1]][0] += c
            after[k][g[:-1]][1] += off[k][min(c, 3) - 1]

    def p(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        k, lower = len(gram), p(gram[1:])
        total, rest = after[k].get(gram[:-1], (0, 0.0))
        if not total:
            return lower
        c = levels[k].get(gram, 0)
        return (c - off[k][min(c, 3) - 1] if c else 0) / total + rest / total * lower

    return p


def _number(gram):
    value = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(gram))
    return value - 2**64 if value >> 63 else value


def test_costs_equal_plain_model(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("aaabbcde é") for _ in range(rng.randrange(200))) for _ in range(30)]
    asked = {"".join(rng.choice("abcde éxz\n") for _ in range(4)) for _ in range(400)} | {"\n\n\na", "￿bcd"}
    found = quality.costs(spark.createDataFrame([(t,) for t in texts], "text string"),
                          spark.createDataFrame([(_number(g),) for g in asked], "gram long"))
    found, p = {r.gram: r.cost for r in found.collect()}, _plain_costs(texts)
    assert len(found) == len(asked)
    for gram in asked:
        assert found[_number(gram)] == pytest.approx(-math.log(p(gram)), rel=1e-4)


def test_odd_documents_go_and_clean_ones_stay(spark):
    rng = random.Random(2)
    syllables = ["ta", "ro", "mi", "ne", "lu", "ka"]

    def prose():
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(2, 80)))

    rows = [(i, prose(), "en" if i % 2 else None, "x", 1) for i in range(400)]
    rows += [(i, "#$% QX!! " * 30, "en", "x", 1) for i in range(400, 420)]
    rows += [(500, None, "en", None, None), (501, "", "xx", None, None), (None, prose(), "en", "x", 2), (1, *rows[1][1:])]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)] + [(401, 0, None), (None, 1, None), (402, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    kept = quality.readable(docs, labels)
    assert kept.columns == [*docs.columns, "perplexity"]
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter([*range(400), 500, 501, None, 1])
    assert quality.readable(docs, labels.where("false")).count() == len(rows)
    assert quality.readable(docs.where("false"), labels).count() == 0


def test_limit_lies_near_that_of_good_text(spark):
    rng = random.Random(5)
    syllables, often = ["ta", "ro", "mi", "ne", "lu", "ka", "so", "vi"], [9, 8, 7, 6, 5, 4, 2, 1]

    def prose():
        return " ".join("".join(rng.choices(syllables, often, k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200)))

    good = [(i, prose(), "en") for i in range(500)]
    bad = [(1000 + i, f"{word} " * n, "en") for i, (word, n) in enumerate((w, n) for w in ("ka", "vi") for n in (60, 400, 3000))]
    labels = spark.createDataFrame([(i, 1, 0) for i, _, _ in good], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.readable(spark.createDataFrame(good + bad, "doc_id long, text string, lang string"), labels).collect()}
    assert not [i for i in kept if i >= 1000]
    assert len(kept) >= 0.99 * len(good)


#: Made-up questions.
ITEMS = [(0, "A farmer has 12 apples and gives 5 apples to a friend named Anna. How many apples are left with the farmer in the end?"),
         (1, "Two trains leave the old station at 9 and 9 and travel for 30 minutes through the long dark valley before they meet"),
         (2, "Name the largest river there"), (3, "Too short"), (4, None), (None, "no id"), (0, "A farmer has 12 apples and gives 5 apples to a friend")]


def test_finds_questions_with_other_parameters(spark):
    filler = "some other words that stand around it without any meaning at all . " * 3
    q = ITEMS[0][1]
    texts = {
        1: q, 2: filler + q.lower().replace("anna", "Anna") + filler,
        3: filler + q.replace("12", "3,400").replace("5", "seven").replace("Anna", "Maria Stone"),
        4: ITEMS[1][1].replace("9 and 9", "7 and 7").replace("30 minutes", "2 hours"),
        5: "the old station at 7 and 8 and travel for", 6: filler, 7: None, 8: "", 9: "well. Name the largest river there now",
        10: "Too short", 11: "x " * 400_000 + q + " y" * 400_000, 12: "A farmer has many things to do"}
    docs = spark.createDataFrame([(i, t, "en", "b", 0) for i, t in texts.items()], DOCS)
    found = decontaminate.with_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert {r.doc_id: r.leaked_items for r in found.collect() if r.leaked_items} == {1: [0], 2: [0], 3: [0], 4: [1], 9: [2], 10: [3], 11: [0]}
    clean = decontaminate.without_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.select("doc_id").collect()} == {5, 6, 7, 8, 12}
    assert decontaminate.without_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == len(texts)


#: Made-up questions that are short, have many numbers or begin within a sentence of the document, and texts with them.
SHORT = [("What is 12 times 7 plus 5?", "so: what is 12 times 7 plus 5, they ask"), ("Why not?", "he said WHY NOT and left"),
         ("Which river is the longest there", "1) Which river is the longest there"), ("12 + 7 - 5 * 3 / 2 + 9 - 4 * 8 + 6 = ?", "12 + 7 - 5 * 3 / 2 + 9 - 4 * 8 + 6"),
         ("Which wall is 12 feet high there", "quiz 3) Which wall is 40 feet high there"), ("Does Anna still walk 5 miles to school", "2) Does Maria still walk 9 miles to school"),
         ("Did Tom see Ann or Eva in 1 or 2 or 3 or 4 towns of Spain", "asked did tom see ann or eva in 1 or 2 or 3 or 4 towns of spain then")]


def test_finds_every_question_word_for_word():
    items = [(10 + i, question) for i, (question, _) in enumerate(SHORT)]
    index = decontaminate.Index([*items, (99, "?!")])
    assert index.leaks([text for _, text in SHORT]) == [[i] for i, _ in items]
    assert index.leaks([question for _, question in items]) == [[i] for i, _ in items]
    assert index.leaks(["", "what is 12 times 7", "plus 5 why", "not", "12 + 7 - 5 * 3 / 2 + 9 - 4"]) == [[]] * 5
    assert decontaminate.Index([(1, "?!")]).leaks(["any text", ""]) == [[], []]


def test_blocks_of_questions_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(3)
    items = [(i, " ".join(f"w{k}" for k in rng.integers(0, 500, 30))) for i in range(20)]
    docs = spark.createDataFrame([(i, f"start {t} end", "en", "b", 0) for i, t in items], DOCS)
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 500)
    found = decontaminate.with_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r.leaked_items for r in found.collect()} == {i: [i] for i, _ in items}
    assert found.where(F.size("leaked_items") == 0).count() == 0


def test_questions_in_long_texts_are_found_like_in_short_ones(spark):
    # Made-up questions: one stands in two distant halves, one runs across the place where a span of the text ends.
    halves = [" ".join(f"{w}{x}" for x in "abcdefghijkl") for w in ("ul", "or")]
    middle = " ".join(f"en{x}" for x in "mnopqrstuvwx")
    long = " ".join(f"q{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(1500))
    benchmark = spark.createDataFrame([(1, f"{halves[0]} {middle} {halves[1]}"), (2, long)], "item_id long, text string")
    filler = "so it was. " * 47_000
    texts = [f"{halves[0]}. {halves[1]}", f"{halves[0]}. {filler}{halves[1]}", long, filler + long, filler[:521_000] + long + filler, filler]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.leaked_items for r in decontaminate.with_leaks(docs, benchmark).select("doc_id", "leaked_items").collect()}
    assert found[0] == found[1] == [1]
    assert [found[i] for i in (2, 3, 4, 5)] == [[2], [2], [2], []]
