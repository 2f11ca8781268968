"""Fingerprints, line removal, chat collapse and licence scans against plain versions on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from aerolake.llm import chat, fingerprints, licences, line_dedup

WORDS = [f"w{i}" for i in range(2000)]
DOCS = "doc_id long, text string, hash string, first int"


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_likeness(spark):
    rng, rows = random.Random(1), []
    for i in range(60):
        a = [rng.choice(WORDS) for _ in range(rng.choice([1, 4, 40, 600]))]
        b = a[:rng.randrange(len(a) + 1)] + [rng.choice(WORDS) for _ in range(rng.randrange(300))]
        rows.append((i, " ".join(a), " ".join(b)))
    rows += [(100, None, ""), (101, " ", "x"), (102, "same words\nhere", "same  words here")]
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    found = spark.createDataFrame(rows, "id long, a string, b string").withColumns({"x": a, "y": b}).select(
        "a", "b", fingerprints.resemblance(F.col("x"), F.col("y")).alias("like"), fingerprints.containment(F.col("x"), F.col("y")).alias("within"),
        fingerprints.distinct_shingles(F.col("x")).alias("n"),
        (fingerprints.merged(F.col("x"), F.col("y")) == fingerprints.merged(F.col("y"), F.col("x"))).alias("even")).collect()
    for r in found:
        s, t = _shingles(r.a), _shingles(r.b)
        assert r.like == pytest.approx(len(s & t) / len(s | t) if s | t else 1, abs=0.17)
        assert r.within == pytest.approx(len(s & t) / len(s) if s else 1, abs=0.35)
        assert r.n == pytest.approx(len(s), rel=0.35)
        assert r.even


@pytest.mark.parametrize("ids", [[3], [], [-5, 0, 9], list(range(0, 9000, 2)), [-2**62, 7, 8, 2**62]])
def test_next_document(spark, ids):
    rows = [(i, f"t{i}") for i in ids] + [(None, "no id")]
    found = fingerprints.beside_next(spark.createDataFrame(rows[::-1], "doc_id long, text string"),
                                     lambda r: r.withColumn("n", F.upper("text"))).collect()
    following = dict(zip(ids, ids[1:] + ids[:1], strict=True))
    assert len(found) == len(rows)
    for r in found:
        expected = None if r.doc_id is None else f"t{following[r.doc_id]}"
        assert (r.next_text, r.next_n) == (expected, expected and expected.upper())


def test_next_range_over_many_ranges(spark):
    numbers = sorted(random.Random(2).sample(range(50_000_000), 500))
    found = fingerprints._next_range(spark.createDataFrame([(n,) for n in numbers], "range long"), 50_000_000).collect()
    assert {r.range: r.next for r in found} == dict(zip(numbers, [*numbers[1:], None], strict=True))


def _plain_dedup(docs, least):
    """Marks each line of a window of enough words that occurs earlier, by comparing all windows."""
    seen, gone = {}, set()
    for reverse in (False, True):
        found = []
        for doc, text in docs:
            lines = [(i, x.strip(), len(x.split())) for i, x in enumerate((text or "").split("\n")) if x.strip()]
            lines = lines[::-1] if reverse else lines
            for i in range(len(lines)):
                total = 0
                for j in range(i, len(lines)):
                    total += lines[j][2]
                    if total >= least:
                        ends = sorted((lines[i][0], lines[j][0]))
                        found.append((doc, ends[0], ends[1], (reverse, *(x[1] for x in lines[i:j + 1]))))
                        break
        for doc, first, last, content in sorted(found, key=lambda x: x[:2]):
            if seen.setdefault(content, (doc, first)) != (doc, first):
                gone |= {(doc, k) for k in range(first, last + 1)}
    return {doc: text and "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone) for doc, text in docs}


def test_line_dedup_equals_plain_version(spark):
    rng = random.Random(3)
    pool = [" ".join(rng.choice(WORDS) for _ in range(rng.choice([1, 3, 8, 30, 70]))) for _ in range(60)]
    docs = [(0, None), (1, ""), (2, "\n\n"), (3, pool[0])]
    for d in range(4, 60):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            at = rng.randrange(len(pool))
            lines += [*pool[at:at + rng.randrange(1, 9)], rng.choice(["", "  ", f"own {d}", " " + pool[at] + " "])]
        docs.append((d, "\n".join(lines)))
    rows = [(d, t, "clash", 1) for d, t in docs]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()
    expected = _plain_dedup(docs, 50)
    assert {r.doc_id: r.text for r in found} == expected
    assert any(t != expected[d] for d, t in docs)


def test_long_shared_passage_goes_once(spark):
    passage = "\n".join(" ".join(f"p{i}x{k}" for k in range(17)) for i in range(3))
    rows = [(i, f"own {i}\n{passage}\nend {i}", "", 0) for i in range(50)]
    rows += [(None, None, None, None), (7, rows[7][1], "again", 0)]
    found = line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 52
    assert [r.doc_id for r in found if r.text and "p0x0" in r.text] == [0]
    assert {r.text for r in found if r.doc_id == 7} == {"own 7\nend 7"}
    assert line_dedup.dedup_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_chat_keeps_longest_snapshots(spark):
    rng, chats = random.Random(4), {}
    for c in range(80):  # made-up chats; many begin alike
        chats[c] = [("user" if t % 2 == 0 else "assistant", f"say {rng.randrange(2)}") for t in range(rng.randrange(1, 7))]
    chats[200] = [("user", f"long {t}") for t in range(1300)]
    chats[201] = chats[200][:1025]
    rows = [(c, t * 3 + c, r, x, "extra") for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rows += rows[:20] + [(None, None, None, None, None), (300, 1, "user", "<|im_end|>", None)]
    rng.shuffle(rows)
    found = chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string"))
    texts = {}
    for r in sorted(found.collect(), key=lambda r: (r.conv_id or -1, r.part)):
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
    kept = {c: t for c, t in chats.items()
            if not any(o[:len(t)] == t and (len(o) > len(t) or d < c) for d, o in chats.items() if d != c)}
    expected = {c: "".join(f"<|im_start|>{r}\n{x}<|im_end|>\n" for r, x in t) for c, t in kept.items()}
    expected |= {None: "<|im_start|>user\n<|im_end|>\n", 300: "<|im_start|>user\n< |im_end|><|im_end|>\n"}
    assert texts == expected


def test_licences(spark):
    s = licences.SENTENCES
    wrapped = s["mit-grant"].replace(" to ", "\nto ")
    mit = f"Copyright (c) 2020 Made Up\n\n{wrapped}\n\n{s['mit-notice']}\n\n{s['mit-warranty']}"
    bsd = " ".join(s[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty"))
    rows = [(1, mit), (2, bsd), (3, f"some text without an end\n{s['mit-name']}"), (4, "nothing"), (5, None), (6, ""),
            (7, f"{s['mit-notice']} {s['mit-grant']}"), (8, "LICENSED under CC   BY-NC 4.0\nmore"), (8, "LICENSED under CC   BY-NC 4.0\nmore"),
            (None, s["gpl-3-name"] + " All rights reserved.")]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, *r.licences) for r in found) == [
        (0, "All rights reserved", "GPL-3.0-only"), (1, "MIT"), (2, "BSD-3-Clause"), (3, "MIT"), (7,), (8, "CC-BY-NC-4.0")]
    assert {r.doc_id: r.sentences for r in found}[7] == ["mit-notice", "mit-grant"]


def test_every_licence_is_found_in_its_own_text(spark):
    names, rules = list(licences.SENTENCES), licences.RULES
    rows = [(i, licences.SENTENCES[name]) for i, name in enumerate(names)]
    rows += [(100 + i, " ".join(licences.SENTENCES[s] for s in rule)) for i, (_, rule) in enumerate(rules)]
    header = licences.SENTENCES["gpl-free-2"].replace(" the ", "\n * the ")
    rows += [(200, f"/* made-up.c\n *\n * {header}\n */"), (201, "This program is free software: it costs nothing. 2.0. See below.")]
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[i].sentences for i in range(len(names))} == {i: [name] for i, name in enumerate(names)}
    assert {i: found[100 + i].licences for i in range(len(rules))} == {i: [licence] for i, (licence, _) in enumerate(rules)}
    assert found[200].licences == ["GPL-2.0-or-later"]
    assert 201 not in found


def test_empty_tables(spark):
    assert licences.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert chat.render(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
