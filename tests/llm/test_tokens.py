"""Token operators against the public tokenizer libraries and plain sums."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolake.llm import byte_bpe, token_counts, token_files

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with characters that are rarely met, endless words and runs of blanks.
ODD = ["", None, " ", "a", "the the the", "It's we'll THEY'RE", "x" * 5000, "abc" * 700, " " * 3000 + "end", "\t\n \r\n\n",
       "١٢٣ 123 ½", "naïve café İstanbul ΣΑΣ ß", "é ́x́", "a\x1cb\x85c d e​f", "日本語のテキスト。", "👩‍👩‍👧‍👦 🇫🇷",
       "<|endoftext|> <|startoftext|>x", "wait... what?!, no. ok,. 3.14,", "﻿bom", "O'Neil's d'accord,", "한글 한"]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def test_bpe_equals_library_and_round_trips(spark, reference):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    coded = (docs.withColumn("ids", byte_bpe.encode("text", RANKS)).withColumn("back", byte_bpe.decode("ids", RANKS))
             .withColumn("both", byte_bpe.round_trip("text", RANKS)))
    for row in coded.collect():
        assert (row.both.ids, row.both.decoded) == (row.ids, row.back)
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert coded.where("false").count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"]), max_size=60), max_size=5))
def test_bpe_of_any_text(reference, texts):
    found = byte_bpe.codec(RANKS).encode(texts)
    assert [f.tolist() for f in found] == [reference.encode_ordinary(t) for t in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"]), max_size=60), max_size=5))
def test_words_of_any_text(texts):
    library = Tokenizer.from_file(WORDS)
    found = token_files._encoder(WORDS).encode(texts)
    assert [f.tolist() for f in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_forms_of_a_word_are_encoded_once(monkeypatch):
    """Made-up texts: case and a mark after a word don't send it through the tokenizer again."""
    texts = ["sea Sea SEA sea. Sea, été Été ÉTÉ, a\nsea.", "Sea.. <|ENDOFTEXT|>, H̱a. ẖa K. \u212a, ﬁn. s's."]
    library, encoder = Tokenizer.from_file(WORDS), token_files.WordEncoder(WORDS)
    assert [f.tolist() for f in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    learned = []
    monkeypatch.setattr(encoder, "_learn", learned.extend)
    encoder.encode(["SEA. été, Été. A, sEA"])
    assert not learned


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**60 - 1)), max_size=900))
def test_packing_round_trips(ids):
    assert token_files.unpack(*token_files.pack(np.array(ids, np.uint64)), len(ids)).tolist() == ids


def test_token_files(spark, tmp_path):
    library = Tokenizer.from_file(WORDS)
    rows = [(i * 3, t, i) for i, t in enumerate(ODD * 3)]
    folder = str(tmp_path / "ids")
    token_files.write(spark.createDataFrame(rows[::-1], "doc_id long, text string, start int"), folder, WORDS, 2)
    start = 0
    found = {r.doc_id: r for r in token_files.read(spark, folder).collect()}
    for doc_id, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[doc_id].start, found[doc_id].ids) == (start, ids)
        start += len(ids)
    assert len(found) == len(rows)
    for r in token_files.checksums(spark, folder).collect():
        ids = found[r.doc_id].ids
        assert (r.start, r.n_ids, r.crc32) == (found[r.doc_id].start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_token_files_of_an_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), folder, WORDS, 2)
    assert token_files.read(spark, folder).count() == 0


def test_length_report(spark):
    lengths = [0, 0, 3, 3, 3, 7, 5000, 9000, 9000]
    report = token_counts.length_report(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")).collect()
    assert {r.n_tokens for r in report} == set(lengths)
    for r in report:
        fit = [n for n in lengths if n <= r.n_tokens]
        assert r.documents == lengths.count(r.n_tokens)
        assert r.longer_documents == len(lengths) - len(fit)
        assert r.share == pytest.approx(len(fit) / len(lengths))
        assert r.total_tokens == sum(fit)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
    assert token_counts.length_report(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_token_count(spark, reference):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    counted = docs.select("text", token_counts.token_count("text", RANKS).alias("n")).collect()
    assert [r.n for r in counted] == [len(reference.encode_ordinary(r.text or "")) for r in counted]
