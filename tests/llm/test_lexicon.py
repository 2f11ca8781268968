"""The word lexicon and the merging of other words against the tokenizers library."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolake.llm import lexicon

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(WORDS)
#: Made-up texts with words that are rarely met.
ODD = [None, "", " ", "the the walking talking", "It's we'll THEY'RE", "x" * 5000, "abc" * 700, " " * 300 + "end", "\t\n \r\n\n",
       "١٢٣ 123 ½", "naïve café İstanbul ΣΑΣ ß", "é ́x́", "a\x1cb\x85c d", "日本語のテキスト。", "👩‍👩‍👧‍👦", "a\0b a\0b",
       "<|endoftext|> <|startoftext|>x<|endoftext|>", "wait... what?!, no. ok,. 3.14,", "한글 한", "the the walking talking"]


def test_texts_equal_library_whatever_the_lexicon(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD * 2)], "doc_id long, text string, word int")
    for limit in (0, 20, lexicon.WORDS):
        rows = lexicon.coded(docs, WORDS, limit).collect()
        assert len(rows) == 2 * len(ODD) and rows[0].word == 7
        for row in rows:
            ids = LIBRARY.encode(row.text or "", add_special_tokens=False).ids
            assert row.coded.ids == ids
            assert row.coded.decoded == LIBRARY.decode(ids, skip_special_tokens=False)
    assert lexicon.coded(docs.where("false"), WORDS).count() == 0


def test_frequent_words(spark):
    docs = spark.createDataFrame([("a a a a b b",), ("a\nb c",), (None,)], "text string")
    assert {tuple(r) for r in lexicon.frequent_words(docs).collect()} == {("a", 5), ("b", 3)}
    assert [tuple(r) for r in lexicon.frequent_words(docs, 1).collect()] == [("a", 5)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"]), max_size=60), max_size=5))
def test_merging_of_any_text(texts):
    codec = lexicon.Codec(WORDS, lexicon.compile_words([]))
    assert [found.tolist() for found in codec.encode(texts)] == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]


@given(st.dictionaries(st.binary(min_size=1, max_size=6).filter(lambda w: b"\0" not in w), st.lists(st.integers(0, 3), max_size=4), max_size=40))
def test_transducer_emits_what_it_was_given(words):
    table = lexicon.compile_words((word, tuple(ids)) for word, ids in sorted(words.items()))
    held, lengths, ids = lexicon.Transducer(table).find([*words, b"none of these"])
    assert held.tolist() == [True] * len(words) + [False]
    assert lengths.tolist() == [len(x) for x in words.values()]
    assert ids.tolist() == [i for x in words.values() for i in x]


def test_words_share_their_ends():
    endings = [stem + "ing" for stem in ("jump", "talk", "walk")]
    table = lexicon.compile_words((word.encode(), (i, 9)) for i, word in enumerate(endings))
    assert table[0] == len("jump") + len("tw") + len("alk") + len("ing") + 1  # arcs, the last one for the end
