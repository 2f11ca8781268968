"""The whole corpus pipeline over small tables."""

import os

import tiktoken

import corpus_pipeline
from aerolake.llm import byte_bpe


def test_stages_run_in_turn(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    done = corpus_pipeline.run(spark, sf001)
    assert done.columns == [*docs.columns, "ids"]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    rows = done.collect()
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert len({r.text for r in rows}) == len(rows)
    for r in rows[::50]:
        assert r.ids == library.encode_ordinary(r.text)
        assert r.n_chars == len(r.text)
