"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from uwledger.llm import bpe


def test_stages_take_effect(spark, docs, odd_docs, no_docs):
    for first in (docs, odd_docs, no_docs):
        now = first
        for _, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, now, "").persist()
            assert now.columns == first.columns
        if first is docs:
            left = {r.doc_id for r in now.collect()}
            assert not left & {0, 36, 37, 41, 43} and len(left & {1, 32}) == 1 and len(left) >= 25
        assert corpus_pipeline.STAGES[-1][1](spark, now, "").count() == now.count()


def test_verdicts_hold_for_single_rows(spark, rows):
    """Made-up rows: one sent twice, and good and bad texts without an id."""
    columns = "doc_id long, text string, source string"
    text = [r[1] for r in rows]
    sent = [(1, text[1], "a"), (1, text[1], "a"), (None, text[2], "a"), (None, text[43], "a"), (None, text[1], "a"), (3, text[2], "a")]
    left = lambda stage: sorted((r.doc_id or 0, text.index(r.text)) for r in stage(spark, spark.createDataFrame(sent, columns), "").collect())
    assert left(corpus_pipeline.good_documents) == [(0, 1), (0, 2), (1, 1), (1, 1), (3, 2)]
    assert left(corpus_pipeline.distinct_documents) == [(0, 43), (1, 1), (3, 2)]
    assert left(corpus_pipeline.unlike_documents) == [(0, 43), (1, 1), (3, 2)]


def test_tokens_come_with_their_text(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    row = corpus_pipeline.training_tokens(spark, docs, "").first()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE))
    ids = np.frombuffer(row.ids, "<u4").tolist()
    assert len(ids) == row.n_tokens > 0 and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
