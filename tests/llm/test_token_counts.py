"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from strata.llm.token_counts import VOCABULARY_FILE, document_token_counts, load_vocabulary, with_token_counts


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_counts_of_odd_texts_equal_the_library(spark, library):
    rng = random.Random(5)
    # Made up: signs, spaces of all kinds, several scripts, special strings and very long words.
    alphabet = [*"ab's  \t\n\r\x0b\x0c\x1c\x85\xa0 　é١²漢字😀<|>.,!?\x00́", "<|endoftext|>", "'ll", " the", "ing"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["", "a" * 50_000, " " * 9_000 + "x", "word " * 40_000, texts[5], texts[5]]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, None, None)]
    counted = with_token_counts(spark.createDataFrame(rows, "id int, text string, n_tokens string"), "text", load_vocabulary())
    assert counted.columns == ["id", "text", "n_tokens"]
    got = {r.id: r.n_tokens for r in counted.collect()}
    assert got.pop(None) == 0
    assert [got[i] for i in range(len(texts))] == library(texts)
    assert with_token_counts(counted.limit(0), "text", load_vocabulary()).count() == 0


def test_document_counts_equal_the_library(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want = dict(zip(texts, library(list(texts.values())), strict=True))
    got = document_token_counts(spark, odd).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (want[r.doc_id], len(texts[r.doc_id].encode()), want[r.doc_id] > 1024)
