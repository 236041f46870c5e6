"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from seriesframe.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_random_texts_count_as_in_the_library(library):
    counter = token_counts.TokenCounter(PATH)
    rng = random.Random(1)
    pieces = ["the", "Über", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "​", "'s", "'LL", "don't", "12", "½", "_",
              "#!", "é", "é", "日本語", "🙂", "ing", "<|endoftext|>", "<|endof", "\0", "zz", "ſ", "aaaaaaaa"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert counter.count(text) == library(text), repr(text)


def test_long_words_without_spaces(library):
    counter = token_counts.TokenCounter(PATH)
    rng = random.Random(2)
    for text in ("a" * 50_000, "ab" * 10_000, "".join(rng.choices("etaoin shrdlu", k=50_000)).replace(" ", "x")):
        assert counter.count(text) == library(text)


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, None, 7), (2, "", 7), (None, "Hello world", None), (None, "Hello world", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_Tokens int")
    counted = token_counts.count_tokens(docs, PATH)
    assert [c.lower() for c in counted.columns] == ["doc_id", "text", "n_tokens"]
    assert [r[2] for r in counted.collect()] == [0, 0, 2, 2]
    assert token_counts.count_tokens(docs.limit(0), PATH).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
