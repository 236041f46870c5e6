"""Counting byte-pair tokens without building them.

A word starts as one symbol per byte.  The adjacent pair of lowest rank is merged, again and
again, until no pair is left that the vocabulary merges.  Each merge makes one symbol out of
two, so the count is the number of bytes minus the number of merges, and no token id is ever
looked up.  Pairs wait in a heap and symbols are linked to their neighbours, so a word of
``n`` bytes takes ``n log n`` steps, however long it is.

Common words are counted once per worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS_KEPT = 400_000
LONGEST_WORD_KEPT = 64

# How byte-level tokenizers cut a text into words.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: its own Latin-1 letter where
    that is visible, else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Number of tokens by word; words not met before are merged on first use.

    Reads byte-level byte-pair tokenizer files of the ``tokenizers`` library.  Files with a
    normaliser, dropout, truncation or other special rules are refused.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        plain = (model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                 and not cut.get("add_prefix_space")
                 and not any(spec[k] for k in ("normalizer", "truncation", "padding"))
                 and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix",
                                                    "ignore_merges"))
                 and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")))
        if not plain or any(letter not in model["vocab"] for letter in byte_letters().values()):
            raise ValueError(f"{tokenizer_path}: only plain byte-level byte-pair tokenizers are supported")
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.letters = byte_letters()
        self.find_words = regex.compile(WORD_PATTERN).findall
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, contents))) if contents else None

    def merges(self, symbols: list[str]) -> int:
        """How many merges the symbols go through; ``symbols`` is used up."""
        ranks = self.ranks
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        end = len(symbols)
        waiting = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(waiting)
        done = 0
        while waiting:
            rank, left = heappop(waiting)
            right = after[left]
            if right == end or ranks.get((symbols[left], symbols[right])) != rank:
                continue  # one of the two has been merged with another symbol since
            done += 1
            symbols[left] += symbols[right]
            symbols[right] = ""
            following = after[left] = after[right]
            if following != end:
                before[following] = left
                rank = ranks.get((symbols[left], symbols[following]))
                if rank is not None:
                    heappush(waiting, (rank, left))
            previous = before[left]
            if previous >= 0:
                rank = ranks.get((symbols[previous], symbols[left]))
                if rank is not None:
                    heappush(waiting, (rank, previous))
        return done

    def __missing__(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode()]
        n = len(symbols)
        n -= self.merges(symbols)
        if len(word) <= LONGEST_WORD_KEPT:
            if len(self) >= MAX_WORDS_KEPT:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text.  A special token's string counts as one token."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.find_words(p))) for p in parts)


@lru_cache(maxsize=2)
def counter(tokenizer_path: str) -> TokenCounter:
    """The counter of a tokenizer file, built once per worker."""
    return TokenCounter(tokenizer_path)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of a text column, as a long.  Null and empty texts have none."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = counter(tokenizer_path)
        for texts in batches:
            yield pa.array([tokens.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                 count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col``, the number of tokens of each whole text, to ``docs``.

    A column of that name is replaced; all others, and repeated rows, stay as they are.  No
    begin, end or padding tokens are counted.  Only the text goes through Python.  The
    tokenizer file must lie at ``tokenizer_path`` on every executor.
    """
    return docs.withColumn(count_col, token_count(text_col, tokenizer_path))
