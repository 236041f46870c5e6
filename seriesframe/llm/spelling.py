"""Grouping spelling variants: words that differ in exactly one letter.

Every word is a path through a trie of all words, and its reversal a path through a trie of
all reversed words.  Cutting a word in two gives a pair of node numbers, the node of the part
before the cut and that of the part after it.  A word can also be cut so that one letter is
skipped.  Then

* two words with a common pair of the skipping kind differ in that one letter;
* a word whose plain pair is another one's skipping pair lacks that one letter.

So an equi-join on integer pairs finds every neighbour, and words that share no pair are never
compared.  A node is numbered from its parent's number and its letter, so all workers give it
the same number without a common table.  Numbers could collide, so the spelling of each pair
found is compared at the end.

No more words can share a pair than there are letters, however many words there are.

Tables of words are joined by shuffles only.  They grow with the texts, and every broadcast
would pass through the driver's memory, several at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.config import materialize

# Letters of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
WORDS_PER_FLUSH = 200_000
CUTS_PER_BATCH = 100_000

# A node's number is its parent's times the factor plus the letter, modulo a prime.
FACTOR = 0x2545F4914F6CDD1D
PRIME = 2**61 - 1


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of the words of all whole texts that have at least ``min_length`` code points
    and occur ``min_count`` times.

    Words are runs of letters, with A-Z in lower case.  Null and empty texts have none; other
    columns are ignored; repeated rows count again.  Tasks add words up before the shuffle.
    """
    find = re.compile(LETTERS).findall

    def counted(counts: Counter) -> pa.RecordBatch:
        long_enough = {w: n for w, n in counts.items() if len(w) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(long_enough.keys(), pa.string()),
                                           pa.array(long_enough.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(find(lower_ascii(text.as_py() or "")))
                if len(counts) >= WORDS_PER_FLUSH:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    parts = docs.select(text_col).mapInArrow(run, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def path_numbers(word: str) -> list[int]:
    """Numbers of the trie nodes on the path of ``word``, the root first."""
    node, path = 0, [0]
    for letter in word:
        node = (node * FACTOR + ord(letter) + 1) % PRIME
        path.append(node)
    return path


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every cut of each word, as ``before, after`` node numbers, the word's ``id``, the place
    ``at`` of the cut, whether it skips the letter there, and whether that letter differs from
    the one before."""
    for batch in batches:
        for word_id, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
            before = np.array(path_numbers(word), np.int64)
            after = np.array(path_numbers(word[::-1])[::-1], np.int64)
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
            n = len(word)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([before, before[:-1]])),
                pa.array(np.concatenate([after, after[1:]])),
                pa.array(np.full(2 * n + 1, word_id)),
                pa.array(np.concatenate([np.arange(n + 1), np.arange(n)]).astype(np.int32)),
                pa.array(np.arange(2 * n + 1) > n),
                pa.array(np.concatenate([np.ones(n + 2, bool), letters[1:] != letters[:-1]])),
            ], ["before", "after", "id", "at", "skips", "new_letter"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CUTS_PER_BATCH:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _shuffled(df: DataFrame) -> DataFrame:
    """``df``, never to be broadcast, however small its files are."""
    return df.hint("merge")


def near_words(words: DataFrame) -> DataFrame:
    """``a, b``: every ordered pair of ids whose words differ by exactly one inserted, deleted
    or replaced code point.  ``words`` has unique ``id`` and ``word``; each pair comes once."""
    cuts = words.select("id", "word").mapInArrow(
        lambda batches: _gathered(_cuts(batches)),
        "before bigint, after bigint, id bigint, at int, skips boolean, new_letter boolean")
    skipping = cuts.where("skips").select("before", "after", F.col("id").alias("a"), "at", "new_letter")
    others = cuts.select("before", "after", F.col("id").alias("b"), "skips")
    # Of equal letters in a row only the first is left out, or a pair would come several times.
    found = skipping.join(_shuffled(others), ["before", "after"]).where("a <> b and (skips or new_letter)")
    for side in ("a", "b"):
        spelling = words.select(F.col("id").alias(side), F.col("word").alias(f"word_{side}"))
        found = found.join(_shuffled(spelling), side)
    shorter = F.expr("concat(left(word_a, at), substring(word_a, at + 2))")
    same_rest = F.when(F.col("skips"), shorter == F.expr("concat(left(word_b, at), substring(word_b, at + 2))")
                       ).otherwise(shorter == F.col("word_b"))
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    ways = F.when(F.col("skips"), F.array(there)).otherwise(F.array(there, back))
    return found.where(same_rest).select(F.explode(ways).alias("pair")).select("pair.*")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word's usual spelling: ``word, form, root, n, n_near, form_n``.

    ``words`` has ``word`` and its count ``n``, as :func:`count_words` gives them; null words are
    left out and the counts of repeated ones added up.  ``form`` is the most frequent near word,
    the smallest of equals in code-point order, if it is at least ``ratio`` times as frequent as
    the word, else null.  ``root`` is the last word reached by following forms.  An empty table
    gives an empty table.
    """
    words = materialize(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
                        .withColumn("id", F.monotonically_increasing_id()))
    usual = words.select(F.col("id").alias("b"), F.struct(
        (-F.col("n")).alias("rank"), "word", F.col("id").alias("form_id")).alias("near"))
    best = near_words(words).join(_shuffled(usual), "b").groupBy(F.col("a").alias("id")).agg(
        F.count("*").alias("n_near"), F.min("near").alias("near"))
    clear = -F.col("near.rank") >= ratio * F.col("n")
    linked = materialize(words.join(_shuffled(best), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("near.word")).alias("form"), F.when(clear, -F.col("near.rank")).alias("form_n"),
        F.when(clear, F.col("near.form_id")).alias("form_id")))
    last = _last_links(linked.where("form_id is not null").select("id", F.col("form_id").alias("up")))
    roots = last.join(_shuffled(words.select(F.col("id").alias("up"), F.col("word").alias("root"))), "up")
    return linked.join(_shuffled(roots.select("id", "root")), "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_links(links: DataFrame) -> DataFrame:
    """``id, up`` with ``up`` replaced by the last id reached.  Each round doubles the steps
    taken; counts double at every step, so few rounds are enough."""
    while True:
        further = links.select(F.col("id").alias("up"), F.col("up").alias("next"))
        ahead = materialize(links.join(_shuffled(further), "up", "left"))
        links = ahead.select("id", F.coalesce("next", "up").alias("up"))
        if ahead.where("next is not null").isEmpty():
            return links
