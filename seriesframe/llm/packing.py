"""Packing token sequences by vector best-fit.

A sequence has room for so many tokens, so many documents and so much attention cost
(the sum of squared piece lengths, what block-diagonal attention computes).  Pieces come
longest first, and each goes to the open sequence where it leaves the smallest weighted
residual norm, among those where it fits in every dimension.

Pieces as long as a sequence need no search.  The others are dealt by hash into batches of
bounded size, each with the same mix of lengths, that are packed apart from each other;
a batch leaves one or two sequences partly filled among thousands.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesframe.config import materialize

MAX_WORDS_KEPT = 400_000
#: The tokenizer always ends a token between a letter and these marks; not so before an
#: apostrophe, nor before a combining accent.
_MARK_AFTER_LETTER = re.compile(r"[!-&(-/:;=>?@\[-^`{|}~](?<=[^\W\d_].)")
PIECES_PER_BATCH = 20_000


@dataclass(frozen=True)
class Room:
    """Capacities of one sequence.  The defaults for documents and attention bind nothing
    that fits by tokens; lower them to bound padding masks or compute per sequence."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


class WordTokens:
    """Token ids of whole texts as packed bytes, from a tokenizer that lower-cases, drops
    white space and keeps letters and punctuation apart.

    Since white space only separates, a text's ids are those of its words in a row, and a
    distinct word goes through the tokenizer once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        for text, apart in (("A b\nc", "a b c"), (" the  Cat's\n\nhat,*** (it) ", "the cat's hat ,*** (it )")):
            pair = self.tokenizer.encode_batch([text, *apart.split()], add_special_tokens=False)
            if pair[0].ids != [i for found in pair[1:] for i in found.ids]:
                raise ValueError(f"{path}: only tokenizers that lower-case and drop white space are supported")
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._words(t) for t in texts]
        known = self.words
        new = [w for w in {w for words in split for w in words} if w not in known]
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[word] = array("I", found.ids).tobytes()
        out = [b"".join(map(known.__getitem__, words)) for words in split]
        if len(known) > MAX_WORDS_KEPT:  # common words came first, so the latest go
            for word in new:
                del known[word]
        return out

    @staticmethod
    def _words(text: str) -> list[str]:
        """Parts that can be encoded apart.  Other white space than the two kinds split at
        stays inside a part, where the tokenizer drops it itself."""
        if "<|" in text or "Σ" in text:  # special tokens, and the one letter whose lower case depends on its place
            return text.replace("\n", " ").split(" ")
        return _MARK_AFTER_LETTER.sub(r" \g<0>", text.lower()).replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, room: Room, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: the document's id, ``piece`` from 0, ``start`` and ``length`` in
    tokens, ``ids_crc32`` (of little-endian unsigned 32-bit ids), and with ``with_ids``
    the ids themselves.

    A document is its text's ids and then ``end_id``; a null text counts as empty.  Only
    documents longer than a sequence are cut, into full pieces and a rest.
    """
    size = 4 * room.tokens
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        words = word_tokens(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                row, cut = [], []
                for i, ids in enumerate(words.encode([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    for k in range(0, len(ids), size):
                        row.append(i)
                        cut.append((k // size, k // 4, ids[k:k + size]))
                columns = [part.column(0).take(pa.array(row, pa.int64())),
                           pa.array([c[0] for c in cut], pa.int32()), pa.array([c[1] for c in cut], pa.int64()),
                           pa.array([len(c[2]) // 4 for c in cut], pa.int64()),
                           pa.array([zlib.crc32(c[2]) for c in cut], pa.int64())]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(c[2], "<i4") for c in cut], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    columns, [id_col, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + (", ids array<int>" if with_ids else ""))


def best_fit(lengths: np.ndarray, room: Room) -> np.ndarray:
    """Sequence number of each piece; ``lengths`` come longest first and fit one by one."""
    caps = np.array([room.tokens, room.documents, room.attention], float)
    scale = np.sqrt(np.array(room.weights)) / caps
    left = np.empty((1024, 3))
    number = np.empty(1024, np.int64)  # sequence number of each open row of ``left``
    n = made = 0
    out = np.empty(len(lengths), np.int64)
    smallest = float(lengths[-1]) if len(lengths) else 0.0
    for i, length in enumerate(lengths):
        need = np.array([length, 1.0, float(length) ** 2])
        after = left[:n] - need
        fits = (after >= 0).all(axis=1)
        if fits.any():
            norm = ((after * scale) ** 2).sum(axis=1)
            norm[~fits] = np.inf
            k = int(norm.argmin())
            left[k] = after[k]
        else:
            if n == len(left):
                left, number = np.concatenate([left, np.empty_like(left)]), np.concatenate([number, number])
            k, n = n, n + 1
            left[k], number[k] = caps - need, made
            made += 1
        out[i] = number[k]
        if left[k, 0] < smallest or left[k, 1] < 1 or left[k, 2] < smallest ** 2:  # nothing fits any more
            n -= 1
            left[k], number[k] = left[n], number[n]
    return out


def pack_pieces(pieces: DataFrame, room: Room, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place there without gaps from 0.

    Rows that repeat a piece are packed like any other.  A piece must fit into an empty
    sequence, else the job fails.
    """
    pieces = materialize(pieces)
    batches = max(1, math.ceil(pieces.count() / PIECES_PER_BATCH))
    dealt = pieces.withColumn("batch", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(batches)))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema),
                        "sequence_id bigint", "`offset` bigint"])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", ascending=False, kind="stable", ignore_index=True)
        lengths = rows["length"].to_numpy()
        if lengths[0] > room.tokens or int(lengths[0]) ** 2 > room.attention:
            raise ValueError(f"a piece of {lengths[0]} tokens doesn't fit into a sequence")
        found = best_fit(lengths, room)
        rows["sequence_id"] = found + (int(rows["batch"].iloc[0]) << 32)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="batch")

    return dealt.groupBy("batch").applyInPandas(pack, schema)
