"""Byte-pair encoding and decoding with a SentencePiece model, in linear time.

Byte-pair encoding has a useful property: every prefix of a text has exactly one
possible last token, whatever follows.  So a table of each prefix's last token is
enough.  An automaton lists the vocabulary pieces that end at a position; of these the
right one is the piece that can stand next to the last token of the prefix before it.
Two tokens can stand side by side when encoding their joined text gives the two back.
The ids are then read off backwards from the end of the table.

Pieces never run on from a letter into a following space, so texts are cut there and
each distinct word is encoded once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
MAX_WORDS_KEPT = 400_000
MAX_PAIRS_KEPT = 1_000_000


class PieceCodec:
    """Encodes and decodes as the SentencePiece library does with a byte-pair model.

    The model must use identity normalisation with a space put in front of the text and
    byte fallback; other models are refused.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        probe = "a  B\tÅ ﬁ "
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{model_path}: only models with identity normalisation are supported")
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self.surface: list[bytes] = []
        self.opening: set[int] = set()
        self.controls = {i for i in range(model.get_piece_size()) if model.is_control(i)}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.surface.append(model.decode([i]).encode())
            else:
                self.ids[piece] = i
                if piece[0] == SPACE:
                    self.opening.add(i)
                self.score[piece] = model.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_ids) != 256:
            raise ValueError(f"{model_path}: only models with byte fallback are supported")
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{model_path}: pieces that hold a space after a letter are not supported")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.packed = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging, best-scored pair first, leftmost of equals."""
        parts = list(text)
        score = self.score
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two tokens can stand side by side."""
        if len(self.pairs) >= MAX_PAIRS_KEPT:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return known

    def pieces(self, word: str) -> list[str]:
        """Pieces of a text, through the table of last tokens."""
        last = list(word)  # where no piece fits, a single character stands as a token
        pairs = self.pairs
        settled = -1
        for end, piece in self.automaton.iter(word):
            if end == settled:
                continue
            start = end - len(piece)
            if start >= 0:
                left = last[start]
                fits = pairs.get((left, piece))
                if fits is None:
                    fits = self.compatible(left, piece)
                if not fits:
                    continue
            last[end] = piece
            settled = end
        out = []
        end = len(word) - 1
        while end >= 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def packed_bytes(self, character: str) -> bytes:
        """Ids of a character outside the vocabulary: one for each of its bytes."""
        return b"".join(self.byte_ids[b].to_bytes(4, "little") for b in character.encode())

    def word_ids(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            packed = self.packed
            found = b"".join([packed.get(p) or self.packed_bytes(p) for p in self.pieces(word)])
            if len(self.words) < MAX_WORDS_KEPT and len(word) <= 64:  # common words come first
                self.words[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        known, word_ids = self.words, self.word_ids
        return np.frombuffer(b"".join([known.get(w) or word_ids(w) for w in split_words(text)]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts in front.  Bytes that
        aren't UTF-8 become U+FFFD one by one."""
        joined = b"".join(map(self.surface.__getitem__, ids.tolist()))
        first = next((i for i in ids.tolist() if i not in self.controls), None)
        if first in self.opening:
            joined = joined.removeprefix(b" ")
        return joined.decode("utf-8", "byte_by_byte")


def split_words(text: str) -> list[str]:
    """The text with its leading space, cut before each run of spaces."""
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
    return [SPACE + w for w in text.split(" ")]


def _one_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


@lru_cache(maxsize=2)
def codec(model_path: str) -> PieceCodec:
    """The codec of a model file, built once per worker."""
    import codecs

    codecs.register_error("byte_by_byte", _one_byte)
    return PieceCodec(model_path)


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str | None = None) -> DataFrame:
    """Replace ``text_col`` by ``ids_col``, the text's token ids as an array of ints, and
    with ``decoded_col`` also give the text decoded from them.

    Whole texts are encoded, without begin or end ids.  A null text counts as empty and
    has no ids.  The model file must lie at ``model_path`` on every executor.
    """
    at = docs.columns.index(text_col)
    kept = [f for f in docs.schema if f.name != text_col]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{ids_col}` array<int>",
                        *([f"`{decoded_col}` string"] if decoded_col else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [pieces.encode(t or "") for t in part.column(at).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [c for k, c in enumerate(part.columns) if k != at]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
                names = [f.name for f in kept] + [ids_col]
                if decoded_col:
                    columns.append(pa.array(map(pieces.decode, ids), pa.string()))
                    names.append(decoded_col)
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, schema)
