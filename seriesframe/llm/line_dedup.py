"""Removing lines that many documents share.

Every long enough line becomes a 128-bit key with its document and line number.  The keys
are range-partitioned by key and document, sorted by key, document and position, and each
partition is streamed once, deciding each run of equal keys as it goes by.  No text is
shuffled for that.  The result is one compressed bitmap per changed document, with a bit
for each line that stays.

A line that a third of all documents share fills many partitions.  Keys that touch an edge
of their partition are therefore left open, and their counts, one or two per partition,
are added up afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.config import materialize
from seriesframe.llm.tables import extended, free_name

SPACES = " \t\n\v\f\r"
ROWS_AT_ONCE = 2000


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                doc, version, text = batch.slice(start, ROWS_AT_ONCE).columns
                lines = pc.split_pattern(pc.fill_null(text, ""), "\n")
                first = lines.offsets.to_numpy()
                keys = pc.ascii_lower(pc.ascii_trim(lines.values, characters=SPACES))
                long = np.flatnonzero(pc.utf8_length(keys).to_numpy(zero_copy_only=False) >= min_chars)
                row = np.searchsorted(first, long + first[0], "right") - 1
                digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(long)).to_pylist()))
                halves = np.frombuffer(digests, ">i8").astype(np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), doc.take(pa.array(row)),
                     version.take(pa.array(row)), pa.array((long + first[0] - first[row]).astype(np.int32))],
                    ["a", "b", "doc", "version", "line"])

    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool, bool]]:
    """The sorted rows cut between keys, with whether a part begins or ends the partition."""
    held: list[pa.RecordBatch] = []
    begins = True
    for batch in batches:
        a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        other = np.flatnonzero((a != a[-1]) | (b != b[-1])) if len(a) else []
        if len(other):
            cut = int(other[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]), begins, False
            held, begins = [batch.slice(cut)], False
        elif len(a):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held), begins, True


def _decide_runs(min_docs: int):
    """The rows whose line goes, ``docs`` being null, and every row of an open key.

    In open rows ``docs`` is 1 at a document's first line with the key and 0 at others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begins, ends in _runs(batches):
            rows = rows.combine_chunks()
            a, b, doc = (rows.column(k).to_numpy() for k in range(3))
            new_key = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            new_doc = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
            start = np.flatnonzero(new_key)
            stop = np.concatenate([start[1:], [len(a)]])
            docs = np.repeat(np.add.reduceat(new_doc.astype(np.int64), start), stop - start)
            last = np.repeat(doc[stop - 1], stop - start)
            left_open = np.zeros(len(a), bool)
            if begins:
                left_open[:stop[0]] = True
            if ends:
                left_open[start[-1]:] = True
            shown = np.flatnonzero(left_open | ((docs >= min_docs) & (doc != last)))
            count = pa.array(new_doc[shown].astype(np.int32), mask=~left_open[shown])
            yield from rows.take(pa.array(shown)).append_column("docs", count).to_batches()

    return run


def _pack_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for lines in batch.column(2):
            gone = np.array(lines.as_py())
            stays = np.ones((gone.max() // 8 + 1) * 8, np.uint8)
            stays[gone] = 0
            packed.append(zlib.compress(np.packbits(stays).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())],
                                         ["doc", "version", "keep"])


def shared_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc, version, keep`` for each document that loses lines.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased.
    A line of at least ``min_chars`` code points found in at least ``min_docs`` documents
    goes everywhere but in the document with the largest id; there all its lines stay.

    ``keep`` is a zlib-compressed bitmap, first line in the highest bit; lines after its
    end stay.  ``version`` is a hash of the text, which tells rows apart that repeat an id;
    they count as one document.  Rows with a null id keep all their lines and don't count.
    """
    whole = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    rows = "a bigint, b bigint, doc bigint, version bigint, line int"
    keys = materialize(whole.mapInArrow(_line_keys(min_chars), rows))
    ordered = keys.repartitionByRange("a", "b", "doc").sortWithinPartitions("a", "b", "doc", "version", "line")
    found = materialize(ordered.mapInArrow(_decide_runs(min_docs), f"{rows}, docs int"))
    left_open = found.where("docs is not null")
    counts = (left_open.groupBy("a", "b").agg(F.sum("docs").alias("n"), F.max("doc").alias("last"))
              .where(F.col("n") >= min_docs).drop("n"))
    # At most two keys per partition are open, so their counts are small at any scale.
    late = left_open.join(F.broadcast(counts), ["a", "b"]).where("doc <> last")
    gone = found.where("docs is null").select("doc", "version", "line").unionByName(
        late.select("doc", "version", "line"))
    return (gone.groupBy("doc", "version").agg(F.collect_set("line").alias("lines"))
            .mapInArrow(_pack_bits, "doc bigint, version bigint, keep binary"))


def kept_lines(text: str, keep: bytes) -> list[str]:
    lines = text.split("\n")
    stays = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].tolist()
    stays += [1] * (len(lines) - len(stays))
    return [line for line, stay in zip(lines, stays) if stay]


def drop_shared_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      counts: bool = False) -> DataFrame:
    """``docs`` with each text cut down to the lines that ``bitmaps`` keeps.

    With ``counts`` two longs follow: ``n_lines``, before dropping, and ``n_dropped``.  A
    text that loses every line becomes empty; a null text stays null and has one line.
    Columns of these two names are then replaced.
    """
    if counts:
        docs = docs.drop("n_lines", "n_dropped")
    doc, version, keep = (free_name(docs, name) for name in ("_doc", "_version", "_keep"))
    named = bitmaps.select(F.col("doc").alias(doc), F.col("version").alias(version), F.col("keep").alias(keep))
    joined = docs.join(named, (F.col(id_col) == F.col(doc)) & (F.xxhash64(text_col) == F.col(version)), "left")
    joined = joined.drop(doc, version)
    at = docs.columns.index(text_col)
    schema = extended(docs.schema, "n_lines bigint, n_dropped bigint") if counts else docs.schema
    names = [*docs.columns, *(["n_lines", "n_dropped"] if counts else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            lines = pc.add(pc.fill_null(pc.count_substring(texts, "\n"), 0), 1).cast(pa.int64())
            dropped = np.zeros(batch.num_rows, np.int64)
            changed = np.flatnonzero(batch.column(len(batch.columns) - 1).is_valid().to_numpy(zero_copy_only=False))
            new = []
            for i in changed:
                stay = kept_lines(texts[i].as_py() or "", batch.column(len(batch.columns) - 1)[i].as_py())
                dropped[i] = lines[i].as_py() - len(stay)
                new.append("\n".join(stay))
            mask = np.zeros(batch.num_rows, bool)
            mask[changed] = True
            columns = list(batch.columns[:-1])
            columns[at] = pc.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type))
            yield pa.RecordBatch.from_arrays([*columns, *([lines, pa.array(dropped)] if counts else [])], names)

    return joined.mapInArrow(run, schema)
