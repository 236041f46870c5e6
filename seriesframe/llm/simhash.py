"""Near-duplicate documents by SimHash and a self-join of binary tries.

A fingerprint is 64 majority votes over the hashes of a text's shingles.  Documents are
linked when their fingerprints differ in at most ``max_bits`` bits, and every document
gets the smallest id it can reach over links.

Two fingerprints within ``max_bits`` agree on at least one of ``max_bits + 1`` blocks of
bits.  So each fingerprint is sent to one group per block, where it meets all that share
the block.  A group is a binary trie over the fingerprints, rotated to put the shared
block first.  Pairs of its nodes are walked down together: each step adds the bit in
which the two subtrees differ, and a pair is dropped when the sum passes ``max_bits``, or
when both subtrees are known to lie in one component already.  That second rule keeps a
large group of near copies from listing all its pairs.

Only distinct fingerprints take part, so any number of copies costs one trie leaf.  A
group far larger than the rest is cut into pairs of subtrees that separate tasks walk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.config import materialize
from seriesframe.llm.components import component_roots

SEED = 42
BITS = 64
#: A group is cut when it holds more fingerprints than this and than eight mean groups.
LARGE_GROUP = 20_000
CUT_BITS = 6
PAIRS_AT_ONCE = 200_000
#: A task holds this many turned fingerprints on average, with about 250 bytes each.
PRINTS_PER_TASK = 400_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # both act on ASCII only
    if not words:
        return 0
    shingles = [words] if len(words) < shingle_words else zip(*(words[k:] for k in range(shingle_words)))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(b" ".join(s), SEED) for s in shingles])
    grid = np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8)
    n = len(grid)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 65536):
        ones += np.unpackbits(grid[start:start + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id_col`` and ``fp``, the fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], [id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fp bigint")


class _Forest:
    """Components of the leaves of one task, as an array of smallest members."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.changes = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        root = self.root
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while True:
                further = root[root]
                if np.array_equal(further, root):
                    break
                root = further
        self.root = root
        #: Equal at two leaves when all leaves between them are in one component.
        self.changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])


def join_tries(leaves: np.ndarray, pairs: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Root leaf of each leaf after linking all within ``max_bits``.

    ``leaves`` are unsigned fingerprints, sorted and distinct within each trie.  ``pairs``
    has rows ``a_from, a_to, b_from, b_to, bits``: two subtrees as ranges of leaves whose
    first ``depth`` bits are equal inside each, and the bits in which the two differ.
    """
    n = len(leaves)
    forest = _Forest(n)
    # ones[d][i]: leaves before i with bit d set, so a range splits without a search.
    ones = {d: np.concatenate([[0], np.cumsum((leaves >> np.uint64(BITS - 1 - d)) & np.uint64(1), dtype=np.int32)], dtype=np.int32)
            for d in range(depth, BITS)}
    stack = [(depth, pairs)]
    while stack:
        d, todo = stack.pop()
        if len(todo) > PAIRS_AT_ONCE:
            stack.append((d, todo[PAIRS_AT_ONCE:]))
            todo = todo[:PAIRS_AT_ONCE]
        a0, a1, b0, b1, bits = todo.T
        lone = (a1 - a0 == 1) & (b1 - b0 == 1)
        if lone.any():
            i, j = a0[lone], b0[lone]
            near = np.bitwise_count(leaves[i] ^ leaves[j]) <= max_bits
            if near.any():
                forest.link(i[near], j[near])
            todo = todo[~lone]
        if not len(todo) or d == BITS:
            continue
        a0, a1, b0, b1, bits = todo.T
        one = forest.changes[a0] == forest.changes[a1 - 1]
        one &= forest.changes[b0] == forest.changes[b1 - 1]
        one &= forest.root[a0] == forest.root[b0]
        a0, a1, b0, b1, bits = todo[~one].T
        am = a1 - (ones[d][a1] - ones[d][a0])
        bm = b1 - (ones[d][b1] - ones[d][b0])
        same = a0 == b0
        apart = ~same
        near = np.concatenate([np.stack([a0, am, b0, bm, bits], 1), np.stack([am, a1, bm, b1, bits], 1)])
        far = np.concatenate([np.stack([a0, am, bm, b1, bits + 1], 1),
                              np.stack([am, a1, b0, bm, bits + 1], 1)[apart]])
        far = far[far[:, 4] <= max_bits]
        for part in (far, near):  # near subtrees are walked first and spare work in far ones
            full = (part[:, 1] > part[:, 0]) & (part[:, 3] > part[:, 2])
            full &= (part[:, 0] != part[:, 2]) | (part[:, 1] - part[:, 0] > 1)
            if full.any():
                stack.append((d + 1, part[full]))
    return forest.root


def _starting_pairs(trie: np.ndarray, cut: np.ndarray, leaves: np.ndarray, depth: int) -> np.ndarray:
    """One pair per trie: the trie with itself, or the two subtrees named in ``cut``."""
    starts = np.flatnonzero(np.concatenate([[True], (trie[1:] != trie[:-1]) | (cut[1:] != cut[:-1])]))
    ends = np.concatenate([starts[1:], [len(trie)]])
    pairs = np.stack([starts, ends, starts, ends, np.zeros_like(starts)], 1)
    width = 1 << CUT_BITS
    for k in np.flatnonzero(cut[starts] >= 0):
        low, high = divmod(int(cut[starts[k]]), width)
        if low != high:
            part = (leaves[starts[k]:ends[k]] >> np.uint64(BITS - depth - CUT_BITS)) & np.uint64(width - 1)
            middle = starts[k] + int((part == low).sum())
            pairs[k] = starts[k], middle, middle, ends[k], 0
    return pairs[(pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2])]


def _join_partition(block_bits: int, max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[], [], []]
        for batch in batches:
            for k in range(3):
                columns[k].append(batch.column(k).to_numpy(zero_copy_only=False))
        if not columns[0]:
            return
        block, cut, fp = (np.concatenate(c) for c in columns)
        turn = (block * block_bits).astype(np.uint64)
        raw = fp.view(np.uint64)
        back = (np.uint64(BITS) - turn) % np.uint64(BITS)
        leaves = np.where(turn == 0, raw, (raw << turn) | (raw >> back))
        trie = (leaves >> np.uint64(BITS - block_bits)).astype(np.int64) * BITS + block
        order = np.lexsort((leaves, cut, trie))
        trie, cut, leaves, fp = trie[order], cut[order], leaves[order], fp[order]
        root = join_tries(leaves, _starting_pairs(trie, cut, leaves, block_bits), block_bits, max_bits)
        linked = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[root[linked]])], ["u", "v"])

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``u, v`` that connect all fingerprints within ``max_bits`` of each other:
    enough for the components, not every pair.  ``prints`` has distinct longs ``fp``."""
    blocks = max_bits + 1
    width = BITS // blocks
    turned = prints.withColumn("block", F.explode(F.array(*(F.lit(k) for k in range(blocks)))))
    left = F.expr(f"shiftleft(fp, block * {width})")
    right = F.when(F.col("block") > 0, F.expr(f"shiftrightunsigned(fp, {BITS} - block * {width})")).otherwise(F.lit(0))
    turned = turned.withColumn("turned", left.bitwiseOR(right)).withColumn(
        "shared", F.shiftrightunsigned("turned", BITS - width))
    sizes = turned.groupBy("block", "shared").count()
    n = prints.count()
    limit = max(LARGE_GROUP, 8 * n // (1 << width))
    # At most one group in LARGE_GROUP / blocks fingerprints, so this side stays small.
    large = F.broadcast(sizes.where(F.col("count") > limit).select("block", "shared", F.lit(True).alias("large")))
    near = [[min(s, t) * (1 << CUT_BITS) + max(s, t) for t in range(1 << CUT_BITS)
             if (s ^ t).bit_count() <= max_bits] for s in range(1 << CUT_BITS)]
    table = F.array(*(F.array(*map(F.lit, row)) for row in near))
    part = F.shiftrightunsigned("turned", BITS - width - CUT_BITS).bitwiseAND(F.lit((1 << CUT_BITS) - 1))
    cuts = F.when(F.col("large"), F.get(table, part.cast("int"))).otherwise(F.array(F.lit(-1)))
    spread = (turned.join(large, ["block", "shared"], "left").withColumn("cut", F.explode(cuts))
              .repartition(max(1, math.ceil(blocks * n / PRINTS_PER_TASK)), "block", "shared", "cut")
              .select("block", "cut", "fp"))
    return spread.mapInArrow(_join_partition(width, max_bits), "u bigint, v bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fp`` (signed long) and ``component_id``, the
    smallest id reachable over links.

    Texts without words (null, empty, only white space) have fingerprint 0 and are linked
    like any other, so they form one group.  Rows that repeat an id are kept, and each
    joins the component of its own text.  A null id takes part and is never the smallest.
    """
    rows = materialize(add_fingerprints(docs, id_col, text_col, shingle_words))
    prints = materialize(rows.groupBy("fp").agg(F.min(id_col).alias("first_id")))
    roots = materialize(component_roots(near_links(prints.select("fp"), max_bits))
                        .select(F.col("u").alias("fp"), F.col("v").alias("root")))
    rooted = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(id_col, "fp", "component_id")
