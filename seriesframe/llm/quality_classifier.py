"""Expected quality grade of a text, by ordinal regression on rated documents.

Ratings come in ordered grades.  A cumulative-link model gives every text one score, the
sum of weights of its hashed words, and cuts the score at ordered thresholds:
``P(grade > k) = logistic(score - threshold[k])``.  All grades share the weights, so rare
grades borrow strength from the others.  The result is an expected grade and the
probability of reaching a wanted grade, by which documents are selected.

The model is fitted on a bounded sample of rated documents; scoring reads every text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesframe.llm.tables import extended

BUCKETS = 1 << 18
MAX_RATED = 12_000
#: Traits in fewer rated documents than this keep weight 0.
LEAST_DOCUMENTS = 5
#: So do traits whose documents are graded less than this many standard deviations from the rest.
LEAST_DEVIATION = 4.0
#: Words count by their first letters too, so that rare endings of a known stem are recognised.
STEM_LETTERS = (4, 5)
STEPS = 250
RIDGE = 1e-3

_MARK_AFTER_LETTER = re.compile(r"[!-/:-@\[-`{-~](?<=[^\W\d_].)")


def traits(text: str) -> set[str]:
    """Distinct words in lower case, their stems, runs of marks, and how much the text repeats
    itself and shouts.  All but words and marks hold a space, so no word equals one."""
    words = _MARK_AFTER_LETTER.sub(r" \g<0>", text).split()
    found = {w.lower() for w in words}
    if words:
        fresh = len(found) / len(words) ** 0.5
        found |= {w[:n] + " " for n in STEM_LETTERS for w in found if len(w) > n}
        found.add(f"fresh {min(int(fresh), 6)}")
        found.add(f"capitals {round(3 * sum(map(str.isupper, words)) / len(words))}")
    return found


def bucket(trait: str) -> int:
    return zlib.crc32(trait.encode()) % BUCKETS


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)``, one column per threshold."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def telling_buckets(row: np.ndarray, column: np.ndarray, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """Whether the grades of the texts with each bucket differ from all grades by more than
    chance.  The many words that tell nothing would otherwise add noise to long texts."""
    n = np.bincount(column, minlength=BUCKETS)
    deviation = np.zeros(BUCKETS)
    for k in range(n_grades - 1):
        share = np.mean(grades > k)
        above = np.bincount(column, (grades > k)[row], BUCKETS)
        chance = np.sqrt(np.maximum(n * share * (1 - share), 1e-9))
        deviation = np.maximum(deviation, np.abs(above - n * share) / chance)
    return (n >= LEAST_DOCUMENTS) & (deviation > LEAST_DEVIATION)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
    """Fit by accelerated gradient steps.  ``rows`` hold the buckets of each text.

    Without any rows every text gets the highest grade.
    """
    weights = np.zeros(BUCKETS)
    if not len(rows):
        return OrdinalModel(weights, np.full(n_grades - 1, -30.0))
    column = np.concatenate(rows).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    telling = telling_buckets(row, column, grades, n_grades)[column]
    row, column = row[telling], column[telling]
    used, column = np.unique(column, return_inverse=True)
    shares = np.array([(np.sum(grades > k) + 0.5) / (len(grades) + 1) for k in range(n_grades - 1)])
    # thresholds = first, then positive steps, so that they stay in order
    start = -np.log(shares / (1 - shares))
    theta = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        w, gaps = theta[:len(used)], np.exp(theta[len(used) + 1:])
        cuts = theta[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(row, w[column], len(rows))
        above = 1 / (1 + np.exp(-np.clip(scores[:, None] - cuts, -30, 30)))
        padded = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        chance = np.maximum(padded[at, grades] - padded[at, grades + 1], 1e-9)
        slope = np.hstack([np.zeros((len(rows), 1)), above * (1 - above), np.zeros((len(rows), 1))])
        upper, lower = slope[at, grades] / chance, slope[at, grades + 1] / chance
        by_cut = np.zeros_like(above)  # descent direction of each threshold
        for k in range(n_grades - 1):
            by_cut[:, k] = upper * (grades == k + 1) - lower * (grades == k)
        cut_slope = by_cut.mean(axis=0)
        gradient = np.concatenate([
            np.bincount(column, (lower - upper)[row], len(used)) / len(rows) + RIDGE * w,
            [cut_slope.sum()], gaps * np.cumsum(cut_slope[::-1])[::-1][1:]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights[used] = theta[:len(used)]
    gaps = np.exp(theta[len(used) + 1:])
    return OrdinalModel(weights, theta[len(used)] + np.concatenate([[0], np.cumsum(gaps)]))


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text",
          max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on at most ``max_rated`` rated documents, picked by a hash of their id.

    ``ratings`` has the id and ``grade``, an int from 0.  Null grades and ids are left out.
    """
    picked = (ratings.where(F.col("grade").between(0, n_grades - 1)).select(id_col, "grade")
              .orderBy(F.xxhash64(id_col), id_col, "grade").limit(max_rated))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(sorted({bucket(t) for t in traits(x or "")}), np.int32)
                    for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["grade", "buckets"])

    found = (docs.select(id_col, text_col).join(F.broadcast(picked), id_col).select(F.col("grade").cast("int"), text_col)
             .mapInArrow(hashed, "grade int, buckets array<int>").toArrow())
    rows = [np.asarray(x.values) for x in found.column("buckets")]
    return fit_ordinal(rows, found.column("grade").to_numpy().astype(np.int64), n_grades)


def score(docs: DataFrame, model: OrdinalModel, wanted: int, text_col: str = "text",
          threshold: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``p_wanted`` (the probability of grade ``wanted`` or more)
    and ``kept``, true when that reaches ``threshold``.  A null text counts as empty.  Columns
    of these names are replaced."""
    docs = docs.drop("expected_grade", "p_wanted", "kept")
    at = docs.columns.index(text_col)
    sent = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))
    names = [*docs.columns, "expected_grade", "p_wanted", "kept"]
    schema = extended(docs.schema, "expected_grade double, p_wanted double, kept boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = sent.value
        known = OrdinalModel(weights, thresholds)
        by_bucket = weights.tolist()
        for batch in batches:
            scores = np.array([sum([by_bucket[b] for b in {bucket(t) for t in traits(x.as_py() or "")}])
                               for x in batch.column(at)], float)
            above = known.above(scores)
            p = above[:, wanted - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(p), pa.array(p >= threshold)], names)

    return docs.mapInArrow(run, schema)
