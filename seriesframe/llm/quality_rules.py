"""Quality filtering by rules that vote, weighed by weak supervision.

Asking a document to pass every rule throws away good documents with one odd trait.  Here
each rule votes good, votes bad or abstains.  Expectation-maximisation over the counts of
vote patterns estimates, without labels, how often each rule is right about good and about
bad documents.  The posterior probability of being good then decides.

Everything runs as SQL functions inside Spark.  Only the table of vote patterns, at most
3 to the number of rules, is read by the Spark driver, to fit two numbers per rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesframe.llm.tables import ASCII_SPACE

WINDOW = 3
LEAST_RIGHT_ON_GOOD = 0.995


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class VotingRule:
    """Votes good up to ``good``, bad above ``bad``, and abstains between."""

    name: str
    value: Column
    good: float
    bad: float

    def vote(self) -> Column:
        return F.when(self.value > self.bad, -1).when(self.value <= self.good, 1).otherwise(0)


def default_rules() -> list[VotingRule]:
    """One rule per kind of bad text: rules that see the same fault would count it twice."""
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(10))  # one in three lines is nothing yet
    repeated = F.greatest(lines, _share("n_repeat_words", "n_words"))
    return [
        VotingRule("symbols", _share("n_symbols", "word_chars"), 0.01, 0.04),
        VotingRule("capitals", _share("n_capitals", "word_chars"), 0.15, 0.4),
        VotingRule("repetition", repeated, 0.1, 0.3),
        VotingRule("word_length", _share("word_chars", "n_words"), 15.0, 25.0),
    ]


def _covered_words(hashes: Column) -> Column:
    """Words in windows that occur twice or more, each word counted once."""
    size = F.size(hashes)
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(rows: Column) -> Column:
        again = F.filter(rows, lambda x, k: (x["h"] == F.get(rows, k - 1)["h"]).eqNullSafe(F.lit(True))
                         | (x["h"] == F.get(rows, k + 1)["h"]).eqNullSafe(F.lit(True)))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda acc, p: F.struct(
            p.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n")), lambda acc: acc["n"])

    # A one-element array binds the sorted rows to a name, so they are built once.
    return F.when(F.size(F.array_distinct(hashes)) == size, 0).otherwise(
        F.transform(F.array(placed), covered)[0])


def add_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of words, characters, lines and repeats of the whole text, all longs.

    Words are runs of anything but ASCII white space.  A null text has none.  Columns named like
    a count are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = (
        docs.withColumn("_words", F.filter(F.split(text, f"{ASCII_SPACE}+"), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{ASCII_SPACE[1:]}")))
        .withColumn("_joined", F.array_join("_words", ""))
        .withColumn("_windows", F.when(F.size("_words") >= WINDOW, F.transform(
            F.slice("_words", F.lit(1), F.size("_words") - (WINDOW - 1)),
            lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, WINDOW)))))
            .otherwise(F.array().cast("array<bigint>")))
    )
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length("_joined"),
        "n_symbols": F.regexp_count("_joined", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _covered_words(F.col("_windows")),
        "n_lines": F.size("_lines"),
        "n_capitals": F.regexp_count("_joined", F.lit(r"\p{Lu}")),
    }
    others = [f"`{c}`" for c in docs.columns if c.lower() not in measures]
    return counted.select(*others, *(c.cast("long").alias(n) for n, c in measures.items()))


@dataclass
class VoteModel:
    """Prior of a good document, and how often each rule's vote is right about good and
    about bad ones."""

    prior: float
    right_on_good: list[float]
    right_on_bad: list[float]

    def log_odds(self, votes: list) -> list:
        """Summands of the log odds of being good; votes are numbers."""
        return [math.log(self.prior / (1 - self.prior)), *(
            0.0 if v == 0 else math.log(g / (1 - b)) if v > 0 else math.log((1 - g) / b)
            for v, g, b in zip(votes, self.right_on_good, self.right_on_bad))]

    def probability(self, votes: list[Column]) -> Column:
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for v, g, b in zip(votes, self.right_on_good, self.right_on_bad):
            odds = odds + F.when(v > 0, math.log(g / (1 - b))).when(v < 0, math.log((1 - g) / b)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: list[tuple[list[int], int]], rounds: int = 100) -> VoteModel:
    """Estimate the model from distinct vote patterns and their counts.

    A document with any bad vote starts as probably bad.  Pseudo-counts keep every rate
    inside (0, 1).  Rules are taken to be right about good documents nearly always, without
    which the two classes could settle on another trait, such as one kind of bad text
    against all the rest.
    """
    rules = len(patterns[0][0]) if patterns else 0
    good = [0.01 if min(votes, default=0) < 0 else 0.99 for votes, _ in patterns]
    model = VoteModel(0.5, [0.9] * rules, [0.5] * rules)
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        model = VoteModel((sum(g * n for g, (_, n) in zip(good, patterns)) + 9) / (total + 10), [], [])
        for r in range(rules):
            voted = [(g, n, votes[r]) for g, (votes, n) in zip(good, patterns) if votes[r]]
            good_voted = sum(g * n for g, n, _ in voted)
            bad_voted = sum((1 - g) * n for g, n, _ in voted)
            on_good = max(LEAST_RIGHT_ON_GOOD, (sum(g * n for g, n, v in voted if v > 0) + 9.9) / (good_voted + 10))
            on_bad = (sum((1 - g) * n for g, n, v in voted if v < 0) + 2) / (bad_voted + 4)
            model.right_on_good.append(on_good)
            model.right_on_bad.append(on_bad)
        new = [1 / (1 + math.exp(-sum(model.log_odds(votes)))) for votes, _ in patterns]
        moved = max((abs(a - b) for a, b in zip(new, good)), default=0)
        good = new
        if moved < 1e-6:
            break
    return model


def judge_quality(measured: DataFrame, rules: list[VotingRule] | None = None, threshold: float = 0.5) -> DataFrame:
    """Add ``p_good``, the posterior probability, and ``kept``.

    ``measured`` comes from :func:`add_measures`; write it out first, as it is read twice.
    ``base_failed`` marks texts under 50 words or with over half their words in repeated
    windows; these are never kept.  An empty table gives an empty table.  Columns named like an added one are
    replaced.
    """
    measured = measured.drop("base_failed", "p_good", "kept")
    rules = rules or default_rules()
    names = [f"_vote_{r.name}" for r in rules]
    voted = measured.select("*", *(r.vote().alias(n) for r, n in zip(rules, names)))
    voted = voted.withColumn("base_failed", (F.col("n_words") < 50)
                             | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    patterns = [([r[n] for n in names], r["count"]) for r in voted.groupBy(*names).count().collect()]
    p = fit_votes(patterns).probability([F.col(n) for n in names])
    return (voted.withColumn("p_good", p)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)).drop(*names))
