"""Pattern rules in the short form of filter lists."""

from __future__ import annotations

import random
import re

import pytest

from seriesframe.llm import jobs, url_rules


@pytest.mark.parametrize("pattern, hits, misses", [
    ("||ads.com^", ["ads.com", "x.ads.com/a", "ads.com:80/"], ["bads.com/", "ads.com.org/", "x.org/ads.com"]),
    ("/get/*.exe|", ["a.org/get/x/Setup.EXE"], ["a.org/get/x.exe/", "a.org/forget/x.ex"]),
    ("|news.", ["news.org/"], ["my.news.org/"]),
    ("bann*er", ["a.org/BANNER", "a.org/bann/er"], ["a.org/ban"]),
])
def test_signs_of_patterns(pattern, hits, misses):
    index = url_rules.RuleIndex([url_rules.pattern_rule(pattern)])
    assert all(index.match(a) for a in hits) and not any(index.match(a) for a in misses)


def test_many_rules_equal_trying_every_rule(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(3000)]

    def joined(signs, n):
        return "".join(rng.choice(words) + rng.choice(signs) for _ in range(n))

    made = {rng.choice(["", "|", "||", "/", "*"]) + joined(["/", ".", "*", "^", "-", ""], rng.randint(1, 3))
            + rng.choice(["", "|"]) for _ in range(10_000)}
    table = spark.createDataFrame([(p, rng.random() < 0.2) for p in made] + [(None, True), ("", None)],
                                  "pattern string, allow boolean")
    rules = url_rules.table_rules(table)
    assert len(rules) == len(made)
    index, compiled = url_rules.RuleIndex(rules), [(r, re.compile(r.pattern)) for r in rules]
    tried = matched = 0
    for _ in range(150):
        address = joined(["."], 2) + "org/" + joined(["/", "-", ""], 4)
        hits = [r for r, pattern in compiled if pattern.search(address)]
        found = index.match(address)
        assert (found.rank if found else None) == max((r.rank for r in hits), default=None)
        assert {r.name for r in hits} <= {r.name for r, _ in index.candidates(address)}
        tried += sum(bool(r.words) for r, _ in index.candidates(address))
        matched += bool(hits)
    filed = sum(bool(r.words) for r in rules)
    assert matched and filed > 5000 and tried < 0.01 * filed * 150


def test_pages_are_blocked_for_a_reason(spark, small_dir):
    rows = jobs.judged_urls(spark, small_dir).collect()
    assert {r.verdict for r in rows if r.rule is None and r.pattern is None} == {"allow"}
    assert {r.verdict for r in rows if r.pattern} == {"block"}
