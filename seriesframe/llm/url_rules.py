"""URL filtering by pattern rules that are looked up by their rarest literal word.

A rule list can hold a hundred thousand regular expressions, far too many to try on
each URL.  Every rule is filed under one literal word that any URL it matches must
contain, the word that fewest rules share.  A URL's own words fetch the rules filed
under them, and only those run.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from seriesframe.config import has_at_most

MAX_RULES = 500_000
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(r"[a-z0-9]+")
_SPLIT = re.compile(r"://([^/?#]*)([^?#]*)", re.S)

OUTPUT = "host string, path string, rule string, pattern string, verdict string"


def ascii_words(text: str) -> list[str]:
    return _WORD.findall(text.translate(_UPPER))


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs against ``host + path``; ``words`` are literals that every match
    holds as whole words.  Of several matching rules the highest ``rank`` wins."""

    name: str
    pattern: str
    words: tuple[str, ...]
    allow: bool
    rank: tuple
    by_site: bool = False


def site_rule(host: str, path: str, allow: bool) -> Rule:
    """A rule for a host with all its subdomains and every path that starts with ``path``.
    The longest site rule wins, and any site rule goes before word rules."""
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    # The last word of the path may go on in the URL, so it isn't a whole word of it.
    words = ascii_words(host) + ascii_words(re.sub(r"[A-Za-z0-9]+$", "", path))
    return Rule(host + path, pattern, tuple(words), allow, (1, len(host + path), len(host)), True)


def word_rule(word: str, within: str = "host") -> Rule:
    """Block URLs with this whole word in their host, or anywhere."""
    scope = r"^[^/]*" if within == "host" else ""
    return Rule(word, rf"{scope}(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,), False, (0, len(word), 0))


def pattern_rule(pattern: str, allow: bool = False) -> Rule:
    """A rule in the short form of filter lists, whatever the case of its letters.

    ``*`` stands for any characters, ``^`` for a separator or the end, ``||`` at the start for
    the start of the host or of one of its parents, ``|`` for the start or end of the address.
    The longest of several patterns that match wins, and of equally long ones one that allows.
    """
    body = pattern.translate(_UPPER)
    start = "||" if body.startswith("||") else "|" if body.startswith("|") else ""
    end = "|" if body.endswith("|") and len(body) > len(start) else ""
    body = body[len(start):len(body) - len(end)]
    parts = {"*": ".*", "^": r"(?:[^a-z0-9_.%-]|\Z)"}
    regex = {"||": r"^(?:[^/]*\.)?", "|": "^", "": ""}[start] + "".join(parts.get(c) or re.escape(c) for c in body)
    # A word at an open end, or beside a star, may go on in the URL.
    edged = (start and "|") + body + end
    words = re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", edged)
    return Rule(pattern, f"(?ais:{regex}{end and r'\Z'})", tuple(words), allow, (0, len(pattern), allow))


def table_rules(table: DataFrame) -> list[Rule]:
    """Pattern rules from a table of ``pattern`` and ``allow``; a null ``allow`` blocks, and null
    or empty patterns are left out.  Every worker holds all rules, so more than ``MAX_RULES``
    are refused."""
    usable = table.where("pattern <> ''").select("pattern", "allow").distinct()
    if not has_at_most(usable, MAX_RULES):
        raise ValueError(f"a rule table can have at most {MAX_RULES} rules")
    return [pattern_rule(r.pattern, bool(r.allow)) for r in usable.collect()]


#: Gambling, adult and pharmacy offers, downloads of programs, and pages for machines.
BLOCKED_PATTERNS = ("/casino/", "/online-casino", "/poker/", "/sports-betting/", "/porn/", "/xxx/", "/escorts/",
                    "/viagra", "/payday-loans", "/warez/", "/crack/*.zip|", "/download/*.exe|", "/torrents/*.torrent|",
                    "/wp-login.php|", "/cgi-bin/", "||cheap-pills.", "||online-pharmacy.", "||doubleclick.net^",
                    "||*.onion/")

#: Words that mark gambling, adult and spam sites when they stand in a host name.
BLOCKED_HOST_WORDS = ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot",
                      "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")


class RuleIndex:
    def __init__(self, rules: Iterable[Rule]):
        rules = list(rules)
        shared = Counter(w for r in rules for w in set(r.words))
        self.by_word: dict[str, list] = defaultdict(list)
        self.always: list = []
        for r in rules:
            entry = (r, re.compile(r.pattern))
            if r.words:
                self.by_word[min(set(r.words), key=lambda w: (shared[w], -len(w), w))].append(entry)
            else:
                self.always.append(entry)

    def candidates(self, address: str) -> Iterator[tuple[Rule, re.Pattern]]:
        """The rules filed under a word of ``host + path``, and those without one."""
        yield from self.always
        for word in set(ascii_words(address)):
            yield from self.by_word.get(word, ())

    def match(self, address: str) -> Rule | None:
        """The winning rule for ``host + path``, if any."""
        best = None
        for rule, pattern in self.candidates(address):
            if (best is None or rule.rank > best.rank) and pattern.search(address):
                best = rule
        return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case, and path; both empty without a ``://``."""
    found = _SPLIT.search(url) if url else None
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str, url_col: str = "url") -> DataFrame:
    """One row per page: its id, host, path, the site rule and the word rule that
    decided (null if none), and ``verdict`` allow or block.

    Pages that no rule matches are allowed, those without a usable URL too.  Only the two
    named columns are read.
    """
    rules = tuple(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules)
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = index.match(host + path)
                site = rule.name if rule and rule.by_site else None
                word = rule.name if rule and not rule.by_site else None
                rows.append((host, path, site, word, "allow" if rule is None or rule.allow else "block"))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                [id_col, "host", "path", "rule", "pattern", "verdict"])

    picked = pages.select(id_col, url_col)
    kind = picked.schema[id_col].dataType.simpleString()
    return picked.mapInArrow(judge, f"`{id_col}` {kind}, {OUTPUT}")
