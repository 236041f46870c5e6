"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from seriesframe.llm import (html_text, line_dedup, packing, piece_encoding, quality_classifier, quality_rules,
                             sharding, simhash, url_rules)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LETTERS = "aabcde théin  \n\t ▁é́ñßİΣσ中🙂<|s>09.,'*ABC"
ODD = [None, "", " ", "\n\n", "one", "A b", "x" * 5000, "word " * 3000]


def random_texts(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def documents(spark, texts, extra: bool = False):
    """Rows with ids from 0, and if asked a column whose name the operators might use too."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string").repartition(3)
    return df if extra else df.drop("line")


def components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest id reachable from each id, by comparing all pairs."""
    root = {i: i for i in prints}
    for i in sorted(prints):
        for j in sorted(prints):
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    return root


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + random_texts(1500) + [" " * 40 + "the", "the" + " " * 33]
    got = piece_encoding.encode_texts(documents(spark, texts, True), path, decoded_col="decoded").collect()
    assert len(got) == len(texts) and got[0].line == "kept"
    for r in got:
        ids = model.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == model.decode(ids)


def test_word_tokens_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [t or "" for t in ODD] + random_texts(3000) + ["a<|endoftext|>b", "A<|ENDOFTEXT|>b", "ΟΔΟΣ,a"]
    whole = Tokenizer.from_file(path)
    for text, ids in zip(texts, packing.WordTokens(path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_fills_every_limit_and_loses_nothing(spark):
    room = packing.Room(tokens=50, documents=3, attention=1500)
    lengths = [random.Random(i).randint(1, 38) for i in range(400)]
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = defaultdict(list)
    for r in packing.pack_pieces(pieces, room).collect():
        packed[r.sequence_id].append((r.offset, r.length))
    assert sorted(n for rows in packed.values() for _, n in rows) == sorted(lengths)
    for rows in packed.values():
        rows.sort()
        assert [o for o, _ in rows] == [sum(n for _, n in rows[:k]) for k in range(len(rows))]
        assert len(rows) <= 3 and sum(n for _, n in rows) <= 50 and sum(n * n for _, n in rows) <= 1500
    assert packing.pack_pieces(pieces.limit(0), room).count() == 0


def test_long_documents_are_cut_into_full_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(documents(spark, [None, "a " * 4095, "a " * 4096]), path, packing.Room(), 1)
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in pieces.collect()) == [
        (0, 0, 0, 1), (1, 0, 0, 4096), (2, 0, 0, 4096), (2, 1, 4096, 1)]


def brute_lines(texts: list[str | None], min_chars: int, min_docs: int) -> dict[int, str]:
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    return {i: "\n".join(x for x in (text or "").split("\n") if len(key(x)) < min_chars
                         or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i)
            for i, text in enumerate(texts)}


@pytest.mark.parametrize("partitions", [1, 40])
def test_shared_lines_equal_brute_force(spark, partitions):
    rng = random.Random(5)
    lines = ["", "ab", " Shared LINE ", "shared line\t", "Éa shared", "éa shared", *(f"line {k}" for k in range(30))]
    texts = ODD + ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12))) + "\nin every text" for _ in range(200)]
    docs = documents(spark, texts, True)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        left = line_dedup.drop_shared_lines(
            docs, line_dedup.shared_line_bitmaps(docs, min_chars=5, min_docs=3), counts=True).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = brute_lines(texts, 5, 3)
    assert {r.doc_id: r.text or "" for r in left} == want
    assert all(r.n_lines == (texts[r.doc_id] or "").count("\n") + 1 for r in left)
    assert line_dedup.shared_line_bitmaps(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(9)
    base = [[rng.choice("abcdefghijkl") * rng.randint(1, 4) for _ in range(80)] for _ in range(12)]
    texts = list(ODD)
    for words in base:
        for _ in range(8):
            words = list(words)
            words[rng.randrange(80)] = "changed"
            texts.append(" ".join(words))
    prints = {}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [words[k:k + 3] for k in range(len(words) - 2)] or ([words] if words else [])
        hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    want = components(prints, 3)
    got = simhash.near_duplicate_groups(documents(spark, texts, True)).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(texts) - 20
    assert simhash.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark):
    texts = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abcd"}
    rows = [(2, "a"), (1, "a"), (1, "a"), (3, "b"), (3, "b"), (None, "c"), (None, "d"), (None, "d"), (None, "a"), (3, "d")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text[0]) for r in kept) == Counter([(1, "a"), (3, "b"), (None, "c"), (3, "d")])


def test_cut_groups_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 10)
    rng = random.Random(2)
    prints = sorted({0x123456789ABC0000 ^ (rng.getrandbits(12) << rng.choice((0, 10, 30))) for _ in range(200)})
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    root = {p: p for p in prints}
    for r in simhash.component_roots(simhash.near_links(table, 3)).collect():
        root[r.u] = r.v
    assert root == components({p: p for p in prints}, 3)


def test_shards_keep_groups_and_are_even(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 300), (k := rng.randrange(900)), -k) for i in range(2000)]
    items = spark.createDataFrame([(i, n, (a, b)) for i, n, a, b in rows],
                                  "doc_id long, size long, key struct<a:bigint,b:bigint>")
    got = sharding.number_slots(sharding.shard_groups(items, 4), "doc_id").collect()
    shard_of, load, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in got:
        shard_of[r.key.a].add(r.shard)
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(len(s) == 1 for s in shard_of.values())
    assert max(load.values()) - min(load.values()) <= 300
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_slots(sharding.shard_groups(items.limit(0), 4), "doc_id").count() == 0


def test_measures_equal_brute_force(spark):
    texts = ODD + random_texts(200) + ["a b c a b c d", "x x x x x", "one\n one\none\n\n\none"]
    got = {r.doc_id: r for r in quality_rules.add_measures(documents(spark, texts, True)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered)), repr(text[:80])


def test_votes_learn_which_rules_to_trust():
    # Made-up votes: 900 good texts, 100 bad ones of two kinds, and a rule that errs once in 200.
    patterns = [([1, 1, 1], 896), ([1, 1, -1], 4), ([-1, 1, 1], 60), ([1, -1, 0], 40)]
    model = quality_rules.fit_votes(patterns)
    odds = {tuple(v): sum(model.log_odds(v)) for v, _ in patterns}
    assert odds[1, 1, 1] > 1 and odds[-1, 1, 1] < 0 and odds[1, -1, 0] < 0
    assert quality_rules.fit_votes([]).right_on_good == []


def test_judging_an_empty_table(spark):
    empty = documents(spark, ["a"]).limit(0)
    assert quality_rules.judge_quality(quality_rules.add_measures(empty)).count() == 0


def test_grades_on_held_out_texts(spark):
    # Made-up ratings: grade 0 holds runs of marks, grade 1 a rude word, grade 2 neither.
    rng = random.Random(8)
    texts, grades = [], []
    for _ in range(900):
        grade = rng.choice((0, 1, 2, 2))
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(40)]
        if grade == 0:
            words = [w + "***" for w in words]
        elif grade == 1:
            words[rng.randrange(40)] = "rubbish"
        texts.append(" ".join(words))
        grades.append(grade)
    docs = documents(spark, texts + ODD)
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:700])] + [(None, 1), (3, None)],
                                    "doc_id long, grade int")
    model = quality_classifier.train(docs, ratings, 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = {r.doc_id: r for r in quality_classifier.score(docs, model, 2).collect()}
    assert len(got) == len(texts) + len(ODD)
    right = sum(got[i].kept == (grades[i] == 2) for i in range(700, 900))
    assert right >= 190
    unrated = quality_classifier.train(docs, ratings.limit(0), 3)
    assert all(r.kept for r in quality_classifier.score(docs, unrated, 2).collect())


def test_unseen_endings_of_a_telling_stem_are_recognised():
    """Made-up words: those that start with "grolf" mark the lower grade."""
    rng = random.Random(5)

    def text(low: bool) -> str:
        words = ["".join(rng.choices("aeioul", k=6)) for _ in range(30)]
        return " ".join(words + ["grolf" + "".join(rng.choices("mnprst", k=5))] * low)

    grades = np.array([i % 2 for i in range(400)])
    rows = [np.array(sorted({quality_classifier.bucket(t) for t in quality_classifier.traits(text(bool(g == 0)))}))
            for g in grades]
    model = quality_classifier.fit_ordinal(rows[:300], grades[:300], 2)
    above = model.above(np.array([model.weights[x].sum() for x in rows[300:]]))[:, 0] >= 0.5
    assert (above == grades[300:]).mean() >= 0.97


def test_main_text():
    page = """<html><head><title>no</title><style>p{}</style></head><body><header>Site. Name.</header>
        <nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice">We use cookies, always, everywhere.</div>
        <div id=content><h2>A &lt;b&gt; title</h2><p>First  part,
        with <b>bo</b>ld and &eacute;t&#233;.<p>Second<br>part.<script>var t="</p>";</script></div>
        <div class="user comments"><p>Great article, thank you, really.</p></div><footer>The end.</footer>"""
    assert html_text.main_text(page) == "A <b> title\n\nFirst part, with bold and été.\n\nSecond part."
    assert html_text.main_text(None) == html_text.main_text("<") .strip("<") == html_text.main_text("<p></p>") == ""


@pytest.mark.parametrize("names", ["site has-sidebar", "no-sidebar", "post comments-open", "sidebar"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_of_a_wrapper_dont_drop_the_article(names, tag):
    page = f"""<body><div class="{names}"><{tag}><p>The first part, quite long.</p><p>The second part, as long.</p></{tag}>
        <div class="sidebar"><p>Other news, all day.</p></div><div id="comments" class="comments-area">
        {'<article class="comment-body"><p>I agree, thank you.</p></article>' * 9}</div></div></body>"""
    assert html_text.main_text(page) == "The first part, quite long.\n\nThe second part, as long."


def test_comments_longer_than_the_story_dont_replace_it():
    page = f"""<div id=story><p>A short story, told well, with an end.</p></div>
        <div class="comments">{'<article><p>I agree, thank you, really.</p></article>' * 4}</div>"""
    assert html_text.main_text(page) == "A short story, told well, with an end."


@pytest.mark.parametrize("around", ["article", "div"])
def test_short_parts_of_the_article_stay(around):
    long = "A long sentence, with commas, and more to say, again and again; " * 7
    page = f"""<ul><li><a href=x>Home</a><li><a href=y>All recipes</a></ul><{around}><h2>Soup</h2><p>{long}</p><p>{long}</p>
        <div><ul><li>Salt<li>2 eggs</ul></div><table><tr><td>Fat<td>3 g</table><ul><li><a href=z>Bread</a></ul></{around}>"""
    text = " ".join(long.split())
    assert html_text.main_text(page).split("\n\n") == ["Soup", text, text, "Salt", "2 eggs", "Fat", "3 g", "Bread"]


@pytest.mark.parametrize("teaser", ["Rain.", "Rain is coming to the north, says the office, and it stays."])
def test_teasers_in_articles_dont_replace_the_story(teaser):
    story = ["The story began, as they do, in a small town by the sea.", "It rained, and then it stopped.", "Two eggs"]
    page = f"""<div class=text>{''.join(f'<p>{part}</p>' for part in story[:2])}<ul><li>{story[2]}</ul></div>
        <div class=more><article><a href=x>{teaser}</a></article><article><a href=y>Sun.</a></article></div>"""
    assert html_text.main_text(page).split("\n\n") == story


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "<article><p>Text.</article>", None)], "page_id int, html string, url string")
    assert [tuple(r) for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [(1, "", "u"), (2, "Text.", None)]


def test_url_rules_equal_trying_every_rule(spark):
    rules = [url_rules.site_rule("org", "/", True), url_rules.site_rule("a.org", "/en/1", False),
             url_rules.site_rule("com", "/de/", False), *map(url_rules.word_rule, ("casino", "bets"))]
    rng = random.Random(1)
    hosts, paths = ["a.org", "x.a.org", "ba.org", "A.ORG", "my-casino.com", "bets.net", "xbets.net", "com"], ["", "/", "/en/1", "/en/12", "/de/", "/de", "/casino"]
    urls = [None, "", "a.org/", "http://", "://a.org/?x", "http://a.org?://b"] + [
        f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(('', '?q=/de/', '#top'))}" for _ in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge_urls(pages, rules, "page_id").collect():
        host, path = url_rules.split_url(urls[r.page_id])
        fits = [x for x in rules if re.search(x.pattern, host + path)]
        best = max(fits, key=lambda x: x.rank, default=None)
        assert (r.host, r.path) == (host, path)
        assert r.verdict == ("allow" if best is None or best.allow else "block")
        assert r.rule == (best.name if best and best.by_site else None)
