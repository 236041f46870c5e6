"""Near words and usual spellings against comparing every two words."""

from __future__ import annotations

import random

from seriesframe.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def usual_spellings(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_letter_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return found


def grouped(words) -> dict[str, tuple]:
    rows = spelling.group_variants(words).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_random_words_match_comparing_all(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé\U0001D400", k=rng.randint(1, 6))): 2 ** rng.randint(0, 9) for _ in range(700)}
    counts |= {"a" * n: 3 ** (n % 5) for n in range(1, 9)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert grouped(words) == usual_spellings(counts)


def test_chains_of_forms_end_at_their_last_word(spark):
    # Each word is one letter longer than the one before and twice as frequent.
    chain = {"abcdefghijklmnopqrstuvwxyz"[:n]: 2 ** n for n in range(1, 27)}
    found = grouped(spark.createDataFrame(list(chain.items()), "word string, n long"))
    assert {root for _, root, *_ in found.values()} == {"abcdefghijklmnopqrstuvwxyz"}


def test_odd_word_tables(spark):
    words = spark.createDataFrame([("abc", 1, 0), ("abc", 2, 0), (None, 5, 0), ("abcd", 6, 0)], "word string, n long, id int")
    assert grouped(words) == {"abc": ("abcd", "abcd", 3, 1, 6), "abcd": (None, "abcd", 6, 1, None)}
    assert grouped(words.limit(0)) == {}


def test_word_tables_never_pass_through_the_driver(spark, capsys):
    words = spark.createDataFrame([("abcde", 1, 0), ("abcd", 2, 1)], "word string, n long, id long")
    for result in (spelling.near_words(words), spelling.group_variants(words)):
        result.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_of_whole_texts(spark):
    rows = [("Straße STRASSE straße", 1), (None, 1), ("", 1), ("xstraßex1Straße", None), ("É été Été " * 3, 2)]
    docs = spark.createDataFrame(rows, "text string, word int")
    got = {r.word: r.n for r in spelling.count_words(docs, min_length=3, min_count=1).collect()}
    assert got == {"straße": 3, "strasse": 1, "xstraßex": 1, "été": 3, "Été": 3}


def test_a_very_long_word_is_compared_whole(spark):
    long = "".join(random.Random(4).choices("abc", k=20_000))
    found = grouped(spark.createDataFrame([(long, 1), (long[:9000] + long[9001:], 2)], "word string, n long"))
    assert found[long][0] == long[:9000] + long[9001:]
