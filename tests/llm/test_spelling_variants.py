"""Spelling variants against a comparison of all words. The misspelt words are made up for the tests."""

import random
import re
from collections import Counter

from adlens.llm.spelling_variants import group_spellings, text_words


def near(a, b):
    """Exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparison(words, min_length=6, min_count=5, ratio=5):
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= min_count}
    form, out = {}, {}
    for w in n:
        others = [o for o in n if near(w, o)]
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
        out[w] = len(others)
    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, form[w], root(w), n[w], out[w], n.get(form[w])) for w in n}


def test_groups_equal_a_comparison_of_all_words(spark):
    r = random.Random(5)
    words = []
    for base in ("aabbaa", "aaaaaa", "river", "stream", "églises", "ÿabcÿab", "bridges"):
        for copies in (700, 130, 25, 5, 5, 5, 4):
            word = list(base)
            for _ in range(r.randint(0, 2)):
                i = r.randint(0, len(word) - 1)
                word[i : i + r.randint(0, 1)] = r.choice(["", "a", "b", "é", "aa"])
            words += ["".join(word)] * copies
    words += ["zzzzzzz"] * 5 + ["zzzzzz"] * 25 + ["zzzzz"] * 400 + ["yzzzzz"] * 125 + ["yyzzzz"] * 625 + [None, ""]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    want = by_comparison([w for w in words if w])
    assert {tuple(x) for x in group_spellings(rows).collect()} == want and len(want) > 15
    assert any(x[2] not in (x[0], x[1]) for x in want)
    assert group_spellings(rows.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Don't STOP, Église ÉCOLE naïve-ish x1y", None, "", "K K漢a"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, word string")
    got = [(x.id, x.word) for x in text_words(docs.drop("word")).collect()]
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert sorted(got) == sorted((i, w.translate(fold)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
