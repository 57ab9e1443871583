"""Repeated passages against a plain comparison of all windows, over small made-up texts."""

import random

from adlens.llm.repeated_passages import remove_repeated_passages


def by_comparison(texts, window):
    """(words, removed, text) per text, in order."""
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, ws in enumerate(words):
        for s in range(len(ws) - window + 1):
            first.setdefault(tuple(ws[s : s + window]), (i, s))
    out = []
    for i, ws in enumerate(words):
        gone = {s + j for s in range(len(ws) - window + 1) if first[tuple(ws[s : s + window])] < (i, s) for j in range(window)}
        out.append((len(ws), len(gone), b" ".join(w for j, w in enumerate(ws) if j not in gone).decode()))
    return out


def made_up_texts(r, window):
    passages = [r.choices("abcdefgh", k=r.randint(window - 2, 3 * window)) for _ in range(8)]
    texts = []
    for _ in range(150):
        parts = [r.choice(passages) if r.random() < 0.4 else r.choices("abcdefghijklmnop", k=r.randint(0, window)) for _ in range(r.randint(0, 6))]
        texts.append(r.choice([" ", "\n", "\t "]).join(w for p in parts for w in p))
    periodic = ["a " * 60, "a b " * 45, "x y z " * 30 + "a " * 25, "é ü " * 20, "A " * 30]
    return texts + texts[:20] + periodic + [None, "", "  "] + periodic[:2]


def test_removed_words_equal_a_comparison_of_all_windows(spark):
    for seed, window in ((1, 20), (2, 7), (3, 2)):
        texts = made_up_texts(random.Random(seed), window)
        docs = spark.createDataFrame([(10 * i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, stretch string, at int")
        got = {x.doc_id: (x.n_words, x.n_removed, x.text) for x in remove_repeated_passages(docs.repartition(5), window=window).collect()}
        want = by_comparison(texts, window)
        assert [got[10 * i] for i in range(len(texts))] == want
        assert sum(w[1] > 0 for w in want) > 20
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_rows_without_or_with_the_same_id(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    rows = [(None, passage), (1, passage + " end"), (1, "other start " + passage), (2, "one two"), (2, "one two"), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((x.doc_id or 0, x.n_words, x.n_removed) for x in remove_repeated_passages(docs).collect())
    assert got == [(0, 30, 0), (0, 30, 0), (1, 31, 30), (1, 32, 30), (2, 2, 0), (2, 2, 0)]
