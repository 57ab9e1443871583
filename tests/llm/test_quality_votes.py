"""Quality counts against plain Python, and the verdicts of the estimated vote model."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from adlens.llm.quality_votes import BAD, GOOD, KINDS, RULES, fit_votes, judge_quality, keep_good_texts

SCHEMA = "doc_id long, text string, n_words string, row int"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def sentences(r, n):
    return " ".join(" ".join(r.choices(["river", "stone", "was", "the", "old", "é𝄞"], k=7)).capitalize() + "." for _ in range(n))


def test_counts_match_plain_python(spark):
    r = random.Random(5)
    texts = [None, "", " \n\t ", "word", "a b c d e f g h", "a b c d e f g h i", "x " * 5000, "\n\nA\nA\n A\nA ", "𝄞|é<\x1c　>b"]
    texts += [" ".join(r.choices("ab", k=r.randint(1, 60))) for _ in range(60)]
    rows = [(i, t, "other", i) for i, t in enumerate(texts)] * 2 + [(None, "a b", None, None)]
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).select("doc_id", *COUNTS, "base_failed").collect()
    failed = lambda c: c[0] < 20 or 100 * c[4] > 30 * c[0]
    want = [(i, *counted(t), failed(counted(t))) for i, t, *_ in rows]
    assert Counter(map(tuple, got)) == Counter(want)


def test_texts_with_a_single_kind_of_fault_go(spark):
    r = random.Random(6)
    good = [sentences(r, r.randint(5, 30)) for _ in range(300)]
    junk = [re.sub(r" ", "### ", sentences(r, 9)) for _ in range(12)]
    junk += [sentences(r, 9).upper().replace(" ", "!! ") for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(good + junk)], SCHEMA)
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns
    ids = {x.doc_id for x in kept.collect()}
    failed = {i for i, t in enumerate(good) if 100 * counted(t)[4] > 30 * counted(t)[0]}
    assert ids == set(range(300)) - failed
    assert keep_good_texts(docs.limit(0)).collect() == []


def test_each_row_is_judged_by_its_own_text(spark):
    r = random.Random(8)
    good = [sentences(r, 25) for _ in range(100)]
    good = [t for t in good if 100 * counted(t)[4] <= 30 * counted(t)[0]]
    rows = [(i % 3 or None, t, "x", i) for i, t in enumerate([*good, "too short", None])]
    kept = keep_good_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(x.text for x in kept) == Counter(good)


def fitted(patterns, rounds=20):
    """Chance of being good per vote pattern, by the same estimate in plain Python."""
    usual, fault = [0.07, 0.03, 0.9], [0.2, 0.6, 0.2]
    start = [[fault if kind == of else usual for kind, *_ in RULES.values()] for of in [None, *KINDS]]
    first = [0.9, *[0.1 / len(KINDS)] * len(KINDS)]
    shares, chances, held = first, start, 0.01 * sum(patterns.values())

    def posterior(votes):
        weights = [s * math.prod(c[v] for c, v in zip(row, votes)) for s, row in zip(shares, chances)]
        return [w / sum(weights) for w in weights]

    for _ in range(rounds):
        total = [held * s for s in first]
        given = [[[held * s * p for p in c] for c in row] for s, row in zip(first, start)]
        for votes, n in patterns.items():
            for kind, p in enumerate(posterior(votes)):
                total[kind] += n * p
                for rule, vote in enumerate(votes):
                    given[kind][rule][vote] += n * p
        before = shares[0]
        shares, chances = [t / sum(total) for t in total], [[[x / t for x in c] for c in row] for row, t in zip(given, total)]
        if abs(before - shares[0]) < 1e-4:
            break
    return {votes: posterior(votes)[0] for votes in patterns}


def test_a_rule_that_fires_at_random_is_outvoted(spark):
    # Made-up votes: a tenth of the texts have a fault that all rules for it see; one rule also fires on a fifth of all texts.
    r = random.Random(9)
    kinds = [kind for kind, *_ in RULES.values()]
    for noisy in (0, len(RULES) - 1):
        faults = [r.choice(KINDS) if r.random() < 0.1 else None for _ in range(4000)]
        votes = [tuple(BAD if k == fault or (i == noisy and r.random() < 0.2) else GOOD for i, k in enumerate(kinds)) for fault in faults]
        patterns = Counter(votes)
        rows = spark.createDataFrame([(list(v), n) for v, n in patterns.items()], "votes array<int>, texts long")
        got = {tuple(x.votes): x.p for x in rows.select("votes", fit_votes(rows).p_good(F.col("votes")).alias("p")).collect()}
        want = fitted(patterns)
        assert all(abs(got[v] - want[v]) < 1e-6 for v in patterns)
        assert all((got[v] >= 0.5) == (fault is None) for v, fault in zip(votes, faults))
