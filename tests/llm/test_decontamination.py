"""The benchmark search against scoring every item for every passage."""

import random

import numpy as np

from adlens.llm import decontamination as d


def word_list(r, n):
    return ["".join(r.choices("abcd", k=min(r.randint(1, 5), r.randint(1, 5)))) for _ in range(n)]


def make_index(r, n):
    return d.ItemIndex([(i, word_list(r, r.randint(1, 20)), word_list(r, r.randint(1, 20))) for i in range(n)])


def test_search_returns_all_items_above_the_threshold():
    r = random.Random(1)
    index = make_index(r, 700)
    for _ in range(120):
        terms = np.array(sorted(r.sample(range(len(index.terms)), r.randint(1, 60))))
        scores = np.zeros(len(index.items))
        for t in terms:
            part = slice(index.first[t], index.first[t + 1])
            scores[index.item[part]] += index.impact[part]
        for threshold in (0.15, 0.3, 0.6):
            got = dict(index.search(terms, threshold))
            assert set(got) == set(np.flatnonzero(scores >= threshold))
            assert all(abs(got[i] - scores[i]) < 1e-9 for i in got)


def test_no_passage_with_an_item_is_skipped():
    r = random.Random(2)
    index = make_index(r, 60)
    for _ in range(60):
        words = word_list(r, r.randint(1, 400))
        _, q, a = r.choice(index.items)
        at = r.randint(0, len(words))
        words[at:at] = q + a
        ids = [index.terms.get(w, len(index.terms)) for w in words]
        chosen = set(index.passages(ids, 0.6))
        for start in range(0, len(words), index.longest):
            terms = np.unique(ids[start : start + 2 * index.longest])
            if [*index.search(terms[terms < len(index.terms)], 0.6)]:
                assert start in chosen


def test_items_of_common_words_are_found_late_in_a_text():
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)]
    index = d.ItemIndex([(i, r.choices(vocabulary, k=10), r.choices(vocabulary, k=10)) for i in range(40)])
    assert not index.rare[:-1].any()
    for number, q, a in index.items:
        text = " ".join(["other"] * 500 + q + a + ["other"] * r.randint(0, 90))
        assert number in {x["item_id"] for x in d.find_items(index, text, 0.6, 0.5)}


def test_leaks_are_found_and_clean_texts_stay(spark, monkeypatch):
    monkeypatch.setattr(d, "ITEMS", 7)
    r = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("sto", "ri", "ma", "lu", "ke") for b in ("ne", "ver", "", "th", "ing", "p")]
    items = [(i, " ".join(r.choices(vocabulary, k=r.randint(12, 40)))) for i in range(20)] + [(90, None), (91, ""), (92, "?!")]
    texts, want = [], set()
    for i in range(120):
        words = r.choices(vocabulary, k=r.choice([0, 5, 90, 700]))
        if i % 3 == 0:
            n, item = items[i % 20]
            words.insert(r.randint(0, len(words)), item.upper().replace(" ", ",\n"))
            want.add((i, n))
        texts.append((i, " ".join(words), "x", "y"))
    texts += [(500, None, "x", "y"), (501, "", None, None), (None, items[3][1], "x", "y")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, item_id string, score string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    leaks = d.find_leaks(docs, tests)
    assert {(x.doc_id, x.item_id) for x in leaks.collect()} == want | {(None, 3)}
    kept = d.drop_leaks(docs, tests)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {x[0] for x in texts if x[0] is not None} - {i for i, _ in want}
    assert d.find_leaks(docs, tests.limit(0)).count() == 0 and d.find_leaks(docs.limit(0), tests).count() == 0
    assert d.drop_leaks(docs, tests.limit(0)).count() == docs.count()


def test_separate_answers_must_be_there_too(spark):
    items = spark.createDataFrame([(1, "which river runs through the old stone town", "the green danube")], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, "Which river runs through the old stone town? The green Danube."), (2, "which river runs through the old stone town")], "doc_id long, text string")
    assert [x.doc_id for x in d.find_leaks(docs, items, answer_col="answer").collect()] == [1]


def test_long_items_are_found_by_their_parts(spark):
    r = random.Random(6)
    vocabulary = [f"word{i}" for i in range(3000)]
    long, short = r.choices(vocabulary, k=15_000), r.choices(vocabulary, k=30)
    assert len(" ".join(long)) > 100_000
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    around = r.choices(vocabulary, k=1700)
    texts = {1: around + long + around, 2: around + short, 3: long[:5000], 4: around, 5: long[:7000] + around + long[9000:], 6: short + long}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    leaks = d.find_leaks(docs, items).collect()
    assert {(x.doc_id, x.item_id) for x in leaks} == {(1, 1), (2, 2), (5, 1), (6, 1), (6, 2)}
    assert all(abs(x.score - 1) < 1e-9 for x in leaks if x.doc_id != 5)
    assert [x.doc_id for x in d.drop_leaks(docs, items).orderBy("doc_id").collect()] == [3, 4]


def test_parts_keep_all_words_in_order():
    words = [str(i) for i in range(4321)]
    for middle in (0, 1, 999, 2160, 4321):
        parts = d._parts(words[:middle], words[middle:])
        assert [w for q, _ in parts for w in q] == words[:middle] and [w for _, a in parts for w in a] == words[middle:]
        assert max(len(q) + len(a) for q, a in parts) <= d.PART_WORDS
    assert d._parts(["a"], []) == [(["a"], [])] and d._parts([], []) == []
