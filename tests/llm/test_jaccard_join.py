"""The similarity join against a brute-force comparison of all pairs."""

import random
import re

import pytest

from adlens.llm.jaccard_join import first_of_each_class, lean_queries, similar_texts

SCHEMA = "doc_id long, text string, id string, vertex string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t, *_ in rows]
    label = list(range(len(sets)))
    for a, (_, s) in enumerate(sets):
        for b, (_, t) in enumerate(sets[:a]):
            if s and t and 100 * len(s & t) >= 80 * len(s | t) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    names = {x: min(i for (i, _), y in zip(sets, label) if y == x) for x in label}
    return sorted((i, len(s), names[x]) for (i, s), x in zip(sets, label))


def rows_with_copies(seed, bases, copies, words, edits):
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = r.choices(vocabulary, k=60)
    texts = []
    for _ in range(bases):
        base = r.choices(vocabulary, k=r.randint(*words)) + passage * (r.random() < 0.5)
        for _ in range(r.randint(1, copies)):
            text = list(base)
            for _ in range(r.randint(0, edits)):
                text[r.randrange(len(text))] = r.choice(vocabulary)
            texts.append("  ".join(w.upper() if r.random() < 0.2 else w for w in text))
    r.shuffle(texts)
    return [(i, t, "x", None) for i, t in enumerate(texts)]


@pytest.mark.parametrize("shape", [(1, 40, 4, (3, 60), 3), (2, 4, 60, (100, 400), 8), (3, 25, 8, (4, 12), 1)])
def test_components_match_all_pairs(spark, shape):
    rows = rows_with_copies(*shape)
    odd = [(None, ""), (" \n\t", ""), ("", ""), ("one", ""), ("ONE", ""), ("é " * 3000, ""), ("one two", "")]
    rows += [(10_000 + i, t, "y", None) for i, (t, _) in enumerate(odd)]
    rows += [rows[0]]
    got = similar_texts(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_many_buckets_are_dealt_in_two_steps(spark, monkeypatch):
    monkeypatch.setattr("adlens.llm.jaccard_join.BUCKET_ENTRIES", 400)
    monkeypatch.setattr("adlens.llm.jaccard_join.FAN_OUT", 5)
    rows = rows_with_copies(4, 30, 5, (20, 90), 3)
    got = similar_texts(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_texts(empty).collect() == []
    rows = spark.createDataFrame([(None, "a b c", None, None), (4, "a b c", None, None)], SCHEMA)
    assert {tuple(r) for r in similar_texts(rows).collect()} == {(None, 1, 4), (4, 1, 4)}


def test_one_text_of_each_class_stays(spark):
    rows = [(3, "a b c", None, None), (1, "A b c", None, None), (2, "", None, None), (5, None, None, None)]
    kept = first_of_each_class(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "id", "vertex"]
    assert {r.doc_id for r in kept.collect()} == {1, 2, 5}


def test_copies_that_share_an_id_or_have_none(spark):
    near = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "a b c", "x", None), (None, "a b c", "y", None), (7, near, "x", None), (7, near, "x", None), (7, near + " end", "x", None),
            (8, near, "x", None), (None, near, "x", None), (None, None, "x", None), (None, None, "x", None), (9, "d e", "x", None), (9, "f g", "x", None)]
    kept = first_of_each_class(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept) == [(0, ""), (0, ""), (0, "a b c"), (7, "w0 w1"), (9, "d e"), (9, "f g")]
    assert first_of_each_class(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_reach_python_a_few_megabytes_at_a_time(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 6000, 1, 1).selectExpr("repeat('x', 4000) AS text")

    def sizes(batches):
        for batch in batches:
            yield batch.assign(size=batch["text"].str.len().sum())[["size"]].head(1)

    with lean_queries(spark):
        found = [r["size"] for r in texts.mapInPandas(sizes, "size long").collect()]
    assert sum(found) == 24_000_000 and max(found) < 5_000_000
    assert spark.conf.get(name) == before
