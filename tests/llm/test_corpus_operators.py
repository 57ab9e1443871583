"""Sharding, resampling, token counts, main text and URL verdicts on small made-up rows."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.html_text import extract_main_text, main_text
from adlens.llm.resampling import _kth_largest, resample
from adlens.llm.sharding import shard_documents
from adlens.llm.token_counts import count_tokens
from adlens.llm.url_filter import judge_urls, split_name, word_costs

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, size string, key int"


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    r = random.Random(1)
    texts = ["same text é" * 30] * 700 + ["x" * r.randint(0, 900) for _ in range(1400)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "a", 0) for i, t in enumerate(texts)] + [(None, "odd", None, None)] * 2, SCHEMA)
    rows = shard_documents(docs, 8).collect()
    assert len(rows) == len(texts) + 2
    loads, slots = [0] * 8, {}
    for row in rows:
        text = ((texts[row.doc_id] or "") if row.doc_id is not None else "odd").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        loads[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert max(loads) <= 1.02 * min(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0)).collect() == []


def test_copies_share_a_shard_while_they_fit(spark):
    r = random.Random(7)
    groups = {f"text {g} " * r.randint(1, 60): r.choice([1, 2, 3, 40]) for g in range(900)} | {"many copies": 4000, "too many copies " * 9: 12000}
    texts = [t for t, n in groups.items() for _ in range(n)]
    rows = shard_documents(spark.createDataFrame([(i, t, "a", 0) for i, t in enumerate(texts)], SCHEMA), 8).collect()
    places, loads, slots = {}, Counter(), {}
    for row in rows:
        places.setdefault(texts[row.doc_id], set()).add(row.shard)
        loads[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert [t for t, shards in places.items() if len(shards) > 1] == ["too many copies " * 9]
    assert max(loads.values()) <= 1.02 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_resampling_draws_by_weight_and_noise(spark):
    r = random.Random(12)
    texts = {i: " ".join(r.choices(["river", "stone", "bridge"] if i % 3 else ["win", "cash", "stone"], k=r.randint(1, 6))) for i in range(300)}
    texts |= {i: r.choice([None, "", " \n"]) for i in range(300, 400)}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(90)], "doc_id long, quality int, toxic int")
    used = {i: [*t.split(), *zip(t.split(), t.split()[1:])] for i, t in texts.items() if t and t.split()}
    every, target = Counter(), Counter()
    for i, features in used.items():
        every.update(features)
        target.update(features if i < 90 and i % 3 else [])
    sums = [sum(n.values()) + (1 << 16) for n in (target, every)]
    weights = {i: sum(math.log((target[f] + 1) / sums[0]) - math.log((every[f] + 1) / sums[1]) for f in features) for i, features in used.items()}
    hashes = docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 52)).alias("h")).collect()
    scores = {x.doc_id: weights[x.doc_id] - math.log(-math.log((x.h + 0.5) / (1 << 52))) for x in hashes if x.doc_id in weights}
    got = {x.doc_id: x for x in resample(docs, labels, share=0.4).collect()}
    assert set(got) == set(sorted(scores, key=scores.get, reverse=True)[: round(0.4 * len(scores))])
    assert all(abs(x.log_weight - weights[i]) < 1e-9 and abs(x.score - scores[i]) < 1e-9 for i, x in got.items())


def test_resampling_prefers_target_like_texts(spark):
    r = random.Random(2)
    good, bad = ["river", "stone", "old", "bridge", "green"], ["win", "cash", "now", "click", "stone"]
    texts = [(i, " ".join(r.choices(good if i % 4 else bad, k=40)), "x", 1) for i in range(800)]
    docs = spark.createDataFrame(texts + [(900, None, None, None), (901, "", None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    drawn = {x.doc_id for x in resample(docs, labels).collect()} - {900, 901}
    assert len(drawn) >= 595 and sum(i % 4 == 0 for i in drawn) <= 6
    assert resample(docs.limit(0), labels).count() == 0
    assert resample(docs, labels.limit(0)).count() == docs.count()


def test_kth_largest_narrows_down_exactly(spark, monkeypatch):
    monkeypatch.setattr("adlens.llm.resampling.FINAL_ROWS", 5)
    r = random.Random(3)
    values = [r.gauss(0, 50) for _ in range(3000)] + [7.0] * 40
    scores = spark.createDataFrame([(v,) for v in values], "score double").cache()
    for k in (1, 2, 1500, 3040):
        assert abs(_kth_largest(scores, k) - sorted(values, reverse=True)[k - 1]) < 1e-9


def test_token_counts_use_and_extend_the_cache(spark, scratch):
    official = Tokenizer.from_file(WORDS)
    texts = ["Two  words\n", "two words", "Two words", None, "", "don't <|endoftext|> é", "\x1c x", "Two words"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    want = {i: (len((t or "").encode()), len(official.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    cache = f"{scratch}/cache"
    for part, distinct in ((docs.where("doc_id < 3"), 2), (docs, 5), (docs, 5), (docs.limit(0), 5)):
        got = {x.doc_id: (x.n_bytes, x.n_tokens) for x in count_tokens(part, WORDS, cache).collect()}
        assert got == {i: want[i] for i in got} and len(got) == part.count()
        assert spark.read.parquet(cache).count() == distinct


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">
<div class="top-menu"><a href=/>Home</a></div><nav><ul><li>News</ul></nav><div id="cookie-notice">We use cookies</div>
<div class="wrap"><div class="text"><header><h1>Old &amp;
 new</h1></header><p>First <b>long paragraph about the river</b> and its many stone bridges in the old town.<br>Next&eacute; line
<p>Short.<p>Another long paragraph with enough words to count as content of the page, surely.</p><form>Search <input></form>
<div class="ad">Buy now</div><script>var a = "</p>";</script></div><aside>Related</aside></div>
<section class="comments"><p>A reader writes a long comment about the river and its many old stone bridges here.</p></section><footer>&copy; 2024</footer></body></html>"""


def test_main_text_leaves_clutter_out(spark):
    want = ("First long paragraph about the river and its many stone bridges in the old town. Nexté line Short. "
            "Another long paragraph with enough words to count as content of the page, surely.")
    assert main_text(PAGE) == want
    assert main_text(PAGE.replace('<div class="text">', "<article>").replace("</script></div>", "</script></article>")) == "Old & new " + want
    odd = ["", "plain words", "<p>", "<nav>only</nav>", "<p>a<!-- b --><p>c &lt;d&gt;", "</div></p>x" + "<div>" * 2000]
    assert [main_text(x) for x in odd] == ["", "plain words", "", "", "a c <d>", "x"]
    pages = spark.createDataFrame([(1, None), (2, PAGE)], "page_id long, html string")
    assert [x[0] for x in pages.orderBy("page_id").select(extract_main_text(F.col("html"))).collect()] == ["", want]


def test_main_text_keeps_what_stands_beside_a_long_part():
    body = "<p>A long paragraph about the river and its many old stone bridges, with words enough.</p>" * 20
    items = body.replace("<p>", "<li>").replace("</p>", "</li>")
    rows = body.replace("<p>", "<tr><td>").replace("</p>", "</td></tr>")
    parts = [f"<div>{body}</div>", f"<section>{body}</section>", f"<blockquote>{body}</blockquote>", f"<ul>{items}</ul>", f"<table>{rows}</table>"]
    for part in parts:
        inner = f"<h1>Title</h1><p>lead</p>{part}<p>end</p>"
        for page in (f"<article>{inner}</article>", f"<main><div>{inner}</div></main>", f"<main><h1>Title</h1><p>lead</p><article>{part}</article><p>end</p></main>"):
            text = main_text(f"<body><nav>Home</nav><div>{page}</div><p>Imprint</p></body>")
            assert text.startswith("Title lead A long") and text.endswith("enough. end")
    for part in parts[2:4]:
        text = main_text(f"<body><div><p>lead</p>{part}<p>end</p></div><p>Imprint</p></body>")
        assert text.startswith("lead A long") and text.endswith("enough. end")


def test_main_text_takes_names_as_a_whole():
    long = "A long paragraph about the river and its many old stone bridges, with words enough."
    kept = ['section id="social-history"', 'div id="Related-work"', 'section id="share-of-market"', 'div class="notice-period"', 'p class="lead header"']
    gone = ['p class="advert"', 'div class="adBox wide"', 'div class="cookie-notice"', 'section class="reader-comments"', 'span class="ad"', 'li class="promo"']
    for tags, words in ((kept, f"{long} inside {long}"), (gone, f"{long} {long}")):
        for tag in tags:
            page = f"<body><article><p>{long}</p><{tag}>inside</{tag.split()[0]}><p>{long}</p></article></body>"
            assert main_text(page) == words, tag
    assert main_text(f'<article><p class="ad">Buy<p>{long}<ul><li class="ad">Buy<b>!</b><li>one</ul></article>') == f"{long} one"
    assert main_text(f'<article><span class="ad">Buy <span>now</span> or never</span>{long}</article>') == long
    assert main_text(f"<head><title>T</title><p>{long}") == long


def test_main_text_of_nested_plain_divs():
    body = "<p>A long paragraph about the river and its many old stone bridges, with words enough.</p>" * 20
    page = f'<body><nav>Home</nav><div class="page"><div><h1>Title</h1><p>lead</p><div>{body}</div><p>end</p></div><div>Contact</div></div><p>Imprint</p></body>'
    text = main_text(page)
    assert text.startswith("Title lead A long") and text.endswith("enough. end")
    start = time.process_time()
    assert main_text("<div>x" * 30_000) == " ".join("x" * 30_000)
    assert main_text("<div>" * 30_000 + body + "</p></b>" * 30_000).startswith("A long")
    assert time.process_time() - start < 5


def test_url_rules_and_model(spark):
    costs = word_costs(WORDS)
    assert split_name("cheappillsonline", costs) == ["cheap", "pills", "online"]
    rules = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow"}
    urls = {1: "https://A.example.ORG/es/1?x#y", 2: "http://example.org/en", 3: "http://x.org", 4: None, 5: "no scheme", 6: "http://notexample.org/es/",
            7: "http://www.freecasinobets.net/en/3", 8: "http://www.riverhouse.net/en/4", 9: "a://com/fr/://b"}
    urls |= {100 + i: f"http://{'www.casino' if i % 5 == 0 else 'green'}{w}.net/en/{i}" for i, w in enumerate(["house", "river", "garden", "music", "world"] * 8)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, host string")
    got = {x.page_id: x for x in judge_urls(pages, rules, WORDS).collect()}
    assert [got[i].rule for i in (1, 2, 3, 4, 6, 9)] == ["example.org/es/", "org/", None, None, "org/", "com/fr/"]
    assert (got[1].host, got[1].path, got[1].verdict) == ("a.example.org", "/es/1", "block")
    assert (got[4].host, got[4].path, got[5].host, got[3].path) == ("", "", "", "")
    assert got[7].verdict == "block" and got[8].verdict == "allow"
    assert judge_urls(pages.limit(0), rules, WORDS).count() == 0
    assert np.isfinite([x.p_block for x in got.values()]).all()


def test_url_scores_match_plain_python_at_every_size(spark):
    # Made-up hosts: "jackpot" only goes with seed words, the other words go with anything.
    costs, r = word_costs(WORDS), random.Random(4)
    words = ["house", "river", "garden", "music", "world", "green"]
    hosts = [f"casino{r.choice(words)}jackpot.net" for _ in range(30)] + [f"{r.choice(words)}{r.choice(words)}.net" for _ in range(300)]
    urls = [f"http://{h}/en/{i}" for i, h in enumerate([*hosts, "greenjackpot.net", "windowschool.net"])]
    counts, seen = {True: Counter(), False: Counter()}, []
    for url in urls:
        host, path = url[7:].split("/", 1)
        names = [w for part in re.findall("[a-z]+", host) for w in split_name(part, costs)]
        others = ["h:" + w for w in names if w != "casino"] + ["p:" + re.sub(r"\d+", "0", w) for w in path.split("/")]
        counts["casino" in names].update(others)
        seen.append((names.count("casino"), others))
    total = {c: sum(n.values()) for c, n in counts.items()}

    def weight(word):
        share = 0.1 * (counts[True][word] + counts[False][word]) / sum(total.values())
        return math.log((counts[True][word] / total[True] + share) / (counts[False][word] / total[False] + share))

    want = [1 / (1 + math.exp(-(math.log(0.05 / 0.95) + math.log(1000) * seeds + sum(map(weight, others))))) for seeds, others in seen]
    assert [p > 0.5 for p in want] == [True] * 30 + [False] * 300 + [True, False]
    for copies in (1, 100):
        pages = spark.createDataFrame(list(enumerate(urls)) * copies, "page_id long, url string")
        got = judge_urls(pages, {}, WORDS).distinct().collect()
        assert len(got) == len(urls) and all(abs(x.p_block - want[x.page_id]) < 1e-9 for x in got)
        assert all((x.verdict == "block") == (want[x.page_id] > 0.5) for x in got)
