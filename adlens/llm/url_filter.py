"""Judging URLs by rules and, where none fits, by the words in host and path.

Hosts often join words (``cheappills``). A unigram model splits them with the Viterbi algorithm; its word
costs follow Zipf's law from the order of a public tokenizer's vocabulary, which lists frequent words
first. A multinomial naive Bayes model then scores the words of host and path. It learns its
counts from all URLs; those whose host contains a word of a seed list are the examples to block. The seed
words themselves are left out of the counts and have a fixed weight, so the model learns what else tells such URLs
apart. Smoothing goes by shares, so verdicts do not depend on how many URLs there are.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host words whose URLs serve as examples to block.
SEEDS = frozenset(["ads", "adult", "bets", "betting", "casino", "gambling", "loans", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "track", "viagra", "xxx"])
#: Log odds for "block" of each seed word in a host, and of a URL about which no word tells anything.
SEED_WEIGHT, START = math.log(1000), math.log(0.05 / 0.95)
#: Weight of the shares among all URLs in the shares of each class.
SMOOTHING = 0.1
#: Hashed features of the Bayes model; their number bounds its size.
FEATURES = 1 << 16
LONGEST_WORD = 24


def word_costs(tokenizer: str) -> dict[str, float]:
    """Cost (negative log probability) of each whole word in a tokenizer file's vocabulary."""
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = sorted((rank, token[:-4]) for token, rank in vocabulary.items() if re.fullmatch(r"[a-z]+</w>", token))
    # Single letters count as rare, or they would explain any name.
    words = [w for _, w in words if len(w) > 1 or w in "ai"]
    return {w: math.log((i + 1) * math.log(len(words))) for i, w in enumerate(words)}


def split_name(name: str, costs: dict[str, float]) -> list[str]:
    """The likeliest split of a run of letters into words; unknown parts stay in one piece."""
    unknown = max(costs.values()) + 5
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = ((best[a][0] + costs.get(name[a:end], unknown + 4 * (end - a)), a) for a in range(max(0, end - LONGEST_WORD), end))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


class UrlWords:
    """Features of URLs; splits of host names are kept per Python worker."""

    def __init__(self, costs: dict[str, float]):
        self.host_words = lru_cache(maxsize=100_000)(
            lambda host: tuple(w for name in re.findall(r"[a-z]+", host) for w in split_name(name, costs)))

    def features(self, host: str, path: str) -> tuple[list[int], int]:
        """Hashed words of host and path without ``www`` and seed words, and the number of seed words in the host."""
        words = self.host_words(host)
        parts = ["h:" + w for w in words if w not in SEEDS and w != "www"] + ["p:" + re.sub(r"\d+", "0", w) for w in re.findall(r"\w+", path.lower())]
        return [zlib.crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts], sum(w in SEEDS for w in words)


def word_weights(counts: np.ndarray) -> np.ndarray:
    """Log odds for "block" per feature, from its counts in URLs to allow and to block.

    Without examples of both classes, and for features never seen, the weight is 0.
    """
    totals = counts.sum(1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1])
    seen = counts.sum(0) > 0
    shares = counts[:, seen] / totals + SMOOTHING * counts[:, seen].sum(0) / totals.sum()
    weights = np.zeros(counts.shape[1])
    weights[seen] = np.log(shares[1] / shares[0])
    return weights


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the URL's host or a parent domain and starts its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: dict[str, str], tokenizer: str, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, p_block) per row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits decides, else the Bayes
    model does. URLs without ``://`` and null ones have an empty host and path and are judged by the model.
    Repeated rows give repeated results, null ids stay null and other columns are ignored.
    """
    sent = pages.sparkSession.sparkContext.broadcast(word_costs(tokenizer))
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, sums = UrlWords(sent.value), np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for h, p in zip(batch["host"], batch["path"]):
                features, seeds = words.features(h, p)
                np.add.at(sums[int(seeds > 0)], features, 1)
        used = np.flatnonzero(sums.sum(0))
        yield pd.DataFrame({"feature": used, "allow": sums[0, used], "block": sums[1, used]})

    learned = (urls.select("host", "path").mapInPandas(counts, "feature long, allow long, block long")
               .groupBy("feature").agg(F.sum("allow"), F.sum("block")).collect())
    table = np.zeros((2, FEATURES))
    for feature, allow, block in learned:
        table[:, feature] = allow, block
    model = pages.sparkSession.sparkContext.broadcast(word_weights(table))

    @F.pandas_udf("double")
    def p_block(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        words = UrlWords(sent.value)
        for hosts, paths in batches:
            found = [words.features(h, p) for h, p in zip(hosts, paths)]
            odds = [START + SEED_WEIGHT * seeds + model.value[features].sum() for features, seeds in found]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500))))

    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, verdict).otherwise(by_rule)
    judged = urls.withColumn("rule", rule).withColumn("p_block", p_block("host", "path"))
    verdict = F.coalesce(by_rule, F.when(F.col("p_block") > 0.5, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "p_block")
