"""Importance resampling: draw the texts that look like a target corpus.

Two generative models over hashed words and word pairs, one of the target texts and one of all texts,
give each text an importance weight: the ratio of its probabilities. Adding Gumbel noise to the log
weights and taking the largest sums draws without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.shingles import mix, word_blocks
from adlens.session import ensure_checkpoint_dir

#: Hashed features of the two models.
FEATURES = 1 << 16
#: Labelled target texts that the target model learns from, at most.
TARGET_TEXTS = 20_000
#: Scores sorted on the driver to find the last one that is drawn, at most.
FINAL_ROWS = 10_000


def _features(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature) of every word and word pair, a few MB of text at a time."""
    done = 0
    for words, ends in word_blocks(texts):
        owner = np.repeat(np.arange(len(ends)) + done, np.diff(ends, prepend=0))
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])[owner[:-1] == owner[1:]]
        owners = np.concatenate([owner, owner[:-1][owner[:-1] == owner[1:]]])
        yield owners, (np.concatenate([words, pairs]) % np.uint64(FEATURES)).astype(np.int64)
        done += len(ends)


def _kth_largest(scores: DataFrame, k: int) -> float:
    """The ``k``-th largest ``score``, narrowed down by counts per interval."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    above = 0
    while True:
        inside = scores.where((F.col("score") >= low) & (F.col("score") <= high))
        width = (high - low) / 1000
        if width <= abs(high) * 1e-12:
            return low
        if inside.count() <= FINAL_ROWS:
            return sorted((r[0] for r in inside.select("score").collect()), reverse=True)[k - above - 1]
        cells = inside.groupBy(F.floor((F.col("score") - low) / width).alias("cell")).agg(F.count(F.lit(1)).alias("n"), F.min("score"), F.max("score"))
        for _, n, least, most in sorted(cells.collect(), reverse=True):
            if above + n >= k:
                low, high = least, most
                break
            above += n


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
             target: str = "quality = 1 and toxic = 0") -> DataFrame:
    """(id, log_weight, score) of the rows of ``docs`` that are drawn.

    ``labels`` names the target texts: rows with a known id where ``target`` holds. ``share`` is the share
    of rows to draw; by default it is the share of target texts among the labelled ones. Rows that tie with the
    last one drawn are drawn too, so repeated rows stay together. Texts without words,
    null ones included, have no weight and are only drawn with a share of 1, which draws every row. Without target
    texts all weights are 1. Null ids are allowed and other columns ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = labels.where(F.col(id_col).isNotNull())
    wanted = known.where(target).select(F.col(id_col).cast("long"))
    if share is None:
        share = wanted.count() / max(1, known.count()) or 1.0
    chosen = wanted.orderBy(F.xxhash64(id_col, F.lit(seed)), id_col).limit(TARGET_TEXTS).collect()
    ids = spark.sparkContext.broadcast(frozenset(r[0] for r in chosen))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            is_target = np.array([i in ids.value for i in batch["id"]], bool)
            for owner, feature in _features(batch["text"]):
                sums[0] += np.bincount(feature, minlength=FEATURES)
                sums[1] += np.bincount(feature[is_target[owner]], minlength=FEATURES)
        yield pd.DataFrame({"feature": np.arange(FEATURES), "every": sums[0], "target": sums[1]})

    learned = texts.mapInPandas(counts, "feature long, every long, target long").groupBy("feature").agg(F.sum("every"), F.sum("target")).collect()
    table = np.ones((2, FEATURES))
    for feature, every, good in learned:
        table[:, feature] += every, good
    weights = spark.sparkContext.broadcast(np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum()) if chosen else np.zeros(FEATURES))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums, used = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for owner, feature in _features(batch["text"]):
                sums += np.bincount(owner, weights.value[feature], len(batch))
                used += np.bincount(owner, minlength=len(batch))
            yield pd.DataFrame({"id": batch["id"], "log_weight": pd.Series(sums).where(used > 0)})

    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighted = texts.mapInPandas(weighed, "id long, log_weight double").withColumn("log_weight", F.expr("nullif(log_weight, double('NaN'))"))
    scores = weighted.withColumn("score", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    k = round(share * scores.where("score is not null").count())
    drawn = scores.limit(0)
    if share >= 1:
        drawn = scores
    elif k:
        drawn = scores.where(F.col("score") >= _kth_largest(scores.where("score is not null"), k))
    return drawn.select(F.col("id").alias(id_col), "log_weight", "score")
