"""Finding benchmark items inside training texts with a BM25 index.

The benchmark items are indexed, and every passage of every training text is a query. A
passage is two neighbouring stretches of words, each as long as the longest item, so an item
copied into a text always lies whole in one passage. Scores are divided by the
score an item gets for its own words: 1 means that the passage holds all of them. All items
above the threshold are retrieved by WAND with block maxima, and a hit counts only when
word pairs of both its question and its answer are there.

Most passages hold no item. Before the search, the summed impacts of rare words give each
passage an upper bound per item; passages whose bounds stay below the threshold could return
nothing and are not searched.

A long item is indexed as several consecutive parts, so that passages stay short. A text holds
it when the mean of its parts' best scores reaches the threshold; each part may be in a passage of its own.

The index is built and sent to the executors for a fixed number of items at a time; with more
items there are more indexes, not larger ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
#: Postings per block of the inverted index; each block keeps its largest impact.
POSTINGS = 64
#: Words in at most this many items count towards a passage's upper bound one by one.
RARE_ITEMS = 8
#: Items in one index: some tens of MB for items of a few hundred words.
ITEMS = 20_000
#: Words in one part of an item; items with more words have several parts.
PART_WORDS = 1_000

_words = re.compile(r"\w+").findall


@dataclass
class Postings:
    items: np.ndarray
    impacts: np.ndarray
    block_max: np.ndarray
    most: float
    at: int = 0

    def current(self) -> int:
        return int(self.items[self.at]) if self.at < len(self.items) else -1

    def seek(self, item: int) -> None:
        self.at += int(np.searchsorted(self.items[self.at :], item))

    def bound(self, item: int) -> tuple[float, int]:
        """Largest impact of the block where ``item`` would be, and that block's last item."""
        block = min(int(np.searchsorted(self.items, item)), len(self.items) - 1) // POSTINGS
        return float(self.block_max[block]), int(self.items[min((block + 1) * POSTINGS, len(self.items)) - 1])


@dataclass
class ItemIndex:
    """BM25 index of items given as (id, question words, answer words).

    The parts of a long item are items of their own here; ``parts`` has their range for each of them.
    """

    items: list[tuple[int, list[str], list[str]]]
    parts: dict[int, range] = field(default_factory=dict)
    terms: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        counts = [Counter(q + a) for _, q, a in self.items]
        sizes = np.array([len(q) + len(a) for _, q, a in self.items])
        self.longest = int(sizes.max())
        spread = Counter(w for c in counts for w in c)
        self.terms = {w: i for i, w in enumerate(spread)}
        rows, self.weight = [], np.zeros(len(counts))
        for item, count in enumerate(counts):
            damp = K1 * (1 - B + B * sizes[item] / sizes.mean())
            impact = {w: np.log1p((len(counts) - spread[w] + 0.5) / (spread[w] + 0.5)) * (K1 + 1) * n / (n + damp) for w, n in count.items()}
            self.weight[item] = own = sum(impact.values())
            rows += [(self.terms[w], item, x / own) for w, x in impact.items()]
        rows.sort()
        term, self.item, self.impact = (np.array(x) for x in zip(*rows))
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        held = np.diff(self.first)
        self.rare = np.append(held <= RARE_ITEMS, False)  # the last entry stands for unknown words
        common = ~self.rare[term]
        self.common_sum = np.bincount(self.item[common], self.impact[common], len(self.items))

    def _postings(self, term: int) -> Postings:
        a, b = self.first[term], self.first[term + 1]
        impacts = self.impact[a:b]
        return Postings(self.item[a:b], impacts, np.maximum.reduceat(impacts, np.arange(0, b - a, POSTINGS)), float(impacts.max()))

    def search(self, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """(item, score) of every item that scores at least ``threshold`` for the distinct ``terms``."""
        lists = [self._postings(t) for t in terms]
        while lists := sorted((x for x in lists if x.current() >= 0), key=Postings.current):
            reach, pivot = 0.0, None
            for i, x in enumerate(lists):
                reach += x.most
                if reach >= threshold:
                    pivot = i
                    break
            if pivot is None:
                return
            item = lists[pivot].current()
            while pivot + 1 < len(lists) and lists[pivot + 1].current() == item:
                pivot += 1
            ahead = lists[: pivot + 1]
            bounds = [x.bound(item) for x in ahead]
            if sum(b for b, _ in bounds) < threshold:
                # No item up to the end of the nearest block can reach the threshold.
                target = min(last for _, last in bounds) + 1
                if pivot + 1 < len(lists):
                    target = min(target, lists[pivot + 1].current())
                target = max(target, item + 1)
            elif ahead[0].current() < item:
                target = item
            else:
                score = float(sum(x.impacts[x.at] for x in ahead))
                if score >= threshold:
                    yield item, score
                target = item + 1
            for x in ahead:
                x.seek(target)

    def passages(self, words: list[int], threshold: float) -> list[int]:
        """First words of the passages that may hold an item."""
        ids = np.array(words)
        if self.common_sum.max() >= threshold - 1e-9:  # common words alone may do
            return [*range(0, len(words), self.longest)]
        places = np.flatnonzero(self.rare[ids])
        if not len(places):
            return []
        size, n = len(self.terms), len(self.items)
        stretch = places // self.longest
        # Each word counts once in a passage, however often it is there.
        pairs = np.unique(np.concatenate([stretch + 1, stretch]) * size + np.tile(ids[places], 2))
        terms = pairs % size
        held = self.first[terms + 1] - self.first[terms]
        entry = np.arange(held.sum()) + np.repeat(self.first[terms] - np.cumsum(held) + held, held)
        keys, where = np.unique(np.repeat(pairs // size, held) * n + self.item[entry], return_inverse=True)
        sums = np.bincount(where, self.impact[entry]) + self.common_sum[keys % n]
        found = np.unique(np.maximum(0, keys[sums >= threshold - 1e-9] // n - 1))
        return [int(p) * self.longest for p in found]

    def best_scores(self, parts: range, words: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Each part's best score in any passage, and the first word of that passage."""
        entries = np.flatnonzero((self.item >= parts.start) & (self.item < parts.stop))
        terms = np.searchsorted(self.first, entries, "right") - 1
        ids, part, impact = np.array(words), self.item[entries] - parts.start, self.impact[entries]
        best, at = np.zeros(len(parts)), np.zeros(len(parts), int)
        for start in range(0, len(words), self.longest):
            present = np.zeros(len(self.terms) + 1, bool)
            present[ids[start : start + 2 * self.longest]] = True
            scores = np.bincount(part, impact * present[terms], len(parts))
            at[scores > best] = start
            best = np.maximum(best, scores)
        return best, at


def _pairs_found(part: list[str], passage: set[tuple[str, ...]]) -> float:
    size = min(2, len(part))
    pairs = {tuple(part[i : i + size]) for i in range(len(part) - size + 1)}
    return len(pairs & passage) / len(pairs) if pairs else 1.0


def find_items(index: ItemIndex, text: str, threshold: float, overlap: float) -> list[dict]:
    """The items that a text holds, each with its best score and overlaps."""
    words = _words(text.lower())
    unknown = len(index.terms)
    ids = [index.terms.get(w, unknown) for w in words]
    found: dict[int, dict] = {}
    long_items: set[range] = set()
    for start in index.passages(ids, threshold) if words else ():
        part = slice(start, start + 2 * index.longest)
        terms = np.unique(ids[part])
        hits = [*index.search(terms[terms < unknown], threshold)]
        grams = {(w,) for w in words[part]} | set(zip(words[part], words[part][1:])) if hits else set()
        for item, score in hits:
            if item in index.parts:
                long_items.add(index.parts[item])
                continue
            number, question, answer = index.items[item]
            q, a = _pairs_found(question, grams), _pairs_found(answer, grams)
            if min(q, a) >= overlap and score > found.get(item, {"score": 0})["score"]:
                found[item] = {"item_id": number, "score": score, "question_overlap": q, "answer_overlap": a, "first_word": start}
    # A mean reaches the threshold only if one of the parts does, so no other long item can be there.
    grams = {(w,) for w in words} | set(zip(words, words[1:])) if long_items else set()
    for parts in long_items:
        scores, starts = index.best_scores(parts, ids)
        score = float(np.average(scores, weights=index.weight[parts.start : parts.stop]))
        question, answer = ([w for i in parts for w in index.items[i][side]] for side in (1, 2))
        q, a = _pairs_found(question, grams), _pairs_found(answer, grams)
        if score >= threshold and min(q, a) >= overlap:
            found[parts.start] = {"item_id": index.items[parts.start][0], "score": score, "question_overlap": q, "answer_overlap": a,
                                  "first_word": int(starts[scores.argmax()])}
    return [found[i] for i in sorted(found)]


def _parts(question: list[str], answer: list[str]) -> list[tuple[list[str], list[str]]]:
    """Consecutive parts of nearly equal length, each with its words of the question and of the answer."""
    size, middle = len(question) + len(answer), len(question)
    count = -(-size // PART_WORDS)
    cuts = [size * i // max(count, 1) for i in range(count + 1)]
    return [(question[a:b], answer[max(0, a - middle) : max(0, b - middle)]) for a, b in zip(cuts, cuts[1:])]


def _indexes(items: DataFrame, id_col: str, question_col: str, answer_col: str | None) -> Iterator[ItemIndex]:
    """Indexes of at most ``ITEMS`` items or parts, or of one longer item; items without a word are left out."""
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = items.select(F.col(id_col).cast("long"), F.coalesce(question_col, F.lit("")), answer)
    block, ranges = [], {}
    for number, question, answer in rows.toLocalIterator():
        q, a = _words(question.lower()), _words((answer or "").lower())
        if not answer_col:
            q, a = q[: len(q) // 2], q[len(q) // 2 :]
        parts = _parts(q, a)
        if block and len(block) + len(parts) > ITEMS:
            yield ItemIndex(block, ranges)
            block, ranges = [], {}
        if len(parts) > 1:
            place = range(len(block), len(block) + len(parts))
            ranges |= dict.fromkeys(place, place)
        block += [(number, *part) for part in parts]
    if block:
        yield ItemIndex(block, ranges)


FOUND = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double,first_word:long>>"


def _items_in(text: Column, index: ItemIndex, spark, threshold: float, overlap: float) -> Column:
    sent = spark.sparkContext.broadcast(index)

    @F.pandas_udf(FOUND)
    def items_in(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_items(sent.value, t or "", threshold, overlap) for t in texts], dtype=object)

    return items_in(text)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               question_col: str = "text", answer_col: str | None = None, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` and benchmark item that its text holds.

    Returns ``id_col``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``
    and ``first_word`` (start of the best passage, in words). Without ``answer_col`` the second
    half of an item's words counts as its answer. Upper and lower case and punctuation do not
    matter. Null and empty texts hold nothing; null and empty items are never found. For an item of
    over ``PART_WORDS`` words, the score is the mean over its parts, the overlaps count word pairs anywhere
    in the text, and ``first_word`` is the start of the passage of its best part. Repeated
    rows and repeated items are reported each; null ids stay null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    found = None
    for index in _indexes(items, item_id_col, question_col, answer_col):
        part = texts.select(id_col, F.inline(_items_in(F.col("_text"), index, docs.sparkSession, threshold, overlap)))
        found = part if found is None else found.unionByName(part)
    return found if found is not None else texts.select(id_col, F.inline(F.array().cast(FOUND)))


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", question_col: str = "text",
               answer_col: str | None = None, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose texts hold no benchmark item, with all their columns."""
    for index in _indexes(items, item_id_col, question_col, answer_col):
        docs = docs.where(F.size(_items_in(F.col(text_col), index, docs.sparkSession, threshold, overlap)) == 0)
    return docs
