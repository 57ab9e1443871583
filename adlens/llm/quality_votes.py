"""Quality filtering by weak supervision: rules vote or abstain, none decides alone.

Each rule votes a text bad, good or abstains. The texts' true classes are not known, so
expectation-maximisation (Dawid and Skene's model) estimates from the votes
of the whole corpus how often each rule gives each vote on good and on faulty texts. The
posterior probability of a text being good then replaces "passes every rule". At least two rules look
for every kind of fault: where they agree the text goes, while a rule that speaks up alone turns out
to be unreliable and is outvoted.

Everything is a DataFrame expression. The corpus is reduced to one row per combination of
votes, at most ``3 ** len(RULES)`` rows, before the first iteration.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 8
ABSTAIN, BAD, GOOD = 0, 1, 2

#: name: (kind of fault, measure, bad from, good up to); between the two the rule abstains.
RULES = {
    "symbols": ("markup", "n_symbols / greatest(n_words, 1)", 0.2, 0.05),
    "symbol_places": ("markup", "n_symbol_places / greatest(n_words, 1)", 0.15, 0.05),
    "repeats": ("repetition", "n_repeat_words / greatest(n_words, 1)", 0.2, 0.1),
    "stutter": ("repetition", "n_stutters / greatest(n_words, 1)", 0.2, 0.05),
    "few_words": ("repetition", "-n_distinct / sqrt(greatest(n_words, 1))", -2.2, -3.0),
    "same_lines": ("repetition", "n_dup_lines / greatest(n_lines, 1)", 0.3, 0.1),
    "capitals": ("shouting", "n_capitals / greatest(word_chars, 1)", 0.4, 0.15),
    "exclamations": ("shouting", "n_exclamations / greatest(n_words, 1)", 0.3, 0.1),
    "long_words": ("no prose", "word_chars / greatest(n_words, 1)", 14.0, 9.0),
    "few_sentences": ("no prose", "1 - n_stops / greatest(n_words, 1)", 0.995, 0.97),
}
KINDS = list(dict.fromkeys(kind for kind, *_ in RULES.values()))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: Column) -> Column:
    """Hash of every window of eight words, joined from pairs to fours to eights."""
    def joined(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    eights = joined(joined(joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    return F.slice(eights, 1, F.size(words) - WINDOW + 1)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window found twice or more, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(placed, lambda p: F.filter(p, lambda x, i: (x.h == F.get(p, i - 1).h) | (x.h == F.get(p, i + 1).h)))
        starts = F.sort_array(F.transform(repeated, lambda x: x.i))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(starts, start, lambda s, i: F.struct(
            i.alias("last"), (s.total + F.least(F.lit(WINDOW), i - s.last)).alias("total")), lambda s: s.total)

    found = _let(_window_hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def without(value: Column, kept: str) -> Column:
        return F.regexp_replace(value, f"[^{kept}]+", "")

    def of_words(words: Column) -> list[Column]:
        return [F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _repeat_words(words).alias("n_repeat_words"),
                F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
                F.size(F.filter(words, lambda w, i: w == F.get(words, i + 1))).cast("long").alias("n_stutters")]

    def of_lines(lines: Column) -> list[Column]:
        return [F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")]

    def of_symbols(runs: Column) -> list[Column]:
        return [F.length(F.replace(runs, F.lit(" "), F.lit(""))).cast("long").alias("n_symbols"),
                F.size(F.array_remove(F.split(runs, " "), "")).cast("long").alias("n_symbol_places")]

    def of_marks(marks: Column) -> list[Column]:
        counts = {"n_exclamations": "!", "n_stops": ".!?", "n_capitals": r"\p{Lu}"}
        return [F.length(without(marks, c)).cast("long").alias(n) for n, c in counts.items()]

    parts = {
        "words": _let(F.array_remove(F.split(text, SPACE), ""), lambda x: F.struct(*of_words(x))),
        "lines": _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(*of_lines(x))),
        "symbols": _let(F.regexp_replace(text, f"[^{SYMBOLS}]+", " "), lambda x: F.struct(*of_symbols(x))),
        "marks": _let(without(text, r"\p{Lu}.!?"), lambda x: F.struct(*of_marks(x))),
    }
    return F.struct(*(c.alias(n) for n, c in parts.items()))


MEASURES = ["words.*", "lines.*", "symbols.*", "marks.*"]


def _votes() -> Column:
    """One vote per rule from the measures; every rule abstains on a text without words."""
    return F.array(*(
        F.when(F.expr(f"n_words > 0 and {m} >= {bad}"), BAD).when(F.expr(f"n_words > 0 and {m} <= {good}"), GOOD)
        .otherwise(ABSTAIN) for _, m, bad, good in RULES.values()))


def _start() -> tuple[list[float], list[list[float]]]:
    """Shares of the classes (good first, then one per kind of fault) and their chances of each vote.

    With these chances one bad vote leaves a text good and two about the same kind of fault do not.
    """
    usual, fault = [0.07, 0.03, 0.9], [0.2, 0.6, 0.2]
    votes = [[p for kind, *_ in RULES.values() for p in (fault if kind == of else usual)] for of in [None, *KINDS]]
    return [0.9, *[0.1 / len(KINDS)] * len(KINDS)], votes


@dataclass(frozen=True)
class VoteModel:
    """Shares of good texts and of each kind of fault, and each rule's chance of each vote on them.

    ``chances[kind][3 * rule + vote]``; kind 0 are the good texts, the others those with
    the fault ``KINDS[kind - 1]``. One class for all bad texts would take the most
    common fault for itself and count the texts with other faults as good.
    """

    shares: list[float]
    chances: list[list[float]]

    def kinds(self, votes: Column) -> Column:
        """Probability of each kind for a text with these votes."""
        weights = F.lit([[math.log(share), *map(math.log, c)] for share, c in zip(self.shares, self.chances)])
        logs = F.transform(weights, lambda w: F.aggregate(
            F.transform(votes, lambda v, i: F.get(w, 1 + 3 * i + v)), F.get(w, F.lit(0)), lambda a, x: a + x))
        scaled = _let(logs, lambda x: F.transform(x, lambda y: F.exp(y - F.array_max(x))))
        return _let(scaled, lambda x: F.transform(x, lambda y: y / F.aggregate(x, F.lit(0.0), lambda a, z: a + z)))

    def p_good(self, votes: Column) -> Column:
        return F.get(self.kinds(votes), F.lit(0))


def fit_votes(votes: DataFrame, rounds: int = 20, tolerance: float = 1e-4) -> VoteModel:
    """The model that expectation-maximisation finds for the column ``votes``.

    A column ``texts`` says how many texts a row stands for, else each row is one. The start counts as a hundredth of the corpus in every round.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    texts = F.sum("texts") if "texts" in votes.columns else F.count(F.lit(1))
    patterns = votes.groupBy("votes").agg(texts.alias("texts")).coalesce(1).checkpoint()
    shares, chances = _start()
    model = VoteModel(shares, chances)
    texts = patterns.agg(F.sum("texts")).first()[0] or 0
    for _ in range(rounds if texts else 0):
        split = patterns.select("votes", "texts", F.posexplode(model.kinds(F.col("votes"))).alias("kind", "p"))
        sums = (split.select("kind", (F.col("texts") * F.col("p")).alias("texts"), F.posexplode("votes").alias("rule", "vote"))
                .groupBy("kind", "rule", "vote").agg(F.sum("texts")).collect())
        held = 0.01 * texts
        total = [held * s for s in shares]
        given = [[held * s * c for c in row] for s, row in zip(shares, chances)]
        for kind, rule, vote, n in sums:
            given[kind][3 * rule + vote] += n
            total[kind] += n / len(RULES)
        last, model = model, VoteModel([t / sum(total) for t in total], [[g / t for g in row] for row, t in zip(given, total)])
        if abs(last.shares[0] - model.shares[0]) < tolerance:
            break
    return model


#: Texts that are too short or repeat themselves too much fail whatever the votes say.
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def _judged(measured: DataFrame, model: VoteModel) -> DataFrame:
    return (measured.withColumn("p_good", model.p_good(_votes()))
            .withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("kept", F.expr("not base_failed and p_good >= 0.5")))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, its counts, ``p_good``, ``base_failed`` and ``kept``.

    A text fails at once with fewer than 20 words or with over 30 in 100 of its words in
    repeated windows; null, empty and blank texts therefore fail. Otherwise the posterior
    decides. Repeated rows get equal results, null ids stay null, other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = docs.select(F.col(id_col), measures(F.col(text_col)).alias("m")).select(id_col, *(f"m.{c}" for c in MEASURES)).checkpoint()
    return _judged(measured, fit_votes(measured.select(_votes().alias("votes"))))


def keep_good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` would keep, with all their columns.

    Each row is judged by its own text, whatever its id. The posterior depends on the votes alone, so the
    model only says which combinations go, and the texts are neither shuffled nor stored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # As a generator the measures are computed once per text; a filter on a projection would repeat them per rule.
    counts = F.inline_outer(F.array(measures(F.col(text_col)))).alias("words", "lines", "symbols", "marks")
    measured = docs.select(F.struct("*").alias("row"), counts).select("row", *MEASURES)
    voted = measured.select("row", _votes().alias("votes"), F.expr(BASE_FAILED).alias("failed"))
    patterns = voted.groupBy("votes").agg(F.count("*").alias("texts")).checkpoint()
    model = fit_votes(patterns)
    good = patterns.select("votes", model.p_good(F.col("votes")).alias("p_good")).checkpoint().where("p_good >= 0.5").select("votes")
    return voted.where("not failed").join(F.broadcast(good), "votes", "left_semi").select("row.*")
