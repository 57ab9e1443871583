"""Spelling variants: words one edit apart, found by sorting rotated words.

A word gets a terminator and is written in all its rotations (a permuterm index): ``river|`` also as ``iver|r``,
``ver|ri`` and so on. Two words that differ in one character have a rotation each that ends with it, so these
rotations share all that comes before: a replacement is a range of rotations with one prefix. A word with one
character more has a rotation that begins with a whole rotation of the shorter word. Sorted by that prefix, neighbours
stand side by side in a group, which holds one word per character of the alphabet, and one more, at most.
No pairs are formed: each member takes the size of its group and the group's most frequent other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import ensure_checkpoint_dir

#: Ends a word; no word holds it.
END = "\0"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per run of Latin letters in the texts, in the added column ``word``, with A-Z in lower case.

    Null texts have no words.
    """
    found = docs.withColumn("word", F.explode(F.regexp_extract_all(text_col, F.lit("([A-Za-zÀ-ÿ]+)"))))
    ascii_only = F.octet_length("word") == F.length("word")
    return found.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def _rotations(words: DataFrame) -> DataFrame:
    """(prefix, edited, n): all rotations without their last character, and all whole ones with an empty ``edited``."""
    def rotated(after: Column, before: Column) -> Column:
        return F.concat(F.substring("word", after, F.length("word")), F.lit(END), F.substring("word", F.lit(1), before))

    skipping = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.struct(
        rotated(i + 1, i - 1).alias("prefix"), F.substring("word", i, F.lit(1)).alias("edited")))
    whole = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.struct(
        rotated(i, i - 1).alias("prefix"), F.lit("").alias("edited")))
    return words.select("n", F.inline(F.concat(skipping, whole))).select("prefix", "edited", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for every word of ``words(word, n)`` with another one edit away.

    ``best`` holds the most frequent of these, ties going to the first in code-point order.
    """
    group = Window.partitionBy("prefix")
    shared = _rotations(words).withColumn("members", F.count("*").over(group)).where("members > 1")
    word = F.concat(F.substring_index("prefix", END, -1), F.col("edited"), F.substring_index("prefix", END, 1))
    # In a run of equal letters an insertion has several places; the one that follows another letter counts.
    counts = (F.col("edited") != "") & (F.col("edited") != F.expr("right(prefix, 1)"))
    ranked = shared.select("prefix", "edited", counts.alias("counts"), F.struct((-F.col("n")).alias("less"), word.alias("word")).alias("me"))
    by_rank = group.orderBy("me")
    above, below = by_rank.rowsBetween(Window.unboundedPreceding, -1), by_rank.rowsBetween(1, Window.unboundedFollowing)

    def among(chosen: Column) -> Column:
        """The first in rank of the other members that are ``chosen``."""
        value = F.when(chosen, F.col("me"))
        return F.coalesce(F.first(value, True).over(above), F.first(value, True).over(below))

    longer, shorter = F.col("edited") != "", F.col("edited") == ""
    found = ranked.select(
        "me.word",
        F.when(shorter, F.count_if("counts").over(group))
        .otherwise(F.count_if(longer).over(group) - 1 + F.when(F.col("counts"), F.count_if(shorter).over(group)).otherwise(0)).alias("n_near"),
        F.when(shorter, among(F.col("counts")))
        .otherwise(F.least(among(longer), F.when(F.col("counts"), among(shorter)))).alias("best"))
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word ends.

    Each step doubles the length of chain that is followed. Frequencies grow along a chain, so it is short.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        if followed.where("further is not null").isEmpty():
            return followed.drop("further")
        roots = followed.drop("further")


def group_spellings(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per distinct word of ``words``, which has a row per occurrence.

    Words shorter than ``min_length`` code points or rarer than ``min_count`` are left out. ``n_near`` counts the
    words one inserted, deleted or replaced code point away. ``form`` is the most frequent of them if it occurs at least
    ``ratio`` times as often as the word, else null; ``root`` is where following the forms ends. Null words are left
    out, other columns are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    known = (words.select(F.col(word_col).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
             .where((F.length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint())
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = known.join(near_words(known), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
