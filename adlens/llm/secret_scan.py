"""Finding and masking secrets in whole texts with SQL expressions.

Three patterns find assigned passwords, access keys and long hexadecimal runs. Other
secrets have no fixed form but look random: each remaining candidate string is scanned with
a sliding window whose Shannon entropy is kept by counts that change by one character
in and one out. A candidate counts as a secret when a window exceeds the limit
of the candidate's character class and no allow-list pattern matches it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind: (pattern, group that holds the secret, its least length), in the order of reports.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
ENTROPY = "entropy"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
WINDOW = 20
#: Character classes by pattern, narrowest first, with the entropy in bits that a window must exceed.
CLASS_LIMITS = {r"^[0-9A-Fa-f]+$": 3.0, r"^([0-9a-z]+|[0-9A-Z]+)$": 3.6, r"": 3.8}
#: Random-looking strings that are no secrets.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^[^0-9]*$",  # words and paths without a digit
    r"^/?([A-Za-z]+|[0-9]+)([/_-]([A-Za-z]+|[0-9]+))+/?$",  # dated paths, slugs and file names
    r"(?i)example|abcdefghij|0123456789",  # placeholders
)

Span = "array<struct<start:int,kind:int,stop:int>>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _located(text: Column, pattern: str, kind: int, wanted) -> Column:
    """Spans of the leftmost non-overlapping matches that ``wanted(match, index)`` accepts."""

    def placed(hits: Column) -> Column:
        # What lies between the matches gives their places.
        between = F.split(text, pattern, -1)
        steps = F.arrays_zip(F.transform(between, F.length).alias("gap"), hits.alias("hit"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(Span).alias("spans"))

        def step(s: Column, x: Column) -> Column:
            begin = s.at + x.gap
            end = begin + F.coalesce(F.length(x.hit), F.lit(0))
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("stop"))
            return F.struct(end.alias("at"), F.concat(s.spans, F.array(span)).alias("spans"))

        spans = F.aggregate(steps, start, step, lambda s: F.slice(s.spans, 1, F.size(hits)))
        return _let(spans, lambda x: F.filter(x, lambda _, i: wanted(hits, i)))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(hits, lambda h: F.when(F.size(h) > 0, placed(h)).otherwise(F.array().cast(Span)))


def window_entropy(candidate: Column) -> Column:
    """The highest Shannon entropy, in bits, of any window of the candidate."""
    table = F.lit([0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)])

    def scan(codes: Column) -> Column:
        # `total` is the sum of n * log2(n) over the window's character counts n.
        zero = F.struct(F.array_repeat(F.lit(0), F.array_max(codes).cast("int")).alias("counts"),
                        F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))

        def step(s: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.coalesce(F.get(codes, i - WINDOW), F.lit(0))
            n = F.get(s.counts, (new - 1).cast("int"))
            m = F.coalesce(F.get(s.counts, (old - 1).cast("int")), F.lit(0)) + F.when(old == new, 1).otherwise(0)
            left = F.when(old > 0, F.get(table, m) - F.get(table, m - 1)).otherwise(0.0)
            total = s.total + F.get(table, n + 1) - F.get(table, n) - left
            counts = F.transform(s.counts, lambda c, j: c + (j + 1 == new).cast("int") - (j + 1 == old).cast("int"))
            bits = F.when(i >= WINDOW - 1, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(s.best, bits).alias("best"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), zero, step, lambda s: s.best)

    def coded(characters: Column) -> Column:
        return _let(F.array_distinct(characters), lambda a: F.transform(characters, lambda c: F.array_position(a, c)))

    return _let(_let(F.split(candidate, ""), coded), scan)


def _looks_random(candidate: Column) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASS_LIMITS.items()):
        limit = F.when(candidate.rlike(pattern), bits).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(candidate) > limit)


def pattern_spans(text: Column) -> Column:
    """Sorted spans of the fixed patterns; places count code points."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        def long_enough(hits, i, pattern=pattern, group=group, least=least):
            secret = F.regexp_extract(F.get(hits, i), pattern, group) if group else F.get(hits, i)
            return F.length(secret) >= least
        found.append(_located(text, pattern, kind, long_enough))
    return F.sort_array(F.concat(*found))


def entropy_spans(text: Column, known: Column) -> Column:
    """Spans of random-looking strings that no ``known`` span covers whole.

    What the ``known`` spans leave of a string is also judged by itself, since their part may look like a placeholder.
    """

    def random_strings(x: Column) -> Column:
        return _located(x, CANDIDATE, len(PATTERNS), lambda hits, i: _looks_random(F.get(hits, i)))

    def beyond(spans: Column, others: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(others, lambda k: (k.start <= s.start) & (s.stop <= k.stop)))

    def blank(x: Column, k: Column) -> Column:
        return F.overlay(x, F.repeat(F.lit(" "), k.stop - k.start), k.start + 1, k.stop - k.start)

    def with_rest(whole: Column) -> Column:
        rest = _let(F.aggregate(known, text, blank), random_strings)
        return F.when(F.size(known) > 0, F.concat(whole, beyond(rest, whole))).otherwise(whole)

    return _let(beyond(random_strings(text), known), with_rest)


def _listed(spans: Column) -> Column:
    kinds = F.lit([*PATTERNS, ENTROPY])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.stop)), ",")


def _scanned(docs: DataFrame, text_col: str) -> DataFrame:
    """(row, text, known, spans): each row as a struct, its pattern spans and all its spans."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = _let(pattern_spans(text), lambda k: F.struct(k.alias("known"), F.sort_array(F.concat(k, entropy_spans(text, k))).alias("spans")))
    return docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), known.alias("s")).select("row", "text", "s.*")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_<kind>`` for each pattern, and its spans.

    ``base`` lists the spans of the patterns and ``spans`` all of them, as comma-joined
    ``kind:start:end`` in order of place. Null and empty texts have none and give empty lists.
    Repeated rows give repeated results, null ids stay null and other columns are ignored.
    """
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = {i})) as long)").alias(f"n_{kind}")
              for i, kind in enumerate(PATTERNS)]
    return _scanned(docs.select(id_col, text_col), text_col).select(
        f"row.{id_col}", *counts, _listed(F.col("known")).alias("base"), _listed(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret; texts without one stay as they are."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        kept = F.substring(F.col("text"), s.at + 1, x.start - s.at)
        return F.struct(F.greatest(s.at, x.stop).alias("at"),
                        F.when(x.start >= s.at, F.concat(s.out, kept, F.lit(mask))).otherwise(s.out).alias("out"))

    masked = F.aggregate("spans", start, step, lambda s: F.concat(s.out, F.substring(F.col("text"), s.at + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return _scanned(docs, text_col).select(F.col("row").withField(text_col, text).alias("row")).select("row.*")
