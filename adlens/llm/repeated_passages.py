"""Removal of passages that occur earlier: repeated word windows, found at doubled lengths.

A window can only repeat if both of its halves do, so the search starts with short windows and goes on with
those alone that repeat:

1. Windows of half the length. One of them stands for all windows that hold it: the one with the
   smallest hash. Equal windows choose equal halves, so it is enough to count the chosen ones, about one
   in six.
2. Windows of the full length around the halves that repeat. Neighbouring windows with the same half travel as one
   stretch. A stretch that occurs earlier is removed whole.
3. First occurrences of stretches whose half also lies in other stretches, as at the ends of a copied
   passage. Their windows are compared one by one.

Then no candidates are left. Every window is judged by its words alone, so a passage goes wherever it was copied to, and its
first occurrence stays. A passage that a large share of all documents hold meets in many tasks: its first
occurrence is found per group of documents and then among the groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.shingles import mix, word_blocks
from adlens.session import ensure_checkpoint_dir

#: Groups of documents among which the first occurrence of a common window is found first.
GROUPS = 64
_FACTORS = mix(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)


def _joined(names: np.ndarray, length: int, longer: int) -> np.ndarray:
    """Hashes of windows of ``longer`` words, at most twice ``length``, from those of ``length`` words."""
    apart = longer - length
    return mix(names[: len(names) - apart] * _FACTORS[0] + names[apart:] * _FACTORS[1])


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` words, by doubling shorter ones."""
    names, have = words, 1
    while have < length:
        longer = min(2 * have, length)
        names, have = _joined(names, have, longer) if len(names) > longer - have else names[:0], longer
    return names


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of ``count`` successive values, from each place on."""
    have = 1
    while have < count:
        step = min(have, count - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def stretches(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, half, stretch) of each run of windows that choose the same half.

    ``ends`` holds the end of each text among ``words``; starts count within their text. No stretch holds
    a window twice, and ``stretch`` is a hash of all its words.
    """
    half = (window + 1) // 2
    choices = window - half + 1
    full = window_hashes(words, window)
    if not len(full):
        return (np.empty(0, np.int64),) * 3 + (full, full)
    chosen = _smallest(window_hashes(words, half), choices)
    begins = np.r_[0, ends[:-1]]
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(full)]
    place = np.arange(len(full))
    inside = place + window <= ends[text]
    alone = np.zeros(len(full), bool)
    for lag in range(1, min(choices, len(full))):
        same = np.flatnonzero(full[lag:] == full[:-lag])
        alone[same] = alone[same + lag] = True
    new = np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])] | alone | np.r_[False, alone[:-1]]
    first = np.maximum.accumulate(np.where(new, place, 0))
    new |= (place - first) % choices == 0
    place, new = place[inside], new[inside]
    starts = place[new]
    if not len(starts):
        return (np.empty(0, np.int64),) * 3 + (full[:0], full[:0])
    count = np.diff(np.r_[np.flatnonzero(new), len(place)])
    name = mix(full[starts] * _FACTORS[0] + full[starts + count - 1] * _FACTORS[1] + count.astype(np.uint64) * _FACTORS[2])
    return text[starts], starts - begins[text[starts]], count, chosen[starts], name


def _stretch_rows(window: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for words, ends in word_blocks(batch["text"], fold_case=False):
                text, start, windows, half, stretch = stretches(words, ends, window)
                texts = batch.iloc[done : done + len(ends)]
                done += len(ends)
                yield pd.DataFrame({"id": texts["id"].array[text], "at": (texts["mark"].to_numpy()[text] << 31) + start,
                                    "windows": windows, "half": half.view(np.int64), "stretch": stretch.view(np.int64)})

    return rows


def _window_rows(window: int):
    """The windows of the given stretches one by one, with their own hashes as ``stretch``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for words, ends in word_blocks(batch["text"], fold_case=False):
                full = window_hashes(words, window)
                texts = batch.iloc[done : done + len(ends)]
                done += len(ends)
                counts = texts["spans"].map(len).to_numpy()
                spans = np.array([(s["at"], s["windows"]) for spans in texts["spans"] for s in spans], np.int64).reshape(-1, 2)
                owner, length = np.repeat(np.arange(len(texts)), counts), spans[:, 1]
                step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                start = np.r_[0, ends[:-1]][owner] + (spans[:, 0] & (1 << 31) - 1)
                yield pd.DataFrame({"id": texts["id"].array[np.repeat(owner, length)], "at": np.repeat(spans[:, 0], length) + step,
                                    "windows": 1, "stretch": full[np.repeat(start, length) + step].view(np.int64)})

    return rows


def _with_first(rows: DataFrame) -> DataFrame:
    """Rows with ``later``: whether their stretch also occurs earlier. No task holds all rows of a common stretch."""
    here = F.struct("id", "at")
    among = Window.partitionBy("stretch", F.pmod(F.xxhash64("id", "at"), F.lit(GROUPS)))
    rows = rows.withColumn("later", here > F.min(here).over(among))
    # What is left to compare are the groups' first rows; the others get keys of their own.
    key = F.when(F.col("later"), F.xxhash64("id", "at", "stretch")).otherwise(F.col("stretch"))
    firsts = Window.partitionBy("later", key)
    return rows.withColumn("later", F.col("later") | (here > F.min(here).over(firsts)))


def _cut(window: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, spans in zip(batch["id"], batch["text"], batch["spans"]):
                words = (text or "").encode("utf-8", "replace").split()
                removed = 0
                if spans is not None and len(spans):
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = np.array([(s["at"], s["windows"]) for s in spans], np.int64)
                    start = at[:, 0] & (1 << 31) - 1
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + at[:, 1] + window - 1, -1)
                    kept = np.cumsum(edges[:-1]) == 0
                    removed = len(words) - int(kept.sum())
                    words = [w for w, k in zip(words, kept) if k]
                out.append((key, len(words) + removed, removed, b" ".join(words).decode("utf-8", "replace")))
            yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "text"]).astype({"id": "Int64"})

    return rows


def _beside(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """The texts with their spans, one array per text; a span's high bits are its text's checksum."""
    lists = spans.groupBy(F.col("id").alias("span_id"), F.shiftright("at", 31).alias("span_mark")).agg(
        F.collect_list(F.struct("at", "windows")).alias("spans"))
    same = F.col("id").eqNullSafe(F.col("span_id")) & (F.col("mark") == F.col("span_mark"))
    return texts.join(lists, same, how).select("id", "text", "spans")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """(id, n_words, n_removed, text) per row of ``docs``; ``text`` holds the words left, one space apart.

    A word is removed if a window of ``window`` successive words around it also starts earlier: in a document
    of smaller id or further up in the same one. Words are runs of anything but space and 0x09-0x0D, compared
    exactly. Windows are judged on the input, not on what is left. Null, empty and short texts stay as they are.
    Rows without an id come before all others, in the order of a checksum of their texts, as do rows that share an id;
    rows that are equal in both count as one document. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/passages-{uuid.uuid4()}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    body: Column = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), body.alias("text"), F.crc32(body).alias("mark"))
    rows = texts.mapInPandas(_stretch_rows(window), "id long, at long, windows long, half long, stretch long")
    repeated = stored(rows.groupBy("half").agg(F.count("*").alias("times")).where("times > 1").select("half"), "halves")
    found = stored(_with_first(rows.join(repeated, "half")), "stretches")
    mixed = found.groupBy("half").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("low < high")
    open_ones = found.where("not later").join(mixed, "half", "left_semi")
    single = _beside(texts, open_ones, "inner").mapInPandas(_window_rows(window), "id long, at long, windows long, stretch long")
    columns = "id", "at", "windows"
    spans = found.where("later").select(*columns).union(_with_first(single).where("later").select(*columns))
    return _beside(texts, spans, "left").mapInPandas(_cut(window), "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
