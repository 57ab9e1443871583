"""Dealing documents into shards of nearly equal bytes by sampled splitters.

Keys (text hashes, so copies are neighbours) are sampled in proportion to the texts' sizes;
quantiles of the sample split the key space into many ranges of similar size. A range that
turns out overfull is subdivided by text. A text whose copies would fill a range of their own is taken out
and cut by row, so that no task has to number all copies; its parts still go to one shard if they
fit there. Shards are then unions of ranges, so exact range sizes give nearly equal shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from adlens.session import ensure_checkpoint_dir

#: Expected number of sampled keys, and of ranges per shard. Both bound what the driver holds.
SAMPLES = 50_000
RANGES_PER_SHARD = 128


def _weighted_sample(rows: DataFrame, total: int) -> np.ndarray:
    """Keys of rows picked with a probability in proportion to their size."""
    chance = F.pmod(F.xxhash64("key", "row"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = rows.where(chance < F.col("size") * F.lit(SAMPLES / total)).select("key").collect()
    return np.sort(np.array([r[0] for r in picked], np.int64))


def _overfull(rows: DataFrame, by: str, limit: float, target: float, parts: str) -> DataFrame:
    """Values of ``by`` whose rows exceed ``limit`` bytes, and into how many ``parts`` to cut them.

    There are at most as many as the total holds limits, so the result can be broadcast.
    """
    sizes = rows.groupBy(by).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > limit)
    return F.broadcast(sizes.select(by, F.ceil(F.col("bytes") / target).alias(parts)))


def _deal(cells: list[Row], shards: int) -> list[tuple]:
    """(range, text, part, shard, first slot) per cell: the largest first, each to the emptiest shard.

    The cells of one text stay together unless that would overfill the shard.
    """
    texts: dict[tuple, list[Row]] = {}
    for c in cells:
        texts.setdefault((c.text,) if c.range < 0 else (c.range, c.part), []).append(c)
    waiting = [(-sum(c.bytes for c in group), tuple(group[0][:3]), group) for group in texts.values()]
    heapq.heapify(waiting)
    full = -sum(w[0] for w in waiting) / shards
    loads, dealt = [(0, shard, 0) for shard in range(shards)], []
    while waiting:
        size, _, group = heapq.heappop(waiting)
        if len(group) > 1 and loads[0][0] - size > full:
            for c in group:
                heapq.heappush(waiting, (-c.bytes, tuple(c[:3]), [c]))
            continue
        load, shard, count = heapq.heappop(loads)
        for c in group:
            dealt.append((*c[:3], shard, count))
            count += c.rows
        heapq.heappush(loads, (load - size, shard, count))
    return dealt


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; ``slot`` counts a shard's rows from 0 without
    gaps. Copies of a text share a shard unless they would overfill it. Null texts count as empty, repeated rows are dealt each, null ids stay null, other
    columns are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.monotonically_increasing_id().alias("row")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    sample = _weighted_sample(rows, total)
    splitters = np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    target = total / ranges
    rows = rows.join(_overfull(rows, "key", target, target, "text_parts"), "key", "left")
    large = F.col("text_parts").isNotNull()
    rows = rows.withColumn("range", F.when(large, -1).otherwise(range_of("key"))).withColumn("text", F.when(large, F.col("key")).otherwise(0))
    rows = rows.join(_overfull(rows.where("range >= 0"), "range", 1.5 * target, target, "range_parts"), "range", "left")
    dealt_by = F.xxhash64(F.when(large, F.col("row")).otherwise(F.col("key")), F.lit("part"))
    part = F.pmod(dealt_by, F.coalesce("text_parts", "range_parts", F.lit(1))).cast("int")
    cell = ["range", "text", "part"]
    rows = rows.select("id", "size", "text_crc32", "key", "row", "range", "text", part.alias("part")).checkpoint()
    sizes = rows.groupBy(*cell).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    places = docs.sparkSession.createDataFrame(_deal(sizes, shards), "range int, text long, part int, shard int, first long")
    slot = F.col("first") + F.row_number().over(Window.partitionBy(*cell).orderBy("key", "row")) - 1
    return rows.join(F.broadcast(places), cell).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
