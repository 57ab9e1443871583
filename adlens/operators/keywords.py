"""Keyword-tag statistics across identified events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyword_tag_counts(tagged: DataFrame) -> DataFrame:
    """Weight (all occurrences) and events (lists holding the tag) per keyword tag.

    Each list is exploded once over its distinct tags, carrying the tag's
    multiplicity in that list, so both numbers come from one aggregate.
    """
    per_event = tagged.select(
        F.explode(F.array_distinct("keyword_tags")).alias("tag"), "keyword_tags"
    ).select("tag", F.size(F.filter("keyword_tags", lambda x: x == F.col("tag"))).alias("n"))
    return per_event.groupBy("tag").agg(
        F.sum("n").cast("long").alias("weight"), F.count(F.lit(1)).alias("events")
    )


def top_keywords_by_province(tagged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest keyword tags per province (ties by tag); partial limits before the shuffle."""
    weights = (
        tagged.select("provincename", F.explode("keyword_tags").alias("tag"))
        .groupBy("provincename", "tag").agg(F.count(F.lit(1)).alias("weight"))
    )
    w = Window.partitionBy("provincename").orderBy(F.desc("weight"), F.asc("tag"))
    return (
        weights.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("provincename", F.col("rank").cast("int"), "tag", "weight")
    )


def top_keywords(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` heaviest keyword tags with their weights (a top-k, not a full sort)."""
    return counts.orderBy(F.desc("weight"), F.asc("tag")).limit(n).select("tag", "weight")
