"""Per-event tagging: identifiers, keyword, device, app and region tags.

Only identified events are tagged: at least one of the fifteen identifier
columns must be non-blank. One output row per identified input row; repeated
rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags as tg
from adlens.functions.ids import id_list, is_identified, primary_id
from adlens.functions.text import not_blank

#: Up to this many stop words are part of the plan; more are joined.
PLANNED_STOPWORDS = 10_000


def identified(df: DataFrame) -> DataFrame:
    return df.where(is_identified())


def with_primary_id(df: DataFrame, name: str = "primary_id") -> DataFrame:
    return identified(df).withColumn(name, primary_id())


def event_primary_ids(df: DataFrame) -> DataFrame:
    return identified(df).select("sessionid", "requestmode", primary_id().alias("primary_id"))


def event_id_lists(df: DataFrame) -> DataFrame:
    return identified(df).select("sessionid", "requestmode", id_list().alias("ids"))


def event_device_tags(df: DataFrame) -> DataFrame:
    return identified(df).select(
        "sessionid", "requestmode",
        tg.os_tag().alias("os_tag"), tg.network_tag().alias("network_tag"), tg.carrier_tag().alias("carrier_tag"),
    )


def event_device_tags_compact(df: DataFrame) -> DataFrame:
    return identified(df).select("sessionid", "requestmode", tg.device_tags_compact().alias("device_tags"))


def _joined_keyword_tags(df: DataFrame, words: DataFrame, name: str) -> DataFrame:
    """Keyword tags by an anti join, done once per distinct ``keywords`` text.

    Rows without keywords need no lookup; a hash stands in for their text, so that they do not meet in one task.
    """
    texts = df.where(F.coalesce("keywords", F.lit("")) != "").select(F.col("keywords").alias("_keywords")).distinct()
    items = texts.select("_keywords", F.posexplode(F.split("_keywords", r"\|", -1)).alias("at", "word"))
    kept = items.where(tg.keyword_length_ok(F.col("word"))).join(words, "word", "left_anti")
    tags = kept.groupBy("_keywords").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("_items"))
    key = F.when(F.coalesce("keywords", F.lit("")) != "", F.col("keywords")).otherwise(F.concat(F.lit("|"), F.xxhash64("sessionid")))
    found = df.withColumn("_keywords", key).join(tags, "_keywords", "left")
    listed = F.transform(F.coalesce("_items.word", F.array().cast("array<string>")), lambda w: F.concat(F.lit("K"), w))
    return found.withColumn(name, listed).drop("_keywords", "_items")


def with_keyword_tags(df: DataFrame, stopwords: DataFrame, name: str = "keyword_tags") -> DataFrame:
    """Add the ordered keyword-tag list of each row.

    A usual list of stop words becomes a hash set inside one expression. A long one is joined, except in a
    stream, where rows cannot be gathered again: there the whole list goes into the plan.
    """
    words = stopwords.select("word").where("word is not null").distinct()
    some = words if df.isStreaming else words.limit(PLANNED_STOPWORDS + 1)
    known = sorted(row["word"] for row in some.collect())
    if len(known) > PLANNED_STOPWORDS and not df.isStreaming:
        return _joined_keyword_tags(df, words, name)
    return df.withColumn(name, tg.keyword_tags(known))


def event_keyword_tags(df: DataFrame, stopwords: DataFrame) -> DataFrame:
    return with_keyword_tags(identified(df), stopwords).select("sessionid", "requestmode", "keyword_tags")


def with_dictionary_name(df: DataFrame, dictionary: DataFrame, name: str = "_dict_name") -> DataFrame:
    """Add the dictionary name of the app id of each row without an app name (one row per appid, so no fan-out).

    Most rows carry a name and need none. A hash stands in for their app id, so that
    the rows of a large app do not meet in one task when the dictionary is too big to broadcast.
    """
    needed = ~not_blank("appname") & not_blank("appid")
    key = F.when(needed, F.col("appid")).otherwise(F.concat(F.lit("-"), F.xxhash64("sessionid")))
    d = dictionary.select(F.col("appid").alias("_lookup"), F.col("appname").alias(name))
    return df.withColumn("_lookup", key).join(d, "_lookup", "left").drop("_lookup")


def app_tag_column(name: str = "_dict_name") -> Column:
    return tg.app_tag(F.col(name))


def event_tags(df: DataFrame, dictionary: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One tag record per identified event: ad space, app, channel, device, keywords, region."""
    ev = with_keyword_tags(with_dictionary_name(identified(df), dictionary), stopwords)
    return ev.select(
        "sessionid",
        "requestmode",
        primary_id().alias("user_id"),
        tg.ad_space_tag().alias("ad_space_tag"),
        tg.ad_space_name_tag().alias("ad_space_name_tag"),
        app_tag_column().alias("app_tag"),
        tg.channel_tag().alias("channel_tag"),
        tg.os_tag().alias("os_tag"),
        tg.network_tag().alias("network_tag"),
        tg.carrier_tag().alias("carrier_tag"),
        "keyword_tags",
        tg.region_tag().alias("region_tag"),
    )


def event_app_tags(df: DataFrame, names: DataFrame) -> DataFrame:
    """App tag per identified event, missing names taken from an (appid, appname) table."""
    ev = with_dictionary_name(identified(df), names)
    return ev.select("sessionid", "requestmode", app_tag_column().alias("app_tag"))
