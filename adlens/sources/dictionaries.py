"""Side inputs: the app dictionary, the stop-word file and the app-name store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DICT_FIELDS = 6
APPID_FIELD, APPNAME_FIELD = 4, 1


def app_dictionary(lines: DataFrame, keep_trailing_empty: bool = True) -> DataFrame:
    """One (appid, appname) per app id from tab-separated dictionary lines.

    A line needs at least six fields; with ``keep_trailing_empty=False``
    trailing empty fields do not count (the media report reads it that way).
    Field 4 is the id and field 1 the name, both as written. When an id is on
    several kept lines, the line with the largest ``line_no`` wins.
    """
    fields = F.split(F.col("line"), "\t", -1)
    counted = fields if keep_trailing_empty else F.split(F.regexp_replace("line", "\t+$", ""), "\t", -1)
    return (
        lines.where(F.size(counted) >= MIN_DICT_FIELDS)
        .select(
            fields.getItem(APPID_FIELD).alias("appid"),
            fields.getItem(APPNAME_FIELD).alias("appname"),
            "line_no",
        )
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def stopword_set(lines: DataFrame) -> DataFrame:
    """Distinct whole lines as exact stop words (no trimming or case folding)."""
    return lines.select(F.col("line").alias("word")).distinct()


def upsert_app_names(dictionary: DataFrame, store: DataFrame) -> DataFrame:
    """Dictionary names replace stored ones; every other stored id stays.

    Returns ``appid, appname, from_dictionary``. Applying it again to its own
    output with the same dictionary gives the same rows.
    """
    fresh = dictionary.select("appid", "appname", F.lit(True).alias("from_dictionary"))
    kept = store.select("appid", "appname").join(dictionary.select("appid"), "appid", "left_anti")
    return fresh.unionByName(kept.withColumn("from_dictionary", F.lit(False)))
