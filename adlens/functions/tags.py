"""Tag expressions: each turns columns of one ad event into tag text.

Every tag has weight 1. Text is used exactly as stored (no trimming); a NULL
string counts as blank and a NULL number as 0. Profile jobs combine these
columns into one array per event and explode it once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, utf16_length

# Operating-system tags of the separate taggers, by client code.
OS_TAGS = {1: "1 Android D00010001", 2: "2 IOS D00010002", 3: "3 WinPhone D00010003"}
OS_TAG_OTHER = "_ 其 他 D00010004"
# Network tags of the separate taggers, by exact network name.
NETWORK_TAGS = {"Wifi": "Wifi D00020001", "4G": "4G D00020002", "3G": "3G D00020003", "2G": "2G D00020004"}
NETWORK_TAG_OTHER = "_"
# Carrier tags of the separate taggers, by exact carrier name.
CARRIER_TAGS = {"移动": "移动 D00030001", "联通": "联通 D00030002", "电信": "电信 D00030003"}
CARRIER_TAG_OTHER = "_ D00030004"

# The combined device tagger used by the profile jobs has its own vocabulary.
COMPACT_OS_TAGS = {1: " Android D00010001", 2: " IOS D00010002", 3: " WinPhone D00010003"}
COMPACT_OS_OTHER = "_ 其 他 D00010004"
COMPACT_NETWORK_TAGS = {"Wifi": " D00020001", "4G": " D00020002", "3G": " D00020003", "2G": " D00020004"}
COMPACT_NETWORK_OTHER = " D00020005"
COMPACT_CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
COMPACT_CARRIER_OTHER = "D00030004"

# App tag used when an app id is not in the dictionary ("none").
APP_UNKNOWN = "无"

KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8


def _num(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _lookup(key: Column, table: dict, other: str) -> Column:
    expr = None
    for k, v in table.items():
        expr = (F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v)))
    return expr.otherwise(F.lit(other))


def ad_space_tag() -> Column:
    """'LC' + adspacetype above 9, else 'LC0' + it (so -1 gives 'LC0-1')."""
    t = _num("adspacetype")
    return F.when(t > 9, F.concat(F.lit("LC"), t.cast("string"))).otherwise(
        F.concat(F.lit("LC0"), t.cast("string"))
    )


def ad_space_name_tag() -> Column:
    return F.when(not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))


def app_tag(dictionary_name: Column) -> Column:
    """'App ' + appname; else, with an appid, its dictionary name or '无'; else NULL.

    ``dictionary_name`` is the name joined from the dictionary (NULL when the
    id is not there).
    """
    return (
        F.when(not_blank("appname"), F.concat(F.lit("App "), F.col("appname")))
        .when(
            not_blank("appid"),
            F.concat(F.lit("App "), F.coalesce(dictionary_name, F.lit(APP_UNKNOWN))),
        )
    )


def channel_tag() -> Column:
    return F.concat(F.lit("CN"), _num("adplatformproviderid").cast("string"))


def os_tag() -> Column:
    return _lookup(_num("client"), OS_TAGS, OS_TAG_OTHER)


def network_tag() -> Column:
    n = F.col("networkmannername")
    return F.when(not_blank(n), _lookup(n, NETWORK_TAGS, NETWORK_TAG_OTHER))


def carrier_tag() -> Column:
    n = F.col("ispname")
    return F.when(not_blank(n), _lookup(n, CARRIER_TAGS, CARRIER_TAG_OTHER))


def device_tags_compact() -> Column:
    """Always three tags: operating system, network and carrier."""
    return F.array(
        _lookup(_num("client"), COMPACT_OS_TAGS, COMPACT_OS_OTHER),
        _lookup(F.coalesce(F.col("networkmannername"), F.lit("")), COMPACT_NETWORK_TAGS, COMPACT_NETWORK_OTHER),
        _lookup(F.coalesce(F.col("ispname"), F.lit("")), COMPACT_CARRIER_TAGS, COMPACT_CARRIER_OTHER),
    )


def region_tag() -> Column:
    """The first region tag only: province when not blank, else city."""
    return F.when(not_blank("provincename"), F.concat(F.lit("ZP"), F.col("provincename"))).when(
        not_blank("cityname"), F.concat(F.lit("ZC"), F.col("cityname"))
    )


def region_tags() -> Column:
    """Both region tags, each when its value is not blank."""
    return F.array_compact(
        F.array(
            F.when(not_blank("provincename"), F.concat(F.lit("ZP"), F.col("provincename"))),
            F.when(not_blank("cityname"), F.concat(F.lit("ZC"), F.col("cityname"))),
        )
    )


def keyword_items() -> Column:
    """The keywords split at every '|', NULL counting as empty."""
    return F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)


def keyword_length_ok(item: Column) -> Column:
    n = utf16_length(item)
    return (n >= KEYWORD_MIN_LEN) & (n <= KEYWORD_MAX_LEN)


def keyword_tags(stopwords: list[str]) -> Column:
    """'K' + each keyword of 3 to 8 UTF-16 units that is not a stop word, in order.

    ``stopwords`` are literals, which the optimizer turns into a hash set; repeats stay.
    """
    kept = F.filter(keyword_items(), lambda w: keyword_length_ok(w) & ~w.isin(stopwords))
    return F.transform(kept, lambda w: F.concat(F.lit("K"), w))
