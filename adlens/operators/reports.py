"""Funnel reports: the nine measures grouped by any dimension.

Every report is one hash aggregate with a map-side partial aggregate, so a
hot key (one app holding a tenth of the rows) costs one partial row per
task, not a skewed shuffle. Nothing is filtered before grouping: a group
with no qualifying row shows zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.funnel import MEASURES, RULES, final_aggs, measure_aggs, partial_aggs
from adlens.functions.ids import id_list

# Display labels of the device-type and operating-system reports.
DEVICE_LABELS = {1: "手机", 2: "平板"}
OS_LABELS = {1: "Android", 2: "IOS"}
OTHER_LABEL = "其他"
# Media report: the placeholder app name that is resolved from the dictionary,
# and the name used when the dictionary has no entry ("unnamed").
MEDIA_PLACEHOLDER = "其他"
MEDIA_UNNAMED = "无名"
DEFAULT_NAMED_APPS = ("爱奇艺",)


def funnel(df: DataFrame, keys: Sequence[str | Column], rule: str) -> DataFrame:
    """Group by ``keys`` and compute the nine measures under ``rule``."""
    if keys:
        return df.groupBy(*keys).agg(*measure_aggs(rule))
    return df.agg(*measure_aggs(rule))


def region_volume(df: DataFrame) -> DataFrame:
    """Event count per (provincename, cityname), largest first."""
    return (
        df.groupBy("provincename", "cityname")
        .agg(F.count(F.lit(1)).alias("ct"))
        .select("ct", "provincename", "cityname")
        .orderBy(F.desc("ct"), F.asc("provincename"), F.asc("cityname"))
    )


def location_funnel(df: DataFrame, rule: str = "nested") -> DataFrame:
    return funnel(df, ["provincename", "cityname"], rule)


def _label(code: Column, labels: dict[int, str]) -> Column:
    expr = None
    for k, v in labels.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit(OTHER_LABEL))


def device_funnel(df: DataFrame) -> DataFrame:
    r = funnel(df, ["devicetype"], "flat")
    return r.select("devicetype", _label(F.col("devicetype"), DEVICE_LABELS).alias("device_label"), *MEASURES)


def os_funnel(df: DataFrame) -> DataFrame:
    r = funnel(df, ["client"], "flat")
    return r.select("client", _label(F.col("client"), OS_LABELS).alias("os_label"), *MEASURES)


def os_funnel_rates(df: DataFrame) -> DataFrame:
    """The OS report plus win rate (wins / bids) and click rate (clicks / impressions)."""
    r = os_funnel(df)
    return r.withColumn(
        "win_rate", F.when(F.col("bids") != 0, F.col("wins") / F.col("bids"))
    ).withColumn(
        "click_rate", F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions"))
    )


def media_name(dictionary_name: Column) -> Column:
    """The app name, except that the placeholder is looked up in the dictionary."""
    name = F.coalesce(F.col("appname"), F.lit(""))
    return F.when(name == MEDIA_PLACEHOLDER, F.coalesce(dictionary_name, F.lit(MEDIA_UNNAMED))).otherwise(name)


def media_funnel(df: DataFrame, media_dictionary: DataFrame) -> DataFrame:
    """Nested funnel per media name; placeholder names are resolved by app id.

    The log is first reduced to partial measures per (name, placeholder app
    id), so the dictionary join sees one row per distinct pair instead of one
    per event, and the hot app never reaches a join shuffle.
    """
    name = F.coalesce(F.col("appname"), F.lit(""))
    pre = df.groupBy(
        name.alias("_name"),
        F.when(name == MEDIA_PLACEHOLDER, F.col("appid")).alias("_appid"),
    ).agg(*partial_aggs("nested"))
    d = media_dictionary.select(F.col("appid").alias("_appid"), F.col("appname").alias("_dict_name"))
    resolved = pre.join(d, "_appid", "left").withColumn(
        "media_name",
        F.when(F.col("_name") == MEDIA_PLACEHOLDER, F.coalesce(F.col("_dict_name"), F.lit(MEDIA_UNNAMED)))
        .otherwise(F.col("_name")),
    )
    return resolved.groupBy("media_name").agg(*final_aggs())


def media_funnel_flat(df: DataFrame, named_apps: Sequence[str] = DEFAULT_NAMED_APPS) -> DataFrame:
    r = funnel(df, ["appname"], "flat")
    label = F.when(F.col("appname").isin(*named_apps), F.col("appname")) if named_apps else F.lit(None)
    return r.select("appname", label.cast("string").alias("app_label"), *MEASURES)


def funnel_totals(df: DataFrame) -> DataFrame:
    """Two rows, the whole-table measures under the flat and the nested rule."""
    both = df.agg(*(F.struct(*measure_aggs(rule)).alias(rule) for rule in RULES))
    rows = F.array(*(F.struct(F.lit(rule).alias("rule"), *(F.col(rule)[m].alias(m) for m in MEASURES)) for rule in RULES))
    return both.select(F.inline(rows))


HOUR_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_hour(c: Column) -> Column:
    """'yyyy-MM-dd HH' of a well-formed request date, else NULL."""
    return F.when(F.coalesce(c.rlike(HOUR_PATTERN), F.lit(False)), F.substring(c, 1, 13))


def event_day(c: Column) -> Column:
    """'yyyy-MM-dd' of a well-formed request date, else NULL."""
    return F.substring(event_hour(c), 1, 10)


def hourly_funnel(df: DataFrame) -> DataFrame:
    return funnel(df.withColumn("hour", event_hour(F.col("requestdate"))), ["hour"], "flat")


def ad_order_reach(df: DataFrame, components: DataFrame) -> DataFrame:
    """Impressions, clicks and the merged persons behind them, per ad order.

    ``components`` is (id, component). Events are counted per (order, first identifier) before
    they meet it, so neither a large order nor a busy device reaches the join row by row.
    """
    shown = (F.col("requestmode") == 2).cast("long")
    seen = df.where("iseffective = 1 and requestmode in (2, 3) and adorderid != 0")
    per_id = seen.groupBy("adorderid", F.get(id_list(), F.lit(0)).alias("id")).agg(
        F.sum(shown).alias("shown"), F.sum(1 - shown).alias("clicked"))
    per_person = per_id.join(components, "id", "left").groupBy("adorderid", "component").agg(
        F.sum("shown").alias("shown"), F.sum("clicked").alias("clicked"))
    known = F.col("component").isNotNull()
    return per_person.groupBy("adorderid").agg(
        F.sum("shown").alias("impressions"),
        F.count_if(known & (F.col("shown") > 0)).alias("persons"),
        F.sum(F.when(known, F.col("shown"))).alias("_by_persons"),
        F.sum("clicked").alias("clicks"),
        F.count_if(known & (F.col("clicked") > 0)).alias("clickers"),
    ).select("adorderid", "impressions", "persons",
             F.when(F.col("persons") > 0, F.col("_by_persons") / F.col("persons")).alias("frequency"), "clicks", "clickers")
