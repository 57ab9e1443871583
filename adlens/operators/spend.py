"""Hours in which an advertiser spends far above its recent level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.funnel import partial_aggs
from adlens.functions.times import event_second


def _median(values: Column) -> Column:
    """Median of a sorted array; of an even number of values the mean of the middle two."""
    n = F.size(values)
    return (F.get(values, ((n - 1) / 2).cast("int")) + F.get(values, (n / 2).cast("int"))) / 2


def spend_spikes(events: DataFrame, hours: int = 72, least: int = 5, factor: float = 3) -> DataFrame:
    """Hours with spend above ``factor`` times the median of the ``hours`` before.

    Only hours with spend count, and at least ``least`` of them must lie in that time. The log is summed per
    advertiser and hour first, so a window holds one row per hour.
    """
    timed = events.withColumn("hour_no", F.floor(event_second(F.col("requestdate")) / 3600)).where("hour_no is not null")
    spend = timed.groupBy("advertisersid", F.substring("requestdate", 1, 13).alias("hour"), "hour_no").agg(*partial_aggs("flat"))
    spend = spend.select("advertisersid", "hour", "hour_no", (F.col("_pay_sum") / 1000).alias("spend")).where("spend > 0")
    recent = Window.partitionBy("advertisersid").orderBy("hour_no").rangeBetween(-hours, -1)
    levels = spend.withColumn("recent", F.sort_array(F.collect_list("spend").over(recent))).where(F.size("recent") >= least)
    levels = levels.withColumn("recent_level", _median(F.col("recent")))
    return levels.where(F.col("spend") > factor * F.col("recent_level")).select("advertisersid", "hour", "spend", "recent_level")
