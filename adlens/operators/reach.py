"""Distinct devices per advertiser and period, from daily sketches that can be merged.

A sketch takes at most 16 KB however many devices it has seen, and its estimates are off by about 1 %. Devices seen on several
days count once, because merging two sketches gives the sketch of both days together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.reports import event_day
from adlens.operators.tagging import with_primary_id

#: Binary logarithm of a sketch's size.
PRECISION = 14


def daily_reach(events: DataFrame) -> DataFrame:
    """(advertisersid, day, devices): a sketch of the devices that saw an impression. A day's sketch needs that day's events only."""
    seen = with_primary_id(events.where("requestmode = 2 and iseffective = 1")).withColumn("day", event_day(F.col("requestdate")))
    return seen.where("day is not null").groupBy("advertisersid", "day").agg(
        F.hll_sketch_agg("primary_id", F.lit(PRECISION)).alias("devices"))


def reach(daily: DataFrame, periods: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Estimated devices per advertiser and period of first and last day, both included.

    Without ``periods`` every pair of stored days is one. Several sketches of one day, as late events bring
    them, add up.
    """
    if periods is None:
        days = F.array(*(F.lit(r["day"]) for r in daily.select("day").distinct().orderBy("day").collect())).cast("array<string>")
        dealt = daily.select("*", F.explode(F.filter(days, lambda d: d <= F.col("day"))).alias("first_day"))
        dealt = dealt.select("*", F.explode(F.filter(days, lambda d: d >= F.col("day"))).alias("last_day"))
    else:
        pairs = F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in periods))
        covering = F.filter(pairs, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
        dealt = daily.select("*", F.inline(covering))
    return dealt.groupBy("advertisersid", "first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"))
