"""How likely an impression is clicked, learned from past days.

Rates are nested: the rate of an app within a kind of ad space leans on the rate of that ad space, which leans on the overall
rate. The fewer impressions a rate has, the more it leans, so rare apps don't get extreme values and the mean
of an ad space stays at what was observed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.reports import event_day
from adlens.session import ensure_checkpoint_dir

#: Impressions' worth of trust in the overall rate, when estimating an ad space's rate.
SPACE_PRIOR = 10
#: The same for an ad space's rate, when estimating the rate of an app in it.
APP_PRIOR = 1000


def _effective(events: DataFrame, mode: int) -> DataFrame:
    dated = events.withColumn("day", event_day(F.col("requestdate")))
    return dated.where((F.col("requestmode") == mode) & (F.col("iseffective") == 1) & F.col("day").isNotNull())


def _impressions(shown: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions with ``clicked``: whether their session has a click."""
    sessions = clicks.select("sessionid").distinct().withColumn("click", F.lit(True))
    keys = F.coalesce("adspacetype", F.lit(0)).alias("space"), F.coalesce("appname", F.lit("")).alias("app")
    return shown.select("sessionid", *keys).join(sessions, "sessionid", "left").select(
        "sessionid", "space", "app", F.coalesce("click", F.lit(False)).alias("clicked"))


def latest_impression_day(events: DataFrame) -> str | None:
    return _effective(events, 2).agg(F.max("day")).first()[0]


def _leaning(prior: int, rate: Column) -> Column:
    return (F.col("clicks") + prior * rate) / (F.col("shown") + prior)


def click_rates(events: DataFrame, before: str | None) -> DataFrame:
    """(space, app, rate) from impressions and clicks of the days before ``before``.

    ``app`` is NULL in the row of a whole ad space, ``space`` too in the overall row. Without a clicked and an unclicked
    impression there is nothing to learn, and no row.
    """
    ensure_checkpoint_dir(events.sparkSession)
    past = F.col("day") < F.lit(before)
    seen = _impressions(_effective(events, 2).where(past), _effective(events, 3).where(past))
    totals = F.sum("shown").alias("shown"), F.sum("clicks").alias("clicks")
    apps = seen.groupBy("space", "app").agg(F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicks")).checkpoint()
    shown, clicks = apps.agg(*totals).first()
    overall = F.lit(clicks / shown if shown else None).cast("double")
    spaces = apps.groupBy("space").agg(*totals).withColumn("space_rate", _leaning(SPACE_PRIOR, overall))
    nested = apps.join(spaces.select("space", "space_rate"), "space").select(
        "space", "app", _leaning(APP_PRIOR, F.col("space_rate")).alias("rate"))
    whole = spaces.select("space", F.lit(None).cast("string").alias("app"), F.col("space_rate").alias("rate"))
    root = events.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("space"), F.lit(None).cast("string").alias("app"), overall.alias("rate"))
    return nested.unionByName(whole).unionByName(root).where(F.lit(bool(clicks and clicks < shown)))


def scored_impressions(events: DataFrame, day: str | None, rates: DataFrame) -> DataFrame:
    """(sessionid, clicked, probability) per impression of ``day``; NULL probabilities if ``rates`` is empty."""
    root = rates.where("space is null").first()
    spaces = rates.where("space is not null and app is null").select("space", F.col("rate").alias("space_rate"))
    shown = _impressions(_effective(events, 2).where(F.col("day") == F.lit(day)), _effective(events, 3))
    scored = shown.join(rates.where("app is not null"), ["space", "app"], "left").join(spaces, "space", "left")
    overall = F.lit(root["rate"] if root else None).cast("double")
    return scored.select("sessionid", "clicked", F.coalesce("rate", "space_rate", overall).alias("probability"))
