"""What devices and persons do one after the other: visits, credited clicks, ordered steps and returns.

A placeholder identifier can stand for a large share of all devices, so no operator sorts the whole history of one
device or person in a task. Time is cut into slots: events are reduced or compared within a slot first, and only
one row per slot is carried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import id_columns, id_list
from adlens.functions.times import event_second
from adlens.operators.tagging import with_primary_id

#: Length of a time slot in seconds.
SLOT = 600
IMPRESSION, CLICK = "requestmode = 2 and iseffective = 1", "requestmode = 3 and iseffective = 1"


def _timed(df: DataFrame) -> DataFrame:
    return df.withColumn("second", event_second(F.col("requestdate")))


def with_person(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, the merged person of the first identifier; NULL for events without one."""
    return df.withColumn("_id", F.get(id_list(), F.lit(0))).join(
        components.select(F.col("id").alias("_id"), "component"), "_id", "left").drop("_id")


# ---------------------------------------------------------------- clicks and the impressions before them


def click_attribution(events: DataFrame, components: DataFrame) -> DataFrame:
    """Each click with the latest impression that its person saw at or before it.

    ``components`` is (id, component). An as-of join by carrying forward: impressions and clicks are ordered
    together within a slot, and the last impression of each slot is handed to the later slots.
    Clicks without a person, a time or an earlier impression get NULLs. Ties go to the largest session, then order.
    """
    both = _timed(events.where(f"({IMPRESSION} and adorderid != 0) or ({CLICK})").select(
        "sessionid", "requestdate", "adorderid", "requestmode", *id_columns()))
    placed = with_person(both.where("requestmode = 3 or second is not null"), components)
    known = F.col("component").isNotNull() & F.col("second").isNotNull()
    # Events that match nothing get keys of their own, so that they do not meet in one task.
    placed = placed.where(known | (F.col("requestmode") == 3)).select(
        "sessionid", "requestdate", "requestmode", "second", F.floor(F.col("second") / SLOT).alias("slot"),
        F.when(known, F.col("component")).otherwise(F.concat(F.lit("-"), F.xxhash64("sessionid", "requestdate"))).alias("person"),
        F.when(F.col("requestmode") == 2, F.struct("second", "sessionid", "adorderid", "requestdate")).alias("shown"))
    until_now = Window.partitionBy("person", "slot").orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    clicks = placed.withColumn("here", F.max("shown").over(until_now)).where("requestmode = 3")
    before = Window.partitionBy("person").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.where("slot is not null").groupBy("person", "slot").agg(F.max("shown").alias("last"))
    slots = slots.select("person", "slot", F.max("last").over(before).alias("earlier"))
    credit = F.coalesce("here", "earlier")
    return clicks.join(slots, ["person", "slot"], "left").select(
        "sessionid", "requestdate", credit["adorderid"].alias("credited_order"),
        credit["sessionid"].alias("credited_session"), credit["requestdate"].alias("credited_date"))


def credited_clicks(attributed: DataFrame) -> DataFrame:
    """Credited clicks per ad order."""
    return attributed.where("credited_order is not null").groupBy(F.col("credited_order").alias("adorderid")).agg(
        F.count("*").alias("clicks"))


# ---------------------------------------------------------------- visits


def device_visits(events: DataFrame, idle: int = 1800) -> DataFrame:
    """Visits per primary identifier: a new one starts after ``idle`` seconds without an event.

    Events of one slot, a third of ``idle`` long, always share a visit. So they are summed before anything is sorted.
    """
    slot = F.floor(F.col("second") / max(1, idle // 3))
    slots = _timed(with_primary_id(events)).where("second is not null").groupBy("primary_id", slot.alias("slot")).agg(
        F.min("second").alias("begin"), F.max("second").alias("end"),
        F.min("requestdate").alias("visit_start"), F.max("requestdate").alias("visit_end"),
        F.count("*").alias("events"), F.count_if(F.expr(CLICK)).alias("clicks"))
    in_order = Window.partitionBy("primary_id").orderBy("slot")
    starts = F.coalesce(F.col("begin") - F.lag("end").over(in_order) >= idle, F.lit(True))
    return (slots.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(in_order))
            .groupBy("primary_id", "visit")
            .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                 (F.max("end") - F.min("begin")).alias("seconds"), F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
            .drop("visit"))


# ---------------------------------------------------------------- ordered steps


def ordered_paths(events: DataFrame, components: DataFrame, within: int = 3600) -> DataFrame:
    """Per app, the persons who request an ad, who then see one, and who then click, all ``within`` seconds.

    A path that begins in one slot of that length ends in the next at the latest. Each group holds two slots of one
    person in one app, with at most three rows per second.
    """
    step = F.when(F.col("requestmode") == 1, 1).when(F.expr(IMPRESSION), 2).when(F.expr(CLICK), 3)
    steps = with_person(_timed(events).withColumn("step", step).where("step is not null and second is not null"), components)
    steps = steps.where("component is not null").select("appid", "component", "second", "step").distinct()
    slot = F.floor(F.col("second") / within)
    steps = steps.withColumn("slot", F.explode(F.array(slot - 1, slot)))
    earlier = Window.partitionBy("appid", "component", "slot").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    asked = F.max(F.when(F.col("step") == 1, F.col("second"))).over(earlier)
    steps = steps.withColumn("asked", asked)
    steps = steps.withColumn("seen", F.when((F.col("step") == 2) & (F.col("second") - F.col("asked") <= within), F.col("asked")))
    steps = steps.withColumn("path", F.max("seen").over(earlier))
    persons = steps.groupBy("appid", "component").agg(
        F.bool_or(F.col("step") == 1).alias("requested"), F.bool_or(F.col("seen").isNotNull()).alias("saw"),
        F.bool_or((F.col("step") == 3) & F.coalesce(F.col("second") - F.col("path") <= within, F.lit(False))).alias("clicked"))
    counts = [F.count_if(c).alias(c) for c in ("requested", "saw", "clicked")]
    return persons.groupBy("appid").agg(*counts).where("requested > 0")


# ---------------------------------------------------------------- returning devices


def device_retention(events: DataFrame) -> DataFrame:
    """Devices by the day they are first seen and the number of days after which they come back."""
    days = _timed(with_primary_id(events)).where("second is not null").select(
        "primary_id", F.substring("requestdate", 1, 10).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("primary_id"))
    counts = days.withColumn("first_day", first).groupBy(
        "first_day", F.datediff(F.col("day").cast("date"), F.col("first_day").cast("date")).alias("days_later")).agg(
        F.count("*").alias("devices"))
    all_of_day = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("devices") / all_of_day)
