"""Sets of tags that many persons carry together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_tag_sets(profiles: DataFrame, min_share: float = 0.1, min_persons: int = 30) -> DataFrame:
    """(tags, persons, lift) of every set of two or more tags that enough persons carry.

    ``profiles`` has a row per (component, tag, weight); weights above 0 count as carried. A tag that is too rare
    alone cannot be part of a set, so such tags go before persons are gathered: what is left of a person is as
    long as the list of common tags, at most 1 / ``min_share`` times the mean number of tags. The sets are
    mined by parallel FP-growth.
    """
    # Persons without a positive weight count towards the share as well.
    persons = profiles.agg(F.count_distinct("component")).first()[0]
    least = max(min_persons, -(-persons * round(min_share * 1_000_000) // 1_000_000), 1)
    carried = profiles.where("weight > 0").select("component", "tag").distinct()
    common = carried.groupBy("tag").agg(F.count("*").alias("carriers")).where(F.col("carriers") >= least).checkpoint()
    baskets = carried.join(common, "tag").groupBy("component").agg(F.collect_list("tag").alias("items")).checkpoint()
    total = baskets.count()
    if not total:
        return common.select(F.array("tag").alias("tags"), F.col("carriers").alias("persons"), F.lit(0.0).alias("lift")).limit(0)
    # Half a person below the bound, so that rounding drops no set.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / total)).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") > 1).select(F.array_sort("items").alias("tags"), F.col("freq").alias("persons"))
    shares = sets.select("tags", "persons", F.explode("tags").alias("tag")).join(common, "tag")
    expected = F.product(F.col("carriers") / persons)
    return shares.groupBy("tags", "persons").agg(expected.alias("expected")).select(
        "tags", "persons", (F.col("persons") / persons / F.col("expected")).alias("lift"))
