"""Point-of-interest analysis over parsed geocoding responses.

Inputs are the output of ``adlens.sources.geocode.parse_responses``; only
valid responses (``reason`` NULL) count, every stored row counting once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import in_service_box, with_geohash
from adlens.functions.text import not_blank
from adlens.operators.areas import with_geo_cell

# Label prefix of the type-token counts (with a full-width colon).
TYPE_KEY_PREFIX = "type："
NO_AREA_TEXT = "[]"


def valid_responses(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def invalid_responses(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "reason", "body")


def poi_rows(parsed: DataFrame) -> DataFrame:
    return valid_responses(parsed).select(F.explode("pois").alias("poi")).select("poi.businessarea", "poi.type")


def poi_type_lists(parsed: DataFrame) -> DataFrame:
    types = F.filter(F.col("pois.type"), lambda t: t.isNotNull())
    return valid_responses(parsed).select("request_id", F.array_join(types, ";").alias("types"))


def _named_area() -> F.Column:
    return F.col("businessarea").isNotNull() & (F.col("businessarea") != NO_AREA_TEXT)


def poi_area_counts(parsed: DataFrame) -> DataFrame:
    return (
        poi_rows(parsed).where(_named_area())
        .groupBy("businessarea").agg(F.count(F.lit(1)).alias("pois"))
    )


def _pieces(df: DataFrame) -> DataFrame:
    return df.where(F.col("type").isNotNull()).select(
        "*", F.explode(F.split("type", ";", -1)).alias("piece")
    ).where(F.col("piece") != "")


def poi_type_counts(parsed: DataFrame, descending: bool = False) -> DataFrame:
    counts = (
        _pieces(poi_rows(parsed))
        .groupBy(F.concat(F.lit(TYPE_KEY_PREFIX), F.col("piece")).alias("type_key"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    first = F.desc("occurrences") if descending else F.asc("occurrences")
    return counts.orderBy(first, F.asc("type_key"))


def poi_type_tags(parsed: DataFrame) -> DataFrame:
    return (
        poi_rows(parsed).where(not_blank("type"))
        .groupBy(F.col("type").alias("tag")).agg(F.count(F.lit(1)).alias("weight"))
    )


def poi_type_counts_by_area(parsed: DataFrame) -> DataFrame:
    return (
        _pieces(poi_rows(parsed).where(_named_area()))
        .groupBy("businessarea", "piece").agg(F.count(F.lit(1)).alias("occurrences"))
    )


def with_place_types(events: DataFrame, parsed: DataFrame) -> DataFrame:
    """Events with ``place_types``: the distinct place types of their cell, null where it has none.

    Events out of bounds have no cell; a hash stands in for it, so that they do not meet in one task.
    """
    points = valid_responses(parsed).where(in_service_box(F.col("long"), F.col("lat")))
    points = with_geohash(points.select("long", "lat", "pois"), "lat", "long", "geohash")
    types = points.select("geohash", F.explode("pois.type").alias("type")).where(not_blank("type"))
    cells = types.groupBy(F.col("geohash").alias("cell")).agg(F.collect_set("type").alias("place_types"))
    placed = with_geo_cell(events)
    cell = F.when(F.col("in_bounds"), F.col("geohash")).otherwise(F.concat(F.lit("-"), F.xxhash64("sessionid")))
    return placed.withColumn("cell", cell).join(cells, "cell", "left").drop("cell", "geohash", "in_bounds")
