"""Business areas for cells without any, taken from the nearest cell that has some.

The search widens: a cell that finds a neighbour within a short distance takes no part in the wider steps. Cells meet in
tiles as wide as the distance searched, so a tile holds a bounded number of cells however many events or answers there are.
"""

from __future__ import annotations

from functools import reduce
from math import cos, degrees, radians

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import LAT_MAX, with_cell_centre
from adlens.operators.areas import event_cell_counts
from adlens.session import ensure_checkpoint_dir

#: Mean radius of the earth in metres.
EARTH_RADIUS = 6_371_008.8


def _metres(lat1: str, long1: str, lat2: str, long2: str) -> Column:
    """Great-circle distance of two points in degrees, in whole metres."""
    half_lat = F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2)
    half_long = F.sin(F.radians(F.col(long2) - F.col(long1)) / 2)
    chord = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_long * half_long
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(chord))).cast("long")


def _closest(cells: DataFrame, answered: DataFrame, reach: int) -> DataFrame:
    """The closest answered cell of each cell that has one at most ``reach`` metres away."""
    height = degrees((reach + 1) / EARTH_RADIUS)
    width = height / cos(radians(LAT_MAX + 2 * height))
    row, column = F.floor(F.col("cell_lat") / height), F.floor(F.col("cell_long") / width)
    around = cells.withColumn("row", F.explode(F.sequence(row - 1, row + 1)))
    around = around.withColumn("column", F.explode(F.sequence(column - 1, column + 1)))
    tiles = answered.select(row.alias("row"), column.alias("column"), F.col("geohash").alias("nearest"),
                            F.col("cell_lat").alias("lat"), F.col("cell_long").alias("long"), "areas")
    pairs = around.join(tiles, ["row", "column"]).withColumn("distance_m", _metres("cell_lat", "cell_long", "lat", "long"))
    best = pairs.where(F.col("distance_m") <= reach).groupBy("geohash").agg(
        F.min(F.struct("distance_m", "nearest", "areas")).alias("best"))
    return best.select("geohash", "best.nearest", "best.distance_m", "best.areas")


def nearest_answered_cell(events: DataFrame, cache: DataFrame, reach: int = 2000) -> DataFrame:
    """(geohash, nearest, distance_m, areas) for event cells to which the refreshed ``cache`` gives no areas.

    Cells further than ``reach`` metres from any answer are left out; of equally close answers the smallest geohash wins.
    Events lie in the service box, so tiles need not close around the globe.
    """
    ensure_checkpoint_dir(events.sparkSession)
    known = with_cell_centre(cache.select("geohash", "areas")).where("cell_lat is not null").checkpoint()
    answered = known.where(F.size("areas") > 0)
    cells = known.where(F.size("areas") == 0).drop("areas").join(event_cell_counts(events), "geohash", "left_semi").checkpoint()
    found = []
    for metres in (reach // 8, reach // 4, reach // 2, reach):
        found.append(_closest(cells, answered, metres).checkpoint())
        cells = cells.join(found[-1], "geohash", "left_anti")
    return reduce(DataFrame.unionByName, found)
