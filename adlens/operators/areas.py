"""Location cells and the business-area cache.

Events are placed in 8-character geohash cells when their coordinates lie in
the service box. The cache maps a cell to comma-joined area names; a cell
with no row, or a NULL or blank value, has no usable answer. Missing cells
are resolved from stored geocoding responses rather than a live service:
per cell the non-empty answer at the smallest (long, lat, request_id) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import in_service_box, with_geohash
from adlens.functions.numbers import double_or_zero
from adlens.functions.text import not_blank


def split_areas(c: Column) -> Column:
    """Area names of a cache value: split at commas, empty names dropped, order kept."""
    return F.filter(F.split(F.coalesce(c, F.lit("")), ",", -1), lambda n: n != "")


def with_geo_cell(df: DataFrame) -> DataFrame:
    """Add long_value, lat_value, in_bounds and geohash (NULL out of bounds)."""
    located = (
        df.withColumn("long_value", double_or_zero(F.col("long")))
        .withColumn("lat_value", double_or_zero(F.col("lat")))
        .withColumn("in_bounds", in_service_box(F.col("long_value"), F.col("lat_value")))
    )
    return with_geohash(located, "lat_value", "long_value", "geohash", where=F.col("in_bounds"))


def event_geo_cells(df: DataFrame) -> DataFrame:
    return with_geo_cell(df).select("sessionid", "requestmode", "long_value", "lat_value", "in_bounds", "geohash")


def read_cache(cache: DataFrame) -> DataFrame:
    """(geohash, areas list, answered) of a cache whose ``areas`` are comma-joined text or a list.

    The first form is what a cache is delivered in, the second what ``refresh_area_cache`` writes.
    """
    if cache.schema["areas"].dataType.typeName() == "array":
        names, answered = F.coalesce("areas", F.array().cast("array<string>")), F.coalesce(F.size("areas") > 0, F.lit(False))
    else:
        names, answered = split_areas(F.col("areas")), not_blank("areas")
    return cache.select("geohash", names.alias("areas"), answered.alias("answered"))


def usable_cache(cache: DataFrame) -> DataFrame:
    """Cache rows with an answer: (geohash, areas array)."""
    return read_cache(cache).where("answered").select("geohash", "areas")


def cell_answers(geocode_areas: DataFrame) -> DataFrame:
    """Per cell, the non-empty area list of the response at the smallest (long, lat, request_id)."""
    return (
        with_geohash(geocode_areas.where(F.size("areas") > 0), "lat", "long", "geohash")
        .where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(F.min_by("areas", F.struct("long", "lat", "request_id")).alias("answer"))
    )


def event_cell_counts(events: DataFrame) -> DataFrame:
    """Events per in-bounds cell (partial aggregation keeps hot cells cheap)."""
    return (
        with_geo_cell(events.select("long", "lat"))
        .where(F.col("in_bounds"))
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _cells_and_cache(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Full outer join of the cache with the in-bounds event cells.

    Columns: geohash, _areas (cached names or NULL), _cached, events (0 when none) and
    _miss (events occur but the cache has no usable answer). Both sides are
    keyed by geohash, so the aggregate's partitioning feeds the join.
    """
    cells = event_cell_counts(events)
    both = read_cache(cache).select("geohash", F.col("areas").alias("_areas"), "answered", F.lit(True).alias("_cached")).join(
        cells, "geohash", "full_outer"
    )
    return both.select(
        "geohash",
        "_areas",
        F.coalesce(F.col("_cached"), F.lit(False)).alias("_cached"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        (F.col("events").isNotNull() & ~F.coalesce(F.col("answered"), F.lit(False))).alias("_miss"),
    )


def area_cache_misses(events: DataFrame, cache: DataFrame, geocode_areas: DataFrame) -> DataFrame:
    """Cells with events but no usable cached answer, with whether a stored response answers them."""
    misses = _cells_and_cache(events, cache).where("_miss")
    return misses.join(cell_answers(geocode_areas), "geohash", "left").select(
        "geohash", "events", F.col("answer").isNotNull().alias("has_answer")
    )


def refresh_area_cache(events: DataFrame, cache: DataFrame, geocode_areas: DataFrame) -> DataFrame:
    """The cache with missed cells filled: (geohash, areas array, refreshed).

    Rows with areas never change. Missed cells carry their answer, or an empty
    list when no stored response answers them, and are added when absent.
    One pass: cache and event cells are joined once, then the answers.
    """
    rows = _cells_and_cache(events, cache).where(F.col("_cached") | F.col("_miss"))
    ans = cell_answers(geocode_areas)
    return rows.join(ans, "geohash", "left").select(
        "geohash",
        F.when(F.col("_miss"), F.coalesce(F.col("answer"), F.array().cast("array<string>")))
        .otherwise(F.col("_areas"))
        .alias("areas"),
        F.col("_miss").alias("refreshed"),
    )


def _area_rows(events: DataFrame, cells: DataFrame) -> DataFrame:
    located = with_geo_cell(events).where(F.col("in_bounds"))
    return located.join(cells, "geohash", "inner").select(
        "sessionid", "requestmode", F.explode("areas").alias("area")
    )


def event_business_area_tags(events: DataFrame, cache: DataFrame) -> DataFrame:
    """One row per located event and name of its cell in the cache as it stands."""
    return _area_rows(events, usable_cache(cache))


def business_area_tags(events: DataFrame, refreshed_cache: DataFrame) -> DataFrame:
    """One row per located event and name of its cell in the refreshed cache."""
    return _area_rows(events, refreshed_cache.select("geohash", "areas"))


def with_business_areas(events: DataFrame, refreshed_cache: DataFrame, name: str = "business_areas") -> DataFrame:
    """Add each event's area list from the refreshed cache (empty when out of bounds or unknown).

    Events out of bounds have no cell; a hash stands in for it, so that they do not meet in one task.
    """
    cells = refreshed_cache.select(F.col("geohash").alias("_cell"), F.col("areas").alias("_cell_areas"))
    located = (
        events.withColumn("_lon", double_or_zero(F.col("long")))
        .withColumn("_lat", double_or_zero(F.col("lat")))
    )
    located = with_geohash(
        located, "_lat", "_lon", "_cell", where=in_service_box(F.col("_lon"), F.col("_lat"))
    ).drop("_lon", "_lat")
    return (
        located.withColumn("_cell", F.coalesce("_cell", F.concat(F.lit("-"), F.xxhash64("sessionid"))))
        .join(cells, "_cell", "left")
        .withColumn(name, F.coalesce(F.col("_cell_areas"), F.array().cast("array<string>")))
        .drop("_cell", "_cell_areas")
    )


def business_area_funnel(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Flat funnel per cached business area; events without areas form the NULL row.

    Measures are first reduced to one partial row per cell, so the cache join
    and the area fan-out work on cells, not events.
    """
    from adlens.functions.funnel import final_aggs, partial_aggs

    per_cell = with_geo_cell(events).groupBy("geohash").agg(*partial_aggs("flat"))
    areas = usable_cache(cache).select("geohash", F.array_distinct("areas").alias("areas"))
    return (
        per_cell.join(areas, "geohash", "left")
        .select("*", F.explode_outer("areas").alias("area"))
        .groupBy("area")
        .agg(*final_aggs())
    )
