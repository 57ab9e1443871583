"""The identity graph: device identifiers linked by shared events.

Vertices are prefixed identifiers; each event links its first identifier to
every identifier it carries (a star, n edges per event instead of n^2).
Components are labelled with their smallest identifier in code-point order.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014),
which need O(log n) rounds even on long chains and never gather a
neighbourhood into one array, so a placeholder identifier linked to millions
of devices is just a skewed join key that adaptive execution splits.
Identifiers are first replaced by dense longs assigned in sorted order, so
the smallest long is the smallest string and every round shuffles 16-byte
edges. Each round's edges are checkpointed to the session's reliable
checkpoint folder, which bounds lineage and lets a lost executor recompute
only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import id_list, primary_id
from adlens.operators.tagging import identified
from adlens.session import ensure_checkpoint_dir

MAX_ROUNDS = 100


def with_ids(df: DataFrame, name: str = "ids") -> DataFrame:
    return identified(df).withColumn(name, id_list())


def identity_edges(df: DataFrame) -> DataFrame:
    """Distinct (src, dst): each event's first identifier to each of its identifiers."""
    ev = with_ids(df).select(F.col("ids").getItem(0).alias("src"), F.explode("ids").alias("dst"))
    return ev.distinct()


def _dense_ids(vertices: DataFrame) -> DataFrame:
    """(id string, vid long), vid increasing with the code-point order of id.

    A range-partitioned sort followed by monotonically_increasing_id keeps the
    order across partitions; the mapping is checkpointed so it is fixed.
    """
    return vertices.orderBy("id").withColumn("vid", F.monotonically_increasing_id()).checkpoint()


def _orient(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where(
        F.col("hi") != F.col("lo")
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of x to the smallest member of x's neighbourhood."""
    m = e.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "lo")
    return (
        e.join(m, "lo", "left")
        .select(F.col("hi").alias("a"), F.coalesce(F.col("m"), F.col("lo")).alias("b"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link x and its smaller neighbours to the smallest of them."""
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = e.join(m, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centers = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(centers)


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre that has no smaller neighbour.

    One small action: count the vertices that have two smaller neighbours or
    are both a leaf (larger end) and a centre (smaller end) of some edge.
    """
    as_leaf = e.groupBy(F.col("hi").alias("v")).agg(F.count(F.lit(1)).alias("up"))
    as_centre = e.select(F.col("lo").alias("v")).distinct().withColumn("down", F.lit(1))
    bad = as_leaf.join(as_centre, "v", "left").where((F.col("up") > 1) | F.col("down").isNotNull())
    return bad.limit(1).count() == 0


def star_forest(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(hi, lo) linking every vertex of ``edges(a, b)`` to the smallest vertex of its component.

    ``a`` and ``b`` are longs; the smallest vertices themselves have no row.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _orient(edges).distinct().checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            return e
        # Duplicate edges from large-star do not change small-star's minima,
        # and the distinct after small-star removes them.
        e = _orient(_large_star(e))
        e = _orient(_small_star(e)).distinct().checkpoint()
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, component) for every vertex of the string edge list ``edges(src, dst)``."""
    ensure_checkpoint_dir(spark)
    # Read three times below; the events behind them are read once.
    edges = edges.checkpoint()
    vertices = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    ids = _dense_ids(vertices)
    src = ids.select(F.col("id").alias("src"), F.col("vid").alias("a"))
    dst = ids.select(F.col("id").alias("dst"), F.col("vid").alias("b"))
    e = star_forest(edges.join(src, "src").join(dst, "dst"), max_rounds)
    labels = ids.join(e.select(F.col("hi").alias("vid"), F.col("lo").alias("cid")), "vid", "left").select(
        "id", F.coalesce(F.col("cid"), F.col("vid")).alias("cid")
    )
    names = ids.select(F.col("vid").alias("cid"), F.col("id").alias("component"))
    return labels.join(names, "cid").select("id", "component")


def identity_components(spark: SparkSession, events: DataFrame) -> DataFrame:
    return connected_components(spark, identity_edges(events))


def component_members(components: DataFrame) -> DataFrame:
    """Sorted member list per component (one array per component, by definition)."""
    return components.groupBy("component").agg(
        F.sort_array(F.collect_list("id")).alias("members"), F.count(F.lit(1)).alias("member_count")
    )


def largest_components(events: DataFrame, components: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` components by member count, with the events whose first id lies in each."""
    from pyspark.sql import Window

    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("member_count"))
    firsts = (
        with_ids(events).groupBy(F.col("ids").getItem(0).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    )
    ev = firsts.join(components, "id").groupBy("component").agg(F.sum("n").cast("long").alias("events"))
    top = (
        sizes.join(ev, "component", "left")
        .select("component", "member_count", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"))
        .orderBy(F.desc("member_count"), F.asc("component"))
        .limit(n)
    )
    w = Window.orderBy(F.desc("member_count"), F.asc("component"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "component", "member_count", "events")


def hub_identifiers(events: DataFrame, n: int = 100) -> DataFrame:
    """Identifiers carried by events of the most distinct primary ids."""
    from pyspark.sql import Window

    ev = with_ids(events).select(F.explode("ids").alias("id"), primary_id().alias("pid"))
    per_id = ev.groupBy("id").agg(
        F.count_distinct("pid").alias("users"), F.count(F.lit(1)).alias("events")
    )
    order = [F.desc("users"), F.desc("events"), F.asc("id")]
    top = per_id.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", F.col("users").cast("long"), F.col("events").cast("long"),
    )
