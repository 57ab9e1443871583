"""Folding a new batch of events into stored identity components and profiles.

Stored state is the component label of every identifier and the merged
profile rows. A new batch can only merge components, never split them, so
only the part of the graph it touches is recomputed: the batch's own star
edges plus one edge from each already-known identifier to its stored label.
Components of that small graph give new labels for the touched identifiers
and for the stored components they reach; every other stored row keeps its
label. Profiles of the touched components are re-keyed through the same relabelling
and the batch's tag weights are added; all others stay as stored. The result
equals a full recomputation over history and batch together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.identity import connected_components, identity_edges
from adlens.operators.profiles import identity_vertices
from adlens.session import ensure_checkpoint_dir


def touched_components(spark: SparkSession, labels: DataFrame, star: DataFrame) -> DataFrame:
    """(id, component) of the identifiers in ``star(src, dst)`` and of the stored labels they reach."""
    ensure_checkpoint_dir(spark)
    star = star.checkpoint()
    touched = star.select(F.col("dst").alias("id")).distinct()
    known = touched.join(labels, "id").select(F.col("id").alias("src"), F.col("component").alias("dst"))
    return connected_components(spark, star.unionByName(known))


def label_changes(spark: SparkSession, labels: DataFrame, new_events: DataFrame) -> DataFrame:
    """Stored components that ``new_events`` merge with other stored ones, to audit merges.

    Returns (component, new_component, members, merged): the stored label, the label after the
    merge, the identifiers of the stored component and the stored components now under the new label.
    """
    local = touched_components(spark, labels, identity_edges(new_events))
    relabel = local.select(F.col("id").alias("component"), F.col("component").alias("new_component"))
    moved = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members")).join(relabel, "component").checkpoint()
    merged = moved.groupBy("new_component").agg(F.count(F.lit(1)).alias("merged")).where("merged > 1")
    return moved.join(merged, "new_component").select("component", "new_component", "members", "merged")


def merge_increment(spark: SparkSession, labels: DataFrame, merged: DataFrame, new_tagged: DataFrame
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return (labels, profiles, changes) after ``new_tagged``.

    ``labels`` is (id, component), ``merged`` is (component, tag, weight) and ``new_tagged`` is
    (ids, tags) per new identified event. Only persons that the new events touch are summed
    again; all other profile rows are taken over as stored. ``changes`` lists the profile rows that
    differ: (component, tag, change, old_weight, new_weight), change being insert, delete or update.
    """
    star = new_tagged.select(F.col("ids").getItem(0).alias("src"), F.explode("ids").alias("dst")).distinct()
    local = touched_components(spark, labels, star).checkpoint()
    relabel = local.select(F.col("id").alias("component"), F.col("component").alias("new_component"))
    moved = labels.join(relabel, "component", "left").select(
        "id", F.coalesce("new_component", "component").alias("component")
    )
    fresh = local.join(labels.select("id"), "id", "left_anti")
    new_labels = moved.unionByName(fresh)

    before = merged.join(relabel, "component").checkpoint()
    kept = before.select(F.col("new_component").alias("component"), "tag", "weight")
    per_first = identity_vertices(new_tagged).withColumnRenamed("w", "weight")
    added = per_first.join(local, "id").select("component", "tag", "weight")
    after = (kept.unionByName(added).groupBy("component", "tag")
             .agg(F.sum("weight").cast("long").alias("weight")).checkpoint())
    profiles = merged.join(relabel, "component", "left_anti").select("component", "tag", "weight").unionByName(after)
    return new_labels, profiles, profile_changes(before, after)


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of (component, tag, weight) that differ between two versions of a profile table."""
    old = before.select("component", "tag", F.col("weight").cast("long").alias("old_weight"))
    new = after.select("component", "tag", F.col("weight").cast("long").alias("new_weight"))
    change = F.when(F.col("old_weight").isNull(), "insert").when(F.col("new_weight").isNull(), "delete").otherwise("update")
    both = old.join(new, ["component", "tag"], "full_outer").where(~F.col("old_weight").eqNullSafe(F.col("new_weight")))
    return both.select("component", "tag", change.alias("change"), "old_weight", "new_weight")
