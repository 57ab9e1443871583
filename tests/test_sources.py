"""Sources and the partition-spreading helper."""

from adlens.plans.parallelism import spread
from adlens.sources.tables import register_view


def test_register_view_exposes_sql(spark, sf001):
    df = register_view(spark, f"{sf001}/ad_events.parquet", "ad_events_view_test")
    assert spark.sql("SELECT count(*) FROM ad_events_view_test").first()[0] == df.count()


def test_spread_only_when_under_partitioned(spark):
    target = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread(few).rdd.getNumPartitions() == target
    many = spark.range(100).repartition(target + 3)
    assert spread(many).rdd.getNumPartitions() == target + 3
    assert sorted(r[0] for r in spread(few).collect()) == list(range(100))
