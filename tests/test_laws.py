"""Laws that hold between queries over the whole tables."""

import pytest
from pyspark.sql import functions as F

from adlens.functions.funnel import COUNT_MEASURES
from adlens.plans import queries as q


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


def test_region_volume_sums_to_rows(spark, base):
    total = spark.read.parquet(f"{base}/ad_events.parquet").count()
    assert q.region_volume(spark, base).agg(F.sum("ct")).first()[0] == total


def test_funnel_totals_laws(spark, base):
    rows = {r["rule"]: r for r in q.funnel_totals(spark, base).collect()}
    for m in COUNT_MEASURES:
        assert rows["flat"][m] >= rows["nested"][m]
    for r in rows.values():
        assert r["raw_requests"] >= r["valid_requests"] >= r["ad_requests"]
    per_city = q.location_funnel(spark, base).agg(*[F.sum(m).alias(m) for m in COUNT_MEASURES]).first()
    for m in COUNT_MEASURES:
        assert per_city[m] == rows["nested"][m]


def test_component_laws(spark, base):
    comp = q.identity_components(spark, base)
    assert comp.where(F.col("component") > F.col("id")).count() == 0
    roots = comp.select(F.col("component").alias("id")).distinct().join(comp, "id")
    assert roots.where(F.col("component") != F.col("id")).count() == 0
    members = q.component_members(spark, base)
    assert members.agg(F.sum("member_count")).first()[0] == comp.count()


def test_keyword_counts_laws(spark, base):
    k = q.keyword_tag_counts(spark, base)
    assert k.where((F.col("weight") < F.col("events")) | (F.col("events") < 1)).count() == 0
    lists = q.event_keyword_tags(spark, base).agg(F.sum(F.size("keyword_tags"))).first()[0]
    assert k.agg(F.sum("weight")).first()[0] == lists


def test_win_price_quantiles_are_data_values(spark, base):
    ev = spark.read.parquet(f"{base}/ad_events.parquet")
    won = ev.where((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1))
    prices = {}
    for r in won.select("ispname", (F.col("winprice") / 1000).alias("p")).collect():
        prices.setdefault(r["ispname"], []).append(r["p"])
    import math

    for r in q.win_price_quantiles(spark, base).collect():
        ps = sorted(prices[r["ispname"]])
        assert r["wins"] == len(ps)
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(qv * len(ps))
            ranks = [i + 1 for i, p in enumerate(ps) if p == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(ps) + 1e-9


def test_top_k_queries(spark, base):
    top = q.approx_top_keywords(spark, base).collect()
    exact = sorted(((r["weight"], r["tag"]) for r in q.keyword_tag_counts(spark, base).collect()), key=lambda x: (-x[0], x[1]))
    assert [(r["tag"], r["weight"]) for r in top] == [(t, w) for w, t in exact[:100]]
    hubs = q.hub_identifiers(spark, base).collect()
    assert [r["rank"] for r in hubs] == list(range(1, len(hubs) + 1))
