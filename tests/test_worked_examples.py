"""Reports over a few events, with results worked out by hand: NULL groups, ties and repeated rows."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import areas, identity, poi, reports, tagging
from adlens.schema import AD_LOG_FIELDS, NUMERIC_FIELDS
from adlens.sources import log_text
from tests.conftest import make_events


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


REQUEST = {"requestmode": 1, "processnode": 3}
BID = {"iseffective": 1, "isbilling": 1, "isbid": 1, "adorderid": 5}
SHOWN, CLICKED = {"requestmode": 2, "iseffective": 1}, {"requestmode": 3, "iseffective": 1}


def test_funnel_reports_by_code_hour_and_app(spark):
    events = make_events(spark, [
        REQUEST | {"devicetype": 1, "client": 1, "appname": "爱奇艺", "requestdate": "2024-01-01 10:59:59"},
        REQUEST | {"devicetype": 1, "client": 1, "appname": "爱奇艺", "requestdate": "2024-01-01 10:59:59"},
        SHOWN | {"devicetype": 2, "client": 2, "appname": "b", "requestdate": "2024-01-01 11:00:00"},
        CLICKED | {"devicetype": 2, "client": 2, "appname": "b", "requestdate": "2024-01-01 11:00:00\n"},
        SHOWN | {"devicetype": 9, "client": None, "appname": None, "requestdate": "today"},
        SHOWN | {"devicetype": 2, "client": 2, "appname": "b", "requestdate": "2024-01-01 11:30:00"},
    ])
    counts = "raw_requests", "impressions", "clicks"
    assert rows(reports.device_funnel(events), "devicetype", "device_label", *counts) == [
        (1, "手机", 2, 0, 0), (2, "平板", 0, 2, 1), (9, "其他", 0, 1, 0)]
    assert rows(reports.os_funnel_rates(events), "client", "os_label", "win_rate", "click_rate") == [
        (1, "Android", None, None), (2, "IOS", None, 0.5), (None, "其他", None, 0.0)]
    assert rows(reports.hourly_funnel(events), "hour", *counts) == [
        ("2024-01-01 10", 2, 0, 0), ("2024-01-01 11", 0, 2, 0), (None, 0, 1, 1)]
    assert rows(reports.media_funnel_flat(events), "appname", "app_label", *counts) == [
        ("b", None, 0, 2, 1), ("爱奇艺", "爱奇艺", 2, 0, 0), (None, None, 0, 1, 0)]
    assert rows(reports.media_funnel_flat(events, ["b"]), "appname", "app_label") == [("b", "b"), ("爱奇艺", None), (None, None)]


def test_hubs_and_largest_components(spark):
    events = make_events(spark, [
        {"imei": "1", "mac": "shared"}, {"imei": "2", "mac": "shared"}, {"imei": "2", "mac": "shared"},
        {"imei": "3"}, {"imei": "4"}, {"imei": " "}])
    hubs = [tuple(r) for r in identity.hub_identifiers(events, 3).collect()]
    assert hubs == [(1, "MC: shared", 2, 3), (2, "IM: 2", 1, 2), (3, "IM: 1", 1, 1)]
    components = identity.identity_components(spark, events)
    assert rows(identity.largest_components(events, components, 2)) == [(1, "IM: 1", 3, 3), (2, "IM: 3", 1, 1)]


def test_cache_misses_count_events_and_name_answers(spark):
    here, there, far = {"long": "116.0", "lat": "40.0"}, {"long": "100.0", "lat": "30.0"}, {"long": "0.0", "lat": "0.0"}
    events = make_events(spark, [here, here, there, far])
    cell = {r.long: r.geohash for r in areas.with_geo_cell(events).collect()}
    answers = spark.createDataFrame([(1, 116.0, 40.0, ["A"])], "request_id long, long double, lat double, areas array<string>")

    def misses(*cache):
        return rows(areas.area_cache_misses(events, spark.createDataFrame(cache, "geohash string, areas string"), answers))

    assert misses((cell["100.0"], "B")) == [(cell["116.0"], 2, True)]
    assert misses((cell["100.0"], " "), (cell["116.0"], "A")) == [(cell["100.0"], 1, False)]


def test_place_types_per_area(spark):
    place = "reason string, pois array<struct<businessarea string, type string>>"
    parsed = spark.createDataFrame(
        [(None, [("A", "x;y;;x"), ("A", "x"), ("[]", "x"), (None, "x"), ("B", None)]), ("status", [("A", "x")])], place)
    assert rows(poi.poi_type_counts_by_area(parsed)) == [("A", "x", 3), ("A", "y", 1)]


def test_parse_defaults_count_empty_and_wrong_numbers(spark):
    place = {name: i for i, (name, _) in enumerate(AD_LOG_FIELDS)}

    def line(**values):
        fields = ["0"] * len(AD_LOG_FIELDS)
        for name, value in values.items():
            fields[place[name]] = value
        return (",".join(fields),)

    lines = spark.createDataFrame([line(client=""), line(client=" 1", rate="1d"), line(client="1.5", rate="x"), ("short",)], "line string")
    got = {r[0]: tuple(r[1:]) for r in log_text.parse_defaults(lines).collect()}
    assert len(got) == len(NUMERIC_FIELDS)
    assert got["client"] == ("int", 1, 2) and got["rate"] == ("double", 0, 1) and got["isbid"] == ("int", 0, 0)


@pytest.fixture()
def without_broadcast(spark):
    names = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"
    before = [spark.conf.get(n) for n in names]
    for n, value in zip(names, ("-1", "false")):
        spark.conf.set(n, value)
    yield
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def test_events_that_need_no_lookup_are_spread(spark, without_broadcast):
    events = make_events(spark, [{"sessionid": str(i), "imei": "a", "appid": "hot", "appname": "" if i < 3 else "named"} for i in range(400)])
    names = spark.createDataFrame([("hot", "Found")], "appid string, appname string")
    cells = spark.createDataFrame([("wx4g0000", ["A"])], "geohash string, areas array<string>")
    tags = tagging.with_dictionary_name(events, names)
    assert rows(tags.groupBy(tagging.app_tag_column().alias("tag")).count()) == [("App Found", 3), ("App named", 397)]
    for joined in (tags, areas.with_business_areas(events, cells)):
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert sum(sizes) == 400 and max(sizes) < 200
