"""Operators on small hand-built logs and side inputs."""

from pyspark.sql import functions as F

from adlens.operators import areas, poi, reports, tagging
from adlens.plans.parallelism import in_small_tasks
from adlens.sources import log_text
from adlens.sources.dictionaries import app_dictionary, stopword_set, upsert_app_names
from adlens.sources.geocode import parse_responses
from tests.conftest import make_events


def _funnel(df, rule):
    return reports.funnel(df, [], rule).first().asDict()


def test_funnel_rules_differ_where_expected(spark):
    ev = make_events(spark, [
        {"requestmode": 1, "processnode": 4},
        {"iseffective": 1, "isbilling": 1, "iswin": 1, "isbid": 0, "adorderid": 7, "winprice": 2000.0},
        {"iseffective": 1, "isbilling": 1, "iswin": 1, "isbid": 1, "adorderid": 0, "winprice": 2000.0},
        {"requestmode": 2, "iseffective": 1, "isbilling": 0},
    ])
    flat, nested = _funnel(ev, "flat"), _funnel(ev, "nested")
    assert (flat["raw_requests"], flat["valid_requests"], flat["ad_requests"]) == (1, 1, 0)
    assert (nested["raw_requests"], nested["valid_requests"], nested["ad_requests"]) == (0, 0, 0)
    assert flat["wins"] == 1 and flat["win_cost"] == 4.0
    assert nested["wins"] == 0 and nested["win_cost"] == 0.0
    assert flat["impressions"] == 1 and flat["bids"] == 1


def test_null_numbers_count_as_zero(spark):
    ev = make_events(spark, [{"requestmode": 2, "iseffective": 1}]).withColumn("winprice", F.lit(None).cast("double"))
    assert _funnel(ev, "flat")["impressions"] == 1
    assert _funnel(ev, "flat")["win_cost"] == 0.0


def test_os_labels_keep_codes_apart(spark):
    ev = make_events(spark, [{"client": 3}, {"client": 4}, {"client": 1}])
    rows = {r["client"]: r["os_label"] for r in reports.os_funnel(ev).collect()}
    assert rows == {3: "其他", 4: "其他", 1: "Android"}


def test_media_name_resolution(spark):
    ev = make_events(spark, [
        {"appid": "a1", "appname": "其他"}, {"appid": "zz", "appname": "其他"},
        {"appid": "a1", "appname": ""}, {"appid": "a1", "appname": " "},
    ]).withColumn("appname", F.when(F.col("appname") == " ", F.lit(" ")).otherwise(F.col("appname")))
    d = spark.createDataFrame([("a1", "Known")], "appid string, appname string")
    names = sorted(r["media_name"] for r in reports.media_funnel(ev, d).collect())
    assert names == ["", " ", "Known", "无名"]


def test_dictionary_trailing_field_and_latest_line(spark):
    lines = spark.createDataFrame([
        (1, "header only"),
        (2, "1\tOld\tpkg\tcat\tA1\t1.0"),
        (3, "2\tNew\tpkg\tcat\tA1\t2.0"),
        (4, "3\tTrailing\tpkg\tcat\tA2\t"),
        (5, "4\tShort\tpkg\tcat\tA3"),
    ], "line_no long, line string")
    assert {r["appid"]: r["appname"] for r in app_dictionary(lines).collect()} == {"A1": "New", "A2": "Trailing"}
    media = app_dictionary(lines, keep_trailing_empty=False)
    assert {r["appid"]: r["appname"] for r in media.collect()} == {"A1": "New"}


def test_app_tag_default_and_store_upsert(spark):
    ev = make_events(spark, [
        {"imei": "i1", "appid": "zz", "appname": ""},
        {"imei": "i1", "appid": "", "appname": ""},
        {"imei": "i1", "appid": "A1", "appname": "Named"},
        {"imei": "i1", "appid": "A9", "appname": ""},
    ])
    d = spark.createDataFrame([("A9", " ")], "appid string, appname string")
    store = spark.createDataFrame([("A9", "stale"), ("B1", "kept")], "appid string, appname string")
    merged = upsert_app_names(d, store)
    assert sorted(tuple(r) for r in merged.collect()) == [("A9", " ", True), ("B1", "kept", False)]
    again = upsert_app_names(d, merged.select("appid", "appname"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
    tags = [r["app_tag"] for r in tagging.event_app_tags(ev, merged).collect()]
    assert tags == ["App 无", None, "App Named", "App  "]


def test_identification_and_id_lists(spark):
    ev = make_events(spark, [
        {"imei": " ", "mac": "\t"},
        {"idfa": "　"},
        {"mac": "m1", "idfasha1": "x1", "imeimd5": "m1"},
        {"androidid": " "},
    ])
    rows = tagging.event_id_lists(ev).collect()
    assert [r["ids"] for r in rows] == [["MC: m1", "IMM: m1", "IDS: x1"], ["AD:  "]]
    assert [r["primary_id"] for r in tagging.event_primary_ids(ev).collect()] == ["m1", " "]


def test_stopword_lines_are_exact(spark):
    lines = spark.createDataFrame([(1, "the"), (2, "the"), (3, "The"), (4, "the "), (5, "")], "line_no long, line string")
    assert sorted(r["word"] for r in stopword_set(lines).collect()) == ["", "The", "the", "the "]


def test_keyword_tags_large_stopword_list_uses_join(spark):
    ev = make_events(spark, [{"imei": "i", "keywords": "alpha|beta|gamma|alpha"}, {"imei": "j", "keywords": ""}])
    words = spark.range(6000).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"))
    words = words.union(spark.createDataFrame([("beta",)], "word string"))
    got = [r["keyword_tags"] for r in tagging.with_keyword_tags(ev, words).orderBy("imei").collect()]
    assert got == [["Kalpha", "Kgamma", "Kalpha"], []]


# A response shaped like the service's answer, made up for the test.
GOOD = (
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"},[]]},'
    '"pois":[{"businessarea":"North","type":"food;cafe"},{"businessarea":[],"type":"food"},[],"text",'
    '{"type":"  "},{"businessarea":"East"}]}}'
)


def test_geocode_documents_are_independent(spark):
    bodies = [GOOD, '{"status":"0","regeocode":{"a":1},"pois":[{}]}', '{"status":"1","regeocode":{',
              '{"status":1,"regeocode":{},"pois":[{}]}', '{"status":"1","regeocode":{"pois":[]}}', "[1]",
              '{"status":"x","regeocode":{"a":1},"pois":[{}]}']
    df = spark.createDataFrame([(i, 1.0, 2.0, b) for i, b in enumerate(bodies)], "request_id long, long double, lat double, body string")
    parsed = parse_responses(df)
    reasons = [r["reason"] for r in parsed.orderBy("request_id").collect()]
    assert reasons == [None, "status", "malformed", "no_regeocode", "no_pois", "malformed", "status"]
    assert parsed.orderBy("request_id").first()["areas"] == ["North"]
    assert [r["types"] for r in poi.poi_type_lists(parsed).collect()] == ["food;cafe;food;  "]
    assert {r["businessarea"]: r["pois"] for r in poi.poi_area_counts(parsed).collect()} == {"North": 1, "East": 1}
    counts = [tuple(r) for r in poi.poi_type_counts(parsed).collect()]
    # A white-space piece is not empty, so it counts.
    assert counts == [("type：  ", 1), ("type：cafe", 1), ("type：food", 2)]
    desc = [tuple(r) for r in poi.poi_type_counts(parsed, descending=True).collect()]
    assert desc == [("type：food", 2), ("type：  ", 1), ("type：cafe", 1)]
    assert sorted(tuple(r) for r in poi.poi_type_tags(parsed).collect()) == [("food", 1), ("food;cafe", 1)]


def test_ingest_field_counts_and_defaults(spark):
    short = ",".join(["x"] * 84)
    exact = ",".join(["s", "+7"] + [""] * 83)
    longer = exact + ",extra"
    commas = "," * 84
    lines = spark.createDataFrame([(l,) for l in [short, exact, longer, commas, ""]], "line string")
    typed = log_text.ingest_ad_log(lines).collect()
    assert len(typed) == 3
    assert typed[0]["sessionid"] == "s" and typed[0]["advertisersid"] == 7 and typed[0]["adprice"] == 0.0
    assert typed[2]["sessionid"] == "" and typed[2]["mediatype"] == 0
    rejected = log_text.rejected_lines(lines).collect()
    assert sorted(r["field_count"] for r in rejected) == [1, 84]


def test_business_area_tags_and_funnel(spark):
    ev = make_events(spark, [
        {"sessionid": "a", "long": "116.350892", "lat": "40.067575", "requestmode": 1, "processnode": 1},
        {"sessionid": "b", "long": "n/a", "lat": "40", "requestmode": 1, "processnode": 1},
        {"sessionid": "c", "long": "116.481488", "lat": "39.990464", "requestmode": 1, "processnode": 1},
    ])
    cache = spark.createDataFrame([("wx4ezwh4", "X,,Y,X"), ("wx4gd851", " ")], "geohash string, areas string")
    tags = [(r["sessionid"], r["area"]) for r in areas.event_business_area_tags(ev, cache).collect()]
    assert tags == [("a", "X"), ("a", "Y"), ("a", "X")]
    funnel = {r["area"]: r["raw_requests"] for r in areas.business_area_funnel(ev, cache).collect()}
    assert funnel == {"X": 1, "Y": 1, None: 2}


def test_refresh_picks_smallest_point_and_is_stable(spark):
    ev = make_events(spark, [{"long": "116.350892", "lat": "40.067575"}, {"long": "116.481488", "lat": "39.990464"}])
    cache = spark.createDataFrame([("wx4gd851", "Kept"), ("zzzzzzzz", None)], "geohash string, areas string")
    geo = spark.createDataFrame([
        (1, 116.3509, 40.0676, ["B"]), (2, 116.35089, 40.06757, ["A"]), (3, 116.35, 40.06, []),
    ], "request_id long, long double, lat double, areas array<string>")
    out = {r["geohash"]: (r["areas"], r["refreshed"]) for r in areas.refresh_area_cache(ev, cache, geo).collect()}
    assert out == {"wx4gd851": (["Kept"], False), "zzzzzzzz": ([], False), "wx4ezwh4": (["A"], True)}
    as_text = areas.refresh_area_cache(ev, cache, geo).select("geohash", F.array_join("areas", ",").alias("areas"))
    again = {r["geohash"]: r["areas"] for r in areas.refresh_area_cache(ev, as_text, geo).collect()}
    assert again == {k: v[0] for k, v in out.items()}


def test_rows_of_a_large_partition_are_dealt_into_several_tasks(spark):
    table = spark.range(0, 8000, 1, spark.sparkContext.defaultParallelism).selectExpr("'same' AS name")
    dealt = in_small_tasks(table).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in dealt) == 8000
    # Equal rows are spread as well.
    assert max(r["count"] for r in dealt) < 8000 / spark.sparkContext.defaultParallelism / 4
