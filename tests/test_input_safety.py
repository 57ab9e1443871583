"""Inputs that once changed results or stopped jobs. All rows are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from adlens.functions.numbers import int_or_zero
from adlens.operators import areas, tagging
from adlens.operators.reports import event_hour
from adlens.plans.parallelism import spread
from adlens.sources.geocode import parse_responses

from .conftest import make_events


@pytest.mark.parametrize("count", [70, 257, 5000])
def test_keywords_stay_with_their_event(spark, count):
    r = random.Random(count)
    words = [f"w{i}" for i in range(100, 100 + count)]
    rows = [{"sessionid": f"s{i}", "imei": str(i), "keywords": "|".join(r.choices([*words, "alpha", "beta", "gamma"], k=6))} for i in range(400)]
    stop = spark.createDataFrame([(w,) for w in [*words, words[0]]], "word string")
    got = tagging.event_keyword_tags(spread(make_events(spark, rows)), stop).collect()
    assert {x.sessionid: x.keyword_tags for x in got} == {
        x["sessionid"]: ["K" + w for w in x["keywords"].split("|") if w not in set(words)] for x in rows}


def test_stop_words_have_no_limit(spark):
    stop = spark.range(150_000).selectExpr("concat('w', id) word").union(spark.createDataFrame([(None,), ("ßeta",)], "word string"))
    texts = ["w1|alpha|w149999|alpha| w1|w150000", "w12|w13", None, "", "|||", "ßeta|gamma|w7", "ab|longer than eight"]
    rows = [{"sessionid": str(i), "imei": "1", "keywords": t} for i, t in enumerate(texts * 3)]
    wanted = [["Kalpha", "Kalpha", "K w1", "Kw150000"], [], [], [], [], ["Kgamma"], []] * 3
    got = tagging.event_keyword_tags(make_events(spark, rows), stop).collect()
    assert {int(x.sessionid): x.keyword_tags for x in got} == dict(enumerate(wanted))


def test_refreshed_cache_is_read_again(spark, scratch):
    events = make_events(spark, [{"imei": "1", "long": "116.3", "lat": "39.9"}, {"imei": "2", "long": "121.4", "lat": "31.2"}])
    cache = spark.createDataFrame([("zzzzzzzz", "a,,b"), ("yyyyyyyy", "  "), ("xxxxxxxx", None)], "geohash string, areas string")
    answers = spark.createDataFrame([(1, 116.3, 39.9, ["center"])], "request_id long, long double, lat double, areas array<string>")
    first = f"{scratch}/first"
    areas.refresh_area_cache(events, cache, answers).write.parquet(first)
    once = spark.read.parquet(first)
    again = areas.refresh_area_cache(events, once, answers)
    names = lambda df: {x.geohash: x.areas for x in df.collect()}
    assert names(again) == names(once)
    assert [x.area for x in areas.event_business_area_tags(events, once).collect()] == ["center"]


def test_every_geocode_document_gets_its_reason(spark):
    rest = '"regeocode":{"a":1,"pois":[{"type":"x"}]}}'
    bodies = {
        '{"status":"1",' + rest: None, '{"status":99999999999999999999,' + rest: None, '{"status":-2,' + rest: None,
        '{"status":"1","status":"1",' + rest: None, '{"status":true,' + rest: "status", '{"status":0.5,' + rest: "status",
        '{"status":"1",' + rest + " junk": "malformed", '{"status":"1",' + rest + "{}": "malformed", "{},{}": "malformed", "": "malformed", "[]": "malformed",
        '{"status":"1",' + rest + "]": "malformed", '{"status":"1",' + rest + "}": "malformed", '{"status":"1",' + rest + "],[{}": "malformed",
        '{"status":"1",' + rest + ',"x":{}': "malformed", '{"status":"1",' + rest + "]}": "malformed", '{"status":"1",' + rest + "} x": "malformed",
        '{"status":"1d",' + rest: "status", '{"status":"NaN",' + rest: "status", '{"status":" 2.5e1 ",' + rest: None, '{"status":"one",' + rest: "status",
    }
    got = parse_responses(spark.createDataFrame([(b,) for b in bodies], "body string")).select("body", "reason").collect()
    assert dict(map(tuple, got)) == bodies
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_final_line_breaks_are_part_of_a_value(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",)], "v string").select(int_or_zero(F.col("v"))).collect()
    assert [x[0] for x in rows] == [12, 0, 0]
    hours = spark.createDataFrame([("2026-11-02 03:04:05",), ("2026-11-02 03:04:05\n",)], "v string").select(event_hour(F.col("v"))).collect()
    assert [x[0] for x in hours] == ["2026-11-02 03", None]
