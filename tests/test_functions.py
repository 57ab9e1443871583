"""Column expressions on small hand-built inputs, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions import tags as tg
from adlens.functions.geohash import with_geohash
from adlens.functions.numbers import double_or_zero, int_or_zero
from adlens.functions.text import is_blank, utf16_length


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_int_parsing_follows_jvm_rules(spark):
    vals = ["+7", " 12", "1.5", "", "2147483648", "-2147483648", "１２", "-0", None, "7 "]
    got = [r[0] for r in _one_col(spark, vals).select(int_or_zero(F.col("v"))).collect()]
    assert got == [7, 0, 0, 0, 0, -2147483648, 12, 0, 0, 0]


def test_double_parsing_follows_jvm_rules(spark):
    vals = [" 1.5 ", "1e3", "1d", "inf", "NaN", "Infinity", "-Infinity", "abc", ".5", "5.", "", None, "1,5", "2F"]
    got = [r[0] for r in _one_col(spark, vals).select(double_or_zero(F.col("v"))).collect()]
    assert got[:4] == [1.5, 1000.0, 1.0, 0.0]
    assert math.isnan(got[4])
    assert got[5:] == [math.inf, -math.inf, 0.0, 0.5, 5.0, 0.0, 0.0, 0.0, 2.0]


def test_blank_is_jvm_white_space(spark):
    vals = [None, "", " ", "\t", "　", "\n \r", " ", "x", " x "]
    got = [r[0] for r in _one_col(spark, vals).select(is_blank(F.col("v"))).collect()]
    assert got == [True, True, True, True, True, True, False, False, False]


def test_utf16_length_counts_surrogate_pairs(spark):
    got = [r[0] for r in _one_col(spark, ["abc", "😀😀", "言情剧"]).select(utf16_length(F.col("v"))).collect()]
    assert got == [3, 4, 3]


@pytest.mark.parametrize(
    "long,lat,expected",
    [
        (116.350892, 40.067575, "wx4ezwh4"),
        (116.481488, 39.990464, "wx4gd851"),
        (73.0, 3.0, "t8ecj4hu"),
        (135.0, 54.0, "z1850n2h"),
        (90.0, 45.0, "y0000000"),
        (10.40744, 57.64911, "u4pruydq"),
        (-180.0, -90.0, "00000000"),
        (180.0, 90.0, "zzzzzzzz"),
    ],
)
def test_geohash_known_points(spark, long, lat, expected):
    df = spark.createDataFrame([(long, lat)], "long double, lat double")
    assert with_geohash(df, "lat", "long").first()["geohash"] == expected


def test_geohash_null_for_non_finite(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (float("inf"), 1.0), (None, 1.0)], "long double, lat double")
    assert [r["geohash"] for r in with_geohash(df, "lat", "long").collect()] == [None, None, None]


def test_ad_space_tag_padding(spark):
    df = spark.createDataFrame([(9,), (10,), (123,), (-1,), (None,)], "adspacetype int")
    assert [r[0] for r in df.select(tg.ad_space_tag()).collect()] == ["LC09", "LC10", "LC123", "LC0-1", "LC00"]


def test_keyword_tags_lengths_repeats_and_stopwords(spark):
    kw = "ab|abc|abcdefgh|abcdefghi|travel|travel|😀😀| sport|news||言情剧"
    df = spark.createDataFrame([(kw,), (None,)], "keywords string")
    got = [r[0] for r in df.select(tg.keyword_tags(["news"])).collect()]
    assert got[0] == ["Kabc", "Kabcdefgh", "Ktravel", "Ktravel", "K😀😀", "K sport", "K言情剧"]
    assert got[1] == []


def test_device_vocabularies(spark):
    df = spark.createDataFrame(
        [(1, "Wifi", "移动"), (4, "WIFI", "未知"), (None, "", None), (3, None, "电信")],
        "client int, networkmannername string, ispname string",
    )
    rows = df.select(tg.os_tag(), tg.network_tag(), tg.carrier_tag(), tg.device_tags_compact()).collect()
    assert tuple(rows[0]) == ("1 Android D00010001", "Wifi D00020001", "移动 D00030001",
                              [" Android D00010001", " D00020001", "D00030001"])
    assert tuple(rows[1]) == ("_ 其 他 D00010004", "_", "_ D00030004", ["_ 其 他 D00010004", " D00020005", "D00030004"])
    assert tuple(rows[2]) == ("_ 其 他 D00010004", None, None, ["_ 其 他 D00010004", " D00020005", "D00030004"])
    assert tuple(rows[3])[:3] == ("3 WinPhone D00010003", None, "电信 D00030003")
