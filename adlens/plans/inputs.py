"""Typed side inputs read from a data folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.plans.parallelism import spread
from adlens.sources.dictionaries import app_dictionary, stopword_set, upsert_app_names
from adlens.sources.geocode import parse_responses
from adlens.sources.tables import read_table


def events(spark: SparkSession, base_dir: str, heavy: bool = False) -> DataFrame:
    """The ad log; ``heavy`` spreads it first for per-row-heavy work (tagging, graphs)."""
    df = read_table(spark, base_dir, "ad_events")
    return spread(df) if heavy else df


def dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return app_dictionary(read_table(spark, base_dir, "app_dict_lines"))


def media_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return app_dictionary(read_table(spark, base_dir, "app_dict_lines"), keep_trailing_empty=False)


def stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    return stopword_set(read_table(spark, base_dir, "stopword_lines"))


def app_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert_app_names(dictionary(spark, base_dir), read_table(spark, base_dir, "app_name_store"))


def parsed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_responses(spread(read_table(spark, base_dir, "geocode_responses")))


def area_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "area_cache")


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "ad_log_lines"))
