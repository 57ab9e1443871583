"""Locating the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_events")


def register_view(spark: SparkSession, path: str, name: str = "ad_events") -> DataFrame:
    """Read a Parquet table and expose it to SQL under ``name``."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df
