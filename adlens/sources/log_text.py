"""Raw ad log lines: splitting, typing and quarantine.

A record is 85 comma-separated fields with no quoting, so a comma inside a
value shifts the later fields; the CSV reader would interpret quotes, which
the format does not have, so lines are split with ``split(line, ',', -1)``.
Lines with fewer than 85 fields are rejected; extra fields are ignored.
Numbers follow the JVM parsing rules of ``adlens.functions.numbers`` and a
field that does not parse becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import double_or_zero, int_or_zero, is_valid_double, is_valid_int
from adlens.schema import AD_LOG_FIELD_COUNT, AD_LOG_FIELDS, NUMERIC_FIELDS

FIELDS = "_fields"


def split_fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.withColumn(FIELDS, split_fields(F.col(line_col)))


def typed_columns(fields: Column) -> list[Column]:
    cols = []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        raw = fields.getItem(i)
        if kind == "int":
            cols.append(int_or_zero(raw).alias(name))
        elif kind == "double":
            cols.append(double_or_zero(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return cols


def ingest_ad_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Type raw lines into the 85-column ad log, dropping lines of < 85 fields."""
    f = F.col(FIELDS)
    return (
        with_fields(lines, line_col)
        .where(F.size(f) >= AD_LOG_FIELD_COUNT)
        .select(*typed_columns(f))
    )


def latest_records(lines: DataFrame) -> DataFrame:
    """The typed log with one row per (file_name, line_no), however often a line was delivered.

    The latest ``received_at`` wins; at equal times the largest line text. Lines of < 85 fields never win.
    """
    latest = (
        lines.where(F.size(split_fields(F.col("line"))) >= AD_LOG_FIELD_COUNT)
        .groupBy("file_name", "line_no").agg(F.max(F.struct("received_at", "line")).alias("last"))
    )
    return with_fields(latest.select("file_name", "line_no", "last.*")).select(
        "file_name", "line_no", "received_at", *typed_columns(F.col(FIELDS)))


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files (one record per line) as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Input rows whose line has fewer than 85 fields, with their field count."""
    return (
        lines.withColumn("field_count", F.size(split_fields(F.col(line_col))).cast("int"))
        .where(F.col("field_count") < AD_LOG_FIELD_COUNT)
    )


def parse_defaults(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per numeric column: kept lines with an empty field, and with text that types to 0.

    One pass over the lines; the 37 counters are aggregated together and then
    unpivoted, so the result always has one row per numeric column.
    """
    f = F.col(FIELDS)
    kept = with_fields(lines, line_col).where(F.size(f) >= AD_LOG_FIELD_COUNT)
    index = {name: i for i, (name, _) in enumerate(AD_LOG_FIELDS)}
    aggs = []
    for name, kind in NUMERIC_FIELDS:
        raw = f.getItem(index[name])
        valid = is_valid_int(raw) if kind == "int" else is_valid_double(raw)
        aggs.append(F.count_if(raw == "").cast("long").alias(f"e_{name}"))
        aggs.append(F.count_if((raw != "") & ~valid).cast("long").alias(f"i_{name}"))
    totals = kept.agg(*aggs)
    stack = ", ".join(
        f"'{name}', '{kind}', e_{name}, i_{name}" for name, kind in NUMERIC_FIELDS
    )
    return totals.selectExpr(
        f"stack({len(NUMERIC_FIELDS)}, {stack}) as (column_name, column_type, empty_fields, invalid_fields)"
    )
