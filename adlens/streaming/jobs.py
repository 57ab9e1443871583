"""Streaming jobs over arriving log lines and geocoding responses.

Sources are folders (or glob patterns) of Parquet files that arrive over
time; Spark reads new files in modification-time order, optionally a few per
micro-batch. All progress lives in the query's checkpoint folder, so a
stopped job resumes where it left off.

Aggregating jobs run in update mode and store each micro-batch's changed
rows. Every ``BATCHES_PER_EPOCH`` batches a new epoch starts with a copy of all
current rows, so the current report (:func:`current_rows`) reads one
epoch, however long the job has run. A batch replayed after a failure stores the same
totals again, which changes nothing. Stateless jobs append to a file
sink, whose commit log makes the output exactly-once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.funnel import COUNT_MEASURES, partial_aggs
from adlens.functions.times import event_second
from adlens.operators import poi, profiles, tagging
from adlens.operators.reports import event_hour
from adlens.schema import AD_LOG_FIELD_COUNT
from adlens.session import ensure_checkpoint_dir
from adlens.sources import log_text
from adlens.sources.geocode import parse_responses

LINE_SCHEMA = "file_name string, line_no bigint, received_at timestamp, line string"
RESPONSE_SCHEMA = "request_id bigint, long double, lat double, requested_at timestamp, body string"

LOCATION_KEYS, PROFILE_KEYS, AREA_KEYS = ("provincename", "cityname"), ("user_id", "tag"), ("businessarea",)
#: Micro-batches between two copies of all current rows.
BATCHES_PER_EPOCH = 20
BATCH_FOLDER = r"/epoch=(\d+)/batch_id=(\d+)/"
#: A request date this long after its line was received is taken for a wrong clock.
CLOCK_ERROR = "1 hour"


def read_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def typed_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw lines typed into the ad log (short lines dropped)."""
    return log_text.ingest_ad_log(read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger))


_CONSTRAINTS = "spark.sql.constraintPropagation.enabled"


def _start(writer, spark: SparkSession, path: str | None = None) -> StreamingQuery:
    """Start a query with constraint propagation off for its planning.

    The typed log is one projection of 85 parsed fields; inferring
    constraints through it and the tag joins grows combinatorially on every
    micro-batch. The query keeps the setting of the session clone it starts
    with, and the caller's session is restored.
    """
    before = spark.conf.get(_CONSTRAINTS, "true")
    spark.conf.set(_CONSTRAINTS, "false")
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(_CONSTRAINTS, before)


def store_batch(batch: DataFrame, batch_id: int, out_path: str, keys: Sequence[str]) -> None:
    """Store a micro-batch's changed rows; the first batch of an epoch brings all current rows along."""
    epoch, place = divmod(batch_id, BATCHES_PER_EPOCH)
    if epoch and not place:
        current = _latest(batch.sparkSession, out_path, epoch - 1, keys)
        current.write.mode("append").parquet(f"{out_path}/epoch={epoch}/batch_id={batch_id - 1}")
    batch.write.mode("append").parquet(f"{out_path}/epoch={epoch}/batch_id={batch_id}")


def _start_update(agg: DataFrame, keys: Sequence[str], checkpoint: str, out_path: str, available_now: bool) -> StreamingQuery:
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: store_batch(batch, batch_id, out_path, keys)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _start(w, agg.sparkSession)


def _latest(spark: SparkSession, out_path: str, epoch: int, keys: Sequence[str]) -> DataFrame:
    log = spark.read.parquet(f"{out_path}/epoch={epoch}")
    values = [c for c in log.columns if c not in {*keys, "batch_id"}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_rows(spark: SparkSession, out_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key, read from the newest epoch.

    An epoch counts once its first batch is stored, because the copy of all rows is complete by then.
    """
    stored = [re.search(BATCH_FOLDER, f) for f in spark.read.parquet(out_path).inputFiles()]
    started = [int(m[1]) for m in stored if m and int(m[2]) >= int(m[1]) * BATCHES_PER_EPOCH]
    return _latest(spark, out_path, max(started), keys)


# ---------------------------------------------------------------- location funnel


def location_funnel_stream(spark: SparkSession, source: str, checkpoint: str, out_path: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running nested funnel per province and city over arriving lines."""
    log = typed_log_stream(spark, source, max_files_per_trigger)
    agg = log.groupBy(*LOCATION_KEYS).agg(*partial_aggs("nested"))
    return _start_update(agg, LOCATION_KEYS, checkpoint, out_path, available_now)


def location_funnel_report(spark: SparkSession, out_path: str) -> DataFrame:
    rows = current_rows(spark, out_path, LOCATION_KEYS)
    return rows.select(
        "provincename", "cityname", *COUNT_MEASURES,
        (F.col("_win_sum") / 1000).alias("win_cost"), (F.col("_pay_sum") / 1000).alias("ad_spend"),
    )


# ---------------------------------------------------------------- event tags


def event_tags_stream(spark: SparkSession, source: str, dictionary: DataFrame, stopwords: DataFrame,
                      checkpoint: str, out_path: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Append one tag record per identified event; dictionary and stop words are static."""
    tags = tagging.event_tags(typed_log_stream(spark, source, max_files_per_trigger), dictionary, stopwords)
    w = tags.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _start(w, spark, out_path)


# ---------------------------------------------------------------- primary-id profiles


def profile_stream(spark: SparkSession, source: str, dictionary: DataFrame, stopwords: DataFrame,
                   checkpoint: str, out_path: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Running (user_id, tag) weights; each batch stores the rows of changed users' tags."""
    tagged = profiles.primary_id_tags(typed_log_stream(spark, source, max_files_per_trigger), dictionary, stopwords)
    agg = tagged.select("user_id", F.explode("tags").alias("tag")).groupBy("user_id", "tag").agg(
        F.count(F.lit(1)).alias("weight")
    )
    return _start_update(agg, PROFILE_KEYS, checkpoint, out_path, available_now)


def profile_report(spark: SparkSession, out_path: str) -> DataFrame:
    return current_rows(spark, out_path, PROFILE_KEYS)


# ---------------------------------------------------------------- POI counts


def poi_area_count_stream(spark: SparkSession, source: str, checkpoint: str, out_path: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running POI counts per business area over arriving responses (each parsed on its own)."""
    parsed = parse_responses(read_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger))
    return _start_update(poi.poi_area_counts(parsed), AREA_KEYS, checkpoint, out_path, available_now)


def poi_area_count_report(spark: SparkSession, out_path: str) -> DataFrame:
    return current_rows(spark, out_path, AREA_KEYS)


# ---------------------------------------------------------------- hourly funnel with a watermark


def _timed_lines(lines: DataFrame) -> DataFrame:
    """Typed lines with ``received_at`` and ``event_time``, NULL where the request date is no time or lies ahead."""
    fields = F.col(log_text.FIELDS)
    typed = log_text.with_fields(lines).where(F.size(fields) >= AD_LOG_FIELD_COUNT).select(
        "file_name", "line_no", "received_at", *log_text.typed_columns(fields))
    hour = F.try_to_timestamp(F.concat(event_hour(F.col("requestdate")), F.lit(":00:00")), F.lit("yyyy-MM-dd HH:mm:ss"))
    return typed.withColumn("event_time", F.when(hour <= F.col("received_at") + F.expr(f"interval {CLOCK_ERROR}"), hour))


def misdated_lines_stream(spark: SparkSession, source: str, checkpoint: str, out_path: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Quarantine of the lines that the hourly funnel cannot place: no valid request date, or one in the future."""
    timed = _timed_lines(read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger))
    wrong = timed.where(F.col("event_time").isNull()).select("file_name", "line_no", "received_at", "sessionid", "requestdate")
    w = wrong.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _start(w, spark, out_path)


def hourly_funnel_stream(spark: SparkSession, source: str, checkpoint: str, out_path: str,
                         lateness: str = "2 hours", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Flat funnel per event hour, each hour emitted once the watermark passes it.

    The watermark trails the largest event time seen by ``lateness``; lines
    whose hour has already closed are dropped. Lines without a valid request date, or with one
    in the future, would stop or advance the clock for all others: they are left to
    :func:`misdated_lines_stream`. Closed hours are appended to a file sink.
    """
    timed = _timed_lines(read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)).where(F.col("event_time").isNotNull())
    agg = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(*partial_aggs("flat"))
        .select(
            F.date_format("w.start", "yyyy-MM-dd HH").alias("hour"), *COUNT_MEASURES,
            (F.col("_win_sum") / 1000).alias("win_cost"), (F.col("_pay_sum") / 1000).alias("ad_spend"),
        )
    )
    w = agg.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _start(w, spark, out_path)


# ---------------------------------------------------------------- clicks and their impressions


def click_join_stream(spark: SparkSession, source: str, checkpoint: str, out_path: str, within: int = 3600, late_days: int = 4,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each click with the impressions of its session up to ``within`` seconds before it.

    Either side may arrive first. Lines dated after they were received, or over ``late_days`` earlier, are ignored; so
    the watermark of that length drops no line that counts, and a line is forgotten once nothing can match it.
    """
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    fields = F.col(log_text.FIELDS)
    typed = log_text.with_fields(lines).where(F.size(fields) >= AD_LOG_FIELD_COUNT).select("received_at", *log_text.typed_columns(fields))
    age = F.unix_seconds("received_at") - F.col("second")
    timed = typed.withColumn("second", event_second(F.col("requestdate"))).where(age.between(0, late_days * 86400))
    timed = timed.where("iseffective = 1").withColumn("at", F.timestamp_seconds("second"))
    # One row per combination within the watermark, so that repeated deliveries do not fill the state.
    shown = timed.where("requestmode = 2").select("sessionid", "adorderid", F.col("requestdate").alias("impression_date"), F.col("at").alias("shown_at"))
    clicked = timed.where("requestmode = 3").select(F.col("sessionid").alias("session"), F.col("requestdate").alias("click_date"), F.col("at").alias("clicked_at"))
    shown = shown.withWatermark("shown_at", f"{late_days} days").dropDuplicates(["sessionid", "adorderid", "impression_date", "shown_at"])
    clicked = clicked.withWatermark("clicked_at", f"{late_days} days").dropDuplicates(["session", "click_date", "clicked_at"])
    near = F.expr(f"session = sessionid and clicked_at >= shown_at and clicked_at <= shown_at + interval {within} seconds")
    matches = shown.join(clicked, near).select("sessionid", "adorderid", "impression_date", "click_date")
    w = matches.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return _start(w, spark, out_path)


def click_matches(spark: SparkSession, out_path: str) -> DataFrame:
    """The stored matches, each once."""
    return spark.read.schema("sessionid string, adorderid int, impression_date string, click_date string").parquet(out_path).distinct()


# ---------------------------------------------------------------- run folders


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's checkpoint and output, under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
