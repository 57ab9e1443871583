"""Streaming jobs equal their batch counterparts, whatever the batch boundaries,
and resume from the checkpoint without losing or repeating input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adlens.operators import poi, reports, tagging
from adlens.plans import inputs
from adlens.sources import log_text
from adlens.sources.geocode import parse_responses
from adlens.streaming import jobs as sj
from tests.compare import diff, spark_rows

PARTS = 4


def _land(spark, table, order_col, folder, parts):
    """Write the table as ``parts`` files in arrival order, one file per write."""
    df = table.withColumn("_k", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        df.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    lines = spark.read.parquet(f"{sf001}/ad_log_lines.parquet")
    _land(spark, lines, "received_at", f"{root}/lines", PARTS)
    resp = spark.read.parquet(f"{sf001}/geocode_responses.parquet")
    _land(spark, resp, "requested_at", f"{root}/responses", PARTS)
    return root


def _glob(folder):
    return f"{folder}/part-*"


def test_location_funnel_stream_matches_batch(spark, sf001, landed, tmp_path):
    run = str(tmp_path)
    sj.location_funnel_stream(spark, _glob(f"{landed}/lines"), f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    got = spark_rows(sj.location_funnel_report(spark, f"{run}/out"))
    typed = log_text.ingest_ad_log(spark.read.parquet(f"{sf001}/ad_log_lines.parquet"))
    want = spark_rows(reports.location_funnel(typed, "nested"))
    assert not diff(got, want), diff(got, want)
    assert len(os.listdir(f"{run}/out/epoch=0")) >= PARTS


def test_location_funnel_stream_restart(spark, sf001, landed, tmp_path):
    """Stop after the first half of the files, add the rest, resume: same totals."""
    run = str(tmp_path)
    staged = f"{run}/arrivals"
    os.makedirs(staged)
    names = sorted(os.listdir(f"{landed}/lines"))
    for n in names[: PARTS // 2]:
        os.symlink(f"{landed}/lines/{n}", f"{staged}/{n}")
    sj.location_funnel_stream(spark, _glob(staged), f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    for n in names[PARTS // 2:]:
        os.symlink(f"{landed}/lines/{n}", f"{staged}/{n}")
    sj.location_funnel_stream(spark, _glob(staged), f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    got = spark_rows(sj.location_funnel_report(spark, f"{run}/out"))
    typed = log_text.ingest_ad_log(spark.read.parquet(f"{sf001}/ad_log_lines.parquet"))
    want = spark_rows(reports.location_funnel(typed, "nested"))
    assert not diff(got, want), diff(got, want)


def test_event_tags_stream_matches_batch(spark, sf001, landed, tmp_path):
    run = str(tmp_path)
    d, s = inputs.dictionary(spark, sf001), inputs.stopwords(spark, sf001)
    sj.event_tags_stream(spark, _glob(f"{landed}/lines"), d, s, f"{run}/ck", f"{run}/out", max_files_per_trigger=2).awaitTermination()
    # A second run on the same checkpoint finds nothing new and appends nothing.
    sj.event_tags_stream(spark, _glob(f"{landed}/lines"), d, s, f"{run}/ck", f"{run}/out", max_files_per_trigger=2).awaitTermination()
    got = spark_rows(spark.read.parquet(f"{run}/out"))
    typed = log_text.ingest_ad_log(spark.read.parquet(f"{sf001}/ad_log_lines.parquet"))
    want = spark_rows(tagging.event_tags(typed, d, s))
    assert not diff(got, want), diff(got, want)


def test_poi_stream_matches_batch(spark, sf001, landed, tmp_path):
    run = str(tmp_path)
    sj.poi_area_count_stream(spark, _glob(f"{landed}/responses"), f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    got = spark_rows(sj.poi_area_count_report(spark, f"{run}/out"))
    want = spark_rows(poi.poi_area_counts(parse_responses(spark.read.parquet(f"{sf001}/geocode_responses.parquet"))))
    assert not diff(got, want), diff(got, want)


def test_hourly_watermark_emits_only_closed_hours(spark, sf001, landed, tmp_path):
    run = str(tmp_path)
    sj.hourly_funnel_stream(spark, _glob(f"{landed}/lines"), f"{run}/ck", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{run}/out")
    typed = log_text.ingest_ad_log(spark.read.parquet(f"{sf001}/ad_log_lines.parquet"))
    batch = {r["hour"]: r for r in reports.hourly_funnel(typed).collect()}
    rows = got.collect()
    assert rows, "some hours close before the input ends"
    hours = [r["hour"] for r in rows]
    assert len(hours) == len(set(hours)), "each hour is emitted once"
    for r in rows:
        # Late lines can only be dropped, never added.
        assert r["raw_requests"] <= batch[r["hour"]]["raw_requests"]
        assert r["clicks"] <= batch[r["hour"]]["clicks"]


def test_report_reads_one_epoch_and_survives_replay(spark, scratch):
    def store(batch_id, *rows):
        batch = spark.createDataFrame(rows, "k string, n long")
        sj.store_batch(batch, batch_id, scratch, ["k"])

    last = sj.BATCHES_PER_EPOCH - 1
    store(0, ("a", 1), ("b", 1))
    store(last, ("a", 2), (None, 5))
    store(last + 1, ("b", 3), ("c", 1))
    store(last + 1, ("b", 3), ("c", 1))
    store(last + 2, ("c", 4))
    current = sj.current_rows(spark, scratch, ["k"])
    assert set(map(tuple, current.collect())) == {("a", 2), ("b", 3), (None, 5), ("c", 4)}
    assert all("/epoch=1/" in f for f in current.inputFiles())


def test_wrong_clocks_do_not_close_hours(spark, scratch):
    """Lines dated far ahead or impossibly go to the quarantine; ordinary hours close with all their lines."""
    def line(date):
        fields = [""] * 85
        fields[11], fields[8], fields[35] = date, "1", "1"  # requestdate, requestmode, processnode
        return ",".join(fields)

    day = dt.datetime(2024, 1, 1)
    dates = [["2024-01-01 08:10:00", "2099-01-01 00:00:00", "2024-13-45 25:00:00"], ["2024-01-01 08:50:00", "soon"], ["2024-01-01 12:00:00"], ["2024-01-01 12:30:00"]]
    for i, part in enumerate(dates):
        rows = [("f", n, day + dt.timedelta(hours=9 + i), line(d)) for n, d in enumerate(part)]
        spark.createDataFrame(rows, sj.LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part-{i}")
    for name, start in (("hours", sj.hourly_funnel_stream), ("wrong", sj.misdated_lines_stream)):
        start(spark, f"{scratch}/in/part-*", f"{scratch}/{name}-state", f"{scratch}/{name}", max_files_per_trigger=1).awaitTermination()
    assert [(r.hour, r.raw_requests) for r in spark.read.parquet(f"{scratch}/hours").collect()] == [("2024-01-01 08", 2)]
    wrong = {r.requestdate for r in spark.read.parquet(f"{scratch}/wrong").collect()}
    assert wrong == {"2099-01-01 00:00:00", "2024-13-45 25:00:00", "soon"}
