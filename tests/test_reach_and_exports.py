"""Reach per ad order, audiences, merge audits, repeated deliveries and added taggers, worked out by hand."""

import datetime as dt

import pytest

from adlens.operators import incremental, reports
from adlens.plans import jobs
from adlens.plans import queries as q
from tests.conftest import make_events


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ad_order_reach_counts_persons_once(spark):
    shown = {"requestmode": 2, "iseffective": 1, "adorderid": 7}
    clicked = shown | {"requestmode": 3}
    events = make_events(spark, [
        shown | {"imei": "a"}, shown | {"imei": "a"}, shown | {"imei": "b"}, shown | {"imei": "c"}, shown,
        clicked | {"imei": "d"}, clicked,
        clicked | {"adorderid": 8, "imei": "a"},
        shown | {"adorderid": 0, "imei": "a"}, shown | {"adorderid": 9, "iseffective": 0}, shown | {"adorderid": None},
    ])
    persons = spark.createDataFrame([("IM: a", "p"), ("IM: b", "p"), ("IM: c", "q"), ("IM: d", "r")], "id string, component string")
    assert rows(reports.ad_order_reach(events, persons)) == [(7, 5, 2, 2.0, 2, 1), (8, 0, 0, None, 1, 1)]


def test_label_changes_list_merged_components_only(spark):
    labels = spark.createDataFrame(
        [("IM: a", "IM: a"), ("MC: 1", "IM: a"), ("IM: b", "IM: b"), ("IM: c", "IM: c")], "id string, component string")
    new = make_events(spark, [{"imei": "b", "mac": "1"}, {"imei": "c", "mac": "2"}, {"imei": "e"}])
    got = incremental.label_changes(spark, labels, new)
    assert rows(got) == [("IM: a", "IM: a", 2, 2), ("IM: b", "IM: a", 1, 2)]


def test_each_line_is_loaded_once(spark, scratch):
    def line(session, date):
        return ",".join([session, *[""] * 10, date, *[""] * 73])

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    day = "2023-12-31 10:00:00"
    data = [("f", 1, early, line("old", day)), ("f", 1, late, line("a", day)), ("f", 1, late, line("b", day)),
            ("f", 1, late, "short"), ("f", 2, early, line("a", day + "\n")), ("g", 1, early, line("b", day)), ("g", 2, early, None)]
    schema = "file_name string, line_no long, received_at timestamp, line string"
    spark.createDataFrame(data + data[::-1], schema).write.parquet(f"{scratch}/ad_log_lines.parquet")
    got = q.load_log_by_day(spark, scratch).drop("received_at", "requestdate")
    assert rows(got) == sorted([("2023-12-31", "f", 1, "b"), (None, "f", 2, "a"), ("2023-12-31", "g", 1, "b")], key=repr)
    jobs.load_log_by_day(spark, f"{scratch}/ad_log_lines.parquet", f"{scratch}/typed")
    stored = spark.read.parquet(f"{scratch}/typed")
    assert stored.count() == 3 and len(stored.columns) == 85 + 4


def test_audience_files_and_audit_table(spark, scratch):
    merged = spark.createDataFrame([("IM: a", {"x": 1}), ("IM: b", {"x": 0})], "component string, tags map<string,long>")
    labels = spark.createDataFrame([("IM: a", "IM: a"), ("IM: b", "IM: b"), ("MC: 1", "IM: b")], "id string, component string")
    merged.write.parquet(f"{scratch}/store")
    labels.write.parquet(f"{scratch}/labels")
    jobs.export_audience(spark, f"{scratch}/store", f"{scratch}/labels", ("x",), f"{scratch}/audience")
    assert rows(spark.read.parquet(f"{scratch}/audience")) == [("IM: a", "IM", "a")]
    make_events(spark, [{"imei": "a", "mac": "1"}]).write.parquet(f"{scratch}/log")
    for day in ("2024-01-01", "2024-01-02"):
        jobs.audit_label_changes(spark, f"{scratch}/labels", f"{scratch}/log", day, "merge_audit")
    assert spark.table("merge_audit").groupBy("day").count().orderBy("day").collect() == [("2024-01-01", 2), ("2024-01-02", 2)]
