"""Jobs with explicit paths: outputs read back as written."""

import os

from pyspark.sql import functions as F

from adlens.plans import jobs
from adlens.plans import queries as q
from tests.compare import diff, spark_rows


def test_region_volume_folders_round_trip(spark, sf001, scratch):
    out = os.path.join(scratch, "regions")
    rows = jobs.region_volume_folders(spark, f"{sf001}/ad_events.parquet", out)
    back = spark.read.json(out).select("ct", "provincename", "cityname")
    want = rows.select(
        "ct",
        F.when(F.col("provincename") != "", F.col("provincename")).alias("provincename"),
        F.when(F.col("cityname") != "", F.col("cityname")).alias("cityname"),
    )
    assert not diff(spark_rows(back), spark_rows(want))
    assert any(d.startswith("provincename=") for d in os.listdir(out))


def test_report_append_twice(spark, sf001):
    table = "carrier_report_test"
    for _ in range(2):
        jobs.funnel_report(spark, f"{sf001}/ad_events.parquet", "carrier", table)
    once = q.carrier_funnel(spark, sf001)
    assert spark.table(table).count() == 2 * once.count()


def test_media_report_needs_dictionary(spark, sf001):
    import pytest

    with pytest.raises(ValueError):
        jobs.funnel_report(spark, f"{sf001}/ad_events.parquet", "media", "media_report_test")


def test_load_app_dictionary_writes_new_store(spark, sf001, scratch):
    new = os.path.join(scratch, "store")
    jobs.load_app_dictionary(spark, f"{sf001}/app_dict_lines.parquet", f"{sf001}/app_name_store.parquet", new)
    assert not diff(spark_rows(spark.read.parquet(new)), spark_rows(q.load_app_dictionary(spark, sf001)))
    again = os.path.join(scratch, "store2")
    jobs.load_app_dictionary(spark, f"{sf001}/app_dict_lines.parquet", new, again)
    assert not diff(spark_rows(spark.read.parquet(again)), spark_rows(spark.read.parquet(new)))


def test_ingest_line_table_partitions_input(spark, sf001, scratch):
    typed, bad = os.path.join(scratch, "typed"), os.path.join(scratch, "bad")
    jobs.ingest_line_table(spark, f"{sf001}/ad_log_lines.parquet", typed, bad)
    total = spark.read.parquet(f"{sf001}/ad_log_lines.parquet").count()
    assert spark.read.parquet(typed).count() + spark.read.parquet(bad).count() == total
    assert len(spark.read.parquet(typed).columns) == 85


def test_ingest_text_log(spark, scratch):
    src = os.path.join(scratch, "raw")
    os.makedirs(src)
    # Raw lines made up for the test: one short, one exact, one with an extra field.
    with open(os.path.join(src, "h.log"), "w") as f:
        f.write(",".join(["x"] * 84) + "\n")
        f.write(",".join(["s1", " 12"] + ["1d"] * 83) + "\n")
        f.write(",".join(["s2", "+7"] + [""] * 84) + "\n")
    out = os.path.join(scratch, "typed")
    jobs.ingest_text_log(spark, src, out)
    rows = {r["sessionid"]: r for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"s1", "s2"}
    assert rows["s1"]["advertisersid"] == 0 and rows["s2"]["advertisersid"] == 7


def test_geocode_quarantine(spark, sf001, scratch):
    out = os.path.join(scratch, "bad")
    jobs.quarantine_geocode_responses(spark, f"{sf001}/geocode_responses.parquet", out)
    bad = spark.read.parquet(out).count()
    good = q.valid_geocode_responses(spark, sf001).count()
    assert bad + good == spark.read.parquet(f"{sf001}/geocode_responses.parquet").count()
