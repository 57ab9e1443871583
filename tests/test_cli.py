"""The command-line entry runs jobs with explicit paths."""

import os

import pytest

from adlens.__main__ import main
from adlens.plans import queries
from adlens.streaming import jobs as streams
from tests.compare import diff, spark_rows


def test_cli_writes_tags(spark, sf001, scratch):
    out = os.path.join(scratch, "tags")
    main(["tags", "--log", f"{sf001}/ad_events.parquet", "--dictionary", f"{sf001}/app_dict_lines.parquet",
          "--stopwords", f"{sf001}/stopword_lines.parquet", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_cli_query(spark, sf001, capsys):
    main(["query", "carrier_funnel", "--data", sf001, "--show", "2"])
    assert "raw_requests" in capsys.readouterr().out


def test_cli_runs_streams(spark, sf001, scratch):
    lines = f"{sf001}/ad_log_lines.parque[t]"
    main(["stream", "location", "--source", lines, "--checkpoint", f"{scratch}/c1", "--out", f"{scratch}/funnel"])
    got = streams.location_funnel_report(spark, f"{scratch}/funnel")
    assert not diff(spark_rows(got), spark_rows(queries.stream_location_funnel(spark, sf001)))
    side = ["--dictionary", f"{sf001}/app_dict_lines.parquet", "--stopwords", f"{sf001}/stopword_lines.parquet"]
    tags = ["stream", "tags", "--source", lines, "--checkpoint", f"{scratch}/c2", "--out", f"{scratch}/tags"]
    main(tags + side)
    assert spark.read.parquet(f"{scratch}/tags").count() > 0
    with pytest.raises(SystemExit):
        main(tags)
