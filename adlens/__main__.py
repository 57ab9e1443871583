"""Command line: run one job with explicit paths.

    python -m adlens report location --log <ad_events> --dest <table or jdbc:url#table>
    python -m adlens ingest --lines <ad_log_lines> --out <typed> --quarantine <rejected>
    python -m adlens tags --log <ad_events> --dictionary <app_dict_lines> --stopwords <stopword_lines> --out <path>
    python -m adlens profiles --log ... --dictionary ... --stopwords ... --out <path>
    python -m adlens refresh-cache --log ... --cache <area_cache> --responses <geocode_responses> --out <new cache>
    python -m adlens load-dictionary --dictionary ... --store <old store> --out <new store>
    python -m adlens unified --log ... --dictionary ... --stopwords ... --cache ... --responses ... --work <dir> --out <table>
    python -m adlens id-list-profiles --log ... --dictionary ... --stopwords ... --cache ... --responses ... --work <dir> --out <table>
    python -m adlens store-state --log ... --dictionary ... --stopwords ... --cache ... --responses ... --out <state>
    python -m adlens update-state --state <old state> --log <new events> --dictionary ... --stopwords ... --responses ... --out <new state>
    python -m adlens stream location --source <folder of arriving files> --checkpoint <dir> --out <dir> [--keep-running]
    python -m adlens query <name> --data <folder> [--show N]

Inputs are Parquet tables; the session comes from the usual Spark
configuration (spark-submit, spark-defaults.conf).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.dictionaries import app_dictionary, stopword_set
from adlens.sources.geocode import parse_responses

#: Streams by name; the last two also need the dictionary and the stop words.
STREAMS = {"location": "location_funnel_stream", "hourly": "hourly_funnel_stream", "clicks": "click_join_stream",
           "misdated": "misdated_lines_stream", "places": "poi_area_count_stream",
           "tags": "event_tags_stream", "profiles": "profile_stream"}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adlens")
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("report")
    r.add_argument("report", choices=["location", "location_flat", "carrier", "network", "device", "os", "media", "region"])
    r.add_argument("--log", required=True)
    r.add_argument("--dest", required=True)
    r.add_argument("--dictionary")
    i = sub.add_parser("ingest")
    i.add_argument("--lines", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--quarantine", required=True)
    for name in ("tags", "profiles"):
        t = sub.add_parser(name)
        for a in ("--log", "--dictionary", "--stopwords", "--out"):
            t.add_argument(a, required=True)
    c = sub.add_parser("refresh-cache")
    for a in ("--log", "--cache", "--responses", "--out"):
        c.add_argument(a, required=True)
    d = sub.add_parser("load-dictionary")
    for a in ("--dictionary", "--store", "--out"):
        d.add_argument(a, required=True)
    for name in ("unified", "id-list-profiles"):
        u = sub.add_parser(name)
        for a in ("--log", "--dictionary", "--stopwords", "--cache", "--responses", "--work", "--out"):
            u.add_argument(a, required=True)
    for name, start in (("store-state", "--cache"), ("update-state", "--state")):
        k = sub.add_parser(name)
        for a in (start, "--log", "--dictionary", "--stopwords", "--responses", "--out"):
            k.add_argument(a, required=True)
    st = sub.add_parser("stream")
    st.add_argument("stream", choices=STREAMS)
    for a in ("--source", "--checkpoint", "--out"):
        st.add_argument(a, required=True)
    for a in ("--dictionary", "--stopwords"):
        st.add_argument(a)
    st.add_argument("--keep-running", action="store_true", help="wait for more files instead of ending after those present")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--show", type=int, default=20)
    return p


def _words(spark: SparkSession, args: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    """The app dictionary and the stop words."""
    return app_dictionary(spark.read.parquet(args.dictionary)), stopword_set(spark.read.parquet(args.stopwords))


def _keep_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the first profile state, or fold new events into a stored one."""
    from adlens.plans import jobs

    log = spark.read.parquet(args.log)
    answers = parse_responses(spark.read.parquet(args.responses)).select("request_id", "long", "lat", "areas")
    if args.cmd == "store-state":
        jobs.store_profile_state(spark, log, *_words(spark, args), spark.read.parquet(args.cache), answers, args.out)
    else:
        jobs.update_profile_state(spark, args.state, log, *_words(spark, args), answers, args.out)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from adlens.streaming import jobs

    side = _words(spark, args) if args.stream in ("tags", "profiles") else ()
    start = getattr(jobs, STREAMS[args.stream])
    start(spark, args.source, *side, args.checkpoint, args.out, available_now=not args.keep_running).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.cmd == "stream" and args.stream in ("tags", "profiles") and not (args.dictionary and args.stopwords):
        parser.error(f"the {args.stream} stream needs --dictionary and --stopwords")
    spark = SparkSession.builder.appName(f"adlens-{args.cmd}").getOrCreate()
    from adlens.plans import jobs

    if args.cmd == "report":
        if args.report == "region":
            jobs.region_volume_report(spark, args.log, args.dest)
        else:
            jobs.funnel_report(spark, args.log, args.report, args.dest, dictionary_path=args.dictionary)
    elif args.cmd == "ingest":
        jobs.ingest_line_table(spark, args.lines, args.out, args.quarantine)
    elif args.cmd == "tags":
        jobs.event_tags(spark, args.log, args.dictionary, args.stopwords, args.out)
    elif args.cmd == "profiles":
        jobs.profile_by_primary_id(spark, args.log, args.dictionary, args.stopwords, args.out)
    elif args.cmd == "refresh-cache":
        jobs.refresh_area_cache(spark, args.log, args.cache, args.responses, args.out)
    elif args.cmd == "load-dictionary":
        jobs.load_app_dictionary(spark, args.dictionary, args.store, args.out)
    elif args.cmd == "unified":
        preview = jobs.unified_profiles(spark, args.log, args.dictionary, args.stopwords, args.cache, args.responses,
                                        args.work, args.out)
        preview.show(preview.count(), truncate=False)
    elif args.cmd == "id-list-profiles":
        jobs.profile_by_id_list(spark, args.log, args.dictionary, args.stopwords, args.cache, args.responses, args.work, args.out)
    elif args.cmd in ("store-state", "update-state"):
        _keep_state(spark, args)
    elif args.cmd == "stream":
        _stream(spark, args)
    elif args.cmd == "query":
        from adlens.plans import queries

        if args.name not in queries.__all__:
            raise SystemExit(f"unknown query {args.name!r}")
        getattr(queries, args.name)(spark, args.data).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
