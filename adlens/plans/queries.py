"""Every report and dataset of the library as a function of (spark, data folder).

A data folder holds the Parquet tables ``ad_events``, ``ad_log_lines``,
``app_dict_lines``, ``app_name_store``, ``stopword_lines``, ``area_cache`` and
``geocode_responses``. Each function returns a lazy DataFrame; the caller
picks the sink. Functions that need component labels compute them with the
iterative connected-components job, which checkpoints as it goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import areas, click_rates, identity, journeys, keywords, nearest_areas, poi, reach, reports, spend, tag_sets, tagging
from adlens.plans import inputs
from adlens.plans.parallelism import in_small_tasks
from adlens.sources import log_text

# ---------------------------------------------------------------- ingest


def ingest_ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines typed into the 85-column ad log (lines of < 85 fields dropped)."""
    return log_text.ingest_ad_log(inputs.log_lines(spark, base_dir))


def ingest_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that ingest drops, with their field counts."""
    return log_text.rejected_lines(inputs.log_lines(spark, base_dir)).select(
        "file_name", "line_no", "received_at", "line", "field_count"
    )


def ingest_parse_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric column, kept lines with an empty field and with text typed to 0."""
    return log_text.parse_defaults(inputs.log_lines(spark, base_dir))


def load_log_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines, each once, with the day on which the event happened."""
    records = log_text.latest_records(inputs.log_lines(spark, base_dir))
    return records.select(reports.event_day(F.col("requestdate")).alias("event_day"),
                          "file_name", "line_no", "received_at", "sessionid", "requestdate")


# ---------------------------------------------------------------- side inputs


def app_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.dictionary(spark, base_dir)


def media_app_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.media_dictionary(spark, base_dir)


def stopword_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.stopwords(spark, base_dir)


def load_app_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.app_names(spark, base_dir)


# ---------------------------------------------------------------- reports


def region_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.region_volume(inputs.events(spark, base_dir))


def region_volume_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.region_volume(inputs.events(spark, base_dir))


def location_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.location_funnel(inputs.events(spark, base_dir), "nested")


def location_funnel_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.location_funnel(inputs.events(spark, base_dir), "flat")


def carrier_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.funnel(inputs.events(spark, base_dir), ["ispname"], "flat")


def network_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.funnel(inputs.events(spark, base_dir), ["networkmannername"], "flat")


def channel_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.funnel(inputs.events(spark, base_dir), ["adplatformproviderid"], "flat")


def channel_media_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat funnel per (channel, raw app name): how each ad platform performs for each app."""
    return reports.funnel(inputs.events(spark, base_dir), ["adplatformproviderid", "appname"], "flat")


def device_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.device_funnel(inputs.events(spark, base_dir))


def os_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.os_funnel(inputs.events(spark, base_dir))


def os_funnel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.os_funnel_rates(inputs.events(spark, base_dir))


def media_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.media_funnel(inputs.events(spark, base_dir), inputs.media_dictionary(spark, base_dir))


def media_funnel_flat(spark: SparkSession, base_dir: str, named_apps: tuple[str, ...] = reports.DEFAULT_NAMED_APPS) -> DataFrame:
    return reports.media_funnel_flat(inputs.events(spark, base_dir), named_apps)


def funnel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.funnel_totals(inputs.events(spark, base_dir))


def hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_funnel(inputs.events(spark, base_dir))


def business_area_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.business_area_funnel(inputs.events(spark, base_dir), inputs.area_cache(spark, base_dir))


def approx_devices_by_province(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    ev = tagging.with_primary_id(inputs.events(spark, base_dir, heavy=True))
    return ev.groupBy("provincename").agg(F.approx_count_distinct("primary_id", rsd).alias("devices"))


def win_price_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    ev = inputs.events(spark, base_dir)
    won = ev.where((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1))
    q = F.percentile_approx(F.col("winprice") / 1000, [0.5, 0.9, 0.99], accuracy)
    return won.groupBy("ispname").agg(F.count(F.lit(1)).alias("wins"), q.alias("_q")).select(
        "ispname", "wins",
        F.col("_q").getItem(0).alias("p50"), F.col("_q").getItem(1).alias("p90"), F.col("_q").getItem(2).alias("p99"),
    )


# ---------------------------------------------------------------- geocoding responses


def valid_geocode_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return poi.valid_responses(inputs.parsed_responses(spark, base_dir)).select(
        "request_id", "long", "lat", "requested_at"
    )


def invalid_geocode_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return poi.invalid_responses(inputs.parsed_responses(spark, base_dir))


def geocode_business_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.parsed_responses(spark, base_dir).select("request_id", "long", "lat", "areas")


def poi_type_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return poi.poi_type_lists(inputs.parsed_responses(spark, base_dir))


def poi_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return poi.poi_area_counts(inputs.parsed_responses(spark, base_dir))


def poi_type_counts(spark: SparkSession, base_dir: str, descending: bool = False) -> DataFrame:
    return poi.poi_type_counts(inputs.parsed_responses(spark, base_dir), descending)


def poi_type_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return poi.poi_type_tags(inputs.parsed_responses(spark, base_dir))


def poi_type_counts_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return poi.poi_type_counts_by_area(inputs.parsed_responses(spark, base_dir))


# ---------------------------------------------------------------- cells and business areas


def _geocode_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.parsed_responses(spark, base_dir).select("request_id", "long", "lat", "areas")


def event_geo_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.event_geo_cells(inputs.events(spark, base_dir, heavy=True))


def area_cache_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.area_cache_misses(
        inputs.events(spark, base_dir), inputs.area_cache(spark, base_dir), _geocode_areas(spark, base_dir)
    )


def refresh_area_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.refresh_area_cache(
        inputs.events(spark, base_dir), inputs.area_cache(spark, base_dir), _geocode_areas(spark, base_dir)
    )


def nearest_answered_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """For event cells without business areas, those of the nearest cell within 2 km that has some."""
    return nearest_areas.nearest_answered_cell(inputs.events(spark, base_dir), refresh_area_cache(spark, base_dir))


def event_business_area_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.event_business_area_tags(inputs.events(spark, base_dir, heavy=True), inputs.area_cache(spark, base_dir))


def business_area_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return areas.business_area_tags(inputs.events(spark, base_dir, heavy=True), refresh_area_cache(spark, base_dir))


# ---------------------------------------------------------------- event tagging


def event_primary_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagging.event_primary_ids(inputs.events(spark, base_dir, heavy=True))


def event_id_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagging.event_id_lists(inputs.events(spark, base_dir, heavy=True))


def event_keyword_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagging.event_keyword_tags(inputs.events(spark, base_dir, heavy=True), inputs.stopwords(spark, base_dir))


def event_device_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagging.event_device_tags(inputs.events(spark, base_dir, heavy=True))


def event_device_tags_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagging.event_device_tags_compact(inputs.events(spark, base_dir, heavy=True))


def event_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagging.event_tags(
        inputs.events(spark, base_dir, heavy=True), inputs.dictionary(spark, base_dir), inputs.stopwords(spark, base_dir)
    )


def event_app_tags_from_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagging.event_app_tags(inputs.events(spark, base_dir, heavy=True), inputs.app_names(spark, base_dir))


def _keyword_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = tagging.identified(inputs.events(spark, base_dir, heavy=True).select("provincename", "keywords", *_id_cols()))
    return tagging.with_keyword_tags(ev, inputs.stopwords(spark, base_dir))


def _id_cols() -> list[str]:
    from adlens.functions.ids import id_columns

    return id_columns()


def keyword_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return keywords.keyword_tag_counts(_keyword_tagged(spark, base_dir))


def top_keywords_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return keywords.top_keywords_by_province(_keyword_tagged(spark, base_dir))


def approx_top_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return keywords.top_keywords(keywords.keyword_tag_counts(_keyword_tagged(spark, base_dir)), 100)


# ---------------------------------------------------------------- profiles


def identity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.identity_edges(inputs.events(spark, base_dir, heavy=True))


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.identity_components(spark, inputs.events(spark, base_dir, heavy=True))


def component_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.component_members(identity_components(spark, base_dir))


def largest_components(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = inputs.events(spark, base_dir, heavy=True)
    return identity.largest_components(ev, identity.identity_components(spark, ev))


def hub_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.hub_identifiers(inputs.events(spark, base_dir, heavy=True))


def ad_order_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, clicks, reached persons and mean frequency per ad order."""
    return reports.ad_order_reach(inputs.events(spark, base_dir), identity_components(spark, base_dir))


# ---------------------------------------------------------------- journeys and trends


def _persons(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity_components(spark, base_dir).checkpoint()


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the impression that its person saw last before it."""
    return journeys.click_attribution(inputs.events(spark, base_dir), _persons(spark, base_dir))


def ordered_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per app, persons who request, see and click an ad in that order within an hour."""
    return journeys.ordered_paths(inputs.events(spark, base_dir), _persons(spark, base_dir))


def device_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each device that end after 30 idle minutes."""
    return journeys.device_visits(inputs.events(spark, base_dir, heavy=True))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices first seen on a day that come back on each later day."""
    return journeys.device_retention(inputs.events(spark, base_dir, heavy=True))


def reach_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated devices per advertiser and period of days, from stored daily sketches."""
    from adlens.plans import jobs
    from adlens.streaming.jobs import new_run_dir

    store = new_run_dir(spark, "daily_reach")
    jobs.store_daily_reach(inputs.events(spark, base_dir, heavy=True), store)
    return reach.reach(spark.read.parquet(store))


def click_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest day's impressions with the chance of a click, as learned from the days before and stored."""
    from adlens.plans import jobs
    from adlens.streaming.jobs import new_run_dir

    events = inputs.events(spark, base_dir)
    latest = click_rates.latest_impression_day(events)
    model = f"{new_run_dir(spark, 'click_rates')}/model"
    jobs.learn_click_rates(events, latest, model)
    return click_rates.scored_impressions(events, latest, spark.read.parquet(model))


def spend_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which an advertiser spends over three times its recent median."""
    return spend.spend_spikes(inputs.events(spark, base_dir))


# ---------------------------------------------------------------- streaming (run to completion over the table)


def _table_glob(base_dir: str, name: str) -> str:
    """A glob naming one table file, accepted by the file stream source."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return path[:-1] + "[" + path[-1] + "]"


def stream_location_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the received lines through the running province/city funnel and returns the final report."""
    from adlens.streaming import jobs as sj

    run = sj.new_run_dir(spark, "stream_location_funnel")
    sj.location_funnel_stream(spark, _table_glob(base_dir, "ad_log_lines"), f"{run}/checkpoint", f"{run}/out").awaitTermination()
    return sj.location_funnel_report(spark, f"{run}/out")


def stream_event_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    from adlens.streaming import jobs as sj

    run = sj.new_run_dir(spark, "stream_event_tags")
    sj.event_tags_stream(
        spark, _table_glob(base_dir, "ad_log_lines"), inputs.dictionary(spark, base_dir),
        inputs.stopwords(spark, base_dir), f"{run}/checkpoint", f"{run}/out",
    ).awaitTermination()
    return spark.read.parquet(f"{run}/out")


def stream_profile_by_primary_id(spark: SparkSession, base_dir: str) -> DataFrame:
    from adlens.streaming import jobs as sj

    run = sj.new_run_dir(spark, "stream_profile_by_primary_id")
    sj.profile_stream(
        spark, _table_glob(base_dir, "ad_log_lines"), inputs.dictionary(spark, base_dir),
        inputs.stopwords(spark, base_dir), f"{run}/checkpoint", f"{run}/out",
    ).awaitTermination()
    return sj.profile_report(spark, f"{run}/out")


def stream_poi_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from adlens.streaming import jobs as sj

    run = sj.new_run_dir(spark, "stream_poi_area_counts")
    sj.poi_area_count_stream(spark, _table_glob(base_dir, "geocode_responses"), f"{run}/checkpoint", f"{run}/out").awaitTermination()
    return sj.poi_area_count_report(spark, f"{run}/out")


def stream_hourly_funnel_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    from adlens.streaming import jobs as sj

    run = sj.new_run_dir(spark, "stream_hourly_funnel_watermarked")
    sj.hourly_funnel_stream(spark, _table_glob(base_dir, "ad_log_lines"), f"{run}/checkpoint", f"{run}/out").awaitTermination()
    return spark.read.parquet(f"{run}/out")


def stream_click_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks matched with impressions of their session while the lines stream in."""
    from adlens.streaming import jobs as sj

    run = sj.new_run_dir(spark, "stream_click_join")
    sj.click_join_stream(spark, _table_glob(base_dir, "ad_log_lines"), f"{run}/checkpoint", f"{run}/out").awaitTermination()
    return sj.click_matches(spark, f"{run}/out")


def _latest_day(events: DataFrame) -> tuple[str | None, DataFrame, DataFrame]:
    """The latest well-formed request day, the events of all other rows and those of that day."""
    day = reports.event_day(F.col("requestdate"))
    last = events.select(F.max(day)).first()[0]
    is_new = F.coalesce(day == F.lit(last), F.lit(False))
    return last, events.where(~is_new), events.where(is_new)


def identity_label_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored components that the latest day of events merges, with their new label."""
    from adlens.operators.incremental import label_changes

    last, history, batch = _latest_day(inputs.events(spark, base_dir, heavy=True))
    labels = identity.identity_components(spark, history).checkpoint()
    return label_changes(spark, labels, batch).select(F.lit(last).cast("string").alias("day"), "*")


def _fold_in_last_day(spark: SparkSession, base_dir: str) -> str:
    """Store labels and profiles of all days but the last, then update them with the last day.

    Returns the folder of the updated tables. Events without a well-formed request date belong to the
    stored part.
    """
    from adlens.plans import jobs
    from adlens.streaming.jobs import new_run_dir

    run = new_run_dir(spark, "profile_state")
    _, history, batch = _latest_day(inputs.events(spark, base_dir, heavy=True))
    side = inputs.dictionary(spark, base_dir), inputs.stopwords(spark, base_dir)
    # Both jobs need the parsed responses.
    answers = _geocode_areas(spark, base_dir).where(F.size("areas") > 0).checkpoint()
    jobs.store_profile_state(spark, history, *side, inputs.area_cache(spark, base_dir), answers, f"{run}/old")
    jobs.update_profile_state(spark, f"{run}/old", batch, *side, answers, f"{run}/new")
    return f"{run}/new"


def incremental_identity_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged profiles after the last day was folded into stored ones.

    They equal those of :func:`unified_profiles` over the whole log.
    """
    return spark.read.parquet(f"{_fold_in_last_day(spark, base_dir)}/profiles")


def profile_store_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile rows that the last day inserts, deletes or updates in the stored profiles."""
    return spark.read.parquet(f"{_fold_in_last_day(spark, base_dir)}/changes")


__all__ = [n for n, v in list(globals().items())
           if callable(v) and not n.startswith("_") and getattr(v, "__module__", "") == __name__]
