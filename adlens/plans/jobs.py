"""Batch jobs with explicit inputs and outputs.

Each job reads its inputs from the given paths (Parquet tables laid out as
in a data folder, or raw text for the log), runs the same operators as the
queries, and stores the result. Report jobs append to a relational table;
jobs that derive a table write it to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import areas, click_rates, identity, journeys, poi, profiles, reach, reports, tagging
from adlens.operators.incremental import label_changes, merge_increment
from adlens.plans.parallelism import spread
from adlens.sinks import writers
from adlens.sources import log_text
from adlens.sources.dictionaries import app_dictionary, stopword_set, upsert_app_names
from adlens.sources.geocode import parse_responses


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _read_facts(spark: SparkSession, path: str) -> DataFrame:
    """A fact table (log, lines, responses), spread when it arrives in few partitions."""
    return spread(spark.read.parquet(path))


# ---------------------------------------------------------------- ingest


def ingest_text_log(spark: SparkSession, log_path: str, out_path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Type raw comma-separated log files into Snappy Parquet at a new path."""
    typed = log_text.ingest_ad_log(log_text.read_text_log(spark, log_path))
    writers.write_new_parquet(typed, out_path, partition_by)


def load_log_by_day(spark: SparkSession, lines_path: str, out_path: str) -> None:
    """All deliveries below ``lines_path`` as a typed log stored by event day, each line once."""
    records = log_text.latest_records(_read(spark, lines_path))
    writers.write_new_parquet(records.withColumn("event_day", reports.event_day(F.col("requestdate"))), out_path, ("event_day",))


def ingest_line_table(spark: SparkSession, lines_path: str, out_path: str, quarantine_path: str) -> None:
    """Type a table of received lines; lines of < 85 fields go to a quarantine table."""
    lines = _read_facts(spark, lines_path)
    writers.write_new_parquet(log_text.ingest_ad_log(lines), out_path)
    writers.write_new_parquet(
        log_text.rejected_lines(lines).select("file_name", "line_no", "received_at", "line", "field_count"),
        quarantine_path,
    )


# ---------------------------------------------------------------- reports


def region_volume_report(spark: SparkSession, log_path: str, destination: str, properties: dict | None = None) -> DataFrame:
    report = reports.region_volume(_read_facts(spark, log_path))
    writers.append_report(report, destination, properties)
    return report


def region_volume_folders(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Event counts written as JSON in province/city folders."""
    report = reports.region_volume(_read_facts(spark, log_path))
    writers.write_partitioned_json(report, out_dir, ["provincename", "cityname"])
    return report


def funnel_report(spark: SparkSession, log_path: str, report: str, destination: str,
                  properties: dict | None = None, dictionary_path: str | None = None) -> DataFrame:
    """Compute one of the funnel reports and append it to ``destination``.

    ``report`` is one of location, location_flat, carrier, network, device,
    os or media (the media report also needs ``dictionary_path``).
    """
    log = _read_facts(spark, log_path)
    builders = {
        "location": lambda: reports.location_funnel(log, "nested"),
        "location_flat": lambda: reports.location_funnel(log, "flat"),
        "carrier": lambda: reports.funnel(log, ["ispname"], "flat"),
        "network": lambda: reports.funnel(log, ["networkmannername"], "flat"),
        "device": lambda: reports.device_funnel(log),
        "os": lambda: reports.os_funnel(log),
        "media": lambda: reports.media_funnel(
            log, app_dictionary(_read(spark, dictionary_path), keep_trailing_empty=False)
        ),
    }
    if report not in builders:
        raise ValueError(f"unknown report {report!r}; expected one of {sorted(builders)}")
    if report == "media" and not dictionary_path:
        raise ValueError("the media report needs the dictionary path")
    out = builders[report]()
    writers.append_report(out, destination, properties)
    return out


# ---------------------------------------------------------------- tagging and profiles


def event_tags(spark: SparkSession, log_path: str, dictionary_path: str, stopwords_path: str, out_path: str) -> None:
    tags = tagging.event_tags(
        _read_facts(spark, log_path), app_dictionary(_read(spark, dictionary_path)), stopword_set(_read(spark, stopwords_path))
    )
    writers.write_new_parquet(tags, out_path)


def profile_by_primary_id(spark: SparkSession, log_path: str, dictionary_path: str, stopwords_path: str,
                          out_path: str) -> None:
    prof = profiles.profile_by_primary_id(
        _read_facts(spark, log_path), app_dictionary(_read(spark, dictionary_path)), stopword_set(_read(spark, stopwords_path))
    )
    writers.write_new_parquet(prof, out_path)


def load_app_dictionary(spark: SparkSession, dictionary_path: str, old_store_path: str, new_store_path: str) -> None:
    """Upsert dictionary names into the keyed app-name store, written to a new path."""
    merged = upsert_app_names(app_dictionary(_read(spark, dictionary_path)), _read(spark, old_store_path))
    writers.write_new_parquet(merged, new_store_path)


def refresh_area_cache(spark: SparkSession, log_path: str, cache_path: str, responses_path: str,
                       new_cache_path: str) -> None:
    geo = parse_responses(_read_facts(spark, responses_path)).select("request_id", "long", "lat", "areas")
    refreshed = areas.refresh_area_cache(_read_facts(spark, log_path), _read(spark, cache_path), geo)
    writers.write_new_parquet(refreshed, new_cache_path)


def business_area_tags(spark: SparkSession, log_path: str, cache_path: str, responses_path: str,
                       new_cache_path: str) -> DataFrame:
    """Refresh the cache into a new table first, then tag located events from it."""
    refresh_area_cache(spark, log_path, cache_path, responses_path, new_cache_path)
    return areas.business_area_tags(_read_facts(spark, log_path), _read(spark, new_cache_path))


def profile_by_id_list(spark: SparkSession, log_path: str, dictionary_path: str, stopwords_path: str,
                       cache_path: str, responses_path: str, work_dir: str, table_path: str) -> None:
    """Profiles keyed by whole identifier lists: one row per list and tag in ``work_dir``/profiles, then a tag map per list."""
    cache = f"{work_dir}/area_cache"
    refresh_area_cache(spark, log_path, cache_path, responses_path, cache)
    tagged = profiles.id_list_tags(
        _read_facts(spark, log_path), app_dictionary(_read(spark, dictionary_path)),
        stopword_set(_read(spark, stopwords_path)), _read(spark, cache),
    )
    writers.write_new_parquet(profiles.sum_tags(tagged, "ids"), f"{work_dir}/profiles")
    writers.write_new_parquet(profiles.profile_store(_read(spark, f"{work_dir}/profiles"), "ids"), table_path)


def unified_profiles(spark: SparkSession, log_path: str, dictionary_path: str, stopwords_path: str,
                     cache_path: str, responses_path: str, work_dir: str, table_path: str) -> DataFrame:
    """The cross-device profile job: components, merged tags, stored maps; returns a preview.

    ``work_dir`` receives the refreshed cache and the stored source of everything else: ``components`` with one row per
    identifier and ``profiles`` with one row per person and tag. ``table_path`` holds the same profiles as a map per
    person, built from the latter, for readers that look up single persons.
    """
    log = _read_facts(spark, log_path)
    cache = f"{work_dir}/area_cache"
    labels = f"{work_dir}/components"
    refresh_area_cache(spark, log_path, cache_path, responses_path, cache)
    writers.write_new_parquet(identity.identity_components(spark, log), labels)
    tagged = profiles.id_list_tags(
        log, app_dictionary(_read(spark, dictionary_path)), stopword_set(_read(spark, stopwords_path)),
        _read(spark, cache),
    )
    writers.write_new_parquet(profiles.unified_profiles(tagged, _read(spark, labels)), f"{work_dir}/profiles")
    merged = _read(spark, f"{work_dir}/profiles")
    writers.write_new_parquet(profiles.profile_store(merged, "component"), table_path)
    return profiles.preview_profiles(merged)


def component_lists(spark: SparkSession, labels_path: str, out_path: str) -> None:
    """The stored component labels, one row per identifier, as a sorted member list per component."""
    writers.write_new_parquet(identity.component_members(_read(spark, labels_path)), out_path)


# ---------------------------------------------------------------- geocoding responses


def quarantine_geocode_responses(spark: SparkSession, responses_path: str, quarantine_path: str) -> None:
    writers.write_new_parquet(poi.invalid_responses(parse_responses(_read_facts(spark, responses_path))), quarantine_path)


def poi_area_counts(spark: SparkSession, responses_path: str) -> DataFrame:
    return poi.poi_area_counts(parse_responses(_read_facts(spark, responses_path)))


def poi_type_counts(spark: SparkSession, responses_path: str, descending: bool = False) -> DataFrame:
    return poi.poi_type_counts(parse_responses(_read_facts(spark, responses_path)), descending)


def poi_type_lists(spark: SparkSession, responses_path: str) -> DataFrame:
    return poi.poi_type_lists(parse_responses(_read_facts(spark, responses_path)))


# ---------------------------------------------------------------- merged persons


def export_audience(spark: SparkSession, store_path: str, labels_path: str, tags: tuple[str, ...], out_path: str) -> None:
    """Device identifiers of the stored persons with all ``tags``, written as Parquet files to a new path.

    ``store_path`` holds a row per person and tag, or a map per person.
    """
    merged = _read(spark, store_path)
    if "tags" in merged.columns:
        merged = merged.select("component", F.explode("tags").alias("tag", "weight"))
    writers.write_new_parquet(profiles.audience(merged, _read(spark, labels_path), tags), out_path)


def audit_label_changes(spark: SparkSession, labels_path: str, new_log_path: str, day: str, destination: str) -> None:
    """Append the stored components that ``day``'s events merge to an audit table."""
    changes = label_changes(spark, _read(spark, labels_path), _read(spark, new_log_path))
    writers.append_report(changes.select(F.lit(day).alias("day"), "*"), destination)


def credited_clicks_report(spark: SparkSession, log_path: str, labels_path: str, destination: str) -> None:
    """Append the number of credited clicks per ad order to a report table; ``labels_path`` holds the persons' labels."""
    attributed = journeys.click_attribution(_read_facts(spark, log_path), _read(spark, labels_path))
    writers.append_report(journeys.credited_clicks(attributed), destination)


def store_daily_reach(events: DataFrame, store_path: str) -> None:
    """Add the daily sketches of new events to the store. Earlier days are not read; late events bring sketches of their own."""
    reach.daily_reach(events).write.mode("append").parquet(store_path)


def learn_click_rates(events: DataFrame, before: str | None, model_path: str) -> None:
    """Learn how likely clicks are from the days before ``before`` and store the rates for scoring."""
    writers.write_new_parquet(click_rates.click_rates(events, before), model_path)


# ---------------------------------------------------------------- stored profile state


def store_profile_state(spark: SparkSession, log: DataFrame, dictionary: DataFrame, stopwords: DataFrame,
                        cache: DataFrame, geocode_areas: DataFrame, state_dir: str) -> None:
    """Write the tables that daily updates start from, below the new folder ``state_dir``.

    ``area_cache`` is the refreshed cache, ``components`` labels every identifier and ``profiles``
    has one row per person and tag.
    """
    writers.write_new_parquet(areas.refresh_area_cache(log, cache, geocode_areas), f"{state_dir}/area_cache")
    writers.write_new_parquet(identity.identity_components(spark, log), f"{state_dir}/components")
    tagged = profiles.id_list_tags(log, dictionary, stopwords, _read(spark, f"{state_dir}/area_cache"))
    merged = profiles.unified_profiles(tagged, _read(spark, f"{state_dir}/components"))
    writers.write_new_parquet(merged, f"{state_dir}/profiles")


def update_profile_state(spark: SparkSession, state_dir: str, new_log: DataFrame, dictionary: DataFrame,
                         stopwords: DataFrame, geocode_areas: DataFrame, new_state_dir: str) -> None:
    """Fold new events into the tables of ``state_dir`` and write the next version to ``new_state_dir``.

    Beside the tables of :func:`store_profile_state` the new folder holds ``changes``, the profile rows
    that differ from the old version. The old tables stay as they are.
    """
    refreshed = areas.refresh_area_cache(new_log, _read(spark, f"{state_dir}/area_cache"), geocode_areas)
    writers.write_new_parquet(refreshed, f"{new_state_dir}/area_cache")
    tagged = profiles.id_list_tags(new_log, dictionary, stopwords, _read(spark, f"{new_state_dir}/area_cache"))
    labels, merged, changes = merge_increment(
        spark, _read(spark, f"{state_dir}/components"), _read(spark, f"{state_dir}/profiles"), tagged)
    for name, table in (("components", labels), ("profiles", merged), ("changes", changes)):
        writers.write_new_parquet(table, f"{new_state_dir}/{name}")
