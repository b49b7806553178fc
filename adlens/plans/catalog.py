"""Named queries over a folder of tables.

Each function takes a session and a folder holding the platform's tables as
``<name>.parquet`` (``ad_log``, ``ad_log_text``, ``app_dict``, ``stop_words``,
``geo_responses``, ``district_dict``, ``identity_records``, ``members`` and
``member_links``) and returns the query's result as a DataFrame. Queries
whose job writes an output (a SQL table, JSON, text, a partitioned profile
store or a streaming sink) run the job into a fresh folder under the
session's work folder and return what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import user_ids
from adlens.operators import attribution, audiences, geo, identity, lookup, nearest, reach, reports, tagging
from adlens.operators.graph import component_members as _component_members
from adlens.operators.graph import connected_components as _connected_components
from adlens.plans import jobs
from adlens.schema import APP_LOOKUP_SCHEMA, DISTRICT_LOOKUP_SCHEMA, LOG_SCHEMA, METRICS
from adlens.session import ensure_checkpoint_dir, fresh_path, fresh_table
from adlens.sinks import writers
from adlens.sources import dictionaries
from adlens.sources import log as logsrc
from adlens.streaming import attribution as attribution_stream
from adlens.streaming import reports as streams

# The day label used when a profile query is run without one.
DEFAULT_DAY = "2026-03-08"

# Example audience rules for custom tagging: a tag and the condition that earns it.
DEFAULT_CUSTOM_RULES = [
    ("RTB_WON", "iswin = 1 AND isbilling = 1"),
    ("VIDEO_MEDIA", "mediatype = 2"),
    ("TABLET", "devicetype = 2"),
    ("NIGHT_OWL", "substr(requestdate, 12, 2) IN ('00', '01', '02', '03', '04')"),
]

# The audience exported when no rule is given: Android devices on Wi-Fi, without those also seen with iOS.
DEFAULT_AUDIENCE = {"all_of": ["D000100001", "D000300001"], "none_of": ["D000100002"]}

# The condition counted when none is given: effective clicks.
DEFAULT_CONDITION = "requestmode = 3 AND iseffective = 1"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logsrc.read_log_parquet(spark, table_path(data_dir, "ad_log"))


def ad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "ad_log_text")).select("value")


def app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionaries.parse_app_dict(
        dictionaries.read_lines(spark, table_path(data_dir, "app_dict"), "parquet")
    )


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionaries.read_stop_words(spark.read.parquet(table_path(data_dir, "stop_words")))


def district_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DISTRICT_LOOKUP_SCHEMA).parquet(table_path(data_dir, "district_dict"))


def _profile_inputs(spark, data_dir):
    return (
        ad_log(spark, data_dir),
        app_dict(spark, data_dir),
        stop_words(spark, data_dir),
        district_dict(spark, data_dir),
    )


# Reports ------------------------------------------------------------------------


def media_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent metrics per media type (long-tail, video, independent)."""
    return reports.dimension_report(ad_log(spark, data_dir), ["mediatype"])


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent metrics per ad platform channel."""
    return reports.dimension_report(ad_log(spark, data_dir), ["adplatformproviderid"])


def os_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent metrics per operating-system code (Android, iOS, Windows Phone, other)."""
    return reports.dimension_report(ad_log(spark, data_dir), ["client"])


def network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent metrics per network type name, compared exactly."""
    return reports.dimension_report(ad_log(spark, data_dir), ["networkmannername"])


def carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent metrics per mobile carrier name, compared exactly."""
    return reports.dimension_report(ad_log(spark, data_dir), ["ispname"])


def device_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent metrics per device type (phone, tablet)."""
    return reports.dimension_report(ad_log(spark, data_dir), ["devicetype"])


def ad_slot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine independent metrics per ad slot type (banner, interstitial, full screen)."""
    return reports.dimension_report(ad_log(spark, data_dir), ["adspacetype"])


def dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics by media type, channel, OS and network together."""
    return reports.dimension_report(ad_log(spark, data_dir))


def app_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.app_area_report(ad_log(spark, data_dir), app_dict(spark, data_dir))


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_report(ad_log(spark, data_dir))


def district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.district_report(ad_log(spark, data_dir), district_dict(spark, data_dir))


def _report_table(spark: SparkSession) -> dict:
    """Settings of the SQL table that reports go to: the configured one, or a new one."""
    configured = spark.conf.get("spark.adlens.sql.table", None)
    settings = jobs.sql_settings(spark, table=configured or fresh_table("area_report"))
    if not settings.get("url") and not settings.get("path"):
        settings["path"] = fresh_path(spark, "area_report_table")
    return settings


def area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the area report job into a new SQL table and read the table back."""
    settings = _report_table(spark)
    return _read_report_table(spark, settings, jobs.area_report_job(spark, table_path(data_dir, "ad_log"), settings))


def append_area_report(spark: SparkSession, data_dir: str, mode: str = "append") -> DataFrame:
    """Add the area report of a new log batch to the SQL table with an earlier batch's report, or replace it."""
    settings = _report_table(spark)
    jobs.area_report_job(spark, table_path(data_dir, "ad_log_text"), settings, "overwrite", raw=True)
    return _read_report_table(spark, settings, jobs.area_report_job(spark, table_path(data_dir, "ad_log"), settings, mode))


def _read_report_table(spark: SparkSession, settings: dict, table: str) -> DataFrame:
    if settings.get("url"):
        props = {k: v for k, v in settings.items() if k in ("user", "password", "driver")}
        return spark.read.jdbc(settings["url"], table, properties=props)
    return spark.table(table)


def area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "area_counts")
    jobs.area_counts_job(spark, table_path(data_dir, "ad_log"), out)
    return spark.read.schema("provincename string, cityname string, ct bigint").json(out)


def area_report_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "area_report_exclusive")
    jobs.area_report_text_job(spark, table_path(data_dir, "ad_log_text"), out)
    return writers.read_report_text(spark, out, reports.AREA_KEYS)


def app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "app_report")
    jobs.app_report_job(
        spark, table_path(data_dir, "ad_log_text"), table_path(data_dir, "app_dict"), out
    )
    return writers.read_report_text(spark, out, ["appname"])


def publish_app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "app_lookup")
    jobs.publish_app_dict_job(spark, table_path(data_dir, "app_dict"), out)
    return spark.read.schema(APP_LOOKUP_SCHEMA).parquet(out)


def app_report_stored_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup_path = fresh_path(spark, "app_lookup")
    jobs.publish_app_dict_job(spark, table_path(data_dir, "app_dict"), lookup_path)
    out = fresh_path(spark, "app_report_stored_dict")
    jobs.app_report_stored_dict_job(spark, table_path(data_dir, "ad_log_text"), lookup_path, out)
    return writers.read_report_text(spark, out, ["appname"])


def territory_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.territory_metric_report(ad_log(spark, data_dir))


def sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from adlens.operators.sql_functions import sql_area_report

    logsrc.read_log_parquet(spark, table_path(data_dir, "ad_log"), view="ad_log")
    return sql_area_report(spark, "ad_log")


def area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_rates(reports.area_report(ad_log(spark, data_dir)))


def filtered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metric_counts(ad_log(spark, data_dir), DEFAULT_CONDITION)


def pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bid_win_pairs(ad_log(spark, data_dir))


def row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.row_metrics(ad_log(spark, data_dir))


# Ingest and dictionaries --------------------------------------------------------


def split_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logsrc.split_log(ad_log_lines(spark, data_dir))


def parse_app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_dict(spark, data_dir)


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_words(spark, data_dir)


def distinct_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_app_names(ad_log(spark, data_dir))


def resolve_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.resolve_app_names(ad_log(spark, data_dir), app_dict(spark, data_dir))


# Location -----------------------------------------------------------------------


def assign_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.assign_geohash(ad_log(spark, data_dir))


def extract_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.extract_districts(spark.read.parquet(table_path(data_dir, "geo_responses")))


def distinct_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.distinct_coordinates(ad_log(spark, data_dir))


def build_district_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "district_lookup")
    jobs.build_district_dict_job(
        spark,
        table_path(data_dir, "ad_log"),
        table_path(data_dir, "geo_responses"),
        table_path(data_dir, "district_dict"),
        out,
    )
    return spark.read.schema(DISTRICT_LOOKUP_SCHEMA).parquet(out)


def join_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = lookup.join_districts(ad_log(spark, data_dir), district_dict(spark, data_dir))
    return joined.select("sessionid", "requestmode", "lat", "long", "geohash", "business")


# Tags and profiles --------------------------------------------------------------


def _tags_of(spark: SparkSession, data_dir: str, tagger: str) -> DataFrame:
    log, apps, stop, districts = _profile_inputs(spark, data_dir)
    return tagging.tag_rows(log, apps, stop, districts, (tagger,))


def tag_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its ad slot type code and name."""
    return _tags_of(spark, data_dir, "ad_slot")


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its ad platform channel."""
    return _tags_of(spark, data_dir, "channel")


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its app name, from the row or the app dictionary."""
    return _tags_of(spark, data_dir, "app")


def tag_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its operating system."""
    return _tags_of(spark, data_dir, "os")


def tag_device_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its device model name."""
    return _tags_of(spark, data_dir, "device_model")


def tag_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its network type."""
    return _tags_of(spark, data_dir, "network")


def tag_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its mobile carrier."""
    return _tags_of(spark, data_dir, "carrier")


def tag_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its province and city."""
    return _tags_of(spark, data_dir, "area")


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its keywords of three to eight characters that are not stop words."""
    return _tags_of(spark, data_dir, "keywords")


def tag_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its business districts of its geohash cell."""
    return _tags_of(spark, data_dir, "districts")


def tag_secondary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags each log row with its device ids after its primary id, with weight 0."""
    return _tags_of(spark, data_dir, "secondary_ids")


def tag_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.tag_log(*_profile_inputs(spark, data_dir))


def custom_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.custom_tags(*_profile_inputs(spark, data_dir), DEFAULT_CUSTOM_RULES)


def merge_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.merge_tag_weights(tagging.tag_log(*_profile_inputs(spark, data_dir)), "sessionid")


def extract_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = user_ids()
    return ad_log(spark, data_dir).select(
        "sessionid", "requestmode", ids.alias("user_ids"), F.get(ids, 0).alias("primary_id")
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.user_profiles(*_profile_inputs(spark, data_dir))


def daily_profiles(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    out = fresh_path(spark, "daily_profiles")
    jobs.daily_profiles_job(
        spark,
        table_path(data_dir, "ad_log"),
        table_path(data_dir, "app_dict"),
        table_path(data_dir, "stop_words"),
        table_path(data_dir, "district_dict"),
        day,
        out,
    )
    return jobs.read_daily_profiles(spark, out, day)


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.tag_audience_sizes(user_profiles(spark, data_dir))


def approx_reach_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.approx_reach_by_area(ad_log(spark, data_dir))


def approx_reach_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.approx_reach_by_app(ad_log(spark, data_dir), app_dict(spark, data_dir))


def approx_reach_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.approx_reach_by_tag(*_profile_inputs(spark, data_dir))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score everyone who has not clicked an ad by how much their profile resembles that of those who have."""
    return audiences.lookalike_audience(*_profile_inputs(spark, data_dir))


def export_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """All device ids of the users whose profile matches a tag rule, for ad delivery."""
    return audiences.export_audience(*_profile_inputs(spark, data_dir), **DEFAULT_AUDIENCE)


def rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily reach summaries, and report from them each area's reach per day and in the week up to it."""
    out = fresh_path(spark, "reach_summaries")
    jobs.reach_summaries_job(spark, table_path(data_dir, "ad_log"), out)
    return reach.rolling_reach(spark.read.parquet(out))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each ad click to the latest impression before it in the same session."""
    return attribution.click_attribution(ad_log(spark, data_dir))


# Graphs and identities ----------------------------------------------------------


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    members = spark.read.parquet(table_path(data_dir, "members"))
    links = spark.read.parquet(table_path(data_dir, "member_links"))
    return _connected_components(links, members)


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    members = spark.read.parquet(table_path(data_dir, "members"))
    links = spark.read.parquet(table_path(data_dir, "member_links"))
    return _component_members(members, links)


def parse_identity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionaries.parse_identity_records(
        spark.read.parquet(table_path(data_dir, "identity_records"))
    )


def merge_identity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.merge_identity_records(
        spark.read.parquet(table_path(data_dir, "identity_records"))
    )


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_edges(ad_log(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_components(ad_log(spark, data_dir))


def update_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the device groups of the log, fold a batch of raw lines into them and read the new groups."""
    stored, out = fresh_path(spark, "identity_groups"), fresh_path(spark, "identity_groups")
    jobs.identity_groups_job(spark, table_path(data_dir, "ad_log"), stored)
    jobs.update_identity_groups_job(spark, table_path(data_dir, "ad_log_text"), stored, out)
    return spark.read.schema("user_id string, component string, previous string").parquet(out)


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_component_sizes(ad_log(spark, data_dir))


def label_log_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.label_log_components(ad_log(spark, data_dir))


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.unified_profiles(
        ad_log(spark, data_dir), app_dict(spark, data_dir), stop_words(spark, data_dir)
    )


def unified_profile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles merged across linked device ids, one row per group and tag."""
    return identity.unified_profile_tags(ad_log(spark, data_dir), app_dict(spark, data_dir), stop_words(spark, data_dir))


def app_report_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report per app id into text and read it back."""
    out = fresh_path(spark, "app_report_by_id")
    jobs.app_report_by_id_job(spark, table_path(data_dir, "ad_log_text"), table_path(data_dir, "app_dict"), out)
    return writers.read_report_text(spark, out, ["appid", "appname"])


def dimension_report_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exclusive report by media type, channel, OS and network into text and read it back."""
    out = fresh_path(spark, "dimension_report_exclusive")
    jobs.dimension_report_job(spark, table_path(data_dir, "ad_log_text"), out)
    report = writers.read_report_text(spark, out, reports.DEFAULT_DIMENSIONS)
    return report.withColumns({c: F.col(c).cast("int") for c in reports.DEFAULT_DIMENSIONS[:3]})


def csv_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn raw log lines into CSV and read the typed log from there."""
    out = fresh_path(spark, "log_csv")
    writers.write_csv(ingest_raw_log(spark, data_dir), out)
    return logsrc.read_log_csv(spark, out, **writers.CSV_OPTIONS)


def json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as JSON lines and read the typed log from there."""
    out = fresh_path(spark, "log_json")
    writers.write_json(ad_log(spark, data_dir), out, codec="lz4")
    return logsrc.read_log_json(spark, out, LOG_SCHEMA)


def area_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine metrics and distinct devices per city, per province and in total."""
    return reports.area_subtotals(ad_log(spark, data_dir))


def win_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What won auctions cost per channel at the low end, in the middle and at the high end."""
    return reports.win_price_quantiles(ad_log(spark, data_dir))


def bill_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each advertiser owes per day, over the typed log and a batch of raw lines."""
    return reports.advertiser_bills(ad_log(spark, data_dir), ingest_raw_log(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the devices first seen on a day come back on each later day."""
    return reports.device_retention(ad_log(spark, data_dir))


def nearest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest known business district of every place in the log."""
    return nearest.nearest_district(ad_log(spark, data_dir), district_dict(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions from request through impression to click, per area of the request."""
    return reports.session_funnel(ad_log(spark, data_dir))


def frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices of each channel saw ads once, twice and so on."""
    return reports.frequency_report(ad_log(spark, data_dir))


def raw_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine short raw lines and count empty and malformed fields of the others."""
    return jobs.raw_log_quality_job(spark, table_path(data_dir, "ad_log_text"), fresh_path(spark, "quarantine"))


# Streams ------------------------------------------------------------------------


def _stream_dirs(spark, label):
    ensure_checkpoint_dir(spark)
    return fresh_path(spark, label + "_out"), fresh_path(spark, label + "_checkpoint")


def _stream_path(data_dir: str, table: str) -> str:
    """A pattern that a stream reads alike whether the table is one file or a folder of them."""
    return f"{data_dir}/{{{table}}}.parquet"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_area_report")
    _finish(streams.run_area_report(spark, _stream_path(data_dir, "ad_log"), out, ckpt))
    return streams.read_latest(spark, out, reports.AREA_KEYS, METRICS)


def stream_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_hourly_report")
    _finish(streams.run_hourly_report(spark, _stream_path(data_dir, "ad_log"), out, ckpt))
    return streams.read_latest(spark, out, ["day", "hour"], METRICS)


def stream_app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_app_report")
    apps = app_dict(spark, data_dir)
    _finish(streams.run_app_report(spark, _stream_path(data_dir, "ad_log_text"), apps, out, ckpt))
    return streams.read_latest(spark, out, ["appname"], METRICS)


def stream_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit ad clicks while log rows arrive, correcting credits when an impression arrives late."""
    out, ckpt = _stream_dirs(spark, "stream_click_attribution")
    _finish(attribution_stream.run_click_attribution(spark, _stream_path(data_dir, "ad_log"), out, ckpt))
    return attribution_stream.read_click_attribution(spark, out)


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_user_profiles")
    _, apps, stop, districts = _profile_inputs(spark, data_dir)
    _finish(streams.run_user_profiles(spark, _stream_path(data_dir, "ad_log"), apps, stop, districts, out, ckpt))
    return streams.read_latest(spark, out, ["user_id", "tag"], ["weight"])


# Ingest -------------------------------------------------------------------------


def ingest_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines typed into the 85-column log (lines of at least 85 fields)."""
    return logsrc.ingest_raw_log(ad_log_lines(spark, data_dir))


def split_log_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines split with trailing empty fields dropped; only lines of exactly 85 fields."""
    return logsrc.split_log_strict(ad_log_lines(spark, data_dir))


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with blank and NULL-spelled strings as NULL and parsed request and callback times."""
    return logsrc.clean_log(ad_log(spark, data_dir))


def ingest_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into Parquet partitioned by province and city, and read it back."""
    out = fresh_path(spark, "ingest_partitioned")
    jobs.ingest_job(spark, table_path(data_dir, "ad_log_text"), "zstd", out, partitioned=True)
    return logsrc.read_log_parquet(spark, out, partition_columns=("provincename", "cityname"))
