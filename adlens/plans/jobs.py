"""Batch jobs: each reads its inputs from paths, runs one operator plan and writes its output.

These are the units a scheduler runs. Inputs that are line files may be
plain (or compressed) text, or a Parquet table with a ``value`` column;
``.parquet`` paths are read as the latter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import geo, identity, lookup, reach, reports, tagging
from adlens.operators.graph import component_members
from adlens.schema import APP_LOOKUP_SCHEMA, DISTRICT_LOOKUP_SCHEMA
from adlens.sinks import writers
from adlens.sources import dictionaries, log as logsrc

SQL_CONF_PREFIX = "spark.adlens.sql."


def _line_format(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "parquet" if path.rstrip("/").endswith(".parquet") else "text"


def read_line_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Lines as a ``value`` column, from text files or a Parquet table."""
    if _line_format(path, fmt) == "parquet":
        return spark.read.parquet(path).select("value")
    return logsrc.read_raw_log(spark, path)


def read_lines_ordered(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Lines with their stored order, for dictionaries where the last listing wins."""
    return dictionaries.read_lines(spark, path, _line_format(path, fmt))


def sql_settings(spark: SparkSession, **overrides) -> dict:
    """SQL sink settings from the session configuration (``spark.adlens.sql.*``)."""
    keys = ("url", "table", "user", "password", "driver", "path")
    found = {k: spark.conf.get(SQL_CONF_PREFIX + k, None) for k in keys}
    found.update({k: v for k, v in overrides.items() if v is not None})
    return {k: v for k, v in found.items() if v is not None}


# Ingest -------------------------------------------------------------------------


def ingest_job(
    spark: SparkSession, input_path: str, codec: str, output_path: str, partitioned: bool = False
) -> None:
    """Raw log lines to typed Parquet, optionally partitioned by province and city."""
    typed = logsrc.ingest_raw_log(read_line_table(spark, input_path))
    if partitioned:
        writers.write_partitioned(typed, output_path, codec)
    else:
        writers.write_parquet(typed, output_path, codec)


# Reports ------------------------------------------------------------------------


def area_report_job(
    spark: SparkSession, input_path: str, settings: dict | None = None, mode: str = "errorifexists", raw: bool = False
) -> str:
    """Independent area report into the configured SQL table.

    ``mode`` says what happens if the table exists: fail, ``append`` (areas of both
    reports then have a row each) or ``overwrite``. ``raw`` input is raw log lines.
    """
    log = logsrc.ingest_raw_log(read_line_table(spark, input_path)) if raw else logsrc.read_log_parquet(spark, input_path)
    report = reports.area_report(log)
    return writers.write_sql_table(report, settings or sql_settings(spark), mode)


def area_counts_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Rows per province and city as one JSON-lines file, replacing earlier output."""
    log = logsrc.read_log_parquet(spark, input_path)
    writers.write_json(reports.area_counts(log), output_path, single_file=True, mode="overwrite")


def area_report_text_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Exclusive-mode area report straight from raw lines, as comma-joined text."""
    typed = logsrc.ingest_raw_log(read_line_table(spark, input_path))
    writers.write_report_text(
        reports.area_report(typed, mode="exclusive"), output_path, reports.AREA_KEYS
    )


def app_report_job(spark: SparkSession, log_path: str, dict_path: str, output_path: str) -> None:
    """Exclusive-mode report per app name from raw lines, names filled from the dictionary."""
    typed = logsrc.ingest_raw_log(read_line_table(spark, log_path))
    apps = dictionaries.parse_app_dict(read_lines_ordered(spark, dict_path))
    writers.write_report_text(lookup.app_report(typed, apps, "exclusive"), output_path, ["appname"])


def app_report_by_id_job(spark: SparkSession, log_path: str, dict_path: str, output_path: str) -> None:
    """Exclusive-mode report per app id from raw lines, as text: id, name, then the metrics."""
    typed = logsrc.ingest_raw_log(read_line_table(spark, log_path))
    apps = dictionaries.parse_app_dict(read_lines_ordered(spark, dict_path))
    writers.write_report_text(lookup.app_report_by_id(typed, apps), output_path, ["appid", "appname"])


def dimension_report_job(spark: SparkSession, input_path: str, output_path: str, dims: list[str] | None = None) -> None:
    """Exclusive-mode report over any log columns from raw lines, as text."""
    dims = list(dims or reports.DEFAULT_DIMENSIONS)
    typed = logsrc.ingest_raw_log(read_line_table(spark, input_path))
    writers.write_report_text(reports.dimension_report(typed, dims, "exclusive"), output_path, dims)


def raw_log_quality_job(spark: SparkSession, input_path: str, quarantine_path: str) -> DataFrame:
    """Write the lines that ingest drops to ``quarantine_path`` and report on the columns of the rest."""
    lines = read_line_table(spark, input_path)
    logsrc.short_lines(lines).write.text(quarantine_path)
    return logsrc.field_quality(logsrc.split_log(lines))


def publish_app_dict_job(
    spark: SparkSession, dict_path: str, output_path: str, current_path: str | None = None
) -> None:
    """Publish the app dictionary as a keyed lookup at a new location; the current one is untouched."""
    updates = dictionaries.parse_app_dict(read_lines_ordered(spark, dict_path))
    current = (
        spark.read.schema(APP_LOOKUP_SCHEMA).parquet(current_path)
        if current_path
        else spark.createDataFrame([], APP_LOOKUP_SCHEMA)
    )
    writers.write_parquet(lookup.upsert_lookup(current, updates, "appid"), output_path)


def app_report_stored_dict_job(
    spark: SparkSession, log_path: str, lookup_path: str, output_path: str
) -> None:
    """Exclusive-mode report per app name using the published lookup; misses form a NULL group."""
    typed = logsrc.ingest_raw_log(read_line_table(spark, log_path))
    apps = spark.read.schema(APP_LOOKUP_SCHEMA).parquet(lookup_path)
    report = lookup.app_report(typed, apps, "exclusive", default=None)
    writers.write_report_text(report, output_path, ["appname"])


# Districts ----------------------------------------------------------------------


def build_district_dict_job(
    spark: SparkSession, log_path: str, responses_path: str, current_path: str, output_path: str
) -> None:
    """Upsert the log's geocoded districts into the published lookup, written to a new location."""
    log = logsrc.read_log_parquet(spark, log_path)
    responses = spark.read.parquet(responses_path)
    current = spark.read.schema(DISTRICT_LOOKUP_SCHEMA).parquet(current_path)
    writers.write_parquet(geo.build_district_dict(log, responses, current), output_path)


# Profiles -----------------------------------------------------------------------


def _profile_inputs(spark, log_path, dict_path, stop_path, districts_path=None):
    log = logsrc.read_log_parquet(spark, log_path)
    apps = dictionaries.parse_app_dict(read_lines_ordered(spark, dict_path))
    stop = dictionaries.read_stop_words(read_line_table(spark, stop_path))
    districts = (
        spark.read.schema(DISTRICT_LOOKUP_SCHEMA).parquet(districts_path) if districts_path else None
    )
    return log, apps, stop, districts


def user_profiles_job(
    spark: SparkSession,
    log_path: str,
    dict_path: str,
    stop_path: str,
    districts_path: str,
    day: str,
    output_path: str,
) -> None:
    """Per-user tag profiles exported as one JSON record (user id and tag map) per user."""
    log, apps, stop, districts = _profile_inputs(spark, log_path, dict_path, stop_path, districts_path)
    profiles = tagging.user_profiles(log, apps, stop, districts)
    writers.export_profiles(tagging.profile_maps(profiles), output_path)


def daily_profiles_job(
    spark: SparkSession,
    log_path: str,
    dict_path: str,
    stop_path: str,
    districts_path: str,
    day: str,
    output_path: str,
) -> None:
    """Store one ``tag:weight`` string per user in the partition of ``day``, replacing only that day."""
    log, apps, stop, districts = _profile_inputs(spark, log_path, dict_path, stop_path, districts_path)
    rendered = tagging.render_profiles(tagging.user_profiles(log, apps, stop, districts))
    writers.write_daily_profiles(rendered, output_path, day)


def read_daily_profiles(spark: SparkSession, path: str, day: str) -> DataFrame:
    """The stored profile rows of one day."""
    stored = spark.read.schema("user_id string, tags string, day string").parquet(path)
    return stored.where(F.col("day") == day).select("user_id", "day", "tags")


def unified_profiles_job(
    spark: SparkSession,
    log_path: str,
    dict_path: str,
    stop_path: str,
    day: str,
    output_path: str,
) -> None:
    """Profiles merged across linked device ids, one JSON record per group."""
    log, apps, stop, _ = _profile_inputs(spark, log_path, dict_path, stop_path)
    writers.export_profiles(identity.unified_profiles(log, apps, stop), output_path)


def identity_groups_job(spark: SparkSession, log_path: str, output_path: str) -> None:
    """Store the groups of linked device ids of a first log batch."""
    writers.write_parquet(identity.identity_components(logsrc.read_log_parquet(spark, log_path)), output_path)


def update_identity_groups_job(spark: SparkSession, lines_path: str, stored_path: str, output_path: str) -> None:
    """Fold a batch of raw lines into stored groups, written to a new location; the stored ones stay as they are."""
    batch = logsrc.ingest_raw_log(read_line_table(spark, lines_path))
    stored = spark.read.schema("user_id string, component string").parquet(stored_path)
    writers.write_parquet(identity.update_identity_groups(stored, batch), output_path)


def reach_summaries_job(spark: SparkSession, log_path: str, output_path: str) -> None:
    """Store a summary of the distinct devices of each area and day."""
    writers.write_parquet(reach.daily_reach_summaries(logsrc.read_log_parquet(spark, log_path)), output_path)


def merge_identity_records_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Merged identity records, one JSON record per group of connected names."""
    lines = read_line_table(spark, input_path)
    writers.export_profiles(identity.merge_identity_records(lines), output_path)


def component_members_job(
    spark: SparkSession, vertices_path: str, edges_path: str, output_path: str
) -> None:
    """Members of every connected component of a vertex and edge table pair, as JSON."""
    members = spark.read.parquet(vertices_path)
    links = spark.read.parquet(edges_path)
    writers.export_profiles(component_members(members, links), output_path)
