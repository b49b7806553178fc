"""Dictionary lookups as joins: app names, districts and stop words.

Dictionaries are joined, never collected: each one is first reduced to at
most one row per key, so a left join cannot multiply log rows. Spark
broadcasts the dictionary side when its measured size is under the broadcast
threshold and falls back to a shuffled join (with adaptive skew splitting for
hot keys such as a dominant app id) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.common import non_empty, text
from adlens.functions.geo import in_service_box, with_box_geohash, with_geohash
from adlens.functions.ids import has_user_id
from adlens.functions.metrics import metric_aggregates

# Name given to an app that has neither its own name nor a dictionary entry ("unknown").
UNKNOWN_APP = "未知"


def filter_has_app(log: DataFrame) -> DataFrame:
    """Rows whose appid or appname is non-empty."""
    return log.where(non_empty("appid") | non_empty("appname"))


def filter_has_user_id(log: DataFrame) -> DataFrame:
    """Rows where any of the fifteen device-id columns is non-empty."""
    return log.where(has_user_id())


def filter_geo_box(log: DataFrame, box=None) -> DataFrame:
    """Rows whose coordinates parse as numbers strictly inside the service box."""
    return log.where(in_service_box("lat", "long", box))


def with_app_name(
    log: DataFrame, apps: DataFrame, default: str | None = UNKNOWN_APP, out: str = "resolved_name"
) -> DataFrame:
    """Add ``out``: the row's own app name if non-empty, else the dictionary name, else ``default``.

    ``apps`` must hold one row per ``appid`` (as :func:`parse_app_dict` gives).
    The log's NULL appid reads as '', which is an ordinary dictionary key.
    """
    lookup = apps.select(F.col("appid").alias("_app_key"), F.col("appname").alias("_dict_name"))
    joined = log.join(lookup, text("appid") == F.col("_app_key"), "left")
    own = F.when(non_empty("appname"), F.col("appname"))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return joined.withColumn(out, F.coalesce(own, F.col("_dict_name"), fallback)).drop(
        "_app_key", "_dict_name"
    )


def resolve_app_names(
    log: DataFrame, apps: DataFrame, default: str | None = UNKNOWN_APP
) -> DataFrame:
    """Rows naming an app, each with its resolved name; one output row per input row."""
    return with_app_name(filter_has_app(log), apps, default).select(
        "sessionid", "requestmode", "appid", "resolved_name"
    )


def app_report_by_id(log: DataFrame, apps: DataFrame, mode: str = "exclusive") -> DataFrame:
    """The nine metrics per app id, with one of the names its rows resolve to; ids sharing a name stay apart."""
    named = with_app_name(filter_has_app(log), apps, out="_resolved")
    return named.groupBy(text("appid").alias("appid")).agg(F.min("_resolved").alias("appname"), *metric_aggregates(mode))


def app_report(
    log: DataFrame, apps: DataFrame, mode: str = "exclusive", default: str | None = UNKNOWN_APP
) -> DataFrame:
    """The nine metrics per resolved app name; ids sharing a name merge.

    With ``default=None`` an unresolved id gets a NULL name, which forms one group.
    """
    named = with_app_name(filter_has_app(log), apps, default, out="_resolved")
    return named.groupBy(F.col("_resolved").alias("appname")).agg(*metric_aggregates(mode))


def upsert_lookup(current: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """A new lookup: every update, plus each current row whose key the updates do not hold.

    One full outer join on the key, so each input is read once; an updated
    key takes the update's values, even NULL ones.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in current.columns if c not in keys]
    fresh = updates.select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in values], F.lit(True).alias("_updated")
    )
    joined = current.join(fresh, keys, "full_outer")
    updated = F.coalesce(F.col("_updated"), F.lit(False))
    return joined.select(
        *keys, *[F.when(updated, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in values]
    )


def remove_stop_words(tokens: DataFrame, stop: DataFrame, word: str = "word") -> DataFrame:
    """Drop token rows whose ``word`` equals a stop word (exact, case-sensitive)."""
    return tokens.join(stop.select(F.col("word").alias(word)), word, "left_anti")


def join_districts(log: DataFrame, districts: DataFrame) -> DataFrame:
    """Attach ``geohash`` (NULL for unusable coordinates) and its district ``business``; all rows kept.

    ``districts`` must hold one row per geohash.
    """
    cells = with_geohash(log, "geohash")
    lookup = districts.select(F.col("geohash").alias("_cell"), "business")
    return cells.join(lookup, F.col("geohash") == F.col("_cell"), "left").drop("_cell")


def with_box_districts(log: DataFrame, districts: DataFrame, out: str = "_business") -> DataFrame:
    """Add the district string of each in-box row's geohash cell (NULL otherwise)."""
    lookup = districts.select(F.col("geohash").alias("_cell"), F.col("business").alias(out))
    cells = with_box_geohash(log, "_row_cell")
    return cells.join(lookup, F.col("_row_cell") == F.col("_cell"), "left").drop("_cell", "_row_cell")


def app_area_report(log: DataFrame, apps: DataFrame, mode: str = "independent") -> DataFrame:
    """The nine metrics per resolved app name, province and city."""
    named = with_app_name(filter_has_app(log), apps, out="_resolved")
    keyed = named.drop("appname").withColumnRenamed("_resolved", "appname")
    keys = [F.col("appname"), text("provincename").alias("provincename"), text("cityname").alias("cityname")]
    return keyed.groupBy(*keys).agg(*metric_aggregates(mode))
