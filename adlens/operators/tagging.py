"""Audience tagging: every tag a log row earns, and the profiles summed from them.

Tags are produced in long form ``(carry..., tag, weight)`` so that profiles
are one ``groupBy(user, tag).sum`` with partial aggregation, instead of
growing per-user maps in reducers.

A row's tags come from two narrow passes over the log, unioned:

* one builds a flat array of every non-keyword tag (slot, channel, app, OS,
  device, network, carrier, area, secondary ids, districts) and explodes it
  with positions; the position tells secondary ids (weight 0) from the rest;
* one explodes the row's distinct keyword candidates, keeps those of the
  right length and removes stop words with an anti-join.

Built-in tag families never share a tag (each has its own prefix), so no
per-row de-duplication across families is needed; only districts and
keywords are de-duplicated within their own family. User rules may name any
tag, so with rules the row's tags are de-duplicated explicitly and a rule
that names a keyword tag keeps a single copy. No step uses a lambda
function or a Python function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.common import normalize_keys
from adlens.functions.ids import has_user_id, primary_user_id, secondary_user_ids, user_ids
from adlens.operators.lookup import (
    filter_has_app,
    remove_stop_words,
    with_app_name,
    with_box_districts,
)

# Every built-in tagger, in the order their tags are listed.
BUILTIN_TAGGERS = (
    "ad_slot", "channel", "app", "os", "device_model", "network", "carrier", "area",
    "keywords", "districts", "secondary_ids",
)
# The taggers merged across linked device ids: no district or secondary-id tags.
UNIFIED_TAGGERS = BUILTIN_TAGGERS[:9]

_ROW_KEY = ("sessionid", "requestmode")

_SIMPLE = {
    "ad_slot": T.ad_slot_tags,
    "channel": T.channel_tags,
    "os": T.os_tags,
    "device_model": T.device_model_tags,
    "network": T.network_tags,
    "carrier": T.carrier_tags,
    "area": T.area_tags,
}


def _check_names(carry) -> list[str]:
    for c in carry:
        if not isinstance(c, str):
            raise TypeError("carry columns must be given by name")
    return list(carry)


def tag_rows(
    log: DataFrame,
    apps: DataFrame | None = None,
    stop: DataFrame | None = None,
    districts: DataFrame | None = None,
    taggers: tuple[str, ...] = BUILTIN_TAGGERS,
    rules: list[tuple[str, Column | str]] | None = None,
    carry: tuple[str, ...] = _ROW_KEY,
) -> DataFrame:
    """Long-form tags ``(carry..., tag, weight)`` of every row of ``log``.

    Each tag appears at most once per row with weight 1, except secondary ids,
    which have weight 0 even when another tagger (or a rule) yields the same
    string.
    """
    unknown = set(taggers) - set(BUILTIN_TAGGERS)
    if unknown:
        raise ValueError(f"unknown taggers: {sorted(unknown)}")
    names = _check_names(carry)
    rules = rules or []
    parts: list[DataFrame] = []

    base = log
    singles: list[Column] = [t for name, fn in _SIMPLE.items() if name in taggers for t in fn()]
    if "app" in taggers:
        if apps is None:
            raise ValueError("the app tagger needs the app dictionary")
        base = with_app_name(base, apps, default=None, out="_app")
        singles += T.app_tags(F.col("_app"))
    multi = None
    if "districts" in taggers:
        if districts is None:
            raise ValueError("the district tagger needs the district dictionary")
        base = with_box_districts(base, districts, out="_business")
        multi = T.district_tags(F.col("_business"))
    secondary = secondary_user_ids() if "secondary_ids" in taggers else []

    if rules:
        parts.append(_tags_with_rules(base, names, singles, multi, secondary, rules))
    elif singles or secondary or multi is not None:
        # Families never share a tag, so one flat array holds each tag once:
        # weight-1 tags, then secondary ids (weight 0), then district tags.
        flat = F.array(*singles, *secondary) if singles or secondary else F.array().cast("array<string>")
        if multi is not None:
            flat = F.concat(flat, multi)
        first_secondary, after_secondary = len(singles), len(singles) + len(secondary)
        exploded = base.select(*names, F.posexplode(flat).alias("_pos", "tag")).where(
            F.col("tag").isNotNull()
        )
        weight = F.when(
            (F.col("_pos") >= first_secondary) & (F.col("_pos") < after_secondary), F.lit(0)
        ).otherwise(F.lit(1))
        parts.append(exploded.select(*names, "tag", weight.cast("bigint").alias("weight")))

    if "keywords" in taggers:
        if stop is None:
            raise ValueError("the keyword tagger needs the stop words")
        fired = [T.compact(T.rule_tags(rules)).alias("_rules")] if rules else []
        words = log.select(*names, *fired, F.explode(T.keyword_candidates()).alias("_word"))
        words = words.where(T.keyword_length_ok(F.col("_word")))
        kept = remove_stop_words(words, stop, word="_word")
        tagged = kept.withColumn("tag", F.concat(F.lit("K"), F.col("_word")))
        if rules:
            tagged = tagged.where(~F.array_contains(F.col("_rules"), F.col("tag")))
        parts.append(tagged.select(*names, "tag", F.lit(1).cast("bigint").alias("weight")))

    if not parts:
        raise ValueError("no tagger selected")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tags_with_rules(base, names, singles, multi, secondary, rules) -> DataFrame:
    """Tags when user rules are present: rule tags may repeat any tag, so de-duplicate per row.

    Weight-1 tags come first in the exploded array and secondary ids after
    them, so the position again gives the weight.
    """
    positive = T.compact(singles + T.rule_tags(rules))
    if multi is not None:
        positive = F.array_distinct(F.concat(positive, multi))
    sec = T.compact(secondary)
    staged = base.select(*names, F.array_except(positive, sec).alias("_one"), sec.alias("_zero"))
    exploded = staged.select(
        *names, F.size("_one").alias("_n"), F.posexplode(F.concat("_one", "_zero")).alias("_pos", "tag")
    )
    weight = F.when(F.col("_pos") < F.col("_n"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return exploded.select(*names, "tag", weight.alias("weight"))


def tag_log(log, apps, stop, districts) -> DataFrame:
    """All built-in tags of every log row, keyed by ``sessionid`` and ``requestmode``."""
    return tag_rows(log, apps, stop, districts, BUILTIN_TAGGERS)


def custom_tags(log, apps, stop, districts, rules) -> DataFrame:
    """Built-in tags plus the tags of user rules ``[(tag, condition), ...]`` that hold for a row."""
    return tag_rows(log, apps, stop, districts, BUILTIN_TAGGERS, rules=rules)


def merge_tag_weights(tags: DataFrame, key: str | list[str] = "sessionid") -> DataFrame:
    """Sum weights per key and tag; tags summing to zero are kept."""
    keys = [key] if isinstance(key, str) else list(key)
    return tags.groupBy(*keys, "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def with_primary_id(log: DataFrame) -> DataFrame:
    """Rows with at least one device id, with their first id as ``user_id``."""
    return log.where(has_user_id()).withColumn("user_id", primary_user_id())


def with_user_ids(log: DataFrame) -> DataFrame:
    """Rows with at least one device id, with all their ids as ``_ids`` and the first as ``user_id``."""
    return with_primary_id(log).withColumn("_ids", user_ids())


def user_profiles(log, apps, stop, districts, taggers=BUILTIN_TAGGERS) -> DataFrame:
    """``(user_id, tag, weight)``: every tag of every row summed per primary device id."""
    keyed = with_primary_id(log)
    tags = tag_rows(keyed, apps, stop, districts, taggers, carry=("user_id",))
    return merge_tag_weights(tags, "user_id")


def render_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One ``tag:weight,...`` string per key, tags in code-point order."""
    item = F.concat(F.col("tag"), F.lit(":"), F.col("weight").cast("string"))
    entries = F.array_sort(F.collect_list(F.struct(F.col("tag"), item.alias("item"))))
    return profiles.groupBy(key).agg(F.array_join(entries["item"], ",").alias("tags"))


def profile_maps(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per key with its tag-to-weight map."""
    return profiles.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("tag", "weight")))).alias("tags")
    )


def tag_audience_sizes(profiles: DataFrame) -> DataFrame:
    """Per tag: users holding it with positive weight, and their total weight."""
    positive = profiles.where(F.col("weight") > 0)
    return positive.groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("bigint").alias("total_weight")
    )


# Relative standard deviation of the distinct-count sketches behind the reach estimates.
REACH_RSD = 0.01


def approx_reach_by_tag(log, apps, stop, districts) -> DataFrame:
    """Distinct users per tag (with positive weight).

    The tag vocabulary is large (every keyword is a tag) and most tags are
    rare, so a distinct-count sketch per tag would hold ~13 KB per tag in
    every task at the precision needed. Counting distinct ``(tag, user)``
    pairs instead needs only a partially aggregated shuffle of the pairs, and
    the figure is exact.
    """
    keyed = with_primary_id(log)
    tags = tag_rows(keyed, apps, stop, districts, BUILTIN_TAGGERS, carry=("user_id",))
    pairs = tags.where(F.col("weight") > 0).select("tag", "user_id").distinct()
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("reach"))


def approx_reach(df: DataFrame, keys: list, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct primary ids per group of a table carrying ``user_id``."""
    return df.groupBy(*keys).agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("reach"))


def approx_reach_by_area(log: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct primary ids per province and city."""
    keyed = with_primary_id(log)
    return approx_reach(keyed, normalize_keys(keyed, ["provincename", "cityname"]), rsd)


def approx_reach_by_app(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Distinct primary ids per resolved app name.

    Distinct pairs are counted: a sketch per name and task would take memory in
    proportion to the number of apps.
    """
    keyed = with_app_name(filter_has_app(with_primary_id(log)), apps, out="appname_resolved")
    pairs = keyed.select(F.col("appname_resolved").alias("appname"), "user_id").distinct()
    return pairs.groupBy("appname").agg(F.count("user_id").alias("reach"))
