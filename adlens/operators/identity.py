"""Identity resolution: link device ids that appear together and merge what they carry.

Every log row links its primary id to each of its ids; connected components
over those links group the ids of one person or household. Tags are summed
per id before they are joined to the component labels, so the join and the
final aggregation see one row per (id, tag) rather than one per log row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.operators.tagging import (
    UNIFIED_TAGGERS,
    merge_tag_weights,
    tag_rows,
    with_primary_id,
    with_user_ids,
)
from adlens.sources.dictionaries import parse_identity_records


def _empty_tags():
    return F.create_map().cast("map<string,bigint>")


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` links from each row's primary id to each of its ids, itself included."""
    keyed = with_user_ids(log)
    return keyed.select(F.col("user_id").alias("src"), F.explode("_ids").alias("dst")).distinct()


def identity_components(log: DataFrame) -> DataFrame:
    """``(user_id, component)`` for every id of the log; the label is the group's smallest id."""
    return connected_components(identity_edges(log), out_id="user_id")


def update_identity_groups(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Fold the links of a new log batch into stored groups: ``user_id, component, previous``.

    ``stored`` has the columns of :func:`identity_components`. Each end of a new
    link is replaced by the label of its stored group, so components are sought
    over the new links alone, however many ids the stored groups hold. Labels
    are the smallest ids of their groups, hence so are those of merged groups.
    ``previous`` is the stored label, NULL for an id that is new.
    """
    known = stored.select("user_id", F.col("component").alias("previous"))
    links = identity_edges(log)
    for end in ("src", "dst"):
        group = known.select(F.col("user_id").alias(end), F.col("previous").alias(f"{end}_group"))
        links = links.join(group, end, "left")
    label = lambda end: F.coalesce(f"{end}_group", end).alias(end)
    merged = connected_components(links.select(label("src"), label("dst")), out_id="member", out_component="now")
    kept = known.join(merged.withColumnRenamed("member", "previous"), "previous", "left")
    kept = kept.select("user_id", F.coalesce("now", "previous").alias("component"), "previous")
    new = merged.join(known, merged["member"] == known["user_id"], "left_anti")
    return kept.unionByName(new.select(F.col("member").alias("user_id"), F.col("now").alias("component"), F.lit(None).cast("string").alias("previous")))


def identity_component_sizes(log: DataFrame) -> DataFrame:
    """Per group: distinct ids and log rows whose primary id belongs to it.

    Rows are first counted per primary id, then one left join puts those
    counts beside the group labels, and one aggregation gives both sizes.
    """
    comps = identity_components(log)
    rows_per_id = with_primary_id(log).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sized = comps.join(rows_per_id, "user_id", "left")
    return sized.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_ids"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def label_log_components(log: DataFrame) -> DataFrame:
    """Each row carrying an id, with its primary id and that id's group label."""
    comps = identity_components(log)
    keyed = with_primary_id(log).select("sessionid", "requestmode", "user_id")
    return keyed.join(comps, "user_id").select(
        "sessionid", "requestmode", F.col("user_id").alias("primary_id"), "component"
    )


def _sum_tags(labelled_tags: DataFrame) -> DataFrame:
    return labelled_tags.groupBy("component", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def _group_tags(labelled_tags: DataFrame) -> DataFrame:
    return _sum_tags(labelled_tags).groupBy("component").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("tag", "weight")))).alias("tags")
    )


def unified_profile_tags(log: DataFrame, apps: DataFrame, stop: DataFrame) -> DataFrame:
    """The merged profiles as one row per group and tag, so a group may grow without a limit."""
    tags = tag_rows(with_primary_id(log), apps, stop, None, UNIFIED_TAGGERS, carry=("user_id",))
    return _sum_tags(merge_tag_weights(tags, "user_id").join(identity_components(log), "user_id"))


def unified_profiles(log: DataFrame, apps: DataFrame, stop: DataFrame) -> DataFrame:
    """Per group of linked ids: the sorted distinct ids and the summed slot-to-keyword tags."""
    keyed = with_primary_id(log)
    edges = identity_edges(log)
    comps = connected_components(edges, out_id="user_id")
    per_id = merge_tag_weights(
        tag_rows(keyed, apps, stop, None, UNIFIED_TAGGERS, carry=("user_id",)), "user_id"
    )
    tags = _group_tags(per_id.join(comps, "user_id"))
    ids = comps.groupBy("component").agg(F.array_sort(F.collect_list("user_id")).alias("ids"))
    return ids.join(tags, "component", "left").select(
        "component", "ids", F.coalesce("tags", _empty_tags()).alias("tags")
    )


def merge_identity_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Group identity records whose names connect: sorted distinct names and summed tag weights.

    Records without names are dropped. A record's tags attach to its first
    name, so each record counts once however many names it lists.
    """
    parsed = parse_identity_records(lines, value).where(F.size("names") > 0)
    first = F.get(F.col("names"), 0)
    edges = parsed.select(first.alias("src"), F.explode("names").alias("dst")).distinct()
    comps = connected_components(edges, out_id="name")
    tags = parsed.select(first.alias("name"), F.inline("tags"))
    per_name = tags.groupBy("name", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
    grouped = _group_tags(per_name.join(comps, "name"))
    names = comps.groupBy("component").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return names.join(grouped, "component", "left").select(
        "component", "names", F.coalesce("tags", _empty_tags()).alias("tags")
    )
