"""Audiences picked from profiles: users like those who click, and users who match a tag rule."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.tagging import tag_rows, user_profiles, with_primary_id, with_user_ids
from adlens.session import ensure_checkpoint_dir

PARTS_OF_A_TAG = 16


def clickers(log: DataFrame) -> DataFrame:
    """``user_id`` of everyone with an effective click."""
    clicks = log.where((F.col("requestmode") == 3) & (F.col("iseffective") == 1))
    return with_primary_id(clicks).select("user_id").distinct()


def similarity_to_seed(profiles: DataFrame, seed: DataFrame) -> DataFrame:
    """How closely the profile of each user outside ``seed`` resembles that of the seed users taken together.

    ``score`` is the cosine between a user's tag weights and the sums of all
    seed users' weights, 0 when they share no tag or the seed is empty. Users
    are compared with one summed profile, never with each other, so the work
    grows with the number of profile rows. Sums are exact decimals: equal
    profiles get equal scores in whatever order their rows arrive.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    in_seed = seed.select("user_id", F.lit(True).alias("in_seed"))
    # The profiles are read three times, so they are summed once and kept.
    weight = F.col("weight").cast("decimal(19,0)")
    marked = profiles.join(in_seed, "user_id", "left").select("user_id", "tag", weight.alias("weight"), "in_seed").checkpoint()
    wanted = marked.where(F.col("in_seed")).groupBy("tag").agg(F.sum("weight").cast("decimal(19,0)").alias("seed_weight"))
    seed_length = wanted.select(_length(F.col("seed_weight"))).scalar()
    # Nearly everyone holds the commonest tags, so each tag is joined in several parts of the users.
    part = F.pmod(F.hash("user_id"), F.lit(PARTS_OF_A_TAG)).alias("part")
    others = marked.where(F.col("in_seed").isNull()).select("user_id", "tag", "weight", part)
    in_parts = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS_OF_A_TAG - 1))))
    compared = others.join(in_parts, ["tag", "part"], "left").groupBy("user_id").agg(
        F.sum(F.col("weight") * F.col("seed_weight")).cast("double").alias("shared"), _length(F.col("weight")).alias("length")
    )
    score = F.try_divide("shared", F.col("length") * seed_length)
    return compared.select("user_id", F.coalesce(score, F.lit(0.0)).alias("score"))


def _length(weight: Column) -> Column:
    return F.sqrt(F.sum(weight * weight).cast("double"))


def lookalike_audience(log: DataFrame, apps: DataFrame, stop: DataFrame, districts: DataFrame) -> DataFrame:
    """Score everyone who has not clicked an ad by how much their profile resembles that of those who have."""
    return similarity_to_seed(user_profiles(log, apps, stop, districts), clickers(log))


def export_audience(
    log: DataFrame, apps: DataFrame, stop: DataFrame, districts: DataFrame,
    all_of: Collection[str] = (), none_of: Collection[str] = (),
) -> DataFrame:
    """All device ids of the users who hold every tag of ``all_of`` and none of ``none_of``.

    One row per user and device id, from all log rows of the user, not only
    those that earned the tags. An empty list sets no condition. Only the named
    tags are shuffled, once per user, whatever else a profile holds.
    """
    wanted, unwanted = list(dict.fromkeys(all_of)), list(dict.fromkeys(none_of))
    ids = with_user_ids(log).select("user_id", F.explode("_ids").alias("device_id")).distinct()
    if not wanted and not unwanted:
        return ids
    tags = tag_rows(with_primary_id(log), apps, stop, districts, carry=("user_id",))
    named = tags.where(F.col("tag").isin(wanted + unwanted) & (F.col("weight") > 0)).select("user_id", "tag").distinct()
    held = named.groupBy("user_id").agg(
        F.count_if(F.col("tag").isin(wanted)).alias("n_wanted"), F.count_if(F.col("tag").isin(unwanted)).alias("n_unwanted")
    )
    if wanted:
        matching = held.where((F.col("n_wanted") == len(wanted)) & (F.col("n_unwanted") == 0))
        return ids.join(matching.select("user_id"), "user_id", "left_semi")
    return ids.join(held.where(F.col("n_unwanted") > 0).select("user_id"), "user_id", "left_anti")
