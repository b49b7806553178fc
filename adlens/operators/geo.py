"""Location enrichment: coordinates, geohash cells and business districts.

Reverse geocoding is expensive, so the district dictionary is built from the
log's distinct in-box coordinate pairs only, matched against stored geocoder
answers; the published dictionary is then upserted into a new location.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.tags import district_names
from adlens.functions.geo import in_service_box, valid_coordinates, with_geohash
from adlens.functions.metrics import metric_aggregates
from adlens.operators.lookup import upsert_lookup, with_box_districts

# Stored geocoder answers are JSONP: the JSON document wrapped in this callback.
GEOCODER_CALLBACK_PREFIX = "renderReverse&&renderReverse("



def distinct_coordinates(log: DataFrame) -> DataFrame:
    """Distinct ``(lat, long)`` string pairs strictly inside the service box."""
    return log.select("lat", "long").where(in_service_box("lat", "long")).distinct()


def assign_geohash(df: DataFrame, precision: int = 8) -> DataFrame:
    """Distinct usable coordinate pairs of ``df`` with their geohash cell."""
    pairs = df.select("lat", "long").where(valid_coordinates("lat", "long")).distinct()
    return with_geohash(pairs, "geohash", precision=precision)


def extract_districts(
    responses: DataFrame,
    body: str = "body",
    fallback_list: str = "pois",
    fallback_field: str = "tag",
) -> DataFrame:
    """District names from stored geocoder answers, one row per answer.

    The answer must start with the callback prefix; its JSON is the text up to
    the last ')'. ``business`` is ``result.business`` when non-empty, else the
    first item of ``result.<fallback_list>``'s ``<fallback_field>`` (by default
    the first point of interest's ``tag``) when non-empty, else NULL.
    Malformed answers give NULL; a key that an object names twice is no fault.
    """
    b = F.col(body)
    json_text = F.regexp_extract(
        b, "(?s)^\\Q" + GEOCODER_CALLBACK_PREFIX + "\\E(.*)\\)", 1
    )
    # In brackets, anything after the answer's closing brace makes the whole text invalid.
    answer = F.when(b.startswith(GEOCODER_CALLBACK_PREFIX), F.try_parse_json(F.concat(F.lit("["), json_text, F.lit("]"))))
    single = F.try_variant_get(answer, "$[1]", "variant").isNull()

    def name_at(path: str) -> Column:
        """The non-empty string at ``path``; values of other types are no names."""
        value = F.try_variant_get(answer, f"$[0].result.{path}", "variant")
        name = F.when(single & (F.schema_of_variant(value) == "STRING"), F.try_variant_get(value, "$", "string"))
        return F.when(name != "", name)

    business, fallback = name_at("business"), name_at(f"{fallback_list}[0].{fallback_field}")
    with _repeated_keys_allowed(responses.sparkSession):
        return responses.select("lat", "long", F.coalesce(business, fallback).alias("business"))


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Accept JSON objects that name a key twice in the plans made meanwhile; Spark takes such texts as malformed."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def build_district_dict(log: DataFrame, responses: DataFrame, current: DataFrame) -> DataFrame:
    """Upsert the districts of the log's in-box coordinates into ``current``.

    Each distinct in-box pair is matched to the stored answers with exactly
    the same strings; a cell's new value is the smallest district string among
    its answers. Cells without a usable answer keep their current value.
    """
    pairs = distinct_coordinates(log)
    answers = extract_districts(responses).where(F.col("business").isNotNull())
    matched = pairs.join(answers, ["lat", "long"], "inner")
    updates = (
        with_geohash(matched, "geohash")
        .groupBy("geohash")
        .agg(F.min("business").alias("business"))
    )
    return upsert_lookup(current.select("geohash", "business"), updates, "geohash")


def district_report(log: DataFrame, districts: DataFrame, mode: str = "independent") -> DataFrame:
    """The nine metrics per business district; a row counts once toward each of its districts."""
    # Rows without a district explode to nothing; no filter is added on the
    # join result, so the join stays an outer join on the row's cell.
    located = with_box_districts(log, districts)
    exploded = located.withColumn("business", F.explode(district_names(F.col("_business"))))
    return exploded.groupBy("business").agg(*metric_aggregates(mode))
