"""Reach over any range of days, from summaries that are stored once a day.

A summary holds a sketch of the distinct devices of an area on a day. Sketches merge
without counting a device twice, so no question about reach reads the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.common import normalize_keys
from adlens.operators.reports import AREA_KEYS
from adlens.operators.tagging import with_primary_id
from adlens.sources.log import parse_request_time

# Sketches of 2^14 registers are off by 0.8 % in the usual case and by 5 % practically never.
SKETCH_BITS = 14


def daily_reach_summaries(log: DataFrame) -> DataFrame:
    """``provincename, cityname, day, devices``: a sketch of the distinct primary ids per area and day.

    Rows without a device id or with a time that does not parse are left out.
    """
    keyed = with_primary_id(log).withColumn("day", F.to_date(parse_request_time("requestdate"))).where(F.col("day").isNotNull())
    return keyed.groupBy(*normalize_keys(keyed, AREA_KEYS), "day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("devices"))


def reach_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimated distinct devices per area from ``first_day`` to ``last_day``, both included."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return chosen.groupBy(*AREA_KEYS).agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("reach"))


def rolling_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per area and day with devices: the reach of that day, and of the ``days`` days up to and including it."""
    counted_on = summaries.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("day", F.date_add("day", F.col("ago")))
    own = F.max(F.when(F.col("ago") == 0, F.hll_sketch_estimate("devices")))
    reach = counted_on.groupBy(*AREA_KEYS, "day").agg(own.alias("day_reach"), F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("week_reach"))
    return reach.where(F.col("day_reach").isNotNull())
