"""Credit for clicks: the latest impression of the same session that came before.

Rows are first reduced to moments, one per session and second, with the number
of clicks and the creative shown then. So however many rows carry one session id,
the window that looks back over a session holds a row per second at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.log import parse_request_time

MOMENT_KEYS = ["sessionid", "at"]
MOMENT_VALUES = ["clicks", "shown", "adcreativeid"]
CREDIT_KEYS = ["sessionid", "clicked_at"]
CREDIT_VALUES = ["clicks", "shown_at", "adcreativeid"]
_CLICKS_AT_ONCE = 1000


def session_moments(log: DataFrame) -> DataFrame:
    """Per session and second: how many clicks, whether an ad was shown, and its smallest creative id.

    Rows whose time does not parse share a moment without a time. Works on a
    stream as well, where each moment's state is a few numbers.
    """
    mode, at = F.col("requestmode"), parse_request_time("requestdate").alias("at")
    events = log.where((F.col("iseffective") == 1) & mode.isin(2, 3)).select("sessionid", at, "requestmode", "adcreativeid")
    return events.groupBy("sessionid", "at").agg(
        F.count_if(mode == 3).alias("clicks"), (F.count_if(mode == 2) > 0).alias("shown"),
        F.min(F.when(mode == 2, F.col("adcreativeid"))).alias("adcreativeid"),
    )


def credit_moments(moments: DataFrame) -> DataFrame:
    """The impression that the clicks of each moment are credited to, NULL where none came before."""
    so_far = Window.partitionBy("sessionid").orderBy(F.col("at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    shown = F.when(F.col("shown") & F.col("at").isNotNull(), F.struct(F.col("at").alias("shown_at"), "adcreativeid"))
    credited = moments.withColumn("credit", F.last(shown, ignorenulls=True).over(so_far))
    return credited.where(F.col("clicks") > 0).select("sessionid", F.col("at").alias("clicked_at"), "clicks", "credit.shown_at", "credit.adcreativeid")


def one_row_per_click(credits: DataFrame) -> DataFrame:
    """Repeat each credit for every click it counts, in blocks so that no array grows with the number of clicks."""
    size = F.lit(_CLICKS_AT_ONCE)
    blocks = credits.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("clicks") - 1) / size).cast("int"))))
    in_block = F.least(size, F.col("clicks") - F.col("_block") * size).cast("int")
    return blocks.withColumn("_click", F.explode(F.sequence(F.lit(1), in_block))).select("sessionid", "clicked_at", "shown_at", "adcreativeid")


def click_attribution(log: DataFrame) -> DataFrame:
    """One row per effective click, with the time and creative of the impression it is credited to.

    That is the latest impression of the same session not after the click, the
    smallest creative id among impressions of one second.
    """
    return one_row_per_click(credit_moments(session_moments(log)))
