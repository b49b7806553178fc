"""Metric reports over the ad log.

Every report is one conditional aggregation: a single scan that reads only
the metric inputs and the grouping columns, a partial aggregate per task and
one shuffle on the grouping keys. Partial aggregation means a hot group (one
app id can hold a tenth of the log) costs a single row per task before the
shuffle, so skewed keys never pile up in one reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adlens.functions.common import normalize_keys, text
from adlens.functions.ids import primary_user_id
from adlens.functions.metrics import metric_aggregates, metric_predicates, row_contributions, sum_metrics
from adlens.schema import METRICS, MONEY_METRICS
from adlens.sources.log import parse_request_time

AREA_KEYS = ["provincename", "cityname"]
DEFAULT_DIMENSIONS = ["mediatype", "adplatformproviderid", "client", "networkmannername"]


def dimension_report(
    log: DataFrame, dims: list[str] | None = None, mode: str = "independent"
) -> DataFrame:
    """The nine metrics per distinct combination of ``dims``.

    String values compare exactly, NULL reading as ''; a NULL number is a
    group of its own. A group with no qualifying rows shows zeros.
    """
    dims = list(DEFAULT_DIMENSIONS if dims is None else dims)
    return log.groupBy(*normalize_keys(log, dims)).agg(*metric_aggregates(mode))


def area_report(log: DataFrame, mode: str = "independent") -> DataFrame:
    """The nine metrics per province and city."""
    return dimension_report(log, AREA_KEYS, mode)


def area_counts(log: DataFrame) -> DataFrame:
    """Row count ``ct`` per province and city; a city is always counted within its province."""
    return log.groupBy(*normalize_keys(log, AREA_KEYS)).agg(F.count(F.lit(1)).alias("ct"))


def hourly_report(log: DataFrame, mode: str = "independent") -> DataFrame:
    """The nine metrics per calendar day and hour of the parsed request time.

    Rows whose time does not parse form one group with NULL day and hour.
    """
    t = parse_request_time("requestdate")
    keyed = log.withColumns({"day": F.to_date(t), "hour": F.hour(t)})
    return keyed.groupBy("day", "hour").agg(*metric_aggregates(mode))


def area_subtotals(log: DataFrame) -> DataFrame:
    """The nine metrics and distinct devices per city, per province and in total.

    ``level`` tells subtotals from the group of rows without a name. The log is
    reduced to one row per city and device first, and only those rows are
    counted at all three levels.
    """
    per_device = log.groupBy(*normalize_keys(log, AREA_KEYS), primary_user_id().alias("device_id")).agg(*metric_aggregates())
    totals = per_device.rollup(*AREA_KEYS).agg(F.grouping_id().alias("_merged"), *sum_metrics(), F.count_distinct("device_id").alias("devices"))
    level = F.get(F.array(F.lit("city"), F.lit("province"), F.lit(None), F.lit("total")), F.col("_merged").cast("int"))
    return totals.select(level.alias("level"), *AREA_KEYS, *METRICS, "devices")


def win_price_quantiles(log: DataFrame, shares: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """What won auctions cost per channel: for each share, a price below which about so many of them lie.

    Tasks summarise their prices and the summaries are merged, so a busy channel
    is never sorted as a whole. A price's rank is off by one part in ``accuracy``
    at most.
    """
    won = log.where("iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT isnan(winprice) AND winprice IS NOT NULL")
    prices = won.groupBy("adplatformproviderid").agg(F.count("*").alias("wins"), F.percentile_approx("winprice", list(shares), accuracy).alias("prices"))
    return prices.select("adplatformproviderid", "wins", *(F.get("prices", F.lit(i)).alias(f"p{share * 100:g}") for i, share in enumerate(shares)))


def advertiser_bills(*batches: DataFrame) -> DataFrame:
    """Won deliveries, spend and cost per advertiser and day, each delivery billed once.

    Rows alike in every column are one delivery that was sent twice, in one
    batch or in several. Only won rows are compared.
    """
    won = reduce(DataFrame.unionByName, batches).where("iseffective = 1 AND isbilling = 1 AND iswin = 1")
    deliveries = won.select(*(F.coalesce(f.name, F.lit("" if f.dataType == StringType() else 0).cast(f.dataType)).alias(f.name) for f in won.schema)).distinct()
    day = F.to_date(parse_request_time("requestdate")).alias("day")
    money = [(F.sum(F.col(c) / 1000.0)).alias(name) for c, name in (("winprice", "spend"), ("adpayment", "cost"))]
    return deliveries.groupBy("advertisersid", day).agg(F.count("*").alias("wins"), *money)


def device_retention(log: DataFrame) -> DataFrame:
    """How many of the devices first seen on ``first_day`` were seen on each later ``day``."""
    seen = log.select(primary_user_id().alias("device_id"), F.to_date(parse_request_time("requestdate")).alias("day")).dropna().distinct()
    started = seen.withColumn("first_day", F.min("day").over(Window.partitionBy("device_id")))
    return started.groupBy("first_day", "day").agg(F.count("*").alias("devices"))


def session_funnel(log: DataFrame) -> DataFrame:
    """Sessions requested, then shown, then clicked, per province and city of the request.

    An impression or click counts for its session wherever it took place.
    """
    effective = F.col("iseffective") == 1
    shown, clicked = (F.coalesce(F.max((F.col("requestmode") == m) & effective), F.lit(False)) for m in (2, 3))
    sessions = log.groupBy("sessionid").agg(shown.alias("shown"), clicked.alias("clicked"))
    asked = log.where(F.col("requestmode") == 1).select("sessionid", *normalize_keys(log, AREA_KEYS)).distinct()
    return asked.join(sessions, "sessionid").groupBy(*AREA_KEYS).agg(
        F.count(F.lit(1)).alias("requested"), F.count_if("shown").alias("shown"), F.count_if(F.col("shown") & F.col("clicked")).alias("clicked")
    )


def frequency_report(log: DataFrame) -> DataFrame:
    """Per channel, how many devices saw exactly so many ads."""
    seen = log.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1)).withColumn("device_id", primary_user_id())
    per_device = seen.where(F.col("device_id").isNotNull()).groupBy("adplatformproviderid", "device_id").agg(F.count(F.lit(1)).alias("frequency"))
    return per_device.groupBy("adplatformproviderid", "frequency").agg(F.count(F.lit(1)).alias("devices"))


def report_rates(report: DataFrame) -> DataFrame:
    """Add ``win_rate = wins / bids`` and ``click_rate = clicks / impressions``; NULL on a zero divisor."""
    return report.withColumns(
        {
            "win_rate": F.try_divide(F.col("wins").cast("double"), F.col("bids").cast("double")),
            "click_rate": F.try_divide(
                F.col("clicks").cast("double"), F.col("impressions").cast("double")
            ),
        }
    )


def metric_counts(
    log: DataFrame, predicate: Column | str, keys: list[str] | None = None, name: str = "n"
) -> DataFrame:
    """Rows meeting ``predicate`` per group; groups without a match are absent.

    A row whose predicate is NULL does not match.
    """
    keys = AREA_KEYS if keys is None else keys
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return log.where(cond).groupBy(*normalize_keys(log, keys)).agg(F.count(F.lit(1)).alias(name))


def metric_tables(log: DataFrame, keys: list[str] | None = None) -> dict[str, DataFrame]:
    """Nine separate per-group metric tables, each holding only groups with a qualifying row.

    All nine come from one conditional aggregate turned into long form
    ``(keys..., metric, qualifying, count, amount)``; every table reads that
    same subtree, so Spark scans and shuffles the log once and reuses the
    exchange for the other eight.
    """
    keys = AREA_KEYS if keys is None else keys
    preds = metric_predicates("independent")
    qualifying = {m: F.count_if(preds["wins" if m in MONEY_METRICS else m]) for m in METRICS}
    both = log.groupBy(*normalize_keys(log, keys)).agg(
        *metric_aggregates("independent"), *[v.alias(f"_n_{m}") for m, v in qualifying.items()]
    )
    rows = []
    for m in METRICS:
        count = F.lit(None).cast("bigint") if m in MONEY_METRICS else F.col(m)
        amount = F.col(m) if m in MONEY_METRICS else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(m).alias("metric"), F.col(f"_n_{m}").alias("qualifying"),
                             count.alias("count"), amount.alias("amount")))
    long = both.select(*keys, F.inline(F.array(*rows)))
    tables = {}
    for m in METRICS:
        value = F.col("amount" if m in MONEY_METRICS else "count").alias(m)
        tables[m] = long.where((F.col("metric") == m) & (F.col("qualifying") > 0)).select(*keys, value)
    return tables


def join_metric_tables(
    base: DataFrame, others: list[DataFrame], keys: list[str] | None = None
) -> DataFrame:
    """Left-join metric tables onto ``base`` on the full key; groups missing from ``base`` drop out.

    Each table must hold at most one row per key, so no join multiplies rows.
    """
    keys = AREA_KEYS if keys is None else keys
    return reduce(lambda acc, t: acc.join(t, keys, "left"), others, base)


def fill_metric_gaps(report: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Replace NULL metric values left by :func:`join_metric_tables` with zero."""
    metrics = METRICS if metrics is None else metrics

    def zero(m: str) -> Column:
        return F.lit(0.0) if m in MONEY_METRICS else F.lit(0).cast("bigint")

    return report.withColumns({m: F.coalesce(F.col(m), zero(m)) for m in metrics})


def territory_metric_report(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The area report assembled from nine metric tables joined onto the raw-request groups."""
    keys = AREA_KEYS if keys is None else keys
    tables = metric_tables(log, keys)
    joined = join_metric_tables(tables["raw_requests"], [tables[m] for m in METRICS[1:]], keys)
    return fill_metric_gaps(joined).select(*keys, *METRICS)


def pair_metrics(left: DataFrame, right: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Groups present in both tables, their columns side by side."""
    keys = AREA_KEYS if keys is None else keys
    return left.join(right, keys, "inner")


def bid_win_pairs(log: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bid and win counts side by side for groups that have at least one of each."""
    keys = AREA_KEYS if keys is None else keys
    tables = metric_tables(log, keys)
    return pair_metrics(tables["bids"], tables["wins"], keys)


def row_metrics(log: DataFrame) -> DataFrame:
    """Each row's contribution to the nine metrics in both modes (``x_`` for exclusive)."""
    return log.select(
        "sessionid",
        "requestmode",
        *row_contributions("independent"),
        *row_contributions("exclusive", prefix="x_"),
    )


def distinct_app_names(log: DataFrame) -> DataFrame:
    """Distinct raw app names, NULL read as '' and the empty name included."""
    return log.select(text("appname").alias("appname")).distinct()
