"""The area report through SQL text, using nine named metric functions.

The functions are SQL user-defined functions: Spark inlines their bodies
into the query plan, so ``SUM(bids(...))`` runs as native code-generated
expressions with no Python evaluation, exactly like the DataFrame report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FLAGS = "requestmode INT, processnode INT"
_BILL = "iseffective INT, isbilling INT"

# SQL bodies of the nine metric functions (independent mode); NULL inputs read as 0.
METRIC_FUNCTIONS = {
    "raw_requests": (
        _FLAGS,
        "BIGINT",
        "CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1 THEN 1 ELSE 0 END",
    ),
    "valid_requests": (
        _FLAGS,
        "BIGINT",
        "CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 2 THEN 1 ELSE 0 END",
    ),
    "ad_requests": (
        _FLAGS,
        "BIGINT",
        "CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3 THEN 1 ELSE 0 END",
    ),
    "bids": (
        f"{_BILL}, isbid INT, adorderid INT",
        "BIGINT",
        "CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1"
        " AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN 1 ELSE 0 END",
    ),
    "wins": (
        f"{_BILL}, iswin INT",
        "BIGINT",
        "CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1"
        " AND coalesce(iswin, 0) = 1 THEN 1 ELSE 0 END",
    ),
    "spend": (
        f"{_BILL}, iswin INT, winprice DOUBLE",
        "DOUBLE",
        "CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1"
        " AND coalesce(iswin, 0) = 1 THEN coalesce(winprice, 0D) / 1000D ELSE 0D END",
    ),
    "cost": (
        f"{_BILL}, iswin INT, adpayment DOUBLE",
        "DOUBLE",
        "CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1"
        " AND coalesce(iswin, 0) = 1 THEN coalesce(adpayment, 0D) / 1000D ELSE 0D END",
    ),
    "impressions": (
        "requestmode INT, iseffective INT",
        "BIGINT",
        "CASE WHEN coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1 THEN 1 ELSE 0 END",
    ),
    "clicks": (
        "requestmode INT, iseffective INT",
        "BIGINT",
        "CASE WHEN coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1 THEN 1 ELSE 0 END",
    ),
}

# Function names are these prefixed, so they never shadow a column of the same name.
FUNCTION_PREFIX = "metric_"


def register_metric_functions(spark: SparkSession) -> list[str]:
    """Register the nine metric functions as temporary SQL functions of the session."""
    names = []
    for metric, (params, returns, body) in METRIC_FUNCTIONS.items():
        name = FUNCTION_PREFIX + metric
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
        names.append(name)
    return names


def _call(metric: str) -> str:
    params = METRIC_FUNCTIONS[metric][0]
    args = ", ".join(p.strip().split(" ")[0] for p in params.split(","))
    return f"{FUNCTION_PREFIX}{metric}({args})"


def area_report_sql(view: str) -> str:
    """SQL text of the area report over ``view``, calling the registered metric functions."""
    sums = ",\n  ".join(f"SUM({_call(m)}) AS {m}" for m in METRIC_FUNCTIONS)
    return (
        "SELECT coalesce(provincename, '') AS provincename,\n"
        "  coalesce(cityname, '') AS cityname,\n"
        f"  {sums}\n"
        f"FROM {view}\n"
        "GROUP BY coalesce(provincename, ''), coalesce(cityname, '')"
    )


def sql_area_report(spark: SparkSession, view: str) -> DataFrame:
    """Register the metric functions and run the area report as SQL over ``view``."""
    register_metric_functions(spark)
    return spark.sql(area_report_sql(view))
