"""Per-row contributions to the nine report metrics, in two modes.

``independent`` (the default) counts every predicate on its own: a row can be a
raw, valid and ad request at once, and a winning bid counts as both a bid and
a win. ``exclusive`` follows the older report definition, where request
metrics only accept process nodes 1 to 3 and a row that meets the bid
condition B never also counts as a win (nor contributes spend or cost).

B: iseffective=1, isbilling=1, isbid=1 and adorderid<>0.
W: iseffective=1, isbilling=1 and iswin=1.

Every flag reads NULL as 0 and money reads NULL as 0.0, so no predicate is
ever NULL and ``W AND NOT B`` is well defined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.common import flag, money
from adlens.schema import METRICS

MODES = ("independent", "exclusive")

# Columns the metric definitions read.
METRIC_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def request_flags(mode: str = "independent") -> dict[str, Column]:
    """Raw, valid and ad request predicates."""
    _check_mode(mode)
    rm, pn = flag("requestmode"), flag("processnode")
    is_request = rm == 1
    if mode == "independent":
        return {
            "raw_requests": is_request & (pn >= 1),
            "valid_requests": is_request & (pn >= 2),
            "ad_requests": is_request & (pn == 3),
        }
    return {
        "raw_requests": is_request & pn.isin(1, 2, 3),
        "valid_requests": is_request & pn.isin(2, 3),
        "ad_requests": is_request & (pn == 3),
    }


def bid_condition() -> Column:
    return (
        (flag("iseffective") == 1) & (flag("isbilling") == 1)
        & (flag("isbid") == 1) & (flag("adorderid") != 0)
    )


def win_condition(mode: str = "independent") -> Column:
    _check_mode(mode)
    won = (flag("iseffective") == 1) & (flag("isbilling") == 1) & (flag("iswin") == 1)
    if mode == "exclusive":
        return won & ~bid_condition()
    return won


def engagement_flags() -> dict[str, Column]:
    eff = flag("iseffective") == 1
    rm = flag("requestmode")
    return {"impressions": (rm == 2) & eff, "clicks": (rm == 3) & eff}


def metric_predicates(mode: str = "independent") -> dict[str, Column]:
    """Predicate per count metric; spend and cost share the win predicate."""
    preds = request_flags(mode)
    preds["bids"] = bid_condition()
    preds["wins"] = win_condition(mode)
    preds.update(engagement_flags())
    return preds


def row_contributions(mode: str = "independent", prefix: str = "") -> list[Column]:
    """The nine per-row metric values: 1/0 for counts, winprice/1000 and adpayment/1000 for money."""
    preds = metric_predicates(mode)
    won = preds["wins"]
    values = {
        name: F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        for name, pred in preds.items()
    }
    values["spend"] = F.when(won, money("winprice") / 1000.0).otherwise(F.lit(0.0))
    values["cost"] = F.when(won, money("adpayment") / 1000.0).otherwise(F.lit(0.0))
    return [values[m].alias(prefix + m) for m in METRICS]


def metric_aggregates(mode: str = "independent") -> list[Column]:
    """Aggregate expressions computing the nine metrics over a group in one pass."""
    preds = metric_predicates(mode)
    won = preds["wins"]
    aggs = {name: F.count_if(pred) for name, pred in preds.items()}
    aggs["spend"] = F.sum(F.when(won, money("winprice") / 1000.0).otherwise(F.lit(0.0)))
    aggs["cost"] = F.sum(F.when(won, money("adpayment") / 1000.0).otherwise(F.lit(0.0)))
    return [aggs[m].alias(m) for m in METRICS]


def sum_metrics(prefix: str = "") -> list[Column]:
    """Re-aggregate already computed metric columns (for example per-row contributions)."""
    return [F.sum(prefix + m).alias(m) for m in METRICS]
