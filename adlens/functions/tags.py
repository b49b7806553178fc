"""Audience tags a single log row earns, as nullable column expressions.

Each single-valued tagger yields a list of nullable ``string`` columns (NULL
when the row earns no such tag); the multi-valued ones (districts, keywords)
yield arrays. Every built-in family starts with its own prefix (``LC``,
``LN``, ``CN``, ``D0001``, ``DN``, ``D0003``, ``D0004``, ``ZP``, ``ZC``,
``APP``, ``BS``, ``K`` and the ``XX:`` device-id prefixes), so two families
can never yield the same tag and only the multi-valued families need
de-duplication within a row.

No expression here uses a lambda function: lambdas are evaluated outside
generated code, row by row, which is the slow path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.common import CONTROL_AND_SPACE, flag, non_empty, text

# Operating-system tags by client code: Android, iOS, Windows Phone, then any other.
OS_TAGS = {1: "D000100001", 2: "D000100002", 3: "D000100003"}
OS_OTHER = "D000100004"

# Network tags by upper-cased network name, then any other.
NETWORK_TAGS = {"WIFI": "D000300001", "4G": "D000300002", "3G": "D000300003", "2G": "D000300004"}
NETWORK_OTHER = "D000300005"

# Carrier tags by exact carrier name (China Mobile, China Unicom, China Telecom), then any other.
CARRIER_TAGS = {"移动": "D000400001", "联通": "D000400002", "电信": "D000400003"}
CARRIER_OTHER = "D000400004"

# Keywords are kept when their trimmed length lies in this range (code points, inclusive).
KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8

def ad_slot_tags() -> list[Column]:
    """``LC`` + ad slot type padded to two digits when positive; ``LN`` + slot type name."""
    code = F.col("adspacetype")
    return [
        F.when(code > 0, F.format_string("LC%02d", code)),
        F.when(non_empty("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename"))),
    ]


def channel_tags() -> list[Column]:
    """``CN`` + ad platform channel id when positive."""
    c = F.col("adplatformproviderid")
    return [F.when(c > 0, F.concat(F.lit("CN"), c.cast("string")))]


def _lookup(value: Column, table: dict, other: str) -> Column:
    expr = None
    for key, tag in table.items():
        expr = (F.when(value == F.lit(key), F.lit(tag)) if expr is None
                else expr.when(value == F.lit(key), F.lit(tag)))
    return expr.otherwise(F.lit(other))


def os_tags() -> list[Column]:
    """Exactly one operating-system tag per row."""
    return [_lookup(flag("client"), OS_TAGS, OS_OTHER)]


def device_model_tags() -> list[Column]:
    """``DN`` + device model when non-empty."""
    return [F.when(non_empty("device"), F.concat(F.lit("DN"), F.col("device")))]


def network_tags() -> list[Column]:
    """Exactly one network tag per row, case-insensitive on the network name."""
    return [_lookup(F.upper(text("networkmannername")), NETWORK_TAGS, NETWORK_OTHER)]


def carrier_tags() -> list[Column]:
    """Exactly one carrier tag per row; the name must match exactly."""
    return [_lookup(text("ispname"), CARRIER_TAGS, CARRIER_OTHER)]


def area_tags() -> list[Column]:
    """``ZP`` + province and ``ZC`` + city, each when non-empty."""
    return [
        F.when(non_empty("provincename"), F.concat(F.lit("ZP"), F.col("provincename"))),
        F.when(non_empty("cityname"), F.concat(F.lit("ZC"), F.col("cityname"))),
    ]


def app_tags(resolved_name: Column) -> list[Column]:
    """``APP`` + the resolved app name when it is non-empty."""
    return [F.when(non_empty(resolved_name), F.concat(F.lit("APP"), resolved_name))]


def keyword_candidates() -> Column:
    """Distinct keywords of a row, trimmed, before the length and stop-word filters.

    Trimming every piece equals removing control and space characters next to
    each separator and at both ends of the whole string, which needs no
    per-piece function.
    """
    ws = CONTROL_AND_SPACE
    joined = F.regexp_replace(text("keywords"), f"{ws}*\\|{ws}*", "|")
    trimmed = F.regexp_replace(joined, f"^{ws}+|{ws}+\\z", "")
    return F.array_distinct(F.split(trimmed, "\\|", -1))


def keyword_length_ok(word: Column) -> Column:
    return (F.length(word) >= KEYWORD_MIN_LENGTH) & (F.length(word) <= KEYWORD_MAX_LENGTH)


def district_tags(business: Column) -> Column:
    """``BS`` + each distinct non-empty comma-separated district name, untrimmed.

    The prefix is put in front of every item before splitting, so an empty
    item becomes exactly ``BS`` and is removed.
    """
    prefixed = F.concat(F.lit("BS"), F.regexp_replace(text(business), ",", ",BS"))
    return F.array_remove(F.array_distinct(F.split(prefixed, ",", -1)), "BS")


def district_names(business: Column) -> Column:
    """Distinct non-empty district names of a comma-separated district string."""
    return F.array_remove(F.array_distinct(F.split(text(business), ",", -1)), "")


def rule_tags(rules: list[tuple[str, Column | str]]) -> list[Column]:
    """Nullable tags of user-supplied rules: the tag when its condition is true (NULL counts as false)."""
    out = []
    for tag, cond in rules:
        c = F.expr(cond) if isinstance(cond, str) else cond
        out.append(F.when(F.coalesce(c, F.lit(False)), F.lit(tag)))
    return out


def compact(tags: list[Column]) -> Column:
    """``array<string>`` of the non-NULL tags, without repeats, in order."""
    if not tags:
        return F.array().cast("array<string>")
    return F.array_except(F.array(*tags), F.array(F.lit(None).cast("string")))
