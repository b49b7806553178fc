"""Device ids of a log row, typed by prefix and ordered by priority.

A row can carry up to fifteen device ids: five plain ids and their md5 and
sha1 digests. Each non-empty one becomes ``PREFIX:VALUE`` with the value
upper-cased (never trimmed or hashed), in a fixed priority order; the first
is the row's primary id, the key of its audience profile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.common import non_empty, text

# Id columns and their prefixes in priority order: plain ids, then md5, then sha1.
USER_ID_COLUMNS: list[tuple[str, str]] = [
    ("IM", "imei"), ("DF", "idfa"), ("MC", "mac"), ("AD", "androidid"), ("OU", "openudid"),
    ("IMM", "imeimd5"), ("DFM", "idfamd5"), ("MCM", "macmd5"), ("ADM", "androididmd5"),
    ("OUM", "openudidmd5"),
    ("IMS", "imeisha1"), ("DFS", "idfasha1"), ("MCS", "macsha1"), ("ADS", "androididsha1"),
    ("OUS", "openudidsha1"),
]

ID_INPUT_COLUMNS = [c for _, c in USER_ID_COLUMNS]


def has_user_id() -> Column:
    """True when any of the fifteen id columns is non-empty."""
    cond = F.lit(False)
    for _, c in USER_ID_COLUMNS:
        cond = cond | non_empty(c)
    return cond


def _prefixed(prefix: str, c: str) -> Column:
    return F.when(non_empty(c), F.concat(F.lit(prefix + ":"), F.upper(text(c))))


def user_ids() -> Column:
    """``array<string>`` of the row's prefixed, upper-cased ids in priority order.

    Missing ids are removed with ``array_except`` against a NULL, which keeps
    the order and runs in generated code (ids never repeat, since each
    carries its column's prefix).
    """
    parts = [_prefixed(prefix, c) for prefix, c in USER_ID_COLUMNS]
    return F.array_except(F.array(*parts), F.array(F.lit(None).cast("string")))


def primary_user_id() -> Column:
    """The row's first id in priority order, NULL when it has none."""
    return F.coalesce(*[_prefixed(prefix, c) for prefix, c in USER_ID_COLUMNS])


def secondary_user_ids() -> list[Column]:
    """One nullable column per id column: the id when some earlier column also holds an id."""
    out = []
    seen = None
    for prefix, c in USER_ID_COLUMNS:
        if seen is not None:
            out.append(F.when(seen, _prefixed(prefix, c)))
        seen = non_empty(c) if seen is None else (seen | non_empty(c))
    return out
