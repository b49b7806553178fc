"""Coordinates: the service-area box and geohash cells, as native column expressions.

The geohash is computed with arithmetic and bit operations only, so it stays
inside whole-stage code generation instead of calling a per-row library:
quantise longitude and latitude to integers, interleave their bits (longitude
first) and map each group of five bits to the geohash alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.common import parse_double

# The geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# The service area: strict bounds on latitude and longitude.
SERVICE_BOX = {"lat_min": 3.0, "lat_max": 54.0, "long_min": 73.0, "long_max": 136.0}

def in_service_box(lat: str | Column = "lat", long: str | Column = "long", box=None) -> Column:
    """True when both strings parse as numbers strictly inside the box; never NULL."""
    b = box or SERVICE_BOX
    la, lo = parse_double(lat), parse_double(long)
    inside = (
        (la > b["lat_min"]) & (la < b["lat_max"]) & (lo > b["long_min"]) & (lo < b["long_max"])
    )
    return F.coalesce(inside, F.lit(False))


def valid_coordinates(lat: str | Column = "lat", long: str | Column = "long") -> Column:
    """True when both parse as numbers with -90 <= lat <= 90 and -180 <= long <= 180."""
    la, lo = parse_double(lat), parse_double(long)
    ok = (la >= -90.0) & (la <= 90.0) & (lo >= -180.0) & (lo <= 180.0)
    return F.coalesce(ok, F.lit(False))


def _quantise(value: Column, offset: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    q = F.floor((value + F.lit(offset)) / F.lit(span) * F.lit(float(cells))).cast("long")
    return F.least(F.greatest(q, F.lit(0).cast("long")), F.lit(cells - 1).cast("long"))


def _bit(v: Column, i: int) -> Column:
    return F.shiftright(v, i).bitwiseAND(F.lit(1))


def _characters(x: Column, y: Column, precision: int) -> Column:
    """Geohash characters from quantised longitude ``x`` and latitude ``y``.

    Bits are read from the top, alternating longitude and latitude and
    starting with longitude; every five bits index the alphabet.
    """
    total = 5 * precision
    long_bits, lat_bits = (total + 1) // 2, total // 2
    chars = []
    for k in range(precision):
        value = None
        for t in range(5):
            j = 5 * k + t
            bit = _bit(x, long_bits - 1 - j // 2) if j % 2 == 0 else _bit(y, lat_bits - 1 - j // 2)
            term = F.shiftleft(bit, 4 - t)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), value.cast("int") + 1, F.lit(1)))
    return F.concat(*chars)


def _check_precision(precision: int) -> None:
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12 characters")


def with_geohash(
    df: DataFrame,
    out: str = "geohash",
    lat: str = "lat",
    long: str = "long",
    precision: int = 8,
    region: str = "range",
    box=None,
) -> DataFrame:
    """Add ``out``: the geohash of the coordinate strings, NULL outside ``region``.

    ``region`` is ``range`` (any usable latitude and longitude) or ``box``
    (strictly inside the service box). The strings are parsed once and the
    quantised coordinates materialised once per row, in their own
    projections, so the bit extraction reads columns instead of repeating
    the parsing. Avoid filtering on ``out`` right after this step: a pushed
    down predicate would inline the whole expression into the filter.
    """
    _check_precision(precision)
    if region not in ("range", "box"):
        raise ValueError("region must be 'range' or 'box'")
    total = 5 * precision
    long_bits, lat_bits = (total + 1) // 2, total // 2
    parsed = df.withColumns({"_gh_lat": parse_double(lat), "_gh_lon": parse_double(long)})
    la, lo = F.col("_gh_lat"), F.col("_gh_lon")
    if region == "box":
        b = box or SERVICE_BOX
        ok = (la > b["lat_min"]) & (la < b["lat_max"]) & (lo > b["long_min"]) & (lo < b["long_max"])
    else:
        ok = (la >= -90.0) & (la <= 90.0) & (lo >= -180.0) & (lo <= 180.0)
    quantised = parsed.withColumns(
        {
            "_gh_x": F.when(ok, _quantise(lo, 180.0, 360.0, long_bits)),
            "_gh_y": F.when(ok, _quantise(la, 90.0, 180.0, lat_bits)),
        }
    )
    return quantised.withColumn(
        out, _characters(F.col("_gh_x"), F.col("_gh_y"), precision)
    ).drop("_gh_lat", "_gh_lon", "_gh_x", "_gh_y")


def with_box_geohash(df: DataFrame, out: str, lat: str = "lat", long: str = "long", box=None) -> DataFrame:
    """Add the geohash of rows inside the service box, NULL for the others."""
    return with_geohash(df, out, lat, long, region="box", box=box)
