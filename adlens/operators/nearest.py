"""The nearest known business district of a place, however far away.

The world is one cell of the first grid, and every grid cuts the cells before into four. One known point of
every cell stands for it, and the nearest of those that share a cell with a place, in any
grid, shows how far the place has to look at most. The finest grid whose cells are wider than
that holds the nearest point of all in the place's cell or one of the eight around it. So a
place in a town looks around the corner and one at sea looks far, and neither is compared
with all known points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.common import parse_double
from adlens.functions.geo import GEOHASH_ALPHABET
from adlens.operators.geo import distinct_coordinates

EARTH_RADIUS_KM = 6371.0
GRIDS = 14  # down to cells about 2.4 km high
SAME_DISTANCE_KM = 1e-6
_CELL = ["grid", "x", "y"]


def known_cells(districts: DataFrame) -> DataFrame:
    """The dictionary's proper geohash cells that name a district, with ``center_lat`` and ``center_long``."""
    proper = (F.length("geohash") == 8) & F.col("geohash").rlike(f"^[{GEOHASH_ALPHABET}]{{8}}") & F.col("business").rlike("[^,]")
    digits = [F.expr(f"position(substr(geohash, {i + 1}, 1), '{GEOHASH_ALPHABET}')").cast("long") - 1 for i in range(8)]
    whole = sum((F.shiftleft(d, 5 * (7 - i)) for i, d in enumerate(digits)), F.lit(0).cast("long"))
    # Longitude and latitude take turns in the 40 bits, longitude first.
    half = lambda first: sum((F.shiftleft(F.shiftright("bits", 39 - first - 2 * i).bitwiseAND(1), 19 - i) for i in range(20)), F.lit(0).cast("long"))
    cells = districts.where(proper).select("geohash", "business", whole.alias("bits"))
    middle = lambda first, span: (half(first) + 0.5) * (span / 2**20) - span / 2
    return cells.select("geohash", "business", middle(1, 180.0).alias("center_lat"), middle(0, 360.0).alias("center_long"))


def distance_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """The great-circle distance of two points on a sphere (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2.0)
    inner = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(long, other_long)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(inner)))


def _cells_across(grid: Column) -> Column:
    return F.pow(F.lit(2.0), grid)


def _cell_of(lat: Column, long: Column, grid: Column) -> tuple[Column, Column]:
    """The column and row of the cell that holds a point; columns go round the world."""
    across = _cells_across(grid)
    return F.pmod(F.floor((long + 180.0) / 360.0 * across), across.cast("long")), F.floor((lat + 90.0) / 180.0 * across)


def _in_all_grids(points: DataFrame, lat: str, long: str) -> DataFrame:
    """Each point once for every grid, with the cell it lies in."""
    every = points.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))))
    x, y = _cell_of(F.col(lat), F.col(long), F.col("grid"))
    return every.withColumns({"x": x, "y": y})


def nearest_district(log: DataFrame, districts: DataFrame) -> DataFrame:
    """``lat, long, geohash, business, distance_km`` for every distinct place of the log in the service box.

    The nearest cell by its centre; among cells within a millimetre of the
    nearest, the smallest geohash. All three are NULL if no cell is known.
    """
    places = distinct_coordinates(log).withColumns({"at_lat": parse_double("lat"), "at_long": parse_double("long")})
    known = _in_all_grids(known_cells(districts), "center_lat", "center_long")
    here = F.col("at_lat"), F.col("at_long")
    away = distance_km(*here, F.col("center_lat"), F.col("center_long"))

    standing_in = known.groupBy(*_CELL).agg(F.min_by(F.struct("center_lat", "center_long"), "geohash").alias("one")).select(*_CELL, "one.*")
    bounds = _in_all_grids(places, "at_lat", "at_long").join(standing_in, _CELL).groupBy("lat", "long", "at_lat", "at_long").agg(F.min(away).alias("bound"))

    # What lies outside the cells around a place's own is a cell's height or width away at least; a width is shorter to the north.
    def reach(grid: int) -> Column:
        height, width = (F.radians(F.lit(min(span / 2**grid, 90.0))) for span in (180.0, 360.0))
        return EARTH_RADIUS_KM * F.least(height, F.asin(F.cos(F.radians("at_lat")) * F.sin(width)))

    far_enough = F.coalesce(*(F.when(F.col("bound") + 2 * SAME_DISTANCE_KM < reach(g), g) for g in reversed(range(1, GRIDS))), F.lit(0))
    around = bounds.withColumn("grid", far_enough)
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    x, y = _cell_of(*here, F.col("grid"))
    around_world = _cells_across(F.col("grid")).cast("long")
    cells = F.array_distinct(F.transform(steps, lambda s: F.struct(F.pmod(x + s["i"], around_world).alias("x"), (y + s["j"]).alias("y"))))
    around = around.select("lat", "long", "at_lat", "at_long", "grid", F.inline(cells))
    met = around.join(known, _CELL).select("lat", "long", "geohash", "business", away.alias("distance_km"))
    of_place = Window.partitionBy("lat", "long")
    near = met.withColumn("least", F.min("distance_km").over(of_place)).where(F.col("distance_km") <= F.col("least") + SAME_DISTANCE_KM)
    found = near.groupBy("lat", "long").agg(F.min(F.struct("geohash", "business", "distance_km")).alias("found"))
    return places.select("lat", "long").join(found, ["lat", "long"], "left").select("lat", "long", "found.*")
