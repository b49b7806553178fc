"""The nearest district and price quantiles against brute force on invented rows."""

import math
import random
from collections import defaultdict

import pytest

from adlens.functions.geo import GEOHASH_ALPHABET
from adlens.operators.nearest import nearest_district
from adlens.operators.reports import win_price_quantiles
from tests.helpers import make_log


def center(geohash):
    bits = "".join(f"{GEOHASH_ALPHABET.index(c):05b}" for c in geohash)
    return [(int(bits[first::2], 2) + 0.5) * span / 2**20 - span / 2 for first, span in ((1, 180), (0, 360))]


def distance(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    inner = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(inner))


def check(spark, places, cells):
    log = make_log(spark, [{"lat": str(a), "long": str(b)} for a, b in places])
    known = spark.createDataFrame([(c, f"b {c}") for c in cells] + [("wx4g0ec", "short"), ("wx4g0ec1", ",,"), ("aaaaaaaa", "no cell")], "geohash string, business string")
    found = {(float(r.lat), float(r.long)): r for r in nearest_district(log, known).collect()}
    assert found.keys() == set(places)
    for place, r in found.items():
        away = {c: distance(place, center(c)) for c in cells}
        nearest = min(away.values(), default=None)
        assert r.geohash == min((c for c in cells if away[c] <= nearest + 1e-6), default=None)
        assert r.business == (r.geohash and f"b {r.geohash}")
        assert nearest is None or math.isclose(r.distance_km, away[r.geohash], rel_tol=1e-9)


def invented(seed, n):
    draw = random.Random(seed)
    towns = [(draw.uniform(4, 53), draw.uniform(74, 135)) for _ in range(4)]
    return [(draw.gauss(a, 0.05), draw.gauss(b, 0.05)) if draw.random() < 0.7 else (draw.uniform(4, 53), draw.uniform(74, 135)) for a, b in draw.choices(towns, k=n)]


@pytest.mark.parametrize("prefix", ["", "w", "8", "b", "zz", "00"])
def test_nearest_cell_near_and_far(spark, prefix):
    """Cells all over the world, only in the region, or only on its far side, at the date line and near the poles."""
    draw = random.Random(prefix)
    cells = {prefix + "".join(draw.choices(GEOHASH_ALPHABET, k=8 - len(prefix))) for _ in range(60)}
    check(spark, set(invented(6, 150)), cells | {max(cells)[:7] + c for c in "0z"})


def test_no_known_cell(spark):
    check(spark, {(30.0, 100.0)}, set())


def test_price_quantiles_are_prices_near_their_rank(spark):
    draw = random.Random(7)
    won = {"iseffective": 1, "isbilling": 1, "iswin": 1}
    rows = [{**won, "adplatformproviderid": draw.choice([None, 1, 1, 1, 1, 2]), "winprice": round(draw.expovariate(0.1), 1)} for _ in range(3000)]
    rows += [{**won, "adplatformproviderid": 3, "winprice": 5.0}, {**won, "winprice": None}, {**won, "winprice": math.nan}, {"winprice": 9.0}]
    prices = defaultdict(list)
    for r in rows[:3001]:
        prices[r["adplatformproviderid"]].append(r["winprice"])
    found = win_price_quantiles(make_log(spark, rows)).collect()
    assert {r.adplatformproviderid: r.wins for r in found} == {c: len(p) for c, p in prices.items()}
    for r in found:
        ranked = sorted(prices[r.adplatformproviderid])
        for share in (10, 50, 90):
            places = [i for i, price in enumerate(ranked, 1) if price == r[f"p{share}"]]
            assert min(abs(i - share * r.wins / 100) for i in places) <= max(r.wins / 100, 1)
