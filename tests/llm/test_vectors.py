"""Vector searches against brute force, with missing, repeated and odd vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm.multi_index import approximate_neighbours
from adlens.llm.voronoi_join import top_k_inner_product

SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    x = np.random.default_rng(3).normal(0, 0.2, (500, 8)).astype("float32")
    x[100:160] = x[100]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows[10], rows[20], rows[21], rows[22] = (10, None), (20, [math.nan] * 8), (21, [None] + [0.1] * 7), (22, [0.0] * 8)
    return rows


def best(rows, score):
    good = [(i, np.array(v, dtype="float64")) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    out = {}
    for q, a in good:
        if q % 50 == 0:
            out[q] = sorted(((-score(a, b), i) for i, b in good if i != q))[:5]
    return out


def test_exact_search(spark, vectors):
    rows = top_k_inner_product(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 50 == 0, pivots=16).collect()
    expected = best(vectors, lambda a, b: int((np.floor(256 * a) * np.floor(256 * b)).sum()))
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == expected


def test_approximate_search_finds_nine_in_ten(spark, vectors):
    rows = approximate_neighbours(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    usable = [r for r in vectors if r[0] != 22]
    cosine = lambda a, b: round(float(a @ b / math.sqrt((a @ a) * (b @ b))), 9)
    expected = best(usable, cosine)
    hits = sum(round(r.score, 9) >= -expected[r.query_id][-1][0] for r in rows)
    assert len(rows) == 50 and hits >= 45


@pytest.mark.parametrize("search", [top_k_inner_product, approximate_neighbours])
def test_few_and_no_rows(spark, search):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in search(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert search(few.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("search", [top_k_inner_product, approximate_neighbours])
def test_each_length_is_searched_apart(spark, search):
    rows = [(0, [1.0, 2.0, 3.0]), (1, [3.0, 2.0, 1.0]), (2, [1.0, 0.0, 0.0]), (50, [1.0, 2.0]), (51, [2.0, 1.0]), (52, None), (53, [])]
    found = search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (0, 2), (50, 51)}
