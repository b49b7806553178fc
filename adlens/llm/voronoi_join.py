"""Exact top-k search by inner product as a Voronoi nearest-neighbour join.

Rows are grouped by their nearest pivot. A summary of each group (its radius and
its few rows nearest the pivot) bounds the scores a query can reach there, from
above and from below, so a query is sent only to groups that may hold one of its
best rows, and is solved there exactly.

Results for odd input: rows whose vector is null, or holds null or non-finite
components, take no part; vectors of different lengths are searched apart, each among
those of its own length; repeated vectors tie and the smaller id comes first;
with fewer candidates than asked for, all are returned; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.vector_blocks import best_per_query, bounded_sample, matrix, search_each_length, usable_vectors


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T, 0))


def top_k_inner_product(
    table: DataFrame, is_query: Column, *, k: int = 5, scale: float = 256.0, key: str = "vec_id", vector: str = "embedding", pivots: int = 64
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that meets ``is_query``.

    Components become ``floor(scale * x)``, so scores are exact integers (as long as
    they stay below 2^53). ``pivots`` is the number of groups, chosen by hash.
    Returns ``query_id, rank, vec_id, score``.
    """
    return search_each_length(table, vector, lambda some: _search(some, is_query, k, scale, key, vector, pivots))


def _search(table: DataFrame, is_query: Column, k: int, scale: float, key: str, vector: str, pivots: int) -> DataFrame:
    """:func:`top_k_inner_product` for vectors of one length."""
    marked = table.withColumn("_is_query", F.coalesce(is_query, F.lit(False)))
    quantised = F.transform("vector", lambda v: F.floor(v * scale).cast("double"))
    rows = usable_vectors(marked, key, vector).withColumn("vector", quantised)
    queries = usable_vectors(marked.filter("_is_query"), key, vector).withColumn("vector", quantised)
    centres = np.unique(bounded_sample(rows, pivots), axis=0)
    id_type = table.schema[key].dataType
    if not len(centres):
        return table.sparkSession.createDataFrame([], T.StructType([T.StructField("query_id", id_type), T.StructField("rank", T.IntegerType()), T.StructField("vec_id", id_type), T.StructField("score", T.LongType())]))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                d = _distances(matrix(batch["vector"]), centres)
                yield batch.assign(cell=d.argmin(1).astype("int32"), distance=d.min(1))

    assigned = rows.mapInPandas(assign, T.StructType([*rows.schema.fields]).add("cell", T.IntegerType()).add("distance", T.DoubleType())).checkpoint()
    # The nearest k + 1 of a group: one of them may be the query itself.
    summary = {r["cell"]: r for r in assigned.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    near = assigned.select("cell", "distance").withColumn("place", F.row_number().over(_nearest_first())).filter(F.col("place") <= k + 1).collect()
    cells = np.array([r["cell"] for r in near])
    inner = np.array([r["distance"] for r in near])
    groups = np.array(sorted(summary))
    radius = np.array([summary[c]["radius"] for c in groups])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                q = matrix(batch["vector"])
                length = np.sqrt((q**2).sum(1))[:, None]
                to_pivots = q @ centres.T
                low = np.sort(to_pivots[:, cells] - length * inner, axis=1)[:, ::-1]
                least = low[:, k] if low.shape[1] > k else np.full(len(q), -np.inf)
                high = to_pivots[:, groups] + length * radius
                slack = 1e-6 * (1 + np.abs(high))  # for rounding
                yield batch.assign(cells=[groups[h].tolist() for h in high + slack >= least[:, None]])

    routed = queries.mapInPandas(route, T.StructType([*queries.schema.fields]).add("cells", T.ArrayType(T.IntegerType())))
    counts = {int(c): summary[c]["n"] for c in summary}
    found = best_per_query(assigned.select("cell", "id", "vector"), routed, counts, queries.count(), k, lambda q, x: q @ x.T, id_type)
    return found.withColumn("score", F.col("score").cast("long"))


def _nearest_first():
    from pyspark.sql import Window

    return Window.partitionBy("cell").orderBy("distance")
