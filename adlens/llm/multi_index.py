"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are brought to length one and cut into two halves, each quantised to its
nearest centroid; a pair of centroids names a cell. A query visits cells in the
order of their summed distance, found with a heap over the two sorted centroid
lists, until it has seen enough rows, and those are ranked by their exact cosine.

Results for odd input: null and zero vectors, and those holding null or non-finite
components, take no part; vectors of different lengths are searched apart, each among
those of its own length; repeated vectors tie and the smaller id comes first;
with fewer candidates than asked for, all that the visited cells hold are returned;
an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.vector_blocks import best_per_query, bounded_sample, matrix, search_each_length, usable_vectors


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _apart(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * x @ centroids.T


def _centroids(x: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows; a centroid that loses all its rows stays where it was."""
    found = np.unique(x, axis=0)
    found = found[np.linspace(0, len(found) - 1, min(n, len(found))).astype(int)]
    for _ in range(rounds):
        at = _apart(x, found).argmin(1)
        for c in np.unique(at):
            found[c] = x[at == c].mean(0)
    return found


@dataclass(frozen=True)
class MultiIndex:
    """The centroids of both halves, and how many rows each cell holds."""

    first: np.ndarray
    second: np.ndarray
    counts: dict[int, int]

    def cells(self, x: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return _apart(x[:, :half], self.first).argmin(1) * len(self.second) + _apart(x[:, half:], self.second).argmin(1)

    def visit(self, query: np.ndarray, enough: int) -> list[int]:
        """Cells in the order of summed distance until they hold ``enough`` rows."""
        half = self.first.shape[1]
        a, b = _apart(query[None, :half], self.first)[0], _apart(query[None, half:], self.second)[0]
        by_a, by_b = np.argsort(a), np.argsort(b)
        heap, pushed, seen, cells = [(a[by_a[0]] + b[by_b[0]], 0, 0)], {(0, 0)}, 0, []
        while heap and seen < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(by_a[i]) * len(b) + int(by_b[j])
            if cell in self.counts:
                cells.append(cell)
                seen += self.counts[cell]
            for nxt in ((i + 1, j), (i, j + 1)):
                if nxt[0] < len(a) and nxt[1] < len(b) and nxt not in pushed:
                    pushed.add(nxt)
                    heapq.heappush(heap, (a[by_a[nxt[0]]] + b[by_b[nxt[1]]], *nxt))
        return cells


def needed_share(index: MultiIndex, sample: np.ndarray, k: int, recall: float, n_queries: int = 300) -> float:
    """The share of rows a query must visit to find ``recall`` of its true neighbours, measured within the sample."""
    at = index.cells(sample)
    counts = dict(zip(*(x.tolist() for x in np.unique(at, return_counts=True))))
    index, shares = MultiIndex(index.first, index.second, counts), []
    for i in range(0, len(sample), max(1, len(sample) // n_queries)):
        near = sample @ sample[i]
        near[i] = -np.inf
        cells = index.visit(sample[i], len(sample))
        seen = dict(zip(cells, np.cumsum([counts[c] for c in cells]) / len(sample)))
        shares += [seen[at[j]] for j in np.argsort(-near)[:k] if j != i]
    return float(np.quantile(shares, recall)) if shares else 1.0


def cosine(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    return (q @ x.T) / (np.sqrt((q**2).sum(1))[:, None] * np.sqrt((x**2).sum(1)))


def approximate_neighbours(
    table: DataFrame, is_query: Column, *, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    centroids: int = 16, fit_rows: int = 10_000, recall: float = 0.95,
) -> DataFrame:
    """The ``k`` nearest rows found for each row that meets ``is_query``.

    Centroids are fitted on at most ``fit_rows`` vectors; every row is indexed. A
    query visits cells until they hold the share of rows that gave this ``recall``
    within the sample. Returns ``query_id, rank, vec_id, score`` with the exact
    cosine of the original vectors.
    """
    return search_each_length(table, vector, lambda some: _search(some, is_query, k, key, vector, centroids, fit_rows, recall))


def _search(table: DataFrame, is_query: Column, k: int, key: str, vector: str, centroids: int, fit_rows: int, recall: float) -> DataFrame:
    """:func:`approximate_neighbours` for vectors of one length."""
    marked = table.withColumn("_is_query", F.coalesce(is_query, F.lit(False)))
    some = F.exists("vector", lambda v: v != 0)
    rows, queries = usable_vectors(marked, key, vector).filter(some), usable_vectors(marked.filter("_is_query"), key, vector).filter(some)
    sample = bounded_sample(rows, fit_rows)
    id_type = table.schema[key].dataType
    if not len(sample):
        return table.sparkSession.createDataFrame([], T.StructType([T.StructField("query_id", id_type), T.StructField("rank", T.IntegerType()), T.StructField("vec_id", id_type), T.StructField("score", T.DoubleType())]))
    sample, half = _unit(sample), sample.shape[1] // 2
    empty = MultiIndex(_centroids(sample[:, :half], centroids), _centroids(sample[:, half:], centroids), {})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=empty.cells(_unit(matrix(batch["vector"]))).astype("int32"))

    indexed = rows.mapInPandas(assign, T.StructType([*rows.schema.fields]).add("cell", T.IntegerType())).checkpoint()
    counts = {r["cell"]: r["count"] for r in indexed.groupBy("cell").count().collect()}
    index = MultiIndex(empty.first, empty.second, counts)
    enough = max(k + 1, math.ceil(needed_share(empty, sample, k, recall) * sum(counts.values())))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cells=[index.visit(q, enough) for q in _unit(matrix(batch["vector"]))])

    routed = queries.mapInPandas(route, T.StructType([*queries.schema.fields]).add("cells", T.ArrayType(T.IntegerType())))
    return best_per_query(indexed.select("cell", "id", "vector"), routed, counts, queries.count(), k, cosine, id_type)
