"""What the vector searches share: usable vectors, and scoring of queries against cells in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 20_000
QUERY_ROWS = 20_000


def search_each_length(table: DataFrame, vector: str, search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``search`` run on the vectors of each length apart, since only vectors of one length can be compared."""
    lengths = table.select(F.size(vector).alias("n")).filter("n > 0").distinct().orderBy("n").collect()
    found = [search(table.filter(F.size(vector) == r["n"])) for r in lengths]
    return reduce(DataFrame.union, found) if found else search(table)


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows without missing or non-finite components."""
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    fine = ~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.select(F.col(key).alias("id"), x.alias("vector")).filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & fine)


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype="float64") for v in column]) if len(column) else np.zeros((0, 0))


def bounded_sample(rows: DataFrame, limit: int) -> np.ndarray:
    """At most ``limit`` vectors, chosen by hash, as a matrix on the driver."""
    return matrix(rows.orderBy(F.xxhash64("id"), "id").limit(limit).select("vector").toPandas()["vector"])


def best_per_query(
    data: DataFrame, probes: DataFrame, cell_counts: dict[int, int], n_queries: int, k: int,
    score: Callable[[np.ndarray, np.ndarray], np.ndarray], id_type: T.DataType,
) -> DataFrame:
    """The ``k`` best rows of the probed cells for each query: ``query_id, rank, vec_id, score``.

    ``data`` has ``cell, id, vector``; ``probes`` has a row for each query and the
    ``cells`` it must see. A large cell is dealt over several blocks and each query
    goes to all of them; many queries are dealt over groups in the same way, so a
    task never holds more than a block of rows and a group of queries. A query's
    own row is not a candidate; ties go to the smaller id.
    """
    blocks = {c: -(-n // BLOCK_ROWS) for c, n in cell_counts.items()}
    groups = max(1, -(-n_queries // QUERY_ROWS))
    per_cell = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)) if blocks else F.create_map(F.lit(0), F.lit(1))

    def dealt(column: Column, n) -> Column:
        return F.pmod(F.xxhash64(column), n).cast("int")

    data = data.select(
        "cell", dealt(F.col("id"), per_cell[F.col("cell")]).alias("block"),
        (F.explode(F.sequence(F.lit(0), F.lit(groups - 1))) if groups > 1 else F.lit(0)).alias("part"), "id", "vector",
    )
    probes = probes.select("id", "vector", F.explode("cells").alias("cell"))
    probes = probes.select(
        "cell", F.explode(F.sequence(F.lit(0), per_cell[F.col("cell")].cast("int") - 1)).alias("block"), dealt(F.col("id"), F.lit(groups)).alias("part"), "id", "vector"
    )
    schema = T.StructType([T.StructField("query_id", id_type), T.StructField("vec_id", id_type)]).add("score", T.DoubleType())

    def solve(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("id", kind="stable")
        ids, x, found = rows["id"].to_numpy(), matrix(rows["vector"]), []
        step = max(1, 4_000_000 // len(ids))
        for start in range(0, len(queries), step):
            some = queries.iloc[start : start + step]
            scores = score(matrix(some["vector"]), x)
            for q, s in zip(some["id"].to_numpy(), scores):
                cut = np.partition(s, len(s) - k - 1)[len(s) - k - 1] if len(s) > k + 1 else s.min()
                near = np.flatnonzero(s >= cut)  # all that tie with the last one
                near = near[ids[near] != q]
                near = near[np.argsort(-s[near], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": q, "vec_id": ids[near], "score": s[near]}))
        return pd.concat(found, ignore_index=True)

    keys = ["cell", "block", "part"]
    near = data.groupBy(*keys).cogroup(probes.groupBy(*keys)).applyInPandas(solve, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
