"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its 5-word shingles. Documents with equal sets are first
taken together. Every other one walks down several independent trees, branching at
each level on selected minwise tokens, so similar documents meet in the same nodes.
Small nodes are compared exhaustively on the full sets, in an order that stops as
soon as their documents are connected; larger ones link to a pivot and branch on.
Confirmed links are joined into components, so no pair needs to be listed twice.

Down to a threshold of 80 percent, a pair right at it is missed with a probability of
about 1 in 100,000, and a more similar one less often; lower thresholds miss more.

Results for odd input: null and empty texts, and those without a word, have no
shingles and are linked with nothing; fewer words than a shingle are one shingle;
repeated keys are one document each with their own text; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.span_hashes import mix, span_hashes
from adlens.operators.graph import component_edges

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
DEPTH = 3  # minwise tokens on the way to a first node: each tree has its own
TOKENS = 48
BRANCHINGS = 2  # how often a large node branches before what is left of it is compared block by block


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words, letters A-Z in lower case."""
    found = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not found:
        return np.zeros(0, dtype="uint64")
    data = b" ".join(found)
    spaces = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(data)]])
    n = max(0, len(found) - words)
    return np.unique(span_hashes(data, starts[: n + 1], ends[-n - 1 :]))


_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, TOKENS, dtype="uint64") * np.uint64(2) + np.uint64(1)


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """For each of TOKENS orders, the smallest shingle, as 32 bits."""
    best = np.full(TOKENS, 2**64 - 1, dtype="uint64")
    for part in np.array_split(hashes, len(hashes) // 20_000 + 1):
        np.minimum(best, (part[:, None] * _FACTORS).min(0, initial=np.uint64(2**64 - 1)), out=best)
    return (mix(best) >> np.uint64(32)).astype("uint32")


def trees_for(percent: int) -> int:
    """How many trees a threshold needs; the lower it is, the less often a pair meets in one of them."""
    return 12 if percent >= 85 else TOKENS // DEPTH


def _nodes(tokens: np.ndarray, trees: int) -> list[int]:
    path = tokens[: trees * DEPTH].reshape(trees, DEPTH).astype("uint64")
    node = np.arange(trees, dtype="uint64")
    for level in range(DEPTH):
        node = mix(node * np.uint64(31) + path[:, level] + np.uint64(1))
    return node.view("int64").tolist()


def similar(sets: list[np.ndarray], one: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set shares at least ``percent`` of its union with ``one``."""
    if not sets:
        return np.zeros(0, dtype=bool)
    sizes = np.array([len(s) for s in sets])
    joined = np.concatenate(sets)
    at = np.minimum(np.searchsorted(one, joined), len(one) - 1)
    common = np.add.reduceat((one[at] == joined).astype("int64"), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (sizes + len(one) - common)


def compare_node(ids: np.ndarray, tokens: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar documents of one small node: one for each document that joins a group.

    Every document reached is compared with all not reached yet. Pairs that agree
    on far fewer minwise tokens than their similarity would need are left out.
    """
    links, left = [], np.arange(len(ids))
    least = TOKENS * (percent / 100 - 0.35)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = left[(tokens[left] == tokens[one]).sum(1) >= least]
            near = near[similar([sets[i] for i in near], sets[one], percent)]
            links += [(int(ids[one]), int(ids[i])) for i in near]
            reached += near.tolist()
            left = np.setdiff1d(left, near, assume_unique=True)
    return links


def near_duplicates(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85, small_node: int = 4000
) -> DataFrame:
    """One row per document: its key, ``n_shingles``, ``component_id`` (the smallest key reachable) and ``kept``.

    Documents are linked if their sets share ``percent`` of their union. Keys are
    integers. ``small_node`` bounds the documents that one task compares at once.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    trees = trees_for(percent)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            tokens = [minwise_tokens(s) for s in sets]
            yield pd.DataFrame({
                "id": batch["id"], "n": [len(s) for s in sets],
                "same": [int(mix(s).sum(dtype="uint64").view("int64")) for s in sets], "tokens": [t.tobytes() for t in tokens],
            })

    described = rows.mapInPandas(describe, "id long, n long, same long, tokens binary").checkpoint()
    groups = described.filter("n > 0").groupBy("same", "n").agg(F.min_by("tokens", "id").alias("tokens"), F.min("id").alias("first")).checkpoint()

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes = [_nodes(np.frombuffer(t, dtype="uint32"), trees) for t in batch["tokens"]]
            yield pd.DataFrame({
                "node": np.array(nodes, dtype="int64").reshape(-1), "id": np.repeat(batch["first"].to_numpy(), trees),
            })

    members = groups.mapInPandas(walk, "node long, id long")
    met = _without_repeats(members).checkpoint()
    wanted = met.select("id").distinct()

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "tokens": [minwise_tokens(s).tobytes() for s in sets], "shingles": [s.tobytes() for s in sets]})

    sets = rows.join(wanted, "id", "left_semi").mapInPandas(full_sets, "id long, tokens binary, shingles binary").checkpoint()
    links, level = None, 0
    while True:
        in_blocks = level > BRANCHINGS
        compared = _compare_small(met if in_blocks else met.filter(F.col("size") <= small_node), sets, percent)
        links = compared if links is None else links.unionByName(compared)
        large = met.filter(F.col("size") > small_node)
        if in_blocks or large.isEmpty():
            break
        level += 1
        pivots, met = _branch(large, sets, percent, level, small_node)
        links = links.unionByName(pivots)
    joined = component_edges(links, "a", "b").select(F.col("hi").alias("first"), F.col("lo").alias("component"))
    labelled = groups.select("same", "n", "first").join(joined, "first", "left").select("same", "n", F.coalesce("component", "first").alias("component")).checkpoint()
    return described.select("id", "same", "n").join(labelled, ["same", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


def _without_repeats(members: DataFrame) -> DataFrame:
    """Members of nodes that hold two documents or more, with the node's size; nodes with the same members count once."""
    sizes = members.groupBy("node").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id") % 1_000_000_007).alias("who"), F.min("id").alias("pivot"))
    sizes = sizes.filter("size > 1").groupBy("size", "who", "pivot").agg(F.min("node").alias("node")).drop("who").checkpoint()
    return members.join(sizes, "node")


def _compare_small(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def solve(node: pd.DataFrame) -> pd.DataFrame:
        node = node.sort_values("id")
        tokens = np.stack([np.frombuffer(t, dtype="uint32") for t in node["tokens"]])
        links = compare_node(node["id"].to_numpy(), tokens, [np.frombuffer(s, dtype="uint64") for s in node["shingles"]], percent)
        return pd.DataFrame(links, columns=["a", "b"])

    return met.select("node", "id").join(sets, "id").groupBy("node").applyInPandas(solve, "a long, b long").checkpoint()


def _branch(large: DataFrame, sets: DataFrame, percent: int, level: int, small_node: int) -> tuple[DataFrame, DataFrame]:
    """Link a large node's documents to its pivot, and deal out nodes not yet connected by further minwise tokens.

    A node that is still large after BRANCHINGS levels holds documents too alike to
    part: it is cut into blocks, and every two blocks become a node.
    """
    pivot_sets = large.select("pivot").distinct().join(sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("other")), "pivot").checkpoint()
    pairs = large.select("node", "size", "pivot", "id").join(sets, "id").join(pivot_sets, "pivot")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [bool(similar([np.frombuffer(a, dtype="uint64")], np.frombuffer(b, dtype="uint64"), percent)[0]) for a, b in zip(batch["shingles"], batch["other"])]
            yield batch[["node", "size", "pivot", "id", "tokens"]].assign(alike=alike)

    checked = pairs.mapInPandas(check, "node long, size long, pivot long, id long, tokens binary, alike boolean").checkpoint()
    links = checked.filter("alike AND id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    open_nodes = checked.groupBy("node").agg(F.min("alike").alias("connected")).filter("NOT connected").select("node").checkpoint()

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each node picks its own two pairs of tokens, and a document follows both."""
        for batch in batches:
            nodes, ids = [], []
            for node, i, t in zip(batch["node"], batch["id"], batch["tokens"]):
                draw = mix(np.arange(TOKENS, dtype="uint64") + np.array(node).astype("int64").view("uint64") + np.uint64(level * 1000))
                picked = np.argsort(draw)[:4]
                steps = mix(draw[picked] + np.frombuffer(t, dtype="uint32")[picked])
                nodes += mix(steps[:2] * np.uint64(31) + steps[2:]).view("int64").tolist()
                ids += [i, i]
            yield pd.DataFrame({"node": nodes, "id": ids})

    left = checked.join(open_nodes, "node")
    if level <= BRANCHINGS:
        deeper = left.select("node", "id", "tokens").mapInPandas(descend, "node long, id long")
    else:
        blocks = F.greatest(F.ceil(F.col("size") * 2 / small_node), F.lit(2)).cast("int")
        dealt = left.select("node", "id", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
        other = dealt.select("node", "id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        deeper = other.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "id")
    return links, _without_repeats(deeper).checkpoint()


def drop_near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """``documents`` with one document of each component kept, columns unchanged."""
    found = near_duplicates(documents, key=key, text=text, words=words, percent=percent)
    gone = found.filter("NOT kept").select(F.col(key).alias("gone")).distinct()
    return documents.join(gone, documents[key].cast("long") == gone["gone"], "left_anti")
