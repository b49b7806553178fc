"""A Merkle manifest of a data set: one digest for all of it, and a proof for every document.

Each document is a leaf. The leaves of a source, in order of their keys, are hashed three
at a time, then the results three at a time, until one digest is left for the source; the
digests of all sources are hashed together in the same way. Whoever holds a document, its
proof and the root can tell that not a character of it was changed.

A leaf's rank, written in base three, says which way leads to it from the top. The tree is
built in blocks of ``3 ** DIGITS`` nodes: grouping by all digits but the last puts up to
three nodes into the struct of their parent, the next digit is grouped away in turn, and so
on, in one shuffle. The top of each block is a leaf of the tree above, which is built alike.
Each finished block is then taken apart from the top, handing the siblings' digests down, so
that proofs come out of one row and no row ever looks for its siblings.

Results for odd input: an empty table gives an empty manifest; null values, null keys and
null sources are allowed and come first; documents with equal keys are ordered by their
digests; repeated documents have a leaf each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.spread import ranked
from adlens.llm.stored import stored

DIGITS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values one after the other, each with its length in front so that none can run into the next."""

    def spelled(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, values)), 256)


def folded(leaf: Column, levels: Column) -> Column:
    """The digest at the top of a tree, computed again from a leaf and the digests beside its path."""
    return F.aggregate(levels, leaf, lambda below, beside: F.sha2(F.concat(beside["before"], below, beside["after"]), 256))


def _grouped(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Blocks of nodes as one row each: the digest on top and, nested below it, all nodes.

    ``nodes`` have the columns of ``group``, ``rank``, ``size``, ``height`` (the levels
    still to climb) and ``node``, a struct that holds at least a digest.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    cut = nodes.withColumns({d: F.floor(F.col("rank") / 3**i) % 3 for i, d in enumerate(digits)})
    cut = cut.withColumn("block", F.floor(F.col("rank") / 3**DIGITS)).repartition(*group, "block")
    for i, digit in enumerate(digits):
        below = F.array_sort(F.collect_list(F.struct(digit, "node")))
        cut = cut.groupBy(*group, "size", "height", "block", *digits[i + 1 :]).agg(below.alias("below"))
        children = F.col("below.node")
        hashed = F.sha2(F.array_join(children["digest"], ""), 256)
        digest = F.when(F.col("height") > i, hashed).otherwise(children[0]["digest"])
        cut = cut.withColumn("node", F.struct(digest.alias("digest"), children.alias("below"))).drop("below")
    return cut


def _taken_apart(blocks: DataFrame) -> Column:
    """All nodes of a block, each with the digests beside its path: ``levels`` from the bottom to the top."""
    no_levels = F.array().cast("array<struct<before: string, after: string>>")
    nodes = F.array(F.struct(F.coalesce("above", no_levels).alias("levels"), F.col("node")))
    for i in reversed(range(DIGITS)):
        nodes = F.flatten(F.transform(nodes, _children_of(F.col("height") > i)))
    return nodes


def _children_of(hashed: Column) -> Callable[[Column], Column]:
    """A function from a node to its children, each with its siblings' digests if the parent was ``hashed`` from them."""

    def children(parent: Column) -> Column:
        digests = parent["node"]["below"]["digest"]

        def child(node: Column, place: Column) -> Column:
            before, after = F.slice(digests, F.lit(1), place), F.slice(digests, place + 2, F.lit(3))
            beside = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            levels = F.when(hashed, F.concat(F.array(beside), parent["levels"])).otherwise(parent["levels"])
            return F.struct(levels.alias("levels"), node.alias("node"))

        return F.transform(parent["node"]["below"], child)

    return children


def climb(nodes: DataFrame, group: list[str], levels: int) -> DataFrame:
    """``nodes`` with ``levels`` (what lies beside the path to the top of their group) and the ``top`` digest.

    ``levels`` is the height of the tallest group's tree.
    """
    blocks = _grouped(nodes, group)
    if levels <= DIGITS:
        blocks = blocks.withColumns({"above": F.lit(None), "top": F.col("node.digest")})
    else:
        blocks = stored(blocks, "manifest-blocks")
        tops = blocks.select(
            *group, "size", F.col("block").alias("rank"), F.greatest(F.col("height") - DIGITS, F.lit(0)).alias("height"),
            F.struct("node.digest").alias("node"),
        )
        above = climb(tops, group, levels - DIGITS).select(*group, F.col("rank").alias("block"), F.col("levels").alias("above"), "top")
        # One row from below and one from above for every block.
        both = blocks.unionByName(above, allowMissingColumns=True).groupBy(*group, "block")
        blocks = both.agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("size", "height", "node", "above", "top")))
    rows = blocks.select(*group, "size", "height", "block", "top", F.posexplode(_taken_apart(blocks)).alias("place", "found"))
    rank = (F.col("block") * 3**DIGITS + F.col("place")).alias("rank")
    return rows.select(*group, "size", rank, "top", "found.levels", "found.node")


def _height(size: Column) -> Column:
    """How often a group of this size is hashed by threes until one digest is left."""
    powers = F.split(F.lit(",".join(str(3**i) for i in range(39))), ",").cast("array<bigint>")
    return F.size(F.filter(powers, lambda leaves: leaves < size))


def _tallest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("height")).first()[0] or 0


def manifest(documents: DataFrame, presented: Column | None = None, *, key: str = "doc_id", group: str = "source", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """A proof for every document: its ``leaf``, the digests beside its path, its source's ``subroot`` and the ``root``.

    ``levels`` holds, from the leaf up to the root, the digests ``before`` and ``after``
    the path, so ``folded(leaf, levels)`` gives the root. ``presented`` is the digest of
    the document as someone else holds it; by default that of the document itself.
    """
    leaf = leaf_digest(*fields)
    rows = documents.select(
        F.col(group).alias("_group"), F.col(key).alias("_key"), leaf.alias("digest"),
        (leaf if presented is None else presented).alias("presented"),
    )
    order = [F.col("_key").asc_nulls_first(), F.col("digest")]
    leaves = ranked(rows, ["_group"], order, "manifest-leaves")
    leaves = leaves.withColumn("height", _height(F.col("size"))).withColumn("node", F.struct("digest", "_key", "presented"))
    leaves = leaves.select("_group", "rank", "size", "height", "node")
    proofs = stored(climb(leaves, ["_group"], _tallest(leaves)), "manifest-proofs")

    sources = proofs.filter("rank = 0").select(F.struct(F.col("top").alias("digest"), F.col("_group").alias("source")).alias("node"), F.col("_group"))
    sources = ranked(sources.withColumn("all", F.lit(0)), ["all"], [F.col("_group").asc_nulls_first()], "manifest-sources")
    sources = sources.withColumn("height", _height(F.col("size"))).drop("_group")
    roots = climb(sources, ["all"], _tallest(sources))
    roots = roots.select(F.col("node.source").alias("_source"), F.col("levels").alias("above"), F.col("top").alias("root"))
    whole = proofs.join(roots, F.col("_group").eqNullSafe(F.col("_source")))
    return whole.select(
        F.col("node._key").alias(key), F.col("_group").alias(group), F.col("node.digest").alias("leaf"), F.col("node.presented").alias("presented"),
        F.concat("levels", "above").alias("levels"), F.col("top").alias("subroot"), "root",
    )


def proof_digest(levels: Column) -> Column:
    """One digest for all the digests beside a path, from the bottom to the top and from left to right."""
    return F.sha2(F.array_join(F.transform(levels, lambda x: F.concat(x["before"], x["after"])), ""), 256)
