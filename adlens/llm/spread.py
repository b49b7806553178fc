"""Order a table over many tasks, however many rows one group holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.stored import stored


def spread(table: DataFrame, order: list[str | Column], label: str) -> DataFrame:
    """``table`` sorted by ``order`` and stored, with the number of each row's ``part`` and its ``row`` there.

    Parts follow each other in order and hold about equally many rows, so a large group
    spans several of them.
    """
    place = F.monotonically_increasing_id()
    ordered = table.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place)
    part, row = F.shiftright("place", 33).cast("int"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return stored(ordered.withColumns({"part": part, "row": row}).drop("place"), label)


def ranked(table: DataFrame, group: list[str], order: list[str | Column], label: str) -> DataFrame:
    """``table`` with each row's ``rank`` within its group, from 0, and the ``size`` of the group; also ``part`` and ``row``.

    Only one row per group and part is counted up, never the rows of a whole group.
    Null groups are groups of their own.
    """
    rows = spread(table, [F.col(g).asc_nulls_first() for g in group] + order, label)
    of_group = Window.partitionBy(*group)
    earlier = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*group, "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    parts = parts.select(
        *(F.col(g).alias(f"_{g}") for g in group), F.col("part").alias("_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(of_group).alias("size"),
    )
    same = F.col("part") == F.col("_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    joined = rows.join(parts, same).withColumn("rank", F.col("row") + F.col("shift"))
    return joined.select(*rows.columns, "rank", "size")


def running_totals(rows: DataFrame, group: str, totals: dict[str, Column]) -> DataFrame:
    """``rows`` of :func:`ranked` with the sum of each column over the rows of the group up to and including this one."""
    in_part = Window.partitionBy(group, "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "part").agg(*(F.sum(v).alias(c) for c, v in totals.items()))
    # Only groups that go on over several parts have anything to carry over.
    carried = parts.select(group, "part", *(F.sum(c).over(earlier).alias(f"{c}_before") for c in totals)).dropna()
    summed = rows.withColumns({c: F.sum(v).over(in_part) for c, v in totals.items()}).join(carried, [group, "part"], "left")
    return summed.withColumns({c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in totals}).drop(*(f"{c}_before" for c in totals))
