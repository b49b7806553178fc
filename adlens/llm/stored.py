"""Intermediate results as compressed tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlens.session import fresh_path


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write ``table`` as Parquet and read it again.

    Like a checkpoint this cuts the lineage and outlives lost executors. It takes a
    fraction of the disk, and Spark then knows the true size, so that it ships small
    tables to the large ones they are joined with instead of shuffling both.
    """
    path = fresh_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
