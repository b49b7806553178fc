"""Small hand-built inputs for operator tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType

from adlens.schema import LOG_COLUMNS, LOG_SCHEMA


def log_row(**values) -> tuple:
    """A typed ad log row: '' for strings, 0 for numbers, except the given values."""
    unknown = set(values) - {n for n, _ in LOG_COLUMNS}
    if unknown:
        raise KeyError(sorted(unknown))
    row = []
    for name, dtype in LOG_COLUMNS:
        if name in values:
            row.append(values[name])
        elif isinstance(dtype, IntegerType):
            row.append(0)
        elif isinstance(dtype, DoubleType):
            row.append(0.0)
        else:
            row.append("")
    return tuple(row)


def make_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([log_row(**r) for r in rows], LOG_SCHEMA)


def log_line(**values) -> str:
    """A raw comma-joined log line for the given values."""
    return ",".join("" if v is None else str(v) for v in log_row(**values))


def lines(spark: SparkSession, texts: list[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in texts], "value string")
