"""Sinks: Parquet, partitioned Parquet, JSON lines, report text, SQL tables and profile stores.

Writers only add write options to a DataFrame plan; none of them collects
data to the driver. Small reports may be written as a single file, which
shuffles the finished report (not its input) into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import METRICS, MONEY_METRICS

# How a NULL value is spelled in report text, so that it reads back apart from ''.
TEXT_NULL = "\\N"
COMPRESSED_LINES = 20_000


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "errorifexists") -> None:
    """Parquet with the given codec; by default the write fails if ``path`` exists."""
    df.write.mode(mode).option("compression", codec).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    codec: str = "snappy",
    keys: tuple[str, ...] = ("provincename", "cityname"),
    mode: str = "errorifexists",
) -> None:
    """Parquet partitioned by ``keys`` (province, then city).

    The rebalance hint groups rows of one partition value together, while
    adaptive execution splits a hot value (a province holding a third of the
    log) over several tasks and merges tiny ones, so files stay evenly sized.
    """
    df.hint("rebalance", *keys).write.mode(mode).option("compression", codec).partitionBy(
        *keys
    ).parquet(path)


def write_json(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite", codec: str = "none") -> None:
    """JSON lines; ``single_file`` is meant for small finished reports.

    Wide logs repeat every column's name on each line, so a ``codec`` such as "lz4" saves most of
    their disk. Compressed files are read whole, so they then hold a bounded number of lines each.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode(mode).option("compression", codec)
    if codec != "none" and not single_file:
        writer = writer.option("maxRecordsPerFile", COMPRESSED_LINES)
    writer.json(path)


# CSV from which strings come back as they were: quotes doubled, white space kept, and NULL told from ''.
CSV_OPTIONS = {"escape": '"', "nullValue": TEXT_NULL, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV without a header; lines can't hold line breaks."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


# Signs that would end a line or a field, and how report text spells them; the
# backslash comes first, so that every other spelling stays its own.
TEXT_ESCAPES = {"\\": "\\e", "\n": "\\n", "\r": "\\r", ",": "\\c"}


def _text_field(c: Column) -> Column:
    for sign, spelling in TEXT_ESCAPES.items():
        c = F.replace(c.cast("string"), F.lit(sign), F.lit(spelling))
    return F.coalesce(c, F.lit(TEXT_NULL))


def _from_text(c: Column) -> Column:
    value = F.when(c != F.lit(TEXT_NULL), c)
    for sign, spelling in reversed(TEXT_ESCAPES.items()):
        value = F.replace(value, F.lit(spelling), F.lit(sign))
    return value


def write_report_text(
    df: DataFrame, path: str, keys: list[str], single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """Keys then the nine metrics, comma-joined, one line per group, no header or quoting.

    NULL is written as ``\\N``; line breaks, commas and backslashes in names are
    spelled with a backslash, so every name reads back as it was.
    """
    line = F.concat_ws(",", *[_text_field(F.col(c)) for c in [*keys, *METRICS]])
    out = df.select(line.alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).text(path)


def read_report_text(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Read back report text written by :func:`write_report_text`.

    Names and metrics come back exactly as they were written.
    """
    parts = F.split("value", ",", -1)
    lines = spark.read.text(path)
    cols = [_from_text(F.get(parts, i)).alias(name) for i, name in enumerate(keys)]
    for i, m in enumerate(METRICS):
        raw = F.get(parts, len(keys) + i)
        cols.append(raw.cast("double" if m in MONEY_METRICS else "bigint").alias(m))
    return lines.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists", properties=None) -> None:
    """Write to a SQL database table over JDBC (error, overwrite or append mode)."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def write_sql_table(df: DataFrame, settings: dict, mode: str = "errorifexists") -> str:
    """Write a report to the SQL table the settings name; returns the table name.

    With a ``url`` the table lives in an external database reached over JDBC;
    otherwise it is a table of the session catalog, stored at ``path`` when
    one is given. The default mode fails when the table already exists.
    """
    table = settings["table"]
    if settings.get("url"):
        props = {k: v for k, v in settings.items() if k in ("user", "password", "driver")}
        write_jdbc(df, settings["url"], table, mode, props)
    else:
        writer = df.write.mode(mode)
        if settings.get("path"):
            writer = writer.option("path", settings["path"])
        writer.saveAsTable(table)
    return table


def write_daily_profiles(rendered: DataFrame, path: str, day: str) -> None:
    """Store ``(user_id, tags)`` rows as the partition of ``day``; a rerun replaces that day only."""
    (
        rendered.withColumn("day", F.lit(day))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def export_profiles(profiles: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON record per profile with its ids and tag map."""
    profiles.write.mode(mode).json(path)
