"""Dictionaries the jobs read: the app dictionary, stop words and identity records.

Dictionaries are plain tables, joined rather than collected to the driver, so
they can grow without touching driver memory; Spark broadcasts them when their
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APP_NAME_FIELD = 1
APP_ID_FIELD = 4
APP_MIN_FIELDS = 5


def read_lines(spark: SparkSession, path: str | list[str], fmt: str = "text") -> DataFrame:
    """Read lines with a ``pos`` column that orders them as they are stored.

    ``pos`` sorts by file, then by position in the file, so "the last listing
    wins" means the same however Spark splits the files. ``fmt`` is ``text``
    for plain line files or ``parquet`` for a table with a ``value`` column.
    """
    if fmt == "parquet":
        df = spark.read.parquet(*([path] if isinstance(path, str) else path))
        pos = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("offset"),
        )
        return df.select("value", pos.alias("pos"))
    if fmt == "text":
        df = spark.read.text(path)
        # Row numbers rise within each file block and blocks sort by start offset.
        pos = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("row"),
        )
        return df.select("value", pos.alias("pos"))
    raise ValueError(f"unknown line format {fmt!r}")


def parse_app_dict(lines: DataFrame, value: str = "value", pos: str = "pos") -> DataFrame:
    """One ``(appid, appname)`` per app id from tab-separated dictionary lines.

    Field 4 is the id and field 1 the name, both untrimmed. Lines with fewer
    than five fields are dropped. When an id is listed more than once the line
    with the greatest ``pos`` (the last one stored) wins; the aggregation is
    partial per task, so a heavily repeated id costs no more than any other.
    """
    fields = F.split(F.col(value), "\t", -1)
    parsed = lines.select(fields.alias("f"), F.col(pos).alias("pos")).where(
        F.size("f") >= APP_MIN_FIELDS
    )
    return parsed.groupBy(F.col("f")[APP_ID_FIELD].alias("appid")).agg(
        F.max_by(F.col("f")[APP_NAME_FIELD], F.col("pos")).alias("appname")
    )


def read_app_dict(spark: SparkSession, path: str | list[str], fmt: str = "text") -> DataFrame:
    """Read and parse an app dictionary file into ``(appid, appname)``."""
    return parse_app_dict(read_lines(spark, path, fmt))


def read_stop_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Stop words as the distinct whole lines, compared exactly (nothing trimmed or folded)."""
    return lines.select(F.col(value).alias("word")).distinct()


def parse_identity_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split tab-separated identity records into ``names`` and ``tags``.

    Tokens without ':' are device names, kept in order with repeats. A token
    with ':' is a tag: the text before the first ':' is the tag and the text
    after it, up to the next ':' or the end, must be a signed 32-bit integer
    weight; tokens failing that are dropped. Empty tokens are ignored.
    """
    tokens = F.filter(F.split(F.col(value), "\t", -1), lambda t: t != F.lit(""))
    names = F.filter(tokens, lambda t: ~t.contains(":"))

    tag_tokens = F.filter(tokens, lambda t: t.contains(":"))
    pairs = F.transform(
        tag_tokens,
        lambda t: F.struct(
            F.substring_index(t, ":", 1).alias("tag"),
            F.substring_index(F.substr(t, F.instr(t, ":") + 1), ":", 1).alias("w"),
        ),
    )
    typed = F.transform(
        pairs,
        lambda p: F.struct(
            p["tag"].alias("tag"),
            F.when(p["w"].rlike("^[+-]?[0-9]+\\z"), p["w"].try_cast("int")).alias("weight"),
        ),
    )
    tags = F.filter(typed, lambda p: p["weight"].isNotNull())
    return lines.select(names.alias("names"), tags.alias("tags"))
