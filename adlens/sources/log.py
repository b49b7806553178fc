"""Reading ad logs: raw comma-separated lines, CSV, JSON and Parquet.

Raw lines are positional and unquoted, so they are split on every comma rather
than read as CSV: a comma inside a field shifts the later fields, exactly as
the log producers' own splitter does. Typing is one schema-driven ``select``,
so Catalyst sees every column and prunes the ones a report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from adlens.functions.common import jvm_trim, parse_double, parse_int_strict
from adlens.schema import LOG_COLUMNS, LOG_SCHEMA, LOG_WIDTH

# The two request-time layouts found in the log.
# Both layouts of request times: 2026-03-02 10:00:00 (the month may have one digit) and 2026/03/02 10:00:00.
REQUEST_TIME = r"^\d{4}(-\d{1,2}-|/\d{2}/)\d{2} \d{2}:\d{2}:\d{2}\z"


def read_raw_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan plain or compressed (bzip2, gzip) log files as one ``value`` line per row."""
    return spark.read.text(path)


def split_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split each line at every comma, keeping empty fields; keep lines with at least 85 fields."""
    fields = F.split(F.col(value), ",", -1)
    return lines.select(fields.alias("fields")).where(F.size("fields") >= LOG_WIDTH)


def split_log_strict(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split dropping trailing empty fields; keep lines with exactly 85 fields.

    This is the stricter splitter of some ingest jobs: a row whose last column
    is empty is rejected because its trailing field disappears.
    """
    trimmed = F.regexp_replace(F.col(value), ",+\\z", "")
    fields = F.split(trimmed, ",", -1)
    return lines.select(fields.alias("fields")).where(F.size("fields") == LOG_WIDTH)


def _typed_field(fields: Column, pos: int, dtype) -> Column:
    raw = F.get(fields, pos)
    if isinstance(dtype, IntegerType):
        return F.coalesce(parse_int_strict(raw), F.lit(0))
    if isinstance(dtype, DoubleType):
        return F.coalesce(parse_double(raw), F.lit(0.0))
    return raw


def parse_log(split: DataFrame, fields: str = "fields") -> DataFrame:
    """Type the first 85 fields into the ad log schema.

    Strings pass through untouched; a number that does not parse becomes 0.
    Integers must be an optionally signed run of digits within 32 bits, so
    ``' 1'``, ``'1.5'`` and ``'2147483648'`` all become 0 while ``'+7'`` is 7.
    """
    arr = F.col(fields)
    return split.select(
        *[_typed_field(arr, i, dtype).alias(name) for i, (name, dtype) in enumerate(LOG_COLUMNS)]
    )


def short_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that ingest drops for having too few fields, unchanged."""
    return lines.where(F.coalesce(F.size(F.split(F.col(value), ",", -1)), F.lit(0)) < LOG_WIDTH)


def field_quality(split: DataFrame, fields: str = "fields") -> DataFrame:
    """Per column of the log, how many lines leave it empty and how many hold a malformed number there."""
    counts = []
    for i, (name, dtype) in enumerate(LOG_COLUMNS):
        raw = F.get(F.col(fields), i)
        parsed = parse_int_strict(raw) if isinstance(dtype, IntegerType) else parse_double(raw) if isinstance(dtype, DoubleType) else raw
        counts += [F.count_if(raw == "").alias(f"empty_{name}"), F.count_if((raw != "") & parsed.isNull()).alias(f"malformed_{name}")]
    columns = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"empty_{n}").alias("empty"), F.col(f"malformed_{n}").alias("malformed"))
        for n, _ in LOG_COLUMNS
    ]
    return split.agg(*counts).select(F.inline(F.array(*columns)))


def ingest_raw_log(lines: DataFrame, value: str = "value") -> DataFrame:
    """Raw lines to the typed ad log: split, keep wide-enough lines, type."""
    return parse_log(split_log(lines, value))


def parse_request_time(c: str | Column) -> Column:
    """Parse a request time in either log layout into a ``TIMESTAMP_NTZ``; NULL when neither fits.

    The session's time zone plays no part, so hours that summer time skips are kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(REQUEST_TIME), F.translate(c, "/", "-").try_cast("timestamp_ntz"))


def clean_log(log: DataFrame) -> DataFrame:
    """Cleaning pass: blank, white-space-only and any-case ``NULL`` strings become NULL.

    Adds ``request_time`` and ``callback_time`` as timestamps parsed from the
    two date strings, which are kept as they were.
    """
    cols = []
    for field in log.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            core = jvm_trim(c)
            # Only short values can spell NULL, so long texts are never upper-cased.
            missing = (core == "") | ((F.length(core) == 4) & (F.upper(core) == "NULL"))
            c = F.when(missing, F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    out = log.select(*cols)
    return out.withColumns(
        {
            "request_time": parse_request_time("requestdate"),
            "callback_time": parse_request_time("callbackdate"),
        }
    )


def read_log_csv(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """Read comma-separated logs as CSV with the declared schema.

    Unlike :func:`split_log` this honours quotes, yields NULL for empty fields
    and keeps short rows (their missing columns are NULL). ``options`` are those
    of Spark's reader, such as ``writers.CSV_OPTIONS`` for logs written there.
    """
    return spark.read.schema(LOG_SCHEMA).options(mode="PERMISSIVE", **options).csv(path)


def read_log_parquet(
    spark: SparkSession,
    path: str | list[str],
    view: str | None = None,
    partition_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Read the typed log from Parquet with the declared 85-column schema.

    ``partition_columns`` names columns stored as directory partitions; their
    empty values come back from the directory layout as NULL and are restored
    to ''. When ``view`` is given the log is also exposed to SQL under it.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(*([path] if isinstance(path, str) else path))
    if partition_columns:
        df = df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in partition_columns})
        df = df.select(*[F.col(name) for name, _ in LOG_COLUMNS])
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_log_json(spark: SparkSession, path: str | list[str], schema=None) -> DataFrame:
    """Read JSON-lines logs; the schema is inferred unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
