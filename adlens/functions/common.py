"""Null handling, trimming and number parsing shared by every job.

The ad log marks missing values with '' and 0, but readers and partition
columns turn '' into NULL, so operators read strings through :func:`text` and
flags through :func:`flag` to make both spellings behave alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters up to and including U+0020, which is what a JVM String.trim() strips.
CONTROL_AND_SPACE = "[\\x{0000}-\\x{0020}]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: str | Column) -> Column:
    """A string column with NULL read as ''."""
    return F.coalesce(col(c), F.lit(""))


def flag(c: str | Column) -> Column:
    """An integer column with NULL read as 0."""
    return F.coalesce(col(c), F.lit(0))


def money(c: str | Column) -> Column:
    """A double column with NULL read as 0.0."""
    return F.coalesce(col(c), F.lit(0.0))


def non_empty(c: str | Column) -> Column:
    """True when the string is neither NULL nor ''."""
    return text(c) != F.lit("")


# The same characters as a literal set, for trimming without a regular expression.
CONTROL_AND_SPACE_CHARS = "".join(chr(i) for i in range(0x21))


def jvm_trim(c: str | Column) -> Column:
    """Strip every character at or below U+0020 from both ends."""
    return F.btrim(col(c), F.lit(CONTROL_AND_SPACE_CHARS))


def parse_double(c: str | Column) -> Column:
    """Parse a decimal string (surrounding white space allowed); NULL when it is not a number."""
    return col(c).try_cast("double")


def parse_int_strict(c: str | Column) -> Column:
    """Parse an optionally signed run of digits into a 32-bit integer, else NULL.

    White space, decimals and out-of-range values give NULL, matching a strict
    integer parser rather than Spark's lenient cast.
    """
    c = col(c)
    return F.when(c.rlike("^[+-]?[0-9]+\\z"), c.try_cast("int"))


def normalize_keys(df, keys: list[str]) -> list[Column]:
    """Grouping expressions where NULL strings read as '' and other NULLs stay their own value."""
    out = []
    for k in keys:
        if isinstance(df.schema[k].dataType, StringType):
            out.append(text(k).alias(k))
        else:
            out.append(F.col(k))
    return out
