"""Canonical text of typed values, for fingerprints and landed extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

NULL_MARK = "<NULL>"
FINGERPRINT_SEPARATOR = "||"
DATE_LAYOUT = "yyyy-MM-dd"


def as_text(df: DataFrame, column: str) -> Column:
    """A column as text: plain digits, `yyyy-MM-dd` dates, six-digit-fraction timestamps."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        # Formatting functions would take a time without zone through the session's zone.
        text = c.cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    if isinstance(dtype, DateType):
        return F.date_format(c, DATE_LAYOUT)
    return c.cast("string")


def stamped_time(stamp: Column) -> Column:
    """The time that fourteen digits `yyyyMMddHHmmss` name, whatever the session's zone; else null."""
    iso = F.regexp_replace(stamp, r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$", "$1-$2-$3 $4:$5:$6")
    return F.when(F.length(stamp) == 14, iso.try_cast("timestamp_ntz"))


def fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """Lower-case hex SHA-256 of the columns' text joined by `||`, nulls as `<NULL>`."""
    parts = [F.coalesce(as_text(df, c), F.lit(NULL_MARK)) for c in columns]
    return F.sha2(F.concat_ws(FINGERPRINT_SEPARATOR, *parts), 256)
