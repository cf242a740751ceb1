"""Strict text-to-type parsing for landed CSV values.

Landed text is dirty: `abc`, `2.5` or `1e3` as a quantity, `1,299.00` as an amount,
`2024-02-30` or `30/05/2024 10:00` as a time. Spark's own casts are lenient in places
(`2024-1-1` is a date, `12.345` rounds, seven fraction digits truncate), so each parser first
checks the exact accepted layout with a pattern and only then casts with `try_cast`, which
turns impossible values (a 30th of February, hour 25, overflow) into null. Everything stays a
JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Accepted layouts, between any white space.
INTEGER_TEXT = r"[+-]?[0-9]+"
DECIMAL_TEXT = r"[+-]?[0-9]+(\.[0-9]{1,2})?"
DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _guarded(text: Column, pattern: str, type_: str) -> Column:
    # Casts skip white space around a value themselves; trimming each value first took longer than the cast.
    return F.when(text.rlike(f"^[{WHITE_SPACE}]*{pattern}[{WHITE_SPACE}]*$"), text.try_cast(type_))


def parse_integer(text: Column, type_: str = "bigint") -> Column:
    """Optional sign and digits; anything else, or overflow, is null."""
    return _guarded(text, INTEGER_TEXT, type_)


def parse_decimal(text: Column, type_: str = "decimal(12,2)") -> Column:
    """Digits with at most two fraction digits, kept exactly."""
    return _guarded(text, DECIMAL_TEXT, type_)


def parse_date(text: Column) -> Column:
    """`yyyy-MM-dd`; impossible dates are null."""
    return _guarded(text, DATE_TEXT, "date")


def parse_timestamp(text: Column) -> Column:
    """`yyyy-MM-dd`, a space or `T`, `HH:mm:ss` and up to six fraction digits."""
    return _guarded(text, TIMESTAMP_TEXT, "timestamp_ntz")


def parse_as(text: Column, type_: str) -> Column:
    """Parse landed text into a declared column type."""
    if type_ == "string":
        return text
    if type_ in ("bigint", "int", "smallint", "tinyint"):
        return parse_integer(text, type_)
    if type_.startswith("decimal"):
        return parse_decimal(text, type_)
    if type_ == "date":
        return parse_date(text)
    if type_.startswith("timestamp"):
        return parse_timestamp(text)
    raise ValueError(f"no text parser for type {type_}")
