"""Column-level functions: strict text parsing and canonical value text."""

from ledgerflow.functions.parse import parse_as, parse_date, parse_decimal, parse_integer, parse_timestamp
from ledgerflow.functions.text import as_text, fingerprint

__all__ = [
    "as_text",
    "fingerprint",
    "parse_as",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "parse_timestamp",
]
