"""Parsing of raw comma-separated extract lines, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its comma.  A field is a run of plain characters, a
# parenthesised group reaching to the first ')' after its '(' (commas inside
# are data), or a lone '(' that has no later ')'.  Possessive quantifiers keep
# the match linear on long lines.
FIELD_PATTERN = r"((?:[^,(]++|\([^)]*+\)|\()*+),"

NULL_TEXT = "\\N"

DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_outside_parens(line) -> Column:
    """Split a line at commas, keeping a comma between '(' and the next ')' as data.

    ``a(b,c),d`` gives two fields, ``a(b,c`` two and ``a(b(c),d),e`` three.
    """
    return F.regexp_extract_all(F.concat(_col(line), F.lit(",")), F.lit(FIELD_PATTERN), 1)


def null_marker(field) -> Column:
    """The extract's ``\\N`` marker becomes NULL; other text is kept exactly."""
    c = _col(field)
    return F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(c)


def parse_decimal(field) -> Column:
    """Decimal text (surrounding spaces allowed) to double; anything else is NULL."""
    c = null_marker(field)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_count(field) -> Column:
    """Decimal text to int, truncated toward zero; out of range or not a number is NULL."""
    return parse_decimal(field).try_cast("int")


def parse_date(field) -> Column:
    """``yyyy-MM-dd`` text to a date; other forms (``2024/07/01``) and impossible dates are NULL."""
    c = null_marker(field)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_timestamp(field) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction to a zone-less timestamp, else NULL."""
    c = null_marker(field)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def field(parts: Column, i: int) -> Column:
    """The i-th (0-based) field of a split line, NULL when the line is short."""
    return F.get(parts, i)
