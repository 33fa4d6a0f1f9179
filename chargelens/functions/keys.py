"""Surrogate keys derived from the data, so every run and every table agree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MEMBER_ID = -1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_id(value) -> Column:
    """60 bits of the MD5 of a string value, as a non-negative bigint; NULL maps to -1.

    The same value gets the same id on every run and in every table that
    derives it, so facts can carry dimension ids without a lookup join.
    """
    c = _col(value).cast("string")
    hashed = F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("bigint")
    return F.when(c.isNull(), F.lit(NULL_MEMBER_ID).cast("bigint")).otherwise(hashed)


def date_key(date_col) -> Column:
    """``yyyyMMdd`` as a bigint; NULL maps to -1."""
    d = _col(date_col)
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")
    return F.coalesce(key, F.lit(NULL_MEMBER_ID).cast("bigint"))


def combined_id(*cols) -> Column:
    """A 64-bit hash of several key columns, for ids of fact rows with a unique key."""
    return F.xxhash64(*[_col(c) for c in cols])
