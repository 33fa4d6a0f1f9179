"""Column expressions shared by the operators, all built from Spark's own functions."""

from chargelens.functions.districts import district_by_pattern, district_by_token
from chargelens.functions.keys import date_key, stable_id
from chargelens.functions.numeric import kwh_units, sum_kwh, units_to_kwh
from chargelens.functions.text import (
    null_marker,
    parse_count,
    parse_date,
    parse_decimal,
    parse_timestamp,
    split_outside_parens,
)

__all__ = [
    "district_by_pattern",
    "district_by_token",
    "date_key",
    "stable_id",
    "kwh_units",
    "sum_kwh",
    "units_to_kwh",
    "null_marker",
    "parse_count",
    "parse_date",
    "parse_decimal",
    "parse_timestamp",
    "split_outside_parens",
]
