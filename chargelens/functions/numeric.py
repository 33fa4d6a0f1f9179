"""Exact energy sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types whose product stays exact: a duration in microseconds and a reading to a hundred-millionth of a kWh.
MICROS, EXACT = "decimal(15,0)", "decimal(22,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Energy in ten-thousandths of a kWh, as doubles.  Readings with up to four decimals
# become whole numbers, whose sums are exact and independent of order below 2**53
# (900 billion kWh).  Finer or larger readings keep their value and add up as doubles.
UNITS_PER_KWH = 10000


def kwh_units(value) -> Column:
    """A reading in ten-thousandths of a kWh (double); NULL and NaN give NULL."""
    units = _col(value).cast("double") * F.lit(float(UNITS_PER_KWH))
    whole = F.rint(units)
    near = F.abs(units - whole) <= F.greatest(F.lit(1e-6), F.abs(units) * F.lit(1e-12))
    return F.when(near, whole).when(~F.isnan(units), units)


def sum_kwh(value) -> Column:
    """Sum of the readings in ten-thousandths; NULL when all are NULL."""
    return F.sum(kwh_units(value))


def zero_units() -> Column:
    return F.lit(0.0)


def units_to_kwh(units) -> Column:
    """Ten-thousandths back to kWh as the double nearest the exact value."""
    return _col(units).cast("double") / F.lit(float(UNITS_PER_KWH))


def units_to_decimal(units) -> Column:
    """Ten-thousandths as an exact decimal, for rounding rules on the exact value."""
    return _col(units).cast("decimal(38,4)") / F.lit(UNITS_PER_KWH).cast("decimal(10,0)")


def round_units(units) -> Column:
    """Ten-thousandths rounded half to even to whole ones; what doubles add beyond six more places is ignored."""
    return F.rint(F.round(_col(units), 6))
