"""Registry membership: which usage rows belong to registered stations.

Station names are free text and the only link between the tables.  Matching
is exact (case, spaces and Unicode form count) and a NULL name never matches.

Joins against the registry are left to the planner: the name list is
broadcast only when Spark's size estimate, or adaptive execution's measured
shuffle size, is under the broadcast threshold; otherwise the join shuffles
and adaptive execution splits the partition of a hot station (one station
holds a tenth of the log) into several tasks.  Jobs that aggregate apply the
registry check to per-station aggregates rather than to raw rows, so a
shuffled join carries one row per station and group, not every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` (a shuffle join).

    Counting first makes the bound a measured fact rather than an estimate;
    use it for sides that are usually small but not bounded by construction.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def registered_names(stations: DataFrame) -> DataFrame:
    """Distinct non-NULL registered station names, one column ``station_name``."""
    return stations.select("station_name").where(F.col("station_name").isNotNull()).distinct()


def _name_column(stations: DataFrame) -> DataFrame:
    # Semi and anti joins never multiply rows, so repeated names need no
    # de-duplicating shuffle; the planner sizes this side as it is.
    return stations.select("station_name").where(F.col("station_name").isNotNull())


def keep_registered(usage: DataFrame, stations: DataFrame) -> DataFrame:
    """Usage rows whose name is registered, each kept once however often the name is registered."""
    return usage.join(_name_column(stations), "station_name", "left_semi")


def drop_registered(usage: DataFrame, stations: DataFrame) -> DataFrame:
    """Usage rows whose name is NULL or not registered."""
    return usage.join(_name_column(stations), "station_name", "left_anti")
