"""Lasting changes in the level of a station's daily energy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.numeric import UNITS_PER_KWH, sum_kwh, zero_units
from chargelens.operators.registry import keep_registered, registered_names

SHORTEST_DAYS = 7
TIE = 1e-9
STATIONS_AT_ONCE = 32


def cut_series(values: np.ndarray, shortest: int = SHORTEST_DAYS) -> list[int]:
    """``cut_all`` for one series."""
    return cut_all(values[np.newaxis], shortest)[0]


def cut_all(series: np.ndarray, shortest: int = SHORTEST_DAYS) -> list[list[int]]:
    """Where the segments of the cheapest division of each row start, by dynamic programming from its end.

    A division costs the squared deviations of all values from their segment's mean, plus 2 v ln(n) a segment, v being
    the variance of the n values.  Divisions within a billionth of the cheapest are ties: the fewest segments win, then
    the earliest first cut, then the second, and so on.  A constant or very short series is one segment.

    One search over all rows finds the least costs.  Only rows that more than one segment suits are looked at singly.
    """
    n = series.shape[1]
    starts = [[0] for _ in series]
    uneven = np.flatnonzero(np.ptp(series, axis=1)) if n >= 2 * shortest else []
    if len(uneven) == 0:
        return starts
    values = series[uneven]
    scaled = (values - values.mean(axis=1, keepdims=True)) / values.std(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (scaled, scaled**2))

    best = np.full(sums.shape, np.inf)  # the least cost from each day to the end
    best[:, n] = 0
    for i in range(n - shortest, -1, -1):
        ends = slice(i + shortest, None)
        best[:, i] = (_segment_cost(sums, squares, i, ends) + best[:, ends]).min(axis=1)
    whole = _segment_cost(sums, squares, 0, slice(n, None))[:, 0]
    for row in np.flatnonzero(whole > best[:, 0] * (1 + TIE)):
        starts[uneven[row]] = _first_of_cheapest(sums[row], squares[row], best[row], shortest)
    return starts


def _segment_cost(sums: np.ndarray, squares: np.ndarray, start: int, ends: slice) -> np.ndarray:
    """What a segment from ``start`` to each of ``ends`` costs, given the running sums of one series or of several."""
    n = sums.shape[-1] - 1
    begin = slice(start, start + 1)
    deviation = squares[..., ends] - squares[..., begin] - (sums[..., ends] - sums[..., begin]) ** 2 / (np.arange(n + 1)[ends] - start)
    return np.maximum(deviation, 0) + 2 * np.log(n)


def _first_of_cheapest(sums: np.ndarray, squares: np.ndarray, best: np.ndarray, shortest: int) -> list[int]:
    """The segment starts of the division that wins among the ties, for a series with the least costs ``best``."""
    limit = best[0] * (1 + TIE)
    until = np.append(0.0, np.full(len(best) - 1, np.inf))  # the least cost up to each day that a tie may cut at
    for i in range(len(best) - shortest):
        if until[i] + best[i] <= limit * (1 + TIE):
            ends = slice(i + shortest, None)
            until[ends] = np.minimum(until[ends], until[i] + _segment_cost(sums, squares, i, ends))
    cuts = np.flatnonzero(until + best <= limit * (1 + TIE))

    # Few days are left, the first and the end among them: cost[a, b] is that of a segment between two of them.
    cost = np.full((len(cuts), len(cuts)), np.inf)
    for a, start in enumerate(cuts):
        far = cuts >= start + shortest
        cost[a, far] = _segment_cost(sums, squares, start, slice(start + shortest, None))[cuts[far] - start - shortest]
    rest = [np.append(np.full(len(cuts) - 1, np.inf), 0.0)]  # rest[k][a]: the least cost of k segments from a to the end
    while rest[-1][0] > limit:
        rest.append((cost + rest[-1]).min(axis=1))

    path, spent = [0], 0.0
    for after in rest[-2:0:-1]:
        total = spent + (cost[path[-1]] + after)
        at = int(np.argmax(total <= max(limit, total.min())))
        spent += cost[path[-1], at]
        path.append(at)
    return cuts[path].tolist()


def _segments(days: pd.DataFrame) -> pd.DataFrame:
    """The segments of several stations, as numbers of days since the first."""
    station, names = pd.factorize(days["station_name"])
    series = np.zeros((len(names), int(days["n_days"].iloc[0])))
    used = days["day"].notna().to_numpy()
    series[station[used], days["day"][used].astype(int)] = days["units"][used]
    return pd.DataFrame(
        [(name, a, b - 1, values[a:b].mean() / UNITS_PER_KWH)
         for name, values, starts in zip(names, series, cut_all(series)) for a, b in zip(starts, [*starts[1:], len(values)])],
        columns=["station_name", "from_day", "to_day", "mean_kwh"],
    )


def energy_change_points(logs: DataFrame, stations: DataFrame) -> DataFrame:
    """Each registered station's time divided where its daily energy moved to another level, with the mean of each part.

    The time runs from the first to the last start date in the whole log; days without a charge count as zero, so an
    idle station has one segment of mean 0.  A log without start times gives no rows.

    Charges are summed per station and day before they meet in one place, so a task holds one number for each day of a
    station, however many charges it had.  Stations are searched some dozens at a time: one by one, starting each search
    costs more than the search.
    """
    day = F.to_date("start_time")
    span = logs.agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    first, last = span["first"], span["last"]
    daily = logs.where("station_name is not null and start_time is not null").groupBy("station_name", day.alias("date")).agg(
        F.coalesce(sum_kwh("energy_kwh"), zero_units()).alias("units")
    )
    series = registered_names(stations).unionByName(keep_registered(daily, stations), allowMissingColumns=True)
    groups = stations.agg(F.ceil((F.count("*") + 1) / STATIONS_AT_ONCE)).scalar()
    placed = series.select(
        F.pmod(F.xxhash64("station_name"), groups).alias("group"), "station_name", F.date_diff("date", first).alias("day"), "units",
        (F.date_diff(last, first) + 1).alias("n_days"),
    )
    segments = placed.where("n_days is not null").groupBy("group").applyInPandas(_segments, "station_name string, from_day int, to_day int, mean_kwh double")
    return segments.select(
        "station_name", F.date_add(first, "from_day").alias("segment_from"), F.date_add(first, "to_day").alias("segment_to"), "mean_kwh"
    )
