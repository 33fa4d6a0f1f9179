"""Exact order statistics without gathering a column into one task.

``percentile`` keeps every value of a group in one aggregation buffer, which
does not scale.  Here each wanted rank is found by distributed selection:
a histogram pass over the values counts, per target, how many fall in each
of ``BUCKETS`` equal-width buckets of its current range; the bucket that
holds the rank becomes the next range.  A range that holds one distinct
value is resolved; one with at most ``COLLECT_AT_MOST`` values is fetched
and finished on the driver.  Each pass is one aggregation whose output is
at most targets x buckets rows, and the range shrinks by the bucket count
per pass, so a handful of passes suffice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1024
COLLECT_AT_MOST = 50_000


def exact_ranks(spark: SparkSession, values: DataFrame, keys: list[str], targets: dict[tuple, list[int]],
                bounds: dict[tuple, tuple[float, float]] | None = None) -> dict:
    """Values at the given 0-based ranks.

    ``values`` has the key columns and a non-NULL double ``value``;
    ``targets`` maps a key tuple to the ranks wanted in its ascending order;
    ``bounds`` optionally gives each key's (min, max), saving one pass.
    Returns {(key tuple, rank): value}.  Each pass re-reads ``values``
    (a pruned columnar scan) rather than caching it.
    """
    if bounds is None:
        bounds = {
            tuple(r[k] for k in keys): (r["lo"], r["hi"])
            for r in values.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
        }
    state = {}
    for key, ranks in targets.items():
        lo, hi = bounds[key]
        for rank in set(ranks):
            state[(key, rank)] = (lo, hi, 0)
    result = {}
    to_fetch = {}
    # Each pass shrinks every unresolved range to one bucket; its two ends always fall in
    # different buckets, so a range loses at least one distinct value per pass and the loop ends.
    while True:
        pending = {t: s for t, s in state.items() if t not in result and t not in to_fetch}
        for t, (lo, hi, _below) in list(pending.items()):
            if lo == hi:
                result[t] = lo
                del pending[t]
        if not pending:
            break
        hist = _histogram(spark, values, keys, pending)
        for t, (lo, hi, below) in pending.items():
            need = t[1] - below
            cum = 0
            for b, n, bmin, bmax in sorted(hist.get(t, [])):
                if cum + n > need:
                    if bmin == bmax:
                        result[t] = bmin
                    elif n <= COLLECT_AT_MOST:
                        to_fetch[t] = (bmin, bmax, below + cum)
                    else:
                        state[t] = (bmin, bmax, below + cum)
                    break
                cum += n
            else:
                raise ValueError(f"rank {t[1]} is beyond the {below + cum} values of {t[0]}")
    if to_fetch:
        result.update(_fetch(spark, values, keys, to_fetch))
    return result


def _targets_frame(spark: SparkSession, keys: list[str], ranges: dict):
    rows = [(*key, rank, float(lo), float(hi), int(below)) for (key, rank), (lo, hi, below) in ranges.items()]
    cols = [*keys, "__rank", "__lo", "__hi", "__below"]
    return spark.createDataFrame(rows, cols)


def _histogram(spark: SparkSession, values: DataFrame, keys: list[str], pending: dict) -> dict:
    # One row per unresolved target (a few per column): broadcast.
    t = F.broadcast(_targets_frame(spark, keys, pending))
    inside = values.join(t, keys).where((F.col("value") >= F.col("__lo")) & (F.col("value") <= F.col("__hi")))
    width = F.col("__hi") - F.col("__lo")
    bucket = F.least(
        F.lit(BUCKETS - 1),
        F.floor((F.col("value") - F.col("__lo")) / width * BUCKETS).cast("int"),
    )
    agg = inside.groupBy(*keys, "__rank", bucket.alias("__b")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("bmin"), F.max("value").alias("bmax")
    )
    out = {}
    for r in agg.collect():
        key = (tuple(r[k] for k in keys), r["__rank"])
        out.setdefault(key, []).append((r["__b"], r["n"], r["bmin"], r["bmax"]))
    return out


def _fetch(spark: SparkSession, values: DataFrame, keys: list[str], ranges: dict) -> dict:
    t = F.broadcast(_targets_frame(spark, keys, ranges))
    inside = values.join(t, keys).where((F.col("value") >= F.col("__lo")) & (F.col("value") <= F.col("__hi")))
    grouped = inside.groupBy(*keys, "__rank", "__below").agg(F.sort_array(F.collect_list("value")).alias("vals"))
    out = {}
    for r in grouped.collect():
        key = tuple(r[k] for k in keys)
        out[(key, r["__rank"])] = r["vals"][r["__rank"] - r["__below"]]
    return out


def interpolated_quantile(n: int, q: float, at) -> float | None:
    """Linear interpolation between the values at positions floor and ceil of q*(n-1)."""
    if n == 0:
        return None
    pos = q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    a, b = at(lo), at(hi)
    return a + (pos - lo) * (b - a)


def quantile_ranks(n: int, qs) -> list[int]:
    ranks = set()
    for q in qs:
        pos = q * (n - 1)
        ranks.update({math.floor(pos), math.ceil(pos)})
    return sorted(ranks)
