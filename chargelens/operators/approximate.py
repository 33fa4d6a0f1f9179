"""Sketch-based and bounded-error aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: about 0.8% standard error, and exact for small counts.
SKETCH_BITS = 14


def approx_daily_active_stations(logs: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct stations per start date, from one sketch per day and one pass over the log."""
    sketch = F.hll_sketch_agg("station_name", F.lit(sketch_bits))
    return logs.where(F.col("start_time").isNotNull()).groupBy(F.to_date("start_time").alias("charge_date")).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("active_stations")
    )


def approx_energy_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of daily energy per charger type.

    ``percentile_approx`` keeps a bounded summary per type (rank error at
    most 1/accuracy of n) and returns values present in the data.
    """
    valid = daily.where(F.col("charger_type").isNotNull() & F.col("energy_kwh").isNotNull())
    q = F.percentile_approx("energy_kwh", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("charger_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "charger_type",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_stations(logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations holding at least ``share`` of all log rows, with their row counts.

    Counting per station combines map-side, so the shuffle carries one row
    per station and partition; the threshold uses the total row count as a
    scalar subquery.  The counts are exact, which meets any error bound.
    """
    total = logs.agg(F.count(F.lit(1)).alias("n")).scalar()
    per_station = logs.where(F.col("station_name").isNotNull()).groupBy("station_name").agg(
        F.count(F.lit(1)).alias("charges")
    )
    return per_station.where(F.col("charges") >= F.lit(share) * total)
