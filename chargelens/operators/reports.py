"""The six standard reports, computed from the warehouse tables.

Each report first aggregates its fact on the keys it needs (map-side partial
aggregation, so a hot station costs no more than any other), then joins the
few resulting rows to the dimensions it really needs: the station dimension
for districts, the date and hour dimensions where membership is the rule.
Facts carry the type and hour values their ids derive from, so dimensions
are not joined merely to translate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.numeric import kwh_units, sum_kwh, units_to_kwh, zero_units
from chargelens.operators.warehouse import Warehouse


def _exact(c: str):
    return kwh_units(c)


def _half_up_cents(units: str, n: str):
    """units / n (ten-thousandths per station) in kWh, rounded half away from zero to
    two places on whole numbers, so no intermediate rounding can flip it."""
    cents = F.floor((2 * F.abs(units) + 100 * F.col(n)) / (200 * F.col(n)))
    return F.signum(units) * cents.cast("double") / F.lit(100.0)


def stats_by_district(wh: Warehouse) -> DataFrame:
    """Per non-NULL district: stations with facts, their energy and energy per such station.

    ``avg_kwh_per_station`` rounds half away from zero to two places; the
    empty-string district (no match in the address) is a group of its own.
    Largest total first, ties by district.
    """
    per_station = wh.fact_sessions.groupBy("station_id").agg(F.sum(_exact("energy_kwh")).alias("kwh"))
    stations = wh.dim_stations.where(F.col("gu").isNotNull()).select("station_id", "gu")
    # One row per station after the per-station sum, so counting rows counts stations.
    joined = per_station.join(stations, "station_id")
    out = joined.groupBy("gu").agg(
        F.count(F.lit(1)).alias("station_count"),
        F.coalesce(F.sum("kwh"), zero_units()).alias("total"),
    )
    return out.select(
        "gu",
        "station_count",
        units_to_kwh("total").alias("total_kwh"),
        _half_up_cents("total", "station_count").alias("avg_kwh_per_station"),
    ).orderBy(F.desc("total_kwh"), F.asc("gu"))


def stats_by_hour(wh: Warehouse) -> DataFrame:
    """Charge-fact energy per start hour over all its dates, in hour order.

    Every fact hour is a member of ``dim_time`` (both come from the log, and
    publishing checks it), and the fact carries the hour itself, so the
    dimension join would only translate ids back to the same hours while
    costing a full scan of the log; the report groups on the fact's hour.
    """
    # At most 24 rows: sorted in one partition, without a range-partitioning pass.
    return (
        wh.fact_times.groupBy("hour")
        .agg(units_to_kwh(F.coalesce(F.sum(_exact("energy_kwh")), zero_units())).alias("total_kwh"))
        .coalesce(1)
        .orderBy("hour")
    )


def stats_by_hour_type(wh: Warehouse) -> DataFrame:
    """Provisional hour-by-type counts.

    A daily fact has a date but no time, so the hour taken from it is always
    0; the report therefore has rows only at hour 0, and none at all when no
    charge started in hour 0.  ``hourly_type_counts`` gives real hours.
    """
    per_day_type = wh.fact_sessions.groupBy("charger_type", "charge_date").agg(
        F.sum("session_count").alias("sessions")
    )
    dated = per_day_type.withColumn("hour", F.hour(F.col("charge_date").cast("timestamp_ntz")))
    # dim_time has at most 24 rows; joining it keeps only hours some charge started in.
    timed = dated.join(F.broadcast(wh.dim_time.select("hour")), "hour")
    return (
        timed.groupBy("hour", "charger_type")
        .agg(F.sum("sessions").alias("total_sessions"))
        .orderBy("hour", "charger_type")
    )


def stats_by_charger_type(wh: Warehouse) -> DataFrame:
    """Total energy and summary rows per charger type, most energy first.

    The fact carries the type value its id is derived from, so no dimension
    join (and no scan of the daily table to build the dimension) is needed.
    """
    return (
        wh.fact_sessions.groupBy("charger_type")
        .agg(
            units_to_kwh(F.coalesce(F.sum(_exact("energy_kwh")), zero_units())).alias("total_energy"),
            F.sum("session_count").cast("bigint").alias("total_sessions"),
        )
        .orderBy(F.desc("total_energy"), F.asc("charger_type"))
    )


def stats_by_district_type(wh: Warehouse) -> DataFrame:
    """Energy per non-NULL district and charger type, largest row first."""
    per_key = wh.fact_sessions.groupBy("station_id", "charger_type").agg(F.sum(_exact("energy_kwh")).alias("kwh"))
    stations = wh.dim_stations.where(F.col("gu").isNotNull()).select("station_id", "gu")
    joined = per_key.join(stations, "station_id")
    return (
        joined.groupBy("gu", "charger_type")
        .agg(units_to_kwh(F.coalesce(F.sum("kwh"), zero_units())).alias("total_kwh"))
        .orderBy(F.desc("total_kwh"), F.asc("gu"), F.asc("charger_type"))
    )


def station_map(wh: Warehouse) -> DataFrame:
    """Stations with both coordinates, idle ones included; values pass through as stored."""
    return wh.dim_stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_name", "gu", "latitude", "longitude", "capacity_kw", "total_chargers"
    )


def station_totals(wh: Warehouse) -> DataFrame:
    """Rows and energy of both facts for every station of the dimension, 0 where it has none."""
    daily = wh.fact_sessions.groupBy("station_id").agg(F.sum("session_count").alias("session_count"), units_to_kwh(sum_kwh("energy_kwh")).alias("daily_kwh"))
    charges = wh.fact_times.groupBy("station_id").agg(F.count(F.lit(1)).alias("charges"), units_to_kwh(sum_kwh("energy_kwh")).alias("logged_kwh"))
    joined = wh.dim_stations.join(daily, "station_id", "left").join(charges, "station_id", "left")
    return joined.na.fill(0, ["session_count", "daily_kwh", "charges", "logged_kwh"]).select(
        "station_name", "gu", "session_count", "daily_kwh", "charges", "logged_kwh"
    )
