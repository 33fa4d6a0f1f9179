"""Exploratory usage analytics.

They follow the exploratory convention: usage of registered stations only,
joined to the registry without
deduplicating it (a name registered twice counts twice), take the district
as the address's second word, drop NULL group keys and report an all-NULL
sum as 0.  Wherever a sum is joined to the registry, usage is first summed
per station (exactly, at four decimals) so the join carries one row per
station instead of one per reading; the hot station costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelens.functions.districts import district_by_token
from chargelens.functions.numeric import sum_kwh, units_to_kwh, zero_units
from chargelens.operators.registry import keep_registered


def _zero():
    return zero_units()



def _sum_exact(c: str):
    return sum_kwh(c)


def registry_districts(stations: DataFrame) -> DataFrame:
    """Every registry row's name and address-word district (repeats kept)."""
    return stations.where(F.col("station_name").isNotNull()).select(
        "station_name", district_by_token("address").alias("gu")
    )


def district_station_counts(stations: DataFrame) -> DataFrame:
    """Registry rows per district (idle and repeated rows included), largest first."""
    gu = stations.select(district_by_token("address").alias("gu")).where(F.col("gu").isNotNull())
    return gu.groupBy("gu").agg(F.count(F.lit(1)).alias("station_count")).orderBy(
        F.desc("station_count"), F.asc("gu")
    )


def _station_totals(daily: DataFrame, stations: DataFrame, *keys: str) -> DataFrame:
    """Exact energy per registered station (and extra keys); NULL when all readings are NULL.

    Summed before the registry check, so the semi join sees one row per group.
    """
    return keep_registered(daily.groupBy("station_name", *keys).agg(_sum_exact("energy_kwh").alias("kwh")), stations)


def district_energy(stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Energy per district through the undeduplicated registry, largest first."""
    per_station = _station_totals(daily, stations)
    paired = per_station.join(registry_districts(stations), "station_name").where(F.col("gu").isNotNull())
    return (
        paired.groupBy("gu")
        .agg(units_to_kwh(F.coalesce(F.sum("kwh"), _zero())).alias("energy_kwh"))
        .orderBy(F.desc("energy_kwh"), F.asc("gu"))
    )


def district_avg_energy(stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Energy per registry row of each district (unrounded), highest first."""
    counts = district_station_counts(stations)
    energy = district_energy(stations, daily)
    joined = counts.join(energy, "gu")
    return joined.select(
        "gu",
        "station_count",
        "energy_kwh",
        (F.col("energy_kwh") / F.col("station_count")).alias("avg_energy_per_station"),
    ).orderBy(F.desc("avg_energy_per_station"), F.asc("gu"))


def observed_hours(logs: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct start hours of registered charges; a NULL start yields a NULL hour.

    At most 25 rows, so the final sort runs in one partition.
    """
    per_station = logs.select("station_name", F.hour("start_time").alias("hour")).distinct()
    return (
        keep_registered(per_station, stations)
        .select("hour")
        .distinct()
        .coalesce(1)
        .orderBy(F.asc_nulls_first("hour"))
    )


def hourly_energy(logs: DataFrame, stations: DataFrame) -> DataFrame:
    """Registered logged energy per start hour over all dates (at most 24 rows, sorted in one partition)."""
    per_station_hour = logs.where(F.col("start_time").isNotNull()).groupBy(
        "station_name", F.hour("start_time").alias("hour")
    ).agg(_sum_exact("energy_kwh").alias("kwh"))
    return (
        keep_registered(per_station_hour, stations)
        .groupBy("hour")
        .agg(units_to_kwh(F.coalesce(F.sum("kwh"), _zero())).alias("energy_kwh"))
        .coalesce(1)
        .orderBy("hour")
    )


def station_charger_types(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (station, charger type) pairs of registered daily rows; a NULL type is a pair."""
    return keep_registered(daily.select("station_name", "charger_type").distinct(), stations)


def hourly_type_counts(logs: DataFrame, daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Charges per start hour and charger type, each charge counted once per type of its station.

    Charges are counted per (station, hour) before joining the station's
    types, so the many-to-many join carries at most 24 rows per station.
    """
    per_station_hour = keep_registered(
        logs.where(F.col("start_time").isNotNull())
        .groupBy("station_name", F.hour("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n")),
        stations,
    )
    types = station_charger_types(daily, stations).where(F.col("charger_type").isNotNull())
    return (
        per_station_hour.join(types, "station_name")
        .groupBy("hour", "charger_type")
        .agg(F.sum("n").cast("bigint").alias("session_count"))
    )


def _share(df: DataFrame, measure: str) -> DataFrame:
    """Adds ``ratio``: 100 * measure / total over the (few) result rows, NULL when the total is 0."""
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(
        "ratio",
        F.when(total == 0, F.lit(None).cast("double")).otherwise(
            100.0 * F.col(measure).cast("double") / total.cast("double")
        ),
    )


def type_energy_share(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Energy per charger type and its percentage of the total, largest first."""
    per_type = (
        _station_totals(daily.where(F.col("charger_type").isNotNull()), stations, "charger_type")
        .groupBy("charger_type")
        .agg(F.coalesce(F.sum("kwh"), _zero()).alias("kwh"))
    )
    out = _share(per_type, "kwh").select(
        "charger_type", units_to_kwh("kwh").alias("energy_kwh"), "ratio"
    )
    return out.orderBy(F.desc("energy_kwh"), F.asc("charger_type"))


def type_count_share(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Non-NULL readings per charger type and their percentage, largest first."""
    per_station_type = daily.where(F.col("charger_type").isNotNull()).groupBy("station_name", "charger_type").agg(
        F.count("energy_kwh").alias("n")
    )
    per_type = (
        keep_registered(per_station_type, stations)
        .groupBy("charger_type")
        .agg(F.sum("n").cast("bigint").alias("count"))
    )
    return _share(per_type, "count").select("charger_type", "count", "ratio").orderBy(
        F.desc("count"), F.asc("charger_type")
    )


def sessions_with_district(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Every registered daily row once per registry row of its name, with that row's district."""
    return daily.join(registry_districts(stations), "station_name").select(
        "charge_date", "station_name", "charger_type", "energy_kwh", "gu"
    )


def district_type_energy(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Energy per district and type with the district total, largest district first."""
    per_station_type = _station_totals(daily.where(F.col("charger_type").isNotNull()), stations, "charger_type")
    paired = per_station_type.join(registry_districts(stations), "station_name").where(F.col("gu").isNotNull())
    per_key = paired.groupBy("gu", "charger_type").agg(F.coalesce(F.sum("kwh"), _zero()).alias("kwh"))
    with_total = per_key.withColumn("gu_kwh", F.sum("kwh").over(Window.partitionBy("gu")))
    return with_total.select(
        "gu",
        "charger_type",
        units_to_kwh("kwh").alias("energy_kwh"),
        units_to_kwh("gu_kwh").alias("gu_total_kwh"),
    ).orderBy(F.desc("gu_total_kwh"), F.asc("gu"), F.desc("energy_kwh"), F.asc("charger_type"))


def station_energy(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Registered daily energy per station, 0 when every reading is NULL."""
    return _station_totals(daily, stations).select(
        "station_name", units_to_kwh(F.coalesce(F.col("kwh"), _zero())).alias("total_energy_kwh")
    )


def _map_order():
    return [
        F.desc("total_energy_kwh"),
        F.asc_nulls_first("station_name"),
        F.asc_nulls_first("latitude"),
        F.asc_nulls_first("longitude"),
    ]


def station_energy_map(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Station totals once per registry row of the name, with its coordinates, largest first."""
    coords = stations.where(F.col("station_name").isNotNull()).select("station_name", "latitude", "longitude")
    return (
        station_energy(daily, stations)
        .join(coords, "station_name")
        .select("station_name", "latitude", "longitude", "total_energy_kwh")
        .orderBy(*_map_order())
    )


def top_stations(daily: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of ``station_energy_map`` (a top-k, planned as one bounded sort)."""
    return station_energy_map(daily, stations).limit(k)
