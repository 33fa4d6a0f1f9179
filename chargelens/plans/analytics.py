"""Usage-analytics and row-filter jobs over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import analytics, cleaning
from chargelens.sources.tables import load_inputs, read_table

BUSIEST_STATION = "한빛광장 공영주차장"
SAMPLE_DAY = "2024-03-14"


def district_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows per district (second address word), largest first."""
    return analytics.district_station_counts(read_table(spark, data_dir, "charge_stations"))


def district_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered daily energy per district through the undeduplicated registry."""
    inp = load_inputs(spark, data_dir)
    return analytics.district_energy(inp.stations, inp.daily)


def district_avg_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per registry row in each district."""
    inp = load_inputs(spark, data_dir)
    return analytics.district_avg_energy(inp.stations, inp.daily)


def observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct start hours of the registered log."""
    inp = load_inputs(spark, data_dir)
    return analytics.observed_hours(inp.logs, inp.stations)


def hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered logged energy per start hour, all dates."""
    inp = load_inputs(spark, data_dir)
    return analytics.hourly_energy(inp.logs, inp.stations)


def station_charger_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger types seen at each registered station."""
    inp = load_inputs(spark, data_dir)
    return analytics.station_charger_types(inp.daily, inp.stations)


def hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges per start hour and type, once per type of the station."""
    inp = load_inputs(spark, data_dir)
    return analytics.hourly_type_counts(inp.logs, inp.daily, inp.stations)


def type_energy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per charger type and its share."""
    inp = load_inputs(spark, data_dir)
    return analytics.type_energy_share(inp.daily, inp.stations)


def type_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL readings per charger type and their share."""
    inp = load_inputs(spark, data_dir)
    return analytics.type_count_share(inp.daily, inp.stations)


def sessions_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered daily rows with the address-word district of each registry row."""
    inp = load_inputs(spark, data_dir)
    return analytics.sessions_with_district(inp.daily, inp.stations)


def district_type_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per district and type with district totals."""
    inp = load_inputs(spark, data_dir)
    return analytics.district_type_energy(inp.daily, inp.stations)


def station_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered daily energy per station."""
    inp = load_inputs(spark, data_dir)
    return analytics.station_energy(inp.daily, inp.stations)


def station_energy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station totals with registry coordinates, largest first."""
    inp = load_inputs(spark, data_dir)
    return analytics.station_energy_map(inp.daily, inp.stations)


def top_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stations delivering the most registered daily energy."""
    inp = load_inputs(spark, data_dir)
    return analytics.top_stations(inp.daily, inp.stations, k)


def district_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry row with the pattern district rule."""
    return cleaning.with_district_by_pattern(read_table(spark, data_dir, "charge_stations"))


def district_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry row with the address-word district rule."""
    return cleaning.with_district_by_token(read_table(spark, data_dir, "charge_stations"))


def district_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows where the two district rules differ."""
    return cleaning.district_rule_disagreements(read_table(spark, data_dir, "charge_stations"))


def search_stations(spark: SparkSession, data_dir: str, pattern: str = "공영주차장") -> DataFrame:
    """Registry rows whose name matches a case-sensitive pattern."""
    return cleaning.search_stations(read_table(spark, data_dir, "charge_stations"), pattern)


def station_log(spark: SparkSession, data_dir: str, station: str = BUSIEST_STATION) -> DataFrame:
    """Every logged charge of one station."""
    return cleaning.station_log(read_table(spark, data_dir, "charge_logs"), station)


def station_day_sessions(
    spark: SparkSession, data_dir: str, station: str = BUSIEST_STATION, day: str = SAMPLE_DAY
) -> DataFrame:
    """One station's daily rows for one date."""
    return cleaning.station_day_sessions(read_table(spark, data_dir, "daily_charges"), station, day)


def station_day_times(
    spark: SparkSession, data_dir: str, station: str = BUSIEST_STATION, day: str = SAMPLE_DAY
) -> DataFrame:
    """One station's charges starting on one date."""
    return cleaning.station_day_times(read_table(spark, data_dir, "charge_logs"), station, day)


def charge_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its duration in hours and hours times reading."""
    return cleaning.charge_durations(read_table(spark, data_dir, "charge_logs"))


def duplicate_station_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names registered on more than one row."""
    return cleaning.duplicate_station_registrations(read_table(spark, data_dir, "charge_stations"))
