"""Usage-measure and approximate-aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import session
from chargelens.functions.numeric import units_to_kwh
from chargelens.operators import approximate, history, levels, load, usage
from chargelens.operators import warehouse as wh_ops
from chargelens.operators.registry import keep_registered
from chargelens.sources.parquet_tables import read_published, replace_table
from chargelens.sources.tables import load_inputs, read_table


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of installed charger time each station spent charging."""
    inp = load_inputs(spark, data_dir)
    return usage.station_utilization(inp.logs, wh_ops.dim_stations(inp.stations))


def peak_concurrent_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak simultaneous charges per registered station and day."""
    inp = load_inputs(spark, data_dir)
    return usage.peak_concurrent_charges(inp.logs, inp.stations)


def district_daily_energy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fact energy per district with a seven-day trailing average."""
    inp = load_inputs(spark, data_dir)
    return usage.district_daily_energy_trend(
        wh_ops.fact_sessions(inp.daily, inp.stations), wh_ops.dim_stations(inp.stations)
    )


def station_energy_rank_in_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by fact energy within their district."""
    inp = load_inputs(spark, data_dir)
    return usage.station_energy_rank_in_district(
        wh_ops.fact_sessions(inp.daily, inp.stations), wh_ops.dim_stations(inp.stations)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered charges and energy by weekday and hour."""
    inp = load_inputs(spark, data_dir)
    return usage.weekday_hour_profile(inp.logs, inp.stations)


def station_type_energy_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast, slow and other fact energy per station."""
    inp = load_inputs(spark, data_dir)
    return usage.station_type_energy_pivot(wh_ops.fact_sessions(inp.daily, inp.stations))


def district_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact energy by district and type with subtotals and a grand total."""
    inp = load_inputs(spark, data_dir)
    return usage.district_type_rollup(
        wh_ops.fact_sessions(inp.daily, inp.stations), wh_ops.dim_stations(inp.stations)
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and log rows per date, exposing dates the date dimension lacks."""
    inp = load_inputs(spark, data_dir)
    return usage.daily_coverage(inp.daily, inp.logs)


def resolve_unregistered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered usage names matched to registered names by normalised form."""
    inp = load_inputs(spark, data_dir)
    return usage.resolve_unregistered_names(inp.stations, inp.daily, inp.logs)


def approx_daily_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stations charging per day."""
    return approximate.approx_daily_active_stations(read_table(spark, data_dir, "charge_logs"))


def approx_energy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate energy percentiles per charger type."""
    return approximate.approx_energy_quantiles(read_table(spark, data_dir, "daily_charges"))


def approx_top_stations_by_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations holding at least one percent of all logged charges."""
    return approximate.heavy_stations(read_table(spark, data_dir, "charge_logs"), 0.01)


def station_capacity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a station's peak concurrent charges exceeded its installed chargers."""
    inp = load_inputs(spark, data_dir)
    peaks = usage.peak_concurrent_charges(inp.logs, inp.stations)
    return usage.station_capacity_pressure(peaks, wh_ops.dim_stations(inp.stations))


def district_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per district and clock hour, each charge spread over its duration."""
    inp = load_inputs(spark, data_dir)
    return load.district_load_curve(inp.logs, wh_ops.dim_stations(inp.stations))


def district_type_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each district's metered energy by start hour and charger type."""
    metered = spark.read.parquet(f"{data_dir.rstrip('/')}/metered_charges.parquet")
    return load.district_type_hour_share(metered, wh_ops.dim_stations(load_inputs(spark, data_dir).stations))


def station_longest_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest run of days without a charge at each registered station."""
    inp = load_inputs(spark, data_dir)
    return load.station_longest_silence(inp.logs, inp.stations)


def overlapping_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered charges that overlap others on their charger, which serves one vehicle at a time: faulty records."""
    return load.overlapping_charges(spark.read.parquet(f"{data_dir.rstrip('/')}/metered_charges.parquet"))


def repair_usage_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both usage tables with misspelt station names corrected; return what each registered station gains.

    The resolved names are written first: they are few, and a join with a plain scan can split a hot station.
    """
    inp = load_inputs(spark, data_dir)
    replace_table(usage.resolve_unregistered_names(inp.stations, inp.daily, inp.logs), path := session.run_path(spark, "resolved_names"))
    resolved = read_published(spark, path)
    for name, table in (("daily_charges", inp.daily), ("charge_logs", inp.logs)):
        replace_table(usage.repair_names(table, resolved), session.output_path(spark, data_dir, "repaired", f"{name}.parquet"))
    daily = usage.repaired_energy(inp.daily, resolved).withColumnsRenamed({"units": "daily", "recovered": "recovered_daily_rows"})
    logs = usage.repaired_energy(inp.logs, resolved).withColumnsRenamed({"units": "log", "recovered": "recovered_log_rows"})
    both = keep_registered(daily.join(logs, "station_name", "full"), inp.stations).na.fill(0)
    return both.select(
        "station_name", units_to_kwh("daily").alias("daily_kwh"), units_to_kwh("log").alias("log_kwh"), "recovered_daily_rows", "recovered_log_rows"
    )


def active_stations_any_span(spark: SparkSession, data_dir: str, spans: list[tuple] | None = None) -> DataFrame:
    """Estimated number of different stations in use in each span of days, from one stored sketch a day.

    ``spans`` lists (first day, last day); by default the 7 and the 28 days that end on each date.
    """
    path = session.output_path(spark, data_dir, "daily_station_sketches")
    replace_table(history.daily_station_sketches(read_table(spark, data_dir, "charge_logs")), path)
    sketches = read_published(spark, path)
    asked = history.trailing_spans(sketches) if spans is None else spark.createDataFrame(spans, "span_from date, span_to date")
    return history.active_stations(sketches, asked)


def energy_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans in which each registered station's daily energy kept its level, such as before and after a breakdown."""
    inp = load_inputs(spark, data_dir)
    return levels.energy_change_points(inp.logs, inp.stations)
