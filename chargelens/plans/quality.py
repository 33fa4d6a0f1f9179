"""Profiling, referential checks and reconciliation jobs over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import session
from chargelens.operators import quality
from chargelens.operators.registry import keep_registered, registered_names
from chargelens.sources.parquet_tables import read_published, replace_table
from chargelens.sources.tables import load_inputs, read_table

NUMERIC_COLUMNS = {
    "charge_stations": [
        "latitude",
        "longitude",
        "capacity_kw",
        "total_chargers",
        "slow_chargers",
        "fast_chargers",
        "outlet_chargers",
    ],
    "daily_charges": ["energy_kwh"],
    "charge_logs": ["energy_kwh"],
}


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inp = load_inputs(spark, data_dir)
    return {"charge_stations": inp.stations, "daily_charges": inp.daily, "charge_logs": inp.logs}


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n log rows ordered by all four columns, NULL first."""
    return quality.preview_rows(read_table(spark, data_dir, "charge_logs"), n, quality.PREVIEW_ORDER)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-NULL count and row count of every input column."""
    return quality.column_profile(_tables(spark, data_dir))


def distinct_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station names per input."""
    return quality.distinct_station_counts(_tables(spark, data_dir))


def unregistered_in_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log names missing from the registry."""
    inp = load_inputs(spark, data_dir)
    return quality.unregistered_names(inp.logs, inp.stations)


def unregistered_in_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-summary names missing from the registry."""
    inp = load_inputs(spark, data_dir)
    return quality.unregistered_names(inp.daily, inp.stations)


def stations_without_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered names absent from the log."""
    inp = load_inputs(spark, data_dir)
    return quality.stations_without_usage(inp.stations, inp.logs)


def stations_without_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered names absent from the daily summaries."""
    inp = load_inputs(spark, data_dir)
    return quality.stations_without_usage(inp.stations, inp.daily)


def registered_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of registered stations, each once."""
    inp = load_inputs(spark, data_dir)
    return keep_registered(inp.logs, inp.stations)


def registered_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows left after keeping registered stations."""
    inp = load_inputs(spark, data_dir)
    return quality.registered_row_counts({"charge_logs": inp.logs, "daily_charges": inp.daily}, inp.stations)


def repeated_session_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily triples with more than one row."""
    return quality.repeated_session_grain(read_table(spark, data_dir, "daily_charges"))


def energy_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals against the log read as energy and as power."""
    inp = load_inputs(spark, data_dir)
    return quality.energy_unit_check(inp.daily, inp.logs)


def reconcile_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary minus logged energy per station-day."""
    inp = load_inputs(spark, data_dir)
    return quality.reconcile_daily_energy(inp.daily, inp.logs)


def log_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag log rows the warehouse cannot place; write them apart from the clean rows.

    The flagged log is written once; the quarantine and clean tables are
    filtered from that written copy, so the flagging joins run a single time.
    """
    inp = load_inputs(spark, data_dir)
    flagged = quality.flag_log_rows(inp.logs, inp.stations, inp.daily)
    staged = session.run_path(spark, "flagged_logs")
    replace_table(flagged, staged)
    written = read_published(spark, staged)
    bad = written.where(F.size("reasons") > 0)
    replace_table(bad, session.output_path(spark, data_dir, "quality", "log_quarantine"))
    replace_table(
        written.where(F.size("reasons") == 0).drop("reasons"), session.output_path(spark, data_dir, "quality", "clean_logs")
    )
    session.remove_run_path(spark, staged)
    return read_published(spark, session.output_path(spark, data_dir, "quality", "log_quarantine"))


def usage_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the referential and grain checks, write each one's findings, and count them.

    Each input is read once: the checks need only its rows per name (and date and type), which are written first.
    """
    inp = load_inputs(spark, data_dir)

    def stored(df: DataFrame, *parts: str) -> DataFrame:
        replace_table(df, path := session.output_path(spark, data_dir, "audit", *parts))
        return read_published(spark, path)

    names = stored(registered_names(inp.stations), "registered_names")
    grain = stored(quality.session_grain(inp.daily), "session_grain")
    logs = stored(inp.logs.groupBy("station_name").agg(F.count(F.lit(1)).alias("row_count")), "log_names")
    daily = grain.groupBy("station_name").agg(F.sum("row_count").alias("row_count"))
    findings = {
        "unregistered_in_logs": quality.unregistered_names(logs, names),
        "unregistered_in_daily": quality.unregistered_names(daily, names),
        "stations_without_logs": quality.stations_without_usage(names, logs),
        "stations_without_daily": quality.stations_without_usage(names, daily),
        "repeated_session_grain": quality.repeated_sessions(grain),
    }
    counts = {name: stored(df, name).agg(F.count(F.lit(1)).alias("finding_count")) for name, df in findings.items()}
    for name, usage in (("registered_log_rows", logs), ("registered_daily_rows", daily)):
        counts[name] = keep_registered(usage, names).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("finding_count"))
    summary = None
    for name, df in counts.items():
        row = df.select(F.lit(name).alias("check_name"), "finding_count")
        summary = row if summary is None else summary.unionByName(row)
    return stored(summary.coalesce(1), "summary")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every numeric input column."""
    t = _tables(spark, data_dir)
    return quality.describe_numeric(spark, {name: (t[name], cols) for name, cols in NUMERIC_COLUMNS.items()})
