"""Streaming jobs: each reads its input table as a file stream, processes everything
available now, and returns the current result table.  Re-running resumes from the
checkpoint, so rows already processed are neither lost nor counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens import schemas, session
from chargelens.operators import warehouse as wh_ops
from chargelens.plans.raw_zone import state_path
from chargelens.sources.parquet_tables import read_published, replace_table
from chargelens.sources.tables import read_table
from chargelens.streaming import aggregates, extracts, late_windows, settlement


BATCH_BYTES = 256 << 20


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None, whole_backlog: bool = False
) -> DataFrame:
    """A staged table's files as a stream, oldest file first.

    A micro-batch takes files of up to ``BATCH_BYTES`` together, or
    ``files_per_batch`` files, or with ``whole_backlog`` all that have arrived.
    Each has fixed costs, so a backlog of many small files should not take one
    per file.  The table is ``NAME.parquet`` under ``data_dir`` (a file, or a
    folder of part files that grows as data arrives).
    """
    schema = schemas.TABLE_SCHEMAS.get(name) or schemas.RAW_LINES
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if session.is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


HOURLY_COLUMNS = ["station_name", "window_start", "charges", "energy_kwh"]


def stream_hourly_station_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station hourly charges and energy from the log stream, late rows included."""
    base = state_path(spark, data_dir, "streams", "hourly_station_energy")
    agg = aggregates.hourly_station_energy(read_stream(spark, data_dir, "charge_logs"))
    aggregates.run_upserts(agg, f"{base}/changes", f"{base}/checkpoint")
    return aggregates.latest_versions(spark, f"{base}/changes", ["station_name", "window_start"], HOURLY_COLUMNS)


def stream_watermarked_hourly_energy(spark: SparkSession, data_dir: str, lateness: str = "1 hour") -> DataFrame:
    """Hourly station energy with a lateness bound; windows are emitted once, when closed.

    Windows still open when the input ends are carried on until later input
    closes them.
    """
    base = state_path(spark, data_dir, "streams", "hourly_energy_within_" + lateness.replace(" ", "_"))
    late_windows.run_windows(read_stream(spark, data_dir, "charge_logs"), base, lateness)
    return late_windows.published(spark, base)


DISTRICT_COLUMNS = ["gu", "charge_date", "row_count", "energy_kwh"]


def stream_daily_district_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per district from the daily-summary stream and the static station dimension."""
    base = state_path(spark, data_dir, "streams", "daily_district_energy")
    dim = wh_ops.dim_stations(read_table(spark, data_dir, "charge_stations"))
    stored = session.run_path(spark, "station_districts")  # built once, not in every micro-batch
    replace_table(aggregates.station_districts(dim), stored)
    agg = aggregates.daily_district_energy(read_stream(spark, data_dir, "daily_charges"), read_published(spark, stored))
    aggregates.run_upserts(agg, f"{base}/changes", f"{base}/checkpoint")
    session.remove_run_path(spark, stored)
    return aggregates.latest_versions(spark, f"{base}/changes", ["gu", "charge_date"], DISTRICT_COLUMNS)


LATE_COLUMNS = ["source_file", "line_no", "extract_date", "station_name", "start_time", "lag_days"]


def stream_late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines arriving more than a day after their charge date, diverted to a side table."""
    base = state_path(spark, data_dir, "streams", "late_log_lines")
    lines = read_stream(spark, data_dir, "raw_lines")
    extracts.route_late_lines(lines, f"{base}/late", f"{base}/on_time", f"{base}/checkpoint")
    if not session.path_exists(spark, f"{base}/late"):
        return spark.createDataFrame(
            [], "source_file string, line_no bigint, extract_date date, station_name string, "
                "start_time timestamp_ntz, lag_days int"
        )
    return spark.read.parquet(f"{base}/late").select(*LATE_COLUMNS)


def stream_reconcile_daily_energy(spark: SparkSession, data_dir: str, grace_days: int = settlement.GRACE_DAYS) -> DataFrame:
    """Summary energy against logged energy of each station and day, published once when no more lines are due.

    The part files of a backlog need not follow the extract dates.  Taken together, they close no day before all
    its lines are read.
    """
    base = state_path(spark, data_dir, "streams", f"settled_energy_{grace_days}")
    settlement.run_settlement(read_stream(spark, data_dir, "raw_lines", whole_backlog=True), base, grace_days)
    return settlement.published(spark, base, "settled", settlement.SETTLED)
