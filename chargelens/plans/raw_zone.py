"""Jobs over the raw text zone: parsing, warehouse builds, registry merges and extract loads.

Incremental jobs keep their state (tables plus a record of what was merged or
loaded) under ``<shared folder>/state/<source key>``, where the key is derived
from the input location, so different sources never share progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import schemas, session
from chargelens.operators import cleaning, extracts, history
from chargelens.operators import warehouse as wh_ops
from chargelens.operators.registry import keep_registered
from chargelens.operators.reports import station_totals
from chargelens.plans.warehouse import publish_warehouse
from chargelens.sources.files import scan_text_lines
from chargelens.sources.parquet_tables import read_published, replace_table
from chargelens.sources.tables import read_raw_lines


def state_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return session.output_path(spark, data_dir, "state", *parts)


def parse_station_lines(spark: SparkSession, data_dir: str, extract_date: str | None = None) -> DataFrame:
    """One registry snapshot (default: the latest) parsed into typed station rows."""
    lines = cleaning.raw_folder_lines(read_raw_lines(spark, data_dir), "charge_stations")
    return cleaning.parse_station_lines(cleaning.snapshot_lines(lines, extract_date))


def parse_raw_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily-summary extract line parsed into typed rows."""
    raw = read_raw_lines(spark, data_dir)
    return cleaning.parse_daily_lines(cleaning.raw_folder_lines(raw, "daily_charges"))


def parse_raw_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every charge-log extract line parsed into typed rows."""
    raw = read_raw_lines(spark, data_dir)
    return cleaning.parse_log_lines(cleaning.raw_folder_lines(raw, "charge_logs"))


def log_capacity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw log line with the capacity that its station had on that day."""
    stations = cleaning.raw_folder_lines(read_raw_lines(spark, data_dir), "charge_stations")
    snapshots = extracts.dedupe_snapshot_by_date(cleaning.parse_station_lines(stations, keep=("extract_date",)))
    return history.capacity_as_of(parse_raw_log_lines(spark, data_dir), snapshots)


def _publish_from_lines(spark: SparkSession, lines_of: Callable[[str], DataFrame], target: str, extract_date: str | None) -> dict[str, DataFrame]:
    """Parse the lines of the three raw tables and fully replace the six star-schema tables under ``target``.

    Parsed inputs are first written to a run folder, which cuts the lineage:
    the six table writes read the staged Parquet, not the raw text again, and
    a lost executor recomputes from there.  Dimension ids are checked for
    uniqueness and every fact id for a matching dimension row before the
    new tables take the place of the previous ones.
    """
    parsed = {
        "stations": cleaning.parse_station_lines(cleaning.snapshot_lines(lines_of("charge_stations"), extract_date)),
        "daily": cleaning.parse_daily_lines(lines_of("daily_charges")),
        "logs": cleaning.parse_log_lines(lines_of("charge_logs")),
    }
    staging = session.run_path(spark, "parsed")
    for name, df in parsed.items():
        replace_table(df.drop("source_file", "line_no"), f"{staging}/{name}")
    wh = wh_ops.build_warehouse(*(read_published(spark, f"{staging}/{name}") for name in parsed))
    written = publish_warehouse(spark, wh, target, check=_check_fact_ids)
    session.remove_run_path(spark, staging)
    return written


def build_warehouse_from_raw(spark: SparkSession, data_dir: str, extract_date: str | None = None) -> DataFrame:
    """Replace the warehouse by one built from the raw lines; return the number of rows of each table."""
    raw = read_raw_lines(spark, data_dir)
    target = session.output_path(spark, data_dir, "warehouse_from_raw")
    written = _publish_from_lines(spark, lambda table: cleaning.raw_folder_lines(raw, table), target, extract_date)
    counts = None
    for name, df in written.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def build_warehouse_from_text(spark: SparkSession, text_dir: str, extract_date: str | None = None) -> DataFrame:
    """Replace the warehouse by one built from extracted text files; return the totals of both facts per station.

    ``text_dir`` holds one folder per raw table, with the files of each extract in ``extract_date=D/``.  How lines are
    divided into files makes no difference.
    """
    target = session.output_path(spark, text_dir, "warehouse_from_text")
    written = _publish_from_lines(
        spark, lambda table: scan_text_lines(spark, f"{text_dir.rstrip('/')}/{schemas.RAW_FOLDERS[table]}"), target, extract_date
    )
    return station_totals(wh_ops.Warehouse(**written))


def _check_fact_ids(t: dict[str, DataFrame]) -> None:
    """Every fact id has its dimension row (six anti joins, run as one job)."""
    pairs = [
        ("fact_sessions", "station_id", "dim_stations"),
        ("fact_sessions", "charger_type_id", "dim_charger_type"),
        ("fact_sessions", "date_id", "dim_date"),
        ("fact_times", "station_id", "dim_stations"),
        ("fact_times", "hour_id", "dim_time"),
        ("fact_times", "date_id", "dim_date"),
    ]
    orphans = None
    for fact, col, dim in pairs:
        part = t[fact].select(col).join(t[dim].select(col), col, "left_anti").select(
            F.lit(f"{fact}.{col}").alias("fact_id"))
        orphans = part if orphans is None else orphans.unionByName(part)
    bad = [r.fact_id for r in orphans.distinct().collect()]
    if bad:
        raise ValueError(f"fact ids without a dimension row: {bad}")


# ---------------------------------------------------------------- registry refresh


def refresh_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all registry snapshots that are not yet merged into the maintained station table, in one pass.

    Snapshots may arrive in any order.  A new version of the table is written
    beside the current one, and only then recorded with the dates it holds; a
    stopped run leaves the current version in place and is simply repeated.
    """
    lines = cleaning.raw_folder_lines(read_raw_lines(spark, data_dir), "charge_stations")
    log_path = state_path(spark, data_dir, "registry_merged")
    recorded = {}
    if session.path_exists(spark, log_path):
        recorded = {r["extract_date"]: r["version"] for r in spark.read.parquet(log_path).collect()}
    found = {str(r["extract_date"]) for r in lines.select("extract_date").distinct().collect() if r["extract_date"]}
    pending, version = sorted(found - set(recorded)), max(recorded.values(), default=0)
    if pending:
        state = read_published(spark, state_path(spark, data_dir, "registry", f"v={version}")) if version else None
        new = cleaning.parse_station_lines(lines.where(F.col("extract_date").cast("string").isin(pending)), keep=("extract_date",))
        merged = extracts.merge_snapshots(state, extracts.dedupe_snapshot_by_date(new), max(found | set(recorded)))
        version += 1
        replace_table(merged, state_path(spark, data_dir, "registry", f"v={version}"))
        dates = spark.createDataFrame([(d, version) for d in pending], "extract_date string, version int")
        dates.coalesce(1).write.mode("append").parquet(log_path)
    if not version:
        return spark.createDataFrame([], _registry_schema())
    return read_published(spark, state_path(spark, data_dir, "registry", f"v={version}")).select(*extracts.REGISTRY_STATE_COLUMNS)


def _registry_schema():
    from pyspark.sql import types as T

    return T.StructType(
        list(schemas.STATIONS.fields)
        + [
            T.StructField("first_extract", T.DateType()),
            T.StructField("last_extract", T.DateType()),
            T.StructField("active", T.BooleanType()),
        ]
    )


# ---------------------------------------------------------------- extract loading

USAGE_TARGETS = {"daily_charges": "daily_charges_raw", "charge_logs": "charge_logs_raw"}


def append_usage_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every not-yet-loaded daily and log extract folder into typed tables.

    All pending folders load in one job per table.  Rows are written with
    dynamic partition overwrite on ``extract_date``, so a folder whose load
    was interrupted is replaced, never duplicated; rejected lines go to a
    quarantine table with file, line number and reason.  A folder is
    recorded, with its counts, only after its rows are written; recorded
    folders are skipped on later runs.
    """
    raw = read_raw_lines(spark, data_dir)
    progress = state_path(spark, data_dir, "extracts_loaded")
    done = _recorded_folders(spark, progress)
    for table, target in USAGE_TARGETS.items():
        lines = cleaning.raw_folder_lines(raw, table)
        if done:
            recorded = spark.createDataFrame(
                [(t, d) for t, d in done if t == target], "table_name string, extract_date string"
            ).select(F.col("extract_date").cast("date").alias("extract_date"))
            lines = lines.join(F.broadcast(recorded), "extract_date", "left_anti")
        checked = extracts.validate_usage_lines(lines, table)
        staging = session.run_path(spark, "validated", target)
        replace_table(checked, staging)
        checked = read_published(spark, staging)
        cols = [c for c, _ in extracts.USAGE_FIELDS[table]]
        good = checked.where(F.col("reason").isNull()).select(*cols, "source_file", "line_no", "extract_date")
        bad = checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "extract_date", "value", "reason")
        for df, path in [(good, state_path(spark, data_dir, target)),
                         (bad, state_path(spark, data_dir, "quarantine", target))]:
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_date").parquet(path)
        summary = checked.groupBy("extract_date").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        ).select(F.lit(target).alias("table_name"), "extract_date", "lines", "loaded", "rejected")
        summary.write.mode("append").parquet(progress)
        session.remove_run_path(spark, staging)
    if not session.path_exists(spark, progress):
        return spark.createDataFrame(
            [], "table_name string, extract_date date, lines bigint, loaded bigint, rejected bigint"
        )
    return spark.read.parquet(progress).select("table_name", "extract_date", "lines", "loaded", "rejected")


def _recorded_folders(spark: SparkSession, path: str) -> set[tuple[str, str]]:
    if not session.path_exists(spark, path):
        return set()
    return {(r.table_name, str(r.extract_date)) for r in spark.read.parquet(path).select("table_name", "extract_date").collect()}


def extract_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between usage records' own dates and the extracts that delivered them, per folder."""
    from chargelens.operators import arrivals

    return arrivals.extract_lateness_profile(read_raw_lines(spark, data_dir))


def registry_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations added, removed or updated (with the changed fields) between registry snapshots."""
    lines = cleaning.raw_folder_lines(read_raw_lines(spark, data_dir), "charge_stations")
    parsed = cleaning.parse_station_lines(lines, keep=("extract_date",))
    return extracts.registry_change_log(extracts.dedupe_snapshot_by_date(parsed))


# ---------------------------------------------------------------- daily fact upkeep

FACT_KEY = ["station_name", "charger_type", "charge_date"]


def refresh_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the maintained daily fact up to date with extract folders that have not been applied yet.

    What each folder adds is kept apart, by extract and charge date.  The
    days that new folders touch are then summed anew from all folders, and
    only those days of the fact are rewritten.  Both writes replace whole
    partitions and a folder is recorded last, so a stopped run is simply
    repeated, and late lines correct the days they belong to.  The fact holds
    all stations; the newest registry decides which of them are returned.
    """
    raw = read_raw_lines(spark, data_dir)
    lines = cleaning.raw_folder_lines(raw, "daily_charges").where("extract_date is not null")
    parts_path, fact_path, done_path = (state_path(spark, data_dir, "daily_fact", x) for x in ("by_extract", "fact", "applied"))
    found = lines.select("extract_date").distinct()
    if session.path_exists(spark, done_path):
        found = found.join(spark.read.parquet(done_path), "extract_date", "left_anti")
    pending = [r["extract_date"] for r in found.collect()]  # one row per extract date
    if pending:
        new = cleaning.parse_daily_lines(lines.where(F.col("extract_date").isin(pending)), keep=("extract_date",))
        added = extracts.daily_parts(new)
        _replace_partitions(added, parts_path, "extract_date", "charge_date")
        parts = spark.read.schema(added.schema).parquet(parts_path)
        days = parts.where(F.col("extract_date").isin(pending)).select("charge_date").distinct()
        _replace_partitions(extracts.sum_daily_parts(parts.join(F.broadcast(days), "charge_date", "left_semi")), fact_path, "charge_date")
        spark.createDataFrame([(d,) for d in pending], "extract_date date").coalesce(1).write.mode("append").parquet(done_path)
    schema = "station_name string, charger_type string, energy_kwh double, session_count bigint, last_extract date, charge_date date"
    fact = spark.read.schema(schema).parquet(fact_path) if session.path_exists(spark, fact_path) else spark.createDataFrame([], schema)
    stations = cleaning.parse_station_lines(cleaning.snapshot_lines(cleaning.raw_folder_lines(raw, "charge_stations")))
    return keep_registered(fact, stations).select(*FACT_KEY, "energy_kwh", "session_count", "last_extract")


def _replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` in folders by the given columns, replacing those folders that it has rows for.

    Rows of a folder are brought together, but a large folder is divided over several tasks.
    """
    df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
