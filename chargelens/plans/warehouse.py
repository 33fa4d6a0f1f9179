"""Warehouse jobs: build and publish the star schema, and the six standard reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import session
from chargelens.operators import layout, reports
from chargelens.operators import warehouse as wh_ops
from chargelens.sources.parquet_tables import read_published, replace_table
from chargelens.sources.tables import load_inputs
from chargelens.sources.versions import current_version, next_version

FACT_SESSION_COLUMNS = ["station_name", "charger_type", "charge_date", "energy_kwh", "session_count"]
FACT_TIME_COLUMNS = ["station_name", "charge_date", "hour", "energy_kwh", "time_log_id"]


def warehouse_from_tables(spark: SparkSession, data_dir: str) -> wh_ops.Warehouse:
    inp = load_inputs(spark, data_dir)
    return wh_ops.build_warehouse(inp.stations, inp.daily, inp.logs)


def _publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame, partition_by=None) -> DataFrame:
    path = session.output_path(spark, data_dir, "warehouse", name)
    replace_table(df, path, partition_by)
    return read_published(spark, path)


def publish_warehouse(spark: SparkSession, wh: wh_ops.Warehouse, target: str, partition_facts_by_date: bool = False,
                      check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, DataFrame]:
    """Write and check the six new tables, dimensions first, then make them current under ``target`` all at once.

    Dimension ids must be unique, and ``check`` may raise on anything else.
    Whenever a run fails or stops, ``load_warehouse`` still reads the six
    tables published before.  With ``partition_facts_by_date`` the two facts
    are laid out in ``date_id=`` folders, so readers filtering on dates skip
    whole folders.  Returns the written tables.
    """
    folder, marker = next_version(spark, target)
    numbered = {"fact_sessions": wh_ops.with_session_ids, "fact_times": wh_ops.with_time_log_ids}
    written = {}
    for name, df in wh.tables().items():
        if name in numbered:
            df = numbered[name](df)
        by_date = partition_facts_by_date and name in numbered
        replace_table(df.hint("rebalance", "date_id") if by_date else df, f"{folder}/{name}", ["date_id"] if by_date else None)
        written[name] = read_published(spark, f"{folder}/{name}")
    unique = check_unique_ids(written)
    if not all(unique.values()):
        raise ValueError(f"dimension ids are not unique: {unique}")
    if check:
        check(written)
    session.create_marker(spark, marker)
    return written


def load_warehouse(spark: SparkSession, target: str) -> wh_ops.Warehouse:
    """The six tables last published under ``target`` (by ``publish_warehouse``), for the reports."""
    folder = current_version(spark, target)
    if folder is None:
        raise FileNotFoundError(f"no warehouse has been published under {target}")
    return wh_ops.Warehouse(**{name: read_published(spark, f"{folder}/{name}") for name in wh_ops.Warehouse.NAMES})


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station dimension (one row per name, district, stable id)."""
    inp = load_inputs(spark, data_dir)
    return _publish(spark, data_dir, "dim_stations", wh_ops.dim_stations(inp.stations)).select(*wh_ops.STATION_DIM_COLUMNS)


def dim_charger_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the charger-type dimension."""
    inp = load_inputs(spark, data_dir)
    return _publish(spark, data_dir, "dim_charger_type", wh_ops.dim_charger_type(inp.daily)).select(
        "charger_type", "charger_type_id"
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension (dates of the daily summaries only)."""
    inp = load_inputs(spark, data_dir)
    return _publish(spark, data_dir, "dim_date", wh_ops.dim_date(inp.daily)).select("date", "date_id")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hour dimension (observed start hours)."""
    inp = load_inputs(spark, data_dir)
    return _publish(spark, data_dir, "dim_time", wh_ops.dim_time(inp.logs)).select("hour", "hour_id")


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily fact with its dimension ids; return its natural-key view."""
    inp = load_inputs(spark, data_dir)
    fact = wh_ops.with_session_ids(wh_ops.fact_sessions(inp.daily, inp.stations))
    return _publish(spark, data_dir, "fact_sessions", fact).select(*FACT_SESSION_COLUMNS)


def fact_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the charge fact with its dimension ids; return its natural-key view."""
    inp = load_inputs(spark, data_dir)
    fact = wh_ops.fact_times(inp.logs, inp.stations, inp.daily)
    return _publish(spark, data_dir, "fact_times", fact).select(*FACT_TIME_COLUMNS)


def clustered_charge_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the charge fact in files that each hold few stations and few dates, for fast lookups of either."""
    inp = load_inputs(spark, data_dir)
    path = session.output_path(spark, data_dir, "warehouse", "clustered_charge_fact")
    stored = layout.write_clustered(wh_ops.fact_times(inp.logs, inp.stations, inp.daily), path)
    return stored.select("station_name", "charge_date", "hour", "energy_kwh", "file_no")


def stats_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: stations with facts, energy and energy per station, per district."""
    return reports.stats_by_district(warehouse_from_tables(spark, data_dir))


def stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: charge-fact energy per start hour."""
    return reports.stats_by_hour(warehouse_from_tables(spark, data_dir))


def stats_by_hour_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: the provisional hour-0 session counts per charger type."""
    return reports.stats_by_hour_type(warehouse_from_tables(spark, data_dir))


def stats_by_charger_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: energy and summary rows per charger type."""
    return reports.stats_by_charger_type(warehouse_from_tables(spark, data_dir))


def stats_by_district_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: energy per district and charger type."""
    return reports.stats_by_district_type(warehouse_from_tables(spark, data_dir))


def station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: located stations for the map."""
    return reports.station_map(warehouse_from_tables(spark, data_dir))


DIMENSION_IDS = {
    "dim_stations": "station_id",
    "dim_charger_type": "charger_type_id",
    "dim_date": "date_id",
    "dim_time": "hour_id",
}


def check_unique_ids(tables: dict[str, DataFrame]) -> dict[str, bool]:
    """For each dimension, whether its id column is unique (all four checked in one job)."""
    ids = None
    for name, col in DIMENSION_IDS.items():
        part = tables[name].select(F.lit(name).alias("table_name"), F.col(col).alias("id"))
        ids = part if ids is None else ids.unionByName(part)
    repeated = {r.table_name for r in ids.groupBy("table_name", "id").count().where(F.col("count") > 1)
                .select("table_name").distinct().collect()}
    return {name: name not in repeated for name in DIMENSION_IDS}
