"""The star schema: four dimensions and two facts.

Surrogate ids are derived from the member values (``functions.keys``), so a
fact computes the id of its dimension row without a lookup join and every
rebuild over the same input yields the same ids.  The three usage-derived
dimensions are built from all rows, registered or not, so they can hold
members no fact uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelens import schemas
from chargelens.functions.districts import district_by_pattern
from chargelens.functions.keys import combined_id, date_key, stable_id
from chargelens.functions.numeric import sum_kwh, units_to_kwh
from chargelens.operators.registry import keep_registered
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

STATION_DIM_COLUMNS = schemas.STATION_COLUMNS + ["gu", "station_id"]


def dim_stations(stations: DataFrame) -> DataFrame:
    """One row per station name (all NULL names form one row) with its district and id.

    For a name on several rows the smallest row, comparing the nine columns
    left to right with NULL lowest, is kept; the choice is repeatable.
    """
    kept = stations.groupBy("station_name").agg(
        F.min(F.struct(*[F.col(c) for c in schemas.STATION_COLUMNS])).alias("row")
    )
    return kept.select(
        *[F.col("row." + c).alias(c) for c in schemas.STATION_COLUMNS],
        district_by_pattern(F.col("row.address")).alias("gu"),
        stable_id(F.col("station_name")).alias("station_id"),
    )


def dim_charger_type(daily: DataFrame) -> DataFrame:
    """Distinct charger types exactly as stored; NULL is one member."""
    return (
        daily.select("charger_type")
        .distinct()
        .select("charger_type", stable_id("charger_type").alias("charger_type_id"))
    )


def dim_date(daily: DataFrame) -> DataFrame:
    """Distinct dates of the daily summaries only; NULL is one member and gaps stay gaps."""
    return (
        daily.select(F.col("charge_date").alias("date"))
        .distinct()
        .select("date", date_key("date").alias("date_id"))
    )


def dim_time(logs: DataFrame) -> DataFrame:
    """Distinct start hours of the log; NULL starts are skipped, unseen hours absent."""
    return (
        logs.where(F.col("start_time").isNotNull())
        .select(F.hour("start_time").alias("hour"))
        .distinct()
        .select("hour", F.col("hour").cast("bigint").alias("hour_id"))
    )


def fact_sessions(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Energy and row count per registered (station, charger type, date).

    Rows with a NULL type or date drop out.  Energy sums exactly at four
    decimals and stays NULL when every reading is NULL; ``session_count``
    counts rows, NULL readings and exact repeats included.  The aggregation
    combines map-side, so a hot station is pre-summed before the shuffle.
    """
    usable = daily.where(
        F.col("station_name").isNotNull()
        & F.col("charger_type").isNotNull()
        & F.col("charge_date").isNotNull()
    )
    # Aggregate first, then keep registered groups: the join sees one row per
    # (station, type, date) instead of every reading, whatever its strategy.
    grouped = keep_registered(
        usable.groupBy("station_name", "charger_type", "charge_date").agg(
            units_to_kwh(sum_kwh("energy_kwh")).alias("energy_kwh"),
            F.count(F.lit(1)).alias("session_count"),
        ),
        stations,
    )
    station_id = stable_id("station_name")
    type_id = stable_id("charger_type")
    date_id = date_key("charge_date")
    return grouped.select(
        "station_name",
        "charger_type",
        "charge_date",
        "energy_kwh",
        "session_count",
        station_id.alias("station_id"),
        type_id.alias("charger_type_id"),
        date_id.alias("date_id"),
        combined_id(station_id, type_id, date_id).alias("session_id"),
    )


def _numbered(fact: DataFrame, key: list[str], id_name: str) -> DataFrame:
    """The fact with ``id_name`` numbering its rows in the order of ``key``, from 0 without gaps.

    Rows are sorted across tasks by ranges of their key and numbered within each; only the number of rows per range
    is added up in one place.  The same facts get the same ids on every rebuild, however many tasks there are and
    however their input is divided into files.
    """
    spark = fact.sparkSession
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = fact.drop(id_name).repartitionByRange(*key).sortWithinPartitions(*key)
    replace_table(placed.select("*", F.spark_partition_id().alias("__range"), row_in_task.alias("__row")), path := run_path(spark, "ranked_facts"))
    placed = read_published(spark, path)
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("__range", (F.sum("n").over(Window.orderBy("__range")) - F.col("n")).alias("__before"))
    return placed.join(F.broadcast(before), "__range").withColumn(id_name, F.col("__before") + F.col("__row")).drop("__range", "__row", "__before")


def with_session_ids(fact: DataFrame) -> DataFrame:
    """The daily fact with ``session_id`` numbering its rows by (station, type, date)."""
    return _numbered(fact, ["station_name", "charger_type", "charge_date"], "session_id")


def with_time_log_ids(fact: DataFrame) -> DataFrame:
    """The charge fact with ``time_log_id`` numbering its rows by all they hold, so only equal rows could swap ids."""
    return _numbered(fact, ["station_name", "charge_date", "hour", "energy_kwh"], "time_log_id")


def fact_times(logs: DataFrame, stations: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per registered logged charge, at its start date and start hour.

    A charge counts only if its start date is a member of ``dim_date`` (a date
    of the daily summaries); other dates drop out, as in the warehouse the
    reports read.  The date list is bounded by the calendar (at most one row
    per distinct day), so it is broadcast.  ``time_log_id`` is
    unique; ``with_time_log_ids`` makes it equal on every rebuild, too.
    """
    dates = (
        daily.where(F.col("charge_date").isNotNull())
        .select(F.col("charge_date"))
        .distinct()
    )
    started = logs.where(F.col("start_time").isNotNull()).withColumn(
        "charge_date", F.to_date("start_time")
    ).withColumn("time_log_id", F.monotonically_increasing_id())
    placed = keep_registered(started, stations).join(F.broadcast(dates), "charge_date", "left_semi")
    hour = F.hour("start_time")
    return placed.select(
        "station_name",
        "charge_date",
        hour.alias("hour"),
        "energy_kwh",
        "time_log_id",
        stable_id("station_name").alias("station_id"),
        hour.cast("bigint").alias("hour_id"),
        date_key("charge_date").alias("date_id"),
    )


class Warehouse:
    """The six star-schema tables, each planned only when first used.

    Built from the three staged inputs (``build_warehouse``) or from given
    tables (keyword arguments override individual tables).
    """

    NAMES = ("dim_stations", "dim_charger_type", "dim_date", "dim_time", "fact_sessions", "fact_times")

    def __init__(self, stations=None, daily=None, logs=None, **tables: DataFrame):
        self._inputs = (stations, daily, logs)
        self._tables = dict(tables)

    def _build(self, name: str) -> DataFrame:
        stations, daily, logs = self._inputs
        if name == "dim_stations":
            return dim_stations(stations)
        if name == "dim_charger_type":
            return dim_charger_type(daily)
        if name == "dim_date":
            return dim_date(daily)
        if name == "dim_time":
            return dim_time(logs)
        if name == "fact_sessions":
            return fact_sessions(daily, stations)
        return fact_times(logs, stations, daily)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    dim_stations = property(lambda self: self.table("dim_stations"))
    dim_charger_type = property(lambda self: self.table("dim_charger_type"))
    dim_date = property(lambda self: self.table("dim_date"))
    dim_time = property(lambda self: self.table("dim_time"))
    fact_sessions = property(lambda self: self.table("fact_sessions"))
    fact_times = property(lambda self: self.table("fact_times"))

    def tables(self) -> dict[str, DataFrame]:
        """Tables in write order: dimensions first, then facts."""
        return {name: self.table(name) for name in self.NAMES}


def build_warehouse(stations: DataFrame, daily: DataFrame, logs: DataFrame) -> Warehouse:
    """All six tables from the three staged inputs (lazy; nothing is planned or run yet)."""
    return Warehouse(stations, daily, logs)
