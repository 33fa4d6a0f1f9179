"""Location jobs over the station dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import geo
from chargelens.operators import warehouse as wh_ops
from chargelens.sources.tables import read_table


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh_ops.dim_stations(read_table(spark, data_dir, "charge_stations"))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located station's nearest other station and the distance to it."""
    return geo.nearest_station(spark, _dim(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The stations to equip with fast chargers next, each the farthest from any at its turn."""
    return geo.coverage_gaps(spark, _dim(spark, data_dir), k)


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stations chained together within fifty metres."""
    return geo.colocated_station_groups(spark, _dim(spark, data_dir), 0.05)


def station_location_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Stations labelled with one of k coordinate clusters (service areas)."""
    return geo.station_location_clusters(spark, _dim(spark, data_dir), k)
