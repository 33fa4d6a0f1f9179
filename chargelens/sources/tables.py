"""Typed input tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargelens import schemas

DECLARED = {**schemas.TABLE_SCHEMAS, "raw_lines": schemas.RAW_LINES}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``.

    Tables with a declared schema are read with it, so planning needs no
    footer reads on the driver and only the declared columns are scanned.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = DECLARED.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The three staged tables: registry, daily summaries and charge log."""

    stations: DataFrame
    daily: DataFrame
    logs: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        stations=read_table(spark, data_dir, "charge_stations"),
        daily=read_table(spark, data_dir, "daily_charges"),
        logs=read_table(spark, data_dir, "charge_logs"),
    )


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw text zone as (source_file, line_no, value) rows."""
    return read_table(spark, data_dir, "raw_lines")
