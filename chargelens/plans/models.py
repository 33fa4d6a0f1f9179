"""Model jobs: district demand forecast and reading anomaly flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens.operators import models
from chargelens.operators import warehouse as wh_ops
from chargelens.sources.tables import load_inputs


def daily_energy_forecast(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Next-week daily energy per district from a trailing four-week weekday profile."""
    inp = load_inputs(spark, data_dir)
    return models.weekday_profile_forecast(inp.daily, wh_ops.dim_stations(inp.stations), cutoff)


def reading_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and log readings outside their station's learned normal range."""
    inp = load_inputs(spark, data_dir)
    return models.reading_anomaly_flags(inp.daily, inp.logs)
