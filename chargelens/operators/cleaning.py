"""Cleaning, projections and row filters over the staged tables and raw extracts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import schemas
from chargelens.functions.districts import district_by_pattern, district_by_token
from chargelens.functions.text import (
    field,
    null_marker,
    parse_count,
    parse_date,
    parse_decimal,
    parse_timestamp,
    split_outside_parens,
)

EXTRACT_DATE = r"extract_date=(\d{4}-\d{2}-\d{2})"


# ---------------------------------------------------------------- raw extracts


def raw_folder_lines(raw_lines: DataFrame, table: str) -> DataFrame:
    """Lines of one raw folder (``raw/<folder>/...``) with their extract date."""
    folder = schemas.RAW_FOLDERS[table]
    return raw_lines.where(F.col("source_file").startswith(f"raw/{folder}/")).withColumn(
        "extract_date", F.regexp_extract("source_file", EXTRACT_DATE, 1).try_cast("date")
    )


def _non_empty(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("value").isNotNull() & (F.col("value") != ""))


def parse_station_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Registry extract lines to typed station rows, keeping commas inside parentheses.

    Missing fields are NULL, extra ones ignored, ``\\N`` is NULL; numbers are
    decimal text (counts truncate toward zero) and anything else is NULL.
    Columns named in ``keep`` are carried through unchanged.
    """
    parts = split_outside_parens("value")
    p = _non_empty(lines).withColumn("__f", parts)
    f = F.col("__f")
    return p.select(
        "source_file",
        "line_no",
        *keep,
        null_marker(field(f, 0)).alias("station_name"),
        null_marker(field(f, 1)).alias("address"),
        parse_decimal(field(f, 2)).alias("latitude"),
        parse_decimal(field(f, 3)).alias("longitude"),
        parse_decimal(field(f, 4)).alias("capacity_kw"),
        parse_count(field(f, 5)).alias("total_chargers"),
        parse_count(field(f, 6)).alias("slow_chargers"),
        parse_count(field(f, 7)).alias("fast_chargers"),
        parse_count(field(f, 8)).alias("outlet_chargers"),
    )


def parse_daily_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily-summary extract lines to typed rows (``yyyy-MM-dd`` dates only).

    Columns named in ``keep`` are carried through unchanged.
    """
    p = _non_empty(lines).withColumn("__f", split_outside_parens("value"))
    f = F.col("__f")
    return p.select(
        "source_file",
        "line_no",
        *keep,
        parse_date(field(f, 0)).alias("charge_date"),
        null_marker(field(f, 1)).alias("station_name"),
        null_marker(field(f, 2)).alias("charger_type"),
        parse_decimal(field(f, 3)).alias("energy_kwh"),
    )


def parse_log_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Charge-log extract lines to typed rows; timestamps with or without a fraction.

    Columns named in ``keep`` are carried through unchanged.
    """
    p = _non_empty(lines).withColumn("__f", split_outside_parens("value"))
    f = F.col("__f")
    return p.select(
        "source_file",
        "line_no",
        *keep,
        null_marker(field(f, 0)).alias("station_name"),
        parse_timestamp(field(f, 1)).alias("start_time"),
        parse_timestamp(field(f, 2)).alias("end_time"),
        parse_decimal(field(f, 3)).alias("energy_kwh"),
    )


def latest_extract_date(lines: DataFrame) -> DataFrame:
    """One-row DataFrame with the latest extract date present."""
    return lines.agg(F.max("extract_date").alias("extract_date"))


def snapshot_lines(lines: DataFrame, extract_date: datetime.date | str | None = None) -> DataFrame:
    """Of all registry lines, those of one snapshot; the latest one when no date is given."""
    if extract_date is None:
        return lines.join(latest_extract_date(lines), "extract_date", "left_semi")
    return lines.where(F.col("extract_date") == F.lit(str(extract_date)).cast("date"))


# ---------------------------------------------------------------- headers


def normalize_headers(df: DataFrame, table: str) -> DataFrame:
    """Rename Korean source headers (and the legacy ``energy_kw``) to canonical names.

    A leading byte order mark on the first header is ignored; absent names are skipped.
    """
    mapping = dict(schemas.HEADER_MAPS[table])
    mapping.update(schemas.LEGACY_RENAMES)
    renames = {}
    for c in df.columns:
        bare = c.lstrip("﻿")
        if bare in mapping:
            renames[c] = mapping[bare]
    return df.withColumnsRenamed(renames)


# ---------------------------------------------------------------- districts


def with_district_by_pattern(stations: DataFrame) -> DataFrame:
    return stations.select("station_name", "address", district_by_pattern("address").alias("gu"))


def with_district_by_token(stations: DataFrame) -> DataFrame:
    return stations.select("station_name", "address", district_by_token("address").alias("gu"))


def district_rule_disagreements(stations: DataFrame) -> DataFrame:
    """Registry rows whose two district rules differ (NULL equals only NULL)."""
    both = stations.select(
        "station_name",
        "address",
        district_by_pattern("address").alias("gu_pattern"),
        district_by_token("address").alias("gu_token"),
    )
    return both.where(~F.col("gu_pattern").eqNullSafe(F.col("gu_token")))


# ---------------------------------------------------------------- filters


def search_stations(stations: DataFrame, pattern: str = "공영주차장") -> DataFrame:
    """Registry rows whose name contains a match of a case-sensitive regular expression."""
    return stations.where(F.col("station_name").rlike(pattern))


def station_log(logs: DataFrame, station: str) -> DataFrame:
    """Every logged charge of one exactly named station."""
    return logs.where(F.col("station_name") == F.lit(station))


def station_day_sessions(daily: DataFrame, station: str, day: str | datetime.date) -> DataFrame:
    """One station's daily rows for one date."""
    return daily.where((F.col("station_name") == F.lit(station)) & (F.col("charge_date") == F.lit(str(day)).cast("date")))


def station_day_times(logs: DataFrame, station: str, day: str | datetime.date) -> DataFrame:
    """One station's charges that start on one date, written as a half-open time range.

    The range form reaches the Parquet reader as a pushed-down filter.
    """
    start = F.lit(str(day)).cast("date")
    lo = start.cast("timestamp_ntz")
    hi = F.date_add(start, 1).cast("timestamp_ntz")
    return logs.where(
        (F.col("station_name") == F.lit(station)) & (F.col("start_time") >= lo) & (F.col("start_time") < hi)
    )


def charge_durations(logs: DataFrame) -> DataFrame:
    """Adds the duration in hours (microsecond precision, negative kept) and hours times reading."""
    hours = F.expr("timestampdiff(MICROSECOND, start_time, end_time)") / F.lit(3.6e9)
    return logs.withColumn("duration_h", hours).withColumn("calc_kwh", F.col("duration_h") * F.col("energy_kwh"))


def duplicate_station_registrations(stations: DataFrame) -> DataFrame:
    """Names on two or more registry rows, with their distinct rows and addresses."""
    named = stations.where(F.col("station_name").isNotNull())
    per_row = named.groupBy(*schemas.STATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("station_name")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("address").alias("distinct_addresses"),
        )
        .where(F.col("row_count") >= 2)
    )
