"""Validation and merging of dated raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelens import schemas
from chargelens.functions.text import (
    DATE_TEXT,
    DECIMAL_TEXT,
    NULL_TEXT,
    TIMESTAMP_TEXT,
    field,
    null_marker,
    parse_date,
    parse_decimal,
    parse_timestamp,
    split_outside_parens,
)
from chargelens.functions.numeric import sum_kwh, units_to_kwh

# Per usage table: field names with the text form each must have ('' = any text).
USAGE_FIELDS = {
    "daily_charges": [("charge_date", DATE_TEXT), ("station_name", ""), ("charger_type", ""), ("energy_kwh", DECIMAL_TEXT)],
    "charge_logs": [("station_name", ""), ("start_time", TIMESTAMP_TEXT), ("end_time", TIMESTAMP_TEXT),
                    ("energy_kwh", DECIMAL_TEXT)],
}

PARSERS = {"charge_date": parse_date, "start_time": parse_timestamp, "end_time": parse_timestamp,
           "energy_kwh": parse_decimal}


def validate_usage_lines(lines: DataFrame, table: str) -> DataFrame:
    """Each line with its typed fields and ``reason`` (NULL when the line loads).

    A line is rejected when it is empty, does not split into exactly four
    fields, or a field other than ``\\N`` does not parse.
    """
    spec = USAGE_FIELDS[table]
    parts = split_outside_parens("value")
    df = lines.withColumn("__f", F.when(F.col("value") != "", parts))
    f = F.col("__f")
    bad_field = F.lit(None).cast("string")
    for i, (name, pattern) in reversed(list(enumerate(spec))):
        if pattern:
            raw = field(f, i)
            ok = (raw == F.lit(NULL_TEXT)) | PARSERS[name](raw).isNotNull()
            bad_field = F.when(~ok, F.lit(f"bad_{name}")).otherwise(bad_field)
    reason = (
        F.when(F.col("value") == "", F.lit("empty"))
        .when(F.size(f) != len(spec), F.lit("field_count"))
        .otherwise(bad_field)
    )
    typed = []
    for i, (name, pattern) in enumerate(spec):
        raw = field(f, i)
        typed.append((PARSERS[name](raw) if pattern else null_marker(raw)).alias(name))
    return df.select("source_file", "line_no", "extract_date", "value", reason.alias("reason"), *typed)


def dedupe_snapshot_by_date(parsed: DataFrame) -> DataFrame:
    """One row per snapshot date and non-NULL name: its smallest parsed row (columns left to right, NULL lowest)."""
    named = parsed.where(F.col("station_name").isNotNull())
    kept = named.groupBy("extract_date", "station_name").agg(
        F.min(F.struct(*[F.col(c) for c in schemas.STATION_COLUMNS])).alias("row")
    )
    return kept.select("extract_date", *[F.col("row." + c).alias(c) for c in schemas.STATION_COLUMNS])


REGISTRY_STATE_COLUMNS = schemas.STATION_COLUMNS + ["first_extract", "last_extract", "active"]


def merge_snapshots(state: DataFrame | None, snapshots: DataFrame, latest) -> DataFrame:
    """Merge deduplicated snapshots (with ``extract_date``) into the maintained registry, in any order.

    Each name keeps the values of the newest snapshot that holds it, so an old
    snapshot arriving late changes only how far back a name is known.  A name
    is active if the ``latest`` of all merged snapshots holds it.
    """
    row = F.struct(*schemas.STATION_COLUMNS).alias("row")
    seen = snapshots.select("station_name", row, F.col("extract_date").alias("first_extract"), F.col("extract_date").alias("last_extract"))
    if state is not None:
        seen = seen.unionByName(state.select("station_name", row, "first_extract", "last_extract"))
    merged = seen.groupBy("station_name").agg(
        F.max_by("row", "last_extract").alias("row"), F.min("first_extract").alias("first_extract"), F.max("last_extract").alias("last_extract")
    )
    return merged.select("row.*", "first_extract", "last_extract", (F.col("last_extract") == F.lit(str(latest)).cast("date")).alias("active"))


def registry_change_log(snapshots: DataFrame) -> DataFrame:
    """Station changes between consecutive registry snapshots.

    ``snapshots`` holds deduplicated station rows with their ``extract_date``.
    For each snapshot after a station's appearance or disappearance one row
    is produced: ``added`` (present now, absent from the previous snapshot),
    ``removed`` (present in the previous snapshot, absent now) or
    ``updated`` (present in both with different values, ``changed_columns``
    listing them in column order).  The first snapshot reports every station
    as added.  A window per station orders its appearances; the list of
    snapshot dates with their neighbours is one row per snapshot and is
    broadcast.
    """
    dates = snapshots.select("extract_date").distinct()
    w_dates = Window.orderBy("extract_date")
    neighbours = dates.select(
        "extract_date",
        F.lag("extract_date").over(w_dates).alias("prev_snapshot"),
        F.lead("extract_date").over(w_dates).alias("next_snapshot"),
    )
    value_cols = [c for c in schemas.STATION_COLUMNS if c != "station_name"]
    w = Window.partitionBy("station_name").orderBy("extract_date")
    seen = snapshots.select(
        "station_name", "extract_date", *value_cols,
        F.lag("extract_date").over(w).alias("prev_seen"),
        F.lead("extract_date").over(w).alias("next_seen"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in value_cols],
    ).join(F.broadcast(neighbours), "extract_date")
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in value_cols]),
        lambda x: x.isNotNull(),
    )
    consecutive = F.col("prev_seen").isNotNull() & (F.col("prev_seen") == F.col("prev_snapshot"))
    added = seen.where(~consecutive).select(
        "station_name", "extract_date", F.lit("added").alias("change"),
        F.array().cast("array<string>").alias("changed_columns"),
    )
    updated = seen.where(consecutive).withColumn("changed_columns", changed).where(
        F.size("changed_columns") > 0
    ).select("station_name", "extract_date", F.lit("updated").alias("change"), "changed_columns")
    removed = seen.where(
        F.col("next_snapshot").isNotNull()
        & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_snapshot")))
    ).select(
        "station_name", F.col("next_snapshot").alias("extract_date"), F.lit("removed").alias("change"),
        F.array().cast("array<string>").alias("changed_columns"),
    )
    return added.unionByName(updated).unionByName(removed)


def daily_parts(parsed: DataFrame) -> DataFrame:
    """What each extract adds to each (station, charger type, date): energy in ten-thousandths of a kWh, and lines."""
    keyed = parsed.where("station_name is not null and charger_type is not null and charge_date is not null")
    return keyed.groupBy("station_name", "charger_type", "extract_date", "charge_date").agg(
        sum_kwh("energy_kwh").alias("energy_units"), F.count(F.lit(1)).alias("session_count")
    ).select("station_name", "charger_type", "energy_units", "session_count", "extract_date", "charge_date")


def sum_daily_parts(parts: DataFrame) -> DataFrame:
    """The daily fact from what all extracts add, with the latest extract that held a line."""
    return parts.groupBy("station_name", "charger_type", "charge_date").agg(
        units_to_kwh(F.sum("energy_units")).alias("energy_kwh"), F.sum("session_count").alias("session_count"), F.max("extract_date").alias("last_extract")
    ).select("station_name", "charger_type", "energy_kwh", "session_count", "last_extract", "charge_date")
