"""How late usage records arrive in the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelens.operators import cleaning


def extract_lateness_profile(raw_lines: DataFrame) -> DataFrame:
    """Per raw usage folder: lines by days between the record's own date and its extract date.

    The record date is the daily summary's date or the charge's start date;
    lines whose date does not parse are left out.  ``share`` is the fraction
    of the folder's dated lines at that lag and ``cumulative_share`` the
    fraction at that lag or less, which reads directly as the lateness bound
    a stream needs to keep a given share of rows.  Lags are few (days), so
    the running share is a window over the small aggregated result.
    """
    daily = cleaning.parse_daily_lines(cleaning.raw_folder_lines(raw_lines, "daily_charges"), keep=("extract_date",))
    logs = cleaning.parse_log_lines(cleaning.raw_folder_lines(raw_lines, "charge_logs"), keep=("extract_date",))
    dated = daily.select(F.lit("daily_charges").alias("table_name"), "extract_date",
                         F.col("charge_date").alias("record_date")).unionByName(
        logs.select(F.lit("charge_logs").alias("table_name"), "extract_date",
                    F.to_date("start_time").alias("record_date")))
    lags = (
        dated.where(F.col("record_date").isNotNull() & F.col("extract_date").isNotNull())
        .groupBy("table_name", F.datediff("extract_date", "record_date").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = F.sum("lines").over(Window.partitionBy("table_name"))
    running = F.sum("lines").over(
        Window.partitionBy("table_name").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    )
    return lags.select(
        "table_name",
        F.col("lag_days").cast("int").alias("lag_days"),
        "lines",
        (F.col("lines") / total).alias("share"),
        (running / total).alias("cumulative_share"),
    )
