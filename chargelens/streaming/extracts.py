"""Streaming split of raw charge-log extract lines into on-time and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelens.operators import cleaning

LATE_AFTER_DAYS = 1


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Parsed log lines with ``extract_date``, ``lag_days`` and ``late``.

    A line is late when its start is known and the extract came more than
    ``LATE_AFTER_DAYS`` days after the start date.  Works on batch and
    streaming inputs alike (no aggregation, no state).
    """
    folder = cleaning.raw_folder_lines(lines, "charge_logs")
    parsed = cleaning.parse_log_lines(folder, keep=("extract_date",))
    lag = F.datediff("extract_date", F.to_date("start_time"))
    return parsed.withColumn("lag_days", lag.cast("int")).withColumn(
        "late", F.col("start_time").isNotNull() & (F.col("lag_days") > LATE_AFTER_DAYS)
    )


def route_late_lines(lines: DataFrame, late_path: str, ontime_path: str, checkpoint: str) -> StreamingQuery:
    """Stream raw lines, writing late ones to a side table and the rest to the typed log.

    Each micro-batch writes into its own ``batch_id=N`` folders, replaced if
    the batch is replayed; the checkpoint records processed input files, so
    each extract folder is processed once across restarts.
    """
    classified = classify_log_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where("late").select(
            "source_file", "line_no", "extract_date", "station_name", "start_time", "lag_days"
        ).write.mode("overwrite").parquet(f"{late_path}/batch_id={batch_id}")
        batch.where("NOT late").select(
            "source_file", "line_no", "extract_date", "station_name", "start_time", "end_time", "energy_kwh"
        ).write.mode("overwrite").parquet(f"{ontime_path}/batch_id={batch_id}")
        batch.unpersist()

    q = (
        classified.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
