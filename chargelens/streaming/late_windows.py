"""Hourly station energy with a lateness bound, as files of the log arrive.

A window closes once a start later than its end by the bound has arrived.  It
is then published, once, and rows that arrive for it in later files are dropped.
Lateness is judged from file to file, not from micro-batch to micro-batch, so the
number of files in a micro-batch doesn't decide which rows count.  Files with the
same modification time have no order, and none of them makes another late unless
they fall into different micro-batches.

Batch N writes its windows, closed and open, and the newest start so far into
folders named after N, made from what batch N - 1 left.  A batch that is
repeated after a stop writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelens import session
from chargelens.functions.numeric import sum_kwh, units_to_kwh, zero_units

WINDOWS = "station_name string, window_start timestamp_ntz, charges bigint, kwh double, closed boolean"
NEWEST = "arrived timestamp, newest timestamp_ntz"


def window_end() -> Column:
    return F.col("window_start") + F.expr("INTERVAL '1' HOUR")


def arriving(logs: DataFrame) -> DataFrame:
    """Log rows with a station and a start, and when their file arrived."""
    started = logs.where(F.col("start_time").isNotNull() & F.col("station_name").isNotNull())
    return started.select("station_name", "start_time", "energy_kwh", F.col("_metadata.file_modification_time").alias("arrived"))


def close_windows(left_open: DataFrame, before: DataFrame, rows: DataFrame, lateness: str) -> tuple[DataFrame, DataFrame]:
    """The windows after a batch of ``arriving`` rows, and the newest start so far.

    ``left_open`` holds the open windows and ``before`` the newest start of earlier batches.
    """
    bound = F.expr(f"INTERVAL '{lateness}'")
    files = before.unionByName(rows.groupBy("arrived").agg(F.max("start_time").alias("newest")))  # one row per arrival
    earlier = Window.orderBy(F.asc_nulls_first("arrived")).rowsBetween(Window.unboundedPreceding, -1)
    seen = files.withColumn("closed_to", F.max("newest").over(earlier) - bound).select("arrived", "closed_to")
    newest = files.agg(F.lit(None).cast("timestamp").alias("arrived"), F.max("newest").alias("newest"))

    placed = rows.withColumn("window_start", F.date_trunc("hour", "start_time").cast("timestamp_ntz"))
    in_time = F.col("closed_to").isNull() | (window_end() > F.col("closed_to"))
    sums = placed.join(F.broadcast(seen), "arrived").where(in_time).groupBy("station_name", "window_start").agg(
        F.count(F.lit(1)).alias("charges"), sum_kwh("energy_kwh").alias("kwh")
    )
    windows = left_open.unionByName(sums).groupBy("station_name", "window_start").agg(F.sum("charges").alias("charges"), F.sum("kwh").alias("kwh"))
    closed = window_end() <= F.col("newest") - bound
    return windows.crossJoin(F.broadcast(newest.select("newest"))).withColumn("closed", closed).drop("newest"), newest


def run_windows(logs: DataFrame, base: str, lateness: str = "1 hour") -> StreamingQuery:
    """Stream the log rows available now into ``windows`` and ``newest`` below ``base``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def carried(what: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{base}/{what}/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], schema)

        left_open = carried("windows", WINDOWS).where("NOT closed").drop("closed")
        windows, newest = close_windows(left_open, carried("newest", NEWEST), batch, lateness)
        newest.write.mode("overwrite").parquet(f"{base}/newest/batch_id={batch_id}")
        windows.write.mode("overwrite").partitionBy("closed").parquet(f"{base}/windows/batch_id={batch_id}")

    query = arriving(logs).writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def published(spark: SparkSession, base: str) -> DataFrame:
    """All windows closed so far; none before the first batch."""
    path = f"{base}/windows"
    stored = spark.read.schema(WINDOWS).parquet(path) if session.path_exists(spark, path) else spark.createDataFrame([], WINDOWS)
    return stored.where("closed").select(
        "station_name", "window_start", window_end().alias("window_end"), "charges",
        units_to_kwh(F.coalesce(F.col("kwh"), zero_units())).alias("energy_kwh"),
    )
