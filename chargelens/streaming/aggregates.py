"""Streaming aggregates over the usage tables, with restart-safe sinks.

Each query keeps its progress in a checkpoint folder; its sink writes the
rows each micro-batch updated into ``<changes>/batch_id=N``, replacing that
folder if a batch is replayed after a failure.  The current result is the
newest version of every key across the written batches, so a restart neither
loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelens import session
from chargelens.functions.numeric import sum_kwh, units_to_kwh, zero_units
from chargelens.sources.parquet_tables import read_published, replace_table
from chargelens.sources.versions import current_version, next_version

COMPACT_AFTER = 20
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # else every write looks its key up first
}


def hourly_station_energy(logs: DataFrame) -> DataFrame:
    """Charges and energy per station and clock hour of the start; no row is dropped for lateness."""
    started = logs.where(F.col("start_time").isNotNull() & F.col("station_name").isNotNull())
    return started.groupBy("station_name", F.window("start_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("charges"), sum_kwh("energy_kwh").alias("kwh")
    ).select(
        "station_name",
        F.col("w.start").alias("window_start"),
        "charges",
        units_to_kwh(F.coalesce(F.col("kwh"), zero_units())).alias("energy_kwh"),
    )


def station_districts(dim_stations: DataFrame) -> DataFrame:
    """The district of every named station that has one."""
    return dim_stations.where(F.col("station_name").isNotNull() & F.col("gu").isNotNull()).select("station_name", "gu")


def daily_district_energy(daily: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows and energy per (district, date): a stream joined to the static ``station_districts``.

    Each micro-batch joins them anew, so they are shuffled rather than sent
    through the driver every time.
    """
    counted = daily.where(F.col("charge_date").isNotNull()).join(districts.hint("merge"), "station_name")
    return counted.groupBy("gu", "charge_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        units_to_kwh(F.coalesce(sum_kwh("energy_kwh"), zero_units())).alias("energy_kwh"),
    )


def _write_batch(changes: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    return write


def run_upserts(agg: DataFrame, changes: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregate over everything available now, writing each batch's rows.

    Every key stays in the state, so the state is kept on the executors' disks
    (RocksDB), not in their heaps.  A checkpoint keeps the store it began with.
    """
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_write_batch(changes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    conf = agg.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        q = writer.start()  # takes its own copy of the settings
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    q.awaitTermination()
    return q


def latest_versions(spark: SparkSession, changes: str, keys: list[str], schema_cols: list[str]) -> DataFrame:
    """The newest written version of every key (highest batch id).

    Once ``COMPACT_AFTER`` batches have come in, the newest versions are
    stored beside the batches, and later calls read those and the batches
    since, not every batch ever written.
    """
    compacted = changes.rstrip("/") + "_compacted"
    stored = current_version(spark, compacted)
    versions = spark.read.parquet(stored) if stored else None
    last = versions.agg(F.max("batch_id")).first()[0] if stored else None
    batches = [n for n in session.child_names(spark, changes) if n.startswith("batch_id=")]
    new = [f"{changes}/{n}" for n in batches if last is None or int(n.split("=")[1]) > last]
    if not (new or stored):
        raise FileNotFoundError(f"no batch has been written under {changes}")
    if new:
        written = spark.read.option("basePath", changes).parquet(*new).select(*schema_cols, F.col("batch_id").cast("bigint"))
        w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
        both = versions.unionByName(written) if stored else written
        versions = both.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
    if len(new) >= COMPACT_AFTER:
        folder, marker = next_version(spark, compacted)
        replace_table(versions, folder)
        session.create_marker(spark, marker)
        versions = read_published(spark, folder)
    return versions.select(*schema_cols)
