"""Settle the energy of each station and day once, as extract folders stream in.

A day stays open while lines for it may still be due.  Each micro-batch adds
its lines to the sums of the open days, publishes the days that close, and
writes what is left open for the next batch.  So a batch reads only the open
days of the one before it, however long the stream has run.

All that batch N writes lies in folders named after N, made from what batch
N - 1 left.  A batch that is repeated after a stop writes the same again, and
nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargelens import session
from chargelens.functions.numeric import round_units, sum_kwh, units_to_kwh, zero_units
from chargelens.operators import cleaning

GRACE_DAYS = 5
OPEN = "station_name string, charge_date date, sessions double, times double"
DELIVERED = "kind string, delivered date"
SETTLED = "station_name string, charge_date date, sessions_kwh double, times_kwh double, diff double"
LATE = "source_file string, line_no bigint, extract_date date, station_name string, charge_date date, energy_kwh double"


def usage_lines(lines: DataFrame) -> DataFrame:
    """Summary and log lines with their kind, day and extract date."""
    daily = cleaning.parse_daily_lines(cleaning.raw_folder_lines(lines, "daily_charges"), keep=("extract_date",))
    logs = cleaning.parse_log_lines(cleaning.raw_folder_lines(lines, "charge_logs"), keep=("extract_date",))
    columns = ["source_file", "line_no", "extract_date", "station_name", "charge_date", "energy_kwh"]
    daily = daily.select(F.lit("sessions").alias("kind"), *columns)
    return daily.unionByName(logs.withColumn("charge_date", F.to_date("start_time")).select(F.lit("times").alias("kind"), *columns))


def settle(left_open: DataFrame, delivered: DataFrame, lines: DataFrame, grace_days: int = GRACE_DAYS) -> dict[str, DataFrame]:
    """What one batch of ``usage_lines`` makes of the open days and the newest folder of each kind.

    A line counts if its folder came at most ``grace_days`` after its day.  A day closes once both kinds have
    delivered a folder dated more than that after it.
    """
    known = lines.where("station_name is not null and charge_date is not null")
    late = F.datediff("extract_date", "charge_date") > grace_days
    kwh = lambda kind: sum_kwh(F.when(F.col("kind") == kind, F.col("energy_kwh"))).alias(kind)
    new = known.where(~F.coalesce(late, F.lit(False))).groupBy("station_name", "charge_date").agg(kwh("sessions"), kwh("times"))
    sums = left_open.unionByName(new).groupBy("station_name", "charge_date").agg(F.sum("sessions").alias("sessions"), F.sum("times").alias("times"))
    newest = delivered.unionByName(lines.select("kind", F.col("extract_date").alias("delivered"))).where("delivered is not null").groupBy("kind").agg(F.max("delivered").alias("delivered"))
    both = newest.agg(F.when(F.count("*") == 2, F.min("delivered")).alias("both")).first()["both"]
    closed = F.coalesce(F.datediff(F.lit(both).cast("date"), "charge_date") > grace_days, F.lit(False))
    a, b = (F.coalesce(x, zero_units()) for x in ("sessions", "times"))
    measures = [units_to_kwh(round_units(x)).alias(name) for x, name in ((a, "sessions_kwh"), (b, "times_kwh"), (a - b, "diff"))]
    return {
        "open": sums.where(~closed), "delivered": newest, "settled": sums.where(closed).select("station_name", "charge_date", *measures),
        "late": known.where(late).drop("kind"),
    }


def run_settlement(lines: DataFrame, base: str, grace_days: int = GRACE_DAYS) -> StreamingQuery:
    """Stream raw lines available now; results go to ``settled``, ``late`` and the carried state below ``base``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, f"batch_id={batch_id - 1}"

        def carried(what: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{base}/{what}/{before}") if batch_id else spark.createDataFrame([], schema)

        parsed = usage_lines(batch).persist()
        for what, df in settle(carried("open", OPEN), carried("delivered", DELIVERED), parsed, grace_days).items():
            df.write.mode("overwrite").parquet(f"{base}/{what}/batch_id={batch_id}")
        parsed.unpersist()

    query = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def published(spark: SparkSession, base: str, what: str, schema: str) -> DataFrame:
    """All rows written so far to ``settled`` or ``late``; none before the first batch."""
    names = [field.split()[0] for field in schema.split(", ")]
    if not session.path_exists(spark, f"{base}/{what}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/{what}").select(*names)
