"""Questions about a moment or a span in the past, answered from dated snapshots and stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelens.functions.numeric import sum_kwh, units_to_kwh, zero_units
from chargelens.operators.warehouse import fact_sessions

#: About 0.8% standard error, and exact for the small counts of a few days.
SKETCH_BITS = 14


def capacity_as_of(logs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each log line with the capacity in the newest registry snapshot on or before its day that holds its station.

    ``snapshots`` has one row per extract_date and name.  Lines without a station or start are left out; without a
    snapshot the three added columns are NULL.

    Each station's days and snapshots are put in one order, and a day takes the last snapshot before it.  Only
    distinct station-days take part, so a busy station counts once a day, and no line meets every snapshot.
    """
    lines = logs.where("station_name is not null and start_time is not null").withColumn("day", F.to_date("start_time"))
    version = F.struct(F.col("extract_date").alias("snapshot_date"), "capacity_kw", "total_chargers").alias("version")
    days = lines.select("station_name", "day").distinct()
    known = snapshots.where("extract_date is not null").select("station_name", F.col("extract_date").alias("day"), version)
    marks = known.withColumn("asked", F.lit(False)).unionByName(days.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("station_name").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = marks.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("asked").select("station_name", "day", "version")
    return lines.join(valid, ["station_name", "day"], "left").select("source_file", "line_no", "station_name", "start_time", "version.*")


def daily_station_sketches(logs: DataFrame) -> DataFrame:
    """One mergeable sketch of the stations in use on each start date."""
    started = logs.where("station_name is not null and start_time is not null")
    return started.groupBy(F.to_date("start_time").alias("day")).agg(F.hll_sketch_agg("station_name", F.lit(SKETCH_BITS)).alias("stations"))


def trailing_spans(sketches: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """span_from and span_to of the spans of each length that end on each date between the first and the last one."""
    days = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    ends = days.select(F.explode(F.sequence("first", "last")).alias("span_to"))
    return ends.select(F.explode(F.array(*(F.date_sub("span_to", n - 1) for n in lengths))).alias("span_from"), "span_to")


def active_stations(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """The estimated number of different stations in use in each span, both its days included."""
    daily = spans.distinct().select("span_from", "span_to", F.explode_outer(F.expr("if(span_from <= span_to, sequence(span_from, span_to), null)")).alias("day"))
    merged = daily.join(sketches, "day", "left").groupBy("span_from", "span_to").agg(F.hll_union_agg("stations").alias("stations"))
    return merged.select("span_from", "span_to", F.coalesce(F.hll_sketch_estimate("stations"), F.lit(0)).cast("bigint").alias("active_stations"))


def extended_daily_fact(daily: DataFrame, uploaded: DataFrame, stations: DataFrame) -> DataFrame:
    """The daily fact, with the days that only ``uploaded`` summaries have; ``backfilled`` tells these apart.

    A day that ``daily`` has at all is never added to, so no day counts twice.  Each day has one source,
    so the facts of both sources can be built apart and put together.
    """
    known = daily.where("charge_date is not null").select("charge_date").distinct()  # at most one row a calendar day
    missing = uploaded.where("charge_date is not null").join(F.broadcast(known), "charge_date", "left_anti")
    return fact_sessions(daily, stations).withColumn("backfilled", F.lit(False)).unionByName(
        fact_sessions(missing, stations).withColumn("backfilled", F.lit(True))
    )


def monthly_history(fact: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Energy and summary rows of an extended daily fact per month, district and charger type.

    Stations without a district are left out.  Days are summed per station first, so the join sees one row a month.
    """
    monthly = fact.groupBy("station_name", "charger_type", F.trunc("charge_date", "month").alias("month")).agg(
        sum_kwh("energy_kwh").alias("units"), F.sum("session_count").alias("sessions"),
        F.sum(F.when(F.col("backfilled"), F.col("session_count")).otherwise(0)).alias("backfilled"),
    )
    districts = dim_stations.where("gu is not null").select("station_name", "gu")
    return monthly.join(districts, "station_name").groupBy("month", "gu", "charger_type").agg(
        units_to_kwh(F.coalesce(F.sum("units"), zero_units())).alias("energy_kwh"),
        F.sum("sessions").alias("session_count"), F.sum("backfilled").alias("backfilled_count"),
    )
