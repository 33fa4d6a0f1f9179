"""When stations are busy or silent: load over the clock, and gaps without a charge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.operators.registry import keep_registered, registered_names

SLOTS = 8  # parts into which each station's charges are divided for a join


def _clock_hour(moment: Column) -> Column:
    """The start of the hour, as local time without a zone."""
    return F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(moment))


def district_load_curve(logs: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Energy per district and clock hour, each charge spread evenly over its duration.

    Charges need a registered station with a district, both times in order, and a reading.  A charge gets its district
    before it is spread: there are more pairs of station and hour than charges, but few of district and hour, which
    every task adds up for itself.  The join keeps only its share of the stations in memory, and the charges of a busy
    station go to ``SLOTS`` places.
    """
    valid = logs.where("station_name is not null and energy_kwh is not null and end_time > start_time")
    districts = dim_stations.where("gu is not null and station_name is not null").select(
        "station_name", "gu", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot")
    )
    dealt = valid.withColumn("slot", F.pmod(F.hash("start_time", "end_time"), F.lit(SLOTS)))
    charges = dealt.join(districts.hint("shuffle_hash"), ["station_name", "slot"]).select("gu", "start_time", "end_time", "energy_kwh")
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")
    pieces = charges.select("*", F.explode(F.sequence(_clock_hour(F.col("start_time")), _clock_hour(last), hour)).alias("hour_start"))
    inside = F.timestamp_diff("MICROSECOND", F.greatest("start_time", "hour_start"), F.least(F.col("end_time"), F.col("hour_start") + hour))
    share = inside / F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))
    return pieces.groupBy("gu", "hour_start").agg(F.count("*").alias("charges"), F.sum(F.col("energy_kwh") * share).alias("energy_kwh"))


def district_type_hour_share(metered: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Share of each district's metered energy by start hour and charger type; a charge delivered twice counts once."""
    once = metered.groupBy("charge_id").agg(F.min(F.struct("station_name", "charger_type", "start_time", "energy_kwh")).alias("charge")).select("charge.*")
    per_station = once.where("start_time is not null and charger_type is not null and station_name is not null").groupBy(
        "station_name", F.hour("start_time").alias("hour"), "charger_type"
    ).agg(F.coalesce(F.sum("energy_kwh"), F.lit(0.0)).alias("energy_kwh"))
    districts = dim_stations.where("gu is not null and station_name is not null").select("station_name", "gu")
    rows = per_station.join(districts, "station_name").groupBy("gu", "hour", "charger_type").agg(F.sum("energy_kwh").alias("energy_kwh"))
    total = F.sum("energy_kwh").over(Window.partitionBy("gu"))
    return rows.select("gu", "hour", "charger_type", "energy_kwh", F.when(total != 0, 100 * F.col("energy_kwh") / total).alias("ratio"))


def station_longest_silence(logs: DataFrame, stations: DataFrame) -> DataFrame:
    """Each registered station's longest run of days without a charge, within the span of the whole log.

    Only distinct (station, date) pairs are ordered, so a station's part is at most one row per calendar day.
    """
    started = logs.where("start_time is not null").select("station_name", F.to_date("start_time").alias("day"))
    span = started.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    names = registered_names(stations)
    if span["first"] is None:
        names = names.limit(0)
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    days = keep_registered(started.where("station_name is not null").distinct(), stations)
    edges = names.select("station_name", F.date_sub(first, 1).alias("day"), F.lit(0).alias("active")).unionByName(
        names.select("station_name", F.date_add(last, 1).alias("day"), F.lit(0).alias("active"))
    )
    ordered = days.withColumn("active", F.lit(1)).unionByName(edges)
    before = F.lag("day").over(Window.partitionBy("station_name").orderBy("day"))
    gaps = ordered.withColumn("before", before).withColumn("silent", F.coalesce(F.date_diff("day", "before") - 1, F.lit(0)))
    longest = gaps.groupBy("station_name").agg(
        F.sum("active").alias("active_days"), F.max(F.struct("silent", (-F.unix_date("day")).alias("earliest"), "day", "before")).alias("gap")
    )
    some = F.col("gap.silent") > 0
    return longest.select(
        "station_name", F.col("active_days").cast("bigint").alias("active_days"), F.col("gap.silent").cast("bigint").alias("silent_days"),
        F.when(some, F.date_add("gap.before", 1)).alias("silent_from"), F.when(some, F.date_sub("gap.day", 1)).alias("silent_to"),
    )


def overlapping_charges(metered: DataFrame) -> DataFrame:
    """Charges that share an instant with others on the same charger, and with how many.

    A charge overlaps all that start before it ends, except those that end by its start.  Both are running counts of
    starts and ends, so no charges are paired.  They run within a charger's day, on top of the totals of its earlier
    days, so a busy charger is split.  Rows that repeat a charge_id are one charge.
    """
    once = metered.groupBy("charge_id").agg(F.min(F.struct("charger_id", "start_time", "end_time")).alias("c")).select("charge_id", "c.*")
    charges = once.where("charger_id is not null and end_time > start_time")
    moment = lambda at, starts: F.struct(F.col(at).alias("at"), F.lit(starts).alias("starts"), F.lit(1 - starts).alias("ends"))
    events = charges.select("*", F.explode(F.array(moment("start_time", 1), moment("end_time", 0))).alias("e")).select(
        "charge_id", "charger_id", "start_time", "end_time", "e.*", F.to_date("e.at").alias("day")
    )
    earlier = Window.partitionBy("charger_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("charger_id", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).select(
        "charger_id", "day", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("starts_before"), F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("ends_before")
    )
    # At one instant ends come before starts: a charge that starts as another ends does not overlap it.
    so_far = Window.partitionBy("charger_id", "day").orderBy("at", "starts")
    counted = events.select("*", F.sum("starts").over(so_far).alias("started"), F.sum("ends").over(so_far).alias("ended")).join(days, ["charger_id", "day"])
    # At its end a charge counts the starts before, itself included; at its start, the ends so far.
    share = F.when(F.col("ends") == 1, F.col("starts_before") + F.col("started") - 1).otherwise(-F.col("ends_before") - F.col("ended"))
    return counted.groupBy("charge_id", "charger_id", "start_time", "end_time").agg(F.sum(share).alias("overlaps")).where("overlaps > 0")
