"""Station- and district-level usage measures beyond the standard reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargelens import schemas
from chargelens.functions.numeric import kwh_units, sum_kwh, units_to_kwh, zero_units
from chargelens.operators.registry import keep_registered, registered_names


def _zero():
    return zero_units()


def _micros():
    return F.expr("timestampdiff(MICROSECOND, start_time, end_time)")


def station_utilization(logs: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Share of installed charger time spent charging over the log's span.

    The span in days comes from a scalar subquery over the whole log; each
    station's charge time is summed map-side before the join to the station
    dimension, so the join carries one row per station.
    """
    span_days = logs.where(F.col("start_time").isNotNull()).agg(
        (F.datediff(F.max(F.to_date("start_time")), F.min(F.to_date("start_time"))) + 1).alias("d")
    ).scalar()
    valid = logs.where(
        F.col("station_name").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    )
    per_station = valid.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("charges"), F.sum(_micros()).alias("micros")
    )
    dim = dim_stations.where(F.col("station_name").isNotNull()).select("station_name", "total_chargers")
    joined = dim.join(per_station, "station_name", "left")
    hours = F.coalesce(F.col("micros"), F.lit(0)).cast("double") / 3.6e9
    capacity_hours = F.col("total_chargers").cast("double") * 24.0 * span_days.cast("double")
    return joined.select(
        "station_name",
        "total_chargers",
        F.coalesce(F.col("charges"), F.lit(0).cast("bigint")).alias("charges"),
        hours.alias("charge_hours"),
        F.when(F.col("total_chargers").isNull() | (F.col("total_chargers") == 0), F.lit(None).cast("double"))
        .otherwise(hours / capacity_hours)
        .alias("utilization"),
    )


def peak_concurrent_charges(logs: DataFrame, stations: DataFrame) -> DataFrame:
    """Largest number of simultaneous charges per registered station and calendar day.

    Each charge [start, end) is cut at midnights into one piece per day it
    covers.  A running sum over piece starts (+1) and ends (-1), ordered by
    time, ends before starts at the same instant, gives the concurrency; its
    maximum per station-day is the peak.  Events are shuffled once and as
    they are: few charges of a station start or end in the same second, so
    counting them per instant first would hold nearly all events in memory
    and hardly make them fewer.  One group is one day at one station, which
    a longer log or more stations don't make larger.  Registration is
    checked last, on one row per station and day.
    """
    valid = logs.where(
        F.col("station_name").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time"))
    )
    last_day = F.to_date(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = valid.select(
        "station_name",
        "start_time",
        "end_time",
        F.explode(F.sequence(F.to_date("start_time"), last_day)).alias("charge_date"),
    )
    day_start = F.col("charge_date").cast("timestamp_ntz")
    day_end = F.date_add("charge_date", 1).cast("timestamp_ntz")
    pieces = pieces.select(
        "station_name",
        "charge_date",
        F.greatest(F.col("start_time"), day_start).alias("s"),
        F.least(F.col("end_time"), day_end).alias("e"),
        (F.to_date("start_time") == F.col("charge_date")).cast("int").alias("started"),
    )
    events = pieces.select(
        "station_name", "charge_date", F.explode(F.array(
            F.struct(F.col("s").alias("t"), F.lit(1).alias("delta"), F.col("started")),
            F.struct(F.col("e").alias("t"), F.lit(-1).alias("delta"), F.lit(0).alias("started")),
        )).alias("ev")
    ).select("station_name", "charge_date", "ev.*")
    w = (
        Window.partitionBy("station_name", "charge_date")
        .orderBy("t", "delta")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = events.withColumn("level", F.sum("delta").over(w))
    peaks = running.groupBy("station_name", "charge_date").agg(
        F.max("level").cast("bigint").alias("peak"), F.sum("started").cast("bigint").alias("charges_started")
    )
    return keep_registered(peaks, stations)


def fact_energy_by_district_day(fact_sessions: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Fact energy per (gu, charge_date), NULL counted as 0; facts with NULL gu are dropped."""
    per_station_day = fact_sessions.groupBy("station_id", "charge_date").agg(sum_kwh("energy_kwh").alias("kwh"))
    gu = dim_stations.where(F.col("gu").isNotNull()).select("station_id", "gu")
    return (
        per_station_day.join(gu, "station_id")
        .groupBy("gu", "charge_date")
        .agg(F.coalesce(F.sum("kwh"), _zero()).alias("kwh"))
    )


def district_daily_energy_trend(fact_sessions: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Daily fact energy per district with the trailing seven-calendar-day average."""
    daily = fact_energy_by_district_day(fact_sessions, dim_stations).withColumn(
        "day_no", F.datediff("charge_date", F.lit("1970-01-01").cast("date"))
    )
    w = Window.partitionBy("gu").orderBy("day_no").rangeBetween(-6, 0)
    return daily.select(
        "gu",
        "charge_date",
        units_to_kwh("kwh").alias("energy_kwh"),
        (units_to_kwh(F.sum("kwh").over(w)) / 7.0).alias("avg_7d_kwh"),
    )


def station_energy_rank_in_district(fact_sessions: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Rank stations by fact energy within their district; ties share a rank."""
    per_station = fact_sessions.groupBy("station_id").agg(
        F.coalesce(sum_kwh("energy_kwh"), _zero()).alias("kwh")
    )
    dim = dim_stations.where(F.col("gu").isNotNull()).select("station_id", "station_name", "gu")
    joined = per_station.join(dim, "station_id")
    w = Window.partitionBy("gu").orderBy(F.desc("kwh"))
    return joined.select(
        "gu",
        "station_name",
        units_to_kwh("kwh").alias("total_kwh"),
        F.rank().over(w).cast("int").alias("district_rank"),
    )


def weekday_hour_profile(logs: DataFrame, stations: DataFrame) -> DataFrame:
    """Registered charges and energy by weekday (1 Monday to 7 Sunday) and start hour."""
    per_station = logs.where(F.col("start_time").isNotNull()).groupBy(
        "station_name", (F.weekday("start_time") + 1).cast("int").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"), sum_kwh("energy_kwh").alias("kwh"))
    return keep_registered(per_station, stations).groupBy("weekday", "hour").agg(
        F.sum("n").cast("bigint").alias("charges"),
        units_to_kwh(F.coalesce(F.sum("kwh"), _zero())).alias("energy_kwh"),
    )


def station_type_energy_pivot(fact_sessions: DataFrame) -> DataFrame:
    """Per station: fast, slow and other-type fact energy side by side (NULL as 0).

    Conditional sums in one aggregation; types are compared exactly, so a
    type with surrounding spaces counts as other.
    """
    e = kwh_units("energy_kwh")
    t = F.col("charger_type")

    def part(cond):
        return units_to_kwh(F.coalesce(F.sum(F.when(cond, e)), _zero()))

    return fact_sessions.groupBy("station_name").agg(
        part(t == schemas.FAST).alias("fast_kwh"),
        part(t == schemas.SLOW).alias("slow_kwh"),
        part(~t.isin(schemas.FAST, schemas.SLOW)).alias("other_kwh"),
    )


def district_type_rollup(fact_sessions: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Fact energy and summary rows by (gu, type), per gu, and in total.

    Level 2 is aggregated from the fact once; levels 1 and 0 are rolled up
    from it, and level 0 is a global aggregate, so it exists (with zeros)
    even without facts.
    """
    gu = dim_stations.where(F.col("gu").isNotNull()).select("station_id", "gu")
    per_station = fact_sessions.groupBy("station_id", "charger_type").agg(
        sum_kwh("energy_kwh").alias("kwh"), F.sum("session_count").alias("n")
    )
    lvl2 = per_station.join(gu, "station_id").groupBy("gu", "charger_type").agg(
        F.coalesce(F.sum("kwh"), _zero()).alias("kwh"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")
    )
    lvl1 = lvl2.groupBy("gu").agg(F.sum("kwh").alias("kwh"), F.sum("n").alias("n"))
    lvl0 = lvl1.agg(F.coalesce(F.sum("kwh"), _zero()).alias("kwh"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))

    def shape(df, level, gu_col, type_col):
        return df.select(
            F.lit(level).cast("int").alias("rollup_level"),
            gu_col.cast("string").alias("gu"),
            type_col.cast("string").alias("charger_type"),
            units_to_kwh("kwh").alias("total_kwh"),
            F.col("n").cast("bigint").alias("sessions"),
        )

    return (
        shape(lvl2, 2, F.col("gu"), F.col("charger_type"))
        .unionByName(shape(lvl1, 1, F.col("gu"), F.lit(None)))
        .unionByName(shape(lvl0, 0, F.lit(None), F.lit(None)))
    )


def daily_coverage(daily: DataFrame, logs: DataFrame) -> DataFrame:
    """Per date: daily rows, log rows starting that date and their energy, and whether the date is in the daily table."""
    d = daily.where(F.col("charge_date").isNotNull()).groupBy("charge_date").agg(F.count(F.lit(1)).alias("daily_rows"))
    lg = (
        logs.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("charge_date"))
        .agg(F.count(F.lit(1)).alias("log_rows"), sum_kwh("energy_kwh").alias("kwh"))
    )
    j = d.join(lg, "charge_date", "full")
    return j.select(
        "charge_date",
        F.coalesce("daily_rows", F.lit(0).cast("bigint")).alias("daily_rows"),
        F.coalesce("log_rows", F.lit(0).cast("bigint")).alias("log_rows"),
        units_to_kwh(F.coalesce("kwh", _zero())).alias("log_kwh"),
        (F.coalesce("daily_rows", F.lit(0)) > 0).alias("in_daily"),
    )


@F.pandas_udf(T.StringType())
def name_form(names: pd.Series) -> pd.Series:
    """Unicode NFC, white-space runs to one space, trimmed, then case-folded."""
    import unicodedata

    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).casefold())


def resolve_unregistered_names(stations: DataFrame, daily: DataFrame, logs: DataFrame) -> DataFrame:
    """Match unregistered usage names to registered names that differ only in form.

    Only distinct names pass through the (vectorised) normalising function,
    so its cost grows with the number of names, not of rows.
    """
    registered = registered_names(stations)
    usage = (
        daily.select("station_name")
        .unionByName(logs.select("station_name"))
        .where(F.col("station_name").isNotNull())
        .distinct()
        .join(registered, "station_name", "left_anti")
    )
    usage_forms = usage.withColumn("form", name_form("station_name"))
    reg_forms = registered.select(F.col("station_name").alias("registered_name"), name_form("station_name").alias("form"))
    per_form = reg_forms.groupBy("form").agg(
        F.count(F.lit(1)).alias("match_count"), F.min("registered_name").alias("only_name")
    )
    j = usage_forms.join(per_form, "form", "left")
    count = F.coalesce(F.col("match_count"), F.lit(0).cast("bigint"))
    return j.select(
        "station_name",
        F.when(count == 1, F.col("only_name")).alias("resolved_name"),
        count.alias("match_count"),
    )


def repair_names(usage: DataFrame, resolved: DataFrame) -> DataFrame:
    """The usage rows with every station name that has a ``resolved_name`` replaced by it, all else unchanged."""
    found = resolved.where("resolved_name is not null").select("station_name", "resolved_name")
    return usage.join(found, "station_name", "left").withColumn("station_name", F.coalesce("resolved_name", "station_name")).select(*usage.columns)


def repaired_energy(usage: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per name after the repair: ``units`` of energy, and how many rows got a new name.

    Rows are summed by their old name first, so the join carries one row per name.
    """
    per_name = usage.groupBy("station_name").agg(sum_kwh("energy_kwh").alias("units"), F.count(F.lit(1)).alias("n"))
    named = per_name.join(resolved.where("resolved_name is not null"), "station_name", "left")
    return named.groupBy(F.coalesce("resolved_name", "station_name").alias("station_name")).agg(
        F.coalesce(F.sum("units"), _zero()).alias("units"), F.sum(F.when(F.col("resolved_name").isNotNull(), F.col("n")).otherwise(0)).alias("recovered")
    )


def station_capacity_pressure(peaks: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Per station: days with charging, days whose peak concurrency exceeded the installed
    chargers, that share, and the highest peak.  Counts are NULL where the charger count is."""
    chargers = dim_stations.where(F.col("station_name").isNotNull()).select("station_name", "total_chargers")
    j = peaks.join(chargers, "station_name")
    over = F.when(F.col("total_chargers").isNotNull(), (F.col("peak") > F.col("total_chargers")).cast("int"))
    out = j.groupBy("station_name", "total_chargers").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(over).cast("bigint").alias("days_over_capacity"),
        F.max("peak").alias("max_peak"),
    )
    return out.select(
        "station_name", "total_chargers", "days", "days_over_capacity",
        (F.col("days_over_capacity") / F.col("days")).alias("share_over_capacity"), "max_peak",
    )
