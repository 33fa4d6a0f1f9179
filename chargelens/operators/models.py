"""Learned usage models: district demand forecasts and per-station reading anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.numeric import sum_kwh, units_to_kwh, zero_units
from chargelens.operators.registry import keep_registered
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

HORIZON_DAYS = 7
# Charging power above this (kW) is physically implausible for one charger.
MAX_POWER_KW = 400.0


def district_daily_energy(daily: DataFrame, dim_stations: DataFrame) -> DataFrame:
    """Registered daily energy per (gu, charge_date); NULL gu dropped, '' kept."""
    per_station_day = keep_registered(
        daily.where(F.col("charge_date").isNotNull()).groupBy("station_name", "charge_date").agg(
            sum_kwh("energy_kwh").alias("kwh")
        ),
        dim_stations,
    )
    gu = dim_stations.where(F.col("gu").isNotNull()).select("station_name", "gu")
    return (
        per_station_day.join(gu, "station_name")
        .groupBy("gu", "charge_date")
        .agg(units_to_kwh(F.coalesce(F.sum("kwh"), zero_units())).alias("energy_kwh"))
    )


def weekday_profile_forecast(daily: DataFrame, dim_stations: DataFrame, cutoff=None,
                             horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Next-week daily energy per district: the median of the same weekday over all earlier weeks.

    Readings below zero, or above what a charger can deliver in a day, are
    left out, and the median keeps single odd days from moving the forecast.

    ``cutoff`` is the last day of history (default: the latest date in the
    summaries).  Only days the summaries cover count as observations, so a
    day missing from the whole table is a gap, not zero use; a covered day
    on which a district has no rows counts as zero.  The per-weekday number
    of covered days is a tiny table joined on the weekday.
    """
    dates = daily.where(F.col("charge_date").isNotNull()).select("charge_date").distinct()
    end = F.lit(str(cutoff)).cast("date") if cutoff is not None else dates.agg(F.max("charge_date")).scalar()
    in_window = F.col("charge_date") <= end
    covered = dates.where(in_window).groupBy(F.weekday("charge_date").alias("wd")).agg(
        F.count(F.lit(1)).alias("days")
    )
    plausible = daily.where(F.col("energy_kwh").between(0, 24 * MAX_POWER_KW))
    hist = district_daily_energy(plausible, dim_stations).where(in_window)
    # One value per covered day; a district's days without rows count as zero.
    per_wd = hist.groupBy("gu", F.weekday("charge_date").alias("wd")).agg(F.sort_array(F.collect_list("energy_kwh")).alias("seen"))
    districts = hist.select("gu").distinct()
    future = districts.select(
        "gu", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("forecast_date")
    ).withColumn("wd", F.weekday("forecast_date"))
    joined = future.join(F.broadcast(covered), "wd", "left").join(per_wd, ["gu", "wd"], "left")

    def nth(place):
        """The value at a place among all covered days in ascending order, days without rows first."""
        at = F.floor(place).cast("int") - (F.col("days") - F.coalesce(F.size("seen"), F.lit(0)))
        return F.when(at < 0, 0.0).otherwise(F.coalesce(F.get("seen", at.cast("int")), F.lit(0.0)))

    return joined.select(
        "gu",
        "forecast_date",
        F.when(F.col("days") > 0, (nth((F.col("days") - 1) / 2) + nth(F.col("days") / 2)) / 2).alias("forecast_kwh"),
        F.coalesce(F.col("days"), F.lit(0)).cast("int").alias("history_days"),
    )


# Robust scale floor, as a share of the station's median reading.
SCALE_FLOOR = 0.05
OUTLIER_SCORE = 6.0


def _robust_model(readings: DataFrame) -> DataFrame:
    """Per station: median and robust scale of its positive readings (bounded-memory sketches)."""
    q = F.percentile_approx("energy_kwh", [0.25, 0.5, 0.75], 10000)
    fitted = readings.where(F.col("energy_kwh") > 0).groupBy("station_name").agg(q.alias("q"))
    med = F.col("q")[1]
    iqr = F.col("q")[2] - F.col("q")[0]
    return fitted.select(
        "station_name",
        med.alias("expected_kwh"),
        F.greatest(iqr / 1.349, F.abs(med) * SCALE_FLOOR, F.lit(0.01)).alias("scale"),
    )


def _flag(rows: DataFrame, extra_checks: list) -> DataFrame:
    # Written out, so that the join can split a hot station's readings instead of reusing the model's partitioning.
    spark = rows.sparkSession
    replace_table(_robust_model(rows), path := run_path(spark, "station_models"))
    model = read_published(spark, path)
    scored = rows.join(model, "station_name", "left").withColumn(
        "score", F.abs(F.col("energy_kwh") - F.col("expected_kwh")) / F.col("scale")
    )
    checks = [
        (F.col("energy_kwh") < 0, "negative"),
        (F.col("score") > OUTLIER_SCORE, "outlier_for_station"),
    ] + extra_checks
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())
    return scored.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def reading_anomaly_flags(daily: DataFrame, logs: DataFrame) -> DataFrame:
    """Daily and log readings far from their station's learned normal range, with reasons."""
    d = daily.where(F.col("station_name").isNotNull() & F.col("energy_kwh").isNotNull()).select(
        "station_name", F.col("charge_date").alias("event_date"), F.lit(None).cast("timestamp_ntz").alias("start_time"),
        "energy_kwh",
    )
    hours = F.expr("timestampdiff(MICROSECOND, start_time, end_time)") / F.lit(3.6e9)
    lg = logs.where(F.col("station_name").isNotNull() & F.col("energy_kwh").isNotNull()).select(
        "station_name", F.to_date("start_time").alias("event_date"), "start_time", "energy_kwh",
        F.when(hours > 0, F.col("energy_kwh") / hours).alias("power_kw"),
    )
    flagged_daily = _flag(d, []).select(F.lit("daily").alias("source"), "*")
    flagged_logs = _flag(lg, [(F.col("power_kw") > MAX_POWER_KW, "implausible_power")]).select(
        F.lit("log").alias("source"), "*"
    )
    cols = ["source", "station_name", "event_date", "start_time", "energy_kwh", "expected_kwh", "score", "reasons"]
    return flagged_daily.select(*cols).unionByName(flagged_logs.select(*cols))
