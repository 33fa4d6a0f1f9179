"""Profiling and validation of the staged inputs, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.functions.numeric import EXACT, MICROS, round_units, sum_kwh, units_to_decimal, units_to_kwh, zero_units
from chargelens.operators.registry import keep_registered, registered_names
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

PREVIEW_ORDER = ["station_name", "start_time", "end_time", "energy_kwh"]


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows under a stated ascending, NULL-first ordering (a bounded top-n sort)."""
    cols = order_by or df.columns
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type name, non-NULL count and the table's row count.

    One aggregation pass per table; the per-column counts are then unpivoted.
    """
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(c) for c in df.columns]
        counts = df.agg(*aggs)
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
                        F.col(c).cast("bigint").alias("non_null"),
                    )
                    for c in df.columns
                ]
            )
        ).alias("p")
        rows = counts.select(F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"), stack).select(
            "table_name", "p.column_name", "p.dtype", "p.non_null", "row_count"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def distinct_station_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL station names per table, compared as exact strings."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count_distinct("station_name").alias("station_count")).select(
            F.lit(name).alias("table_name"), "station_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def _names(df: DataFrame) -> DataFrame:
    return df.select("station_name").where(F.col("station_name").isNotNull()).distinct()


def unregistered_names(usage: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct usage names with no exactly equal registered name, sorted by code point."""
    return _names(usage).join(registered_names(stations), "station_name", "left_anti").orderBy("station_name")


def stations_without_usage(stations: DataFrame, usage: DataFrame) -> DataFrame:
    """Distinct registered names that never occur in the usage table, sorted by code point."""
    return registered_names(stations).join(_names(usage), "station_name", "left_anti").orderBy("station_name")


def registered_row_counts(tables: dict[str, DataFrame], stations: DataFrame) -> DataFrame:
    """Rows of each usage table whose name is registered (each row once)."""
    out = None
    for name, df in tables.items():
        per_station = df.groupBy("station_name").agg(F.count(F.lit(1)).alias("n"))
        row = keep_registered(per_station, stations).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count")
        ).select(F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def session_grain(daily: DataFrame) -> DataFrame:
    """Rows and energy of every (date, station, type) triple, NULLs included."""
    return daily.groupBy("charge_date", "station_name", "charger_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        units_to_kwh(F.coalesce(sum_kwh("energy_kwh"), zero_units())).alias("energy_kwh"),
    )


def repeated_sessions(grain: DataFrame) -> DataFrame:
    """The triples without a NULL that hold two or more daily rows, from their counts."""
    return grain.where("charge_date is not null and station_name is not null and charger_type is not null and row_count >= 2")


def repeated_session_grain(daily: DataFrame) -> DataFrame:
    """(date, station, type) triples holding two or more daily rows, with their energy."""
    return repeated_sessions(session_grain(daily))


def duration_micros():
    return F.expr("timestampdiff(MICROSECOND, start_time, end_time)")


def _daily_by_station_day(daily: DataFrame) -> DataFrame:
    return (
        daily.where(F.col("station_name").isNotNull() & F.col("charge_date").isNotNull())
        .groupBy("station_name", "charge_date")
        .agg(sum_kwh("energy_kwh").alias("s_kwh"))
    )


def _logs_by_station_day(logs: DataFrame, with_power: bool) -> DataFrame:
    started = logs.where(F.col("station_name").isNotNull() & F.col("start_time").isNotNull()).withColumn(
        "charge_date", F.to_date("start_time")
    )
    aggs = [sum_kwh("energy_kwh").alias("t_kwh")]
    if with_power:
        # micro-seconds times kWh, exact; divided by 3.6e9 after summing.
        aggs.append(F.sum(duration_micros().try_cast(MICROS) * F.col("energy_kwh").try_cast(EXACT)).alias("p_us"))
    return started.groupBy("station_name", "charge_date").agg(*aggs)


def reconcile_daily_energy(daily: DataFrame, logs: DataFrame) -> DataFrame:
    """Summary energy minus logged energy per (station, date), half-to-even at four places.

    Both sides are summed per station-day before the full outer join, so the
    join carries one row per station-day on each side.
    """
    joined = _daily_by_station_day(daily).join(
        _logs_by_station_day(logs, with_power=False), ["station_name", "charge_date"], "full"
    )
    s = F.coalesce(F.col("s_kwh"), zero_units())
    t = F.coalesce(F.col("t_kwh"), zero_units())
    return joined.select(
        "station_name",
        "charge_date",
        units_to_kwh(round_units(s)).alias("sessions_kwh"),
        units_to_kwh(round_units(t)).alias("times_kwh"),
        units_to_kwh(round_units(s - t)).alias("diff"),
    )


def energy_unit_check(daily: DataFrame, logs: DataFrame) -> DataFrame:
    """Daily totals against the log read as energy and as power (hours times reading).

    All five measures round half to even at three places.
    """
    joined = _daily_by_station_day(daily).join(
        _logs_by_station_day(logs, with_power=True), ["station_name", "charge_date"], "full"
    )
    s = units_to_decimal(F.coalesce(F.col("s_kwh"), zero_units()))
    e = units_to_decimal(F.coalesce(F.col("t_kwh"), zero_units()))
    p = F.coalesce(F.col("p_us"), F.lit(0).cast("decimal(38,8)")) / F.lit(3600000000).cast("decimal(10,0)")
    return joined.select(
        "station_name",
        "charge_date",
        F.bround(s, 3).cast("double").alias("sessions_kwh"),
        F.bround(p, 3).cast("double").alias("as_power_kwh"),
        F.bround(e, 3).cast("double").alias("as_energy_kwh"),
        F.bround(s - p, 3).cast("double").alias("diff_power"),
        F.bround(s - e, 3).cast("double").alias("diff_energy"),
    )


QUARANTINE_REASONS = [
    "unregistered",
    "no_start",
    "no_end",
    "negative_duration",
    "no_energy",
    "date_not_in_daily",
]


def flag_log_rows(logs: DataFrame, stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Every log row with ``reasons``: the array of reasons it cannot be placed, in fixed order.

    Registry membership comes from a left join with the distinct names.  They
    are written out first: joined straight from their aggregation, their
    partitioning would be reused and keep the hot station's rows in one task.
    The date list is bounded by the calendar and broadcast.
    """
    spark = logs.sparkSession
    replace_table(registered_names(stations).withColumn("__registered", F.lit(True)), path := run_path(spark, "names"))
    names = read_published(spark, path)
    dates = (
        daily.where(F.col("charge_date").isNotNull())
        .select(F.col("charge_date").alias("__start_date"))
        .distinct()
        .withColumn("__in_daily", F.lit(True))
    )
    flagged = (
        logs.withColumn("__start_date", F.to_date("start_time"))
        .join(names, "station_name", "left")
        .join(F.broadcast(dates), "__start_date", "left")
    )
    checks = [
        F.col("__registered").isNull(),
        F.col("start_time").isNull(),
        F.col("end_time").isNull(),
        F.col("end_time") < F.col("start_time"),
        F.col("energy_kwh").isNull(),
        F.col("start_time").isNotNull() & F.col("__in_daily").isNull(),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, QUARANTINE_REASONS)]), lambda x: x.isNotNull()
    )
    return flagged.select("station_name", "start_time", "end_time", "energy_kwh", reasons.alias("reasons"))


QUARTILES = (0.25, 0.5, 0.75)


def describe_numeric(spark, columns: dict[str, tuple[DataFrame, list[str]]], exact: bool = True) -> DataFrame:
    """count, mean, sample deviation, extremes and interpolated quartiles per numeric column.

    Moments come from one aggregation per table; the quartiles come from
    ``quantiles.exact_ranks`` (distributed selection), so no column is ever
    held whole in one task.  With ``exact=False`` the quartiles come from
    bounded ``percentile_approx`` sketches in the same single pass instead
    (values from the data, rank error at most 1/10000 of the count, no
    interpolation).  Columns without values get NULL statistics.
    """
    if not exact:
        return _describe_numeric_sketch(columns)
    from chargelens.operators import quantiles

    moments = None
    longs = None
    for table, (df, cols) in columns.items():
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            x = F.when(~F.isnan(x), x)
            aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                     F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
        row = df.agg(*aggs)
        stacked = row.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{c}__n").alias("count"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in cols])).alias("s")).select("s.*")
        moments = stacked if moments is None else moments.unionByName(stacked)
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in cols])).alias("s")).select("s.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
        longs = long if longs is None else longs.unionByName(long)
    stats = moments.collect()
    counts = {(r.table_name, r.column_name): r["count"] for r in stats}
    targets = {k: quantiles.quantile_ranks(n, QUARTILES) for k, n in counts.items() if n}
    bounds = {(r.table_name, r.column_name): (r.min, r.max) for r in stats if r["count"]}
    at_rank = quantiles.exact_ranks(spark, longs, ["table_name", "column_name"], targets, bounds)
    rows = []
    for r in stats:
        k = (r.table_name, r.column_name)
        qv = [quantiles.interpolated_quantile(r["count"], q, lambda i, k=k: at_rank[(k, i)]) if r["count"] else None
              for q in QUARTILES]
        rows.append((r.table_name, r.column_name, r["count"], r.mean, r.std, r.min, *qv, r.max))
    schema = ("table_name string, column_name string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")
    # One row per numeric column: a handful of rows built from the aggregates above.
    return spark.createDataFrame(rows, schema)


def _describe_numeric_sketch(columns: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    out = None
    for table, (df, cols) in columns.items():
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            x = F.when(~F.isnan(x), x)
            aggs.append(F.struct(
                F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
                F.percentile_approx(x, list(QUARTILES), 10000).alias("q"), F.max(x).alias("max"),
            ).alias(c))
        stacked = df.agg(*aggs).select(F.explode(F.array(*[F.col(c) for c in cols])).alias("s")).select(
            F.lit(table).alias("table_name"), "s.column_name", "s.count", "s.mean", "s.std", "s.min",
            F.col("s.q")[0].alias("p25"), F.col("s.q")[1].alias("p50"), F.col("s.q")[2].alias("p75"), "s.max",
        )
        out = stacked if out is None else out.unionByName(stacked)
    return out
