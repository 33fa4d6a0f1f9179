"""Snapshots as of a day, station counts over any span, and energy settled once, against plain searches."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from chargelens.operators import cleaning, extracts, history, quality
from chargelens.plans import raw_zone, streams, usage
from chargelens.sources.tables import read_raw_lines, read_table
from chargelens.streaming import settlement
from tests.helpers import assert_same_bag

D = datetime.date


def test_capacity_is_that_of_the_newest_earlier_snapshot(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        lines = cleaning.raw_folder_lines(read_raw_lines(spark, folder), "charge_stations")
        known = extracts.dedupe_snapshot_by_date(cleaning.parse_station_lines(lines, keep=("extract_date",))).collect()
        expected = []
        for r in raw_zone.parse_raw_log_lines(spark, folder).where("station_name is not null and start_time is not null").collect():
            earlier = [s for s in known if s.station_name == r.station_name and s.extract_date <= r.start_time.date()]
            last = max(earlier, key=lambda s: s.extract_date, default=None)
            expected.append((r.source_file, r.line_no, r.station_name, r.start_time, *((last.extract_date, last.capacity_kw, last.total_chargers) if last else (None,) * 3)))
        assert_same_bag([tuple(r) for r in raw_zone.log_capacity_as_of(spark, folder).collect()], expected)


def test_capacity_changes_from_the_snapshots_day_on(spark):
    days = [D(2024, 1, 4), D(2024, 1, 5), D(2024, 1, 9), D(2024, 1, 10)]
    logs = spark.createDataFrame([("f", i, "a", datetime.datetime.combine(d, datetime.time(9))) for i, d in enumerate(days)] + [("f", 9, None, None)], "source_file string, line_no long, station_name string, start_time timestamp_ntz")
    snapshots = spark.createDataFrame([(D(2024, 1, 5), "a", 50.0, 1), (D(2024, 1, 10), "a", None, 2), (D(2024, 1, 6), "b", 7.0, 7)], "extract_date date, station_name string, capacity_kw double, total_chargers int")
    got = {r.line_no: (r.snapshot_date, r.capacity_kw, r.total_chargers) for r in history.capacity_as_of(logs, snapshots).collect()}
    assert got == {0: (None, None, None), 1: (days[1], 50.0, 1), 2: (days[1], 50.0, 1), 3: (days[3], None, 2)}


def test_station_counts_over_spans(spark, data_dir):
    used = {(r[0], r[1]) for r in read_table(spark, data_dir, "charge_logs").where("station_name is not null and start_time is not null").select("station_name", F.to_date("start_time")).distinct().collect()}
    rows = usage.active_stations_any_span(spark, data_dir).collect()
    days = {d for _, d in used}
    assert len(rows) == 2 * ((max(days) - min(days)).days + 1)
    for r in rows:
        exact = len({name for name, day in used if r.span_from <= day <= r.span_to})
        assert r.active_stations == exact if exact < 100 else abs(r.active_stations - exact) <= 0.05 * exact
    asked = [(D(1999, 1, 1), D(1999, 1, 3)), (min(days), max(days))]
    got = {r.span_from: r.active_stations for r in usage.active_stations_any_span(spark, data_dir, asked).collect()}
    assert got[D(1999, 1, 1)] == 0 and abs(got[min(days)] - len({name for name, _ in used})) <= 0.05 * got[min(days)]


def expected_settlement(spark, lines, grace=5):
    """Closed days by the batch definition over the lines that came in time."""
    parsed = settlement.usage_lines(lines)
    newest = [r[0] for r in parsed.groupBy("kind").agg(F.max("extract_date")).select("max(extract_date)").collect()]
    counting = parsed.where(F.datediff("extract_date", "charge_date") <= grace)
    daily, logs = counting.where("kind = 'sessions'"), counting.where("kind = 'times'").withColumn("start_time", F.col("charge_date").cast("timestamp_ntz"))
    return quality.reconcile_daily_energy(daily, logs).where(F.datediff(F.lit(min(newest)), "charge_date") > grace)


@pytest.mark.parametrize("per_batch", [1, 3])
def test_settled_days_equal_the_batch_result_however_folders_arrive(spark, data_dir, tmp_path, per_batch):
    lines = cleaning.raw_folder_lines(read_raw_lines(spark, data_dir), "daily_charges").unionByName(cleaning.raw_folder_lines(read_raw_lines(spark, data_dir), "charge_logs"))
    days = sorted(r[0] for r in lines.select("extract_date").distinct().collect())
    folder = tmp_path / "raw_lines.parquet"
    os.makedirs(folder)

    def arrive(some):
        for day in some:
            path = folder / f"{day}.parquet"
            lines.where(F.col("extract_date") == F.lit(day)).drop("extract_date").toPandas().to_parquet(path)
            os.utime(path, (1_700_000_000 + day.toordinal(), 1_700_000_000 + day.toordinal()))

    base = str(tmp_path / "out")
    run = lambda: settlement.run_settlement(streams.read_stream(spark, str(tmp_path), "raw_lines", per_batch), base)
    arrive(days[:8])
    run()
    first = [tuple(r) for r in settlement.published(spark, base, "settled", settlement.SETTLED).collect()]
    arrive(days[8:])
    run()  # resumes
    run()  # nothing new
    rows = [tuple(r) for r in settlement.published(spark, base, "settled", settlement.SETTLED).collect()]
    assert first and set(first) < set(rows)
    assert_same_bag(rows, [tuple(r) for r in expected_settlement(spark, lines.drop("extract_date")).collect()])


def test_lines_past_their_grace_are_set_aside(spark):
    values = [("raw/ev_charging_sessions/extract_date=2024-07-02/a", "2024-07-01,s,급속,5"), ("raw/ev_charging_sessions/extract_date=2024-07-08/a", "2024-07-01,s,급속,7"), ("raw/ev_charging_times/extract_date=2024-07-07/a", "s,2024-07-02 01:00:00.0,2024-07-02 02:00:00.0,1.23456")]
    lines = spark.createDataFrame([(f, i, v) for i, (f, v) in enumerate(values)], "source_file string, line_no long, value string")
    got = settlement.settle(spark.createDataFrame([], settlement.OPEN), spark.createDataFrame([], settlement.DELIVERED), settlement.usage_lines(lines))
    assert [tuple(r) for r in got["settled"].collect()] == [("s", D(2024, 7, 1), 5.0, 0.0, 5.0)]
    assert [r.line_no for r in got["late"].collect()] == [1] and [r.charge_date for r in got["open"].collect()] == [D(2024, 7, 2)]


def test_fine_readings_keep_their_value_until_rounding(spark):
    day, hour = datetime.datetime(2024, 1, 1), datetime.timedelta(hours=1)
    logs = spark.createDataFrame([("a", day, day + hour, 0.00004)] * 100 + [("b", day, day + hour, 1.23456), ("c", day, day + hour, 1.00015)], "station_name string, start_time timestamp_ntz, end_time timestamp_ntz, energy_kwh double")
    daily = spark.createDataFrame([], "charge_date date, station_name string, charger_type string, energy_kwh double")
    assert {r.station_name: r.times_kwh for r in quality.reconcile_daily_energy(daily, logs).collect()} == {"a": 0.004, "b": 1.2346, "c": 1.0002}
    assert {r.station_name: (r.as_power_kwh, r.as_energy_kwh) for r in quality.energy_unit_check(daily, logs).collect()} == {"a": (0.004, 0.004), "b": (1.235, 1.235), "c": (1.0, 1.0)}


def test_a_backlog_of_extracts_is_settled_in_one_batch(spark, data_dir, tmp_path):
    lines = read_raw_lines(spark, data_dir).toPandas().sort_values(["source_file", "line_no"])
    os.makedirs(folder := tmp_path / "raw_lines.parquet")
    for i in range(5):
        lines[i::5].to_parquet(folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    rows = [tuple(r) for r in streams.stream_reconcile_daily_energy(spark, str(tmp_path)).collect()]
    assert_same_bag(rows, [tuple(r) for r in expected_settlement(spark, read_raw_lines(spark, data_dir)).collect()])
    assert len({r[:2] for r in rows}) == len(rows)  # with a file a batch, days close before all their lines have come


def test_a_large_backlog_in_any_file_order_settles_each_day_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)  # as if each file filled a micro-batch
    os.makedirs(folder := tmp_path / "raw_lines.parquet")
    for i, (extract, kwh) in enumerate([("2024-07-09", 1), ("2024-07-02", 5), ("2024-07-03", 7)]):
        day = "2024-07-08" if i == 0 else "2024-07-01"
        values = [("sessions", f"{day},s,급속,{kwh}"), ("times", f"s,{day} 01:00:00.0,{day} 02:00:00.0,2")]
        rows = [(f"raw/ev_charging_{kind}/extract_date={extract}/a", 1, value) for kind, value in values]
        spark.createDataFrame(rows, "source_file string, line_no long, value string").toPandas().to_parquet(folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    rows = [tuple(r) for r in streams.stream_reconcile_daily_energy(spark, str(tmp_path)).collect()]
    assert rows == [("s", D(2024, 7, 1), 12.0, 4.0, 8.0)]
