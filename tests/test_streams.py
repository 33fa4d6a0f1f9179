"""Streaming jobs equal their batch definitions, survive re-runs, and honour the watermark."""

import datetime
import os

import pandas as pd
from pyspark.sql import functions as F

from chargelens import session
from chargelens.functions.numeric import EXACT
from chargelens.operators import warehouse as wh_ops
from chargelens.plans import streams
from chargelens.plans.raw_zone import state_path
from chargelens.sources.tables import read_table
from chargelens.streaming import aggregates, extracts, late_windows
from tests.helpers import assert_same_bag


def test_hourly_station_energy_equals_batch_and_reruns(spark, odd_dir):
    got = streams.stream_hourly_station_energy(spark, odd_dir).collect()
    logs = read_table(spark, odd_dir, "charge_logs").where("start_time IS NOT NULL AND station_name IS NOT NULL")
    batch = logs.groupBy("station_name", F.date_trunc("hour", "start_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.coalesce(F.sum(F.col("energy_kwh").try_cast(EXACT)), F.lit(0).cast(EXACT)).cast("double").alias("energy_kwh"),
    )
    assert_same_bag([tuple(r) for r in got], [tuple(r) for r in batch.collect()])
    again = streams.stream_hourly_station_energy(spark, odd_dir).collect()
    assert_same_bag([tuple(r) for r in again], [tuple(r) for r in got])


def test_daily_district_energy_equals_batch(spark, odd_dir):
    got = streams.stream_daily_district_energy(spark, odd_dir).collect()
    dim = wh_ops.dim_stations(read_table(spark, odd_dir, "charge_stations")).where("gu IS NOT NULL")
    daily = read_table(spark, odd_dir, "daily_charges").where("charge_date IS NOT NULL")
    batch = daily.join(dim.select("station_name", "gu"), "station_name").groupBy("gu", "charge_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.col("energy_kwh").try_cast(EXACT)), F.lit(0).cast(EXACT)).cast("double").alias("energy_kwh"),
    )
    assert_same_bag([tuple(r) for r in got], [tuple(r) for r in batch.collect()])


def test_late_log_lines_equal_batch_rule(spark, data_dir):
    got = streams.stream_late_log_lines(spark, data_dir).collect()
    raw = read_table(spark, data_dir, "raw_lines")
    expected = extracts.classify_log_lines(raw).where("late").select(*streams.LATE_COLUMNS).collect()
    assert_same_bag([tuple(r) for r in got], [tuple(r) for r in expected])
    assert all(r.lag_days > 1 for r in got)
    again = streams.stream_late_log_lines(spark, data_dir).collect()
    assert len(again) == len(got)


def test_watermark_drops_rows_after_their_window_closed(spark, tmp_path):
    folder = tmp_path / "charge_logs.parquet"
    os.makedirs(folder)
    t = datetime.datetime

    def arrive(i, rows):
        pdf = pd.DataFrame(rows, columns=["station_name", "start_time", "end_time", "energy_kwh"])
        path = folder / f"part-{i:03d}.parquet"
        pdf.to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    arrive(0, [("S", t(2024, 1, 1, 10, 5), t(2024, 1, 1, 10, 50), 1.0)])
    arrive(1, [("S", t(2024, 1, 1, 13, 0), t(2024, 1, 1, 13, 30), 2.0)])
    first = {r.window_start: (r.charges, r.energy_kwh)
             for r in streams.stream_watermarked_hourly_energy(spark, str(tmp_path)).collect()}
    assert first == {t(2024, 1, 1, 10, 0): (1, 1.0)}
    # Arrives after the watermark (13:00 - 1h) closed the 10:00 window.
    arrive(2, [("S", t(2024, 1, 1, 10, 30), t(2024, 1, 1, 10, 40), 4.0)])
    arrive(3, [("S", t(2024, 1, 1, 16, 0), t(2024, 1, 1, 16, 30), 8.0)])
    rows = streams.stream_watermarked_hourly_energy(spark, str(tmp_path)).collect()
    got = {r.window_start: (r.charges, r.energy_kwh) for r in rows}
    assert len(rows) == len(got), "each window is emitted once"
    assert got == {t(2024, 1, 1, 10, 0): (1, 1.0), t(2024, 1, 1, 13, 0): (1, 2.0)}


def test_hourly_stream_restart_with_new_files_neither_loses_nor_double_counts(spark, tmp_path):
    folder = tmp_path / "charge_logs.parquet"
    os.makedirs(folder)
    t = datetime.datetime

    def arrive(i, rows):
        pdf = pd.DataFrame(rows, columns=["station_name", "start_time", "end_time", "energy_kwh"])
        path = folder / f"part-{i:03d}.parquet"
        pdf.to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    # Made-up charges; the second file holds a row days late for an earlier window and a repeat.
    arrive(0, [("S", t(2024, 1, 1, 10, 5), t(2024, 1, 1, 10, 50), 1.0), ("S", t(2024, 1, 1, 11, 0), None, None)])
    first = {(r.station_name, r.window_start): (r.charges, r.energy_kwh)
             for r in streams.stream_hourly_station_energy(spark, str(tmp_path)).collect()}
    assert first == {("S", t(2024, 1, 1, 10)): (1, 1.0), ("S", t(2024, 1, 1, 11)): (1, 0.0)}
    arrive(1, [("S", t(2024, 1, 5, 9), t(2024, 1, 5, 9, 30), 2.0), ("S", t(2024, 1, 1, 10, 40), t(2024, 1, 1, 11), 4.0),
               ("S", t(2024, 1, 1, 10, 5), t(2024, 1, 1, 10, 50), 1.0), (None, t(2024, 1, 1, 10), None, 9.0)])
    got = {(r.station_name, r.window_start): (r.charges, r.energy_kwh)
           for r in streams.stream_hourly_station_energy(spark, str(tmp_path)).collect()}
    assert got == {("S", t(2024, 1, 1, 10)): (3, 6.0), ("S", t(2024, 1, 1, 11)): (1, 0.0),
                   ("S", t(2024, 1, 5, 9)): (1, 2.0)}
    again = {(r.station_name, r.window_start): (r.charges, r.energy_kwh)
             for r in streams.stream_hourly_station_energy(spark, str(tmp_path)).collect()}
    assert again == got


def test_compacted_batches_keep_the_newest_version_of_each_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(aggregates, "COMPACT_AFTER", 3)
    changes, newest = str(tmp_path / "changes"), {}
    for batch in range(7):
        rows = [(key, batch * 10 + len(key)) for key in ("a", "bb", "ccc", "dddd")[batch % 3:]] if batch != 5 else []
        newest |= dict(rows)
        spark.createDataFrame(rows, "k string, v bigint").write.parquet(f"{changes}/batch_id={batch}")
        got = aggregates.latest_versions(spark, changes, ["k"], ["k", "v"])
        assert dict(map(tuple, got.collect())) == newest and got.count() == len(newest)
    read = {path.split("batch_id=")[1][0] for path in got.inputFiles() if "batch_id=" in path}
    assert read and min(read) > "4"


def _arrive(folder, i, rows, columns):
    path = folder / f"part-{i:03d}.parquet"
    pd.DataFrame(rows, columns=columns).to_parquet(path, coerce_timestamps="us")
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


LOG_COLUMNS = ["station_name", "start_time", "end_time", "energy_kwh"]


def _batches(spark, tmp_path, *parts):
    return [n for n in session.child_names(spark, state_path(spark, str(tmp_path), "streams", *parts)) if n.startswith("batch_id=")]


def test_a_backlog_of_small_files_takes_one_micro_batch(spark, tmp_path):
    os.makedirs(folder := tmp_path / "charge_logs.parquet")
    for i in range(4):
        _arrive(folder, i, [("S", datetime.datetime(2024, 1, 1, 10, i), None, 1.0)], LOG_COLUMNS)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    got = streams.stream_hourly_station_energy(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("S", datetime.datetime(2024, 1, 1, 10), 4, 4.0)]
    assert len(_batches(spark, tmp_path, "hourly_station_energy", "changes")) == 1
    assert spark.conf.get(provider, None) == before


def test_rows_are_late_after_the_file_that_closed_their_window(spark, tmp_path):
    os.makedirs(folder := tmp_path / "charge_logs.parquet")
    t = lambda hour, minute=0: datetime.datetime(2024, 1, 1, hour, minute)
    starts = [t(10, 5), t(13), t(10, 30), t(16)]  # the third comes after 13:00 closed the 10:00 window
    for i, start in enumerate(starts):
        _arrive(folder, i, [("S", start, None, 2.0**i)], LOG_COLUMNS)
    expected = [("S", t(10), t(11), 1, 1.0), ("S", t(13), t(14), 1, 2.0)]
    got = streams.stream_watermarked_hourly_energy(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == expected
    # The same files, one in each micro-batch.
    late_windows.run_windows(streams.read_stream(spark, str(tmp_path), "charge_logs", 1), str(tmp_path / "single"))
    assert sorted(map(tuple, late_windows.published(spark, str(tmp_path / "single")).collect())) == expected


def test_district_stream_sends_no_stations_through_the_driver(spark, odd_dir):
    districts = aggregates.station_districts(wh_ops.dim_stations(read_table(spark, odd_dir, "charge_stations")))
    daily = aggregates.daily_district_energy(read_table(spark, odd_dir, "daily_charges"), districts)
    assert "Broadcast" not in daily._jdf.queryExecution().executedPlan().toString()
