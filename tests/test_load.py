"""Load curves and silent runs against plain-Python recounts on the odd tables."""

import collections
import datetime
import re

import pandas as pd
import pytest

from chargelens.operators import load
from chargelens.operators import warehouse as wh_ops
from chargelens.plans import usage
from chargelens.sources.tables import load_inputs


def _districts(spark, d):
    return {r.station_name: r.gu for r in wh_ops.dim_stations(load_inputs(spark, d).stations).collect() if r.station_name is not None and r.gu is not None}


def test_load_curve(spark, odd_dir):
    gu, hour, expected = _districts(spark, odd_dir), datetime.timedelta(hours=1), collections.defaultdict(lambda: [0, 0.0])
    logs = pd.read_parquet(f"{odd_dir}/charge_logs.parquet").dropna()
    for r in logs[logs.end_time > logs.start_time].itertuples():
        at = r.start_time.floor("h")
        while r.station_name in gu and at < r.end_time:
            cell = expected[gu[r.station_name], at]
            cell[0] += 1
            cell[1] += r.energy_kwh * ((min(r.end_time, at + hour) - max(r.start_time, at)) / (r.end_time - r.start_time))
            at += hour
    got = {(r.gu, pd.Timestamp(r.hour_start)): (r.charges, r.energy_kwh) for r in usage.district_load_curve(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (n, kwh) in expected.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(kwh, abs=1e-6)


def test_load_curve_of_odd_rows(spark):
    at = lambda hour, minute=0: datetime.datetime(2024, 1, 1, hour, minute)
    rows = [
        ("a", at(8, 30), at(10), 3.0), ("a", at(8, 30), at(10), 3.0), ("b", at(9), at(9, 30), 1.0), ("blank", at(9), at(10), 5.0),
        ("a", at(8), at(9), None), ("a", None, at(9), 7.0), ("a", at(8), None, 7.0), ("a", at(8), at(8), 7.0), ("a", at(9), at(8), 7.0),
        (None, at(8), at(9), 7.0), ("unknown", at(8), at(9), 7.0), ("nowhere", at(8), at(9), 7.0),
    ]
    logs = spark.createDataFrame(rows, "station_name string, start_time timestamp_ntz, end_time timestamp_ntz, energy_kwh double")
    stations = spark.createDataFrame([("a", "x"), ("b", "x"), ("blank", ""), ("nowhere", None), (None, "x"), ("idle", "y")], "station_name string, gu string")
    curve = load.district_load_curve(logs, stations).collect()
    assert sorted((r.gu, r.hour_start, r.charges, round(r.energy_kwh, 9)) for r in curve) == [("", at(9), 1, 5.0), ("x", at(8), 2, 2.0), ("x", at(9), 3, 5.0)]
    assert load.district_load_curve(logs.limit(0), stations).count() == 0


def test_load_curve_holds_no_table_of_station_hours(spark, data_dir):
    inp = load_inputs(spark, data_dir)
    plan = load.district_load_curve(inp.logs, wh_ops.dim_stations(inp.stations))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[gu#\d+, hour_start#", plan) and not re.search(r"keys=\[station_name#\d+, hour_start#", plan)
    assert "ShuffledHashJoin" in plan


def test_type_hour_share(spark, odd_dir):
    gu, expected = _districts(spark, odd_dir), collections.defaultdict(float)
    metered = pd.read_parquet(f"{odd_dir}/metered_charges.parquet").drop_duplicates("charge_id")
    for r in metered.dropna(subset=["start_time", "charger_type"]).itertuples():
        if r.station_name in gu:
            expected[gu[r.station_name], r.start_time.hour, r.charger_type] += 0 if pd.isna(r.energy_kwh) else r.energy_kwh
    rows = usage.district_type_hour_share(spark, odd_dir).collect()
    assert {(r.gu, r.hour, r.charger_type): pytest.approx(r.energy_kwh) for r in rows} == expected
    for name in {r.gu for r in rows}:
        assert sum(r.ratio or 0 for r in rows if r.gu == name) == pytest.approx(100)


def test_longest_silence(spark, odd_dir):
    logs = pd.read_parquet(f"{odd_dir}/charge_logs.parquet").dropna(subset=["start_time"])
    days = [x.date() for x in pd.date_range(logs.start_time.min().date(), logs.start_time.max().date())]
    active = logs.groupby("station_name", observed=True).start_time.apply(lambda x: set(x.dt.date)).to_dict()
    rows = usage.station_longest_silence(spark, odd_dir).collect()
    names = set(pd.read_parquet(f"{odd_dir}/charge_stations.parquet").station_name.dropna())
    assert {r.station_name for r in rows} == names and len(rows) == len(names)
    for r in rows:
        best, run = (0, None, None), []
        for day in days:
            run = [] if day in active.get(r.station_name, ()) else [*run, day]
            if len(run) > best[0]:
                best = (len(run), run[0], run[-1])
        assert (r.silent_days, r.silent_from, r.silent_to) == best
        assert r.active_days == len(active.get(r.station_name, ()))
