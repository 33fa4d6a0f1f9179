"""Jobs without a SQL statement, checked against brute-force Python over the same rows."""

import collections
import datetime
import shutil
import unicodedata

import pandas as pd
import pytest

from chargelens import session
from chargelens.operators import usage as usage_ops
from chargelens.plans import usage
from chargelens.sources.tables import load_inputs


def _registered(stations):
    return {r.station_name for r in stations.collect() if r.station_name is not None}


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_peak_concurrent_charges_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    inp = load_inputs(spark, data_dir)
    reg = _registered(inp.stations)
    intervals = collections.defaultdict(list)
    for r in inp.logs.collect():
        if r.station_name in reg and r.start_time and r.end_time and r.end_time > r.start_time:
            intervals[r.station_name].append((r.start_time, r.end_time))
    expected = {}
    for name, ivs in intervals.items():
        days = set()
        for s, e in ivs:
            d = s.date()
            while datetime.datetime.combine(d, datetime.time()) < e:
                days.add(d)
                d += datetime.timedelta(days=1)
        for d in days:
            lo = datetime.datetime.combine(d, datetime.time())
            hi = lo + datetime.timedelta(days=1)
            pieces = [(max(s, lo), min(e, hi)) for s, e in ivs if s < hi and e > lo]
            # the peak is reached at some piece start
            peak = max(sum(1 for a, b in pieces if a <= t < b) for t, _ in pieces)
            started = sum(1 for s, _ in ivs if s.date() == d)
            expected[(name, d)] = (peak, started)
    got = {(r.station_name, r.charge_date): (r.peak, r.charges_started)
           for r in usage.peak_concurrent_charges(spark, data_dir).collect()}
    assert got == expected


def test_peak_concurrent_charges_of_odd_rows(spark):
    at = lambda day, hour: datetime.datetime(2024, 1, day, hour)
    rows = [
        ("a", at(1, 8), at(1, 10)), ("a", at(1, 8), at(1, 10)), ("a", at(1, 10), at(1, 12)),  # a repeated row; a start as others end
        ("a", at(1, 23), at(3, 0)), ("a", at(2, 0), at(2, 1)),  # over a midnight and up to one
        ("a", at(4, 5), at(4, 5)), ("a", at(4, 6), at(4, 5)), ("a", None, at(4, 5)), ("a", at(4, 5), None),
        (None, at(4, 5), at(4, 6)), ("unknown", at(4, 5), at(4, 6)),
    ]
    logs = spark.createDataFrame(rows, "station_name string, start_time timestamp_ntz, end_time timestamp_ntz")
    stations = spark.createDataFrame([("a",), ("a",), ("idle",), (None,)], "station_name string")
    day = lambda n: datetime.date(2024, 1, n)
    peaks = usage_ops.peak_concurrent_charges(logs, stations)
    assert sorted(map(tuple, peaks.collect())) == [("a", day(1), 2, 4), ("a", day(2), 2, 1)]
    assert peaks.where("false").union(usage_ops.peak_concurrent_charges(logs.limit(0), stations)).count() == 0


def test_concurrency_holds_no_table_of_instants(spark, data_dir):
    """Events go through one shuffle, and only whole station-days are keys of an aggregation."""
    inp = load_inputs(spark, data_dir)
    plan = usage_ops.peak_concurrent_charges(inp.logs, inp.stations)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Window"):]
    assert below.count("Exchange hashpartitioning") == 1 and "Aggregate" not in below


def _form(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_resolve_unregistered_names_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    inp = load_inputs(spark, data_dir)
    reg = _registered(inp.stations)
    names = {r.station_name for r in inp.daily.select("station_name").collect()} | {
        r.station_name for r in inp.logs.select("station_name").collect()}
    names = {n for n in names if n is not None and n not in reg}
    expected = {}
    for n in names:
        matches = sorted({m for m in reg if _form(m) == _form(n)})
        expected[n] = (matches[0] if len(matches) == 1 else None, len(matches))
    got = {r.station_name: (r.resolved_name, r.match_count)
           for r in usage.resolve_unregistered_names(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_approximate_aggregates_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    logs = pd.read_parquet(f"{data_dir}/charge_logs.parquet")
    daily = pd.read_parquet(f"{data_dir}/daily_charges.parquet")
    started = logs.dropna(subset=["start_time", "station_name"])
    exact = started.groupby(started.start_time.dt.date).station_name.nunique()
    got = {r.charge_date: r.active_stations for r in usage.approx_daily_active_stations(spark, data_dir).collect()}
    all_days = set(logs.dropna(subset=["start_time"]).start_time.dt.date)
    assert set(got) == all_days
    for day in all_days:
        true = int(exact.get(day, 0))
        if true < 100:
            assert got[day] == true
        else:
            assert abs(got[day] - true) <= 0.05 * true

    valid = daily.dropna(subset=["charger_type", "energy_kwh"])
    for r in usage.approx_energy_quantiles(spark, data_dir).collect():
        vals = sorted(valid[valid.charger_type == r.charger_type].energy_kwh)
        n = len(vals)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "value must be present"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_station_capacity_pressure_from_peaks(spark, data_dir):
    from chargelens.operators import warehouse as wh_ops

    inp = load_inputs(spark, data_dir)
    peaks = usage.peak_concurrent_charges(spark, data_dir).collect()
    chargers = {r.station_name: r.total_chargers for r in wh_ops.dim_stations(inp.stations).collect()}
    expected = {}
    for r in peaks:
        days, over, top = expected.get(r.station_name, (0, 0, 0))
        cap = chargers[r.station_name]
        over = None if cap is None else over + (r.peak > cap)
        expected[r.station_name] = (days + 1, over, max(top, r.peak))
    got = {r.station_name: (r.days, r.days_over_capacity, r.max_peak)
           for r in usage.station_capacity_pressure(spark, data_dir).collect()}
    assert got == expected


def test_drop_unnamed_columns(spark):
    from chargelens.sources.files import drop_unnamed_columns

    df = spark.createDataFrame([(1, "x", None)], "a int, `Unnamed: 1` string, `Unnamed: 2` string")
    assert drop_unnamed_columns(df).columns == ["a"]


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_repaired_names_keep_all_energy_and_need_no_second_repair(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    first = {r.station_name: r for r in usage.repair_usage_names(spark, d).collect()}
    resolved = {r.station_name: r.resolved_name for r in usage.resolve_unregistered_names(spark, d).collect() if r.resolved_name is not None}
    registered = set(pd.read_parquet(f"{d}/charge_stations.parquet").station_name.dropna())
    for table, kwh, recovered in (("daily_charges", "daily_kwh", "recovered_daily_rows"), ("charge_logs", "log_kwh", "recovered_log_rows")):
        rows = pd.read_parquet(f"{d}/{table}.parquet")
        rows["renamed"] = rows.station_name.isin(list(resolved))
        rows["station_name"] = rows.station_name.map(lambda x: resolved.get(x, x))
        sums = rows[rows.station_name.isin(registered)].groupby("station_name", observed=True).agg({"energy_kwh": "sum", "renamed": "sum"})
        assert (rows.renamed.any() or which == "odd_dir") and set(sums.index) <= first.keys()
        for name, r in first.items():
            assert (r[kwh], r[recovered]) == ((pytest.approx(sums.energy_kwh[name], abs=1e-6), sums.renamed[name]) if name in sums.index else (0, 0))
        shutil.copytree(session.output_path(spark, d, "repaired", f"{table}.parquet"), tmp_path / f"{table}.parquet")
    shutil.copy(f"{d}/charge_stations.parquet", tmp_path)
    again = {r.station_name: r for r in usage.repair_usage_names(spark, str(tmp_path)).collect()}
    assert again.keys() == first.keys()
    for name, r in again.items():
        assert (r.daily_kwh, r.log_kwh, r.recovered_daily_rows, r.recovered_log_rows) == (first[name].daily_kwh, first[name].log_kwh, 0, 0)
