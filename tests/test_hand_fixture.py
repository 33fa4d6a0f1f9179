"""A hand-built fixture whose expected results are worked out by hand.

Station A has both charger types, a repeated daily grain and a charge across
midnight; B has a comma in its name; C has NULLs; D is idle; E has no
district; X and Y are unregistered.  2025-01-03 reaches the date dimension
only through X, and 2025-01-04 not at all.  All rows are made up for the test.
"""

import datetime as dt

import pandas as pd
import pytest

from chargelens.plans import analytics, quality, warehouse

T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def fixture_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("hand")
    stations = pd.DataFrame(
        [
            ("A", "서울 강남구 가로 1(본관, 별관)", 37.5, 127.0, 107.0, 3, 1, 2, 0),
            ("B(정문, 동편)", "서울 강남구 나로 2", 37.25, 127.25, 50.0, 1, 0, 1, 0),
            ("C", "서울시 중구 다로 3", None, 126.75, 7.0, 1, 1, 0, 0),
            ("D", "서울 강남구 라로 4", 37.75, 127.5, None, 2, 0, 2, 0),
            ("E", "세종 한누리대로 5", 36.5, 127.25, 50.0, 1, 0, 1, 0),
        ],
        columns=["station_name", "address", "latitude", "longitude", "capacity_kw", "total_chargers",
                 "slow_chargers", "fast_chargers", "outlet_chargers"],
    )
    for c in ["total_chargers", "slow_chargers", "fast_chargers", "outlet_chargers"]:
        stations[c] = stations[c].astype("Int32")
    daily = pd.DataFrame(
        [
            (D(2025, 1, 1), "A", "급속", 10.0), (D(2025, 1, 1), "A", "급속", 20.0), (D(2025, 1, 1), "A", "완속", 5.0),
            (D(2025, 1, 1), "B(정문, 동편)", "급속", 15.0), (D(2025, 1, 2), "C", "완속", None),
            (D(2025, 1, 2), "E", "급속", 8.0), (D(2025, 1, 3), "X", "급속", 100.0),
        ],
        columns=["charge_date", "station_name", "charger_type", "energy_kwh"],
    )
    logs = pd.DataFrame(
        [
            ("A", T(2025, 1, 1, 9), T(2025, 1, 1, 9, 30), 10.0), ("A", T(2025, 1, 1, 17), T(2025, 1, 1, 17, 30), 20.0),
            ("A", T(2025, 1, 1, 23), T(2025, 1, 2, 1), 5.0),
            ("B(정문, 동편)", T(2025, 1, 1, 17, 15), T(2025, 1, 1, 17, 45), 14.5),
            ("E", T(2025, 1, 2, 0, 30), T(2025, 1, 2, 1, 30), 8.0), ("A", T(2025, 1, 3, 9), T(2025, 1, 3, 10), 2.0),
            ("A", T(2025, 1, 4, 9), T(2025, 1, 4, 10), 4.0), ("Y", T(2025, 1, 1, 5), T(2025, 1, 1, 6), 50.0),
            ("C", None, None, 1.0),
        ],
        columns=["station_name", "start_time", "end_time", "energy_kwh"],
    )
    stations.to_parquet(d / "charge_stations.parquet")
    daily.to_parquet(d / "daily_charges.parquet")
    logs.to_parquet(d / "charge_logs.parquet", coerce_timestamps="us")
    return str(d)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_warehouse_sizes(spark, fixture_dir):
    sizes = [warehouse.dim_stations, warehouse.dim_charger_type, warehouse.dim_date, warehouse.dim_time,
             warehouse.fact_sessions, warehouse.fact_times]
    assert [f(spark, fixture_dir).count() for f in sizes] == [5, 2, 3, 5, 5, 6]


def test_standard_reports(spark, fixture_dir):
    assert rows(warehouse.stats_by_district(spark, fixture_dir)) == [
        ("강남구", 2, 50.0, 25.0), ("", 1, 8.0, 8.0), ("중구", 1, 0.0, 0.0)]
    assert rows(warehouse.stats_by_hour(spark, fixture_dir)) == [(0, 8.0), (9, 12.0), (17, 34.5), (23, 5.0)]
    assert rows(warehouse.stats_by_hour_type(spark, fixture_dir)) == [(0, "급속", 4), (0, "완속", 2)]
    assert rows(warehouse.stats_by_charger_type(spark, fixture_dir)) == [("급속", 53.0, 4), ("완속", 5.0, 2)]
    assert rows(warehouse.stats_by_district_type(spark, fixture_dir)) == [
        ("강남구", "급속", 45.0), ("", "급속", 8.0), ("강남구", "완속", 5.0), ("중구", "완속", 0.0)]
    assert sorted(r[0] for r in rows(warehouse.station_map(spark, fixture_dir))) == ["A", "B(정문, 동편)", "D", "E"]


def test_validation_checks(spark, fixture_dir):
    assert rows(quality.unregistered_in_logs(spark, fixture_dir)) == [("Y",)]
    assert rows(quality.unregistered_in_daily(spark, fixture_dir)) == [("X",)]
    assert rows(quality.stations_without_logs(spark, fixture_dir)) == [("D",)]
    assert rows(quality.stations_without_daily(spark, fixture_dir)) == [("D",)]
    assert sorted(rows(quality.registered_row_counts(spark, fixture_dir))) == [("charge_logs", 8), ("daily_charges", 6)]
    assert rows(quality.repeated_session_grain(spark, fixture_dir)) == [(D(2025, 1, 1), "A", "급속", 2, 30.0)]
    rec = {(r.station_name, r.charge_date): r.diff for r in quality.reconcile_daily_energy(spark, fixture_dir).collect()}
    assert rec[("A", D(2025, 1, 1))] == 0.0 and rec[("B(정문, 동편)", D(2025, 1, 1))] == 0.5
    unit = {(r.station_name, r.charge_date): r for r in quality.energy_unit_check(spark, fixture_dir).collect()}
    a = unit[("A", D(2025, 1, 1))]
    assert (a.sessions_kwh, a.as_power_kwh, a.diff_power, a.as_energy_kwh, a.diff_energy) == (35.0, 25.0, 10.0, 35.0, 0.0)


def test_exploratory_analytics(spark, fixture_dir):
    assert rows(analytics.district_station_counts(spark, fixture_dir)) == [("강남구", 3), ("중구", 1), ("한누리대로", 1)]
    avg = {r.gu: r.avg_energy_per_station for r in analytics.district_avg_energy(spark, fixture_dir).collect()}
    assert avg["강남구"] == pytest.approx(50 / 3)
    assert rows(analytics.hourly_energy(spark, fixture_dir)) == [(0, 8.0), (9, 16.0), (17, 34.5), (23, 5.0)]
    counts = {(r.hour, r.charger_type): r.session_count for r in analytics.hourly_type_counts(spark, fixture_dir).collect()}
    assert counts == {(0, "급속"): 1, (9, "급속"): 3, (17, "급속"): 2, (23, "급속"): 1,
                      (9, "완속"): 3, (17, "완속"): 1, (23, "완속"): 1}
    share = {r.charger_type: r.ratio for r in analytics.type_energy_share(spark, fixture_dir).collect()}
    assert share["급속"] == pytest.approx(91.37931, abs=1e-4) and share["완속"] == pytest.approx(8.62069, abs=1e-4)
    cnt = {r.charger_type: r.ratio for r in analytics.type_count_share(spark, fixture_dir).collect()}
    assert cnt == {"급속": pytest.approx(80.0), "완속": pytest.approx(20.0)}
    energy = dict(rows(analytics.station_energy(spark, fixture_dir)))
    assert energy == {"A": 35.0, "B(정문, 동편)": 15.0, "E": 8.0, "C": 0.0}
    assert [r.station_name for r in analytics.top_stations(spark, fixture_dir).collect()] == ["A", "B(정문, 동편)", "E", "C"]
