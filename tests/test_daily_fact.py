"""The maintained daily fact against a plain recount, however its extracts arrive."""

import collections
import shutil

import pandas as pd
import pytest

from chargelens.plans import raw_zone


def _expected(spark, d):
    names = {r.station_name for r in raw_zone.parse_station_lines(spark, d).collect()} - {None}
    fact = collections.defaultdict(list)
    for r in raw_zone.parse_raw_daily_lines(spark, d).collect():
        if r.station_name in names and r.charger_type is not None and r.charge_date is not None:
            fact[r.station_name, r.charger_type, r.charge_date].append((r.energy_kwh, r.source_file.split("extract_date=")[1][:10]))
    return fact


def _check(rows, fact):
    got = {(r.station_name, r.charger_type, r.charge_date): r for r in rows}
    assert got.keys() == fact.keys() and len(rows) == len(got)
    for key, lines in fact.items():
        known = [kwh for kwh, _ in lines if kwh is not None]
        assert got[key].energy_kwh == (pytest.approx(sum(known)) if known else None)
        assert (got[key].session_count, str(got[key].last_extract)) == (len(lines), max(day for _, day in lines))


def test_daily_fact_in_steps_and_after_a_stop(spark, odd_dir, tmp_path):
    raw = pd.read_parquet(f"{odd_dir}/raw_lines.parquet")
    day = raw.source_file.str.extract(r"extract_date=([\d-]+)")[0]
    for last in ("2024-07-05", "2024-08-01"):
        raw[(day <= last) | raw.source_file.str.startswith("raw/ev_charging_stations/")].to_parquet(tmp_path / "raw_lines.parquet")
        fact = _expected(spark, str(tmp_path))
        assert fact
        _check(raw_zone.refresh_daily_fact(spark, str(tmp_path)).collect(), fact)
        _check(raw_zone.refresh_daily_fact(spark, str(tmp_path)).collect(), fact)
    # Without its record, every extract is applied again, as after a stop.
    shutil.rmtree(raw_zone.state_path(spark, str(tmp_path), "daily_fact", "applied"))
    _check(raw_zone.refresh_daily_fact(spark, str(tmp_path)).collect(), fact)
