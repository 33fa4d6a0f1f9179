"""Model jobs: held-out forecast accuracy and recall of known-implausible readings."""

import datetime

import pandas as pd
import pytest

from chargelens.operators import models
from chargelens.operators import warehouse as wh_ops
from chargelens.plans import models as model_jobs
from chargelens.sources.tables import load_inputs


def test_forecast_beats_flat_mean_on_held_out_week(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    inp = load_inputs(spark, d)
    dim = wh_ops.dim_stations(inp.stations)
    actual = {(r.gu, r.charge_date): r.energy_kwh for r in models.district_daily_energy(inp.daily, dim).collect()}
    cutoff = datetime.date(2024, 6, 23)
    fc = {(r.gu, r.forecast_date): r.forecast_kwh
          for r in models.weekday_profile_forecast(inp.daily, dim, cutoff).collect()}
    assert all(cutoff < k[1] <= cutoff + datetime.timedelta(days=7) for k in fc)
    earlier = {}
    for (gu, day), kwh in actual.items():
        if day <= cutoff:
            earlier.setdefault(gu, []).append(kwh)
    err_model = sum(abs(f - actual.get(key, 0.0)) for key, f in fc.items())
    err_flat = sum(abs(sum(earlier[gu]) / len(earlier[gu]) - actual.get((gu, day), 0.0)) for gu, day in fc)
    assert err_model < err_flat


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_anomaly_flags_catch_implausible_readings(spark, request, which):
    d = request.getfixturevalue(which)
    flags = model_jobs.reading_anomaly_flags(spark, d).collect()
    daily = pd.read_parquet(f"{d}/daily_charges.parquet").dropna(subset=["station_name", "energy_kwh"])
    flagged = {(r.station_name, r.event_date, r.energy_kwh) for r in flags if r.source == "daily"}
    implausible = daily[(daily.energy_kwh >= 99999) | (daily.energy_kwh < 0)]
    for r in implausible.itertuples():
        assert (r.station_name, r.charge_date, r.energy_kwh) in flagged
    logs = pd.read_parquet(f"{d}/charge_logs.parquet")
    assert len(flags) <= 0.05 * (len(daily) + len(logs))
