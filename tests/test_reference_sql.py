"""Every job with a reference SQL statement returns the same bag of rows (and order, where ordered)."""

import pytest

from chargelens.plans import analytics, quality, usage, warehouse
from chargelens.plans.reference_sql import available, reference_sql
from tests.helpers import compare_with_sql

MODULES = [warehouse, analytics, quality, usage]

ORDERED = {
    "stats_by_district",
    "stats_by_hour",
    "stats_by_hour_type",
    "stats_by_charger_type",
    "stats_by_district_type",
    "district_station_counts",
    "district_energy",
    "district_avg_energy",
    "hourly_energy",
    "type_energy_share",
    "type_count_share",
    "district_type_energy",
    "station_energy_map",
    "top_stations",
    "unregistered_in_logs",
    "unregistered_in_daily",
    "stations_without_logs",
    "stations_without_daily",
}


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    return None


# The job sums hours times reading exactly; the statement sums doubles, so a value
# lying on a rounding tie may land one step apart at the third decimal.
TOLERANCE = {"energy_unit_check": 0.0011}

NAMES = [n for n in available() if job(n) is not None]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = job(name)(spark, data_dir)
    compare_with_sql(df, data_dir, reference_sql(name), ordered=name in ORDERED, abs_tol=TOLERANCE.get(name, 1e-6))


SHUFFLE_JOIN_JOBS = ["fact_sessions", "stats_by_district", "stats_by_district_type", "district_energy",
                     "district_type_energy", "hourly_type_counts", "registered_row_counts", "unregistered_in_logs",
                     "reconcile_daily_energy", "station_energy_map", "sessions_with_district"]


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_fact_times_rows_and_unique_ids(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = warehouse.fact_times(spark, data_dir)
    compare_with_sql(df.drop("time_log_id"), data_dir, reference_sql("fact_times_rows"))
    assert df.select("time_log_id").distinct().count() == df.count()
