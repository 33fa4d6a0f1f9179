"""Physical plans: no Cartesian products or nested-loop joins, and Python only where needed."""

import contextlib
import io

import pytest

from chargelens.plans import analytics, files, geo, models, quality, raw_zone, usage, warehouse

JOBS = {
    **{n: getattr(warehouse, n) for n in [
        "stats_by_district", "stats_by_hour", "stats_by_hour_type", "stats_by_charger_type",
        "stats_by_district_type", "station_map"]},
    **{n: getattr(analytics, n) for n in [
        "district_station_counts", "district_energy", "district_avg_energy", "observed_hours", "hourly_energy",
        "station_charger_types", "hourly_type_counts", "type_energy_share", "type_count_share",
        "sessions_with_district", "district_type_energy", "station_energy", "station_energy_map", "top_stations",
        "district_rule_disagreements", "search_stations", "station_log", "station_day_sessions",
        "station_day_times", "charge_durations", "duplicate_station_registrations"]},
    **{n: getattr(quality, n) for n in [
        "preview_rows", "column_profile", "distinct_station_counts", "unregistered_in_logs", "stations_without_daily",
        "registered_logs", "registered_row_counts", "repeated_session_grain", "energy_unit_check",
        "reconcile_daily_energy"]},
    **{n: getattr(usage, n) for n in [
        "station_utilization", "peak_concurrent_charges", "district_daily_energy_trend",
        "station_energy_rank_in_district", "weekday_hour_profile", "station_type_energy_pivot",
        "district_type_rollup", "daily_coverage", "resolve_unregistered_names", "approx_daily_active_stations",
        "approx_energy_quantiles", "approx_top_stations_by_charges"]},
    "daily_energy_forecast": models.daily_energy_forecast,
    "reading_anomaly_flags": models.reading_anomaly_flags,
    "station_location_clusters": geo.station_location_clusters,
    **{n: getattr(raw_zone, n) for n in [
        "parse_station_lines", "parse_raw_daily_lines", "parse_raw_log_lines", "extract_lateness_profile",
        "registry_change_log"]},
}

PYTHON_ALLOWED = {"resolve_unregistered_names"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_dir, name):
    text = plan_text(JOBS[name](spark, data_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_staged_scans_prune_columns(spark, data_dir):
    text = plan_text(warehouse.stats_by_hour(spark, data_dir))
    assert "ReadSchema: struct<station_name:string,start_time:timestamp_ntz,energy_kwh:double>" in text


def test_station_day_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(analytics.station_day_times(spark, data_dir))
    assert "PushedFilters" in text and "GreaterThanOrEqual(start_time" in text and "LessThan(start_time" in text


def test_workbook_decoding_is_the_python_step(spark, data_dir):
    df = files.ingest_usage_workbooks(spark, data_dir)
    assert df.count() > 0
