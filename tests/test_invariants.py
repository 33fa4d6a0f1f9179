"""Warehouse and analytics invariants on the odd tables (NULLs, repeats, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from chargelens.operators import analytics as an
from chargelens.operators import warehouse as wh_ops
from chargelens.plans import warehouse
from chargelens.sources.tables import load_inputs


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    inp = load_inputs(spark, odd_dir)
    return inp, wh_ops.build_warehouse(inp.stations, inp.daily, inp.logs)


def test_dimension_ids_unique_and_facts_resolve(spark, built):
    _, wh = built
    assert all(warehouse.check_unique_ids(wh.tables()).values())
    for fact, col, dim in [("fact_sessions", "station_id", "dim_stations"), ("fact_sessions", "charger_type_id", "dim_charger_type"),
                           ("fact_sessions", "date_id", "dim_date"), ("fact_times", "station_id", "dim_stations"),
                           ("fact_times", "hour_id", "dim_time"), ("fact_times", "date_id", "dim_date")]:
        t = wh.tables()
        assert t[fact].select(col).join(t[dim].select(col), col, "left_anti").count() == 0, (fact, col)


def test_fact_rows_add_up(spark, built):
    inp, wh = built
    registered = inp.daily.where("charger_type IS NOT NULL AND charge_date IS NOT NULL").join(
        inp.stations.select("station_name").where("station_name IS NOT NULL").distinct(), "station_name")
    assert wh.fact_sessions.agg(F.sum("session_count")).first()[0] == registered.count()
    assert wh.fact_sessions.select("session_id").distinct().count() == wh.fact_sessions.count()
    ids = wh.fact_times.select("time_log_id")
    assert ids.distinct().count() == ids.count()


def test_keys_survive_repartitioning(spark, built):
    inp, _ = built
    a = sorted(map(tuple, wh_ops.dim_stations(inp.stations).collect()), key=repr)
    b = sorted(map(tuple, wh_ops.dim_stations(inp.stations.repartition(7)).collect()), key=repr)
    assert a == b


def test_shares_add_up_to_100(spark, built):
    inp, _ = built
    for df in (an.type_energy_share(inp.daily, inp.stations), an.type_count_share(inp.daily, inp.stations)):
        assert df.agg(F.sum("ratio")).first()[0] == pytest.approx(100.0)


def test_publishing_twice_changes_nothing(spark, odd_dir):
    first = sorted(map(tuple, warehouse.dim_stations(spark, odd_dir).collect()), key=repr)
    second = sorted(map(tuple, warehouse.dim_stations(spark, odd_dir).collect()), key=repr)
    assert first == second
    a = sorted(map(tuple, warehouse.fact_sessions(spark, odd_dir).collect()), key=repr)
    b = sorted(map(tuple, warehouse.fact_sessions(spark, odd_dir).collect()), key=repr)
    assert a == b


def test_reports_from_published_warehouse(spark, odd_dir, tmp_path):
    from chargelens.operators import reports

    planned = warehouse.warehouse_from_tables(spark, odd_dir)
    warehouse.publish_warehouse(spark, planned, str(tmp_path / "wh"))
    published = warehouse.load_warehouse(spark, str(tmp_path / "wh"))
    for report in [reports.stats_by_district, reports.stats_by_hour, reports.stats_by_hour_type,
                   reports.stats_by_charger_type, reports.stats_by_district_type]:
        assert [tuple(r) for r in report(published).collect()] == [tuple(r) for r in report(planned).collect()]
    assert sorted(map(tuple, reports.station_map(published).collect()), key=repr) == sorted(
        map(tuple, reports.station_map(planned).collect()), key=repr)
