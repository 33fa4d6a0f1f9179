"""Publishing the warehouse: stable ids, and no damage from a failed check."""

import pytest

from chargelens.operators import warehouse as wh_ops
from chargelens.plans import warehouse
from chargelens.sources.tables import load_inputs


def test_session_ids_number_the_sorted_facts(spark, odd_dir):
    inp = load_inputs(spark, odd_dir)
    fact = wh_ops.fact_sessions(inp.daily, inp.stations)
    rows = sorted(wh_ops.with_session_ids(fact).collect(), key=lambda r: (r.station_name.encode(), r.charger_type.encode(), r.charge_date))
    assert [r.session_id for r in rows] == list(range(len(rows))) and rows
    again = wh_ops.with_session_ids(fact.repartition(3)).collect()
    assert {tuple(r.asDict().items()) for r in rows} == {tuple(r.asDict().items()) for r in again}


def test_failed_check_leaves_the_published_tables(spark, data_dir, odd_dir, tmp_path):
    target = str(tmp_path / "warehouse")
    before = warehouse.publish_warehouse(spark, warehouse.warehouse_from_tables(spark, data_dir), target)
    counts = {name: df.count() for name, df in before.items()}

    def refuse(tables):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        warehouse.publish_warehouse(spark, warehouse.warehouse_from_tables(spark, odd_dir), target, check=refuse)
    assert {name: df.count() for name, df in warehouse.load_warehouse(spark, target).tables().items()} == counts


def test_stop_between_tables_leaves_one_complete_version(spark, data_dir, odd_dir, tmp_path, monkeypatch):
    target = str(tmp_path / "warehouse")

    def current():
        return {name: sorted(map(repr, df.collect())) for name, df in warehouse.load_warehouse(spark, target).tables().items()}

    with pytest.raises(FileNotFoundError):
        warehouse.load_warehouse(spark, target)
    warehouse.publish_warehouse(spark, warehouse.warehouse_from_tables(spark, data_dir), target)
    old = current()
    write = warehouse.replace_table

    def stop_at_last_fact(df, path, *rest):
        if path.endswith("fact_times"):
            raise RuntimeError("stopped")
        write(df, path, *rest)

    odd = warehouse.warehouse_from_tables(spark, odd_dir)
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(warehouse, "replace_table", stop_at_last_fact)
            warehouse.publish_warehouse(spark, odd, target)
        assert current() == old
    written = warehouse.publish_warehouse(spark, odd, target)
    new = current()
    assert new != old and new == {name: sorted(map(repr, df.collect())) for name, df in written.items()}
