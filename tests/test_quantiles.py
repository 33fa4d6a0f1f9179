"""Distributed exact selection against sorting, with tiny buckets to force many passes."""

import random

from chargelens.operators import quantiles


def test_exact_ranks_matches_sorting(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    monkeypatch.setattr(quantiles, "COLLECT_AT_MOST", 3)
    rng = random.Random(7)
    groups = {
        "skewed": [1e9] + [0.5] * 300 + [rng.uniform(0, 1) for _ in range(200)],
        "dupes": [2.0] * 50 + [3.0] * 50,
        "one": [42.0],
        "tiny_range": [1.0 + i * 1e-12 for i in range(64)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, value double")
    targets = {(g,): sorted({0, len(vs) // 4, len(vs) // 2, len(vs) - 1}) for g, vs in groups.items()}
    got = quantiles.exact_ranks(spark, df, ["g"], targets)
    for (g,), ranks in targets.items():
        ordered = sorted(groups[g])
        for r in ranks:
            assert got[((g,), r)] == ordered[r], (g, r)


def test_interpolation_rule():
    vals = [1.0, 2.0, 3.0, 4.0]
    assert quantiles.interpolated_quantile(4, 0.25, lambda i: vals[i]) == 1.75
    assert quantiles.interpolated_quantile(4, 0.5, lambda i: vals[i]) == 2.5


def test_sketch_summary_close_to_exact(spark, data_dir):
    from chargelens.operators import quality
    from chargelens.plans.quality import NUMERIC_COLUMNS, _tables

    t = _tables(spark, data_dir)
    cols = {name: (t[name], c) for name, c in NUMERIC_COLUMNS.items()}
    exact = {(r.table_name, r.column_name): r for r in quality.describe_numeric(spark, cols).collect()}
    sketch = {(r.table_name, r.column_name): r for r in quality.describe_numeric(spark, cols, exact=False).collect()}
    assert exact.keys() == sketch.keys()
    for k, e in exact.items():
        s = sketch[k]
        assert (s["count"], s["min"], s["max"]) == (e["count"], e["min"], e["max"])
        if e["count"]:
            assert e["min"] <= s["p25"] <= s["p50"] <= s["p75"] <= e["max"]


def test_partitioned_fact_publishing(spark, odd_dir, tmp_path):
    import os

    from chargelens.plans import warehouse

    wh = warehouse.warehouse_from_tables(spark, odd_dir)
    written = warehouse.publish_warehouse(spark, wh, str(tmp_path / "wh"), partition_facts_by_date=True)
    assert any(p.startswith("date_id=") for p in os.listdir(tmp_path / "wh" / "slot=0" / "fact_sessions"))
    assert written["fact_sessions"].count() == wh.fact_sessions.count()
