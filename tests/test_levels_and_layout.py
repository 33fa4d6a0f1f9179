"""Changes of level against a search of all divisions, the file layout by its reach, and the extended history by recount."""

import collections
import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargelens.operators import layout, levels
from chargelens.plans import files, usage, warehouse
from chargelens.sources.tables import load_inputs
from tests.helpers import assert_same_bag

D = datetime.date


def _divisions(start, n, shortest):
    """All lists of segment starts from ``start`` on."""
    yield [start]
    for cut in range(start + shortest, n - shortest + 1):
        for rest in _divisions(cut, n, shortest):
            yield [start, *rest]


def _cheapest(values, shortest):
    n, v = len(values), np.var(values)

    def cost(starts):
        return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 2 * v * math.log(n) for a, b in zip(starts, [*starts[1:], n]))

    costs = {tuple(s): cost(s) for s in _divisions(0, n, shortest)}
    limit = min(costs.values()) * (1 + 1e-9)
    return min((s for s, c in costs.items() if c <= limit), key=lambda s: (len(s), s))


def test_cuts_equal_a_search_of_all_divisions():
    rng = np.random.default_rng(3)
    several = 0
    for trial in range(60):
        n = int(rng.integers(6, 23))
        level = np.repeat(rng.integers(0, 4, 8) * 10.0, 3)[:n]
        values = level + (rng.normal(0, 1, n) if trial % 2 else 0)
        expected = _cheapest(values, 3) if n >= 6 and np.ptp(values) else (0,)
        assert tuple(levels.cut_series(values, 3)) == expected
        assert levels.cut_series(2 * values, 3) == list(expected)
        several += len(expected) > 2
    assert several > 5


def test_series_cut_together_equal_a_search_of_each():
    rng = np.random.default_rng(5)
    level = np.repeat(rng.integers(0, 3, (12, 6)) * 10.0, 3, axis=1)
    series = np.vstack([level, level + rng.normal(0, 1, level.shape), np.zeros((1, 18))])
    expected = [_cheapest(x, 3) if np.ptp(x) else (0,) for x in series]
    assert [tuple(x) for x in levels.cut_all(series, 3)] == expected
    assert len({len(x) for x in expected}) > 2


def test_equal_costs_take_the_earliest_cut():
    # The value in the middle lies as far from both levels, so it may belong to either.
    values = np.array([0.0] * 7 + [5.0] + [10.0] * 7)
    assert levels.cut_series(values) == [0, 7]
    assert levels.cut_series(values[:13]) == [0] and levels.cut_series(np.full(40, 0.1)) == [0]


def test_segments_cover_every_station_and_day(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        inp = load_inputs(spark, d)
        names = {r[0] for r in inp.stations.select("station_name").collect()} - {None}
        energy, days = collections.defaultdict(float), set()
        for r in inp.logs.where("start_time is not null").collect():
            days.add(r.start_time.date())
            energy[r.station_name, r.start_time.date()] += r.energy_kwh or 0
        parts = collections.defaultdict(list)
        for r in usage.energy_change_points(spark, d).collect():
            parts[r.station_name].append(r)
        assert parts.keys() == names
        for name, segments in parts.items():
            segments.sort(key=lambda r: r.segment_from)
            assert segments[0].segment_from == min(days) and segments[-1].segment_to == max(days)
            for a, b in zip(segments, segments[1:]):
                assert b.segment_from == a.segment_to + datetime.timedelta(days=1)
            for r in segments:
                span = [r.segment_from + datetime.timedelta(days=i) for i in range((r.segment_to - r.segment_from).days + 1)]
                assert len(span) >= 7 or len(segments) == 1
                assert r.mean_kwh == pytest.approx(sum(energy[name, day] for day in span) / len(span))


def test_levels_of_odd_rows(spark):
    first, at = D(2024, 1, 1), datetime.datetime(2024, 1, 1, 9)
    moment = lambda day: at + datetime.timedelta(days=day)
    logs = [("a", moment(i), 10.0 if i < 10 else 50.0) for i in range(20)]
    logs += [("a", moment(0), None), ("a", None, 99.0), (None, moment(3), 99.0), ("unknown", moment(4), 99.0), ("b", moment(5), None)]
    logs += [("b", moment(19), 5.0)] * 2
    logs = spark.createDataFrame(logs, "station_name string, start_time timestamp_ntz, energy_kwh double")
    stations = spark.createDataFrame([("a",), ("a",), ("b",), ("idle",), (None,)], "station_name string")
    rows = levels.energy_change_points(logs, stations).collect()
    last = first + datetime.timedelta(days=19)
    assert sorted(map(tuple, rows)) == [
        ("a", first, D(2024, 1, 10), 10.0), ("a", D(2024, 1, 11), last, 50.0), ("b", first, last, 0.5), ("idle", first, last, 0.0)
    ]


def test_no_segments_without_charges(spark, data_dir):
    inp = load_inputs(spark, data_dir)
    assert levels.energy_change_points(inp.logs.limit(0), inp.stations).count() == 0


def _reach(rows, column):
    """The mean share of files whose range of a column includes one of its values."""
    ranges = {}
    for r in rows:
        low, high = ranges.get(r.file_no, (r[column], r[column]))
        ranges[r.file_no] = min(low, r[column]), max(high, r[column])
    values = {r[column] for r in rows}
    return sum(low <= v <= high for v in values for low, high in ranges.values()) / len(values) / len(ranges)


def test_lookups_reach_few_files(spark, tmp_path):
    # A third of the rows belong to one station, another third to one day.
    rows = [("s07" if i % 3 == 0 else f"s{i % 43:02}", D(2024, 1, 20) if i % 3 == 1 else D(2024, 1, 1) + datetime.timedelta(days=i * 7 % 47), i) for i in range(6000)]
    fact = spark.createDataFrame(rows, "station_name string, charge_date date, time_log_id long")
    for _ in range(2):
        stored = layout.write_clustered(fact, str(tmp_path / "fact"))
        got = stored.collect()
        assert sorted((r.station_name, r.charge_date, r.time_log_id) for r in got) == sorted(rows)
    sizes = collections.Counter(r.file_no for r in got)
    assert len(stored.inputFiles()) == len(sizes) and 50 <= len(sizes) <= 100
    assert max(sizes.values()) <= 3 * len(got) / len(sizes)
    assert _reach(got, "station_name") <= 0.25 and _reach(got, "charge_date") <= 0.25


def test_clustered_files_are_sorted_and_written_in_small_shares(spark, tmp_path):
    # Each task of the last step writes one file, and no earlier step gathers a whole range of names in one task.
    rows = spark.range(20_000).selectExpr("concat('s', id % 97) station_name", "date_add(date'2024-01-01', cast(id % 89 as int)) charge_date", "id time_log_id")
    shares = []
    replace = layout.replace_table

    def counted(df, *args):
        shares.append([r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()])
        replace(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "replace_table", counted)
        layout.write_clustered(rows, str(tmp_path / "fact"))
    assert all(max(tasks) < 20_000 / 32 for tasks in shares), [max(tasks) for tasks in shares]


def test_clustered_fact_holds_the_charge_fact(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        got = [tuple(r)[:4] for r in warehouse.clustered_charge_fact(spark, d).collect()]
        assert_same_bag(got, [tuple(r)[:4] for r in warehouse.fact_times(spark, d).collect()])


def test_history_takes_only_missing_days_from_workbooks(spark, data_dir, odd_dir):
    for d in (data_dir, odd_dir):
        inp = load_inputs(spark, d)
        daily = [(r, 0) for r in inp.daily.collect()]
        known = {r.charge_date for r, _ in daily}
        added = [(r, 1) for r in files.ingest_usage_workbooks(spark, d).collect() if r.charge_date is not None and r.charge_date not in known]
        gu = {r.station_name: r.gu for r in warehouse.dim_stations(spark, d).collect() if r.station_name is not None and r.gu is not None}
        expected = collections.defaultdict(lambda: [0.0, 0, 0])
        for r, backfilled in daily + added:
            if r.station_name in gu and r.charger_type is not None and r.charge_date is not None:
                total = expected[r.charge_date.replace(day=1), gu[r.station_name], r.charger_type]
                total[0] += r.energy_kwh or 0
                total[1] += 1
                total[2] += backfilled
        got = [tuple(r) for r in files.backfill_daily_history(spark, d).collect()]
        assert added and any(r[5] for r in got)
        assert_same_bag(got, [(*key, *total) for key, total in expected.items()])
