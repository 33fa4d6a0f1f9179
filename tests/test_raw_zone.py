"""Raw extract parsing against a plain character scanner, and the incremental jobs' guarantees."""

import datetime
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargelens.functions.text import split_outside_parens
from chargelens.plans import raw_zone
from chargelens.plans.warehouse import load_warehouse


def scan_split(line: str) -> list[str]:
    """Plain scanner for the split rule: split at commas, except a comma after a '(' that has a later ')'
    and before the first such ')'."""
    fields, cur, i, n = [], [], 0, len(line)
    while i < n:
        ch = line[i]
        if ch == "(":
            close = line.find(")", i + 1)
            if close != -1:
                cur.append(line[i:close + 1])
                i = close + 1
                continue
        if ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def test_split_examples(spark):
    lines = ["a(b,c),d", "a(b,c", "a(b(c),d),e", ",,", "x(1,2),y(3,4),z", "((a,b),c"]
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    got = [r[0] for r in df.select(split_outside_parens("v")).collect()]
    assert got == [scan_split(s) for s in lines]
    assert [len(g) for g in got[:3]] == [2, 2, 3]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab,() ", max_size=12), min_size=1, max_size=40))
def test_split_matches_scanner(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "v string")
    got = [r[0] for r in df.select(split_outside_parens("v")).collect()]
    assert got == [scan_split(s) for s in lines]


DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _num(s):
    if s is None or s == "\\N" or not DEC.match(s):
        return None
    return float(s)


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_parse_station_lines_latest_snapshot(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{data_dir}/raw_lines.parquet")
    raw = raw[raw.source_file.str.startswith("raw/ev_charging_stations/")]
    latest = raw.source_file.str.extract(r"extract_date=([\d-]+)")[0].max()
    raw = raw[raw.source_file.str.contains(f"extract_date={latest}") & (raw.value != "")]
    expected = {}
    for r in raw.itertuples():
        f = scan_split(r.value) + [None] * 9
        s = [None if x == "\\N" else x for x in f[:9]]
        nums = [_num(x) for x in f[2:9]]
        counts = [None if v is None else int(v) if abs(v) < 2**31 else None for v in nums[3:]]
        expected[(r.source_file, r.line_no)] = (s[0], s[1], *nums[:3], *counts)
    got = {(r.source_file, r.line_no): tuple(r)[2:] for r in raw_zone.parse_station_lines(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k] == expected[k], k


def test_parse_log_lines_timestamps(spark, data_dir):
    rows = raw_zone.parse_raw_log_lines(spark, data_dir).collect()
    assert rows and all(r.source_file.startswith("raw/ev_charging_times/") for r in rows)
    assert any(r.start_time is not None for r in rows)
    raw = pd.read_parquet(f"{data_dir}/raw_lines.parquet")
    raw = raw[raw.source_file.str.startswith("raw/ev_charging_times/") & (raw.value != "")]
    assert len(rows) == len(raw)


def test_build_warehouse_from_raw_is_repeatable(spark, odd_dir):
    first = {r.table_name: r.row_count for r in raw_zone.build_warehouse_from_raw(spark, odd_dir).collect()}
    base = raw_zone.session.output_path(spark, odd_dir, "warehouse_from_raw")
    snap1 = {t: sorted(map(tuple, df.collect()), key=repr) for t, df in load_warehouse(spark, base).tables().items()}
    second = {r.table_name: r.row_count for r in raw_zone.build_warehouse_from_raw(spark, odd_dir).collect()}
    snap2 = {t: sorted(map(tuple, df.collect()), key=repr) for t, df in load_warehouse(spark, base).tables().items()}
    assert first == second
    assert snap1 == snap2
    assert set(first) == {"dim_stations", "dim_charger_type", "dim_date", "dim_time", "fact_sessions", "fact_times"}
    ids = load_warehouse(spark, base).fact_times.select("time_log_id")
    assert ids.count() == ids.distinct().count()


def test_refresh_station_registry_against_replay(spark, odd_dir):
    got = {r.station_name: r for r in raw_zone.refresh_station_registry(spark, odd_dir).collect()}
    again = {r.station_name: r for r in raw_zone.refresh_station_registry(spark, odd_dir).collect()}
    assert got == again
    raw = raw_zone.read_raw_lines(spark, odd_dir)
    from chargelens.operators import cleaning, extracts

    lines = cleaning.raw_folder_lines(raw, "charge_stations")
    dates = sorted({r.extract_date for r in lines.select("extract_date").collect()})
    state = {}
    for d in dates:
        snap = extracts.dedupe_snapshot_by_date(
            cleaning.parse_station_lines(lines.where(F.col("extract_date") == F.lit(d)), keep=("extract_date",))).drop("extract_date")
        rows = {r.station_name: tuple(r) for r in snap.collect()}
        for name in list(state):
            if name not in rows:
                state[name] = (*state[name][:10], state[name][10], False)
        for name, vals in rows.items():
            first = state[name][9] if name in state else d
            state[name] = (*vals, first, d, True)
    assert {k: tuple(v) for k, v in got.items()} == state


def test_append_usage_extracts_loads_each_folder_once(spark, odd_dir):
    first = sorted(map(tuple, raw_zone.append_usage_extracts(spark, odd_dir).collect()))
    second = sorted(map(tuple, raw_zone.append_usage_extracts(spark, odd_dir).collect()))
    assert first == second
    raw = pd.read_parquet(f"{odd_dir}/raw_lines.parquet")
    for table, folder in [("daily_charges_raw", "ev_charging_sessions"), ("charge_logs_raw", "ev_charging_times")]:
        part = raw[raw.source_file.str.startswith(f"raw/{folder}/")]
        per = part.groupby(part.source_file.str.extract(r"extract_date=([\d-]+)")[0]).size()
        got = {str(r[1]): r for r in first if r[0] == table}
        assert set(got) == set(per.index)
        for d, n in per.items():
            assert got[d][2] == n and got[d][3] + got[d][4] == n
        loaded = spark.read.parquet(raw_zone.state_path(spark, odd_dir, table)).count()
        assert loaded == sum(r[3] for r in got.values())


def _raw_subset(src_dir, dest, keep):
    raw = pd.read_parquet(f"{src_dir}/raw_lines.parquet")
    raw[raw.source_file.map(keep)].to_parquet(dest / "raw_lines.parquet")


@pytest.mark.parametrize("first_date", [datetime.date(2024, 7, 1), datetime.date(2024, 8, 1)])
def test_registry_snapshots_one_by_one_equal_all_at_once(spark, odd_dir, tmp_path, first_date):
    first_only = tmp_path / "stepwise"
    first_only.mkdir()
    _raw_subset(odd_dir, first_only, lambda f: f"extract_date={first_date}" in f)
    step1 = raw_zone.refresh_station_registry(spark, str(first_only)).collect()
    assert step1 and all(r.last_extract == first_date for r in step1)
    # The other snapshot, newer or older, arrives later at the same location.
    _raw_subset(odd_dir, first_only, lambda f: True)
    stepwise = sorted(map(tuple, raw_zone.refresh_station_registry(spark, str(first_only)).collect()), key=repr)
    at_once_dir = tmp_path / "at_once"
    at_once_dir.mkdir()
    _raw_subset(odd_dir, at_once_dir, lambda f: True)
    at_once = sorted(map(tuple, raw_zone.refresh_station_registry(spark, str(at_once_dir)).collect()), key=repr)
    assert stepwise == at_once


def test_unrecorded_folder_is_redone_without_duplicates(spark, odd_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    _raw_subset(odd_dir, src, lambda f: True)
    from chargelens.operators import cleaning, extracts

    # Simulate a stop after rows of one folder were written but before it was recorded.
    raw = raw_zone.read_raw_lines(spark, str(src))
    lines = cleaning.raw_folder_lines(raw, "daily_charges")
    first = sorted({r.extract_date for r in lines.select("extract_date").distinct().collect()})[0]
    partial = extracts.validate_usage_lines(lines.where(F.col("extract_date") == F.lit(first)), "daily_charges")
    good = partial.where("reason IS NULL").select("charge_date", "station_name", "charger_type", "energy_kwh",
                                                  "source_file", "line_no", "extract_date")
    target = raw_zone.state_path(spark, str(src), "daily_charges_raw")
    good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_date").parquet(target)

    summary = raw_zone.append_usage_extracts(spark, str(src)).collect()
    loaded = spark.read.parquet(target)
    expected = sum(r.loaded for r in summary if r.table_name == "daily_charges_raw")
    assert loaded.count() == expected
    assert loaded.select("source_file", "line_no").distinct().count() == expected


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_extract_lateness_profile_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{d}/raw_lines.parquet")
    counts = {}
    for r in raw.itertuples():
        m = re.search(r"^raw/(ev_charging_sessions|ev_charging_times)/extract_date=(\d{4}-\d{2}-\d{2})/", r.source_file)
        if not m or r.value == "":
            continue
        extract = datetime.date.fromisoformat(m.group(2))
        f = scan_split(r.value) + [None] * 4
        if m.group(1) == "ev_charging_sessions":
            table, text = "daily_charges", f[0]
            ok = text is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2}", text)
        else:
            table, text = "charge_logs", f[1]
            ok = text is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?", text)
        if not ok:
            continue
        try:
            day = datetime.date.fromisoformat(text[:10])
        except ValueError:
            continue
        key = (table, (extract - day).days)
        counts[key] = counts.get(key, 0) + 1
    got = {(r.table_name, r.lag_days): r.lines for r in raw_zone.extract_lateness_profile(spark, d).collect()}
    assert got == counts
    for r in raw_zone.extract_lateness_profile(spark, d).collect():
        assert 0 < r.share <= r.cumulative_share <= 1.0 + 1e-12


def _py_date(text):
    if text is None or text == "\\N" or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def _py_timestamp(text):
    if text is None or text == "\\N" or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?", text):
        return None
    try:
        return datetime.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_build_warehouse_from_raw_sizes_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{d}/raw_lines.parquet")
    raw = raw[raw.value != ""]
    folder = raw.source_file.str.extract(r"^raw/([^/]+)/extract_date=([\d-]+)/")
    raw = raw.assign(folder=folder[0], extract=folder[1])
    latest = raw[raw.folder == "ev_charging_stations"].extract.max()

    def field(parts, i):
        v = parts[i] if i < len(parts) else None
        return None if v == "\\N" else v

    names = {field(scan_split(v), 0) for v in raw[(raw.folder == "ev_charging_stations") & (raw.extract == latest)].value}
    registered = {n for n in names if n is not None}
    daily = [(_py_date(field(p, 0)), field(p, 1), field(p, 2))
             for p in map(scan_split, raw[raw.folder == "ev_charging_sessions"].value)]
    logs = [(field(p, 0), _py_timestamp(p[1] if len(p) > 1 else None))
            for p in map(scan_split, raw[raw.folder == "ev_charging_times"].value)]
    dates = {dt for dt, _, _ in daily if dt is not None}
    expected = {
        "dim_stations": len(names),
        "dim_charger_type": len({t for _, _, t in daily}),
        "dim_date": len({dt for dt, _, _ in daily}),
        "dim_time": len({s.hour for _, s in logs if s is not None}),
        "fact_sessions": len({(n, t, dt) for dt, n, t in daily if n in registered and t is not None and dt is not None}),
        "fact_times": sum(1 for n, s in logs if n in registered and s is not None and s.date() in dates),
    }
    got = {r.table_name: r.row_count for r in raw_zone.build_warehouse_from_raw(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_registry_change_log_against_snapshot_diff(spark, request, which):
    from chargelens.operators import cleaning, extracts

    d = request.getfixturevalue(which)
    lines = cleaning.raw_folder_lines(raw_zone.read_raw_lines(spark, d), "charge_stations")
    dates = sorted({r.extract_date for r in lines.select("extract_date").distinct().collect()})
    snaps = []
    for day in dates:
        snap = extracts.dedupe_snapshot_by_date(
            cleaning.parse_station_lines(lines.where(F.col("extract_date") == F.lit(day)), keep=("extract_date",))).drop("extract_date")
        snaps.append((day, {r.station_name: tuple(r) for r in snap.collect()}))
    cols = ["address", "latitude", "longitude", "capacity_kw", "total_chargers", "slow_chargers", "fast_chargers",
            "outlet_chargers"]
    expected = set()
    prev = {}
    for day, rows in snaps:
        for name, vals in rows.items():
            if name not in prev:
                expected.add((name, day, "added", ()))
            else:
                diff = tuple(c for i, c in enumerate(cols) if vals[i + 1] != prev[name][i + 1])
                if diff:
                    expected.add((name, day, "updated", diff))
        for name in prev:
            if name not in rows:
                expected.add((name, day, "removed", ()))
        prev = rows
    got = {(r.station_name, r.extract_date, r.change, tuple(r.changed_columns))
           for r in raw_zone.registry_change_log(spark, d).collect()}
    assert got == expected
