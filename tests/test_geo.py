"""Location jobs against brute force over all pairs of the (small) test registry."""

import math

import pytest

from chargelens.operators import warehouse as wh_ops
from chargelens.plans import geo
from chargelens.sources.tables import read_table

R = 6371.0088


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def located(spark, d):
    rows = wh_ops.dim_stations(read_table(spark, d, "charge_stations")).collect()
    return [(r.station_name, (r.latitude, r.longitude)) for r in rows
            if r.latitude is not None and r.longitude is not None and -90 <= r.latitude <= 90
            and not (r.latitude == 0 and r.longitude == 0)]


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_nearest_station_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    pts = located(spark, d)
    expected = {}
    for name, p in pts:
        others = sorted((hav(p, q), other) for other, q in pts if other != name)
        if others:
            best = others[0][0]
            expected[name] = (min(o for dist, o in others if dist == best), best)
    got = {r.station_name: (r.nearest_name, r.distance_km) for r in geo.nearest_station(spark, d).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0], k
        assert math.isclose(got[k][1], expected[k][1], abs_tol=1e-9)


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_colocated_groups_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    pts = located(spark, d)
    parent = {n: n for n, _ in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, p) in enumerate(pts):
        for b, q in pts[i + 1:]:
            if hav(p, q) <= 0.05:
                parent[find(a)] = find(b)
    comps = {}
    for n, _ in pts:
        comps.setdefault(find(n), []).append(n)
    expected = {n: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for n in c}
    got = {r.station_name: (r.group_name, r.group_size) for r in geo.colocated_station_groups(spark, d).collect()}
    assert got == expected


def test_location_clusters_cover_located_stations(spark, data_dir):
    out = geo.station_location_clusters(spark, data_dir, k=4).collect()
    names = {n for n, _ in located(spark, data_dir)}
    assert {r.station_name for r in out} == names
    assert {r.cluster for r in out} <= set(range(4))
    centres = {}
    for r in out:
        centres[r.cluster] = (r.centre_latitude, r.centre_longitude)
    for r in out:
        # each station is at least as close to its own centre as to any other centre
        own = hav((r.latitude, r.longitude), centres[r.cluster])
        assert math.isclose(r.distance_to_centre_km, own, rel_tol=1e-9, abs_tol=1e-9)
        assert all(own <= hav((r.latitude, r.longitude), c) + 1e-6 for c in centres.values())


def test_colocated_groups_crowd_chain_and_edge_cases(spark):
    import random

    from chargelens.operators import geo as geo_ops

    rng = random.Random(3)
    rows = []
    # Made-up stations: a crowd jittered within a few metres, straddling grid cells.
    for i in range(60):
        rows.append((f"crowd-{i:02d}", 37.5 + rng.uniform(-3e-5, 3e-5), 127.0 + rng.uniform(-3e-5, 3e-5)))
    # A chain of stations 40 m apart: linked only through each other.
    for i in range(6):
        rows.append((f"chain-{i}", 37.6 + i * 0.00036, 127.1))
    rows += [("twin-a", 37.7, 127.2), ("twin-b", 37.7, 127.2), ("alone", 36.0, 128.0),
             ("no-lat", None, 127.0), ("zero", 0.0, 0.0), ("bad-lat", 95.0, 127.0)]
    dim = spark.createDataFrame(rows, "station_name string, latitude double, longitude double")
    pts = [(n, (la, lo)) for n, la, lo in rows
           if la is not None and lo is not None and -90 <= la <= 90 and not (la == 0 and lo == 0)]
    parent = {n: n for n, _ in pts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, p) in enumerate(pts):
        for b, q in pts[i + 1:]:
            if hav(p, q) <= 0.05:
                parent[find(a)] = find(b)
    comps = {}
    for n, _ in pts:
        comps.setdefault(find(n), []).append(n)
    expected = {n: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for n in c}
    got = {r.station_name: (r.group_name, r.group_size)
           for r in geo_ops.colocated_station_groups(spark, dim, 0.05).collect()}
    assert got == expected
    assert got["chain-5"] == ("chain-0", 6) and got["twin-b"] == ("twin-a", 2) and "alone" not in got


def test_named_station_beside_a_nameless_one(spark):
    rows = [("A", 37.5, 127.0), (None, 37.5, 127.0), ("B", 37.6, 127.0)]
    from chargelens.operators.geo import nearest_station

    dim = spark.createDataFrame(rows, "station_name string, latitude double, longitude double")
    got = {r.station_name: (r.nearest_name, round(r.distance_km, 3)) for r in nearest_station(spark, dim).collect()}
    assert got["A"] == (None, 0.0) and got[None] == ("A", 0.0) and got["B"][0] == "A"


def greedy_gaps(rows, k):
    """Chosen names and distances by a full search at every step."""
    usable = [(n, (la, lo), fast) for n, la, lo, fast in rows
              if None not in (n, la, lo, fast) and -90 <= la <= 90 and (la, lo) != (0, 0)]
    served = [p for _, p, fast in usable if fast > 0]
    left, out = {n: p for n, p, fast in usable if fast <= 0}, []
    while served and left and len(out) < k:
        gap, name = min((-min(hav(p, q) for q in served), n) for n, p in left.items())
        out.append((name, -gap))
        served.append(left.pop(name))
    return out


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_coverage_gaps_equal_a_full_search(spark, request, which):
    d = request.getfixturevalue(which)
    dim = wh_ops.dim_stations(read_table(spark, d, "charge_stations"))
    rows = [tuple(r) for r in dim.select("station_name", "latitude", "longitude", "fast_chargers").collect()]
    got = geo.coverage_gaps(spark, d).collect()
    want = greedy_gaps(rows, 10)
    assert [(r.step, r.station_name) for r in got] == [(i + 1, n) for i, (n, _) in enumerate(want)] and got
    assert all(math.isclose(r.gap_km, gap, abs_tol=1e-6) for r, (_, gap) in zip(got, want))


def test_coverage_gaps_run_out_and_need_a_fast_charger(spark, monkeypatch):
    from chargelens.operators import geo as geo_ops

    monkeypatch.setattr(geo_ops, "STORE_EVERY", 2)
    schema = "station_name string, latitude double, longitude double, fast_chargers int"
    # Made-up stations: twins, one beside a fast charger, the far side of the globe, unusable rows.
    rows = [("fast", 37.5, 127.0, 2), ("beside", 37.5, 127.0, 0), ("twin-b", 38.0, 127.0, 0), ("twin-a", 38.0, 127.0, 0),
            ("antipode", -37.5, -53.0, 0), ("pole", 90.0, 0.0, 0), ("null", None, 127.0, 0), ("zero", 0.0, 0.0, 0),
            ("unknown", 37.0, 127.0, None), (None, 36.0, 127.0, 0)]
    got = geo_ops.coverage_gaps(spark, spark.createDataFrame(rows, schema), 50).collect()
    assert [r.station_name for r in got] == ["antipode", "pole", "twin-a", "beside", "twin-b"]
    assert [r.station_name for r in got] == [n for n, _ in greedy_gaps(rows, 50)]
    assert geo_ops.coverage_gaps(spark, spark.createDataFrame(rows[1:], schema)).collect() == []


def test_nearest_station_beside_crowds(spark):
    import random

    from chargelens.operators.geo import nearest_station

    rng = random.Random(5)
    # Made-up stations: two crowds, stations far from both, one on each side of the date line.
    pts = {f"a{i:03d}": (37.5 + rng.gauss(0, 1e-3), 127 + rng.gauss(0, 1e-3)) for i in range(300)}
    pts |= {f"b{i:03d}": (35 + rng.uniform(0, 1e-5), 129 + rng.uniform(0, 1e-5)) for i in range(200)}
    pts |= {"far": (33.0, 126.0), "farther": (-33.0, -60.0), "west": (10.0, 179.9999), "east": (10.0, -179.9999)}
    dim = spark.createDataFrame([(n, *p) for n, p in pts.items()], "station_name string, latitude double, longitude double")
    got = {r.station_name: (r.nearest_name, r.distance_km) for r in nearest_station(spark, dim).collect()}
    assert got.keys() == pts.keys()
    for name, p in pts.items():
        km, other = min((hav(p, q), n) for n, q in pts.items() if n != name)
        assert math.isclose(got[name][1], km, abs_tol=1e-8) and math.isclose(hav(p, pts[got[name][0]]), km, abs_tol=1e-8)
    assert got["west"][0] == "east"
