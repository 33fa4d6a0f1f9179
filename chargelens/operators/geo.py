"""Nearest neighbours, coverage gaps, proximity groups and location clusters of stations.

Distances are great-circle distances on a sphere of the mean Earth radius.
No job compares all pairs: points are bucketed in grids over their
unit-sphere coordinates (x, y, z), where the straight-line (chord) distance
grows with the great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens import session
from chargelens.functions.geo import chord_for_km, haversine_km, unit_vector, valid_location
from chargelens.operators.components import connected_components
from chargelens.operators.nearest import nearest_points
from chargelens.sources.parquet_tables import read_published, replace_table

STORE_EVERY = 20


def located_stations(dim_stations: DataFrame) -> DataFrame:
    """Stations with usable coordinates (non-NULL, latitude in range, not (0, 0))."""
    return dim_stations.where(valid_location("latitude", "longitude")).select("station_name", "latitude", "longitude")


def _points(stations: DataFrame) -> DataFrame:
    """Distinct coordinates with their station count and smallest name."""
    u = unit_vector("latitude", "longitude")
    return stations.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.min("station_name").alias("first_name")
    ).select("latitude", "longitude", "n", "first_name", *[c.alias(k) for k, c in u.items()])


def _cells(df: DataFrame, size: float, prefix: str = "c") -> DataFrame:
    return df.select(
        "*",
        *[F.floor(F.col(k) / F.lit(size)).cast("bigint").alias(f"{prefix}{k[-1]}") for k in ("ux", "uy", "uz")],
    )


def _same_point_neighbours(stations: DataFrame) -> DataFrame:
    """For stations sharing coordinates with another: the smallest other name there, at distance 0."""
    per_point = stations.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"), F.min("station_name").alias("m1")
    ).where(F.col("n") >= 2)
    joined = stations.join(per_point, ["latitude", "longitude"])
    # A station without a name can share the point; it is a neighbour too, and sorts after the named ones.
    second = (
        joined.where(~F.col("station_name").eqNullSafe(F.col("m1")))
        .groupBy("latitude", "longitude")
        .agg(F.min("station_name").alias("m2"))
    )
    return joined.join(second, ["latitude", "longitude"]).select(
        "station_name",
        F.when(F.col("station_name").eqNullSafe(F.col("m1")), F.col("m2")).otherwise(F.col("m1")).alias("nearest_name"),
        F.lit(0.0).alias("distance_km"),
    )


def nearest_station(spark: SparkSession, dim_stations: DataFrame) -> DataFrame:
    """Each located station's nearest other station (ties to the smaller name) and the distance.

    Stations at identical coordinates answer each other at distance 0; the rest search the distinct coordinates.
    """
    stations = located_stations(dim_stations)
    points = _points(stations)
    alone = points.where(F.col("n") == 1).select("latitude", "longitude")
    found = nearest_points(spark, alone, points.select("latitude", "longitude", "first_name"), others_only=True)
    far = stations.join(found, ["latitude", "longitude"]).select("station_name", "nearest_name", "distance_km")
    return far.unionByName(_same_point_neighbours(stations))


def coverage_gaps(spark: SparkSession, dim_stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations to equip with fast chargers next, each the farthest from any fast charger at its turn.

    A chosen station counts as equipped from then on; ties go to the smaller
    name.  Distances to the present fast chargers are searched once.  Each step
    then reads the stored distances, shortened by the stations chosen so far.
    There are fewer rows when candidates run out, and none without any fast
    charger to begin with.
    """
    stations = dim_stations.where(F.col("station_name").isNotNull() & F.col("fast_chargers").isNotNull() & valid_location("latitude", "longitude"))
    equipped = F.col("fast_chargers") > 0
    served = stations.where(equipped).groupBy("latitude", "longitude").agg(F.min("station_name").alias("first_name"))
    candidates = stations.where(~equipped).select("station_name", "latitude", "longitude")
    found = nearest_points(spark, candidates.select("latitude", "longitude").distinct(), served, others_only=False)
    gaps = candidates.join(found, ["latitude", "longitude"]).select("station_name", "latitude", "longitude", F.col("distance_km").alias("gap_km"))
    chosen = []
    for step in range(k):
        if step % STORE_EVERY == 0:
            replace_table(gaps, path := session.run_path(spark, "coverage_gaps"))
            gaps = read_published(spark, path)
        farthest = F.min(F.struct((-F.col("gap_km")).alias("order"), "station_name", "latitude", "longitude", "gap_km"))
        best = gaps.agg(farthest.alias("best")).first().best
        if best is None:
            break
        chosen.append((step + 1, best.station_name, best.latitude, best.longitude, best.gap_km))
        to_chosen = haversine_km("latitude", "longitude", F.lit(best.latitude), F.lit(best.longitude))
        gaps = gaps.where(F.col("station_name") != best.station_name).withColumn("gap_km", F.least("gap_km", to_chosen))
    return spark.createDataFrame(chosen, "step int, station_name string, latitude double, longitude double, gap_km double")


def _box_distances(prefix_a: str, prefix_b: str):
    """Smallest and largest chord between two axis-aligned boxes of unit-sphere coordinates."""
    gaps, spans = [], []
    for axis in ("x", "y", "z"):
        lo_a, hi_a = F.col(f"{prefix_a}lo{axis}"), F.col(f"{prefix_a}hi{axis}")
        lo_b, hi_b = F.col(f"{prefix_b}lo{axis}"), F.col(f"{prefix_b}hi{axis}")
        gaps.append(F.pow(F.greatest(F.lit(0.0), lo_a - hi_b, lo_b - hi_a), 2))
        spans.append(F.pow(F.greatest(hi_a - lo_b, hi_b - lo_a), 2))
    return F.sqrt(gaps[0] + gaps[1] + gaps[2]), F.sqrt(spans[0] + spans[1] + spans[2])


# Relative margin around the link distance inside which box tests defer to exact point distances.
BOX_MARGIN = 1e-9


def colocated_station_groups(spark: SparkSession, dim_stations: DataFrame, within_km: float = 0.05) -> DataFrame:
    """Stations linked, directly or through a chain, by distances of at most ``within_km``.

    Stations at identical coordinates form one point.  Points in a grid cell
    whose diagonal is under ``within_km`` are all linked, so a cell is one
    node.  Two nearby cells are linked outright when the farthest points of
    their bounding boxes are within the distance, left apart when the
    nearest are beyond it, and only the remaining uncertain cell pairs
    compare their points; a tight crowd of distinct coordinates therefore
    costs no point pairs.  Components come from minimum-label propagation
    over the cell links until no label changes, each round written out to
    keep the lineage short.
    """
    stations = located_stations(dim_stations)
    points = _points(stations)
    limit = chord_for_km(within_km)
    cell_size = limit / math.sqrt(3.0) * 0.999
    base = session.run_path(spark, "colocated")
    nodes = _cells(points, cell_size).withColumn("node", F.concat_ws(":", "cx", "cy", "cz"))
    replace_table(nodes, f"{base}/nodes")
    nodes = read_published(spark, f"{base}/nodes")

    boxes = nodes.groupBy("node", "cx", "cy", "cz").agg(
        *[F.min(f"u{a}").alias(f"lo{a}") for a in ("x", "y", "z")],
        *[F.max(f"u{a}").alias(f"hi{a}") for a in ("x", "y", "z")],
    )
    reach = int(math.ceil(limit / cell_size))
    offsets = [(a, b, c) for a in range(-reach, reach + 1) for b in range(-reach, reach + 1) for c in range(-reach, reach + 1)
               if (a, b, c) > (0, 0, 0)]
    off = F.explode(F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in offsets])).alias("off")
    near = boxes.select(
        F.col("node").alias("a"), *[F.col(f"{k}{a}").alias(f"a_{k}{a}") for k in ("lo", "hi") for a in ("x", "y", "z")],
        off, "cx", "cy", "cz",
    ).select(
        "*", (F.col("cx") + F.col("off")[0]).alias("tx"), (F.col("cy") + F.col("off")[1]).alias("ty"),
        (F.col("cz") + F.col("off")[2]).alias("tz"),
    ).drop("off", "cx", "cy", "cz")
    other = boxes.select(
        F.col("node").alias("b"), *[F.col(f"{k}{a}").alias(f"b_{k}{a}") for k in ("lo", "hi") for a in ("x", "y", "z")],
        F.col("cx").alias("tx"), F.col("cy").alias("ty"), F.col("cz").alias("tz"),
    )
    lo_d, hi_d = _box_distances("a_", "b_")
    cell_pairs = near.join(other, ["tx", "ty", "tz"]).select("a", "b", lo_d.alias("lo_d"), hi_d.alias("hi_d")).where(
        F.col("lo_d") <= F.lit(limit * (1 + BOX_MARGIN))
    )
    replace_table(cell_pairs, f"{base}/cell_pairs")
    cell_pairs = read_published(spark, f"{base}/cell_pairs")
    certain = cell_pairs.where(F.col("hi_d") <= F.lit(limit * (1 - BOX_MARGIN))).select("a", "b")
    uncertain = cell_pairs.where(F.col("hi_d") > F.lit(limit * (1 - BOX_MARGIN))).select("a", "b")
    pa = nodes.select(F.col("node").alias("a"), F.col("latitude").alias("alat"), F.col("longitude").alias("alon"))
    pb = nodes.select(F.col("node").alias("b"), "latitude", "longitude")
    checked = (
        uncertain.join(pa, "a").join(pb, "b")
        .where(haversine_km("alat", "alon", "latitude", "longitude") <= F.lit(within_km))
        .select("a", "b")
        .distinct()
    )
    links = certain.unionByName(checked)
    joined = connected_components(links.select("a", "b"))
    labels = nodes.select("node").distinct().join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("label"))

    member = stations.join(nodes.select("latitude", "longitude", "node"), ["latitude", "longitude"]).join(
        labels, "node"
    )
    groups = member.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"), F.min("station_name").alias("group_name"))
    return member.join(groups.where(F.col("group_size") >= 2), "label").select(
        "station_name", "group_name", "group_size"
    )


def station_location_clusters(spark: SparkSession, dim_stations: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """k service areas from k-means (k-means|| initialisation) on unit-sphere coordinates.

    Each located station gets its cluster, the cluster's centre as latitude
    and longitude, and its great-circle distance to that centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    stations = located_stations(dim_stations)
    u = unit_vector("latitude", "longitude")
    pts = stations.select("*", *[c.alias(n) for n, c in u.items()])
    feats = VectorAssembler(inputCols=["ux", "uy", "uz"], outputCol="features").transform(pts)
    n = feats.limit(k).count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats)
    # k centres, taken from the fitted model.
    centres = spark.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())], "cluster int, x double, y double, z double"
    )
    centre_ll = centres.select(
        "cluster",
        F.degrees(F.atan2("z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2))).alias("centre_latitude"),
        F.degrees(F.atan2("y", "x")).alias("centre_longitude"),
    )
    out = assigned.select("station_name", "latitude", "longitude", F.col("cluster").cast("int").alias("cluster")).join(
        F.broadcast(centre_ll), "cluster"
    )
    return out.select(
        "station_name", "latitude", "longitude", "cluster", "centre_latitude", "centre_longitude",
        haversine_km("latitude", "longitude", "centre_latitude", "centre_longitude").alias("distance_to_centre_km"),
    )

