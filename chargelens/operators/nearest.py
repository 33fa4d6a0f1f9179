"""Nearest-point search for many points at once, which never compares a crowd point by point.

Points lie in a tree of cubes over their unit-sphere coordinates, from ten
centimetres up to the whole globe, each four times as wide as the next finer
one.  Every cube knows how many points it holds and the box around them, so the
smallest and largest distance to any of them follow without reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargelens import session
from chargelens.functions.geo import chord_for_km, haversine_km, unit_vector
from chargelens.operators.registry import broadcast_if_small
from chargelens.sources.parquet_tables import read_published, replace_table

FINEST_KM = 0.0001
ROOT = 14  # 4 ** ROOT of the finest cubes side by side span the globe
CROWD = 32
BROADCAST_CUBES = 200_000
CUBE = ["level", "cx", "cy", "cz"]
AXES = ("x", "y", "z")
# Rounding of coordinates moves distances by less than this; box tests leave that much room.
ROUNDING = 1e-13


def _in_cubes(points: DataFrame) -> DataFrame:
    """Each point once per level, with the cube that holds it there."""
    u = unit_vector("latitude", "longitude")
    placed = points.select("*", *[c.alias(k) for k, c in u.items()]).select(
        "*", *[F.floor((F.col(f"u{a}") + 1) / F.lit(chord_for_km(FINEST_KM))).cast("bigint").alias(f"i{a}") for a in AXES])
    return placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(ROOT + 1))).alias("level")).select(
        "*", *[F.expr(f"shiftright(i{a}, 2 * level)").alias(f"c{a}") for a in AXES])


def _with_reach(rows: DataFrame) -> DataFrame:
    """Adds the smallest (``near``) and largest (``far``) chord from a point to what the cube beside it holds."""
    near = [F.greatest(F.lit(0.0), F.col(f"lo{a}") - F.col(f"u{a}"), F.col(f"u{a}") - F.col(f"hi{a}")) for a in AXES]
    far = [F.greatest(F.col(f"hi{a}") - F.col(f"u{a}"), F.col(f"u{a}") - F.col(f"lo{a}")) for a in AXES]
    length = [F.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2]) for d in (near, far)]
    return rows.select("*", length[0].alias("near"), length[1].alias("far"))


def nearest_points(spark: SparkSession, points: DataFrame, targets: DataFrame, others_only: bool) -> DataFrame:
    """For each of ``points``, the nearest of ``targets`` and the distance, ties going to the smaller name.

    Both hold distinct ``latitude`` and ``longitude``, ``targets`` also a
    ``first_name``.  With ``others_only``, ``points`` are among ``targets`` and
    the answer is another one than the point itself; a point with no target
    gets no row.

    The smallest cube that a point shares with a target bounds its distance, so
    the answer lies in the cubes around it one level up.  Those that hold many
    targets are replaced by their parts, and all that are farther than the
    bound are dropped, until only a few targets are left to compare.
    """
    base = session.run_path(spark, "nearest")
    replace_table(targets, f"{base}/targets")
    targets = _in_cubes(read_published(spark, f"{base}/targets"))
    replace_table(targets.groupBy(*CUBE).agg(
        F.count("*").alias("n"), *[F.min(f"u{a}").alias(f"lo{a}") for a in AXES], *[F.max(f"u{a}").alias(f"hi{a}") for a in AXES]
    ), f"{base}/cubes")
    cubes = broadcast_if_small(read_published(spark, f"{base}/cubes"), BROADCAST_CUBES)

    point = ["latitude", "longitude", *[f"u{a}" for a in AXES]]
    shared = _with_reach(_in_cubes(points).join(cubes, CUBE).where(F.col("n") > int(others_only)))
    start = shared.groupBy(*point, *[f"i{a}" for a in AXES]).agg(F.min(F.struct("level", "far")).alias("first"))
    steps = F.sequence(F.lit(-1), F.lit(1))
    around = start.select(*point, "ix", "iy", "iz", (F.col("first.level") + 1).alias("level"), F.col("first.far").alias("bound"))
    for a in AXES:
        around = around.select("*", F.explode(steps).alias(f"s{a}"))
    around = around.select(*point, "bound", "level", *[F.expr(f"shiftright(i{a}, 2 * level) + s{a}").alias(f"c{a}") for a in AXES])
    around = around.join(cubes, CUBE)

    parts = cubes.select(*CUBE[1:], *[c for c in cubes.columns if c not in CUBE], F.col("level").alias("part_level")).select(
        "*", (F.col("part_level") + 1).alias("level"), *[F.shiftright(f"c{a}", 2).alias(f"p{a}") for a in AXES])
    crowded = (F.col("n") > CROWD) & (F.col("level") > 0)
    for step in range(ROOT + 2):
        reach = _with_reach(around)
        if others_only:  # a cube with the point alone
            reach = reach.where((F.col("n") > 1) | (F.col("far") > 0))
        bound = F.least("bound", F.min("far").over(Window.partitionBy("latitude", "longitude")))
        reach = reach.withColumn("bound", bound).where(F.col("near") <= F.col("bound") * (1 + 1e-9) + ROUNDING)
        replace_table(reach.select(*point, "bound", *CUBE, "n"), f"{base}/step={step}")
        left = read_published(spark, f"{base}/step={step}")
        if left.where(crowded).isEmpty():
            break
        whole = left.where(~crowded).join(cubes.drop("n"), CUBE)
        divided = left.where(crowded).select(*point, "bound", "level", *[F.col(f"c{a}").alias(f"p{a}") for a in AXES]).join(
            parts, ["level", "px", "py", "pz"]).drop("level", "px", "py", "pz").withColumnRenamed("part_level", "level")
        around = whole.unionByName(divided)

    found = targets.select(*CUBE, F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"), "first_name")
    pairs = left.join(found, CUBE)
    if others_only:
        pairs = pairs.where((F.col("latitude") != F.col("to_latitude")) | (F.col("longitude") != F.col("to_longitude")))
    km = haversine_km("latitude", "longitude", "to_latitude", "to_longitude")
    return pairs.groupBy("latitude", "longitude").agg(F.min(F.struct(km.alias("km"), "first_name")).alias("best")).select(
        "latitude", "longitude", F.col("best.first_name").alias("nearest_name"), F.col("best.km").alias("distance_km"))
