"""Laying out a fact table so that lookups by station or by date read few of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

SIDE = 8
PIECES = 32


def write_clustered(fact: DataFrame, path: str, side: int = SIDE) -> DataFrame:
    """Replace the table at ``path`` by ``fact`` in ``side * side`` files of similar size; return it with ``file_no``.

    The rows are divided into ``side`` ranges of station names, and each of these into ``side`` ranges of dates.  A
    lookup of one station or one date then finds its rows in about one file of ``side``.  Busy stations and
    days are divided as well: rows of one day are spread by a fixed place within it.  A range of names is sorted in
    ``PIECES`` tasks, and each file is written by a task of its own.  Raise ``side`` with the size of the fact.  ``fact`` needs station_name, charge_date and time_log_id.
    """
    spark = fact.sparkSession
    within_day = F.pmod(F.xxhash64("time_log_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    placed = fact.withColumn("__place", F.unix_date("charge_date") + within_day)
    piece = F.least(F.spark_partition_id(), F.lit(side * PIECES - 1))
    ranged = placed.repartitionByRange(side * PIECES, "station_name", "__place").withColumn("__names", F.floor(piece / PIECES).cast("int"))
    replace_table(ranged, staged := run_path(spark, "name_ranges"))
    ranged = read_published(spark, staged)
    shares = [i / side for i in range(1, side)]
    cuts = ranged.groupBy("__names").agg(F.percentile_approx("__place", shares, 10_000).alias("__cuts"))  # one row a name range
    dates = F.size(F.filter("__cuts", lambda cut: cut < F.col("__place")))
    filed = ranged.join(F.broadcast(cuts), "__names").withColumn("file_no", F.col("__names") * side + dates).drop("__names", "__cuts", "__place")
    replace_table(filed.repartitionById(side * side, F.col("file_no")).sortWithinPartitions("file_no", "station_name", "charge_date"), path, ["file_no"])
    return read_published(spark, path).withColumn("file_no", F.col("file_no").cast("bigint"))
