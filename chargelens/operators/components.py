"""Connected components of an undirected graph, in a number of rounds that grows with the logarithm of its width.

Each round links every node's larger neighbours to its smallest neighbour
(large star), then each node and its smaller neighbours to the smallest of them
(small star).  Chains halve in length every round, and in the end every node
points at the smallest node of its component.  Rounds are written out and read
back, which cuts lineage and lets the joins split a node with many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table


def _stored(df: DataFrame, what: str) -> DataFrame:
    spark = df.sparkSession
    path = run_path(spark, what)
    replace_table(df, path)
    return read_published(spark, path)


def _linked_to_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (node, other) with ``low``, the smallest of the node and its others."""
    lowest = _stored(pairs.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low")), "lowest_neighbours")
    return pairs.join(lowest, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one type, the ends of each link in any order.  Repeated links and links of a node to
    itself are fine; a link with a NULL end is ignored.  A node whose only links lead to itself is not returned.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(f"`{a}` is not null and `{b}` is not null and node != other")
    links = _stored(links.distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _linked_to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).where("node != other").distinct()
        small = _linked_to_smallest(_stored(large, "links"))
        links = _stored(
            small.select("node", F.col("low").alias("other")).union(small.select("other", "low")).where("node != other").distinct(), "links"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
