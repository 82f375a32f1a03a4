"""Iterative graph algorithms over edge DataFrames.

Both algorithms loop on the driver only to decide whether another round is
needed (one count per round); the rounds themselves are joins and grouped
aggregates.  Each round reads the previous round's result more than once,
so every round ends with ``checkpoint()``: it writes to the cluster's
``spark.checkpoint.dir`` and cuts the lineage, so plans stay one round deep
and a lost executor never forces the loop to recompute from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_base


def _cut(df: DataFrame) -> DataFrame:
    shared_base(df.sparkSession)
    return df.checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component: ``id, component``.

    ``vertices`` has column ``id`` of any sortable type; ``edges`` has ``src,
    dst`` (undirected).  Each round links the larger neighbours of every
    vertex, then its smaller ones, to the smallest vertex it knows, until only
    stars around the smallest ids are left.  That takes a number of rounds
    that grows with the logarithm of a component's size, even for long chains
    with ids in the worst order.  Rows of a vertex with many neighbours are
    never gathered: they are reduced to a minimum and joined.
    """
    links = _cut(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                 .where("u != v").distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = links.groupBy("u").agg(F.min("v").alias("m"))
        links = _cut(links.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionByName(nearest.withColumnRenamed("m", "v")).distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return vertices.join(links.withColumnRenamed("u", "id"), "id", "left").select("id", F.coalesce("v", "id").alias("component"))


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum, equal for equal sets of links."""
    row = links.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first()
    return row[0], row[1]


def ancestors(parent_edges: DataFrame) -> DataFrame:
    """Transitive closure of ``child, parent`` edges: ``node, ancestor, depth``.

    Path doubling: each round joins the known paths with themselves, so a
    chain of length L needs about log2(L) rounds.  Cycles end too, because
    the set of (node, ancestor) pairs is finite; ``depth`` is the shortest
    distance found.
    """
    paths = parent_edges.select(F.col("child").alias("node"), F.col("parent").alias("ancestor"),
                                F.lit(1).alias("depth")).distinct()
    paths = _cut(paths)
    size = paths.count()
    while True:
        longer = (paths.alias("a").join(paths.alias("b"), F.col("a.ancestor") == F.col("b.node"))
                  .select(F.col("a.node").alias("node"), F.col("b.ancestor").alias("ancestor"),
                          (F.col("a.depth") + F.col("b.depth")).alias("depth")))
        paths = _cut(paths.unionByName(longer).groupBy("node", "ancestor").agg(F.min("depth").alias("depth")))
        new_size = paths.count()
        if new_size == size:
            return paths
        size = new_size
