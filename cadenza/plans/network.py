"""Networks in the store data: the reporting tree and artists linked by shared baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.graph import ancestors, connected_components
from cadenza.operators.lines import catalog, unique_lines
from cadenza.operators.pairs import pair_frequencies
from cadenza.sources.store import Store


def employee_hierarchy_levels(spark: SparkSession, path: str) -> DataFrame:
    """Each employee's depth in the reporting tree, top manager and reports below.

    ``reports_to`` links that name no employee end the chain.  When the chain
    above an employee loops, its level and top manager are null.
    """
    employees = Store(spark, path).employees.select("employee_id", "reports_to")
    ids = employees.select("employee_id").distinct()
    parents = (employees.join(ids.withColumnRenamed("employee_id", "reports_to"), "reports_to")
               .select(F.col("employee_id").alias("child"), F.col("reports_to").alias("parent")))
    paths = ancestors(parents)
    in_cycle = paths.where(F.col("node") == F.col("ancestor")).select(F.col("node").alias("ancestor")).distinct()
    looping = (paths.join(in_cycle, "ancestor", "left_semi").select("node")
               .unionByName(in_cycle.select(F.col("ancestor").alias("node"))).distinct()
               .withColumn("loops", F.lit(True)))
    upward = (paths.groupBy("node")
              .agg(F.count("*").alias("managers"),
                   F.max(F.struct("depth", "ancestor")).alias("top")))
    direct = (employees.where(F.col("reports_to").isNotNull()).groupBy(F.col("reports_to").alias("node"))
              .agg(F.count("*").alias("direct_reports")))
    below = (paths.where(F.col("node") != F.col("ancestor")).groupBy(F.col("ancestor").alias("node"))
             .agg(F.count("*").alias("all_reports")))
    joined = (ids.withColumnRenamed("employee_id", "node")
              .join(upward, "node", "left").join(looping, "node", "left")
              .join(direct, "node", "left").join(below, "node", "left"))
    ok = F.col("loops").isNull()
    return joined.select(
        F.col("node").alias("employee_id"),
        F.when(ok, (F.coalesce("managers", F.lit(0)) + 1).cast("int")).alias("level"),
        F.when(ok, F.coalesce(F.col("top.ancestor"), F.col("node"))).alias("top_manager_id"),
        F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        F.coalesce("all_reports", F.lit(0)).alias("all_reports"))


def artist_copurchase_components(spark: SparkSession, path: str, min_baskets: int = 2) -> DataFrame:
    """Groups of artists connected through being bought on at least ``min_baskets`` common invoices.

    Artists are told apart by id.  An artist on fewer than ``min_baskets``
    invoices cannot be linked, so such artists skip pairing and stay
    components of their own.
    """
    store = Store(spark, path)
    lines = unique_lines(store.invoice_lines).select("invoice_id", "track_id").distinct()
    baskets = lines.join(catalog(store, artist=True).select("track_id", "artist_id"), "track_id") \
        .select("invoice_id", "artist_id").distinct()
    support = baskets.groupBy("artist_id").agg(F.count("*").alias("support"))
    frequent = (baskets.join(support.where(F.col("support") >= min_baskets), "artist_id", "left_semi")
                .select("invoice_id", F.col("artist_id").alias("label"), F.lit(1).alias("n")))
    links = (pair_frequencies(frequent).where(F.col("baskets") >= min_baskets)
             .select(F.col("label_1").alias("src"), F.col("label_2").alias("dst")))
    components = connected_components(support.select(F.col("artist_id").alias("id")), links)
    sizes = components.groupBy("component").agg(F.count("*").alias("component_size"))
    return (components.join(sizes, "component")
            .select(F.col("id").alias("artist_id"), F.col("component").alias("component_id"), "component_size"))
