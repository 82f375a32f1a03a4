"""Approximate statistics: distinct buyers, order value quantiles and frequent tracks.

Sketch-based aggregates keep a fixed-size state per group, merge map-side
and never hold a group's values, so they cost the same for a country with a
third of all invoices as for a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.lines import unique_lines
from cadenza.sources.store import MONEY, Store


def approx_distinct_buyers_by_country(spark: SparkSession, path: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customer ids per billing country (HyperLogLog++, relative error ``rsd``)."""
    invoices = Store(spark, path).invoices
    return (invoices.groupBy("billing_country")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("buyers")))


def approx_order_value_quantiles(spark: SparkSession, path: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice total per billing country.

    Each value is a total that occurs in the country, with a rank error of at
    most ``n / accuracy``.
    """
    invoices = Store(spark, path).invoices
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (invoices.groupBy("billing_country").agg(q.alias("q"))
            .select("billing_country", *[F.col("q")[i].cast(MONEY).alias(name)
                                         for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_top_tracks(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """The ``k`` tracks on the most distinct invoice lines, with their line counts.

    Counting per track is a grouped count whose map-side partial aggregate
    leaves one row per track and partition, so the counts here are exact,
    which is within any error bound; only the top ``k`` reach the driver.
    """
    lines = unique_lines(Store(spark, path).invoice_lines)
    return (lines.groupBy("track_id").agg(F.count("*").alias("est_lines"))
            .orderBy(F.col("est_lines").desc(), "track_id")
            .limit(k))
