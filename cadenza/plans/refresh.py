"""A stored customer summary that new invoices bring up to date in part."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import money
from cadenza.operators.customers import invoice_totals
from cadenza.session import default_table_path
from cadenza.sources.files import make_folder, path_exists
from cadenza.sources.published import stored
from cadenza.sources.store import Store

_SUMS = "order_count long, total_spent decimal(38,2), first_purchase timestamp_ntz, last_purchase timestamp_ntz"
_SCHEMA = f"customer_id long, {_SUMS}, invoice_id long, bucket int"


def _stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the table in ``folder``: summaries, and the invoices that they hold."""
    return spark.read.schema(_SCHEMA).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], _SCHEMA)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary: ``customer_id, order_count, total_spent, first_purchase, last_purchase``."""
    return _stored_rows(spark, folder).where(F.col("invoice_id").isNull()).drop("invoice_id", "bucket")


def refresh_summary(invoices: DataFrame, folder: str, buckets: int = 256) -> int:
    """Add ``invoices`` to the summary stored in ``folder``; return how many were new.

    Customers are spread over ``buckets`` partitions, and only those of the
    customers in new invoices are rewritten.  A partition also lists the ids of
    the invoices in its sums, and both are replaced together.  So invoices that
    come again change nothing, even after a refresh that broke off half way.
    ``buckets`` can't change for a table that exists.
    """
    spark = invoices.sparkSession
    known = _stored_rows(spark, folder)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    given = invoices.where(F.col("customer_id").isNotNull()).select("invoice_id", "customer_id", "invoice_date", "total", bucket.alias("bucket"))
    seen = known.where(F.col("invoice_id").isNotNull()).select("bucket", "invoice_id")
    new = stored(given.join(seen, ["bucket", "invoice_id"], "left_anti"), "new-invoices")
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if not touched:
        return 0
    rows = known.where(F.col("bucket").isin(touched))
    sums = invoice_totals(new).withColumn("total_spent", money(F.col("total_spent"))).unionByName(
        rows.where(F.col("invoice_id").isNull()).drop("invoice_id", "bucket"))
    sums = sums.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"), money(F.sum("total_spent")).alias("total_spent"),
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase")).withColumn("bucket", bucket)
    ids = rows.where(F.col("invoice_id").isNotNull()).select("invoice_id", "bucket").unionByName(new.select("invoice_id", "bucket"))
    # Stored first, as a partition can't be read while it is rewritten.
    table = stored(sums.unionByName(ids, allowMissingColumns=True), "refreshed-buckets")
    (table.repartition("bucket").sortWithinPartitions("bucket", "invoice_id", "customer_id").write.partitionBy("bucket")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder))
    return new.count()


def customer_summary_refresh(spark: SparkSession, path: str, since: str = "2025-12-01 00:00:00", folder: str | None = None) -> DataFrame:
    """Refresh the stored customer summary with the invoices recorded from ``since`` on; return the customers these changed.

    A summary that isn't there yet is first built from the invoices recorded
    before.  An old sale that was recorded late is new and may change a
    customer's first purchase.  ``folder`` defaults to one for this store below
    the shared folder.
    """
    invoices = Store(spark, path).invoices
    target = folder or default_table_path(spark, f"summary-{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:12]}")
    recent = F.col("recorded_at") >= F.lit(since).cast("timestamp_ntz")
    if not path_exists(spark, f"{target}/_built"):
        refresh_summary(invoices.where(~recent), target)
        make_folder(spark, f"{target}/_built")
    refresh_summary(invoices.where(recent), target)
    changed = invoices.where(recent & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("new_orders"), money(F.sum("total")).alias("new_spend"))
    return changed.join(read_summary(spark, target), "customer_id")


CUSTOMER_SUMMARY_REFRESH_SQL = """
SELECT customer_id, COUNT(*) FILTER (WHERE recorded_at >= TIMESTAMP '2025-12-01') AS new_orders,
       CAST(SUM(total) FILTER (WHERE recorded_at >= TIMESTAMP '2025-12-01') AS DECIMAL(38,2)) AS new_spend,
       COUNT(*) AS order_count, CAST(SUM(total) AS DECIMAL(38,2)) AS total_spent,
       MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase
FROM invoices WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING new_orders > 0
"""
