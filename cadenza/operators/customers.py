"""Per-customer purchase summaries shared by the retention analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.dates import complete_months
from cadenza.sources.store import Store


def latest_sale(invoices: DataFrame) -> Column:
    """The latest ``invoice_date`` over all invoices, as a scalar subquery."""
    return invoices.agg(F.max("invoice_date")).scalar()


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """One row per non-null ``customer_id`` on invoices.

    Columns: ``customer_id, order_count, total_spent, first_purchase, last_purchase``.
    A plain grouped aggregate: the partial aggregate before the shuffle keeps a
    customer with a huge number of invoices from overloading one task.
    """
    return (invoices.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count("*").alias("order_count"),
                 F.sum("total").alias("total_spent"),
                 F.min("invoice_date").alias("first_purchase"),
                 F.max("invoice_date").alias("last_purchase")))


def shopper_summary(store: Store, *shopper_cols: str, buyers_only: bool = False) -> DataFrame:
    """Every shopper (or only buyers) with its invoice totals and idle months.

    Adds ``months_inactive``: complete months from the shopper's latest
    invoice to the latest sale over all invoices (null for non-buyers).
    ``order_count`` is 0 for non-buyers; the other totals are null.
    """
    shoppers = store.shoppers.select("customer_id", *shopper_cols)
    how = "inner" if buyers_only else "left"
    summary = shoppers.join(invoice_totals(store.invoices), "customer_id", how)
    # The latest sale is bound once as a column: written inline, each use of it
    # inside complete_months would plan its own scalar subquery.
    return (summary
            .withColumn("order_count", F.coalesce("order_count", F.lit(0)).cast("long"))
            .withColumn("latest_sale", latest_sale(store.invoices))
            .withColumn("months_inactive", complete_months(F.col("last_purchase"), F.col("latest_sale")))
            .drop("latest_sale"))


def churned(months_inactive: Column, months: int) -> Column:
    """True for buyers idle more than ``months`` complete months; false for non-buyers."""
    return F.coalesce(months_inactive > F.lit(months), F.lit(False))


def value_segment(recency: Column, order_count: Column) -> Column:
    """Value segment of a buyer, first matching rule wins."""
    return (F.when((recency <= 3) & (order_count >= 10), "High Value")
            .when(recency > 6, "Churned")
            .when(order_count <= 3, "Low Engagement")
            .otherwise("Mid Value"))
