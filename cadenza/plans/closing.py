"""Monthly revenue as it was known at month end, and what came in late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import month_start
from cadenza.functions.money import money, rounded_ratio
from cadenza.plans.sqltext import cents, ratio
from cadenza.sources.store import Store


def revenue_by_known_month(invoices: DataFrame) -> DataFrame:
    """Revenue by month of sale and month of record: ``sold, recorded, revenue``.

    This small triangle answers every question about what was known when; the
    invoices are read once, for three of their columns.
    """
    return (invoices.groupBy(month_start(F.col("invoice_date")).alias("sold"), month_start(F.col("recorded_at")).alias("recorded"))
            .agg(money(F.sum("total")).alias("revenue")))


def monthly_close_report(spark: SparkSession, path: str) -> DataFrame:
    """Each month's revenue at its close, later corrections, its final revenue and the estimate made at close.

    A month closes when the next one begins.  ``corrections`` is revenue that
    was recorded in the month for earlier months.  ``expected_revenue`` scales
    what was known at close by the share that had come in late in all months so
    far; it uses nothing recorded after the close and is null for want of a past.
    """
    known = revenue_by_known_month(Store(spark, path).invoices)
    on_time = F.col("recorded") <= F.col("sold")
    sales = known.groupBy(F.col("sold").alias("month_start")).agg(
        F.sum(F.when(on_time, F.col("revenue"))).alias("revenue_at_close"), F.sum("revenue").alias("final_revenue"))
    late = known.where(~on_time).groupBy(F.col("recorded").alias("month_start")).agg(F.sum("revenue").alias("corrections"))
    span = known.agg(F.min("sold").alias("first"), F.max(F.greatest("sold", "recorded")).alias("last")).where(F.col("first").isNotNull())
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    amounts = ("revenue_at_close", "corrections", "final_revenue")
    report = (months.join(sales, "month_start", "left").join(late, "month_start", "left")
              .select("month_start", *(money(F.coalesce(c, F.lit(0))).alias(c) for c in amounts)))
    # One row per calendar month: the running totals are short.
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    closed = money(F.sum("revenue_at_close").over(so_far) - F.col("revenue_at_close"))
    corrected = money(F.sum("corrections").over(so_far))
    totals = report.withColumn("closed", closed).withColumn("corrected", corrected)
    # Whole cents keep the product exact.
    whole = lambda c: (c * 100).cast("decimal(19,0)")
    expected = rounded_ratio(whole(F.col("revenue_at_close")) * whole(F.col("closed") + F.col("corrected")), whole(F.col("closed")), num_scale=0, places=0)
    return totals.select("month_start", "revenue_at_close", "corrections", money(expected * F.lit("0.01").cast("decimal(3,2)")).alias("expected_revenue"), "final_revenue")


MONTHLY_CLOSE_REPORT_SQL = f"""
WITH i AS (SELECT total, recorded_at, CAST(date_trunc('month', invoice_date) AS DATE) AS sold,
                  CAST(date_trunc('month', recorded_at) AS DATE) AS recorded FROM invoices),
m AS (SELECT CAST(unnest(generate_series(min(sold), max(greatest(sold, recorded)), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM i),
r AS (SELECT month_start,
             (SELECT COALESCE(SUM(total), 0) FROM i WHERE sold = month_start AND recorded_at < month_start + INTERVAL 1 MONTH) AS at_close,
             (SELECT COALESCE(SUM(total), 0) FROM i WHERE sold < month_start AND recorded = month_start) AS late,
             (SELECT COALESCE(SUM(total), 0) FROM i WHERE sold = month_start) AS final
      FROM m),
s AS (SELECT *, COALESCE(SUM(at_close) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS c,
             SUM(late) OVER (ORDER BY month_start) AS k FROM r)
SELECT month_start, CAST(at_close AS DECIMAL(38,2)) AS revenue_at_close, CAST(late AS DECIMAL(38,2)) AS corrections,
       {ratio(f"{cents('at_close')} * {cents('c + k')}", f"{cents('c')} * 100")} AS expected_revenue, CAST(final AS DECIMAL(38,2)) AS final_revenue
FROM s
"""
